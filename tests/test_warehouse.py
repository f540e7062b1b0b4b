"""Tests for warehouse publishing: atomicity, snapshot isolation and file retention."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from smeltery import Warehouse
from smeltery.incremental.merge import upsert_merge_on_read, merge_rows
from smeltery.operators.frames import pin
from smeltery.plans.audits import inventory
from smeltery.plans.upkeep import compact, find_obsolete_folders
from smeltery.session import run_concurrently
from smeltery.sources.warehouse import ConflictError, MissingTableError
from tests.support import row_multiset


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def get_input_file_paths(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_release_publishes_tables_atomically(spark, warehouse):
    with warehouse.release() as release:
        release.replace("gold.a", spark.range(2))
        release.replace("gold.b", release.read("gold.a"))
        with pytest.raises(MissingTableError):
            warehouse.read("gold.a")
    assert ids(warehouse.read("gold.a")) == ids(warehouse.read("gold.b")) == [0, 1]


def test_failed_release_publishes_nothing(spark, warehouse):
    warehouse.publish("gold.a", spark.range(2))
    with pytest.raises(InterruptedError), warehouse.release() as release:
        release.replace("gold.a", spark.range(5))
        raise InterruptedError
    assert ids(warehouse.read("gold.a")) == [0, 1]


def test_views_are_defined_atomically(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="atomic_")
    with warehouse.release() as release:
        release.define_view("gold.a", "SELECT 1 AS id")
    with pytest.raises(AnalysisException), warehouse.release() as release:
        release.define_view("gold.a", "SELECT 2 AS id")
        release.define_view("gold.b", "SELECT id FROM {gold}.a")
        release.define_view("gold.c", "SELECT id FROM {gold}.missing")
    assert ids(spark.table("atomic_gold.a")) == [1]
    assert not spark.catalog.tableExists("atomic_gold.b")


def test_failed_manifest_write_leaves_catalog_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="failing_")
    visible_ids = []
    warehouse.publish("silver.a", spark.range(1))

    def capture_ids_and_raise(*args) -> bool:
        visible_ids.append(ids(spark.table("failing_silver.a")))
        raise OSError("failed on purpose")

    with patch.object(
        warehouse.root, "create_json", capture_ids_and_raise
    ), pytest.raises(OSError, match="on purpose"):
        warehouse.publish("silver.a", spark.range(2))
    assert visible_ids == [[0]] and ids(spark.table("failing_silver.a")) == [0]


def test_reopening_completes_interrupted_catalog_switch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="stopped_")
    warehouse.publish("silver.a", spark.range(1))
    with warehouse.release() as release:
        release.define_view("gold.a", "SELECT id FROM {silver}.a")
    with patch.object(
        warehouse.catalog, "switch", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        with warehouse.release() as release:
            release.replace("silver.a", spark.range(2))
            release.drop_views_on("silver")
    assert ids(spark.table("stopped_gold.a")) == [0]

    Warehouse(spark, str(tmp_path), catalog_prefix="stopped_")
    assert ids(spark.table("stopped_silver.a")) == [0, 1]
    assert not spark.catalog.tableExists("stopped_gold.a")


def test_backing_tables_are_retained_for_last_two_releases(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="retiring_")
    for row_count in (1, 2, 3):
        warehouse.publish("gold.a", spark.range(row_count))
    backing_tables = spark.sql("SHOW TABLES IN retiring_dwh LIKE 'gold_*'").collect()
    assert sorted(table.tableName.split("_")[1] for table in backing_tables) == [
        "2",
        "3",
    ]


def test_earlier_snapshots_stay_readable(spark, warehouse):
    for row_count in range(1, 6):
        warehouse.publish("gold.a", spark.range(row_count, numPartitions=1))
        assert warehouse.snapshot().version == row_count
    assert ids(warehouse.snapshot(2).read("gold.a")) == [0, 1]


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root.uri)
    with warehouse.release() as release:
        release.replace("gold.a", spark.range(1))
        concurrent_writer.publish("gold.b", spark.range(1))
    assert set(warehouse.snapshot().tables) == {"gold.a", "gold.b"}
    with pytest.raises(ConflictError), warehouse.release() as release:
        release.append("gold.a", spark.range(9))
        concurrent_writer.publish("gold.a", spark.range(3))
    assert ids(warehouse.read("gold.a")) == [0, 1, 2]


def test_release_checkpoints_to_shared_dir_and_cleans_up_on_exit(spark, warehouse):
    outside_release_df = pin(spark.range(3))
    with warehouse.release():
        (checkpoint_files,) = run_concurrently(
            spark, lambda: get_input_file_paths(pin(spark.range(3)))
        )
        assert all(
            file.exists()
            and file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in checkpoint_files
        )
    assert checkpoint_files and not any(file.exists() for file in checkpoint_files)
    assert ids(outside_release_df) == [0, 1, 2]


@pytest.mark.parametrize("kept", [0, 2, 4])
def test_append_sifted_writes_valid_rows_and_returns_rejected_rows(
    spark, warehouse, kept
):
    df = spark.range(4).selectExpr("id", f"if(id >= {kept}, struct(id), NULL) AS aside")
    with warehouse.release() as release:
        release.replace("gold.a", spark.range(-1, 0))
        rejected_df = release.append_sifted("gold.a", df, "aside")
    assert (ids(warehouse.read("gold.a")), ids(rejected_df)) == (
        list(range(-1, kept)),
        list(range(kept, 4)),
    )


def test_merge_rewrites_only_files_with_matching_keys(spark, warehouse):
    original_files = get_input_file_paths(
        warehouse.publish(
            "gold.a", spark.range(40, numPartitions=4).selectExpr("id", "'old' AS age")
        )
    )
    updates_df = spark.range(39, 41).selectExpr("id", "'new' AS age")
    with warehouse.release() as release:
        merge_rows(release, "gold.a", ["id"], updates_df, lambda matched_df: updates_df)
    assert row_multiset(warehouse.read("gold.a")) == row_multiset(
        (row_id, "old" if row_id < 39 else "new") for row_id in range(41)
    )
    assert len(original_files & get_input_file_paths(warehouse.read("gold.a"))) == 3


def test_merge_on_read_keeps_base_files_until_rewrite_threshold(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="amended_")
    base_files = get_input_file_paths(
        warehouse.publish(
            "gold.a", spark.range(32_000, numPartitions=64).selectExpr("id", "0 AS age")
        )
    )
    expected_age_by_id = dict.fromkeys(range(32_000), 0)

    def upsert_and_verify(step: int, age: int) -> set[Path]:
        """Delete every ``step``-th row with an id below 1,000 and set ``age`` on every ``step``-th row from 1,000 up."""
        changes_df = spark.range(0, 32_000, step).selectExpr("id", f"{age} AS age")
        with warehouse.release() as release:
            upsert_merge_on_read(
                release,
                "gold.a",
                "id",
                changes_df,
                lambda matched_df: changes_df.filter("id >= 1000"),
            )
        expected_age_by_id.update(
            {
                row_id: age if row_id >= 1000 else None
                for row_id in range(0, 32_000, step)
            }
        )
        expected_rows = row_multiset(
            (row_id, age)
            for row_id, age in expected_age_by_id.items()
            if age is not None
        )
        assert (
            row_multiset(warehouse.read("gold.a"))
            == row_multiset(spark.table("amended_gold.a"))
            == expected_rows
        )
        return get_input_file_paths(warehouse.read("gold.a"))

    assert (
        len(base_files) == 64
        and base_files < upsert_and_verify(64, 1)
        and base_files < upsert_and_verify(96, 2)
    )
    assert not base_files & upsert_and_verify(2, 3)


def test_partitions_are_overwritten_or_cleared_individually(spark, tmp_path):
    january = dt.date(2024, 1, 1)
    february = dt.date(2024, 2, 1)
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="partitions_")
    with warehouse.release() as release:
        df = spark.createDataFrame(
            [(1, january), (2, february), (3, None)], "id int, month date"
        )
        release.replace("gold.a", df, partition_by="month")
    with warehouse.release() as release:
        release.replace_partitions(
            "gold.a", spark.createDataFrame([(4, january)], df.schema), [january, None]
        )
    assert (
        row_multiset(warehouse.read("gold.a"))
        == row_multiset(spark.table("partitions_gold.a"))
        == row_multiset([(4, january), (2, february)])
    )


def test_compaction_preserves_rows_and_makes_old_folders_obsolete(spark, warehouse):
    with warehouse.release() as release:
        release.create("gold.unfilled", spark.range(0).schema)
        for start in (0, 4, 8):
            release.append("gold.a", spark.range(start, start + 4, numPartitions=2))
    old_folders = warehouse.snapshot().locations("gold.a")
    compact(warehouse, "gold.a")

    (compacted_file,) = get_input_file_paths(warehouse.read("gold.a"))
    assert ids(warehouse.read("gold.a")) == list(range(12))
    assert row_multiset(inventory(warehouse.snapshot())) == row_multiset(
        [
            ("gold", "a", 12, 1, compacted_file.stat().st_size),
            ("gold", "unfilled", 0, 0, 0),
        ]
    )
    assert find_obsolete_folders(warehouse, keep_versions=1) == sorted(old_folders)
    assert find_obsolete_folders(warehouse, keep_versions=2) == []
