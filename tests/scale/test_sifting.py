from __future__ import annotations

import pyarrow as pa

from tests.support import row_multiset, settings


def test_valid_and_rejected_rows_are_written_incrementally(spark, warehouse, tmp_path):
    def generate_batches(_):
        """Yield a rejected row, more valid rows than any buffer holds, then a rejected row with the file count so far."""
        yield pa.record_batch({"id": [0], "aside": [{"files": 0}]})
        for _ in range(300):
            null_rejections = pa.nulls(10_000, pa.struct({"files": pa.int64()}))
            yield pa.record_batch(
                {"id": pa.repeat(1, 10_000), "aside": null_rejections}
            )
        yield pa.record_batch(
            {"id": [0], "aside": [{"files": len(list(tmp_path.rglob("*.parquet")))}]}
        )

    df = spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "id long, aside struct<files: long>"
    )
    with settings(
        spark, {"spark.sql.files.maxRecordsPerFile": "300000"}
    ), warehouse.release() as release:
        release.create("silver.a", df.select("id").schema)
        (initial_file_count,), (final_file_count,) = sorted(
            release.append_sifted("silver.a", df, "aside").collect()
        )
    assert initial_file_count == 0 and final_file_count > 4
    assert row_multiset(
        warehouse.read("silver.a").groupBy("id").count()
    ) == row_multiset([(1, 3_000_000)])
