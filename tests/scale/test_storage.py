from __future__ import annotations

import pyarrow.parquet as pq


def test_published_tables_use_zstd_compression(spark, warehouse):
    (file,) = warehouse.publish(
        "gold.a", spark.range(100, numPartitions=1)
    ).inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
