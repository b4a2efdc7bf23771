"""Tests for the Parquet files that back catalog tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from starmart.schema import TableSpec
from starmart.sources.catalog import scratch_catalog


def test_catalog_tables_use_zstd_for_all_write_methods(spark):
    df = spark.range(5, numPartitions=1)
    with scratch_catalog(spark) as catalog:
        catalog.create(TableSpec("declared", {"id": "bigint"}))
        catalog.append("declared", df)
        catalog.append("appended", df)
        catalog.replace("replaced", df)
        for table_name in ("declared", "appended", "replaced"):
            [file_uri] = catalog.read(table_name).inputFiles()
            assert (
                pq.read_metadata(urlparse(file_uri).path)
                .row_group(0)
                .column(0)
                .compression
                == "ZSTD"
            )
