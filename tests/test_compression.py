"""Tests for the on-disk size of stored and intermediate tables. The IDs are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from starmart.sources.folders import FolderStore
from starmart.sources.scratch import materialize


def test_ids_compress_well_below_raw_text_size(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("id")
    )
    for stored_df in (
        materialize(ids_df),
        FolderStore(spark, str(tmp_path)).replace("ids", ids_df),
    ):
        assert (
            sum(
                Path(urlparse(file_uri).path).stat().st_size
                for file_uri in stored_df.inputFiles()
            )
            < 20_000 * 22
        )
