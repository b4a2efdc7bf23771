"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.locations import Location

# IDs dominate the size of these tables. Zstandard nearly halves them; Spark's default codec does not shrink them.
PARQUET_OPTIONS = {"compression": "zstd"}

_RUN_FOLDER = f"starmart-{uuid4().hex}"
_creation_lock = Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``. It goes away when the application ends."""
    return _new_path(Location(spark, _get_checkpoint_dir(spark)), prefix)


def new_local_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like ``new_scratch_path``, but return a plain local path, in the temp directory if scratch space is remote."""
    parent = (
        Location(spark, _get_checkpoint_dir(spark)).local_path or tempfile.gettempdir()
    )
    return _new_path(Location(spark, f"file:{parent}"), prefix).removeprefix("file:")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch Parquet files and return a DataFrame backed by them.

    This truncates the lineage like a checkpoint, but still allows column pruning and predicate pushdown, and gives
    the planner accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, **PARQUET_OPTIONS)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``. It must not be read afterwards."""
    if path := _materialized_paths.pop(materialized_df, None):
        Location(materialized_df.sparkSession, path).remove()


def replace_checkpoint(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration and release the previous one."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def _new_path(parent: Location, prefix: str) -> str:
    folder = parent / _RUN_FOLDER
    with _creation_lock:
        if not folder.exists():
            folder.create_temporary_folder()
    return f"{folder.path}/{prefix}-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
