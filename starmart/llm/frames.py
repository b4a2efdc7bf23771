"""DataFrame helpers shared by the corpus operators: size-limited Arrow batches, materialization and sampling."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.arrays import run_start_mask
from starmart.session import session_settings
from starmart.sources.scratch import materialize

# Intermediate arrays are many times larger than their input, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
_ROWS_PER_BATCH = 10_000
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 sequences by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep one row per key, choosing the smallest ``content_col`` (nulls first).

    Uniqueness is first checked on the key column alone, to avoid shuffling the content when there are no duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().agg(F.max("count")).first()[0] in (None, 1):
        return df
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct("*"), F.struct(content_col)).alias("row"))
        .select("row.*")
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _WRITE_CONF):
        return materialize(df)


def hash_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``keys``, deterministically across runs and partitionings."""
    return df.orderBy(F.xxhash64(*keys)).limit(max_rows)


def slice_batch(
    batch: pa.RecordBatch | pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a batch into consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from slice_batch(batch[: len(batch) // 2], max_bytes)
        yield from slice_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of at most ``max_bytes``. ``func`` yields dicts of column name to values."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in slice_batch(batch, max_bytes)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, like ``applyInArrow`` but with low overhead for many small groups.

    The caller is responsible for limiting the group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        results, row_count = [], 0
        for group in _iter_consecutive_groups(batches, key):
            results.append(func(group))
            row_count += len(group)
            if row_count >= _ROWS_PER_BATCH:
                yield _concat_results(results)
                results, row_count = [], 0
        if results:
            yield _concat_results(results)

    return map_partitions(
        repartition_by_key(df, key).sortWithinPartitions(key), process_groups, schema
    )


def apply_batch_udf(
    spark: SparkSession,
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to ``column`` in size-limited batches. ``func_factory`` builds the function once per task."""
    _limit_arrow_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.concat_arrays(
                [func(chunk).cast(arrow_type) for chunk in slice_batch(batch)]
            )

    return F.arrow_udf(run, return_type)(column)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` for compute-heavy work. An explicit count stops AQE from coalescing by size alone."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches passed between Spark and Python, unless the session already sets a limit."""
    conf_key, limit = _BATCH_BYTES_CONF
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, limit)


def _iter_consecutive_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    chunks, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(run_start_mask(keys)).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if chunks and keys[start] != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch.slice(start, end - start))
            current_key = keys[start]
    if chunks:
        yield pa.concat_batches(chunks)


def _concat_results(results: list[dict]) -> dict:
    return {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
