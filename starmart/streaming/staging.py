"""Streaming jobs that stage items and transactions using the same rules as the batch job."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.joins import semi_join, join_details
from starmart.operators.skew import separate_hot_keys
from starmart.plans import staging, tables
from starmart.sources.locations import Location
from starmart.sources.scratch import PARQUET_OPTIONS, materialize, release
from starmart.streaming.runner import ParquetStreamSource, StreamConfig

BATCH_ID = "batch_id"

# Keep the threshold low: every batch that touches a non-hot order recomputes its full join in a single task.
_HOT_ORDER_ROW_THRESHOLD = 1000


def stream_clean_items(
    items: ParquetStreamSource, output_path: str, config: StreamConfig
) -> StreamingQuery:
    """Append cleaned, deduplicated items to the output directory as they arrive."""
    return config.append_to(output_path, staging.clean_items(items.stream()))


def stream_transactions(
    orders: ParquetStreamSource,
    items: ParquetStreamSource,
    payments: ParquetStreamSource,
    output_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Append transactions to the output directory, partitioned by the batch in which their last input row arrived.

    A stream-stream join would permanently pin all rows of an order to one task. Instead, input rows are stored in a
    history table alongside the checkpoint, and each micro-batch is joined to it with batch joins that split the
    currently hot orders across tasks. Rows of all other orders are shuffled once per batch.
    """
    spark = orders.spark
    streams = [
        staging.classify_orders(staging.clean_orders(orders.stream())),
        staging.select_payment_details(staging.clean_payments(payments.stream())),
        staging.select_item_details(staging.clean_items(items.stream())),
    ]
    combined_stream = union_all(
        df.withColumn("source", F.lit(i)) for i, df in enumerate(streams)
    )
    history = Location(spark, config.checkpoint) / "arrived"
    output = Location(spark, output_path)

    def split_by_source(df: DataFrame) -> list[DataFrame]:
        return [
            df.where(F.col("source") == i).select(*stream.columns, BATCH_ID)
            for i, stream in enumerate(streams)
        ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _write_batch_idempotently(batch_df, history, batch_id)
        history_df = spark.read.schema(batch_df.schema).parquet(history.path)
        batch_keys = history_df.where(F.col(BATCH_ID) == batch_id).select("order_id")
        joined_dfs, materialized_dfs = [], []
        for (df,), is_hot in separate_hot_keys(
            [history_df], "order_id", _HOT_ORDER_ROW_THRESHOLD
        ):
            if is_hot:
                materialized_dfs.append(
                    materialize(
                        semi_join(df, df.where(F.col(BATCH_ID) == batch_id), "order_id")
                    )
                )
                joined_dfs.append(
                    _join_batch_deltas(batch_id, split_by_source(materialized_dfs[-1]))
                )
            else:
                joined_dfs.append(
                    _join_batch_copartitioned(
                        batch_id,
                        split_by_source(df.join(batch_keys, "order_id", "left_semi")),
                    )
                )
        _write_batch_idempotently(
            union_all(joined_dfs).select(*tables.TRANSACTIONS_CLEAN.columns),
            output,
            batch_id,
        )
        for df in materialized_dfs:
            release(df)

    return config.on_changes(
        process_batch, drop_null_rows(combined_stream, ["order_id"])
    )


def _join_batch_copartitioned(batch_id: int, sources: list[DataFrame]) -> DataFrame:
    """Join sources co-partitioned by order, keeping results whose latest input row arrived in this batch."""
    batch_cols = [f"{BATCH_ID}_{i}" for i in range(len(sources))]
    parents, *details = (
        df.withColumnRenamed(BATCH_ID, name) for df, name in zip(sources, batch_cols)
    )
    return (
        join_details(parents, details, "order_id", hot=False)
        .where(F.greatest(*batch_cols) == batch_id)
        .drop(*batch_cols)
    )


def _join_batch_deltas(batch_id: int, sources: list[DataFrame]) -> DataFrame:
    """Compute this batch's incremental join. Each result is emitted once, for the first source with a new row in it."""

    def build_batch_filter(source_index: int, delta_index: int) -> Column:
        batch_col = F.col(BATCH_ID)
        return (
            batch_col < batch_id
            if source_index < delta_index
            else batch_col == batch_id if source_index == delta_index else F.lit(True)
        )

    joined_dfs = []
    for delta_index in range(len(sources)):
        parents, *details = (
            df.where(build_batch_filter(i, delta_index)).drop(BATCH_ID)
            for i, df in enumerate(sources)
        )
        joined_dfs.append(join_details(parents, details, "order_id"))
    return union_all(joined_dfs)


def _write_batch_idempotently(df: DataFrame, table: Location, batch_id: int) -> None:
    """Write a batch partition to a hidden directory and commit it by renaming, unless it was already committed.

    The DataFrame is evaluated either way, because that is what updates the streaming query's state.
    """
    temp_dir = table / f"_draft-{uuid4().hex}"
    partition = table / f"{BATCH_ID}={batch_id}"
    df.write.parquet(temp_dir.path, **PARQUET_OPTIONS)
    if partition.exists():
        temp_dir.remove()
    else:
        temp_dir.move_to(partition)
