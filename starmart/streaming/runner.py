"""Parquet streaming source and checkpointed streaming query configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.operators.dedupe import drop_nearby_duplicates
from starmart.schema import TableSpec
from starmart.session import session_settings

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source that reads one table's Parquet files from a directory using its declared schema.

    ``batch_bytes`` limits the micro-batch size, which also bounds the data one key can send to one task per batch.
    Set ``repetitive`` if much of the feed may be duplicates of a single row. The feed is then partially deduplicated
    before the shuffle sends those rows to one task, at the cost of passing every row through Python.
    """

    spark: SparkSession
    folder: str
    table: TableSpec
    batch_bytes: int = 4 << 30
    repetitive: bool = False

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of incoming rows. Exact duplicates may be dropped here; no job counts them."""
        reader = self.spark.readStream.schema(self.table.schema)
        df = reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(self.folder)
        return drop_nearby_duplicates(df) if self.repetitive else df


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query settings. Restarting with the same ``checkpoint``, on shared storage, resumes the query.

    With a trigger ``interval``, such as ``"1 minute"``, the query polls for files; without one it stops once caught up.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def append_to(self, path: str, df: DataFrame) -> StreamingQuery:
        """Append each row exactly once to a Parquet directory, which ``spark.read.parquet`` reads consistently."""
        return self._start(df, df.writeStream.format("parquet").option("path", path))

    def on_changes(
        self, batch_handler: Callable[[DataFrame, int], None], df: DataFrame
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``batch_handler``. Failed batches are replayed."""
        return self._start(
            df, df.writeStream.outputMode("update").foreachBatch(batch_handler)
        )

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        partition_config = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(
            df.sparkSession, _ROCKSDB_STATE_CONFIG | partition_config
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
