"""A keyed table maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedupe import deduplicate_keep_latest
from starmart.sources.folders import FolderStore

_BATCH_ID = "batch_id"


@dataclass(frozen=True)
class LiveTable:
    """A streaming sink that appends each micro-batch's changes and returns the latest row per key on read.

    Write cost scales with the batch size rather than the table size, and replaying a batch is idempotent.
    Compaction removes superseded rows every ``compact_every`` batches. Batch IDs come from the stream's checkpoint,
    so a new checkpoint requires a new table.
    """

    store: FolderStore
    name: str
    keys: Sequence[str]
    compact_every: int = 100

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.append(
            self.name, batch_df.withColumn(_BATCH_ID, F.lit(batch_id).cast("bigint"))
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.store.replace(self.name, self._latest())
            self.store.discard_own_versions(self.name)

    def read(self) -> DataFrame:
        return self._latest().drop(_BATCH_ID)

    def _latest(self) -> DataFrame:
        return deduplicate_keep_latest(
            self.store.read(self.name), self.keys, [_BATCH_ID]
        )
