"""A merge-on-read table that accepts small batches of upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.dedupe import deduplicate_keep_latest
from starmart.operators.joins import semi_join, anti_join
from starmart.sources.folders import FolderStore
from starmart.sources.locations import Location


@dataclass(frozen=True)
class MergeOnReadTable:
    """The base table ``name`` plus an append-only revision log. Reads return the highest ``version`` for each key.

    Each batch writes only its own rows, and replaying a batch is idempotent. Once the log exceeds ``compact_at`` times
    the base table's size in bytes it is compacted into the table, so the amortized cost per revised row is constant.
    """

    store: FolderStore
    name: str
    key: str
    version: Sequence[str]
    compact_at: float = 0.5

    def read(self) -> DataFrame:
        """Return the merged rows. If few keys are revised, Spark broadcasts them and the base table is not shuffled."""
        base_df = self.store.read(self.name)
        if not self._has_revisions():
            return base_df
        revisions_df = self._winning(self.store.read(self._revisions), base_df)
        return anti_join(base_df, revisions_df, self.key).unionByName(
            revisions_df, allowMissingColumns=True
        )

    def not_outdated(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, excluding changes older than the current row."""
        return self._winning(drop_null_rows(changes, [self.key]), self.read())

    def revise(self, df: DataFrame) -> None:
        """Upsert full rows by appending them to the revision log. The base table is read only for compaction.

        Rows with a null key are dropped, and stale rows are filtered out on read.
        """
        df = drop_null_rows(df, [self.key])
        if self._has_revisions():
            self.store.append(self._revisions, df)
        else:
            self.store.replace(self._revisions, df, self._table_version())
        revisions_dir, base_dir = (
            Location(self.store.spark, self.store.path(name))
            for name in (self._revisions, self.name)
        )
        if revisions_dir.size() > self.compact_at * base_dir.size():
            self.store.replace(self.name, self.read(), self.store.label(self.name))

    def _winning(self, changes: DataFrame, base_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, unless ``base_df`` has a newer row.

        Reads only the key and version columns of ``base_df``, and only for rows that have been revised before.
        """
        if not set(self.version) <= set(base_df.columns):
            return deduplicate_keep_latest(changes, [self.key], self.version)
        base_versions = base_df.where(
            reduce(or_, map(F.isnotnull, self.version))
        ).select(self.key, *self.version)
        candidates = union_all(
            [
                changes.withColumn("_new", F.lit(True)),
                semi_join(base_versions, changes, self.key),
            ]
        )
        return (
            deduplicate_keep_latest(candidates, [self.key], [*self.version, "_new"])
            .where("_new")
            .drop("_new")
        )

    @property
    def _revisions(self) -> str:
        return f"{self.name}_revisions"

    def _table_version(self) -> str:
        return self.store.path(self.name).rpartition("/")[2]

    def _has_revisions(self) -> bool:
        """Check for a revision log labelled with the current base version. Replacing the table invalidates the log."""
        return self.store.label(self._revisions) == self._table_version()
