"""Versioned tables stored as directories of Parquet or CSV files.

Overwriting a directory in place deletes the old data before the new data is fully written. Instead, each overwrite
goes to the next numbered subdirectory and is then published by creating an empty marker file next to it::

    dim_product/v000001/    dim_product/v000001.published
    dim_product/v000002/    (no marker: incomplete or rejected, so never read)

An ``AtomicLoad`` updates several tables in one transaction. Their markers have the ``pending`` state and the load's
label, and they all take effect when a commit marker with that label is created in ``_committed``.

Each table supports one writer at a time. Data written by earlier runs is never deleted; ``superseded`` lists the
directories that a retention policy may remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.columns import align_columns
from starmart.session import map_concurrently
from starmart.sources.csv import CSV_DIALECT
from starmart.sources.locations import Location
from starmart.sources.scratch import PARQUET_OPTIONS, new_scratch_path

_LABEL_PATTERN = r"[\w-]+"
_STATE_PATTERN = "published|pending|dropped"
_ENTRY_PATTERN = re.compile(
    rf"(?P<folder>v(?P<number>\d+))(?:\.(?P<state>{_STATE_PATTERN})(?:\.(?P<label>{_LABEL_PATTERN}))?)?"
)


@dataclass(frozen=True)
class UnpublishedVersion:
    """A fully written table version that is not yet visible to readers."""

    rows: DataFrame
    folder: str
    label: str | None

    def publish(self, state: str = "published") -> DataFrame:
        """Create this version's marker with the given state and return its rows."""
        Location(
            self.rows.sparkSession,
            ".".join(filter(None, [self.folder, state, self.label])),
        ).create_marker()
        return self.rows


@dataclass(frozen=True)
class AtomicLoad:
    """A multi-table write that becomes visible atomically on commit. ``tables`` holds the tables written so far."""

    store: FolderStore
    label: str
    marker: Location
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Stage a pending version of a table and return a DataFrame backed by the written files."""
        self.tables[name] = self.store.draft(name, df, self.label).publish("pending")
        return self.tables[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return map_concurrently(
            self.store.spark, lambda name: self.write(name, tables[name]), tables
        )

    def commit(self) -> None:
        """Publish all staged tables atomically."""
        if not self.marker.exists():
            self.marker.create_marker()


class FolderStore:
    """A store of versioned ``parquet`` or ``csv`` tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self._root = Location(spark, root)
        self._format = file_format
        self._options = CSV_DIALECT if file_format == "csv" else PARQUET_OPTIONS
        self._written: dict[str, list[str]] = {}

    def names(self) -> list[str]:
        """List all tables ever written to this store, including dropped ones."""
        return [name for name in self._root.children() if self._entries(name)]

    def exists(self, name: str) -> bool:
        return self._current(name) is not None

    def path(self, name: str) -> str:
        """Return the directory of the table's current version."""
        return (self._root / f"{name}/{self._required(name)['folder']}").path

    def label(self, name: str) -> str | None:
        """Return the label of the current version, if any."""
        current = self._current(name)
        return current["label"] if current else None

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. CSV columns are strings unless a ``schema`` is given."""
        return self._load(self.path(name), schema)

    def draft(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> UnpublishedVersion:
        """Write the next version without publishing it. Labels may contain letters, digits, underscores and hyphens."""
        if label and not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(f"{label!r} cannot be part of a marker's name")
        folder = self._next_folder(name)
        df.write.save(
            folder,
            self._format,
            partitionBy=list(partition_by) or None,
            **self._options,
        )
        self._written.setdefault(name, []).append(folder)
        stored_df = self._load(folder, df.schema)
        if partition_by and stored_df.isEmpty():
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            df.limit(0).write.save(folder, self._format, "append", **self._options)
        return UnpublishedVersion(stored_df, folder, label)

    def begin(self, purpose: str = "load", resume: Sequence[str] = ()) -> AtomicLoad:
        """Start a load, or resume the latest load of the tables in ``resume`` if it had the same purpose."""
        latest_markers = {
            name: markers[-1] for name in resume if (markers := self._markers(name))
        }
        for label in {
            marker["label"]
            for marker in latest_markers.values()
            if (marker["label"] or "").startswith(purpose)
        }:
            written = {
                name: marker["folder"]
                for name, marker in latest_markers.items()
                if marker["label"] == label
            }
            if len(written) == len(resume) or not self._commit_marker(label).exists():
                tables = {
                    name: self._load((self._root / f"{name}/{folder}").path)
                    for name, folder in written.items()
                }
                return AtomicLoad(self, label, self._commit_marker(label), tables)
        label = f"{purpose}-{uuid4().hex}"
        return AtomicLoad(self, label, self._commit_marker(label))

    def read_together(
        self, names: Iterable[str]
    ) -> tuple[dict[str, DataFrame], str | None]:
        """Return a consistent snapshot of the tables and their shared label. Raise if they are from different loads."""
        versions = {name: self._required(name) for name in names}
        labels = {name: version["label"] for name, version in versions.items()}
        if len(set(labels.values())) > 1:
            raise ValueError(
                f"The tables in {self._root.path} stem from different loads: {labels}"
            )
        folders = {
            name: (self._root / f"{name}/{version['folder']}").path
            for name, version in versions.items()
        }
        return (
            map_concurrently(
                self.spark, lambda name: self._load(folders[name]), folders
            ),
            labels.popitem()[1],
        )

    def replace(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write and publish the next version. ``df`` may be derived from the current version."""
        return self.draft(name, df, label).publish()

    def append(self, name: str, df: DataFrame) -> None:
        if not self.exists(name):
            self.replace(name, df)
            return
        folder = self.path(name)
        align_columns(df, self._load(folder).schema).write.save(
            folder, self._format, "append", **self._options
        )

    def drop(self, name: str) -> None:
        if self.exists(name):
            Location(self.spark, f"{self._next_folder(name)}.dropped").create_marker()

    def superseded(self, name: str) -> list[str]:
        """List the directories of versions that were replaced, dropped, or abandoned before the current one."""
        entries = self._entries(name)
        effective_marker = self._decisive_marker(name)
        current_version = int(effective_marker["number"]) if effective_marker else 0
        old_folders = [
            entry["folder"]
            for entry in entries
            if not entry["state"] and int(entry["number"]) < current_version
        ]
        return [(self._root / f"{name}/{folder}").path for folder in old_folders]

    def discard_own_versions(self, name: str, spare: int = 10) -> None:
        """Delete superseded versions written by this instance. Needed by streams that repeatedly overwrite a table.

        The last ``spare`` versions it wrote are retained for in-flight readers.
        """
        if old_folders := self._written.get(name, [])[:-spare]:
            for folder in set(old_folders).intersection(self.superseded(name)):
                Location(self.spark, f"{folder}.published").remove()
                Location(self.spark, folder).remove()
                self._written[name].remove(folder)

    def _entries(self, name: str) -> list[re.Match]:
        entries = filter(
            None, map(_ENTRY_PATTERN.fullmatch, (self._root / name).children())
        )
        return sorted(entries, key=lambda entry: int(entry["number"]))

    def _markers(self, name: str) -> list[re.Match]:
        return [entry for entry in self._entries(name) if entry["state"]]

    def _commit_marker(self, label: str) -> Location:
        return self._root / f"_committed/{label}"

    def _decisive_marker(self, name: str) -> re.Match | None:
        for marker in reversed(self._markers(name)):
            if (
                marker["state"] != "pending"
                or self._commit_marker(marker["label"]).exists()
            ):
                return marker
        return None

    def _current(self, name: str) -> re.Match | None:
        marker = self._decisive_marker(name)
        return marker if marker and marker["state"] != "dropped" else None

    def _required(self, name: str) -> re.Match:
        current = self._current(name)
        if current is None:
            raise FileNotFoundError(f"No table {name} in {self._root.path}")
        return current

    def _next_folder(self, name: str) -> str:
        next_version = (
            max((int(entry["number"]) for entry in self._entries(name)), default=0) + 1
        )
        return (self._root / f"{name}/v{next_version:06d}").path

    def _load(self, folder: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(folder, self._format, schema, **self._options)


def create_scratch_store(
    spark: SparkSession, prefix: str, file_format: str = "parquet"
) -> FolderStore:
    """Create an empty store in scratch space."""
    return FolderStore(spark, new_scratch_path(spark, prefix), file_format)
