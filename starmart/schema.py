"""Table specifications: columns, data types and constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class ForeignKey(NamedTuple):
    """Every non-null ``table.column`` must occur in ``parent_table.parent_column``."""

    table: str
    column: str
    parent_table: str
    parent_column: str

    @property
    def child(self) -> tuple[str, str]:
        return self.table, self.column

    @property
    def parent(self) -> tuple[str, str]:
        return self.parent_table, self.parent_column


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``columns`` maps names to Spark SQL types, in table order. ``parents`` maps each foreign key column to the table
    whose primary key it references. ``max_lengths`` limits the length of string columns, in code points.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def declared_types(self) -> dict[str, str]:
        """The column types for ``CREATE TABLE``, using ``varchar`` for length-limited strings."""
        return {
            **self.columns,
            **{name: f"varchar({limit})" for name, limit in self.max_lengths.items()},
        }

    @property
    def unique_columns(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name == self.primary_key or name in self.unique
        ]

    @property
    def required_columns(self) -> list[str]:
        return [
            name
            for name in self.columns
            if name == self.primary_key or name in self.not_null
        ]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, name, parent.name, parent.primary_key)
            for name, parent in self.parents.items()
        ]
