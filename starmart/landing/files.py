"""File filtering, header normalization and header validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import header_name


def filter_csv_files(records: DataFrame, prefix: str = "") -> DataFrame:
    """Return the records from files matching ``<prefix>*.csv``, excluding subdirectories."""
    file_name = F.col("file_name")
    return records.where(
        file_name.startswith(prefix)
        & file_name.endswith(".csv")
        & ~file_name.contains("/")
    )


def explode_header_fields(headers: DataFrame) -> DataFrame:
    """Explode each header into one row per field, with its 1-based ``position`` and its ``raw_name``."""
    fields = headers.select("*", F.posexplode("header").alias("position", "raw_name"))
    return fields.withColumn("position", F.col("position") + 1)


def column_names(renames: Mapping[str, str] | None = None) -> Column:
    """Normalize the fields of ``header`` to column names, then apply ``renames``."""

    def rename(name: Column) -> Column:
        return F.coalesce(
            *(F.when(name == old, new) for old, new in (renames or {}).items()), name
        )

    return F.transform(F.transform("header", header_name), rename)


def normalize_headers(headers: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Map each header field to its normalized column name, flagging name collisions within a file."""
    fields = explode_header_fields(headers.withColumn("names", column_names(renames)))
    name = F.element_at("names", F.col("position"))
    occurrences = F.col("width") - F.array_size(F.array_remove("names", name))
    return fields.select(
        "file_name",
        "position",
        "raw_name",
        name.alias("column_name"),
        (occurrences > 1).alias("collides"),
    )


def check_headers(
    headers: DataFrame,
    required_by_source: Mapping[str, Sequence[str]],
    renames: Mapping[str, str],
) -> DataFrame:
    """Return the missing and extra columns for each file whose source is in ``required_by_source``.

    A file's source is its name up to the first underscore.
    """
    source = F.substring_index("file_name", "_", 1)
    expected_columns = F.coalesce(
        *(
            F.when(source == name, F.lit(list(columns)))
            for name, columns in required_by_source.items()
        )
    )
    files = headers.where(source.isin(*required_by_source)).withColumns(
        {"names": column_names(renames), "wanted": expected_columns}
    )
    return files.select(
        "file_name",
        source.alias("source_name"),
        F.sort_array(F.array_except("wanted", "names")).alias("missing_columns"),
        F.sort_array(F.array_except("names", "wanted")).alias("extra_columns"),
    ).withColumn("is_valid", F.array_size("missing_columns") == 0)
