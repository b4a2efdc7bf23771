"""Ingestion of files with different headers and column orders into a single table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.findings import report
from starmart.functions.cells import missing_to_null
from starmart.functions.money import MONEY_TYPE
from starmart.functions.text import strip_text
from starmart.landing.files import column_names
from starmart.operators.columns import drop_null_rows
from starmart.operators.dedupe import deduplicate_keep_first
from starmart.operators.ordering import number_rows
from starmart.session import run_concurrently
from starmart.sources.records import parse_data_records, extract_file_headers
from starmart.sources.scratch import materialize
from starmart.sources.stores import TableStore

REJECTED = "rejected_records"
INCOMPLETE = "incomplete_files"

# Strict numeric formats. A cast alone would also accept padding and exponents, and silently lose excess digits.
_NUMERIC_PATTERNS = {
    "int": r"\A-?\d{1,9}\z",
    MONEY_TYPE: r"\A-?\d{1,9}(?:\.\d{1,2})?\z",
}

_LINEAGE_COLUMNS = ("file_name", "record_no")


def map_fields_to_columns(
    records: DataFrame, headers: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Map each data record's fields to string columns using its file's header, flagging extra fields as ``overlong``.

    For duplicate header names, the first occurrence is used. Missing values, columns absent from the file and trailing
    fields absent from a short record are null.
    """
    positions = F.array(
        *(F.array_position("names", name).cast("int") for name in target_columns)
    )
    layouts = headers.withColumn("names", column_names()).withColumn(
        "positions", positions
    )
    values = [
        missing_to_null(F.get("fields", F.col("positions")[index] - 1)).alias(name)
        for index, name in enumerate(target_columns)
    ]
    has_extra_fields = F.array_size("fields") > F.col("width")
    return parse_data_records(records, layouts).select(
        *_LINEAGE_COLUMNS, "record_text", *values, has_extra_fields.alias("overlong")
    )


def scan_files(
    records: DataFrame, column_types: Mapping[str, str], quarantine: TableStore
) -> DataFrame:
    """Return the valid records cast to ``column_types``, with their lineage columns.

    Records with extra fields or an invalid value are quarantined in ``rejected_records`` with the rejection reason.
    Files with missing columns are still loaded, and are reported in ``incomplete_files``.
    """
    headers = materialize(extract_file_headers(records))
    reason = F.when(F.col("overlong"), "more fields than the header")
    for name, data_type in column_types.items():
        value = F.col(name)
        is_valid = (
            value.rlike(_NUMERIC_PATTERNS[data_type])
            if data_type in _NUMERIC_PATTERNS
            else value.try_cast(data_type).isNotNull()
        )
        reason = reason.when(value.isNotNull() & ~is_valid, f"bad {name}")
    validated = map_fields_to_columns(records, headers, list(column_types)).withColumn(
        "reason", reason
    )
    is_rejected = F.col("reason").isNotNull()
    typed_columns = [
        F.col(name).try_cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    validated = materialize(
        validated.select(
            *_LINEAGE_COLUMNS,
            *typed_columns,
            F.when(is_rejected, F.col("record_text")).alias("record_text"),
            "reason",
        )
    )

    rejected = validated.where(is_rejected).select(
        *_LINEAGE_COLUMNS, "record_text", "reason"
    )
    incomplete_files = headers.select(
        "file_name",
        F.array_except(F.lit(list(column_types)), column_names()).alias(
            "missing_columns"
        ),
    )
    incomplete_files = incomplete_files.where(F.array_size("missing_columns") > 0)
    run_concurrently(
        records.sparkSession,
        [
            lambda: quarantine.replace(REJECTED, rejected),
            lambda: report(
                incomplete_files,
                quarantine,
                INCOMPLETE,
                "{file_name} lacks the columns {missing_columns}",
            ),
        ],
    )
    return validated.where(~is_rejected).select(*_LINEAGE_COLUMNS, *column_types)


def first_record_per_key(
    records: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate on the whitespace-stripped key, keeping the first record and its ``source_position`` across files.

    Files are ordered by name. Records with extra fields are dropped before positions are assigned.
    """
    parsed = map_fields_to_columns(
        records, materialize(extract_file_headers(records)), [key, *attributes]
    ).where(~F.col("overlong"))
    numbered = number_rows(
        parsed.select(*_LINEAGE_COLUMNS, key, *attributes),
        "source_position",
        _LINEAGE_COLUMNS,
    )
    keyed_records = drop_null_rows(numbered, [key]).select(
        strip_text(key).alias(key), "source_position", *attributes
    )
    return deduplicate_keep_first(keyed_records, [key], ["source_position"])
