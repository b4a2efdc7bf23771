"""Readers for CSV source files with headers, and the CSV dialect used for exports."""

import re
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import missing_to_null, split_record
from starmart.functions.text import empty_to_null
from starmart.functions.times import TIME_FORMAT
from starmart.operators.columns import normalize_columns
from starmart.sources.quoting import find_records
from starmart.sources.records import (
    PARSE_ERROR,
    first_bytes,
    assemble_records,
    try_read_single_line_records,
    read_lines,
)

# UTF-8 with a header, doubled quotes, line breaks allowed inside quotes, and no trimming. Spark's defaults would
# escape with backslashes, misparse a NUL next to a quote, trim whitespace on write and use a T separator in timestamps.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header, as string columns plus ``PARSE_ERROR``.

    Files of any size are split across tasks and parsed using the grammar in the ``records`` module. Short records are
    padded with nulls. A record with more fields than the header is flagged as malformed, as is a part file header that
    differs from the first.
    """
    lines, line_end = read_lines(spark, path)
    header = _parse_header(first_bytes(lines), path)
    fields = split_record("record_text")
    parse_errors = []
    [(column_names,)] = (
        spark.sql("VALUES (?) AS header(record_text)", [header])
        .select(fields)
        .collect()
    )
    records = try_read_single_line_records(spark, path, header)
    if records is None:
        is_header = F.col("record_no") == 1
        records = assemble_records(lines, line_end, F.xxhash64("_metadata.file_path"))
        records = records.where(
            F.when(is_header, ~fields.eqNullSafe(F.lit(column_names))).otherwise(True)
        )
        parse_errors = [
            PARSE_ERROR,
            F.when(is_header, "a header unlike that of the first part"),
        ]
    comma_count = F.octet_length("record_text") - F.octet_length(
        F.replace("record_text", F.lit(","))
    )
    parse_errors.append(
        F.when(
            (comma_count >= len(column_names))
            & (F.array_size("fields") > len(column_names)),
            "more fields than its header",
        )
    )
    columns = [
        empty_to_null(F.get("fields", index)).alias(name or f"_c{index}")
        for index, name in enumerate(column_names)
    ]
    return records.withColumn("fields", fields).select(
        *columns, F.coalesce(*parse_errors).alias(PARSE_ERROR)
    )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a CSV source, normalizing column names and converting missing-value markers to null without trimming text.

    Columns in ``column_types`` are cast to those types and the rest remain strings. A malformed record, or a value that
    cannot be cast losslessly, fails the job that reads it rather than silently losing data.
    """
    records = normalize_columns(read_csv_text(spark, path))
    well_formed_check = F.assert_true(
        F.isnull(PARSE_ERROR),
        F.concat(F.lit(f"{path} has a record with "), PARSE_ERROR),
    ).isNull()
    column_names = [name for name in records.columns if name != PARSE_ERROR]
    return records.where(well_formed_check).select(
        *(
            _cast_or_raise(name, column_types.get(name, "string"), path)
            for name in column_names
        )
    )


def _parse_header(leading_bytes: bytes, path: str) -> str:
    _, end_offsets, _ = find_records(
        np.frombuffer(leading_bytes + b"\n", np.uint8), quoted=False
    )
    try:
        return leading_bytes[: end_offsets[0]].decode()
    except (IndexError, UnicodeDecodeError):
        raise ValueError(f"{path} has no header in UTF-8") from None


def _cast_or_raise(name: str, data_type: str, path: str) -> Column:
    text = missing_to_null(name)
    if data_type == "string":
        return text.alias(name)
    value = text.try_cast(data_type)
    if decimal_match := re.fullmatch(r"decimal\(\d+, ?(\d+)\)", data_type):
        # The cast rounds, so check values with extra decimal places or an exponent against a higher-precision cast.
        may_lose_precision = text.rlike(rf"\.\d{{{decimal_match[1]}}}\d|[eE]")
        value = F.when(
            ~may_lose_precision | (value == text.try_cast("decimal(38,24)")), value
        )
    cast_error = F.raise_error(
        F.concat(F.lit(f"{path}: {name} must be {data_type}, but holds "), text)
    )
    return F.coalesce(value, F.when(text.isNotNull(), cast_error)).alias(name)
