"""Profiling for files with unknown schemas: row and column counts, null counts, inferred types and previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.findings import report
from starmart.functions.cells import BYTE_ORDER_MARK, missing_to_null, split_record
from starmart.landing.files import explode_header_fields
from starmart.operators.columns import with_optional_columns
from starmart.operators.joins import anti_join, splittable_join
from starmart.operators.ordering import get_top_n_per_group
from starmart.sources.records import (
    PARSE_ERROR,
    parse_data_records,
    extract_file_headers,
)
from starmart.sources.scratch import materialize
from starmart.sources.stores import TableStore

# Ordered from narrowest to widest. A column is inferred as the widest type required by any of its values.
_TYPES = ["empty", "integer", "float", "text"]
_INTEGER_PATTERN = r"\A[ \t]*+[+-]?\d++[ \t]*+\z"
_FLOAT_PATTERN = r"\A[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"


def compute_file_stats(records: DataFrame) -> DataFrame:
    """Compute each file's header record number, column count, row count, non-null cell count and ``skip_reason``."""
    text = F.col("record_text")
    record_no = F.col("record_no")
    header_candidate = F.when(~text.isin("", BYTE_ORDER_MARK), record_no)
    headers = materialize(
        records.groupBy("file_name").agg(F.min(header_candidate).alias("header_no"))
    )
    is_header = record_no == F.col("header_no")
    is_data = (record_no > F.col("header_no")) & (text != "")
    text_without_bom = F.when(
        is_header, F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    ).otherwise(text)
    non_null_count = F.array_size(
        F.filter("fields", lambda field: missing_to_null(field).isNotNull())
    )
    file_stats = (
        splittable_join(
            with_optional_columns(records, {PARSE_ERROR: "string"}),
            headers,
            "file_name",
        )
        .withColumn("fields", split_record(text_without_bom))
        .groupBy("file_name", "header_no")
        .agg(
            F.max(F.when(is_header, F.array_size("fields"))).alias("width"),
            F.max(F.array_size("fields")).alias("widest"),
            F.count_if(is_data).alias("row_count"),
            F.sum(F.when(is_data, non_null_count).otherwise(0)).alias("filled_cells"),
            F.count(PARSE_ERROR).alias("flaws"),
        )
    )
    skip_reason = (
        F.when(F.col("flaws") > 0, "a record has an open quote or is not UTF-8")
        .when(F.col("header_no").isNull(), "it has no header")
        .when(
            F.col("widest") > F.col("width"), "a record has more fields than the header"
        )
    )
    return file_stats.withColumn("skip_reason", skip_reason)


def get_readable_file_stats(records: DataFrame) -> DataFrame:
    """Return the ``compute_file_stats`` rows for files with a header, no parse errors and no extra fields."""
    return compute_file_stats(records).where(F.col("skip_reason").isNull())


def profile_files(records: DataFrame, report_store: TableStore) -> DataFrame:
    """Return row, column and null counts for each readable file. Other files are reported in ``skipped_files``."""
    file_stats = materialize(compute_file_stats(records))
    skipped = file_stats.where(F.col("skip_reason").isNotNull()).select(
        "file_name", "skip_reason"
    )
    report(skipped, report_store, "skipped_files", "Skipped {file_name}: {skip_reason}")
    return file_stats.where(F.col("skip_reason").isNull()).select(
        "file_name",
        "row_count",
        F.col("width").alias("column_count"),
        (F.col("row_count") * F.col("width") - F.col("filled_cells")).alias(
            "total_nulls"
        ),
    )


def profile_file_columns(records: DataFrame) -> DataFrame:
    """Return the inferred type and null count for each column of each readable file."""
    if PARSE_ERROR in records.columns:
        records = anti_join(
            records, records.where(F.col(PARSE_ERROR).isNotNull()), "file_name"
        )
    headers = materialize(extract_file_headers(records))
    cells = parse_data_records(records, headers).select(
        "file_name", "width", F.posexplode("fields").alias("index", "field")
    )
    cell = missing_to_null("field")
    # Group all fields beyond the header width into one overflow position, which marks the file as unreadable.
    position = (F.least("index", "width") + 1).alias("position")
    column_stats = cells.groupBy("file_name", position).agg(
        F.count("*").alias("fields"),
        F.count(cell).alias("filled"),
        F.max(_infer_type_index(cell)).alias("type_index"),
    )
    column_stats = materialize(column_stats)
    file_stats = column_stats.groupBy("file_name").agg(
        F.max("fields").alias("row_count"), F.max("position").alias("widest")
    )
    return (
        explode_header_fields(headers.join(file_stats, "file_name", "left"))
        .join(column_stats, ["file_name", "position"], "left")
        .fillna(0, ["row_count", "widest", "filled", "type_index"])
        .where(F.col("widest") <= F.col("width"))
        .select(
            "file_name",
            "position",
            "raw_name",
            F.get(F.lit(_TYPES), F.col("type_index")).alias("inferred_type"),
            (F.col("row_count") - F.col("filled")).alias("null_count"),
        )
    )


def preview_files(records: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each readable file's first ``num_rows`` data records as header-length arrays, with null for missing cells."""
    data_records = parse_data_records(records, get_readable_file_stats(records)).drop(
        "fields"
    )
    preview = get_top_n_per_group(
        data_records, ["file_name"], ["record_no"], num_rows, "row_no"
    )
    preview = preview.withColumn("fields", split_record("record_text"))
    cells = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda index: missing_to_null(F.get("fields", index)),
    )
    return preview.select("file_name", "row_no", cells.alias("cells"))


def _infer_type_index(cell: Column) -> Column:
    return (
        F.when(cell.isNull(), _TYPES.index("empty"))
        .when(cell.rlike(_INTEGER_PATTERN), _TYPES.index("integer"))
        .when(cell.rlike(_FLOAT_PATTERN), _TYPES.index("float"))
        .otherwise(_TYPES.index("text"))
    )
