"""Read CSV files of any size and layout as raw records, using a single grammar.

A record ends at CR, LF or CRLF outside quotes. A quote opens a quoted field only at the start of the field and is
literal elsewhere; inside a quoted field it is escaped by doubling. Empty records are skipped.

Spark splits files into blocks of whole lines. The first pass computes each block's quote state transition and record
count, which determine the initial state of every block. The second pass splits the blocks into records within their
partitions, so only records that span a block boundary are shuffled. Neither pass is needed if every line is a
complete record.
"""

import logging
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.cells import BYTE_ORDER_MARK, is_complete_record, split_record
from starmart.operators.columns import create_literal_df, union_all
from starmart.operators.joins import splittable_join
from starmart.schema import TableSpec
from starmart.sources import quoting
from starmart.sources.locations import Location
from starmart.sources.scratch import materialize

log = logging.getLogger(__name__)

RECORDS = TableSpec(
    "landing_records",
    {"file_name": "string", "record_no": "bigint", "record_text": "string"},
)

# The column that holds a record's parse error. It is null for valid records.
PARSE_ERROR = "_flaw"

# Longer records are assumed to have an unclosed quote. They are reported and never assembled in a single task.
MAX_RECORD_BYTES = 64 << 20


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of each ``*.csv`` file directly inside ``folder``, with their ``PARSE_ERROR``.

    A missing folder yields no rows. Every file also gets an empty record 0, so that empty files appear in the result.
    """
    location = Location(spark, folder)
    if not location.exists():
        log.warning("There is no folder %s", folder)
        return create_literal_df(spark, [], RECORDS.columns)
    lines, line_sep = read_lines(
        spark, folder, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    depth = len(re.split("/+", location.uri)) + 1

    def is_direct_child(uri_col: str) -> Column:
        return F.array_size(F.split(uri_col, "/+")) == depth

    def extract_file_name(uri_col: str) -> Column:
        return F.url_decode(
            F.replace(F.substring_index(uri_col, "/", -1), F.lit("+"), F.lit("%2B"))
        )

    top_level_lines = lines.where(is_direct_child("_metadata.file_path"))
    records = assemble_records(
        top_level_lines, line_sep, extract_file_name("_metadata.file_name")
    )
    files = (
        _list_input_files(lines)
        .where(is_direct_child("value"))
        .select(extract_file_name("value").alias("file_name"))
    )
    return union_all(
        [records, files.withColumns({"record_no": F.lit(0), "record_text": F.lit("")})]
    )


def read_lines(spark: SparkSession, path: str, **options) -> tuple[DataFrame, str]:
    """Return the files' lines and the detected line separator, which affects file splits but not record boundaries."""
    lines = spark.read.text(path, lineSep="\n", **options)
    if re.match(rb"[^\r\n]*\r[^\n]", first_bytes(lines)):
        return spark.read.text(path, lineSep="\r", **options), "\r"
    return lines, "\n"


def first_bytes(lines: DataFrame) -> bytes:
    """Return the initial bytes of the first non-blank file, without a byte order mark or leading line breaks."""
    heads = (
        Location(lines.sparkSession, unquote(uri)).read_start(1 << 17)
        for uri in lines._jdf.inputFiles()
    )
    return next(
        filter(
            None,
            (
                head.removeprefix(BYTE_ORDER_MARK.encode()).lstrip(b"\r\n")
                for head in heads
            ),
        ),
        b"",
    )


def try_read_single_line_records(
    spark: SparkSession, path: str, header: str
) -> DataFrame | None:
    """Return the ``record_text`` of the data records, or None if the single-line fast path does not apply.

    Every line must be a valid record, and each file must contain ``header`` exactly once, as its first line. Most
    exports qualify. One scan verifies this, after which no quote state is tracked across lines and the rows never
    leave the JVM. Use ``assemble_records`` for all other files.
    """
    text, line_id = F.col("value"), F.col("place")
    lines = spark.read.text(path).where(text != "")
    is_valid = (
        (F.octet_length(text) <= MAX_RECORD_BYTES)
        & F.is_valid_utf8(text)
        & is_complete_record(text)
    )
    indexed_lines = lines.select(
        text, "_metadata.*", F.monotonically_increasing_id().alias("place")
    )
    file_stats = indexed_lines.groupBy("file_path").agg(
        F.bool_and(is_valid).alias("sound"),
        F.min(F.when(F.col("file_block_start") == 0, line_id)).alias("first_line"),
        F.min(F.when(text == header, line_id)).alias("header_line"),
        F.count_if(text == header).alias("headers"),
    )
    irregular_files = file_stats.where(
        "NOT (sound AND headers = 1 AND header_line <=> first_line)"
    )
    return (
        lines.where(text != header).select(text.alias("record_text"))
        if irregular_files.isEmpty()
        else None
    )


def assemble_records(lines: DataFrame, line_sep: str, file_name: Column) -> DataFrame:
    """Assemble the output of ``read_lines`` into records, numbered from 1 per file, with their ``PARSE_ERROR``.

    ``file_name`` is any expression that uniquely identifies a file. Oversized records have null text.
    """
    line = F.concat(F.col("value").cast("binary"), F.lit(line_sep.encode()))
    columns = [
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        line.alias("line"),
    ]
    non_final_block_lines = _filter_non_final_blocks(lines).select(columns)
    lines = lines.select(columns)
    file_name_ddl = lines.select("file_name").schema.toDDL()
    max_bytes = MAX_RECORD_BYTES
    stats_schema = f"{file_name_ddl}, block bigint, ends_quoted array<boolean>, records array<bigint>"
    states = _compute_block_end_states(
        non_final_block_lines.mapInArrow(quoting.measure_blocks, stats_schema)
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return quoting.split_blocks(batches, states, max_bytes)

    fragments = lines.mapInArrow(
        split_partition,
        f"{file_name_ddl}, block bigint, record_no bigint, data binary, kind tinyint",
    )
    if any(quoted for blocks in states.values() for _, quoted, _ in blocks):
        fragments = materialize(fragments)
        is_whole = F.col("kind") == quoting.WHOLE
        fragments = union_all(
            [
                fragments.where(is_whole),
                _merge_fragments(fragments.where(~is_whole), max_bytes),
            ]
        )
    text = F.col("data").cast("string")
    parse_error = (
        F.when(F.col("kind") == quoting.UNFINISHED, "a quote that is never closed")
        .when(
            text.isNull(), f"more than {max_bytes} bytes, as if a quote were left open"
        )
        .when(~F.is_valid_utf8(text), "text that is not UTF-8")
    )
    return fragments.select(
        "file_name",
        "record_no",
        text.alias("record_text"),
        parse_error.alias(PARSE_ERROR),
    )


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's first non-empty record as ``header_no``, ``header`` (fields) and ``width`` (field count)."""
    first_records = (
        records.where(~F.col("record_text").isin("", BYTE_ORDER_MARK))
        .groupBy("file_name")
        .agg(
            F.min("record_no").alias("header_no"),
            F.min_by("record_text", "record_no").alias("text"),
        )
    )
    header = split_record(F.regexp_replace("text", rf"\A{BYTE_ORDER_MARK}", ""))
    return first_records.select(
        "file_name", "header_no", header.alias("header")
    ).withColumn("width", F.array_size("header"))


def parse_data_records(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Split the non-empty records after each header into ``fields``, joined to their file's row in ``headers``.

    Pass materialized headers so that Spark knows their size and, if they are small, can avoid shuffling the records.
    """
    return (
        splittable_join(records.where(F.col("record_text") != ""), headers, "file_name")
        .where(F.col("record_no") > F.col("header_no"))
        .withColumn("fields", split_record("record_text"))
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return Spark's input file listing as a DataFrame, including empty files.

    The listing stays in the JVM because PySpark's ``inputFiles`` would fetch the names one at a time.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark)


def _filter_non_final_blocks(lines: DataFrame) -> DataFrame:
    """Filter out the lines in each file's last block. Files too small to be split are pruned without being opened."""
    conf = lines.sparkSession._jconf
    metadata = F.col("_metadata")
    min_split_bytes = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    block_end = metadata["file_block_start"] + metadata["file_block_length"]
    return lines.where(metadata["file_size"] > min_split_bytes).where(
        block_end < metadata["file_size"]
    )


def _compute_block_end_states(block_stats: DataFrame) -> quoting.BlockStates:
    """Propagate the quote state and record count through each file's blocks.

    Only one small row per block in Spark's scan plan is collected to the driver.
    """
    states = {}
    for file_name, blocks in groupby(
        sorted(block_stats.collect()), lambda block: block.file_name
    ):
        quoted, record_count, states[file_name] = False, 0, []
        for block in blocks:
            quoted, record_count = (
                block.ends_quoted[quoted],
                record_count + block.records[quoted],
            )
            states[file_name].append((block.block, quoted, record_count))
    return states


def _merge_fragments(fragments: DataFrame, max_bytes: int) -> DataFrame:
    """Reassemble records that span block boundaries, checking each record's size before collecting its fragments."""
    record_size = F.sum(F.coalesce(F.length("data"), F.lit(max_bytes + 1))).over(
        Window.partitionBy("file_name", "record_no")
    )
    size_checked_df = fragments.withColumn(
        "piece",
        F.when(
            record_size <= max_bytes, F.struct("block", F.col("data").cast("string"))
        ),
    )
    sorted_texts = F.sort_array(
        F.collect_list(F.col("piece").cast("struct<block: bigint, text: string>"))
    )["text"]
    data = F.nullif(F.array_join(sorted_texts, ""), F.lit("")).cast("binary")
    return size_checked_df.groupBy("file_name", "record_no").agg(
        data.alias("data"), F.min("kind").alias("kind")
    )
