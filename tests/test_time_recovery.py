"""Tests for recovering timestamps in alternative ISO formats. The malformed values are synthetic."""

from datetime import datetime
from starmart.operators.profiling import recover_timestamps
from starmart.plans import tables
from starmart.quality import queries
from tests import tiny
from tests.compare import collect_sorted_rows

VALID_TIMESTAMPS = {
    "2017-10-15": datetime(2017, 10, 15),
    "2017-10-15T00:30": datetime(2017, 10, 15, 0, 30),
    "2017-10-15 00:30Z": datetime(2017, 10, 15, 0, 30),
    "2017-10-15T00:30-03:00": datetime(2017, 10, 15, 0, 30),
    "2016-02-29T23:59:59.5+14:00": datetime(2016, 2, 29, 23, 59, 59, 500_000),
    "2017-01-02 03:04:05.000006": datetime(2017, 1, 2, 3, 4, 5, 6),
    "\u00a02017-01-02 03:04:05\u2003\n": datetime(2017, 1, 2, 3, 4, 5),
}
INVALID_TIMESTAMPS = [
    "",
    " ",
    "2017",
    "2017-01",
    "2017-1-2",
    "2017/01/02",
    "2017-02-29",
    "0000-01-01",
    "２０１７-01-02",
]
INVALID_TIMESTAMPS += [
    f"2017-01-02{suffix}"
    for suffix in "Z T T03 t03:04 T3:04 T24:00 T03:60 T03:04:60 T03:04.5 T03:04:05. T03:04:05.1234567 T03:04+03".split()
]


def test_recovers_valid_timestamps_and_returns_null_for_invalid(spark):
    raw_values = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None, "2017-01-02 03:04:05"]
    df = spark.createDataFrame(
        [(None, text) for text in raw_values * 2], "id string, at string"
    )
    actual = collect_sorted_rows(
        recover_timestamps(df, "id", ["at"]), "raw_text", "row_count", "recovered_at"
    )
    assert actual == [
        (text, 2, VALID_TIMESTAMPS.get(text))
        for text in sorted([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])
    ]


def test_recovery_row_counts_match_audit_invalid_counts(spark, sample_dir):
    recovery_counts_df = (
        queries.recover_timestamps(spark, sample_dir)
        .groupBy("column_name")
        .sum("row_count")
    )
    audit_df = queries.timestamp_parse_audit(spark, sample_dir).where(
        "invalid_count > 0"
    )
    assert collect_sorted_rows(recovery_counts_df) == collect_sorted_rows(
        audit_df, "column_name", "invalid_count"
    )
