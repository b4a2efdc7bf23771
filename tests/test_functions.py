"""Check column expressions against their Python equivalents. The fuzz inputs are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.functions import cells, geo, text, times
from starmart.session import session_settings


def evaluate(spark, values, *expressions, kind="string"):
    """Load ``values`` into a ``value`` column of type ``kind``, evaluate the expressions and collect the results."""
    rows = (
        spark.createDataFrame([(value,) for value in values], f"value {kind}")
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(expressions) == 1 else tuple(row) for row in rows]


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(params=["en", "tr"])
def any_locale(request, spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag(request.param))
    yield
    locale_class.setDefault(original_locale)


def test_text_functions_match_python(spark, any_locale):
    values = generate_random_texts(
        "abZiI éÃçßªﬁǆİŉ中д😀'-_2$\\\u0303\t\n\xa0\u2003\x1c\x85\u200b"
    )
    transforms = [text.strip_text, text.title_text, text.upper_text, text.lower_text]
    expected = [
        (stripped, stripped.title(), stripped.upper(), stripped.lower())
        for stripped in map(str.strip, values)
    ]
    assert evaluate(
        spark, [*values, None], *(transform("value") for transform in transforms)
    ) == [*expected, (None,) * 4]


def test_title_case_of_plain_words_matches_python(spark, any_locale):
    values = generate_random_texts("abZiIé  ")
    assert evaluate(spark, values, text.title_text("value")) == [
        value.strip().title() for value in values
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_exact_format(spark, ansi):
    valid = [
        "2017-10-15 00:30:00",
        "2016-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "2017-02-29 10:00:00",
        "2017-01-01 24:00:00",
        "2017-01-01 10:00:60",
        "2017-1-1 1:00:00",
        "2017-01-01",
    ]
    invalid += [
        "2017-01-01T10:00:00",
        "2017-01-01 10:00:00Z",
        "2017-01-01 10:00:00\n",
        " 2017-01-01 10:00:00",
        "",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, valid + invalid, times.parse_timestamp("value"))
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_parses_non_default_timestamp_formats(spark):
    values = ["15/10/2017 00:30", "2017-10-15", "31/02/2017 00:30"]
    expressions = [
        times.parse_timestamp("value", "dd/MM/yyyy HH:mm"),
        times.parse_timestamp("value", None),
    ]
    expected = [
        (datetime(2017, 10, 15, 0, 30), None),
        (None, datetime(2017, 10, 15)),
        (None, None),
    ]
    assert evaluate(spark, values, *expressions) == expected


def test_timestamp_arithmetic_ignores_dst_transitions(spark):
    start = times.timestamp_literal(datetime(2017, 10, 15, 0, 30, 1))
    values = [
        datetime(2017, 10, 15, 0, 30, 0, 500_000),
        datetime(2017, 10, 15, 2, 30, 1),
    ]
    expressions = times.truncate_to_hour("value"), times.seconds_between(start, "value")
    actual = evaluate(spark, values, *expressions, kind=times.TIMESTAMP)
    assert actual == [
        (datetime(2017, 10, 15, 0), -1),
        (datetime(2017, 10, 15, 2), 7200),
    ]


def test_calendar_attributes_match_python(spark):
    days = [date(2016, 12, 20) + timedelta(offset) for offset in range(760)]
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.day,
            day.month,
            f"{day:%B}",
            (day.month + 2) // 3,
            day.year,
        )
        + (day.isocalendar().week, day.isoweekday(), f"{day:%A}", day.isoweekday() > 5)
        for day in days
    ]
    assert (
        evaluate(spark, days, *times.calendar_attributes("value").values(), kind="date")
        == expected
    )


def test_day_name_is_correct_for_date_skipped_by_session_time_zone(spark):
    day_name = times.calendar_attributes("value")["day_of_week_name"]
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert evaluate(spark, [date(2011, 12, 30)], day_name, kind="date") == [
            "Friday"
        ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_record_round_trips_python_csv_output(spark, quoting):
    texts = generate_random_texts('a ,"\\\n\r😀', 900)
    rows = [texts[i : i + 1 + i % 4] for i in range(len(texts))] + [
        ['x"' * 100_000, "long"]
    ]
    records = []
    for row in rows:
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    assert evaluate(spark, records, cells.split_record("value")) == rows


def test_split_record_preserves_quote_in_unquoted_field(spark):
    assert evaluate(spark, ['12" pipe,b'], cells.split_record("value")) == [
        ['12" pipe', "b"]
    ]


def test_missing_value_markers_require_exact_match(spark):
    values = ["NA", "#N/A N/A", "", None, " NA", "na"]
    assert evaluate(spark, values, cells.missing_to_null("value")) == [
        None,
        None,
        None,
        None,
        " NA",
        "na",
    ]


def test_great_circle_distance(spark):
    equator_distance = geo.great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), "value")
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    actual = evaluate(spark, [0.0, 90.0, 180.0, None], equator_distance, kind="double")
    assert actual == [
        0,
        pytest.approx(half_circumference / 2),
        pytest.approx(half_circumference),
        None,
    ]
