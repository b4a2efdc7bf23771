"""Tests for readers and table stores. All corrupt text and malformed files are synthetic."""

import csv
import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.cells import is_complete_record
from starmart.schema import TableSpec
from starmart.session import session_settings
from starmart.sources import scratch
from starmart.sources.catalog import scratch_catalog
from starmart.sources.csv import read_csv, read_csv_text
from starmart.sources.folders import FolderStore
from starmart.sources.quoting import find_records
from starmart.sources.records import PARSE_ERROR, read_records
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["128m", "9"], ids=["whole files", "split files"])
def any_file_size(request, spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def test_catalog_enforces_max_lengths(spark):
    with scratch_catalog(spark) as catalog:
        catalog.create(TableSpec("codes", {"code": "string"}, max_lengths={"code": 2}))
        with pytest.raises(Exception, match="length"):
            catalog.append("codes", spark.createDataFrame([("abc",)], "code string"))


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(2), label="first")
    with pytest.raises(Exception, match="halfway"):
        store.replace(
            "numbers",
            spark.range(100).where(F.assert_true(F.col("id") < 90, "halfway").isNull()),
        )
    store.draft("numbers", spark.range(5))
    assert (store.read("numbers").count(), store.label("numbers")) == (2, "first")
    assert store.superseded("numbers") == []

    old_path = store.path("numbers")
    store.replace("numbers", store.read("numbers").where("id > 0"))
    assert (store.read("numbers").count(), store.label("numbers")) == (1, None)
    assert old_path in store.superseded("numbers") and store.path(
        "numbers"
    ) not in store.superseded("numbers")


def test_label_that_breaks_commit_marker_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="marker"):
        FolderStore(spark, str(tmp_path)).replace(
            "numbers", spark.range(1), label="2019/01"
        )


def test_store_deletes_only_versions_it_wrote(spark, tmp_path):
    FolderStore(spark, str(tmp_path)).replace("numbers", spark.range(1))
    store = FolderStore(spark, str(tmp_path))
    for size in (2, 3, 4):
        store.replace("numbers", spark.range(size))
        store.discard_own_versions("numbers", spare=2)
    remaining_versions = sorted(
        path.name for path in (tmp_path / "numbers").iterdir() if path.is_dir()
    )
    assert (remaining_versions, store.read("numbers").count()) == (
        ["v000001", "v000003", "v000004"],
        4,
    )


def test_csv_exports_round_trip_and_parse_as_standard_csv(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a ,"\\\n\r\t\0#😀\ufeff', k=rng.randrange(1, 6)))
        for _ in range(2000)
    ]
    timestamp = datetime(2017, 10, 15, 0, 30)
    rows = [
        (first, timestamp, last)
        for first, last in zip(texts, ["NA", "x\r\n" * 20_000, *texts])
    ] + [(None, None, None)]
    df = spark.createDataFrame(rows, "first string, at timestamp_ntz, last string")
    exports = FolderStore(spark, str(tmp_path), "csv")
    exports.replace("notes", df)
    assert collect_sorted_rows(exports.replace("notes", df)) == collect_sorted_rows(df)

    parsed_records = []
    for part_file in Path(exports.path("notes")).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == df.columns
        parsed_records += records
    assert sorted(parsed_records) == sorted(
        [str(value or "") for value in row] for row in rows
    )


@pytest.mark.parametrize("quoted", ["3,,", '3,\n""\n,'])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_only_records_with_too_many_fields_are_flagged(
    spark, tmp_path, any_file_size, line_end, quoted
):
    path = tmp_path / "source.csv"
    path.write_bytes(
        line_end.join(
            ["\ufeffa,b", "1,x", "2", f'"{quoted}"', "", "4,x,", "5,x,y", ","]
        ).encode()
    )
    records = read_csv_text(spark, str(path))
    assert collect_sorted_rows(records.where(F.isnotnull(PARSE_ERROR)), "a") == [
        ("4",),
        ("5",),
    ]
    expected = [
        ("1", "x"),
        ("2", None),
        (quoted.replace('""', '"'), None),
        (None, None),
    ]
    assert (
        collect_sorted_rows(records.where(F.isnull(PARSE_ERROR)), "a", "b") == expected
    )
    assert tuple(records.agg(F.count("*"), F.count(PARSE_ERROR)).first()) == (6, 2)


def test_edge_case_records_parse_consistently_regardless_of_file_splits(
    spark, tmp_path, any_file_size
):
    (tmp_path / "plain.csv").write_bytes(
        b'id,a,b\n1,"x\ry",z\n2,32" tv,"two\nlines"\n   \n'
    )
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'"id",a,b\n3,"""",\r4,"a"b"c\r'))
    expected = [
        ("   ", None, None),
        ("1", "x\ry", "z"),
        ("2", '32" tv', "two\nlines"),
        ("3", '"', None),
    ]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), {})) == [
        *expected,
        ("4", 'ab"c', None),
    ]


@pytest.mark.parametrize(
    "line_end, quoting", [("\r\n", csv.QUOTE_MINIMAL), ("\r", csv.QUOTE_ALL)]
)
def test_python_csv_output_round_trips_with_small_file_splits(
    spark, tmp_path, line_end, quoting
):
    rng = random.Random(0)
    path = tmp_path / "source.csv"
    fields = [
        "".join(rng.choices('a ,""\\\n\r\0😀', k=rng.choice([0, 1, 2, 5, 5, 9, 300])))
        for _ in range(150)
    ]
    rows = list(zip(fields[::2], fields[1::2]))
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [("a", "b"), *rows]
        )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "250",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with session_settings(spark, small_split_settings):
        assert collect_sorted_rows(read_csv(spark, str(path), {}).fillna("")) == sorted(
            rows
        )


def test_is_complete_record_agrees_with_find_records(spark):
    lines = [
        "".join(line) for size in range(1, 8) for line in product('a,"', repeat=size)
    ]
    lines += ['"a""b",' * 50_000 + end for end in ("", '"')]
    cases = [
        (
            line,
            find_records(np.frombuffer(f"{line}\n".encode(), np.uint8), False)[2]
            is None,
        )
        for line in lines
    ]
    cases_df = spark.createDataFrame(cases, "line string, whole boolean").coalesce(1)
    assert cases_df.where(is_complete_record("line") != F.col("whole")).collect() == []


def test_single_line_records_are_read_without_python_udfs(
    spark, tmp_path, any_file_size, final_plan
):
    (tmp_path / "one.csv").write_bytes(
        '\ufeffid,note\r\n1,"a, ""b"""\r\n\r\n2,32" tv\r   \n3,é'.encode()
    )
    (tmp_path / "two.csv").write_bytes(b"\nid,note\n4,\n")
    records = read_csv(spark, str(tmp_path), {})
    assert collect_sorted_rows(records) == [
        ("   ", None),
        ("1", 'a, "b"'),
        ("2", '32" tv'),
        ("3", "é"),
        ("4", None),
    ]
    assert "Arrow" not in final_plan(records)


@pytest.mark.parametrize(
    "second_part, expected",
    [
        ("a,b\n1,2\na,b\n", [("1", False), ("a", False)]),
        ('"a",b\n1,2\n', [("1", False)]),
        ("b,a\na,b\n", [("a", False), ("b", True)]),
        ("\n" * 30 + "b,a\n1,2\n", [("1", False), ("b", True)]),
    ],
)
def test_only_the_first_record_is_a_header(
    spark, tmp_path, any_file_size, monkeypatch, second_part, expected
):
    # File listing order is nondeterministic, so stub the header of the first part file.
    monkeypatch.setattr("starmart.sources.csv.first_bytes", lambda lines: b"a,b\n")
    (tmp_path / "two.csv").write_text(second_part)
    assert (
        collect_sorted_rows(
            read_csv_text(spark, str(tmp_path)).select("a", F.isnotnull(PARSE_ERROR))
        )
        == expected
    )


def test_unclosed_quotes_are_flagged_without_buffering_oversized_records(
    spark, tmp_path, any_file_size, monkeypatch
):
    monkeypatch.setattr("starmart.sources.records.MAX_RECORD_BYTES", 20)
    (tmp_path / "source.csv").write_text(
        'a\n"open\n' + "swallowed\n" * 4 + '32"\nfine\n"open\nagain'
    )
    assert collect_sorted_rows(
        read_csv_text(spark, str(tmp_path)).select(
            F.length("a") < 20, F.substring(PARSE_ERROR, 1, 18)
        )
    ) == [
        (True, "a quote that is ne"),
        (True, None),
        (None, "more than 20 bytes"),
    ]


def test_source_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "source.csv"
    path.write_text('\ufeffUnit Price,ZIP\n1.5,01001\nNA," N/A"\n', "utf-8")
    df = read_csv(spark, str(path), {"zip": "string", "unit_price": "decimal(14,2)"})
    assert collect_sorted_rows(df, "zip", "unit_price") == [
        (" N/A", None),
        ("01001", Decimal("1.50")),
    ]


@pytest.mark.parametrize(
    "record, complaint",
    [
        ("many,1.500", "count must be int"),
        ("1,1.005", "price must be decimal"),
        ("1,1,x,y", "more fields"),
        ("1,1,são", "not UTF-8"),
    ],
)
def test_malformed_records_fail_the_read(spark, tmp_path, record, complaint):
    path = tmp_path / "source.csv"
    path.write_text(f"count,price,name\n{record}\n", "latin-1")
    with pytest.raises(Exception, match=f"source.csv.*{complaint}"):
        read_csv(spark, str(path), {"count": "int", "price": "decimal(14,2)"}).collect()


def test_part_files_with_mismatched_headers_are_rejected(
    spark, tmp_path, any_file_size
):
    (tmp_path / "one.csv").write_text('a,b\n1,"2\n"\n')
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), {}).collect()


def test_records_are_reassembled_across_file_splits(spark, tmp_path):
    endings = [
        '"one\n""two""\r\n\nthree","and\nfour"',
        '12" pipe,',
        '32",black',
        'x,"\n"',
        '"a,\nb,",y',
        '"p",q',
    ]
    notes = [
        f"{line},{ending}"
        for line, ending in enumerate(random.Random(0).choices(endings, k=200))
    ]
    files = {"notes é+1%.csv": ["id,a,b", *notes], "void.csv": []}
    folder = tmp_path / "landing zone"
    (folder / "year=2017").mkdir(parents=True)
    for name, records in {
        **files,
        "year=2017/old.csv": ["a"],
        "notes.csv.bak": ["a"],
    }.items():
        (folder / name).write_bytes("\r\n".join(records).encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = collect_sorted_rows(read_records(spark, str(folder)).drop(PARSE_ERROR))
    assert [(name, text) for name, _, text in actual] == [
        (name, text) for name in files for text in ["", *files[name]]
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or scratch.tempfile.gettempdir()
    )
    assert scratch.new_scratch_path(spark, "trial").startswith(checkpoint_dir)


def test_replace_checkpoint_deletes_previous_checkpoint_but_not_source(spark, tmp_path):
    source_df = FolderStore(spark, str(tmp_path)).replace("numbers", spark.range(3))
    first = scratch.replace_checkpoint(source_df, source_df.where("id > 0"))
    [checkpoint_file, *_] = first.inputFiles()
    second = scratch.replace_checkpoint(first, first.where("id > 1"))
    assert (source_df.count(), second.count()) == (3, 1) and not Path(
        checkpoint_file.removeprefix("file://")
    ).exists()


def test_scratch_path_requires_checkpoint_dir_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "trial")
