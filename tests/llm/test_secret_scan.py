"""Check secret scanner findings against Python's regular expressions. All credentials here are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.secret_scan import BASE_RULES, CachedSecretScanner, SecretRule, redact
from starmart.sources.folders import FolderStore
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture
def tables(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


def base_spans(text):
    spans = [
        ("assign", *match.span())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_counts_and_digests_of_overlapping_matches(spark, tmp_path):
    fragments = [
        "token=",
        "ToKen",
        "API_KEY' : \"",
        "ſecret=",
        "=",
        ": ",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["abc", "AKIA", "X1" * 4, "0f" * 6]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(400)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in base_spans(text)
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert (
        collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))) == expected
    )


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tables):
    schema = "path string, revision int, text string"
    history = [
        ("a", 1, "token=abcdef"),
        ("a", 2, "pin 1234"),
        ("copy of a", 1, "token=abcdef"),
    ]
    CachedSecretScanner(tables, BASE_RULES).scan(spark.createDataFrame(history, schema))

    versions_df = spark.createDataFrame(
        [*history, ("a", 3, "token=abcdef"), ("b", 1, "pin 12")], schema
    ).coalesce(1)
    scanner = CachedSecretScanner(tables, [*BASE_RULES, SecretRule("pin", r"pin \d+")])
    pending_df = scanner.unseen(versions_df).select("text", F.size("rule_versions"))
    assert collect_sorted_rows(pending_df) == [
        ("pin 12", 4),
        ("pin 1234", 1),
        ("token=abcdef", 1),
    ]
    kinds = [
        kind
        for *_, [kind] in collect_sorted_rows(
            scanner.scan(versions_df), "path", "revision", "secrets.kind"
        )
    ]
    assert (
        kinds == ["assign", "pin", "assign", "pin", "assign"]
        and scanner.unseen(versions_df).isEmpty()
    )

    strict_scan_df = CachedSecretScanner(
        tables, [SecretRule("pin", r"pin (\d+)", group=1, min_length=4)]
    ).scan(versions_df)
    assert collect_sorted_rows(
        strict_scan_df.select("path", "revision", F.inline("secrets"))
    ) == [("a", 2, "pin", 0, 8)]


def test_scan_and_redact_handle_edge_cases(spark, tables):
    private_key = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, f"\ufeff😀 secret={'ab' * 20} é", "\ufeff😀 * é"),
        (4, "token=abcdef é " * 30_000, "* é " * 30_000),
        *[
            (
                5,
                f"{private_key} ftp://me:madeup@example.org eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
                "* ftp://*@example.org *",
            )
        ]
        * 2,
        (None, f"{'f' * 24}AKIA{'Z' * 16}", "*"),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases]).withColumn(
        "secrets", F.lit(0)
    )
    scanned_df = CachedSecretScanner(tables).scan(docs_df)
    assert (
        collect_sorted_rows(
            scanned_df.select(
                "doc_id", "text", redact(F.col("text"), F.col("secrets"), "*")
            )
        )
        == cases
    )
    assert set(scanned_df.columns) == set(docs_df.columns)


def test_malformed_utf8_does_not_shift_mask_or_truncate_text(spark, tables):
    # Synthetic invalid UTF-8: lead bytes without continuation bytes, and an encoded surrogate.
    rows = [
        (prefix + b" token=abcdef the end",)
        for prefix in (b"\xf0a \xe9b", b"\xed\xa0\x80")
    ]
    docs_df = (
        spark.createDataFrame(rows, "text binary")
        .coalesce(1)
        .select(F.col("text").cast("string"))
    )
    redacted_df = (
        CachedSecretScanner(tables)
        .scan(docs_df)
        .select(redact(F.col("text"), F.col("secrets"), "*").alias("text"))
    )
    assert set(collect_sorted_rows(redacted_df)) == {
        (data.decode(errors="replace").replace("token=abcdef", "*"),)
        for (data,) in rows
    }


def test_scan_handles_empty_input(spark, tables):
    assert (
        CachedSecretScanner(tables).scan(create_documents_df(spark, [])).collect() == []
    )
