"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import URL_RULES
from starmart.llm.url_examples import build_seed_examples
from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import with_clashing_columns


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(build_seed_examples(spark))


def collect_url_verdicts(spark, urls, model, rules=()):
    urls_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1)
    )
    result_df = classify_urls(
        urls_df.withColumns(
            dict.fromkeys(["host", "features", "prediction"], F.lit(1))
        ),
        model,
        rules,
    )
    assert {"features", *urls_df.columns} < set(result_df.columns)
    return [
        tuple(row)
        for row in result_df.select("url", "host", "path", "rule", "verdict").collect()
    ]


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = [
        (
            "https://A.Example.NET/en/1?x=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("https://example.net?/en/", "example.net", "", None, ALLOW),
        ("https://example.net:80/de/", "example.net:80", "/de/", None, ALLOW),
        (
            "x://example.com/de/a#b://c",
            "example.com",
            "/de/a",
            "example.com/de/",
            BLOCK,
        ),
        (
            "http://casino-bonus.example.org/fr/",
            "casino-bonus.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        ("http://É.example/\n", "É.example", "/\n", None, ALLOW),
    ]
    assert (
        collect_url_verdicts(spark, [case[0] for case in cases], model, URL_RULES)
        == cases
    )


def test_model_generalizes_to_unseen_sites(spark, model):
    blocked_sites = [
        "mega-casino-slots",
        "buy-cheap-pills",
        "popup-tracker",
        "hot-adult-videos",
        "poker-bets",
    ]
    allowed_sites = [
        "county-library",
        "evening-news",
        "physics-notes",
        "qwvzk",
        "ththnt",
    ]
    verdicts = collect_url_verdicts(
        spark,
        [f"https://{site}.example.com/es/93" for site in blocked_sites + allowed_sites],
        model,
    )
    assert [row[-1] for row in verdicts] == [BLOCK] * 5 + [ALLOW] * 5


def test_classification_handles_edge_case_urls_and_tied_rules(spark, model):
    long_url = f"https://example.com/{'é' * 200_000}/casino-bonus-slots-jackpot"
    verdicts = collect_url_verdicts(
        spark, [None, "", "example.net/", "example.net/", long_url], model, URL_RULES
    )
    assert [row[1:] for row in verdicts[:4]] == [
        ("", "", None, ALLOW)
    ] * 4 and verdicts[4][-1] == BLOCK
    tied_rules = [UrlRule(BLOCK, "b", "/ab"), UrlRule(ALLOW, "a.b", "/")]
    assert collect_url_verdicts(spark, ["x://a.b/ab"], model, tied_rules)[0][-2:] == (
        "b/ab",
        BLOCK,
    )


def test_handles_empty_input_and_no_valid_training_rows(spark, model):
    assert collect_url_verdicts(spark, [], model, URL_RULES) == []
    empty_model = train_url_model(
        spark.createDataFrame(
            [(None, True), ("x://a", None)], "url string, blocked boolean"
        )
    )
    assert collect_url_verdicts(spark, ["x://casino/"], empty_model)[0][-1] == ALLOW
