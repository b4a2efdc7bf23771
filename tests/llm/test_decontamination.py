"""Test pigeonhole matching against the full edit distance matrix. Benchmark items and their edits are synthetic."""

import random
import re

import numpy as np
import pytest

from starmart.llm.decontamination import (
    find_closest_substring,
    drop_contaminated,
    find_contamination,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns


def create_benchmark_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string").coalesce(1)
    )


def compute_edit_distance_row(pattern, text, free_start=True):
    """Return the last row of the edit distance matrix: the distance to a substring ending at each position."""
    code_points = np.array([*map(ord, text)], int)
    positions = np.arange(len(text) + 1)
    row = positions * (not free_start)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abé", k=rng.randrange(1, 150))) for _ in range(2)
        )
        distance, start, end = find_closest_substring(pattern, text)
        assert (
            distance
            == compute_edit_distance_row(pattern, text).min()
            == compute_edit_distance_row(pattern, text[start:end], False)[-1]
        )


@pytest.mark.parametrize(
    "error_rate, block_chars", [(0.0, 10**6), (0.1, 400), (0.25, 10**6)]
)
def test_finds_exactly_the_items_within_max_edit_distance(
    spark, error_rate, block_chars
):
    rng = random.Random(1)
    items = [generate_text(100 + i, 5 + 6 * i) for i in range(6)]
    texts = []
    for i in range(120):
        item = items[i % 6]
        edited_item = apply_random_edits(
            item, rng.randrange(2 + int(1.6 * error_rate * len(item))), rng
        )
        texts.append(
            generate_text(i, i % 4 * 9) + edited_item + generate_text(-i, i % 5 * 3)
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := compute_edit_distance_row(item, re.sub(" +", " ", text)).min())
        <= int(error_rate * len(item) + 1e-9)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    matches = find_contamination(
        docs,
        create_benchmark_df(spark, enumerate(items)),
        error_rate,
        block_chars=block_chars,
    )
    assert (
        collect_sorted_rows(matches, "doc_id", "item_id", "distance") == expected
        and 30 < len(expected) < 120
    )


def test_edge_case_rows(spark):
    item = generate_text(1, 20)
    long_item = generate_text(2, 1500)
    reformatted_item = item.upper().replace(" ", "!!\n")
    long_text = f"{generate_text(3, 150_000)} 😀 {reformatted_item} {item}"
    contaminated = [
        (1, long_text),
        (2, item),
        (2, item),
        (None, item),
        (3, apply_random_edits(long_item, 5, random.Random(0))),
    ]
    clean = [
        (2, "other"),
        (4, None),
        (5, ""),
        (6, item[:60]),
        (7, item[60:]),
        (8, "ba de"),
        (None, "other"),
    ]
    docs = create_documents_df(spark, contaminated + clean)
    items = create_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, long_item),
            (2, None),
            (3, ""),
            (4, "?!"),
            (5, "ba de"),
        ],
    )
    matches = find_contamination(docs, items)
    assert collect_sorted_rows(matches, "doc_id", "item_id") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, None),
        (None, 1),
    ]
    [(start, end)] = collect_sorted_rows(matches.where("doc_id = 1"), "start", "end")
    assert long_text[start:end] == reformatted_item
    decontaminated_df = drop_contaminated(docs, matches)
    assert (
        decontaminated_df.columns == docs.columns
        and collect_sorted_rows(decontaminated_df, "doc_id", "text") == clean
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, rows)
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    ).isEmpty()
