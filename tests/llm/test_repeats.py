"""Test suffix arrays against naive sorting, and substring deduplication against a sliding-window reference."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from starmart.llm import queries, repeats
from starmart.llm.arrays import flatten_bytes
from starmart.llm.repeats import remove_repeats
from starmart.llm.suffix_array import build_suffix_arrays
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text


def find_repeats_reference(rows, min_length=100):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if data[pos : pos + min_length] in seen:
                duplicate_mask[pos : pos + min_length] = b"\1" * min_length
            seen.add(data[pos : pos + min_length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return result


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(0)
    texts = [
        bytes(rng.choices(range(alphabet_size), k=rng.randrange(70)))
        for alphabet_size in [1, 2, 3, 256] * 200
    ]
    texts += [b"", b"graindraining", b"ab" * 200, b"abaab" * 50 + b"\xff\0"]
    data, offsets = flatten_bytes(pa.array(texts))
    suffix_arrays = (
        sorted(range(len(text)), key=lambda pos: text[pos:]) for text in texts
    )
    assert build_suffix_arrays(data, offsets).tolist() == [
        start + pos
        for start, suffix_array in zip(offsets, suffix_arrays)
        for pos in suffix_array
    ]


@pytest.mark.parametrize("length, bucket_bytes", [(1, 2048), (16, 60), (100, 500)])
def test_overlapping_periodic_and_frequent_passages(spark, length, bucket_bytes):
    rng = random.Random(length)
    shared_text = generate_text(0, 60)

    def generate_fragment():
        excerpt = shared_text[rng.randrange(150) :][: rng.randrange(250)]
        noise = "".join(rng.choices("ab", k=rng.randrange(90)))
        periodic = rng.choice(["a", "ab", "é😀c", shared_text[:41]]) * rng.randrange(60)
        return rng.choice([excerpt, excerpt, noise, periodic])

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(doc_id % 6)))
        for doc_id in rng.sample(range(-99, 999), 150)
    ]
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, rows), length, bucket_bytes)
    ) == find_repeats_reference(rows, length)


def test_skips_suffix_sort_for_passages_sharing_only_a_short_phrase(spark, monkeypatch):
    """The texts are synthetic strings of random letters."""
    rng = random.Random(2)
    first_occurrences = repeats._first_occurrences
    sorted_bytes = spark.sparkContext.accumulator(0)

    def generate_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    def count_and_sort(min_length, passages):
        sorted_bytes.add(len(flatten_bytes(passages["data"])[0]))
        return first_occurrences(min_length, passages)

    shared_phrases = [generate_letters(70) for _ in range(50)] + [generate_letters(100)]
    rows = list(
        enumerate(
            generate_letters(80) + phrase + generate_letters(80)
            for phrase in shared_phrases * 2
        )
    )
    monkeypatch.setattr(repeats, "_first_occurrences", count_and_sort)
    assert collect_sorted_rows(
        remove_repeats(create_documents_df(spark, rows))
    ) == find_repeats_reference(rows)
    assert 200 <= sorted_bytes.value < 1500


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    window = "".join(map(str, range(10, 60)))
    texts = [
        None,
        "",
        window[:50],
        window[50:],
        window,
        window[1:],
        window,
        "z" * 101,
        long_text + long_text[:500],
    ]
    rows = list(enumerate(texts))
    result_df = remove_repeats(
        create_documents_df(spark, [*rows, rows[4], (6, "later"), (None, window)])
    )
    assert collect_sorted_rows(result_df) == find_repeats_reference(rows)


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = find_repeats_reference(
        collect_sorted_rows(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in expected
    ]
