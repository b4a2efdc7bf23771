"""Test best-fit packing against a linear search, and packed sequences against the reference tokenizer's ids."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from starmart.llm.tokenizing import Encoder
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_places_each_chunk_in_best_fit_sequence(window):
    rng = random.Random(window)
    packer = BestFitPacker(window)
    used_tokens = defaultdict(int)
    for length in rng.choices(range(1, window + 1), k=600):
        expected_offset = max(
            (tokens for tokens in used_tokens.values() if tokens + length <= window),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == used_tokens[sequence_id] == expected_offset
        used_tokens[sequence_id] += length
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(window + 1)


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(spark, file):
    fragments = [
        *"ab1.'é😀字 \n\t\r\0\xa0\x85\u2003",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    path = queries.get_tokenizer_path().replace(queries.TOKENIZER_FILE, file)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encoder = Encoder.from_file(spark, path)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 30_000)),
        (4, " a" * 63),
        (5, " a" * 64),
        (None, "no id"),
    ]
    rows += [(6, generate_text(6, 30))] * 2 + [
        (10 + i, generate_text(i, i % 25)) for i in range(200)
    ]
    chunks = tokenize_and_chunk(
        create_documents_df(spark, rows), queries.get_tokenizer_path(), 64, end_id=0
    )
    packed_df = pack_chunks(
        chunks.withColumn("offset", chunks["start"]), 64, pieces_per_shard=500
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }

    actual, lengths = [], defaultdict(list)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == sum(lengths[chunk.sequence_id])
        lengths[chunk.sequence_id].append(chunk.length)
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids.tolist()))
    tokenized_docs = [(doc_id, ids_of(text).tolist()) for doc_id, text in rows]
    expected = [
        (doc_id, pos, len(ids), ids[pos : pos + 64])
        for doc_id, ids in tokenized_docs
        for pos in range(0, len(ids), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, "<u4")[sequence.length :].tolist()
        assert padding == (
            [] if sequence.length.bit_count() == 1 else [7] * (64 - sequence.length)
        )


def test_empty_table(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                create_documents_df(spark, []), queries.get_tokenizer_path(), 64, 0
            ),
            64,
        ).collect()
        == []
    )


def test_sample_documents_need_little_padding(spark, sample_dir, ids_of):
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids = {doc_id: ids_of(text) for doc_id, text in texts}
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        chunk.ids_crc32 == zlib.crc32(ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    total_tokens = sum(chunk.length for chunk in chunks)
    assert (
        total_tokens
        == sum(map(len, ids.values()))
        > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})
    )
