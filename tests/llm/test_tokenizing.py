"""Check that the encoder's batching and caching reduce tokenizer work without changing token IDs."""

import random
import string
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel
from tokenizers.trainers import BpeTrainer

from starmart.llm import queries, tokenizing
from starmart.llm.tokenizing import Encoder

# All words and fuzz inputs here are synthetic.
WORDS = [" " + "".join(letters) for letters in product("abcdefgh", repeat=4)]
TEXT_FRAGMENTS = [
    *string.punctuation,
    *"abstZ1é×😀字 \n\t\r\0\xa0\x85́ ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


class RecordingTokenizer:
    """Tokenizer wrapper that records the texts passed to ``encode_batch_fast``."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def __getattr__(self, name):
        return getattr(self.tokenizer, name)

    def encode_batch_fast(self, texts, **kwargs):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **kwargs)


def create_recording_encoder(spark, path) -> Encoder:
    tokenizer, *rest = Encoder.from_file(spark, path).shared.value
    return Encoder(SimpleNamespace(value=(RecordingTokenizer(tokenizer), *rest)))


def encode_and_compare(encoder: Encoder, texts: list[str | None]) -> list[str]:
    """Assert that token IDs match full-text tokenization and return the recorded tokenizer inputs."""
    recorder = encoder.shared.value[0]
    recorder.texts = []
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        recorder.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    return recorder.texts


def generate_fuzz_texts(*extra_fragments: str) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, *["ab", " ", *extra_fragments] * 8],
                k=rng.randrange(30),
            )
        )
        for _ in range(2000)
    ]


def test_uncached_words_are_batched_into_few_tokenizer_inputs(spark):
    tokenizer_inputs = encode_and_compare(
        create_recording_encoder(spark, queries.get_tokenizer_path()), ["".join(WORDS)]
    )
    assert len(tokenizer_inputs) < len(WORDS) / 20


def test_words_are_tokenized_once_regardless_of_punctuation(spark):
    texts = [separator.join(WORDS) for separator in ".,;?"]
    tokenizer_inputs = encode_and_compare(
        create_recording_encoder(spark, queries.get_tokenizer_path()), texts
    )
    assert len("".join(tokenizer_inputs)) == len("".join(WORDS) + ".,;?")


def test_full_cache_retains_frequent_word_seen_late(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 100)
    encoder = create_recording_encoder(spark, queries.get_tokenizer_path())
    encode_and_compare(encoder, [*WORDS, " often" * 5])
    assert encode_and_compare(encoder, [" often"]) == []
    assert "".join(encode_and_compare(encoder, WORDS)).count(" ") >= len(WORDS) - 100


def test_encodes_empty_texts_and_words_too_long_to_cache(spark):
    encoder = create_recording_encoder(spark, queries.get_tokenizer_path())
    for texts in [[], [None, ""], ["x" * 500, None], [""], ["x" * 500]]:
        assert encode_and_compare(encoder, texts) == [text for text in texts if text]


@pytest.mark.parametrize(
    "content, options",
    [
        ("ab.ab", {}),
        ("é", {}),
        ("ab ab", {}),
        ("ab", {"single_word": True}),
        ("[ab]", {"single_word": True}),
        ("[ab]", {"lstrip": True}),
        ("[ab]", {"rstrip": True}),
    ],
)
def test_added_tokens_match_full_text_tokenization(spark, tmp_path, content, options):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.add_tokens([AddedToken(content, **options)])
    tokenizer.save(path)
    encode_and_compare(
        create_recording_encoder(spark, path), generate_fuzz_texts(content)
    )


@pytest.mark.parametrize(
    "options",
    [
        {"initial_alphabet": []},
        {"continuing_subword_prefix": "##"},
        {"end_of_word_suffix": "</w>"},
    ],
)
def test_supports_incomplete_alphabets_and_subword_affixes(spark, tmp_path, options):
    tokenizer = Tokenizer(BPE())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    options = {"initial_alphabet": ByteLevel.alphabet(), **options}
    tokenizer.train_from_iterator(
        WORDS, BpeTrainer(vocab_size=400, show_progress=False, **options)
    )
    tokenizer.save(path)
    encode_and_compare(create_recording_encoder(spark, path), generate_fuzz_texts())
