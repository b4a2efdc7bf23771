"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrays import (
    SPACE,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
)

TOKEN_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2_000
_WORDS_PER_TEXT = 32


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer that each Python worker loads once, with a per-worker cache of encoded words."""

    shared: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load a tokenizer file and broadcast the tokenizer.

        Only the driver needs the file. Its size depends on the vocabulary, not the corpus.
        """
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(
            spark.sparkContext.broadcast(
                (tokenizer, _WordBoundaryRules(tokenizer), _WordCache())
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, equivalent to tokenizing each full text without adding special tokens."""
        tokenizer, rules, cache = self.shared.value
        data, offsets = flatten_bytes(texts)
        is_boundary = rules.safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            cache.ids_of(words, partial(_encode_words, tokenizer, rules))
        )
        return (
            ids.view(TOKEN_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_TYPE.itemsize,
        )


class _WordBoundaryRules:
    """Determines where texts can be split or concatenated without changing their token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._apart = _respects_word_boundaries(tokenizer)
        self.token_widths = _get_token_byte_lengths(tokenizer) if self._apart else None
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        # For added tokens that match only whole words, an underscore is part of the word.
        delimiters = set(string.punctuation) - {"_", *added_token_chars}
        self._ends_word = np.array([chr(byte) in delimiters for byte in range(256)])

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points over positions 0 to ``len(data)``, inclusive.

        A split is safe where a space or line feed follows a visible one- or two-byte character, or where punctuation
        follows an ASCII letter.
        """
        is_safe = np.zeros(len(data) + 1, bool)
        if self._apart:
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_visible = (prev_bytes > SPACE) & (prev_bytes < 0x7F)
            is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
            is_safe[1:-1] = is_visible & (
                (next_bytes == SPACE) | (next_bytes == ord("\n"))
            )
            lowercased = prev_bytes | 0x20
            is_safe[1:-1] |= (
                (lowercased >= ord("a"))
                & (lowercased <= ord("z"))
                & self._ends_word[next_bytes]
            )
        return is_safe


class _WordCache:
    """A least-frequently-used (LFU) cache of packed token ids for short words."""

    def __init__(self):
        self.words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def ids_of(
        self, words: pa.DictionaryArray, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each word. Each distinct uncached word is passed to ``encode`` once."""
        cache_indices = self._places(words.dictionary)
        misses = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        encoded = [
            encode(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays(
            [self._ids, *(chunk.cast(pa.large_binary()) for chunk in encoded)]
        )
        uses = np.pad(self._uses, (0, len(misses)))
        uses[cache_indices] += np.bincount(words.indices.to_numpy())
        self._keep_most_used(pa.concat_arrays([self.words, misses]), ids, uses)
        return ids.take(cache_indices).take(words.indices)

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. The hash table is built on the batch, the smaller side."""
        matches = pc.index_in(self.words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        return cache_indices

    def _keep_most_used(self, words: pa.Array, ids: pa.Array, uses: np.ndarray) -> None:
        keep_indices = np.flatnonzero(
            pc.utf8_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(keep_indices) > _REMEMBERED_WORDS:
            keep_indices = keep_indices[
                np.argsort(-uses[keep_indices], kind="stable")[
                    : _REMEMBERED_WORDS * 3 // 4
                ]
            ]
        self.words, self._ids, self._uses = (
            words.take(keep_indices),
            ids.take(keep_indices),
            uses[keep_indices],
        )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return True if no token can span a visible character and the whitespace after it."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    spans_whitespace = any(
        token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not spans_whitespace
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a byte-level tokenizer's byte length per token id, or None if its tokens may not reproduce the text."""
    model = tokenizer.model
    if (
        not isinstance(model, BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    if any(model.token_to_id(byte) is None for byte in ByteLevel.alphabet()):
        return None
    if any(
        token.lstrip or not token.content.isascii()
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    one_token_per_id = np.count_nonzero(byte_lengths) == len(vocabulary)
    return byte_lengths if one_token_per_id else None


def _encode_words(
    tokenizer: Tokenizer, rules: _WordBoundaryRules, words: pa.Array
) -> pa.Array:
    """Encode each word as a binary value of packed token ids.

    Words are concatenated where safe to reduce the tokenizer's per-text overhead.
    """
    if rules.token_widths is None:
        return to_binary_array(*_tokenize(tokenizer, words))
    data, offsets = flatten_bytes(words)
    is_text_boundary = ~rules.safe_cuts(data)[offsets]
    is_text_boundary[::_WORDS_PER_TEXT] = True
    ids, _ = _tokenize(
        tokenizer, to_binary_array(data, offsets[is_text_boundary]).view(pa.string())
    )
    return to_binary_array(
        ids, np.searchsorted(lengths_to_offsets(rules.token_widths[ids]), offsets)
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encodings = tokenizer.encode_batch_fast(
        texts.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
    )
    ids = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), lengths_to_offsets(
        list(map(len, ids))
    )
