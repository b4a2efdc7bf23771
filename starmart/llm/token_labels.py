"""Weak supervision: token-level labels derived from document-level labels.

Annotators label whole documents, but a span tagger trains on tokens. *Cues* are words and stems that occur in toxic
documents far more often than expected by chance. A token is labelled toxic if it matches a cue and its document is toxic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import mix_hash, offsets_to_segment_ids, concat_ranges
from starmart.llm.crf import Tokens
from starmart.llm.frames import map_batches
from starmart.llm.shingles import build_shingle_sets
from starmart.operators.ordering import get_top_n_per_group

_MAX_CANDIDATES = 20_000
_SNIPPET_TOKENS = 8
_MINHASH_KEYS = ("first_key", "second_key", "third_key")
# Thresholds for a cue: the minimum log-likelihood ratio and the minimum ratio of toxic to clean votes.
_EVIDENCE, _ODDS = 10.0, 3.0
# The cap on a document's votes per stem, and the token count above which its votes are down-weighted.
_MAX_VOTES, _SHORT_TEXT = 3, 300


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates from a sample of ``text`` and ``toxic``, keeping one row per label and MinHash key.

    Without this, every word of a heavily duplicated text would become a cue.
    """

    def add_minhash_keys(batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(batch["text"], width=5)
        columns = {"text": batch["text"], "toxic": batch["toxic"]}
        for key in _MINHASH_KEYS:
            shingles, columns[key] = mix_hash(shingles), np.full(
                len(batch), np.iinfo(np.int64).max
            )
            np.minimum.at(
                columns[key], offsets_to_segment_ids(offsets), shingles.view(np.int64)
            )
        return columns

    keyed_sample = map_batches(
        sample,
        add_minhash_keys,
        "text string, toxic boolean" + "".join(f", {k} bigint" for k in _MINHASH_KEYS),
    )
    for key in _MINHASH_KEYS:
        keyed_sample = get_top_n_per_group(
            keyed_sample, [key, "toxic"], [F.xxhash64("text")], 1, "place"
        )
    return keyed_sample.select("text", "toxic")


def find_cues(sample: DataFrame, clean_weight: float) -> np.ndarray:
    """Return cue hashes from a bounded sample of ``text`` and ``toxic``, weighting clean rows by ``clean_weight``.

    Each iteration excludes the toxic documents that already contain a cue. This lowers the toxic base rate, so a word
    that occurs in only a few of the remaining documents, as in a language with few labels, can become significant.
    A cue must be supported by at least two documents.
    """

    def compute_votes(df: DataFrame) -> DataFrame:
        with_doc_ids = df.withColumn("doc", F.xxhash64("text"))
        return map_batches(
            with_doc_ids,
            _compute_stem_votes,
            "stem bigint, doc bigint, toxic boolean, votes double",
        )

    def sum_by_label(votes: Column) -> list[Column]:
        conditions = {"support": F.col("toxic"), "against": ~F.col("toxic")}
        return [
            F.coalesce(F.sum(F.when(condition, votes)), F.lit(0)).alias(name)
            for name, condition in conditions.items()
        ]

    toxic_total, clean_total = sample.agg(*sum_by_label(F.lit(1))).first()
    min_support = F.greatest(_ODDS * clean_weight * F.col("against"), F.lit(2))
    candidates = (
        compute_votes(sample)
        .groupBy("stem")
        .agg(*sum_by_label(F.col("votes")))
        .withColumn("needed", min_support)
    )
    candidates = (
        candidates.where("support >= needed")
        .orderBy(F.desc("support"), "stem")
        .limit(_MAX_CANDIDATES)
    )
    occurrences = compute_votes(sample.where("toxic")).join(
        F.broadcast(candidates), "stem"
    )
    occurrences = occurrences.select(
        "stem", "doc", "votes", "against", "needed"
    ).toArrow()
    stems, doc_ids, votes, clean_votes, min_support = map(
        np.asarray, occurrences.columns
    )

    stem_ids = np.unique(stems, return_inverse=True)[1]
    is_cue = np.zeros(len(stems), bool)
    while True:
        covered_docs = np.unique(doc_ids[is_cue])
        is_uncovered = ~np.isin(doc_ids, covered_docs)
        doc_counts, support = (
            np.bincount(stem_ids, weights)[stem_ids]
            for weights in (is_uncovered, is_uncovered * votes)
        )
        llr = _log_likelihood_ratio(
            support, clean_votes, toxic_total - len(covered_docs), clean_total
        )
        is_new_cue = (doc_counts > 1) & (support >= min_support) & (llr >= _EVIDENCE)
        if not is_new_cue.any():
            return np.unique(stems[is_cue]).view(np.uint64)
        is_cue |= is_new_cue


def build_labelled_snippets(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    """Split documents into snippets, each with its ``text``, per-token ``tags``, a ``cue`` presence flag and ``fold``."""

    def split_into_snippets(batch: pa.RecordBatch) -> dict:
        tokens = Tokens(batch["text"])
        joined_text = "".join(batch["text"].to_pylist())
        has_cue = np.isin(tokens.stems(), cues).any(axis=0)
        tags = has_cue & batch["toxic"].to_numpy(zero_copy_only=False)[tokens.owners]
        snippet_starts = np.flatnonzero(
            concat_ranges(0, np.diff(tokens.bounds)) % _SNIPPET_TOKENS == 0
        )
        offsets = np.append(snippet_starts, len(tags))
        return {
            "text": [
                joined_text[start:end]
                for start, end in zip(
                    tokens.starts[snippet_starts], tokens.ends[offsets[1:] - 1]
                )
            ],
            "tags": pa.ListArray.from_arrays(offsets, tags),
            "cue": np.logical_or.reduceat(has_cue, snippet_starts),
            "fold": batch["fold"].take(tokens.owners[snippet_starts]),
        }

    return map_batches(
        sample,
        split_into_snippets,
        "text string, tags array<boolean>, cue boolean, fold bigint",
    )


def _compute_stem_votes(batch: pa.RecordBatch) -> dict:
    """Compute each document's votes per stem.

    Every distinct word votes for its stems, so a stem shared by rare words can be detected from few documents. Long
    texts are down-weighted because they contain many words by chance.
    """
    tokens = Tokens(batch["text"])
    stems = tokens.stems()
    doc_indices = tokens.owners.astype(np.uint64)
    _, word_indices = np.unique(mix_hash(stems[0]) + doc_indices, return_index=True)
    stems, doc_indices = stems[:, word_indices].ravel(), np.tile(
        doc_indices[word_indices], len(stems)
    )
    _, stem_indices, word_counts = np.unique(
        mix_hash(stems) + doc_indices, return_index=True, return_counts=True
    )
    row_indices = doc_indices[stem_indices]
    votes = np.minimum(
        word_counts * np.minimum(_SHORT_TEXT / np.diff(tokens.bounds)[row_indices], 1),
        _MAX_VOTES,
    )
    doc_columns = {name: batch[name].take(row_indices) for name in ("doc", "toxic")}
    return {"stem": stems[stem_indices].view(np.int64), **doc_columns, "votes": votes}


def _log_likelihood_ratio(
    toxic_votes: np.ndarray, clean_votes: np.ndarray, toxic_total: int, clean_total: int
) -> np.ndarray:
    """Return the log-likelihood ratio of each stem's toxic document rate against the overall rate."""
    rate = (toxic_votes + clean_votes + 1e-9) / (toxic_total + clean_total + 1)
    class_counts = (toxic_votes, toxic_total), (clean_votes, clean_total)
    return sum(
        observed * np.log(np.maximum(observed, 1) / (rate * (total + 0.5)))
        for observed, total in class_counts
    )
