"""Toxic span detection and document scoring using token marginals from a conditional random field (CRF).

The model is trained on a bounded sample. Scoring processes each text in full, in a single pass with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import find_runs
from starmart.llm.crf import Tagger, Tokens, fit_tagger
from starmart.llm.fitting import fit_logistic, linear_scores, sigmoid
from starmart.llm.frames import (
    hash_sample,
    apply_batch_udf,
    repartition_by_key,
    store,
    sanitize_text,
)
from starmart.llm.token_labels import (
    find_cues,
    build_labelled_snippets,
    deduplicate_sample,
)
from starmart.operators.columns import union_all

_NUM_FOLDS = 2
_RESULT_TYPE = "struct<score: double, mass: double, tokens: bigint, spans: array<struct<start: bigint, end: bigint>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A token tagger with calibration weights that map a document's toxic mass and length to log odds.

    The mass is the sum of squared marginals. Squaring preserves high-confidence tokens while keeping low background
    probabilities from accumulating over a long text.
    """

    tagger: Tagger
    calibration: tuple[float, float, float] = (3.0, 0.0, 1.5)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the ``toxicity`` struct for each text. A span is a run of tokens with marginals of at least 0.5."""
        tokens = Tokens(texts)
        marginals = self.tagger.marginals(tokens)
        mass = np.bincount(tokens.owners, marginals**2, len(texts)).astype(float)
        lengths = np.diff(tokens.bounds)
        scores = sigmoid(
            linear_scores(_document_features(mass, lengths), np.array(self.calibration))
        )
        run_starts, run_ends, bounds = find_runs(marginals >= 0.5, tokens.bounds)
        text_starts = tokens.text_bounds[tokens.owners[run_starts]]
        offsets = [
            tokens.starts[run_starts] - text_starts,
            tokens.ends[run_ends - 1] - text_starts,
        ]
        spans = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(offsets, ["start", "end"])
        )
        return pa.StructArray.from_arrays(
            [scores, mass, lengths, spans], ["score", "mass", "tokens", "spans"]
        )


def train_on_tokens(snippets: DataFrame, max_snippets: int = 30_000) -> ToxicityModel:
    """Train on at most ``max_snippets`` snippets with columns ``text`` and ``tags`` (one boolean per token).

    A token is a run of letters and digits. Rows with a null in either column are ignored. If no token is tagged, the
    model flags nothing as toxic.
    """
    sample = hash_sample(
        snippets.select("text", "tags").dropna(), max_snippets, "text", "tags"
    ).toArrow()
    tags = (
        sample["tags"]
        .combine_chunks()
        .flatten()
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return ToxicityModel(fit_tagger(sample["text"].combine_chunks(), tags))


def train_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_snippets: int = 30_000,
) -> ToxicityModel:
    """Train on the ``text`` of at most ``max_documents`` documents, half per ``toxic`` class (0 or 1) in ``labels``.

    The tables are joined on ``doc_id``. Null ids and labels are ignored, conflicting labels resolve to toxic, and
    duplicates count once. Without enough examples of both classes, the model flags nothing as toxic.
    """
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labels = store(labels.agg(F.max("toxic").cast("boolean").alias("toxic")))
    sampled_labels = _balanced_sample(labels, "toxic", max_documents, "doc_id")
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    sample = store(
        repartition_by_key(deduplicate_sample(texts.drop("doc_id")), "text").withColumn(
            "fold", fold
        )
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    clean_scale, toxic_scale = (
        max(1.0, 2 * class_counts.get(label, 0) / max_documents)
        for label in (False, True)
    )
    clean_weight = clean_scale / toxic_scale

    snippets = store(build_labelled_snippets(sample, find_cues(sample, clean_weight)))
    snippets = store(
        _balanced_sample(snippets, "cue", max_snippets, "text", "tags", "fold")
    )
    *slopes, intercept = _calibrate(sample, snippets, max_snippets)
    return ToxicityModel(
        train_on_tokens(snippets, max_snippets).tagger,
        (*slopes, intercept - math.log(clean_weight)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct: ``score`` (0 to 1), toxic ``mass``, number of ``tokens`` and toxic ``spans``.

    Spans hold ``start`` and ``end`` code point offsets, end exclusive. Texts are never truncated; null and empty texts
    have no spans and are scored with zero mass. Identical texts get identical results. Other columns pass through
    unchanged, but an existing ``toxicity`` is replaced. Duplicate rows are kept, and empty input gives empty output.
    """
    return docs.withColumn(
        "toxicity",
        apply_batch_udf(
            docs.sparkSession, sanitize_text(), lambda: model.assess, _RESULT_TYPE
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.where(
        apply_batch_udf(
            docs.sparkSession, sanitize_text(), lambda: model.assess, _RESULT_TYPE
        )["score"]
        < threshold
    )


def _calibrate(sample: DataFrame, snippets: DataFrame, max_snippets: int) -> np.ndarray:
    """Fit the document-level calibration weights on out-of-fold toxic masses.

    A tagger memorises the benign uses of cues in its training data, so in-sample predictions would be overoptimistic.
    """

    def score_held_out_fold(fold: int) -> DataFrame:
        model = train_on_tokens(snippets.where(F.col("fold") != fold), max_snippets)
        return score_toxicity(sample.where(F.col("fold") == fold), model)

    scored = union_all(map(score_held_out_fold, range(_NUM_FOLDS)))
    scored = scored.select(
        "toxicity.mass", "toxicity.tokens", F.col("toxic").cast("double")
    ).toArrow()
    mass, lengths, labels = map(np.asarray, scored.sort_by("mass").columns)
    return fit_logistic(
        _document_features(mass, lengths),
        labels,
        1.0,
        np.array(ToxicityModel.calibration),
    )


def _balanced_sample(
    df: DataFrame, label_col: str, max_rows: int, *keys: str
) -> DataFrame:
    """Sample up to half of ``max_rows`` rows for each value of the boolean column ``label_col``."""
    positives, negatives = (
        hash_sample(df.where(F.col(label_col) == value), max_rows // 2, *keys)
        for value in (True, False)
    )
    return positives.union(negatives)


def _document_features(mass: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build log mass and log length features, since one borderline token may matter less in a long text."""
    return np.column_stack([np.log(mass + 0.1), np.log1p(lengths / 100)])
