"""URL filtering with explicit allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path, so it generalises to hosts
similar to the labelled ones. Classification runs in a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import hash_sample

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_NUM_BUCKETS = 1 << 16
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "block_score")


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a lower-case host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 100_000,
    allowed_weight: float = 4.0,
    reg_param: float = 0.005,
) -> LogisticRegressionModel | None:
    """Train on at most ``max_examples`` distinct rows of ``url`` and ``blocked`` (boolean).

    Allowed examples are weighted by ``allowed_weight`` so that URLs unlike any training example are allowed. Rows with
    a null in either column are ignored. Return ``None`` if no rows remain.
    """
    examples = (
        labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    if examples.isEmpty():
        return None
    weight = F.when(F.col("label") == 0, allowed_weight).otherwise(1.0)
    sample = _with_features(
        hash_sample(examples, max_examples, "url", "label")
    ).withColumn("weight", weight)
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=reg_param, standardization=False
    )
    return estimator.setMaxIter(30).setTol(1e-4).fit(sample)


def classify_urls(
    df: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding its ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule takes precedence, with ties going to the first. If none matches, ``rule`` is null and a
    score of at least ``threshold`` blocks the URL; without a model, all scores are 0. A URL that is null or lacks
    ``://`` is classified with an empty host and path. URLs are never truncated. Input columns pass through unless they
    share a name with an output column. Duplicate rows are kept, and empty input gives empty output.
    """
    features = _with_features(
        df.drop(*_OUTPUT_COLUMNS).select(F.struct("*").alias("row"), "url")
    )
    if model is None:
        scored = features.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(features).withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule)
        for rule in sorted(rules, key=lambda r: -len(r.name))
    ]
    rule_name = F.coalesce(
        *(F.when(is_match, rule.name) for is_match, rule in conditions),
        F.lit(None).cast("string"),
    )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(
        *(F.when(is_match, rule.verdict) for is_match, rule in conditions),
        model_verdict,
    )
    return scored.withColumns({"rule": rule_name, "verdict": verdict}).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _with_features(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    df = df.withColumns({"host": _ascii_lower(host), "path": path})
    df = df.withColumn("grams", F.concat(_char_ngrams("host"), _char_ngrams("path")))
    return HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_BUCKETS, binary=True
    ).transform(df)


def _char_ngrams(col_name: str) -> Column:
    """Return character n-grams prefixed with the column name. Separators are normalised to a dot and digits to 0."""
    normalized = F.translate(
        _ascii_lower(F.col(col_name)), "-_/123456789", "...000000000"
    )
    padded = F.concat(F.lit("."), normalized, F.lit("."))
    ngrams = F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in _NGRAM_LENGTHS
        )
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(col_name), ngram))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
