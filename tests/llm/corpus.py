"""Synthetic documents for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de ki lo mu né pa ri sö ta vu ze".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = "anchor blob cluster data doc found grams label length node offset place root row score start task toxic"


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a two-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CLASHING_COLUMNS.split()
            if name not in df.columns
        }
    )
