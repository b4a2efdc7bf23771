"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the directory containing the other input tables.
All stages except the last preserve their input columns. See each stage's operator in ``starmart.llm`` for how it
handles null, empty and very long texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.decontamination import drop_contaminated, find_contamination
from starmart.llm.frames import store
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import tokenize_and_chunk, pack_chunks
from starmart.llm.secret_scan import CachedSecretScanner, redact
from starmart.llm.toxicity import drop_toxic, train_on_documents
from starmart.session import build_session
from starmart.sources.folders import create_scratch_store


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any it flags. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_on_documents(docs, queries.read_training_labels(spark, data_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Documents with no words or no id are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, queries.read_table(spark, data_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    scanned = CachedSecretScanner(create_scratch_store(spark, "secrets")).scan(
        docs.select(F.struct("*").alias("doc")), "doc.text"
    )
    doc = F.col("doc")
    redacted_text = redact(F.col("doc.text"), F.col("secrets"))
    redacted_doc = doc.withField("text", redacted_text)
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        )
    return scanned.select(
        F.inline(F.array(F.when(F.size("secrets") > 0, redacted_doc).otherwise(doc)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each document into chunks of token ``ids`` and pack them into sequences. Null or empty text is one token."""
    chunks = tokenize_and_chunk(
        docs,
        queries.get_tokenizer_path(),
        queries.SEQUENCE_TOKENS,
        queries.END_OF_DOCUMENT,
    )
    return pack_chunks(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
