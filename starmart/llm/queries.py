"""Queries that run each corpus operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.main_text import extract_main_text
from starmart.llm.near_duplicates import near_duplicate_groups
from starmart.llm.neighbours import build_index
from starmart.llm.packing import tokenize_and_chunk, pack_chunks
from starmart.llm.quality import score_quality
from starmart.llm.repeats import remove_repeats
from starmart.llm.secret_scan import BASE_RULES, CachedSecretScanner
from starmart.llm.toxicity import score_toxicity, train_on_documents
from starmart.llm.url_examples import build_seed_examples
from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from starmart.operators.joins import splittable_join
from starmart.sources.folders import create_scratch_store

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out() -> Column:
    """Return a predicate matching the 20% of documents whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and minimum match distance."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.collect_set("item_id").alias("items"), F.min("distance").alias("distance")
    )
    return splittable_join(
        docs.select("doc_id"), matches_by_doc, "doc_id", "left"
    ).select(
        "doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        "distance",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality from the combined, content and metadata models."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return _select_predictions(scores, "content_score", "metadata_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    scored_docs = score_toxicity(
        docs, train_on_documents(docs, read_training_labels(spark, data_dir))
    )
    return _select_predictions(scored_docs.select("doc_id", "toxicity.*"), "spans")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag (five-word shingles, Jaccard threshold 0.75)."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return per-document removal counts and a hash of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a hash of the base rule spans, and the spans of all rules."""
    scanned_docs = CachedSecretScanner(create_scratch_store(spark, "secrets")).scan(
        read_table(spark, data_dir, "documents")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.where(F.col("vec_id") % 20 == 0), count=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on the seed examples."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, train_url_model(build_seed_examples(spark)), URL_RULES
    ).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence and offset, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(checksummed_chunks, SEQUENCE_TOKENS)


def _select_predictions(scores: DataFrame, *extra_columns: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *extra_columns
    )
