"""Test the five pipeline stages on known cases. The toxic words, credential and benchmark item are synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import queries
from starmart.llm.frames import store
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text

BENCHMARK_TEXT = generate_text(900, 30)


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, int("grumpox" in (text or ""))) for doc_id, text in rows]
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)][: len(rows)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = [(i, generate_text(i, 40)) for i in range(100)]
    clean += [
        (100, None),
        (101, ""),
        (102, generate_text(102, 50_000)),
        (None, "no id"),
    ]
    toxic = [
        (200 + i, f"{generate_text(200 + i, 30)} grumpox wixnut") for i in range(25)
    ]
    duplicates = [
        (300, generate_text(1, 40)),
        (301, f"{generate_text(2, 40)} more"),
        clean[3],
    ]
    contaminated = [(400, f"{generate_text(400, 40)} {BENCHMARK_TEXT.upper()}")]
    sensitive = [(500, "use password=hunter22 here")]
    redacted = [(500, "use [REDACTED] here")]
    data_dir = write_tables(
        spark, tmp_path, clean + toxic + duplicates + contaminated + sensitive
    )

    docs = queries.read_table(spark, data_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), remaining in zip(
        filters,
        [
            duplicates + contaminated + sensitive,
            contaminated + sensitive,
            sensitive,
            redacted,
        ],
        strict=True,
    ):
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes and collect_sorted_rows(
            docs, "doc_id", "text"
        ) == sort_rows(clean + remaining)
    assert docs.where("n_chars <> length(text) OR blob <> 'extra'").isEmpty()

    chunks = collect_sorted_rows(pack(spark, docs, data_dir), "doc_id", "start", "ids")
    assert {chunk[0] for chunk in chunks} == {doc_id for doc_id, _ in clean + redacted}
    [ids] = [
        np.frombuffer(ids, "<u4").tolist() for doc_id, _, ids in chunks if doc_id == 500
    ]
    assert (
        Tokenizer.from_file(queries.get_tokenizer_path()).decode(ids[:-1])
        == redacted[0][1]
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
