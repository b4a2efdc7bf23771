"""Check the span tagger against brute-force enumeration and on held-out documents. The toxic terms are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.crf import forward_backward
from starmart.llm.fitting import sigmoid
from starmart.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_on_documents,
    train_on_tokens,
)
from starmart.session import session_settings
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus with many near-duplicates of one toxic text, plus conflicting and null labels."""
    texts = [
        f"{generate_text(n, 30)} {'grumpox wixnut' * (n % 4 == 0)} {generate_text(1000 + n, 9)}"
        for n in range(200)
    ]
    texts += [
        f"{generate_text(500, 200)} bystander grumpox wixnut {n}" for n in range(40)
    ] + [None, ""]
    labels = [(n, int("grumpox" in (text or ""))) for n, text in enumerate(texts)] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return train_on_documents(
        create_documents_df(spark, enumerate(texts)), create_labels_df(spark, labels)
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_marginals_match_brute_force_enumeration(coupling):
    emissions = np.random.default_rng(0).normal(-2, 3, 10)
    has_previous = np.array([0, 1, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    weights = np.exp(
        tag_sequences @ emissions
        + coupling * (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ has_previous[1:]
    )
    marginals = sigmoid(
        emissions + sum(forward_backward(emissions, has_previous, coupling))
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum(), abs=1e-8)


def test_token_level_training_learns_context(spark):
    rows = [
        (f"{generate_text(n, 1)} you turnip", [False, False, True]) for n in range(30)
    ]
    rows += [
        (f"{generate_text(n, 1)} boiled turnip", [False] * 3) for n in range(30)
    ] + [(None, [True]), ("x", None)]
    token_model = train_on_tokens(
        spark.createDataFrame(rows, "text string, tags array<boolean>")
    )
    scored_df = score_toxicity(
        create_documents_df(spark, [(1, "Oh, you TURNIP!"), (2, "A boiled turnip")]),
        token_model,
    )
    assert collect_sorted_rows(scored_df, "doc_id", "toxicity.spans") == [
        (1, [(8, 14)]),
        (2, []),
    ]


def test_learns_rare_word_stem_from_three_documents_but_not_one(spark):
    suffix_groups = ["an eb ic", "od uf ag", "eh ij ok"]
    toxic_phrases = [
        " ".join(f"zorblax{suffix}" for suffix in group.split())
        for group in suffix_groups
    ] + ["quixa quixe quixi quixo"]
    texts = [
        f"{generate_text(n, 30)} {phrase}"
        for n, phrase in enumerate([*toxic_phrases, *[""] * 40])
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic_phrases))) for n in range(len(texts))]
    )
    trained_model = train_on_documents(
        create_documents_df(spark, enumerate(texts)), labels_df
    )
    unseen_df = create_documents_df(
        spark,
        [
            (1, f"{generate_text(90, 30)} zorblaxul zorblaxem"),
            (2, f"{generate_text(91, 30)} quixa quixe"),
        ],
    )
    assert collect_sorted_rows(drop_toxic(unseen_df, trained_model), "doc_id") == [(2,)]


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    long_text = f"😀 {generate_text(7, 150_000)} Grumpox, WIXNUT! ba"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(8, 150_000)),
        (4, "a bystander"),
        (4, "a bystander"),
        (None, "?!"),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (5, long_text), (None, "grumpox wixnut")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_sorted_rows(filtered_df, "doc_id", "text") == clean_rows
    )
    toxicity_by_id = dict(
        score_toxicity(docs_df.withColumn("toxicity", F.lit(0)), model)
        .select("doc_id", "toxicity")
        .collect()
    )
    assert (
        toxicity_by_id[1] == toxicity_by_id[2]
        and 0 <= toxicity_by_id[1].score < 0.5
        and toxicity_by_id[1].spans == []
    )
    assert [long_text[start:end] for start, end in toxicity_by_id[5].spans] == [
        "Grumpox, WIXNUT"
    ]


def test_scoring_and_training_handle_empty_input(spark, model):
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    empty_model = train_on_documents(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        drop_toxic(
            create_documents_df(spark, [(1, "grumpox wixnut")]), empty_model
        ).count()
        == 1
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    ):
        scores_df = queries.toxicity_scores(spark, data_dir).join(
            queries.read_table(spark, data_dir, "labels"), "doc_id"
        )
        count_exprs = [
            F.sum(F.col("predicted") * F.col("toxic")),
            F.sum("predicted"),
            F.sum("toxic"),
        ]
        true_positives, predicted_positives, actual_positives = (
            scores_df.where("held_out").agg(*count_exprs).first()
        )
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.85 * actual_positives
    )
