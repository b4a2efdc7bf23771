"""Test co-training on documents with held-out labels. The low-quality text is synthetic."""

from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.frames import store
from starmart.llm.quality import CoTrainingConfig, co_train, score_quality
from starmart.llm.quality_views import build_feature_views
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df, generate_text


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int").coalesce(1)


def test_held_out_accuracy_and_calibration(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy, bias = (
        scores.where("held_out")
        .agg(accuracy_expr, F.avg(F.col("score") - F.col("quality")))
        .first()
    )
    assert accuracy >= 0.95 and abs(bias) < 0.05


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    def generate_page(doc_id):
        if doc_id % 2:
            return doc_id, generate_text(doc_id, 40), "library"
        return (
            doc_id,
            generate_text(doc_id, 40).replace(" ", "$$$ " if doc_id < 80 else "### "),
            "farm",
        )

    pages = spark.createDataFrame(
        map(generate_page, range(400)), "doc_id bigint, text string, source string"
    )
    views = store(build_feature_views(pages.coalesce(2)))
    labels = create_labels_df(spark, ((i, i % 2) for i in range(80)))

    def score_unlabelled_spam_content(model):
        return (
            model.score(views)
            .where("doc_id >= 80 AND doc_id % 2 = 0")
            .agg(F.avg("content"))
            .first()[0]
        )

    baseline, co_trained = (
        co_train(views, labels, CoTrainingConfig(exchanges=count, handed=20))
        for count in (0, 2)
    )
    assert (
        baseline.received == {"content": 0, "metadata": 0}
        and min(co_trained.received.values()) >= 40
    )
    assert (
        score_unlabelled_spam_content(co_trained)
        < 0.05
        < score_unlabelled_spam_content(baseline)
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 150_000)),
        (4, "same"),
        (4, "same"),
        (None, "same"),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["source", "lang", "n_chars"], F.lit(None).cast("string"))
    )
    labels = create_labels_df(
        spark, [(3, 1), (3, 1), (4, 1), (4, 0), (1, None), (None, 1), (99, 0)]
    )
    actual = collect_sorted_rows(score_quality(docs, labels), "doc_id", "score")
    scores = {doc_id: round(score, 9) for doc_id, score in actual}
    assert len(actual) == 6 and all(0 < score < 1 for score in scores.values())
    assert scores[1] == scores[2] and scores[4] == scores[None]


def test_empty_tables(spark):
    assert (
        score_quality(
            create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        score_quality(
            create_documents_df(spark, [(1, "text")]), create_labels_df(spark, [])
        )
    ) == [(1, 0.5, 0.5, 0.5)]
