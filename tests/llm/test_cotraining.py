import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from farelake.llm import cotraining
from farelake.llm.corpus import read_table
from farelake.llm.cotraining import CoTrainingConfig, classify_quality, fit_logistic
from farelake.storage.scratch import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_valid_id_text_pairs,
    prose,
    with_edge_case_rows,
)


def labels(spark, *rows):
    return create_literal_df(spark, rows, {"doc_id": "bigint", "quality": "int"})


def test_logistic_regression_recovers_known_odds():
    features = np.array([[0.0], [0.0], [1.0], [1.0]])
    targets = np.array([0, 1, 0, 1])
    coefficients = fit_logistic(
        features, targets, np.array([3000, 1000, 1000, 2000]), penalty=0.01
    )
    assert coefficients.tolist() == pytest.approx(np.log([1 / 3, 6]), abs=1e-3)


def test_held_out_predictions_on_sample_corpus_are_accurate_and_calibrated(
    spark, sample_dir
):
    docs, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = classify_quality(
        docs, labels_df.filter("doc_id % 2 = 0"), CoTrainingConfig(max_labelled=150)
    )
    held_out = scored.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    accuracy, brier_score = held_out.selectExpr(
        "avg(int(int(kept) = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert scored.count() == docs.count() and accuracy > 0.97 and brier_score < 0.03


def test_content_view_learns_unlabelled_spam_type_from_metadata_view(spark):
    # Both spam types are synthetic. They share a source, and only the first is labelled.
    vowels_to_symbols = str.maketrans("aeiou", "#$%&*")
    texts = [(prose(n), "news") for n in range(150)] + [
        (prose(n).translate(vowels_to_symbols), "spam") for n in range(100)
    ]
    texts += [(prose(n).replace("t", "T"), "spam") for n in range(60)]
    docs = documents(
        spark,
        [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(texts)],
    )
    labels_df = labels(
        spark, *((doc_id, int(doc_id < 150)) for doc_id in range(50, 250))
    )
    results = (
        classify_quality(
            docs, labels_df, CoTrainingConfig(rounds=rounds, confidence=0.9)
        )
        for rounds in (0, 2)
    )
    baseline_score, cotrained_score = (
        scored.filter("doc_id >= 250").agg(F.avg("content_score")).first()[0]
        for scored in results
    )
    assert cotrained_score < 0.5 < baseline_score


def test_scores_each_unlabelled_document_once_per_round(spark, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)
    original_feature_matrix = cotraining.feature_matrix

    def counting_feature_matrix(rows, view):
        if view == "content" and TaskContext.get():
            scored_count.add(len(rows))
        return original_feature_matrix(rows, view)

    monkeypatch.setattr(cotraining, "feature_matrix", counting_feature_matrix)
    docs = documents(
        spark, [(doc_id, prose(doc_id), "en", "a") for doc_id in range(30)]
    )
    assert (
        len(
            classify_quality(
                docs, labels(spark, (0, 1), (1, 0)), CoTrainingConfig(rounds=2)
            ).collect()
        )
        == 30
    )
    assert scored_count.value == 2 * 28 + 30


def test_scores_all_valid_documents_with_edge_case_rows_and_labels(spark):
    rows = with_edge_case_rows([prose(1), prose(2)])
    url = F.expr("elt(int(doc_id % 3) + 1, 'http://a.example/b', ':::', NULL)")
    docs = documents(spark, rows).withColumn("url", url)
    labels_df = labels(
        spark,
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (3, 7),
        (12, 0),
        (999, 0),
    )
    scored = classify_quality(docs, labels_df).selectExpr(
        "doc_id", "score > 0 AND score < 1 AND kept = (score >= 0.5)"
    )
    assert_same_rows(
        scored, [(doc_id, True) for doc_id, _ in get_valid_id_text_pairs(rows)]
    )


@pytest.mark.parametrize("known", [[], [(0, 1)]], ids=["no labels", "only good ones"])
def test_keeps_all_documents_when_there_are_no_negative_labels(spark, known):
    docs = documents(spark, [(0, prose(1), "en", "a"), (1, None, None, None)])
    scored = classify_quality(docs, labels(spark, *known), CoTrainingConfig(rounds=1))
    assert [row.kept for row in scored.collect()] == [True] * 2
