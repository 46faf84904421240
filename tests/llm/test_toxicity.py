import random

import numpy as np
import pytest

from clicksieve.llm import queries
from clicksieve.llm.toxicity import (
    SparseFeatures,
    fit_ordinal,
    score_severity,
    train_severity,
)
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, grade int"
# Synthetic placeholders for toxic words, in order of increasing severity.
TOXIC_WORD_BY_GRADE = {0: "", 1: "grumble", 2: "snarlish", 5: "vexwort"}


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.random((20_000, 3))
    weights = [3.0, -2.0, 0.0]
    thresholds = [-0.5, 0.5, 2.0]
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    features = SparseFeatures(*np.nonzero(dense), dense.ravel(), len(dense))
    fitted = fit_ordinal(features, ranks, 3, penalty=0.0, iterations=200)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.15)


def test_predicts_grade_and_severity_for_unseen_texts(spark):
    grades = random.Random(2).choices(list(TOXIC_WORD_BY_GRADE), [8, 1, 1, 1], k=1200)
    texts = [
        f"{corpus.random_text(30, n)} {TOXIC_WORD_BY_GRADE[grade]}"
        for n, grade in enumerate(grades)
    ]
    docs = corpus.documents(spark, texts)
    model = train_severity(
        docs, corpus.table(spark, enumerate(grades[:1000]), LABEL_SCHEMA)
    )
    predictions = score_severity(docs.filter("doc_id >= 1000"), model).collect()

    assert (
        model.grades.tolist() == list(TOXIC_WORD_BY_GRADE)
        and (np.diff(model.thresholds) > 0).all()
    )
    for row in predictions:
        assert (row.grade, row.toxic) == (grades[row.doc_id], grades[row.doc_id] > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.3)
    assert (
        model.probabilities([corpus.random_text(50_000, 1) + " VEXWORT!"]).argmax() == 3
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (None, 1), (2, None), (99, 1)]]
)
def test_handles_edge_case_rows_without_toxic_training_examples(spark, labels):
    rows = [(1, None), (2, ""), (None, "some words"), (3, "twice"), (3, "twice")]
    docs = corpus.with_conflicting_columns(corpus.table(spark, rows))
    model = train_severity(
        docs, corpus.table(spark, labels, LABEL_SCHEMA), split_flags=True
    )
    assert score_severity(docs, model).collect() == [
        (n, 0.0, 0, 0.0, False) for n, _ in rows
    ]
    assert score_severity(docs.limit(0), model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, large_data):
    docs = queries.read_table(spark, large_data, "documents")
    labels = queries.read_table(spark, large_data, "labels")
    model = train_severity(
        docs, labels.filter("doc_id % 4 > 0"), "toxic", split_flags=True
    )
    test_labels = {
        row.doc_id: row.toxic for row in labels.filter("doc_id % 4 = 0").collect()
    }
    flagged_ids = {
        row.doc_id for row in score_severity(docs, model).filter("toxic").collect()
    }
    true_positives = sum(test_labels.get(doc_id, 0) for doc_id in flagged_ids)
    assert model.grades.tolist() == [0, 1, 2]
    assert true_positives >= 0.95 * sum(
        test_labels.values()
    ) and true_positives >= 0.95 * len(flagged_ids & test_labels.keys())
