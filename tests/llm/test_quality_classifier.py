import numpy as np
import pyarrow as pa
import pytest

from fieldtally.llm.linear_svm import fit_linear_svm, fit_platt_scaling, sigmoid
from fieldtally.llm.quality_classifier import (
    log_count_ratios,
    extract_ngram_sets,
    train_quality_model,
)
from tests.llm.corpus import (
    documents,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corpus(doc_ids):
    return [
        (n, make_low_quality_text(n) if n % 5 == 0 else make_prose(n, 30 + n % 200))
        for n in doc_ids
    ]


@pytest.mark.parametrize("max_examples", [1000, 120])
def test_classifies_unseen_documents_correctly(spark, max_examples):
    labels = [(n, int(n % 5 != 0)) for n in range(300)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (9001, 0),
        (9009, 1),
    ]
    docs = documents(spark, [*make_corpus(range(300)), *make_edge_case_rows()])
    model = train_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=max_examples
    )
    scores = model.score(documents(spark, make_corpus(range(1000, 1200)))).collect()
    assert (
        np.mean([(score >= 0.5) == (doc_id % 5 != 0) for doc_id, score in scores])
        >= 0.98
    )

    edge_case_scores = model.score(documents(spark, make_edge_case_rows())).collect()
    assert len(edge_case_scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in edge_case_scores
    )
    assert (
        len(
            {
                score
                for doc_id, score in edge_case_scores
                if doc_id in (9001, 9002, 9003)
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 1), (2, 1), (3, 1)], 0.6, 1), ([(5, 0)], 0, 0.45)],
)
def test_handles_empty_or_single_class_labels(spark, labels, low, high):
    docs = documents(spark, make_corpus(range(10)))
    model = train_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(low <= score <= high for _, score in model.score(docs).collect())


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        train_quality_model(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        .score(docs)
        .collect()
        == []
    )


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = ["same", "same same", "", "Same words, other order!", make_prose(1)]
    features, offsets = extract_ngram_sets(pa.array(texts))
    for text, text_features in zip(texts, np.split(features, offsets[1:-1])):
        assert (
            text_features.tolist()
            == extract_ngram_sets(pa.array([text]))[0].tolist()
            == sorted(set(text_features))
        )


def test_log_count_ratio_sign_follows_class_with_higher_ngram_frequency():
    negative_ratio, unseen_ratio, positive_ratio = log_count_ratios(
        np.array([[9.0, 10], [0, 0], [1, 90]])
    )
    assert negative_ratio < unseen_ratio == 0 < positive_ratio


def test_coordinate_descent_finds_max_margin_solution():
    points = np.array([[2.0, 0], [0, -1], [5, 5], [-3, -3]])
    vectors = [(np.arange(2), point) for point in points]
    labels = np.array([1, -1, 1, -1])
    assert np.allclose(
        fit_linear_svm(vectors, labels, 2, cost=100, tolerance=1e-9), [0.5, 1]
    )
    assert np.allclose(
        fit_linear_svm(vectors[:2], labels[:2], 2, cost=0.1, tolerance=1e-9), [0.2, 0.1]
    )


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = np.where(rng.random(20_000) < sigmoid(2 * margins - 1), 1, -1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((2, -1), abs=0.1)
