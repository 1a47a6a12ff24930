from collections import Counter

import numpy as np
import pytest

from fieldtally.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    resample_documents,
    plan_mixture,
)
from tests.llm.corpus import documents, make_edge_case_rows, make_prose

ROWS = [
    (n, make_prose(n, 50 + n % 70, "de" if n % 5 == 0 else "en")) for n in range(400)
]
BILINGUAL_ROW = (400, f"{make_prose(1, 200, 'en')} {make_prose(2, 200, 'de')}")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (make_prose(1000 + n, 300, lang), lang)
        for n in range(20)
        for lang in ("en", "de")
    ]
    return spark.createDataFrame(
        [*rows, (None, "en"), ("stray", None), ("other", "it")],
        "text string, domain string",
    )


def expected_tokens(plan, domain):
    return sum(row.rate * row.n_tokens * row.posterior[domain] for row in plan)


def test_expected_tokens_match_targets_and_copy_counts_match_rates(spark, examples):
    docs = documents(spark, [*ROWS, BILINGUAL_ROW, *make_edge_case_rows()])
    config = MixtureConfig({"en": 3, "de": 2, "fr": 5}, size=0.5)
    plan = plan_mixture(docs, examples, config).collect()
    target_tokens = 0.5 * sum(row.n_tokens for row in plan)
    assert len(plan) == docs.count()
    assert [
        expected_tokens(plan, lang) / target_tokens for lang in ("en", "de")
    ] == pytest.approx([0.6, 0.4], abs=1e-3)
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in plan)
    assert sum(row.n_copies for row in plan) == pytest.approx(
        sum(row.rate for row in plan), rel=0.1
    )

    plan_by_id = {row.doc_id: row for row in plan}
    assert all(
        plan_by_id[n].posterior["de" if n % 5 == 0 else "en"] > 0.99 for n, _ in ROWS
    )
    assert 0.01 < plan_by_id[400].posterior["de"] < 0.99
    assert {plan_by_id[n].rate for n in (9001, 9002, 9003)} == {0}

    resampled_df = resample_documents(docs.repartition(5), examples, config)
    assert resampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.n_copies)
    )


def test_rates_are_capped_at_max_rate_for_unreachable_target(spark, examples):
    plan = plan_mixture(
        documents(spark, ROWS), examples, MixtureConfig({"en": 0, "de": 1}, max_rate=2)
    ).collect()
    assert all(
        row.rate == pytest.approx(2 * (row.doc_id % 5 == 0), abs=1e-3) for row in plan
    )


def test_rates_for_overlapping_domains_match_least_squares_solution(spark):
    posteriors = np.random.default_rng(0).dirichlet([0.4, 0.3, 0.2], 60)
    token_counts = np.arange(10, 70)
    weights = np.array([0.35, 0.35, 0.3])
    rows = list(zip(token_counts.tolist(), posteriors.tolist()))
    posteriors_df = spark.createDataFrame(
        rows, "n_tokens bigint, posterior array<double>"
    ).coalesce(2)
    rates = [
        row.rate
        for row in fit_sampling_rates(
            posteriors_df, weights.tolist(), MixtureConfig({"any": 1}, tolerance=1e-3)
        ).collect()
    ]
    coefficients = np.linalg.solve(
        (posteriors.T * token_counts) @ posteriors,
        weights * token_counts.sum() - token_counts @ posteriors,
    )
    assert np.allclose(rates, 1 + posteriors @ coefficients, atol=0.02)


def test_rates_are_uniform_without_examples(spark, examples):
    plan = plan_mixture(
        documents(spark, ROWS[:9]),
        examples.limit(0),
        MixtureConfig({"en": 1}, size=0.5),
    ).collect()
    assert [(row.rate, row.posterior) for row in plan] == [(0.5, {})] * 9


def test_handles_empty_input(spark, examples):
    assert (
        resample_documents(
            documents(spark, []), examples, MixtureConfig({"en": 1, "de": 1})
        ).collect()
        == []
    )


@pytest.mark.parametrize("weights", [{}, {"en": 0}, {"en": 2, "de": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
