import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fieldtally.llm import chi_squared
from fieldtally.llm.documents import select_keyed_texts
from fieldtally.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality,
    compute_text_statistics,
)
from fieldtally.llm.robust_covariance import fit_mcd
from tests.llm.corpus import (
    documents,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
    split_words,
)
from tests.support import NO_BROADCAST, to_multiset, settings


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a\n", "A ", "<é>\r\n", " \n"]
    random_rows = [
        (n, "".join(rng.choices(fragments, [9, 3, 1, 1, 1], k=n))) for n in range(80)
    ]
    rows = [*random_rows, *make_edge_case_rows(), (100, "again and " * 30_000)]
    counts_df = compute_text_statistics(
        select_keyed_texts(documents(spark, rows))
    ).select("doc_id", *COUNT_COLUMNS)
    assert to_multiset(counts_df) == to_multiset(
        (row[0], *reference_counts(row[1])) for row in rows
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(n, make_prose(n, 25 + 3 * n)) for n in range(150)]
    rows += [(n, make_low_quality_text(n)) for n in range(200, 220)]
    rows += [
        (n, " | ".join(split_words(make_prose(n))), "en", "tables")
        for n in range(300, 350)
    ]
    rows += [(n, make_low_quality_text(400)) for n in range(400, 700)]
    rows += [
        (700, make_prose(700), "fr", "tiny"),
        (701, make_low_quality_text(700), "fr", "tiny"),
    ]
    rows += [(n, make_prose(n, lang="de"), None, None) for n in range(800, 900)]
    with settings(spark, NO_BROADCAST):
        results = evaluate_quality(
            documents(spark, [*rows, *make_edge_case_rows()])
        ).collect()
    assert len(results) == len(rows) + len(make_edge_case_rows())
    return results


def get_kept_flags(verdicts, doc_ids):
    return [row.kept for row in verdicts if row.doc_id in doc_ids]


def test_keeps_prose_and_drops_low_quality_text(verdicts):
    assert all(get_kept_flags(verdicts, [*range(150), *range(800, 900)]))
    assert not any(get_kept_flags(verdicts, range(200, 220)))


def test_outlier_baseline_is_per_source(verdicts):
    assert all(get_kept_flags(verdicts, range(300, 350)))


def test_duplicates_do_not_skew_outlier_baseline(verdicts):
    assert not any(get_kept_flags(verdicts, range(400, 700)))


def test_small_group_falls_back_to_corpus_baseline(verdicts):
    assert (get_kept_flags(verdicts, [700]), get_kept_flags(verdicts, [701])) == (
        [True],
        [False],
    )


def test_handles_edge_case_rows(verdicts):
    rejected_rows = [
        row for row in verdicts if row.doc_id in (9001, 9002, 9003, 9004, 9008)
    ]
    assert {(row.base_failed, row.kept, row.distance) for row in rejected_rows} == {
        (True, False, None)
    }
    assert get_kept_flags(verdicts, [9007, 9009, 9010]) == [True] * 5


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_mcd_fit_matches_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    regularization = np.eye(2) * 0.01**2
    consistency_factor = 0.75 / (
        1 - chi_squared.survival_function(chi_squared.critical_value(0.25, 2), 4)
    )
    transform = [[1, 0.8], [0, 0.3]]
    groups = {
        name: np.vstack(
            [
                rng.normal(size=(12, 2)) @ transform + shift,
                rng.normal(size=(4, 2)) + [9, -9],
            ]
        )
        for name, shift in (("near", 0), ("far", 30))
    }
    rows = [
        (name, point.tolist()) for name, points in groups.items() for point in points
    ]
    estimates = fit_mcd(
        spark.createDataFrame(rows, "group string, x array<double>"), [0.01, 0.01]
    ).collect()

    def compute_covariance(subset):
        return (
            consistency_factor * np.cov(np.transpose(subset), bias=True)
            + regularization
        )

    assert len(estimates) == 2
    for estimate in estimates:
        best_subset = min(
            combinations(groups[estimate.group], 12),
            key=lambda subset: np.linalg.det(compute_covariance(subset)),
        )
        assert np.allclose(estimate.centre, np.mean(best_subset, axis=0))
        assert np.allclose(
            estimate.precision, np.linalg.inv(compute_covariance(best_subset))
        )


@pytest.mark.parametrize(
    "degrees, tabled", [(1, 3.841), (2, 5.991), (7, 14.067), (63, 82.529)]
)
def test_chi_squared_critical_values_match_published_tables(degrees, tabled):
    assert chi_squared.critical_value(0.05, degrees) == pytest.approx(tabled, abs=1e-3)
