"""Tests for secret scanning. All keys and passwords in this file are fake."""

import random

import numpy as np
import pytest

from fieldtally.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_test,
    uniformity_test,
)
from fieldtally.llm.secret_scan import find_secrets, benjamini_hochberg_cutoff
from tests.llm.corpus import documents, make_edge_case_rows, make_prose

HEX_DIGEST = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def make_random_key(seed, encoding="base62", length=32):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def scan_texts(spark, texts):
    results = sorted(find_secrets(documents(spark, enumerate(texts))).collect())
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in results
    ]


def test_detects_known_secret_patterns(spark):
    cases = {
        f'😀é token = "{HEX_DIGEST}"': [("assign", HEX_DIGEST), ("hex", HEX_DIGEST)],
        "API_KEY':  'abcdefgh apikey=short": [("assign", "abcdefgh")],
        "secret=token= abcdefghij": [],
        "ſecret=abcdefghij password\t=abcdefghij": [],
        "xAKIAAAAABBBBCCCC AKIAAAAABBBBCCC": [("access", "AKIAAAAABBBBCCCC")],
        f"{'a' * 31} {'0' * 32}": [("hex", "0" * 32)],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_detects_random_tokens_without_keyword_and_ignores_benign_text(spark):
    keys = [
        make_random_key(n, encoding, 26 + n)
        for n in range(20)
        for encoding in ("upper_hex", "base32", "base62", "base64")
    ]
    benign_texts = [
        make_prose(1, 3000),
        "getElementsByTagNameAndNamespace2 internationalization_settings_2024",
        "usr/share/applications/texteditor3 abcdefghijklmnopqrstuvwxyz0123456789",
        "A1A1A1A1A1A1A1A1A1A1A1A1 4805476200170562 Donaudampfschifffahrtsgesellschaft",
    ]
    results = scan_texts(
        spark, [*(f"{make_prose(2, 9)} ({token})" for token in keys), *benign_texts]
    )
    assert (
        sum(spans == [("random", token)] for spans, token in zip(results, keys))
        >= len(keys) - 1
    )
    assert results[len(keys) :] == [[]] * len(benign_texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert [
        row.secrets
        for row in find_secrets(documents(spark, make_edge_case_rows())).collect()
    ] == [[]] * len(make_edge_case_rows())
    assert find_secrets(documents(spark, [])).collect() == []


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_randomness_tests_rarely_reject_random_tokens(encoding):
    p_values = np.array(
        [
            randomness_p_value(make_random_key(seed, encoding), ENCODINGS[encoding])
            for seed in range(500)
        ]
    )
    assert np.mean(p_values < 0.01) < 0.05 and 0.35 < np.median(p_values) < 0.65
    assert infer_encoding(make_random_key(0, encoding, 2000)) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    assert uniformity_test("aaaabbbb" * 4, ENCODINGS["hex"]) < 1e-6
    assert uniformity_test(ENCODINGS["hex"] * 2, ENCODINGS["hex"]) == 1
    assert runs_test([0, 15] * 16, 16) < 1e-6
    assert serial_test(range(40)) < 1e-6
    assert infer_encoding("both+kinds_of-base64") is None


@pytest.mark.parametrize("seed", range(10))
def test_histogram_cutoff_matches_benjamini_hochberg_procedure(seed):
    bins = np.sort(
        np.random.default_rng(seed).exponential(8 + 3 * seed, 200).astype(int)
    )[::-1]
    significant_indices = np.flatnonzero(
        10 ** (-bins / 20) <= 0.05 * np.arange(1, 201) / 200
    )
    cutoff = benjamini_hochberg_cutoff(
        dict(zip(*np.unique(bins, return_counts=True))), 0.05
    )
    assert np.sum(bins >= cutoff) == max(significant_indices + 1, default=0)
