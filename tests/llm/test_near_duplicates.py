import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fieldtally.llm import near_duplicates
from fieldtally.llm.minhash import MinHash, unpack_signatures
from fieldtally.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    make_prose,
    split_words,
)
from tests.support import NO_BROADCAST, to_multiset, settings


def get_shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(rows):
    """Link documents by brute-force Jaccard similarity and label each connected component with its minimum ID."""
    shingle_sets = [get_shingles(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    for row, shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield row[0], len(shingles), min_id, row[0] == min_id


def make_numbered_words(start, n_words):
    return " ".join(f"w{number}" for number in range(start, start + n_words))


def apply_random_edits(text, seed, n_edits):
    words = split_words(text)
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_adversarial_corpus():
    """Build rows that are hard to deduplicate.

    Includes pairs at and just below the similarity threshold, a transitive chain, a cluster of
    randomly edited copies, and many texts that share one passage.
    """
    texts = [
        make_numbered_words(1000 * n, 34 + extra)
        for n in range(12)
        for extra in (0, 10 + n % 2)
    ]
    texts += [make_numbered_words(50_000 + 11 * n, 100) for n in range(12)]
    texts += [apply_random_edits(make_prose(1, 200), n, n % 9) for n in range(60)]
    texts += [f"{make_prose(2, 80)} {make_prose(100 + n, 8 + n)}" for n in range(60)]
    texts += [
        make_prose(3).upper(),
        make_prose(3).replace(" ", "\t\n"),
        "a b",
        "A  b",
        "b a",
        "a b c d e",
        "a b c d",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, make_prose(3))]


def test_groups_match_brute_force_reference(spark):
    rows = make_adversarial_corpus()
    assert to_multiset(
        group_near_duplicates(documents(spark, rows)).drop("text_hash")
    ) == to_multiset(reference_duplicate_groups(rows))


def test_groups_match_reference_with_oversized_buckets(spark, monkeypatch):
    rows = make_adversarial_corpus()
    monkeypatch.setattr(near_duplicates, "_PARTNER_GROWTH", 4)
    monkeypatch.setattr("fieldtally.llm.documents.BROADCAST_DECISIONS", -1)
    with settings(spark, NO_BROADCAST):
        groups_df = group_near_duplicates(documents(spark, rows), tile_side=6)
        assert to_multiset(groups_df.drop("text_hash")) == to_multiset(
            reference_duplicate_groups(rows)
        )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, make_prose(1)),
            (1, apply_random_edits(make_prose(1), 1, 1)),
            (2, make_prose(1)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    assert to_multiset(docs.select("doc_id")) - to_multiset(
        deduplicated_df.select("doc_id")
    ) == to_multiset([(1,), (2,), (9005,), (9009,)])


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 16])
@pytest.mark.parametrize(
    "shift, similarity", [(0, 1), (10, 60 / 80), (35, 35 / 105), (200, 0)]
)
def test_corrected_similarity_estimate_is_unbiased(bits, shift, similarity):
    minhash = MinHash(bits=bits)
    left_signatures, right_signatures = (
        unpack_signatures(
            pa.array(
                minhash.sketch(
                    pa.array(
                        [make_numbered_words(1000 * n + offset, 74) for n in range(200)]
                    )
                )[2]
            )
        )
        for offset in (0, shift)
    )
    estimates = minhash.estimate(left_signatures, right_signatures)
    assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert similarity < 0.75 or estimates.min() > minhash.min_estimate


def test_band_collisions_at_threshold_follow_binomial_distribution():
    left_bands, right_bands = (
        MinHash().sketch(
            pa.array([make_numbered_words(1000 * n + offset, 74) for n in range(2000)])
        )[3]
        for offset in (0, 10)
    )
    collisions = np.equal(left_bands, right_bands).sum(axis=1)
    probability = 0.75**5
    assert collisions.min() > 0
    assert (collisions.mean(), collisions.var()) == pytest.approx(
        (48 * probability, 48 * probability * (1 - probability)), rel=0.1
    )
