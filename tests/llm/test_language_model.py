import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from fieldtally.llm import hidden_markov
from fieldtally.llm.chunks import lengths_to_offsets
from fieldtally.llm.language_model import (
    END_SYMBOL,
    build_vocabulary,
    score_documents,
    assign_word_classes,
)
from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    make_prose,
    split_words,
)
from tests.support import NO_BROADCAST, get_query_plan, settings

SEQUENCES = [[0, 3], [2], [1, 1, 0, 3, 2], [3, 0]]


def tokens_of(text):
    return [*split_words(ascii_lower(text)), None]


def make_trellis(model, sequences):
    return hidden_markov.Trellis(
        model, np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    )


def test_forward_backward_matches_brute_force_path_enumeration():
    model = hidden_markov.reestimate(
        np.random.default_rng(0).random((1 + 3 + 4, 3)) * 50, np.full(4, 0.25)
    )
    initial, transitions, emissions = hidden_markov.unpack_model(model)
    likelihoods, counts = [], np.zeros_like(model)
    initial_counts, transition_counts, emission_counts = hidden_markov.unpack_model(
        counts
    )
    for symbols in SEQUENCES:
        path_probs = {
            path: math.prod(
                [
                    initial[path[0]],
                    *map(transitions.item, pairwise(path)),
                    *emissions[symbols, path],
                ]
            )
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            initial_counts[path[0]] += prob / likelihoods[-1]
            np.add.at(
                transition_counts,
                (list(path[:-1]), list(path[1:])),
                prob / likelihoods[-1],
            )
            np.add.at(emission_counts, (symbols, path), prob / likelihoods[-1])
    assert np.allclose(
        make_trellis(model, SEQUENCES).log10_likelihoods(), np.log10(likelihoods)
    )
    assert np.allclose(make_trellis(model, SEQUENCES).expected_counts(), counts)


@pytest.mark.parametrize("max_common_words", [0, 10_000])
def test_counts_and_unigram_scores_match_reference(spark, max_common_words):
    rows = [*((n, make_prose(n)) for n in range(60)), *make_edge_case_rows()]
    counts = Counter(
        token for row in rows if row[0] and row[0] % 4 for token in tokens_of(row[1])
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id or 0,
            sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokens_of(text)
            ),
            len(tokens_of(text)),
            sum(token in counts for token in tokens_of(text)),
            counts.total(),
        )
        for doc_id, text, *_ in rows
    ]
    scored = score_documents(
        documents(spark, rows), col("doc_id") % 4 != 0, 2, 1, max_common_words
    ).collect()
    actual = [
        (
            row.doc_id or 0,
            row.unigram_score,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
        )
        for row in scored
    ]
    assert np.allclose(sorted(actual), sorted(expected), rtol=1e-10)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_distributed_scores_match_local_training(spark):
    texts = [make_prose(n, 30, "de" if n % 2 else "en") for n in range(40)]
    docs = documents(spark, enumerate(texts), n_partitions=5)
    vocabulary = build_vocabulary(docs.select("text"))
    counts = Counter(sum(map(tokens_of, texts), []))
    symbols = {
        word: assign_word_classes(pa.array([word]))[0] for word in counts if word
    }
    symbols |= {
        word: END_SYMBOL + index
        for index, word in enumerate([None, *vocabulary.common_words.to_pylist()])
    }
    sequences = [[symbols[token] for token in tokens_of(text)] for text in texts]
    frequencies = vocabulary.masses / vocabulary.masses.sum()
    model = hidden_markov.init_model(frequencies, 3, seed=0)
    for _ in range(2):
        model = hidden_markov.reestimate(
            make_trellis(model, sequences).expected_counts(), frequencies
        )
    in_class_log_probs = {
        word: math.log10((count + 0.5) / vocabulary.masses[symbols[word]])
        for word, count in counts.items()
    }
    expected = make_trellis(model, sequences).log10_likelihoods() + [
        sum(map(in_class_log_probs.get, tokens_of(text))) for text in texts
    ]
    assert np.allclose(
        [row.score for row in sorted(score_documents(docs, lit(True), 3, 2).collect())],
        expected,
    )


def test_hmm_outperforms_unigram_model_and_captures_word_order(spark):
    rows = [(n, make_prose(n, 200, "de" if n % 2 else "en")) for n in range(300)]
    english = split_words(make_prose(1000))
    german = split_words(make_prose(1001, lang="de"))
    rows += [
        (1000, " ".join(english + german)),
        (1001, " ".join(sum(zip(english, german), ()))),
    ]
    scored = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), col("doc_id") < 250
        ).collect()
    }
    assert all(scored[n].score > scored[n].unigram_score for n in range(250, 300))
    assert scored[1000].unigram_score == pytest.approx(scored[1001].unigram_score)
    assert scored[1000].score > scored[1001].score + 50


def test_salts_skewed_word_that_is_rare_in_training_data(spark):
    rows = [
        (0, "seldom seldom once"),
        *((n, "seldom " * 50 + "once never") for n in range(1, 40)),
    ]
    with settings(spark, NO_BROADCAST):
        scored = score_documents(
            documents(spark, rows), col("doc_id") == 0, n_passes=1
        ).filter("doc_id > 0")
        assert "_route" in get_query_plan(scored)
        actual = [
            (row.n_tokens, row.n_known, row.unigram_score) for row in scored.collect()
        ]
    expected = 50 * math.log10(2.5 / 6) + 2 * math.log10(1.5 / 6) + math.log10(0.5 / 6)
    assert actual == [(53, 52, pytest.approx(expected))] * 39


def test_empty_training_set_and_empty_table(spark):
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), lit(False), n_passes=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.unigram_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0
    assert score_documents(documents(spark, []), lit(True), n_passes=1).collect() == []
