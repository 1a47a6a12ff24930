"""A naive Bayes classifier that estimates each document's probability distribution over domains."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from fieldtally.llm.chunks import (
    in_chunks,
    map_chunks,
    segment_sums,
    sum_over_partitions,
)
from fieldtally.llm.documents import DOC_KEY, select_keyed_texts, sanitize_text
from fieldtally.llm.words import EncodedWords, split_words

_N_FEATURES = 2**16

# Naive Bayes assumes words are independent, which makes it overconfident on long texts. Scaling the
# log-likelihood to at most this many average words lets a mixed text keep probability in both domains.
_EVIDENCE_WORDS = 8


@dataclass(frozen=True)
class DomainClassifier:
    """A trained model. ``log_likelihoods`` has one row per hashed word feature and one column per domain."""

    domains: list[str]
    log_likelihoods: np.ndarray
    log_priors: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``DOC_KEY``, ``n_tokens`` (words) and the ``posterior`` over ``domains``. Empty texts get the prior."""
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.log_likelihoods, self.log_priors)
        )

        def compute_posteriors(chunk: pa.RecordBatch) -> list:
            log_likelihoods, log_priors = model_bc.value
            words, features = _hash_words(chunk["text"])
            weights = _EVIDENCE_WORDS / np.maximum(words.counts, _EVIDENCE_WORDS)
            scores = (
                log_priors
                + segment_sums(log_likelihoods.take(features, axis=0), words.offsets)
                * weights[:, None]
            )
            exp_scores = np.exp(
                scores - scores.max(axis=1, keepdims=True, initial=-np.inf)
            )
            return [
                words.counts,
                list(exp_scores / exp_scores.sum(axis=1, keepdims=True)),
            ]

        return map_chunks(
            select_keyed_texts(docs),
            compute_posteriors,
            "n_tokens bigint, posterior array<double>",
            DOC_KEY,
        )


def train_domain_classifier(
    examples: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Train on the word counts of all ``examples`` (``text``, ``domain``) labelled with one of ``domains``.

    Domains whose examples contain no words are excluded from the classifier.
    """
    domain_index = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    training_df = examples.select(
        sanitize_text().alias("text"), domain_index.alias("domain")
    ).filter("domain >= 0")
    counts = sum_over_partitions(
        training_df, partial(_count_words, len(domains)), (_N_FEATURES, len(domains))
    )
    trained_indices = np.flatnonzero(counts.any(axis=0))
    counts, totals = counts[:, trained_indices], counts[:, trained_indices].sum(axis=0)
    # Smooth in proportion to domain size so that unseen words do not favor any domain.
    frequencies = counts / totals + 0.5 / max(totals.sum(), 1)
    log_likelihoods = np.log(frequencies / frequencies.sum(axis=0))
    return DomainClassifier(
        [domains[index] for index in trained_indices],
        log_likelihoods,
        np.log(totals / totals.sum()),
    )


def _hash_words(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words, words.hashes().view(np.int64) & (_N_FEATURES - 1)


def _count_words(n_domains: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(_N_FEATURES * n_domains, np.int64)
    for chunk in in_chunks(batches):
        words, features = _hash_words(chunk["text"])
        flat_indices = features * n_domains + np.repeat(
            chunk["domain"].to_numpy(), words.counts
        )
        counts += np.bincount(flat_indices, minlength=len(counts))
    return counts.reshape(_N_FEATURES, n_domains)
