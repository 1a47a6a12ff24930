"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012). A text is represented as a set of hashed n-grams:
word unigrams and bigrams, and word-shape n-grams of length one to three. Each n-gram is scaled by its
log-count ratio between good and bad documents, and the vector is L2-normalized.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from fieldtally.llm.chunks import (
    in_chunks,
    map_chunks,
    get_bytes_and_offsets,
    segment_sums,
    sum_over_partitions,
)
from fieldtally.llm.documents import select_keyed_texts, broadcast_decisions_if_small
from fieldtally.llm.linear_svm import (
    SparseVector,
    fit_linear_svm,
    fit_platt_scaling,
    sigmoid,
)
from fieldtally.llm.words import EncodedWords, mix64, split_words, window_hashes

_FEATURE_BITS = 18
N_FEATURES = 2**_FEATURE_BITS

_CALIBRATION_FOLDS = 3

# Map lowercase letters and non-ASCII bytes to "a", uppercase letters to "A" and digits to "0". Punctuation is unchanged.
_BYTE_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log-odds of a good text is ``intercept`` plus ``weights`` times the scaled, normalized n-grams."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1. Uses only the text and needs no shuffle.

        A null or empty text has no n-grams, so its score is the sigmoid of the intercept.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.ratios**2, self.ratios * self.weights, self.intercept)
        )

        def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
            squared_ratios, weighted_ratios, intercept = broadcast_params.value
            features, offsets = extract_ngram_sets(chunk["text"])
            norms = np.sqrt(segment_sums(squared_ratios[features], offsets))
            return [
                sigmoid(
                    segment_sums(weighted_ratios[features], offsets)
                    / np.where(norms, norms, 1)
                    + intercept
                )
            ]

        return map_chunks(
            select_keyed_texts(docs).select("doc_id", "text"),
            score_chunk,
            "score double",
            ["doc_id"],
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_ngrams: int = 8_000_000,
) -> QualityModel:
    """Train on the documents labeled 0 or 1 in the ``label_column`` of ``labels``.

    Log-count ratios are computed over all labeled documents. The SVM is fitted in a single task on a
    sample, selected by text hash, of at most ``max_examples`` texts and ``max_ngrams`` n-grams in
    total. Its margins are calibrated by cross-validation within the sample.

    Other label values, null IDs and IDs with conflicting labels are ignored. With no labeled documents
    every score is 0.5, and with only one class every score is biased toward that class.
    """
    binary_labels = labels.filter(col(label_column).isin(0, 1)).select(
        "doc_id", col(label_column).cast("int").alias("label")
    )
    consistent_labels = (
        binary_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    examples = (
        select_keyed_texts(docs)
        .join(broadcast_decisions_if_small(consistent_labels), "doc_id")
        .select("text", col("label").cast("int"))
    )

    counts = sum_over_partitions(examples, _count_ngrams, (N_FEATURES + 1, 2))
    counts, n_examples = counts[:-1], counts[-1].sum()
    sample_fraction = min(
        max_examples / max(n_examples, 1), max_ngrams / max(counts.sum(), 1)
    )
    sampled_texts = examples.withColumn(
        "draw", xxhash64("text") / 2.0**64 + 0.5
    ).filter(col("draw") <= float(sample_fraction))
    sample = map_chunks(
        sampled_texts.distinct(), _ngram_lists, "ngrams array<int>", ["draw", "label"]
    )

    fit_partition = partial(_fit_on_sample, counts, cost, max_examples, max_ngrams)
    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "label")
    fitted_weights = sorted_sample.mapInArrow(fit_partition, "weight double").toArrow()[
        "weight"
    ]
    weights = (
        fitted_weights.to_numpy() if len(fitted_weights) else np.zeros(N_FEATURES + 1)
    )
    return QualityModel(log_count_ratios(counts), weights[:-1], float(weights[-1]))


def extract_ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams in one flat array, and the offsets that delimit the texts."""
    words = split_words(texts)
    text_indices = words.owners().astype(
        np.min_scalar_type(max(len(texts), 1) * N_FEATURES)
    )
    packed_keys = []
    for hashes, ngram_sizes in (
        (words.hashes(), (1, 2)),
        (_shape_hashes(words), (1, 2, 3)),
    ):
        for ngram_size in ngram_sizes:
            features = (
                window_hashes(hashes, ngram_size) >> (64 - _FEATURE_BITS)
            ).astype(text_indices.dtype)
            start_text_indices = text_indices[: len(features)]
            packed_keys.append(
                (start_text_indices << _FEATURE_BITS | features)[
                    start_text_indices == text_indices[ngram_size - 1 :]
                ]
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = np.concatenate(
        [packed_keys[:1], packed_keys[1:][packed_keys[1:] != packed_keys[:-1]]]
    ).astype(np.int64)
    return packed_keys & (N_FEATURES - 1), np.searchsorted(
        packed_keys, np.arange(len(texts) + 1) * N_FEATURES
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log ratio of relative frequency in class 1 to class 0, from document counts per label.

    Smoothing is proportional to class size, so an unseen n-gram has a log ratio of 0.
    """
    totals = counts.sum(axis=0) + 1
    frequencies = counts / totals + 2 / totals.sum()
    return np.log(frequencies[:, 1] / frequencies[:, 0])


def _shape_hashes(words: EncodedWords) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last byte, and whether it repeats the previous word."""
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    byte_classes = np.frombuffer(_BYTE_SHAPE_TABLE, np.uint8).astype(np.uint64)
    shapes = mix64(
        byte_classes[data[offsets[:-1]]] << 8 | byte_classes[data[offsets[1:] - 1]]
    )[words.codes]
    is_repeat = np.diff(words.codes, prepend=-1) == 0
    is_repeat[words.offsets[:-1][words.counts > 0]] = False
    return shapes + is_repeat


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count documents per n-gram and label. The last row holds the total number of documents per label."""
    counts = np.zeros(2 * (N_FEATURES + 1), np.int64)
    for chunk in in_chunks(batches):
        (features, offsets), labels = (
            extract_ngram_sets(chunk["text"]),
            chunk["label"].to_numpy(),
        )
        counts += np.bincount(
            2 * features + np.repeat(labels, np.diff(offsets)), minlength=len(counts)
        )
        counts[-2:] += np.bincount(labels, minlength=2)
    return counts.reshape(-1, 2)


def _ngram_lists(chunk: pa.RecordBatch) -> list[pa.Array]:
    features, offsets = extract_ngram_sets(chunk["text"])
    return [pa.ListArray.from_arrays(offsets, features.astype(np.int32))]


def _fit_on_sample(
    counts: np.ndarray,
    cost: float,
    max_examples: int,
    max_ngrams: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fit the SVM and yield its calibrated weights, followed by the intercept."""
    ngram_sets = []
    labels = []
    ngram_budget = max_ngrams
    for batch in batches:
        for ngrams, label in zip(batch["ngrams"], batch["label"].to_pylist()):
            if len(ngram_sets) < max_examples and len(ngrams) <= ngram_budget:
                ngram_budget -= len(ngrams)
                ngram_sets.append(np.array(ngrams.values))
                labels.append(label)
    signs = 2.0 * np.array(labels) - 1

    # Calibrate on out-of-fold margins: a margin is optimistic if the example was used to fit the ratios or weights.
    margins = np.zeros(len(ngram_sets))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        held_out_indices, train_indices, train_counts = (
            np.flatnonzero(folds == fold),
            np.flatnonzero(folds != fold),
            counts.copy(),
        )
        for index in held_out_indices:
            train_counts[ngram_sets[index], labels[index]] -= 1
        vectors = _build_feature_vectors(ngram_sets, log_count_ratios(train_counts))
        weights = fit_linear_svm(
            [vectors[index] for index in train_indices],
            signs[train_indices],
            N_FEATURES + 1,
            cost,
        )
        margins[held_out_indices] = [
            weights[vectors[index][0]] @ vectors[index][1] for index in held_out_indices
        ]

    slope, intercept = fit_platt_scaling(margins, signs)
    weights = slope * fit_linear_svm(
        _build_feature_vectors(ngram_sets, log_count_ratios(counts)),
        signs,
        N_FEATURES + 1,
        cost,
    )
    weights[-1] += intercept
    yield pa.record_batch([weights], ["weight"])


def _build_feature_vectors(
    ngram_sets: Sequence[np.ndarray], ratios: np.ndarray
) -> list[SparseVector]:
    """Build each text's L2-normalized vector of log-count ratios, with a constant bias feature appended."""
    vectors = []
    for ngrams in ngram_sets:
        values = ratios[ngrams]
        values /= np.linalg.norm(values) or 1
        vectors.append(
            (
                np.append(ngrams, np.int32(N_FEATURES)),
                np.append(values, 1).astype(np.float32),
            )
        )
    return vectors
