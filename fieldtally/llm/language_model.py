"""Score documents with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end token. States emit *symbols*: the end token,
a common word, or a class of rare words grouped by suffix. Within a class, word probabilities use add-0.5
smoothing, with an extra 0.5 reserved for unseen words. The model therefore covers the full vocabulary
while broadcasting only the common words; rare words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from fieldtally.llm import hidden_markov
from fieldtally.llm.chunks import (
    in_chunks,
    map_chunks,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
    sum_over_partitions,
)
from fieldtally.llm.documents import select_keyed_texts
from fieldtally.llm.hidden_markov import Trellis
from fieldtally.llm.words import split_words, word_lists
from fieldtally.operators.joins import HotKeys, key_hash, salted_join
from fieldtally.scratch import materialize

# Symbol IDs are uint16: rare-word classes first, then the end token, then the common words.
N_CLASSES = 256
END_SYMBOL = N_CLASSES
MAX_COMMON_WORDS = 2**16 - END_SYMBOL - 1

# Words below this count occur too rarely to estimate per-state emission probabilities.
_MIN_COMMON_COUNT = 8

_END_WORD = ""
_COUNT_BINS_PER_DOUBLING = 4

_sequence_chunks = partial(in_chunks, column="symbols")


@dataclass(frozen=True)
class Vocabulary:
    """Training vocabulary. ``counts`` holds the token count per symbol, ``class_sizes`` the distinct words per class."""

    common_words: pa.Array
    rare_words: DataFrame
    counts: np.ndarray
    class_sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def size(self) -> int:
        return int(self.class_sizes.sum() + np.count_nonzero(self.counts[END_SYMBOL:]))

    @property
    def masses(self) -> np.ndarray:
        """Smoothed symbol counts, adding 0.5 for each word a symbol represents."""
        return self.counts + 0.5 * (
            1 + np.pad(self.class_sizes, (0, len(self.counts) - N_CLASSES))
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    n_states: int = 8,
    n_passes: int = 5,
    max_common_words: int = MAX_COMMON_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Train with ``n_passes`` Baum-Welch iterations on the rows matching ``is_training``, then score every row.

    Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    and two log10 probabilities of the full text: ``unigram_score`` from an add-0.5 smoothed unigram model,
    and ``score`` from the HMM.

    A null or empty text contains only the end token. Duplicate rows are each counted and scored. A null
    ``is_training`` is treated as false. If the training set is empty, all tokens are unseen.
    """
    texts = select_keyed_texts(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    ).drop("text_hash")
    vocabulary = build_vocabulary(
        texts.where("is_training").select("text"), max_common_words
    )
    sequences = encode(texts, vocabulary)
    model = train_hmm(
        sequences.where("is_training"), vocabulary, n_states, n_passes, seed
    )

    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    symbol_sequences = sequences.drop("rare_words")
    scored = map_chunks(
        symbol_sequences,
        lambda chunk: [
            _build_trellis(broadcast_model.value, chunk).log10_likelihoods()
        ],
        "symbol_score double",
        symbol_sequences.drop("symbols").columns,
        _sequence_chunks,
    )
    rare_word_stats = _compute_rare_word_stats(sequences, vocabulary)
    return (
        scored.join(rare_word_stats, "row_no", "left")
        .fillna(0, ["n_rare_known", "rare_gain"])
        .select(
            "doc_id",
            "is_training",
            "n_tokens",
            (col("n_common_known") + col("n_rare_known")).alias("n_known"),
            lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            (col("unigram_floor") + col("rare_gain")).alias("unigram_score"),
            (col("symbol_score") + col("class_floor") + col("rare_gain")).alias(
                "score"
            ),
        )
    )


def build_vocabulary(
    texts: DataFrame, max_common_words: int = MAX_COMMON_WORDS
) -> Vocabulary:
    """Compute exact word counts and split at a frequency cutoff that yields at most ``max_common_words`` common words."""
    partial_counts = texts.mapInArrow(
        _count_words, "word string, word_class int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word", "word_class").agg(F.sum("count").alias("count")),
        "words",
    )
    is_word = col("word") != _END_WORD
    binned = counts.withColumn(
        "bin", when(is_word, floor(log2("count") * _COUNT_BINS_PER_DOUBLING))
    )
    histogram = binned.groupBy("bin", "word_class").agg(
        count("*").alias("words"), F.sum("count").alias("tokens")
    )
    histogram_pdf = histogram.toArrow().to_pandas()

    cumulative_words = histogram_pdf.groupby("bin")["words"].sum().iloc[::-1].cumsum()
    bins_over_limit = cumulative_words.index[
        cumulative_words > min(max_common_words, MAX_COMMON_WORDS)
    ]
    cutoff_bin = float(
        max(
            [
                np.log2(_MIN_COMMON_COUNT) * _COUNT_BINS_PER_DOUBLING,
                *(bins_over_limit + 1),
            ]
        )
    )
    common_counts = (
        binned.where(col("bin") >= cutoff_bin)
        .select("word", "count")
        .toArrow()
        .sort_by("word")
    )
    class_totals = (
        histogram_pdf[histogram_pdf["bin"] < cutoff_bin]
        .groupby("word_class")
        .sum()
        .reindex(range(N_CLASSES), fill_value=0)
    )
    n_texts = histogram_pdf.loc[histogram_pdf["bin"].isna(), "tokens"].sum()
    return Vocabulary(
        common_counts["word"].combine_chunks(),
        binned.where(col("bin") < cutoff_bin).select("word", "count"),
        np.concatenate(
            [class_totals["tokens"], [n_texts], common_counts["count"].to_numpy()]
        ),
        class_totals["words"].to_numpy(),
    )


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each text as ``symbols`` and ``rare_words``, with the score terms that need no rare-word counts.

    ``unigram_floor`` and ``class_floor`` treat every rare word as unseen. Rows are sorted by length within
    each partition, because a chunk takes as many time steps as its longest sequence.
    """
    word_counts = np.concatenate([np.zeros(N_CLASSES), vocabulary.counts[END_SYMBOL:]])
    symbol_stats = [
        word_counts > 0,
        np.log10(
            (word_counts + 0.5) / (vocabulary.n_tokens + 0.5 * (vocabulary.size + 1))
        ),
        np.log10((word_counts + 0.5) / vocabulary.masses),
    ]
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (vocabulary.common_words, symbol_stats)
    )
    schema = """
        n_tokens bigint, symbols binary, rare_words array<string>,
        n_common_known bigint, unigram_floor double, class_floor double
    """
    chunker = partial(in_chunks, n_bytes=2**22)
    encoded = map_chunks(
        texts,
        partial(_encode_chunk, broadcast_vocab),
        schema,
        texts.drop("text").columns,
        chunker,
    )
    with_row_ids = encoded.sortWithinPartitions("n_tokens").withColumn(
        "row_no", monotonically_increasing_id()
    )
    return materialize(with_row_ids, "sequences")


def train_hmm(
    sequences: DataFrame,
    vocabulary: Vocabulary,
    n_states: int,
    n_passes: int,
    seed: int = 0,
) -> np.ndarray:
    """Train the HMM with Baum-Welch. Each pass sums expected counts across partitions and re-estimates the model."""
    frequencies = vocabulary.masses / vocabulary.masses.sum()
    model = hidden_markov.init_model(frequencies, n_states, seed)
    for _ in range(n_passes):
        broadcast_model = sequences.sparkSession.sparkContext.broadcast(model)
        counts = sum_over_partitions(
            sequences.select("symbols"),
            partial(_expected_counts, broadcast_model),
            model.shape,
        )
        broadcast_model.destroy()
        model = hidden_markov.reestimate(counts, frequencies)
    return model


def assign_word_classes(words: pa.Array) -> np.ndarray:
    """Assign each word to a class by hashing its last two bytes."""
    data, offsets = get_bytes_and_offsets(words)
    last_idx = offsets[1:] - 1
    second_last_idx = np.maximum(offsets[1:] - 2, offsets[:-1])
    return (data[second_last_idx].astype(np.int32) * 31 + data[last_idx]) % N_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = ["word", "word_class", "count"]
    for chunk in in_chunks(batches, n_bytes=2**24):
        words, counts = (
            word_lists(pc.ascii_lower(chunk["text"])).flatten().value_counts().flatten()
        )
        yield pa.record_batch([words, assign_word_classes(words), counts], column_names)
        yield pa.record_batch(
            [
                pa.array([_END_WORD], words.type),
                pa.array([END_SYMBOL], pa.int32()),
                [len(chunk)],
            ],
            column_names,
        )


def _encode_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> list:
    common_words, symbol_stats = shared.value
    words = split_words(pc.ascii_lower(chunk["text"]))
    common_indices = (
        pc.index_in(words.vocabulary, common_words).fill_null(-1).to_numpy()
    )
    symbols = np.where(
        common_indices < 0,
        assign_word_classes(words.vocabulary),
        END_SYMBOL + 1 + common_indices,
    )[words.codes]
    is_rare = symbols < N_CLASSES
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(is_rare)[words.offsets],
        words.vocabulary.take(words.codes[is_rare]),
    )

    symbols, offsets = np.insert(
        symbols, words.offsets[1:], END_SYMBOL
    ), lengths_to_offsets(words.counts + 1)
    sequences = [
        sequence.tobytes()
        for sequence in np.split(symbols.astype("<u2"), offsets[1:-1])
    ]
    return [
        words.counts + 1,
        sequences,
        rare_words,
        *(segment_sums(values[symbols], offsets) for values in symbol_stats),
    ]


def _build_trellis(model: np.ndarray, chunk: pa.RecordBatch) -> Trellis:
    data, offsets = get_bytes_and_offsets(chunk["symbols"])
    return Trellis(model, data.view("<u2"), offsets // 2)


def _expected_counts(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros_like(model.value)
    for chunk in _sequence_chunks(batches):
        counts += _build_trellis(model.value, chunk).expected_counts()
    return counts


def _compute_rare_word_stats(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return, per row, the number of rare tokens seen in training and the log10 probability they add.

    A word that is rare in training can still be frequent in other documents and skew the join. These hot
    keys go through a separate salted join, so the remaining rows are shuffled without a salt column.
    """
    occurrences = sequences.select("row_no", explode("rare_words").alias("word"))
    counts = vocabulary.rare_words
    hot_keys = HotKeys(
        sequences.where("NOT is_training").select(explode("rare_words").alias("word")),
        ["word"],
    )
    if hot_keys.hashes:
        is_hot = key_hash("word").isin(hot_keys.hashes)
        hot_matches = salted_join(
            occurrences.where(is_hot),
            counts.where(is_hot),
            ["word"],
            salt="row_no",
            hot=hot_keys,
        )
        matches = (
            occurrences.where(~is_hot).join(counts, "word").unionByName(hot_matches)
        )
    else:
        matches = occurrences.join(counts, "word")
    log_prob_gain = F.sum(log10(2 * col("count") + 1))
    return matches.groupBy("row_no").agg(
        count("*").alias("n_rare_known"), log_prob_gain.alias("rare_gain")
    )
