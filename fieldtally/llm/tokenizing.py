"""Encode texts as token IDs on executors, using a Hugging Face ``tokenizers`` file."""

import os
import unicodedata
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fieldtally.llm.chunks import map_chunks, get_bytes_and_offsets
from fieldtally.llm.words import split_words
from fieldtally.scratch import release_native_memory

# Each worker caches the token IDs of the first words it sees, without eviction (about 150 MB).
_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_CHARS = 32

_WORDS_PER_CALL = 100

# A plain word has only Latin, Greek and Cyrillic letters that remain letters when normalised and lowercased.
_PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if letter.lower().isalpha() and unicodedata.is_normalized("NFC", letter)
)
_TRAILING_PUNCTUATION = ".,;:!?"

_PROBE_TEXT = " It's  ONE\ttest,\r\n\n2 lines: \xc9Σ! ́x \x0b\x0cEnd. ?"

_TOKENIZER_TRAITS_SCHEMA = "width int, ends_word binary, fits boolean"


@dataclass
class _WorkerState:
    """The serialized tokenizer, plus the tokenizer instance and word cache that each worker builds lazily."""

    definition: bytes
    remembered: dict[str, bytes] = field(default_factory=dict)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_native_memory()
        return tokenizer


class TokenEncoder:
    """Encodes each text as its token IDs plus ``end_id``, in little-endian unsigned integers of ``width`` bytes.

    The tokenizer file is read on the driver but deserialized only on executors, because the loaded
    tokenizer takes many times the file's size in memory.

    ``by_word`` is several times faster because each distinct word is tokenized once. It gives the same IDs
    for a BPE tokenizer with an end-of-word suffix that lowercases, drops whitespace and splits letters from
    punctuation. Using it with other tokenizers raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        end_id: int,
        by_word: bool = False,
    ) -> None:
        self._shared = spark.sparkContext.broadcast(
            _WorkerState(Path(tokenizer_path).read_bytes())
        )
        self._end_id, self._by_word = end_id, by_word
        traits_df = map_chunks(
            spark.range(1, numPartitions=1),
            self._inspect,
            _TOKENIZER_TRAITS_SCHEMA,
            [],
            iter,
        )
        ((self.width, ends_word, is_compatible),) = traits_df.collect()
        self._ends_word = np.frombuffer(ends_word, bool)
        if not is_compatible:
            raise ValueError(
                f"{tokenizer_path} heeds case or white space, so it cannot be applied word by word."
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        encoded = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        release_native_memory()
        end_token = self._end_id.to_bytes(self.width, "little")
        return [ids + end_token for ids in encoded]

    def _inspect(self, _: pa.RecordBatch) -> list[list]:
        """Return the ID width in bytes, the end-of-word mask, and whether the encoding mode is supported."""
        tokenizer = self._shared.value.tokenizer
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.width = 2 if max(self._end_id, *vocabulary.values()) < 2**16 else 4
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        is_compatible = not self._by_word or (
            suffix
            and self._encode_by_word(pa.array([_PROBE_TEXT]))
            == self._encode_each([_PROBE_TEXT])
        )
        return [[self.width], [self._ends_word.tobytes()], [bool(is_compatible)]]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenize = self._shared.value.tokenizer.encode_batch_fast
        return [
            encoding.ids
            for batch in batched(texts, 64)
            for encoding in tokenize(batch, add_special_tokens=False)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, f"<u{self.width}").tobytes() for ids in self._ids(texts)]

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        """Encode plain words in batches to amortize call overhead, then split at end-of-word tokens."""
        batch_ids = self._ids(
            [" ".join(batch) for batch in batched(words, _WORDS_PER_CALL)]
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), f"<u{self.width}")
        data = ids.tobytes()
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * self.width
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return [data[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode word by word, lowercasing plain words and splitting off trailing punctuation for more cache hits."""
        words = split_words(texts)
        suffixes = pc.utf8_ltrim(words.vocabulary, _PLAIN_LETTERS)
        is_plain = pc.is_in(suffixes, pa.array(["", *_TRAILING_PUNCTUATION]))
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, _TRAILING_PUNCTUATION)),
            words.vocabulary,
        )
        token_bytes = pc.binary_join_element_wise(
            self._look_up(stems), self._look_up(pc.if_else(is_plain, suffixes, "")), b""
        )
        data, offsets = get_bytes_and_offsets(token_bytes.take(words.codes))
        return [
            data[start:end].tobytes() for start, end in pairwise(offsets[words.offsets])
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        cache = self._shared.value.remembered
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        token_bytes = np.fromiter(
            map(cache.get, distinct_words), object, len(distinct_words)
        )
        is_plain = np.array(
            pc.equal(pc.utf8_ltrim(encoded.dictionary, _PLAIN_LETTERS), "")
        ) & (distinct_words != "")
        is_miss = np.equal(token_bytes, None)
        for mask, encode in (
            (is_miss & is_plain, self._encode_plain),
            (is_miss & ~is_plain, self._encode_each),
        ):
            token_bytes[mask] = np.fromiter(
                encode(distinct_words[mask].tolist()), object
            )
        cacheable = (
            entry
            for entry in zip(distinct_words[is_miss], token_bytes[is_miss])
            if len(entry[0]) <= _MAX_CACHED_WORD_CHARS
        )
        cache.update(islice(cacheable, _MAX_CACHED_WORDS - len(cache)))
        return pa.array(token_bytes, pa.binary()).take(encoded.indices)
