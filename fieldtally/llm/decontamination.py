"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark text are normalized to words: runs of digits, lowercased ASCII letters and
non-ASCII characters. Matching therefore ignores ASCII case, ASCII punctuation and line breaks.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, lit

from fieldtally.llm.chunks import (
    in_chunks,
    map_chunks,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from fieldtally.llm.documents import DOC_KEY, select_keyed_texts, sanitize_text
from fieldtally.operators.joins import null_safe_join
from fieldtally.scratch import materialize

# Each pattern character adds at most one trie node (about 50 bytes) in every Python worker.
MAX_AUTOMATON_CHARS = 5_000_000

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else _SPACE for byte in range(256)
).lower()

_CONTAMINATION_SCHEMA = """
    n_words bigint, n_hit bigint, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``n_words``, ``n_hit`` (matched words), ``item_ids`` and ``spans``.

    Patterns are the word n-grams of length ``ngram_size`` in the benchmark ``fields``, such as question and
    answer. A shorter field yields one pattern; a null field or one without words yields none. ``item_ids``
    lists the matching items as sorted strings; an item without an ``item_id`` matches but is not listed.
    ``spans`` are the maximal runs of matched words, as code point offsets into the original text.

    With all patterns in one automaton, each text is scanned once with no shuffle. A benchmark larger than
    ``automaton_chars`` is split across several automata, whose matches are merged to give the same result.
    """
    texts = select_keyed_texts(docs)
    scan_input = texts.withColumns(
        {"item_ids": lit(None).cast("array<string>"), "spans": lit(None).cast("string")}
    )
    matches = None
    for automaton in _build_automata(benchmark, fields, ngram_size, automaton_chars):
        if matches is not None:
            hits = (
                matches.filter("n_hit > 0")
                .select(*DOC_KEY, "item_ids", "spans")
                .dropDuplicates(DOC_KEY)
            )
            scan_input = null_safe_join(
                texts, materialize(hits, "contamination"), DOC_KEY, "left"
            )
        matches = _append_matches(scan_input, automaton)
    return matches


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag. Null and empty texts are kept.

    Rows are filtered within their partition, so no join or shuffle is needed however many are dropped.
    """
    clean_docs = None
    for automaton in _build_automata(benchmark, fields, ngram_size, automaton_chars):
        clean_docs = _filter_unmatched(
            docs if clean_docs is None else materialize(clean_docs, "uncontaminated"),
            automaton,
        )
    return clean_docs


def _build_automata(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int, max_chars: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield at least one automaton. The driver holds one benchmark partition and one automaton at a time."""
    passages = explode(
        array(*(col(name).cast("string").cast("binary") for name in fields))
    )
    items = benchmark.select(col("item_id").cast("string"), passages.alias("passage"))
    patterns, n_chars = defaultdict(set), 0
    for item_id, passage in items.dropna(subset="passage").toLocalIterator():
        words = bytes(passage).translate(_NORMALISATION_TABLE).split()
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            pattern = b" %b " % b" ".join(words[start : start + ngram_size])
            if n_chars + len(pattern) > max_chars and patterns:
                yield _build_automaton(patterns)
                patterns, n_chars = defaultdict(set), 0
            n_chars += len(pattern)
            patterns[pattern].add(item_id)
    yield _build_automaton(patterns)


def _build_automaton(patterns: dict[bytes, set[str | None]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in patterns.items():
        automaton.add_word(
            pattern.decode("latin-1"),
            (pattern.count(b" ") - 1, tuple(item_ids - {None})),
        )
    automaton.make_automaton()
    return automaton


def _append_matches(texts: DataFrame, automaton: ahocorasick.Automaton) -> DataFrame:
    """Merge the automaton's matches into each row's existing ``item_ids`` and ``spans``."""
    automaton_bc = texts.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )

    def scan_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        previous_matches = zip(
            chunk["item_ids"].to_pylist(), chunk["spans"].to_pylist()
        )
        for text, normalized, (item_ids, spans) in zip(
            chunk["text"], _normalise_texts(chunk["text"]), previous_matches
        ):
            item_ids = set(item_ids or ())
            hits = [(span["first_word"], span["n_words"]) for span in spans or ()]
            scan_offset = words_before = 0
            for end, (n_words, matched_ids) in (
                automaton_bc.value.iter(normalized) if automaton_bc.value else ()
            ):
                words_before += normalized.count(" ", scan_offset, end)
                scan_offset = end
                hits.append((words_before - n_words, n_words))
                item_ids.update(matched_ids)
            spans = _to_original_spans(text.as_py(), hits) if hits else []
            yield normalized.count(" ") - 1, sum(span[-1] for span in spans), sorted(
                item_ids
            ), spans

    return map_chunks(
        texts, lambda chunk: zip(*scan_chunk(chunk)), _CONTAMINATION_SCHEMA, DOC_KEY
    )


def _filter_unmatched(docs: DataFrame, automaton: ahocorasick.Automaton) -> DataFrame:
    """Keep rows whose text matches none of the automaton's patterns. Each scan stops at the first match."""
    if not len(automaton):
        return docs
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf("boolean")
    def has_match(texts: pa.Array) -> pa.Array:
        chunks = in_chunks([pa.record_batch({"text": texts})])
        normalized_texts = (
            normalized
            for chunk in chunks
            for normalized in _normalise_texts(chunk["text"])
        )
        return pa.array(
            [
                any(automaton_bc.value.iter(normalized))
                for normalized in normalized_texts
            ],
            pa.bool_(),
        )

    return docs.filter(~has_match(sanitize_text()))


def _normalise_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text's words, separated and padded by single spaces, with one character per byte (Latin-1)."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.insert(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8),
        offsets[1:],
        _SPACE,
    )
    in_word = padded != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    for start, end in pairwise(lengths_to_offsets(np.diff(offsets) + 1)):
        yield " " + padded[start:end][keep_mask[start:end]].tobytes().decode("latin-1")


def _to_original_spans(
    text: str, hits: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int, int]]:
    """Merge adjacent or overlapping word ranges and map them to offsets in the original text."""
    word_bounds = np.fromiter(
        (word.span() for word in _WORD_PATTERN.finditer(text)), (np.int64, 2)
    )
    is_hit = np.zeros(len(word_bounds), np.int8)
    for start, n_words in hits:
        is_hit[start : start + n_words] = 1
    merged_ranges = np.flatnonzero(np.diff(is_hit, prepend=0, append=0)).reshape(-1, 2)
    return [
        (word_bounds[start, 0], word_bounds[end - 1, 1], start, end - start)
        for start, end in merged_ranges
    ]
