"""Detect secrets in documents using regex patterns and statistical randomness tests."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    floor,
    least,
    lit,
    log10,
    log2,
)

from fieldtally.llm.chunks import map_chunks
from fieldtally.llm.documents import select_keyed_texts
from fieldtally.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from fieldtally.scratch import materialize

# Maps each kind to (regex, minimum secret length). The capture group holds the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

# Shorter tokens are too easy to guess to be keys, and the randomness tests have little power on them.
MIN_TOKEN_CHARS = 16
MIN_TOKEN_BITS = 80

_TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}}"
_PREFILTER_PATTERN = "|".join(
    [_TOKEN_PATTERN, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
)

# Excludes plain and punctuation-joined words, which have no digit or lowercase-to-uppercase transition.
_ENCODED_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]")

# P-values are binned on a log scale, with 20 bins per decade down to 1e-20.
_BINS_PER_DECADE = 20
_MAX_BIN = 20 * _BINS_PER_DECADE

_SPANS_SCHEMA = """
    spans array<struct<
        kind: string, start: bigint, end: bigint, encoding: string, p_value: double, match_start: bigint
    >>
"""


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of spans with ``kind``, ``start`` and ``end``.

    Offsets are in code points and ``end`` is exclusive. ``start`` is the offset of the secret itself, and
    ``match_start`` that of the full match (the keyword, for an assignment). Spans are ordered by
    ``match_start``, then kind.

    All leftmost non-overlapping matches of each pattern in ``SECRET_PATTERNS`` are reported; null or empty
    text has none. Any other token long enough to be a key gets a ``p_value`` from the randomness tests for
    its ``encoding``.

    Tokens for which randomness is rejected are dropped as ordinary text; the rest get the kind ``random``.
    The Benjamini-Hochberg procedure keeps the expected fraction of truly random tokens among those dropped
    below ``false_discovery_rate``. It runs over the whole corpus, stratified by encoding and length bucket
    because the tests gain power with length. Duplicate tokens count once.

    Texts are scanned once and never shuffled; the thresholds come from a fixed-size histogram.
    """
    texts = select_keyed_texts(docs).select("doc_id", "text")
    candidates = materialize(
        map_chunks(
            texts, lambda chunk: [_scan_texts(chunk["text"])], _SPANS_SCHEMA, ["doc_id"]
        ),
        "secrets",
    )
    tokens = candidates.select(explode("spans").alias("span")).filter(
        col("span.kind") == RANDOM_KIND
    )
    p_values = tokens.select(
        _stratum(col("span")).alias("stratum"), "span.p_value"
    ).distinct()
    histograms = defaultdict(dict)
    for stratum, bin_index, count in (
        p_values.groupBy("stratum", _p_value_bin(col("p_value"))).count().collect()
    ):
        histograms[stratum][bin_index] = count

    cutoffs = {
        stratum: benjamini_hochberg_cutoff(counts, false_discovery_rate)
        for stratum, counts in histograms.items()
    }
    cutoff_map = create_map(
        *(lit(item) for entry in cutoffs.items() for item in entry)
    ).cast("map<string, int>")

    def is_secret(span: Column) -> Column:
        return (span["kind"] != RANDOM_KIND) | (
            _p_value_bin(span["p_value"]) < cutoff_map[_stratum(span)]
        )

    return candidates.select("doc_id", F.filter("spans", is_secret).alias("secrets"))


def benjamini_hochberg_cutoff(
    counts: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the bin of the largest p-value within its Benjamini-Hochberg threshold, given counts per bin."""
    total = rank = sum(counts.values())
    for bin_index in sorted(counts):
        if 10 ** (-bin_index / _BINS_PER_DECADE) <= false_discovery_rate * rank / total:
            return bin_index
        rank -= counts[bin_index]
    return _MAX_BIN + 1


def _p_value_bin(p_value: Column) -> Column:
    """Return the histogram bin, rounding the p-value up to err on the side of reporting a token."""
    return least(floor(-log10(p_value) * _BINS_PER_DECADE), lit(_MAX_BIN))


def _stratum(span: Column) -> Column:
    """Return the stratum key: the encoding and a length bucket, with two buckets per power of two."""
    return concat_ws(
        ":", span["encoding"], floor(2 * log2(span["end"] - span["start"]))
    )


def _scan_texts(texts: pa.Array) -> list[list[tuple]]:
    spans = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        text = texts[index].as_py()
        pattern_spans = list(_find_pattern_spans(text))
        spans[index] = sorted(
            [*pattern_spans, *_find_token_spans(text, pattern_spans)],
            key=lambda span: span[-1],
        )
    return spans


def _find_pattern_spans(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_chars) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_chars:
                yield kind, *match.span(1), None, None, match.start()


def _find_token_spans(text: str, pattern_spans: list[tuple]) -> Iterator[tuple]:
    """Yield spans and p-values for candidate tokens not fully covered by ``pattern_spans``."""
    covered = np.zeros(len(text), bool)
    for _, start, end, *_ in pattern_spans:
        covered[start:end] = True
    for match in re.finditer(_TOKEN_PATTERN, text):
        token = match[0]
        if (
            _ENCODED_PATTERN.search(token)
            and not covered[slice(*match.span())].all()
            and (encoding := infer_encoding(token))
        ):
            alphabet = ENCODINGS[encoding]
            if len(token) * math.log2(len(alphabet)) >= MIN_TOKEN_BITS:
                yield RANDOM_KIND, *match.span(), encoding, randomness_p_value(
                    token, alphabet
                ), match.start()
