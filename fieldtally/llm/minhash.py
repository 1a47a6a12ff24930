"""b-bit MinHash sketches of word shingles, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldtally.llm.chunks import lengths_to_offsets, get_bytes_and_offsets
from fieldtally.llm.words import mix64, split_words, window_hashes

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
)

# Number of standard errors an estimate may fall below the threshold before the candidate pair is pruned.
_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Detect near-duplicates: texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    A sketch has ``bands * rows`` MinHash values. With the defaults, the false negative rate is about 3e-6
    for a pair exactly at the threshold, and below 1e-11 for a pair at 85% similarity.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("The bits kept of each minimum must be 1, 2, 4, 8 or 16.")

    @property
    def n_minima(self) -> int:
        return self.bands * self.rows

    @property
    def min_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair to be verified against its full shingle sets."""
        collision_prob = 2.0**-self.bits
        threshold = self.min_percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - _MARGIN * (
            match_prob * (1 - match_prob) / self.n_minima
        ) ** 0.5 / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short non-empty texts are padded to one shingle."""
        words = split_words(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingle_hashes = window_hashes(padded, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(lengths_to_offsets(words.counts + padding).tolist()):
            sorted_hashes = np.sort(
                shingle_hashes[start : max(end - self.shingle_words + 1, start)]
            )
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return shingle_sets

    def sketch(self, texts: pa.Array) -> list:
        """Compute the ``SKETCH_SCHEMA`` columns. ``digest`` hashes the full shingle set and is null if it is empty.

        LSH buckets use full-width MinHash values, so b-bit truncation only affects the signature's accuracy.
        """
        shingle_sets = self.shingle_sets(texts)
        min_hashes = self._minima(shingle_sets)
        buckets = (
            min_hashes.reshape(len(shingle_sets), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )
        lanes = 64 // self.bits
        low_bits = np.pad(
            min_hashes & (2**self.bits - 1), ((0, 0), (0, -self.n_minima % lanes))
        )
        signatures = (
            low_bits.reshape(len(shingle_sets), -1, lanes)
            << np.arange(0, 64, self.bits, np.uint64)
        ).sum(axis=2)
        return [
            list(map(len, shingle_sets)),
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            [signature.tobytes() for signature in signatures],
            list(buckets),
        ]

    def estimate(
        self, left_signatures: np.ndarray, right_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarity from the fraction of matching MinHash values, corrected for b-bit collisions."""
        mismatches = left_signatures ^ right_signatures
        for shift in (8, 4, 2, 1):
            if shift < self.bits:
                mismatches |= mismatches >> shift
        mismatches &= (2**64 - 1) // (2**self.bits - 1)
        return 1 - np.bitwise_count(mismatches).sum(axis=-1) / self.n_minima / (
            1 - 2.0**-self.bits
        )

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> list[bool]:
        """Return whether each pair meets the threshold, using exact Jaccard similarity on the full shingle sets."""
        results = []
        for left, right in zip(
            self.shingle_sets(left_texts), self.shingle_sets(right_texts)
        ):
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            results.append(
                n_shared > 0
                and 100 * n_shared
                >= self.min_percent * (len(left) + len(right) - n_shared)
            )
        return results

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash values. Odd multipliers permute the odd 32-bit integers; minima skew small, so are rehashed."""
        sizes = np.array(list(map(len, shingle_sets)))
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = mix64(np.concatenate(shingle_sets)).astype(np.uint32) | 1
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.n_minima, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.zeros((len(shingle_sets), self.n_minima), np.uint64)
        products = np.empty_like(values)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=products), starts
                )
                for multiplier in multipliers
            ]
        )
        return mix64(min_hashes | np.arange(self.n_minima, dtype=np.uint64) << 32)


def unpack_signatures(signatures: pa.Array) -> np.ndarray:
    """Convert a non-empty array of packed signatures to a uint64 matrix with one row per signature."""
    return (
        get_bytes_and_offsets(signatures)[0]
        .view(np.uint64)
        .reshape(len(signatures), -1)
    )
