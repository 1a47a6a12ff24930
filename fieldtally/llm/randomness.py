"""Statistical tests of whether a string could have been drawn uniformly at random from its encoding's alphabet."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

from fieldtally.llm import chi_squared

# Common alphabets for secret keys, smallest first. Each lists its characters in order of numeric value.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = {
    ord(character): members[0]
    for members in (digits + "+/-_", ascii_uppercase, ascii_lowercase)
    for character in members
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains every character of the token, if any."""
    return next(
        (name for name, alphabet in ENCODINGS.items() if not token.strip(alphabet)),
        None,
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine the tests' p-values using Fisher's method. A value near 0 indicates a non-random token.

    The per-character uniformity test has low power for a short token over a large alphabet, so the
    proportions of digits, uppercase letters and lowercase letters are tested as well.
    """
    values = list(map(alphabet.index, token))
    p_values = [
        uniformity_test(token, alphabet),
        runs_test(values, len(alphabet)),
        serial_test(values),
    ]
    character_classes = alphabet.translate(_CHARACTER_CLASSES)
    if len(set(character_classes)) > 1:
        p_values.append(
            uniformity_test(token.translate(_CHARACTER_CLASSES), character_classes)
        )
    if min(p_values) == 0:
        return 0.0
    return chi_squared.survival_function(
        -2 * sum(map(math.log, p_values)), 2 * len(p_values)
    )


def uniformity_test(token: str, alphabet: str) -> float:
    """Return the p-value of Pearson's chi-squared test that the token's character frequencies match the alphabet's."""
    observed = Counter(token)
    scale = len(token) / len(alphabet)
    expected = {
        character: count * scale for character, count in Counter(alphabet).items()
    }
    statistic = sum(
        (observed[character] - count) ** 2 / count
        for character, count in expected.items()
    )
    return chi_squared.survival_function(statistic, len(expected) - 1)


def runs_test(values: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a runs test that values switch between the alphabet's two halves with probability 0.5."""
    in_upper_half = [2 * value >= alphabet_size for value in values]
    n_transitions = sum(left != right for left, right in pairwise(in_upper_half))
    n_pairs = len(values) - 1
    return _two_sided_p_value((n_transitions - n_pairs / 2) / math.sqrt(n_pairs / 4))


def serial_test(values: Sequence[int]) -> float:
    """Return the p-value of the lag-1 serial correlation test (Knuth, Seminumerical Algorithms, 3.3.2)."""
    n, mean = len(values), sum(values) / len(values)
    centered = [value - mean for value in values]
    sum_of_squares = sum(value * value for value in centered)
    if not sum_of_squares:
        return 0.0
    correlation = (
        sum(left * right for left, right in pairwise([*centered, centered[0]]))
        / sum_of_squares
    )
    return _two_sided_p_value(
        (correlation + 1 / (n - 1)) * (n - 1) / math.sqrt(n * (n - 3) / (n + 1))
    )


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
