"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables for two synthetic languages.
SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "ing"],
    "de": ["sch", "ein", "ung", "ver", "keit", "zu", "ä", "ß", "pf", "lich", "ge"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "text_hash",
    "row",
    "node",
    "root",
    "count",
    "group",
    "x",
    "kept",
    "score",
    "spans",
    "n_copies",
    "_route",
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences and paragraphs of synthetic words."""
    rng = random.Random(seed)
    words = []
    starts_sentence = True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate prose with one of four quality defects, selected by the seed."""
    words = split_words(make_prose(seed))
    return [
        " ".join(f"{word}{'#$%&*'[len(word) % 5] * 3}" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c ", "en", None),
        (9004, "One", None, "web"),
        (9005, "one\n", "de", "web"),
        (9006, "É é İ \x1c \x00 😀 ſ K\x85", "en", "web"),
        (9007, make_prose(9007, 40_000), "en", "web"),
        (9008, "x" * 1_200_000, "en", "web"),
        *[(9009, make_prose(9009), "en", "web")] * 2,
        (9010, make_prose(9010), "en", "web"),
        (9010, make_prose(9011), "en", "web"),
        (None, make_prose(9012), "en", "web"),
        (None, None, None, None),
        (-(2**62), make_prose(9013), "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding columns to test for name collisions."""
    records = [
        {"lang": "en", "source": "web"} | dict(zip(_COLUMNS, row)) for row in rows
    ]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(_COLUMNS))
    ).repartition(n_partitions)
    return docs.withColumns(
        {
            name: lit(f"own {name}")
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        }
    )
