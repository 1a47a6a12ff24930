"""Helpers for keying document tables and joining per-document decisions back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fieldtally.operators.joins import null_safe_join

# Composite join key: ``doc_id`` alone may be null or not unique.
DOC_KEY = ["doc_id", "text_hash"]

# Maximum row count for broadcasting a decision table, at about 50 bytes per row.
BROADCAST_DECISIONS = 500_000


def sanitize_text(column: str = "text") -> Column:
    """Convert null to an empty string and replace invalid UTF-8 so that Python can decode the text."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``DOC_KEY``, a non-null ``text`` and ``extra_cols``."""
    return docs.select(*key_columns(), sanitize_text().alias("text"), *extra_cols)


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def broadcast_decisions_if_small(decisions: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count allows, to avoid shuffling texts."""
    return (
        broadcast(decisions) if decisions.count() <= BROADCAST_DECISIONS else decisions
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``rejected``."""
    return null_safe_join(
        pack_rows_with_key(docs),
        broadcast_decisions_if_small(rejected.select(*DOC_KEY)),
        DOC_KEY,
        "left_anti",
    ).select("row.*")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``n_folds`` equals ``fold``. Null IDs are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))
