"""Remove boilerplate lines that appear in many documents, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from fieldtally.llm.documents import DOC_KEY, select_keyed_texts
from fieldtally.operators.joins import null_safe_join, salted_join
from fieldtally.scratch import materialize


def line_dedup_key(line: Column) -> Column:
    """Return a line's deduplication key by trimming ASCII whitespace and lowercasing ASCII letters."""
    return translate(btrim(line, lit(whitespace)), ascii_uppercase, ascii_lowercase)


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop boilerplate lines and return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining ``text``.

    A line is dropped from every document if its key has at least ``min_chars`` characters and appears in
    at least ``min_documents`` documents. Other lines keep their content and order.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty. Rows with
    the same ID and text count as one document, but each produces an output row. Rows that differ in ID or
    text count as separate documents.

    Lines are counted by 128-bit hash. To avoid skew from very common lines, rows are deduplicated by hash
    and document before counting, and the join back is salted. Texts are shuffled at most once.
    """
    texts = select_keyed_texts(docs).select(
        *DOC_KEY, split("text", "\n").alias("lines")
    )
    hashed_lines = materialize(_hash_lines(texts, min_chars), "lines").filter(
        col("line_hash").isNotNull()
    )
    doc_frequencies = (
        hashed_lines.select("line_hash", *DOC_KEY)
        .distinct()
        .groupBy("line_hash")
        .count()
    )
    shared_hashes = materialize(
        doc_frequencies.filter(col("count") >= min_documents).select("line_hash"),
        "shared-lines",
    )
    lines_to_drop = salted_join(
        hashed_lines,
        shared_hashes,
        ["line_hash"],
        "left_semi",
        salt=struct(*DOC_KEY, "position"),
    )
    drops_by_doc = lines_to_drop.groupBy(*DOC_KEY).agg(
        collect_set("position").alias("dropped")
    )

    dropped_positions = coalesce("dropped", array())
    retained_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    return null_safe_join(
        texts, materialize(drops_by_doc, "dropped-lines"), DOC_KEY, "left"
    ).select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        array_join(
            transform(retained_positions, lambda position: get("lines", position)), "\n"
        ).alias("text"),
    )


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Explode texts into one row per line. ``line_hash`` is null for keys shorter than ``min_chars``."""
    lines = texts.select(*DOC_KEY, posexplode("lines").alias("position", "line"))
    keys = lines.select(*DOC_KEY, "position", line_dedup_key(col("line")).alias("key"))
    return keys.select(
        *DOC_KEY,
        "position",
        when(length("key") >= min_chars, unhex(md5("key"))).alias("line_hash")
    )
