"""Predefined corpus queries. Each takes a Spark session and a data directory, and reads its tables in full.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``)
and ``benchmark`` (``item_id``, ``text``). Texts, spans and token IDs are reported as digests so that two
runs can be compared cheaply; the underlying operators return the full values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from fieldtally.llm.decontamination import find_contamination
from fieldtally.llm.documents import in_fold, broadcast_decisions_if_small
from fieldtally.llm.language_model import score_documents
from fieldtally.llm.line_dedup import drop_shared_lines
from fieldtally.llm.mixing import MixtureConfig, plan_mixture
from fieldtally.llm.near_duplicates import group_near_duplicates
from fieldtally.llm.quality_classifier import train_quality_model
from fieldtally.llm.quality_rules import evaluate_quality
from fieldtally.llm.secret_scan import SECRET_PATTERNS, find_secrets
from fieldtally.llm.token_files import read_token_files, write_token_files
from fieldtally.llm.tokenizing import TokenEncoder
from fieldtally.scratch import new_folder
from fieldtally.sources.tables import table_path

# Upweights lower-resource languages relative to a web crawl, at a size that requires no repeated documents.
LANGUAGE_MIXTURE = MixtureConfig(
    {"en": 0.45, "de": 0.20, "fr": 0.20, "es": 0.15}, size=0.55, max_rate=1.0
)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

MIN_QUALITY_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def select_language_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the language (as ``domain``) of documents labeled as good."""
    good_doc_ids = broadcast_decisions_if_small(
        labels.filter(col("quality") == 1).select("doc_id")
    )
    return docs.select("doc_id", "text", col("lang").alias("domain")).join(
        good_doc_ids, "doc_id", "left_semi"
    )


def mixture_rates(
    spark: SparkSession, data_dir: str, mixture: MixtureConfig = LANGUAGE_MIXTURE
) -> DataFrame:
    """Compute per-document sampling rates so that the languages, inferred from the text, match their target weights."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mixture(
        docs,
        select_language_examples(docs, read_corpus_table(spark, data_dir, "labels")),
        mixture,
    )
    posteriors = [
        coalesce(col("posterior")[domain], lit(0.0)).alias(f"p_{domain}")
        for domain in mixture.weights
    ]
    return plan.select("doc_id", "n_tokens", "rate", "n_copies", *posteriors)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches.

    A span covers the whole match, so the span of an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.match_start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. One fifth is ``held_out`` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and CRC-32 of its token IDs.

    ``output_dir`` defaults to a new folder in the shared checkpoint directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        docs,
        output_dir,
        TokenEncoder(spark, tokenizer_path, EOS_TOKEN_ID, by_word=True),
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``export_tokens`` on all documents."""
    return export_tokens(read_corpus_table(spark, data_dir))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    cleaned = drop_shared_lines(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


_ascii_lower_sql = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

SHARED_LINE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item IDs."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"""regexp_extract_all({_ascii_lower_sql("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
patterns AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM patterns)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word_no FROM runs JOIN patterns USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under the unigram model (``base_score``) and the hidden Markov model.

    One fifth of the documents is ``held_out`` from training.
    """
    scored = score_documents(read_corpus_table(spark, data_dir), ~in_fold(1))
    return scored.select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the ID of the retained document."""
    return group_near_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).drop("text_hash")
