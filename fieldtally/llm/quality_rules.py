"""Filter low-quality documents by text statistics: two fixed rules, then outlier detection per language and source.

Uses built-in Spark functions only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from fieldtally.llm import chi_squared
from fieldtally.llm.documents import DOC_KEY, select_keyed_texts, exclude_documents
from fieldtally.llm.robust_covariance import fit_mcd, squared_mahalanobis_distance
from fieldtally.operators.joins import salted_join
from fieldtally.scratch import materialize

REPEAT_WINDOW = 8

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Maps each variance-stabilized statistic to its minimum standard deviation: the variation allowed
# for normal prose on that scale, even if the rest of its group is uniform.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.25,
    "asin(sqrt(n_repeat_words / n_words))": 0.20,
    "asin(sqrt(n_stutters / n_words))": 0.10,
}

_GLOBAL_GROUP = "*"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. ``false_alarms`` is the cutoff's false positive rate for normally distributed features."""

    min_words: int = 20
    max_repeat_percent: int = 30
    group_by: Sequence[str] = ("lang", "source")
    min_group_size: int = 50
    support: float = 0.75
    false_alarms: float = 1e-6


def compute_text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with counts. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier one, ``n_repeat_words`` the words covered by any 8-gram that occurs more than once, and
    ``n_stutters`` the words that repeat the previous word.
    """
    tokenized = texts.withColumns(
        {
            "words": array_remove(split("text", r"\s+"), ""),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": F.length(regexp_replace("text", r"[\p{L}\s\p{M}]+", "")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(
            _let(col("words"), _word_ngrams), _count_words_in_repeated_ngrams
        ),
        "n_stutters": _let(col("words"), _count_consecutive_repeats),
    }
    with_counts = tokenized.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return with_counts.drop("text", "words", "lines")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's ``DOC_KEY``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and robust Mahalanobis ``distance``.

    Documents that are null, empty, too short or too repetitive fail the base rules and get a null
    distance. The rest are scored against their group's minimum covariance determinant (MCD) estimate, and
    are kept if the distance is within the chi-squared cutoff.

    A null language or source is treated like any other value. Feature vectors are deduplicated before fitting,
    so large numbers of copies or duplicate rows cannot skew the estimate. Groups with fewer than
    ``min_group_size`` distinct feature vectors fall back to the estimate for the whole corpus.
    """
    group_key = to_json(array(*(col(name).cast("string") for name in rules.group_by)))
    statistics = materialize(
        compute_text_statistics(select_keyed_texts(docs, group_key.alias("group"))),
        "text-statistics",
    )
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with_features = statistics.withColumns(
        {
            "base_failed": base_failed,
            "x": when(~base_failed, array(*map(expr, FEATURES))),
        }
    )

    groups = explode(array("group", lit(_GLOBAL_GROUP))).alias("group")
    points = materialize(
        with_features.filter(~base_failed).select(groups, "x").distinct(), "points"
    )
    should_fit = (col("count") >= rules.min_group_size) | (
        col("group") == _GLOBAL_GROUP
    )
    eligible_groups = materialize(
        points.groupBy("group").count().filter(should_fit), "groups"
    )
    eligible_points = salted_join(
        points, eligible_groups, ["group"], "left_semi", salt="x"
    )
    estimates = fit_mcd(eligible_points, list(FEATURES.values()), rules.support)

    with_group_size = salted_join(
        with_features, eligible_groups, ["group"], "left", salt=struct(*DOC_KEY)
    )
    with_fallback = with_group_size.withColumn(
        "group", when(col("count").isNull(), _GLOBAL_GROUP).otherwise(col("group"))
    )
    with_estimates = salted_join(
        with_fallback, estimates, ["group"], "left", salt=struct(*DOC_KEY)
    )
    distances = with_estimates.withColumn(
        "distance",
        when(~col("base_failed"), sqrt(squared_mahalanobis_distance(len(FEATURES)))),
    )
    cutoff = chi_squared.critical_value(rules.false_alarms, len(FEATURES)) ** 0.5
    is_inlier = coalesce(col("distance") <= cutoff, lit(False))
    return distances.select(
        *DOC_KEY, *COUNT_COLUMNS, "base_failed", is_inlier.alias("kept"), "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows that ``evaluate_quality`` rejects, along with any other rows that have the same ID and text."""
    return exclude_documents(
        docs,
        materialize(
            evaluate_quality(docs, rules).filter("NOT kept").select(*DOC_KEY),
            "rejected",
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark might otherwise inline it and recompute it per element."""
    return transform(array(value), body)[0]


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, i: word == get(words, i - 1)))


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return transform(
        start_words,
        lambda _, i: concat_ws(
            " ", *(words[i + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting. Overlapping n-grams count each word once."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    sorted_ngrams = sort_array(
        transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
    )
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats,
        _let(_let(sorted_ngrams, find_repeated_starts), count_covered_words),
    ).otherwise(0)
