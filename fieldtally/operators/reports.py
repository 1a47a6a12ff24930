"""Daily report aggregations for the status table and the in-house system."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping,
    grouping_id,
    lit,
    row_number,
    unix_date,
    when,
)

from fieldtally.functions.cleaning import case_insensitive_key
from fieldtally.functions.statuses import (
    BUCKETS,
    IN_HOUSE_BUCKETS,
    SEGMENT_LABELS,
    bucket_counts,
    segment_label,
    status_bucket,
    parse_status_name,
    stored_status_bucket,
)
from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.operators.joins import null_safe_join

TOTAL = "Total"


def filter_by_wave(status: DataFrame, wave: str) -> DataFrame:
    return status.filter(col("wave") == wave)


def count_statuses(status: DataFrame, *keys: str) -> DataFrame:
    """Count respondents per bucket and key. A group is returned even if none of its rows fall in a bucket."""
    return status.groupBy(*keys).agg(*bucket_counts(stored_status_bucket()))


def rollup_totals(counts: DataFrame, key: str) -> DataFrame:
    """Sum the counts per ``key`` and add a grand total row.

    Each row is exploded into its own group and the total group, so the input is computed once. A placeholder
    row preserves the total for empty input, where ``rollup`` would return no rows.
    """
    exploded = counts.withColumn("is_total", explode(lit([False, True])))
    placeholder_row = counts.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    group_key = when(col("is_total"), TOTAL).otherwise(col(key)).alias(key)
    sums = _sum_columns(name for name in counts.columns if name in BUCKETS)
    return (
        exploded.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("is_total", group_key)
        .agg(*sums)
    )


def breakdown_order(key: str) -> list[Column]:
    """Return ascending sort keys that order by ``key`` (nulls first), then by latest date (nulls last)."""
    day = col("completion_date")
    return [col(key), day.isNull(), -unix_date(day)]


def with_report_position(counts: DataFrame, key: str) -> DataFrame:
    """Number a breakdown's rows. The unpartitioned window is safe: there is only one row per label and day."""
    position = row_number().over(Window.orderBy(*breakdown_order(key)))
    return counts.withColumn("position", position.cast("bigint"))


def filter_updated_after(survey_info: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the in-house rows that have an ID and were updated strictly after ``cutoff``."""
    return survey_info.filter(
        (col("last_update_ts") > timestamp_ntz_literal(cutoff)) & col("id").isNotNull()
    )


def join_segment_labels(
    survey_info: DataFrame, segments: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join in-house rows updated after ``cutoff`` to their segment rows on ID and add the segment ``label``."""
    joined = null_safe_join(
        filter_updated_after(survey_info, cutoff), segments.dropna(subset="id"), ["id"]
    )
    return joined.withColumn(
        "label", segment_label(col("segment_name"), col("survey_type"))
    )


def segment_counts(
    survey_info: DataFrame,
    segments: DataFrame,
    cutoff: datetime,
    by_day: bool = True,
    ignore_case: bool = False,
) -> DataFrame:
    """Count the ``join_segment_labels`` rows per bucket and label (and day) without the row-level join.

    Each side is pre-aggregated by ID and the few relevant values, and the counts are multiplied. An ID
    that is frequent on both sides therefore costs the sum of its rows, not their product. ``ignore_case``
    compares strings ignoring ASCII case and trailing spaces.
    """
    recent, normalize_case = filter_updated_after(survey_info, cutoff), str
    if ignore_case:
        normalized_cols = {
            name: case_insensitive_key(col(name))
            for name in ("id", "survey_type", "survey_status")
        }
        recent, normalize_case = recent.withColumns(normalized_cols), str.lower
        segments = segments.withColumns(
            {
                "id": normalized_cols["id"],
                "segment_name": case_insensitive_key(col("segment_name")),
            }
        )

    def null_if_unknown(name: str, known_values: Iterable[str | None]) -> Column:
        return when(
            col(name).isin([normalize_case(value) for value in known_values if value]),
            col(name),
        ).alias(name)

    known_segments, known_modes, _ = zip(*SEGMENT_LABELS)
    date_cols = ["completion_date"] if by_day else []
    status = parse_status_name(col("survey_status"), normalize_case).alias("status")
    status_counts = recent.groupBy(
        "id", null_if_unknown("survey_type", known_modes), status, *date_cols
    ).count()
    segment_counts = segments.groupBy(
        "id", null_if_unknown("segment_name", known_segments)
    ).agg(count("*").alias("copies"))

    label = segment_label(
        col("segment_name"), col("survey_type"), normalize_case
    ).alias("label")
    bucket = status_bucket(col("status"), lit(None))
    n_pairs = col("count") * col("copies")
    return (
        status_counts.join(segment_counts, "id")
        .groupBy(label, *date_cols)
        .agg(*bucket_counts(bucket, IN_HOUSE_BUCKETS, n_pairs))
    )


def compute_all_wave_totals(status: DataFrame) -> DataFrame:
    """Compute counts per wave and source, per wave, per source and overall, including distinct respondents.

    A respondent has one row per wave, so only the two cross-wave grains need a distinct count. Only
    the IDs are shuffled for those; all other metrics are rolled up from the finest grain.
    """
    keys = ["wave", "sample_source"]
    grain = lit(["wave_source", "wave", "source", "total"])[
        grouping_id().cast("int")
    ].alias("grain")
    base_counts = status.groupBy(*keys).agg(
        count("*").alias("n_rows"), *bucket_counts(stored_status_bucket())
    )
    respondents_in_wave = when(grouping("wave") == 0, F.sum("n_rows")).alias("n_people")
    totals = base_counts.cube(*keys).agg(
        grain,
        respondents_in_wave,
        *(F.sum(name).alias(name) for name in ("n_rows", *BUCKETS)),
    )

    distinct_respondents = count_distinct("respondent_id").alias("n_people")
    per_source = status.groupBy("sample_source").agg(
        distinct_respondents, lit("source").alias("grain")
    )
    overall = status.agg(distinct_respondents, lit("total").alias("grain"))
    for cross_wave_counts in (per_source, overall):
        totals = totals.unionByName(cross_wave_counts, allowMissingColumns=True)
    return totals.groupBy("grain", *keys).agg(
        *_sum_columns(["n_rows", "n_people", *BUCKETS])
    )


def diff_breakdowns(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily breakdown counts that differ between two snapshots of a wave."""
    group_cols = [
        "sample_source",
        "completion_date",
        stored_status_bucket().alias("bucket"),
    ]
    combined = before.select(*group_cols, lit(False).alias("is_after")).unionByName(
        after.select(*group_cols, lit(True).alias("is_after"))
    )
    return (
        combined.filter(col("bucket").isNotNull())
        .groupBy("sample_source", "completion_date", "bucket")
        .agg(
            count_if(~col("is_after")).alias("n_before"),
            count_if("is_after").alias("n_after"),
        )
        .withColumn("delta", col("n_after") - col("n_before"))
        .filter(col("delta") != 0)
    )


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]
