"""A review queue of completed interviews, ranked by the rarity of their risk signals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    desc,
    hour,
    lit,
    log2,
    max_by,
    size,
    split,
    struct,
    when,
)

from fieldtally.functions.cleaning import parse_marker_tags, respondent_id
from fieldtally.functions.statuses import COMPLETED, DISQUALIFIED, OVER_QUOTA
from fieldtally.functions.times import as_date, parse_export_time
from fieldtally.operators.exports import (
    INTERVIEW_PARTITION_KEY,
    INTERVIEW_KEY,
    get_interview_snapshots,
)
from fieldtally.operators.joins import broadcast_if_small, null_safe_join, salted_join
from fieldtally.operators.repair import find_hot_ids
from fieldtally.scratch import materialize

NIGHT_HOURS = (1, 4)
LATE_DAYS = 3
MAX_TAGS = 20
DEMOGRAPHIC_TAG_PREFIXES = ("age:", "gender:", "region:")
TERMINATION_TAGS = ["screened_out", "quota_full"]


def build_review_queue(responses: DataFrame, sample_frame: DataFrame) -> DataFrame:
    """Return each interview whose latest snapshot is completed, with ``score``, ``review_rank`` and ``reasons``.

    Each risk signal is weighted by its self-information: -log2 of the fraction of completed interviews
    that trigger it. The score is the sum of these weights, so no labelled fraud data is needed and
    signals that are common in this fieldwork contribute little. Equal scores share a rank.
    """
    signals = _risk_signals()
    flagged = _build_risk_features(responses, sample_frame).select(
        *INTERVIEW_KEY,
        "respondent_id",
        concat_ws(
            ",", *(when(has_signal, name) for name, has_signal in signals.items())
        ).alias("reasons"),
    )
    flagged = materialize(flagged, "signs")

    # One row per combination of signals, so at most 2 ** len(signals) rows.
    pattern_counts = flagged.groupBy("reasons").count()
    global_window = Window.partitionBy()
    weights = []
    for name in signals:
        has_signal = array_contains(split("reasons", ","), name)
        inverse_frequency = F.sum("count").over(global_window) / F.sum(
            when(has_signal, col("count"))
        ).over(global_window)
        weights.append(when(has_signal, log2(inverse_frequency)).otherwise(0.0))
    scored = pattern_counts.withColumn("score", F.round(sum(weights), 6))
    n_tied = F.sum("count").over(Window.partitionBy("score"))
    ranked = scored.withColumn(
        "review_rank", F.sum("count").over(Window.orderBy(desc("score"))) - n_tied + 1
    )
    return null_safe_join(flagged, broadcast_if_small(ranked), ["reasons"]).select(
        *INTERVIEW_KEY, "respondent_id", "score", "review_rank", "reasons"
    )


def _risk_signals() -> dict[str, Column]:
    finished_at = col("finished_at")
    tags = col("tags")

    def count_tags(prefix: str) -> Column:
        return size(F.filter(tags, lambda tag: tag.startswith(prefix)))

    demographic_tag_counts = array(*map(count_tags, DEMOGRAPHIC_TAG_PREFIXES))
    return {
        "unsampled_id": col("is_test").isNull(),
        "test_entry": col("is_test"),
        "id_conflict": col("id_temp") != col("id"),
        "anonymous": col("respondent_id").isNull(),
        "repeat_respondent": col("n_completions") > 1,
        "undated": finished_at.isNull(),
        "future_date": as_date(finished_at) > col("last_seen"),
        "at_night": hour(finished_at).between(*NIGHT_HOURS),
        "backdated": (col("first_seen") > col("first_export"))
        & (datediff("first_seen", as_date(finished_at)) > LATE_DAYS),
        "undescribed": array_min(demographic_tag_counts) == 0,
        "contradicting_markers": (array_max(demographic_tag_counts) > 1)
        | arrays_overlap(tags, lit(TERMINATION_TAGS)),
        "marker_flood": size(tags) > MAX_TAGS,
        "once_terminated": col("once_terminated"),
        "reopened": col("last_open") > col("first_completed"),
    }


def _build_risk_features(responses: DataFrame, sample_frame: DataFrame) -> DataFrame:
    """Return completed interviews enriched with history, sample frame and respondent features."""
    columns = ["status", "id", "id_temp", "date_text", "markers"]
    snapshot_date = col("snapshot_date")
    is_completed = col("status").eqNullSafe(COMPLETED)
    histories = (
        get_interview_snapshots(responses, columns)
        .groupBy(*INTERVIEW_PARTITION_KEY)
        .agg(
            max_by(struct(*columns), snapshot_date).alias("last"),
            F.min(snapshot_date).alias("first_seen"),
            F.max(snapshot_date).alias("last_seen"),
            F.min(when(is_completed, snapshot_date)).alias("first_completed"),
            F.max(when(~is_completed, snapshot_date)).alias("last_open"),
            bool_or(col("status").isin(DISQUALIFIED, OVER_QUOTA)).alias(
                "once_terminated"
            ),
        )
        .select("*", "last.*")
    )
    derived_columns = {
        "respondent_id": respondent_id(),
        "finished_at": parse_export_time(col("date_text")),
        "tags": parse_marker_tags(coalesce("markers", lit(""))),
    }
    interviews = materialize(
        histories.filter(is_completed)
        .withColumns(derived_columns)
        .drop("last", "markers"),
        "completes",
    )

    first_exports = responses.groupBy("channel").agg(
        F.min(snapshot_date).alias("first_export")
    )
    sample_by_id = sample_frame.dropna(subset="id").groupBy("channel", "id")
    test_flags = sample_by_id.agg(
        bool_or(col("is_test").eqNullSafe(1)).alias("is_test")
    )
    by_respondent = interviews.dropna(subset="respondent_id").groupBy("respondent_id")
    repeat_respondents = by_respondent.agg(count("*").alias("n_completions")).filter(
        col("n_completions") > 1
    )
    with_first_export = null_safe_join(
        interviews, broadcast_if_small(first_exports), ["channel"]
    )
    hot_keys = find_hot_ids(interviews)
    with_test_flag = salted_join(
        with_first_export,
        test_flags,
        ["channel", "id"],
        "left",
        salt="record",
        hot=hot_keys,
    )
    return salted_join(
        with_test_flag,
        repeat_respondents,
        ["respondent_id"],
        "left",
        salt="record",
        hot=hot_keys,
    )
