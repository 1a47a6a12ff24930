"""Track interview changes across exports, since the status table keeps no history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from fieldtally.functions.cleaning import normalize_end_part_code
from fieldtally.functions.statuses import COMPLETED, exported_status_bucket
from fieldtally.functions.times import as_date, parse_export_time
from fieldtally.operators.exports import (
    INTERVIEW_PARTITION_KEY,
    EXPORT_KEY,
    INTERVIEW_KEY,
    get_interview_snapshots,
    build_export_calendar,
)
from fieldtally.operators.joins import null_safe_join

COMPARED_COLUMNS = ["status", "end_part_code", "date_text", "id_temp", "id"]


def diff_exports(responses: DataFrame) -> DataFrame:
    """Return interviews that were added, removed or changed since their channel's previous export.

    Uses lag and lead over each interview's snapshots to avoid a self-join between exports.
    """
    current_values = struct(*COMPARED_COLUMNS)
    snapshots = null_safe_join(
        get_interview_snapshots(responses, COMPARED_COLUMNS),
        build_export_calendar(responses),
        EXPORT_KEY,
    ).withColumns(
        {
            "seen_before": lag("snapshot_date").over(_interview_window()),
            "seen_next": lead("snapshot_date").over(_interview_window()),
            "old": lag(current_values).over(_interview_window()),
        }
    )
    snapshot_date = col("snapshot_date")
    previous_date = col("previous_date")
    next_date = col("next_date")
    status = col("status")
    null_status = lit(None).cast("int")
    is_retained = previous_date.eqNullSafe(col("seen_before"))
    is_removed_next = ~next_date.eqNullSafe(col("seen_next"))

    def make_change(
        change_type: str,
        day: Column,
        previous_day: Column,
        old_status: Column,
        new_status: Column,
    ) -> Column:
        return struct(
            day.alias("snapshot_date"),
            previous_day.alias("previous_date"),
            lit(change_type).alias("change"),
            old_status.alias("old_status"),
            new_status.alias("new_status"),
        )

    upsert_event = when(
        ~is_retained,
        make_change("added", snapshot_date, previous_date, null_status, status),
    ).when(
        col("old") != current_values,
        make_change("changed", snapshot_date, previous_date, col("old.status"), status),
    )
    delete_event = when(
        is_removed_next,
        make_change("removed", next_date, snapshot_date, status, null_status),
    )
    return snapshots.select(
        *INTERVIEW_KEY, inline(array(upsert_event, delete_event))
    ).dropna(subset="change")


def build_status_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per interview and period of unchanged status and end-part code."""
    tracked_columns = ["status", "end_part_code"]
    snapshots = get_interview_snapshots(
        responses.withColumn(
            "end_part_code", normalize_end_part_code(col("end_part_code"))
        ),
        tracked_columns,
    )
    is_unchanged = (
        lag(struct(*tracked_columns))
        .over(_interview_window())
        .eqNullSafe(struct(*tracked_columns))
    )
    versioned = snapshots.withColumn("starts", ~is_unchanged).withColumn(
        "version_no", count_if("starts").over(_interview_window()).cast("int")
    )
    versions = versioned.groupBy(
        *INTERVIEW_PARTITION_KEY, "version_no", *tracked_columns
    ).agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("last_seen"),
    )
    valid_to = (
        lead("valid_from").over(_interview_window("version_no")).alias("valid_to")
    )
    return versions.select(
        *INTERVIEW_KEY,
        "version_no",
        *tracked_columns,
        "valid_from",
        valid_to,
        "last_seen"
    )


def count_status_transitions(responses: DataFrame) -> DataFrame:
    """Count state transitions between each interview's consecutive snapshots, including self-transitions."""
    snapshots = get_interview_snapshots(responses, ["status", "end_part_code"])
    transitions = snapshots.withColumn(
        "to_state", coalesce(exported_status_bucket(), lit("unknown"))
    ).withColumn("from_state", lag("to_state").over(_interview_window()))
    grouped = transitions.dropna(subset="from_state").groupBy(
        "channel", "from_state", "to_state"
    )
    from_state_total = F.sum("n_moves").over(
        Window.partitionBy("channel", "from_state")
    )
    return grouped.agg(count("*").alias("n_moves")).withColumn(
        "share", col("n_moves") / from_state_total
    )


def earliest_value(value: Column | str) -> Column:
    """Aggregate an interview's raw rows to ``value`` in its first snapshot, using the highest ``row_no``."""
    return min_by(value, struct("snapshot_date", bitwise_not("row_no")))


def latest_value(value: Column | str) -> Column:
    """Aggregate an interview's raw rows to ``value`` in its last snapshot, using the highest ``row_no``."""
    return max_by(value, struct("snapshot_date", "row_no"))


def days_since_activity() -> Column:
    """Return the days from a row's last activity to its export date, or null without a valid timestamp."""
    return datediff("snapshot_date", as_date(parse_export_time(col("date_text"))))


def compute_arrival_lags(responses: DataFrame) -> DataFrame:
    """Count interviews by arrival lag in days, excluding those in a channel's first export."""
    arrivals = (
        responses.dropna(subset="record")
        .groupBy(*INTERVIEW_PARTITION_KEY)
        .agg(
            earliest_value(struct("snapshot_date", "date_text", "status")).alias(
                "first"
            )
        )
        .select("channel", "first.*")
    )
    later_exports = build_export_calendar(responses).dropna(subset="previous_date")
    return (
        null_safe_join(arrivals, later_exports, EXPORT_KEY, "left_semi")
        .groupBy("channel", days_since_activity().alias("lag_days"))
        .agg(
            count("*").alias("n_interviews"),
            count_if(col("status") == COMPLETED).alias("n_completed"),
        )
    )


def _interview_window(order_by: str = "snapshot_date") -> WindowSpec:
    return Window.partitionBy(*INTERVIEW_PARTITION_KEY).orderBy(order_by)
