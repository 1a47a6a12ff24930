"""Build the run log of scheduled tasks by aggregating their start and update events.

A run consists of the events that share a ``log_id``, ordered by ``event_ts`` and then ``seq`` regardless
of arrival order. The first event starts the run, and each later event overwrites its status and message.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    floor,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from fieldtally.functions.times import as_date, seconds_between
from fieldtally.operators.joins import HotKeys, null_safe_join, salted_join
from fieldtally.operators.ordered import with_running_aggregate
from fieldtally.scratch import materialize

# Run status codes: no run found, run started, and the two terminal statuses.
NO_RUN = -1
STARTED = 2
END_STATUSES = (1, 3)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_accepted_calls(events: DataFrame) -> DataFrame:
    return events.filter(col("log_id").isNotNull())


def get_rejected_calls(events: DataFrame) -> DataFrame:
    """Return the deduplicated events that have a null ``log_id``."""
    return events.filter(col("log_id").isNull()).distinct()


def aggregate_runs(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per run. Each column is a separate aggregate, so unused ones are pruned."""
    event_order = struct("event_ts", "seq")
    return (
        get_accepted_calls(events)
        .groupBy("log_id")
        .agg(
            min_by("task_id", event_order).alias("task_id"),
            F.min("event_ts").alias("started_at"),
            max_by("status", event_order).alias("status"),
            max_by("message", event_order).alias("message"),
            F.max("event_ts").alias("updated_at"),
            count_distinct("seq").alias("n_calls"),
        )
    )


def start_day() -> Column:
    """Return the run's start date as ``ref_date``, even if the run ended on a later day."""
    return as_date(col("started_at")).alias("ref_date")


def get_last_run_per_day(runs: DataFrame) -> DataFrame:
    """Return the last run per task and day. Runs with a null ``task_id`` form their own group."""
    last_run = F.max(struct("started_at", "log_id", "status"))
    daily_runs = runs.groupBy("task_id", start_day()).agg(
        last_run.alias("last"), F.count("*").alias("n_runs")
    )
    return daily_runs.select(
        "task_id", "ref_date", "last.log_id", "last.started_at", "last.status", "n_runs"
    )


def get_latest_runs(runs: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most recently started runs, ranked newest first."""
    newest_first = [desc("started_at"), desc("log_id")]
    position = row_number().over(Window.orderBy(*newest_first)).alias("position")
    latest_runs = runs.orderBy(*newest_first).limit(count)
    return latest_runs.select(
        position, "log_id", "task_id", "started_at", "status", "message"
    )


def compute_run_statistics(runs: DataFrame) -> DataFrame:
    """Compute each task's run, rerun and ended-run counts, and its exact median and maximum duration."""
    durations = materialize(runs.select("task_id", start_day(), _run_seconds()), "runs")
    counts = durations.groupBy("task_id").agg(
        F.count("*").alias("n_runs"),
        count_distinct("ref_date").alias("n_days"),
        F.count("seconds").alias("n_ended"),
        F.max("seconds").alias("max_seconds"),
    )
    return null_safe_join(
        counts,
        _compute_median_seconds(durations.dropna(subset="seconds")),
        ["task_id"],
        "left",
    ).select(
        "task_id",
        "n_runs",
        "n_days",
        (col("n_runs") - col("n_days")).alias("n_reruns"),
        "n_ended",
        "median_seconds",
        "max_seconds",
    )


def compute_run_time_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate run duration quantiles per day, with a relative rank error of at most ``1 / accuracy``."""
    ended_runs = runs.select(start_day(), _run_seconds()).dropna(subset="seconds")
    estimates = percentile_approx("seconds", list(QUANTILES.values()), accuracy)
    daily_stats = ended_runs.groupBy("ref_date").agg(
        F.count("*").alias("n_runs"), estimates.alias("estimates")
    )
    return daily_stats.select(
        "ref_date",
        "n_runs",
        *(col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _run_seconds() -> Column:
    """Return the run duration in seconds, or null if the run has not ended."""
    seconds = seconds_between(col("started_at"), col("updated_at"))
    return when(col("status").isin(*END_STATUSES), seconds).alias("seconds")


def _compute_median_seconds(ended_runs: DataFrame) -> DataFrame:
    """Compute the exact median duration per task by ranking durations in blocks.

    The built-in ``median`` would hold all durations of a ``task_id`` in a single Spark task's memory.
    """
    histogram = ended_runs.groupBy("task_id", "seconds").count()
    hot_keys = HotKeys(ended_runs, ["task_id"])
    ranked = with_running_aggregate(
        histogram,
        "below",
        F.sum,
        col("count"),
        keys=["task_id"],
        order=["seconds"],
        block=floor("seconds"),
        hot=hot_keys,
    ).fillna({"below": 0})
    midpoints = ended_runs.groupBy("task_id").agg((F.count("*") / 2).alias("half"))
    # Either one value's rank range contains the midpoint, or two adjacent ranges share it as a boundary.
    contains_midpoint = col("half").between(col("below"), col("below") + col("count"))
    middle_values = salted_join(
        ranked, midpoints, ["task_id"], salt="seconds", hot=hot_keys
    ).filter(contains_midpoint)
    return middle_values.groupBy("task_id").agg(avg("seconds").alias("median_seconds"))
