"""Incremental updates to the run log and overdue runs. Tolerates out-of-order and duplicate logging calls.

A batch affects only a small share of all runs, so the log is merge-on-read instead of being rewritten.
Each batch is aggregated to one summary per run and appended. Summaries hold only minima and maxima,
so they can be merged in any order at read time.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.operators.runs import (
    END_STATUSES,
    get_accepted_calls,
    get_rejected_calls,
)
from fieldtally.scratch import materialize
from fieldtally.sinks.versioned import VersionedTable
from fieldtally.streaming.batches import (
    append_idempotent,
    for_each_batch,
    is_new_batch,
    stored,
)

# Up to this many run IDs are looked up with an IN filter, so predicate pushdown can skip Parquet pages.
_MAX_FILTER_IDS = 2_000

_SUMMARY_SCHEMA = """
    log_id string,
    first struct<event_ts: timestamp_ntz, seq: bigint, task_id: bigint>,
    last struct<event_ts: timestamp_ntz, seq: bigint, status: int, message: string>,
    ended_at timestamp_ntz
"""
_WATCHED_SCHEMA = f"{_SUMMARY_SCHEMA}, overdue boolean"


def track_run_log(events: DataFrame, output_dir: str) -> DataFrame:
    """Merge a stream of logging calls into the run log under ``output_dir``, and return the log.

    Calls without a run ID are deduplicated and quarantined in ``<output_dir>/refused``.
    """
    summary_table, rejected_table = (
        VersionedTable(events.sparkSession, f"{output_dir}/{name}")
        for name in ("runs", "refused")
    )

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        rejected_calls = get_rejected_calls(calls)
        if rejected_table.exists:
            rejected_calls = rejected_calls.join(
                rejected_table.read(), "seq", "left_anti"
            )
        append_idempotent(rejected_table, rejected_calls, batch_id)
        append_idempotent(summary_table, _summarise_calls(calls), batch_id)

    for_each_batch(events, output_dir, process_batch)
    return read_run_log(events.sparkSession, output_dir)


def read_run_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log that ``track_run_log`` writes under ``output_dir``, with one row per run."""
    return _merge_summaries(
        stored(VersionedTable(spark, f"{output_dir}/runs"), _SUMMARY_SCHEMA)
    ).select(
        "log_id",
        "first.task_id",
        col("first.event_ts").alias("started_at"),
        "last.status",
        "last.message",
        col("last.event_ts").alias("updated_at"),
    )


def track_overdue_runs(
    events: DataFrame, output_dir: str, limit: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Track and return the runs that did not end within ``limit`` of their start.

    ``<output_dir>/watched`` holds the runs not known to have ended on time. They become ``overdue`` once
    the latest event time across all tasks passes their deadline. Each batch re-evaluates the runs it
    contains, so a late-arriving call can clear an overdue run, or make a run overdue by moving its start.

    If two subsets of a run's calls each end on time, so does their union. History is therefore only
    read for runs that are not already watched and that appear late based on the batch alone.
    """
    summary_table, watched_table = (
        VersionedTable(events.sparkSession, f"{output_dir}/{name}")
        for name in ("runs", "watched")
    )
    deadline = col("first.event_ts") + lit(limit)
    is_open_or_late = col("ended_at").isNull() | (col("ended_at") > deadline)

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        if not is_new_batch(watched_table, batch_id):
            return
        runs = batch_runs = materialize(_summarise_calls(calls), "runs")
        if watched_table.exists:
            candidate_ids = (
                batch_runs.filter(is_open_or_late)
                .join(watched_table.read(), "log_id", "left_anti")
                .select("log_id")
            )
            runs = _merge_summaries(
                batch_runs.union(watched_table.read().drop("overdue")).union(
                    _read_stored_summaries(summary_table, candidate_ids)
                )
            )
        append_idempotent(summary_table, batch_runs, batch_id)
        # Calls without a run ID also advance the watermark.
        previous_watermark = datetime.fromisoformat(
            watched_table.version.notes.get("clock", datetime.min.isoformat())
        )
        watermark = max(
            previous_watermark,
            calls.agg(F.max("event_ts")).first()[0] or previous_watermark,
        )
        watched_runs = runs.filter(is_open_or_late).withColumn(
            "overdue", deadline < timestamp_ntz_literal(watermark)
        )
        watched_table.replace(
            watched_runs, batch_id=batch_id, clock=watermark.isoformat()
        )

    for_each_batch(
        events.withColumn("message", lit(None).cast("string")),
        output_dir,
        process_batch,
    )
    return read_overdue_runs(events.sparkSession, output_dir)


def read_overdue_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the overdue runs that ``track_overdue_runs`` writes under ``output_dir``."""
    overdue = stored(
        VersionedTable(spark, f"{output_dir}/watched"), _WATCHED_SCHEMA
    ).filter("overdue")
    return overdue.select(
        "log_id", "first.task_id", col("first.event_ts").alias("started_at"), "ended_at"
    )


def _read_stored_summaries(summary_table: VersionedTable, runs: DataFrame) -> DataFrame:
    log_ids = [log_id for (log_id,) in runs.take(_MAX_FILTER_IDS + 1)]
    if len(log_ids) > _MAX_FILTER_IDS:
        return summary_table.read().join(runs, "log_id", "left_semi")
    return summary_table.read().filter(col("log_id").isin(log_ids))


def _summarise_calls(calls: DataFrame) -> DataFrame:
    """Aggregate calls to one summary per run, sorted so that the ID ranges of Parquet pages do not overlap."""
    call_summaries = get_accepted_calls(calls).select(
        "log_id",
        struct("event_ts", "seq", "task_id").alias("first"),
        struct("event_ts", "seq", "status", "message").alias("last"),
        when(col("status").isin(*END_STATUSES), col("event_ts")).alias("ended_at"),
    )
    return _merge_summaries(call_summaries).sortWithinPartitions("log_id")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("log_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("ended_at").alias("ended_at"),
    )
