"""Daily jobs for exports delivered as table rows: repair, load, backfill, and the end-to-end pipeline."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import batched
from typing import Any, NamedTuple
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct

from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.operators.exports import filter_exports_by_date, get_latest_export_dates
from fieldtally.operators.merge import (
    INSERT,
    BatchOrder,
    ChangeRule,
    daily_order,
    one_after_another,
    rows_with_action,
)
from fieldtally.operators.mornings import (
    drop_superseded_rows,
    get_due_exports,
    list_export_dates,
    build_daily_batches,
)
from fieldtally.operators.repair import EligibilityLookup, repair_exports, find_hot_ids
from fieldtally.plans.reporting import write_status_reports
from fieldtally.schemas import CHANNELS, REPAIRED_SCHEMA
from fieldtally.scratch import new_folder
from fieldtally.sinks.database import append_missing
from fieldtally.sinks.snapshots import fill_null_channel
from fieldtally.sinks.status_table import EXPORT_LOADS, StatusTable
from fieldtally.sinks.versioned import VersionedTable, publish, read_published
from fieldtally.sources.database import Database, read_query
from fieldtally.sources.tables import read_tables, table_path

log = logging.getLogger(__name__)

EXPORT_TABLES = ("responses", "sample_frame", "invited")

REPAIRED_SNAPSHOT = [
    "row_no",
    "frame_row_no",
    "channel",
    "snapshot_date",
    *REPAIRED_SCHEMA,
]


class StaleRunError(ValueError):
    """Raised when a load would overwrite the results of a later load with older data."""


class LoadBatch(NamedTuple):
    """A job's batch to merge. ``consumed`` holds the metadata a resumed run needs to locate the same input."""

    job: str
    batch: DataFrame
    order: BatchOrder
    consumed: Any


def publish_repaired(
    exports: DataFrame, sample_frame: DataFrame, folder: str, run_date: date
) -> None:
    """Repair exports and publish them partitioned by run date and channel, overwriting all data for that date."""
    snapshot = VersionedTable(
        exports.sparkSession, f"{folder}/{run_date}", partition_by=["channel"]
    )
    snapshot.replace(repair_exports(exports, sample_frame).select(*REPAIRED_SNAPSHOT))


def read_repaired(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """Read the repaired rows published for a run date."""
    return fill_null_channel(read_published(spark, f"{folder}/{run_date}"))


def should_run(
    table: StatusTable, wave: str, run_time: datetime, job: str = EXPORT_LOADS
) -> bool:
    """Return False if this run is already committed. Raise ``StaleRunError`` if it predates the last committed run."""
    committed_run_times = table.loads(wave, job)
    if run_time in committed_run_times:
        log.info("The load of %s into %s is already committed.", run_time, wave)
        return False
    if committed_run_times and run_time < max(committed_run_times):
        raise StaleRunError(
            f"{wave} was loaded at {max(committed_run_times)}, which is after {run_time}."
        )
    return True


def snapshot_latest_exports(responses: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Snapshot each channel's latest export to the shared folder. Return the snapshot and metadata to locate it.

    A run reads only this snapshot, so it is unaffected if an export is redelivered while it is in progress.
    """
    export_dates = get_latest_export_dates(responses)
    snapshot_dir = new_folder(responses.sparkSession, "exports")
    input_metadata = {
        "days": {channel: day.isoformat() for channel, day in export_dates.items()},
        "copy": snapshot_dir,
    }
    return (
        publish(filter_exports_by_date(responses, export_dates), snapshot_dir),
        input_metadata,
    )


def build_export_load(
    exports: DataFrame,
    sample_frame: DataFrame,
    invited: DataFrame,
    input_metadata: Any = None,
) -> LoadBatch:
    """Build the load batch from one export per channel."""
    return LoadBatch(
        EXPORT_LOADS,
        EligibilityLookup.of(sample_frame, invited).compact_batch(exports),
        daily_order(exports),
        input_metadata,
    )


def commit_loads(
    table: StatusTable,
    loads: Sequence[LoadBatch],
    wave: str,
    run_time: datetime,
    rule: ChangeRule = ChangeRule.RAW,
) -> None:
    """Merge the loads into the wave in order and commit them atomically."""
    batch, order = one_after_another([(load.batch, load.order) for load in loads])
    inputs = {load.job: load.consumed for load in loads}
    table.merge(
        batch.withColumn("updated_at", timestamp_ntz_literal(run_time)),
        order,
        wave,
        rule,
        [run_time],
        inputs,
    )
    log.info("Committed the load of %s into %s.", run_time, wave)


def get_archive_table(
    spark: SparkSession, folder: str, wave: str, run_time: datetime
) -> VersionedTable:
    """Return the table that archives a load's input rows."""
    return VersionedTable(
        spark, f"{folder}/{quote_plus(wave)}/{run_time:%Y-%m-%dT%H-%M-%S}"
    )


def get_loaded_export_dates(
    table: StatusTable, responses: DataFrame, wave: str, run_time: datetime
) -> dict[str, date]:
    """Return the export date per channel that a committed load used, ignoring exports that arrived later.

    Backfilled loads record no input metadata, so they resolve to the latest exports up to their run date.
    """
    input_metadata = table.input_of(wave, run_time)
    if input_metadata is None:
        return get_latest_export_dates(
            responses.filter(col("snapshot_date") <= run_time.date())
        )
    return {
        channel: date.fromisoformat(day)
        for channel, day in input_metadata["days"].items()
    }


def read_loaded_exports(
    table: StatusTable, responses: DataFrame, wave: str, run_time: datetime
) -> DataFrame:
    """Read a committed load's input snapshot, falling back to the exports of the same dates if it has none."""
    input_metadata = table.input_of(wave, run_time)
    if (
        input_metadata
        and (snapshot := VersionedTable(table.spark, input_metadata["copy"])).exists
    ):
        return snapshot.read()
    log.warning(
        "The load of %s into %s has no copy of its input; reading its days' exports again.",
        run_time,
        wave,
    )
    return filter_exports_by_date(
        responses, get_loaded_export_dates(table, responses, wave, run_time)
    )


def archive_rows(
    table: StatusTable, responses: DataFrame, folder: str, wave: str, run_time: datetime
) -> None:
    """Archive the exports that a committed load used, unless that run is already archived."""
    archive = get_archive_table(table.spark, folder, wave, run_time)
    if not archive.exists:
        loaded_exports = read_loaded_exports(table, responses, wave, run_time)
        archive.replace(
            loaded_exports.withColumn("archived_at", timestamp_ntz_literal(run_time))
        )


def report_late_exports(
    table: StatusTable, responses: DataFrame, folder: str, wave: str, run_time: datetime
) -> None:
    """Publish ``late_exports``: the channels whose export was stale or missing (null date) in a committed load."""
    export_dates = get_loaded_export_dates(table, responses, wave, run_time)
    channel_dates = array(
        *(
            struct(lit(channel), lit(export_dates.get(channel)).cast("date"))
            for channel in CHANNELS
        )
    )
    exports = (
        table.spark.range(1, numPartitions=1)
        .select(inline(channel_dates))
        .toDF("channel", "export_date")
    )
    is_late = col("export_date").isNull() | (col("export_date") < run_time.date())
    publish(exports.filter(is_late), f"{folder}/late_exports")


def load_exports(
    table: StatusTable,
    responses: DataFrame,
    sample_frame: DataFrame,
    invited: DataFrame,
    output_dir: str,
    wave: str,
    run_time: datetime,
    rule: ChangeRule = ChangeRule.RAW,
) -> None:
    """Repair the latest exports, filter them for eligibility and merge them. Each step is idempotent per run.

    The exports are then archived in ``archive`` and late ones are listed in ``reports``, both under ``output_dir``.
    """
    if should_run(table, wave, run_time):
        exports, input_metadata = snapshot_latest_exports(responses)
        commit_loads(
            table,
            [build_export_load(exports, sample_frame, invited, input_metadata)],
            wave,
            run_time,
            rule,
        )
    archive_rows(table, responses, f"{output_dir}/archive", wave, run_time)
    report_late_exports(table, responses, f"{output_dir}/reports", wave, run_time)


def backfill_loads(
    table: StatusTable,
    responses: DataFrame,
    sample_frame: DataFrame,
    invited: DataFrame,
    wave: str,
    load_time: time,
    days_per_commit: int = 14,
) -> list[date]:
    """Backfill every export date since the last committed load, and return those dates.

    Each date is loaded as if it ran at ``load_time``. Dates are batched into one merge and one commit, so
    the wave is rewritten once per batch; the result is the same as loading them sequentially.
    """
    last_run_time = max(table.loads(wave), default=datetime.min)
    pending_days = [
        day
        for day in list_export_dates(responses)
        if datetime.combine(day, load_time) > last_run_time
    ]
    run_time = concat_ws(" ", "morning", lit(load_time.isoformat())).cast(
        "timestamp_ntz"
    )
    for days in batched(pending_days, days_per_commit):
        exports = get_due_exports(responses, days)
        order = daily_order(exports).over_days("morning", find_hot_ids(exports))
        if (
            len(days) > 1
        ):  # A single day has no repeated exports, so deduplication is not worth the shuffle.
            exports = drop_superseded_rows(exports, order)
        batches = build_daily_batches(
            exports, sample_frame, invited, order.hot
        ).withColumn("updated_at", run_time)
        table.merge(
            batches,
            order,
            wave,
            run_times=[datetime.combine(day, load_time) for day in days],
        )
        log.info("Committed the loads of %s to %s into %s.", days[0], days[-1], wave)
    return pending_days


def append_new_respondents(
    merged: DataFrame, database: Database, table: str
) -> DataFrame:
    """Append the respondents inserted by a merge to a database table, and return that table.

    Rows already in the table are skipped, so the job is safe to retry after an interruption.
    """
    append_missing(
        rows_with_action(merged, INSERT),
        database,
        table,
        keys=["wave", "respondent_id"],
    )
    return read_query(
        merged.sparkSession,
        database,
        f"SELECT * FROM {table}",
        split_by="completion_date",
    )


def run_daily_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    wave: str,
    run_time: datetime,
    rule: ChangeRule = ChangeRule.RAW,
) -> DataFrame:
    """Repair, load and aggregate the latest exports, and return the wave's totals.

    Writes ``repaired``, ``status``, ``archive`` and ``reports`` under ``output_dir``, in that order. A
    failing stage raises, and rerunning with the same run time resumes from the point of failure.
    """
    responses, sample_frame, invited = read_tables(spark, data_dir, *EXPORT_TABLES)
    table = StatusTable(
        spark, f"{output_dir}/status", table_path(data_dir, "status_state")
    )
    if should_run(table, wave, run_time):
        exports, input_metadata = snapshot_latest_exports(responses)
        publish_repaired(
            exports, sample_frame, f"{output_dir}/repaired", run_time.date()
        )
        commit_loads(
            table,
            [build_export_load(exports, sample_frame, invited, input_metadata)],
            wave,
            run_time,
            rule,
        )
    archive_rows(table, responses, f"{output_dir}/archive", wave, run_time)
    totals = write_status_reports(table.read_wave(wave), f"{output_dir}/reports")
    report_late_exports(table, responses, f"{output_dir}/reports", wave, run_time)
    return totals
