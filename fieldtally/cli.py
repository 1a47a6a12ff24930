"""Command-line interface for the scheduled jobs: ``python -m fieldtally <job> ...``.

Each job function parameter after ``spark`` becomes an option of the same name. A failed job exits with
a non-zero status, so a scheduler can alert and retry.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.names import CHANNEL_FEEDS, Feed, Feeds
from fieldtally.operators.exports import get_latest_exports
from fieldtally.operators.merge import ChangeRule, summarize_merge
from fieldtally.plans import loading, monitoring, reporting, sites, waves
from fieldtally.schemas import CHANNELS
from fieldtally.session import SPARK_CONF
from fieldtally.sinks.status_table import StatusTable
from fieldtally.sinks.versioned import publish, read_published
from fieldtally.sources.tables import (
    read_table,
    read_tables,
    stream_table_by_size,
    stream_table,
    table_path,
)
from fieldtally.streaming import counts, ingest, respondents, runs

OPTION_HELP = {
    "data": "folder of the input tables, one <name>.parquet each",
    "output": "folder in which the status table and all other results are kept",
    "site_root": "folder with the sites' downloads, landing and samples; repaired, history and reports are added",
    "wave": "the wave in the field, such as 'Wave 8'",
    "run_time": "the run's nominal time, such as 2024-03-12T06:27; reuse it to resume a stopped run",
    "run_date": "the run's day, such as 2024-03-12",
    "load_time": "the time of day at which the missed loads were due, such as 06:27",
    "cutoff": "in-house rows count if they changed after this time",
    "rule": "'raw' (default) rewrites most rows each morning; 'null_safe' writes real changes only",
    "feeds": 'file names as JSON, such as {"online": {"pattern": "Web_", "stem": "Web_Data"}, "offline": ...}',
    "table": "folder of a table that a job has published",
}

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    time: time.fromisoformat,
    Feeds: lambda text: [
        Feed(name, **config) for name, config in json.loads(text).items()
    ],
}


def morning(
    spark: SparkSession,
    data: str,
    output: str,
    wave: str,
    run_time: datetime,
    rule: ChangeRule = ChangeRule.RAW,
) -> DataFrame:
    """Repair, load and count the latest exports."""
    return loading.run_daily_pipeline(spark, data, output, wave, run_time, rule)


def repair(spark: SparkSession, data: str, output: str, run_date: date) -> None:
    """Publish a repaired snapshot of the latest exports; fail if a channel has no export."""
    responses, sample_frame = read_tables(spark, data, "responses", "sample_frame")
    loading.publish_repaired(
        get_latest_exports(responses, CHANNELS),
        sample_frame,
        f"{output}/repaired",
        run_date,
    )


def load(
    spark: SparkSession,
    data: str,
    output: str,
    wave: str,
    run_time: datetime,
    rule: ChangeRule = ChangeRule.RAW,
) -> DataFrame:
    """Merge the latest exports into the status table and archive them."""
    table = _status_table(spark, data, output)
    inputs = read_tables(spark, data, *loading.EXPORT_TABLES)
    loading.load_exports(table, *inputs, output, wave, run_time, rule)
    return summarize_merge(table.after_load(wave, run_time))


def catch_up(
    spark: SparkSession, data: str, output: str, wave: str, load_time: time
) -> None:
    """Backfill all daily loads since the last committed one."""
    inputs = read_tables(spark, data, *loading.EXPORT_TABLES)
    loading.backfill_loads(_status_table(spark, data, output), *inputs, wave, load_time)


def wave_morning(
    spark: SparkSession,
    data: str,
    output: str,
    site_root: str,
    wave: str,
    cutoff: datetime,
    run_time: datetime,
    feeds: Feeds = CHANNEL_FEEDS,
) -> DataFrame:
    """Load the main survey and all sites in one commit, and write the daily HTML report."""
    report_df = waves.run_morning(
        spark,
        data,
        output,
        sites.SiteFolders.under(site_root, feeds),
        wave,
        cutoff,
        run_time,
    )
    return (
        report_df.filter("section LIKE '%Total'")
        .orderBy("section", "position")
        .drop("completion_date")
    )


def site_morning(
    spark: SparkSession,
    data: str,
    output: str,
    site_root: str,
    wave: str,
    run_time: datetime,
    feeds: Feeds = CHANNEL_FEEDS,
) -> DataFrame:
    """Ingest, repair, load and count the site files."""
    table = _status_table(spark, data, output)
    invited = read_table(spark, data, "invited")
    return sites.run_morning(
        table, invited, sites.SiteFolders.under(site_root, feeds), wave, run_time
    )


def acquire(spark: SparkSession, site_root: str, feeds: Feeds = CHANNEL_FEEDS) -> None:
    """Extract new site downloads into the landing area."""
    sites.ingest_downloads(spark, sites.SiteFolders.under(site_root, feeds))


def repair_sites(
    spark: SparkSession, site_root: str, run_date: date, feeds: Feeds = CHANNEL_FEEDS
) -> None:
    """Repair each site's latest workbooks."""
    sites.repair_sites(spark, sites.SiteFolders.under(site_root, feeds), run_date)


def load_sites(
    spark: SparkSession,
    data: str,
    output: str,
    site_root: str,
    wave: str,
    run_time: datetime,
) -> None:
    """Merge the sites' repaired workbooks into the status table and archive them."""
    table = _status_table(spark, data, output)
    invited = read_table(spark, data, "invited")
    sites.load_sites(table, invited, sites.SiteFolders.under(site_root), wave, run_time)


def publish_feeds(
    spark: SparkSession, site_root: str, output: str, run_date: date, feeds: Feeds
) -> None:
    """Copy each site's latest file per feed to the output, using the feed's dated file name."""
    sites.publish_feeds(
        spark, sites.SiteFolders.under(site_root, feeds), f"{output}/feeds", run_date
    )


def report(
    spark: SparkSession,
    data: str,
    output: str,
    wave: str,
    cutoff: datetime,
    run_date: date,
) -> None:
    """Write the daily HTML report."""
    status = _status_table(spark, data, output).read_wave(wave)
    in_house_tables = read_tables(spark, data, "survey_info", "segments")
    reporting.write_summary(
        status, *in_house_tables, f"{output}/reports", wave, cutoff, run_date
    )


def export_workbooks(spark: SparkSession, data: str, output: str) -> None:
    """Export the status table as workbooks, one per wave and source."""
    reporting.export_status_workbooks(
        _status_table(spark, data, output).read(), f"{output}/workbooks"
    )


def check_tasks(spark: SparkSession, data: str, output: str) -> None:
    """Publish the run log, the invalid rules and each task's dependency check result."""
    rules, events = read_tables(spark, data, "prerequisites", "run_events")
    monitoring.write_run_log(events, f"{output}/tasks")
    publish(
        monitoring.check_task_dependencies(rules, events, f"{output}/tasks"),
        f"{output}/tasks/gates",
    )


def follow_exports(
    spark: SparkSession, data: str, output: str, wave: str, run_time: datetime
) -> DataFrame:
    """Ingest new export rows, upsert statuses, emit first completions and update counts."""
    daily_stream = stream_table(spark, data, "responses")
    size_limited_stream = stream_table_by_size(spark, data, "responses")
    lookups = read_tables(spark, data, "sample_frame", "invited")
    ingest.ingest_responses(size_limited_stream, f"{output}/ingested")
    respondents.upsert_statuses(
        daily_stream, *lookups, _status_table(spark, data, output), wave, run_time
    )
    respondents.emit_first_completions(daily_stream, *lookups, f"{output}/completions")
    return counts.track_interview_counts(size_limited_stream, f"{output}/live")


def follow_workbooks(
    spark: SparkSession, site_root: str, output: str, feeds: Feeds = CHANNEL_FEEDS
) -> None:
    """Ingest the export workbooks that have landed since the last run."""
    ingest.ingest_workbooks(
        spark,
        sites.SiteFolders.under(site_root).landing,
        f"{output}/site_rows",
        feeds=feeds,
    )


def follow_segments(
    spark: SparkSession, data: str, output: str, cutoff: datetime
) -> None:
    """Update the counts per label and day with new in-house rows."""
    survey_stream = stream_table_by_size(spark, data, "survey_info")
    segments = read_table(spark, data, "segments")
    counts.track_segment_counts(
        survey_stream, segments, cutoff, f"{output}/segment_counts"
    )


def follow_tasks(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Add new run events to the run log and update the list of overdue runs."""
    events = stream_table_by_size(spark, data, "run_events")
    runs.track_run_log(events, f"{output}/live_run_log")
    return runs.track_overdue_runs(events, f"{output}/overdue")


def show(spark: SparkSession, table: str) -> DataFrame:
    """Print the first rows of a published table."""
    return read_published(spark, table)


JOBS: Sequence[Callable[..., DataFrame | None]] = (
    morning,
    repair,
    load,
    catch_up,
    wave_morning,
    site_morning,
    acquire,
    repair_sites,
    load_sites,
    publish_feeds,
    report,
    export_workbooks,
    check_tasks,
    follow_exports,
    follow_workbooks,
    follow_segments,
    follow_tasks,
    show,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldtally", description="Fieldwork status tracking on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(parameter.annotation, parameter.annotation),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldtally").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"fieldtally {job.__name__}")
        .config(map=SPARK_CONF)
        .getOrCreate()
    )
    result = job(spark, **options)
    if result is not None:
        result.show(50, truncate=60)


def _status_table(spark: SparkSession, data: str, output: str) -> StatusTable:
    return StatusTable(spark, f"{output}/status", table_path(data, "status_state"))
