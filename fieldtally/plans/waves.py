"""The end-to-end daily pipeline for a wave: load the main survey and all sites, then write the report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans import loading, sites
from fieldtally.plans.reporting import write_summary
from fieldtally.sinks.status_table import EXPORT_LOADS, SITE_LOADS, StatusTable
from fieldtally.sources.tables import read_tables, table_path


def run_morning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    folders: sites.SiteFolders,
    wave: str,
    cutoff: datetime,
    run_time: datetime,
) -> DataFrame:
    """Merge the latest exports and then the site workbooks in a single commit, and return the report lines.

    Writes ``status``, ``archive`` and ``reports`` under ``output_dir``. Failed sites and channels without an
    export are reported but do not fail the job. A failing stage raises, and rerunning with the same run
    time resumes from the point of failure.
    """
    responses, sample_frame, invited = read_tables(
        spark, data_dir, *loading.EXPORT_TABLES
    )
    in_house_tables = read_tables(spark, data_dir, "survey_info", "segments")
    table = StatusTable(
        spark, f"{output_dir}/status", table_path(data_dir, "status_state")
    )
    run_date = run_time.date()
    reports_dir = f"{output_dir}/reports"
    loads = []

    if loading.should_run(table, wave, run_time, EXPORT_LOADS):
        exports, input_metadata = loading.snapshot_latest_exports(responses)
        loads.append(
            loading.build_export_load(exports, sample_frame, invited, input_metadata)
        )
    if loading.should_run(table, wave, run_time, SITE_LOADS):
        sites.ingest_downloads(spark, folders)
        sites.repair_sites(spark, folders, run_date)
        loads.append(sites.build_site_load(invited, folders, run_date))
    if loads:
        loading.commit_loads(table, loads, wave, run_time)

    loading.archive_rows(table, responses, f"{output_dir}/archive", wave, run_time)
    sites.archive_workbooks(table, folders, wave, run_time)
    loading.report_late_exports(table, responses, reports_dir, wave, run_time)
    return write_summary(
        table.read_wave(wave), *in_house_tables, reports_dir, wave, cutoff, run_date
    ).lines
