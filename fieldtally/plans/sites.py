"""Daily jobs for sites that deliver files: ingest, repair, load, and the end-to-end pipeline.

A site with missing or corrupt files is reported and skipped without blocking the other sites.
"""

import logging
import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    spark_partition_id,
    struct,
)

from fieldtally.functions.names import (
    CHANNEL_FEEDS,
    Feeds,
    parse_archive_channel,
    archive_name,
    build_dated_file_name,
)
from fieldtally.functions.times import as_date, timestamp_ntz_literal
from fieldtally.operators import landing
from fieldtally.operators.exports import MissingExportError
from fieldtally.operators.joins import null_safe_join
from fieldtally.operators.merge import BatchOrder
from fieldtally.operators.ordered import get_last_row_per_key
from fieldtally.operators.repair import repair_exports, build_merge_batch
from fieldtally.plans.loading import LoadBatch, commit_loads, should_run
from fieldtally.plans.reporting import write_status_reports
from fieldtally.schemas import CHANNELS, REPAIRED_SCHEMA
from fieldtally.scratch import materialize
from fieldtally.sinks.files import FileSet, write_files
from fieldtally.sinks.status_table import SITE_LOADS, StatusTable
from fieldtally.sinks.versioned import VersionedTable, publish
from fieldtally.sinks.workbooks import write_workbooks
from fieldtally.sizing import tasks_for
from fieldtally.sources.archives import (
    UnusableFileError,
    read_first_member,
    inspect_archives,
)
from fieldtally.sources.files import (
    content_of,
    entries_to_file_table,
    list_entries,
    list_files,
    build_location,
)
from fieldtally.sources.workbooks import (
    EXPORT_LAYOUT,
    OK,
    REPAIRED_LAYOUT,
    ScanResult,
    scan_samples,
    scan_workbooks,
)
from fieldtally.storage import HadoopPath

log = logging.getLogger(__name__)

# Sites are merged in name order. Their files are small, so each block covers a range of adjacent files.
SITE_ORDER = BatchOrder(
    columns=("folder", "channel", "book_no", "row_no"), block=("file_range",)
)


@dataclass(frozen=True)
class SiteFolders:
    """The directories used by the site jobs, and the ``feeds`` that define export file naming.

    The downloads, landing, samples and history directories have one subdirectory per site.
    """

    downloads: str
    landing: str
    samples: str
    repaired: str
    history: str
    reports: str
    feeds: Feeds = CHANNEL_FEEDS

    @classmethod
    def under(cls, root: str, feeds: Feeds = CHANNEL_FEEDS) -> "SiteFolders":
        subdirs = ("downloads", "landing", "samples", "repaired", "history", "reports")
        return cls(*(f"{root.rstrip('/')}/{subdir}" for subdir in subdirs), feeds)

    def repaired_set(self, spark: SparkSession, run_date: date) -> FileSet:
        """Return the workbooks from the last completed repair for ``run_date``."""
        return FileSet(spark, f"{self.repaired}/{run_date:%Y%m%d}")

    def acquired(self, spark: SparkSession) -> VersionedTable:
        """Return the table of landing files extracted from downloads, with their download timestamps."""
        return VersionedTable(spark, f"{self.reports}/acquired_exports")

    def require_channel_feeds(self) -> None:
        if sorted(feed.name for feed in self.feeds) != sorted(CHANNELS):
            raise ValueError(
                f"This job needs one feed for each of: {', '.join(CHANNELS)}."
            )


def ingest_downloads(spark: SparkSession, folders: SiteFolders) -> DataFrame:
    """Extract downloaded exports to the landing area under dated names, and return all exports ingested so far.

    Keeps the latest readable download per site, channel and day. Only downloads with a new path, size or
    modification time are opened. Newly selected archives are extracted a second time on write, which is
    cheaper than shuffling the contents of every export.
    """
    folders.require_channel_feeds()
    for feed in folders.feeds:
        if not re.match(feed.pattern, f"{feed.stem}20240101.xlsx"):
            raise ValueError(
                f"The pattern of {feed.name} would not find the exports published as {feed.stem}."
            )
    inspected = _inspect_downloads(spark, folders)
    unusable = inspected.filter(col("verdict").isNotNull()).select(
        "folder", "file_path", "verdict", "detail"
    )
    publish(unusable, f"{folders.reports}/unusable_archives")

    keys = ["folder", "file_name"]
    order_cols = ["mtime", "archive_path"]
    dated_name = build_dated_file_name(
        col("channel"), as_date(col("mtime")), feeds=folders.feeds
    )
    exports = inspected.filter(col("verdict").isNull()).withColumn(
        "file_name", dated_name
    )
    exports = exports.withColumnsRenamed(
        {"file_path": "archive_path", "n_bytes": "archive_bytes"}
    )
    latest_exports = get_last_row_per_key(
        exports,
        keys,
        order_cols,
        ["channel", *order_cols, "archive_bytes", "member", "location"],
    )
    ingested_table = folders.acquired(spark)
    if ingested_table.exists:
        existing = ingested_table.read().select(
            *keys,
            struct(*order_cols).alias("held"),
            col("archive_bytes").alias("held_bytes"),
        )
        is_rewritten = (struct(*order_cols) == col("held")) & (
            col("archive_bytes") != col("held_bytes")
        )
        is_new = (
            col("held").isNull() | (struct(*order_cols) > col("held")) | is_rewritten
        )
        latest_exports = (
            latest_exports.join(existing, keys, "left")
            .filter(is_new)
            .drop("held", "held_bytes")
        )

    HadoopPath(spark, folders.landing).make()
    target = build_location(spark, folders.landing, *keys)
    written_files = write_files(
        latest_exports,
        target,
        lambda archive: read_first_member(content_of(archive))[1],
    )
    ingested_table.replace(_upsert_rows(ingested_table, written_files, keys))
    return ingested_table.read()


def list_landing(spark: SparkSession, folders: SiteFolders) -> DataFrame:
    """List the landing area as a file table. Nested entries and those outside any site go to ``skipped_entries``.

    Ingested exports use their download's timestamp as ``mtime``, even on storage that sets its own modification times.
    """
    entries = list_entries(spark, folders.landing)
    ingested_table = folders.acquired(spark)
    if ingested_table.exists:
        join_keys = ["folder", "file_name", "n_bytes"]
        joined = entries.join(
            ingested_table.read().select(*join_keys, col("mtime").alias("downloaded")),
            join_keys,
            "left",
        )
        entries = joined.withColumn("mtime", coalesce("downloaded", "mtime")).drop(
            "downloaded"
        )
    entries = materialize(entries, "listing")
    publish(
        entries.select("file_path", "skipped").dropna(),
        f"{folders.reports}/skipped_entries",
    )
    return entries_to_file_table(entries)


def catalog_landing(spark: SparkSession, folders: SiteFolders) -> DataFrame:
    """List the landing files with their feeds, and report folders that are missing a feed."""
    files = list_landing(spark, folders)
    publish(
        landing.find_missing_feeds(files, folders.feeds),
        f"{folders.reports}/missing_feeds",
    )
    return landing.build_file_catalog(files, folders.feeds)


def scan_landing(spark: SparkSession, folders: SiteFolders) -> DataFrame:
    """Read all exports in the landing area, including older ones, and report unusable files and lost numeric values."""
    exports = landing.filter_feed_files(list_landing(spark, folders), folders.feeds)
    scan = scan_workbooks(exports, EXPORT_LAYOUT, ["folder", "file_name", "channel"])
    publish(scan.flawed, f"{folders.reports}/unusable_files")
    return scan.rows.drop("sheet")


def scan_latest_exports(
    files: DataFrame,
    reports_dir: str,
    strict: bool = False,
    feeds: Feeds = CHANNEL_FEEDS,
) -> DataFrame:
    """Read the latest export per site and feed without opening older files.

    Publishes ``missing_feeds`` and ``unusable_files`` in ``reports_dir``. With ``strict``, a missing feed or
    an unusable file raises an error.
    """
    missing_feeds = publish(
        landing.find_missing_feeds(files, feeds), f"{reports_dir}/missing_feeds"
    )
    scan = scan_workbooks(
        landing.get_latest_files(files, feeds),
        EXPORT_LAYOUT,
        ["folder", "channel", "file_name"],
    )
    publish(scan.flawed, f"{reports_dir}/unusable_files")
    if strict and (missing_feed := missing_feeds.first()):
        raise MissingExportError(
            f"{missing_feed['folder']} has no {missing_feed['feed']} export."
        )
    if strict:
        _raise_if_unusable(scan, "newest")
    return scan.rows.drop("sheet")


def publish_feeds(
    spark: SparkSession, folders: SiteFolders, output_dir: str, run_date: date
) -> DataFrame:
    """Copy the latest file per site and feed to the run date's ``FileSet`` under a dated name, without validating it.

    Returns the manifest, with one row per site and feed. Feeds without a file are also listed in ``missing_feeds``.
    """
    routes = materialize(
        landing.route_files_to_feeds(list_landing(spark, folders), folders.feeds),
        "routes",
    )
    missing_feeds = routes.filter("n_matches = 0")
    publish(missing_feeds.select("folder", "feed"), f"{folders.reports}/missing_feeds")

    file_set = FileSet(spark, f"{output_dir}/{run_date:%Y%m%d}")
    dated_name = build_dated_file_name(col("feed"), lit(run_date), feeds=folders.feeds)
    matched_files = routes.filter("n_matches > 0").withColumn(
        "published_name", dated_name
    )
    copied_files = write_files(
        matched_files,
        build_location(spark, file_set.new_folder, "folder", "published_name"),
    )
    return file_set.commit(
        copied_files.unionByName(missing_feeds, allowMissingColumns=True)
    )


def repair_sites(
    spark: SparkSession, folders: SiteFolders, run_date: date
) -> DataFrame:
    """Repair each site's latest exports, write them as dated workbooks, and return the repaired rows.

    The workbooks atomically replace those of any earlier repair for the same run date.
    """
    folders.require_channel_feeds()
    files = list_landing(spark, folders)
    sample_files = list_files(spark, folders.samples).filter(
        col("file_name").endswith(".xlsx")
    )
    latest_sample_files = get_last_row_per_key(
        sample_files, ["folder"], ["mtime", "file_name"], ["location"]
    )
    latest_export_files = landing.get_latest_files(files, folders.feeds)
    export_scan = scan_workbooks(
        latest_export_files, EXPORT_LAYOUT, ["folder", "channel", "file_name"]
    )
    sample_scan = scan_samples(latest_sample_files)
    failures = landing.find_site_failures(
        files, export_scan.verdicts, sample_scan.verdicts
    )
    failed_sites = publish(failures, f"{folders.reports}/failed_sites").select("folder")
    file_issues = export_scan.flawed.unionByName(
        sample_scan.flawed, allowMissingColumns=True
    )
    publish(file_issues.filter(col("verdict") == OK), f"{folders.reports}/lost_numbers")

    valid_exports = null_safe_join(
        export_scan.rows, failed_sites, ["folder"], "left_anti"
    )
    repaired = repair_exports(
        valid_exports, sample_scan.rows, within=["folder", "channel"]
    ).select(
        "folder",
        "channel",
        "row_no",
        "frame_row_no",
        col("file_name").alias("source_file"),
        *REPAIRED_SCHEMA,
    )
    repaired = materialize(repaired, "repaired")

    valid_sites = sample_scan.verdicts.join(failed_sites, "folder", "left_anti")
    file_name = build_dated_file_name(
        col("channel"), lit(run_date), col("book_no"), folders.feeds
    )
    file_set = folders.repaired_set(spark, run_date)
    workbooks = write_workbooks(
        repaired,
        REPAIRED_LAYOUT,
        keys=["folder", "channel"],
        order=["row_no", "frame_row_no"],
        target=build_location(spark, file_set.new_folder, "folder", file_name),
        groups=valid_sites.withColumn("channel", explode(lit(list(CHANNELS)))),
    )
    file_set.commit(workbooks.drop("first", "last").withColumn("file_name", file_name))
    return repaired


def build_site_load(
    invited: DataFrame, folders: SiteFolders, run_date: date
) -> LoadBatch:
    """Build the load batch from the run date's latest repaired workbooks, recording their manifest version."""
    manifest = folders.repaired_set(invited.sparkSession, run_date).manifest
    workbook_keys = ["folder", "channel", "book_no"]
    workbooks = manifest.read()
    partitioned = workbooks.repartitionByRange(
        tasks_for(workbooks), *workbook_keys
    ).withColumn("file_range", spark_partition_id())
    scan = scan_workbooks(partitioned, REPAIRED_LAYOUT, [*workbook_keys, "file_range"])
    _raise_if_unusable(scan, "repaired")
    batch = build_merge_batch(
        scan.rows, invited, keep=[*SITE_ORDER.columns, *SITE_ORDER.block]
    )
    return LoadBatch(SITE_LOADS, batch, SITE_ORDER, manifest.version.number)


def load_sites(
    table: StatusTable,
    invited: DataFrame,
    folders: SiteFolders,
    wave: str,
    run_time: datetime,
) -> None:
    """Merge the run date's repaired workbooks into the wave, then archive them. The job is idempotent."""
    if should_run(table, wave, run_time, SITE_LOADS):
        commit_loads(
            table, [build_site_load(invited, folders, run_time.date())], wave, run_time
        )
    archive_workbooks(table, folders, wave, run_time)


def archive_workbooks(
    table: StatusTable, folders: SiteFolders, wave: str, run_time: datetime
) -> None:
    """Archive the workbooks that a committed load used, even if a later repair has superseded them."""
    manifest = folders.repaired_set(table.spark, run_time.date()).manifest
    archive_files(
        manifest.read(table.input_of(wave, run_time, SITE_LOADS)),
        folders.history,
        run_time,
    )


def archive_files(files: DataFrame, history_dir: str, run_time: datetime) -> DataFrame:
    """Copy the listed files to each site's history folder, adding the run time to their names.

    Existing copies from this or earlier runs are not overwritten. Returns a table of the archived files.
    """
    renamed_files = files.withColumns(
        {
            "archive_name": archive_name(col("file_name"), run_time),
            "archived_at": timestamp_ntz_literal(run_time),
        }
    )
    target = build_location(files.sparkSession, history_dir, "folder", "archive_name")
    return write_files(renamed_files, target, replace=False)


def run_morning(
    table: StatusTable,
    invited: DataFrame,
    folders: SiteFolders,
    wave: str,
    run_time: datetime,
) -> DataFrame:
    """Ingest, repair, load and aggregate the exports of all sites, and return the wave's totals.

    If the job is interrupted at any stage, rerunning with the same run time produces the same result.
    """
    if should_run(table, wave, run_time, SITE_LOADS):
        ingest_downloads(table.spark, folders)
        repair_sites(table.spark, folders, run_time.date())
        log.info(
            "Sites are repaired; failed ones are listed in %s/failed_sites.",
            folders.reports,
        )
    load_sites(table, invited, folders, wave, run_time)
    return write_status_reports(table.read_wave(wave), folders.reports)


def _inspect_downloads(spark: SparkSession, folders: SiteFolders) -> DataFrame:
    """Inspect the downloaded archives, reusing cached results for unchanged files."""
    downloads = list_files(spark, folders.downloads, recursive=True)
    archives = downloads.withColumn(
        "channel", parse_archive_channel(col("file_name"))
    ).dropna(subset="channel")
    cache_table = VersionedTable(spark, f"{folders.reports}/downloads")
    join_keys = ["location", "n_bytes", "mtime"]
    if cache_table.exists:
        archives = materialize(archives, "listing")
        cached_results = cache_table.read()
        unchanged = cached_results.join(archives, join_keys, "left_semi")
        cache_table.replace(
            inspect_archives(
                archives.join(cached_results, join_keys, "left_anti")
            ).unionByName(unchanged)
        )
    else:
        cache_table.replace(inspect_archives(archives))
    return cache_table.read()


def _upsert_rows(
    table: VersionedTable, updates: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        updates.unionByName(table.read().join(updates, keys, "left_anti"))
        if table.exists
        else updates
    )


def _raise_if_unusable(scan: ScanResult, kind: str) -> None:
    if unusable_file := scan.unusable.first():
        description = f"the {kind} {unusable_file['channel']} workbook of {unusable_file['folder']}"
        raise UnusableFileError(
            unusable_file["verdict"], f"{description}: {unusable_file['detail']}"
        )
