"""Queries over site files, read from tables that store one file per row."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fieldtally.campaign import CURRENT_CAMPAIGN, Campaign
from fieldtally.functions.names import parse_archive_channel
from fieldtally.operators import landing
from fieldtally.plans.sites import archive_files, scan_latest_exports
from fieldtally.schemas import EXPORT_SCHEMA
from fieldtally.scratch import materialize, new_folder
from fieldtally.sinks.versioned import publish
from fieldtally.sources.tables import read_table, read_tables
from fieldtally.sources.workbooks import (
    EXPORT_LAYOUT,
    REPAIRED_LAYOUT,
    SAMPLE_LAYOUT,
    scan_samples,
    scan_workbooks,
    validate_workbooks,
)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed export, flagging corrupt files, missing columns and invalid numbers."""
    exports = landing.filter_feed_files(read_table(spark, data_dir, "landing_files"))
    return validate_workbooks(exports, EXPORT_LAYOUT, ["file_path"]).drop("detail")


def latest_snapshot_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read the latest export per site and feed. Report missing or invalid exports, or raise if ``strict``."""
    return scan_latest_exports(
        read_table(spark, data_dir, "landing_files"),
        new_folder(spark, "newest"),
        strict,
    )


def conform_site_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all site exports into one table with the repaired schema, filling missing columns with nulls."""
    exports = landing.filter_feed_files(read_table(spark, data_dir, "landing_files"))
    folder = new_folder(spark, "conformed")
    scan = scan_workbooks(
        exports, replace(REPAIRED_LAYOUT, fill_absent=True), ["file_path"]
    )
    publish(scan.flawed, f"{folder}/unusable_files")
    return publish(scan.rows.drop("sheet"), f"{folder}/rows")


def failed_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the repair job's validation and list each missing or invalid file that would exclude a site."""
    files, samples = read_tables(spark, data_dir, "landing_files", "sample_workbooks")
    export_results = validate_workbooks(
        landing.get_latest_files(files),
        EXPORT_LAYOUT,
        ["folder", "channel", "file_name"],
    )
    sample_results = materialize(
        validate_workbooks(samples, SAMPLE_LAYOUT, ["folder"]), "verdicts"
    )
    return landing.find_site_failures(files, export_results, sample_results)


def sample_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Online and Offline sheets of all sample workbooks into one DataFrame, reporting invalid files."""
    scan = scan_samples(read_table(spark, data_dir, "sample_workbooks"))
    publish(scan.flawed, new_folder(spark, "unusable-samples"))
    return scan.rows


def zip_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export rows directly from the downloaded ZIP archives, reporting archives without a valid export."""
    downloads = read_table(spark, data_dir, "export_archives")
    archives = downloads.filter(parse_archive_channel(col("file_name")).isNotNull())
    scan = scan_workbooks(archives, EXPORT_LAYOUT, ["file_path"], zipped=True)
    publish(scan.flawed, new_folder(spark, "unusable-archives"))
    return scan.rows.select("file_path", "row_no", "member", *EXPORT_SCHEMA)


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of site, feed and day for which no export was delivered."""
    files, sites = read_tables(spark, data_dir, "landing_files", "sample_workbooks")
    return landing.find_missing_deliveries(
        files.withColumn("n_bytes", length("file_bytes")), sites
    )


MISSING_DELIVERIES_SQL = r"""
WITH deliveries AS (
    SELECT folder, split_part(file_name, '_', 1) AS feed, try_strptime(file_name[-13:-6], '%Y%m%d')::DATE AS day
    FROM landing_files
    WHERE octet_length(file_bytes) > 0 AND regexp_full_match(file_name, '(online|offline)_\d{8}\.xlsx')
      AND day IS NOT NULL),
feeds AS (
    SELECT folder, unnest(['online', 'offline']) AS feed
    FROM (SELECT folder FROM landing_files UNION SELECT folder FROM sample_workbooks)),
expected AS (SELECT *, unnest((SELECT list(DISTINCT day) FROM deliveries)) AS due_date FROM feeds)
SELECT e.folder, e.feed, due_date, max(day) AS last_delivered
FROM expected e LEFT JOIN deliveries d ON d.folder = e.folder AND d.feed = e.feed AND day <= due_date
GROUP BY e.folder, e.feed, due_date HAVING max(day) IS DISTINCT FROM due_date"""


def archive_consumed_files(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Copy the latest file per site and feed to the site's history folder under a timestamped name."""
    latest_files = landing.get_latest_files(
        read_table(spark, data_dir, "landing_files")
    )
    archived_df = archive_files(
        latest_files, new_folder(spark, "history"), campaign.run_time
    )
    return archived_df.select(
        "folder", "file_name", "archive_name", "archived_at", "n_bytes", "sha256"
    )


ARCHIVE_CONSUMED_FILES_SQL = """
SELECT folder, file_name,
       split_part(file_name, '.', 1) || '_2024-03-12 06-27-00.' || split_part(file_name, '.', 2) AS archive_name,
       TIMESTAMP '2024-03-12 06:27:00' AS archived_at, octet_length(file_bytes) AS n_bytes,
       sha256(file_bytes) AS sha256
FROM landing_files WHERE regexp_matches(file_name, '^(online|offline)_')
QUALIFY row_number() OVER (PARTITION BY folder, split_part(file_name, '_', 1)
                           ORDER BY mtime DESC, file_name DESC) = 1"""
