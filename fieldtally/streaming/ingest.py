"""Exactly-once ingestion of newly landed exports, from row streams or workbook files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, size, split, substr, when

from fieldtally.functions.cleaning import respondent_id
from fieldtally.functions.names import CHANNEL_FEEDS, Feeds, match_feed
from fieldtally.functions.times import parse_export_time
from fieldtally.operators.landing import filter_feed_files
from fieldtally.schemas import EXPORT_SCHEMA, to_ddl
from fieldtally.sinks.versioned import VersionedTable, publish
from fieldtally.sources.files import list_entries
from fieldtally.sources.tables import create_file_stream_reader
from fieldtally.sources.workbooks import EXPORT_LAYOUT, scan_workbooks
from fieldtally.storage import HadoopPath
from fieldtally.streaming.batches import (
    append_idempotent,
    for_each_batch,
    for_each_batch_exactly_once,
    stored,
)

WORKBOOK_ROW_SCHEMA = {
    "folder": "string",
    "file_name": "string",
    "row_no": "bigint",
    "channel": "string",
    **EXPORT_SCHEMA,
}

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Matches paths that Spark's file source ignores as hidden or still being copied.
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))|\._COPYING_(/|\z)"


def ingest_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Parse a stream of export rows, append them to ``<output_dir>/rows`` partitioned by day, and return that table."""
    rows_table = VersionedTable(
        responses.sparkSession, f"{output_dir}/rows", partition_by=["snapshot_date"]
    )
    for_each_batch_exactly_once(
        responses,
        output_dir,
        lambda batch_df, batch_id: append_idempotent(
            rows_table, _parse_responses(batch_df), batch_id
        ),
    )
    return stored(rows_table, _parse_responses(responses).schema)


def ingest_workbooks(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    feeds: Feeds = CHANNEL_FEEDS,
) -> DataFrame:
    """Append the rows of each new export workbook to ``<output_dir>/rows``, and return that table.

    Corrupt files are recorded in ``unusable_files``. Entries the stream skips are recorded in
    ``passed_over``: exports that are still empty or have a hidden name, and anything not directly inside
    a site folder. Files are tracked by path, so an overwritten file is not ingested again.
    """
    rows_table, unusable_table = (
        VersionedTable(spark, f"{output_dir}/{name}")
        for name in ("rows", "unusable_files")
    )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        # Deduplicate: if one file name contains a glob character, Spark lists the batch's other files twice.
        scan = scan_workbooks(
            files.distinct(), EXPORT_LAYOUT, ["folder", "file_name", "channel"]
        )
        append_idempotent(unusable_table, scan.flawed, batch_id)
        append_idempotent(
            rows_table,
            scan.rows.withColumn("id_temp", respondent_id()).select(
                *WORKBOOK_ROW_SCHEMA
            ),
            batch_id,
        )

    with _limit_listing_parallelism(spark):
        for_each_batch(
            filter_feed_files(
                _stream_landing_files(spark, landing_dir, files_per_batch), feeds
            ),
            output_dir,
            process_batch,
        )
    publish(
        _find_skipped_entries(list_entries(spark, landing_dir), feeds),
        f"{output_dir}/passed_over",
    )
    return stored(rows_table, to_ddl(WORKBOOK_ROW_SCHEMA))


def _parse_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        "row_no",
        "snapshot_date",
        "channel",
        "record",
        respondent_id().alias("respondent_id"),
        "status",
        "end_part_code",
        parse_export_time(col("date_text")).alias("completion_ts"),
    )


def _stream_landing_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Return a stream of file paths. Contents are read later, by the task that decodes each workbook.

    Uses recursive listing instead of a glob, because Hadoop globs fail on names containing a colon.
    """
    reader = (
        create_file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    path_parts = split(
        substr("path", lit(len(HadoopPath(spark, landing_dir).location) + 2)), "/"
    )
    files = reader.load(landing_dir).filter(size(path_parts) == 2)
    return files.select(get(path_parts, 0), get(path_parts, 1), "path").toDF(
        "folder", "file_name", "location"
    )


def _find_skipped_entries(entries: DataFrame, feeds: Feeds) -> DataFrame:
    stream_skip_reason = when(
        col("file_path").rlike(_HIDDEN_PATH_PATTERN), "hidden_name"
    ).when(col("n_bytes") == 0, "empty")
    reason = coalesce(
        "skipped",
        when(match_feed(col("file_name"), feeds).isNotNull(), stream_skip_reason),
    )
    return entries.select(
        "folder", "file_name", "mtime", reason.alias("reason")
    ).dropna(subset="reason")


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism.

    Spark otherwise launches one listing task per file in a batch, which takes longer than decoding the file.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key, min(int(original_value), spark.sparkContext.defaultParallelism)
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
