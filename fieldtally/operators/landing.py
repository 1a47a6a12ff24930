"""Checks on the sites' landing folders that use only the file listing, without opening any file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_max,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from fieldtally.functions.names import (
    CHANNEL_FEEDS,
    Feeds,
    match_all_feeds,
    parse_file_date,
    match_feed,
)
from fieldtally.operators.joins import broadcast_if_small, distinct_periods
from fieldtally.operators.ordered import get_last_row_per_key, sort_aggregate_by_key
from fieldtally.schemas import CHANNELS
from fieldtally.sources.workbooks import OK

SAMPLE_PART = "sample"

# About 100 MB of paths, which is enough for half a million sites.
_MAX_BROADCAST_PATHS = 1_000_000


def filter_feed_files(files: DataFrame, feeds: Feeds = CHANNEL_FEEDS) -> DataFrame:
    """Return the files that match a feed, with the feed name as ``channel``."""
    return files.withColumn("channel", match_feed(col("file_name"), feeds)).filter(
        col("channel").isNotNull()
    )


def get_latest_files(files: DataFrame, feeds: Feeds = CHANNEL_FEEDS) -> DataFrame:
    """Return each site's latest file per feed, by modification time and then name, ignoring the date in the name.

    If the table includes file contents, the latest paths are selected from metadata alone and broadcast
    to a semi join, so the contents are not shuffled.
    """
    if "file_bytes" in files.columns:
        latest_paths = broadcast_if_small(
            _latest_per_feed(files, feeds, ["file_path"]).select("file_path"),
            _MAX_BROADCAST_PATHS,
        )
        return filter_feed_files(files, feeds).join(
            latest_paths, "file_path", "left_semi"
        )
    return _latest_per_feed(files, feeds, files.drop("folder").columns)


def route_files_to_feeds(files: DataFrame, feeds: Feeds) -> DataFrame:
    """Return ``n_matches`` and the latest match's ``source_file`` and ``location`` per listed folder and feed.

    A file counts for every feed whose pattern it matches.
    """
    candidates = files.withColumn("feeds", match_all_feeds(col("file_name"), feeds))
    candidates = candidates.withColumn(
        "feed", explode(lit([feed.name for feed in feeds]))
    )
    match = when(
        array_contains("feeds", col("feed")), struct("mtime", "file_name", "location")
    )
    routed = sort_aggregate_by_key(
        candidates,
        ["folder", "feed"],
        count(match).alias("n_matches"),
        F.max(match).alias("newest"),
    )
    return routed.selectExpr(
        "folder",
        "feed",
        "n_matches",
        "newest.file_name AS source_file",
        "newest.location",
    )


def build_file_catalog(files: DataFrame, feeds: Feeds = CHANNEL_FEEDS) -> DataFrame:
    """Return every listed file with its ``feed`` (null if unmatched) and an ``is_newest`` flag per folder and feed."""
    latest_paths = _latest_per_feed(files, feeds, ["file_path"]).select(
        "file_path", lit(True).alias("won")
    )
    flagged = files.join(latest_paths, "file_path", "left")
    return flagged.select(
        "file_path",
        "folder",
        "file_name",
        "mtime",
        "n_bytes",
        match_feed(col("file_name"), feeds).alias("feed"),
        col("won").isNotNull().alias("is_newest"),
    )


def find_missing_feeds(files: DataFrame, feeds: Feeds = CHANNEL_FEEDS) -> DataFrame:
    """Return the folder and feed pairs that have no matching file."""
    feeds_by_folder = files.groupBy("folder").agg(
        collect_set(match_feed(col("file_name"), feeds)).alias("feeds")
    )
    missing_feeds = array_except(lit([feed.name for feed in feeds]), "feeds")
    return feeds_by_folder.select("folder", explode(missing_feeds).alias("feed"))


def find_missing_deliveries(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the sites, feeds and days with no delivery, i.e. no non-empty file with an exact dated name.

    Every folder in ``files`` or ``sites`` is expected to deliver both feeds on each day that any site delivered.
    """
    parsed_files = files.select(
        "folder",
        match_feed(col("file_name")).alias("feed"),
        when(col("n_bytes") > 0, parse_file_date(col("file_name"))).alias("day"),
    )
    delivery_days = (
        parsed_files.unionByName(sites.select("folder"), allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            *(
                collect_set(when(col("feed") == feed, col("day"))).alias(feed)
                for feed in CHANNELS
            )
        )
        .unpivot("folder", list(CHANNELS), "feed", "days")
    )
    gaps = delivery_days.withColumn(
        "due_date", explode(array_except(distinct_periods(parsed_files, "day"), "days"))
    )
    last_delivered = array_max(F.filter("days", lambda day: day < col("due_date")))
    return gaps.select(
        "folder", "feed", "due_date", last_delivered.alias("last_delivered")
    )


def find_site_failures(
    files: DataFrame, export_results: DataFrame, sample_results: DataFrame
) -> DataFrame:
    """Return one row per ``part`` (an export or the sample workbook) that blocks a site's repair.

    A site is any folder with a landed file or a sample. A part with no validation result is a ``missing_file``.
    """
    validation_results = export_results.withColumnRenamed(
        "channel", "part"
    ).unionByName(
        sample_results.withColumn("part", lit(SAMPLE_PART)), allowMissingColumns=True
    )
    sites = files.select("folder").union(sample_results.select("folder")).distinct()
    required_parts = sites.withColumn("part", explode(lit([*CHANNELS, SAMPLE_PART])))
    part_results = required_parts.join(
        validation_results, ["folder", "part"], "left"
    ).fillna({"verdict": "missing_file"})
    return part_results.filter(col("verdict") != OK).select(
        "folder", "part", "file_name", "verdict", "detail"
    )


def _latest_per_feed(files: DataFrame, feeds: Feeds, columns: list[str]) -> DataFrame:
    return get_last_row_per_key(
        filter_feed_files(files, feeds),
        ["folder", "channel"],
        ["mtime", "file_name"],
        columns,
    )
