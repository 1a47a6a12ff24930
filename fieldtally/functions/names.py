"""File naming conventions for the download, landing and history folders."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    concat_ws,
    date_format,
    left,
    lit,
    nullif,
    regexp_replace,
    sha2,
    split_part,
    when,
)

from fieldtally.schemas import CHANNELS

# Date format for published export names, and timestamp format for archived file names.
EXPORT_DATE_FORMAT = "yyyyMMdd"
ARCHIVE_STAMP_FORMAT = "%Y-%m-%d %H-%M-%S"


@dataclass(frozen=True)
class Feed:
    """Landed files whose name starts with a match of ``pattern``, published as ``stem`` plus the date."""

    name: str
    pattern: str
    stem: str


Feeds = Sequence[Feed]

CHANNEL_FEEDS: Feeds = tuple(
    Feed(channel, f"{channel}_", f"{channel}_") for channel in CHANNELS
)


def match_feed(file_name: Column, feeds: Feeds = CHANNEL_FEEDS) -> Column:
    """Return the first feed that matches a file name, or null if none matches."""
    return coalesce(*_feed_match_columns(file_name, feeds))


def match_all_feeds(file_name: Column, feeds: Feeds) -> Column:
    """Return an array of all feeds that match a file name."""
    return array_compact(array(*_feed_match_columns(file_name, feeds)))


def parse_archive_channel(file_name: Column) -> Column:
    """Return the channel of a download whose name ends in ``<channel>.zip``, or null for other downloads."""
    return coalesce(
        *(when(file_name.endswith(f"{channel}.zip"), channel) for channel in CHANNELS)
    )


def build_dated_file_name(
    feed: Column,
    day: Column,
    part_number: Column | int = 1,
    feeds: Feeds = CHANNEL_FEEDS,
) -> Column:
    """``online_20240312.xlsx``; rows that outgrow one sheet go on in ``online_20240312_2.xlsx``."""
    stem = coalesce(
        *(when(feed == candidate.name, candidate.stem) for candidate in feeds)
    )
    part = lit(part_number)
    suffix = concat_ws("_", date_format(day, EXPORT_DATE_FORMAT), when(part > 1, part))
    return concat(stem, suffix, lit(".xlsx"))


def parse_file_date(file_name: Column) -> Column:
    """Parse the date from a name of the exact form ``<channel>_yyyyMMdd.xlsx``; return null for other names."""
    pattern = rf"\A(?:{'|'.join(CHANNELS)})_(?!0000)(\d{{4}})(\d\d)(\d\d)\.xlsx\z"
    return when(
        file_name.rlike(pattern),
        regexp_replace(file_name, pattern, "$1-$2-$3").try_cast("date"),
    )


def archive_name(file_name: Column, run_time: datetime) -> Column:
    """Build ``<stem>_<run time>.<extension>`` from the first two dot-separated parts of a file name."""
    stem, extension = (
        split_part(file_name, lit("."), lit(position)) for position in (1, 2)
    )
    return concat(stem, lit(f"_{run_time:{ARCHIVE_STAMP_FORMAT}}."), extension)


def safe_path_segment(text: Column) -> Column:
    """Convert any string, or null, to a readable and safe path segment.

    The hash suffix prevents collisions between strings that differ only in case, punctuation or a truncated part.
    """
    slug = left(btrim(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit("-")), lit(40))
    digest = left(sha2(text, 256), lit(16))
    return when(text.isNull(), "none").otherwise(
        concat_ws("-", nullif(slug, lit("")), digest)
    )


def _feed_match_columns(file_name: Column, feeds: Feeds) -> list[Column]:
    return [
        when(file_name.rlike(rf"\A(?:{feed.pattern})"), feed.name) for feed in feeds
    ]
