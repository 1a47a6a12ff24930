"""Select and deduplicate daily exports. An export is the rows of one ``snapshot_date`` and ``channel``."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    when,
)

from fieldtally.operators.joins import HotKeys, broadcast_if_small, null_safe_join

EXPORT_KEY = ["snapshot_date", "channel"]
INTERVIEW_KEY = ["channel", "record"]

# INTERVIEW_KEY reordered for grouping: Spark sorts much faster when the first column has high cardinality.
INTERVIEW_PARTITION_KEY = ["record", "channel"]

# Up to this many channels, the latest exports are selected with a literal filter instead of a join.
_MAX_FILTER_CHANNELS = 50


class MissingExportError(LookupError):
    """Raised when a required channel has no exports."""


def get_latest_exports(responses: DataFrame, required: Iterable[str] = ()) -> DataFrame:
    """Return the rows of each channel's latest export. Raise if a ``required`` channel has none.

    With few channels, the latest dates become a literal filter, so older exports are pruned at scan time.
    """
    latest_dates = responses.groupBy("channel").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    required = list(required)
    date_by_channel = dict(
        latest_dates.orderBy(col("channel").isin(required).desc()).take(
            _MAX_FILTER_CHANNELS + 1
        )
    )
    missing = [channel for channel in required if channel not in date_by_channel]
    if missing:
        raise MissingExportError(f"No export for: {', '.join(missing)}")
    if len(date_by_channel) > _MAX_FILTER_CHANNELS:
        return null_safe_join(
            responses, broadcast_if_small(latest_dates), EXPORT_KEY, "left_semi"
        )
    return filter_exports_by_date(responses, date_by_channel)


def get_latest_export_dates(responses: DataFrame) -> dict[str, date]:
    """Return each channel's latest export date, for jobs that need to track which exports they selected."""
    return dict(responses.groupBy("channel").agg(F.max("snapshot_date")).collect())


def filter_exports_by_date(
    responses: DataFrame, date_by_channel: Mapping[str, date]
) -> DataFrame:
    """Return the rows that each channel in ``date_by_channel`` exported on its given date."""
    predicates = (
        (col("snapshot_date") == day)
        & col("channel").isin(
            [channel for channel in date_by_channel if date_by_channel[channel] == day]
        )
        for day in sorted(set(date_by_channel.values()))
    )
    return responses.filter(reduce(or_, predicates, lit(False)))


def check_export_freshness(
    responses: DataFrame, channels: Sequence[str], run_date: date
) -> DataFrame:
    """Return the export that each channel's load uses on each day from the first export to ``run_date``.

    ``verdict`` is ``fresh`` for a same-day export, ``stale`` for an older one and ``missing`` if there is none.
    """
    channels = sorted(set(channels))
    export_date = col("export_date")
    in_scope = responses.filter(
        col("channel").isin(channels) & (col("snapshot_date") <= run_date)
    )
    exports = in_scope.groupBy(
        "channel", col("snapshot_date").alias("export_date")
    ).agg(count("*").alias("n_rows"))
    placeholders = responses.sparkSession.range(1, numPartitions=1).select(
        explode(lit(channels)), lit(None), "id"
    )
    next_date = lead(export_date).over(
        Window.partitionBy("channel").orderBy(export_date)
    )
    intervals = exports.union(placeholders).withColumns(
        {
            "since": coalesce(
                export_date, exports.agg(F.min(export_date)).scalar(), lit(run_date)
            ),
            "until": coalesce(date_sub(next_date, 1), lit(run_date)),
        }
    )
    age_days = datediff("morning", export_date)
    freshness = (
        when(age_days == 0, "fresh").when(age_days > 0, "stale").otherwise("missing")
    )
    daily_loads = intervals.filter("since <= until").withColumn(
        "morning", explode(sequence("since", "until"))
    )
    return daily_loads.select(
        "morning",
        "channel",
        export_date,
        age_days.alias("age_days"),
        "n_rows",
        freshness.alias("verdict"),
    )


def build_export_calendar(responses: DataFrame) -> DataFrame:
    """Return one row per export, with the dates of its channel's previous and next exports."""
    channel_window = Window.partitionBy("channel").orderBy("snapshot_date")
    adjacent_dates = {
        "previous_date": lag("snapshot_date").over(channel_window),
        "next_date": lead("snapshot_date").over(channel_window),
    }
    return broadcast_if_small(
        responses.select(*EXPORT_KEY).distinct().withColumns(adjacent_dates)
    )


def get_interview_snapshots(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per interview and export, for windows or aggregates on ``INTERVIEW_PARTITION_KEY``.

    Each interview then has at most one row per day. Normally this step and the next share one shuffle
    and one sort. If a record has enough duplicates to overload a task, deduplication uses an aggregate
    instead, which reduces them before the shuffle.
    """
    records = responses.dropna(subset="record")
    if HotKeys(records, INTERVIEW_PARTITION_KEY).hashes:
        return _deduplicate_records(records, columns)
    next_date = lead("snapshot_date").over(
        Window.partitionBy(*INTERVIEW_PARTITION_KEY).orderBy("snapshot_date", "row_no")
    )
    flagged = records.withColumn(
        "is_last_copy", ~next_date.eqNullSafe(col("snapshot_date"))
    )
    return flagged.filter("is_last_copy").select(
        *INTERVIEW_PARTITION_KEY, "snapshot_date", *columns
    )


def get_current_interviews(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the deduplicated interviews in each channel's latest export."""
    return _deduplicate_records(
        get_latest_exports(responses).dropna(subset="record"), columns
    )


def _deduplicate_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate records within each export, keeping the row with the highest ``row_no``."""
    last_values = (max_by(name, "row_no").alias(name) for name in columns)
    return df.groupBy(*INTERVIEW_PARTITION_KEY, "snapshot_date").agg(*last_values)
