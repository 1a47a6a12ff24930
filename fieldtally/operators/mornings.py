"""Replay multiple daily loads in a single pass over the exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    size,
    struct,
)
from pyspark.sql.window import WindowSpec

from fieldtally.functions.cleaning import respondent_id
from fieldtally.functions.statuses import (
    bucket_counts,
    exported_status_bucket,
    stored_status_bucket,
)
from fieldtally.operators.exports import EXPORT_KEY, build_export_calendar
from fieldtally.operators.joins import HotKeys, null_safe_join, key_hash
from fieldtally.operators.merge import DAILY_COLUMNS, BatchOrder, ChangeRule
from fieldtally.operators.ordered import sort_aggregate_by_key
from fieldtally.operators.repair import EligibilityLookup
from fieldtally.sizing import get_shuffle_partitions

_LOADED_COLUMNS = (
    "channel",
    "row_no",
    "status",
    "end_part_code",
    "date_text",
    "id",
    "id_temp",
)

# For counting, only block size matters, not block count: no later step gathers one row per block.
_BLOCK_BATCH_ORDER = BatchOrder(DAILY_COLUMNS, block=("channel", "row_no div 10000"))


def list_export_dates(responses: DataFrame) -> list[date]:
    """Return the distinct export snapshot dates in ascending order."""
    return sorted(
        day for (day,) in responses.select("snapshot_date").distinct().collect()
    )


def get_due_exports(responses: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Return the export rows due on any of ``load_dates``, with those dates in a ``mornings`` array.

    An export is loaded every day until its channel delivers the next one. Snapshot dates outside the
    due range are pruned at the scan.
    """
    due_dates = _filter_load_dates(load_dates, col("snapshot_date"), col("next_date"))
    due_exports = (
        build_export_calendar(responses)
        .select(*EXPORT_KEY, due_dates.alias("mornings"))
        .filter(size("mornings") > 0)
    )
    first_day, last_day = due_exports.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    return null_safe_join(
        responses.filter(col("snapshot_date").between(first_day, last_day)),
        due_exports,
        EXPORT_KEY,
    )


def drop_superseded_rows(exports: DataFrame, order: BatchOrder) -> DataFrame:
    """Drop ``get_due_exports`` rows that have no effect once all load dates are merged with ``ChangeRule.RAW``.

    These are rows that a later row overwrites regardless of the stored state, and duplicates that the
    merge would skip. ``order`` must be the batch order used by the merge.
    """
    latest_first_window = _respondent_window("channel", "id").orderBy(
        desc("morning"), desc("row_no")
    )
    state_cols = [col("status"), col("end_part_code")]
    # A row that is written even when the stored state is identical is written over any state.
    always_written = ~ChangeRule.RAW.skips(*state_cols, *state_cols)
    return _prune_rows(
        _partition_by_respondent(exports, order),
        first=lead("morning").over(latest_first_window).isNull(),
        overwritten=count_if(always_written).over(
            latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        > 0,
        repeated=ChangeRule.RAW.skips(
            *(lead(column).over(latest_first_window) for column in state_cols),
            *state_cols
        ),
    )


def drop_redundant_rows(exports: DataFrame, hot: HotKeys) -> DataFrame:
    """Drop ``get_due_exports`` rows that cannot affect ``compute_daily_totals``.

    These are rows followed by another on the same load date, and rows that repeat an earlier date's bucket.
    """
    load_order_window = _respondent_window("channel", "id").orderBy("morning", "row_no")
    load_date = col("morning")
    bucket = exported_status_bucket()
    prev_load_date = lag(load_date).over(load_order_window)
    starts_new_load_date = prev_load_date.isNotNull() & (prev_load_date < load_date)
    return _prune_rows(
        _partition_by_respondent(exports, _BLOCK_BATCH_ORDER.over_days("morning", hot)),
        first=prev_load_date.isNull(),
        overwritten=load_date.eqNullSafe(lead(load_date).over(load_order_window)),
        repeated=starts_new_load_date
        & bucket.eqNullSafe(lag(bucket).over(load_order_window)),
    )


def build_daily_batches(
    exports: DataFrame,
    sample_frame: DataFrame,
    invited: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the batch for each load date (``morning``) from ``get_due_exports``, screening each export only once."""
    batch = EligibilityLookup.of(sample_frame, invited).compact_batch(
        exports, keep=["mornings", *DAILY_COLUMNS], hot=hot
    )
    return batch.withColumn("morning", explode("mornings")).drop("mornings")


def compute_daily_totals(
    stored: DataFrame, batches: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Compute the wave's status counts per source as of each daily load.

    The status table is not rebuilt. A row skipped by the merge has the same bucket as the stored state,
    so a respondent's bucket is that of their latest row to date. Each state is counted once with its
    validity interval, and only these aggregated counts are exploded across the load dates.
    """
    sort_key = struct("channel", "row_no")
    daily_states = sort_aggregate_by_key(
        batches.withColumnRenamed("morning", "since"),
        ["respondent_id", "since"],
        min_by("sample_source", sort_key).alias("sample_source"),
        max_by(exported_status_bucket(), sort_key).alias("bucket"),
    )
    initial_states = stored.select(
        "respondent_id", "sample_source", stored_status_bucket().alias("bucket")
    )

    history_window = Window.partitionBy(
        key_hash("respondent_id"), "respondent_id"
    ).orderBy(asc_nulls_first("since"))
    intervals = daily_states.unionByName(
        initial_states, allowMissingColumns=True
    ).select(
        F.first("sample_source").over(history_window).alias("sample_source"),
        "bucket",
        "since",
        lead("since").over(history_window).alias("until"),
    )
    interval_counts = intervals.groupBy(*intervals.columns).count()
    return (
        interval_counts.withColumn(
            "report_date",
            explode(_filter_load_dates(load_dates, col("since"), col("until"))),
        )
        .groupBy("report_date", "sample_source")
        .agg(*bucket_counts(col("bucket"), weight=col("count")))
    )


def _partition_by_respondent(exports: DataFrame, order: BatchOrder) -> DataFrame:
    """Explode due exports by load date, select the load columns and repartition by respondent and block."""
    exploded = exports.withColumns(
        {"morning": explode("mornings"), "respondent_id": respondent_id()}
    )
    projected = exploded.select(
        order.block_key().alias("block"), "morning", *_LOADED_COLUMNS
    )
    # Null out id_temp where it equals id to reduce shuffle size; it is backfilled from id afterwards.
    compacted = projected.withColumn("id_temp", nullif("id_temp", "id"))
    group_hash = key_hash(respondent_id(), "block")
    # Set the partition count explicitly: AQE coalesces by compressed size, and duplicates compress well.
    repartitioned = compacted.repartition(
        get_shuffle_partitions(exports.sparkSession), group_hash
    )
    return repartitioned.withColumns(
        {"group_hash": group_hash, "respondent_id": respondent_id()}
    )


def _respondent_window(*extra_keys: str) -> WindowSpec:
    """Return a window over ``_partition_by_respondent`` output that needs no additional shuffle."""
    return Window.partitionBy("group_hash", "respondent_id", "block", *extra_keys)


def _prune_rows(
    df: DataFrame, first: Column, overwritten: Column, repeated: Column
) -> DataFrame:
    """Drop ``overwritten`` or ``repeated`` rows from ``_partition_by_respondent`` output and return due exports.

    The predicates compare a respondent's rows for one link, which screening accepts or rejects together.
    If a respondent has multiple links, the ``first`` row of each may determine the source, and a repeated
    row may follow a row from another link, so both are kept.
    """
    flagged = df.withColumns(
        {"first": first, "overwritten": overwritten, "repeated": repeated}
    )
    link_key = struct("channel", "id")
    return (
        flagged.filter("first OR NOT overwritten")
        .withColumn(
            "several_links",
            F.min(link_key).over(_respondent_window())
            != F.max(link_key).over(_respondent_window()),
        )
        .filter("several_links OR NOT (overwritten OR repeated)")
        .select(array("morning").alias("mornings"), *_LOADED_COLUMNS)
    )


def _filter_load_dates(
    load_dates: Sequence[date], since: Column, until: Column
) -> Column:
    """Return the load dates from ``since`` (inclusive) to ``until`` (exclusive); a null bound is unbounded."""
    days = lit(list(load_dates)).cast("array<date>")
    return F.filter(
        days,
        lambda day: (since.isNull() | (day >= since))
        & (until.isNull() | (day < until)),
    )
