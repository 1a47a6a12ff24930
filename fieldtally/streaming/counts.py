"""Incrementally maintained count tables. Rows may arrive in any order and in batches of any size."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldtally.functions.statuses import (
    IN_HOUSE_BUCKETS,
    bucket_counts,
    exported_status_bucket,
)
from fieldtally.operators.exports import INTERVIEW_PARTITION_KEY
from fieldtally.operators.ordered import get_last_row_per_key
from fieldtally.operators.reports import segment_counts
from fieldtally.sinks.versioned import VersionedTable
from fieldtally.streaming.batches import (
    merge_idempotent,
    for_each_batch,
    for_each_batch_exactly_once,
    stored,
)

_VERSION_COLUMNS = ["snapshot_date", "row_no"]


def track_interview_counts(responses_df: DataFrame, job_dir: str) -> DataFrame:
    """Update and return ``<job_dir>/counts``, counting each interview once using its latest row.

    The latest rows are stored in ``<job_dir>/interviews``. Every export is a full snapshot of all interviews,
    so rewriting that table costs no more than reading a batch.
    """
    interviews_table, counts_table = (
        VersionedTable(responses_df.sparkSession, f"{job_dir}/{name}")
        for name in ("interviews", "counts")
    )

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return get_last_row_per_key(
            df, INTERVIEW_PARTITION_KEY, _VERSION_COLUMNS, [*_VERSION_COLUMNS, "bucket"]
        )

    def count_by_channel(interviews_df: DataFrame) -> DataFrame:
        bucket_aggs = bucket_counts(col("bucket"))
        return interviews_df.groupBy("channel").agg(
            count("*").alias("n_interviews"), *bucket_aggs
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_idempotent(interviews_table, batch_df, batch_id, get_latest_versions)
        counts_table.replace(count_by_channel(interviews_table.read()))

    versions_df = responses_df.dropna(subset="record").select(
        *INTERVIEW_PARTITION_KEY,
        *_VERSION_COLUMNS,
        exported_status_bucket().alias("bucket"),
    )
    for_each_batch(versions_df, job_dir, process_batch)
    return stored(counts_table, count_by_channel(versions_df).schema)


def track_segment_counts(
    survey_info_df: DataFrame, segments_df: DataFrame, cutoff: datetime, job_dir: str
) -> DataFrame:
    """Add each batch of in-house rows to the per-label, per-day counts in ``job_dir`` and return the totals."""
    counts_table = VersionedTable(survey_info_df.sparkSession, job_dir)

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in IN_HOUSE_BUCKETS]
        return counts_df.groupBy("label", "completion_date").agg(*sums)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_idempotent(
            counts_table,
            segment_counts(batch_df, segments_df, cutoff),
            batch_id,
            sum_counts,
        )

    for_each_batch_exactly_once(survey_info_df, job_dir, process_batch)
    return stored(
        counts_table, segment_counts(survey_info_df, segments_df, cutoff).schema
    )
