"""Streaming queries. Each processes all files of its source table and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.campaign import CURRENT_CAMPAIGN, Campaign
from fieldtally.queries.loads import (
    PARSED_DATE_TEXT,
    TABLE_AFTER_EXPORTS,
    create_status_table,
)
from fieldtally.queries.quality import SCREENED_RESPONSES
from fieldtally.queries.reports import BUCKET_COUNTS, LABELLED_PAIRS, WORD_COUNTS
from fieldtally.queries.tasks import RUNS
from fieldtally.scratch import new_folder
from fieldtally.sources.tables import (
    read_table,
    read_tables,
    stream_table_by_size,
    stream_table,
)
from fieldtally.streaming import counts, ingest, respondents, runs


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed export row exactly once, with typed columns."""
    return ingest.ingest_responses(
        stream_table_by_size(spark, data_dir, "responses"), new_folder(spark, "ingest")
    )


STREAM_SNAPSHOT_INGEST_SQL = f"""
SELECT row_no, snapshot_date, channel, record, coalesce(id_temp, id) AS respondent_id, status, end_part_code,
       {PARSED_DATE_TEXT} AS completion_ts
FROM responses"""


def stream_status_upsert(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Upsert each export into the status table as it arrives."""
    sample_frame, invited = read_tables(spark, data_dir, "sample_frame", "invited")
    responses = stream_table(spark, data_dir, "responses")
    table = create_status_table(spark, data_dir)
    respondents.upsert_statuses(
        responses, sample_frame, invited, table, campaign.wave, campaign.run_time
    )
    return table.read()


STREAM_STATUS_UPSERT_SQL = f"""
WITH exports AS (SELECT *, snapshot_date AS load_no, TIMESTAMP '2024-03-12 06:27:00' AS run_time FROM responses),
{TABLE_AFTER_EXPORTS}
FROM loaded"""


def stream_first_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only the first completion of each respondent, to prevent duplicate rewards."""
    sample_frame, invited = read_tables(spark, data_dir, "sample_frame", "invited")
    responses = stream_table(spark, data_dir, "responses")
    return respondents.emit_first_completions(
        responses, sample_frame, invited, new_folder(spark, "announced")
    )


STREAM_FIRST_COMPLETIONS_SQL = f"""
WITH {SCREENED_RESPONSES}
SELECT DISTINCT ON (respondent_id) respondent_id, snapshot_date, channel, row_no, record
FROM screened WHERE status = 3 AND reason IS NULL ORDER BY snapshot_date, channel, row_no"""


def stream_interview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain status counts per channel, counting only the latest version of each interview."""
    responses = stream_table_by_size(spark, data_dir, "responses")
    return counts.track_interview_counts(
        responses, new_folder(spark, "interview-counts")
    )


STREAM_INTERVIEW_COUNTS_SQL = f"""
SELECT channel, count(*) AS n_interviews, {BUCKET_COUNTS}
FROM (SELECT DISTINCT ON (channel, record) channel, status, if(end_part_code = 1, 1, NULL) AS end_part_code
      FROM responses WHERE record IS NOT NULL ORDER BY snapshot_date DESC, row_no DESC)
GROUP BY channel"""


def stream_segment_breakdown(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Incrementally update the in-house system's status counts per label and day."""
    survey_info = stream_table_by_size(spark, data_dir, "survey_info")
    segments = read_table(spark, data_dir, "segments")
    folder = new_folder(spark, "segment-counts")
    return counts.track_segment_counts(
        survey_info, segments, campaign.in_house_cutoff, folder
    )


STREAM_SEGMENT_BREAKDOWN_SQL = f"""
WITH {LABELLED_PAIRS} SELECT label, completion_date, {WORD_COUNTS} FROM labelled GROUP BY ALL"""


def stream_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the run log from a stream of start and update events."""
    return runs.track_run_log(
        stream_table_by_size(spark, data_dir, "run_events"),
        new_folder(spark, "run-log"),
    )


STREAM_RUN_LOG_SQL = f"WITH {RUNS} SELECT * EXCLUDE (n_calls) FROM runs"


def stream_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track runs that did not finish within 30 minutes of starting, updating as events arrive."""
    return runs.track_overdue_runs(
        stream_table_by_size(spark, data_dir, "run_events"),
        new_folder(spark, "overdue"),
    )


STREAM_OVERDUE_RUNS_SQL = f"""
WITH {RUNS},
ends AS (SELECT log_id, min(event_ts) AS ended_at FROM run_events WHERE status IN (1, 3) GROUP BY log_id)
SELECT log_id, task_id, started_at, ended_at FROM runs LEFT JOIN ends USING (log_id)
WHERE started_at + INTERVAL 30 MINUTES < (SELECT max(event_ts) FROM run_events)
  AND (ended_at IS NULL OR ended_at > started_at + INTERVAL 30 MINUTES)"""
