"""Queries over the full history of daily export snapshots."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.functions.cleaning import respondent_id
from fieldtally.operators import history, sketches
from fieldtally.operators.exports import get_latest_exports
from fieldtally.queries.loads import PARSED_DATE_TEXT
from fieldtally.schemas import TABLE_SCHEMAS
from fieldtally.scratch import new_folder
from fieldtally.sinks.snapshots import (
    count_partition_rows,
    read_snapshots,
    write_snapshots,
)
from fieldtally.sinks.versioned import publish
from fieldtally.sources.tables import read_table

# SQL fragments shared by the reference queries.
APPEARANCES = """appearances AS (
    FROM responses WHERE record IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY channel, record, snapshot_date))"""


def publish_dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exports partitioned by date and channel, then overwrite the latest ones with IDs backfilled."""
    responses = read_table(spark, data_dir, "responses")
    output_dir = new_folder(spark, "snapshots")
    partition_sizes = count_partition_rows(responses, "snapshot_date")
    write_snapshots(responses, output_dir, "snapshot_date", sizes=partition_sizes)
    backfilled = get_latest_exports(responses).withColumn("id_temp", respondent_id())
    write_snapshots(
        backfilled,
        output_dir,
        "snapshot_date",
        sizes=get_latest_exports(partition_sizes),
    )
    return read_snapshots(spark, output_dir, TABLE_SCHEMAS["responses"])


PUBLISH_DATED_SNAPSHOTS_SQL = """
SELECT * REPLACE (if(snapshot_date = max(snapshot_date) OVER (PARTITION BY channel),
                     coalesce(id_temp, id), id_temp) AS id_temp)
FROM responses"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interviews that were added, removed or changed between consecutive exports."""
    return history.diff_exports(read_table(spark, data_dir, "responses"))


SNAPSHOT_DIFF_SQL = f"""
WITH {APPEARANCES},
steps AS (
    SELECT channel, snapshot_date AS later, lag(snapshot_date) OVER (PARTITION BY channel ORDER BY snapshot_date)
           AS earlier
    FROM (SELECT DISTINCT channel, snapshot_date FROM responses) QUALIFY earlier IS NOT NULL),
old_rows AS (FROM appearances JOIN steps USING (channel) WHERE snapshot_date = earlier),
new_rows AS (FROM appearances JOIN steps USING (channel) WHERE snapshot_date = later)
SELECT channel, record, later AS snapshot_date, earlier AS previous_date,
       CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.status AS old_status, n.status AS new_status
FROM old_rows o FULL JOIN new_rows n USING (channel, record, earlier, later)
WHERE o.row_no IS NULL OR n.row_no IS NULL
   OR (o.status, o.end_part_code, o.date_text, o.id_temp, o.id)
      IS DISTINCT FROM (n.status, n.end_part_code, n.date_text, n.id_temp, n.id)"""


def interview_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each interview's status history as an SCD Type 2 table."""
    status_history = history.build_status_history(
        read_table(spark, data_dir, "responses")
    )
    return publish(status_history, new_folder(spark, "status-history"))


INTERVIEW_STATUS_HISTORY_SQL = f"""
WITH {APPEARANCES},
stretches AS (
    SELECT *, lead(snapshot_date) OVER w AS next_seen,
           row_number() OVER w
           - row_number() OVER (PARTITION BY channel, record, status, code ORDER BY snapshot_date) AS stretch
    FROM (SELECT *, if(end_part_code = 1, 1, NULL) AS code FROM appearances)
    WINDOW w AS (PARTITION BY channel, record ORDER BY snapshot_date))
SELECT channel, record,
       row_number() OVER (PARTITION BY channel, record ORDER BY min(snapshot_date))::INTEGER AS version_no,
       status, code AS end_part_code, min(snapshot_date) AS valid_from,
       last(next_seen ORDER BY snapshot_date) AS valid_to, max(snapshot_date) AS last_seen
FROM stretches GROUP BY channel, record, status, code, stretch"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive snapshots of each interview."""
    return history.count_status_transitions(read_table(spark, data_dir, "responses"))


STATUS_TRANSITIONS_SQL = f"""
WITH {APPEARANCES},
states AS (
    SELECT *, CASE status WHEN 3 THEN 'completed' WHEN 1 THEN 'disqualified' WHEN 2 THEN 'over_quota'
                          WHEN 4 THEN if(end_part_code = 1, 'part_one_only', 'in_progress')
                          ELSE 'unknown' END AS to_state
    FROM appearances),
moves AS (
    SELECT *, lag(to_state) OVER (PARTITION BY channel, record ORDER BY snapshot_date) AS from_state FROM states)
SELECT channel, from_state, to_state, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY channel, from_state) AS share
FROM moves WHERE from_state IS NOT NULL GROUP BY channel, from_state, to_state"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interviews by the lag in days between the interview date and the first export that contains them."""
    return history.compute_arrival_lags(read_table(spark, data_dir, "responses"))


LATE_ARRIVALS_SQL = f"""
WITH {APPEARANCES},
arrivals AS (FROM appearances QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY channel, record))
SELECT channel, (snapshot_date - ({PARSED_DATE_TEXT})::DATE)::INTEGER AS lag_days,
       count(*) AS n_interviews, count(*) FILTER (status = 3) AS n_completed
FROM arrivals a WHERE snapshot_date > (SELECT min(snapshot_date) FROM responses WHERE channel = a.channel)
GROUP BY ALL"""


def approx_respondent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct respondents, per export and cumulatively."""
    return sketches.estimate_respondent_reach(read_table(spark, data_dir, "responses"))
