"""Metrics, contact lists and model estimates for fieldwork managers."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.campaign import CURRENT_CAMPAIGN, Campaign
from fieldtally.models.engagement import cluster_by_engagement
from fieldtally.models.finishing import predict_finish_probabilities
from fieldtally.models.forecast import forecast_completes
from fieldtally.models.propensity import estimate_completion_propensities
from fieldtally.models.raking import rake
from fieldtally.models.suspicion import build_review_queue
from fieldtally.operators import progress
from fieldtally.operators.calendar import with_holiday_flags
from fieldtally.operators.exports import get_current_interviews
from fieldtally.queries.loads import NEWEST_EXPORTS
from fieldtally.sources.tables import read_table, read_tables, read_wave


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored response's completion date is a holiday or a day off (holiday or weekend)."""
    status, holidays = read_tables(spark, data_dir, "status_state", "holidays")
    completion_dates = status.select("wave", "respondent_id", "completion_date")
    return with_holiday_flags(
        completion_dates, "completion_date", holidays, is_holiday=0, is_day_off=1
    )


HOLIDAY_FLAG_SQL = """
SELECT wave, respondent_id, completion_date,
       if(completion_date IS NULL, NULL, completion_date IN (SELECT holiday_date FROM holidays)) AS is_holiday,
       completion_date IN (SELECT holiday_date FROM holidays) OR isodow(completion_date) > 5 AS is_day_off
FROM status_state"""


def fieldwork_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completions per wave, source and day, with cumulative and rolling 7-day totals."""
    return progress.compute_completion_pace(read_table(spark, data_dir, "status_state"))


FIELDWORK_PROGRESS_SQL = """
SELECT *, (sum(completed) OVER by_day)::BIGINT AS cumulative,
       (sum(completed) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS last_7_days,
       sum(completed) OVER by_day / sum(completed) OVER (PARTITION BY wave, sample_source) AS share_done
FROM (SELECT wave, sample_source, completion_date, count(*) AS completed
      FROM status_state WHERE status = 3 AND completion_date IS NOT NULL GROUP BY ALL)
WINDOW by_day AS (PARTITION BY wave, sample_source ORDER BY completion_date)"""


def response_rates(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Compute the response funnel (sampled, eligible, started, completed) and rates per channel and source."""
    sample_frame, invited = read_tables(spark, data_dir, "sample_frame", "invited")
    return progress.compute_sample_response(
        sample_frame, invited, read_wave(spark, data_dir, campaign.wave)
    )


RESPONSE_RATES_SQL = """
WITH members AS (
    SELECT *, channel <> 'online' OR id IN (SELECT respondent_id FROM invited) AS eligible
    FROM sample_frame WHERE id IS NOT NULL
    QUALIFY frame_row_no = min(frame_row_no) OVER (PARTITION BY channel, id))
SELECT channel, m.sample_source, count(*) AS n_sampled, count(*) FILTER (eligible) AS n_eligible,
       count(wave) FILTER (eligible) AS n_started, count(*) FILTER (eligible AND status = 3) AS n_completed,
       n_started / nullif(n_eligible, 0) AS response_rate, n_completed / nullif(n_started, 0) AS completion_rate
FROM members m LEFT JOIN status_state ON respondent_id = id AND wave = 'Wave 8'
GROUP BY channel, m.sample_source"""


def reminder_list(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """List invitees who have not started or not finished, with the working days since their last activity."""
    invited, holidays = read_tables(spark, data_dir, "invited", "holidays")
    return progress.build_reminder_list(
        invited, read_wave(spark, data_dir, campaign.wave), holidays, campaign.run_date
    )


REMINDER_LIST_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(completion_date), DATE '2024-03-12', INTERVAL 1 DAY))::DATE AS day
    FROM status_state),
working_days AS (FROM days ANTI JOIN holidays ON day = holiday_date WHERE isodow(day) <= 5)
SELECT respondent_id,
       CASE WHEN wave IS NULL THEN 'not_started' WHEN end_part_code = 1 THEN 'part_one_only'
            ELSE 'in_progress' END AS stage,
       completion_date AS last_active,
       if(completion_date IS NULL, NULL, (SELECT count(*) FROM working_days WHERE day > completion_date))::INTEGER
           AS idle_working_days
FROM (SELECT DISTINCT respondent_id FROM invited WHERE respondent_id IS NOT NULL)
LEFT JOIN (FROM status_state WHERE wave = 'Wave 8') USING (respondent_id)
WHERE wave IS NULL OR status = 4"""


def quota_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current interviews by marker tag and status to show which quota groups are filling."""
    interviews = get_current_interviews(
        read_table(spark, data_dir, "responses"), ["status", "markers"]
    )
    return progress.count_markers(interviews)


QUOTA_MARKER_COUNTS_SQL = f"""
WITH {NEWEST_EXPORTS},
interviews AS (
    FROM exports WHERE record IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY channel, record)),
tagged AS (
    SELECT DISTINCT channel, record, status, trim(unnest(string_split(markers, ',')), ' ') AS tag
    FROM interviews)
SELECT channel, tag, count(*) AS n_interviews, count(*) FILTER (status = 3) AS completed,
       count(*) FILTER (status = 1) AS disqualified, count(*) FILTER (status = 2) AS over_quota,
       count(*) FILTER (status = 4) AS unfinished
FROM tagged WHERE tag <> '' GROUP BY ALL"""


def wave_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each respondent cohort's retention across subsequent waves."""
    return progress.compute_cohort_retention(
        read_table(spark, data_dir, "status_state")
    )


WAVE_RETENTION_SQL = """
WITH visits AS (
    SELECT *, min(visited) OVER (PARTITION BY respondent_id) AS cohort_wave
    FROM (SELECT *, wave[6:]::INTEGER AS visited FROM status_state
          WHERE regexp_full_match(wave, 'Wave [1-9][0-9]{0,3}')))
SELECT cohort_wave, wave_no, count(DISTINCT respondent_id) AS cohort_size,
       count(*) FILTER (visited = wave_no) AS n_returned,
       count(*) FILTER (visited = wave_no AND status = 3) AS n_completed, n_returned / cohort_size AS retention
FROM visits JOIN (SELECT DISTINCT visited AS wave_no FROM visits) ON wave_no >= cohort_wave
GROUP BY cohort_wave, wave_no"""


def backcheck_sample(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Sample 10% of each source's completions for back-checks, deterministically so an auditor can reproduce it."""
    return progress.sample_backchecks(read_wave(spark, data_dir, campaign.wave))


BACKCHECK_SAMPLE_SQL = """
SELECT respondent_id, sample_source,
       row_number() OVER (PARTITION BY sample_source ORDER BY sha256('backcheck:' || respondent_id)) AS draw_no,
       count(*) OVER (PARTITION BY sample_source) AS n_completed
FROM status_state WHERE wave = 'Wave 8' AND status = 3 QUALIFY draw_no <= ceil(n_completed / 10)"""


def falsification_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's falsification rate from back-checked completions, with a 95% confidence interval."""
    return progress.estimate_falsification_rates(
        *read_tables(spark, data_dir, "responses", "sample_frame", "backchecks")
    )


FALSIFICATION_RATES_SQL = """
WITH interviews AS (
    SELECT DISTINCT ON (channel, record) * FROM responses WHERE record IS NOT NULL
    ORDER BY snapshot_date DESC, row_no DESC),
listings AS (SELECT DISTINCT ON (channel, id) * FROM sample_frame ORDER BY frame_row_no),
counts AS (
    SELECT i.channel, sample_source, count(DISTINCT i.record) AS n_completed,
           count(DISTINCT i.record) FILTER (outcome IN ('confirmed', 'falsified')) AS n_checked,
           count(DISTINCT i.record) FILTER (outcome = 'falsified') AS n_falsified,
           nullif(n_checked, 0)::DOUBLE AS n, n_falsified / n AS rate
    FROM interviews i LEFT JOIN listings l ON l.channel = i.channel AND l.id IS NOT DISTINCT FROM i.id
    LEFT JOIN backchecks b ON b.channel = i.channel AND b.record = i.record
    WHERE status = 3 GROUP BY i.channel, sample_source)
SELECT * EXCLUDE (n, centre, reach), if(rate = 0, 0, (centre - reach) / (1 + 3.8416 / n)) AS rate_low,
       (centre + reach) / (1 + 3.8416 / n) AS rate_high
FROM (SELECT *, rate + 1.9208 / n AS centre, 1.96 * sqrt(rate * (1 - rate) / n + 0.9604 / n / n) AS reach
      FROM counts)"""


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match completions to the age, gender and region totals of all started interviews."""
    return rake(
        get_current_interviews(
            read_table(spark, data_dir, "responses"), ["status", "markers"]
        )
    )


def daily_completes_forecast(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Forecast each source's completions in field week 5 from the trend and weekday seasonality of weeks 1-4."""
    return forecast_completes(
        read_wave(spark, data_dir, campaign.wave), campaign.field_start
    )


def completion_propensity(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Estimate each respondent's probability of completing the wave, using a model trained on the other waves."""
    return estimate_completion_propensities(
        read_table(spark, data_dir, "status_state"), campaign.wave
    )


def partial_finish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each unfinished interview is completed later, to prioritize follow-up calls."""
    return predict_finish_probabilities(read_table(spark, data_dir, "responses"))


def panel_engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into four groups by participation frequency and interview outcomes."""
    return cluster_by_engagement(read_table(spark, data_dir, "status_state"))


def suspicious_interview_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank completed interviews for review based on their IDs, timing, markers and status history."""
    return build_review_queue(
        *read_tables(spark, data_dir, "responses", "sample_frame")
    )
