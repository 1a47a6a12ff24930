"""Data quality checks on the exports, the sample frame and the status table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldtally.campaign import CURRENT_CAMPAIGN, Campaign
from fieldtally.operators import identity, quality, sketches
from fieldtally.operators.exports import check_export_freshness, get_latest_exports
from fieldtally.operators.repair import EligibilityLookup
from fieldtally.plans.loading import EXPORT_TABLES
from fieldtally.queries.loads import BATCH_OF_EXPORTS, NEWEST_EXPORTS, PARSED_DATE_TEXT
from fieldtally.queries.reports import LOWER_A_TO_Z
from fieldtally.schemas import CHANNELS
from fieldtally.scratch import new_folder
from fieldtally.sinks.versioned import publish
from fieldtally.sources.tables import read_table, read_tables, read_wave

# SQL fragments shared by the reference queries.
SCREENED_RESPONSES = """screened AS (
    SELECT r.*, coalesce(id_temp, r.id) AS respondent_id, n_listings,
           CASE WHEN n_listings IS NULL THEN 'not_in_sample'
                WHEN coalesce(id_temp, r.id) IS NULL THEN 'no_id'
                WHEN r.channel = 'online'
                     AND NOT EXISTS (FROM invited i WHERE i.respondent_id = coalesce(id_temp, r.id))
                THEN 'not_invited' END AS reason
    FROM responses r
    LEFT JOIN (SELECT channel, id, count(*) AS n_listings FROM sample_frame GROUP BY ALL) f
           ON r.channel = f.channel AND r.id IS NOT DISTINCT FROM f.id)"""


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's rows that were repaired, rejected by each screening rule, or accepted."""
    responses, sample_frame, invited = read_tables(spark, data_dir, *EXPORT_TABLES)
    return quality.compute_screening_funnel(
        EligibilityLookup.of(sample_frame, invited).screen(responses)
    )


SCREENING_FUNNEL_SQL = f"""
WITH {SCREENED_RESPONSES}
SELECT snapshot_date, channel, count(*) AS n_rows,
       count(id) FILTER (id_temp IS NULL) AS n_backfilled,
       count(*) FILTER (reason = 'not_in_sample') AS n_not_in_sample,
       count(*) FILTER (reason = 'no_id') AS n_no_id,
       count(*) FILTER (reason = 'not_invited') AS n_not_invited,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       sum(if(reason IS NULL, n_listings, 0))::BIGINT AS n_batch_rows,
       count(DISTINCT respondent_id) FILTER (reason IS NULL) AS n_respondents
FROM screened GROUP BY ALL"""


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows dropped by repair and screening to a quarantine table, each with its rejection reason."""
    rejected = quality.get_rejected_rows(*read_tables(spark, data_dir, *EXPORT_TABLES))
    return publish(rejected, new_folder(spark, "quarantine"))


REJECTED_RESPONSES_SQL = f"""
WITH {SCREENED_RESPONSES}
SELECT row_no, snapshot_date, channel, record, id, status, respondent_id,
       if(reason = 'not_in_sample' AND id IN (SELECT id FROM sample_frame), 'wrong_channel', reason) AS reason
FROM screened WHERE reason IS NOT NULL"""


def duplicate_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find respondents with multiple rows in the daily batch and flag completions overwritten by a later row."""
    responses, sample_frame, invited = read_tables(spark, data_dir, *EXPORT_TABLES)
    return quality.find_duplicate_respondents(
        EligibilityLookup.of(sample_frame, invited).screen(
            get_latest_exports(responses)
        )
    )


DUPLICATE_RESPONDENTS_SQL = f"""
WITH {NEWEST_EXPORTS}, {BATCH_OF_EXPORTS}
SELECT respondent_id, count(*) AS n_rows, count(DISTINCT row_no) AS n_responses,
       count(DISTINCT channel) AS n_channels, count(DISTINCT row_no) FILTER (status = 3) AS n_completed,
       first(status ORDER BY channel, row_no, frame_row_no) AS first_status,
       last(status ORDER BY channel, row_no, frame_row_no) AS last_status,
       n_completed > 0 AND last_status IS DISTINCT FROM 3 AS completion_lost
FROM batch GROUP BY respondent_id HAVING n_rows > 1"""


def export_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export for missing IDs, invalid dates, unknown status codes and duplicate records."""
    return quality.profile_exports(read_table(spark, data_dir, "responses"))


EXPORT_QUALITY_PROFILE_SQL = f"""
SELECT snapshot_date, channel, count(*) AS n_rows, count(*) - count(id) AS n_null_id,
       count(*) - count(id_temp) AS n_null_id_temp, count(*) FILTER (id <> id_temp) AS n_id_conflict,
       count(*) FILTER (coalesce(date_text, '') = '') AS n_blank_date,
       count(*) FILTER (date_text <> '' AND moment IS NULL) AS n_bad_date,
       count(*) FILTER (moment::DATE > snapshot_date) AS n_future_date,
       count(*) FILTER (status IS NULL OR status NOT BETWEEN 1 AND 4) AS n_unknown_status,
       count(record) - count(DISTINCT record) AS n_repeated
FROM (SELECT *, {PARSED_DATE_TEXT} AS moment FROM responses) GROUP BY ALL"""


def sample_frame_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs in the sample frame, which cause join fan-out or mislabeled responses."""
    return quality.find_sample_frame_conflicts(
        read_table(spark, data_dir, "sample_frame")
    )


SAMPLE_FRAME_CONFLICTS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT channel) AS n_channels, max(in_channel) AS fan_out,
       count(DISTINCT sample_source) AS n_sources, count(DISTINCT nullif(pp_resp_id, 0)) AS n_panel_numbers,
       n_sources > 1 OR n_panel_numbers > 1 AS conflicting
FROM (SELECT *, count(*) OVER (PARTITION BY id, channel) AS in_channel FROM sample_frame)
GROUP BY id HAVING n_rows > 1"""


def status_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that the merge or the reports would mishandle, returning one row per problem."""
    return quality.audit_status(read_table(spark, data_dir, "status_state"))


STATUS_TABLE_AUDIT_SQL = """
FROM (
    SELECT wave, respondent_id, unnest([
        if(status IS NULL OR status NOT BETWEEN 1 AND 4, 'unknown_status', NULL),
        if(end_part_code <> 1, 'bad_end_part', NULL),
        if(completion_date IS DISTINCT FROM completion_ts::DATE, 'date_mismatch', NULL),
        if(status = 3 AND completion_ts IS NULL, 'undated_complete', NULL),
        if(completion_ts > updated_at, 'future_completion', NULL),
        if(pp_resp_id <> 0 AND holders > 1, 'shared_panel_number', NULL)]) AS problem
    FROM (SELECT *, count(*) OVER (PARTITION BY wave, pp_resp_id) AS holders FROM status_state))
WHERE problem IS NOT NULL"""


def impact_of_test_entries(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Measure how much test entries inflate each source's counts, since the reports do not filter them out."""
    sample_frame = read_table(spark, data_dir, "sample_frame")
    return quality.count_test_entries(
        read_wave(spark, data_dir, campaign.wave), sample_frame
    )


IMPACT_OF_TEST_ENTRIES_SQL = """
SELECT sample_source, count(*) AS n_respondents, count(*) FILTER (tester) AS n_test,
       count(*) FILTER (status = 3) AS completed, count(*) FILTER (status = 3 AND tester) AS completed_test,
       completed - completed_test AS completed_real
FROM (SELECT *, EXISTS (FROM sample_frame WHERE id = respondent_id AND is_test = 1) AS tester
      FROM status_state WHERE wave = 'Wave 8')
GROUP BY sample_source"""


def system_reconciliation(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Reconcile each respondent's status between the status table and the in-house system."""
    survey_info = read_table(spark, data_dir, "survey_info")
    return quality.reconcile_statuses(
        read_wave(spark, data_dir, campaign.wave), survey_info, campaign.in_house_cutoff
    )


SYSTEM_RECONCILIATION_SQL = """
WITH in_house AS (
    SELECT DISTINCT ON (id) id, survey_status FROM survey_info
    WHERE id IS NOT NULL AND last_update_ts > TIMESTAMP '2023-12-12 00:00:00'
    ORDER BY last_update_ts DESC, survey_status DESC NULLS LAST)
SELECT coalesce(respondent_id, id) AS respondent_id, status, survey_status,
       CASE WHEN id IS NULL THEN 'status_table_only' WHEN wave IS NULL THEN 'in_house_only'
            WHEN status || ':' || survey_status IN ('3:COMPLETED', '1:DISQUALIFIED', '2:OVERQUOTA', '4:ACTIVE')
            THEN 'agree' ELSE 'differ' END AS verdict
FROM (FROM status_state WHERE wave = 'Wave 8') FULL JOIN in_house ON respondent_id = id"""


def mistyped_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the IDs of unmatched responses against the sample frame to find likely typos."""
    return identity.fuzzy_match_ids(
        *read_tables(spark, data_dir, "responses", "sample_frame")
    )


# DuckDB computes Levenshtein distance on bytes, so this query is only valid for ASCII IDs.
MISTYPED_ID_MATCHES_SQL = f"""
WITH unmatched AS (
    SELECT channel, id, translate(trim(id, ' '), {LOWER_A_TO_Z}) AS typed, count(*) AS n_rows
    FROM responses ANTI JOIN sample_frame USING (channel, id) WHERE id IS NOT NULL GROUP BY ALL),
sampled AS (
    SELECT DISTINCT channel, id AS frame_id, translate(trim(id, ' '), {LOWER_A_TO_Z}) AS meant
    FROM sample_frame)
SELECT channel, id, frame_id, levenshtein(typed, meant)::INTEGER AS distance, n_rows
FROM unmatched JOIN sampled USING (channel) WHERE levenshtein(typed, meant) <= 1"""


def respondent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs linked by shared interviews or panel numbers into connected components, across waves."""
    return identity.build_identity_clusters(
        *read_tables(spark, data_dir, "responses", "sample_frame", "status_state")
    )


RESPONDENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
listed AS (SELECT id, pp_resp_id FROM sample_frame UNION SELECT respondent_id, pp_resp_id FROM status_state),
ids AS (SELECT id FROM responses UNION SELECT id_temp FROM responses UNION SELECT id FROM listed),
links AS (
    SELECT id AS one, id_temp AS other FROM responses UNION SELECT id_temp, id FROM responses
    UNION SELECT a.id, b.id FROM listed a JOIN listed b USING (pp_resp_id) WHERE pp_resp_id <> 0),
clusters(respondent_id, cluster_id) USING KEY (respondent_id) AS (
    SELECT id, id FROM ids WHERE id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM clusters changed JOIN links ON one = changed.respondent_id
    JOIN recurring.clusters known ON known.respondent_id = other
    WHERE changed.cluster_id < known.cluster_id GROUP BY other)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters"""


def approx_overused_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that account for at least 0.5% of an export's rows, indicating shared or leaked survey links."""
    return sketches.find_frequent_ids(read_table(spark, data_dir, "responses"))


def export_freshness(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = CURRENT_CAMPAIGN,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Publish whether each channel's export was fresh, stale or missing on each run date."""
    freshness = check_export_freshness(
        read_table(spark, data_dir, "responses"), channels, campaign.run_date
    )
    return publish(freshness, new_folder(spark, "freshness"))


EXPORT_FRESHNESS_SQL = """
WITH exports AS (
    SELECT channel, snapshot_date, count(*) AS n FROM responses WHERE channel IN ('online', 'offline') GROUP BY ALL),
days AS (
    SELECT unnest(generate_series(least(min(snapshot_date), DATE '2024-03-12'), DATE '2024-03-12',
                                  INTERVAL 1 DAY))::DATE AS morning
    FROM exports),
expected AS (SELECT morning, unnest(['online', 'offline']) AS channel FROM days)
SELECT morning, e.channel, max(snapshot_date) AS export_date, (morning - export_date)::INT AS age_days,
       coalesce(arg_max(n, snapshot_date), 0) AS n_rows,
       CASE WHEN age_days = 0 THEN 'fresh' WHEN age_days > 0 THEN 'stale' ELSE 'missing' END AS verdict
FROM expected e LEFT JOIN exports x ON x.channel = e.channel AND snapshot_date <= morning
GROUP BY morning, e.channel"""
