"""Queries that repair, screen and load the tabular exports."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.campaign import CURRENT_CAMPAIGN, Campaign
from fieldtally.functions.times import timestamp_ntz_literal
from fieldtally.operators import merge, mornings
from fieldtally.operators.exports import get_latest_exports
from fieldtally.operators.repair import repair_and_build_batch, find_hot_ids
from fieldtally.operators.reports import diff_breakdowns
from fieldtally.plans import loading
from fieldtally.plans.loading import EXPORT_TABLES
from fieldtally.queries.reports import BUCKET_COUNTS
from fieldtally.schemas import CHANNELS
from fieldtally.scratch import new_folder
from fieldtally.sinks.status_table import StatusTable
from fieldtally.sources.tables import read_tables, read_wave, table_path

# SQL fragments shared by the reference queries.
NEWEST_EXPORTS = """exports AS (
    SELECT *, 0 AS load_no, TIMESTAMP '2024-03-12 06:27:00' AS run_time
    FROM responses QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY channel))"""

EXPORTS_OF_EVERY_MORNING = """exports AS (
    SELECT responses.*, morning AS load_no, morning + TIME '06:27:00' AS run_time
    FROM (SELECT DISTINCT snapshot_date AS morning FROM responses) JOIN responses ON snapshot_date <= morning
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY morning, channel))"""

PARSED_DATE_TEXT = r"""CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?')
    THEN try_strptime(date_text, '%m/%d/%Y %H:%M') END"""

BATCH_OF_EXPORTS = f"""batch AS (
    SELECT row_no, frame_row_no, e.channel, coalesce(id_temp, e.id) AS respondent_id,
           coalesce(pp_resp_id, 0) AS pp_resp_id, sample_source, status, end_part_code,
           {PARSED_DATE_TEXT} AS completion_ts, load_no, run_time
    FROM exports e JOIN sample_frame f ON e.channel = f.channel AND e.id IS NOT DISTINCT FROM f.id
    WHERE coalesce(id_temp, e.id) IS NOT NULL
      AND (e.channel <> 'online' OR coalesce(id_temp, e.id) IN (SELECT respondent_id FROM invited)))"""

ACTIONS_OF_BATCH = """actions AS (
    SELECT *,
           CASE WHEN turn = 1 AND n_stored = 0 THEN 'insert'
                WHEN prev_status = status AND prev_code = code THEN 'skip' ELSE 'update' END AS action,
           CASE WHEN turn = 1 AND n_stored = 0 THEN 'insert'
                WHEN prev_status IS NOT DISTINCT FROM status AND prev_code IS NOT DISTINCT FROM code THEN 'skip'
                ELSE 'update' END AS action_null_safe
    FROM (
        SELECT b.*, row_number() OVER w AS turn, (s.wave IS NOT NULL)::BIGINT AS n_stored,
               if(row_number() OVER w = 1, s.status, lag(b.status) OVER w) AS prev_status,
               if(row_number() OVER w = 1, if(s.end_part_code = 1, 1, NULL), lag(code) OVER w) AS prev_code,
               if(s.wave IS NULL, nullif(first(b.pp_resp_id) OVER w, 0), s.pp_resp_id) AS kept_number,
               if(s.wave IS NULL, first(b.sample_source) OVER w, s.sample_source) AS kept_source,
               s.status AS old_status
        FROM (SELECT *, if(end_part_code = 1, 1, NULL) AS code FROM batch) b
        LEFT JOIN status_state s ON s.respondent_id = b.respondent_id AND s.wave = 'Wave 8'
        WINDOW w AS (PARTITION BY b.respondent_id ORDER BY load_no, channel, row_no, frame_row_no)))"""

WRITTEN_COLUMNS = """respondent_id, kept_number AS pp_resp_id, kept_source AS sample_source, status,
    code AS end_part_code, completion_ts, completion_ts::DATE AS completion_date, run_time AS updated_at,
    'Wave 8' AS wave"""

TABLE_AFTER_EXPORTS = f"""{BATCH_OF_EXPORTS}, {ACTIONS_OF_BATCH},
written AS (
    SELECT {WRITTEN_COLUMNS} FROM actions WHERE action <> 'skip'
    QUALIFY turn = max(turn) OVER (PARTITION BY respondent_id)),
loaded AS (
    FROM written UNION ALL BY NAME FROM status_state ANTI JOIN written USING (wave, respondent_id))"""


def create_status_table(spark: SparkSession, data_dir: str) -> StatusTable:
    """Create a status table in a new scratch directory, seeded with the stored status rows."""
    return StatusTable(
        spark, new_folder(spark, "status"), table_path(data_dir, "status_state")
    )


def preview_wave_load(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Dry-run the daily load and return the wave's merged rows, each with its ``action``. Nothing is written."""
    load = _build_daily_load(spark, data_dir)
    batch = load.batch.withColumn(
        "updated_at", timestamp_ntz_literal(campaign.run_time)
    )
    return merge.merge_batch(
        read_wave(spark, data_dir, campaign.wave), batch, load.order, campaign.wave
    )


def _build_daily_load(spark: SparkSession, data_dir: str) -> loading.LoadBatch:
    responses, sample_frame, invited = read_tables(spark, data_dir, *EXPORT_TABLES)
    return loading.build_export_load(
        get_latest_exports(responses), sample_frame, invited
    )


def repair_exports(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Backfill missing IDs in the latest exports, join the sample frame, and publish the daily snapshot."""
    responses, sample_frame = read_tables(spark, data_dir, "responses", "sample_frame")
    output_dir = new_folder(spark, "repaired")
    exports = get_latest_exports(responses, required=CHANNELS)
    loading.publish_repaired(exports, sample_frame, output_dir, campaign.run_date)
    return loading.read_repaired(spark, output_dir, campaign.run_date)


REPAIR_EXPORTS_SQL = f"""
WITH {NEWEST_EXPORTS}
SELECT row_no, frame_row_no, e.channel, snapshot_date, record, uuid, date_text,
       coalesce(id_temp, e.id) AS id_temp, e.id, status, end_part_code, sample_source, pp_resp_id, is_test,
       markers
FROM exports e JOIN sample_frame f ON e.channel = f.channel AND e.id IS NOT DISTINCT FROM f.id"""


def prepare_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load batch from the latest exports: repair IDs, apply per-channel screening and cast types."""
    responses, sample_frame, invited = read_tables(spark, data_dir, *EXPORT_TABLES)
    return repair_and_build_batch(get_latest_exports(responses), sample_frame, invited)


PREPARE_BATCH_SQL = f"WITH {NEWEST_EXPORTS}, {BATCH_OF_EXPORTS} SELECT * EXCLUDE (load_no, run_time) FROM batch"


def detect_changes(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Preview a load by classifying each batch row as insert, update or skip under both change detection rules."""
    batch = prepare_batch(spark, data_dir).drop(
        "pp_resp_id", "sample_source", "completion_ts"
    )
    preview = merge.preview_changes(read_wave(spark, data_dir, campaign.wave), batch)
    change_columns = [
        "n_stored",
        "prev_status",
        "prev_code",
        "action",
        "action_null_safe",
    ]
    return preview.select("row_no", "frame_row_no", "respondent_id", *change_columns)


DETECT_CHANGES_SQL = f"""
WITH {NEWEST_EXPORTS}, {BATCH_OF_EXPORTS}, {ACTIONS_OF_BATCH}
SELECT row_no, frame_row_no, respondent_id, n_stored, prev_status, prev_code, action, action_null_safe
FROM actions"""


def load_status(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Upsert the daily batch into the status table, archive the input, and return the full updated table."""
    table = create_status_table(spark, data_dir)
    inputs = read_tables(spark, data_dir, *EXPORT_TABLES)
    loading.load_exports(
        table, *inputs, new_folder(spark, "load"), campaign.wave, campaign.run_time
    )
    return table.read()


LOAD_STATUS_SQL = f"WITH {NEWEST_EXPORTS}, {TABLE_AFTER_EXPORTS} FROM loaded"


def load_status_changes_only(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Upsert only new respondents and status or end-part code changes (null-safe), and return the written rows."""
    table = create_status_table(spark, data_dir)
    load = _build_daily_load(spark, data_dir)
    loading.commit_loads(
        table, [load], campaign.wave, campaign.run_time, merge.ChangeRule.NULL_SAFE
    )
    return table.after_load(campaign.wave, campaign.run_time).dropna(subset="action")


LOAD_STATUS_CHANGES_ONLY_SQL = f"""
WITH {NEWEST_EXPORTS}, {BATCH_OF_EXPORTS}, {ACTIONS_OF_BATCH}
SELECT {WRITTEN_COLUMNS}, if(n_stored = 0, 'insert', 'update') AS action, old_status
FROM actions WHERE action_null_safe <> 'skip'
QUALIFY turn = max(turn) OVER (PARTITION BY respondent_id)"""


def fieldwork_daily_run(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Run the main daily pipeline: repair, screen and merge the raw exports, then return the wave's totals."""
    return loading.run_daily_pipeline(
        spark, data_dir, new_folder(spark, "morning"), campaign.wave, campaign.run_time
    )


FIELDWORK_DAILY_RUN_SQL = f"""
WITH {NEWEST_EXPORTS}, {TABLE_AFTER_EXPORTS}
SELECT grouping(sample_source) = 1 AS is_total,
       if(grouping(sample_source) = 1, 'Total', sample_source) AS sample_source, {BUCKET_COUNTS}
FROM loaded WHERE wave = 'Wave 8' GROUP BY ROLLUP (sample_source)"""


def insert_new_respondents(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Return the status rows that the daily load would insert for respondents who are new to the wave."""
    return merge.rows_with_action(
        preview_wave_load(spark, data_dir, campaign), merge.INSERT
    )


INSERT_NEW_RESPONDENTS_SQL = f"""
WITH {NEWEST_EXPORTS}, {TABLE_AFTER_EXPORTS} FROM written ANTI JOIN status_state USING (wave, respondent_id)"""


def update_changed_respondents(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Return the existing rows that the daily load would update, with their new values."""
    return merge.rows_with_action(
        preview_wave_load(spark, data_dir, campaign), merge.UPDATE
    )


UPDATE_CHANGED_RESPONDENTS_SQL = f"""
WITH {NEWEST_EXPORTS}, {TABLE_AFTER_EXPORTS} FROM written SEMI JOIN status_state USING (wave, respondent_id)"""


def load_summary(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Count the respondents that the daily load would insert, update or leave unchanged, per source."""
    return merge.summarize_merge(preview_wave_load(spark, data_dir, campaign))


LOAD_SUMMARY_SQL = f"""
WITH {NEWEST_EXPORTS}, {TABLE_AFTER_EXPORTS}
SELECT l.sample_source, count(*) FILTER (s.wave IS NULL) AS n_inserted,
       count(w.wave) FILTER (s.wave IS NOT NULL) AS n_updated, count(*) FILTER (w.wave IS NULL) AS n_untouched,
       count(*) FILTER (l.status = 3 AND s.status IS DISTINCT FROM 3) AS completions_won,
       count(*) FILTER (s.status = 3 AND l.status IS DISTINCT FROM 3) AS completions_lost
FROM loaded l LEFT JOIN status_state s USING (wave, respondent_id) LEFT JOIN written w USING (wave, respondent_id)
WHERE l.wave = 'Wave 8' GROUP BY l.sample_source"""


def report_restatement(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Return the daily breakdown counts that the daily load would change, including those for past dates."""
    return diff_breakdowns(
        read_wave(spark, data_dir, campaign.wave),
        preview_wave_load(spark, data_dir, campaign),
    )


REPORT_RESTATEMENT_SQL = f"""
WITH {NEWEST_EXPORTS}, {TABLE_AFTER_EXPORTS},
states AS (SELECT *, false AS is_after FROM status_state UNION ALL BY NAME SELECT *, true AS is_after FROM loaded)
SELECT sample_source, completion_date,
       CASE WHEN status = 3 THEN 'completed' WHEN status = 1 THEN 'disqualified'
            WHEN status = 2 THEN 'over_quota' WHEN status = 4 AND end_part_code IS NULL THEN 'in_progress'
            WHEN status = 4 AND end_part_code = 1 THEN 'part_one_only' END AS bucket,
       count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
       n_after - n_before AS delta
FROM states WHERE wave = 'Wave 8' GROUP BY 1, 2, 3 HAVING bucket IS NOT NULL AND delta <> 0"""


def catch_up_missed_loads(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Backfill all missed daily loads in date order and return the full resulting table."""
    table = create_status_table(spark, data_dir)
    inputs = read_tables(spark, data_dir, *EXPORT_TABLES)
    loading.backfill_loads(table, *inputs, campaign.wave, campaign.run_time.time())
    return table.read()


CATCH_UP_MISSED_LOADS_SQL = (
    f"WITH {EXPORTS_OF_EVERY_MORNING}, {TABLE_AFTER_EXPORTS} FROM loaded"
)


def daily_totals_history(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Reconstruct the per-source counts as of each past report date."""
    responses, sample_frame, invited = read_tables(spark, data_dir, *EXPORT_TABLES)
    export_dates = mornings.list_export_dates(responses)
    exports = mornings.get_due_exports(responses, export_dates)
    hot_ids = find_hot_ids(exports)
    if (
        len(export_dates) > 1
    ):  # A single date has no repeated exports, so deduplication is not worth the shuffle.
        exports = mornings.drop_redundant_rows(exports, hot_ids)
    batches = mornings.build_daily_batches(exports, sample_frame, invited, hot_ids)
    return mornings.compute_daily_totals(
        read_wave(spark, data_dir, campaign.wave), batches, export_dates
    )


DAILY_TOTALS_HISTORY_SQL = f"""
WITH {EXPORTS_OF_EVERY_MORNING}, {BATCH_OF_EXPORTS}, {ACTIONS_OF_BATCH},
writes AS (
    SELECT {WRITTEN_COLUMNS}, load_no, turn FROM actions WHERE action <> 'skip'
    UNION ALL BY NAME
    SELECT *, DATE '-infinity' AS load_no, 0 AS turn FROM status_state WHERE wave = 'Wave 8'),
states AS (
    FROM (SELECT DISTINCT snapshot_date AS report_date FROM responses) JOIN writes ON load_no <= report_date
    QUALIFY turn = max(turn) OVER (PARTITION BY report_date, respondent_id))
SELECT report_date, sample_source, {BUCKET_COUNTS} FROM states GROUP BY ALL"""
