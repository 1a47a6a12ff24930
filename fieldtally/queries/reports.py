"""Queries for the daily summary report and its tables."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.campaign import CURRENT_CAMPAIGN, Campaign
from fieldtally.operators import documents, reports
from fieldtally.plans.reporting import export_status_workbooks, write_summary
from fieldtally.scratch import new_folder
from fieldtally.sources.tables import read_table, read_tables, read_wave

LABELLED_VIEW = "labelled_pairs"

# SQL fragments shared by several reference queries.
BUCKET_COUNTS = """
    count(*) FILTER (status = 3) AS completed,
    count(*) FILTER (status = 1) AS disqualified,
    count(*) FILTER (status = 2) AS over_quota,
    count(*) FILTER (status = 4 AND end_part_code IS NULL) AS in_progress,
    count(*) FILTER (status = 4 AND end_part_code = 1) AS part_one_only"""

WORD_COUNTS = """
    count(*) FILTER (survey_status = 'COMPLETED') AS completed,
    count(*) FILTER (survey_status = 'DISQUALIFIED') AS disqualified,
    count(*) FILTER (survey_status = 'OVERQUOTA') AS over_quota,
    count(*) FILTER (survey_status = 'ACTIVE') AS in_progress"""

LABELLED_PAIRS = """labelled AS (
    SELECT survey_status, completion_date,
           CASE segment_name
               WHEN 'DAM' THEN 'Online DAM'
               WHEN 'External' THEN 'Offline - street intercept'
               WHEN 'ES' THEN CASE survey_type WHEN 'Online' THEN 'online - inhouse'
                                               WHEN 'Offline' THEN 'Offline - F2F' END
           END AS label
    FROM survey_info JOIN segments USING (id)
    WHERE last_update_ts > TIMESTAMP '2023-12-12 00:00:00')"""


def status_report_totals(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Count the wave's respondents by status for each sample source, with a total row."""
    counts = reports.count_statuses(
        read_wave(spark, data_dir, campaign.wave), "sample_source"
    )
    return reports.rollup_totals(counts, "sample_source")


STATUS_REPORT_TOTALS_SQL = f"""
SELECT grouping(sample_source) = 1 AS is_total,
       if(grouping(sample_source) = 1, 'Total', sample_source) AS sample_source, {BUCKET_COUNTS}
FROM status_state WHERE wave = 'Wave 8' GROUP BY ROLLUP (sample_source)"""


def status_report_breakdown(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Count the wave's respondents by status for each sample source and day, numbered in report order."""
    wave_df = read_wave(spark, data_dir, campaign.wave)
    counts = reports.count_statuses(wave_df, "sample_source", "completion_date")
    return reports.with_report_position(counts, "sample_source")


STATUS_REPORT_BREAKDOWN_SQL = f"""
SELECT sample_source, completion_date, {BUCKET_COUNTS},
       row_number() OVER (ORDER BY sample_source NULLS FIRST, completion_date DESC NULLS LAST) AS position
FROM status_state WHERE wave = 'Wave 8' GROUP BY sample_source, completion_date"""


def status_totals_all_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses across all waves and sample sources, with subtotals and a grand total."""
    return reports.compute_all_wave_totals(read_table(spark, data_dir, "status_state"))


STATUS_TOTALS_ALL_WAVES_SQL = f"""
SELECT ['wave_source', 'wave', 'source', 'total'][grouping(wave, sample_source) + 1] AS grain,
       wave, sample_source, count(*) AS n_rows, count(DISTINCT respondent_id) AS n_people, {BUCKET_COUNTS}
FROM status_state GROUP BY CUBE (wave, sample_source)"""


def segment_report_totals(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Count the in-house system's recent statuses per fieldwork label, with a total row.

    Also registers the underlying rows as the temporary view ``labelled_pairs`` for SQL queries.
    """
    survey_info, segments = read_tables(spark, data_dir, "survey_info", "segments")
    cutoff = campaign.in_house_cutoff
    reports.join_segment_labels(survey_info, segments, cutoff).createOrReplaceTempView(
        LABELLED_VIEW
    )
    return reports.rollup_totals(
        reports.segment_counts(survey_info, segments, cutoff, by_day=False), "label"
    )


SEGMENT_REPORT_TOTALS_SQL = f"""
WITH {LABELLED_PAIRS}
SELECT grouping(label) = 1 AS is_total, if(grouping(label) = 1, 'Total', label) AS label, {WORD_COUNTS}
FROM labelled GROUP BY ROLLUP (label)"""


def segment_report_breakdown(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Count the in-house system's recent statuses per label and day, numbered in report order."""
    survey_info, segments = read_tables(spark, data_dir, "survey_info", "segments")
    counts = reports.segment_counts(survey_info, segments, campaign.in_house_cutoff)
    return reports.with_report_position(counts, "label")


SEGMENT_REPORT_BREAKDOWN_SQL = f"""
WITH {LABELLED_PAIRS}
SELECT label, completion_date, {WORD_COUNTS},
       row_number() OVER (ORDER BY label NULLS FIRST, completion_date DESC NULLS LAST) AS position
FROM labelled GROUP BY label, completion_date"""


def segment_report_case_blind(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Compute the segment totals, emulating a case-insensitive collation that ignores trailing spaces."""
    survey_info, segments = read_tables(spark, data_dir, "survey_info", "segments")
    cutoff = campaign.in_house_cutoff
    counts = reports.segment_counts(
        survey_info, segments, cutoff, by_day=False, ignore_case=True
    )
    return reports.rollup_totals(counts, "label")


LOWER_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SEGMENT_REPORT_CASE_BLIND_SQL = f"""
WITH recent AS (
    SELECT translate(rtrim(COLUMNS(['id', 'survey_type', 'survey_status']), ' '), {LOWER_A_TO_Z})
    FROM survey_info WHERE last_update_ts > TIMESTAMP '2023-12-12 00:00:00'),
labelled AS (
    SELECT survey_status,
           CASE segment_name
               WHEN 'dam' THEN 'Online DAM'
               WHEN 'external' THEN 'Offline - street intercept'
               WHEN 'es' THEN CASE survey_type WHEN 'online' THEN 'online - inhouse'
                                               WHEN 'offline' THEN 'Offline - F2F' END
           END AS label
    FROM recent JOIN (SELECT translate(rtrim(COLUMNS(*), ' '), {LOWER_A_TO_Z}) FROM segments) USING (id))
SELECT grouping(label) = 1 AS is_total, if(grouping(label) = 1, 'Total', label) AS label,
       {WORD_COUNTS.lower()}
FROM labelled GROUP BY ROLLUP (label)"""


def status_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the daily status counts of each wave and sample source as a styled HTML table."""
    keys = ["wave", "sample_source"]
    counts = reports.count_statuses(
        read_table(spark, data_dir, "status_state"), *keys, "completion_date"
    )
    order = reports.breakdown_order("sample_source")
    return documents.render_html_tables(
        counts, keys, counts.drop("wave").columns, order, documents.WIDE_TABLE_WIDTH
    )


STATUS_HTML_TABLES_SQL = f"""
WITH lines AS (
    SELECT wave, sample_source, completion_date, {BUCKET_COUNTS} FROM status_state GROUP BY ALL),
cells AS (
    SELECT *, [replace(replace(replace(replace(replace(
                   sample_source, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'),
               completion_date::VARCHAR, completed::VARCHAR, disqualified::VARCHAR, over_quota::VARCHAR,
               in_progress::VARCHAR, part_one_only::VARCHAR] AS texts
    FROM lines)
SELECT wave, sample_source,
       '<table style="border:solid; border-collapse: collapse; width: 65%; text-align: center;"><tr>'
       || array_to_string(['<th style="border:solid;">' || title || '</th>' FOR title IN
                           ['sample_source', 'completion_date', 'completed', 'disqualified', 'over_quota',
                            'in_progress', 'part_one_only']], '')
       || '</tr>'
       || string_agg('<tr>' || array_to_string(
              [concat('<td style="border:solid;">', cell, '</td>') FOR cell IN texts], '') || '</tr>',
              '' ORDER BY completion_date DESC NULLS LAST)
       || '</table>' AS html,
       count(*) AS n_rows
FROM cells GROUP BY wave, sample_source"""


def summary_report_document(
    spark: SparkSession, data_dir: str, campaign: Campaign = CURRENT_CAMPAIGN
) -> DataFrame:
    """Build the daily summary report: one HTML document with four count tables and a dated subject line."""
    tables = read_tables(spark, data_dir, "status_state", "survey_info", "segments")
    folder = new_folder(spark, "report")
    return write_summary(
        *tables, folder, campaign.wave, campaign.in_house_cutoff, campaign.run_date
    ).document


def status_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status table as one workbook per wave and sample source, and return the file manifest."""
    status_df = read_table(spark, data_dir, "status_state")
    return export_status_workbooks(status_df, new_folder(spark, "status-workbooks"))
