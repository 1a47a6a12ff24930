"""Data quality checks for rows that repair, screening and merge would otherwise silently drop or distort.

``screened`` is always the result of ``fieldtally.operators.repair.EligibilityLookup.screen``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    when,
)

from fieldtally.functions.cleaning import PART_ONE_DONE, normalize_panel_number
from fieldtally.functions.statuses import COMPLETED, is_known_status, parse_status_name
from fieldtally.functions.times import as_date, parse_export_time
from fieldtally.operators.exports import EXPORT_KEY
from fieldtally.operators.joins import HotKeys, salted_join
from fieldtally.operators.ordered import get_last_row_per_key
from fieldtally.operators.repair import (
    NO_ID,
    NOT_IN_SAMPLE,
    NOT_INVITED,
    EligibilityLookup,
)
from fieldtally.operators.reports import filter_updated_after

WRONG_CHANNEL = "wrong_channel"


def compute_screening_funnel(screened: DataFrame) -> DataFrame:
    """Count the rows backfilled, rejected by each rule and accepted, per export."""
    reason = col("reason")
    is_accepted = reason.isNull()
    return screened.groupBy(*EXPORT_KEY).agg(
        count("*").alias("n_rows"),
        count_if(col("id_temp").isNull() & col("id").isNotNull()).alias("n_backfilled"),
        *(
            count_if(reason == rule).alias(f"n_{rule}")
            for rule in (NOT_IN_SAMPLE, NO_ID, NOT_INVITED)
        ),
        count_if(is_accepted).alias("n_accepted"),
        F.sum(when(is_accepted, col("n_listings")).otherwise(0)).alias("n_batch_rows"),
        count_distinct(when(is_accepted, col("respondent_id"))).alias("n_respondents"),
    )


def get_rejected_rows(
    responses: DataFrame, sample_frame: DataFrame, invited: DataFrame
) -> DataFrame:
    """Return the rejected rows with their reason; IDs sampled only in another channel get ``wrong_channel``."""
    sampled_ids = (
        sample_frame.select("id").dropna().distinct().withColumn("sampled", lit(True))
    )
    rejected = (
        EligibilityLookup.of(sample_frame, invited)
        .screen(responses)
        .filter(col("reason").isNotNull())
    )
    flagged = salted_join(
        rejected,
        sampled_ids,
        ["id"],
        "left",
        salt="row_no",
        hot=HotKeys(responses, ["id"]),
    )
    is_wrong_channel = (col("reason") == NOT_IN_SAMPLE) & col("sampled")
    reason = (
        when(is_wrong_channel, WRONG_CHANNEL).otherwise(col("reason")).alias("reason")
    )
    return flagged.select(
        "row_no", *EXPORT_KEY, "record", "id", "status", "respondent_id", reason
    )


def find_duplicate_respondents(screened: DataFrame) -> DataFrame:
    """Return respondents with multiple rows in a daily batch, flagging completions overwritten by a later row."""
    count_cols = ["n_rows", "n_responses", "n_channels", "n_completed"]
    per_channel = (
        screened.filter(col("reason").isNull())
        .groupBy("respondent_id", "channel")
        .agg(
            F.sum("n_listings").alias("n_rows"),
            count("*").alias("n_responses"),
            lit(1).alias("n_channels"),
            count_if(col("status") == COMPLETED).alias("n_completed"),
            min_by("status", "row_no").alias("first_status"),
            max_by("status", "row_no").alias("last_status"),
        )
    )
    per_respondent = per_channel.groupBy("respondent_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        min_by("first_status", "channel").alias("first_status"),
        max_by("last_status", "channel").alias("last_status"),
    )
    is_completion_lost = (col("n_completed") > 0) & ~col("last_status").eqNullSafe(
        COMPLETED
    )
    return per_respondent.filter(col("n_rows") > 1).withColumn(
        "completion_lost", is_completion_lost
    )


def profile_exports(responses: DataFrame) -> DataFrame:
    """Count missing and conflicting IDs, invalid dates, unknown statuses and duplicate records per export."""
    is_blank_date = col("date_text").isNull() | (col("date_text") == "")
    with_date = responses.withColumn(
        "day", as_date(parse_export_time(col("date_text")))
    )
    return with_date.groupBy(*EXPORT_KEY).agg(
        count("*").alias("n_rows"),
        count_if(col("id").isNull()).alias("n_null_id"),
        count_if(col("id_temp").isNull()).alias("n_null_id_temp"),
        count_if(col("id") != col("id_temp")).alias("n_id_conflict"),
        count_if(is_blank_date).alias("n_blank_date"),
        count_if(~is_blank_date & col("day").isNull()).alias("n_bad_date"),
        count_if(col("day") > col("snapshot_date")).alias("n_future_date"),
        count_if(~is_known_status(col("status"))).alias("n_unknown_status"),
        (count("record") - count_distinct("record")).alias("n_repeated"),
    )


def find_sample_frame_conflicts(sample_frame: DataFrame) -> DataFrame:
    """Return duplicate sample frame IDs with their join fan-out and whether their attributes conflict."""
    attribute_cols = ["channel", "sample_source", "panel_number"]
    value_counts = (
        sample_frame.withColumn(
            "panel_number", normalize_panel_number(col("pp_resp_id"))
        )
        .groupingSets([["id", name] for name in attribute_cols], "id", *attribute_cols)
        .count()
    )
    # Each row now holds one distinct value of one attribute, and null in the other two.
    rows_in_channel = when(col("channel").isNotNull(), col("count"))
    per_id = value_counts.groupBy("id").agg(
        F.sum(rows_in_channel).alias("n_rows"),
        count("channel").alias("n_channels"),
        F.max(rows_in_channel).alias("fan_out"),
        count("sample_source").alias("n_sources"),
        count("panel_number").alias("n_panel_numbers"),
    )
    has_conflict = (col("n_sources") > 1) | (col("n_panel_numbers") > 1)
    return per_id.filter(col("n_rows") > 1).withColumn("conflicting", has_conflict)


def audit_status(status: DataFrame) -> DataFrame:
    """Return one row per stored row and ``problem`` that the merge or the reports would mishandle."""
    completion_ts = col("completion_ts")
    checks = {
        "unknown_status": ~is_known_status(col("status")),
        "bad_end_part": col("end_part_code") != PART_ONE_DONE,
        "date_mismatch": ~col("completion_date").eqNullSafe(as_date(completion_ts)),
        "undated_complete": (col("status") == COMPLETED) & completion_ts.isNull(),
        "future_completion": completion_ts > col("updated_at"),
    }
    failed_check = explode(
        array(*(when(failed, problem) for problem, failed in checks.items()))
    )
    row_level_problems = status.select(
        "wave", "respondent_id", failed_check.alias("problem")
    ).dropna(subset="problem")

    panel_keys = ["wave", "pp_resp_id"]
    with_panel_number = status.filter(
        normalize_panel_number(col("pp_resp_id")).isNotNull()
    )
    duplicate_keys = (
        with_panel_number.groupBy(*panel_keys).count().filter(col("count") > 1)
    )
    duplicate_rows = salted_join(
        with_panel_number, duplicate_keys, panel_keys, "left_semi", salt="respondent_id"
    )
    return row_level_problems.union(
        duplicate_rows.select("wave", "respondent_id", lit("shared_panel_number"))
    )


def count_test_entries(wave_rows: DataFrame, sample_frame: DataFrame) -> DataFrame:
    """Count how many respondents and completions are test entries, per source."""
    test_ids = sample_frame.filter(col("is_test") == 1).select(
        col("id").alias("respondent_id"), "is_test"
    )
    is_test = col("is_test").isNotNull()
    is_completed = col("status") == COMPLETED
    return (
        wave_rows.join(test_ids.distinct(), "respondent_id", "left")
        .groupBy("sample_source")
        .agg(
            count("*").alias("n_respondents"),
            count_if(is_test).alias("n_test"),
            count_if(is_completed).alias("completed"),
            count_if(is_completed & is_test).alias("completed_test"),
            count_if(is_completed & ~is_test).alias("completed_real"),
        )
    )


def reconcile_statuses(
    wave_rows: DataFrame, survey_info: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare each respondent's stored status with their latest in-house status after ``cutoff``."""
    recent = filter_updated_after(survey_info, cutoff)
    in_house = get_last_row_per_key(
        recent, ["id"], ["last_update_ts", "survey_status"], ["survey_status"]
    )
    match_result = (
        when(col("id").isNull(), "status_table_only")
        .when(col("respondent_id").isNull(), "in_house_only")
        .when(col("status") == parse_status_name(col("survey_status")), "agree")
        .otherwise("differ")
    )
    return wave_rows.join(in_house, col("respondent_id") == col("id"), "full").select(
        coalesce("respondent_id", "id").alias("respondent_id"),
        "status",
        "survey_status",
        match_result.alias("verdict"),
    )
