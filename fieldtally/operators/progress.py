"""Fieldwork monitoring metrics and lists: pace, response rates, quotas, reminders and back-checks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    nullif,
    regexp_extract,
    row_number,
    sha2,
    sqrt,
    substring,
    try_divide,
    unix_date,
    when,
)

from fieldtally.functions.cleaning import PART_ONE_DONE, parse_marker_tags
from fieldtally.functions.statuses import (
    COMPLETED,
    DISQUALIFIED,
    OVER_QUOTA,
    UNFINISHED,
)
from fieldtally.operators.calendar import working_days_since
from fieldtally.operators.exports import INTERVIEW_PARTITION_KEY
from fieldtally.operators.joins import (
    broadcast_if_small,
    distinct_periods,
    null_safe_join,
)
from fieldtally.operators.ordered import (
    preceding_rows_window,
    get_last_row_per_key,
    sort_aggregate_by_key,
)
from fieldtally.schemas import ONLINE
from fieldtally.scratch import materialize

WAVE_NAME_PATTERN = r"\AWave ([1-9]\d{0,3})\z"

# Back-check outcomes that establish whether the interview took place.
CONFIRMED, FALSIFIED = "confirmed", "falsified"


def compute_completion_pace(status: DataFrame) -> DataFrame:
    """Count completions per wave, source and day, with running total, rolling 7-day count and cumulative share."""
    daily_counts = (
        status.filter((col("status") == COMPLETED) & col("completion_date").isNotNull())
        .groupBy("wave", "sample_source", "completion_date")
        .agg(count("*").alias("completed"))
    )
    source_window = Window.partitionBy("wave", "sample_source")
    date_window = source_window.orderBy(unix_date("completion_date"))
    completed_sum = F.sum("completed")
    return daily_counts.withColumns(
        {
            "cumulative": completed_sum.over(date_window),
            "last_7_days": completed_sum.over(date_window.rangeBetween(-6, 0)),
            "share_done": completed_sum.over(date_window)
            / completed_sum.over(source_window),
        }
    )


def compute_sample_response(
    sample_frame: DataFrame, invited: DataFrame, wave_rows: DataFrame
) -> DataFrame:
    """Count sampled, eligible, started and completed members per channel and source, and derive the rates."""
    members = (
        sample_frame.dropna(subset="id")
        .groupBy("channel", col("id").alias("respondent_id"))
        .agg(min_by("sample_source", "frame_row_no").alias("sample_source"))
    )
    invitations = invited.select("respondent_id", lit(True).alias("invited")).distinct()
    interviews = wave_rows.select("respondent_id", "status", lit(True).alias("started"))
    is_eligible = (col("channel") != ONLINE) | col("invited")
    counts = (
        members.join(invitations, "respondent_id", "left")
        .join(interviews, "respondent_id", "left")
        .groupBy("channel", "sample_source")
        .agg(
            count("*").alias("n_sampled"),
            count_if(is_eligible).alias("n_eligible"),
            count_if(is_eligible & col("started")).alias("n_started"),
            count_if(is_eligible & (col("status") == COMPLETED)).alias("n_completed"),
        )
    )
    return counts.withColumns(
        {
            "response_rate": try_divide("n_started", "n_eligible"),
            "completion_rate": try_divide("n_completed", "n_started"),
        }
    )


def build_reminder_list(
    invited: DataFrame, wave_rows: DataFrame, holidays: DataFrame, today: date
) -> DataFrame:
    """Return invitees who have not started or not finished, with the working days since their last activity."""
    invitees = invited.select("respondent_id").dropna().distinct()
    stage = when(col("wave").isNull(), "not_started").when(
        col("status") == UNFINISHED,
        when(col("end_part_code") == PART_ONE_DONE, "part_one_only").otherwise(
            "in_progress"
        ),
    )
    with_stage = invitees.join(wave_rows, "respondent_id", "left").select(
        "respondent_id",
        stage.alias("stage"),
        col("completion_date").alias("last_active"),
    )
    idle_days = working_days_since(col("last_active"), today, holidays)
    return with_stage.dropna(subset="stage").withColumn("idle_working_days", idle_days)


def count_markers(interviews: DataFrame) -> DataFrame:
    """Count interviews per channel and marker tag, by status.

    Most interviews share their marker list with many others, so rows are pre-aggregated by list before
    the tags are exploded.
    """
    status_codes = {
        "completed": COMPLETED,
        "disqualified": DISQUALIFIED,
        "over_quota": OVER_QUOTA,
        "unfinished": UNFINISHED,
    }
    marker_list_counts = interviews.groupBy("channel", "markers").agg(
        count("*").alias("n_interviews"),
        *(
            count_if(col("status") == code).alias(name)
            for name, code in status_codes.items()
        ),
    )
    exploded = marker_list_counts.withColumn(
        "tag", explode(parse_marker_tags(col("markers")))
    )
    return exploded.groupBy("channel", "tag").agg(
        *(F.sum(name).alias(name) for name in ["n_interviews", *status_codes])
    )


def compute_cohort_retention(status: DataFrame) -> DataFrame:
    """Count how many respondents in each cohort returned to, and completed, each wave from their first onward."""
    wave_no = regexp_extract("wave", WAVE_NAME_PATTERN, 1).try_cast("int")
    respondent_waves = status.select(
        "respondent_id", "status", wave_no.alias("wave_no")
    ).dropna(subset="wave_no")
    # A respondent has at most one row per wave, which bounds the window partition size.
    cohort_wave = F.min("wave_no").over(Window.partitionBy("respondent_id"))
    counts = (
        respondent_waves.withColumn("cohort_wave", cohort_wave)
        .groupBy("cohort_wave", "wave_no")
        .agg(
            count("*").alias("n_returned"),
            count_if(col("status") == COMPLETED).alias("n_completed"),
        )
    )
    counts = materialize(counts, "cohorts")
    cohort_grid = (
        counts.filter(col("wave_no") == col("cohort_wave"))
        .select("cohort_wave", col("n_returned").alias("cohort_size"))
        .withColumn("wave_no", explode(distinct_periods(counts, "wave_no")))
        .filter(col("wave_no") >= col("cohort_wave"))
    )
    dense_counts = cohort_grid.join(counts, ["cohort_wave", "wave_no"], "left").fillna(
        0
    )
    return dense_counts.withColumn("retention", col("n_returned") / col("cohort_size"))


def sample_backchecks(
    wave_rows: DataFrame, one_in: int = 10, seed: str = "backcheck:"
) -> DataFrame:
    """Sample one in ``one_in`` of each source's completions, rounded up, ordered by a seeded SHA-256 hash.

    Hashes are uniformly distributed, so their prefix splits a source into 4,096 evenly sized blocks. Block
    counts determine which blocks the sample covers; only their rows are ranked, each block independently.
    """
    sample_hash = sha2(concat(lit(seed), "respondent_id"), 256)
    completions = wave_rows.filter(col("status") == COMPLETED).select(
        "respondent_id",
        "sample_source",
        sample_hash.alias("lot"),
        substring(sample_hash, 1, 3).alias("block"),
    )
    block_keys = ["sample_source", "block"]
    block_counts = completions.groupBy(*block_keys).count()
    offsets = block_counts.select(
        *block_keys,
        coalesce(
            F.sum("count").over(preceding_rows_window(["sample_source"], ["block"])),
            lit(0),
        ).alias("before"),
        F.sum("count").over(Window.partitionBy("sample_source")).alias("n_completed"),
    )
    sample_size = F.expr(f"(n_completed + {one_in - 1}) div {one_in}")
    candidates = null_safe_join(
        completions,
        broadcast_if_small(offsets.filter(col("before") < sample_size)),
        block_keys,
    )
    draw_no = col("before") + row_number().over(
        Window.partitionBy(*block_keys).orderBy("lot")
    )
    ranked = candidates.select(
        "respondent_id", "sample_source", draw_no.alias("draw_no"), "n_completed"
    )
    return ranked.filter(col("draw_no") <= sample_size)


def estimate_falsification_rates(
    responses: DataFrame,
    sample_frame: DataFrame,
    backchecks: DataFrame,
    z: float = 1.96,
) -> DataFrame:
    """Estimate the share of back-checked completed interviews found to be falsified, per channel and source.

    Each interview is represented by its latest row and counted once, however often it was checked. ``rate_low``
    and ``rate_high`` bound the Wilson score interval, which remains valid for sources with few checks.
    """
    versions = responses.dropna(subset="record")
    latest_versions = get_last_row_per_key(
        versions, INTERVIEW_PARTITION_KEY, ["snapshot_date", "row_no"], ["id", "status"]
    )
    conclusive_checks = backchecks.filter(col("outcome").isin(CONFIRMED, FALSIFIED))
    check_results = conclusive_checks.groupBy(*INTERVIEW_PARTITION_KEY).agg(
        bool_or(col("outcome") == FALSIFIED).alias("falsified")
    )
    completions = latest_versions.filter(col("status") == COMPLETED).join(
        check_results, INTERVIEW_PARTITION_KEY, "left"
    )

    # Pre-aggregate per link so that a link shared by many interviews does not skew the join.
    link_keys = ["channel", "id"]
    count_exprs = {
        "n_completed": count("*"),
        "n_checked": count("falsified"),
        "n_falsified": count_if("falsified"),
    }
    per_link = completions.groupBy(*link_keys).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    sources = sort_aggregate_by_key(
        sample_frame,
        link_keys,
        min_by("sample_source", "frame_row_no").alias("sample_source"),
    )
    per_source = null_safe_join(per_link, sources, link_keys, "left").groupBy(
        "channel", "sample_source"
    )

    n = nullif("n_checked", lit(0))
    n_falsified = col("n_falsified")
    centre = n_falsified + z**2 / 2
    margin = z * sqrt(n_falsified * (1 - n_falsified / n) + z**2 / 4)
    return per_source.agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    ).withColumns(
        {
            "rate": n_falsified / n,
            "rate_low": when(n_falsified > 0, centre - margin).otherwise(0)
            / (n + z**2),
            "rate_high": when(n_falsified == n, 1).otherwise(
                (centre + margin) / (n + z**2)
            ),
        }
    )
