"""Forecast next week's completions per source, using a linear trend with day-of-week effects."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    when,
)

from fieldtally.functions.statuses import COMPLETED


def forecast_completes(
    wave_df: DataFrame, field_start: date, weeks: int = 4
) -> DataFrame:
    """Fit the first ``weeks`` full weeks by least squares and forecast the following seven days.

    With full weeks, every weekday occurs equally often and the fit has a closed form: each weekday's
    level is its mean, and the trend is the pooled slope of the counts against week number. Both reduce to
    sums over respondents, so all sources are fitted in a single aggregation, and days with no completions
    need no zero-filling.
    """
    if weeks < 2:
        raise ValueError("A trend needs at least two weeks.")
    day_index = datediff("completion_date", lit(field_start))
    completion_day = when(
        (col("status") == COMPLETED) & day_index.between(0, 7 * weeks - 1), day_index
    )
    mean_week = (weeks - 1) / 2
    source_stats = wave_df.groupBy("sample_source").agg(
        count(completion_day).alias("n_history"),
        array(*(count_if(completion_day % 7 == weekday) for weekday in range(7))).alias(
            "by_weekday"
        ),
        coalesce(F.sum(floor(completion_day / 7) - mean_week), lit(0.0)).alias(
            "moment"
        ),
    )
    slope = col("moment") / (7 * sum((week - mean_week) ** 2 for week in range(weeks)))
    prediction = col("weekday_total") / weeks + slope * (weeks - mean_week)
    return source_stats.select(
        "*", posexplode("by_weekday").alias("weekday", "weekday_total")
    ).select(
        "sample_source",
        date_add(lit(field_start + timedelta(weeks=weeks)), col("weekday")).alias(
            "forecast_date"
        ),
        "n_history",
        F.round(greatest(prediction, lit(0.0)), 4).alias("forecast"),
    )
