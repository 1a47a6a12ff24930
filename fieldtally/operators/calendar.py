"""Public holidays and working days."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, size, when

from fieldtally.functions.times import is_weekend, weekdays_between
from fieldtally.operators.joins import broadcast_if_small


def with_holiday_flags(
    df: DataFrame, day_column: str, holidays: DataFrame, **include_weekend: int
) -> DataFrame:
    """Add one boolean column per keyword argument, true on holidays and, if its value is 1, on weekends.

    A null date yields null flags.
    """
    for name, flag in include_weekend.items():
        if flag not in (0, 1):
            raise ValueError(
                f"The weekend flag of {name} must be 0 or 1, not {flag!r}."
            )
    day = col(day_column)
    holiday_dates = broadcast_if_small(
        holidays.select(col("holiday_date").alias("_holiday")).distinct()
    )
    is_holiday = when(day.isNotNull(), col("_holiday").isNotNull())
    flags = {
        name: is_holiday | is_weekend(day) if flag else is_holiday
        for name, flag in include_weekend.items()
    }
    return (
        df.join(holiday_dates, day == col("_holiday"), "left")
        .withColumns(flags)
        .drop("_holiday")
    )


def working_days_since(day: Column, until: date, holidays: DataFrame) -> Column:
    """Count the working days in (``day``, ``until``]: 0 if ``day >= until``, null if ``day`` is null."""
    holiday_dates = (
        holidays.select("holiday_date").filter(col("holiday_date") <= until).distinct()
    )
    # Days from each weekday holiday to ``until``. Safe to collect: there is at most one row per date.
    holiday_offsets = [
        (until - holiday).days
        for (holiday,) in holiday_dates.collect()
        if holiday.weekday() < 5
    ]
    elapsed_days = datediff(lit(until), day)
    n_holidays = size(
        F.filter(
            lit(holiday_offsets).cast("array<int>"),
            lambda offset: offset < elapsed_days,
        )
    )
    return when(day >= until, 0).otherwise(
        weekdays_between(day, lit(until)) - n_holidays
    )
