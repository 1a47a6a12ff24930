"""Predict which unfinished interviews are completed later, using logistic regression on their first snapshot."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log2,
    regexp_extract,
    struct,
    when,
)

from fieldtally.functions.cleaning import PART_ONE_DONE, extract_marker_value
from fieldtally.functions.statuses import COMPLETED, UNFINISHED
from fieldtally.operators.exports import INTERVIEW_PARTITION_KEY, INTERVIEW_KEY
from fieldtally.operators.history import (
    days_since_activity,
    earliest_value,
    latest_value,
)
from fieldtally.schemas import ONLINE
from fieldtally.scratch import materialize

HOLDOUT_MODULUS = 5

# L2 regularization strength, divided by the training row count so it stabilizes small samples and fades in large ones.
_L2_PENALTY = 5.0
_MIN_PROBABILITY = 1e-6


def predict_finish_probabilities(responses: DataFrame) -> DataFrame:
    """Return each initially unfinished interview with its outcome and predicted completion probability.

    Every fifth record is held out of training for evaluation.
    """
    interviews = materialize(_select_initially_unfinished(responses), "unfinished")
    train_df = interviews.filter(~col("held_out"))
    n_rows, n_finished, latest_date = train_df.agg(
        count("*"), count_if("finished"), F.max("snapshot_date")
    ).first()

    if 0 < n_finished < n_rows:
        features = _build_features(lit(latest_date))
        intercept, coefficients = _fit_logistic_regression(train_df, features, n_rows)
        log_odds = sum(
            (
                weight * feature
                for weight, feature in zip(coefficients, features.values())
            ),
            intercept,
        )
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((n_finished + 1) / (n_rows + 2))
    p_finish = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return interviews.select(
        *INTERVIEW_KEY, "finished", "held_out", p_finish.alias("p_finish")
    )


def _select_initially_unfinished(responses: DataFrame) -> DataFrame:
    first_snapshot = earliest_value(
        struct("snapshot_date", "status", "end_part_code", "date_text", "markers")
    )
    interviews = (
        responses.dropna(subset="record")
        .groupBy(*INTERVIEW_PARTITION_KEY)
        .agg(
            first_snapshot.alias("first"),
            latest_value("status").eqNullSafe(COMPLETED).alias("finished"),
        )
        .select(*INTERVIEW_KEY, "finished", "first.*")
    )
    markers = col("markers")
    return interviews.filter(col("status") == UNFINISHED).select(
        *INTERVIEW_KEY,
        "finished",
        (col("record") % HOLDOUT_MODULUS == 0).alias("held_out"),
        "snapshot_date",
        "end_part_code",
        days_since_activity().alias("idle_days"),
        extract_marker_value(markers, "device").alias("device"),
        regexp_extract(extract_marker_value(markers, "age"), r"\A(\d)\d(?!\d)", 1)
        .try_cast("int")
        .alias("decade"),
    )


def _build_features(latest_date: Column) -> dict[str, Column]:
    """Build low-cardinality feature columns, filling nulls with 0."""
    idle_days = col("idle_days")
    days_left = datediff(latest_date, "snapshot_date")
    features = {
        "part_one_done": col("end_part_code") == PART_ONE_DONE,
        "online": col("channel") == ONLINE,
        "on_phone": col("device") == "phone",
        "on_desktop": col("device") == "desktop",
        "decades_past_30": col("decade") - 3,
        "idle_doublings": when(
            idle_days >= 0, least(ceil(log2(idle_days + 1)), lit(5))
        ),
        "idle_unknown": idle_days.isNull() | (idle_days < 0),
        # Account for right-censoring: recent interviews have had little or no time to be completed.
        "no_time_left": days_left <= 0,
        "time_short": when(days_left.between(1, 3), 1 / days_left),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _fit_logistic_regression(
    train_df: DataFrame, features: dict[str, Column], n_rows: int
) -> tuple[float, list[float]]:
    """Fit the model and return its intercept and coefficients.

    Interviews are pre-aggregated by label and features, so they are scanned only once. There are fewer than
    10,000 feature combinations, and sorting them into a single partition makes the fit deterministic.
    """
    counts_df = train_df.groupBy(
        col("finished").cast("double").alias("label"),
        *(value.alias(name) for name, value in features.items()),
    ).count()
    sorted_df = materialize(
        counts_df.repartition(1).sortWithinPartitions(*counts_df.columns), "cells"
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sorted_df)
    model = LogisticRegression(
        weightCol="count", regParam=_L2_PENALTY / n_rows, tol=1e-4
    ).fit(assembled_df)
    return model.intercept, model.coefficients.toArray().tolist()
