"""Estimate respondents' completion propensities from other waves using empirical Bayes.

The model is hierarchical: each respondent's completion rate is drawn from a beta distribution centred on
their source's rate, which is in turn centred on the overall rate. The less history a group has, the more
its estimate shrinks towards the parent level. Between-group variance is estimated from the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from fieldtally.functions.statuses import COMPLETED
from fieldtally.operators.joins import salted_join
from fieldtally.scratch import materialize

# Bounds on the intraclass correlation, so both a group's history and the prior always have some weight.
_MIN_CORRELATION = 0.001
_MAX_CORRELATION = 0.9


def estimate_completion_propensities(status_df: DataFrame, wave: str) -> DataFrame:
    """Return each respondent in ``wave`` with their counts from other waves and their completion propensity.

    Only IDs and sources are read from the target wave, so its outcomes cannot leak into the estimate.
    """
    history_df = status_df.filter(col("wave") != wave)
    respondent_counts = _aggregate_history(history_df, "respondent_id")
    source_counts = _aggregate_history(history_df, "sample_source")
    overall_rate, source_strength = _fit_prior(source_counts)
    _, respondent_strength = _fit_prior(respondent_counts)

    source_rates = source_counts.select(
        "sample_source",
        _smoothed_rate(lit(overall_rate), source_strength).alias("rate"),
    )
    wave_df = status_df.filter(col("wave") == wave).select(
        "respondent_id", "sample_source"
    )
    with_source_rate = salted_join(
        wave_df, source_rates, ["sample_source"], "left", salt="respondent_id"
    )
    with_history = with_source_rate.join(
        respondent_counts, "respondent_id", "left"
    ).fillna(0, ["n_prior", "n_prior_completed"])
    return with_history.select(
        "respondent_id",
        "n_prior",
        "n_prior_completed",
        _smoothed_rate(coalesce("rate", lit(overall_rate)), respondent_strength).alias(
            "propensity"
        ),
    )


def _aggregate_history(history_df: DataFrame, key: str) -> DataFrame:
    n_completed = count_if(col("status") == COMPLETED).alias("n_prior_completed")
    return materialize(
        history_df.groupBy(key).agg(count("*").alias("n_prior"), n_completed), "records"
    )


def _smoothed_rate(prior_rate: Column, strength: float) -> Column:
    """Return a group's completion rate, smoothed with ``strength`` pseudo-observations at the prior rate."""
    return (col("n_prior_completed") + strength * prior_rate) / (
        col("n_prior") + strength
    )


def _fit_prior(group_counts: DataFrame) -> tuple[float, float]:
    """Return the overall rate and the prior strength, estimated by the method of moments.

    The more groups differ, the more the outcomes of two interviews in the same group are correlated.
    Decimal sums are exact, so the fit does not depend on partitioning.
    """
    n, completed = (
        col(name).cast("decimal(19,0)") for name in ("n_prior", "n_prior_completed")
    )
    terms = [
        n,
        completed,
        n * (n - 1),
        completed * (n - 1),
        completed * (completed - 1),
    ]
    sums = group_counts.agg(*map(F.sum, terms)).first()
    n_rows, n_completed, n_pairs, n_first_completed, n_both_completed = (
        float(total or 0) for total in sums
    )
    rate = (n_completed + 1) / (n_rows + 2)
    covariance = (
        (n_both_completed - 2 * rate * n_first_completed) / n_pairs + rate**2
        if n_pairs
        else 0.0
    )
    correlation = min(
        max(covariance / (rate * (1 - rate)), _MIN_CORRELATION), _MAX_CORRELATION
    )
    return rate, 1 / correlation - 1
