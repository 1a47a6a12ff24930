"""Raking (iterative proportional fitting): weight completed interviews to match the margins of all started ones."""

from collections.abc import Sequence
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from fieldtally.functions.cleaning import extract_marker_value
from fieldtally.functions.statuses import COMPLETED
from fieldtally.operators.exports import INTERVIEW_KEY
from fieldtally.operators.joins import broadcast_if_small, salted_join
from fieldtally.scratch import materialize

MARGINS = ("age", "gender", "region")


def rake(
    interviews: DataFrame, margins: Sequence[str] = MARGINS, n_iterations: int = 20
) -> DataFrame:
    """Return each completed interview with its marker values and its ``weight`` after ``n_iterations`` iterations.

    Interviews with the same marker values get the same weight, so fitting runs on the contingency table
    and the interviews are only aggregated once and joined once. A weight is the product of one factor per
    margin, so that table is materialized once, and each step is a single aggregation that updates one
    margin's factors.
    """
    margin_columns = [
        extract_marker_value(col("markers"), margin).alias(margin) for margin in margins
    ]
    is_completed = col("status").eqNullSafe(COMPLETED).alias("completed")
    with_margins = materialize(
        interviews.select(*INTERVIEW_KEY, *margin_columns, is_completed), "interviews"
    )
    counts = [count("*").alias("n_started"), count_if("completed").alias("n_completed")]
    cells = materialize(with_margins.groupBy(*margins).agg(*counts), "cells")

    factors = {}
    for margin in list(margins) * n_iterations:
        factors.pop(margin, None)
        factor = coalesce(
            try_divide(F.sum("n_started"), F.sum(col("n_completed") * col("weight"))),
            lit(1.0),
        )
        factors[margin] = _truncate_lineage(
            _apply_weight_factors(cells, factors)
            .groupBy(margin)
            .agg(factor.alias(f"{margin}_factor"))
        )
    weights = materialize(
        _apply_weight_factors(cells, factors).select(*margins, "weight"), "weights"
    )
    return salted_join(
        with_margins.filter("completed").drop("completed"),
        weights,
        margins,
        salt="record",
    )


def _apply_weight_factors(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    for margin, factor_df in factors.items():
        cells = cells.join(factor_df, margin)
    return cells.withColumn(
        "weight", prod((col(f"{margin}_factor") for margin in factors), start=lit(1.0))
    )


def _truncate_lineage(factor_df: DataFrame) -> DataFrame:
    """Truncate lineage between steps by broadcasting a small factor table or materializing a large one."""
    broadcast_df = broadcast_if_small(factor_df)
    return (
        materialize(factor_df, "factors") if broadcast_df is factor_df else broadcast_df
    )
