"""Minimum covariance determinant (MCD) estimates for many groups at once, with built-in functions only.

The MCD of a group is the mean and covariance of the share of its points that lie closest together. It
is found by the concentration steps of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999). A fixed diagonal is added to each covariance, as in Boudt et
al., "The minimum regularized covariance determinant estimator" (2020), so that it can always be inverted.

*Points* have a ``group`` and an array ``x``. *Estimates* have a ``group``, a ``centre`` and a
``precision``, the inverse of the covariance.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from fieldtally.llm import chi_squared
from fieldtally.operators.joins import HotKeys, salted_join
from fieldtally.scratch import materialize

# Points are ranked in bins of about 1.5 % of their squared distance, so no group needs sorting.
_BINS_PER_LOG_UNIT = 64

# A step that shrinks no determinant by more than this share is the last.
_TOLERANCE = 0.01


def fit_mcd(
    points: DataFrame, min_spreads: Sequence[float], support: float = 0.75
) -> DataFrame:
    """Estimates from the most concentrated ``support`` share of each group's points.

    ``min_spreads`` holds, for each coordinate, the standard deviation that is added to the fitted one.
    Each group is concentrated from two starts, and the one that ends on the smaller determinant wins.
    Points that tie at the edge of the share are all taken, with the same fractional weight.

    A step is one aggregate over the points with partial sums per task; its result stays on the executors.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least 0.5 and below 1.")
    size = len(min_spreads)
    hot = HotKeys(points, ["group"])
    inflation = support / (
        1
        - chi_squared.survival_function(
            chi_squared.critical_value(1 - support, size), size + 2
        )
    )
    scatter = _matrix_expr(
        size,
        lambda i, j: f"{inflation!r}d * covariance[{i}][{j}] + {(i == j) * min_spreads[i] ** 2!r}d",
    )

    def settle(moments: DataFrame) -> DataFrame:
        inverted = moments.select(
            "group",
            "start",
            "centre",
            "best_before",
            _invert_matrix(scatter, size).alias("inverse"),
        )
        return materialize(
            inverted.select("group", "start", "centre", "best_before", "inverse.*"),
            "estimates",
        )

    estimates = settle(_initial_estimates(points, size)).withColumn(
        "log_det", lit(float("inf"))
    )
    while True:
        paired = salted_join(points, estimates, ["group"], salt="x", hot=hot)
        estimates = settle(_concentration_step(paired, size, support))
        if (
            estimates.filter(col("log_det") < col("best_before") - _TOLERANCE).count()
            == 0
        ):
            best = min_by(
                struct("centre", "precision", "log_det"), struct("log_det", "start")
            )
            return materialize(
                estimates.groupBy("group")
                .agg(best.alias("best"))
                .select("group", "best.*"),
                "mcd",
            )


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of ``x`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i}][{j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(size), 2)
    )
    return expr(f"greatest({' + '.join(terms)}, 0d)")


def _initial_estimates(points: DataFrame, size: int) -> DataFrame:
    """Two first guesses per group: medians with quartile ranges, and means with variances.

    Quartiles are taken of rounded values, of which a group has few different ones however large it is.
    """
    summaries = points.groupBy("group").agg(
        _vector_expr(
            size,
            lambda i: f"percentile(rint(x[{i}] * 1000) / 1000, array(0.25, 0.5, 0.75))",
        ).alias("quartiles"),
        _vector_expr(size, lambda i: f"avg(x[{i}])").alias("means"),
        _vector_expr(size, lambda i: f"var_pop(x[{i}])").alias("variances"),
    )
    # The quartiles of a normal distribution are 1.349 standard deviations apart.
    robust = _matrix_expr(
        size,
        lambda i, j: (
            f"pow((quartiles[{i}][2] - quartiles[{i}][0]) / 1.349, 2)"
            if i == j
            else "0d"
        ),
    )
    guesses = {
        "median": (_vector_expr(size, lambda i: f"quartiles[{i}][1]"), robust),
        "mean": (
            col("means"),
            _matrix_expr(size, lambda i, j: f"variances[{i}]" if i == j else "0d"),
        ),
    }
    starts = [
        struct(
            lit(name).alias("start"),
            centre.alias("centre"),
            covariance.alias("covariance"),
        )
        for name, (centre, covariance) in guesses.items()
    ]
    return summaries.select(
        "group", inline(array(*starts)), lit(float("inf")).alias("best_before")
    )


def _concentration_step(paired: DataFrame, size: int, support: float) -> DataFrame:
    """The ``centre`` and ``covariance`` of the points that are nearest under the estimate they come with."""
    moments = {f"m_{i}": f"x[{i}]" for i in range(size)}
    moments |= {
        f"m_{i}_{j}": f"x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(range(size), 2)
    }
    distance_bin = floor(log1p(squared_mahalanobis_distance(size)) * _BINS_PER_LOG_UNIT)
    bins = paired.groupBy("group", "start", distance_bin.alias("bin")).agg(
        count("*").alias("n"),
        F.min(least("log_det", "best_before")).alias("best_before"),
        *(expr(f"sum({value}) AS {name}") for name, value in moments.items()),
    )

    fit = Window.partitionBy("group", "start")
    room = support * F.sum("n").over(fit) - (
        F.sum("n").over(fit.orderBy("bin")) - col("n")
    )
    taken = bins.withColumn("weight", least(room / col("n"), lit(1.0))).filter(
        "weight > 0"
    )
    means = taken.groupBy("group", "start").agg(
        F.min("best_before").alias("best_before"),
        *(
            expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
            for name in moments
        ),
    )
    covariance = _matrix_expr(
        size, lambda i, j: f"m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}"
    )
    return means.withColumns(
        {"centre": _vector_expr(size, lambda i: f"m_{i}"), "covariance": covariance}
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The ``precision`` and ``log_det`` of a positive definite matrix, by Gauss-Jordan elimination in place."""

    def eliminate(state: Column, k: Column) -> Column:
        pivot_row = state["precision"][k]
        pivot = pivot_row[k]

        def entry(row: Column, i: Column, j: Column) -> Column:
            scaled = when(j == k, 1.0).otherwise(pivot_row[j]) / pivot
            return when(i == k, scaled).otherwise(
                when(j == k, 0.0).otherwise(row[j]) - row[k] * scaled
            )

        rows = transform(
            state["precision"],
            lambda row, i: transform(row, lambda _, j: entry(row, i, j)),
        )
        return struct(
            rows.alias("precision"), (state["log_det"] + log(pivot)).alias("log_det")
        )

    start = struct(matrix, lit(0.0)).cast(
        "struct<precision: array<array<double>>, log_det: double>"
    )
    return aggregate(sequence(lit(0), lit(size - 1)), start, eliminate)


def _vector_expr(size: int, entry: Callable[[int], str]) -> Column:
    return expr(f"array({', '.join(map(entry, range(size)))})")


def _matrix_expr(size: int, entry: Callable[[int, int], str]) -> Column:
    return _vector_expr(
        size, lambda i: f"array({', '.join(entry(i, j) for j in range(size))})"
    )
