"""Cluster respondents by engagement, using k-means on attendance and interview outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    transform,
)

from fieldtally.functions.statuses import COMPLETED, UNFINISHED
from fieldtally.scratch import materialize

FEATURE_COLUMNS = ["attendance", "completed_share", "unfinished_share"]
N_CLUSTERS = 4

Point = tuple[float, ...]


def cluster_by_engagement(status_df: DataFrame) -> DataFrame:
    """Return each respondent's features and ``cluster_no``. Clusters are numbered by ascending attendance.

    The features are ratios over a few waves, so many respondents have identical feature vectors. Lloyd's
    algorithm therefore runs on the distinct points, weighted by count. It is initialized by thresholding
    each share at 0.5, so it needs no random seed and never does worse than that initial assignment.
    It iterates until the centroids converge, which is guaranteed as there are finitely many assignments.
    """
    n_waves = status_df.agg(count_distinct("wave")).scalar()
    respondents = status_df.groupBy("respondent_id").agg(
        count("*").alias("attendance"),
        (count_if(col("status") == COMPLETED) / count("*")).alias("completed_share"),
        (count_if(col("status") == UNFINISHED) / count("*")).alias("unfinished_share"),
    )
    respondents = materialize(
        respondents.withColumn("attendance", col("attendance") / n_waves), "people"
    )
    points = materialize(respondents.groupBy(*FEATURE_COLUMNS).count(), "points")

    centroids = _compute_centroids(
        points, struct(col("completed_share") >= 0.5, col("unfinished_share") >= 0.5)
    )
    if not centroids:
        return respondents.withColumn("cluster_no", lit(0))
    visited = []
    while (centroids := _fill_missing_centroids(points, centroids)) not in visited:
        visited.append(centroids)
        centroids = _compute_centroids(points, _nearest_centroid(centroids))
    return respondents.withColumn("cluster_no", _nearest_centroid(centroids))


def _compute_centroids(points: DataFrame, cluster_key: Column) -> list[Point]:
    """Return each cluster's weighted mean. Summing as decimals makes the result independent of row order."""
    sums = [
        F.sum((col(feature) * col("count")).cast("decimal(28,12)")).cast("double")
        for feature in FEATURE_COLUMNS
    ]
    means = points.groupBy(cluster_key.alias("group")).agg(
        *(total / F.sum("count") for total in sums)
    )
    return sorted(map(tuple, means.drop("group").collect()))


def _fill_missing_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Seed each empty cluster with the point that has the highest weighted loss, while unused points remain."""
    while len(centroids) < N_CLUSTERS:
        loss = array_min(_squared_distances(centroids)) * col("count")
        seed_point = (
            points.filter(array_min(_squared_distances(centroids)) > 1e-18)
            .orderBy(loss.desc(), *FEATURE_COLUMNS)
            .first()
        )
        if seed_point is None:
            break
        centroids = sorted(
            [*centroids, tuple(seed_point[feature] for feature in FEATURE_COLUMNS)]
        )
    return centroids


def _squared_distances(centroids: list[Point]) -> Column:
    """Return squared distances to the centroids. One array literal keeps codegen stable across iterations."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            F.pow(col(feature) - centroid[index], 2)
            for index, feature in enumerate(FEATURE_COLUMNS)
        )

    return transform(lit([list(centroid) for centroid in centroids]), squared_distance)


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
