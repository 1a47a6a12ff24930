"""Shortest paths and connected components using iterative joins.

For both, the number of iterations grows logarithmically with the longest path. Each iteration is written
to the shared checkpoint directory, which truncates the plan and limits recomputation after an executor
failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
)

from fieldtally.operators.joins import salted_join
from fieldtally.scratch import materialize


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and ``depth`` for every reachable pair in the two-column edge list ``edges``.

    Uses path doubling: once all shortest paths of up to n edges are known, any longer one of up to 2n
    edges is a path of exactly n edges followed by a known path. Each iteration doubles the depth covered.
    """
    paths = materialize(
        edges.toDF("src", "dst").distinct().withColumn("depth", lit(1)), "chains"
    )
    max_depth = 1
    while not (frontier := paths.filter(col("depth") == max_depth)).isEmpty():
        prefixes = frontier.select("src", col("dst").alias("via"))
        extended = salted_join(
            prefixes,
            paths.withColumnRenamed("src", "via"),
            ["via"],
            salt="src",
            other_salt="dst",
        )
        candidates = paths.union(
            extended.select("src", "dst", col("depth") + max_depth)
        )
        paths = materialize(
            candidates.groupBy("src", "dst").agg(F.min("depth").alias("depth")),
            "chains",
        )
        max_depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a high-degree node's neighbours are never
    collected in one task: their minimum is an aggregate, and the join back is salted.
    """
    src, dst = edges.columns
    stars = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst), least(src, dst)
    )
    stars = materialize(stars.toDF("node", "root").distinct(), "links")
    while not _is_star_forest(stars):
        stars = materialize(
            _small_star(materialize(_large_star(stars), "links")), "links"
        )
    return stars


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its smaller endpoint."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smaller")
    joined = salted_join(edges, min_neighbours, ["root"], "left", salt="node")
    return joined.select("node", coalesce("smaller", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    other_neighbours = salted_join(edges, min_neighbours, ["node"], salt="root").filter(
        col("root") != col("smallest")
    )
    return (
        min_neighbours.union(other_neighbours.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots, or both has a root and is a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n_links")
    )
    return node_stats.filter((col("has_root") == 1) & (col("n_links") > 1)).count() == 0
