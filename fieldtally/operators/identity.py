"""Identity resolution: fuzzy-match mistyped IDs and cluster IDs linked by interviews or panel numbers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    flatten,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    shiftright,
    substr,
    transform,
    trim,
    xxhash64,
)

from fieldtally.functions.cleaning import ascii_lower, normalize_panel_number
from fieldtally.operators.graphs import connected_components
from fieldtally.operators.joins import HotKeys, null_safe_join, salted_join
from fieldtally.scratch import materialize


def build_identity_clusters(
    responses: DataFrame, sample_frame: DataFrame, status: DataFrame
) -> DataFrame:
    """Return every ID with its ``cluster_id`` (the smallest ID in the cluster) and ``cluster_size``.

    Two IDs are linked if they appear in the same response or share a panel number. IDs that share a
    number are each linked to the smallest among them, which connects them without generating all pairs.
    """
    id_pairs = materialize(responses.select("id", "id_temp").distinct(), "id-pairs")
    known_ids = sample_frame.select("id", "pp_resp_id").union(
        status.select("respondent_id", "pp_resp_id")
    )
    panel_members = known_ids.withColumn(
        "pp_resp_id", normalize_panel_number(col("pp_resp_id"))
    ).dropna()
    id_bounds = panel_members.groupBy("pp_resp_id").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_panel_numbers = id_bounds.filter(col("first") != col("last"))
    panel_edges = salted_join(
        panel_members, shared_panel_numbers, ["pp_resp_id"], salt="id"
    ).select("id", "first")
    components = connected_components(id_pairs.union(panel_edges)).toDF(
        "respondent_id", "cluster_id"
    )

    all_ids = reduce(
        DataFrame.union,
        [id_pairs.select("id"), id_pairs.select("id_temp"), known_ids.select("id")],
    )
    singletons = all_ids.dropna().select(
        col("id").alias("respondent_id"), col("id").alias("cluster_id")
    )
    members = (
        singletons.unionByName(components)
        .groupBy("respondent_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    hot_keys = HotKeys(components, ["cluster_id"])
    with_size = salted_join(
        members,
        cluster_sizes,
        ["cluster_id"],
        "left",
        salt="respondent_id",
        hot=hot_keys,
    )
    return with_size.fillna({"cluster_size": 1})


def fuzzy_match_ids(responses: DataFrame, sample_frame: DataFrame) -> DataFrame:
    """Match each unsampled ID to all sampled IDs in its channel within a Levenshtein distance of 1.

    IDs are trimmed and ASCII-lowercased for comparison. The join key is a single-wildcard pattern that
    only near matches share, which avoids pairwise comparison of IDs with a common prefix.

    All joins are hinted as sort-merge. Spark estimates the patterns' size from the source IDs, although
    there are two patterns per character, and would otherwise broadcast gigabytes of them.
    """
    sampled_ids = sample_frame.select("channel", "id").dropna().distinct()
    response_ids = (
        responses.dropna(subset="id")
        .groupBy("channel", "id")
        .agg(count("*").alias("n_rows"))
    )
    unmatched_ids = null_safe_join(
        response_ids, sampled_ids.hint("merge"), ["channel", "id"], "left_anti"
    )
    unmatched_ids = materialize(
        unmatched_ids.withColumn("typed", _normalize_id("id")), "unmatched-ids"
    )
    candidates = _prefilter_by_half_match(
        sampled_ids.withColumn("meant", _normalize_id("id")), unmatched_ids
    )

    unmatched_patterns = unmatched_ids.withColumn(
        "pattern", explode(_wildcard_hashes(col("typed")))
    ).drop("typed")
    candidate_patterns = candidates.withColumn(
        "pattern", explode(_wildcard_hashes(col("meant")))
    ).drop("meant")
    pairs = null_safe_join(
        unmatched_patterns,
        candidate_patterns.withColumnRenamed("id", "frame_id").hint("merge"),
        ["channel", "pattern"],
    )
    distance = levenshtein(
        _normalize_id("id"), _normalize_id("frame_id"), threshold=1
    ).alias("distance")
    return (
        pairs.select("channel", "id", "frame_id", distance, "n_rows")
        .filter("distance >= 0")
        .distinct()
    )


def _normalize_id(column: str) -> Column:
    return ascii_lower(trim(column))


def _wildcard_hashes(text: Column) -> Column:
    """Hash every variant of ``text`` with one wildcard substituted or inserted at any position."""

    def hash_pattern(position: Column, skip: int) -> Column:
        return xxhash64(left(text, position), substr(text, position + 1 + skip))

    positions = sequence(lit(0), F.length(text))
    return flatten(
        transform(
            positions,
            lambda position: array(
                hash_pattern(position, 0), hash_pattern(position, 1)
            ),
        )
    )


def _prefilter_by_half_match(
    sampled_ids: DataFrame, unmatched_ids: DataFrame
) -> DataFrame:
    """Prefilter sampled IDs before exploding them into patterns: a single edit leaves one half of an ID intact."""

    def hash_halves(column_name: str, length: Column) -> list[Column]:
        prefix_length = shiftright(length, 1)
        return [
            xxhash64(length, left(column_name, prefix_length)),
            xxhash64(-length, right(column_name, length - prefix_length)),
        ]

    candidate_lengths = (F.length("typed") + delta for delta in (-1, 0, 1))
    blocking_keys = array(
        *(half for length in candidate_lengths for half in hash_halves("typed", length))
    )
    unmatched_halves = unmatched_ids.select(
        "channel", explode(blocking_keys).alias("half")
    ).distinct()
    sampled_halves = sampled_ids.withColumn(
        "half", explode(array(*hash_halves("meant", F.length("meant"))))
    )
    return (
        null_safe_join(
            sampled_halves,
            unmatched_halves.hint("merge"),
            ["channel", "half"],
            "left_semi",
        )
        .drop("half")
        .distinct()
    )
