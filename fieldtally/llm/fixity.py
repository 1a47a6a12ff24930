"""Audit replicas of a WARC archive using Merkle trees.

Each replica of a file has its own tree. Leaves are WARC records, and each internal node covers a fixed
range of byte offsets. This aligns the trees across replicas without a shared index, and a damaged record
affects only its ancestors. The audit compares root hashes and descends into mismatched subtrees.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from fieldtally.llm.documents import broadcast_decisions_if_small
from fieldtally.llm.warc import hash_records, list_warc_files
from fieldtally.scratch import materialize

MISSING = "missing"
CORRUPT = "corrupt"
ALTERED = "altered"
DISPUTED = "disputed"


@dataclass(frozen=True)
class MerkleTrees:
    """One materialized DataFrame per tree level, leaves first. ``parent`` references a ``node`` in the next level."""

    replicas: list[str]
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """Return the ``root`` hash for each ``replica`` and ``file_path``."""
        return self.levels[-1].select(
            "replica", "file_path", lower(F.hex("digest")).alias("root")
        )


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 2**16,
    fan_out: int = 16,
) -> MerkleTrees:
    """Build a Merkle tree for each WARC file in each replica directory. Only hashes are shuffled, never records.

    Each lowest-level internal node covers the records starting within a range of ``range_bytes`` bytes.
    Higher levels combine up to ``fan_out`` nodes, so the number of children per node is bounded.
    """
    if range_bytes < 1 or fan_out < 2 or not replicas:
        raise ValueError(
            "A tree needs a replica, a range of at least one byte and a fan-out of at least two."
        )
    records = hash_records(list_warc_files(spark, replicas)).withColumnRenamed(
        "offset", "node"
    )
    levels = [
        materialize(
            records.withColumn("parent", expr(f"node div {range_bytes:d}")),
            "merkle-leaves",
        )
    ]
    max_node_id = levels[0].agg(F.max("parent")).first()[0] or 0
    while True:
        levels.append(
            materialize(_build_parent_level(levels[-1], fan_out), "merkle-nodes")
        )
        if not max_node_id:
            return MerkleTrees(list(replicas), levels)
        max_node_id //= fan_out


def find_damaged_records(trees: MerkleTrees) -> DataFrame:
    """Return one row per damaged record and replica. The result is empty if all replicas match and are readable.

    Columns: ``file_path``, ``offset``, ``replica``, ``verdict``, the record's ``length``, ``record_id`` and
    ``target_uri`` (if available from any copy), and ``repair_from``, a replica holding the trusted copy.

    The trusted copy is chosen by plurality vote among readable copies. Verdicts are ``corrupt``
    (unreadable), ``missing`` (no record starts at that offset, e.g. a truncated, empty or absent file),
    ``altered`` (readable but different from the trusted copy) and ``disputed`` (the vote is tied). Replicas
    must be byte-identical: if bytes were inserted or removed, all later records in that file are reported.
    """
    *lower_levels, nodes = trees.levels
    for children in reversed(lower_levels):
        is_consistent = (
            (count("*") == len(trees.replicas))
            & (F.min("digest") == F.max("digest"))
            & every("readable")
        )
        compared = nodes.groupBy("file_path", col("node").alias("parent")).agg(
            is_consistent.alias("agreed")
        )
        inconsistent_nodes = materialize(
            compared.filter("NOT agreed"), "merkle-suspects"
        )
        nodes = children.join(
            broadcast_decisions_if_small(inconsistent_nodes),
            ["file_path", "parent"],
            "left_semi",
        )
    return _classify_damage(nodes, trees.replicas)


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Run ``find_damaged_records`` on ``replicas``, a mapping from replica name to directory."""
    return find_damaged_records(build_merkle_trees(spark, replicas))


def _build_parent_level(children: DataFrame, fan_out: int) -> DataFrame:
    """Build the next tree level. Each digest hashes a 0x01 prefix, then each child's ID and digest in order."""
    sorted_children = sort_array(collect_list(struct("node", "digest")))
    parts = transform(
        sorted_children,
        lambda child: concat(
            lpad(F.hex(child["node"]), 16, "0"), F.hex(child["digest"])
        ),
    )
    digest = unhex(sha2(unhex(concat_ws("", lit("01"), parts)), 256))
    grouped = children.groupBy("replica", "file_path", col("parent").alias("node"))
    parents = grouped.agg(digest.alias("digest"), every("readable").alias("readable"))
    return parents.withColumn("parent", expr(f"node div {fan_out:d}"))


def _classify_damage(leaves: DataFrame, replicas: list[str]) -> DataFrame:
    copy_struct = struct(
        "replica", "digest", "readable", "length", "record_id", "target_uri"
    )
    records = leaves.groupBy("file_path", col("node").alias("offset")).agg(
        collect_list(copy_struct).alias("copies")
    )
    ranked_copies = expr("""
        sort_array(transform(copies, copy -> struct(
            -size(filter(copies, other -> other.readable AND other.digest = copy.digest)) AS rank, copy
        )))
    """)
    is_tied = expr(
        "exists(ranked, other -> other.rank = ranked[0].rank AND other.copy.digest != best.digest)"
    )
    replica_records = (
        records.withColumn("ranked", ranked_copies)
        .withColumn("best", col("ranked")[0]["copy"])
        .withColumns(
            {
                "trusted": col("best.readable") & ~is_tied,
                "replica": explode(lit(replicas)),
            }
        )
        .withColumn(
            "own", expr("get(filter(copies, copy -> copy.replica = replica), 0)")
        )
    )
    verdict = (
        when(col("own").isNull(), when(col("best.readable"), MISSING))
        .when(~col("own.readable"), CORRUPT)
        .when(~col("trusted"), DISPUTED)
        .when(col("own.digest") != col("best.digest"), ALTERED)
    )
    repair_from = when(col("trusted"), col("best.replica")).alias("repair_from")
    record_cols = ["best.length", "best.record_id", "best.target_uri"]
    classified = replica_records.select(
        "file_path",
        "offset",
        "replica",
        verdict.alias("verdict"),
        *record_cols,
        repair_from,
    )
    return classified.dropna(subset="verdict")
