"""Cluster near-duplicate documents without enumerating all pairs within a cluster.

1. Documents with identical shingle sets collapse into one *node*. Nodes that match on an LSH band share a *bucket*.
2. Each node is compared with the smallest node in each of its buckets, which links most of a cluster in linear time.
3. Buckets that still span several components can be very large, e.g. when many texts quote the same passage. Their
   nodes are re-bucketed by their rarest shingles (prefix filtering), which prunes false positives and loses no match.
4. In the new buckets, nodes outside the largest component are compared with all members by signature, in tiles of
   bounded size, and each emits its top candidates. This repeats with more candidates per node until every
   likely pair between two components has been verified.

A pair is linked only after exact verification against the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from fieldtally.llm.chunks import map_chunks
from fieldtally.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    broadcast_decisions_if_small,
    pack_rows_with_key,
    exclude_documents,
)
from fieldtally.llm.minhash import SKETCH_SCHEMA, MinHash, unpack_signatures
from fieldtally.operators.graphs import connected_components
from fieldtally.operators.joins import HotKeys, null_safe_join, salted_join
from fieldtally.scratch import materialize, trigger_spark_cleanup

TILE_SIDE = 1024

_PARTNER_GROWTH = 16


def group_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return ``DOC_KEY``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` is true if it equals the
    row's ID. Null texts and texts without words are never linked. Duplicate rows all get the
    same result. ``component_id`` is null only if every ID in the component is null.
    """
    clustered = _assign_representatives(docs, scheme, tile_side).withColumn(
        "component_id", col("leader.doc_id")
    )
    return clustered.select(
        *DOC_KEY, "n_shingles", "component_id", expr("doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Keep the row with the smallest ID in each component. Duplicate rows are also reduced to one."""
    clustered = _assign_representatives(docs, scheme, tile_side)
    is_representative = expr(
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash AS leads"
    )
    duplicate_keys = materialize(
        clustered.groupBy(*DOC_KEY, is_representative)
        .count()
        .filter("NOT leads OR count > 1"),
        "duplicates",
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("leads").select(*DOC_KEY)
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_rows = null_safe_join(
        pack_rows_with_key(docs),
        broadcast_decisions_if_small(repeated_keys),
        DOC_KEY,
        "left_semi",
    )
    return unique_docs.union(repeated_rows.dropDuplicates(DOC_KEY).select("row.*"))


def _assign_representatives(
    docs: DataFrame, scheme: MinHash, tile_side: int
) -> DataFrame:
    """Return each row's ``DOC_KEY`` and ``n_shingles``, with the smallest key in its component as ``leader``."""
    texts = select_keyed_texts(docs)
    raw_sketches = map_chunks(
        texts, lambda chunk: scheme.sketch(chunk["text"]), SKETCH_SCHEMA, DOC_KEY
    )
    sketches = materialize(
        raw_sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
    min_aggs = [F.min("node").alias("node"), F.min(sort_key).alias("leader")]
    distinct_sets = materialize(
        sketches.dropna(subset="digest").groupBy("digest").agg(*min_aggs), "sets"
    )

    members = _bucket_members(sketches, distinct_sets)
    nodes = materialize(
        sketches.join(members.select("node").distinct(), "node").drop("buckets"),
        "candidates",
    )
    node_texts = null_safe_join(
        texts, broadcast_decisions_if_small(nodes.select(*DOC_KEY, "node")), DOC_KEY
    ).select("node", "text")
    roots = _find_components(
        members,
        nodes,
        materialize(node_texts.dropDuplicates(["node"]), "candidates"),
        scheme,
        tile_side,
    )

    sets_with_roots = _with_roots(distinct_sets, roots)
    representatives = sets_with_roots.groupBy("root").agg(
        F.min("leader").alias("leader")
    )
    assignments = salted_join(
        sets_with_roots.select("digest", "root"),
        representatives,
        ["root"],
        salt="digest",
        hot=HotKeys(roots, ["root"]),
    )
    rows = salted_join(
        sketches.select(*DOC_KEY, "n_shingles", "digest", "node"),
        assignments,
        ["digest"],
        "left",
        salt="node",
    )
    return rows.select(
        *DOC_KEY, "n_shingles", coalesce("leader", sort_key).alias("leader")
    )


def _bucket_members(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's smallest node as ``other``, for buckets with at least two nodes."""
    entry_columns = ["node", explode("buckets").alias("bucket")]
    entries = sketches.join(distinct_sets, "node", "left_semi").select(*entry_columns)
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("other"), count("*").alias("n"))
        .filter("n > 1")
    )
    hot_keys = HotKeys(sketches.select(*entry_columns), ["bucket"])
    return materialize(
        salted_join(
            entries, shared_buckets.drop("n"), ["bucket"], salt="node", hot=hot_keys
        ),
        "buckets",
    )


def _find_components(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    scheme: MinHash,
    tile_side: int,
) -> DataFrame:
    """Return ``node`` and ``root`` for every node linked to a smaller one, directly or transitively."""
    spark = nodes.sparkSession
    signatures = nodes.select("node", "signature")
    checked_pairs = materialize(
        _initial_candidate_pairs(members, signatures, scheme), "pairs"
    )
    trigger_spark_cleanup(spark)
    roots = connected_components(_verify_pairs(checked_pairs, texts, scheme))
    trigger_spark_cleanup(spark)
    unresolved_texts = texts.join(
        _filter_multi_component_buckets(members, roots).select("node").distinct(),
        "node",
    )
    members = _build_prefix_filter_buckets(unresolved_texts, scheme)
    n_partners = 1
    exhausted = False
    while not exhausted:
        trigger_spark_cleanup(spark)
        n_partners *= _PARTNER_GROWTH
        tiles = _build_tiles(
            _filter_multi_component_buckets(members, roots).join(signatures, "node"),
            tile_side,
        )
        raw_candidates = tiles.mapInArrow(
            partial(_generate_candidate_pairs, scheme, n_partners),
            "node bigint, other bigint, more boolean",
        )
        candidates = materialize(
            raw_candidates.groupBy("node", "other").agg(F.max("more").alias("more")),
            "proposals",
        )
        exhausted = candidates.filter("more").count() == 0
        new_pairs = materialize(
            candidates.drop("more").join(checked_pairs, ["node", "other"], "left_anti"),
            "pairs",
        )
        checked_pairs = checked_pairs.union(new_pairs)
        new_edges = materialize(_verify_pairs(new_pairs, texts, scheme), "links")
        if new_edges.count():
            trigger_spark_cleanup(spark)
            roots = connected_components(roots.union(new_edges))
    trigger_spark_cleanup(spark)
    return roots


def _initial_candidate_pairs(
    members: DataFrame, signatures: DataFrame, scheme: MinHash
) -> DataFrame:
    """Pair each node with the smallest and the most similar of its likely matches among its buckets' smallest nodes."""

    def estimate_similarity(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            scheme.estimate(
                unpack_signatures(batch["signature"]),
                unpack_signatures(batch["other_signature"]),
            )
        ]

    pairs = members.filter("node != other").select("node", "other")
    other_signatures = signatures.toDF("other", "other_signature")
    hot_keys = HotKeys(pairs, ["other"])
    signature_pairs = salted_join(
        pairs.distinct().join(signatures, "node"),
        other_signatures,
        ["other"],
        salt="node",
        hot=hot_keys,
    )
    scored_pairs = map_chunks(
        signature_pairs,
        estimate_similarity,
        "estimate double",
        ["node", "other"],
        partial(filter, len),
    )
    candidates = array_distinct(
        array(F.min("other"), F.max(struct("estimate", "other"))["other"])
    )
    likely_pairs = scored_pairs.filter(col("estimate") >= scheme.min_estimate)
    return (
        likely_pairs.groupBy("node")
        .agg(candidates.alias("picks"))
        .select("node", explode("picks").alias("other"))
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Filter the materialized ``pairs`` to those whose full shingle sets meet the similarity threshold."""
    hinted_pairs = broadcast_decisions_if_small(pairs)
    other_texts = texts.toDF("other", "other_text").join(
        hinted_pairs.select("other"), "other", "left_semi"
    )
    text_pairs = salted_join(
        texts.join(hinted_pairs, "node"),
        other_texts,
        ["other"],
        salt="node",
        hot=HotKeys(pairs, ["other"]),
    )
    results = map_chunks(
        text_pairs,
        lambda chunk: [scheme.are_linked(chunk["text"], chunk["other_text"])],
        "linked boolean",
        pairs.columns,
    )
    return results.filter("linked").drop("linked")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _filter_multi_component_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets with several components. ``n_outsiders`` counts those not in the largest one."""
    members_with_roots = _with_roots(members, roots)
    component_sizes = (
        members_with_roots.groupBy("bucket", "root").count().groupBy("bucket")
    )
    multi_component_buckets = component_sizes.agg(
        F.max(struct("count", "root"))["root"].alias("main_root"),
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
    ).filter("n_outsiders > 0")
    return salted_join(
        members_with_roots,
        multi_component_buckets,
        ["bucket"],
        salt="node",
        hot=HotKeys(members, ["bucket"]),
    )


def _build_prefix_filter_buckets(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Build buckets that cover every matching pair, using the prefix and positional filters of Xiao et al. (2008).

    Two nodes share the bucket of their rarest common shingle, so any further overlap is among more frequent shingles.
    The number of those determines a node's ``reach`` in that bucket: the largest ``size`` of a set it could match.
    """

    def compute_shingle_sets(chunk: pa.RecordBatch) -> list:
        return [
            [shingles.view(np.int64) for shingles in scheme.shingle_sets(chunk["text"])]
        ]

    shingle_sets = materialize(
        map_chunks(texts, compute_shingle_sets, "set array<bigint>", ["node"]), "sets"
    )
    postings = shingle_sets.select(
        "node",
        F.size("set").cast("bigint").alias("size"),
        explode("set").alias("bucket"),
    )
    shared_postings = salted_join(
        postings,
        postings.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        salt="node",
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "bucket"))
        .cast("bigint")
    )
    max_match_size = expr(
        f"overlap * {100 + scheme.min_percent} div {scheme.min_percent} - size AS reach"
    )
    prefixes = shared_postings.withColumn("overlap", max_overlap).filter(
        100 * col("overlap") >= scheme.min_percent * col("size")
    )
    members = materialize(
        prefixes.select("bucket", "node", "size", max_match_size), "buckets"
    )

    # In a matching pair, both nodes' reach must be at least the size of the smaller set.
    min_sizes = (
        members.filter("reach >= size")
        .groupBy("bucket")
        .agg(F.min("size").alias("smallest"))
    )
    eligible_members = salted_join(members, min_sizes, ["bucket"], salt="node").filter(
        "reach >= smallest"
    )
    return materialize(eligible_members.drop("smallest"), "buckets")


def _build_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Return one row per tile, pairing each block of a bucket's ``outsiders`` with each block of its ``members``."""

    def block_indices(size_column: str) -> tuple[Column, Column]:
        n_blocks = ceil(col(size_column) / tile_side)
        return pmod(xxhash64("node"), n_blocks), explode(sequence(lit(0), n_blocks - 1))

    (row_index, all_row_indices), (column_index, all_column_indices) = block_indices(
        "n_outsiders"
    ), block_indices("n_members")
    node_struct = struct("node", "root", "size", "reach", "signature")
    outsiders = members.filter("root != main_root").select(
        "bucket", row_index, all_column_indices, node_struct, lit(None)
    )
    tile_entries = outsiders.union(
        members.select("bucket", all_row_indices, column_index, lit(None), node_struct)
    )
    tiles = tile_entries.toDF("bucket", "row", "column", "outsider", "member").groupBy(
        "bucket", "row", "column"
    )
    return tiles.agg(
        collect_list("outsider").alias("outsiders"),
        collect_list("member").alias("members"),
    )


def _generate_candidate_pairs(
    scheme: MinHash, n_partners: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each outsider's top ``n_partners`` candidates from other components in its tile; ``more`` flags truncation."""
    for batch in filter(len, tiles):
        pairs = {}
        for outsiders, members in zip(
            _iter_field_arrays(batch["outsiders"]), _iter_field_arrays(batch["members"])
        ):
            nodes, roots, sizes, max_match_sizes, signatures = members
            for node, root, size, max_match_size, signature in zip(*outsiders):
                eligible = np.flatnonzero(
                    (roots != root)
                    & (sizes <= max_match_size)
                    & (max_match_sizes >= size)
                )
                similarities = scheme.estimate(signature, signatures[eligible])
                order = np.lexsort((nodes[eligible], -similarities))
                candidates = nodes[
                    eligible[order[similarities[order] >= scheme.min_estimate]]
                ]
                for other in candidates[:n_partners]:
                    pair = max(node, other), min(node, other)
                    pairs[pair] = pairs.get(pair, False) or len(candidates) > n_partners
        if pairs:
            yield pa.record_batch(
                [*np.array(list(pairs)).T, list(pairs.values())],
                ["node", "other", "more"],
            )


def _iter_field_arrays(struct_lists: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Convert each list of structs to a tuple with one NumPy array per field."""
    *numeric_fields, signatures = struct_lists.flatten().flatten()
    fields = [
        *(field.to_numpy() for field in numeric_fields),
        unpack_signatures(signatures),
    ]
    return zip(
        *(
            np.split(field, np.cumsum(struct_lists.value_lengths().to_numpy())[:-1])
            for field in fields
        )
    )
