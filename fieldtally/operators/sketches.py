"""Approximate aggregates over all exports, using fixed-size sketches to scan once and avoid shuffling IDs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.window import WindowSpec

from fieldtally.functions.cleaning import respondent_id
from fieldtally.operators.exports import EXPORT_KEY


def estimate_respondent_reach(responses: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct respondents per export, cumulatively per channel, and cumulatively overall.

    The HyperLogLog sketches have ``2 ** precision`` registers; 14 gives a standard error of 0.8%. The
    cumulative counts are unions of the per-export sketches, so the windows process one row per export.
    """
    # Hash the ID because the sketch ignores empty strings.
    respondent_hash = when(respondent_id().isNotNull(), xxhash64(respondent_id()))
    export_sketches = responses.groupBy(*EXPORT_KEY).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(respondent_hash, precision).alias("sketch"),
    )

    def estimate_cumulative_count(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return export_sketches.select(
        *EXPORT_KEY,
        "n_rows",
        hll_sketch_estimate("sketch").alias("respondents"),
        estimate_cumulative_count(
            Window.partitionBy("channel").orderBy("snapshot_date")
        ).alias("channel_so_far"),
        estimate_cumulative_count(Window.orderBy("snapshot_date")).alias("all_so_far"),
    )


def find_frequent_ids(responses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find every ID with at least ``min_share`` of an export's rows, excluding all IDs below half that share.

    The frequent-items sketch has a count error of at most 3.5 * input rows / tracked items. It is sized to
    keep the error under a tenth of ``min_share``, and the filter threshold is midway between the two bounds.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(35 / min_share)
    top_k = call_function("approx_top_k", col("id"), lit(k), lit(max_items_tracked))
    export_stats = responses.groupBy(*EXPORT_KEY).agg(
        count("*").alias("export_rows"), top_k.alias("top")
    )
    id_counts = export_stats.select(
        *EXPORT_KEY, "export_rows", inline("top").alias("id", "est_rows")
    )
    is_frequent = col("id").isNotNull() & (
        col("est_rows") >= 0.75 * min_share * col("export_rows")
    )
    return id_counts.filter(is_frequent).select(
        *EXPORT_KEY, "id", "export_rows", "est_rows"
    )
