"""Skew-resistant ordered calculations that never need a whole group in one task.

A plain window sorts all rows of a key on one core. Here a key's rows are split into *blocks*, contiguous
ranges of the sort order. Blocks are processed in parallel, and only one partial aggregate per block
is combined across the key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    max_by,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from fieldtally.operators.joins import HotKeys, key_hash
from fieldtally.scratch import materialize
from fieldtally.sizing import get_shuffle_partitions, tasks_for

_MAX_BLOCKS = 1_000


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over a key's rows that strictly precede the current row."""
    return (
        Window.partitionBy(key_hash(*keys), *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``agg_func`` (sum, min or max) of ``value`` over the key's preceding rows; null for its first row.

    ``block`` must be non-decreasing in ``order``. Only hot keys are split by it: each of their blocks gets
    an extra leading row holding the aggregate of all preceding blocks. ``rows`` is scanned multiple times.
    """
    is_hot = key_hash(*keys).isin((hot or HotKeys(rows, keys)).hashes)
    with_blocks = rows.withColumns({"_block": when(is_hot, block), "_value": value})
    prefix_aggregates = (
        with_blocks.filter(is_hot)
        .groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(
                    preceding_rows_window(keys, ["_block"])
                ),
                "_carried": lit(True),
            }
        )
    )
    block_window = preceding_rows_window(
        [*keys, "_block"], [desc_nulls_last("_carried"), *order]
    )
    return (
        with_blocks.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(block_window))
        .filter(col("_carried").isNull())
        .drop("_block", "_value", "_carried")
    )


def with_range_partition_id(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``range_no``, the range partition ID, to give evenly sized blocks when the order has no natural ones.

    The result is materialized because Spark's range partitioning could pick different boundaries
    on recomputation.
    """
    partitioned = rows.repartitionByRange(tasks_for(rows), *order)
    return materialize(
        partitioned.withColumn("range_no", spark_partition_id()), "ranges"
    )


def build_quantile_blocks_sql(rows: DataFrame, column: str) -> str:
    """Build SQL that bins an integer column by quantile, giving evenly sized blocks however its values are spaced."""
    n_blocks = min(2 * get_shuffle_partitions(rows.sparkSession), _MAX_BLOCKS)
    quantiles = rows.agg(
        percentile_approx(column, [i / n_blocks for i in range(n_blocks)])
    ).first()[0]

    def build_binary_search(lower_bounds: list[int]) -> str:
        mid = len(lower_bounds) // 2
        if not mid:
            return str(lower_bounds[0])
        return f"if({column} < {lower_bounds[mid]}, {build_binary_search(lower_bounds[:mid])}, {build_binary_search(lower_bounds[mid:])})"

    return build_binary_search(sorted(set(quantiles or [0])))


def with_row_number(
    rows: DataFrame, name: str, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each key."""
    partitioned = with_range_partition_id(rows, *keys, *order)
    with_counts = with_running_aggregate(
        partitioned, name, F.sum, lit(1), keys=keys, order=order, block=col("range_no")
    )
    return with_counts.withColumn(name, coalesce(name, lit(0)) + 1).drop("range_no")


def get_last_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``keys`` and ``columns`` of each key's last row by ``order``, partially aggregated before the shuffle."""
    last_row = max_by(struct(*columns), struct(*order))
    return sort_aggregate_by_key(rows, keys, last_row.alias("_last")).select(
        *keys, "_last.*"
    )


def sort_aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for string or struct aggregates, where Spark uses sort-based aggregation."""
    return (
        rows.groupBy(key_hash(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )
