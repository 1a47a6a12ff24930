"""Snapshot tables partitioned by day and channel. A redelivery overwrites only its own partition."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, pmod, xxhash64

from fieldtally.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    null_safe_join,
)
from fieldtally.schemas import Columns, to_ddl

# Sorting this many export rows uses less than 200 MB of memory.
ROWS_PER_TASK = 500_000


def count_partition_rows(df: DataFrame, day_column: str) -> DataFrame:
    """Compute ``n_rows`` once for each day and channel, returning one row per table partition."""
    sizes = df.groupBy(day_column, "channel").agg(count("*").alias("n_rows"))
    return broadcast_if_small(sizes)


def write_snapshots(
    df: DataFrame,
    folder: str,
    day_column: str,
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> None:
    """Overwrite the day and channel partitions present in ``df``, leaving all others unchanged.

    Each task sorts all its rows before writing, and one compressed input split may hold millions. Rows are
    therefore range-partitioned by global offset into tasks of at most about ``rows_per_task`` rows. A row's hash
    sets its offset within its table partition, so large partitions span several tasks and small ones rarely do.

    Pass ``sizes`` from ``count_partition_rows`` to save a scan. It only balances tasks and never affects the data.
    """
    spark = df.sparkSession
    partition_columns = [day_column, "channel"]
    sizes = count_partition_rows(df, day_column) if sizes is None else sizes
    sorted_sizes = sizes.toArrow().sort_by(
        [(name, "ascending") for name in partition_columns]
    )
    n_rows = pc.sum(sorted_sizes["n_rows"], min_count=0).as_py()
    n_tasks = max(n_rows // rows_per_task + 1, spark.sparkContext.defaultParallelism)
    end_offsets = sorted_sizes.append_column(
        "_end", pc.cumulative_sum(sorted_sizes["n_rows"])
    )
    ranges_df = spark.createDataFrame(end_offsets).withColumnRenamed(
        "n_rows", "_length"
    )
    joined_df = null_safe_join(
        df,
        (
            broadcast(ranges_df)
            if end_offsets.num_rows <= MAX_BROADCAST_ROWS
            else ranges_df
        ),
        partition_columns,
        "left",
    )

    row_hash = xxhash64(
        *(f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype)
    )
    row_offset = col("_end") - col("_length") + pmod(row_hash, col("_length"))
    assigned_df = joined_df.withColumn(
        "_task", (row_offset / (n_rows // n_tasks + 1)).cast("int")
    ).drop("_end", "_length")
    repartitioned_df = assigned_df.repartitionById(n_tasks, "_task").drop("_task")
    repartitioned_df.write.partitionBy(*partition_columns).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(folder, mode="overwrite")


def read_snapshots(spark: SparkSession, folder: str, schema: Columns) -> DataFrame:
    """Read the snapshot table with the given schema."""
    return fill_null_channel(
        spark.read.schema(to_ddl(schema)).parquet(folder).select(*schema)
    )


def fill_null_channel(df: DataFrame) -> DataFrame:
    """Replace null channels with empty strings. Channels are never null, but empty partition values read back as null."""
    return df.withColumn("channel", coalesce("channel", lit("")))
