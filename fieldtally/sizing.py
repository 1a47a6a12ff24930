"""Size estimates for choosing broadcast joins and partition counts without triggering a Spark job."""

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_TASK = 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and assumes joins are very large."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Spark's own test: the estimated size against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def tasks_for(df: DataFrame) -> int:
    """Return a task count: at least one per core, scaling with size up to the shuffle partition count."""
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_size_bytes(df) // _BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    AQE would otherwise coalesce small partitions, even though one row may represent a whole file to process.
    """
    return df.repartition(tasks_for(df), *keys)
