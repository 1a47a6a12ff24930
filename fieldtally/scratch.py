"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtally-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, so it is computed only once.

    Like ``checkpoint()``, this truncates the lineage. Unlike it, this allows downstream column pruning
    and gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    folder = new_folder(spark, prefix)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection so Spark removes unreferenced broadcasts and shuffle files.

    Spark only removes them after a GC finds them unreachable, and requests one just every 30 minutes.
    In a job with many short steps they accumulate in the meantime and grow the heap.
    """
    spark._jvm.System.gc()
    release_native_memory()


def release_native_memory() -> None:
    """Return memory freed by Arrow and other native libraries to the OS, since Python objects cannot reuse it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
