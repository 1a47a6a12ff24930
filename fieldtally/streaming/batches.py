"""Shared streaming helpers for processing all available input and writing micro-batches idempotently.

State is kept in versioned tables rather than in Spark's state store. Rows can arrive arbitrarily late, so no
watermark could bound a state store, and other jobs can read the tables directly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from fieldtally.sinks.versioned import VersionedTable


def for_each_batch(
    stream_df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all data that has arrived since the last run, then stop.

    Batch IDs are only meaningful within one checkpoint, so the checkpoint is stored in ``job_dir``
    alongside the tables that record them.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{job_dir}/_checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch_exactly_once(
    stream_df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run ``for_each_batch`` on a Parquet file stream, for jobs that would double-count a row read twice.

    If a file name contains a glob character, Spark reads the batch's other files twice. This is detected from
    each file's first row, and the batch is deduplicated by file path and row index. Duplicates in the source
    data are preserved.
    """

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        n_duplicate_files = (
            batch_df.filter("_place.row_index = 0")
            .groupBy("_place")
            .count()
            .filter("count > 1")
            .count()
        )
        process_batch(
            (
                batch_df.dropDuplicates(["_place"]) if n_duplicate_files else batch_df
            ).drop("_place"),
            batch_id,
        )

    source_position = struct("_metadata.file_path", "_metadata.row_index")
    for_each_batch(
        stream_df.withColumn("_place", source_position),
        job_dir,
        deduplicate_and_process,
    )


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return False if the batch is already committed, e.g. when Spark replays it after a restart."""
    return batch_id > table.version.notes.get("batch_id", -1)


def append_idempotent(
    table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> None:
    if is_new_batch(table, batch_id):
        table.append(batch_df, batch_id=batch_id)


def merge_idempotent(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the table with ``merge_fn`` applied to the union of its rows and the batch, unless already committed."""
    if is_new_batch(table, batch_id):
        table.replace(
            merge_fn(batch_df.unionByName(table.read()) if table.exists else batch_df),
            batch_id=batch_id,
        )


def stored(table: VersionedTable, schema: StructType | str) -> DataFrame:
    """Read the table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
    return table.read() if table.exists else table.spark.createDataFrame([], schema)
