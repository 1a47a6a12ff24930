"""List and read files as DataFrames.

A *file table* has one row per file, with either its ``location`` or its ``file_bytes``. Jobs filter
files on listing metadata alone, and content is read only by the task that needs it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.functions.times import EPOCH
from fieldtally.schemas import Columns, to_ddl
from fieldtally.sizing import repartition_by_keys
from fieldtally.storage import (
    TEMP_FILE_PREFIX,
    HadoopPath,
    resolve_filesystem,
    read_file,
)

FileRecord = dict[str, Any]

_BATCH_ROWS = 10_000
_TOP_ENTRY_SCHEMA = {"name": "string", "is_file": "boolean"}
_LISTING_SCHEMA = {
    "folder": "string",
    "file_path": "string",
    "file_name": "string",
    "mtime": "timestamp_ntz",
    "n_bytes": "bigint",
    "skipped": "string",
}


def flat_map(
    df: DataFrame,
    func: Callable[[FileRecord], Iterable[tuple]],
    columns: Columns,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Expand each row into tuples of ``columns`` with ``func``, prepending the input row's ``passthrough_cols``."""
    dtypes = dict(df.dtypes)
    schema = StructType.fromDDL(
        to_ddl({**{name: dtypes[name] for name in passthrough_cols}, **columns})
    )
    new_types = to_arrow_schema(schema).types[len(passthrough_cols) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = (
                (index, *values)
                for index, row in enumerate(batch.to_pylist())
                for values in func(row)
            )
            while chunk := list(islice(output_rows, _BATCH_ROWS)):
                source_indices, *new_columns = zip(*chunk)
                passthrough_arrays = [
                    batch[name].take(pa.array(source_indices))
                    for name in passthrough_cols
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *map(pa.array, new_columns, new_types)],
                    schema.names,
                )

    return df.mapInArrow(map_batches, schema)


def content_of(file: FileRecord) -> bytes:
    return file["file_bytes"] if "file_bytes" in file else read_file(file["location"])


def get_content_column(files_df: DataFrame) -> str:
    """Return the name of the column that ``content_of`` reads."""
    return "file_bytes" if "file_bytes" in files_df.columns else "location"


def build_location(spark: SparkSession, root: str, *parts: Column | str) -> Column:
    """Build a fully qualified file location by appending the ``parts`` columns to ``root``."""
    return concat_ws("/", lit(HadoopPath(spark, root).location), *parts)


def list_entries(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """List the entries in ``root`` and its subfolders, distributing the subfolders across tasks.

    Columns: ``folder``, ``file_path`` (relative to ``root``), ``file_name``, ``mtime`` (UTC), ``n_bytes``,
    ``location``, and a ``skipped`` reason for entries that are not files in a subfolder. Spark's ``binaryFile``
    source is not used because it omits empty files, and empty uploads must be detected.
    """
    root_location = HadoopPath(spark, root).location
    top_level_df = flat_map(
        spark.range(1, numPartitions=1),
        partial(_list_top_entries, root_location),
        _TOP_ENTRY_SCHEMA,
    )
    entries_df = flat_map(
        repartition_by_keys(top_level_df, "name"),
        partial(_list_folder_entries, root_location, recursive),
        _LISTING_SCHEMA,
    )
    return entries_df.withColumn("location", build_location(spark, root, "file_path"))


def entries_to_file_table(entries_df: DataFrame) -> DataFrame:
    """Convert a listing to a file table by dropping skipped entries."""
    return entries_df.where(col("skipped").isNull()).drop("skipped")


def list_files(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    return entries_to_file_table(list_entries(spark, root, recursive))


def _list_top_entries(root: str, _: FileRecord) -> Iterator[tuple]:
    filesystem, path = resolve_filesystem(root)
    return (
        (entry.base_name, entry.is_file)
        for entry in filesystem.get_file_info(fs.FileSelector(path))
    )


def _list_folder_entries(
    root: str, recursive: bool, top: FileRecord
) -> Iterator[tuple]:
    if top["is_file"]:
        yield None, top["name"], top["name"], None, None, "outside_any_folder"
        return
    filesystem, path = resolve_filesystem(f"{root}/{top['name']}")
    for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=recursive)):
        path_fields = (
            top["name"],
            top["name"] + entry.path.removeprefix(path),
            entry.base_name,
        )
        if entry.is_file and not entry.base_name.startswith(TEMP_FILE_PREFIX):
            yield *path_fields, EPOCH + timedelta(
                microseconds=entry.mtime_ns // 1000
            ), entry.size, None
        elif not entry.is_file and not recursive:
            yield *path_fields, None, None, "nested_folder"
