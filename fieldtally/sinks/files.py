"""Write one file per DataFrame row, in parallel."""

import hashlib
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from fieldtally.scratch import materialize
from fieldtally.sinks.versioned import VersionedTable
from fieldtally.sizing import repartition_by_keys
from fieldtally.sources.files import FileRecord, content_of, flat_map
from fieldtally.storage import file_exists, read_file, write_file


class FileSet:
    """A set of output files that each run replaces atomically, without deleting earlier files.

    Each run writes to its own ``new_folder``, which becomes current when the ``manifest`` is committed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.manifest = VersionedTable(spark, f"{folder}/manifest")
        self.new_folder = (
            f"{folder}/run-{self.manifest.version.number + 1:06d}-{uuid4().hex[:8]}"
        )

    @property
    def current_folder(self) -> str:
        """The folder containing exactly the files listed in the manifest."""
        return self.manifest.version.notes["folder"]

    def commit(self, manifest_df: DataFrame) -> DataFrame:
        self.manifest.replace(manifest_df, folder=self.new_folder)
        return self.manifest.read()


def write_files(
    files: DataFrame,
    target_path: Column,
    content_fn: Callable[[FileRecord], bytes] = content_of,
    replace: bool = True,
) -> DataFrame:
    """Write the bytes from ``content_fn`` to ``target_path`` for each row, preserving ``mtime`` if present.

    Existing files are skipped if ``replace`` is false. Returns the rows with their new ``location``,
    plus ``n_bytes`` and ``sha256`` computed by reading each file back.
    """

    def write_and_checksum(file: FileRecord) -> list[tuple]:
        if replace or not file_exists(file["target"]):
            write_file(file["target"], content_fn(file), file.get("mtime"))
        stored_bytes = read_file(file["target"])
        return [
            (
                file["target"],
                len(stored_bytes),
                hashlib.sha256(stored_bytes).hexdigest(),
            )
        ]

    result_schema = {"location": "string", "n_bytes": "bigint", "sha256": "string"}
    passthrough_columns = files.drop("file_bytes", *result_schema).columns
    results_df = flat_map(
        repartition_by_keys(files.withColumn("target", target_path), "target"),
        write_and_checksum,
        result_schema,
        passthrough_columns,
    )
    # Materializing triggers the file writes and prevents later actions from repeating them.
    return materialize(results_df, "receipts")
