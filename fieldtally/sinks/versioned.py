"""Versioned tables with atomic writes on plain Parquet.

Each write goes to a new subfolder (a part). A small commit file listing the table's parts is then
renamed into place. Readers use the latest commit, so they never see a partial write, and a job can read
the table it overwrites. Nothing is ever deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldtally.storage import HadoopPath

PARTS_PER_TIER = 16


@dataclass(frozen=True)
class Version:
    """A committed table version. ``notes`` holds the writer's resume state, committed atomically with the data."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    partitioned: bool = False


class VersionedTable:
    """A snapshot of a table as of the time it was opened, plus any commits made through this instance.

    Writers can set ``partition_by`` to partition each part; readers do not need to specify it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._partition_by = partition_by
        self._commits = HadoopPath(spark, f"{folder}/_commits")
        version_numbers = [
            int(name) for name in self._commits.names() if name.isdigit()
        ]
        self.version = (
            self._load(max(version_numbers)) if version_numbers else Version()
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table at ``version_number``, defaulting to the latest version."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing is committed in {self.folder}.")
        version = self.version if version_number is None else self._load(version_number)
        return self._read_parts(version, version.parts)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self._commit(rows, [], notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows. Every 16th commit also compacts the previous 15 commits, every 256th the previous 255, etc.

        This tiered compaction keeps the part count and write amplification logarithmic in the number of commits.
        """
        version_number, compaction_span = self.version.number + 1, 1
        while version_number % (compaction_span * PARTS_PER_TIER) == 0:
            compaction_span *= PARTS_PER_TIER
        retained_parts = [
            part
            for part in self.version.parts
            if int(part[1:].partition("-")[0]) <= version_number - compaction_span
        ]
        if parts_to_compact := self.version.parts[len(retained_parts) :]:
            rows = rows.unionByName(self._read_parts(self.version, parts_to_compact))
        self._commit(rows, retained_parts, notes)

    def _read_parts(self, version: Version, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.folder}/{part}" for part in parts]
        if not version.partitioned:
            return self.spark.read.schema(schema).parquet(*paths)
        # Spark's partition discovery handles one base path at a time and puts partition columns last.
        return reduce(
            DataFrame.union, map(self.spark.read.schema(schema).parquet, paths)
        ).select(*schema.names)

    def _commit(
        self, rows: DataFrame, retained_parts: list[str], notes: dict[str, Any]
    ) -> None:
        version_number = self.version.number + 1
        part = f"v{version_number:06d}-{uuid4().hex[:8]}"
        rows.write.partitionBy(*self._partition_by).parquet(f"{self.folder}/{part}")
        partitioned = self.version.partitioned or bool(self._partition_by)
        version = Version(
            version_number,
            [*retained_parts, part],
            rows.schema.jsonValue(),
            self.version.notes | notes,
            partitioned,
        )
        self._commits.create(f"{version_number:06d}", json.dumps(asdict(version)))
        self.version = version

    def _load(self, version_number: int) -> Version:
        return Version(**json.loads(self._commits.read(f"{version_number:06d}")))


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Atomically overwrite the table in ``folder`` with ``rows`` and return the committed data."""
    table = VersionedTable(rows.sparkSession, folder)
    table.replace(rows)
    return table.read()


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed version of the table in ``folder``."""
    return VersionedTable(spark, folder).read()
