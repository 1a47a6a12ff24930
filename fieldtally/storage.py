"""Single-file I/O, which Spark's readers and writers do not provide.

Jobs manage their metadata through the Hadoop FileSystem API, as Spark does. Python tasks cannot call Hadoop,
so they use Arrow's file systems (mounted disks, HDFS, S3, GCS). A *location* is a path including its scheme.
"""

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fieldtally.functions.times import EPOCH

TEMP_FILE_PREFIX = ".draft-"

_BUFFER_BYTES = 2**20
_LOCATION_PATTERN = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class HadoopPath:
    """A path, usually a folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def location(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist yet."""
        if not self._fs.exists(self._path):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def make(self) -> None:
        self._fs.mkdirs(self._path)

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if another writer has already created it."""
        temp_path = self._path.suffix(f"/{TEMP_FILE_PREFIX}{uuid4().hex}")
        target_path = self._path.suffix(f"/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another writer has created {target_path.toString()}."
            )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its Arrow file system and the path within it."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups(default="")
    if ".." in path.split("/"):
        raise ValueError(f"A folder or file name leads out of its area: {location}")
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + path


def file_exists(location: str) -> bool:
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).is_file


def read_file(location: str) -> bytes:
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(location: str, mtime: datetime | None = None) -> Iterator[pa.NativeFile]:
    """Yield an output stream that atomically creates or overwrites the file, so task retries are safe.

    ``mtime`` (UTC) is applied only on local file systems.
    """
    filesystem, path = resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/{TEMP_FILE_PREFIX}{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    if mtime is not None and isinstance(filesystem, fs.LocalFileSystem):
        mtime_ns = (mtime - EPOCH) // timedelta(microseconds=1) * 1000
        os.utime(temp_path, ns=(mtime_ns, mtime_ns))
    filesystem.move(temp_path, path)


def write_file(location: str, content: bytes, mtime: datetime | None = None) -> None:
    with new_file(location, mtime) as stream:
        stream.write(content)
