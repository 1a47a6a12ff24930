"""Split WARC files (ISO 28500), uncompressed or with one gzip member per record, into hashed records."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr

from fieldtally.sizing import repartition_by_keys
from fieldtally.sources.files import FileRecord, flat_map
from fieldtally.storage import HadoopPath, open_file

_RECORD_COLUMN_TYPES = {
    "offset": "bigint",
    "length": "bigint",
    "digest": "binary",
    "readable": "boolean",
    "record_id": "string",
    "target_uri": "string",
}

# Magic bytes of a gzip member and a WARC record, and the terminator of a record's header and content block.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"^([\w-]+):[ \t]*(.*?)[ \t\r]*$", re.MULTILINE)

_READ_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**16
_BUFFER_BYTES = 2**22


def list_warc_files(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return ``replica``, ``file_path`` (relative to the replica root) and ``location`` of each non-empty WARC file."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )

    def list_replica_files(replica: str, directory: str) -> DataFrame:
        file_path = substr(
            "path", lit(len(HadoopPath(spark, directory).location.rstrip("/")) + 2)
        )
        return (
            reader.load(directory)
            .select(lit(replica), file_path, "path")
            .toDF("replica", "file_path", "location")
        )

    return reduce(
        DataFrame.union, (list_replica_files(*replica) for replica in replicas.items())
    )


def hash_records(files: DataFrame) -> DataFrame:
    """Return one row per record in each file, with the SHA-256 ``digest`` of its bytes as stored.

    A corrupt byte range produces a row with ``readable`` set to false that extends to the next valid record,
    so the rows cover every byte of a file. Each file is streamed by a single task.
    """
    return flat_map(
        repartition_by_keys(files, "location"),
        _hash_file,
        _RECORD_COLUMN_TYPES,
        ["replica", "file_path"],
    )


def _hash_file(listed: FileRecord) -> Iterator[tuple]:
    compressed = listed["location"].endswith(".gz")
    with io.BufferedReader(open_file(listed["location"]), _BUFFER_BYTES) as file:
        offset, size = 0, file.seek(0, io.SEEK_END)
        while offset < size:
            fields = _read_record(file, offset, size, compressed)
            end = (
                file.tell()
                if fields
                else _find_next_record(file, offset + 1, size, compressed)
            )
            identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
            yield offset, end - offset, _hash_byte_range(file, offset, end), bool(
                fields
            ), *identifiers
            offset = end


def _read_record(
    file: BinaryIO, offset: int, size: int, compressed: bool
) -> dict[str, str]:
    """Return the header fields of the record at ``offset`` and seek past it, or return ``{}`` if it is invalid."""
    file.seek(offset)
    head, n_bytes = (
        _inflate_member(file)
        if compressed
        else (file.read(_MAX_HEADER_BYTES), size - offset)
    )
    header, blank_line, _ = head.partition(_BLANK_LINE)
    fields = {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace")
        )
    }
    content_length = fields.get("content-length", "")
    if not (
        header.startswith(_WARC_MAGIC)
        and blank_line
        and re.fullmatch("[0-9]{1,18}", content_length)
    ):
        return {}
    block_end = len(header) + len(_BLANK_LINE) + int(content_length)
    if block_end + len(_BLANK_LINE) > n_bytes:
        return {}
    if compressed:
        return fields
    file.seek(offset + block_end)
    return fields if file.read(len(_BLANK_LINE)) == _BLANK_LINE else {}


def _inflate_member(file: BinaryIO) -> tuple[bytes, int]:
    """Return a gzip member's leading bytes and decompressed size, or ``(b"", 0)`` if it is truncated or corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    head = b""
    n_bytes = 0
    while not decompressor.eof:
        compressed_bytes = decompressor.unconsumed_tail or file.read(_READ_CHUNK_BYTES)
        try:
            decompressed_bytes = decompressor.decompress(
                compressed_bytes, _BUFFER_BYTES
            )
        except zlib.error:
            return b"", 0
        if not compressed_bytes and not decompressed_bytes:
            return b"", 0
        head += decompressed_bytes[: _MAX_HEADER_BYTES - len(head)]
        n_bytes += len(decompressed_bytes)
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return head, n_bytes


def _find_next_record(file: BinaryIO, start: int, size: int, compressed: bool) -> int:
    """Return the offset of the first valid record at or after ``start``, or the file size if there is none."""
    magic = _GZIP_MAGIC if compressed else _WARC_MAGIC
    for offset in range(start, size, _READ_CHUNK_BYTES):
        file.seek(offset)
        for match in re.finditer(
            re.escape(magic), file.read(_READ_CHUNK_BYTES + len(magic) - 1)
        ):
            if _read_record(file, offset + match.start(), size, compressed):
                return offset + match.start()
    return size


def _hash_byte_range(file: BinaryIO, start: int, end: int) -> bytes:
    """Hash a byte range with the RFC 6962 leaf prefix (0x00) so it cannot collide with an internal Merkle node."""
    digest = hashlib.sha256(b"\x00")
    file.seek(start)
    for offset in range(start, end, _BUFFER_BYTES):
        digest.update(file.read(min(_BUFFER_BYTES, end - offset)))
    return digest.digest()
