"""Read downloaded zip archives. The export is the first member in archive order."""

import io
import lzma
import struct
import zipfile
import zlib

from pyspark.sql import DataFrame

from fieldtally.sizing import repartition_by_keys
from fieldtally.sources.files import FileRecord, content_of, flat_map

# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnusableFileError(Exception):
    """Non-retryable error raised when a file's content is invalid."""

    def __init__(self, verdict: str, detail: str) -> None:
        super().__init__(verdict, detail)
        self.verdict = verdict
        self.detail = detail


def read_first_member(content: bytes) -> tuple[str, bytes]:
    """Return the name and decompressed bytes of an archive's first member."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.infolist():
                return member.filename, archive.read(member)
    except ZIP_ERRORS as error:
        raise UnusableFileError("unreadable_archive", str(error)) from error
    raise UnusableFileError("empty_archive", "the archive has no member")


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Try extracting each archive in a file table, adding ``member`` on success or ``verdict`` and ``detail`` on failure."""

    def inspect_archive(archive: FileRecord) -> list[tuple]:
        try:
            return [(read_first_member(content_of(archive))[0], None, None)]
        except UnusableFileError as error:
            return [(None, error.verdict, error.detail)]

    result_schema = {"member": "string", "verdict": "string", "detail": "string"}
    return flat_map(
        repartition_by_keys(archives_df, "file_path"),
        inspect_archive,
        result_schema,
        archives_df.columns,
    )
