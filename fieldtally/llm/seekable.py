"""Read and write the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table and user-defined metadata are stored in skippable frames, so any Zstandard decoder reads
the file as the concatenated contents of its data frames.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from fieldtally.llm.chunks import lengths_to_offsets

# Magic numbers, struct layouts and checksum flag defined by the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_CHECKSUM_FLAG = 0x80


class DamagedFile(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class FrameWriter:
    """Writes frames to a stream, keeping only their seek table entries in memory."""

    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._put(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata and the seek table. Compressing the metadata also gives it a checksum."""
        self._put(
            _build_skippable_frame(
                _METADATA_MAGIC, self._compressor.compress(metadata)
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._table) // _ENTRY_BYTES, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._table + footer)
        )

    def _put(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Reads frames by index. ``note`` holds the metadata and ``starts`` each frame's decompressed offset."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, size = file, file.seek(0, 2)
        if size < _FOOTER_BYTES:
            raise DamagedFile("The file is too short for a seek table.")
        n_entries, flags, magic = struct.unpack(
            _FOOTER, self._read(size - _FOOTER_BYTES, size)
        )
        table_start = size - _FOOTER_BYTES - n_entries * _ENTRY_BYTES
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC) or table_start < 0:
            raise DamagedFile("The file does not end with a seek table.")
        frame_sizes, content_sizes, checksums = (
            np.frombuffer(self._read(table_start, size - _FOOTER_BYTES), "<u4")
            .reshape(-1, 3)
            .T
        )
        self._offsets = lengths_to_offsets(frame_sizes)
        self._checksums = checksums
        self.starts = lengths_to_offsets(content_sizes)
        if self._offsets[-1] + _HEADER_BYTES != table_start:
            raise DamagedFile("The frames in the seek table do not add up to the file.")
        self._decompressor = zstandard.ZstdDecompressor()
        self.note = self._decompress(n_entries - 1, _HEADER_BYTES)

    def frames(self, indices: Iterable[int]) -> Iterator[bytes]:
        """Yield the contents of the given frames, verifying size and checksum. No other frames are read."""
        for index in indices:
            content = self._decompress(index)
            expected = (
                self.starts[index + 1] - self.starts[index],
                self._checksums[index],
            )
            if (len(content), _checksum(content)) != expected:
                raise DamagedFile(
                    f"Frame {index} does not match its entry in the seek table."
                )
            yield content

    def _decompress(self, index: int, header_bytes: int = 0) -> bytes:
        frame = self._read(
            self._offsets[index] + header_bytes, self._offsets[index + 1]
        )
        # Use streaming decompression because the size in a corrupt frame's header cannot be trusted.
        stream = self._decompressor.decompressobj()
        try:
            content = stream.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFile(f"Frame {index} cannot be read: {error}") from error
        if not stream.eof:
            raise DamagedFile(f"Frame {index} is cut off.")
        return content

    def _read(self, start: int, end: int) -> bytes:
        self._file.seek(start)
        return self._file.read(end - start)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
