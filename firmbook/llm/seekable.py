"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file.
"""

import itertools
import os
import struct
from typing import BinaryIO

import xxhash
import zstandard

# Constants and struct layouts from the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_TABLE_HEADER = "<II"
_TABLE_ENTRY = "<III"
_TABLE_FOOTER = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class BundleWriter:
    """Builds a seekable file in memory.

    A frame is flushed once it reaches ``frame_bytes``. Records are never split across frames.
    """

    def __init__(self, frame_bytes: int, level: int = 3):
        self.compressed = bytearray()
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within that frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the file contents."""
        if self._open_frame:
            self._end_frame()
        footer = struct.pack(
            _TABLE_FOOTER, len(self._entries), _WITH_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self.compressed += (
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self.compressed

    def _end_frame(self) -> None:
        content, self._open_frame = self._open_frame, bytearray()
        frame = self._compressor.compress(content)
        entry = struct.pack(_TABLE_ENTRY, len(frame), len(content), _checksum(content))
        self._entries.append(entry)
        self.compressed += frame


class BundleReader:
    """Loads a file's seek table and reads frames on demand. Raises ValueError on corrupt data."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_TABLE_FOOTER)
        footer_offset = max(file.seek(0, os.SEEK_END) - footer_size, 0)
        footer = self._read(footer_offset, footer_size).rjust(footer_size)
        num_frames, flags, magic = struct.unpack(_TABLE_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC or flags != _WITH_CHECKSUMS:
            raise ValueError("The bundle doesn't end in a seek table with checksums")
        table_size = num_frames * struct.calcsize(_TABLE_ENTRY)
        self._entries = list(
            struct.iter_unpack(
                _TABLE_ENTRY, self._read(footer_offset - table_size, table_size)
            )
        )
        self._starts = list(
            itertools.accumulate((entry[0] for entry in self._entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        compressed = self._read(self._starts[index], compressed_size)
        try:
            content = self._decompressor.decompress(compressed, decompressed_size)
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {index} is damaged") from error
        if _checksum(content) != checksum:
            raise ValueError(f"Frame {index} isn't the one in the seek table")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
