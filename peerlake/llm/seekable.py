"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard decoder can read the file as one stream.
"""

import struct
from typing import NamedTuple

import pyarrow as pa
import zstandard

# Magic numbers and little-endian struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_CHECKSUM_FLAG = 0x80


class Frame(NamedTuple):
    """Byte offset and compressed size of a frame within the file."""

    offset: int
    size: int


class FrameWriter:
    """Groups whole records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._content, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        if len(self._content) + len(record) > self._frame_bytes:
            self._end_frame()
        self._content += record
        return len(self._entries), len(self._content) - len(record)

    def finish(self) -> None:
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._content:
            size = self._stream.write(self._compressor.compress(self._content))
            self._entries.append(struct.pack(_ENTRY, size, len(self._content)))
            self._content.clear()


def read_seek_table(file: pa.NativeFile) -> list[Frame]:
    footer_size = struct.calcsize(_FOOTER)
    footer_offset = file.size() - footer_size
    footer = (
        file.read_at(footer_size, footer_offset)
        if footer_offset >= 0
        else bytes(footer_size)
    )
    num_frames, flags, magic = struct.unpack(_FOOTER, footer)
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    entry_size = struct.calcsize(_ENTRY) + (4 if flags & _CHECKSUM_FLAG else 0)
    seek_table = file.read_at(
        num_frames * entry_size, footer_offset - num_frames * entry_size
    )
    frames, offset = [], 0
    for index in range(num_frames):
        size, _ = struct.unpack_from(_ENTRY, seek_table, index * entry_size)
        frames.append(Frame(offset, size))
        offset += size
    return frames


def read_frame(file: pa.NativeFile, frame: Frame) -> bytes:
    """Read and decompress one frame, verifying its checksum."""
    return zstandard.decompress(file.read_at(frame.size, frame.offset))
