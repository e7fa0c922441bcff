"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard decoder can read the file sequentially.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<II4x"
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``; a record never spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame, self._entries = bytearray(), []
        self.size = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if self._frame and len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame = bytearray()
        self.size += len(compressed)


class SeekableReader:
    """Reads individual frames using the file's seek table. Raises ``ValueError`` if the file is corrupt."""

    def __init__(self, stream: BinaryIO, name: str) -> None:
        self._stream = stream
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        header_size = struct.calcsize(_FRAME_HEADER)
        footer_size = struct.calcsize(_FOOTER)
        footer_start = stream.seek(0, 2) - footer_size
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(footer_start, footer_size)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(f"{name} does not end in a seek table")

        entry_format = _ENTRY_WITH_CHECKSUM if descriptor & _HAS_CHECKSUMS else _ENTRY
        table_size = n_frames * struct.calcsize(entry_format)
        frame_sizes = struct.iter_unpack(
            entry_format, self._read(footer_start - table_size, table_size)
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in frame_sizes),
        ]
        if self._starts[-1] != footer_start - table_size - header_size:
            raise ValueError(f"the seek table of {name} does not match its length")

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at the zero-based ``index``."""
        start, end = self._starts[index : index + 2]
        try:
            return self._decompressor.decompress(self._read(start, end - start))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} of {self._name} is damaged") from error

    def _read(self, start: int, length: int) -> bytes:
        if start < 0:
            raise ValueError(f"{self._name} is cut off")
        self._stream.seek(start)
        return self._stream.read(length)
