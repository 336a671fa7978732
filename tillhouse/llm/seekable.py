"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the whole file. It stores each frame's
compressed size, decompressed size and checksum (the low 32 bits of XXH64), for per-frame random access and validation.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# The format's magic numbers, and the flag indicating that the seek table includes checksums.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(Exception):
    """Raised when the seek table is missing or invalid, or a frame fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


class FrameWriter:
    """Writes frames to a stream, followed by a metadata frame and the seek table."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, data: bytes) -> None:
        """Compress `data` and append it as an independent frame."""
        self._append(self._compressor.compress(data), data)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata and seek table. `metadata` describes the frames; full-file decompression skips it."""
        self._append(
            _build_skippable_frame(
                _METADATA_MAGIC, xxhash.xxh64_digest(metadata) + metadata
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _append(self, frame: bytes, data: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(data), _checksum(data))


class FrameReader:
    """Reads individual frames from a file written by `FrameWriter`. `sizes` holds their decompressed sizes."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        table_offset = footer_offset - n_frames * _ENTRY.size
        table = (
            np.frombuffer(self._read(table_offset, n_frames * _ENTRY.size), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._bounds = [0, *np.cumsum(table[:, 0]).tolist()]
        if self._bounds[-1] != table_offset - _SKIPPABLE_HEADER.size:
            raise CorruptFileError("the seek table does not add up to the file")
        self.sizes = table[:-1, 1]
        self._checksums = table[:-1, 2]

        payload = self._compressed(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        digest, self.note = payload[:8], payload[8:]
        if digest != xxhash.xxh64_digest(self.note):
            raise CorruptFileError("the note does not match its checksum")

    def frame(self, index: int) -> bytes:
        """Read, decompress and validate the frame at `index`."""
        try:
            data = self._decompressor.decompress(self._compressed(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if len(data) != self.sizes[index] or _checksum(data) != self._checksums[index]:
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return data

    def _compressed(self, index: int) -> bytes:
        return self._read(
            self._bounds[index], self._bounds[index + 1] - self._bounds[index]
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(length)
