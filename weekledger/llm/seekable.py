"""Read and write token files in the Zstandard seekable format.

A file contains one independent frame of token ids per document, then a skippable frame with the document
catalogue, then the seek table with each frame's sizes and checksum. Any zstd tool can decompress it
to a plain stream of little-endian token ids.
"""

from __future__ import annotations

import json
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from weekledger.llm.arrays import lengths_to_offsets

# Magic numbers and struct formats for skippable frames and the seek table.
_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a stream, using ``id_bytes`` bytes per token id. Call :meth:`finish` to finalize the file."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document catalogue and the seek table."""
        catalogue = json.dumps(
            {"id_bytes": self._id_bytes, "doc_ids": self.doc_ids}
        ).encode()
        compressed_catalogue = zstandard.ZstdCompressor(write_checksum=True).compress(
            catalogue
        )
        self._write(_build_skippable_frame(_CATALOGUE_MAGIC, compressed_catalogue), b"")
        footer = struct.pack(
            _FOOTER_FORMAT, len(self.doc_ids) + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )


class TokenFileReader:
    """Random-access reader for a token file. ``starts`` holds the token offset of each document in ``doc_ids``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._tail(struct.calcsize(_FOOTER_FORMAT))
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptTokenFileError("the file does not end with a seek table")
        seek_table = self._tail(
            n_frames * struct.calcsize(_ENTRY_FORMAT) + struct.calcsize(_FOOTER_FORMAT)
        )
        compressed_sizes, self._sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4", 3 * n_frames).reshape(n_frames, 3).T
        )
        self._positions = lengths_to_offsets(compressed_sizes).tolist()
        catalogue = json.loads(
            self._decompress(
                n_frames - 1, skip=struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
            )
        )
        self._id_type = np.dtype(f"<u{catalogue['id_bytes']}")
        self.doc_ids: list[int | None] = catalogue["doc_ids"]
        self.starts: np.ndarray = (
            lengths_to_offsets(self._sizes[:-1]) // self._id_type.itemsize
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index`` in ``doc_ids``, without reading other frames."""
        content = self._decompress(frame_index)
        if (
            len(content) != self._sizes[frame_index]
            or _checksum(content) != self._checksums[frame_index]
        ):
            raise CorruptTokenFileError(
                f"frame {frame_index} does not match its checksum"
            )
        return np.frombuffer(content, self._id_type)

    def _tail(self, size: int) -> bytes:
        file_size = self._stream.seek(0, 2)
        if file_size < size:
            raise CorruptTokenFileError("the file is too short for its seek table")
        self._stream.seek(file_size - size)
        return self._stream.read(size)

    def _decompress(self, frame_index: int, skip: int = 0) -> bytes:
        start = self._stream.seek(self._positions[frame_index] + skip)
        try:
            return self._decompressor.decompress(
                self._stream.read(self._positions[frame_index + 1] - start)
            )
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
