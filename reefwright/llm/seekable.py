"""The seekable token file format: independent zstandard frames, a document table and a trailing seek table.

::

    frame ...        the documents' concatenated token ids, little-endian, split into frames of equal size
    document table   skippable frame: bytes per id, then DOCUMENT_DTYPE records, then their checksum
    seek table       skippable frame: a FRAME_DTYPE record for each frame above, then the footer

The seek table follows the public Zstandard Seekable Format, and any zstandard tool decompresses the
file to the raw token ids.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from reefwright.llm.batches import Ragged, lengths_to_offsets
from reefwright.llm.pretokens import TOKEN_ID_DTYPE

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FRAME_DTYPE = np.dtype(
    [("packed_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)

# Magic numbers of the two skippable frames and the footer, followed by the footer's checksum flag.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _FOOTER, _CHECKSUM = "<II", "<IBI", "<I"


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class TokenFileWriter:
    """Streams documents to a token file, buffering less than one frame of token ids."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, frame_tokens: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._frames: list[tuple[int, int, int]] = []
        self._documents, self._pending = bytearray(), b""

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> None:
        """Append a batch of documents."""
        records = np.empty(len(token_ids), DOCUMENT_DTYPE)
        records["doc_id"], records["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        records["n_tokens"] = token_ids.lengths
        self._documents += records.tobytes()
        data = self._pending + token_ids.values.astype(f"<u{self._id_bytes}").tobytes()
        aligned_size = len(data) - len(data) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_ids(data[start : start + self._frame_bytes])
        self._pending = data[aligned_size:]

    def finish(self) -> None:
        """Flush the last frame, then write the document table and the seek table."""
        if self._pending:
            self._write_ids(self._pending)
        doc_table = bytes([self._id_bytes]) + self._documents
        self._write_frame(
            _build_skippable_frame(
                _DOCUMENTS_MAGIC,
                doc_table + struct.pack(_CHECKSUM, _checksum(doc_table)),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, FRAME_DTYPE).tobytes() + footer,
            )
        )

    def _write_ids(self, uncompressed: bytes) -> None:
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)

    def _write_frame(self, compressed: bytes, uncompressed: bytes) -> None:
        self._stream.write(compressed)
        self._frames.append(
            (len(compressed), len(uncompressed), _checksum(uncompressed))
        )


class TokenFileReader:
    """Loads the seek table and document table up front, then reads only the frames of the requested documents."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._frame_places = lengths_to_offsets(self._frames["packed_bytes"])
        doc_table = self._packed(len(self._frames) - 1)[struct.calcsize(_HEADER) :]
        if doc_table[-4:] != struct.pack(_CHECKSUM, _checksum(doc_table[:-4])):
            raise CorruptTokenFileError("the document table fails its checksum")
        self._id_bytes = doc_table[0]
        self.documents = np.frombuffer(doc_table[1:-4], DOCUMENT_DTYPE)
        self._frame_starts = lengths_to_offsets(
            self._frames["plain_bytes"][:-1] // self._id_bytes
        )
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, stop: int) -> Ragged:
        """Return the token ids of the documents whose index in the file is in ``[start, stop)``."""
        offsets = self.starts[start : stop + 1]
        first_frame = self._frame_starts.searchsorted(offsets[0], "right") - 1
        frames = range(first_frame, self._frame_starts.searchsorted(offsets[-1]))
        ids = np.frombuffer(b"".join(map(self._plain, frames)), f"<u{self._id_bytes}")
        return Ragged(
            ids.astype(TOKEN_ID_DTYPE), offsets - self._frame_starts[frames.start]
        ).part(0, stop - start)

    def _read_seek_table(self) -> np.ndarray:
        footer_bytes = struct.calcsize(_FOOTER)
        footer_offset = self._file.size() - footer_bytes
        footer = (
            self._file.read_at(footer_bytes, footer_offset)
            if footer_offset > 0
            else bytes(footer_bytes)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_bytes = n_frames * FRAME_DTYPE.itemsize
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not 0 < table_bytes <= footer_offset:
            raise CorruptTokenFileError("the file does not end in a seek table")
        frames = np.frombuffer(
            self._file.read_at(table_bytes, footer_offset - table_bytes), FRAME_DTYPE
        )
        if (
            frames["packed_bytes"].sum() + struct.calcsize(_HEADER) + table_bytes
            != footer_offset
        ):
            raise CorruptTokenFileError("the seek table does not add up to the file")
        return frames

    def _packed(self, frame: int) -> bytes:
        return self._file.read_at(
            int(self._frames["packed_bytes"][frame]), int(self._frame_places[frame])
        )

    def _plain(self, frame: int) -> bytes:
        try:
            uncompressed = self._decompressor.decompress(self._packed(frame))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame} cannot be decompressed"
            ) from error
        if (len(uncompressed), _checksum(uncompressed)) != self._frames[
            ["plain_bytes", "checksum"]
        ][frame].item():
            raise CorruptTokenFileError(f"frame {frame} fails its checksum")
        return uncompressed
