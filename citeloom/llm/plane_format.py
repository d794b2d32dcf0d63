"""A compressed file format for token ids that supports random access.

Ids are split into fixed-size blocks. Each block is transposed into byte planes or bit planes,
and each plane is compressed as one zstandard frame. All numbers are little-endian::

    frames       the planes of block 0, least significant first, then those of block 1, ...
    documents    one frame: doc_id (i8), null flag (u1) and token count (i8) of each document
    chunk index  start offset of each frame (u8), then the end offset of the last one
    footer       id count (u8), ids per block (u4), bits per id (u1), bits per plane (u1), magic
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from citeloom.llm.encoding import ID_TYPE

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("anonymous", "?"), ("n_tokens", "<i8")])

_MAGIC = b"IDPLANE1"
_FOOTER_FORMAT = f"<QIBB{len(_MAGIC)}s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_OFFSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class PlaneLayout:
    """Block size and plane width (1 or 8 bits) used to store ids of ``id_bits`` bits."""

    block_ids: int
    id_bits: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
            or self.block_ids < 1
        ):
            raise ValueError(f"{self} is not a valid layout.")

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[bytes]:
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        if self.plane_bits == 1:
            planes = [np.packbits(plane & 1) for plane in planes]
        return [plane.tobytes() for plane in planes]

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        for shift, plane_bytes in zip(self.shifts, planes, strict=True):
            plane = np.frombuffer(plane_bytes, np.uint8)
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=count)
            ids |= plane.astype(ID_TYPE) << shift
        return ids


class PlaneWriter:
    """Streams documents to a file, buffering less than one block of ids."""

    def __init__(self, sink: BinaryIO, layout: PlaneLayout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._offsets = [0]
        self._documents: list[bytes] = []
        self._waiting = np.empty(0, ID_TYPE)
        self.n_ids = self.n_documents = 0

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._documents.append(documents.tobytes())
        self.n_documents += len(documents)
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        block_size = self._layout.block_ids
        while len(ids) >= block_size:
            self._write_frames(self._layout.to_planes(ids[:block_size]))
            ids = ids[block_size:]
        self._waiting = ids

    def finish(self) -> None:
        layout = self._layout
        if len(self._waiting):
            self._write_frames(layout.to_planes(self._waiting))
        self._write_frames([b"".join(self._documents)])
        self._sink.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        footer_fields = self.n_ids, layout.block_ids, layout.id_bits, layout.plane_bits
        self._sink.write(struct.pack(_FOOTER_FORMAT, *footer_fields, _MAGIC))

    def _write_frames(self, payloads: list[bytes]) -> None:
        for frame in map(self._compressor.compress, payloads):
            self._sink.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads ranges of ids from a seekable file, decompressing only the blocks that contain them."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_start = max(source.seek(0, 2) - _FOOTER_BYTES, 0)
        footer = self._bytes(footer_start, footer_start + _FOOTER_BYTES)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        self.n_ids, *layout_fields, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self.layout = PlaneLayout(*layout_fields)
        n_frames = -(-self.n_ids // self.layout.block_ids) * len(self.layout.shifts) + 1
        index = self._bytes(
            footer_start - (n_frames + 1) * _OFFSET_DTYPE.itemsize, footer_start
        )
        self._offsets = np.frombuffer(index, _OFFSET_DTYPE).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self) -> np.ndarray:
        return np.frombuffer(self._frame(len(self._offsets) - 2), DOCUMENT_DTYPE)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, relative to the start of this file."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} ids; {start} to {stop} were asked for."
            )
        block_size = self.layout.block_ids
        blocks = [
            self._block(i) for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate(blocks)[start % block_size :][: stop - start]

    def _block(self, index: int) -> np.ndarray:
        block_size = self.layout.block_ids
        n_planes = len(self.layout.shifts)
        planes = [self._frame(index * n_planes + plane) for plane in range(n_planes)]
        return self.layout.from_planes(
            planes, min(block_size, self.n_ids - index * block_size)
        )

    def _frame(self, index: int) -> bytes:
        return self._decompressor.decompress(
            self._bytes(*self._offsets[index : index + 2])
        )

    def _bytes(self, start: int, stop: int) -> bytes:
        self._source.seek(start)
        return self._source.read(stop - start)
