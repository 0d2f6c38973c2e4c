"""A file format for token ids: patched frame-of-reference blocks.

Ids are cut into blocks of 1,024. A block stores its smallest id and every id's distance
from it, packed at the number of bits that covers a chosen percentile of the distances.
The high bits of the few larger distances are exceptions, listed after the packed ids.
The end of the file holds an index of block starts and one of documents, so a reader can
fetch any run of ids without unpacking what stands before it.

Layout, little-endian: blocks; block starts (u64 each, one more for the end); document ids
(i64), a byte per document that is 1 if its id is null, and ids per document (u64); then the
trailer: number of ids, of blocks and of documents (u64 each) and ``PFORIDS1``. A block is
its minimum (u32), width (u8), padding (u8), number of exceptions (u16), the packed
distances (64 at a time in ``width`` 64-bit words), exception places (u16) and high bits (u32).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

BLOCK = 1024
#: Ids packed or unpacked at once, which takes many times their own memory.
RUN = 256 * BLOCK
MAGIC = b"PFORIDS1"
_TRAILER = "<QQQ8s"
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("pad", "u1"), ("exceptions", "<u2")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 values below 2**width into ``width`` words each."""
    out = np.zeros((len(values), width), dtype="<u8")
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        out[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), 64), dtype=np.uint64)
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        out[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return out & np.uint64((1 << width) - 1)


def pack_blocks(ids: np.ndarray, percentile: float = 90.0) -> list[bytes]:
    """Encode ids as blocks; the last one is filled up with its smallest id."""
    count = -(-len(ids) // BLOCK)
    if not count:
        return []
    table = np.empty((count, BLOCK), dtype=np.uint64)
    table.reshape(-1)[: len(ids)] = ids
    table.reshape(-1)[len(ids) :] = ids[(count - 1) * BLOCK :].min()
    least = table.min(axis=1)
    table -= least[:, None]
    place = min(BLOCK - 1, int(np.ceil(BLOCK * percentile / 100)))
    typical = np.partition(table, place, axis=1)[:, place]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    blocks: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        part = table[rows]
        high = part >> np.uint64(width)
        where, places = np.nonzero(high)
        packed = _pack((part & np.uint64((1 << width) - 1)).reshape(-1, 64), width).reshape(len(rows), -1)
        cuts = np.searchsorted(where, np.arange(len(rows) + 1))
        places, high = places.astype("<u2"), high[where, places].astype("<u4")
        heads = np.zeros(len(rows), dtype=_HEAD)
        heads["least"], heads["width"], heads["exceptions"] = least[rows], width, np.diff(cuts)
        for i, row in enumerate(rows.tolist()):
            a, b = cuts[i], cuts[i + 1]
            blocks[row] = b"".join((heads[i].tobytes(), packed[i].tobytes(), places[a:b].tobytes(), high[a:b].tobytes()))
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``starts`` (one more for the end) in ``data``."""
    count = len(starts) - 1
    raw = np.frombuffer(data, dtype=np.uint8)
    heads = raw[starts[:-1, None] + np.arange(_HEAD.itemsize)].reshape(-1).view(_HEAD) if count else np.empty(0, _HEAD)
    out = np.empty((count, BLOCK), dtype=np.uint64)
    for width in np.unique(heads["width"]).tolist():
        rows = np.flatnonzero(heads["width"] == width)
        size = BLOCK * width // 8
        body = raw[starts[rows, None] + _HEAD.itemsize + np.arange(size)]
        out[rows] = _unpack(body.reshape(len(rows) * BLOCK // 64, size * 64 // BLOCK).view("<u8"), width).reshape(-1, BLOCK)
    for row in np.flatnonzero(heads["exceptions"]).tolist():
        n, width = int(heads["exceptions"][row]), int(heads["width"][row])
        at = int(starts[row]) + _HEAD.itemsize + BLOCK * width // 8
        places = np.frombuffer(data, "<u2", n, at)
        out[row, places] |= np.frombuffer(data, "<u4", n, at + 2 * n).astype(np.uint64) << np.uint64(width)
    return (out + heads["least"][:, None]).astype("<u4").reshape(-1)


class PackedWriter:
    """Write ids and documents to an open binary stream."""

    def __init__(self, stream) -> None:
        self._stream, self._rest = stream, np.empty(0, dtype=np.uint32)
        self._at, self._starts, self.ids = 0, [], 0
        self.docs: list[int | None] = []
        self._counts: list[np.ndarray] = []

    def add(self, docs: list[int | None], ids: np.ndarray, counts: np.ndarray) -> None:
        self.docs += docs
        self._counts.append(counts)
        self.ids += len(ids)
        ids = np.concatenate((self._rest, ids))
        whole = len(ids) // BLOCK * BLOCK
        self._put(ids[:whole])
        self._rest = ids[whole:]

    def _put(self, ids: np.ndarray) -> None:
        for a in range(0, len(ids), RUN):
            for block in pack_blocks(ids[a : a + RUN]):
                self._starts.append(self._at)
                self._stream.write(block)
                self._at += len(block)

    def finish(self) -> None:
        self._put(self._rest)
        counts = np.concatenate([np.empty(0, np.int64), *self._counts])
        self._stream.write(np.array([*self._starts, self._at], dtype="<u8").tobytes())
        self._stream.write(np.array([d or 0 for d in self.docs], dtype="<i8").tobytes())
        self._stream.write(np.array([d is None for d in self.docs], dtype="u1").tobytes())
        self._stream.write(counts.astype("<u8").tobytes())
        self._stream.write(struct.pack(_TRAILER, self.ids, len(self._starts), len(self.docs), MAGIC))


class PackedReader:
    """Read from an open random-access binary file."""

    def __init__(self, file) -> None:
        self._file = file
        end = file.size()
        self.ids, blocks, docs, magic = struct.unpack(_TRAILER, self._read(end - struct.calcsize(_TRAILER), end))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        at = end - struct.calcsize(_TRAILER) - 17 * docs - 8 * (blocks + 1)
        tail = self._read(at, end)
        self._starts = np.frombuffer(tail, "<u8", blocks + 1).astype(np.int64)
        at = 8 * (blocks + 1)
        nulls = np.frombuffer(tail, "u1", docs, at + 8 * docs)
        ids = np.frombuffer(tail, "<i8", docs, at)
        self.docs = [None if x else d for d, x in zip(ids.tolist(), nulls.tolist(), strict=True)]
        self.counts = np.frombuffer(tail, "<u8", docs, at + 9 * docs).astype(np.int64)

    def _read(self, a: int, b: int) -> bytes:
        self._file.seek(a)
        return self._file.read(b - a)

    def read(self, a: int, b: int) -> np.ndarray:
        """Ids from position ``a`` up to ``b``."""
        first, last = a // BLOCK, -(-b // BLOCK)
        if b <= a:
            return np.empty(0, dtype="<u4")
        starts = self._starts[first : last + 1]
        ids = unpack_blocks(self._read(int(starts[0]), int(starts[-1])), starts - starts[0])
        return ids[a - first * BLOCK : b - first * BLOCK]

    def documents(self, run: int = RUN) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Every document's id, position and ids, unpacking about ``run`` ids at a time."""
        ends = np.cumsum(self.counts)
        i = 0
        while i < len(self.docs):
            begin = int(ends[i] - self.counts[i])
            j = max(i + 1, int(np.searchsorted(ends, begin + run, side="right")))
            ids = self.read(begin, int(ends[j - 1]))
            for k in range(i, j):
                a = int(ends[k] - self.counts[k])
                yield self.docs[k], a, ids[a - begin : int(ends[k]) - begin]
            i = j
