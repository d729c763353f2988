"""Work on the raw bytes of Arrow text columns, one bounded slice at a time.

Tasks see a slice of documents as one byte array with offsets. Words, chunks and
hashes are found by NumPy over the whole slice, so Python runs per distinct word or
per document, never per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: For encoders, which look each distinct chunk of a slice up once.
ENCODE_BYTES = 3 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


@dataclass
class Texts:
    """The texts of some rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``i`` in UTF-8."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def texts_of(column: pa.Array) -> Texts:
    """The column's texts; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows whose texts take about ``size`` bytes
    (a longer text makes a slice of its own)."""
    for batch in batches:
        texts = texts_of(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < len(texts):
            stop = int(np.searchsorted(texts.offsets, texts.offsets[at] + size, "right")) - 1
            stop = min(max(stop, at + 1), len(texts))
            lo, hi = texts.offsets[at], texts.offsets[stop]
            yield batch.slice(at, stop - at), Texts(texts.data[lo:hi], texts.offsets[at:stop + 1] - lo)
            at = stop


def is_space(data: np.ndarray) -> np.ndarray:
    """True at the bytes 0x20 and 0x09-0x0D."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def words(texts: Texts, part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of non-space bytes (or of bytes where ``part`` is true): their starts, their
    ends, and for each row the number of its first word (one entry more than rows)."""
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = ~is_space(texts.data) if part is None else part
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = texts.offsets[1:-1]
    first[cuts] |= inside[cuts]
    last = inside[:-1] & ~inside[1:]
    inner = cuts[cuts > 0] - 1
    last[inner] |= inside[inner]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts between newlines: their starts, their ends, and for each row the number of
    its first line. An empty text is one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    at = np.searchsorted(breaks, texts.offsets)
    starts = np.insert(breaks + 1, at[:-1], texts.offsets[:-1])
    ends = np.insert(breaks, at[1:], texts.offsets[1:])
    return starts, ends, at + np.arange(len(texts.offsets))


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, from the number of each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 8 * SLICE_BYTES:
            _powers[name] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of one byte array, after one pass over it."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _table("up", _BASE, n), out=self.sums[1:])
        self.down = _table("down", _INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def binary_spans(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between neighbouring ``bounds``, without copying."""
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def pieces_of(column: pa.Array) -> list[bytes]:
    """The values of a binary column without nulls (faster than ``to_pylist``)."""
    texts = texts_of(column)
    raw, at = texts.data.tobytes(), texts.offsets.tolist()
    return [raw[a:b] for a, b in zip(at, at[1:], strict=False)]


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Each byte times 256 plus the next one."""
    return data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class ChunkStore:
    """Encodings of chunks of text, kept between slices and tasks of one worker.

    ``encode`` gets the chunks not yet known and returns one array of ids for each.
    The store is emptied when it holds more than ``most`` chunks, which bounds its
    memory and costs only time.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[np.ndarray]], dtype=np.uint16, most: int = 700_000):
        self.encode, self.dtype, self.most = encode, dtype, most
        self._reset()

    def _reset(self) -> None:
        self.slot: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, self.dtype)
        self.starts = np.zeros(1 << 14, np.int64)
        self.n = self.used = 0

    def _add(self, chunks: list[bytes]) -> None:
        encoded = self.encode(chunks)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        while self.used + int(lengths.sum()) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.n + len(chunks) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        total = int(lengths.sum())
        if total:
            self.ids[self.used:self.used + total] = np.concatenate(encoded)
        self.starts[self.n + 1:self.n + 1 + len(chunks)] = self.used + np.cumsum(lengths)
        self.slot.update(zip(chunks, range(self.n, self.n + len(chunks)), strict=True))
        self.n, self.used = self.n + len(chunks), self.used + total

    def slots(self, chunks: list[bytes]) -> np.ndarray:
        """The place in the store of each of these distinct chunks."""
        if self.n + len(chunks) > self.most:
            self._reset()
        found = list(map(self.slot.get, chunks))
        if None in found:
            self._add([c for c, at in zip(chunks, found, strict=True) if at is None])
            found = list(map(self.slot.__getitem__, chunks))
        return np.array(found, np.int64)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks of ``data`` between ``bounds``, and where each chunk's begin
        (one entry more than chunks)."""
        coded = binary_spans(data, bounds).dictionary_encode()
        slot = self.slots(pieces_of(coded.dictionary))
        width = self.ids.itemsize
        known = binary_spans(self.ids[:self.used].view(np.uint8), self.starts[:self.n + 1] * width)
        taken = known.take(pa.array(slot)).take(coded.indices)
        _, at, ids = taken.buffers()
        at = np.frombuffer(at, np.int32)[:len(taken) + 1].astype(np.int64)
        ids = np.frombuffer(ids, np.uint8)[:at[-1]] if ids is not None else np.zeros(0, np.uint8)
        return ids.view(self.ids.dtype), at // width
