"""Which hashes may occur in more than one document: two Bloom filters of fixed size.

One filter holds what was seen once, the other what was seen again. Tasks send the bit
positions of their documents' hashes; a position that two documents set goes into the
second filter, and only that one is broadcast. Its size is fixed by ``bits`` and does not
grow with the corpus: a fuller filter lets more through to the exact step after it, and
never hides a hash that two documents share.

With ``detail`` the positions are told apart by so many more bits while they are compared, so
only hashes that are really shared fill the second filter, not those of a large corpus that
meet by chance.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.buffers import mix

_PARTS = 64
_FLUSH = 4_000_000
_unpacked: dict[str, np.ndarray] = {}


def _positions(hashes: np.ndarray, bits: int, probes: int) -> list[np.ndarray]:
    out = []
    for _ in range(probes):
        hashes = mix(hashes + np.uint64(0x632BE59BD9B4E019))
        out.append((hashes >> np.uint64(64 - bits)).astype(np.uint32 if bits <= 32 else np.uint64))
    return out


def _packed(places: np.ndarray) -> bytes:
    """Ascending positions as compressed steps."""
    return zstandard.compress(np.diff(places, prepend=places.dtype.type(0)).tobytes(), 1)


def _places(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.uint32), dtype=np.uint32)


def _packed_wide(places: np.ndarray) -> bytes:
    """Like ``_packed`` for 64-bit positions: first the lowest byte of every step, then the next, since
    the upper ones are nearly all 0."""
    steps = np.diff(places.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _places_wide(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def _runs(found: Iterator[np.ndarray], bits: int, probes: int, parts: int = _PARTS, packed=_packed) -> Iterator[pa.RecordBatch]:
    """Rows (part, positions seen, positions seen again) of one task."""
    def rows(waiting: list[np.ndarray]) -> pa.RecordBatch:
        ranked = np.sort(np.concatenate(waiting))
        again = np.zeros(len(ranked), bool)
        again[1:] = ranked[1:] == ranked[:-1]
        edges = (np.arange(parts + 1, dtype=np.uint64) << np.uint64(bits)) // np.uint64(parts)
        columns = []
        for values in (ranked[~again], np.unique(ranked[again])):
            cut = np.searchsorted(values, edges)
            columns.append(pa.array([packed(values[a:b]) for a, b in zip(cut, cut[1:], strict=False)], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *columns], names=["part", "once", "again"])

    waiting, held = [], 0
    for hashes in found:
        waiting += _positions(hashes, bits, probes)
        held += probes * len(hashes)
        if held >= _FLUSH:
            yield rows(waiting)
            waiting, held = [], 0
    if held:
        yield rows(waiting)


def _merged(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The second filter's bits of each part that this task received."""
    size = (1 << bits) // _PARTS
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, seen, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part not in once:
                once[part], again[part] = np.zeros(size, bool), np.zeros(size, bool)
            at = _places(seen) - np.uint32(part * size)
            again[part][at[once[part][at]]] = True
            once[part][at] = True
            again[part][_places(twice) - np.uint32(part * size)] = True
    for part, bits_ in again.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zstandard.compress(np.packbits(bits_).tobytes(), 1)], pa.binary())],
                                         names=["part", "bits"])


def _merged_wide(batches: Iterator[pa.RecordBatch], bits: int, detail: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Like ``_merged`` for positions with ``detail``, which only the result leaves out."""
    size = (1 << bits) // parts
    once: dict[int, list[np.ndarray]] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, seen, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once.setdefault(part, []).append(_places_wide(seen))
            again.setdefault(part, np.zeros(size, bool))[(_places_wide(twice) >> np.uint64(detail)) - np.uint64(part * size)] = True
            once[part].append(_places_wide(twice))
    for part, bits_ in again.items():
        places = np.sort(np.concatenate(once.pop(part)))
        shared = places[1:][places[1:] == places[:-1]]
        bits_[(shared >> np.uint64(detail)) - np.uint64(part * size)] = True
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([zstandard.compress(np.packbits(bits_).tobytes(), 1)], pa.binary())],
                                         names=["part", "bits"])


class SharedHashes:
    """Tests whether a hash may belong to two documents. Made by ``shared_hashes``."""

    def __init__(self, filter_: Broadcast, bits: int, probes: int):
        self.filter, self.bits, self.probes = filter_, bits, probes
        self.name = uuid.uuid4().hex

    def _table(self) -> np.ndarray:
        if self.name not in _unpacked:  # one filter at a time in each worker
            _unpacked.clear()
            _unpacked[self.name] = np.frombuffer(b"".join(map(zstandard.decompress, self.filter.value)), np.uint8)
        return _unpacked[self.name]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        table = self._table()
        out = np.ones(len(hashes), bool)
        for at in _positions(hashes, self.bits, self.probes):
            out &= (table[at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7))).astype(np.uint8) & 1).astype(bool)
        return out


def shared_hashes(docs: DataFrame, hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
                  bits: int, probes: int, detail: int = 0, parts: int = _PARTS) -> SharedHashes:
    """``hashes`` turns a task's record batches into arrays of 64-bit hashes, in which each
    document has each of its hashes once. ``detail`` needs a single probe; each of the ``parts``
    (a power of 2) is then sorted by one task."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _runs(hashes(batches), bits + detail, probes, parts, _packed_wide if detail else _packed)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merged_wide(batches, bits, detail, parts) if detail else _merged(batches, bits)

    rows = (docs.mapInArrow(runs, "part int, once binary, again binary").repartitionById(parts, F.col("part"))
            .mapInArrow(merged, "part int, bits binary"))
    found = dict(map(tuple, rows.collect()))  # 2 ** bits / 8 bytes at most
    empty = zstandard.compress(bytes((1 << bits) // 8 // parts))
    table = [bytes(found.get(i, empty)) for i in range(parts)]
    return SharedHashes(docs.sparkSession.sparkContext.broadcast(table), bits, probes)
