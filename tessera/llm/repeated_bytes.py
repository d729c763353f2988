"""Removal of byte strings that an earlier document already has.

A string of ``length`` bytes belongs to the least hash among the short grams inside it, so
equal strings meet under one key wherever they stand, and neighbouring strings mostly share
their key and travel as one stretch. Two Bloom filters leave out keys that only one document
has; equal stretches collapse before they are shuffled.

The distinct stretches of a key then meet in one place. There a Burrows-Wheeler transform of
them is searched breadth first: intervals of suffixes are extended backwards by one byte a
step, which yields the common prefixes of neighbouring suffixes by increasing length. The
search stops at ``length``; suffixes not told apart by then share a string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import SpanHasher, Texts, mix, ranges, slices
from tessera.llm.scratch import documents, unused_name
from tessera.llm.seen import SharedHashes, shared_hashes

LENGTH = 50
GRAM = 16
FILTER_BITS = 29
BATCH_BYTES = 1 << 20
COMPACT_BYTES = 48 << 20
PART_DOCS = 8_192
_LAST = np.iinfo(np.int64).max


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one key: the key, the first start, the end (a place in the
    data after the last string's start) and the row."""
    n = len(texts.data)
    gram = min(GRAM, length)
    if n < length:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    at = np.arange(n - gram + 1)
    least = SpanHasher(texts.data)(at, at + gram)
    window, width = length - gram + 1, 1
    while width < window:  # the minimum of a window from two that overlap
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # Strings must not run over the end of their text.
    whole = np.zeros(len(least) + 1, bool)
    size = np.diff(texts.offsets)
    rows = np.flatnonzero(size >= length)
    edge = np.zeros(len(least) + 2, np.int32)
    np.add.at(edge, texts.offsets[rows], 1)
    np.add.at(edge, texts.offsets[rows] + size[rows] - length + 1, -1)
    whole[:-1] = np.cumsum(edge)[:len(least)] > 0
    new = whole[:-1].copy()
    new[1:] &= (least[1:] != least[:-1]) | ~whole[:-2]
    new[texts.offsets[rows]] = True
    start = np.flatnonzero(new)
    stop = whole[:-1] & ~whole[1:]
    stop[start[start > 0] - 1] |= whole[start[start > 0] - 1]
    end = np.flatnonzero(stop) + 1
    return mix(least[start]), start, end, np.searchsorted(texts.offsets, start, "right") - 1


def _order(values: np.ndarray) -> np.ndarray:
    """``argsort`` of whole numbers; small ones are sorted together with their places, which
    takes a third of the time."""
    if len(values) < 1 << 21 and (not len(values) or values.max() < 1 << 42):
        return np.sort(values << 21 | np.arange(len(values))) & ((1 << 21) - 1)
    return np.argsort(values, kind="stable")


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` (small integers) in the order of their first ``length`` or
    more symbols, and for each whether it shares ``length`` symbols with the one before."""
    # A last symbol less than all others ends the text.
    text = np.append(text.astype(np.int64) + 1, 0)
    n = len(text)
    padded = np.concatenate([text + 1, np.zeros(3, np.int64)])
    rank, width = np.zeros(n, np.int64), 4
    for i in range(width):
        rank = rank << 9 | padded[i:n + i]
    while True:
        order = _order(rank)
        ranked = rank[order]
        dense = np.zeros(n, np.int64)
        dense[order] = np.cumsum(np.append(1, ranked[1:] != ranked[:-1]))
        if width > length:
            break
        if width == 8:
            eight = dense
        rank = dense * (n + 1)
        rank[:-width] += dense[width:]
        width *= 2

    before = text[order - 1]  # the transform: the symbol before each suffix
    by_symbol = _order(before)
    back = np.empty(n, np.int64)
    back[by_symbol] = np.arange(n)  # where the suffix one symbol longer stands
    told = np.zeros(n + 1, bool)
    told[0] = told[n] = True
    low, high, begin = np.array([0]), np.array([n]), 0
    if length > 8:  # the sort has already told apart what differs in eight symbols
        told[1:n] = np.diff(eight[order]) != 0
        edges = np.flatnonzero(told)
        low, high, begin = edges[:-1], edges[1:], 8
    for step in range(begin, length):
        at = ranges(low, high - low)
        owner = np.repeat(np.arange(len(low)), high - low)
        longer = back[at]
        place = _order(longer)
        longer, owner, symbol = longer[place], owner[place], before[at[place]]
        new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])))
        low, high = longer[new], np.append(longer[new[1:] - 1], longer[-1]) + 1
        # An interval whose end was told apart earlier leads to nothing new.
        fresh = ~told[high] if step > begin else np.ones(len(high), bool)
        told[high] = True
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    return order[1:], ~told[1:n]


def _stretch_rows(batches, shared: SharedHashes, length: int, parts: int = 0):
    """Stretches whose key several documents may have: each occurrence; or with ``parts`` the
    distinct ones of a slice with their least and greatest document, packed for each part."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch, texts in slices(batches, "text"):
        key, start, end, row = stretches(texts, length)
        found = np.flatnonzero(shared(key))
        key, start, end, row = key[found], start[found], end[found], row[found]
        name = mix(SpanHasher(texts.data)(start, end + length - 1) + key).view(np.int64)
        doc = batch.column(batch.schema.get_field_index("doc")).to_numpy()[row]
        if not parts:
            inside = start - texts.offsets[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name), pa.array(doc), batch.column(batch.schema.get_field_index("text_hash")).take(pa.array(row)),
                 pa.array(inside, pa.int32()), pa.array(end - start, pa.int32())], names=["name", "doc", "text_hash", "start", "starts"])
            continue
        part = ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        one, last = _distinct(name, doc, part)
        raw, size = memoryview(texts.data), (end - start + length - 1).astype(np.int32)
        edges = np.flatnonzero(np.append(True, np.diff(part[one]) != 0)) if len(one) else one
        rows = []
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(one)] if len(one) else [], strict=True):
            own = one[a:b]
            rows.append(pack(b"".join([np.int32(len(own)).tobytes(), size[own].tobytes(), doc[own].tobytes(), last[a:b].tobytes(),
                                       *[raw[x:y] for x, y in zip(start[own].tolist(), (start + size)[own].tolist(), strict=True)]])))
        yield pa.RecordBatch.from_arrays([pa.array(part[one[edges]], pa.int32()), pa.array(rows, pa.binary())], names=["part", "stretches"])


def _distinct(name: np.ndarray, first: np.ndarray, group: np.ndarray, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct names in order of ``group``, each where ``first`` is least, and
    their greatest ``last``."""
    order = np.lexsort([first, name, group])
    if not len(order):
        return order, first[:0]
    edge = np.flatnonzero(np.append(True, np.diff(name[order]) != 0))
    return order[edge], np.maximum.reduceat((first if last is None else last)[order], edge)


def _may_share(pieces: list[bytes], key: np.ndarray, length: int) -> np.ndarray:
    """Which stretches can share a string of ``length`` bytes with another of their key.

    Such a string has the key's gram in it, and on one side of that at least half of its
    other bytes; so the gram and those bytes have to be found twice.
    """
    size = np.array([len(p) for p in pieces], np.int64)
    if not len(size):
        return np.zeros(0, bool)
    offsets = np.concatenate([[0], np.cumsum(size)])
    hashes = SpanHasher(np.frombuffer(b"".join(pieces), np.uint8))
    gram = min(GRAM, length)
    side = (length - gram + 1) // 2
    at = ranges(offsets[:-1], size - gram + 1)
    owner = np.repeat(np.arange(len(size)), size - gram + 1)
    hit = mix(hashes(at, at + gram)) == key[owner]
    at, owner = at[hit], owner[hit]
    # A gram that occurs again inside the stretch says nothing; these all stay.
    may = np.bincount(owner, minlength=len(size)) != 1
    for low, high in ((at - side, at + gram), (at, at + gram + side)):
        fits = (low >= offsets[owner]) & (high <= offsets[owner + 1])
        _, which, uses = np.unique(hashes(low[fits], high[fits]) + key[owner[fits]], return_inverse=True, return_counts=True)
        may[owner[fits][uses[which] > 1]] = True
    if may.any():  # and whatever such a stretch may be compared with
        may |= np.isin(key, np.unique(key[np.bincount(owner, minlength=len(size)) != 1]))
    return may


@dataclass
class _Stretches:
    """Distinct stretches: name, key, first and last document, content."""

    name: np.ndarray
    key: np.ndarray
    first: np.ndarray
    last: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def take(self, at: np.ndarray) -> _Stretches:
        size = np.diff(self.offsets)[at]
        return _Stretches(self.name[at], self.key[at], self.first[at], self.last[at],
                          self.data[ranges(self.offsets[at], size)], np.concatenate([[0], np.cumsum(size)]))


def _received(packed: bytes, length: int) -> _Stretches:
    raw = zstandard.decompress(packed)
    n = int(np.frombuffer(raw, np.int32, 1)[0])
    offsets = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.int32, n, 4), dtype=np.int64)])
    first, last = np.frombuffer(raw, np.int64, 2 * n, 4 + 4 * n).reshape(2, n)
    data = np.frombuffer(raw, np.uint8, offset=4 + 20 * n)
    hashes, gram = SpanHasher(data), min(GRAM, length)
    at = np.arange(len(data) - gram + 1)
    grams = np.append(hashes(at, at + gram), np.zeros(gram, np.uint64))
    # The least gram that lies inside each stretch.
    key = mix(np.minimum.reduceat(grams, np.stack([offsets[:-1], offsets[1:] - gram + 1], 1).ravel())[::2])
    name = mix(hashes(offsets[:-1], offsets[1:]) + key).view(np.int64)
    return _Stretches(name, key, first, last, data, offsets)


def _joined(parts: list[_Stretches]) -> _Stretches:
    """All stretches once each, in order of their keys."""
    size = np.cumsum([0, *[len(p.data) for p in parts]])
    one = _Stretches(*[np.concatenate([getattr(p, f) for p in parts]) for f in ("name", "key", "first", "last", "data")],
                     np.concatenate([[0], *[p.offsets[1:] + s for p, s in zip(parts, size, strict=False)]]))
    at, last = _distinct(one.name, one.first, one.key, one.last)
    one = one.take(at)
    one.last = last
    return one


def _settle(batches, length: int):
    """Settle all stretches of one part, some whole keys at a time."""
    waiting, size = [], 0
    for batch in batches:
        for packed in batch.column(1).to_pylist():
            waiting.append(_received(packed, length))
            size += len(waiting[-1].data)
            if size > COMPACT_BYTES:  # copies of what is already here take no room
                waiting, size = [_joined(waiting)], 0
    if not waiting:
        return
    all_ = _joined(waiting)
    ends = np.append(np.flatnonzero(all_.key[1:] != all_.key[:-1]) + 1, len(all_.key))
    start = 0
    while start < len(all_.key):
        stop = int(ends[min(np.searchsorted(all_.offsets[ends], all_.offsets[start] + BATCH_BYTES), len(ends) - 1)])
        yield _settled(all_.take(np.arange(start, stop)), length)
        start = stop


def _settled(found: _Stretches, length: int) -> pa.RecordBatch:
    """For all stretches of some keys: the first document of each, and which of its strings
    an even earlier document has (a byte 0 or 1 for each)."""
    name, key, first, last = found.name, found.key, found.first, found.last
    _, which, uses = np.unique(key, return_inverse=True, return_counts=True)
    several = np.flatnonzero(uses[which] > 1)
    raw = found.data.tobytes()
    pieces = [raw[a:b] for a, b in zip(found.offsets[several].tolist(), found.offsets[several + 1].tolist(), strict=True)]
    may = _may_share(pieces, key[several], length)
    several, pieces = several[may], [p for p, m in zip(pieces, may.tolist(), strict=True) if m]
    earlier = [b""] * len(name)
    if len(several):
        size = np.array([len(p) for p in pieces])
        at = np.cumsum(size + 1) - size - 1
        text = np.zeros(int(size.sum()) + len(size), np.int64)
        text[ranges(at, size)] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
        suffix, same = common_prefixes(text, length)
        owner = np.repeat(np.arange(len(size)), size + 1)[suffix]
        # Strings that would run over the end of their stretch do not count.
        real = suffix - at[owner] <= size[owner] - length
        doc = np.where(real, first[several][owner], _LAST)
        least = np.minimum.reduceat(doc, edge := np.flatnonzero(~same))
        least = np.repeat(least, np.diff(np.append(edge, len(same))))
        marks = np.zeros(len(text), np.uint8)
        marks[suffix[real & (least < doc)]] = 1
        for i, a, n in zip(several.tolist(), at.tolist(), (size - length + 1).tolist(), strict=True):
            if marks[a:a + n].any():
                earlier[i] = marks[a:a + n].tobytes()
    needed = pa.array((last > first) | np.array([bool(e) for e in earlier], bool))
    return pa.RecordBatch.from_arrays([pa.array(name), pa.array(first), pa.array(earlier, pa.binary())],
                                      names=["name", "first_doc", "earlier"]).filter(needed)


def _spans(batches, length: int):
    """Byte ranges to remove, from each occurrence of a stretch and what is known of it."""
    for batch in batches:
        doc, start, starts, first = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("doc", "start", "starts", "first_doc"))
        earlier = batch.column(batch.schema.get_field_index("earlier"))
        later = doc > first
        row, low, high = [np.flatnonzero(later)], [start[later]], [(start + starts + length - 1)[later]]
        for i in np.flatnonzero(~later).tolist():
            marks = np.frombuffer(earlier[i].as_py(), np.uint8)
            if len(marks):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
                row.append(np.full(len(edges) // 2, i))
                low.append(start[i] + edges[::2])
                high.append(start[i] + edges[1::2] + length - 1)
        at = pa.array(np.concatenate(row))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(np.concatenate(low), pa.int32()), pa.array(np.concatenate(high), pa.int32())],
            names=["doc", "text_hash", "low", "high"])


def _cut(batches, at: int, characters: bool):
    """Remove the ranges in the last column from the text in column ``at``."""
    for batch in batches:
        names = batch.schema.names
        for part, texts in slices(iter([batch.rename_columns([*map(str, range(len(names)))])]), str(at)):
            spans = part.column(len(names) - 1)
            removed, runs, kept = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), []
            for i in range(len(texts)):
                text = texts[i]
                if spans[i].is_valid:
                    pairs = spans[i].values
                    low, high = pairs.field(0).to_numpy(), pairs.field(1).to_numpy()
                    depth = np.zeros(len(text) + 1, np.int64)
                    np.add.at(depth, low, 1)
                    np.add.at(depth, high, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    removed[i] = gone.sum()
                    runs[i] = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                kept.append(text)
            columns = part.columns[:-1]
            if characters:
                columns[at] = pa.array([t.decode(errors="ignore") for t in kept], pa.string())
            else:
                columns[at] = pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(texts.offsets)), pa.array(removed), pa.array(runs)],
                                             names=[*names[:-1], "n_bytes", "n_removed", "n_spans"])


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, filter_bits: int = FILTER_BITS,
                        characters: bool = False) -> DataFrame:
    """``docs`` with ``text`` as binary UTF-8 without each byte that is covered by a string of
    ``length`` bytes which also stands in a document with a smaller ``doc_id``, and with
    ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed runs).

    Strings are compared in the texts as given. A null text is empty and becomes one. A null
    id counts as the highest. With ``characters`` the text stays a string, and what is left of
    a character that was cut goes too. Rows with the same id do not lose bytes to each other. Input
    columns named like the three new ones are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans")
    # A row is found again by its id and its text, as ids may repeat.
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc")
    keyed = docs.select(doc, F.xxhash64("text").alias("text_hash"), "text")

    def keys(batches):
        for _, texts in slices(batches, "text"):
            key, _, _, row = stretches(texts, length)
            _, once = np.unique(mix(key + mix(row.astype(np.uint64))), return_index=True)
            yield key[once]

    shared = shared_hashes(docs.select("text"), keys, filter_bits, probes=1)
    parts = docs.count() // PART_DOCS + 1
    known = (keyed.select("doc", "text").mapInArrow(lambda b: _stretch_rows(b, shared, length, parts), "part int, stretches binary")
             .repartitionById(parts, F.col("part"))
             .mapInArrow(lambda b: _settle(b, length), "name long, first_doc long, earlier binary"))
    places = keyed.mapInArrow(lambda b: _stretch_rows(b, shared, length), "name long, doc long, text_hash long, start int, starts int")
    spans = (places.join(known, "name").select("doc", "text_hash", "start", "starts", "first_doc", "earlier")
             .where((F.col("doc") > F.col("first_doc")) | (F.length("earlier") > 0))
             .mapInArrow(lambda b: _spans(b, length), "doc long, text_hash long, low int, high int")
             .groupBy(F.col("doc").alias("cut_doc"), F.col("text_hash").alias("cut_hash"))
             .agg(F.collect_list(F.struct("low", "high")).alias("cut_spans")))
    joined = (docs.join(spans, (doc == spans.cut_doc) & (F.xxhash64(docs.text) == spans.cut_hash), "left")
              .select(*[docs[c] for c in docs.columns], spans.cut_spans.alias(unused_name("cut_spans", docs.columns))))
    schema = ", ".join(f"`{f.name}` {'binary' if f.name == 'text' and not characters else f.dataType.simpleString()}" for f in docs.schema)
    at = docs.columns.index("text")
    return joined.mapInArrow(lambda b: _cut(b, at, characters), f"{schema}, n_bytes long, n_removed long, n_spans long")


def corpus_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes and runs it loses, and a SHA-256 digest of what stays."""
    kept = drop_repeated_bytes(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
