"""Removal of passages of many words that an earlier place already has.

Short windows of words are hashed only at the positions of a difference cover: numbers
modulo a period whose differences give every remainder. Wherever two equal passages stand in
their texts, some distance from both starts then falls on the cover in both, so they have an
aligned anchor in common, though fewer than a third of all positions are hashed. Anchors
found once are done with. Around every other anchor the match is extended to passages of full
length, which are compared exactly; the earliest place of each keeps its words.

Hashes travel packed, and each only once from every slice of texts, so a passage that a third
of all documents share costs no task more than the others. Nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import SpanHasher, Texts, mix, ranges, rows_of, slices, words
from tessera.llm.scratch import documents

WINDOW = 20
#: Difference covers: a period, and places in it whose differences give every remainder.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
CHUNK_BYTES = 8 << 20
PART_BYTES = 48 << 20
_LAST = np.iinfo(np.int64).max

Places = tuple[np.ndarray, np.ndarray, np.ndarray]


def cover_for(window: int) -> tuple[int, tuple[int, ...], int]:
    """The period, its cover, and how many words an anchor has: as long a period as leaves an
    anchor about half the rest of the window inside it at any offset."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)
    return period, COVERS[period], window - period + 1


def anchors(texts: Texts, window: int) -> Places:
    """Anchors of all texts: their rows, word numbers in the row, and hashes."""
    period, cover, size = cover_for(window)
    row, at, hashes = _windows(texts, size)
    chosen = np.isin(at % period, cover)
    return row[chosen], at[chosen], hashes[chosen]


def _windows(texts: Texts, size: int) -> Places:
    starts, ends, first = words(texts)
    row = rows_of(first)
    at = np.arange(len(starts)) - first[row]
    whole = np.flatnonzero(at + size <= np.diff(first)[row])
    word = SpanHasher(texts.data)(starts, ends)
    return row[whole], at[whole], SpanHasher(word)(whole, whole + size)


def _around(texts: Texts, marks: list, window: int) -> Places:
    """Passages of full length that hold a marked anchor: rows, word numbers and hashes."""
    row, at, hashes = _windows(texts, window)
    period, _, _ = cover_for(window)
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    depth = np.zeros(len(row) + 1, np.int64)
    for i, found in enumerate(marks):
        n = first[i + 1] - first[i]
        if found and n:
            anchor = np.frombuffer(found, np.int32).astype(np.int64)
            np.add.at(depth, first[i] + np.clip(anchor - period + 1, 0, n), 1)
            np.add.at(depth, first[i] + np.clip(anchor + 1, 0, n), -1)
    inside = np.cumsum(depth[:-1]) > 0
    return row[inside], at[inside], hashes[inside]


def _pack(doc: np.ndarray, name: np.ndarray, row: np.ndarray, at: np.ndarray, hashes: np.ndarray | None) -> bytes:
    """Places in order of their rows; ``doc`` and ``name`` tell each row."""
    edge = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    one = row[edge]
    fields = [np.array([len(edge), len(row)], np.int64), doc[one], name[one], np.append(edge, len(row)).astype(np.int32),
              np.diff(at, prepend=0).astype(np.int32), *([] if hashes is None else [hashes])]
    return zstandard.compress(b"".join(f.tobytes() for f in fields), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, ...]:
    """Documents, names, how many places each has, the places and, if any, their hashes."""
    raw = zstandard.decompress(packed)
    rows, n = np.frombuffer(raw, np.int64, 2)
    doc, name = np.frombuffer(raw, np.int64, 2 * rows, 16).reshape(2, rows)
    edge = np.frombuffer(raw, np.int32, rows + 1, 16 + 16 * rows)
    at = 16 + 16 * rows + 4 * (rows + 1)
    return doc, name, np.diff(edge), np.cumsum(np.frombuffer(raw, np.int32, n, at), dtype=np.int64), np.frombuffer(raw, np.uint64, offset=at + 4 * n)


def _ranks(doc: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of rows in the order of the corpus, the same for equal ones, and which rows are
    equal to one before."""
    order = np.lexsort([name, doc])
    new = np.append(True, (np.diff(doc[order]) != 0) | (np.diff(name[order]) != 0))[:len(order)]
    rank, repeats = np.empty(len(doc), np.int64), np.empty(len(doc), bool)
    rank[order], repeats[order] = np.cumsum(new), ~new
    return rank, repeats


def _sent(batches: Iterator[pa.RecordBatch], find: Callable, parts: int, most: int) -> Iterator[pa.RecordBatch]:
    """The places that ``find`` names, packed for each part of the hashes. Of equal hashes in a
    slice the first ``most`` are sent to be compared; what is said of the rest is certain."""
    for batch, texts in slices(batches, "text", CHUNK_BYTES):
        doc, name = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("doc", "text_hash"))
        row, at, hashes = find(batch, texts)
        rank, repeats = _ranks(doc, name)
        if repeats.any():  # what is said of a row holds for all that are equal to it
            row, at, hashes = (x[~repeats[row]] for x in (row, at, hashes))
        order = np.lexsort([rank[row] << 32 | at, hashes])
        new = np.append(True, np.diff(hashes[order]) != 0)[:len(order)]
        nth = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        out: list[tuple[int, bool, bytes]] = []
        certain = np.sort(order[nth >= most])
        if len(certain):
            out.append((int(doc[row[certain[0]]] % parts), True, _pack(doc, name, row[certain], at[certain], None)))
        sent = np.sort(order[nth < most])
        part = ((mix(hashes[sent]) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        sent = sent[np.argsort(part, kind="stable")]
        edges = np.cumsum(np.bincount(part, minlength=parts))
        for i, (a, b) in enumerate(zip([0, *edges.tolist()], edges.tolist(), strict=False)):
            if b > a:
                own = sent[a:b]
                out.append((i, False, _pack(doc, name, row[own], at[own], hashes[own])))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.bool_()), pa.array([x[2] for x in out], pa.binary())],
            names=["part", "certain", "places"])


def _to_groups(doc: np.ndarray, name: np.ndarray, count: np.ndarray, at: np.ndarray, groups: int) -> pa.RecordBatch:
    """Places packed for each group of documents."""
    group = ((mix((doc ^ name).view(np.uint64)) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    row = np.repeat(np.arange(len(doc)), count)
    order = np.argsort(group[row], kind="stable")
    row, at = row[order], at[order]
    edge = np.searchsorted(group[row], np.arange(groups + 1))
    some = np.flatnonzero(np.diff(edge))
    packed = [_pack(doc, name, row[a:b], at[a:b], None) for a, b in zip(edge[some].tolist(), edge[some + 1].tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(packed, pa.binary())], names=["part", "places"])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of each document of one group in one row."""
    held = [_unpack(packed)[:4] for batch in batches for packed in batch.column(1).to_pylist()]
    if not held:
        return
    doc, name, count, at = (np.concatenate(x) for x in zip(*held, strict=True))
    rank, repeats = _ranks(doc, name)
    owner = np.repeat(rank, count)
    at = at[np.argsort(owner, kind="stable")].astype(np.int32)
    one = np.flatnonzero(~repeats)
    one = one[np.argsort(rank[one])]
    bounds = np.cumsum(np.bincount(owner, minlength=len(one) + 1)).tolist()  # ranks begin with 1
    raw = memoryview(at)
    for start in range(0, len(one), 1_000):
        own = one[start:start + 1_000]
        packed = [raw[a:b].tobytes() for a, b in zip(bounds[start:], bounds[start + 1:start + 1 + len(own)], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(name[own]), pa.array(packed, pa.binary())], names=["at_doc", "at_hash", "at_words"])


def _compared(batches: Iterator[pa.RecordBatch], groups: int, most: int) -> Iterator[pa.RecordBatch]:
    """Of the hashes found at several places, all places (``most`` is 2) or all but the first
    (1), packed for each of the ``groups`` of documents."""
    held = []
    for batch in batches:
        for certain, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            doc, name, count, at, hashes = _unpack(packed)
            if certain:
                yield _to_groups(doc, name, count, at, groups)
            else:
                held.append((doc, name, count, at, hashes))
    if not held:
        return
    doc, name, count, at, hashes = (np.concatenate(x) for x in zip(*held, strict=True))
    del held
    owner = np.repeat(np.arange(len(doc)), count)
    order = np.argsort(hashes)
    same = np.append(False, hashes[order[1:]] == hashes[order[:-1]])
    several = order[same | np.append(same[1:], False)]
    place = _ranks(doc, name)[0][owner[several]] << 32 | at[several]
    inner = np.lexsort([place, hashes[several]])
    several, place = several[inner], place[inner]
    edge = np.flatnonzero(np.append(True, np.diff(hashes[several]) != 0)) if len(several) else several
    first = np.repeat(place[edge], np.diff(np.append(edge, len(several))))
    found = np.sort(several if most > 1 else several[place > first])
    yield _to_groups(doc, name, np.bincount(owner[found], minlength=len(doc)), at[found], groups)


def _repeated(texts: DataFrame, find: Callable, parts: int, most: int) -> DataFrame:
    """One row per document with places: all its packed word numbers."""
    return (texts.mapInArrow(lambda b: _sent(b, find, parts, most), "part int, certain boolean, places binary")
            .repartitionById(parts, F.col("part"))
            .mapInArrow(lambda b: _compared(b, parts, most), "part int, places binary")
            .repartitionById(parts, F.col("part"))
            .mapInArrow(_gathered, "at_doc long, at_hash long, at_words binary"))


def _cut(batches: Iterator[pa.RecordBatch], kept_columns: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(iter([batch]), "text"):
            names = part.schema.names[:kept_columns]
            starts, ends, first = words(texts)
            gone = np.zeros(len(starts) + 1, np.int64)
            for i, found in enumerate(part.column(part.schema.get_field_index("at_words")).to_pylist()):
                if found:
                    at = first[i] + np.frombuffer(found, np.int32)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
            stays = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            # Each word with one space after it; a text's last space is left out.
            size = (ends - starts)[stays] + 1
            data = np.full(int(size.sum()), 32, np.uint8)
            to = np.cumsum(size) - size
            data[ranges(to, size - 1)] = texts.data[ranges(starts[stays], size - 1)]
            left = np.searchsorted(stays, first)
            bounds = np.append(to, len(data))[left]
            raw = data.tobytes()
            columns = part.columns[:kept_columns]
            columns[names.index("text")] = pa.array(
                [raw[a:max(a, b - 1)] for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)], pa.binary()).cast(pa.string())
            n = np.diff(first)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(n - np.diff(left))], names=[*names, "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without the words of every passage of ``window`` words that also starts earlier:
    in a document with a smaller ``doc_id``, or before in the same one.

    Words are runs without white space (space, tab to carriage return), compared as they are,
    in the texts as given. ``text`` becomes the words that stay, joined by single spaces;
    ``n_words`` (before) and ``n_removed`` are new, and replace input columns of these names.
    A null text has no words and becomes an empty one. A null id counts as the highest. Texts
    with the same id stand in a fixed order; rows equal in id and text count as one document
    and lose the same words.
    """
    docs = docs.drop("n_words", "n_removed")
    # Columns go by their places, so that no name of the input can clash with those made here.
    names = ["text" if c == "text" else f"_{i}" for i, c in enumerate(docs.columns)]
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema, strict=True))
    doc = F.coalesce(F.col(names[docs.columns.index("doc_id")]).cast("long"), F.lit(int(_LAST)))
    keyed = docs.toDF(*names).select("*", doc.alias("doc"), F.xxhash64("text").alias("text_hash"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1

    def anchored(batch, texts):
        return anchors(texts, window)

    def extended(batch, texts):
        return _around(texts, batch.column(batch.schema.get_field_index("at_words")).to_pylist(), window)

    def with_places(places: DataFrame, how: str) -> DataFrame:
        return keyed.join(places, (keyed.doc == places.at_doc) & (keyed.text_hash == places.at_hash), how)

    shared = _repeated(keyed.select("doc", "text_hash", "text"), anchored, parts, 2)
    later = _repeated(with_places(shared, "inner"), extended, parts, 1)
    cut = with_places(later, "left").mapInArrow(lambda b: _cut(b, len(names), window), f"{schema}, n_words long, n_removed long")
    return cut.toDF(*docs.columns, "n_words", "n_removed")


def corpus_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words it has and loses, and a SHA-256 digest of what stays."""
    kept = drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
