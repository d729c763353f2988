"""Removal of lines that many documents share, such as menus and notices.

A first pass fills two Bloom filters with the lines of all documents. Only lines that the
second filter suspects of repeating are shuffled; they are counted exactly there, and the
lines found in enough documents are removed. Most lines occur once and never leave their
task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import SpanHasher, Texts, is_space, lines, lower_ascii, mix, rows_of, slices
from tessera.llm.scratch import documents, unused_name
from tessera.llm.seen import SharedHashes, shared_hashes

FILTER_BITS = 27


def line_keys(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """The texts with A-Z lowered, each line's start and end in them without white space at
    both ends, and the number of each row's first line."""
    low = Texts(lower_ascii(texts.data), texts.offsets)
    starts, ends, first = lines(texts)
    solid = np.flatnonzero(~is_space(low.data))
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = b > a
    if some.any():
        starts, ends = starts.copy(), ends.copy()
        starts[some], ends[some] = solid[a[some]], solid[b[some] - 1] + 1
    return low, starts, np.where(some, ends, starts), first


def _per_document(texts: Texts, min_length: int) -> tuple:
    """Line keys long enough to count, each once per row: the lowered texts, starts, ends,
    hashes, rows and numbers of these lines."""
    low, starts, ends, first = line_keys(texts)
    points = np.zeros(len(low.data) + 1, np.int64)
    np.cumsum((low.data & 0xC0) != 0x80, out=points[1:])
    number = np.flatnonzero(points[ends] - points[starts] >= max(1, min_length))
    row = rows_of(first)[number]
    starts, ends = starts[number], ends[number]
    hashes = SpanHasher(low.data)(starts, ends)
    _, unique = np.unique(mix(hashes + mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)
    return low, starts[unique], ends[unique], hashes[unique], row[unique]


def _suspects(batches, shared: SharedHashes, min_length: int):
    for batch, texts in slices(batches, "text"):
        low, starts, ends, hashes, row = _per_document(texts, min_length)
        found = np.flatnonzero(shared(hashes))
        raw = memoryview(low.data)
        digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest()
                   for a, b in zip(starts[found].tolist(), ends[found].tolist(), strict=True)]
        at = pa.array(row[found])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), pa.array(digests, pa.binary())], names=["doc_id", "text_hash", "line"])


def _rebuilt(batches, at: int, min_length: int, keep_first: bool):
    """Cut the lines named in the last column out of the text in column ``at``."""
    for batch in batches:
        names = batch.schema.names
        for part, texts in slices(iter([batch.rename_columns([*map(str, range(len(names)))])]), str(at)):
            drop = part.column(len(names) - 1).to_pylist()
            low, starts, ends, first = line_keys(texts)
            raw, kept, count = memoryview(low.data), [], np.zeros(len(texts), np.int64)
            for i, gone in enumerate(drop):
                text = texts[i]
                if gone:
                    own, out, seen = {bytes(x["line"]): x["first"] for x in gone}, [], set()
                    for j, line in zip(range(first[i], first[i + 1]), text.split(b"\n"), strict=True):
                        key = hashlib.blake2b(raw[starts[j]:ends[j]], digest_size=16).digest()
                        if key not in own or keep_first and own[key] and key not in seen:
                            out.append(line)
                        seen.add(key)
                    count[i] = first[i + 1] - first[i] - len(out)
                    text = b"\n".join(out)
                kept.append(text)
            columns = part.columns[:-1]
            columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first)), pa.array(count)], names=[*names[:-1], "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, keep_first: bool = False,
                      filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without lines found in at least ``min_documents`` rows, and two more columns:
    ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without white space at both ends and without regard to the case of
    A-Z; shorter ones than ``min_length`` code points always stay. ``keep_first`` leaves the
    first occurrence, in the document with the smallest id. A null or empty text is one
    empty line, which stays, and becomes an empty text. Each row counts as a document, also
    repeated rows. Input columns named like the two new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # A row is found again by its id and its text, as ids may repeat or be null.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashes(batches):
        for _, texts in slices(batches, "text"):
            yield _per_document(texts, min_length)[3]

    shared = shared_hashes(docs.select("text"), hashes, filter_bits, probes=2)
    suspects = keyed.mapInArrow(lambda b: _suspects(b, shared, min_length), f"doc_id {kind}, text_hash long, line binary")
    repeated = (suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_doc"))
                .where(F.col("n") >= min_documents).select("line", "first_doc"))
    lost = (suspects.join(repeated, "line")
            .groupBy(F.col("doc_id").alias("lost_doc"), F.col("text_hash").alias("lost_hash"))
            .agg(F.collect_set(F.struct("line", F.col("doc_id").eqNullSafe(F.col("first_doc")).alias("first"))).alias("lost_lines")))
    joined = (docs.join(lost, docs.doc_id.eqNullSafe(lost.lost_doc) & (F.xxhash64(docs.text) == lost.lost_hash), "left")
              .select(*[docs[c] for c in docs.columns], lost.lost_lines.alias(unused_name("lost_lines", docs.columns))))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    at = docs.columns.index("text")
    return joined.mapInArrow(lambda b: _rebuilt(b, at, min_length, keep_first), f"{schema}, n_lines long, n_dropped long")


def corpus_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a SHA-256 digest of what stays."""
    kept = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
