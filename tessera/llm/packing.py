"""Packing documents into as few token sequences of fixed capacity as possible.

Documents are packed group by group with best-fit decreasing, so groups run side by
side. What lies in unfilled sequences is dealt anew among groups and packed again, until
the whole meets its lower bound from dual feasible functions, which certifies that no
packing has fewer sequences, or a round no longer saves one.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import ENCODE_BYTES, slices
from tessera.llm.scratch import documents, kept
from tessera.llm.subwords import encode_texts, with_end

GROUP_PIECES = 100_000
MAX_ROUNDS = 6


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs. ``counts[n]``: how many pieces have length n; the
    last index is the capacity.

    The largest of three bounds: the total length; for each threshold t the dual feasible
    function that raises pieces over capacity - t to a whole sequence and drops those under
    t; and for k = 1..20 the one that rounds (k + 1) * length down to multiples of capacity.
    """
    capacity = len(counts) - 1
    n = np.arange(capacity + 1)
    best = -(-int(counts @ n) // capacity)
    t = np.arange(1, capacity // 2 + 1)
    many, weight = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * n)])
    high = capacity - t
    raised = (many[-1] - many[high + 1]) * capacity + weight[high + 1] - weight[t]
    if len(t):
        best = max(best, int(-(-raised // capacity).max()))
    for k in range(1, 21):
        whole = (k + 1) * n % capacity == 0
        # In units of 1 / (k * capacity) of a sequence.
        value = np.where(whole, k * n, (k + 1) * n // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, and the free room of each sequence."""
    order = np.argsort(-lengths, kind="stable")
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r is set while some sequence has room r: the least fitting room is one shift away.
    rooms = 0
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            which = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, which = capacity, len(free)
            free.append(capacity)
        place[i], offset[i] = which, capacity - room
        left = free[which] = room - n
        by_room[left].append(which)
        rooms |= 1 << left
    return place, offset, np.array(free, np.int64)


def _piece_rows(batches, tokenizer: str, end: int, capacity: int):
    for batch, texts in slices(batches, "text", ENCODE_BYTES):
        ids, at = with_end(*encode_texts(texts, tokenizer), end)
        n = np.diff(at)
        pieces = -(-n // capacity)
        row = np.repeat(np.arange(len(n)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        # Only the first piece of a long document is shorter than the capacity.
        first = (n - (pieces - 1) * capacity)[row]
        start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
        length = np.where(piece == 0, first, capacity)
        raw, lo = memoryview(ids.astype("<u4").view(np.uint8)), at[row] + start
        doc = batch.column(batch.schema.get_field_index("doc_id"))
        yield pa.RecordBatch.from_arrays(
            [doc.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
             pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(lo.tolist(), (lo + length).tolist(), strict=True)], pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """Per document its ids, with ``end`` after them, in pieces of at most ``capacity``:
    ``doc_id, piece, start, length, ids_crc32``. A null text is empty and leaves the end id."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _piece_rows(b, tokenizer, end, capacity),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` from 1 to ``capacity``) a
    ``sequence_id`` and an ``offset`` there, in as few sequences as the rounds find.

    Other columns stay as they are; repeated rows are packed one by one. An empty table
    gives an empty result.
    """
    columns = pieces.columns
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    open_ = pieces.where(F.col("length") < capacity)
    schema = open_.schema.simpleString()[7:-1].replace(":", " ")
    out = f"{schema}, sequence_id long, offset long, room long"

    def packed(rows: DataFrame, round_no: int) -> DataFrame:
        groups = -(-rows.count() // group_pieces) or 1

        def group(key, table):
            length = table.column("length").to_numpy().astype(np.int64)
            place, offset, free = best_fit_decreasing(length, capacity)
            table = table.drop_columns("bin_group")
            for name, values in (("sequence_id", ((round_no << 24 | key[0].as_py()) << 32) + place), ("offset", offset),
                                 ("room", free[place])):
                table = table.append_column(name, pa.array(values))
            return table

        # Rows are dealt by a hash of the whole row and the round, so groups mix anew.
        dealt = rows.withColumn("bin_group", F.pmod(F.xxhash64(F.lit(round_no), *rows.columns), F.lit(groups)))
        return kept(dealt.groupBy("bin_group").applyInArrow(group, out))

    def sequences(rows: DataFrame) -> int:
        return rows.where(F.col("offset") == 0).count()

    state = packed(open_, 0)
    done = [full.select(*columns, "sequence_id", "offset")]
    sizes = state.groupBy("length").count().toArrow()  # at most one row per length
    pieces_of = np.zeros(capacity + 1, np.int64)
    pieces_of[sizes.column("length").to_numpy()] = sizes.column("count").to_numpy()
    least, closed = lower_bound(pieces_of), 0
    for round_no in range(1, MAX_ROUNDS + 1):
        groups = state.select(F.shiftright("sequence_id", 32).alias("g")).distinct().count()
        if groups < 2 or closed + sequences(state) <= least:
            break
        # A group that meets its own bound can still hold one loose sequence that pieces of
        # others would fill, so every sequence with room takes part.
        loose = state.where(F.col("room") > 0)
        again = packed(loose.select(*columns), round_no)
        if sequences(again) >= sequences(loose):
            break
        filled = state.where(F.col("room") == 0)
        closed += sequences(filled)
        done.append(filled.select(*columns, "sequence_id", "offset"))
        state = again
    done.append(state.select(*columns, "sequence_id", "offset"))
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def packed_corpus(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """All documents under the 50,000-byte-pair vocabulary of ``TOKENIZER_DIR`` (end id 0),
    packed into sequences of at most ``capacity`` tokens."""
    return pack_documents(documents(spark, folder), capacity)


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their sequences, see ``token_pieces`` and ``pack``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(kept(token_pieces(docs, tokenizer, 0, capacity)), capacity)
