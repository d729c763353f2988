"""Documents linked by the Jaccard similarity of their word n-grams.

All n-grams have one global order (that of their hashes), which is cut into fragments:
vertical partitions. A document's set falls into a segment for each fragment. Two sets
that are similar enough differ in few n-grams, so with more fragments than differences at
least one segment is the same in both. Sets with such a segment in common form clusters; inside
a cluster the overlap of each pair is counted fragment by fragment and summed, which gives
the exact similarity. Only a tree of the links found leaves a task, never all pairs.

How many fragments there are depends on the size of the sets. A set takes part in the
classes of all sizes that it can be linked with from above.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.buffers import SpanHasher, Texts, lower_ascii, mix, slices, words
from tessera.llm.scratch import documents, kept, staged, unused_name
from tessera.llm.seen import SharedHashes, shared_hashes
from tessera.operators.graph import connected_components

#: The filter of shared keys has 2 ** bits places: the least, and the most that a worker holds.
FILTER_BITS, MOST_FILTER_BITS = 28, 30
#: Keys are compared with so many bits more, and so many of them (about) by one task.
KEY_DETAIL, TASK_KEYS = 10, 8_000_000
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 1_500
FRAGMENT = 2_048
_SALTS = 8


@dataclass(frozen=True)
class Measure:
    """N-grams of ``words`` words; two sets link at ``percent`` of their union in common."""

    words: int = 5
    percent: int = 80


@functools.cache
def size_classes(percent: int) -> tuple[list[int], list[int], list[int]]:
    """For each class of set sizes: its least size, its number of fragments, and how many
    n-grams a linked pair whose smaller set is in the class can differ in."""
    low, fragments, differ = [1], [], []
    while low[-1] < 1 << 40:
        low.append(low[-1] * 3 // 2 + 1)
        most = (low[-1] - 1) * (100 - percent) // percent
        differ.append(most)
        # More than needed, so that a linked pair has many equal segments and each set can
        # do without some.
        fragments.append(most + 1 + -(-most // 2))
    return low, fragments, differ


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Per row its distinct n-gram hashes in ascending order. A row with fewer than ``size``
    words has its whole sequence as one; a row without words has none."""
    low = Texts(lower_ascii(texts.data), texts.offsets)
    starts, ends, first = words(low)
    word = SpanHasher(low.data)(starts, ends)
    n = len(word) - size + 1
    gram = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        gram = mix(gram * np.uint64(3) + word[i:n + i])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(gram[a:b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            whole = np.uint64(b - a)
            for h in word[a:b]:
                whole = mix(np.array([whole]) * np.uint64(5) + h)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(gram[:0])
    return out


def segment_keys(grams: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Keys of the non-empty segments of the set, smallest segments first, in every size class
    it takes part in; and how many of them it can do without.

    A set with ``e`` segments of which a linked one can change ``d`` has ``e - d`` in common
    with it. If both leave out ``e - d - 1`` of theirs, the first in an order that holds for
    all keys, at least the last common one stays in both.

    Sets linked with no equal segment but empty ones both have few non-empty segments; such
    a set is cut again in another order, so that the pair meets there.
    """
    low, fragments, differ = size_classes(percent)
    n = len(grams)
    if not n:
        return []
    own = int(np.searchsorted(low, n, "right")) - 1
    least = -(-n * percent // 100)
    keys = []
    for c in range(own, -1, -1):
        if low[c + 1] - 1 < least:
            break
        for salt in range(_SALTS + 1):
            tag = np.uint64((c << 8 | salt) << 40)
            if salt == _SALTS:
                keys.append((mix(np.array([tag])), 0))
                break
            order = grams if salt == 0 else np.sort(mix(grams + np.uint64(salt)))
            part = ((order >> np.uint64(32)) * np.uint64(fragments[c]) >> np.uint64(32)).astype(np.int64)
            edge = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sums = np.add.reduceat(mix(order), edge)
            key = mix(sums + mix(part[edge].astype(np.uint64) + tag))
            keys.append((key[np.lexsort([key, np.diff(edge, append=n)])], max(0, len(edge) - differ[c] - 1)))
            if len(edge) > differ[c]:
                break
    return keys


def _all_keys(sets: list[np.ndarray], percent: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[key for s in sets for key, _ in segment_keys(s, percent)]])


def _needed_keys(sets: list[np.ndarray], percent: int, shared: SharedHashes) -> list[np.ndarray]:
    """Per set the keys it may share with others, without those it can do without. Keys that
    others may have are left out first: a set with few of them needs none."""
    levels = [segment_keys(s, percent) for s in sets]
    every = [key for own in levels for key, _ in own]
    found = shared(np.concatenate([np.zeros(0, np.uint64), *every]))
    out, at = [], 0
    for own in levels:
        needed = [np.zeros(0, np.uint64)]
        for key, spare in own:
            needed.append(key[found[at:at + len(key)]][spare:])
            at += len(key)
        out.append(np.concatenate(needed))
    return out


def _set_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit hashes for each set."""
    return np.array([[mix(s).sum(dtype=np.uint64), mix(s + np.uint64(7)).sum(dtype=np.uint64) + np.uint64(len(s))] for s in sets],
                    np.uint64).reshape(-1, 2).view(np.int64)


def _set_rows(batches, measure: Measure, shared: SharedHashes):
    for batch, texts in slices(batches, "text"):
        sets = shingle_sets(texts, measure.words)
        hashes = _set_hashes(sets)
        keys = _needed_keys(sets, measure.percent, shared)
        at = np.cumsum([0, *map(len, keys)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("doc_id")), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(hashes[:, 0].copy()), pa.array(hashes[:, 1].copy()),
             pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _members(batches, measure: Measure):
    """The n-grams of the sets that are in a cluster."""
    for batch, texts in slices(batches, "text"):
        sets = shingle_sets(texts, measure.words)
        same = np.flatnonzero(_set_hashes(sets)[:, 0] == batch.column(batch.schema.get_field_index("set_a")).to_numpy())
        part = batch.take(pa.array(same))
        yield pa.RecordBatch.from_arrays(
            [part.column(part.schema.get_field_index(c)) for c in ("cluster", "blocks", "set_a")]
            + [pa.array([sets[i].tobytes() for i in same], pa.binary())], names=["cluster", "blocks", "set_a", "grams"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares: partial counts of one fragment of the
    global order after another, summed."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(uses > 1) - 1
    several = uses[column] > 1
    owner, column = owner[several], common[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        a, b = np.searchsorted(column, [start, start + FRAGMENT])
        part = np.zeros((len(sets), min(FRAGMENT, int(column[-1]) + 1 - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total.astype(np.int64)


def _links(table: pa.Table, percent: int) -> pa.Table:
    """A tree over each group of linked sets in the table."""
    names = table.column("set_a").to_numpy()
    names, unique = np.unique(names, return_index=True)
    raw = table.column("grams").take(pa.array(unique)).to_pylist()
    sets = [np.frombuffer(g, np.uint64) for g in raw]
    size = np.array([len(s) for s in sets])
    both = overlaps(sets)
    linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    np.fill_diagonal(linked, True)
    root = np.arange(len(sets))
    while True:
        least = np.array([root[row].min() for row in linked])
        least = least[least]
        if (least == root).all():
            break
        root = least
    other = np.flatnonzero(root != np.arange(len(sets)))
    return pa.table({"src": names[other], "dst": names[root[other]]})


def _shared_keys(docs: DataFrame, measure: Measure, least_bits: int) -> SharedHashes:
    """Tests which keys sets may share with others.

    A set can do without a third of its keys. As long as fewer than that seem to be shared by
    chance, a text like no other keeps none; beyond, it would keep hundreds. So the filter holds
    shared keys only, and has more places for a larger corpus.
    """
    def keys(batches):
        for _, texts in slices(batches, "text"):
            yield _all_keys(shingle_sets(texts, measure.words), measure.percent)

    words = docs.agg(F.sum(F.char_length("text") - F.char_length(F.replace("text", F.lit(" "))) + 1)).first()[0] or 0
    # Over all size classes, a set has about this many keys for each n-gram.
    total = int(words * 3.4 * (100 - measure.percent) / measure.percent)
    bits = max(least_bits, min(MOST_FILTER_BITS, (total // 2).bit_length()))
    parts = 1 << max(6, (total // TASK_KEYS).bit_length())
    return shared_hashes(docs.select("text"), keys, bits, probes=1, detail=KEY_DETAIL, parts=parts)


def linked_components(docs: DataFrame, measure: Measure | None = None, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per row ``n_shingles`` (distinct n-grams) and ``component_id``: the smallest
    ``doc_id`` among all documents reachable by links, itself included.

    Case of A-Z does not count. A row without words has no n-grams and links with nothing;
    its component is its own id. Rows with the same n-grams are linked. Repeated rows all
    stay; extra columns are ignored. The filter of shared keys has ``filter_bits`` bits at least,
    and more for a large corpus.
    """
    measure = measure or Measure()
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    shared = _shared_keys(docs, measure, filter_bits)
    rows = staged(docs.mapInArrow(lambda b: _set_rows(b, measure, shared),
                                  f"doc_id {kind}, n_shingles long, set_a long, set_b long, keys array<long>"), "shingle-sets")

    # Clusters: sets with an equal segment. Copies collapse before the shuffle.
    entries = rows.select("set_a", F.explode("keys").alias("key"))
    ends = entries.groupBy("key").agg(F.min("set_a").alias("dst"), F.max("set_a").alias("last")).where("dst < last").select("key", "dst")
    pairs = entries.join(ends, "key").where("set_a <> dst").select(F.col("set_a").alias("src"), "dst").distinct()
    clusters = connected_components(pairs).select(F.col("id").alias("set_a"), F.col("component").alias("cluster"))

    # One document stands for each distinct set. Large clusters are cut into blocks that meet
    # pair by pair, each pair of blocks in a task of its own.
    sets = rows.where("n_shingles > 0").groupBy("set_a").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = kept(sets.join(clusters, "set_a"))
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_SETS)).cast("int").alias("blocks"))
    grams = (docs.join(members.join(blocks, "cluster"), "doc_id").select("text", "cluster", "blocks", "set_a")
             .mapInArrow(lambda b: _members(b, measure), "cluster long, blocks int, set_a long, grams binary"))
    own = F.pmod(F.xxhash64("set_a"), F.col("blocks")).cast("int")
    met = (grams.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))

    def links(table: pa.Table) -> pa.Table:
        return _links(table, measure.percent)

    found = met.select("cluster", "a", "b", "set_a", "grams").groupBy("cluster", "a", "b").applyInArrow(links, "src long, dst long")
    joined = connected_components(found).select(F.col("id").alias("set_a"), "component")

    named = sets.select("set_a", F.col("doc_id").alias("first_doc")).join(joined, "set_a", "left").select(
        "set_a", "first_doc", F.coalesce("component", "set_a").alias("component"))
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = named.join(least, "component").select("set_a", "component_id")
    return (rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_a")).alias("set_a"))
            .join(labels, "set_a", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each_component(docs: DataFrame, measure: Measure | None = None) -> DataFrame:
    """The first row of each component of ``docs``, by id and then by a hash of the text. Of rows
    with equal id and text one stays; rows without id or n-grams stay."""
    # Ids may repeat with other texts, so a row is named by both.
    text_hash = F.xxhash64("text")
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", text_hash.alias("text_hash")))
    found = linked_components(docs.select(name.alias("doc_id"), "text"), measure)
    lost = (found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("doc_id").isNotNull())
            .select(F.col("doc_id.doc_id").alias("lost_doc"), F.col("doc_id.text_hash").alias("lost_hash")).distinct())
    same, copy = Window.partitionBy("doc_id", text_hash).orderBy(F.lit(1)), unused_name("copy", docs.columns)
    return (docs.join(lost, (docs.doc_id == lost.lost_doc) & (F.xxhash64(docs.text) == lost.lost_hash), "left_anti")
            .select(*docs.columns, F.row_number().over(same).alias(copy))
            .where((F.col(copy) == 1) | F.col("doc_id").isNull()).drop(copy))


def corpus_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents under three-word shingles and 90 % similarity."""
    return linked_components(documents(spark, folder), Measure(words=3, percent=90))
