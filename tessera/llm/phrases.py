"""Mining of collocations: phrases whose words stand together more often than by chance.

Words are counted first. A sample of all places in the texts then proposes frequent phrases of
frequent words. A full pass then counts exactly what was
proposed and its negative border, the phrases that were not proposed though all their parts
were. If one of the border turns out to be frequent, phrases that contain it may have been
missed; it joins the proposals and another pass counts with these, until the border has no
frequent phrase left. The sample decides how many passes it takes and never what is found.

Phrases are counted by hash, packed per slice of texts. The texts of the frequent ones are
looked up afterwards. Proposals are broadcast as a table of bits, whose size follows the corpus
up to a limit; in a fuller table more of the border is counted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.buffers import SpanHasher, Texts, lower_ascii, mix, rows_of, slices, texts_of, words
from tessera.llm.scratch import documents, kept
from tessera.llm.seen import SharedHashes, shared_hashes

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
SAMPLE = 1 / 6
#: How far below its expected count a phrase may stay in the sample to be proposed.
SLACK = 0.2
MOST_BITS = 31
CHUNK_BYTES = 4 << 20
PART_BYTES = 24 << 20
PART_PHRASES = 100_000
_SALTS = 64
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class _Phrases:
    """The words of a slice of texts and the phrases they form."""

    def __init__(self, texts: Texts, langs: list[str]):
        self.low = Texts(lower_ascii(texts.data), texts.offsets)
        breaks = _BREAKS[self.low.data]
        self.starts, self.ends, first = words(self.low, ~(breaks | (self.low.data == 32) | (self.low.data == 9)))
        self.row = rows_of(first)
        seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
        self.seed = np.array([seeds[x] for x in langs], np.uint64)[self.row]
        self.piece = np.concatenate([[0], np.cumsum(breaks)])[self.starts] + self.row  # grows with each break and row
        self.sequence = SpanHasher(SpanHasher(self.low.data)(self.starts, self.ends))

    def whole(self, m: int) -> np.ndarray:
        """For each word whether ``m`` words from it on stand in one piece of text."""
        return self.piece[:max(0, len(self.piece) - m + 1)] == self.piece[m - 1:]

    def hashes(self, m: int, at: np.ndarray) -> np.ndarray:
        """Of the phrases of ``m`` words that begin with the words ``at``."""
        return mix(self.sequence(at, at + m) + self.seed[at] * np.uint64(2 * m + 1))


def _sampled(row: np.ndarray, names: np.ndarray, share: float) -> np.ndarray:
    """For each word whether phrases that begin with it are in the sample: drawn place by place,
    as a phrase may have all its uses in one text. ``names`` tell copies of a text apart."""
    inside = np.arange(len(row)) - np.searchsorted(row, row)
    return mix(mix(names[row]) + inside.astype(np.uint64)) < np.uint64(share * 2.0 ** 63) * np.uint64(2)


def _counts(batches: Iterator[pa.RecordBatch], parts: int, sizes: range, known: SharedHashes | None, checked: int,
            share: float) -> Iterator[pa.RecordBatch]:
    """Phrases of the given ``sizes`` whose parts of up to ``checked`` words are all ``known``,
    counted per slice and packed for each part of the hashes; and the words of each language.
    With a ``share`` below 1, only at so many of the places."""
    for batch, texts in slices(batches, "text", CHUNK_BYTES):
        langs = batch.column(batch.schema.get_field_index("lang")).to_pylist()
        found = _Phrases(texts, langs)
        packed: list[list[bytes]] = [[] for _ in range(parts)]
        parts_known, picked = None, None
        if share < 1:
            picked = _sampled(found.row, batch.column(batch.schema.get_field_index("name")).to_numpy().view(np.uint64), share)
        for m in range(1, sizes.stop):
            fits = found.whole(m)
            if parts_known is not None:
                fits = fits & parts_known[:-1] & parts_known[1:] if len(parts_known) else fits
            at = np.flatnonzero(fits)
            hashes = found.hashes(m, at)
            if m in sizes:
                one, n = np.unique(hashes if picked is None else hashes[picked[at]], return_counts=True)
                edge = np.searchsorted(one >> np.uint64(32), (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))
                for p, (a, b) in enumerate(zip(edge.tolist(), edge[1:].tolist(), strict=False)):
                    if b > a:
                        packed[p].append(np.array([m, b - a], np.int64).tobytes() + one[a:b].tobytes() + n[a:b].astype(np.uint32).tobytes())
            parts_known = fits
            if known is not None and m <= checked:
                parts_known = fits.copy()
                parts_known[at] = known(hashes)
        some = [p for p in range(parts) if packed[p]]
        total: dict[str, int] = {}
        for lang, n in zip(langs, np.bincount(found.row, minlength=len(langs)).tolist(), strict=True):
            total[lang] = total.get(lang, 0) + n
        yield pa.RecordBatch.from_arrays(
            [pa.array(some + [0] * len(total), pa.int32()),
             pa.array([zstandard.compress(b"".join(packed[p]), 1) for p in some] + [None] * len(total), pa.binary()),
             pa.array([None] * len(some) + list(total), pa.string()), pa.array([None] * len(some) + list(total.values()), pa.int64())],
            names=["part", "counts", "lang", "n"])


def _frequent(batches: Iterator[pa.RecordBatch], least: int, known: SharedHashes | None) -> Iterator[pa.RecordBatch]:
    """Phrases with ``least`` uses or more, whether they were ``known``; and languages."""
    hashes: dict[int, list[np.ndarray]] = {}
    counts: dict[int, list[np.ndarray]] = {}
    names = ["hash", "size", "n", "proposed", "lang"]
    for batch in batches:
        for packed, lang, n in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            if packed is None:
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([0], pa.int32()), pa.array([n], pa.int64()),
                                                  pa.array([True]), pa.array([lang], pa.string())], names=names)
                continue
            raw, at = zstandard.decompress(packed), 0
            while at < len(raw):
                m, k = np.frombuffer(raw, np.int64, 2, at).tolist()
                hashes.setdefault(m, []).append(np.frombuffer(raw, np.uint64, k, at + 16))
                counts.setdefault(m, []).append(np.frombuffer(raw, np.uint32, k, at + 16 + 8 * k))
                at += 16 + 12 * k
    for m in sorted(hashes):
        all_, n = np.concatenate(hashes.pop(m)), np.concatenate(counts.pop(m))
        order = np.argsort(all_)
        all_ = all_[order]
        edge = np.flatnonzero(np.append(True, all_[1:] != all_[:-1]))
        total = np.add.reduceat(n[order], edge, dtype=np.int64)
        often = total >= least
        one, total = all_[edge][often], total[often]
        yield pa.RecordBatch.from_arrays(
            [pa.array(one.view(np.int64)), pa.array(np.full(len(one), m, np.int32)), pa.array(total),
             pa.array(known(one) if known is not None else np.ones(len(one), bool)), pa.nulls(len(one), pa.string())], names=names)


def _count(docs: DataFrame, parts: int, sizes: range, least: int, known: SharedHashes | None = None, checked: int = 0,
           share: float = 1) -> DataFrame:
    rows = docs.select("text", "lang") if share == 1 else docs.select("text", "lang", F.xxhash64("doc_id", "text").alias("name"))
    return kept(rows.mapInArrow(lambda b: _counts(b, parts, sizes, known, checked, share), "part int, counts binary, lang string, n long")
                .repartitionById(parts, F.col("part"))
                .mapInArrow(lambda b: _frequent(b, least, known), "hash long, size int, n long, proposed boolean, lang string"))


def _table(hashes: DataFrame, bits: int, probes: int = 1) -> SharedHashes:
    """The hashes as a table of bits; each goes in twice, as if two documents had it."""
    def twice(batches):
        for batch in batches:
            yield np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)

    return shared_hashes(hashes.select("hash"), twice, bits, probes)


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT, sample: float = SAMPLE) -> tuple[DataFrame, int]:
    """All phrases of ``docs`` (``doc_id, text, lang``) of up to five words with at least ``least``
    uses in their language: ``hash``, ``size`` (in words) and ``n``. Rows of size 0 have the
    number of words of each ``lang``. Also the number of full passes it took."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = text_bytes // PART_BYTES + 1
    bits = min(MOST_BITS, max(20, math.ceil(math.log2(text_bytes / 8 + 1))))
    frequent = _count(docs, parts, range(1, 2), least)
    by_word = _table(frequent.where("size = 1"), bits)
    sampled = _count(docs, parts, range(2, LONGEST + 1), max(2, int(least * sample * SLACK)), by_word, 1, sample)
    proposals = frequent.where("size = 1").select("hash").union(sampled.where((F.col("size") > 0) & (F.col("size") < LONGEST)).select("hash"))
    passes = 0
    while True:
        counted = _count(docs, parts, range(2, LONGEST + 1), least, _table(proposals, bits), LONGEST - 1)
        passes += 1
        missed = counted.where(f"not proposed and size < {LONGEST}").select("hash")
        if missed.isEmpty():
            return frequent.unionByName(counted.where("size > 0")), passes
        proposals = kept(proposals.union(missed))


def _found_texts(batches: Iterator[pa.RecordBatch], wanted: SharedHashes, parts: int) -> Iterator[pa.RecordBatch]:
    """Wanted phrases of each slice, packed by language and part of the hashes."""
    for batch, texts in slices(batches, "text", CHUNK_BYTES):
        langs = batch.column(batch.schema.get_field_index("lang")).to_pylist()
        found = _Phrases(texts, langs)
        raw = found.low.data.tobytes()
        packed: dict[tuple[int, str], list[bytes]] = {}
        for m in range(2, LONGEST + 1):
            at = np.flatnonzero(found.whole(m))
            one, where = np.unique(found.hashes(m, at), return_index=True)
            some = wanted(one)
            at, part = at[where[some]], ((one[some] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).tolist()
            for p, row, a, b in zip(part, found.row[at].tolist(), found.starts[at].tolist(), found.ends[at + m - 1].tolist(), strict=True):
                packed.setdefault((p, langs[row]), []).append(b" ".join(raw[a:b].split()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in packed], pa.int32()), pa.array([x for _, x in packed], pa.string()),
             pa.array([zstandard.compress(b"\n".join(x), 1) for x in packed.values()], pa.binary())], names=["part", "lang", "phrases"])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase once, with the hashes of both parts of every cut and of all shorter phrases
    inside."""
    texts: dict[str, set[bytes]] = {}
    for batch in batches:
        for lang, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            texts.setdefault(lang, set()).update(zstandard.decompress(packed).split(b"\n"))
    for lang, phrases in texts.items():
        by_size: dict[int, list[bytes]] = {}
        for phrase in phrases:
            by_size.setdefault(phrase.count(b" ") + 1, []).append(phrase)
        for m, some in by_size.items():
            column = pa.array(some, pa.binary())
            found, at = _Phrases(texts_of(column), [lang] * len(some)), np.arange(len(some)) * m
            h = found.hashes

            def lists(columns: list[np.ndarray], n: int = len(some)) -> pa.Array:
                flat = np.stack(columns, 1).ravel() if columns else np.zeros(0, np.uint64)
                return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(columns)), pa.array(flat.view(np.int64)))

            yield pa.RecordBatch.from_arrays(
                [pa.array(h(m, at).view(np.int64)), pa.array([lang] * len(some), pa.string()), column.cast(pa.string()),
                 lists([h(k, at) for k in range(1, m)]), lists([h(m - k, at + k) for k in range(1, m)]),
                 lists([h(k, at + i) for k in range(2, m) for i in range(m - k + 1)])],
                names=["hash", "lang", "phrase", "heads", "tails", "inner"])


def _with_texts(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Frequent phrases of two words and more with their texts. Each stands in many places, so
    a part of the documents has nearly all; the rest is looked up in more of them."""
    wanted, out = frequent.where("size > 1").select("hash", F.col("n").alias("a")), None
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("texts")), F.lit(64))
    for low, high in ((0, 4), (4, 24), (24, 64)):
        left = wanted.count()
        table = _table(wanted, min(MOST_BITS, 20 + max(0, math.ceil(math.log2((left + 1) / (1 << 16))))), probes=4)
        parts = left // PART_PHRASES + 1
        rows = (docs.where((place >= low) & (place < high))
                .mapInArrow(lambda b, t=table, n=parts: _found_texts(b, t, n), "part int, lang string, phrases binary")
                .repartitionById(parts, F.col("part"))
                .mapInArrow(_described, "hash long, lang string, phrase string, heads array<long>, tails array<long>, inner array<long>"))
        found = kept(wanted.join(rows, "hash"))
        out = found if out is None else out.unionByName(found)
        wanted = kept(wanted.join(found, "hash", "left_anti"))
        if wanted.isEmpty():
            break
    return out


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are split at ``. , ; : ! ?`` and line ends (0x0A to 0x0D) into pieces and these at
    spaces and tabs into words; A-Z are put in lower case. ``a`` counts a phrase of two to five
    words inside pieces and is at least ``least``; ``l`` and ``r`` count the two parts of its
    weakest cut, ``n`` all words of the language, and ``score`` is 1000 a n / (l r), rounded
    down. A phrase goes if a longer frequent one contains it and occurs as often. Equal scores
    are ordered by ``a`` (largest first) and phrase. A null text is empty, a null language
    ``und``. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    frequent, _ = frequent_phrases(docs, least, sample)
    phrases = kept(_with_texts(docs, frequent))
    counts = frequent.where("size > 0")
    cuts = (phrases.select("hash", "a", "lang", F.posexplode(F.arrays_zip("heads", "tails")).alias("k", "cut"))
            .join(counts.select(F.col("hash").alias("head"), F.col("n").alias("l")), F.col("cut.heads") == F.col("head"))
            .join(counts.select(F.col("hash").alias("tail"), F.col("n").alias("r")), F.col("cut.tails") == F.col("tail")))
    languages = frequent.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    # 38 digits hold the products of any counts up to 10 ** 17.
    score = F.expr("cast(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) as decimal(38, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (cuts.join(languages, "lang").groupBy("hash")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("weakest")))
    covered = phrases.select(F.explode("inner").alias("hash"), "a").groupBy("hash").agg(F.max("a").alias("longer"))
    rows = (phrases.join(covered, "hash", "left").where("longer is null or longer < a").join(scored, "hash")
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score", "hash"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of every share of a language, so that no task ranks all its phrases.
    some = (rows.withColumn("place", F.row_number().over(Window.partitionBy("lang", F.pmod("hash", F.lit(_SALTS))).orderBy(*best)))
            .where(F.col("place") <= top))
    return (some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The first 2,000 collocations of every language of the corpus."""
    return collocations(documents(spark, folder))
