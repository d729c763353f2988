"""Spelling variants: words one letter apart, grouped around the most frequent form.

One inserted, deleted or replaced letter leaves two thirds of a word as they are. Words of
adjacent lengths that agree outside one third form a block, so words one edit apart always
share one, and a word is in six blocks at most. Inside a block a matrix product of letter
counts gives the squared distance of all its words at once. A single edit changes it by two
at most, so few pairs are left to be compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import Texts, binary_spans, lower_ascii, pieces_of, rows_of, slices, texts_of, words
from tessera.llm.scratch import documents, kept

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
CHUNK_BYTES = 8 << 20
TILE = 1_024
_LETTERS = 64


def _letter(data: np.ndarray) -> np.ndarray:
    """True at the bytes of A-Z, a-z and U+00C0 to U+00FF (0xC3 and the byte after it)."""
    low = data | np.uint8(32)
    part = (low >= 97) & (low <= 122) | (data == 0xC3)
    part[1:] |= data[:-1] == 0xC3
    return part


def _word_counts(batches: Iterator[pa.RecordBatch], min_length: int, one_in: int) -> Iterator[pa.RecordBatch]:
    """Words of each slice and how often they occur. One (document, word) pair in ``one_in``
    loses a letter, which stands for misspelling; 0 leaves all words as they are."""
    for batch, texts in slices(batches, "text", CHUNK_BYTES):
        low = Texts(lower_ascii(texts.data), texts.offsets)
        starts, ends, first = words(low, _letter(low.data))
        if not len(starts):
            continue
        extra = np.concatenate([[0], np.cumsum(low.data == 0xC3)])
        row = rows_of(first)
        long = ends - starts - (extra[ends] - extra[starts]) >= min_length
        starts, ends, row = starts[long], ends[long], row[long]
        # Every second span is the gap after a word.
        bounds = np.append(np.stack([starts, ends], 1).ravel(), ends[-1:])
        coded = binary_spans(low.data, bounds).take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode() if len(starts) else None
        if coded is None:
            continue
        distinct, code = pieces_of(coded.dictionary), coded.indices.to_numpy().astype(np.int64)
        count = np.bincount(code, minlength=len(distinct))
        changed: Counter[bytes] = Counter()
        if one_in:
            pair, n = np.unique(row << 32 | code, return_counts=True)
            ids = batch.column(batch.schema.get_field_index("doc_id")).to_pylist()
            seed = [crc32(f"{'' if i is None else i}:".encode()) for i in ids]
            of, word = pair >> 32, pair & 0xFFFFFFFF
            h = np.fromiter((crc32(distinct[w], seed[r]) for r, w in zip(of.tolist(), word.tolist(), strict=True)), np.int64, len(pair))
            hit = np.flatnonzero(h % one_in == 0)
            np.subtract.at(count, word[hit], n[hit])
            for w, x, times in zip(word[hit].tolist(), h[hit].tolist(), n[hit].tolist(), strict=True):
                text = distinct[w].decode()
                at = x % len(text)
                if len(text) > min_length:
                    changed[(text[:at] + text[at + 1:]).encode()] += times
        some = pa.array(count > 0)
        yield pa.RecordBatch.from_arrays([coded.dictionary.filter(some).cast(pa.string()), pa.array(count).filter(some)], names=["word", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(list(changed), pa.binary()).cast(pa.string()), pa.array(list(changed.values()), pa.int64())], names=["word", "n"])


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, one_in: int = 0) -> DataFrame:
    """(``word``, ``n``): the distinct words of all texts with at least ``min_length`` letters.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are put in lower case. A null
    text has no words. With ``one_in``, the word loses one letter in every document where the
    CRC-32 of ``<doc_id>:<word>`` is a multiple of it (a null id is empty there).
    """
    return (docs.select("doc_id", "text").mapInArrow(lambda b: _word_counts(b, min_length, one_in), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _thirds(m: int | F.Column) -> tuple:
    """Where the second and the last third of a word of ``m`` letters begin."""
    if isinstance(m, int):
        return m // 3, 2 * m // 3
    return F.floor(m / 3).cast("int"), F.floor(m * 2 / 3).cast("int")


def _blocks(counts: DataFrame, min_length: int) -> DataFrame:
    """Each word in the blocks of its own length and of the next shorter one."""
    word, size = F.col("word"), F.length("word")
    keys = []
    for shorter in (size, size - 1):
        a, b = _thirds(shorter)
        head, tail = (lambda n: F.substring(word, F.lit(1), n)), (lambda n, m=shorter: F.right(word, m - n))
        for third, rest in enumerate((tail(a), F.concat(head(a), F.lit(" "), tail(b)), head(b))):
            keys.append(F.when(shorter >= min_length, F.struct(
                shorter.alias("shorter"), F.lit(third).alias("third"), F.xxhash64(shorter, F.lit(third), rest).alias("block"))))
    return (counts.select("word", "n", F.explode(F.array_compact(F.array(*keys))).alias("key"))
            .select("key.block", "key.shorter", "key.third", "word", "n"))


def _one_edit(letters: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of words (``b`` as long as ``a`` or one longer): whether one edit leads from one
    to the other, and the first third of ``a`` outside which both agree."""
    x, y = letters[a], letters[b]
    m, grown = size[a], size[b] > size[a]
    differs = x != y
    head = np.where(differs.any(1), differs.argmax(1), m)
    moved = np.zeros_like(differs)
    moved[:, :-1] = x[:, :-1] != y[:, 1:]
    moved &= np.arange(letters.shape[1]) < m[:, None]
    backward = np.where(grown[:, None], moved, differs)[:, ::-1]
    tail = np.where(backward.any(1), m - (letters.shape[1] - backward.argmax(1)), m)
    near = np.where(grown, head + tail >= m, differs.sum(1) == 1)
    second, last = _thirds_of(m)
    third = np.where(tail >= m - second, 0, np.where((head >= second) & (tail >= m - last), 1, 2))
    return near, third


def _thirds_of(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return m // 3, 2 * m // 3


class _Words:
    """Rows of some blocks: block, length of its shorter words, third, word, count."""

    def __init__(self, rows: pa.Table):
        self.block, self.shorter, self.third, self.n = (rows.column(c).to_numpy() for c in ("block", "shorter", "third", "n"))
        self.word = rows.column("word").combine_chunks()
        texts = texts_of(self.word.cast(pa.large_binary()))
        points = texts.data.astype(np.int32)
        # U+00C0 to U+00FF take two bytes, of which the second tells the letter.
        wide = np.flatnonzero(texts.data == 0xC3)
        points[wide + 1] += 64
        letter = np.ones(len(points), bool)
        letter[wide] = False
        offsets = np.concatenate([[0], np.cumsum(letter)])[texts.offsets]
        points, self.size = points[letter], np.diff(offsets)
        row = np.repeat(np.arange(len(self.size)), self.size)
        self.letters = np.zeros((len(self.size), int(self.size.max(initial=0)) + 1), np.int32)
        self.letters[row, np.arange(len(points)) - offsets[row]] = points
        self.counts = np.zeros((len(self.size), _LETTERS), np.float32)
        np.add.at(self.counts, (row, points % _LETTERS), 1)
        self.square = (self.counts ** 2).sum(1)

    def near(self, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        """Pairs between two tiles of rows (or within one) that are one edit apart."""
        distance = self.square[a, None] + self.square[None, b] - 2 * (self.counts[a] @ self.counts[b].T)
        i, j = np.nonzero((distance < 2.5) & (self.block[a, None] == self.block[None, b]))
        i, j = i + a.start, j + b.start
        once = i < j
        i, j = i[once], j[once]
        i, j = np.where(self.size[i] <= self.size[j], i, j), np.where(self.size[i] <= self.size[j], j, i)
        fits = self.size[i] == self.shorter[i]
        i, j = i[fits], j[fits]
        near, third = _one_edit(self.letters, self.size, i, j)
        near &= third == self.third[i]  # each pair counts in one of the blocks it shares
        return i[near], j[near]


def _neighbours(batches: Iterator[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by block. Small blocks share a tile; a large one is split into several."""
    held: list[pa.RecordBatch] = []

    def settled(rows: pa.Table):
        found = _Words(rows)
        edges = np.append(np.flatnonzero(np.append(True, np.diff(found.block) != 0)), len(found.block))
        at, pairs = 0, []
        while at < len(found.block):
            stop = int(edges[max(np.searchsorted(edges, at + tile, "right") - 1, np.searchsorted(edges, at, "right"))])
            tiles = [slice(x, min(x + tile, stop)) for x in range(at, stop, tile)]
            pairs += [found.near(a, b) for i, a in enumerate(tiles) for b in tiles[i:]]
            at = stop
        i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
        one, other = np.concatenate([i, j]), np.concatenate([j, i])
        yield pa.RecordBatch.from_arrays(
            [c.take(pa.array(x)) for c, x in ((found.word, one), (found.word, other), (pa.array(found.n), other))], names=["word", "near", "near_n"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < 16 * tile:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        block = rows.column("block").to_numpy()
        whole = int(np.searchsorted(block, block[-1]))  # the last block may go on
        if whole:
            yield from settled(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held and sum(b.num_rows for b in held):
        yield from settled(pa.Table.from_batches(held).combine_chunks())


def near_words(counts: DataFrame, min_length: int = MIN_LENGTH, tile: int = TILE) -> DataFrame:
    """(``word``, ``near``, ``near_n``): all pairs of words one inserted, deleted or replaced
    letter apart, in both directions. ``counts`` has each word once."""
    return (_blocks(counts, min_length).repartition("block").sortWithinPartitions("block")
            .mapInArrow(lambda b: _neighbours(b, tile), "word string, near string, near_n long"))


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, ratio: int = FORM_RATIO) -> DataFrame:
    """For each word of ``counts`` (``word``, ``n``) the form it is a variant of.

    ``form`` is the near word with the largest count (of equal ones the first in code-point
    order), if that has at least ``ratio`` times the word's own; else null. ``root`` follows
    forms from the word to the last one and is the word itself where it has none. ``n_near``
    counts near words, ``form_n`` is the form's count. Words shorter than ``min_length`` have
    no near words.
    """
    counts = kept(counts.select("word", "n"))
    best = (near_words(counts, min_length).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    found = kept(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("n"))).alias("to"))
        .select("word", "n", "n_near", F.col("to.form").alias("form"), F.col("to.n").alias("form_n")))
    # Counts grow at least by the ratio with each step, so doubled steps soon reach the end.
    links = kept(found.where("form is not null").select("word", F.col("form").alias("root")))
    most, reach = counts.agg(F.max("n")).first()[0] or 0, 1
    while ratio ** reach <= most:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = kept(links.join(after, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")))
        reach *= 2
    return (found.join(links, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Variants among the corpus's words that occur twice or more, with letters lost in one of
    31 uses."""
    counts = word_counts(documents(spark, folder), one_in=31)
    return spelling_variants(counts.where(F.col("n") >= MIN_COUNT))
