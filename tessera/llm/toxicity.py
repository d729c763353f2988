"""Toxicity scores from class-conditional Kneser-Ney models.

Two models give each word of a text its likelihood among toxic and among ordinary texts.
Both discount the counts of their own class and pass the rest on to the word's stem (its
first bytes), and from there to how many different words the stem has in both classes
together. So a rare or new form of an abusive expression is judged by its relatives.

A text is scored by how far the toxic log-likelihood of its words exceeds the ordinary one
beyond a margin, normalised by the text's length; a logistic curve turns that into a
probability. Its two weights and offset are fitted on labelled texts whose own words are
taken out of the counts first.

Counts are kept in tables of fixed size (each word in two places, the smaller count is
right), whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import SpanHasher, Texts, binary_spans, lower_ascii, mix, rows_of, slices, texts_of, words
from tessera.llm.scratch import documents, kept
from tessera.sources.tables import read_table

STEM_BYTES = 4
DISCOUNT = 0.75
MARGIN = 2.0
WORD_BITS, STEM_BITS = 20, 17
CALIBRATION_DOCS = 20_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Vocabulary:
    """The words of a slice: hashes of the distinct words and of their stems, the number of
    each word in its text order, and the number of each row's first word."""

    word: np.ndarray
    stem: np.ndarray
    code: np.ndarray
    first: np.ndarray


def vocabulary(texts: Texts) -> Vocabulary:
    """Runs of letters, A-Z lowered."""
    low = Texts(lower_ascii(texts.data), texts.offsets)
    starts, ends, first = words(low, _LETTER[low.data])
    # Every second span is the gap after a word.
    bounds = np.empty(2 * len(starts) + 1, np.int64)
    bounds[0:-1:2], bounds[1::2], bounds[-1] = starts, ends, ends[-1] if len(ends) else 0
    coded = binary_spans(low.data, bounds).take(pa.array(np.arange(0, 2 * len(starts), 2))).dictionary_encode()
    distinct = texts_of(coded.dictionary)
    a, b = distinct.offsets[:-1], distinct.offsets[1:]
    hashes = SpanHasher(distinct.data)
    return Vocabulary(hashes(a, b), hashes(a, np.minimum(b, a + STEM_BYTES)), coded.indices.to_numpy(), first)


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    other = mix(hashes + np.uint64(0xA0761D6478BD642F))
    shift = np.uint64(64 - bits)
    return (hashes >> shift).astype(np.int64), (other >> shift).astype(np.int64) + (1 << bits)


class ToxicityModel:
    """Counts of words and stems by class, and the weights of the score."""

    def __init__(self, word: np.ndarray, stem: np.ndarray, totals: dict[str, np.ndarray]):
        self.word, self.stem, self.totals = word, stem, totals
        self.weights = np.zeros(3)

    def excess(self, found: Vocabulary, own: tuple[np.ndarray, np.ndarray, int] | None = None) -> np.ndarray:
        """For each distinct word, how far its toxic log-likelihood exceeds the ordinary one.
        ``own``: counts of each word and of each stem to leave out, and their class."""
        counts = []
        for table, hashes, bits in ((self.word, found.word, WORD_BITS), (self.stem, found.stem, STEM_BITS)):
            a, b = _places(hashes, bits)
            counts.append(np.minimum(table[:, a], table[:, b]).astype(np.float64))
        word, stem = counts
        n, words_, stems = self.totals["n"], self.totals["words"], self.totals["stems"]
        if own is not None:
            word[own[2]] -= own[0]
            stem[own[2]] -= own[1]
        relatives = np.maximum(stem[2], 1)
        shared = (relatives + 0.5) / (self.totals["types"] + 1_000)
        likelihood = []
        for c in (0, 1):
            of_stem = np.maximum(stem[c] - DISCOUNT, 0) / n[c] + DISCOUNT * stems[c] / n[c] * shared
            likelihood.append(np.maximum(word[c] - DISCOUNT, 0) / n[c] + DISCOUNT * words_[c] / n[c] * of_stem / relatives)
        return np.log(likelihood[1] / likelihood[0])

    def features(self, found: Vocabulary, excess: np.ndarray) -> np.ndarray:
        """Per row the excess over the margin, by length and by its square root."""
        beyond = np.zeros(len(found.code) + 1)
        np.cumsum(np.maximum(excess - MARGIN, 0)[found.code], out=beyond[1:])
        total, n = np.diff(beyond[found.first]), np.maximum(np.diff(found.first), 1)
        return np.stack([total / n, total / np.sqrt(n)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:2] + self.weights[2], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights and offset (last) by Newton's method on standardised columns."""
    if len(y) == 0 or y.min() == y.max():
        return np.array([0.0] * x.shape[1] + [-30.0 if len(y) == 0 or y[0] == 0 else 30.0])
    mean, scale = x.mean(0), np.maximum(x.std(0), 1e-9)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    ridge = np.diag([penalty] * x.shape[1] + [0])
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * np.maximum(p * (1 - p), 1e-6)) @ z + ridge + 1e-9 * np.eye(len(w)), z.T @ (y - p) - ridge @ w)
        # Halved steps keep nearly separable data from overshooting.
        w += step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / scale, w[-1] - (w[:-1] * mean / scale).sum())


def _compressed(batches):
    """Texts compressed one by one, for a join that has to move them."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = texts_of(batch.column(1))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(texts[i]) for i in range(len(texts))], pa.binary())], names=["doc_id", "text"])


def _restored(batches, rows: int = 500):
    """Compressed texts as they were, a few rows at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.set_column(at, "text", pa.array([unpack(t) for t in part.column(at).to_pylist()], pa.binary()))


def _word_rows(batches):
    """(word, stem, ordinary count, toxic count) of each slice of compressed texts."""
    batches = _restored(batches)
    for batch, texts in slices(batches, "text"):
        found = vocabulary(texts)
        toxic = batch.column(batch.schema.get_field_index("toxic")).to_numpy()[rows_of(found.first)].astype(bool)
        n = [np.bincount(found.code[toxic == c], minlength=len(found.word)) for c in (False, True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.word.view(np.int64)), pa.array(found.stem.view(np.int64)), *map(pa.array, n)],
            names=["word", "stem", "n0", "n1"])


def _table(counts: DataFrame, key: str, columns: list[str], bits: int) -> np.ndarray:
    """Sums of ``columns`` in both places of each key: at most 2 ** (bits + 1) rows."""
    def places(batches):
        for batch in batches:
            a, b = _places(batch.column(0).to_numpy().view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([a, b])), *[pa.concat_arrays([c, c]) for c in batch.columns[1:]]], names=["place", *columns])

    summed = (counts.select(key, *columns).mapInArrow(places, "place long, " + ", ".join(f"{c} long" for c in columns))
              .groupBy("place").agg(*[F.sum(c).cast("int").alias(c) for c in columns])).toArrow()
    table = np.zeros((len(columns), 2 << bits), np.int32)
    for i, name in enumerate(columns):
        table[i, summed.column("place").to_numpy()] = summed.column(name).to_numpy()
    return table


def fit(docs: DataFrame, labels: DataFrame, calibration_docs: int = CALIBRATION_DOCS) -> ToxicityModel:
    """Learn from all rows of ``docs`` that ``labels`` (``doc_id, toxic``) marks 0 or 1; the
    weights of the score from about ``calibration_docs`` of them.

    Several labels of one id count as toxic if any is. Without labels of both kinds the
    score is constant.
    """
    labels = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")))
    docs = docs.select("doc_id", "text")
    # Both sides are shuffled at every size of the corpus, so that its growth changes no plan.
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInArrow(_compressed, f"doc_id {kind}, text binary").join(labels.hint("merge"), "doc_id").select("text", "toxic").mapInArrow(_word_rows, "word long, stem long, n0 long, n1 long")
    counts = kept(rows.groupBy("word").agg(F.min("stem").alias("stem"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))
    stems = kept(counts.groupBy("stem").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.count(F.lit(1)).alias("relatives")))

    def totals(table: DataFrame) -> list[int]:
        some = [F.count_if(F.col(c) > 0) for c in ("n0", "n1")]
        return [x or 0 for x in table.agg(F.sum("n0"), F.sum("n1"), *some, F.count(F.lit(1))).first()]

    n0, n1, words0, words1, types = totals(counts)
    _, _, stems0, stems1, _ = totals(stems)
    model = ToxicityModel(
        _table(counts, "word", ["n0", "n1"], WORD_BITS), _table(stems, "stem", ["n0", "n1", "relatives"], STEM_BITS),
        {"n": np.maximum([n0, n1], 1), "words": np.maximum([words0, words1], 1), "stems": np.maximum([stems0, stems1], 1), "types": np.array(types)})

    labelled = labels.count()
    share = min(1.0, calibration_docs / max(1, labelled))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def left_out(batches):
        for batch, texts in slices(batches, "text"):
            toxic = batch.column(batch.schema.get_field_index("toxic")).to_pylist()
            found = [_one(shared.value, vocabulary(Texts(np.frombuffer(texts[i], np.uint8), np.array([0, len(texts[i])]))), y)
                     for i, y in enumerate(toxic)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.array(found).reshape(-1, 2).T.copy()), pa.array(toxic, pa.int32())], names=["a", "b", "toxic"])

    # At most about calibration_docs rows of three numbers, and as many ids to join with.
    sample = docs.join(F.broadcast(picked), "doc_id").select("text", "toxic").mapInArrow(left_out, "a double, b double, toxic int").toArrow()
    x = np.column_stack([sample.column("a").to_numpy(), sample.column("b").to_numpy()])
    model.weights = fit_logistic(x, sample.column("toxic").to_numpy())
    return model


def _one(model: ToxicityModel, found: Vocabulary, label: int) -> np.ndarray:
    word = np.bincount(found.code, minlength=len(found.word))
    _, which = np.unique(found.stem, return_inverse=True)
    stem = np.bincount(which, word)[which] if len(word) else word
    return model.features(found, model.excess(found, (word, stem, label)))[0]


def _score_rows(batches, model: Broadcast):
    for batch, texts in slices(batches, "text"):
        found = vocabulary(texts)
        score = model.value.score(model.value.features(found, model.value.excess(found)))
        yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")), pa.array(score)], names=["doc_id", "score"])


def held_out(doc_id: str = "doc_id", folds: int = 5) -> F.Column:
    """One document in ``folds``, by its id alone; its label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``score`` (0 to 1, higher: likelier toxic), ``predicted`` (1 from 0.5 on)
    and ``held_out`` (its label was not learnt from).

    A null text is empty; a text without words gets the score of one without any sign of
    abuse. Rows are scored one by one; repeated ids stay. Extra columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.where(~held_out())))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(lambda b: _score_rows(b, model), f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``toxicity_scores`` would not predict to be toxic."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels.where(~held_out())))

    def clean(batches):
        for batch, texts in slices(batches, "text"):
            found = vocabulary(texts)
            yield batch.filter(pa.array(model.value.score(model.value.features(found, model.value.excess(found))) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learnt from the folder's ``labels``."""
    return toxicity_scores(documents(spark, folder), read_table(spark, folder, "labels"))
