"""Quality rules for documents: word statistics and compression bands.

How well a text compresses tells repetition (very well) and noise such as encoded
binary data (hardly at all) apart from prose. The ratio depends on length, so each band
of lengths has its own limits, taken from the ratios that are usual in the corpus: text
broken up by symbols compresses only somewhat better than prose of its length. Whole texts
and fixed chunks of them are measured: a chunk shows a long repetitive or noisy stretch that
a long text hides.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field, replace
from hashlib import blake2b
from math import log2

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.buffers import SpanHasher, Texts, is_space, lines, mix, rows_of, slices, words
from tessera.llm.scratch import documents

SYMBOLS = "#*$%&|<>"
RATIO_STEPS = 2_000
LEAST_DEVIATION = 0.005


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ratios of compressed to plain size.

    ``limits[i]`` holds the least and the greatest ratio for texts of at least
    ``from_bytes[i]`` bytes, whatever the corpus. ``usual`` holds narrower ones measured on a
    corpus, by length: ``per_doubling`` bands for each doubling, in which ratios may be
    ``distance`` times the usual deviation away from the median. Bands with fewer than
    ``least_texts`` different texts have none.

    A text is refused if its own ratio lies outside, or that of more than ``bad_share`` of its
    chunks of ``chunk`` bytes (a last chunk under half that size is left to the whole text's
    ratio).
    """

    from_bytes: tuple[int, ...] = (0, 512, 2_048, 8_192, 32_768)
    limits: tuple[tuple[float, float], ...] = ((0.12, 1.10), (0.10, 0.85), (0.08, 0.75), (0.06, 0.72), (0.05, 0.70))
    chunk: int = 4_096
    bad_share: float = 0.5
    level: int = 3
    per_doubling: int = 4
    distance: float = 4.0
    least_texts: int = 30
    usual: dict[int, tuple[float, float]] = field(default_factory=dict)

    def band(self, size: int) -> int:
        return int(self.per_doubling * log2(max(1, size)))

    def within(self, size: int, packed: int) -> bool:
        low, high = self.limits[bisect_right(self.from_bytes, size) - 1]
        least, most = self.usual.get(self.band(size), (low, high))
        return max(low, least) * size <= packed <= min(high, most) * size

    def chunks(self, raw: bytes) -> list[bytes]:
        parts = [raw[a:a + self.chunk] for a in range(0, len(raw), self.chunk)]
        return [c for c in parts if 2 * len(c) >= self.chunk]


def _ratios(batches, bands: CompressionBands):
    """Hash, band and ratio (in steps) of each text and each of its chunks."""
    pack = zstandard.ZstdCompressor(level=bands.level).compress
    for _, texts in slices(batches, "text"):
        parts = {part for i in range(len(texts)) for part in (texts[i], *bands.chunks(texts[i])) if part}
        rows = [(int.from_bytes(blake2b(p, digest_size=8).digest(), "little", signed=True), bands.band(len(p)),
                 round(RATIO_STEPS * len(pack(p)) / len(p))) for p in parts]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
            names=["part", "band", "step"])


def _median(values: np.ndarray, counts: np.ndarray) -> float:
    order = np.argsort(values)
    total = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(total, total[-1] / 2)])


def measured_bands(docs: DataFrame, bands: CompressionBands | None = None) -> CompressionBands:
    """``bands`` with the usual ratios of all texts of ``docs``. Copies of a text count once, so
    that a text found very often does not set the limits for all others."""
    bands = bands or CompressionBands()
    steps = (docs.select("text").mapInArrow(lambda b: _ratios(b, bands), "part long, band int, step int")
             .distinct().groupBy("band", "step").count()).toArrow()  # at most one row per band and step
    band, step, count = (steps.column(c).to_numpy() for c in ("band", "step", "count"))
    usual = {}
    for b in np.unique(band).tolist():
        own, n = step[band == b] / RATIO_STEPS, count[band == b]
        if n.sum() >= bands.least_texts:
            middle = _median(own, n)
            # 1.4826 median deviations are one standard deviation of normal values.
            reach = bands.distance * max(1.4826 * _median(np.abs(own - middle), n), LEAST_DEVIATION)
            usual[b] = (middle - reach, middle + reach)
    return replace(bands, usual=usual)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring places ``at``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[at])


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a value occurs at least twice."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def statistics(texts: Texts, window: int = 3) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines (with a word, equal to an
    earlier one) and words inside ``window``-word runs that occur at least twice."""
    data = texts.data
    starts, ends, first = words(texts)
    hashes = SpanHasher(data)
    row = rows_of(first)
    salt = mix(np.arange(1, len(texts) + 1).astype(np.uint64))
    n_words = np.diff(first)

    word = hashes(starts, ends)
    covered = np.zeros(len(word), bool)
    n = len(word) - window + 1
    if n > 0:
        key = salt[row[:n]]
        for i in range(window):
            key = mix(key * np.uint64(3) + word[i:n + i])
        inside = np.flatnonzero(row[:n] == row[window - 1:])
        twice = inside[repeated(key[inside])]
        for i in range(window):
            covered[twice + i] = True

    line_start, line_end, first_line = lines(texts)
    line_row = rows_of(first_line)
    filled = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    keys = mix(hashes(line_start[filled], line_end[filled]) + salt[line_row[filled]])
    own = line_row[filled]
    unique = np.unique(keys, return_index=True)[1]
    dup = np.bincount(own, minlength=len(texts)) - np.bincount(own[unique], minlength=len(texts))

    points = ((data & 0xC0) != 0x80) & ~is_space(data)
    return {"n_words": n_words, "word_chars": _sums(points, texts.offsets),
            "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8)), texts.offsets),
            "n_dup_lines": dup, "n_repeat_words": _sums(covered, first)}


def _rows(batches, bands: CompressionBands, min_words: int, max_repeat: int):
    pack = zstandard.ZstdCompressor(level=bands.level).compress
    for batch, texts in slices(batches, "text"):
        found = statistics(texts)
        n, again = found["n_words"], found["n_repeat_words"]
        failed = (n < min_words) | (100 * again > max_repeat * n)
        ratio, kept = np.zeros(len(texts)), ~failed
        for i in range(len(texts)):
            raw = texts[i]
            packed = len(pack(raw))
            ratio[i] = packed / max(1, len(raw))
            if failed[i]:
                continue
            chunks = bands.chunks(raw)
            bad = sum(not bands.within(len(c), len(pack(c))) for c in chunks)
            kept[i] = bands.within(len(raw), packed) and bad <= bands.bad_share * len(chunks)
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("doc_id")), *map(pa.array, found.values()),
             pa.array(failed), pa.array(kept), pa.array(ratio)],
            names=["doc_id", *found, "base_failed", "kept", "compression_ratio"])


def quality_verdicts(docs: DataFrame, bands: CompressionBands | None = None, min_words: int = 50,
                     max_repeat_percent: int = 50) -> DataFrame:
    """Per document its word statistics and whether it passes all rules.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated three-word runs. ``kept``: not so, and inside the compression bands.
    Without ``bands`` they are measured on ``docs`` first. A null text has no words and fails.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    bands = bands or measured_bands(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _rows(b, bands, min_words, max_repeat_percent),
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, compression_ratio double")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(documents(spark, folder))
