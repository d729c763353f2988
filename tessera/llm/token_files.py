"""Token ids of documents in files for random access by document.

A folder of token files holds three Parquet tables, so any store that Spark writes to
will do, and a lost task leaves no half-written file behind:

- ``dictionary``: one row with the zstandard dictionary, its SHA-256 and the id width;
- ``blocks``: runs of documents in ascending order of id. Each document's ids are one
  zstandard frame of their own; ``offsets`` says where it lies in ``frames``;
- ``shards``: how many ids come before each shard.

To read a single short document, the block is found by ``first_doc`` and ``last_doc``
(Parquet statistics skip the others) and one frame is unpacked with the dictionary.
"""

from __future__ import annotations

import functools
import hashlib
import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.buffers import ENCODE_BYTES, slices, texts_of
from tessera.llm.scratch import documents, new_folder
from tessera.llm.subwords import encode_texts, with_end

DICTIONARY_BYTES = 112_640
DICTIONARY_DOCS = 1_000
BLOCK_DOCS = 512
SHARD_DOCS = 16_384

_BLOCKS = ("shard int, start long, first_doc long, last_doc long, dictionary_sha256 string, doc_ids array<long>, "
           "n_tokens array<long>, offsets array<long>, frames binary")


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary from serialized id arrays; their own bytes where there are
    too few of them to train one."""
    samples = [s for s in samples if s]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared)


@functools.lru_cache(maxsize=4)
def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdDecompressor(dict_data=shared)


def _frames(batches, tokenizer: str, end: int, dictionary: bytes, bounds: np.ndarray):
    pack = _compressor(dictionary).compress
    for batch, texts in slices(batches, "text", ENCODE_BYTES):
        ids, at = with_end(*encode_texts(texts, tokenizer), end)
        width = ids.itemsize
        raw, cut = memoryview(ids.view(np.uint8)), (at * width).tolist()
        doc = batch.column(batch.schema.get_field_index("doc_id"))
        shard = np.searchsorted(bounds, doc.fill_null(np.iinfo(np.int64).min).to_numpy(), "right")
        yield pa.RecordBatch.from_arrays(
            [doc, pa.array(shard, pa.int32()), pa.array(np.diff(at)),
             pa.array([pack(raw[a:b]) for a, b in zip(cut, cut[1:], strict=False)], pa.binary())],
            names=["doc_id", "shard", "n_tokens", "frame"])


def _blocks(batches, digest: str):
    def block(part: pa.RecordBatch, start: int) -> list:
        doc, shard, n, frame = part.columns
        frames = texts_of(frame)
        ids = doc.to_pylist()
        first = next((i for i in ids if i is not None), None)  # ids that are null come first
        return [shard[0].as_py(), start, first, ids[-1], digest, ids, n.to_pylist(), frames.offsets.tolist(), frames.data.tobytes()]

    names = ["shard", "start", "first_doc", "last_doc", "dictionary_sha256", "doc_ids", "n_tokens", "offsets", "frames"]
    types = [pa.int32(), *[pa.int64()] * 3, pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
    current, start = None, 0
    for batch in batches:
        shard = batch.column(1).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        for lo, hi in zip(edges, edges[1:], strict=False):
            for at in range(lo, hi, BLOCK_DOCS):
                if shard[at] != current:
                    current, start = shard[at], 0
                row = block(batch.slice(at, min(BLOCK_DOCS, hi - at)), start)
                start += sum(row[6])
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int,
                      dictionary_docs: int = DICTIONARY_DOCS) -> None:
    """Encode the whole text of every document, append the id ``end`` and write the ids
    to ``path`` in ascending order of ``doc_id``.

    Null texts are empty: such a document has only its end id. A null id counts as the
    lowest. Rows that share an id are all kept, side by side. The dictionary is trained on
    ``dictionary_docs`` documents picked by a hash of their id; it affects sizes, never
    contents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    picked = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(dictionary_docs).select("text").toArrow()
    samples = []
    for _, texts in slices(picked.to_batches(), "text", ENCODE_BYTES):
        ids, at = encode_texts(texts, tokenizer)
        samples += [ids[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)]
    width = ids.itemsize if samples else 4
    dictionary = train_dictionary(samples)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(dictionary, digest, width)], "dictionary binary, sha256 string, id_bytes int") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    shards = docs.count() // SHARD_DOCS + 1
    found = docs.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    bounds = np.unique(np.array(found, np.float64).astype(np.int64))
    (docs.mapInArrow(lambda b: _frames(b, tokenizer, end, dictionary, bounds),
                     "doc_id long, shard int, n_tokens long, frame binary")
     .repartitionById(len(bounds) + 1, F.col("shard"))
     .sortWithinPartitions("shard", "doc_id", "frame")
     .mapInArrow(lambda b: _blocks(b, digest), _BLOCKS)
     .write.parquet(f"{path}/blocks"))

    # One row per shard reaches the driver.
    totals = (spark.read.parquet(f"{path}/blocks").groupBy("shard")
              .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))).orderBy("shard").collect())
    before = accumulate((n for _, n in totals), initial=0)
    spark.createDataFrame([(s, b) for (s, _), b in zip(totals, before, strict=False)], "shard int, start long") \
        .coalesce(1).write.parquet(f"{path}/shards")


def _dictionary(spark: SparkSession, path: str) -> tuple[bytes, np.dtype, str]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row.dictionary).hexdigest() != row.sha256:
        raise ValueError(f"the dictionary of {path} is damaged")
    return bytes(row.dictionary), np.dtype(f"<u{row.id_bytes}"), row.sha256


def _unpacked(batches, dictionary: bytes, dtype: np.dtype, digest: str):
    """For each block: its row as a dict, and an iterator over its documents' ids."""
    unpack = _decompressor(dictionary).decompress
    for batch in batches:
        for row in batch.to_pylist():
            if row["dictionary_sha256"] != digest:
                raise ValueError("a block was written with another dictionary")
            frames = memoryview(row["frames"])
            cuts = row["offsets"]
            yield row, (np.frombuffer(unpack(frames[a:b]), dtype) for a, b in zip(cuts, cuts[1:], strict=False))


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, or of one, for which only the blocks that
    can hold it are read."""
    dictionary, dtype, digest = _dictionary(spark, path)

    def rows(batches):
        for row, each in _unpacked(batches, dictionary, dtype, digest):
            found = [(d, ids) for d, ids in zip(row["doc_ids"], each, strict=True) if doc_id is None or d == doc_id]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()),
                                              pa.array([i.astype(np.int32) for _, i in found], pa.list_(pa.int32()))], names=["doc_id", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    return blocks.mapInArrow(rows, "doc_id long, ids array<int>")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers)."""
    dictionary, dtype, digest = _dictionary(spark, path)

    def rows(batches):
        for row, each in _unpacked(batches, dictionary, dtype, digest):
            crc = [zlib.crc32(ids.astype("<u4")) for ids in each]
            n = np.array(row["n_tokens"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), row["shard"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["start"] + np.cumsum(n) - n), pa.array(n), pa.array(crc, pa.int64())],
                names=["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(
        rows, "shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return (found.join(spark.read.parquet(f"{path}/shards"), "shard")
            .select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents under the 49,000-word vocabulary of ``TOKENIZER_DIR``
    (end id 1) to token files, and return the index that reading them back gives."""
    path = new_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=1)
    return token_file_index(spark, path)
