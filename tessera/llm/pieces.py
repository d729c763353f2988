"""SentencePiece encoding and decoding of whole texts by a table of last tokens.

A merge vocabulary gives every prefix of a chunk exactly one last token: a token that
ends there and may stand after the last token of the prefix before it. One pass of an
Aho-Corasick automaton names the tokens that end at each place; a test of neighbouring
pairs (does merging their joined text give the same two tokens back?) picks the one that
counts. The ids then follow from the end of the chunk backwards. No merge queue runs over
the text, and each distinct chunk is encoded once per worker.

Texts are cut into chunks between two characters that stand side by side in no piece,
which no token can cross.
"""

from __future__ import annotations

import functools
import hashlib
import os

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.buffers import ENCODE_BYTES, ChunkStore, Texts, byte_pairs, slices, texts_of
from tessera.llm.scratch import documents


SPACE = "▁"
_NORMAL, _BYTE = 1, 6
_UNKNOWN = -1


class PieceVocabulary:
    """The pieces of a SentencePiece merge model, its encoder and its decoder."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as model

        proto = model.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != model.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("only merge models with byte fallback and unchanged text are supported")
        self.text = [p.piece for p in proto.pieces]
        self.order = {p.piece: (-p.score, i) for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        # May a text be cut between these two bytes (the first times 256 plus the second)?
        self.cuts = np.ones(1 << 16, bool)
        self.cuts.reshape(256, 256)[:, 0x80:0xC0] = False
        for piece in self.order:
            raw = piece.replace(SPACE, " ").encode()
            self.cuts[[a << 8 | b for a, b in zip(raw, raw[1:], strict=False)]] = False
        self.bytes = np.zeros(256, np.int64)
        self.value: dict[int, int] = {}
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                self.value[i] = int(p.piece[3:5], 16)
        self.automaton = ahocorasick.Automaton()
        for piece, (_, i) in self.order.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours of ``text``, best piece first and leftmost among equals."""
        parts = list(text)
        while True:
            joins = [(self.order[j][0], i) for i in range(len(parts) - 1)
                     if (j := parts[i] + parts[i + 1]) in self.order]
            if not joins:
                return parts
            i = min(joins)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Can ``right`` follow ``left``: does their joined text merge into these two?"""
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            a, b = self.text[left], self.text[right]
            if len(self.pairs) > 2_000_000:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(a + b) == [a, b]
        return known

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of one chunk, in which white space is already written as U+2581."""
        last = [_UNKNOWN] * (len(chunk) + 1)
        size = [1] * (len(chunk) + 1)
        done, pairs = 0, self.pairs
        for end, (token, length) in self.automaton.iter(chunk):
            end += 1
            if end <= done:
                continue
            start = end - length
            before = last[start] if start else _UNKNOWN
            if before != _UNKNOWN:
                fits = pairs.get(before << 32 | token)
                if fits is None:
                    fits = self.compatible(before, token)
                if not fits:
                    continue
            last[end], size[end], done = token, length, end
        ids, end = [], len(chunk)
        while end:
            if last[end] == _UNKNOWN:
                ids.extend(self.bytes[list(reversed(chunk[end - 1].encode()))].tolist())
            else:
                ids.append(last[end])
            end -= size[end]
        ids.reverse()
        return ids

    def decode(self, ids: list[int], inner: bool = False) -> str:
        """The text of these ids: bytes joined to characters (each that cannot be read
        becomes U+FFFD), white space restored, and the space before the first word gone
        unless the ids come from ``inner`` parts of a text."""
        out, run = [], bytearray()
        for i in [*ids, None]:
            if i in self.value:
                run.append(self.value[i])
                continue
            if run:
                out.append(run.decode(errors="replace"))
                run.clear()
            if i is not None:
                out.append(self.text[i].replace(SPACE, " "))
        text = "".join(out)
        return text[1:] if ids and not inner and self.text[ids[0]].startswith(SPACE) else text


@functools.cache
def vocabulary(path: str) -> PieceVocabulary:
    """The model at ``path``, loaded once per worker."""
    return PieceVocabulary(path)


def marked(texts: Texts, cuts: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Each non-empty text with a space before it, and the places where chunks start,
    row ends included. U+2581 in a text is the same to the model as a space."""
    if b"\xe2\x96\x81" in texts.data.tobytes():
        rows = [texts[i].replace(b"\xe2\x96\x81", b" ") for i in range(len(texts))]
        texts = texts_of(pa.array(rows, pa.binary()))
    full = np.flatnonzero(np.diff(texts.offsets))
    data = np.insert(texts.data, texts.offsets[full], 32)
    grown = np.zeros(len(texts) + 1, np.int64)
    grown[full + 1] = 1
    offsets = texts.offsets + np.cumsum(grown)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[1:-1] = cuts[byte_pairs(data)]
    cut[offsets] = True
    return Texts(data, offsets), np.flatnonzero(cut)


class _Digests:
    """For each known chunk its ids in decimal, each followed by a comma, and its text as decoded."""

    def __init__(self, path: str):
        self.model = vocabulary(path)
        self.numbers = ChunkStore(self._numbers, np.uint8)
        self.texts = ChunkStore(self._texts, np.uint8)

    def _numbers(self, chunks: list[bytes]) -> list[np.ndarray]:
        encode = self.model.encode_chunk
        return [np.frombuffer(("%d," * len(ids) % tuple(ids)).encode(), np.uint8)
                for ids in (encode(c.decode().replace(" ", SPACE)) for c in chunks)]

    def _texts(self, chunks: list[bytes]) -> list[np.ndarray]:
        # Decoding starts from the ids, put back together from their decimal form.
        store, decode = self.numbers, self.model.decode
        slot = store.slots(chunks)
        out = []
        for s in slot.tolist():
            ids = store.ids[store.starts[s]:store.starts[s + 1]].tobytes()
            text = decode([int(i) for i in ids[:-1].split(b",")], inner=True) if ids else ""
            out.append(np.frombuffer(text.encode(), np.uint8))
        return out


_digests = functools.cache(_Digests)


def _digest_rows(batches, path: str):
    known = _digests(path)
    for batch, texts in slices(batches, "text", ENCODE_BYTES):
        data, bounds = marked(texts, known.model.cuts)
        rows = np.searchsorted(bounds, data.offsets)
        numbers, number_at = known.numbers(data.data, bounds)
        decoded, text_at = known.texts(data.data, bounds)
        commas = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(numbers == 44, out=commas[1:])
        number_at, text_at = number_at[rows], text_at[rows]
        numbers, decoded = memoryview(numbers), memoryview(decoded)
        spans = list(zip(number_at[:-1].tolist(), number_at[1:].tolist(), strict=True))
        parts = list(zip(text_at[:-1].tolist(), text_at[1:].tolist(), strict=True))
        yield pa.RecordBatch.from_arrays([
            batch.column(batch.schema.get_field_index("doc_id")),
            pa.array(np.diff(commas[number_at])),
            # Without the last comma; without the space that was put before the text.
            pa.array([hashlib.sha256(numbers[a:max(a, b - 1)]).hexdigest() for a, b in spans]),
            pa.array([hashlib.sha256(decoded[min(a + 1, b):b]).hexdigest() for a, b in parts]),
        ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def token_digests(docs: DataFrame, model: str) -> DataFrame:
    """Per document: how many ids its text has, and SHA-256 digests of the ids (decimal,
    joined by commas) and of the text decoded from them.

    A null text counts as empty: no ids, and the digest of nothing. Rows are treated one
    by one, so repeated rows and ids stay; columns other than ``doc_id`` and ``text`` are
    ignored. ``model``: path of the model file, readable on every executor.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _digest_rows(batches, model), schema)


def _id_rows(batches, path: str):
    known = _id_store(path)
    for batch, texts in slices(batches, "text", ENCODE_BYTES):
        data, bounds = marked(texts, vocabulary(path).cuts)
        ids, at = known(data.data, bounds)
        at = at[np.searchsorted(bounds, data.offsets)]
        lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("doc_id")), lists], names=["doc_id", "ids"])


@functools.cache
def _id_store(path: str) -> ChunkStore:
    encode = vocabulary(path).encode_chunk
    return ChunkStore(lambda chunks: [np.array(encode(c.decode().replace(" ", SPACE)), np.uint32)
                                      for c in chunks], np.uint32)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the ids of its whole text (an empty list for a null or empty text)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _id_rows(batches, model), f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the text of its ``ids`` (an empty text for null or no ids)."""
    def rows(batches):
        decode = vocabulary(model).decode
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids")).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("doc_id")), pa.array([decode(i or []) for i in ids], pa.string())],
                names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(rows, f"doc_id {kind}, text string")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the 32,000-piece model of ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_digests(documents(spark, folder), model)
