"""Encoders, token files and packing against the tokenizer libraries."""

import hashlib
import os
import random
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import packing, pieces, subwords, token_files
from tessera.llm.buffers import texts_of
from tests.llm.conftest import TEXTS

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [*"abctheing. \n\té▁’1😀\x00<>", "  ", " a", "the", "'s", "'ll", " " * 17, "<0x0A>", "É", " ", "́"]


def _random_texts(n):
    pick = random.Random(4)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_ids_equal_the_library(name):
    from tokenizers import Tokenizer

    texts = _random_texts(5_000) + [t or "" for _, t in TEXTS]
    ids, at = subwords.encode_texts(texts_of(pa.array(texts)), f"{FOLDER}/{name}")
    whole = Tokenizer.from_file(f"{FOLDER}/{name}").encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)] == [e.ids for e in whole]


def test_pieces_equal_the_library(make):
    import sentencepiece

    model = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = TEXTS + list(enumerate(_random_texts(3_000), 100))
    want = []
    for i, text in rows:
        ids = library.encode(text or "")
        want.append((str(i), len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    docs = make(rows)
    assert sorted((str(r[0]), *r[1:]) for r in pieces.token_digests(docs, model).collect()) == sorted(want)
    back = pieces.decode_documents(pieces.encode_documents(docs, model), model)
    assert sorted(r.text for r in back.collect()) == sorted((t or "").replace("▁", " ") for _, t in rows)


def test_token_files_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path, name = tempfile.mkdtemp(prefix="tokens-") + "/files", f"{FOLDER}/word_bpe_49k.json"
    token_files.write_token_files(odd_texts, path, name, end=1)
    library = Tokenizer.from_file(name)
    want = sorted((i if i is not None else -1, library.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in TEXTS)
    got = token_files.read_token_files(spark, path).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, list(r.ids)) for r in got) == want
    assert [list(r.ids) for r in token_files.read_token_files(spark, path, doc_id=9).collect()] == [ids for i, ids in want if i == 9]
    start = 0
    for r in sorted(token_files.token_file_index(spark, path).collect(), key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    assert start == sum(len(ids) for _, ids in want)


def test_lower_bound_and_best_fit():
    pick = np.random.default_rng(2)
    for _ in range(50):
        lengths = pick.integers(1, 21, pick.integers(1, 60))
        place, offset, free = packing.best_fit_decreasing(lengths, 20)
        assert packing.lower_bound(np.bincount(lengths, minlength=21)) <= len(free)
        assert (np.bincount(place, lengths) + free == 20).all()
    assert packing.lower_bound(np.bincount([11] * 5, minlength=21)) == 5


def test_packing_keeps_every_token(odd_texts):
    from tokenizers import Tokenizer

    name = f"{FOLDER}/byte_bpe_50k.json"
    rows = packing.pack(packing.token_pieces(odd_texts, name, 0, 64), 64, group_pieces=5).collect()
    library, want = Tokenizer.from_file(name), []
    for i, t in TEXTS:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        want += [(str(i), n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_empty_table(make):
    none = make([(1, "x")]).where("false")
    assert pieces.token_digests(none, f"{FOLDER}/piece_bpe_32k.model").count() == 0
    assert packing.pack_documents(none).count() == 0


def test_packing_stops_at_its_lower_bound(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(packing, "kept", lambda df, keep=packing.kept: rounds.append(1) or keep(df))
    packed = packing.pack(spark.range(40).selectExpr("id", "5L AS length"), 8, group_pieces=10)
    assert packed.select("sequence_id").distinct().count() == 40 and len(rounds) == 1
