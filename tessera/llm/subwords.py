"""Encoding of whole texts with the ``tokenizers`` library at corpus speed.

Both supported vocabularies cut a text by a pattern before they merge, and never
across certain places. Texts are cut there into short chunks; each distinct chunk is
encoded by the library once per worker, and the ids of a text are put together from
its chunks. The ids equal those of the library for the whole text.
"""

from __future__ import annotations

import functools

import numpy as np

from tessera.llm.buffers import ChunkStore, Texts, byte_pairs

def _cut_table() -> np.ndarray:
    """May a text be cut between two bytes (the first times 256 plus the second)?"""
    cut = np.zeros((256, 256), bool)
    cut[33:, 32] = True
    # Last bytes of white space outside ASCII, which may run on into spaces.
    cut[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF], 32] = False
    letters = [*range(65, 91), *range(97, 123)]
    # Marks that no pattern joins with a letter; the apostrophe (contractions) and the
    # angle brackets and bar of special tokens are left out.
    marks = list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")
    cut[np.ix_(letters, marks)] = cut[np.ix_(marks, letters)] = True
    return cut.ravel()


_CUTS = _cut_table()


def chunk_bounds(texts: Texts) -> np.ndarray:
    """Places where a text can be cut without changing its ids, row ends included.

    Cuts are made before a space that follows neither white space nor a byte that may
    end it, and between an ASCII letter and a punctuation mark.
    """
    data, n = texts.data, len(texts.data)
    cut = np.zeros(n + 1, bool)
    if n > 1:
        cut[1:n] = _CUTS[byte_pairs(data)]
        # A two-byte Latin letter is no white space, whatever its last byte.
        cut[2:n] |= (data[2:] == 32) & (data[:-2] == 0xC3)
    cut[texts.offsets] = True
    return np.flatnonzero(cut)


@functools.cache
def _store(path: str) -> ChunkStore:
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    wide = tokenizer.get_vocab_size() > 1 << 16

    def encode(chunks: list[bytes]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)
        return [np.array(e.ids, np.uint32 if wide else np.uint16) for e in found]

    return ChunkStore(encode, np.uint32 if wide else np.uint16)


def encode_texts(texts: Texts, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and where each text's begin (one entry more
    than texts). ``tokenizer``: path of the vocabulary file."""
    bounds = chunk_bounds(texts)
    ids, at = _store(tokenizer)(texts.data, bounds)
    return ids, at[np.searchsorted(bounds, texts.offsets)]


def with_end(ids: np.ndarray, at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end`` after each text's."""
    return np.insert(ids, at[1:], end), at + np.arange(len(at))
