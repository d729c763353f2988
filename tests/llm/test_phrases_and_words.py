"""Phrases, repeated passages and spelling variants against plain Python."""

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from tessera.llm import phrases, repeated_passages, spelling
from tests.llm.conftest import TEXTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _best_phrases(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= found[p[i:i + m]]}
        rows = []
        for p in found.keys() - inside:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def _talk():
    """Made-up text with repeated phrases, most of them in one long document."""
    pick = random.Random(5)
    rows = []
    for i in range(80):
        words = [pick.choice("abcdefgh") + pick.choice(["", "x", "Y", "\tz", ",", ". ", "\n"]) for _ in range(pick.randint(0, 60))]
        rows.append((i, " ".join(words), pick.choice(["en", "de", None, ""])))
    return rows + [(90, "only here and nowhere else in this corpus " * 50, "en"), (91, None, "en"), (92, "", None), (92, "a b c d", "en")]


@pytest.mark.parametrize("least,top", [(4, 1_000), (12, 5)])
def test_collocations(spark, odd_texts, least, top):
    rows = _talk()
    docs = spark.createDataFrame([(*r, -1, "x") for r in rows], "doc_id long, text string, lang string, n long, hash string").repartition(3)
    got = phrases.collocations(docs, least, top).collect()
    assert sorted(map(tuple, got)) == _best_phrases([r[1:] for r in rows], least, top)


def test_phrases_missing_from_the_sample_are_found_by_further_passes(spark, odd_texts):
    rows = _talk()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").fillna("und", "lang")
    found, passes = phrases.frequent_phrases(docs, 4, sample=0.0)
    assert passes > 2
    again, _ = phrases.frequent_phrases(docs, 4, sample=0.9)
    facts = ["hash", "size", "n"]
    assert sorted(found.where("size > 0").select(*facts).collect()) == sorted(again.where("size > 0").select(*facts).collect())


def _without_repeats(rows, window):
    """Rows in the order of their ids, equal ones once."""
    first, out = {}, {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), (doc, text, i)) != (doc, text, i):
                gone.update(range(i, i + window))
        out[doc, text] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


def _passages(window):
    pick = random.Random(window)
    source = [f"w{pick.randrange(10_000)}" for _ in range(300)]
    rows = []
    for i in range(70):
        words = [f"own{pick.random()}" for _ in range(pick.randrange(30))]
        for _ in range(pick.randrange(4)):
            at = pick.randrange(280)
            words += source[at:at + pick.randrange(3 * window)] + ["-"] * pick.randrange(2)
        rows.append((100 + i, "  ".join(words)))
    return rows + [(200 + i, " ".join(pick.choice("ab") for _ in range(150))) for i in range(10)]


@pytest.mark.parametrize("window", [1, 5, 20, 47])
@pytest.mark.parametrize("part_bytes", [2_000, 1 << 20])
def test_repeated_passages(make, window, part_bytes):
    rows = [r for r in TEXTS if r[0] is not None] + _passages(window) + [(999, TEXTS[10][1])]
    want = _without_repeats(rows, window)
    got = repeated_passages.drop_repeated_passages(make(rows), window, part_bytes).collect()
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == sorted((doc, *want[doc, text]) for doc, text in rows)


def test_passages_of_rows_without_id_count_as_later(make):
    text = " ".join(map(str, range(30)))
    got = repeated_passages.drop_repeated_passages(make([(None, text), (7, text), (None, None)])).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [("7", text), ("None", ""), ("None", "")]


@pytest.mark.parametrize("window", range(1, 80))
def test_equal_passages_have_an_aligned_anchor(window):
    period, cover, size = repeated_passages.cover_for(window)
    for a in range(period):
        for b in range(period):
            assert any((a + d) % period in cover and (b + d) % period in cover for d in range(window - size + 1))


def _variants(counts, ratio):
    near = {w: {x for x in counts if x != w and _one_edit(w, x)} for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items())


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, odd_texts):
    pick, words = random.Random(4), Counter()
    for _ in range(60):
        base = "".join(pick.choice("aabcÀéÿ") for _ in range(pick.randint(7, 14)))
        for power in range(3):
            for _ in range(4):
                at = pick.randrange(len(base))
                base = base[:at] + pick.choice(["", "a", "b", "é", "aa"]) + base[at + pick.randrange(2):]
                if len(base) >= 7:
                    words[base] = pick.choice([1, 2, 10, 10]) * 10 ** power
    counts = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(counts, ratio=10).collect())) == _variants(words, 10)
    # Large blocks are split into tiles, small ones share one.
    pairs = {(r.word, r.near) for r in spelling.near_words(counts, tile=7).collect()}
    assert pairs == {(a, b) for a in words for b in words if a != b and _one_edit(a, b)}


@pytest.mark.parametrize("one_in", [0, 3])
def test_word_counts(odd_texts, one_in):
    want = Counter()
    for doc, text in TEXTS:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = crc32(f"{'' if doc is None else doc}:{word}".encode())
            if one_in and h % one_in == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            if len(word) >= 4:
                want[word] += 1
    assert {r.word: r.n for r in spelling.word_counts(odd_texts, 4, one_in).collect()} == want


def test_empty_table(make, spark):
    none = make([(1, "x")]).where("false")
    for result in (repeated_passages.drop_repeated_passages(none), spelling.spelling_variants(spelling.word_counts(none)),
                   phrases.collocations(none.withColumnRenamed("kept", "lang"))):
        assert result.count() == 0
