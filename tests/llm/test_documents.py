"""Document operators against plain Python on small tables."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import licenses, line_dedup, ngram_join, quality, repeated_bytes, toxicity
from tests.conftest import data_root
from tests.llm.conftest import TEXTS

BLANK = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _near_copies():
    import random

    pick, rows = random.Random(2), []
    for _ in range(40):
        base = [pick.choice("abcdefgh") + pick.choice("xyz") for _ in range(pick.randint(1, 90))]
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice("pqr")
            rows.append((100 + len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_linked_components(make, size, percent):
    rows = [r for r in TEXTS if r[0] is not None] + _near_copies()
    sets = []
    for _, text in rows:
        w = _words((text or "").translate(LOWER))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(doc, least.get(top(i), doc))
    want = sorted((doc, len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(rows))
    docs = make(rows)
    measure = ngram_join.Measure(size, percent)
    assert sorted(map(tuple, ngram_join.linked_components(docs, measure).collect())) == want
    kept = sorted(r.doc_id for r in ngram_join.one_of_each_component(docs, measure).collect())
    assert kept == sorted({doc for doc, _, component in want if doc == component})


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_keep_a_common_key(percent):
    import numpy as np

    from tessera.llm.buffers import mix

    pick, linked = np.random.default_rng(1), 0
    for _ in range(2_000):
        size = int(pick.integers(1, 300))
        changed = int(pick.integers(0, size // 4 + 1))
        a = np.unique(mix(pick.integers(0, 1 << 60, size).astype(np.uint64)))
        b = np.unique(np.concatenate([pick.permutation(a)[changed // 2:], mix(pick.integers(0, 1 << 60, changed - changed // 2).astype(np.uint64))]))
        both = len(np.intersect1d(a, b))
        if 100 * both < percent * (len(a) + len(b) - both):
            continue
        linked += 1
        common = np.intersect1d(ngram_join._all_keys([a], percent), ngram_join._all_keys([b], percent))
        for shared in (lambda h: np.ones(len(h), bool), lambda h, common=common: np.isin(h, common)):
            assert len(np.intersect1d(*ngram_join._needed_keys([a, b], percent, shared)))
    assert linked > 500


def test_texts_like_no_other_keep_no_keys_however_many_there_are(make, monkeypatch):
    staged, seen = ngram_join.staged, []

    def watched(df, name):
        seen.append(staged(df, name))
        return seen[-1]

    monkeypatch.setattr(ngram_join, "staged", watched)
    docs = make([(i, " ".join(f"w{i}x{j}" for j in range(300))) for i in range(60)])  # made-up words, each used once
    # With so few bits, even these texts have more keys than the filter has places.
    assert ngram_join.linked_components(docs, filter_bits=10).where("doc_id <> component_id").count() == 0
    assert seen[0].agg(F.sum(F.size("keys"))).first()[0] == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(make, keep_first):
    rows = [r for r in TEXTS if r[0] is not None]
    count, first = Counter(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        for key in {x.strip(BLANK).translate(LOWER) for x in (text or "").split("\n")}:
            count[key] += 1
            first.setdefault(key, doc)
    want = []
    for doc, text in rows:
        out, seen = [], set()
        for line in (text or "").split("\n"):
            key = line.strip(BLANK).translate(LOWER)
            if not key or count[key] < 2 or keep_first and first[key] == doc and key not in seen:
                out.append(line)
            seen.add(key)
        want.append((doc, "\n".join(out), len((text or "").split("\n"))))
    got = line_dedup.drop_shared_lines(make(rows), min_documents=2, keep_first=keep_first)
    assert sorted((r.doc_id, r.text, r.n_lines) for r in got.collect()) == sorted(want)


def test_near_duplicates_keep_other_texts_of_a_repeated_id(make):
    copied = "one two three four five six seven eight nine ten"
    rows = [(1, copied), (2, copied), (2, "a text of its own that no other row has in it"), (3, "first of two texts under the same number"),
            (3, "second of them and nothing like the other one"), (3, "second of them and nothing like the other one")]
    got = ngram_join.one_of_each_component(make(rows)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted({*rows} - {(2, copied)})


@pytest.mark.parametrize("stage", ["line dedup", "near duplicates", "repeated passages"])
def test_stages_keep_columns_named_like_their_own(spark, make, stage):
    names = ["lost_lines", "Lost_Doc", "lost_hash", "Cut_Spans", "cut_doc", "cut_hash", "copy", "Copy_", "text_hash", "doc", "first_doc", "line", "set_a"]
    docs = make([(i, f"A line of its own, number {i}.\nThe same words stand here in every one of them.") for i in range(12)])
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.lit(i))
    got = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert got.columns == docs.columns
    rows = got.collect()
    assert rows and all([r[n] for n in names] == [*range(len(names))] for r in rows)


def test_a_text_with_many_copies_reaches_packing_once(spark, make):
    text = "The old mill stands by the river and nobody has opened its door.\nIts wheel turned for the last time in a dry summer."
    docs = make([(i, text) for i in range(12)] + [(50, "Another text that nothing else repeats, not even in part.")])
    names = [name for name, _ in corpus_pipeline.STAGES]
    for _, stage in corpus_pipeline.STAGES[names.index("line dedup"):names.index("packing")]:
        docs = stage(spark, docs, "")
    assert [r.text for r in docs.collect() if r.text and "mill" in r.text] == [text]


@pytest.mark.parametrize("length", [20, 50])
def test_repeated_bytes(make, length):
    rows = [r for r in TEXTS if r[0] is not None and len(r[1] or "") < 10_000] + _near_copies()[:60]
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            first[raw[i:i + length]] = min(doc, first.get(raw[i:i + length], doc))
    want = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = {j for i in range(len(raw) - length + 1) if first[raw[i:i + length]] < doc for j in range(i, i + length)}
        want.append((doc, bytes(b for i, b in enumerate(raw) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    got = repeated_bytes.drop_repeated_bytes(make(rows), length).collect()
    assert sorted((r.doc_id, bytes(r.text), r.n_removed, r.n_spans) for r in got) == sorted(want)


def test_quality_statistics(odd_texts):
    want = []
    for doc, text in TEXTS:
        w, text = _words(text), text or ""
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        filled = [x for x in text.split("\n") if _words(x)]
        failed = len(w) < 50 or 2 * len(again) > len(w)
        want.append((str(doc), len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(again), failed))
    got = quality.quality_verdicts(odd_texts).collect()
    assert sorted((str(r[0]), *r[1:7]) for r in got) == sorted(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_compression_bands_refuse_noise_and_repetition(make):
    import base64
    import random

    pick = random.Random(1)
    noise = " ".join(base64.b85encode(pick.randbytes(60)).decode() for _ in range(100))
    prose = " ".join("".join(pick.choice(["th", "er", "on", "an", "re", "he"]) for _ in range(pick.randint(1, 4))) for _ in range(900))
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(make([(1, noise), (2, prose)])).collect()}
    assert kept == {1: False, 2: True}


def test_compression_bands_tell_broken_up_text_from_clean_text(spark):
    folder = os.path.join(data_root(), "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = quality.corpus_quality(spark, folder).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    junk, clean = ([r.kept for r in rows if r.quality == q] for q in (0, 1))
    assert junk.count(False) >= 0.3 * len(junk) > 0
    assert clean.count(True) >= 0.98 * len(clean) > 0


def test_license_places(odd_texts):
    got = {(r.doc_id, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.license_labels(odd_texts).collect()}
    assert {(3, 1, 1, 1, "mit"), (9, 2, 0, 3, "cc-by-nc"), (6, 0, None, None, "")} <= got


def test_license_notices_of_source_files(make):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the {} "
              "as published by the Free Software Foundation; either version 2 of the License, or any later version.")
    names = {1: "GNU General Public License", 2: "GNU General Public License version 2", 3: "GNU Lesser General Public License",
             4: "GNU Affero General Public License", 5: "GNU Library General Public License"}
    rows = [(i, notice.format(name)) for i, name in names.items()] + [(6, notice.format(names[1]).replace("published by the", "issued by the"))]
    found = {r.doc_id: r.labels for r in licenses.license_labels(make(rows)).collect()}
    assert found == {1: "gpl", 2: "gpl", 3: "lgpl", 4: "", 5: "lgpl", 6: "gpl"}


def test_license_scan_stays_in_the_jvm(odd_texts):
    plan = licenses.license_labels(odd_texts)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_toxicity_on_held_out_documents(spark, make):
    import random

    pick, rows, labels = random.Random(3), [], []
    for i in range(600):
        words = [pick.choice("abcdefghij") * pick.randint(1, 3) + pick.choice("xyz") for _ in range(pick.randint(10, 80))]
        toxic = i % 6 == 0
        if toxic:  # invented abuse
            for _ in range(2):
                words.insert(pick.randrange(len(words)), pick.choice(["grumphead", "grumphish", "snorkwit"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    scored = toxicity.toxicity_scores(make(rows + [(1000, None), (None, "")]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = {r.doc_id: r for r in scored.collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i in range(600) if found[i].held_out} == set(held)
    assert sum(found[i].predicted == (i % 6 == 0) for i in held) >= 0.95 * len(held)
    assert found[1000].predicted == 0 and 0 <= found[None].score <= 1


def test_without_labels_nothing_is_toxic(spark, odd_texts):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.toxicity_scores(odd_texts, none).collect()} == {0}
