"""Licence statements in documents, found by diagonal voting.

Every run of three words of every text is hashed and joined with the positions of such
runs in known statements. Hits of one statement at the same distance between text and
statement lie on one diagonal; enough different hits there mean that the statement stands
in the text, and a full diagonal that it stands there word for word. Diagonals next to each
other are merged, which bridges a word more or less in the text. The words of such a place
are then compared with the statement, as the notices of related licences differ in little
but the name.

All of it is DataFrame operations inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Phrases that give a label wherever their words stand side by side.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
#: Statements that also count when a few of their words differ. Those of up to five words are
#: hardly more than a name and have to stand there in full.
STATEMENTS = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"],
    "gpl": ["licensed under the gnu general public license",
            "under the terms of the gnu general public license as published by the free software foundation"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license",
             "under the terms of the gnu lesser general public license as published by the free software foundation"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that"],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0"],
    "cc-by-nc": ["creative commons attribution noncommercial"],
    "cc-by-sa": ["creative commons attribution sharealike"],
    "cc-by": ["creative commons attribution 4 0"],
}
#: Names of which one has to stand word for word wherever a statement gives the label.
NAMES = {
    "gpl": ["gnu general public license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "mpl-2": ["mozilla public license"],
}
RUN = 3
MIN_SHARE = 0.75
MAX_SHIFT = 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Runs of digits, letters and characters outside ASCII, A-Z lowered."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def statement_runs(spark: SparkSession, phrases: dict[str, list[str]], statements: dict[str, list[str]]) -> DataFrame:
    """One row per position in each phrase or statement: its hash, number, position, size in
    runs, label, and whether it has to match word for word."""
    rows = []
    texts = [(label, t, exact) for exact, group in ((True, phrases), (False, statements)) for label, ts in group.items() for t in ts]
    for number, (label, text, exact) in enumerate(texts):
        words = re.findall(_WORD, text.lower())
        runs = len(words) - RUN + 1
        if not 1 <= runs <= 63:
            raise ValueError(f"a statement needs {RUN} to {RUN + 62} words: {text!r}")
        rows += [(words[i:i + RUN], number, i, runs, label, exact) for i in range(runs)]
    table = spark.createDataFrame(rows, "words array<string>, statement int, place int, runs int, label string, exact boolean")
    return table.withColumn("run", F.xxhash64(*[F.col("words")[i] for i in range(RUN)])).drop("words")


def _statement_texts(spark: SparkSession, phrases: dict[str, list[str]], statements: dict[str, list[str]]) -> DataFrame:
    """The words of each statement, numbered as in ``statement_runs``, and the names of which it needs one."""
    texts = [(label, t) for group in (phrases, statements) for label, ts in group.items() for t in ts]
    return spark.createDataFrame([(i, " ".join(re.findall(_WORD, t.lower())), NAMES.get(label, [])) for i, (label, t) in enumerate(texts)],
                                 "statement int, wording string, names array<string>")


def _confirmed(words: Column, claim: Column, min_share: float) -> Column:
    """Whether the words at the claimed place are the statement's, but for a few, and hold a name of its licence."""
    start = F.greatest(claim["start"], F.lit(0))
    size = F.size(F.split(claim["wording"], " ")) + claim["last"] - start
    found = F.array_join(F.slice(words, (start + 1).cast("int"), size.cast("int")), " ")
    named = F.exists(claim["names"], lambda n: F.contains(F.concat(F.lit(" "), found, F.lit(" ")), F.concat(F.lit(" "), n, F.lit(" "))))
    alike = F.levenshtein(found, claim["wording"]) <= (1 - min_share) * F.char_length(claim["wording"])
    return alike & (named | (F.size(claim["names"]) == 0))


def license_labels(docs: DataFrame, phrases: dict[str, list[str]] | None = None,
                   statements: dict[str, list[str]] | None = None, min_share: float = MIN_SHARE) -> DataFrame:
    """Per row of ``docs`` the licences that its text names.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for places where
    a phrase stands word for word; ``labels`` with those of statements found by at least
    ``min_share`` of their runs and of their characters; ``score``, the largest such share of runs. Labels are sorted and joined
    by commas, an empty text if there are none. A null text is empty. Repeated rows all stay;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    # A row is found again by its id and its text, as ids may repeat or be null.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"), "text")
    phrases, statements = phrases or PHRASES, statements or STATEMENTS
    known = F.broadcast(statement_runs(spark, phrases, statements))  # a few hundred rows

    runs = rows.where(F.size("words") >= RUN).select(
        "doc_id", "text_hash",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.size("words") - RUN),
                                 lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(RUN)]))).alias("at", "run"))
    own = ["doc_id", "text_hash", "statement", "runs", "label", "exact"]
    # A bit for each position of the statement: repeated rows do not vote twice.
    diagonals = (runs.join(known, "run")
                 .groupBy(*own, (F.col("at") - F.col("place")).alias("start"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("hits")))

    order = Window.partitionBy("doc_id", "text_hash", "statement").orderBy("start")
    near = F.coalesce(F.col("start") - F.lag("start").over(order) <= MAX_SHIFT, F.lit(False)) & ~F.col("exact")
    spans = (diagonals.withColumn("far", (~near).cast("int"))
             .withColumn("span", F.sum("far").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*own, "span")
             .agg(F.min("start").alias("start"), F.max("start").alias("last"), F.bit_count(F.bit_or("hits")).alias("votes"))
             .withColumn("share", F.col("votes") / F.col("runs")))
    whole = F.col("exact") & (F.col("votes") == F.col("runs"))
    claimed = ~F.col("exact") & (F.col("share") >= min_share)
    found = (spans.where(whole | claimed).join(F.broadcast(_statement_texts(spark, phrases, statements)), "statement")
             .groupBy(F.col("doc_id").alias("found_doc"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if(whole).alias("n_base"), F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(whole, F.col("label"))).alias("base"),
        F.collect_set(F.when(claimed, F.struct("start", "last", "wording", "names", "label", "share"))).alias("claims")))

    def joined(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.sort_array(labels), ","), F.lit(""))

    sizes = rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), "text")
    checked = (sizes.join(found, sizes.doc_id.eqNullSafe(found.found_doc) & (sizes.text_hash == found.found_hash), "left")
               .withColumn("words", F.when(F.size("claims") > 0, _words("text")))
               .withColumn("claims", F.filter("claims", lambda c: _confirmed(F.col("words"), c, min_share))))
    return checked.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"), joined(F.array_union("base", F.transform("claims", lambda c: c["label"]))).alias("labels"),
        F.coalesce(F.greatest(F.when(F.col("n_base") > 0, 1.0), F.array_max(F.transform("claims", lambda c: c["share"]))), F.lit(0.0)).alias("score"))


def corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of all documents."""
    return license_labels(read_table(spark, folder, "documents"))
