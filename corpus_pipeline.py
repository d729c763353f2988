"""From raw documents to packed training sequences.

The stages run in order, each over all that the one before it kept: toxic documents go,
lines that many documents share stay only where they stand first, one document of each
group of near duplicates stays, passages that an earlier document has go, and what is left
is packed into sequences of 2,048 tokens. Every stage but the last returns the columns of
its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, ngram_join, packing, repeated_bytes, scratch, toxicity
from tessera.sources.tables import read_table


def _sized(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` as it is after a change of the text."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted to be toxic, learnt from the folder's ``labels``."""
    scratch.find_package(spark)
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which lines that ten or more of them have stand only the first time, so
    that one copy of a text found that often is left."""
    scratch.find_package(spark)
    return _sized(line_dedup.drop_shared_lines(docs, keep_first=True), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles."""
    scratch.find_package(spark)
    return ngram_join.one_of_each_component(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 50 bytes and more that an earlier one has."""
    scratch.find_package(spark)
    return _sized(repeated_bytes.drop_repeated_bytes(docs, characters=True), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents and their places in sequences."""
    scratch.find_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written to the shared
    folder before the next stage starts."""
    docs = scratch.documents(spark, folder)
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = scratch.staged(docs, name.replace(" ", "-"))
    return docs
