import pytest

from tessera.llm.scratch import find_package

# Invented texts, with the cases that break careless code: nulls, empty and blank texts,
# repeated rows and ids, a very long text, bytes outside ASCII.
TEXTS = [
    (1, "The river runs under the clear night and the stones keep still. " * 3),
    (2, "The river runs under the clear night and the stones keep still. " * 3),
    (2, "The river runs under the clear night and the stones keep still. " * 3),
    (3, "Released under the MIT License.\nHome | Contact\nA line of its own"),
    (4, "Home | Contact\n  home | contact \nÜber den Wolken  ist es hell"),
    (5, ""), (6, None), (7, "  \n\t "), (None, "no id here"), (None, None),
    (8, "long " * 30_000), (9, "cc by nc cc by nc"), (10, "x"), (11, "\x00   ▁ 😀 é"),
]


@pytest.fixture(scope="session")
def make(spark):
    """A documents table from (doc_id, text) rows, with columns that clash with results."""
    find_package(spark)

    def table(rows):
        return spark.createDataFrame([(i, t, "x", -1, "y") for i, t in rows],
                                     "doc_id long, text string, kept string, n_words int, component_id string").repartition(3)

    return table


@pytest.fixture(scope="session")
def odd_texts(make):
    return make(TEXTS)
