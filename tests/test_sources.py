"""Text readers and the SQL registration, on small files written here."""

import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessera.functions.sql import register_functions
from tessera.plans import guests, ingest
from tessera.sources import text as tx
from tests.oracle import check_against_sql


def _file(body: str) -> str:
    folder = tempfile.mkdtemp(prefix="lines-")
    path = os.path.join(folder, "input.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(body)
    return path


RANK_SCHEMA = StructType([StructField("url", StringType()), StructField("rank", IntegerType()),
                          StructField("duration", IntegerType())])


def test_read_typed_whitespace(spark):
    path = _file("www.baidu.com 2 3\nwww.sohu.com  1 2  \n")
    rows = tx.read_typed(spark, path, RANK_SCHEMA, sep=tx.WHITESPACE).collect()
    assert [tuple(r) for r in rows] == [("www.baidu.com", 2, 3), ("www.sohu.com", 1, 2)]


def test_read_typed_fails_on_bad_number(spark):
    path = _file("a,1,x\n")
    with pytest.raises(Exception):
        tx.read_typed(spark, path, RANK_SCHEMA).collect()


def test_read_by_arity_drops_other_lengths(spark):
    # Invented register lines: 8 fields, 8 plus trailing commas, 7 fields, separators only.
    path = _file("ana,c1,cy,pv,id1,F,19700105,Elm 4\nben,c2,cy,pv,id2,M,19810630,Oak 9,,\n"
                 "a,b,c,d,e,f,g\n,,,\n")
    schema = StructType([StructField("name", StringType()), StructField("birthday", StringType())])
    rows = tx.read_by_arity(spark, path, schema, 8, positions=[0, 6]).collect()
    assert [tuple(r) for r in rows] == [("ana", "19700105"), ("ben", "19810630")]


def test_read_edges_and_projection(spark):
    path = _file("# comment\n2 1\n\n4 1\n1  2\n")
    assert [tuple(r) for r in tx.read_edges(spark, path).collect()] == [(2, 1), (4, 1), (1, 2)]
    assert [tuple(r) for r in tx.read_edges(spark, path, canonical=True).collect()] == [(1, 2), (1, 4), (1, 2)]
    lines = spark.createDataFrame([("x 3 4",), ("y 5 6 7",)], "value string")
    assert [r.line for r in tx.project_edges(lines).collect()] == ["3 4", "5 6"]


def test_read_vectors_layouts(spark):
    path = _file("k1 k2 1 0.5 2\n")
    row = tx.read_vectors(spark, path, key_cols=("a", "b"), has_label=True).first()
    assert (row.a, row.b, row.label, list(row.features)) == ("k1", "k2", 1.0, [0.5, 2.0])
    bare = tx.read_vectors(spark, _file("1 2 3\n")).first()
    assert list(bare.features) == [1.0, 2.0, 3.0]


def test_read_points_text_dump(spark):
    path = _file("DataPoint(DenseVector(0.5, -1.25, 3.0),-1.0)\nDataPoint(DenseVector(1.0),1.0)\n")
    rows = tx.read_points(spark, path, fmt="text").collect()
    assert [(r.label, list(r.features)) for r in rows] == [(-1.0, [0.5, -1.25, 3.0]), (1.0, [1.0])]
    assert DoubleType() == tx.read_points(spark, path, fmt="text").schema["label"].dataType


def test_sql_functions_in_where_and_group_by(spark):
    register_functions(spark)
    rows = spark.sql(
        "SELECT month_third(d) AS t, count(*) AS n FROM VALUES (1), (10), (11), (31) AS v(d) "
        "WHERE is_night(local_hhmm(1426406400)) = 0 GROUP BY month_third(d) ORDER BY t").collect()
    assert [(r.t, r.n) for r in rows] == [(1, 2), (2, 1), (3, 1)]


@pytest.mark.parametrize("module,name", [
    (guests, "guest_zodiac_histogram_sql"), (ingest, "action_rejection_reasons"),
    (ingest, "late_actions_by_day")])
def test_reports_match_sql(spark, odd_dir, module, name):
    sql = guests.GUEST_ZODIAC_HISTOGRAM_SQL if name == "guest_zodiac_histogram_sql" else \
        getattr(module, name.upper() + "_SQL")
    check_against_sql(getattr(module, name)(spark, odd_dir), odd_dir, sql)


def test_single_sorted_file(spark):
    from pyspark.sql import functions as F

    from tessera.sources.sinks import write_delimited

    df = spark.range(0, 5000, numPartitions=9).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "one")
    write_delimited(df, out, order_by=["k"], single_file=True)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        keys = [int(line.split(",")[0]) for line in fh]
    assert keys == sorted(keys) and len(keys) == 5000


def test_delimited_text_comes_back_unchanged(spark):
    from tessera.sources.sinks import read_delimited, write_delimited

    texts = [" padded ", "", None, 'a "quote"', "back\\slash", "two\nlines", "a,b", '"', "\ttab\t", "plain", "carriage\rreturn", "\r", "\x01"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, a string, b string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "texts")
    returned = write_delimited(df, out)
    stored = read_delimited(spark, out, df.schema)
    for rows in (returned, stored):
        assert [(r.a, r.b) for r in sorted(rows.collect(), key=lambda r: r.n)] == [(t, t) for t in texts]
