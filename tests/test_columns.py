"""Boundary cases of the scalar column expressions, on rows built here."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tessera.functions import columns as c


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_compact_date_rejects_bad_text(spark):
    got = _one(spark, c.parse_compact_date("v"),
               ["20150301", "20150229", "2015031", " 2015030", "20151301", None, "2015-03-01"])
    assert got == [dt.date(2015, 3, 1), None, None, None, None, None, None]


def test_int_or_default_uses_sentinel(spark):
    got = _one(spark, c.int_or_default("v"), ["223", "", "NaN", " 12", "007", "99999999999", "-3", None])
    assert got == [223, 9999, 9999, 9999, 7, 9999, 9999, 9999]


def test_zodiac_range_ends(spark):
    births = ["19930120", "19930219", "19930220", "19930320", "19930321", "19930420", "19930421",
              "19930521", "19930522", "19930621", "19930622", "19930722", "19930723", "19930823",
              "19930824", "19930923", "19930924", "19931023", "19931024", "19931122", "19931123",
              "19931222", "19931223", "19931231", "19930101", "19930119",
              "19930199", "19930000", "19931300", "2005-01", "1993012", "1993a120", "", None]
    got = _one(spark, c.zodiac_sign("v"), births)
    expected = ["水瓶座", "水瓶座", "双鱼座", "双鱼座", "白羊座", "白羊座", "金牛座", "金牛座",
                "双子座", "双子座", "巨蟹座", "巨蟹座", "狮子座", "狮子座", "处女座", "处女座",
                "天秤座", "天秤座", "天蝎座", "天蝎座", "射手座", "射手座", "摩蝎座", "摩蝎座",
                "摩蝎座", "摩蝎座", "水瓶座", "未知", "未知", "未知", "未知", "未知", "未知", "未知"]
    assert got == expected


def test_sample_guests(spark):
    # The three sample birthdays give Sagittarius, Scorpio and Cancer.
    got = _one(spark, c.zodiac_sign("v"), ["19931221", "19931025", "19920627"])
    assert got == ["射手座", "天蝎座", "巨蟹座"]


def _epoch(local: str) -> int:
    """Epoch seconds of a UTC+8 wall-clock time."""
    t = dt.datetime.fromisoformat(local).replace(tzinfo=dt.timezone(dt.timedelta(hours=8)))
    return int(t.timestamp())


def test_local_time_flags(spark):
    times = ["2015-03-16 04:48", "2015-03-16 04:49", "2015-03-16 07:00", "2015-03-16 07:01",
             "2015-03-16 12:00", "2015-03-16 14:00", "2015-03-16 14:01", "2015-03-16 18:59",
             "2015-03-16 19:00", "2015-03-15 23:59", "2015-04-06 10:00", "2015-04-07 10:00"]
    df = spark.createDataFrame([(_epoch(t),) for t in times], "e long")
    hhmm = c.local_hhmm("e")
    rows = df.select(hhmm.alias("h"), c.is_night(hhmm).alias("n"), c.is_night(hhmm, 448).alias("n448"),
                     c.is_rest_time(hhmm).alias("r"), c.local_date("e").alias("d"),
                     c.is_holiday(c.local_date("e")).alias("hol")).collect()
    assert [r.h for r in rows] == [448, 449, 700, 701, 1200, 1400, 1401, 1859, 1900, 2359, 1000, 1000]
    assert [r.n for r in rows][:4] == [True, True, True, False]
    assert [r.n448 for r in rows][:2] == [True, False]
    assert [r.r for r in rows][4:9] == [True, True, False, False, True]
    assert rows[9].d == dt.date(2015, 3, 15) and rows[9].hol  # a Sunday
    assert rows[10].hol and not rows[11].hol  # 6 April is listed, 7 April a Tuesday


def test_day_of_month_variants(spark):
    days = [dt.date(2015, 3, 31), dt.date(2015, 5, 31), dt.date(2015, 1, 30), dt.date(2015, 4, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(c.day_of_month("d").alias("t"), c.day_of_month("d", shifted=True).alias("s"),
                     c.month_third(c.day_of_month("d")).alias("m")).collect()
    assert [r.t for r in rows] == [31, 31, 30, 15]
    assert [r.s for r in rows] == [1, 1, 2, 15]
    assert [r.m for r in rows] == [3, 3, 3, 2]


def test_adjacent_weekdays(spark):
    df = spark.createDataFrame([(w,) for w in range(1, 8)], "w int")
    rows = df.select(c.prev_weekday("w").alias("p"), c.next_weekday("w").alias("n")).collect()
    assert [r.p for r in rows] == [7, 1, 2, 3, 4, 5, 6]
    assert [r.n for r in rows] == [2, 3, 4, 5, 6, 7, 1]


def test_seeded_uniform_matches_md5(spark):
    ids = [0, 1, 7, 123456789]
    got = _one(spark, c.seeded_uniform(42, "v"), ids, "v long")
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == want


def test_tokens_are_non_blank_runs(spark):
    got = _one(spark, c.tokens("v"), ["  a\tbb  c ", "", "x"])
    assert got == [["a", "bb", "c"], [], ["x"]]


def test_no_python_in_plans(spark):
    df = spark.createDataFrame([("20150301", "19931221")], "a string, b string")
    plan = df.select(c.parse_compact_date("a"), c.zodiac_sign("b"), c.seeded_uniform(1, "a"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert F is not None


def test_digits_before_a_line_end_are_no_number(spark):
    from tessera.functions.columns import int_or_default, parse_compact_date, strict_int
    from tessera.functions.sql import register_functions

    register_functions(spark)
    df = spark.createDataFrame([("12\n",), ("12\r",), ("12",), ("20150301\n",)], "s string")
    rows = df.selectExpr("s", "int_or_default(s) AS sql").collect()
    assert [r.sql for r in rows] == [9999, 9999, 12, 9999]
    assert [r[0] for r in df.select(int_or_default("s")).collect()] == [9999, 9999, 12, 9999]
    assert [r[0] for r in df.select(strict_int("s")).collect()] == [None, None, 12, None]
    assert [r[0] for r in df.select(parse_compact_date("s")).collect()] == [None] * 4


def test_packed_ids_come_back_and_hex_ones_are_short(spark):
    ids = ["00ff", "ab" * 16, "abc", "AB", "", "ab\n", "é", " a", None]
    df = spark.createDataFrame([(v,) for v in ids], "v string").select("v", c.packed_id("v").alias("p"))
    rows = df.select("v", "p", c.unpacked_id("p").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({r.p and bytes(r.p) for r in rows}) == len(ids)
    assert len(rows[1].p) == 17
