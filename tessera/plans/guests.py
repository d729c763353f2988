"""Jobs over the hotel guest register: zodiac signs, their histogram, the row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import ZODIAC_RANGES, ZODIAC_UNKNOWN, zodiac_sign
from tessera.sources.tables import read_table


def _register(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "guest_register")


def guest_zodiac_signs(spark: SparkSession, base: str) -> DataFrame:
    """Each guest with the zodiac sign of the birthday text (unknown when unusable)."""
    return _register(spark, base).select("record_id", "name", "birthday",
                                         zodiac_sign("birthday").alias("sign"))


def guest_zodiac_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Guests per zodiac sign, the unknown bucket included."""
    return (_register(spark, base).groupBy(zodiac_sign("birthday").alias("sign"))
            .agg(F.count(F.lit(1)).alias("n")))


def guest_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the guest register."""
    return _register(spark, base).agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------ DuckDB statements of the results

def _sign_sql() -> str:
    tail = "substring(birthday, 5, 4)"
    whens = " ".join(f"WHEN {tail}::INTEGER BETWEEN {lo} AND {hi} THEN '{label}'"
                     for lo, hi, label in ZODIAC_RANGES)
    return (f"CASE WHEN birthday IS NULL OR length(birthday) <> 8 "
            f"OR NOT regexp_full_match({tail}, '[0-9]{{4}}') THEN '{ZODIAC_UNKNOWN}' "
            f"{whens} ELSE '{ZODIAC_UNKNOWN}' END")


GUEST_ZODIAC_SIGNS_SQL = f"SELECT record_id, name, birthday, {_sign_sql()} AS sign FROM guest_register"
GUEST_ZODIAC_HISTOGRAM_SQL = f"SELECT {_sign_sql()} AS sign, count(*) AS n FROM guest_register GROUP BY 1"
GUEST_COUNT_SQL = "SELECT count(*) AS n FROM guest_register"


def guest_zodiac_histogram_sql(spark: SparkSession, base: str) -> DataFrame:
    """The zodiac histogram written in Spark SQL with the registered column functions."""
    from tessera.functions.sql import register_functions, register_tables

    register_functions(spark)
    register_tables({"guest_register": _register(spark, base)})
    return spark.sql("SELECT zodiac_sign(birthday) AS sign, count(*) AS n "
                     "FROM guest_register GROUP BY zodiac_sign(birthday)")



