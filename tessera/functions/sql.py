"""Registration of tables and column functions for Spark SQL.

The functions are SQL-bodied temporary functions (``CREATE TEMPORARY FUNCTION
... RETURN expr``): Catalyst inlines them like built-in expressions, so they
work in ``SELECT``, ``WHERE`` and ``GROUP BY`` and never call into Python.
Names are ours; ``isnull`` is already a Spark built-in returning a boolean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.columns import HOLIDAYS_2015, INT_SENTINEL, ZODIAC_RANGES, ZODIAC_UNKNOWN


def _zodiac_body() -> str:
    tail = "substring(b, 5, 4)"
    whens = " ".join(f"WHEN try_cast({tail} AS INT) BETWEEN {lo} AND {hi} THEN '{label}'"
                     for lo, hi, label in ZODIAC_RANGES)
    return (f"CASE WHEN b IS NULL OR length(b) <> 8 OR NOT ({tail} RLIKE '^[0-9]{{4}}\\\\z') "
            f"THEN '{ZODIAC_UNKNOWN}' {whens} ELSE '{ZODIAC_UNKNOWN}' END")


def _holiday_list() -> str:
    return ", ".join(f"DATE'{d}'" for d in HOLIDAYS_2015)


FUNCTIONS = {
    "zodiac_sign": ("b STRING", "STRING", _zodiac_body()),
    "int_or_default": ("s STRING", "INT",
                       f"coalesce(CASE WHEN s RLIKE '^[0-9]+\\\\z' THEN try_cast(s AS INT) END, {INT_SENTINEL})"),
    "compact_date": ("s STRING", "DATE", "CASE WHEN s RLIKE '^[0-9]{8}\\\\z' THEN try_to_date(s, 'yyyyMMdd') END"),
    "is_weekend": ("d DATE", "INT", "CAST(dayofweek(d) IN (1, 7) AS INT)"),
    "is_holiday": ("d DATE", "INT", f"CAST(dayofweek(d) IN (1, 7) OR d IN ({_holiday_list()}) AS INT)"),
    "is_rest_time": ("hhmm INT", "INT", "CAST(hhmm BETWEEN 1200 AND 1400 OR hhmm >= 1900 AS INT)"),
    "is_night": ("hhmm INT", "INT", "CAST(hhmm <= 700 AS INT)"),
    "local_hhmm": ("e BIGINT", "INT",
                   "CAST(floor(pmod(e + 28800, 86400) / 3600) * 100 + floor(pmod(e + 28800, 3600) / 60) AS INT)"),
    "local_day": ("e BIGINT", "DATE", "date_from_unix_date(CAST(floor((e + 28800) / 86400) AS INT))"),
    "month_third": ("dom INT", "INT", "CASE WHEN dom <= 10 THEN 1 WHEN dom <= 20 THEN 2 ELSE 3 END"),
    "prev_weekday": ("w INT", "INT", "(w + 5) % 7 + 1"),
    "next_weekday": ("w INT", "INT", "w % 7 + 1"),
    "zero_if_null": ("n BIGINT", "BIGINT", "coalesce(n, 0)"),
    "one_if_null": ("n BIGINT", "BIGINT", "coalesce(n, 1)"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (args, ret, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {ret} RETURN {body}")
    return list(FUNCTIONS)


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def drop_tables(spark: SparkSession, names) -> None:
    for name in names:
        spark.catalog.dropTempView(name)
