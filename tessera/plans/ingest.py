"""Ingest jobs: the raw action log and song catalog typed, deduplicated and stored.

Rejected action rows go to a quarantine table with a reason, so every input row
is either stored (once per distinct row) or quarantined. Tables are replaced as
a whole, so rerunning a job after a failure leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tessera.session import output_path, path_tag
from tessera.sources.music import action_rejection_reason, distinct_by_day, typed_actions, typed_songs
from tessera.sources.sinks import read_table_at, write_table
from tessera.sources.tables import read_table

ACTION_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("song_id", StringType()),
    StructField("action_ts", TimestampType()),
    StructField("action_type", IntegerType()),
    StructField("ds", DateType()),
    StructField("local_date", DateType()),
    StructField("is_late", BooleanType()),
])

SONG_SCHEMA = StructType([
    StructField("song_id", StringType()),
    StructField("artist_id", StringType()),
    StructField("publish_date", DateType()),
    StructField("song_init_plays", IntegerType()),
    StructField("language", IntegerType()),
    StructField("gender", IntegerType()),
])

RAW_ACTION_COLS = ("user_id", "song_id", "gmt_create", "action_type", "ds")


def split_actions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows typed, rejected raw rows with a ``reason``)."""
    tagged = raw.select(*RAW_ACTION_COLS, action_rejection_reason().alias("reason"))
    valid = typed_actions(distinct_by_day(tagged.where(F.col("reason").isNull()).select(*RAW_ACTION_COLS)))
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def action_log_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store the distinct valid actions partitioned by log day and quarantine the rest.
    Returns the stored action table."""
    valid, rejected = split_actions(read_table(spark, base, "song_actions"))
    tag = path_tag(base)
    table = output_path(spark, "actions", tag, "table")
    write_table(valid, table, partition_by=["ds"])
    write_table(rejected, output_path(spark, "actions", tag, "quarantine"))
    return read_table_at(spark, table, ACTION_SCHEMA)


def song_catalog_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store the typed, deduplicated song catalog and return it."""
    path = output_path(spark, "songs", path_tag(base))
    write_table(typed_songs(read_table(spark, base, "songs")), path)
    return read_table_at(spark, path, SONG_SCHEMA)


# ------------------------------------------------ DuckDB statements of the results

SONG_CATALOG_INGEST_SQL = """
SELECT song_id, artist_id,
       CASE WHEN regexp_full_match(publish_time, '[0-9]{8}')
            THEN try_strptime(publish_time, '%Y%m%d')::DATE END AS publish_date,
       CASE WHEN regexp_full_match(song_init_plays, '[0-9]+')
            THEN coalesce(try_cast(song_init_plays AS INTEGER), 9999) ELSE 9999 END AS song_init_plays,
       language, gender
FROM (SELECT DISTINCT * FROM songs)
"""

ACTION_LOG_INGEST_SQL = """
SELECT user_id, song_id, make_timestamp(gmt_create * 1000000) AS action_ts, action_type,
       try_strptime(ds, '%Y%m%d')::DATE AS ds,
       (DATE '1970-01-01' + CAST((gmt_create + 28800) // 86400 AS INTEGER)) AS local_date,
       try_strptime(ds, '%Y%m%d')::DATE > (DATE '1970-01-01' + CAST((gmt_create + 28800) // 86400 AS INTEGER)) AS is_late
FROM (SELECT DISTINCT user_id, song_id, gmt_create, action_type, ds FROM song_actions
      WHERE song_id IS NOT NULL AND action_type IN (1, 2, 3)
        AND regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') IS NOT NULL)
"""


def action_rejection_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality report of the raw action log: rejected rows per reason."""
    _, rejected = split_actions(read_table(spark, base, "song_actions"))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def late_actions_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Logging delay per log day: distinct valid actions, those logged after their
    UTC+8 day, and the late share."""
    valid, _ = split_actions(read_table(spark, base, "song_actions"))
    return (valid.groupBy("ds")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_if("is_late").alias("late"))
            .withColumn("late_share", F.col("late") / F.col("actions")))


ACTION_REJECTION_REASONS_SQL = """
WITH r AS (
  SELECT CASE WHEN song_id IS NULL THEN 'song_id is null'
              WHEN action_type IS NULL THEN 'action_type is null'
              WHEN action_type NOT IN (1, 2, 3) THEN 'unknown action_type'
              WHEN ds IS NULL THEN 'ds is null'
              WHEN NOT regexp_full_match(ds, '[0-9]{8}') OR try_strptime(ds, '%Y%m%d') IS NULL
                THEN 'ds is not a yyyyMMdd date' END AS reason
  FROM song_actions)
SELECT reason, count(*) AS n FROM r WHERE reason IS NOT NULL GROUP BY reason
"""

LATE_ACTIONS_BY_DAY_SQL = f"""
SELECT ds, count(*) AS actions, count(*) FILTER (WHERE is_late) AS late,
       (count(*) FILTER (WHERE is_late))::DOUBLE / count(*) AS late_share
FROM ({ACTION_LOG_INGEST_SQL}) GROUP BY ds
"""
