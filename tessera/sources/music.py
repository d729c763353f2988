"""Typed views of the music service's raw tables: action log, song catalog, calendar.

The raw tables keep dates as ``yyyyMMdd`` text and counts as free text; these
functions type them once, on load, and drop what cannot be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import (
    int_or_default,
    local_date,
    parse_compact_date,
)

PLAY, DOWNLOAD, COLLECT = 1, 2, 3
ACTION_TYPES = (PLAY, DOWNLOAD, COLLECT)


def with_log_day(actions: DataFrame) -> DataFrame:
    """Replace the text ``ds`` by the parsed log day (NULL when not a real ``yyyyMMdd`` date)."""
    return actions.withColumn("ds", parse_compact_date("ds"))


def compact(day: str) -> str:
    """``yyyy-MM-dd`` to the log's ``yyyyMMdd`` text."""
    return day.replace("-", "")


def log_day_between(start: str | None, end: str | None) -> F.Column:
    """A predicate on the raw ``ds`` text keeping days from ``start`` to ``end``
    (``yyyy-MM-dd``, inclusive, either may be None). Eight-digit day texts order
    like the dates they name, so the predicate reaches the Parquet scan and skips
    row groups outside the range; rows it keeps are still parsed and checked."""
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("ds") >= F.lit(compact(start)))
    if end:
        cond = cond & (F.col("ds") <= F.lit(compact(end)))
    return cond


def valid_actions(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Actions that can be counted: a song, a known action type (1 play, 2 download,
    3 collect) and a real log day, optionally within ``start``..``end``. Identical
    repeated rows are kept: each counts."""
    raw = actions.where(log_day_between(start, end)) if (start or end) else actions
    return (
        with_log_day(raw)
        .where(F.col("song_id").isNotNull()
               & F.col("action_type").isin(*ACTION_TYPES)
               & F.col("ds").isNotNull())
    )


def action_rejection_reason() -> F.Column:
    """Why a raw action row is unusable, or NULL when it is valid."""
    ds = parse_compact_date("ds")
    return (
        F.when(F.col("song_id").isNull(), F.lit("song_id is null"))
        .when(F.col("action_type").isNull(), F.lit("action_type is null"))
        .when(~F.col("action_type").isin(*ACTION_TYPES), F.lit("unknown action_type"))
        .when(F.col("ds").isNull(), F.lit("ds is null"))
        .when(ds.isNull(), F.lit("ds is not a yyyyMMdd date"))
    )


def distinct_by_day(actions: DataFrame) -> DataFrame:
    """The distinct rows of the raw log, those of a day in as few partitions as their number
    needs. They are shuffled once, for both: equal rows are next to each other in this order."""
    return actions.repartitionByRange(F.col("ds"), *[F.col(c) for c in actions.columns if c != "ds"]).distinct()


def typed_actions(actions: DataFrame) -> DataFrame:
    """Valid actions with typed columns: the instant, the log day, the local (UTC+8)
    day of the instant and whether the row was logged later than that day."""
    return (
        valid_actions(actions)
        .select(
            "user_id",
            "song_id",
            F.timestamp_seconds("gmt_create").alias("action_ts"),
            "action_type",
            "ds",
            local_date("gmt_create").alias("local_date"),
        )
        .withColumn("is_late", F.col("ds") > F.col("local_date"))
    )


def song_artists(songs: DataFrame) -> DataFrame:
    """Distinct (song_id, artist_id) pairs of the catalog: the song-to-artist mapping."""
    return songs.select("song_id", "artist_id").distinct()


def typed_songs(songs: DataFrame) -> DataFrame:
    """The catalog with identical repeats removed and typed columns.

    ``publish_date`` is NULL unless ``publish_time`` is a real ``yyyyMMdd`` date;
    ``song_init_plays`` is 9999 unless the text is ASCII digits fitting an INT.
    """
    return (
        songs.distinct()
        .select(
            "song_id",
            "artist_id",
            parse_compact_date("publish_time").alias("publish_date"),
            int_or_default("song_init_plays").alias("song_init_plays"),
            F.col("language").cast("int").alias("language"),
            F.col("gender").cast("int").alias("gender"),
        )
    )


def typed_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows with a DATE key: ``ds``, ``weekday`` (1 Monday .. 7 Sunday), ``is_holiday``."""
    return calendar.select(
        parse_compact_date("ds").alias("ds"),
        F.col("weekday").cast("int").alias("weekday"),
        F.col("is_holiday").cast("int").alias("is_holiday"),
    )
