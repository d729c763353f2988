"""Activity counts over the action log: per artist and day, per song, per day,
per user and song, with running and trailing totals.

Counting is done by conditional aggregates in one pass, after the join with the
song catalog. Spark chooses how to join; partial aggregates run before the rows of
an artist meet.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tessera.functions.columns import (
    HOLIDAYS_2015,
    flag,
    int_or_default,
    is_holiday,
    is_night,
    is_rest_time,
    local_date,
    local_hhmm,
)
from tessera.session import ensure_checkpoint_dir
from tessera.sources.music import COLLECT, DOWNLOAD, PLAY, song_artists, valid_actions, with_log_day

COUNT_COLS = ("plays", "downloads", "collects")


def _type_counts() -> list:
    a = F.col("action_type")
    return [
        F.count_if(a == PLAY).alias("plays"),
        F.count_if(a == DOWNLOAD).alias("downloads"),
        F.count_if(a == COLLECT).alias("collects"),
    ]


def _sum_counts() -> list:
    return [F.sum(c).alias(c) for c in COUNT_COLS]


def artist_day_activity(actions: DataFrame, songs: DataFrame,
                        start: str | None = None, end: str | None = None) -> DataFrame:
    """Plays, downloads and collects per artist and log day (within ``start``..``end``
    when given).

    Counts valid actions on catalog songs; actions on unknown songs are dropped,
    identical repeats count. One row per (artist_id, ds) with at least one action.
    """
    acts = valid_actions(actions, start, end).select("song_id", "ds", "action_type")
    mapping = song_artists(songs)
    # Counts per song and day first: a hot song joins with one row a day.
    song_day = acts.groupBy("song_id", "ds").agg(*_type_counts())
    return (song_day.join(mapping, "song_id")
            .groupBy("artist_id", "ds").agg(*_sum_counts()))


def artist_daily_plays(activity: DataFrame) -> DataFrame:
    """The artist daily play table: rows of ``artist_day_activity`` with at least one play."""
    return activity.where(F.col("plays") > 0).select("artist_id", "ds", "plays")


def observed_days(actions: DataFrame) -> DataFrame:
    """Distinct valid log days of the whole log (any song or action type), ascending."""
    return (with_log_day(actions).select("ds").where(F.col("ds").isNotNull())
            .distinct().orderBy("ds"))


def plays_per_song(actions: DataFrame) -> DataFrame:
    """Plays per non-NULL song id over the whole log, ordered by song id; unknown songs count too."""
    return (actions.where((F.col("action_type") == PLAY) & F.col("song_id").isNotNull())
            .groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
            .orderBy("song_id"))


def day_action_counts(actions: DataFrame) -> DataFrame:
    """Plays, downloads and collects per log day, whatever the song (NULL included)."""
    a = with_log_day(actions).where(F.col("ds").isNotNull()
                                    & F.col("action_type").isin(PLAY, DOWNLOAD, COLLECT))
    return a.groupBy("ds").agg(*_type_counts())


def value_frequencies(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Size of each group of equal values of ``col``; the value itself is dropped."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).select(out)


def running_totals(df: DataFrame, by: Sequence[str], order: str,
                   cols: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Cumulative sums of ``cols`` up to and including each row, per ``by`` in ``order``."""
    w = (Window.partitionBy(*by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select("*", *[F.sum(c).over(w).alias(prefix + c) for c in cols])


def trailing_totals(df: DataFrame, by: Sequence[str], order: str,
                    cols: Sequence[str], n: int = 7, prefix: str = "week_") -> DataFrame:
    """Sums of ``cols`` over the current and ``n - 1`` preceding rows (fewer at the start)."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)
    return df.select("*", *[F.sum(c).over(w).alias(prefix + c) for c in cols])


def entity_day_grid(entities: DataFrame, days: DataFrame, key: str = "artist_id") -> DataFrame:
    """Every entity with every day of ``days`` (a DATE column ``ds``).

    The days are few (one a calendar day at most) and reach each entity as one array, so
    no day is generated that does not occur.
    """
    every = days.select(F.sort_array(F.collect_set("ds"))).scalar()
    return entities.select(key, F.explode(every).alias("ds"))


def artist_audience(actions: DataFrame, songs: DataFrame, window_days: int = 7) -> DataFrame:
    """Per artist and observed log day, different users with a play of the artist: that day
    (``listeners``), over the last ``window_days`` observed days (``week_listeners``), for the
    first time (``new_listeners``) and so far (``total_listeners``).

    Days and artists are those of ``artist_trend``; plays without a user do not count. A user
    is in the trailing count from a play until the window has passed or the next play takes
    over. So each play adds one to the count and takes one off later, and running sums
    replace a distinct count for every window.
    """
    days = observed_days(actions)
    # One row a calendar day at most.
    number = F.broadcast(days.select("ds", F.row_number().over(Window.orderBy("ds")).alias("day")))
    heard = (valid_actions(actions).where((F.col("action_type") == PLAY) & F.col("user_id").isNotNull())
             .select("song_id", "user_id", "ds").distinct()
             .join(song_artists(songs), "song_id").select("artist_id", "user_id", "ds").distinct().join(number, "ds"))
    own = Window.partitionBy("artist_id", "user_id").orderBy("day")
    spans = heard.select("artist_id", "day", F.lead("day").over(own).alias("next"), (F.row_number().over(own) == 1).cast("int").alias("new"))
    changes = (spans.select("artist_id", F.inline(F.array(
                   F.struct("day", F.lit(1).alias("listeners"), "new", F.lit(1).alias("change")),
                   F.struct(F.least("next", F.col("day") + window_days).alias("day"), F.lit(0).alias("listeners"), F.lit(0).alias("new"), F.lit(-1).alias("change")))))
               .groupBy("artist_id", "day").agg(*[F.sum(c).alias(c) for c in ("listeners", "new", "change")]))
    daily = (entity_day_grid(songs.select("artist_id").distinct(), days).join(number, "ds")
             .join(changes, ["artist_id", "day"], "left").fillna(0, ["listeners", "new", "change"]))
    totals = running_totals(daily, ["artist_id"], "ds", ["new", "change"])
    return totals.select("artist_id", "ds", "listeners", F.col("cum_change").alias("week_listeners"),
                         F.col("new").alias("new_listeners"), F.col("cum_new").alias("total_listeners"))


def artist_trend(actions: DataFrame, songs: DataFrame, window_days: int = 7,
                 artist: str | None = None, song: str | None = None) -> DataFrame:
    """Per artist and observed log day: daily counts, running totals and trailing
    totals over the last ``window_days`` observed days.

    Days are the distinct valid log days of the whole log; an artist's idle day
    counts 0, a date absent from the log is skipped. Count rows and zero grid rows
    are unioned and reduced in one aggregate partitioned by artist, and both
    windows then reuse that partitioning. ``artist`` limits the report to one
    artist; ``song`` adds that song's initial plays (``song_init_plays``) to each row.
    """
    if artist is not None:
        songs = songs.where(F.col("artist_id") == F.lit(artist))
    activity = artist_day_activity(actions, songs)
    artists = song_artists(songs).select("artist_id").distinct()
    ensure_checkpoint_dir(actions.sparkSession)
    # The day list (one row per day) is read three times below; keep it once
    # instead of scanning the log's day column each time.
    days = observed_days(actions).checkpoint(eager=True)
    grid = entity_day_grid(artists, days)
    zeros = grid.select("artist_id", "ds", *[F.lit(0).cast("long").alias(c) for c in COUNT_COLS])
    daily = (activity.unionByName(zeros)
             .repartition("artist_id")
             .groupBy("artist_id", "ds").agg(*_sum_counts()))
    with_cum = running_totals(daily, ["artist_id"], "ds", COUNT_COLS)
    trend = trailing_totals(with_cum, ["artist_id"], "ds", COUNT_COLS, n=window_days)
    if song is None:
        return trend
    # One song's attribute, as a scalar subquery (copies of the song agree on it).
    init = (songs.where(F.col("song_id") == F.lit(song))
            .select(F.max(int_or_default("song_init_plays"))).scalar())
    return trend.withColumn("song_init_plays", init)


def action_time_flags(epoch_col: str = "gmt_create", holidays=HOLIDAYS_2015,
                      night_until: int = 700) -> list:
    """Holiday, rest-hour and night flags (0/1) of an epoch-seconds instant in UTC+8."""
    hhmm = local_hhmm(epoch_col)
    return [
        flag(is_holiday(local_date(epoch_col), holidays)).alias("is_holiday"),
        flag(is_rest_time(hhmm)).alias("is_rest"),
        flag(is_night(hhmm, night_until)).alias("is_night"),
    ]


HISTORY_COLS = ("plays", "downloads", "collects", "holiday_plays", "rest_plays", "night_plays")


def user_song_history(actions: DataFrame, before: str = "2015-05-01",
                      holidays=HOLIDAYS_2015, night_until: int = 700) -> DataFrame:
    """Six counts per user and song over valid actions logged before ``before``:
    plays, downloads, collects, and plays on holidays, in rest hours and at night."""
    day_before = (_dt.date.fromisoformat(before) - _dt.timedelta(days=1)).isoformat()
    acts = (valid_actions(actions, end=day_before)
            .select("user_id", "song_id", "action_type",
                    *action_time_flags(holidays=holidays, night_until=night_until)))
    play = F.col("action_type") == PLAY
    return acts.groupBy("user_id", "song_id").agg(
        *_type_counts(),
        F.count_if(play & (F.col("is_holiday") == 1)).alias("holiday_plays"),
        F.count_if(play & (F.col("is_rest") == 1)).alias("rest_plays"),
        F.count_if(play & (F.col("is_night") == 1)).alias("night_plays"),
    )

def weekly_chart(actions: DataFrame, songs: DataFrame, size: int = 100) -> DataFrame:
    """Per week (Monday to Sunday) the catalog songs among the ``size`` most played.

    Songs with equal plays share a place, so a chart can hold more than ``size`` songs.
    ``previous_place`` is the place in the calendar week before, NULL if the song was not
    on that chart; ``weeks_on_chart`` counts charts with the song so far.
    """
    week = F.date_trunc("week", "ds").cast("date")
    plays = (valid_actions(actions).where(F.col("action_type") == PLAY)
             .groupBy(week.alias("week_start"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
             .join(song_artists(songs), "song_id"))
    # Spark cuts each task's rows to the chart size before they meet in a week's window.
    chart = (plays.withColumn("place", F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("plays"))))
             .where(F.col("place") <= size))
    by_song = Window.partitionBy("song_id").orderBy("week_start")
    week_before = F.lag("week_start").over(by_song) == F.date_sub("week_start", 7)
    return chart.select("week_start", "song_id", "artist_id", "plays", "place",
                        F.when(week_before, F.lag("place").over(by_song)).alias("previous_place"),
                        F.row_number().over(by_song).alias("weeks_on_chart"))


def listening_sessions(actions: DataFrame, gap: int = 1_800) -> DataFrame:
    """One row per listening session: a longest run of one user's ``typed_actions`` rows in
    which each comes at most ``gap`` seconds after the one before. Actions without an
    instant belong to no session; those without a user count as one user's.

    A day's actions of a user are cut into runs first, so no task sorts all that a busy
    user ever did. Only runs near midnight can go on in another day, and only they are
    shuffled again to be joined.
    """
    at = F.unix_seconds("action_ts")
    timed = actions.where("action_ts is not null").select(
        "user_id", "song_id", at.alias("at"), F.floor(at / 86_400).alias("day"), (F.col("action_type") == PLAY).alias("play"))

    def started(begin: str, end: str, rows: WindowSpec) -> Column:
        new = F.coalesce(F.col(begin) - F.lag(end).over(rows) > gap, F.lit(True))
        return F.when(new, F.col(begin))

    def latest(begin: str, rows: WindowSpec) -> Column:
        return F.max(begin).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    day = Window.partitionBy("user_id", "day").orderBy("at")
    runs = (timed.withColumn("begin", started("at", "at", day)).withColumn("run", latest("begin", day))
            .withColumn("until", F.max("at").over(Window.partitionBy("user_id", "day", "run"))))
    songs = runs.groupBy("user_id", "day", "run", "until", "song_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if("play").alias("plays"))
    goes_on = (F.col("run") - F.col("day") * 86_400 < gap) | ((F.col("day") + 1) * 86_400 - F.col("until") <= gap)

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("user_id", *keys).agg(
            F.timestamp_seconds(F.min("run")).alias("session_start"), F.timestamp_seconds(F.max("until")).alias("session_end"),
            F.sum("actions").alias("actions"), F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("songs")).drop(*keys)

    user = Window.partitionBy("user_id").orderBy("run")
    sessions = (runs.where(goes_on).select("user_id", "run", "until").distinct()
                .withColumn("begin", started("run", "until", user)).withColumn("session", latest("begin", user))
                .select(F.col("user_id").alias("owner"), F.col("run").alias("place"), "session"))
    joined = (songs.where(goes_on).join(sessions, F.col("user_id").eqNullSafe(F.col("owner")) & (F.col("run") == F.col("place")))
              .groupBy("user_id", "session", "song_id")
              .agg(F.min("run").alias("run"), F.max("until").alias("until"), F.sum("actions").alias("actions"), F.sum("plays").alias("plays")))
    return summed(songs.where(~goes_on), "day", "run").union(summed(joined, "session"))
