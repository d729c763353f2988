"""Jobs over the music service's action log, song catalog and calendar:
activity counts, trends, history profiles and the forecast feature matrices."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.operators import activity as act
from tessera.operators import features as feat
from tessera.operators.recommend import recommend_songs
from tessera.plans._sql import (
    ARTIST_ACTIONS,
    ARTIST_DAILY_PLAYS,
    CALENDAR,
    VALID_ACTIONS,
    compact_date,
)
from tessera.session import output_path, path_tag
from tessera.sources.music import PLAY, log_day_between, typed_calendar, typed_songs, valid_actions
from tessera.sources.sinks import read_table_at, write_delimited, write_table
from tessera.sources.tables import read_table

# Periods of the forecast, inclusive. 31 August belongs to none of them.
MARCH_APRIL = feat.Period("2015-03-01", "2015-04-30")
MAY_JUNE = feat.Period("2015-05-01", "2015-06-30")
JULY_AUGUST = feat.Period("2015-07-01", "2015-08-30")
SEPTEMBER_OCTOBER = feat.Period("2015-09-01", "2015-10-30")


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "song_actions")


def _songs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "songs")


def _calendar(spark: SparkSession, base: str) -> DataFrame:
    return typed_calendar(read_table(spark, base, "calendar_days"))


def _activity(spark: SparkSession, base: str) -> DataFrame:
    return act.artist_day_activity(_actions(spark, base), _songs(spark, base))


# ---------------------------------------------------------------- activity

def artist_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per artist and observed log day: counts, running totals, seven-observed-day totals."""
    return act.artist_trend(_actions(spark, base), _songs(spark, base))


def artist_audience_report(spark: SparkSession, base: str) -> DataFrame:
    """Different listeners of every artist: each day, in the trailing week, new, and so far."""
    return act.artist_audience(_actions(spark, base), _songs(spark, base))


def daily_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Plays, downloads and collects per artist and log day (0 for absent types)."""
    return _activity(spark, base)


def observed_days(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid log days of the whole log, ascending."""
    return act.observed_days(_actions(spark, base))


def plays_per_song(spark: SparkSession, base: str) -> DataFrame:
    """Plays per song id over the whole log, ordered by song id."""
    return act.plays_per_song(_actions(spark, base))


ARTIST_DAILY_PLAYS_SCHEMA = StructType([
    StructField("artist_id", StringType()),
    StructField("ds", DateType()),
    StructField("plays", LongType()),
])


def artist_daily_plays(spark: SparkSession, base: str) -> DataFrame:
    """Build and store the artist daily play table, partitioned by day; a rerun replaces it.
    Returns the stored table."""
    path = output_path(spark, "artist_daily_plays", path_tag(base))
    # Rebalance by day: AQE sizes the write tasks, splitting heavy days, merging light ones.
    write_table(act.artist_daily_plays(_activity(spark, base)).hint("rebalance", "ds"), path,
                partition_by=["ds"])
    return read_table_at(spark, path, ARTIST_DAILY_PLAYS_SCHEMA)


def play_count_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Sizes of the groups of equal daily play counts in the artist daily play table."""
    return act.value_frequencies(act.artist_daily_plays(_activity(spark, base)), "plays")


def user_song_history(spark: SparkSession, base: str) -> DataFrame:
    """Six activity counts per user and song before May 2015."""
    return act.user_song_history(_actions(spark, base), before=MAY_JUNE.start)


ACTION_FEATURE_SCHEMA = StructType([
    StructField("user_id", StringType()),
    StructField("song_id", StringType()),
    StructField("gmt_create", LongType()),
    StructField("action_type", IntegerType()),
    StructField("ds", DateType()),
    StructField("is_holiday", IntegerType()),
    StructField("is_rest", IntegerType()),
    StructField("is_night", IntegerType()),
    *[StructField(c, LongType()) for c in act.HISTORY_COLS],
    StructField("artist_id", StringType()),
    StructField("publish_date", DateType()),
    StructField("song_init_plays", IntegerType()),
    StructField("language", IntegerType()),
    StructField("gender", IntegerType()),
])


def action_features(actions: DataFrame, songs: DataFrame, target: feat.Period = MAY_JUNE) -> DataFrame:
    """One feature row per action logged in ``target`` (any type, NULL songs included):
    the action, its time flags, the user-song counts before the period and the song's
    typed attributes (NULL when the song is unknown)."""
    rows = (act.with_log_day(actions.where(log_day_between(target.start, target.end)))
            .where(target.contains("ds"))
            .select("user_id", "song_id", "gmt_create", "action_type", "ds",
                    *act.action_time_flags()))
    history = act.user_song_history(actions, before=target.start)
    # Six columns per song: a tighter bound than for narrow key tables.
    catalog = typed_songs(songs)
    joined = (rows.join(history, ["user_id", "song_id"], "left")
              .join(catalog, "song_id", "left"))
    return joined.select(
        "user_id", "song_id", "gmt_create", "action_type", "ds", "is_holiday", "is_rest", "is_night",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in act.HISTORY_COLS],
        "artist_id", "publish_date", "song_init_plays", "language", "gender",
    )


def action_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the May-June action feature rows as header-less CSV sorted by user, and return them."""
    df = action_features(_actions(spark, base), _songs(spark, base))
    path = output_path(spark, "action_feature_table", path_tag(base))
    return write_delimited(df, path, order_by=["user_id"])


# ---------------------------------------------------------------- profiles

def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per artist and weekday: plays, downloads, collects over March-April 2015."""
    activity = _span_activity(_actions(spark, base), _songs(spark, base), MARCH_APRIL, MARCH_APRIL)
    return feat.weekday_profile(activity, _calendar(spark, base), MARCH_APRIL)


def holiday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per artist and holiday flag: plays, downloads, collects over March-April 2015."""
    activity = _span_activity(_actions(spark, base), _songs(spark, base), MARCH_APRIL, MARCH_APRIL)
    return feat.holiday_profile(activity, _calendar(spark, base), MARCH_APRIL)


def day_of_month_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per artist and day of month: mean plays over played days of March-April 2015."""
    activity = _span_activity(_actions(spark, base), _songs(spark, base), MARCH_APRIL, MARCH_APRIL)
    return feat.day_of_month_profile(activity, MARCH_APRIL)


def new_releases(spark: SparkSession, base: str) -> DataFrame:
    """Songs per artist published in March-April 2015."""
    return feat.new_releases(_songs(spark, base), MARCH_APRIL)


def artist_gender_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct artist and gender code pairs of the catalog."""
    return feat.artist_gender_pairs(_songs(spark, base))


def forecast_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every artist with daily plays times every day of September-October 2015."""
    return feat.forecast_grid(_activity(spark, base), _calendar(spark, base), SEPTEMBER_OCTOBER)


# ---------------------------------------------------------------- matrices

MATRIX_FEATURE_TYPES = {
    "weekday": IntegerType(), "is_holiday": IntegerType(), "gender": IntegerType(),
    "month_third": IntegerType(), "dom_mean_plays": DoubleType(),
}


def matrix_schema(with_label: bool) -> StructType:
    fields = [StructField("ds", DateType()), StructField("artist_id", StringType())]
    if with_label:
        fields.append(StructField("label", LongType()))
    fields += [StructField(c, MATRIX_FEATURE_TYPES.get(c, LongType())) for c in feat.FEATURE_COLS]
    return StructType(fields)


def _span_activity(actions: DataFrame, songs: DataFrame, first: feat.Period,
                   last: feat.Period) -> DataFrame:
    return act.artist_day_activity(actions, songs, start=first.start, end=last.end)


def training_matrix_may_june(actions: DataFrame, songs: DataFrame, calendar: DataFrame,
                             activity: DataFrame | None = None) -> DataFrame:
    """May-June rows, March-April history. Without a shared ``activity`` only
    March-June actions are read."""
    activity = activity if activity is not None else _span_activity(actions, songs, MARCH_APRIL, MAY_JUNE)
    return feat.training_matrix(activity, calendar, songs, MARCH_APRIL, MARCH_APRIL, MAY_JUNE)


def training_matrix_july_august(actions: DataFrame, songs: DataFrame, calendar: DataFrame,
                                activity: DataFrame | None = None) -> DataFrame:
    """July-August rows, May-June history. Without a shared ``activity`` only
    May-August actions are read."""
    activity = activity if activity is not None else _span_activity(actions, songs, MAY_JUNE, JULY_AUGUST)
    return feat.training_matrix(activity, calendar, songs, MAY_JUNE, MAY_JUNE, JULY_AUGUST)


def forecast_matrix_september_october(actions: DataFrame, songs: DataFrame, calendar: DataFrame,
                                      activity: DataFrame | None = None) -> DataFrame:
    activity = activity if activity is not None else act.artist_day_activity(actions, songs)
    return feat.forecast_matrix(activity, calendar, songs, JULY_AUGUST, JULY_AUGUST,
                                SEPTEMBER_OCTOBER)


def _write_matrix(spark: SparkSession, df: DataFrame, name: str, base: str,
                  with_label: bool) -> DataFrame:
    path = output_path(spark, name, path_tag(base))
    return write_delimited(df, path)


def _matrix_job(spark: SparkSession, base: str, build, activity: DataFrame, name: str,
                with_label: bool) -> DataFrame:
    # The artist-day activity (small next to the log) feeds both the rows and the
    # history profiles; keeping it avoids a second pass over the log.
    activity = activity.persist(StorageLevel.MEMORY_AND_DISK)
    df = build(_actions(spark, base), _songs(spark, base), _calendar(spark, base), activity)
    out = _write_matrix(spark, df, name, base, with_label)
    activity.unpersist()
    return out


def artist_training_matrix_may_june(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the May-June training matrix (history March-April)."""
    activity = _span_activity(_actions(spark, base), _songs(spark, base), MARCH_APRIL, MAY_JUNE)
    return _matrix_job(spark, base, training_matrix_may_june, activity,
                       "artist_training_matrix_may_june", True)


def artist_training_matrix_july_august(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the July-August training matrix (history May-June)."""
    activity = _span_activity(_actions(spark, base), _songs(spark, base), MAY_JUNE, JULY_AUGUST)
    return _matrix_job(spark, base, training_matrix_july_august, activity,
                       "artist_training_matrix_july_august", True)


def artist_forecast_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the September-October forecast matrix (history July-August).
    Artists come from the whole log, so the whole log is read."""
    return _matrix_job(spark, base, forecast_matrix_september_october, _activity(spark, base),
                       "artist_forecast_matrix", False)


def weekly_song_chart(spark: SparkSession, base: str) -> DataFrame:
    """The weekly top 100 songs with their place in the week before and weeks on the chart."""
    return act.weekly_chart(_actions(spark, base), _songs(spark, base))


def song_trend(spark: SparkSession, base: str) -> DataFrame:
    """The artist trend with the initial plays of the most played catalog song on each row
    (the smallest id on a tie, NULL if no catalog song was played)."""
    actions, songs = _actions(spark, base), _songs(spark, base)
    top = (act.plays_per_song(actions).join(songs.select("song_id").distinct(), "song_id")
           .orderBy(F.desc("plays"), "song_id").first())
    if top is None:
        return act.artist_trend(actions, songs).withColumn("song_init_plays", F.lit(None).cast("int"))
    return act.artist_trend(actions, songs, song=top["song_id"])


def song_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten new songs for every user with plays before August 2015, learnt from these plays
    alone, and whether the user played them from August on."""
    actions, songs = _actions(spark, base).where(F.col("action_type") == PLAY), _songs(spark, base)
    chosen = recommend_songs(valid_actions(actions, end="2015-07-31"), songs)
    later = valid_actions(actions, start="2015-08-01").select("user_id", "song_id", F.lit(True).alias("played")).distinct()
    return (chosen.join(later, ["user_id", "song_id"], "left")
            .select("user_id", "place", "song_id", F.coalesce("played", F.lit(False)).alias("played")))


# ------------------------------------------------ DuckDB statements of the results

ARTIST_TREND_SQL = f"""
WITH acts AS (SELECT {compact_date('ds')} AS d FROM song_actions),
counts AS (
  SELECT artist_id, ds,
         count(*) FILTER (WHERE action_type = 1) AS plays,
         count(*) FILTER (WHERE action_type = 2) AS downloads,
         count(*) FILTER (WHERE action_type = 3) AS collects
  FROM ({ARTIST_ACTIONS}) GROUP BY artist_id, ds),
days AS (SELECT DISTINCT d AS ds FROM acts WHERE d IS NOT NULL),
artists AS (SELECT DISTINCT artist_id FROM songs),
daily AS (
  SELECT a.artist_id, d.ds,
         coalesce(c.plays, 0)::BIGINT AS plays,
         coalesce(c.downloads, 0)::BIGINT AS downloads,
         coalesce(c.collects, 0)::BIGINT AS collects
  FROM artists a CROSS JOIN days d
  LEFT JOIN counts c ON c.artist_id = a.artist_id AND c.ds = d.ds)
SELECT artist_id, ds, plays, downloads, collects,
       sum(plays) OVER w1::BIGINT AS cum_plays,
       sum(downloads) OVER w1::BIGINT AS cum_downloads,
       sum(collects) OVER w1::BIGINT AS cum_collects,
       sum(plays) OVER w7::BIGINT AS week_plays,
       sum(downloads) OVER w7::BIGINT AS week_downloads,
       sum(collects) OVER w7::BIGINT AS week_collects
FROM daily
WINDOW w1 AS (PARTITION BY artist_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY artist_id ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

ARTIST_AUDIENCE_REPORT_SQL = f"""
WITH days AS (
  SELECT ds, row_number() OVER (ORDER BY ds) AS day
  FROM (SELECT DISTINCT {compact_date('ds')} AS ds FROM song_actions) WHERE ds IS NOT NULL),
heard AS (
  SELECT DISTINCT s.artist_id, v.user_id, v.d AS ds
  FROM ({VALID_ACTIONS}) v JOIN songs s USING (song_id) WHERE v.action_type = 1),
numbered AS (
  SELECT h.*, d.day, min(d.day) OVER (PARTITION BY artist_id, user_id) AS first_day
  FROM heard h JOIN days d USING (ds)),
artists AS (SELECT DISTINCT artist_id FROM songs)
SELECT a.artist_id, d.ds,
       count(DISTINCT n.user_id) FILTER (WHERE n.day = d.day) AS listeners,
       count(DISTINCT n.user_id) FILTER (WHERE n.day > d.day - 7) AS week_listeners,
       count(DISTINCT n.user_id) FILTER (WHERE n.first_day = d.day) AS new_listeners,
       count(DISTINCT n.user_id) AS total_listeners
FROM artists a CROSS JOIN days d
LEFT JOIN numbered n ON n.artist_id = a.artist_id AND n.day <= d.day
GROUP BY a.artist_id, d.ds
"""

DAILY_ACTION_COUNTS_SQL = f"""
SELECT artist_id, ds,
       count(*) FILTER (WHERE action_type = 1) AS plays,
       count(*) FILTER (WHERE action_type = 2) AS downloads,
       count(*) FILTER (WHERE action_type = 3) AS collects
FROM ({ARTIST_ACTIONS}) GROUP BY artist_id, ds
"""

OBSERVED_DAYS_SQL = f"""
SELECT DISTINCT {compact_date('ds')} AS ds FROM song_actions
WHERE {compact_date('ds')} IS NOT NULL ORDER BY ds
"""

PLAYS_PER_SONG_SQL = """
SELECT song_id, count(*) AS plays FROM song_actions
WHERE action_type = 1 AND song_id IS NOT NULL GROUP BY song_id ORDER BY song_id
"""

ARTIST_DAILY_PLAYS_SQL = ARTIST_DAILY_PLAYS

PLAY_COUNT_FREQUENCIES_SQL = f"""
SELECT count(*) AS n FROM ({ARTIST_DAILY_PLAYS}) GROUP BY plays
"""

_HHMM = "(((gmt_create + 28800) % 86400) // 3600 * 100 + ((gmt_create + 28800) % 3600) // 60)"
_LOCAL_DAY = "(DATE '1970-01-01' + CAST((gmt_create + 28800) // 86400 AS INTEGER))"
_HOLIDAY = (f"(isodow({_LOCAL_DAY}) IN (6, 7) OR {_LOCAL_DAY} IN "
            "(DATE '2015-04-04', DATE '2015-04-05', DATE '2015-04-06', DATE '2015-05-01', "
            "DATE '2015-05-02', DATE '2015-05-03', DATE '2015-06-20', DATE '2015-06-21', "
            "DATE '2015-06-22'))")
_REST = f"({_HHMM} BETWEEN 1200 AND 1400 OR {_HHMM} >= 1900)"
_NIGHT = f"({_HHMM} <= 700)"

USER_SONG_HISTORY_SQL = f"""
SELECT user_id, song_id,
       count(*) FILTER (WHERE action_type = 1) AS plays,
       count(*) FILTER (WHERE action_type = 2) AS downloads,
       count(*) FILTER (WHERE action_type = 3) AS collects,
       count(*) FILTER (WHERE action_type = 1 AND {_HOLIDAY}) AS holiday_plays,
       count(*) FILTER (WHERE action_type = 1 AND {_REST}) AS rest_plays,
       count(*) FILTER (WHERE action_type = 1 AND {_NIGHT}) AS night_plays
FROM ({VALID_ACTIONS}) WHERE d < DATE '2015-05-01'
GROUP BY user_id, song_id
"""

ACTION_FEATURE_TABLE_SQL = f"""
WITH h AS ({USER_SONG_HISTORY_SQL}),
s AS (
  SELECT DISTINCT song_id, artist_id, {compact_date('publish_time')} AS publish_date,
         CASE WHEN regexp_full_match(song_init_plays, '[0-9]+')
              THEN coalesce(try_cast(song_init_plays AS INTEGER), 9999) ELSE 9999 END AS song_init_plays,
         language, gender
  FROM (SELECT DISTINCT * FROM songs)),
r AS (
  SELECT user_id, song_id, gmt_create, action_type, {compact_date('ds')} AS ds,
         ({_HOLIDAY})::INTEGER AS is_holiday, ({_REST})::INTEGER AS is_rest,
         ({_NIGHT})::INTEGER AS is_night
  FROM song_actions
  WHERE {compact_date('ds')} BETWEEN DATE '2015-05-01' AND DATE '2015-06-30')
SELECT r.user_id, r.song_id, r.gmt_create, r.action_type, r.ds, r.is_holiday, r.is_rest, r.is_night,
       coalesce(h.plays, 0) AS plays, coalesce(h.downloads, 0) AS downloads,
       coalesce(h.collects, 0) AS collects, coalesce(h.holiday_plays, 0) AS holiday_plays,
       coalesce(h.rest_plays, 0) AS rest_plays, coalesce(h.night_plays, 0) AS night_plays,
       s.artist_id, s.publish_date, s.song_init_plays, s.language, s.gender
FROM r
LEFT JOIN h ON h.user_id = r.user_id AND h.song_id = r.song_id
LEFT JOIN s ON s.song_id = r.song_id
"""


def _history_sql(start: str, end: str) -> str:
    return f"""
  SELECT a.artist_id, a.ds, a.action_type, c.weekday, c.is_holiday
  FROM ({ARTIST_ACTIONS}) a JOIN ({CALENDAR}) c USING (ds)
  WHERE a.ds BETWEEN DATE '{start}' AND DATE '{end}'"""


def _profile_sql(key: str, start: str, end: str) -> str:
    return f"""
SELECT artist_id, {key},
       count(*) FILTER (WHERE action_type = 1) AS plays,
       count(*) FILTER (WHERE action_type = 2) AS downloads,
       count(*) FILTER (WHERE action_type = 3) AS collects
FROM ({_history_sql(start, end)}) GROUP BY artist_id, {key}
"""


def _dom_sql(start: str, end: str) -> str:
    return f"""
SELECT artist_id, day(ds)::INTEGER AS day_of_month, avg(plays) AS mean_plays
FROM ({ARTIST_DAILY_PLAYS}) WHERE ds BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY artist_id, day(ds)
"""


def _releases_sql(start: str, end: str) -> str:
    return f"""
SELECT artist_id, count(*) AS n FROM (SELECT DISTINCT * FROM songs)
WHERE {compact_date('publish_time')} BETWEEN DATE '{start}' AND DATE '{end}'
GROUP BY artist_id
"""


WEEKDAY_PROFILE_SQL = _profile_sql("weekday", "2015-03-01", "2015-04-30")
HOLIDAY_PROFILE_SQL = _profile_sql("is_holiday", "2015-03-01", "2015-04-30")
DAY_OF_MONTH_PROFILE_SQL = _dom_sql("2015-03-01", "2015-04-30")
NEW_RELEASES_SQL = _releases_sql("2015-03-01", "2015-04-30")
ARTIST_GENDER_PAIRS_SQL = "SELECT DISTINCT artist_id, gender FROM songs"

FORECAST_GRID_SQL = f"""
SELECT a.artist_id, c.ds
FROM (SELECT DISTINCT artist_id FROM ({ARTIST_DAILY_PLAYS})) a
CROSS JOIN ({CALENDAR}) c WHERE c.ds BETWEEN DATE '2015-09-01' AND DATE '2015-10-30'
"""


def _matrix_sql(hist: tuple[str, str], target: tuple[str, str], with_label: bool) -> str:
    """One join per feature, written independently of the Spark plan."""
    h0, h1 = hist
    t0, t1 = target
    if with_label:
        rows = (f"SELECT artist_id, ds, plays AS label FROM ({ARTIST_DAILY_PLAYS}) "
                f"WHERE ds BETWEEN DATE '{t0}' AND DATE '{t1}'")
        label = "r.label, "
    else:
        rows = f"""SELECT a.artist_id, c.ds
          FROM (SELECT DISTINCT artist_id FROM ({ARTIST_DAILY_PLAYS})) a
          CROSS JOIN ({CALENDAR}) c WHERE c.ds BETWEEN DATE '{t0}' AND DATE '{t1}'"""
        label = ""
    return f"""
WITH rows AS ({rows}),
cal AS ({CALENDAR}),
wd AS ({_profile_sql('weekday', h0, h1)}),
hol AS ({_profile_sql('is_holiday', h0, h1)}),
dom AS ({_dom_sql(h0, h1)}),
nr AS ({_releases_sql(h0, h1)}),
gp AS (SELECT DISTINCT artist_id, gender FROM songs)
SELECT r.ds, r.artist_id, {label}
       coalesce(c.weekday, 0) AS weekday, coalesce(c.is_holiday, 0) AS is_holiday, gp.gender,
       coalesce(wd.plays, 0) AS wd_plays, coalesce(wd.downloads, 0) AS wd_downloads,
       coalesce(wd.collects, 0) AS wd_collects,
       coalesce(hol.plays, 0) AS hol_plays, coalesce(hol.downloads, 0) AS hol_downloads,
       coalesce(hol.collects, 0) AS hol_collects,
       coalesce(nr.n, 0) AS new_releases,
       CASE WHEN day(r.ds) <= 10 THEN 1 WHEN day(r.ds) <= 20 THEN 2 ELSE 3 END AS month_third,
       coalesce(dom.mean_plays, 0.0) AS dom_mean_plays,
       coalesce(pw.plays, 0) AS prev_plays, coalesce(pw.downloads, 0) AS prev_downloads,
       coalesce(pw.collects, 0) AS prev_collects,
       coalesce(nw.plays, 0) AS next_plays, coalesce(nw.downloads, 0) AS next_downloads,
       coalesce(nw.collects, 0) AS next_collects
FROM rows r
JOIN gp ON gp.artist_id = r.artist_id
LEFT JOIN cal c ON c.ds = r.ds
LEFT JOIN wd ON wd.artist_id = r.artist_id AND wd.weekday = c.weekday
LEFT JOIN hol ON hol.artist_id = r.artist_id AND hol.is_holiday = c.is_holiday
LEFT JOIN nr ON nr.artist_id = r.artist_id
LEFT JOIN dom ON dom.artist_id = r.artist_id AND dom.day_of_month = day(r.ds)
LEFT JOIN wd pw ON pw.artist_id = r.artist_id AND pw.weekday = (c.weekday + 5) % 7 + 1
LEFT JOIN wd nw ON nw.artist_id = r.artist_id AND nw.weekday = c.weekday % 7 + 1
"""


TRAINING_MATRIX_MAY_JUNE_SQL = _matrix_sql(("2015-03-01", "2015-04-30"),
                                           ("2015-05-01", "2015-06-30"), True)
TRAINING_MATRIX_JULY_AUGUST_SQL = _matrix_sql(("2015-05-01", "2015-06-30"),
                                              ("2015-07-01", "2015-08-30"), True)
FORECAST_MATRIX_SQL = _matrix_sql(("2015-07-01", "2015-08-30"),
                                  ("2015-09-01", "2015-10-30"), False)

WEEKLY_SONG_CHART_SQL = f"""
WITH plays AS (
  SELECT date_trunc('week', d)::DATE AS week_start, song_id, artist_id, count(*) AS plays
  FROM ({VALID_ACTIONS}) JOIN (SELECT DISTINCT song_id, artist_id FROM songs) USING (song_id)
  WHERE action_type = 1 GROUP BY ALL),
chart AS (
  SELECT *, rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS place
  FROM plays QUALIFY place <= 100)
SELECT c.week_start, c.song_id, c.artist_id, c.plays, c.place, p.place AS previous_place,
       (SELECT count(*) FROM chart o WHERE o.song_id = c.song_id AND o.week_start <= c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
"""

SONG_TREND_SQL = f"""
WITH top AS (
  SELECT song_id FROM song_actions
  WHERE action_type = 1 AND song_id IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
  GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 1)
SELECT t.*, (SELECT max(CASE WHEN regexp_full_match(song_init_plays, '[0-9]+')
                             THEN coalesce(try_cast(song_init_plays AS INTEGER), 9999) ELSE 9999 END)
             FROM songs WHERE song_id = (SELECT song_id FROM top)) AS song_init_plays
FROM ({ARTIST_TREND_SQL}) t
"""
