"""Per-artist history profiles and the daily feature matrices of the play forecast.

A matrix row is an (artist, day) with 18 features computed from a history
period only. The history profiles (per weekday, per holiday flag, per day of
month) are folded into a single per-artist row by one conditional aggregate,
so the matrix needs one join per key (day, artist) instead of one per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import month_third, next_weekday, prev_weekday
from tessera.operators.activity import COUNT_COLS, artist_daily_plays, entity_day_grid
from tessera.sources.music import typed_songs

FEATURE_COLS = (
    "weekday", "is_holiday", "gender",
    "wd_plays", "wd_downloads", "wd_collects",
    "hol_plays", "hol_downloads", "hol_collects",
    "new_releases", "month_third", "dom_mean_plays",
    "prev_plays", "prev_downloads", "prev_collects",
    "next_plays", "next_downloads", "next_collects",
)


@dataclass(frozen=True)
class Period:
    """An inclusive date range, ``yyyy-MM-dd`` bounds."""

    start: str
    end: str

    def contains(self, col: str = "ds") -> F.Column:
        return F.col(col).between(F.lit(self.start).cast("date"), F.lit(self.end).cast("date"))


def in_period(df: DataFrame, period: Period, col: str = "ds") -> DataFrame:
    return df.where(period.contains(col))


def _with_calendar(activity: DataFrame, calendar: DataFrame, how: str) -> DataFrame:
    return activity.join(calendar, "ds", how)


def weekday_profile(activity: DataFrame, calendar: DataFrame, history: Period) -> DataFrame:
    """Plays, downloads, collects per artist and calendar weekday over the history.
    Days missing from the calendar are dropped."""
    hist = _with_calendar(in_period(activity, history), calendar, "inner")
    return hist.groupBy("artist_id", "weekday").agg(*[F.sum(c).alias(c) for c in COUNT_COLS])


def holiday_profile(activity: DataFrame, calendar: DataFrame, history: Period) -> DataFrame:
    """Plays, downloads, collects per artist and holiday flag over the history."""
    hist = _with_calendar(in_period(activity, history), calendar, "inner")
    return hist.groupBy("artist_id", "is_holiday").agg(*[F.sum(c).alias(c) for c in COUNT_COLS])


def day_of_month_profile(activity: DataFrame, history: Period) -> DataFrame:
    """Mean daily plays per artist and true day of month, over the artist's played days."""
    daily = in_period(artist_daily_plays(activity), history)
    return (daily.groupBy("artist_id", F.dayofmonth("ds").alias("day_of_month"))
            .agg(F.avg("plays").alias("mean_plays")))


def new_releases(songs: DataFrame, releases: Period) -> DataFrame:
    """Songs per artist (distinct catalog rows) published within the period."""
    return (in_period(typed_songs(songs), releases, "publish_date")
            .groupBy("artist_id").agg(F.count(F.lit(1)).alias("n")))


def artist_gender_pairs(songs: DataFrame) -> DataFrame:
    """Distinct (artist_id, gender) pairs of the catalog."""
    return songs.select("artist_id", F.col("gender").cast("int").alias("gender")).distinct()


def artist_profile(activity: DataFrame, calendar: DataFrame, history: Period) -> DataFrame:
    """One row per artist active in the history, with its profiles as arrays:
    ``wd_*`` indexed by weekday 1..7, ``hol_*`` by holiday flag 0..1 (position
    flag + 1) and ``dom_mean`` by day of month 1..31. One aggregate, one shuffle."""
    hist = _with_calendar(in_period(activity, history), calendar, "left")
    w, h, dom = F.col("weekday"), F.col("is_holiday"), F.dayofmonth("ds")
    aggs = []
    for c in COUNT_COLS:
        aggs.append(F.array(*[F.sum(F.when(w == i, F.col(c))) for i in range(1, 8)]).alias(f"wd_{c}"))
        aggs.append(F.array(*[F.sum(F.when(h == i, F.col(c))) for i in (0, 1)]).alias(f"hol_{c}"))
    played = F.col("plays") > 0
    aggs.append(F.array(*[F.avg(F.when(played & (dom == d), F.col("plays")))
                          for d in range(1, 32)]).alias("dom_mean"))
    return hist.groupBy("artist_id").agg(*aggs)


def artist_catalog_side(songs: DataFrame, releases: Period) -> DataFrame:
    """Per catalog artist: its gender codes and its release count in the period."""
    typed = typed_songs(songs)
    return typed.groupBy("artist_id").agg(
        F.collect_set(F.struct("gender")).alias("genders"),
        F.count_if(releases.contains("publish_date")).alias("new_releases"),
    )


def _pick(arr: str, idx: F.Column) -> F.Column:
    return F.coalesce(F.try_element_at(F.col(arr), idx), F.lit(0))


def feature_matrix(rows: DataFrame, activity: DataFrame, calendar: DataFrame,
                   songs: DataFrame, history: Period, releases: Period,
                   with_label: bool = True) -> DataFrame:
    """Attach the 18 history features to ``rows`` (``artist_id``, ``ds`` and, for a
    training matrix, ``label``). Each row repeats once per gender code of its artist;
    rows of artists absent from the catalog are dropped. Missing features are 0."""
    profile = artist_profile(activity, calendar, history)
    artist_side = artist_catalog_side(songs, releases).join(profile, "artist_id", "left")
    base = rows.join(calendar, "ds", "left").join(artist_side, "artist_id")
    w = F.col("weekday")
    hol_idx = F.col("is_holiday") + 1
    dom = F.dayofmonth("ds")
    feats = [
        F.coalesce(w, F.lit(0)).alias("weekday"),
        F.coalesce(F.col("is_holiday"), F.lit(0)).alias("is_holiday"),
        F.col("g.gender").alias("gender"),
        *[_pick(f"wd_{c}", w).alias(f"wd_{c}") for c in COUNT_COLS],
        *[_pick(f"hol_{c}", hol_idx).alias(f"hol_{c}") for c in COUNT_COLS],
        F.col("new_releases").cast("long").alias("new_releases"),
        month_third(dom).alias("month_third"),
        F.coalesce(F.try_element_at(F.col("dom_mean"), dom), F.lit(0.0)).alias("dom_mean_plays"),
        *[_pick(f"wd_{c}", prev_weekday(w)).alias(f"prev_{c}") for c in COUNT_COLS],
        *[_pick(f"wd_{c}", next_weekday(w)).alias(f"next_{c}") for c in COUNT_COLS],
    ]
    keys = ["ds", "artist_id"] + (["label"] if with_label else [])
    exploded = base.select("*", F.explode("genders").alias("g"))
    return exploded.select(*keys, *feats)


def training_rows(activity: DataFrame, target: Period) -> DataFrame:
    """Played artist-days of the target period, with their plays as ``label``."""
    return in_period(artist_daily_plays(activity), target).select(
        "artist_id", "ds", F.col("plays").alias("label"))


def training_matrix(activity: DataFrame, calendar: DataFrame, songs: DataFrame,
                    history: Period, releases: Period, target: Period) -> DataFrame:
    """Training matrix: one row per played artist-day of ``target`` (per gender code),
    label = plays, features from ``history`` and ``releases``."""
    return feature_matrix(training_rows(activity, target), activity, calendar, songs,
                          history, releases, with_label=True)


def forecast_grid(activity: DataFrame, calendar: DataFrame, horizon: Period) -> DataFrame:
    """Every artist with daily plays (whole log) paired with every calendar day of the horizon."""
    artists = artist_daily_plays(activity).select("artist_id").distinct()
    days = in_period(calendar.select("ds"), horizon)
    return entity_day_grid(artists, days)


def forecast_matrix(activity: DataFrame, calendar: DataFrame, songs: DataFrame,
                    history: Period, releases: Period, horizon: Period) -> DataFrame:
    """Forecast matrix: the 18 features for every forecast-grid row, without a label."""
    return feature_matrix(forecast_grid(activity, calendar, horizon), activity, calendar,
                          songs, history, releases, with_label=False)
