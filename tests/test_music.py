"""Music jobs against DuckDB statements on the small and odd tables, plus worked
values and a leakage check."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import activity as act
from tessera.plans import forecasting, ingest, music
from tests.oracle import check_against_sql

CASES = [
    ("artist_trend", music.ARTIST_TREND_SQL, False),
    ("artist_audience_report", music.ARTIST_AUDIENCE_REPORT_SQL, False),
    ("daily_action_counts", music.DAILY_ACTION_COUNTS_SQL, False),
    ("observed_days", music.OBSERVED_DAYS_SQL, True),
    ("plays_per_song", music.PLAYS_PER_SONG_SQL, True),
    ("artist_daily_plays", music.ARTIST_DAILY_PLAYS_SQL, False),
    ("play_count_frequencies", music.PLAY_COUNT_FREQUENCIES_SQL, False),
    ("user_song_history", music.USER_SONG_HISTORY_SQL, False),
    ("action_feature_table", music.ACTION_FEATURE_TABLE_SQL, False),
    ("weekday_profile", music.WEEKDAY_PROFILE_SQL, False),
    ("holiday_profile", music.HOLIDAY_PROFILE_SQL, False),
    ("day_of_month_profile", music.DAY_OF_MONTH_PROFILE_SQL, False),
    ("new_releases", music.NEW_RELEASES_SQL, False),
    ("artist_gender_pairs", music.ARTIST_GENDER_PAIRS_SQL, False),
    ("forecast_grid", music.FORECAST_GRID_SQL, False),
    ("artist_training_matrix_may_june", music.TRAINING_MATRIX_MAY_JUNE_SQL, False),
    ("artist_training_matrix_july_august", music.TRAINING_MATRIX_JULY_AUGUST_SQL, False),
    ("artist_forecast_matrix", music.FORECAST_MATRIX_SQL, False),
    ("weekly_song_chart", music.WEEKLY_SONG_CHART_SQL, False),
    ("song_trend", music.SONG_TREND_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_music_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql, ordered):
    check_against_sql(getattr(music, name)(spark, odd_dir), odd_dir, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql", [
    ("entity_forecast_error", forecasting.ENTITY_FORECAST_ERROR_SQL),
    ("forecast_score", forecasting.FORECAST_SCORE_SQL),
    ("forecast_outliers", forecasting.FORECAST_OUTLIERS_SQL),
    ("tail_holdout", forecasting.TAIL_HOLDOUT_SQL),
])
def test_scores_match_sql(spark, small_dir, name, sql):
    check_against_sql(getattr(forecasting, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", [
    ("action_log_ingest", ingest.ACTION_LOG_INGEST_SQL),
    ("song_catalog_ingest", ingest.SONG_CATALOG_INGEST_SQL),
])
def test_ingest_matches_sql(spark, odd_dir, name, sql):
    check_against_sql(getattr(ingest, name)(spark, odd_dir), odd_dir, sql)


def test_ingest_rerun_is_stable_and_every_row_accounted(spark, odd_dir):
    first = ingest.action_log_ingest(spark, odd_dir).count()
    second = ingest.action_log_ingest(spark, odd_dir)
    assert second.count() == first
    raw = spark.read.parquet(f"{odd_dir}/song_actions.parquet")
    valid, rejected = ingest.split_actions(raw)
    kept_rows = (raw.join(valid.select("user_id", "song_id", F.col("action_type"),
                                       F.date_format("ds", "yyyyMMdd").alias("ds"),
                                       F.unix_timestamp("action_ts").alias("gmt_create")),
                          ["user_id", "song_id", "gmt_create", "action_type", "ds"], "left_semi").count())
    assert kept_rows + rejected.count() == raw.count()


def test_running_and_trailing_totals(spark):
    df = spark.createDataFrame([("a", i, i) for i in range(1, 10)], "k string, d int, v int")
    out = act.trailing_totals(act.running_totals(df, ["k"], "d", ["v"]), ["k"], "d", ["v"])
    rows = out.orderBy("d").collect()
    assert [r.cum_v for r in rows] == [1, 3, 6, 10, 15, 21, 28, 36, 45]
    assert [r.week_v for r in rows] == [1, 3, 6, 10, 15, 21, 28, 35, 42]


def _actions(spark, rows):
    return spark.createDataFrame(rows, "user_id string, song_id string, gmt_create long, action_type int, ds string")


def test_daily_counts_of_the_sample_day(spark):
    # Eight invented actions on 15 March 2015 (six plays, two downloads) plus odd rows.
    base = 1426406400
    rows = [("u1", "s1", base, 1, "20150315")] * 3 + [("u2", "s1", base + 60, 1, "20150315")] * 3
    rows += [("u3", "s1", base, 2, "20150315"), ("u3", "s1", base, 2, "20150315")]
    rows += [("u4", None, base, 1, "20150315"), ("u4", "s1", base, 4, "20150315"),
             ("u4", "s1", base, 1, "20150231"), ("u4", "s9", base, 1, "20150315")]
    songs = spark.createDataFrame([("s1", "a1"), ("s1", "a1")], "song_id string, artist_id string")
    got = act.artist_day_activity(_actions(spark, rows), songs).collect()
    assert [(r.artist_id, r.ds, r.plays, r.downloads, r.collects) for r in got] == \
        [("a1", dt.date(2015, 3, 15), 6, 2, 0)]


def test_trend_skips_days_absent_from_the_log(spark):
    # Days 1, 2 and 4 are in the log (day 3 is not); artist b is idle on day 2.
    t = 1425139200
    rows = [("u", "s1", t, 1, "20150301"), ("u", "s2", t, 1, "20150302"), ("u", "s1", t, 1, "20150304")]
    songs = spark.createDataFrame([("s1", "a"), ("s2", "b")], "song_id string, artist_id string")
    out = act.artist_trend(_actions(spark, rows), songs, window_days=2).orderBy("artist_id", "ds").collect()
    assert [(r.artist_id, r.ds.day, r.plays, r.cum_plays, r.week_plays) for r in out] == [
        ("a", 1, 1, 1, 1), ("a", 2, 0, 1, 1), ("a", 4, 1, 2, 1),
        ("b", 1, 0, 0, 0), ("b", 2, 1, 1, 1), ("b", 4, 0, 1, 1)]


def test_history_features_ignore_target_period_actions(spark, small_dir):
    actions = spark.read.parquet(f"{small_dir}/song_actions.parquet")
    songs = spark.read.parquet(f"{small_dir}/songs.parquet")
    cal = music._calendar(spark, small_dir)
    # Doubling every May-June action changes labels but no feature.
    extra = actions.where(F.col("ds").between("20150501", "20150630"))
    base_m = music.training_matrix_may_june(actions, songs, cal).drop("label")
    more_m = music.training_matrix_may_june(actions.unionByName(extra), songs, cal).drop("label")
    assert sorted(base_m.collect()) == sorted(more_m.collect())


def test_trend_for_one_artist_with_a_song(spark):
    t = 1425139200
    rows = [("u", "s1", t, 1, "20150301"), ("u", "s2", t, 1, "20150302")]
    songs = spark.createDataFrame([("s1", "a", "12"), ("s2", "b", " 7"), ("s2", "b", " 7")],
                                  "song_id string, artist_id string, song_init_plays string")
    out = act.artist_trend(_actions(spark, rows), songs, artist="a", song="s1").orderBy("ds").collect()
    assert [(r.artist_id, r.ds.day, r.plays, r.song_init_plays) for r in out] == [("a", 1, 1, 12), ("a", 2, 0, 12)]
    padded = act.artist_trend(_actions(spark, rows), songs, artist="b", song="s2").collect()
    assert {r.song_init_plays for r in padded} == {9999}


def test_grid_without_days_is_empty(spark):
    artists = spark.createDataFrame([("a",), ("b",)], "artist_id string")
    no_days = spark.createDataFrame([], "ds date")
    assert act.entity_day_grid(artists, no_days).count() == 0
    two = spark.createDataFrame([(dt.date(2015, 3, 1),), (dt.date(2015, 3, 4),)], "ds date")
    assert act.entity_day_grid(artists, two).count() == 4
