"""Play-forecast jobs: regressors on the artist feature matrices, backtests scored
with the weighted forecast score, and the September-October forecast.

Every job standardizes the 18 features with the mean and sample deviation of its
training rows, fits a ``pyspark.ml`` regressor, and truncates predictions toward
zero. Keys stay on the rows throughout; only model state reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from tessera.operators import activity as act
from tessera.operators import evaluation as ev
from tessera.operators import ml
from tessera.operators.features import FEATURE_COLS
from tessera.plans import music
from tessera.session import ensure_checkpoint_dir, output_path, path_tag
from tessera.sources.sinks import write_delimited, write_table

KEYS = ("ds", "artist_id", "gender")

# Named presets of the forest: (trees, depth).
BACKTEST_FOREST = (100, 8)
HOLDOUT_FOREST = (200, 12)
FORECAST_FOREST = (40, 8)

# Settings of each model for a backtest, and those that differ for the forecast itself.
BACKTEST_SETTINGS = {"forest": {"trees": BACKTEST_FOREST[0], "depth": BACKTEST_FOREST[1]}}
FORECAST_SETTINGS = {"forest": {"trees": FORECAST_FOREST[0], "depth": FORECAST_FOREST[1]}, "boosted": {"rounds": 88}}


def _inputs(spark: SparkSession, base: str):
    actions = music._actions(spark, base)
    songs = music._songs(spark, base)
    calendar = music._calendar(spark, base)
    activity = act.artist_day_activity(actions, songs).persist(StorageLevel.MEMORY_AND_DISK)
    return actions, songs, calendar, activity


def matrices(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """May-June and July-August training matrices, sharing one pass over March-August
    actions. Both are checkpointed: models read them many times, and the checkpoint
    cuts the lineage back to the log."""
    ensure_checkpoint_dir(spark)
    actions = music._actions(spark, base)
    songs = music._songs(spark, base)
    calendar = music._calendar(spark, base)
    activity = act.artist_day_activity(actions, songs, start=music.MARCH_APRIL.start,
                                       end=music.JULY_AUGUST.end).persist(StorageLevel.MEMORY_AND_DISK)
    mj = music.training_matrix_may_june(actions, songs, calendar, activity).checkpoint(eager=True)
    ja = music.training_matrix_july_august(actions, songs, calendar, activity).checkpoint(eager=True)
    activity.unpersist()
    return mj, ja


def may_june_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The May-June training matrix alone, checkpointed."""
    ensure_checkpoint_dir(spark)
    return music.training_matrix_may_june(music._actions(spark, base), music._songs(spark, base),
                                          music._calendar(spark, base)).checkpoint(eager=True)


def fit_predict(train: DataFrame, test: DataFrame, estimator, drop_last: int = 0,
                fit_on: str = "train") -> DataFrame:
    """Standardize, fit on train, predict test.

    ``fit_on`` picks the rows the scaler is fitted on: ``train`` (the default),
    ``all`` (train and test together) or ``each`` (each side with its own
    statistics). ``drop_last`` leaves out the last features. Returns the test rows
    with ``prediction`` truncated toward zero (BIGINT).
    """
    train = train.withColumn("features", ml.assemble(FEATURE_COLS, drop_last))
    test = test.withColumn("features", ml.assemble(FEATURE_COLS, drop_last))
    if fit_on == "train":
        scaler = test_scaler = ml.fit_scaler(train)
    elif fit_on == "all":
        scaler = test_scaler = ml.fit_scaler(train.select("features").unionByName(test.select("features")))
    elif fit_on == "each":
        scaler, test_scaler = ml.fit_scaler(train), ml.fit_scaler(test)
    else:
        raise ValueError(f"fit_on must be train, all or each, not {fit_on!r}")
    fit_rows = (ml.stable_layout(ml.to_vector(scaler.transform(train)), KEYS)
                .withColumn("y", F.col("label").cast("double"))
                .select("fv", "y").persist(StorageLevel.MEMORY_AND_DISK))
    if fit_rows.isEmpty():
        # Nothing to learn from, so there is no prediction.
        fit_rows.unpersist()
        return test.withColumn("prediction", F.lit(None).cast("long"))
    model = estimator.fit(fit_rows)
    fit_rows.unpersist()
    scored = model.transform(ml.to_vector(test_scaler.transform(test)))
    return scored.withColumn("prediction", ev.truncate_toward_zero(F.col("prediction")))


def _regression(spark: SparkSession, base: str, kind: str, **params) -> DataFrame:
    mj, ja = matrices(spark, base)
    pred = fit_predict(mj, ja, ml.REGRESSORS[kind](**params))
    return pred.select(*KEYS, F.col("label").alias("actual"), "prediction")


def linear_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Least squares on May-June, predictions for July-August."""
    return _regression(spark, base, "linear")


def lasso_regressor(spark: SparkSession, base: str) -> DataFrame:
    """L1-penalised linear regression on May-June, predictions for July-August."""
    return _regression(spark, base, "lasso")


def ridge_regressor(spark: SparkSession, base: str) -> DataFrame:
    """L2-penalised linear regression on May-June, predictions for July-August."""
    return _regression(spark, base, "ridge")


def tree_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Depth-10 regression tree on May-June, predictions for July-August."""
    return _regression(spark, base, "tree")


def forest_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (100 trees, depth 8) on May-June, predictions for July-August."""
    trees, depth = BACKTEST_FOREST
    return _regression(spark, base, "forest", trees=trees, depth=depth)


def boosted_tree_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees (50 rounds, depth 20) on May-June, predictions for July-August."""
    return _regression(spark, base, "boosted")


def _score(scored: DataFrame) -> DataFrame:
    return ev.forecast_score(ev.entity_error(scored))


def _baseline_scored(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    actions, songs = music._actions(spark, base), music._songs(spark, base)
    # The artist-day aggregate feeds both the rows and the history profiles; a
    # checkpoint of it (small next to the log) saves a second pass over the log.
    activity = act.artist_day_activity(actions, songs, start=music.MAY_JUNE.start,
                                       end=music.JULY_AUGUST.end).checkpoint(eager=True)
    ja = music.training_matrix_july_august(actions, songs, music._calendar(spark, base), activity)
    return ja.select(*KEYS, F.col("label").alias("actual"),
                     F.col("dom_mean_plays").cast("long").alias("prediction"))


def entity_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """Per-artist sigma, weight and zero rows of a fixed baseline forecast of July-August:
    the artist's mean plays on the same day of month in May-June, truncated."""
    return ev.entity_error(_baseline_scored(spark, base))


def forecast_score(spark: SparkSession, base: str) -> DataFrame:
    """Weighted forecast score of the same baseline forecast."""
    return _score(_baseline_scored(spark, base))


def forecast_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the baseline forecast with relative error at least 1."""
    return ev.forecast_outliers(_baseline_scored(spark, base))


def _write_outliers(spark: SparkSession, scored: DataFrame, name: str, base: str) -> None:
    write_delimited(ev.forecast_outliers(scored), output_path(spark, name, path_tag(base)))


def regression_backtest(spark: SparkSession, base: str, model: str = "forest") -> DataFrame:
    """A model of ``ml.REGRESSORS`` trained on May-June, scored on July-August; writes the
    outlier rows."""
    mj, ja = matrices(spark, base)
    pred = fit_predict(mj, ja, ml.REGRESSORS[model](**BACKTEST_SETTINGS.get(model, {})))
    scored = pred.select(*KEYS, F.col("label").alias("actual"), "prediction").checkpoint(eager=True)
    _write_outliers(spark, scored, "regression_backtest_outliers", base)
    return _score(scored)


def regression_holdout_backtest(spark: SparkSession, base: str, n: int = 1300) -> DataFrame:
    """Forest trained on all but the last ``n`` May-June rows, scored on those; writes outliers."""
    mj = may_june_matrix(spark, base)
    split = ml.tail_holdout(mj, list(KEYS), n).checkpoint(eager=True)
    trees, depth = HOLDOUT_FOREST
    pred = fit_predict(split.where("split = 'train'"), split.where("split = 'test'"),
                       ml.forest_regressor(trees=trees, depth=depth))
    scored = pred.select(*KEYS, F.col("label").alias("actual"), "prediction").checkpoint(eager=True)
    _write_outliers(spark, scored, "regression_holdout_outliers", base)
    return _score(scored)


def top_artist(matrix: DataFrame) -> str | None:
    """The artist with the largest label sum (smallest id on a tie)."""
    row = (matrix.groupBy("artist_id").agg(F.sum("label").alias("t"))
           .orderBy(F.col("t").desc(), F.col("artist_id").asc()).limit(1).first())
    return row["artist_id"] if row else None


def artist_backtest(spark: SparkSession, base: str, artist: str | None = None, model: str = "forest") -> DataFrame:
    """Backtest of a model of ``ml.REGRESSORS`` for one artist (the one with the most May-June
    plays if none is given), filtered before scaling and fitting."""
    mj, ja = matrices(spark, base)
    artist = artist or top_artist(mj)
    only = F.col("artist_id") == F.lit(artist)
    pred = fit_predict(mj.where(only), ja.where(only), ml.REGRESSORS[model](**BACKTEST_SETTINGS.get(model, {})))
    return pred.select("ds", "gender", F.col("label").alias("actual"), "prediction")


def per_artist_backtest(spark: SparkSession, base: str) -> DataFrame:
    """A ridge model of its own for every artist, fitted on May-June and compared with
    July-August, to judge any artist without a fit for each. Writes the error of every artist.
    Artists without May-June rows have no prediction."""
    mj, ja = (m.withColumn("features", ml.assemble(FEATURE_COLS)) for m in matrices(spark, base))
    scored = (ml.predict_by_group(ja, ml.ridge_by_group(mj, "artist_id"), "artist_id")
              .select(*KEYS, F.col("label").alias("actual"), "prediction").checkpoint(eager=True))
    whole = scored.withColumn("prediction", ev.truncate_toward_zero(F.col("prediction")))
    write_table(ev.entity_error(whole), output_path(spark, "per_artist_backtest_errors", path_tag(base)))
    return scored


def forecast_plays(train: DataFrame, future: DataFrame, trees: int = FORECAST_FOREST[0],
                   depth: int = FORECAST_FOREST[1], drop_last: int = 0,
                   model: str = "forest") -> DataFrame:
    """Fit a model (a key of ``ml.REGRESSORS``) on ``train`` and predict daily plays for every ``future`` row."""
    future = future.withColumn("label", F.lit(None).cast("long"))
    settings = {"trees": trees, "depth": depth} if model == "forest" else {}
    pred = fit_predict(train, future, ml.REGRESSORS[model](**settings), drop_last)
    return pred.select("artist_id", F.col("prediction").alias("plays"), "ds")


def _write_forecast(spark: SparkSession, df: DataFrame, name: str, base: str) -> DataFrame:
    path = output_path(spark, name, path_tag(base))
    return write_delimited(df, path, order_by=["artist_id", "ds"], single_file=True)


def play_forecast(spark: SparkSession, base: str, model: str = "forest") -> DataFrame:
    """A forest, or another model of ``ml.REGRESSORS``, on both training periods; forecast of September-October written as one
    CSV file sorted by artist and day."""
    actions, songs, calendar, activity = _inputs(spark, base)
    mj = music.training_matrix_may_june(actions, songs, calendar, activity).checkpoint(eager=True)
    ja = music.training_matrix_july_august(actions, songs, calendar, activity).checkpoint(eager=True)
    fm = music.forecast_matrix_september_october(actions, songs, calendar, activity).checkpoint(eager=True)
    activity.unpersist()
    return _write_forecast(spark, forecast_plays(mj.unionByName(ja), fm, model=model), "play_forecast", base)


def compare_models(train: DataFrame, test: DataFrame, models: Sequence[str] = tuple(ml.REGRESSORS)) -> list[tuple[str, float | None]]:
    """The forecast score, in percent, of each model fitted on ``train`` and tried on ``test``."""
    out = []
    for name in models:
        pred = fit_predict(train, test, ml.REGRESSORS[name](**BACKTEST_SETTINGS.get(name, {})))
        out.append((name, _score(pred.select(*KEYS, F.col("label").alias("actual"), "prediction").checkpoint(eager=True)).first()["percent"]))
    return out


def best_model(scores: Sequence[tuple[str, float | None]]) -> tuple[str, float | None]:
    """The model with the highest score, the first of several; one without a score comes last."""
    return max(scores, key=lambda x: -math.inf if x[1] is None else x[1])


def best_model_play_forecast(spark: SparkSession, base: str, models: Sequence[str] = tuple(ml.REGRESSORS)) -> DataFrame:
    """Try all ``models`` on July-August, refit the best on both training periods and forecast
    September-October. Writes the score of every model and one CSV file of the forecast sorted
    by artist and day."""
    ensure_checkpoint_dir(spark)
    actions, songs, calendar, activity = _inputs(spark, base)
    mj = music.training_matrix_may_june(actions, songs, calendar, activity).checkpoint(eager=True)
    ja = music.training_matrix_july_august(actions, songs, calendar, activity).checkpoint(eager=True)
    future = music.forecast_matrix_september_october(actions, songs, calendar, activity).checkpoint(eager=True)
    activity.unpersist()
    scores = compare_models(mj, ja, models)
    write_table(spark.createDataFrame(scores, "model string, percent double"), output_path(spark, "model_scores", path_tag(base)))
    name, percent = best_model(scores)
    pred = fit_predict(mj.unionByName(ja), future.withColumn("label", F.lit(None).cast("long")),
                       ml.REGRESSORS[name](**FORECAST_SETTINGS.get(name, {})))
    rows = pred.select("artist_id", "ds", "gender", F.lit(name).alias("model"), F.lit(percent).cast("double").alias("percent"),
                       F.col("prediction").alias("plays")).checkpoint(eager=True)
    _write_forecast(spark, rows.select("artist_id", "plays", "ds"), "best_model_play_forecast", base)
    return rows


def forecast_from_raw_actions(spark: SparkSession, base: str) -> DataFrame:
    """End to end from the raw tables: writes the artist daily play table, the three
    matrices and the forecast file; returns the forecast rows.

    Labels and features come from days up to 30 August only, so later actions
    change no predicted value; they can only add an artist to the forecast grid.
    """
    tag = path_tag(base)
    actions = music._actions(spark, base)
    songs = music._songs(spark, base)
    calendar = music._calendar(spark, base)
    activity = act.artist_day_activity(actions, songs).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(act.artist_daily_plays(activity).hint("rebalance", "ds"),
                output_path(spark, "pipeline", tag, "artist_daily_plays"), partition_by=["ds"])
    outputs = {
        "may_june": music.training_matrix_may_june(actions, songs, calendar, activity),
        "july_august": music.training_matrix_july_august(actions, songs, calendar, activity),
        "forecast": music.forecast_matrix_september_october(actions, songs, calendar, activity),
    }
    written = {}
    for name, df in outputs.items():
        path = output_path(spark, "pipeline", tag, f"matrix_{name}")
        written[name] = write_delimited(df, path)
    forecast = forecast_plays(written["may_june"].unionByName(written["july_august"]),
                              written["forecast"])
    path = output_path(spark, "pipeline", tag, "forecast")
    rows = write_delimited(forecast, path, order_by=["artist_id", "ds"], single_file=True)
    activity.unpersist()
    return rows


# ------------------------------------------------ DuckDB statements of the results

def _scored_baseline_sql() -> str:
    return f"""
  SELECT artist_id, ds, gender, label AS y, trunc(dom_mean_plays)::BIGINT AS p
  FROM ({music.TRAINING_MATRIX_JULY_AUGUST_SQL})"""


ENTITY_FORECAST_ERROR_SQL = f"""
WITH s AS ({_scored_baseline_sql()}),
n AS (SELECT count(DISTINCT ds) AS n FROM s)
SELECT artist_id,
       sqrt(coalesce(sum(CASE WHEN y <> 0 THEN ((p - y) / y::DOUBLE) ^ 2 END), 0) / (SELECT n FROM n)) AS sigma,
       sqrt(sum(y)::DOUBLE) AS weight,
       count(*) FILTER (WHERE y = 0) AS zero_rows
FROM s GROUP BY artist_id
"""

FORECAST_SCORE_SQL = f"""
WITH e AS ({ENTITY_FORECAST_ERROR_SQL})
SELECT coalesce(sum(weight * (1 - sigma)), 0.0) AS score,
       coalesce(sum(weight), 0.0) AS max_score,
       CASE WHEN sum(weight) <> 0 THEN 100 * sum(weight * (1 - sigma)) / sum(weight) END AS percent,
       coalesce(sum(zero_rows), 0)::BIGINT AS zero_rows
FROM e
"""

FORECAST_OUTLIERS_SQL = f"""
WITH s AS ({_scored_baseline_sql()})
SELECT artist_id, ds, gender, y AS actual, (p - y)::BIGINT AS error FROM s
WHERE (y <> 0 AND ((p - y) / y::DOUBLE) ^ 2 >= 1) OR (y = 0 AND p <> 0)
"""


def tail_holdout(spark: SparkSession, base: str, n: int = 1300) -> DataFrame:
    """The May-June matrix keys tagged ``test`` for the last ``n`` rows in the order
    (ds, artist_id, gender), ``train`` for the others."""
    mj = may_june_matrix(spark, base)
    return ml.tail_holdout(mj.select(*KEYS), list(KEYS), n)


TAIL_HOLDOUT_SQL = f"""
WITH m AS ({music.TRAINING_MATRIX_MAY_JUNE_SQL}),
r AS (SELECT ds, artist_id, gender,
             row_number() OVER (ORDER BY ds DESC, artist_id DESC, gender DESC) AS rn FROM m)
SELECT ds, artist_id, gender, CASE WHEN rn <= 1300 THEN 'test' ELSE 'train' END AS split FROM r
"""
