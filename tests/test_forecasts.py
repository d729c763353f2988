"""Models per artist and the choice of a model, against NumPy and by their rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.operators.features import FEATURE_COLS
from tessera.plans import forecasting


def _ridge(x, y, penalty=0.01):
    mean, std = x.mean(0), x.std(0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    std = np.where(x.min(0) == x.max(0), 0, std)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0)
    w = np.linalg.solve(z.T @ z / len(x) + penalty * np.eye(x.shape[1]), z.T @ (y - y.mean()) / len(x))
    return lambda t: y.mean() + np.where(std > 0, (t - mean) / np.where(std > 0, std, 1), 0) @ w


def test_ridge_by_group_against_numpy(spark):
    draw = np.random.default_rng(3)
    groups = {"a": 40, "b": 3, "c": 1, "d": 200}
    data = {g: (draw.normal(size=(n, 5)) * 50 + 1_000, draw.normal(size=n) * 9) for g, n in groups.items()}
    data["d"][0][:, 2] = 0.1  # does not vary
    rows = [(g, x.tolist(), float(y)) for g, (xs, ys) in data.items() for x, y in zip(xs, ys, strict=True)]
    models = ml.ridge_by_group(spark.createDataFrame(rows, "g string, features array<double>, label double").repartition(5), "g")
    tried = [(g, (draw.normal(size=5) * 60 + 1_000).tolist()) for g in [*groups, "unseen"] for _ in range(4)]
    got = ml.predict_by_group(spark.createDataFrame(tried, "g string, features array<double>"), models, "g").collect()
    assert len(got) == len(tried)
    for r in got:
        if r.g == "unseen":
            assert r.prediction is None
        else:
            assert r.prediction == pytest.approx(_ridge(*data[r.g])(np.array(r.features)), rel=1e-8)


def test_per_artist_backtest(spark, small_dir):
    mj, _ = forecasting.matrices(spark, small_dir)
    train = {}
    for r in mj.select("artist_id", "label", ml.assemble(FEATURE_COLS).alias("x")).collect():
        train.setdefault(r.artist_id, []).append((r.x, r.label))
    rows = forecasting.per_artist_backtest(spark, small_dir)
    assert rows.columns == ["ds", "artist_id", "gender", "actual", "prediction"]
    found = rows.collect()
    assert {r.artist_id for r in found if r.prediction is not None} == {r.artist_id for r in found} & train.keys()
    artist = max(train, key=lambda a: len(train[a]))
    _, ja = forecasting.matrices(spark, small_dir)
    predict = _ridge(np.array([x for x, _ in train[artist]]), np.array([y for _, y in train[artist]], float))
    want = {(r.ds, r.gender): predict(np.array(r.x))
            for r in ja.where(F.col("artist_id") == artist).select("ds", "gender", ml.assemble(FEATURE_COLS).alias("x")).collect()}
    assert {(r.ds, r.gender): r.prediction for r in found if r.artist_id == artist} == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_best_model_is_the_first_with_the_highest_score():
    assert forecasting.best_model([("a", None), ("b", 2.0), ("c", 3.5), ("d", 3.5)]) == ("c", 3.5)
    assert forecasting.best_model([("a", None), ("b", None)]) == ("a", None)


def test_best_model_forecast(spark, small_dir):
    models = ("lasso", "ridge", "tree")
    mj, ja = forecasting.matrices(spark, small_dir)
    name, percent = forecasting.best_model(forecasting.compare_models(mj, ja, models))
    rows = forecasting.best_model_play_forecast(spark, small_dir, models).collect()
    assert rows and {(r.model, r.percent) for r in rows} == {(name, percent)}
    mean = int(mj.agg(F.avg("label")).first()[0])
    plain = forecasting._score(ja.select(*forecasting.KEYS, F.col("label").alias("actual"), F.lit(mean).alias("prediction"))).first()["percent"]
    assert percent > plain
