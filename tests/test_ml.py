"""Feature preparation, sampling, iterative learners, models and scores."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators import iterative as it
from tessera.operators import ml
from tessera.plans import classifiers, forecasting, points
from tests.oracle import check_against_sql, duck


def test_scaler_zero_deviation(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    scaled = ml.fit_scaler(df).transform(df).collect()
    assert [list(r.features) for r in scaled] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_entity_error_and_score(spark):
    # Artist A: actual 4 and 12, predicted 5 and 9; artist B on the first day: 9, predicted 18.
    d1, d2 = dt.date(2015, 7, 1), dt.date(2015, 7, 2)
    rows = [("A", d1, 1, 4, 5), ("A", d2, 1, 12, 9), ("B", d1, 1, 9, 18)]
    scored = spark.createDataFrame(rows, "artist_id string, ds date, gender int, actual long, prediction long")
    per = {r.artist_id: r for r in ev.entity_error(scored).collect()}
    assert per["A"].sigma == pytest.approx(0.25) and per["B"].sigma == pytest.approx(0.707107, abs=1e-6)
    assert per["A"].weight == pytest.approx(4.0) and per["B"].weight == pytest.approx(3.0)
    score = ev.forecast_score(ev.entity_error(scored)).first()
    assert score.score == pytest.approx(3.878680, abs=1e-6) and score.max_score == pytest.approx(7.0)
    assert score.percent == pytest.approx(55.4097, abs=1e-4)
    out = ev.forecast_outliers(scored).collect()
    assert [(r.artist_id, r.actual, r.error) for r in out] == [("B", 9, 9)]


def test_zero_actual_is_counted_not_scored(spark):
    d1 = dt.date(2015, 7, 1)
    scored = spark.createDataFrame([("A", d1, 1, 0, 3), ("A", d1, 2, 4, 4)],
                                   "artist_id string, ds date, gender int, actual long, prediction long")
    row = ev.entity_error(scored).first()
    assert row.sigma == 0.0 and row.zero_rows == 1
    assert ev.forecast_outliers(scored).count() == 1


def test_tail_holdout(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "a int, b int")
    split = {(r.a, r.b): r.split for r in ml.tail_holdout(df, ["a", "b"], 4).collect()}
    assert sorted(k for k, v in split.items() if v == "test") == [(1, 7), (2, 2), (2, 5), (2, 8)]
    assert {v for v in ml.tail_holdout(df, ["a", "b"], 20).select("split").distinct().toPandas()["split"]} == {"test"}


@pytest.mark.parametrize("name", ["class_balance", "standardize_features", "negative_downsample",
                                  "stratified_split", "pairwise_feature_products",
                                  "classification_metrics", "prediction_totals"])
def test_sample_jobs_match_sql(spark, small_dir, name):
    check_against_sql(getattr(classifiers, name)(spark, small_dir), small_dir,
                      getattr(classifiers, name.upper() + "_SQL"))


def _points(base):
    _, rows = duck(base, "select point_id, label, features from labeled_points")
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])


def test_kmeans_and_assignment_against_numpy(spark, small_dir):
    ids, _, x = _points(small_dir)
    first = sorted(set(ids))[:8]
    c = np.array([x[list(ids).index(u)] for u in first])

    def assign(cc):
        return np.argmin(((x[:, None, :] - cc[None]) ** 2).sum(-1), axis=1)

    got = {}
    for r in points.nearest_centre_assignment(spark, small_dir).collect():
        got.setdefault(r.point_id, set()).add(r.cluster)
    assert all(got[i] == {k} for i, k in zip(ids, assign(c)))
    for _ in range(100):
        lab = assign(c)
        new = c.copy()
        for k in range(8):
            if (lab == k).any():
                new[k] = x[lab == k].mean(0)
        shift = ((new - c) ** 2).sum()
        c = new
        if shift <= 1e-3:
            break
    centers = np.array([r.center for r in sorted(points.kmeans_clustering(spark, small_dir).collect())])
    assert np.allclose(centers, c, atol=1e-6)


def test_empty_cluster_keeps_its_centre(spark):
    df = spark.createDataFrame([([0.0],), ([1.0],)], "features array<double>")
    assert it.kmeans(df, [[0.0], [1.0], [100.0]]) == [[0.0], [1.0], [100.0]]


def test_gradient_descent_against_numpy(spark, small_dir):
    _, y, x = _points(small_dir)
    w = np.zeros(x.shape[1])
    for _ in range(10):
        w = w - (x * (y * (1 / (1 + np.exp(-y * (x @ w))) - 1))[:, None]).sum(0)
    got = np.array([r.weight for r in sorted(points.logistic_gradient_descent(spark, small_dir).collect())])
    assert np.allclose(got, w, rtol=1e-6, atol=1e-6)


def test_gradient_descent_rejects_other_labels(spark):
    df = spark.createDataFrame([(0.0, [1.0, 2.0])], "label double, features array<double>")
    with pytest.raises(Exception):
        it.logistic_gradient_descent(df, 1)


def test_linear_regression_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = 2.0 + x @ np.array([1.5, -2.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "features array<double>, y double")
    model = ml.linear_regressor().fit(ml.to_vector(df))
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(200), x], y, rcond=None)
    assert model.intercept == pytest.approx(coef[0], abs=1e-6)
    assert np.allclose(model.coefficients.toArray(), coef[1:], atol=1e-6)


def test_classifier_evaluation_rows(spark):
    rows = classifiers.classifier_evaluation(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert {r.model for r in rows} == {"logistic", "l1", "tree"}
    for r in rows:
        assert r.accuracy == pytest.approx(1 - r.error)


def test_forest_beats_mean_prediction(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pred = forecasting.forest_regressor(spark, base)
    mj, _ = forecasting.matrices(spark, base)
    mean = int(mj.agg(F.avg("label")).first()[0])
    err = pred.agg(F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("m"),
                   F.avg(F.abs(F.lit(mean) - F.col("actual"))).alias("b")).first()
    assert err.m < err.b


def test_scaler_fit_choices(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    mj, ja = forecasting.matrices(spark, base)
    for fit_on in ("train", "all", "each"):
        pred = forecasting.fit_predict(mj, ja, ml.linear_regressor(), fit_on=fit_on)
        assert pred.count() == ja.count()
    with pytest.raises(ValueError):
        forecasting.fit_predict(mj, ja, ml.linear_regressor(), fit_on="other")


def test_backtests_beat_the_mean_label(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    mj, ja = forecasting.matrices(spark, base)
    mean = int(mj.agg(F.avg("label")).first()[0])
    got = forecasting.regression_backtest(spark, base).first()
    naive = ja.select("artist_id", "ds", "gender", F.col("label").alias("actual"),
                      F.lit(mean).cast("long").alias("prediction"))
    assert got.percent > ev.forecast_score(ev.entity_error(naive)).first().percent
    artist = forecasting.top_artist(mj)
    amean = int(mj.where(F.col("artist_id") == artist).agg(F.avg("label")).first()[0])
    err = forecasting.artist_backtest(spark, base).agg(
        F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("m"),
        F.avg(F.abs(F.lit(amean) - F.col("actual"))).alias("b")).first()
    assert err.m < err.b


def test_classifiers_beat_the_majority_label(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    test = classifiers.prepared(classifiers._samples(spark, base)).where("split = 'test'")
    minority = test.agg(F.least(F.avg("label"), 1 - F.avg("label"))).first()[0]
    for row in classifiers.classifier_evaluation(spark, base).collect():
        assert row.error < minority


def test_no_training_rows_give_no_score(spark):
    from tessera.operators import evaluation

    scored = spark.createDataFrame([("a", "d1", 4, None), ("a", "d2", 0, None)], "artist_id string, ds string, actual long, prediction long")
    row = evaluation.forecast_score(evaluation.entity_error(scored)).first()
    assert (row.score, row.max_score, row.percent, row.zero_rows) == (None, 2.0, None, 1)


def test_learners_accept_an_empty_table(spark):
    none = spark.createDataFrame([], "features array<double>, label double")
    assert ml.fit_scaler(none).means == ()
    assert it.logistic_gradient_descent(none, 2, dims=3) == [0.0] * 3
    assert it.kmeans(none, [[1.0, 2.0]]) == [[1.0, 2.0]]


@pytest.mark.parametrize("job", ["lasso_regressor", "ridge_regressor", "tree_regressor"])
def test_regressors_beat_the_mean_label(spark, job):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    train, test = forecasting.matrices(spark, base)
    mean = train.agg(F.avg("label")).first()[0]
    rows = getattr(forecasting, job)(spark, base).collect()
    assert len(rows) == test.count() > 0
    assert sum((r.prediction - r.actual) ** 2 for r in rows) < sum((mean - r.actual) ** 2 for r in rows)
