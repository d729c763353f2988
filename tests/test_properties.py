"""Properties that do not depend on one expected table: results unchanged by the
input's partitioning, optimality of fitted models, and learned signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import activity as act
from tessera.operators import graph as g
from tessera.operators import ml
from tessera.operators import spatial


@pytest.mark.parametrize("parts", [1, 7])
def test_counts_do_not_depend_on_partitioning(spark, small_dir, parts):
    actions = spark.read.parquet(f"{small_dir}/song_actions.parquet")
    songs = spark.read.parquet(f"{small_dir}/songs.parquet")
    base = sorted(tuple(r) for r in act.artist_trend(actions, songs).collect())
    shuffled = actions.repartition(parts, F.rand(3))
    again = sorted(tuple(r) for r in act.artist_trend(shuffled, songs.repartition(parts)).collect())
    assert again == base


def test_graph_results_do_not_depend_on_partitioning(spark, small_dir):
    edges = g.edges_of(spark.read.parquet(f"{small_dir}/follows.parquet"))
    spread = edges.repartition(5, F.rand(1))
    assert sorted(g.connected_components(edges).collect()) == sorted(g.connected_components(spread).collect())
    assert sorted(g.triangle_count(edges).collect()) == sorted(g.triangle_count(spread).collect())


def test_overlaps_do_not_depend_on_partitioning(spark, small_dir):
    boxes = spark.read.parquet(f"{small_dir}/boxes.parquet")
    a = sorted(spatial.overlap_pairs(boxes).collect())
    b = sorted(spatial.overlap_pairs(boxes.repartition(6, F.rand(2))).collect())
    assert a == b


def _planted(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logit = 2.0 * x[:, 0] - 1.5 * x[:, 1]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(i, list(map(float, a)), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "sample_id long, features array<double>, y double"), x, y


def test_logistic_fit_has_near_zero_gradient(spark):
    df, x, y = _planted(spark)
    model = ml.logistic_classifier().fit(ml.to_vector(df))
    w = model.coefficients.toArray()
    grad = x.T @ (1 / (1 + np.exp(-(x @ w))) - y)
    assert np.abs(grad).max() < 1e-3 * len(y)


def test_tree_classifier_beats_a_constant(spark):
    df, _, y = _planted(spark, n=600, seed=1)
    model = ml.tree_classifier().fit(ml.to_vector(df))
    pred = model.transform(ml.to_vector(df)).select("prediction", "y").toPandas()
    accuracy = (pred["prediction"] == pred["y"]).mean()
    assert accuracy > max(y.mean(), 1 - y.mean())


def test_forest_regressor_beats_the_mean(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4))
    y = 3 * x[:, 0] ** 2 + x[:, 1]
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)],
                               "features array<double>, y double")
    model = ml.forest_regressor(trees=20, depth=6).fit(ml.to_vector(df))
    pred = model.transform(ml.to_vector(df)).select("prediction", "y").toPandas()
    assert np.abs(pred["prediction"] - pred["y"]).mean() < np.abs(y - y.mean()).mean() / 2
