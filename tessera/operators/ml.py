"""Feature preparation, sampling and model fitting on DataFrames.

Feature vectors are ``ARRAY<DOUBLE>`` columns. Statistics (means, deviations,
class counts) are computed by distributed aggregates; only those few numbers
reach the driver. Samples and splits draw from a hash of the row key, so they
are reproducible whatever the partitioning. Models are ``pyspark.ml``
estimators fitted on Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import seeded_uniform


# ---------------------------------------------------------------- features

def assemble(cols: Sequence[str], drop_last: int = 0) -> F.Column:
    """Feature columns as one ``ARRAY<DOUBLE>``, without the last ``drop_last`` of them."""
    keep = list(cols)[: len(cols) - drop_last] if drop_last else list(cols)
    return F.array(*[F.col(c).cast("double") for c in keep])


@dataclass(frozen=True)
class Scaler:
    """Per-position mean and sample deviation of an array feature column."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    def transform(self, df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
        """Z-score each position; a position whose deviation is 0 (or undefined) becomes 0."""
        m = F.array(*[F.lit(float(v)) for v in self.means])
        s = F.array(*[F.lit(float(v)) for v in self.stds])
        scaled = F.transform(
            F.col(col),
            lambda x, i: F.when(F.element_at(s, i + 1) > 0,
                                (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1))
            .otherwise(F.lit(0.0)),
        )
        return df.withColumn(out or col, scaled)


def fit_scaler(df: DataFrame, col: str = "features") -> Scaler:
    """Mean and sample deviation (divisor n - 1) of every position over the rows of ``df``."""
    # Grouped by a constant, an empty table has no row instead of failing.
    stats = (df.where(F.col(col).isNotNull()).groupBy(F.lit("all"))
             .agg(Summarizer.metrics("mean", "std").summary(array_to_vector(F.col(col).cast("array<double>"))).alias("s"))
             .first())
    if stats is None:
        return Scaler((), ())
    return Scaler(tuple(stats["s"]["mean"].toArray().tolist()), tuple(stats["s"]["std"].toArray().tolist()))


def pairwise_products(col: str = "features") -> F.Column:
    """All ordered products ``f[i] * f[j]``, row-major (entry ``n * i + j``)."""
    return F.flatten(F.transform(F.col(col), lambda x: F.transform(F.col(col), lambda y: x * y)))


# ---------------------------------------------------------------- sampling

def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: rows with label 1, rows with label 0, and their ratio (NULL without negatives)."""
    agg = df.agg(F.count_if(F.col(label) == 1).alias("positives"),
                 F.count_if(F.col(label) == 0).alias("negatives"))
    ratio = F.when(F.col("negatives") != 0, F.col("positives") / F.col("negatives"))
    return agg.select("positives", "negatives", ratio.cast("double").alias("ratio"))


def downsample_negatives(df: DataFrame, ratio: float = 1.0, seed: int = 42,
                         key: str = "sample_id", label: str = "label") -> DataFrame:
    """All positives, and each negative with probability ``min(1, ratio * pos / neg)``,
    drawn from a hash of ``seed`` and the row key."""
    counts = class_balance(df, label).first()
    pos, neg = counts["positives"], counts["negatives"]
    p = min(1.0, ratio * pos / neg) if neg else 1.0
    keep = (F.col(label) == 1) | ((F.col(label) == 0) & (seeded_uniform(seed, key) < F.lit(p)))
    return df.where(keep)


def stratified_split(df: DataFrame, seed: int = 11, train_share: float = 0.8,
                     key: str = "sample_id", out: str = "split") -> DataFrame:
    """Tag each row ``train`` when its hash draw is below ``train_share``, else ``test``.
    Every class is thus split in about the same proportion."""
    return df.withColumn(out, F.when(seeded_uniform(seed, key) < F.lit(train_share), "train")
                         .otherwise("test"))


def tail_holdout(df: DataFrame, order: Sequence[str], n: int = 1300,
                 out: str = "split") -> DataFrame:
    """Tag the last ``n`` rows in the total order ``order`` as ``test``, the others ``train``.

    A per-partition top-``n`` finds the boundary key (``n`` rows at most reach the
    driver side of the plan); rows at or after it are the test set.
    """
    key = F.struct(*[F.col(c) for c in order])
    tail = df.select(key.alias("k")).orderBy(F.col("k").desc()).limit(n)
    boundary = tail.agg(F.min("k").alias("b")).first()["b"]
    if boundary is None:
        return df.withColumn(out, F.lit("test"))
    lit_key = F.struct(*[F.lit(boundary[i]).alias(c) for i, c in enumerate(order)])
    return df.withColumn(out, F.when(key >= lit_key, "test").otherwise("train"))


# ---------------------------------------------------------------- one model per group

def ridge_by_group(train: DataFrame, key: str, features: str = "features", label: str = "label",
                   penalty: float = 0.01) -> DataFrame:
    """A ridge regression for every value of ``key``: ``means``, ``stds``, ``weights`` (of the
    standardized features) and ``intercept``.

    Each minimises half the mean squared error of its own rows plus half the ``penalty`` times
    the sum of squared weights. Features are standardized with the group's mean and sample
    deviation; one that does not vary in the group counts as 0. Groups of any size work, since
    only their sums travel: the moments first, then the products of standardized features.
    """
    moments = Summarizer.metrics("mean", "std", "min", "max").summary(array_to_vector(features))
    groups = (train.groupBy(key).agg(moments.alias("m"), F.avg(label).alias("intercept"))
              .select(key, "intercept", *[vector_to_array(f"m.{x}").alias(x) for x in ("mean", "std", "min", "max")])
              .select(F.col(key).alias("_key"), "intercept", F.col("mean").alias("means"),
                      F.zip_with("std", F.zip_with("min", "max", lambda a, b: (a < b).cast("double")), lambda s, v: s * v).alias("stds")))
    rows = (train.select(key, F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
            .join(groups, F.col(key).eqNullSafe(F.col("_key")))
            .select("_key", standardized("x", "means", "stds").alias("z"), (F.col("y") - F.col("intercept")).alias("rest")))
    products = F.concat(pairwise_products("z"), F.transform("z", lambda v: v * F.col("rest")))
    sums = rows.groupBy("_key").agg(vector_to_array(Summarizer.mean(array_to_vector(products))).alias("products"))

    @F.pandas_udf("array<double>")
    def solved(products: pd.Series) -> pd.Series:
        def weights(p: np.ndarray) -> np.ndarray:
            n = int(len(p) ** 0.5)  # n * n products of features and n with the label
            return np.linalg.solve(p[:n * n].reshape(n, n) + penalty * np.eye(n), p[n * n:])

        return products.map(weights)

    fitted = sums.select(F.col("_key").alias("_sums"), solved("products").alias("weights"))
    return (groups.join(fitted, F.col("_key").eqNullSafe(F.col("_sums")))
            .select(F.col("_key").alias(key), "means", "stds", "weights", "intercept"))


def standardized(col: str, means: str, stds: str) -> F.Column:
    """The array ``col`` less ``means``, by ``stds``; 0 where the deviation is 0."""
    return F.zip_with(F.zip_with(col, means, lambda x, m: x - m), stds, lambda d, s: F.when(s > 0, d / s).otherwise(0.0))


def predict_by_group(rows: DataFrame, models: DataFrame, key: str, features: str = "features") -> DataFrame:
    """``rows`` with the ``prediction`` of their group's model, NULL where there is none."""
    terms = F.zip_with(standardized(features, "means", "stds"), "weights", lambda z, w: z * w)
    return (rows.join(models, key, "left")
            .withColumn("prediction", F.aggregate(terms, F.col("intercept"), lambda s, v: s + v))
            .drop("means", "stds", "weights", "intercept"))


# ---------------------------------------------------------------- models

def to_vector(df: DataFrame, col: str = "features", out: str = "fv") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


# Training rows per partition handed to an estimator.
ROWS_PER_PARTITION = 200_000


def stable_layout(df: DataFrame, keys: Sequence[str],
                  rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Hash-partition by ``keys`` into a number of partitions set by the row count
    alone, and sort each partition. Seeded estimators (bootstrap samples, feature
    subsets) then see the same rows in the same place whatever the layout of the
    input or the size of the cluster, and small training sets do not pay for many
    near-empty tasks in every iteration."""
    n = max(1, -(-df.count() // rows_per_partition))
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def logistic_classifier(**kw):
    """Binary logistic regression without intercept or penalty, fitted to convergence."""
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(featuresCol="fv", labelCol="y", fitIntercept=False, regParam=0.0,
                              maxIter=kw.get("max_iter", 200), tol=1e-9)


def l1_logistic_classifier(reg: float = 0.01, **kw):
    """Binary logistic regression without intercept, L1 penalty ``reg``."""
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(featuresCol="fv", labelCol="y", fitIntercept=False, regParam=reg,
                              elasticNetParam=1.0, maxIter=kw.get("max_iter", 200))


def tree_classifier(depth: int = 5, bins: int = 32, **kw):
    """One Gini decision tree, all features continuous."""
    from pyspark.ml.classification import DecisionTreeClassifier

    return DecisionTreeClassifier(featuresCol="fv", labelCol="y", impurity="gini",
                                  maxDepth=depth, maxBins=bins, seed=kw.get("seed", 7))


CLASSIFIERS = {
    "logistic": logistic_classifier,
    "l1": l1_logistic_classifier,
    "tree": tree_classifier,
}


def linear_regressor(**kw):
    """Least squares with an intercept and no penalty."""
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="fv", labelCol="y", regParam=0.0, fitIntercept=True,
                            solver="normal")


def lasso_regressor(reg: float = 0.01, **kw):
    """Linear regression with an intercept and an L1 penalty."""
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="fv", labelCol="y", regParam=reg, elasticNetParam=1.0,
                            fitIntercept=True, maxIter=kw.get("max_iter", 200))


def ridge_regressor(reg: float = 0.01, **kw):
    """Linear regression with an intercept and an L2 penalty."""
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="fv", labelCol="y", regParam=reg, elasticNetParam=0.0,
                            fitIntercept=True, solver="normal")


def tree_regressor(depth: int = 10, bins: int = 64, **kw):
    """One regression tree with variance impurity."""
    from pyspark.ml.regression import DecisionTreeRegressor

    return DecisionTreeRegressor(featuresCol="fv", labelCol="y", impurity="variance",
                                 maxDepth=depth, maxBins=bins, seed=kw.get("seed", 7))


def forest_regressor(trees: int = 100, depth: int = 8, bins: int = 50, seed: int = 7, **kw):
    """Random forest regression: mean of ``trees`` trees, a third of the features per split."""
    from pyspark.ml.regression import RandomForestRegressor

    return RandomForestRegressor(featuresCol="fv", labelCol="y", numTrees=trees, maxDepth=depth,
                                 maxBins=bins, featureSubsetStrategy="onethird", seed=seed)


def boosted_tree_regressor(rounds: int = 50, depth: int = 20, step: float = 0.1, seed: int = 7, **kw):
    """Gradient-boosted regression trees with squared loss."""
    from pyspark.ml.regression import GBTRegressor

    return GBTRegressor(featuresCol="fv", labelCol="y", lossType="squared", maxIter=rounds,
                        maxDepth=depth, stepSize=step, seed=seed)


REGRESSORS = {
    "linear": linear_regressor,
    "lasso": lasso_regressor,
    "ridge": ridge_regressor,
    "tree": tree_regressor,
    "forest": forest_regressor,
    "boosted": boosted_tree_regressor,
}
