"""Iterative learners written as Spark aggregates: Lloyd's k-means from given
centres and full-batch logistic-regression gradient descent.

Each round is one distributed aggregate over the persisted points; only the
model (k centres, or one weight vector) goes back to the driver between rounds.
Distances and dot products are native array expressions, so no Python runs per row.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit_array(values: Sequence[float]) -> Column:
    """A constant ``ARRAY<DOUBLE>``. It is folded into one literal at planning time,
    so the generated code does not change (and is not recompiled) between rounds."""
    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")


def squared_distance(col: str, center: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed point."""
    diffs = F.zip_with(F.col(col), _lit_array(center), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def nearest(col: str, centers: Sequence[Sequence[float]]) -> Column:
    """0-based index of the nearest centre by squared distance; the lowest index wins ties."""
    d = F.array(*[squared_distance(col, c) for c in centers])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def initial_centers(points: DataFrame, k: int, key: str = "point_id",
                    col: str = "features") -> list[list[float]]:
    """Features of the ``k`` smallest distinct keys, in ascending key order."""
    rows = (points.select(key, col).dropDuplicates([key]).orderBy(key).limit(k).collect())
    return [list(r[col]) for r in rows]


def kmeans(points: DataFrame, centers: Sequence[Sequence[float]], threshold: float = 1e-3,
           max_rounds: int = 100, col: str = "features") -> list[list[float]]:
    """Lloyd's algorithm from the given centres.

    Each round assigns every row to its nearest centre and moves each centre to
    the mean of its rows (a centre without rows stays). Stops after the first
    round whose summed squared centre moves are at most ``threshold``, or after
    ``max_rounds``; at least one round runs.
    """
    pts = points.select(col).persist(StorageLevel.MEMORY_AND_DISK)
    current = [list(map(float, c)) for c in centers]
    for _ in range(max_rounds):
        means = (pts.groupBy(nearest(col, current).alias("cluster"))
                 .agg(Summarizer.mean(array_to_vector(col)).alias("m")).collect())
        moved = [list(c) for c in current]
        for r in means:
            moved[r["cluster"]] = r["m"].toArray().tolist()
        shift = sum(sum((a - b) ** 2 for a, b in zip(old, new)) for old, new in zip(current, moved))
        current = moved
        if shift <= threshold:
            break
    pts.unpersist()
    return current


def logistic_gradient_descent(points: DataFrame, rounds: int = 10, dims: int | None = None,
                              w0: Sequence[float] | None = None, col: str = "features",
                              label: str = "label") -> list[float]:
    """Full-batch gradient descent with labels +1/-1, unit step, no intercept or penalty:
    ``w -= sum(x * y * (1 / (1 + exp(-y * w.x)) - 1))``. A label other than +1 or -1
    fails the job."""
    y = F.when(F.col(label).isin(1.0, -1.0), F.col(label).cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("label must be +1 or -1, got "), F.col(label).cast("string"))))
    pts = points.select(col, y.alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    if w0 is None:
        n = dims if dims is not None else len(pts.select(col).first()[col])
        w = [0.0] * n
    else:
        w = list(map(float, w0))
    signed = F.transform(col, lambda x: x * F.col("y"))
    for _ in range(rounds):
        dot = F.aggregate(F.zip_with(F.col(col), _lit_array(w), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        # The share of y * x that is added is a weight of the sum, so Spark computes it per row and
        # not per dimension. Where all weights are 0 there is no sum.
        share = F.lit(1.0) - F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("y") * dot))
        step = pts.where(share > 0).groupBy(F.lit("all")).agg(Summarizer.sum(array_to_vector(signed), share).alias("g"))
        for r in step.collect():
            w = [a + b for a, b in zip(w, r["g"].toArray().tolist(), strict=True)]
    pts.unpersist()
    return w
