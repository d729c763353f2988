"""Jobs over labelled points: ingest from a text dump, nearest-centre assignment, k-means
clustering and logistic-regression gradient descent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import iterative as it
from tessera.session import output_path, path_tag
from tessera.sources.sinks import write_lines, write_table
from tessera.sources.tables import read_table
from tessera.sources.text import parse_points, point_line, read_points

K = 8
THRESHOLD = 1e-3
MAX_ROUNDS = 100
GD_ROUNDS = 10


def _points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labeled_points")


def nearest_centre_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Each point's nearest initial centre (the features of the 8 smallest point ids)."""
    points = _points(spark, base)
    centers = it.initial_centers(points, K)
    return points.select("point_id", it.nearest("features", centers).alias("cluster"))


def kmeans_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Final centres of Lloyd's k-means (k = 8) from the 8 smallest point ids."""
    points = _points(spark, base)
    centers = it.kmeans(points, it.initial_centers(points, K), THRESHOLD, MAX_ROUNDS)
    return spark.createDataFrame([(i, c) for i, c in enumerate(centers)],
                                 "cluster int, center array<double>")


def logistic_gradient_descent(spark: SparkSession, base: str) -> DataFrame:
    """Weights after ten rounds of full-batch logistic gradient descent from zero."""
    w = it.logistic_gradient_descent(_points(spark, base), GD_ROUNDS)
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "dim int, weight double")


def check_same_points(stored: DataFrame, other: DataFrame) -> None:
    """Fail unless both tables hold the same labels and features equally often, bit for bit."""
    # Equal texts mean equal bits; compared as numbers, 0.0 and -0.0 would be the same.
    sides = [df.select(point_line().alias("point"), F.lit(n).alias("n")) for df, n in ((stored, 1), (other, -1))]
    differs = sides[0].unionByName(sides[1]).groupBy("point").agg(F.sum("n").alias("n")).where("n <> 0").first()
    if differs is not None:
        raise RuntimeError(f"points differ after the round trip, for one: {differs.point[:200]}")


def labeled_points_text_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Store the points of a text dump as a typed table and its invalid lines, with reasons, in
    a quarantine table. The points are also written back as text, which must give the same
    points again. Returns the stored table."""
    tag = path_tag(base)
    table, quarantine, text = (output_path(spark, "point_dump", tag, x) for x in ("table", "quarantine", "text"))
    parsed = parse_points(read_table(spark, base, "point_dump"), "line")
    write_table(parsed.where("reason is null").select(F.col("line_no").alias("point_id"), "label", "features"), table)
    write_table(parsed.where("reason is not null").select("line_no", "line", "reason"), quarantine)
    stored = spark.read.schema("point_id BIGINT, label DOUBLE, features ARRAY<DOUBLE>").parquet(table)
    write_lines(stored, point_line(), text)
    check_same_points(stored, read_points(spark, text, "text"))
    return stored
