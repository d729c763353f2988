"""Jobs over rectangles grouped in scenes: overlapping pairs and mean overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import spatial
from tessera.sources.tables import read_table


def _boxes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "boxes")


def box_overlap_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs of boxes of the same scene whose closed rectangles intersect."""
    return spatial.overlap_pairs(_boxes(spark, base))


def box_mean_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Per scene: overlapping ordered pairs, boxes, and their integer quotient."""
    return spatial.mean_overlaps(_boxes(spark, base))


# ------------------------------------------------ DuckDB statements of the results

BOX_OVERLAP_PAIRS_SQL = """
SELECT l.scene, l.box_id AS left_id, r.box_id AS right_id
FROM boxes l JOIN boxes r ON l.scene = r.scene
 AND l.xmin <= r.xmax AND r.xmin <= l.xmax AND l.ymin <= r.ymax AND r.ymin <= l.ymax
"""

BOX_MEAN_OVERLAPS_SQL = f"""
WITH p AS (SELECT scene, count(*) AS pairs FROM ({BOX_OVERLAP_PAIRS_SQL}) GROUP BY scene),
n AS (SELECT scene, count(*) AS n FROM boxes GROUP BY scene)
SELECT n.scene, coalesce(p.pairs, 0) AS pairs, n.n, coalesce(p.pairs, 0) // n.n AS mean
FROM n LEFT JOIN p USING (scene)
"""
