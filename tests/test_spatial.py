"""Rectangle overlaps: worked example, brute force on generated boxes at several
grid sizes (including the path for very large boxes), and the plan shape."""

import random

import pytest

from tessera.operators import spatial
from tessera.plans import boxes
from tests.oracle import check_against_sql

COLS = "scene int, box_id long, xmin int, ymin int, xmax int, ymax int"


def test_touching_boxes_count(spark):
    df = spark.createDataFrame([(1, 1, 0, 0, 2, 2), (1, 2, 2, 2, 3, 3), (1, 3, 5, 5, 6, 6)], COLS)
    pairs = spatial.overlap_pairs(df)
    assert sorted((r.left_id, r.right_id) for r in pairs.collect()) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3)]
    mean = spatial.mean_overlaps(df).collect()
    assert [(r.pairs, r.n, r.mean) for r in mean] == [(5, 3, 1)]


def _boxes(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x, y = rnd.randrange(-50, 400), rnd.randrange(0, 400)
        w, h = rnd.choice([0, 1, 5, 20, 40]), rnd.choice([0, 3, 10, 30])
        if rnd.random() < 0.03:
            w, h = 600, 500  # a few very large boxes
        rows.append((rnd.randrange(3), i, x, y, x + w, y + h))
    rows.append((0, n, rows[0][2], rows[0][3], rows[0][4], rows[0][5]))  # same corners, new id
    return rows


def _brute(rows):
    out = []
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[2] <= b[4] and b[2] <= a[4] and a[3] <= b[5] and b[3] <= a[5]:
                out.append((a[0], a[1], b[1]))
    return sorted(out)


@pytest.mark.parametrize("cell", [1, 7, 13, 50, 1000])
def test_pairs_equal_brute_force(spark, cell):
    rows = _boxes(cell, 150)
    df = spark.createDataFrame(rows, COLS)
    got = sorted(tuple(r) for r in spatial.overlap_pairs(df, cell=cell).collect())
    assert got == _brute(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_counts_equal_brute_force(spark, seed):
    rows = _boxes(seed, 200)
    got = {r.scene: (r.pairs, r.n, r.mean) for r in spatial.mean_overlaps(spark.createDataFrame(rows, COLS)).collect()}
    for scene in range(3):
        pairs, n = sum(p[0] == scene for p in _brute(rows)), sum(r[0] == scene for r in rows)
        assert got[scene] == (pairs, n, pairs // n)


def test_counts_of_odd_boxes(spark):
    # A missing corner, a box that ends before it starts, one without a scene; then none at all.
    rows = [(1, 1, 0, 0, 2, 2), (1, 2, None, 0, 2, 2), (1, 3, 2, 0, 1, 2), (None, 4, -5, -5, -5, -5)]
    df = spark.createDataFrame(rows, COLS)
    assert {r.scene: (r.pairs, r.n, r.mean) for r in spatial.mean_overlaps(df).collect()} == {1: (1, 3, 0), None: (1, 1, 1)}
    assert spatial.mean_overlaps(df.limit(0)).collect() == []


def test_a_pile_of_boxes_is_counted_without_pairs(spark):
    # 30,000 boxes that all overlap: 900 million pairs.
    df = spark.range(30_000).selectExpr("1 as scene", "id as box_id", "cast(id as int) as xmin", "0 as ymin", "cast(id + 40000 as int) as xmax", "5 as ymax")
    assert [tuple(r) for r in spatial.mean_overlaps(df).collect()] == [(1, 900_000_000, 30_000, 30_000)]


def test_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame(_boxes(1, 30), COLS)
    plan = spatial.overlap_pairs(df, cell=50)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name,sql", [("box_overlap_pairs", boxes.BOX_OVERLAP_PAIRS_SQL),
                                      ("box_mean_overlaps", boxes.BOX_MEAN_OVERLAPS_SQL)])
def test_box_jobs_match_sql(spark, odd_dir, name, sql):
    check_against_sql(getattr(boxes, name)(spark, odd_dir), odd_dir, sql)
