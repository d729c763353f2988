"""Graph algorithms: worked values on the sample follower graph, brute-force
properties on generated graphs, and the jobs against DuckDB statements."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.plans import graphs
from tests.oracle import check_against_sql

# The sample follower graph (follower, followed) and its account names.
SAMPLE_EDGES = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]
SAMPLE_NAMES = [(1, "northlight"), (2, "quietpond"), (3, "tallgrass"), (4, "redkettle"),
                (6, "slowriver"), (7, "oldlantern"), (8, "bluefinch")]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_pagerank_fixed_one_and_ten_rounds(spark):
    e = _edges(spark, SAMPLE_EDGES)
    one = {r.id: r.rank for r in g.pagerank_fixed(e, 1).collect()}
    assert set(one) == {1, 2, 3, 6, 7}
    assert one == pytest.approx({1: 1.85, 2: 1.0, 3: 1.0, 6: 0.575, 7: 1.425})
    ten = {r.id: r.rank for r in g.pagerank_fixed(e, 10).collect()}
    assert ten == pytest.approx({1: 1.0, 2: 1.196874, 3: 1.0, 6: 0.701812, 7: 1.298188}, abs=1e-6)


def test_pagerank_fixed_single_edge_dies_out(spark):
    e = _edges(spark, [(1, 2)])
    assert [(r.id, r.rank) for r in g.pagerank_fixed(e, 1).collect()] == [(2, 1.0)]
    assert g.pagerank_fixed(e, 2).count() == 0


def test_pagerank_converged_fixed_point(spark):
    got = {r.id: r.rank for r in g.pagerank_converged(_edges(spark, SAMPLE_EDGES)).collect()}
    want = {1: 1.459459, 2: 1.390541, 3: 1.0, 4: 0.15, 6: 0.701754, 7: 1.298246}
    assert got == pytest.approx(want, rel=1e-3)


def test_components_and_triangles_of_sample(spark):
    e = _edges(spark, SAMPLE_EDGES)
    comp = {r.id: r.component for r in g.connected_components(e).collect()}
    assert comp == {1: 1, 2: 1, 4: 1, 3: 3, 6: 3, 7: 3}
    tri = {r.id: r.triangles for r in g.triangle_count(e).collect()}
    assert tri == {1: 0, 2: 0, 4: 0, 3: 1, 6: 1, 7: 1}
    names = spark.createDataFrame(SAMPLE_NAMES, "account_id long, handle string")
    labelled = g.label_vertices(g.connected_components(e), names, value_cols=("component",))
    assert labelled.count() == 6  # account 8 has no edge


def _random_graph(seed, n, m):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    # A long chain, a self-loop and a repeated edge.
    pairs += [(100 + i, 101 + i) for i in range(30)] + [(5, 5), (1, 2), (1, 2)]
    return pairs


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_against_union_find(spark, seed):
    pairs = _random_graph(seed, 60, 50)
    got = {r.id: r.component for r in g.connected_components(_edges(spark, pairs)).collect()}
    assert got == _union_find(pairs)


@pytest.mark.parametrize("seed", [3, 4])
def test_triangles_against_brute_force(spark, seed):
    pairs = _random_graph(seed, 25, 120)
    und = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    verts = {v for p in und for v in p}
    want = {v: 0 for v in verts}
    vs = sorted(verts)
    for i, a in enumerate(vs):
        for j in range(i + 1, len(vs)):
            b = vs[j]
            if (a, b) not in und:
                continue
            for c in vs[j + 1:]:
                if (a, c) in und and (b, c) in und:
                    for v in (a, b, c):
                        want[v] += 1
    got = {r.id: r.triangles for r in g.triangle_count(_edges(spark, pairs)).collect()}
    assert got == want


def test_pagerank_converged_against_linear_solve(spark):
    pairs = _random_graph(7, 40, 150)
    got = {r.id: r.rank for r in g.pagerank_converged(_edges(spark, pairs)).collect()}
    ids = sorted({v for p in pairs for v in p})
    ix = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for a, _ in pairs:
        out[ix[a]] += 1
    m = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        m[ix[b], ix[a]] += 1.0 / out[ix[a]]
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    assert max(abs(got[v] - exact[ix[v]]) / exact[ix[v]] for v in ids) < 1e-3


def test_pagerank_of_a_graph_where_rank_keeps_circulating_needs_few_rounds(spark):
    # Everyone follows 0 and two others, so nothing gets lost and plain rounds fade by 0.85 each.
    rnd = random.Random(3)
    pairs = [(v, u) for v in range(1, 300) for u in (0, rnd.randrange(300), rnd.randrange(300))] + [(0, 1), (0, 2)]
    got = {r.id: r.rank for r in g.pagerank_converged(_edges(spark, pairs), max_rounds=30).collect()}
    out = np.bincount([a for a, _ in pairs])
    m = np.zeros((300, 300))
    for a, b in pairs:
        m[b, a] += 1 / out[a]
    exact = np.linalg.solve(np.eye(300) - 0.85 * m, np.full(300, 0.15))
    assert [got[v] for v in range(300)] == pytest.approx(exact.tolist(), rel=1e-4)


@pytest.mark.parametrize("name,sql", [
    ("follower_adjacency", graphs.FOLLOWER_ADJACENCY_SQL),
    ("pagerank_fixed_rounds", graphs.PAGERANK_FIXED_ROUNDS_SQL),
    ("connected_components", graphs.CONNECTED_COMPONENTS_SQL),
    ("triangle_count", graphs.TRIANGLE_COUNT_SQL),
    ("edge_list_export", graphs.EDGE_LIST_EXPORT_SQL),
])
def test_graph_jobs_match_sql(spark, odd_dir, name, sql):
    check_against_sql(getattr(graphs, name)(spark, odd_dir), odd_dir, sql)


def test_loops_fail_instead_of_stopping_early(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(40, 0)], "src long, dst long")
    with pytest.raises(RuntimeError):
        g.pagerank_converged(path, max_rounds=2)
    with pytest.raises(RuntimeError):
        g.connected_components(path, max_rounds=1)

def test_suggestions_match_sql_on_odd_rows(spark, odd_dir):
    check_against_sql(graphs.follow_suggestions(spark, odd_dir), odd_dir, graphs.FOLLOW_SUGGESTIONS_SQL)


def test_suggestions_around_a_hub_do_not_pair_all_its_neighbours(spark):
    # 400 million pairs of a follower of 0 and an account that 0 follows.
    edges = (spark.range(20_000, 60_000).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
             .union(spark.range(1, 10_001).select(F.lit(0).cast("long"), "id")))
    accounts = spark.range(60_000).select(F.col("id").alias("account_id"), F.col("id").cast("string").alias("handle"))
    start = time.monotonic()
    got = g.follow_suggestions(edges, accounts).groupBy("place", "suggested_id", "handle", "common").count().collect()
    assert sorted(map(tuple, got)) == [(i, i, str(i), 1, 40_000) for i in range(1, 11)]
    assert time.monotonic() - start < 100


@pytest.mark.parametrize("hubs", [1, 3, 8])
def test_suggestions_equal_plain_counts(spark, monkeypatch, hubs):
    monkeypatch.setattr(g, "HUBS", hubs)
    rnd = random.Random(hubs)
    pairs = [(rnd.randrange(60), int(60 * rnd.random() ** 3)) for _ in range(400)] + [(int(60 * rnd.random() ** 3), rnd.randrange(60)) for _ in range(200)]
    accounts = [(i, f"n{i}") for i in range(60) if i % 7]
    follows = {v: {b for a, b in pairs if a == v != b} for v in range(60)}
    want = set()
    for a, _ in accounts:
        common = {c: sum(c in follows[m] for m in follows[a]) for c, _ in accounts if c != a and c not in follows[a]}
        best = sorted((-n, c) for c, n in common.items() if n)[:10]
        want |= {(a, i, c, f"n{c}", -n) for i, (n, c) in enumerate(best, 1)}
    got = g.follow_suggestions(_edges(spark, pairs), spark.createDataFrame(accounts, "account_id long, handle string")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_influence_from_text_files_agrees_with_the_single_jobs(spark, small_dir):
    got = {r.account_id: r for r in graphs.account_influence_report(spark, small_dir).collect()}
    for job, column in ((graphs.pagerank_converged, "rank"), (graphs.connected_components, "component")):
        want = {r.account_id: (r.handle, r[column]) for r in job(spark, small_dir).collect()}
        assert {i: (r.handle, pytest.approx(r[column], rel=1e-3)) for i, r in got.items()} == want
    pairs = {(r.src, r.dst) for r in spark.read.parquet(f"{small_dir}/follows.parquet").collect() if r.src != r.dst}
    assert all(r.followers == sum(b == i for _, b in pairs) for i, r in list(got.items())[:50])
    triangles = {r.account_id: r.triangles for r in graphs.triangle_count(spark, small_dir).collect()}
    assert {i: r.triangles for i, r in got.items()} == {i: triangles.get(i, 0) for i in got}


def test_communities_find_cliques_joined_by_single_edges(spark):
    cliques = [range(10 * k, 10 * k + 6) for k in range(5)]
    pairs = [(a, b) for c in cliques for a in c for b in c if a < b] + [(10 * k, 10 * k + 11) for k in range(4)]
    noise = [(b, a) for a, b in pairs[::3]] + pairs[::4] + [(3, 3), (99, 99)]
    got = {r.id: r.community for r in g.communities(_edges(spark, pairs + noise)).collect()}
    assert got == {v: c[0] for c in cliques for v in c}
    assert g.communities(_edges(spark, [])).count() == 0


def test_modularity_against_its_formula(spark):
    pairs = sorted({(min(p), max(p)) for p in _random_graph(3, 30, 80) if p[0] != p[1]})
    group = {v: v % 4 for p in pairs for v in p}
    m, want = len(pairs), 0
    for k in range(4):
        inside = sum(group[a] == group[b] == k for a, b in pairs)
        degree = sum((group[a] == k) + (group[b] == k) for a, b in pairs)
        want += inside / m - (degree / (2 * m)) ** 2
    division = spark.createDataFrame([*group.items()], "id long, community long")
    assert g.modularity(_edges(spark, pairs + pairs[:9]), division) == pytest.approx(want)


def test_communities_beat_components(spark, odd_dir):
    edges = g.edges_of(spark.read.parquet(f"{odd_dir}/follows.parquet"))
    found = graphs.follow_communities(spark, odd_dir).withColumnRenamed("account_id", "id").checkpoint()
    parts = g.connected_components(edges).checkpoint()
    assert g.modularity(edges, found) >= g.modularity(edges, parts, "component") + 0.1
    both = found.join(parts, "id")
    assert both.count() == found.count() == found.select("id").distinct().count()
    assert both.groupBy("community").agg(F.count_distinct("component").alias("n")).where("n > 1").count() == 0
    assert found.groupBy("community").agg(F.min("id").alias("least")).where("least <> community").count() == 0


def test_triangles_of_a_dense_graph_with_a_hub(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(25), draw.randrange(25)) for _ in range(160)] + [(99, i) for i in range(25)] + [(200, 201), (300, 300)]
    pairs = {frozenset(r) for r in rows if r[0] != r[1]}
    ids = sorted(set().union(*pairs))
    want = dict.fromkeys(ids, 0)
    for three in itertools.combinations(ids, 3):
        if all(frozenset(p) in pairs for p in itertools.combinations(three, 2)):
            for i in three:
                want[i] += 1
    found = g.triangle_count(spark.createDataFrame(rows, "src long, dst long")).collect()
    assert sorted((r.id, r.triangles) for r in found) == sorted(want.items())
