"""Graph algorithms on edge DataFrames (``src``, ``dst`` BIGINT).

All of them are joins and aggregates: nothing collects a vertex's neighbourhood
into one task except ``adjacency``, whose output is that list, and ``triangle_count``,
whose lists are short. Iterative
algorithms checkpoint their state every few rounds into the session's
checkpoint folder, which cuts the lineage and survives lost executors.
Parallel edges are pre-aggregated into a multiplicity, so a repeated follow
costs one row per round instead of one per repeat. Joins read checkpointed tables on both
sides, so adaptive execution can split the partition of a hub vertex.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.recommend import ranked
from tessera.session import ensure_checkpoint_dir, output_path

DAMPING = 0.85
BASE_RANK = 0.15
#: Ids whose followers and followed accounts are never paired for suggestions; at most 2 ** HUBS rankings.
HUBS = 8


def edges_of(follows: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Directed edges, one per row: repeats and self-loops kept."""
    return follows.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst"))


def adjacency(edges: DataFrame) -> DataFrame:
    """Per source: every destination in ascending order (repeats included) and the out-degree."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors"),
        F.count(F.lit(1)).alias("out_degree"),
    )


def _weighted_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, w): each distinct edge weighted by multiplicity / out-degree of src."""
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    return mult.join(outdeg, "src").select("src", "dst", (F.col("m") / F.col("d")).alias("w"))


def _cut(df: DataFrame, round_no: int, every: int) -> DataFrame:
    if every and round_no % every == 0:
        return df.checkpoint(eager=True)
    return df


def pagerank_fixed(edges: DataFrame, rounds: int = 10, checkpoint_every: int = 5) -> DataFrame:
    """Simple PageRank for a fixed number of rounds.

    Sources start with rank 1. Each round every ranked vertex with out-edges sends
    ``rank / outdeg`` along each edge; the new rank of a vertex receiving anything
    is ``0.15 + 0.85 * sum``. Vertices receiving nothing drop out; rank reaching
    a vertex without out-edges is lost.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Both sides of each round's join are left to Spark: it broadcasts a small rank set and
    # splits the partition of a hot source.
    w = _weighted_edges(edges).checkpoint(eager=True)
    ranks = w.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, rounds + 1):
        contrib = (w.join(ranks, w.src == ranks.id)
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = contrib.select("id", (F.lit(BASE_RANK) + F.lit(DAMPING) * F.col("s")).alias("rank"))
        ranks = _cut(ranks, i, checkpoint_every if i < rounds else 1)
    return ranks


def _least_rest(products: np.ndarray) -> np.ndarray:
    """How much of each step but the last to add, so that the least is left to send on.

    ``products`` are the scalar products of the steps, each of which is what the one before it
    sends on. Adding a step takes it away from what is left and puts the next one in its place.
    """
    n = len(products) - 1
    change = np.eye(n + 1, n) - np.eye(n + 1, n, -1)
    normal = change.T @ products @ change
    size = np.sqrt(np.maximum(np.diag(normal), 0))
    size[size == 0] = 1
    return np.linalg.lstsq(normal / np.outer(size, size), change.T @ products[:, 0] / size, rcond=1e-12)[0] / size


def pagerank_converged(edges: DataFrame, tol: float = 1e-5, max_rounds: int = 500, steps: int = 10) -> DataFrame:
    """Unnormalised PageRank: the solution of ``r(v) = 0.15 + 0.85 * sum r(u) / outdeg(u)``
    over every vertex of the graph, ranks at vertices without out-edges not redistributed.

    Every vertex starts with 0.15 to send on. A round sends it along the out-edges, times 0.85;
    adding up all rounds would give the rank, but what circulates fades slowly. So after
    ``steps`` rounds they are added with weights that leave the least to send on (reduced rank
    extrapolation; Sidi, "Vector Extrapolation Methods with Applications", 2017), and the next
    rounds start from that. Weights that leave more than plain addition are not used, nor
    any after fewer rounds. The end
    is reached when no vertex has more than ``tol`` left: every rank is then within the share
    ``tol / 0.15`` of the solution. Ranks not there after ``max_rounds`` are an error.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Dealt by source once and kept, so that a round moves only what is sent and not the edges.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = _weighted_edges(edges).repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
    w.count()
    state = (edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
             .select("id", F.lit(0.0).alias("rank"), F.lit(BASE_RANK).alias("rest")).checkpoint(eager=True))
    for done in range(0, max_rounds, steps):
        n = min(steps, max_rounds - done)
        sent = [state.select("id", F.col("rest").alias("delta"))]
        for _ in range(n):
            last = sent[-1].where("delta <> 0")
            sent.append(w.join(last, w.src == last.id).groupBy(F.col("dst").alias("id"))
                        .agg((F.lit(DAMPING) * F.sum(F.col("delta") * F.col("w"))).alias("delta")).checkpoint(eager=True))
        columns = [state.select("id", F.lit(-1).alias("step"), F.col("rank").alias("delta")),
                   *[d.select("id", F.lit(i).alias("step"), "delta") for i, d in enumerate(sent)]]
        names = [f"d{i}" for i in range(n + 1)]
        table = (reduce(DataFrame.union, columns).groupBy("id")
                 .agg(*[F.sum(F.when(F.col("step") == i, F.col("delta")).otherwise(0.0)).alias(name)
                        for i, name in enumerate(["rank", *names], -1)]).checkpoint(eager=True))
        pairs = [(i, j) for i in range(n + 1) for j in range(i, n + 1)]
        products = np.zeros((n + 1, n + 1))
        for (i, j), value in zip(pairs, table.agg(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).first(), strict=True):
            products[i, j] = products[j, i] = value or 0.0  # no vertex, no sum

        def added(weights: np.ndarray) -> tuple[Column, Column]:
            left = np.append(0.0, weights) - np.append(weights, 0.0)
            left[0] += 1
            return tuple(reduce(Column.__add__, [F.col(name) * F.lit(float(c)) for name, c in zip(names, by, strict=True)])
                         for by in (np.append(weights, 0.0), left))

        plain, best = added(np.ones(n)), added(_least_rest(products))
        left = table.agg(*[f(F.abs(rest)) for _, rest in (plain, best) for f in (F.sum, F.max)]).first()
        (gain, rest), most = (best, left[3]) if n == steps and (left[2] or 0) < (left[0] or 0) else (plain, left[1])
        state = table.select("id", (F.col("rank") + gain).alias("rank"), rest.alias("rest"))
        if (most or 0) <= tol:
            w.unpersist()
            # What is left is part of the rank as well.
            return state.select("id", (F.col("rank") + F.col("rest")).alias("rank"))
    raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs (a < b) without self-loops."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every vertex, ignoring direction: the smallest id in it.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the edge set stops
    changing; each round is a min-aggregate per vertex and a join, and the number
    of rounds grows with the logarithm of the graph size, not its diameter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    vertices = (edges.select(F.col("src").alias("id"))
                .union(edges.select(F.col("dst").alias("id"))).distinct())
    e = _undirected_pairs(edges).checkpoint(eager=True)
    prev = None
    for _ in range(max_rounds):
        # Large star: link every larger neighbour of u to the least of u's closed neighbourhood.
        both = e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # As a table of its own, so that Spark can split the join at a hot vertex.
        mins = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).checkpoint(eager=True)
        large = (both.join(mins, "a").where(F.col("b") > F.col("a"))
                 .select(F.least("b", "m").alias("a"), F.greatest("b", "m").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        # Small star: link u and its smaller neighbours to the least of them.
        oriented = large.select(F.col("b").alias("u"), F.col("a").alias("v"))
        smin = oriented.groupBy("u").agg(F.min("v").alias("m"))
        small = (oriented.join(smin, "u")
                 .select(F.col("v").alias("x"), "m")
                 .union(smin.select(F.col("u").alias("x"), "m"))
                 .where(F.col("x") != F.col("m"))
                 .select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
                 .distinct())
        # Each round's edges are checkpointed; an unchanged fingerprint (count and
        # XOR of row hashes) means the stars are final.
        e = small.checkpoint(eager=True)
        fp = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        sig = (fp["n"], fp["h"])
        if sig == prev:
            break
        prev = sig
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    parent = e.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("p"))
    return (vertices.join(parent, "id", "left")
            .select("id", F.least(F.col("id"), F.coalesce(F.col("p"), F.col("id"))).alias("component")))


def triangle_count(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph (zeros kept).

    Edges are oriented from the lower to the higher (degree, id), so every vertex
    has at most about sqrt(2m) out-neighbours. For each edge u->v, the out-neighbours
    that both have close a triangle; each triangle is found once. They travel as one list
    per edge, not as a row for every path u->v->w.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = _undirected_pairs(edges)
    ends = pairs.select(F.col("a").alias("v")).union(pairs.select(F.col("b").alias("v")))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    rank_a = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    rank_b = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    ranked = pairs.join(rank_a, "a").join(rank_b, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    ).checkpoint(eager=True)
    after = oriented.groupBy("u").agg(F.sort_array(F.collect_list("v")).alias("after")).checkpoint(eager=True)
    # The larger neighbours of v go to each u before it as one row.
    met = oriented.join(after.select(F.col("u").alias("v"), F.col("after").alias("after_v")), "v")
    tri = (met.join(after.where(F.size("after") > 1), "u")
           .select("u", "v", F.array_intersect("after", "after_v").alias("w")).where(F.size("w") > 0))
    one = F.lit(1).cast("long")
    members = tri.select(F.explode(F.concat(
        F.array(F.struct(F.col("u").alias("id"), F.size("w").cast("long").alias("n")), F.struct(F.col("v").alias("id"), F.size("w").cast("long").alias("n"))),
        F.transform("w", lambda w: F.struct(w.alias("id"), one.alias("n"))))).alias("m")).select("m.*")
    counts = members.groupBy("id").agg(F.sum("n").alias("triangles"))
    vertices = deg.select(F.col("v").alias("id"))
    return (vertices.join(counts, "id", "left")
            .select("id", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")))


def _arcs(edges: DataFrame) -> DataFrame:
    """Both directions of each distinct undirected pair (u, v), with weight 1."""
    pairs = _undirected_pairs(edges)
    one = F.lit(1).cast("long").alias("w")
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v"), one).union(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"), one))


def modularity(edges: DataFrame, division: DataFrame, name: str = "community") -> float:
    """How much more of the simple undirected graph lies inside the groups of ``division``
    (``id`` and ``name``) than their degrees lead to expect: the sum of
    e/m - (d/2m)^2 over all groups."""
    u, v = (division.select(F.col("id").alias(end), F.col(name).alias(f"of_{end}")) for end in "uv")
    ends = _arcs(edges).join(u, "u").join(v, "v")
    groups = ends.groupBy("of_u").agg(F.sum("w").alias("degree"), F.count_if(F.col("of_u") == F.col("of_v")).alias("inside"))
    total = ends.agg(F.sum("w").alias("total"))
    found = groups.join(F.broadcast(total)).agg(  # one row
        F.sum(F.col("inside") / F.col("total") - (F.col("degree") / F.col("total")) ** 2)).first()[0]
    return found or 0.0


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new table in ``folder`` and read it back. Unlike a checkpoint's, its size
    is then known to Spark: estimates multiplied in the joins of each round would grow without end."""
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _moved(arcs: DataFrame, degrees: DataFrame, total: int, rounds: int, least: float, folder: str) -> DataFrame:
    """Vertices (``u``) with the group (``group``) they have moved to, one round after another.

    In a round half of the vertices may move, each to the neighbouring group that gains most
    modularity. If all moved at once, neighbours would change places for ever.
    """
    state = degrees.withColumn("group", F.col("u"))
    n, quiet = state.count(), 0
    for i in range(rounds):
        size = state.groupBy("group").agg(F.sum("degree").alias("size"))
        near = (arcs.where("u <> v").join(state.select(F.col("u").alias("v"), "group"), "v")
                .groupBy("u", "group").agg(F.sum("w").alias("links")))
        stay = state.select("u", "group", F.lit(0).cast("long").alias("links"))
        own = state.select("u", "degree", F.col("group").alias("now"))
        options = (near.union(stay).groupBy("u", "group").agg(F.sum("links").alias("links"))
                   .join(own, "u").join(size, "group"))
        others = F.col("size") - F.when(F.col("group") == F.col("now"), F.col("degree")).otherwise(0)
        gain = F.col("links") - F.col("degree") * others / F.lit(float(total))
        best = (options.withColumn("gain", gain).groupBy("u", "degree", "now").agg(
            F.max_by("group", F.struct("gain", -F.col("group"))).alias("best"), F.max("gain").alias("most"),
            F.max(F.when(F.col("group") == F.col("now"), F.col("gain"))).alias("kept")))
        turn = F.pmod(F.xxhash64("u", F.lit(i // 2)), F.lit(2)) == i % 2
        moves = turn & (F.col("most") > F.col("kept") + 1e-9)
        state = _stored(best.select("u", "degree", F.when(moves, F.col("best")).otherwise(F.col("now")).alias("group"),
                                    moves.alias("moved")), folder)
        moved = state.where("moved").count()
        state = state.drop("moved")
        quiet = quiet + 1 if moved <= least * n else 0
        if quiet == 2:  # both halves have had their turn
            break
    return state.select("u", "group")


def communities(edges: DataFrame, levels: int = 5, rounds: int = 8, least: float = 0.01) -> DataFrame:
    """Groups of vertices with many edges among themselves, sought for high ``modularity``:
    ``id`` and ``community``, the smallest id in the group.

    Vertices move between the groups of their neighbours; then each group becomes one vertex
    of a smaller graph, on which the same is done (Blondel et al., "Fast unfolding of
    communities in large networks", 2008). A level ends after ``rounds``, or when at most the
    share ``least`` of its vertices still moves; the search ends when a level joins nothing.
    Direction, repeated edges and self-loops do not matter; a vertex with self-loops only is
    left out. The same edges give the same groups.
    """
    folder = output_path(edges.sparkSession, "communities", uuid.uuid4().hex)
    arcs = _stored(_arcs(edges), folder)
    total = arcs.count()
    division = arcs.select(F.col("u").alias("id"), F.col("u").alias("group")).distinct()
    for _ in range(levels):
        degrees = _stored(arcs.groupBy("u").agg(F.sum("w").alias("degree")), folder)
        found = _moved(arcs, degrees, total, rounds, least, folder)
        division = _stored(division.join(found.select(F.col("u").alias("group"), F.col("group").alias("next")), "group").select(
            "id", F.col("next").alias("group")), folder)
        if found.select("group").distinct().count() == degrees.count():
            break
        u, v = (found.select(F.col("u").alias(end), F.col("group").alias(f"of_{end}")) for end in "uv")
        arcs = _stored(arcs.join(u, "u").join(v, "v").groupBy(F.col("of_u").alias("u"), F.col("of_v").alias("v"))
                       .agg(F.sum("w").alias("w")), folder)
    names = division.groupBy("group").agg(F.min("id").alias("community"))
    return division.join(names, "group").select("id", "community")


def label_vertices(values: DataFrame, names: DataFrame, id_col: str = "account_id",
                   name_col: str = "handle", value_cols: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of per-vertex values (keyed ``id``) with vertex names; ids missing on
    either side vanish."""
    named = names.select(F.col(id_col).alias("id"), name_col)
    cols = value_cols or tuple(c for c in values.columns if c != "id")
    return (values.join(named, "id")
            .select(F.col("id").alias(id_col), name_col, *cols))


def follow_suggestions(edges: DataFrame, accounts: DataFrame, size: int = 10) -> DataFrame:
    """For every account the ``size`` accounts it does not follow that most of those it follows
    do follow (``common``); the smaller id first on a tie.

    Repeated edges and accounts count once, self-loops not at all. The ids in between need
    not be in ``accounts``.

    Each id in between pairs its followers with those it follows, and a few hubs have most of
    these pairs. Accounts that follow the same hubs share one ranking of what these follow. An
    account with n followed ids needs its first n + 1 + ``size`` entries at most, since all others
    come after ``size`` allowed ones. Only the pairs of the other ids are listed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = accounts.where("account_id is not null").groupBy("account_id").agg(F.min("handle").alias("handle"))
    # Checkpointed on both sides of the join, so Spark can split a much followed account.
    follows = edges.where("src <> dst").distinct().checkpoint(eager=True)
    ids = known.select("account_id")
    first = follows.join(ids, follows.src == ids.account_id, "left_semi").select(F.col("src").alias("account_id"), F.col("dst").alias("mid"))
    second = follows.join(ids, follows.dst == ids.account_id, "left_semi").select(F.col("src").alias("mid"), F.col("dst").alias("suggested_id"))
    pairs = (first.groupBy("mid").agg(F.count(F.lit(1)).alias("n")).join(second.groupBy("mid").agg(F.count(F.lit(1)).alias("m")), "mid"))
    hubs = [r.mid for r in pairs.orderBy(F.desc(F.col("n") * F.col("m")), "mid").limit(HUBS).collect()]

    # The hubs that an account follows, and those that follow it, as bits.
    bits = reduce(lambda rest, hub: F.when(F.col("mid") == hub[1], 1 << hub[0]).otherwise(rest), enumerate(hubs), F.lit(0))
    asking = first.groupBy("account_id").agg(F.bit_or(bits).alias("follows_hubs"), F.count(F.lit(1)).alias("n"))
    offered = second.groupBy("suggested_id").agg(F.bit_or(bits).alias("of_hubs"))
    shared = F.bit_count(F.col("follows_hubs").bitwiseAND(F.col("of_hubs")))

    sets = asking.where("follows_hubs <> 0").select("follows_hubs").distinct()
    entries = (offered.where("of_hubs <> 0").join(F.broadcast(sets), shared > 0)  # fewer than 2 ** HUBS sets
               .select("follows_hubs", "suggested_id", shared.alias("by_hubs")))
    rankings = ranked(entries, ["follows_hubs"], [F.desc("by_hubs"), "suggested_id"])
    by_hubs = (asking.where("follows_hubs <> 0")
               .select("account_id", "follows_hubs", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + 1 + size)).alias("rank"))
               .join(rankings, ["follows_hubs", "rank"]).select("account_id", "suggested_id", F.lit(0).alias("one"), "by_hubs"))
    listed = (first.where(bits == 0).join(asking, "account_id")
              .join(second.where(bits == 0).join(offered, "suggested_id"), "mid")
              .select("account_id", "suggested_id", F.lit(1).alias("one"), shared.alias("by_hubs")))
    common = (listed.union(by_hubs).where("account_id <> suggested_id").groupBy("account_id", "suggested_id")
              .agg((F.sum("one") + F.max("by_hubs")).alias("common")))
    already = follows.select(F.col("src").alias("account_id"), F.col("dst").alias("suggested_id"))
    best = Window.partitionBy("account_id").orderBy(F.desc("common"), "suggested_id")
    top = (common.join(already, ["account_id", "suggested_id"], "left_anti")
           .withColumn("place", F.row_number().over(best)).where(F.col("place") <= size))
    return (top.join(known.withColumnRenamed("account_id", "suggested_id"), "suggested_id")
            .select("account_id", "place", "suggested_id", "handle", "common"))


def influence(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account with an edge: followers and followed ids (distinct, without itself),
    converged rank, component with its size, and triangles."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where("src <> dst").distinct()
    followers = pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    following = pairs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("following"))
    components = connected_components(edges).checkpoint(eager=True)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    report = components.join(sizes, "component").join(pagerank_converged(edges), "id")
    for counts in (followers, following, triangle_count(edges)):
        report = report.join(counts, "id", "left")
    report = report.fillna(0, ["followers", "following", "triangles"])
    return label_vertices(report, accounts, value_cols=(
        "followers", "following", "rank", "component", "component_size", "triangles"))
