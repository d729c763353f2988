"""Jobs over the follower graph: adjacency lists, two kinds of PageRank, connected
components, triangle counts and an edge-list export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators import graph as g
from tessera.session import output_path, path_tag
from tessera.sources.sinks import read_delimited, write_delimited, write_lines
from tessera.sources.tables import read_table
from tessera.sources.text import read_edges

ACCOUNT_SCHEMA = StructType([StructField("account_id", LongType()), StructField("handle", StringType())])


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return g.edges_of(read_table(spark, base, "follows"))


def _accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def follower_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Each follower's followed ids, sorted, with the out-degree."""
    return g.adjacency(_edges(spark, base))


def pagerank_fixed_rounds(spark: SparkSession, base: str, rounds: int = 10) -> DataFrame:
    """Ten rounds of simple PageRank where vertices receiving nothing drop out."""
    return g.pagerank_fixed(_edges(spark, base), rounds)


def pagerank_converged(spark: SparkSession, base: str) -> DataFrame:
    """Converged unnormalised PageRank of every named account."""
    ranks = g.pagerank_converged(_edges(spark, base))
    return g.label_vertices(ranks, _accounts(spark, base), value_cols=("rank",))


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Smallest id of the undirected component of every named account."""
    comps = g.connected_components(_edges(spark, base))
    return g.label_vertices(comps, _accounts(spark, base), value_cols=("component",))


def triangle_count(spark: SparkSession, base: str) -> DataFrame:
    """Triangles through every named account of the simple undirected graph."""
    tri = g.triangle_count(_edges(spark, base))
    return g.label_vertices(tri, _accounts(spark, base), value_cols=("triangles",))


def edge_line() -> F.Column:
    """``src dst`` in decimal, one space between."""
    return F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string"))


def edge_list_export(spark: SparkSession, base: str) -> DataFrame:
    """Write every follow as a ``src dst`` text line and return the lines."""
    lines = _edges(spark, base).select(edge_line().alias("line"))
    path = output_path(spark, "edge_list", path_tag(base))
    write_lines(lines, "line", path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def follow_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Ten accounts for every account to follow, by how many of those it follows do."""
    return g.follow_suggestions(_edges(spark, base), _accounts(spark, base))


def follow_communities(spark: SparkSession, base: str) -> DataFrame:
    """The community of every id in the follower graph, with the handle where there is one."""
    found = g.communities(_edges(spark, base)).withColumnRenamed("id", "account_id")
    return found.join(_accounts(spark, base).select("account_id", "handle"), "account_id", "left").select("account_id", "handle", "community")


def account_influence_report(spark: SparkSession, base: str) -> DataFrame:
    """Rank, component, triangles and follower counts of every connected account, computed
    from text files: ``src dst`` lines and comma-separated accounts, which it writes first."""
    folder = output_path(spark, "account_influence", path_tag(base))
    write_lines(_edges(spark, base), edge_line(), f"{folder}/edges")
    write_delimited(_accounts(spark, base).select("account_id", "handle"), f"{folder}/accounts")
    edges = read_edges(spark, f"{folder}/edges")
    return g.influence(edges, read_delimited(spark, f"{folder}/accounts", ACCOUNT_SCHEMA))


# ------------------------------------------------ DuckDB statements of the results

FOLLOWER_ADJACENCY_SQL = """
SELECT src, list_sort(list(dst)) AS neighbors, count(*) AS out_degree FROM follows GROUP BY src
"""


def _pagerank_fixed_sql(rounds: int) -> str:
    parts = [
        "e AS (SELECT src, dst FROM follows)",
        "d AS (SELECT src, count(*) AS n FROM e GROUP BY src)",
        "r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM e)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS id, 0.15 + 0.85 * sum(r.rank / d.n) AS rank "
            f"FROM e JOIN d USING (src) JOIN r{i - 1} r ON r.id = e.src GROUP BY e.dst)")
    return "WITH " + ",\n".join(parts) + f"\nSELECT id, rank FROM r{rounds}"


PAGERANK_FIXED_ROUNDS_SQL = _pagerank_fixed_sql(10)

CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
v AS (SELECT DISTINCT a AS id FROM e),
reach(id, r) AS (
  SELECT id, id FROM v
  UNION
  SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.r)
SELECT a.account_id, a.handle, min(reach.r) AS component
FROM reach JOIN accounts a ON a.account_id = reach.id
GROUP BY a.account_id, a.handle
"""

TRIANGLE_COUNT_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z
      FROM p p1 JOIN p p2 ON p2.a = p1.b JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
m AS (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t),
v AS (SELECT a AS id FROM p UNION SELECT b FROM p),
c AS (SELECT v.id, count(m.id) AS triangles FROM v LEFT JOIN m ON m.id = v.id GROUP BY v.id)
SELECT a.account_id, a.handle, c.triangles FROM c JOIN accounts a ON a.account_id = c.id
"""

EDGE_LIST_EXPORT_SQL = "SELECT src::VARCHAR || ' ' || dst::VARCHAR AS line FROM follows"

FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
known AS (SELECT account_id, min(handle) AS handle FROM accounts GROUP BY account_id),
common AS (
  SELECT a.src AS account_id, b.dst AS suggested_id, count(*) AS common
  FROM f a JOIN f b ON b.src = a.dst
  WHERE a.src <> b.dst AND a.src IN (SELECT account_id FROM known) AND NOT EXISTS (
    SELECT 1 FROM f WHERE f.src = a.src AND f.dst = b.dst)
  GROUP BY ALL)
SELECT c.account_id, row_number() OVER (PARTITION BY c.account_id ORDER BY common DESC, suggested_id) AS place,
       suggested_id, handle, common
FROM common c JOIN known k ON k.account_id = c.suggested_id
QUALIFY place <= 10
"""
