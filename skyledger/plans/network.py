"""The route network as a graph: connected airport groups and one-stop reach per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY


def network_components(segments: DataFrame) -> DataFrame:
    """Each airport's connected group in its month's network (direction ignored)."""
    edges = segments.select("month", F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()
    comps = connected_components(edges, ["month"])
    sizes = comps.groupBy("month", "component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, ["month", "component"]).select(
        "month", F.col("node").alias("airport"), "component", "component_size"
    )


def network_reach(segments: DataFrame) -> DataFrame:
    """Airports reachable from each origin nonstop and with exactly one connection.

    Two-edge paths are the join of the month's edge list with itself on the
    connecting airport, reduced to distinct (origin, target) pairs; adaptive
    execution splits the join of a hub that carries many edges.
    """
    edges = segments.select("month", F.col("origin").alias("a"), F.col("dest").alias("b")).distinct()
    nonstop = edges.groupBy("month", F.col("a").alias("airport")).agg(F.countDistinct("b").alias("nonstop"))
    second = edges.select("month", F.col("a").alias("b"), F.col("b").alias("c"))
    two = edges.join(second, ["month", "b"]).select("month", "a", "c").where(F.col("a") != F.col("c")).distinct()
    direct = edges.select("month", "a", F.col("b").alias("c"))
    one_stop = two.join(direct, ["month", "a", "c"], "left_anti").groupBy(
        "month", F.col("a").alias("airport")
    ).agg(F.count(F.lit(1)).alias("one_stop"))
    out = nonstop.join(one_stop, ["month", "airport"], "left")
    one = F.coalesce(F.col("one_stop"), F.lit(0)).cast("bigint")
    return out.select("month", "airport", "nonstop", one.alias("one_stop"), (F.col("nonstop") + one).alias("reach"))


# Reference SQL (DuckDB) for nonstop and one-stop reach per origin and month (carrier WN).
NETWORK_REACH_SQL = f"""WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
e AS (SELECT DISTINCT month, origin AS a, dest AS b FROM seg),
ns AS (SELECT month, a AS airport, COUNT(DISTINCT b) AS nonstop FROM e GROUP BY ALL),
two AS (SELECT DISTINCT e1.month, e1.a, e2.b AS c FROM e e1 JOIN e e2 ON e1.month = e2.month AND e1.b = e2.a
        WHERE e1.a <> e2.b),
os AS (SELECT t.month, t.a AS airport, COUNT(*) AS one_stop FROM two t
       WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.month = t.month AND e.a = t.a AND e.b = t.c) GROUP BY ALL)
SELECT ns.month, ns.airport, ns.nonstop, CAST(COALESCE(os.one_stop, 0) AS BIGINT) AS one_stop,
       ns.nonstop + COALESCE(os.one_stop, 0) AS reach
FROM ns LEFT JOIN os USING (month, airport)
"""
