"""What fares tell beyond the yield of a flown market: credit for connecting passengers, and how demand follows price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import airport_code, guarded_ratio, month_quarter, month_year
from skyledger.operators.regression import least_norm_solve
from skyledger.plans.fares import FARE_ROLLUP_SQL, fare_rows
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY
from skyledger.session import cut_lineage

QUARTER = ["year", "quarter"]
MARKET = ["origin", "dest"]


def _flown(segments: DataFrame) -> DataFrame:
    """Passengers and passenger miles per quarter and directed market; airport codes in upper case."""
    code = lambda c: F.upper(airport_code(c)).alias(c)
    quarter = [month_year("month").alias("year"), month_quarter("month").alias("quarter")]
    return segments.groupBy(*quarter, code("origin"), code("dest")).agg(F.sum("pax").alias("pax"), F.sum("RPMs").alias("RPMs"))


def _sold(db1b: DataFrame, carrier: str) -> DataFrame:
    rows = fare_rows(db1b).where(F.col("carrier") == carrier.strip().upper())
    return rows.withColumns({c: F.upper(c) for c in MARKET})


def connecting_revenue(db1b: DataFrame, segments: DataFrame, carrier: str = "WN") -> DataFrame:
    """Revenue of each flown market per quarter: what is sold for it, and its part of connecting fares.

    Tickets for a market that the carrier does not fly in that quarter are taken
    to go over the one airport that makes the shortest way of two flown legs.
    Both legs get the passengers, and the fare by their length. Without such a
    way the tickets count nowhere. A leg is as long as its passengers flew on
    average, in whole miles.
    """
    length = F.round(guarded_ratio("RPMs", "pax")).cast("long")
    legs = cut_lineage(_flown(segments).select(*QUARTER, *MARKET, length.alias("miles")).where("miles > 0"))
    sold = _sold(db1b, carrier).groupBy(*QUARTER, *MARKET).agg(F.sum("p").alias("p"), F.sum("r").alias("r"))

    unflown = sold.where("origin != dest").join(legs, [*QUARTER, *MARKET], "left_anti")
    first = legs.select(*QUARTER, "origin", F.col("dest").alias("via"), F.col("miles").alias("first"))
    second = legs.select(*QUARTER, F.col("origin").alias("via"), "dest", F.col("miles").alias("second"))
    ways = unflown.join(first, [*QUARTER, "origin"]).join(second, [*QUARTER, "via", "dest"]).where("via not in (origin, dest)")
    shortest = F.min(F.struct((F.col("first") + F.col("second")).alias("miles"), "via", "first", "second", "p", "r"))
    leg = lambda origin, dest, part: F.struct(
        F.col(origin).alias("origin"), F.col(dest).alias("dest"), F.col("way.p").alias("p"),
        (F.col("way.r") * F.col(part) / F.col("way.miles")).alias("r"),
    )
    both = F.array(leg("origin", "way.via", "way.first"), leg("way.via", "dest", "way.second"))
    flights = ways.groupBy(*QUARTER, *MARKET).agg(shortest.alias("way")).select(*QUARTER, F.explode(both).alias("leg"))
    received = flights.select(*QUARTER, "leg.*").groupBy(*QUARTER, *MARKET).agg(
        F.sum("p").alias("connecting_pax"), F.sum("r").alias("connecting_revenue")
    )

    out = legs.join(sold.withColumnRenamed("r", "own_revenue"), [*QUARTER, *MARKET], "left")
    out = out.join(received, [*QUARTER, *MARKET], "left").fillna(0.0, ["own_revenue", "connecting_pax", "connecting_revenue"])
    whole = F.col("connecting_revenue") + F.col("own_revenue")
    share = F.when(whole != 0, F.col("connecting_revenue") / whole)
    return out.select(*QUARTER, *MARKET, "own_revenue", "connecting_pax", "connecting_revenue", share.alias("connecting_share"))


def price_response(db1b: DataFrame, segments: DataFrame, carrier: str = "WN") -> DataFrame:
    """Elasticity of a carrier's passengers to its fares, as one row.

    Least squares of the log of a market's quarterly passengers on the log of its
    mean fare, with an effect for each market and each quarter. ``r2`` is the part
    of what these effects leave open that fares explain. Both are null where
    fares do not move apart from the effects.

    Market effects go by taking each market's means away. What is left are sums
    over quarters and pairs of quarters, and a system as large as the number of
    quarters, which the driver solves.
    """
    spark = db1b.sparkSession
    fare = _sold(db1b, carrier).where("r > 0").groupBy(*QUARTER, *MARKET).agg(F.avg("r").alias("fare"))
    seen = _flown(segments).where("pax > 0").join(fare, [*QUARTER, *MARKET])
    # A market's partition holds one row for each quarter.
    own = Window.partitionBy(*MARKET)
    off = lambda c: F.ln(c) - F.avg(F.ln(c)).over(own)
    seen = cut_lineage(seen.select(*MARKET, (F.col("year") * 4 + F.col("quarter")).alias("t"), off("fare").alias("x"), off("pax").alias("y")))

    products = [F.sum(F.col(a) * F.col(b)) for a, b in ("xx", "xy", "yy")]
    by_quarter = seen.groupBy("t").agg(F.count("*"), F.sum("x"), F.sum("y"), *products).orderBy("t").collect()
    schema = "elasticity double, observations long, markets long, r2 double"
    if not by_quarter:
        return spark.createDataFrame([(None, 0, 0, None)], schema)
    # Markets seen in the same quarters are alike here, so they are counted before pairs are made.
    alike = seen.groupBy(*MARKET).agg(F.sort_array(F.collect_list("t")).alias("ts")).groupBy("ts").agg(F.count("*").alias("n"))
    alike = cut_lineage(alike)
    markets = alike.agg(F.sum("n")).first()[0]
    pairs = alike.select("ts", (F.col("n") / F.size("ts")).alias("w"), F.explode("ts").alias("s"))
    pairs = pairs.select("s", "w", F.explode("ts").alias("t")).groupBy("s", "t").agg(F.sum("w").alias("w"))

    place = {r.t: k for k, r in enumerate(by_quarter)}
    count, x, y, xx, xy, yy = np.array([tuple(r)[1:] for r in by_quarter], float).T
    gram = np.diag(count)
    for r in pairs.collect():
        gram[place[r.s], place[r.t]] -= r.w
    effects = np.column_stack([x, y])
    explained = effects.T @ least_norm_solve(gram, effects)
    left = np.array([[xx.sum(), xy.sum()], [xy.sum(), yy.sum()]]) - explained
    # Logs that differ by less than 1e-7 are equal but for rounding.
    moves = lambda k: left[k, k] > 1e-14 * count.sum()
    elasticity = float(left[0, 1] / left[0, 0]) if moves(0) else None
    r2 = float(left[0, 1] ** 2 / (left[0, 0] * left[1, 1])) if moves(0) and moves(1) else None
    return spark.createDataFrame([(elasticity, int(count.sum()), markets, r2)], schema)


# Reference SQL (DuckDB) for carrier WN's revenue by flown market, connecting fares included.
CONNECTING_REVENUE_SQL = f"""WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
leg AS (
  SELECT CAST(month[1:4] AS INTEGER) AS year, (CAST(month[6:7] AS INTEGER) - 1) // 3 + 1 AS quarter,
         upper(origin[1:3]) AS o, upper(dest[1:3]) AS d, CAST(round(SUM(RPMs) / nullif(SUM(pax), 0)) AS BIGINT) AS miles
  FROM seg GROUP BY ALL HAVING round(SUM(RPMs) / nullif(SUM(pax), 0)) > 0
),
sold AS (SELECT year, quarter, upper(origin) AS o, upper(dest) AS d, SUM(pax) AS p, SUM(rev) AS r FROM ({FARE_ROLLUP_SQL}) GROUP BY ALL),
way AS (
  SELECT s.*, a.d AS via, a.miles AS m1, b.miles AS m2
  FROM sold s JOIN leg a ON (a.year, a.quarter, a.o) = (s.year, s.quarter, s.o)
  JOIN leg b ON (b.year, b.quarter, b.o, b.d) = (s.year, s.quarter, a.d, s.d)
  WHERE s.o <> s.d AND a.d NOT IN (s.o, s.d) AND (s.year, s.quarter, s.o, s.d) NOT IN (SELECT (year, quarter, o, d) FROM leg)
  QUALIFY row_number() OVER (PARTITION BY s.year, s.quarter, s.o, s.d ORDER BY m1 + m2, via) = 1
),
got AS (
  SELECT year, quarter, o, d, SUM(p) AS p, SUM(r) AS r FROM (
    SELECT year, quarter, o, via AS d, p, r * m1 / (m1 + m2) AS r FROM way
    UNION ALL SELECT year, quarter, via, d, p, r * m2 / (m1 + m2) FROM way
  ) GROUP BY ALL
)
SELECT leg.year, leg.quarter, leg.o AS origin, leg.d AS dest, COALESCE(sold.r, 0) AS own_revenue,
       COALESCE(got.p, 0) AS connecting_pax, COALESCE(got.r, 0) AS connecting_revenue,
       COALESCE(got.r, 0) / nullif(COALESCE(sold.r, 0) + COALESCE(got.r, 0), 0) AS connecting_share
FROM leg LEFT JOIN sold USING (year, quarter, o, d) LEFT JOIN got USING (year, quarter, o, d)
"""
