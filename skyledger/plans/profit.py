"""Where profit comes from: how concentrated a month's margin is, what moved revenue, and where station costs stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import guarded_ratio, index_to_month, month_index
from skyledger.operators.ranking import margin_order, rank_all
from skyledger.plans.economics import ECONOMICS_SQL_CTES
from skyledger.plans.segments import SEGMENT_KEYS


def route_contribution_pareto(econ: DataFrame) -> DataFrame:
    """Share of each month's margin that its top 10, 20, ... 100 percent of route and fleet rows earn.

    The top rows are the highest-margin ones, their number rounded up. Rows that
    lose money count as they are, so a share may exceed 1. Ranks come from
    :func:`rank_all`, and all ten sums from one aggregate.
    """
    ranked = rank_all(econ.select(*SEGMENT_KEYS, "margin"), ["month"], margin_order(True))
    # Rank r is among the first k tenths of n rows, rounded up, just when 10 (r - 1) < k n.
    ranked = ranked.withColumn("tenth", F.expr("(10 * (rank - 1)) div size + 1"))
    tenths = range(1, 11)
    sums = [F.sum(F.when(F.col("tenth") <= k, F.coalesce("margin", F.lit(0.0)))).alias(f"m{k}") for k in tenths]
    counts = [F.count(F.when(F.col("tenth") <= k, 1)).alias(f"n{k}") for k in tenths]
    rows = [F.struct(F.lit(10 * k).alias("percent"), F.col(f"n{k}").alias("rows"), F.col(f"m{k}").alias("top_margin")) for k in tenths]
    by_month = ranked.groupBy("month").agg(*sums, *counts).select("month", F.col("m10").alias("network_margin"), F.explode(F.array(*rows)).alias("r"))
    share = F.when(F.col("network_margin") != 0, F.col("r.top_margin") / F.col("network_margin"))
    return by_month.select("month", "r.percent", "r.rows", "r.top_margin", "network_margin", share.alias("share"))


def revenue_variance_drivers(econ: DataFrame) -> DataFrame:
    """Each market's revenue change against the same month a year earlier, split into what caused it.

    The effects are taken in order: capacity at last year's revenue per seat
    mile, then load factor and yield; a market flown in one of the years only
    changed the network. They add up to the change. Both years' sums are stacked
    and meet in one aggregate. Only months with flights in both years count.
    """
    sums = [F.sum(c).alias(c) for c in ("ASMs", "RPMs", "revenue")]
    market = econ.withColumn("t", month_index("month")).groupBy("t", "origin", "dest").agg(*sums)
    year = lambda shift, now: market.select(
        (F.col("t") + shift).alias("t"), "origin", "dest", F.lit(now).alias("now"), "ASMs", "RPMs", "revenue"
    )
    pick = lambda column, now: F.sum(F.when(F.col("now") == now, F.col(column)))
    both = year(0, True).union(year(12, False)).groupBy("t", "origin", "dest").agg(
        *[pick(c, True).alias(n) for c, n in (("ASMs", "a"), ("RPMs", "r"), ("revenue", "v"))],
        *[pick(c, False).alias(n) for c, n in (("ASMs", "a0"), ("RPMs", "r0"), ("revenue", "v0"))],
    )
    # One row for each month.
    months = econ.select(month_index("month").alias("t")).distinct()
    months = months.join(months.select((F.col("t") + 12).alias("t")), "t")

    kept = F.col("a").isNotNull() & F.col("a0").isNotNull()
    now, before = F.coalesce("v", F.lit(0.0)), F.coalesce("v0", F.lit(0.0))
    price = F.when(F.col("r0") != 0, F.col("v0") / F.col("r0")).when(F.col("r") != 0, F.col("v") / F.col("r")).otherwise(0.0)
    effects = {
        "network_effect": F.when(~kept, now - before),
        "capacity_effect": F.when(kept, (F.col("a") - F.col("a0")) * F.col("v0") / F.col("a0")),
        "load_factor_effect": F.when(kept, (F.col("r") - F.col("a") * F.col("r0") / F.col("a0")) * price),
        "yield_effect": F.when(kept, F.col("v") - F.col("r") * price),
    }
    return both.join(months, "t").select(
        index_to_month("t").alias("month"), "origin", "dest", now.alias("revenue"), before.alias("prev_revenue"),
        *[F.when(F.abs(e) >= 0.01, e).otherwise(0.0).alias(name) for name, e in effects.items()],
    )


def station_cost_drivers(econ: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Each airport's station cost per departure and per passenger against the month's network mean.

    ``out_of_line`` marks airports where either differs from the mean by more
    than ``threshold``. Only departing flights count.
    """
    measures = ["departures", "pax", "station_cost"]
    airports = econ.groupBy("month", "origin").agg(*[F.sum(c).alias(c) for c in measures])
    # One row for each month.
    network = airports.groupBy("month").agg(*[F.sum(c).alias(f"_{c}") for c in measures])
    out = airports.join(network, "month")
    for per, driver in (("departure", "departures"), ("pax", "pax")):
        mean = guarded_ratio("_station_cost", f"_{driver}")
        out = out.withColumn(f"cost_per_{per}", guarded_ratio("station_cost", driver))
        out = out.withColumn(f"{per}_ratio", guarded_ratio(F.col(f"cost_per_{per}"), mean))
    far = lambda ratio: F.coalesce(F.abs(F.col(ratio) - 1) > threshold, F.lit(False))
    return out.select(
        "month", "origin", *measures, "cost_per_departure", "cost_per_pax", "departure_ratio", "pax_ratio",
        (far("departure_ratio") | far("pax_ratio")).alias("out_of_line"),
    )


# Reference SQL (DuckDB) for the share of each month's margin that its top rows earn, carrier WN.
ROUTE_CONTRIBUTION_PARETO_SQL = f"""WITH {ECONOMICS_SQL_CTES},
r AS (
  SELECT month, margin, COUNT(*) OVER (PARTITION BY month) AS n,
         row_number() OVER (PARTITION BY month ORDER BY margin DESC NULLS LAST, origin, dest, fleet_type) AS place
  FROM econ
),
g AS (
  SELECT month, CAST(k * 10 AS INTEGER) AS percent, COUNT(*) AS rows, SUM(margin) AS top_margin
  FROM r, range(1, 11) t(k) WHERE place <= (k * n + 9) // 10 GROUP BY ALL
)
SELECT *, SUM(CASE WHEN percent = 100 THEN top_margin END) OVER (PARTITION BY month) AS network_margin,
       top_margin / nullif(SUM(CASE WHEN percent = 100 THEN top_margin END) OVER (PARTITION BY month), 0) AS share
FROM g
"""

# Reference SQL (DuckDB) for what moved carrier WN's revenue in each market since a year earlier.
REVENUE_VARIANCE_DRIVERS_SQL = f"""WITH {ECONOMICS_SQL_CTES},
m AS (
  SELECT CAST(month[1:4] AS INTEGER) AS y, month[6:7] AS mm, origin, dest, SUM(ASMs) AS a, SUM(RPMs) AS r, SUM(revenue) AS v
  FROM econ GROUP BY ALL
),
p AS (SELECT y + 1 AS y, mm, origin, dest, a AS a0, r AS r0, v AS v0 FROM m),
j AS (
  SELECT *, CASE WHEN r0 <> 0 THEN v0 / r0 WHEN r <> 0 THEN v / r ELSE 0 END AS price
  FROM m FULL JOIN p USING (y, mm, origin, dest)
  WHERE (y, mm) IN (SELECT (y, mm) FROM m) AND (y, mm) IN (SELECT (y, mm) FROM p)
),
e AS (
  SELECT printf('%04d-%s', y, mm) AS month, origin, dest, COALESCE(v, 0) AS revenue, COALESCE(v0, 0) AS prev_revenue,
         CASE WHEN a IS NULL OR a0 IS NULL THEN COALESCE(v, 0) - COALESCE(v0, 0) ELSE 0 END AS n,
         COALESCE((a - a0) * v0 / a0, 0) AS c, COALESCE((r - a * r0 / a0) * price, 0) AS l,
         CASE WHEN a0 IS NULL THEN 0 ELSE COALESCE(v - r * price, 0) END AS q
  FROM j
)
SELECT month, origin, dest, revenue, prev_revenue, CASE WHEN abs(n) >= 0.01 THEN n ELSE 0 END AS network_effect,
       CASE WHEN abs(c) >= 0.01 THEN c ELSE 0 END AS capacity_effect,
       CASE WHEN abs(l) >= 0.01 THEN l ELSE 0 END AS load_factor_effect,
       CASE WHEN abs(q) >= 0.01 THEN q ELSE 0 END AS yield_effect
FROM e
"""

# Reference SQL (DuckDB) for carrier WN's station costs by airport against the network mean.
STATION_COST_DRIVERS_SQL = f"""WITH {ECONOMICS_SQL_CTES},
a AS (
  SELECT month, origin, CAST(SUM(departures) AS BIGINT) AS departures, CAST(SUM(pax) AS BIGINT) AS pax, SUM(station_cost) AS station_cost
  FROM econ GROUP BY ALL
),
n AS (
  SELECT *, CASE WHEN departures > 0 THEN station_cost / departures END AS cost_per_departure,
         CASE WHEN pax > 0 THEN station_cost / pax END AS cost_per_pax,
         SUM(station_cost) OVER w / nullif(SUM(departures) OVER w, 0) AS per_dep, SUM(station_cost) OVER w / nullif(SUM(pax) OVER w, 0) AS per_pax
  FROM a WINDOW w AS (PARTITION BY month)
),
r AS (
  SELECT *, CASE WHEN per_dep > 0 THEN cost_per_departure / per_dep END AS departure_ratio,
         CASE WHEN per_pax > 0 THEN cost_per_pax / per_pax END AS pax_ratio FROM n
)
SELECT month, origin, departures, pax, station_cost, cost_per_departure, cost_per_pax, departure_ratio, pax_ratio,
       COALESCE(abs(departure_ratio - 1) > 0.1, FALSE) OR COALESCE(abs(pax_ratio - 1) > 0.1, FALSE) AS out_of_line
FROM r
"""
