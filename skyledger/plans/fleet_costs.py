"""Charge each aircraft type's own crew and maintenance expenses to the routes flown with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.operators.allocation import allocate
from skyledger.plans.economics import ECONOMICS_SQL_CTES
from skyledger.plans.financials import OPEX_VALUES_SQL_CTES, monthly_opex
from skyledger.plans.segments import SEGMENT_KEYS

POOLS = {"labor": "labor_expense", "maintenance": "maint_expense"}


def fleet_matched_economics(
    econ: DataFrame, p52: DataFrame, carrier: str = "WN", rules: AllocationRules = DEFAULT_RULES
) -> DataFrame:
    """Route economics with labor and maintenance charged by aircraft type, beside the margin from shared pools.

    A type's monthly expenses go to the month's rows of that fleet type by the
    usual drivers. Expenses of types that did not fly in the month go to all its
    rows, so a month's costs still add up to its pools.
    """
    own = monthly_opex(p52, carrier, by=["aircraft_type"]).select("month", F.col("aircraft_type").alias("fleet_type"), *POOLS.values())
    # One row for each month and type.
    flown = econ.select("month", "fleet_type").distinct()
    matched = own.join(flown, ["month", "fleet_type"])
    rest = own.join(flown, ["month", "fleet_type"], "left_anti").groupBy("month").agg(*[F.sum(c).alias(c) for c in POOLS.values()])

    weights = {pool: rules.weights[pool] for pool in POOLS}
    names = lambda scope: {pool: f"{pool}_{scope}" for pool in POOLS}
    rows = allocate(econ, matched, weights, POOLS, names("own"), period=["month", "fleet_type"], strict=False)
    rows = allocate(rows, rest, weights, POOLS, names("shared"), period=["month"], strict=False)
    both = lambda pool: F.coalesce(f"{pool}_own", F.lit(0.0)) + F.coalesce(f"{pool}_shared", F.lit(0.0))
    costed = rows.withColumns({"labor_cost": both("labor"), "maint_cost": both("maintenance")})
    total = F.col("labor_cost") + F.col("maint_cost") + F.col("fuel_cost") + F.col("station_cost")
    return costed.select(
        *SEGMENT_KEYS, "labor_cost", "maint_cost", total.alias("total_cost"), (F.col("revenue") - total).alias("margin"),
        F.col("margin").alias("pooled_margin"),
    )


# Reference SQL (DuckDB) for carrier WN's route costs by aircraft type.
FLEET_MATCHED_ECONOMICS_SQL = f"""WITH {ECONOMICS_SQL_CTES}, {OPEX_VALUES_SQL_CTES},
own AS (
  SELECT printf('%04d-%02d', year, quarter * 3 - 2 + i) AS month, aircraft_type AS fleet_type,
         SUM((pilot + oth + ben) * k) / 3.0 AS labor, SUM(maint * k) / 3.0 AS maint
  FROM v, s, range(3) t(i) WHERE carrier = 'WN' AND year IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL
),
byfleet AS (SELECT month, fleet_type, SUM(block_hours) AS bh, SUM(departures) AS dep FROM econ GROUP BY ALL),
bymonth AS (SELECT month, SUM(bh) AS bh, SUM(dep) AS dep FROM byfleet GROUP BY ALL),
rest AS (
  SELECT month, SUM(labor) AS labor, SUM(maint) AS maint FROM own ANTI JOIN byfleet USING (month, fleet_type) GROUP BY ALL
),
charged AS (
  SELECT e.*,
    COALESCE(o.labor * (0.7 * CASE WHEN f.bh > 0 THEN e.block_hours / f.bh ELSE 0 END
                        + 0.3 * CASE WHEN f.dep > 0 THEN e.departures / f.dep ELSE 0 END), 0)
    + COALESCE(r.labor * (0.7 * CASE WHEN m.bh > 0 THEN e.block_hours / m.bh ELSE 0 END
                          + 0.3 * CASE WHEN m.dep > 0 THEN e.departures / m.dep ELSE 0 END), 0) AS l,
    COALESCE(o.maint * CASE WHEN f.bh > 0 THEN e.block_hours / f.bh ELSE 0 END, 0)
    + COALESCE(r.maint * CASE WHEN m.bh > 0 THEN e.block_hours / m.bh ELSE 0 END, 0) AS t
  FROM econ e JOIN byfleet f USING (month, fleet_type) JOIN bymonth m USING (month)
  LEFT JOIN own o USING (month, fleet_type) LEFT JOIN rest r USING (month)
)
SELECT month, origin, dest, fleet_type, l AS labor_cost, t AS maint_cost, l + t + fuel_cost + station_cost AS total_cost,
       revenue - (l + t + fuel_cost + station_cost) AS margin, margin AS pooled_margin
FROM charged
"""
