"""What-if scenarios: fuel-price and load-factor shocks, break-evens and sensitivity grids.

A scenario is data (a column of parameters), never a change to stored inputs:
baseline and shocked results come from the same lazy plan and neither can
overwrite the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import guarded_ratio
from skyledger.operators.ranking import margin_order, top_k_per_group
from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.plans.economics import ECONOMICS_SQL_CTES, allocate_month, with_kpis
from skyledger.plans.segments import SEGMENT_KEYS
from skyledger.sources.tables import ECONOMICS_COLUMNS


def fuel_shock(financials: DataFrame, month: str = "2023-07", pct: float = 10.0) -> DataFrame:
    """Pools with one month's fuel expense scaled by ``1 + pct/100``; all else unchanged."""
    factor = 1.0 + float(pct) / 100.0
    shocked = F.when(F.col("month") == F.lit(month), F.col("fuel_expense") * F.lit(factor)).otherwise(
        F.col("fuel_expense")
    )
    return financials.withColumn("fuel_expense", shocked).select(*financials.columns)


def shifted_rpms(pts: Column | float) -> Column:
    """RPMs after a load-factor change of ``pts`` points, held to [0, ASMs].

    A zero change returns the RPMs unchanged (even where they exceed ASMs), so a
    null scenario reproduces the baseline exactly.
    """
    p = pts if isinstance(pts, Column) else F.lit(float(pts))
    moved = F.col("ASMs") * (F.col("RPMs") / F.col("ASMs") + p / 100.0)
    held = F.least(F.greatest(moved, F.lit(0.0)), F.col("ASMs"))
    return F.when((p == 0) | ~(F.col("ASMs") > 0), F.col("RPMs")).otherwise(held)


def load_factor_shock(econ_with_yield: DataFrame, month: str = "2023-07", pts: float = 2.0) -> DataFrame:
    """One month's economics with load factor moved by ``pts`` points; yield, pax and costs fixed."""
    m = econ_with_yield.where(F.col("month") == F.lit(month))
    rpms = shifted_rpms(float(pts))
    out = m.withColumn("RPMs", rpms).withColumn("revenue", F.col("RPMs") * F.col("yield_used"))
    out = (
        out.withColumn("rasm", guarded_ratio("revenue", "ASMs"))
        .withColumn("margin", F.col("revenue") - F.col("total_cost"))
        .withColumn("margin_per_ASM", guarded_ratio("margin", "ASMs"))
    )
    return out.select(*ECONOMICS_COLUMNS)


def scenario_compare(
    segments: DataFrame,
    financials: DataFrame,
    fares: DataFrame,
    month: str = "2023-07",
    pct: float = 10.0,
    k: int = 10,
    rules: AllocationRules = DEFAULT_RULES,
) -> DataFrame:
    """Top-k routes of a month under baseline and fuel-shocked pools, with the shocked deltas.

    The month is allocated once. A route's fuel cost is a share of the fuel pool,
    so the shock scales both alike: each row is expanded into a baseline and a
    shocked one. Each scenario's top k is kept, and the two lists are paired by
    one aggregate per route; routes must be in both lists.
    """
    baseline = allocate_month(segments, financials, fares, month, rules)
    cases = [F.struct(F.lit(0).alias("scenario"), F.lit(1.0).alias("factor")),
             F.struct(F.lit(1).alias("scenario"), F.lit(1.0 + float(pct) / 100.0).alias("factor"))]
    both = baseline.select("*", F.inline(F.array(*cases)))
    econ = with_kpis(both.withColumn("fuel_cost", F.col("fuel_cost") * F.col("factor")))
    ranked = top_k_per_group(econ, ["scenario", "month"], k, margin_order(True))

    def pick(c: str, scenario: int) -> Column:
        return F.max(F.when(F.col("scenario") == scenario, F.col(c)))

    g = ranked.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("_lists"),
        *[pick(c, 0).alias(f"base_{c}") for c in ("rasm", "casm", "margin")],
        *[pick(c, 1).alias(f"s_{c}") for c in ("rasm", "casm", "margin")],
    )
    return g.where(F.col("_lists") == 2).select(
        *SEGMENT_KEYS,
        "base_rasm",
        "base_casm",
        "base_margin",
        F.bround(F.col("s_rasm") - F.col("base_rasm"), 5).alias("d_rasm"),
        F.bround(F.col("s_casm") - F.col("base_casm"), 5).alias("d_casm"),
        F.bround(F.col("s_margin") - F.col("base_margin"), 0).alias("d_margin"),
    )


def _scenario_struct() -> Column:
    return F.struct(
        F.col("scenario_id").cast("bigint").alias("id"),
        F.col("month").alias("m"),
        F.col("fuel_pct").cast("double").alias("fuel"),
        F.col("lf_pts").cast("double").alias("lf"),
    )


def scenario_grid(econ_with_yield: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Route economics under every scenario row, in one pass over the baseline rows.

    The scenario table is a parameter list: it is folded into one array value (a
    scalar subquery), and each baseline row is expanded into the scenarios that
    cover its month, without a join or a shuffle.
    """
    params = scenarios.agg(F.collect_list(_scenario_struct())).scalar()
    applicable = F.filter(F.col("_params"), lambda s: s["m"].isNull() | (s["m"] == F.col("month")))
    rows = econ_with_yield.withColumn("_params", params).select("*", F.explode(applicable).alias("s")).drop("_params")
    return scenario_rows(rows, F.col("s.id"), F.col("s.fuel"), F.col("s.lf"))


def scenario_rows(rows: DataFrame, sid: Column, fuel_pct: Column, lf_pts: Column) -> DataFrame:
    factor = F.lit(1.0) + fuel_pct / 100.0
    fuel_cost = F.col("fuel_cost") * factor
    total = F.coalesce(fuel_cost, F.lit(0.0)) + F.coalesce(F.col("labor_cost"), F.lit(0.0)) + F.coalesce(F.col("maint_cost"), F.lit(0.0)) + F.coalesce(
        F.col("station_cost"), F.lit(0.0)
    )
    rpms = shifted_rpms(lf_pts)
    out = rows.select(
        sid.alias("scenario_id"),
        *SEGMENT_KEYS,
        "ASMs",
        rpms.alias("RPMs"),
        "yield_used",
        fuel_cost.alias("fuel_cost"),
        F.when(factor == 1.0, F.col("total_cost")).otherwise(total).alias("total_cost"),
    )
    out = out.withColumn("revenue", F.col("RPMs") * F.col("yield_used")).withColumn(
        "margin", F.col("revenue") - F.col("total_cost")
    )
    return out.select(
        "scenario_id",
        *SEGMENT_KEYS,
        "RPMs",
        "revenue",
        "fuel_cost",
        "total_cost",
        "margin",
        guarded_ratio("revenue", "ASMs").alias("rasm"),
        guarded_ratio("total_cost", "ASMs").alias("casm"),
    )


def scenario_top_routes(grid: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-margin rows of each scenario and month."""
    ranked = top_k_per_group(grid, ["scenario_id", "month"], k, margin_order(True))
    return ranked.select(
        "scenario_id", "month", "rank", "origin", "dest", "fleet_type", "rasm", "casm", "margin"
    )


def scenario_network_summary(grid: DataFrame) -> DataFrame:
    """Per scenario and month: rows, plain mean RASM and CASM (half-even, 3 places), summed margin."""
    return grid.groupBy("scenario_id", "month").agg(
        F.count(F.lit(1)).alias("routes"),
        F.bround(F.avg("rasm"), 3).alias("avg_rasm"),
        F.bround(F.avg("casm"), 3).alias("avg_casm"),
        F.sum("margin").alias("margin"),
    )


FUEL_STEPS = [float(x) for x in range(-20, 21, 5)]
LF_STEPS = [float(x) for x in range(-4, 5)]


def network_sensitivity_grid(
    econ_with_yield: DataFrame, fuel_steps: list[float] | None = None, lf_steps: list[float] | None = None
) -> DataFrame:
    """Network margin per month over a grid of fuel and load-factor changes.

    Fuel enters linearly, so only the load-factor axis needs row-level work:
    each row is expanded once per load-factor step and summed per month; the
    fuel axis is then applied to the monthly sums. Rows are expanded by the
    number of load-factor steps, not by the whole grid.
    """
    fuel_steps = fuel_steps or FUEL_STEPS
    lf_steps = lf_steps or LF_STEPS
    lf = F.explode(F.array(*[F.lit(x) for x in lf_steps])).alias("lf_pts")
    rows = econ_with_yield.select("month", "ASMs", "RPMs", "yield_used", "fuel_cost", "total_cost", lf)
    rows = rows.withColumn("revenue", shifted_rpms(F.col("lf_pts")) * F.col("yield_used"))
    other = F.col("total_cost") - F.coalesce(F.col("fuel_cost"), F.lit(0.0))
    per_lf = rows.groupBy("month", "lf_pts").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("fuel_cost").alias("fuel_cost"),
        F.sum(other).alias("other_cost"),
        F.sum("total_cost").alias("base_cost"),
        F.sum("ASMs").alias("ASMs"),
    )
    fuel = F.explode(F.array(*[F.lit(x) for x in fuel_steps])).alias("fuel_pct")
    grid = per_lf.select("*", fuel)
    cost = F.when(
        F.col("fuel_pct") == 0, F.col("base_cost")
    ).otherwise(F.col("fuel_cost") * (F.lit(1.0) + F.col("fuel_pct") / 100.0) + F.col("other_cost"))
    grid = grid.withColumn("cost", cost).withColumn("margin", F.col("revenue") - F.col("cost"))
    # The baseline is the month's (0, 0) point; a month holds one row per grid point.
    is_base = (F.col("fuel_pct") == 0) & (F.col("lf_pts") == 0)
    out = grid.withColumn("base_margin", F.max(F.when(is_base, F.col("margin"))).over(Window.partitionBy("month")))
    return out.select(
        "month",
        "fuel_pct",
        "lf_pts",
        "margin",
        guarded_ratio("revenue", "ASMs").alias("rasm"),
        guarded_ratio("cost", "ASMs").alias("casm"),
        (F.col("margin") - F.col("base_margin")).alias("margin_change"),
    )


def breakeven_fuel_change(econ: DataFrame) -> DataFrame:
    """Fuel-pool change (percent) at which each row's margin would be zero."""
    fc = F.col("fuel_cost")
    return econ.select(
        *SEGMENT_KEYS,
        "margin",
        "fuel_cost",
        F.when(fc.isNotNull() & (fc != 0), F.lit(100.0) * F.col("margin") / fc).alias("breakeven_fuel_pct"),
    )


def breakeven_load_factor(econ: DataFrame) -> DataFrame:
    """Each row's load factor and the load factor at which revenue covers total cost."""
    lf = guarded_ratio("RPMs", "ASMs")
    be = F.when(F.col("revenue") > 0, lf * F.col("total_cost") / F.col("revenue"))
    return econ.select(
        *SEGMENT_KEYS,
        lf.alias("load_factor"),
        be.alias("breakeven_load_factor"),
        (lf - be).alias("gap"),
    )


def fare_based_revenue(econ: DataFrame, fares: DataFrame) -> DataFrame:
    """Revenue from segment pax times the market's average fare, beside the yield-based revenue."""
    f = fares.select("month", "origin", "dest", F.col("avg_fare").alias("_avg_fare"))
    j = econ.join(f, ["month", "origin", "dest"], "left")
    alt = F.coalesce(F.col("pax") * F.col("_avg_fare"), F.col("revenue"))
    return j.select(
        *SEGMENT_KEYS,
        "revenue",
        alt.alias("revenue_alt"),
        guarded_ratio(alt, F.col("ASMs")).alias("rasm_alt"),
        (alt - F.col("total_cost")).alias("margin_alt"),
    )


_E = f"WITH {ECONOMICS_SQL_CTES}"
_SHIFT = (
    "CASE WHEN {p} = 0 OR NOT (ASMs > 0) THEN RPMs "
    "ELSE least(greatest(ASMs * (RPMs / ASMs + {p} / 100.0), 0.0), ASMs) END"
)

# Reference SQL (DuckDB) for the pools with 2023-07 fuel scaled by +10%.
FUEL_SHOCK_SQL = f"""{_E}
SELECT month, CASE WHEN month = '2023-07' THEN fuel_expense * 1.1 ELSE fuel_expense END AS fuel_expense,
       labor_expense, maint_expense, station_other, fuel_gallons
FROM fin
"""

# Reference SQL for 2023-07 economics with load factor moved by +2 points.
LOAD_FACTOR_SHOCK_SQL = f"""{_E},
s AS (SELECT *, {_SHIFT.format(p='2.0')} AS new_rpms FROM econ_y WHERE month = '2023-07')
SELECT month, origin, dest, fleet_type, departures, block_hours, ASMs, new_rpms AS RPMs, pax,
       new_rpms * yield_used AS revenue, CASE WHEN ASMs > 0 THEN new_rpms * yield_used / ASMs END AS rasm,
       fuel_cost, labor_cost, maint_cost, station_cost, total_cost, casm,
       new_rpms * yield_used - total_cost AS margin,
       CASE WHEN ASMs > 0 THEN (new_rpms * yield_used - total_cost) / ASMs END AS margin_per_ASM
FROM s
"""

_SCEN_GRID = f"""g AS (
  SELECT s.scenario_id, e.month, e.origin, e.dest, e.fleet_type, e.ASMs, e.yield_used,
         {_SHIFT.format(p='s.lf_pts').replace('RPMs', 'e.RPMs').replace('ASMs', 'e.ASMs')} AS RPMs,
         e.fuel_cost * (1.0 + s.fuel_pct / 100.0) AS fuel_cost,
         CASE WHEN 1.0 + s.fuel_pct / 100.0 = 1.0 THEN e.total_cost
              ELSE e.fuel_cost * (1.0 + s.fuel_pct / 100.0) + e.labor_cost + e.maint_cost + e.station_cost END AS total_cost
  FROM econ_y e JOIN scenarios s ON s.month IS NULL OR s.month = e.month
),
grid AS (
  SELECT scenario_id, month, origin, dest, fleet_type, RPMs, RPMs * yield_used AS revenue, fuel_cost, total_cost,
         RPMs * yield_used - total_cost AS margin,
         CASE WHEN ASMs > 0 THEN RPMs * yield_used / ASMs END AS rasm,
         CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm
  FROM g
)"""

# Reference SQL for route economics under every scenario row.
SCENARIO_GRID_SQL = f"{_E}, {_SCEN_GRID} SELECT * FROM grid"

# Reference SQL for the ten highest-margin rows per scenario and month.
SCENARIO_TOP_ROUTES_SQL = f"""{_E}, {_SCEN_GRID},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id, month
                 ORDER BY margin DESC NULLS LAST, origin, dest, fleet_type) AS INTEGER) AS rank FROM grid)
SELECT scenario_id, month, rank, origin, dest, fleet_type, rasm, casm, margin FROM r WHERE rank <= 10
"""

# Reference SQL for the per-scenario network summary.
SCENARIO_NETWORK_SUMMARY_SQL = f"""{_E}, {_SCEN_GRID}
SELECT scenario_id, month, COUNT(*) AS routes, round_even(AVG(rasm), 3) AS avg_rasm,
       round_even(AVG(casm), 3) AS avg_casm, SUM(margin) AS margin
FROM grid GROUP BY scenario_id, month
"""

# Reference SQL comparing 2023-07 top-10 routes under baseline and +10% fuel.
SCENARIO_COMPARE_SQL = f"""{_E},
b AS (SELECT *, row_number() OVER (ORDER BY margin DESC NULLS LAST, origin, dest, fleet_type) AS r
      FROM econ WHERE month = '2023-07'),
sk AS (SELECT e.*, e.fuel_cost AS f0,
              (fin.fuel_expense * 1.1) * (1.0 * CASE WHEN t.t_fd > 0 THEN e2.fuel_driver / t.t_fd ELSE 0.0 END) AS f1
       FROM econ e JOIN fin ON fin.month = e.month
       JOIN eb e2 ON e2.month = e.month AND e2.origin = e.origin AND e2.dest = e.dest AND e2.fleet_type = e.fleet_type
       JOIN tot t ON t.month = e.month
       WHERE e.month = '2023-07'),
sk2 AS (SELECT *, f1 + labor_cost + maint_cost + station_cost AS tc FROM sk),
sk3 AS (SELECT month, origin, dest, fleet_type, CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm,
               CASE WHEN ASMs > 0 THEN tc / ASMs END AS casm, revenue - tc AS margin FROM sk2),
s AS (SELECT *, row_number() OVER (ORDER BY margin DESC NULLS LAST, origin, dest, fleet_type) AS r FROM sk3)
SELECT b.month, b.origin, b.dest, b.fleet_type, b.rasm AS base_rasm, b.casm AS base_casm, b.margin AS base_margin,
       round_even(s.rasm - b.rasm, 5) AS d_rasm, round_even(s.casm - b.casm, 5) AS d_casm,
       round_even(s.margin - b.margin, 0) AS d_margin
FROM b JOIN s ON b.month = s.month AND b.origin = s.origin AND b.dest = s.dest AND b.fleet_type = s.fleet_type
WHERE b.r <= 10 AND s.r <= 10
"""

# Reference SQL for the percentage fuel change at which each row breaks even.
BREAKEVEN_FUEL_CHANGE_SQL = f"""{_E}
SELECT month, origin, dest, fleet_type, margin, fuel_cost,
       CASE WHEN fuel_cost IS NOT NULL AND fuel_cost <> 0 THEN 100.0 * margin / fuel_cost END AS breakeven_fuel_pct
FROM econ
"""

# Reference SQL for each row's load factor and break-even load factor.
BREAKEVEN_LOAD_FACTOR_SQL = f"""{_E},
l AS (SELECT *, CASE WHEN ASMs > 0 THEN RPMs / ASMs END AS lf FROM econ),
b AS (SELECT *, CASE WHEN revenue > 0 THEN lf * total_cost / revenue END AS be FROM l)
SELECT month, origin, dest, fleet_type, lf AS load_factor, be AS breakeven_load_factor, lf - be AS gap FROM b
"""

# Reference SQL for fare-based alternative revenue.
FARE_BASED_REVENUE_SQL = f"""{_E},
j AS (SELECT e.*, COALESCE(e.pax * f.avg_fare, e.revenue) AS alt
      FROM econ e LEFT JOIN fares f ON f.month = e.month AND f.origin = e.origin AND f.dest = e.dest)
SELECT month, origin, dest, fleet_type, revenue, alt AS revenue_alt,
       CASE WHEN ASMs > 0 THEN alt / ASMs END AS rasm_alt, alt - total_cost AS margin_alt
FROM j
"""

# Reference SQL for network margin per month over the fuel and load-factor grid.
NETWORK_SENSITIVITY_GRID_SQL = f"""{_E},
r AS (
  SELECT e.month, CAST(l.lf AS DOUBLE) AS lf_pts, e.ASMs, e.fuel_cost, e.total_cost,
         (CASE WHEN l.lf = 0 OR NOT (e.ASMs > 0) THEN e.RPMs
               ELSE least(greatest(e.ASMs * (e.RPMs / e.ASMs + l.lf / 100.0), 0.0), e.ASMs) END) * e.yield_used AS revenue
  FROM econ_y e, range(-4, 5) l(lf)
),
p AS (
  SELECT month, lf_pts, SUM(revenue) AS revenue, SUM(fuel_cost) AS fuel_cost,
         SUM(total_cost - COALESCE(fuel_cost, 0.0)) AS other_cost, SUM(total_cost) AS base_cost, SUM(ASMs) AS ASMs
  FROM r GROUP BY month, lf_pts
),
g AS (
  SELECT p.*, CAST(f.fp AS DOUBLE) AS fuel_pct,
         CASE WHEN f.fp = 0 THEN base_cost ELSE fuel_cost * (1.0 + f.fp / 100.0) + other_cost END AS cost
  FROM p, range(-20, 21, 5) f(fp)
),
m AS (SELECT *, revenue - cost AS margin FROM g)
SELECT month, fuel_pct, lf_pts, margin,
       CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm,
       CASE WHEN ASMs > 0 THEN cost / ASMs END AS casm,
       margin - MAX(CASE WHEN fuel_pct = 0 AND lf_pts = 0 THEN margin END) OVER (PARTITION BY month) AS margin_change
FROM m
"""
