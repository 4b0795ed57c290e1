"""Route economics: price each route and fleet row and allocate the monthly pools to it.

All months run in one plan. The only wide operations are the fare lookup
(a join on month and market) and the monthly driver totals (an aggregate
whose result has one row per month and is broadcast back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import guarded_ratio
from skyledger.functions.rules import COST_COLUMNS, DEFAULT_RULES, POOL_COLUMNS, AllocationRules
from skyledger.operators.allocation import allocate
from skyledger.plans.fares import FARES_TRAFFIC_SQL_BODY
from skyledger.plans.financials import FACT_FINANCIALS_SQL_BODY, MONTHLY_FUEL_SQL_BODY, MONTHLY_OPEX_SQL_BODY
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY, MARKET_KEYS, SEGMENT_COLUMNS, fuel_driver
from skyledger.sources.tables import ECONOMICS_COLUMNS

COST_ORDER = ["fuel_cost", "labor_cost", "maint_cost", "station_cost"]


def with_kpis(df: DataFrame) -> DataFrame:
    """Total cost, margin and the per-ASM ratios from revenue and the four costs.

    A missing cost counts 0 in the total; ratios are null unless ASMs > 0.
    """
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in COST_ORDER[1:]), F.coalesce(F.col(COST_ORDER[0]), F.lit(0.0)))
    return (
        df.withColumn("rasm", guarded_ratio("revenue", "ASMs"))
        .withColumn("total_cost", total)
        .withColumn("casm", guarded_ratio("total_cost", "ASMs"))
        .withColumn("margin", F.col("revenue") - F.col("total_cost"))
        .withColumn("margin_per_ASM", guarded_ratio("margin", "ASMs"))
    )


def priced_segments(
    segments: DataFrame, fares: DataFrame, rules: AllocationRules = DEFAULT_RULES, keys: list[str] | None = None
) -> DataFrame:
    """Segments with the market's yield (the fallback where no fare prices it) and revenue."""
    keys = keys or []
    yields = fares.select(*keys, *MARKET_KEYS, F.col("yield_est").alias("_yield"))
    joined = segments.join(yields, [*keys, *MARKET_KEYS], "left")
    y = F.coalesce(F.col("_yield"), F.lit(float(rules.fallback_yield)))
    return joined.select(
        *keys, *SEGMENT_COLUMNS, y.alias("yield_used"), (F.col("RPMs") * y).alias("revenue")
    )


def allocate_costs(
    priced: DataFrame,
    financials: DataFrame,
    rules: AllocationRules = DEFAULT_RULES,
    keys: list[str] | None = None,
    strict: bool = True,
    segments: DataFrame | None = None,
) -> DataFrame:
    """Add the four allocated cost columns to priced segment rows.

    ``segments`` are the same rows before pricing; with them, the monthly driver
    totals need no fares.
    """
    keys = keys or []
    rows = priced.withColumn("fuel_driver", fuel_driver("fleet_type", rules))
    out = allocate(
        rows,
        financials,
        rules.weights,
        POOL_COLUMNS,
        COST_COLUMNS,
        period=[*keys, "month"],
        strict=strict,
        totals_from=None if segments is None else segments.withColumn("fuel_driver", fuel_driver("fleet_type", rules)),
    )
    return out.drop("fuel_driver")


def route_economics(
    segments: DataFrame,
    financials: DataFrame,
    fares: DataFrame,
    rules: AllocationRules = DEFAULT_RULES,
    keys: list[str] | None = None,
    keep_yield: bool = False,
) -> DataFrame:
    """One row per segment row: revenue, the four allocated costs and unit economics.

    Fails, naming the month, when a flown month has no pool row or several.
    """
    keys = keys or []
    priced = priced_segments(segments, fares, rules, keys)
    costed = with_kpis(allocate_costs(priced, financials, rules, keys, segments=segments))
    extra = ["yield_used"] if keep_yield else []
    return costed.select(*keys, *ECONOMICS_COLUMNS, *extra)


def allocate_month(
    segments: DataFrame,
    financials: DataFrame,
    fares: DataFrame,
    month: str,
    rules: AllocationRules = DEFAULT_RULES,
) -> DataFrame:
    """Route economics of one month; shares and totals use only that month's rows.

    The month filter sits on the inputs, so it reaches the scans and the
    result equals that month of an all-months run.
    """
    m = F.col("month") == F.lit(month)
    return route_economics(segments.where(m), financials.where(m), fares.where(m), rules)


# Reference SQL (DuckDB) for route economics of carrier WN: common table
# expressions ending in ``econ_y`` (economics plus the yield used) and ``econ``.
_BURN_CASE = (
    "CASE fleet_type WHEN 'B737-700' THEN 800.0 WHEN 'B737-800' THEN 880.0 "
    "WHEN 'B737-8' THEN 890.0 ELSE 800.0 END"
)
ECONOMICS_SQL_CTES = f"""
seg AS ({FACT_SEGMENTS_SQL_BODY}),
fuel AS ({MONTHLY_FUEL_SQL_BODY}),
opex AS ({MONTHLY_OPEX_SQL_BODY}),
fin AS ({FACT_FINANCIALS_SQL_BODY}),
ft AS ({FARES_TRAFFIC_SQL_BODY}),
fares AS (SELECT month, origin, dest, yield_est, avg_fare, pax, coverage, confidence FROM ft),
eb AS (
  SELECT s.*, COALESCE(f.yield_est, 0.125) AS yield_used, s.block_hours * ({_BURN_CASE}) AS fuel_driver
  FROM seg s LEFT JOIN fares f ON s.month = f.month AND s.origin = f.origin AND s.dest = f.dest
),
tot AS (
  SELECT month, SUM(fuel_driver) AS t_fd, SUM(block_hours) AS t_bh, SUM(departures) AS t_dep, SUM(pax) AS t_pax
  FROM eb GROUP BY month
),
sh AS (
  SELECT eb.*, fin.fuel_expense, fin.labor_expense, fin.maint_expense, fin.station_other,
         CASE WHEN t_fd > 0 THEN fuel_driver / t_fd ELSE 0.0 END AS s_fd,
         CASE WHEN t_bh > 0 THEN block_hours / t_bh ELSE 0.0 END AS s_bh,
         CASE WHEN t_dep > 0 THEN departures / t_dep ELSE 0.0 END AS s_dep,
         CASE WHEN t_pax > 0 THEN pax / t_pax ELSE 0.0 END AS s_pax
  FROM eb JOIN tot ON eb.month = tot.month JOIN fin ON eb.month = fin.month
),
c AS (
  SELECT month, origin, dest, fleet_type, departures, block_hours, ASMs, RPMs, pax, yield_used,
         RPMs * yield_used AS revenue,
         fuel_expense * (1.0 * s_fd) AS fuel_cost,
         labor_expense * (0.7 * s_bh + 0.3 * s_dep) AS labor_cost,
         maint_expense * (1.0 * s_bh + 0.0 * s_dep) AS maint_cost,
         station_other * (0.5 * s_dep + 0.5 * s_pax) AS station_cost
  FROM sh
),
k AS (SELECT *, fuel_cost + labor_cost + maint_cost + station_cost AS total_cost FROM c),
econ_y AS (
  SELECT month, origin, dest, fleet_type, departures, block_hours, ASMs, RPMs, pax, revenue,
         CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm,
         fuel_cost, labor_cost, maint_cost, station_cost, total_cost,
         CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm,
         revenue - total_cost AS margin,
         CASE WHEN ASMs > 0 THEN (revenue - total_cost) / ASMs END AS margin_per_ASM,
         yield_used
  FROM k
),
econ AS (
  SELECT month, origin, dest, fleet_type, departures, block_hours, ASMs, RPMs, pax, revenue, rasm,
         fuel_cost, labor_cost, maint_cost, station_cost, total_cost, casm, margin, margin_per_ASM
  FROM econ_y
)
"""

# Reference SQL for route economics of carrier WN, all months.
ROUTE_ECONOMICS_SQL = f"WITH {ECONOMICS_SQL_CTES} SELECT * FROM econ"

# Reference SQL for the economics of one month (2023-07).
ALLOCATE_MONTH_SQL = f"WITH {ECONOMICS_SQL_CTES} SELECT * FROM econ WHERE month = '2023-07'"

# Reference SQL for carrier WN's segments with the yield they are priced at.
SEGMENTS_WITH_FARES_SQL = f"""WITH {ECONOMICS_SQL_CTES}
SELECT month, origin, dest, fleet_type, departures, block_hours, ASMs, RPMs, pax, yield_used,
       RPMs * yield_used AS revenue
FROM eb
"""
