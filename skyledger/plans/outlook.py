"""Looking ahead: markets that could be flown, and next quarter's economics of those that are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import airport_code, guarded_ratio, index_to_month, month_index, number_or_zero, stage_bin
from skyledger.functions.rules import DEFAULT_RULES, POOL_COLUMNS, AllocationRules
from skyledger.plans.economics import COST_ORDER, ECONOMICS_SQL_CTES, allocate_costs, with_kpis
from skyledger.plans.fares import STAGE_BIN_SQL_CASE, fare_rows
from skyledger.plans.reports import with_stage_length


def new_route_screen(db1b: DataFrame, segments: DataFrame, econ: DataFrame, carrier: str = "WN") -> DataFrame:
    """Markets that the carrier sells but never flies nonstop, with the fare that flying them would need.

    The break-even fare is the market's distance at the cost per revenue
    passenger mile of the carrier's own routes in the same stage-length band,
    over all months. It is null outside the bands and where none is flown.
    Airport codes count in upper case.
    """
    code = lambda c: F.upper(airport_code(c))
    miles = number_or_zero("market_distance")
    rows = fare_rows(db1b, keep={"miles": F.when(miles > 0, miles)}).where(F.col("carrier") == carrier.strip().upper())
    sold = rows.groupBy(F.upper("origin").alias("origin"), F.upper("dest").alias("dest")).agg(
        F.sum("p").alias("pax"), F.sum("r").alias("_revenue"), F.min("miles").alias("distance")
    )
    flown = segments.select(code("origin").alias("origin"), code("dest").alias("dest")).distinct()
    # One row for each band.
    bands = with_stage_length(econ).groupBy("stage_bin").agg(F.sum("total_cost").alias("_cost"), F.sum("RPMs").alias("_rpms"))
    bands = bands.select("stage_bin", guarded_ratio("_cost", "_rpms").alias("_cost_per_mile"))
    out = sold.join(flown, ["origin", "dest"], "left_anti").withColumn("stage_bin", stage_bin(F.col("distance")))
    out = out.join(bands, "stage_bin", "left").withColumns(
        {"avg_fare": guarded_ratio("_revenue", "pax"), "breakeven_fare": F.col("distance") * F.col("_cost_per_mile")}
    )
    return out.select(
        "origin", "dest", "pax", "avg_fare", "distance", "stage_bin", "breakeven_fare",
        (F.col("avg_fare") >= F.col("breakeven_fare")).alias("covers_cost"),
    )


def _with_seasons(level: DataFrame, season: DataFrame, values: list[str], horizon: int) -> DataFrame:
    """Each row's level in every month ahead, as far as that month stood above or below the level a year earlier."""
    ahead = level.withColumn("t", F.explode(F.sequence(F.col("end") + 1, F.col("end") + horizon)))
    return ahead.join(season, "t", "left").withColumns(
        {v: F.col(v) * F.coalesce(F.col(f"_{v}"), F.lit(1.0)) for v in values}
    )


def route_pnl_forecast(
    econ: DataFrame, financials: DataFrame, horizon: int = 3, recent: int = 6, rules: AllocationRules = DEFAULT_RULES
) -> DataFrame:
    """Revenue, the four costs and margin of every route and fleet for the months after the last one reported.

    A route's activity starts from its mean over the ``recent`` last months,
    months without flights counting as 0, and follows the network's season: what
    each calendar month was to that same stretch a year earlier. Without a year
    of history the level is kept. Revenue is the forecast traffic at the market's
    yield over all its months, as single months swing with a few sampled tickets.
    Cost pools are forecast like activity, from their own history, then allocated
    by the forecast activity, so the routes' costs add up to the pools. Routes
    not flown in the last months have no row.
    """
    activity = ["departures", "block_hours", "ASMs", "RPMs", "pax"]
    pools = list(POOL_COLUMNS.values())
    end = econ.agg(F.max(month_index("month"))).scalar()
    keys = ["origin", "dest", "fleet_type"]

    def forecast(rows: DataFrame, by: list[str], values: list[str]) -> DataFrame:
        rows = rows.select(month_index("month").alias("t"), *by, *[F.col(v).cast("double").alias(v) for v in values])
        rows = rows.withColumn("end", end)
        last = rows.where((F.col("t") > F.col("end") - recent) & (F.col("t") <= F.col("end")))
        level = last.groupBy(*by, "end").agg(*[(F.sum(v) / recent).alias(v) for v in values])
        # One row for each month: its total, and the mean of the months that stand where the recent ones do now.
        totals = rows.groupBy("t", "end").agg(*[F.sum(v).alias(v) for v in values])
        base = F.col("t").between(F.col("end") - 11 - recent, F.col("end") - 12)
        whole = Window.partitionBy("end")
        mean: dict[str, Column] = {v: F.sum(F.when(base, F.col(v))).over(whole) / recent for v in values}
        full = F.count(F.when(base, 1)).over(whole) == recent
        season = totals.select(
            (F.col("t") + 12).alias("t"), *[F.when(full, guarded_ratio(F.col(v), mean[v])).alias(f"_{v}") for v in values]
        )
        return _with_seasons(level, season, values, horizon).select(index_to_month("t").alias("month"), *by, *values)

    prices = econ.groupBy("origin", "dest").agg(guarded_ratio(F.sum("revenue"), F.sum("RPMs"), 0.0).alias("_yield"))
    routes = forecast(econ, keys, activity).join(prices, ["origin", "dest"])
    routes = routes.select("month", *keys, *activity, (F.col("RPMs") * F.col("_yield")).alias("revenue"))
    costed = with_kpis(allocate_costs(routes, forecast(financials, [], pools), rules))
    return costed.select("month", *keys, *activity, "revenue", *COST_ORDER, "total_cost", "margin", "rasm", "casm")


# Reference SQL (DuckDB) for markets that carrier WN sells but never flies, against its costs by distance.
NEW_ROUTE_SCREEN_SQL = f"""WITH {ECONOMICS_SQL_CTES},
sold AS (
  SELECT upper(origin[1:3]) AS origin, upper(dest[1:3]) AS dest,
         SUM(CASE WHEN passengers IS NULL OR isnan(passengers) THEN 0 ELSE passengers END) AS pax,
         SUM(CASE WHEN market_fare IS NULL OR isnan(market_fare) THEN 0 ELSE market_fare END) AS rev,
         MIN(CASE WHEN market_distance > 0 AND NOT isnan(market_distance) THEN market_distance END) AS distance
  FROM db1b_markets WHERE upper(regexp_replace(reporting_carrier, '^\\s+|\\s+$', '', 'g')) = 'WN' GROUP BY ALL
),
new AS (
  SELECT *, {STAGE_BIN_SQL_CASE.format(x='distance')} AS stage_bin FROM sold
  WHERE NOT EXISTS (SELECT 1 FROM seg WHERE upper(seg.origin[1:3]) = sold.origin AND upper(seg.dest[1:3]) = sold.dest)
),
sl AS (SELECT *, SUM(RPMs) OVER w / nullif(SUM(pax) OVER w, 0) AS len FROM econ WINDOW w AS (PARTITION BY month, origin, dest)),
band AS (
  SELECT {STAGE_BIN_SQL_CASE.format(x='len')} AS stage_bin, SUM(total_cost) / nullif(SUM(RPMs), 0) AS cost FROM sl GROUP BY ALL
)
SELECT origin, dest, pax, CASE WHEN pax > 0 THEN rev / pax END AS avg_fare, distance, stage_bin, distance * cost AS breakeven_fare,
       (CASE WHEN pax > 0 THEN rev / pax END) >= distance * cost AS covers_cost
FROM new LEFT JOIN band USING (stage_bin)
"""
