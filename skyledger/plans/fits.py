"""Calibration fits from monthly history: burn rates, driver rates, a yield curve and a demand forecast.

Every fit reduces the data with Spark to sufficient statistics (sums of
products, or Spark's ``regr_*`` aggregates) and solves only the resulting
small system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.expressions import index_to_month, month_index
from skyledger.operators.regression import least_norm_solve, two_driver_solution, two_driver_sums
from skyledger.plans.fares import FARES_TRAFFIC_SQL_BODY
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY, driver_totals

FIT_POOLS = {
    "labor": ("labor_expense", "block_hours", "departures"),
    "maintenance": ("maint_expense", "block_hours", "departures"),
    "station": ("station_other", "departures", "pax"),
}


def driver_rate_fit(segments: DataFrame, financials: DataFrame) -> DataFrame:
    """Cost per unit of each activity driver for the labor, maintenance and station pools.

    One observation per month with pools; no intercept; least-norm rates when
    the two drivers are dependent. r2 is measured on the pool's own rows.
    """
    obs = financials.join(driver_totals(segments).drop("fuel_driver"), "month", "inner").select(
        F.col("labor_expense").cast("double").alias("labor_expense"),
        F.col("maint_expense").cast("double").alias("maint_expense"),
        F.col("station_other").cast("double").alias("station_other"),
        F.col("block_hours").cast("double").alias("block_hours"),
        F.col("departures").cast("double").alias("departures"),
        F.col("pax").cast("double").alias("pax"),
    )
    parts = []
    for pool, (y, x1, x2) in FIT_POOLS.items():
        sums = two_driver_sums(obs, y, x1, x2)
        b1, b2, r2 = two_driver_solution()
        solved = sums.select(b1.alias("b1"), b2.alias("b2"), r2.alias("r2"))
        parts.append(
            solved.select(
                F.explode(
                    F.array(
                        F.struct(F.lit(pool).alias("pool"), F.lit(x1).alias("driver"), F.col("b1").alias("rate"), "r2"),
                        F.struct(F.lit(pool).alias("pool"), F.lit(x2).alias("driver"), F.col("b2").alias("rate"), "r2"),
                    )
                ).alias("r")
            ).select("r.*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def burn_rate_calibration(spark: SparkSession, segments: DataFrame, financials: DataFrame) -> DataFrame:
    """Gallons per block hour of each fleet, fitted to reported monthly gallons.

    Minimises the squared error of monthly gallons against block hours by
    fleet, with no intercept; least-norm where fleets' hours are dependent.
    The Gram matrix (fleets x fleets) and right-hand side are aggregated by
    Spark; only that small system is solved on the driver.
    """
    months = financials.select("month", F.col("fuel_gallons").cast("double").alias("g"))
    h = segments.groupBy("month", "fleet_type").agg(F.sum("block_hours").alias("h"))
    hm = h.join(months.select("month"), "month", "left_semi")
    pairs = hm.alias("x").join(hm.alias("y"), "month").groupBy(
        F.col("x.fleet_type").alias("f"), F.col("y.fleet_type").alias("k")
    ).agg(F.sum(F.col("x.h") * F.col("y.h")).alias("gram"))
    rhs = hm.join(months, "month").groupBy("fleet_type").agg(
        F.sum(F.col("h") * F.col("g")).alias("rhs"),
        F.sum("h").alias("block_hours"),
        F.count(F.lit(1)).alias("months"),
    )
    info = rhs.orderBy("fleet_type").collect()
    schema = T.StructType(
        [
            T.StructField("fleet_type", T.StringType()),
            T.StructField("gallons_per_block_hour", T.DoubleType()),
            T.StructField("block_hours", T.DoubleType()),
            T.StructField("months", T.LongType()),
        ]
    )
    if not info:
        return spark.createDataFrame([], schema)
    fleets = [r["fleet_type"] for r in info]
    pos = {f: i for i, f in enumerate(fleets)}
    gram = [[0.0] * len(fleets) for _ in fleets]
    for r in pairs.collect():
        gram[pos[r["f"]]][pos[r["k"]]] = float(r["gram"])
    rates = least_norm_solve(gram, [float(r["rhs"]) for r in info])
    rows = [(r["fleet_type"], float(rates[i]), float(r["block_hours"]), int(r["months"])) for i, r in enumerate(info)]
    return spark.createDataFrame(rows, schema)


def yield_curve_fit(fares_traffic: DataFrame) -> DataFrame:
    """Fit ``ln(yield) = a + b ln(stage length)`` over markets with fare data.

    Uses Spark's ``regr_*`` aggregates; fewer than two distinct stage lengths
    give null coefficients.
    """
    obs = fares_traffic.where(
        (F.col("coverage") > 0) & (F.col("yield_est") > 0) & (F.col("seg_pax") > 0) & (F.col("RPMs") > 0)
    ).select(F.log(F.col("yield_est")).alias("y"), F.log(F.col("RPMs") / F.col("seg_pax")).alias("x"))
    g = obs.agg(
        F.regr_intercept("y", "x").alias("a"),
        F.regr_slope("y", "x").alias("b"),
        F.count(F.lit(1)).alias("rows"),
        F.regr_r2("y", "x").alias("r2"),
        F.var_pop("x").alias("_vx"),
    )
    ok = F.col("_vx") > 0
    return g.select(
        F.when(ok, F.col("a")).alias("a"),
        F.when(ok, F.col("b")).alias("b"),
        "rows",
        F.when(ok, F.col("r2")).alias("r2"),
    )


def route_demand_forecast(segments: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast passengers and load factor per route and fleet for the ``horizon`` months after the last one reported.

    Passengers follow a least-squares line from the route's first month to the
    last month of the whole table; a month without flights counts as 0
    passengers. A route with a single month keeps its level. The load factor is
    the capacity-weighted mean of all its months. ``history_months`` counts the
    flown ones. Each route is one row of sums, so long histories stay cheap.
    """
    rows = segments.select(
        "origin", "dest", "fleet_type", "pax", "ASMs", "RPMs", month_index("month").cast("double").alias("t")
    )
    end = rows.agg(F.max("t")).scalar()
    pax = F.coalesce(F.col("pax").cast("double"), F.lit(0.0))
    g = rows.groupBy("origin", "dest", "fleet_type").agg(
        F.min("t").alias("first_t"),
        F.countDistinct("t").alias("history_months"),
        F.sum(pax).alias("pax"),
        F.sum(pax * F.col("t")).alias("pax_t"),
        F.sum("RPMs").alias("rpms"),
        F.sum("ASMs").alias("asms"),
    )
    # Over the months first_t..end, whose mean is their middle, the squared distances from it add up to n(n^2-1)/12.
    g = g.withColumn("end_t", end).withColumn("n", F.col("end_t") - F.col("first_t") + 1)
    middle = (F.col("first_t") + F.col("end_t")) / 2
    spread = F.col("n") * (F.col("n") * F.col("n") - 1) / 12
    slope = F.when(F.col("n") > 1, (F.col("pax_t") - middle * F.col("pax")) / spread).otherwise(0.0)
    out = g.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    out = out.withColumn("t_f", (F.col("end_t") + F.col("horizon")).cast("int"))
    return out.select(
        "origin",
        "dest",
        "fleet_type",
        index_to_month("t_f").alias("month"),
        "horizon",
        F.greatest(F.col("pax") / F.col("n") + slope * (F.col("t_f") - middle), F.lit(0.0)).alias("pax_forecast"),
        F.when(F.col("asms") > 0, F.col("rpms") / F.col("asms")).alias("load_factor_forecast"),
        "history_months",
    )


# Reference SQL (DuckDB) for the log-log yield curve over WN's fare markets.
YIELD_CURVE_FIT_SQL = f"""WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
ft AS ({FARES_TRAFFIC_SQL_BODY}),
o AS (SELECT ln(yield_est) AS y, ln(RPMs / seg_pax) AS x FROM ft
      WHERE coverage > 0 AND yield_est > 0 AND seg_pax > 0 AND RPMs > 0)
SELECT CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS a,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS b,
       COUNT(*) AS rows,
       CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM o
"""
