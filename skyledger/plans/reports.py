"""Memo reports over route economics: rankings, stage-length curves and summaries.

Every report takes the route economics DataFrame (all months) and, where it is
about one month, filters it first so the filter reaches the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    guarded_ratio,
    index_to_month,
    month_index,
    month_quarter,
    month_year,
    stage_bin,
)
from skyledger.functions.rules import STAGE_LABELS
from skyledger.operators.ranking import consecutive_runs, margin_order, top_k, top_k_per_group
from skyledger.plans.economics import ECONOMICS_SQL_CTES
from skyledger.plans.fares import STAGE_BIN_SQL_CASE
from skyledger.plans.segments import MARKET_KEYS, SEGMENT_KEYS


def _month(econ: DataFrame, month: str) -> DataFrame:
    return econ.where(F.col("month") == F.lit(month))


def top_routes(econ: DataFrame, month: str = "2023-07", k: int = 20) -> DataFrame:
    """The k highest-margin route and fleet rows of a month, all columns."""
    return top_k(_month(econ, month), k, margin_order(True))


def bottom_routes(econ: DataFrame, month: str = "2023-07", k: int = 20) -> DataFrame:
    """The k lowest-margin route and fleet rows of a month, all columns."""
    return top_k(_month(econ, month), k, margin_order(False))


def top_routes_by_month(econ: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-margin rows of every month, ranked from 1."""
    ranked = top_k_per_group(econ, ["month"], k, margin_order(True))
    return ranked.select(
        "month", "rank", "origin", "dest", "fleet_type", "ASMs", "revenue", "total_cost", "margin"
    )


def with_stage_length(econ: DataFrame) -> DataFrame:
    """Adds the market's stage length (market RPMs / market pax, fleets summed) and its band.

    The market sums are a window over (month, origin, dest); such a partition
    holds only the fleets of one market-month.
    """
    w = Window.partitionBy(*MARKET_KEYS)
    mrpm = F.sum("RPMs").over(w)
    mpax = F.sum("pax").over(w)
    length = F.when(mpax > 0, mrpm / mpax)
    return econ.withColumn("stage_length", length).withColumn("stage_bin", stage_bin(F.col("stage_length")))


def route_stage_bins(econ: DataFrame) -> DataFrame:
    """Stage length and band of every route and fleet row."""
    return with_stage_length(econ).select(
        *SEGMENT_KEYS, "stage_length", "stage_bin", "ASMs", "rasm", "casm", "margin"
    )


def _curve(binned: DataFrame, keys: list[str]) -> DataFrame:
    """All eight bands per key from one aggregate of per-band conditional sums.

    Each key's rows are reduced once (map-side partial aggregation), then the
    single result row is exploded into the eight bands, so an empty band comes
    out as 0 ASMs, 0 routes and null ratios without a join.
    """
    w = F.col("ASMs")
    aggs = []
    for i, label in enumerate(STAGE_LABELS):
        in_bin = F.col("stage_bin") == label
        ok_r = in_bin & (w > 0) & F.col("rasm").isNotNull() & ~F.isnan("rasm") & (F.abs("rasm") != float("inf"))
        ok_c = in_bin & (w > 0) & F.col("casm").isNotNull() & ~F.isnan("casm") & (F.abs("casm") != float("inf"))
        aggs += [
            F.sum(F.when(in_bin, w)).alias(f"a{i}"),
            F.sum(F.when(ok_r, F.col("rasm") * w)).alias(f"wr{i}"),
            F.sum(F.when(ok_r, w)).alias(f"wrw{i}"),
            F.sum(F.when(ok_c, F.col("casm") * w)).alias(f"wc{i}"),
            F.sum(F.when(ok_c, w)).alias(f"wcw{i}"),
            F.count(F.when(in_bin, 1)).alias(f"n{i}"),
        ]
    g = binned.groupBy(*keys).agg(*aggs) if keys else binned.agg(*aggs)
    bands = F.array(
        *[
            F.struct(
                F.lit(label).alias("stage_bin"),
                (F.coalesce(F.col(f"a{i}"), F.lit(0.0)) / 1e6).alias("asm_m"),
                F.when(F.col(f"wrw{i}") > 0, F.col(f"wr{i}") / F.col(f"wrw{i}")).alias("rasm"),
                F.when(F.col(f"wcw{i}") > 0, F.col(f"wc{i}") / F.col(f"wcw{i}")).alias("casm"),
                F.col(f"n{i}").cast("bigint").alias("routes"),
            )
            for i, label in enumerate(STAGE_LABELS)
        ]
    )
    return g.select(*keys, F.explode(bands).alias("b")).select(*keys, "b.*")


def stage_curve_by_month(econ: DataFrame) -> DataFrame:
    """The stage-length curve of every flown month: all eight bands per month."""
    return _curve(with_stage_length(econ), ["month"])


def stage_curve(econ: DataFrame, month: str = "2023-07") -> DataFrame:
    """Unit revenue and cost by stage-length band for one month; all eight bands always."""
    return _curve(with_stage_length(_month(econ, month)), [])


def network_summary(econ: DataFrame) -> DataFrame:
    """Per month: route rows and plain mean RASM and CASM, rounded half-even to 3 places."""
    return econ.groupBy("month").agg(
        F.count(F.lit(1)).alias("routes"),
        F.bround(F.avg("rasm"), 3).alias("avg_rasm"),
        F.bround(F.avg("casm"), 3).alias("avg_casm"),
    )


def monthly_network_pnl(econ: DataFrame) -> DataFrame:
    """Network profit and loss per month."""
    cols = ["ASMs", "RPMs", "revenue", "fuel_cost", "labor_cost", "maint_cost", "station_cost", "total_cost", "margin"]
    g = econ.groupBy("month").agg(*[F.sum(c).alias(c) for c in cols])
    return g.select(
        "month",
        *cols,
        guarded_ratio("RPMs", "ASMs").alias("load_factor"),
        guarded_ratio("revenue", "ASMs").alias("rasm"),
        guarded_ratio("total_cost", "ASMs").alias("casm"),
    )


def cost_mix_by_month(econ: DataFrame) -> DataFrame:
    """Each cost bucket's share of the month's total allocated cost."""
    g = econ.groupBy("month").agg(
        F.sum("fuel_cost").alias("fuel"),
        F.sum("labor_cost").alias("labor"),
        F.sum("maint_cost").alias("maintenance"),
        F.sum("station_cost").alias("station"),
        F.sum("total_cost").alias("_total"),
        F.sum("ASMs").alias("_asms"),
    )
    long = g.unpivot(["month", "_total", "_asms"], ["fuel", "labor", "maintenance", "station"], "bucket", "cost")
    return long.select(
        "month",
        "bucket",
        "cost",
        guarded_ratio("cost", "_total").alias("share"),
        guarded_ratio("cost", "_asms").alias("cost_per_ASM"),
    )


def route_margin_trend(econ: DataFrame) -> DataFrame:
    """Month-over-month change of margin and RASM per route and fleet; a gap month gives nulls."""
    w = Window.partitionBy("origin", "dest", "fleet_type").orderBy("month")
    idx = month_index("month")
    prev_idx = F.lag(idx).over(w)
    adjacent = prev_idx == idx - 1
    prev_margin = F.when(adjacent, F.lag("margin").over(w))
    prev_rasm = F.when(adjacent, F.lag("rasm").over(w))
    out = econ.select(*SEGMENT_KEYS, "margin", "rasm").select(
        *SEGMENT_KEYS,
        "margin",
        prev_margin.alias("prev_margin"),
        "rasm",
        prev_rasm.alias("prev_rasm"),
    )
    return out.select(
        *SEGMENT_KEYS,
        "margin",
        "prev_margin",
        (F.col("margin") - F.col("prev_margin")).alias("margin_change"),
        "rasm",
        "prev_rasm",
        (F.col("rasm") - F.col("prev_rasm")).alias("rasm_change"),
    )


def route_year_summary(econ: DataFrame) -> DataFrame:
    """Yearly economics per directed market, fleets and months combined."""
    g = econ.withColumn("year", month_year("month")).groupBy("year", "origin", "dest").agg(
        F.countDistinct("month").alias("months_flown"),
        F.sum("departures").alias("departures"),
        F.sum("ASMs").alias("ASMs"),
        F.sum("RPMs").alias("RPMs"),
        F.sum("pax").alias("pax"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("margin").alias("margin"),
    )
    return g.select(
        "*",
        guarded_ratio("revenue", "ASMs").alias("rasm"),
        guarded_ratio("total_cost", "ASMs").alias("casm"),
        guarded_ratio("RPMs", "ASMs").alias("load_factor"),
    )


def quarterly_route_economics(econ: DataFrame) -> DataFrame:
    """Quarterly economics per route and fleet."""
    cols = ["ASMs", "RPMs", "revenue", "fuel_cost", "labor_cost", "maint_cost", "station_cost", "total_cost", "margin"]
    g = (
        econ.withColumn("year", month_year("month"))
        .withColumn("quarter", month_quarter("month"))
        .groupBy("year", "quarter", "origin", "dest", "fleet_type")
        .agg(*[F.sum(c).alias(c) for c in cols])
    )
    return g.select(
        "*", guarded_ratio("revenue", "ASMs").alias("rasm"), guarded_ratio("total_cost", "ASMs").alias("casm")
    )


def fleet_economics(econ: DataFrame) -> DataFrame:
    """Monthly economics per fleet type."""
    cols = ["departures", "block_hours", "ASMs", "revenue", "fuel_cost", "total_cost", "margin"]
    g = econ.groupBy("month", "fleet_type").agg(
        *[F.sum(c).alias(c) for c in cols], F.countDistinct("origin", "dest").alias("markets")
    )
    return g.select(
        "month",
        "fleet_type",
        *cols,
        guarded_ratio("revenue", "ASMs").alias("rasm"),
        guarded_ratio("total_cost", "ASMs").alias("casm"),
        "markets",
    )


def station_economics(econ: DataFrame) -> DataFrame:
    """Monthly activity, station cost and margin of flights departing each airport."""
    cols = ["departures", "pax", "station_cost", "revenue", "total_cost", "margin"]
    g = econ.groupBy("month", "origin").agg(
        *[F.sum(c).alias(c) for c in cols], F.countDistinct("dest").alias("destinations")
    )
    return g.select(
        "month",
        "origin",
        *cols,
        "destinations",
        guarded_ratio("station_cost", "departures").alias("station_cost_per_departure"),
    )


def directional_pairs(econ: DataFrame) -> DataFrame:
    """Both directions of each airport pair flown both ways in a month."""
    m = econ.groupBy(*MARKET_KEYS).agg(F.sum("pax").alias("pax"), F.sum("margin").alias("margin"))
    ab = m.where(F.col("origin") < F.col("dest")).select(
        "month",
        F.col("origin").alias("airport_a"),
        F.col("dest").alias("airport_b"),
        F.col("pax").alias("pax_ab"),
        F.col("margin").alias("margin_ab"),
    )
    ba = m.where(F.col("origin") > F.col("dest")).select(
        "month",
        F.col("dest").alias("airport_a"),
        F.col("origin").alias("airport_b"),
        F.col("pax").alias("pax_ba"),
        F.col("margin").alias("margin_ba"),
    )
    j = ab.join(ba, ["month", "airport_a", "airport_b"], "inner")
    total = F.col("pax_ab") + F.col("pax_ba")
    return j.select(
        "month",
        "airport_a",
        "airport_b",
        "pax_ab",
        "pax_ba",
        "margin_ab",
        "margin_ba",
        F.when(total != 0, (F.col("pax_ab") - F.col("pax_ba")) / total).alias("imbalance"),
    )


def unprofitable_streaks(econ: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar months in which a directed market lost money."""
    m = econ.groupBy("origin", "dest", "month").agg(F.sum("margin").alias("margin"))
    losing = m.where(F.col("margin") < 0).withColumn("idx", month_index("month"))
    runs = consecutive_runs(losing, ["origin", "dest"], "idx")
    g = runs.groupBy("origin", "dest", "run_id").agg(
        F.min("idx").alias("lo"),
        F.max("idx").alias("hi"),
        F.count(F.lit(1)).alias("months"),
        F.sum("margin").alias("total_margin"),
    )
    return g.where(F.col("months") >= min_length).select(
        "origin",
        "dest",
        index_to_month("lo").alias("start_month"),
        index_to_month("hi").alias("end_month"),
        "months",
        "total_margin",
    )



def margin_bridge(econ: DataFrame) -> DataFrame:
    """Month-over-month bridge of network margin: how revenue and each cost bucket moved it.

    One row per month with a calendar month just before it in the economics:
    revenue_change minus the four cost changes equals margin_change (to the
    cent: changes are rounded half-even to cents, as a difference of two large
    monthly totals carries no meaning below that). The
    previous month is a join of the monthly totals (one row per month) on the
    month index, so a gap month gives no bridge row.
    """
    cols = ["revenue", "fuel_cost", "labor_cost", "maint_cost", "station_cost", "margin"]
    m = econ.groupBy("month").agg(*[F.sum(c).alias(c) for c in cols]).withColumn("idx", month_index("month"))
    prev = m.select((F.col("idx") + 1).alias("idx"), *[F.col(c).alias(f"prev_{c}") for c in cols])
    j = m.join(F.broadcast(prev), "idx", "inner")
    return j.select(
        "month",
        F.col("prev_margin").alias("prev_margin"),
        F.bround(F.col("revenue") - F.col("prev_revenue"), 2).alias("revenue_change"),
        *[F.bround(F.col(c) - F.col(f"prev_{c}"), 2).alias(f"{c}_change") for c in cols[1:5]],
        F.col("margin").alias("margin"),
        F.bround(F.col("margin") - F.col("prev_margin"), 2).alias("margin_change"),
    )


def route_margin_volatility(econ: DataFrame) -> DataFrame:
    """How much each directed market's monthly margin swings.

    Market margin per month sums its fleets; per market: months flown, mean
    and sample standard deviation of monthly margin (null with one month),
    worst and best month margins, and the share of flown months that lost money.
    """
    m = econ.groupBy("origin", "dest", "month").agg(F.sum("margin").alias("margin"))
    g = m.where(F.col("margin").isNotNull()).groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("margin").alias("mean_margin"),
        F.stddev_samp("margin").alias("margin_stddev"),
        F.min("margin").alias("worst_margin"),
        F.max("margin").alias("best_margin"),
        (F.count(F.when(F.col("margin") < 0, 1)) / F.count(F.lit(1))).alias("loss_share"),
    )
    return g


_E = f"WITH {ECONOMICS_SQL_CTES}"
_ORDER_DESC = "margin DESC NULLS LAST, origin, dest, fleet_type"
_ORDER_ASC = "margin ASC NULLS LAST, origin, dest, fleet_type"

# Reference SQL (DuckDB) for the 20 highest-margin rows of 2023-07, carrier WN.
TOP_ROUTES_SQL = f"{_E} SELECT * FROM econ WHERE month = '2023-07' ORDER BY {_ORDER_DESC} LIMIT 20"

# Reference SQL for the 20 lowest-margin rows of 2023-07.
BOTTOM_ROUTES_SQL = f"{_E} SELECT * FROM econ WHERE month = '2023-07' ORDER BY {_ORDER_ASC} LIMIT 20"

# Reference SQL for the 20 highest-margin rows of every month.
TOP_ROUTES_BY_MONTH_SQL = f"""{_E},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY {_ORDER_DESC}) AS INTEGER) AS rank FROM econ)
SELECT month, rank, origin, dest, fleet_type, ASMs, revenue, total_cost, margin FROM r WHERE rank <= 20
"""

_STAGE_LEN = f"""sl AS (
  SELECT econ.*,
         CASE WHEN SUM(pax) OVER (PARTITION BY month, origin, dest) > 0
              THEN SUM(RPMs) OVER (PARTITION BY month, origin, dest) / SUM(pax) OVER (PARTITION BY month, origin, dest)
         END AS stage_length
  FROM econ
),
slb AS (SELECT *, {STAGE_BIN_SQL_CASE.format(x='stage_length')} AS stage_bin FROM sl)"""

_BIN_AGG = """
  SUM(ASMs) AS asm_sum,
  SUM(rasm * ASMs) FILTER (WHERE ASMs > 0 AND rasm IS NOT NULL AND isfinite(rasm)) AS wr,
  SUM(ASMs) FILTER (WHERE ASMs > 0 AND rasm IS NOT NULL AND isfinite(rasm)) AS wr_w,
  SUM(casm * ASMs) FILTER (WHERE ASMs > 0 AND casm IS NOT NULL AND isfinite(casm)) AS wc,
  SUM(ASMs) FILTER (WHERE ASMs > 0 AND casm IS NOT NULL AND isfinite(casm)) AS wc_w,
  COUNT(*) AS routes"""

_BINS = "(VALUES ('<250'), ('250-500'), ('500-750'), ('750-1000'), ('1000-1500'), ('1500-2000'), ('2000-3000'), ('3000-5000')) b(stage_bin)"

_BIN_OUT = """COALESCE(a.asm_sum, 0.0) / 1e6 AS asm_m,
  CASE WHEN a.wr_w > 0 THEN a.wr / a.wr_w END AS rasm,
  CASE WHEN a.wc_w > 0 THEN a.wc / a.wc_w END AS casm,
  CAST(COALESCE(a.routes, 0) AS BIGINT) AS routes"""

# Reference SQL for the stage-length curve of 2023-07.
STAGE_CURVE_SQL = f"""{_E}, {_STAGE_LEN},
a AS (SELECT stage_bin, {_BIN_AGG} FROM slb WHERE month = '2023-07' AND stage_bin IS NOT NULL GROUP BY stage_bin)
SELECT b.stage_bin, {_BIN_OUT} FROM {_BINS} LEFT JOIN a ON a.stage_bin = b.stage_bin
"""

# Reference SQL for the stage-length curve of every month.
STAGE_CURVE_BY_MONTH_SQL = f"""{_E}, {_STAGE_LEN},
a AS (SELECT month, stage_bin, {_BIN_AGG} FROM slb WHERE stage_bin IS NOT NULL GROUP BY month, stage_bin),
g AS (SELECT m.month, b.stage_bin FROM (SELECT DISTINCT month FROM econ) m, {_BINS})
SELECT g.month, g.stage_bin, {_BIN_OUT} FROM g LEFT JOIN a ON a.month = g.month AND a.stage_bin = g.stage_bin
"""

# Reference SQL for the stage length and band of every row.
ROUTE_STAGE_BINS_SQL = f"""{_E}, {_STAGE_LEN}
SELECT month, origin, dest, fleet_type, stage_length, stage_bin, ASMs, rasm, casm, margin FROM slb
"""

# Reference SQL for route rows and plain mean unit revenue and cost per month.
NETWORK_SUMMARY_SQL = f"""{_E}
SELECT month, COUNT(*) AS routes, round_even(AVG(rasm), 3) AS avg_rasm, round_even(AVG(casm), 3) AS avg_casm
FROM econ GROUP BY month
"""

# Reference SQL for the network profit and loss per month.
MONTHLY_NETWORK_PNL_SQL = f"""{_E},
g AS (SELECT month, SUM(ASMs) AS ASMs, SUM(RPMs) AS RPMs, SUM(revenue) AS revenue, SUM(fuel_cost) AS fuel_cost,
             SUM(labor_cost) AS labor_cost, SUM(maint_cost) AS maint_cost, SUM(station_cost) AS station_cost,
             SUM(total_cost) AS total_cost, SUM(margin) AS margin FROM econ GROUP BY month)
SELECT *, CASE WHEN ASMs > 0 THEN RPMs / ASMs END AS load_factor,
          CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm,
          CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm
FROM g
"""

# Reference SQL for each cost bucket's share of the month's allocated cost.
COST_MIX_BY_MONTH_SQL = f"""{_E},
g AS (SELECT month, SUM(fuel_cost) AS fuel, SUM(labor_cost) AS labor, SUM(maint_cost) AS maintenance,
             SUM(station_cost) AS station, SUM(total_cost) AS t, SUM(ASMs) AS a FROM econ GROUP BY month),
l AS (
  SELECT month, 'fuel' AS bucket, fuel AS cost, t, a FROM g UNION ALL
  SELECT month, 'labor', labor, t, a FROM g UNION ALL
  SELECT month, 'maintenance', maintenance, t, a FROM g UNION ALL
  SELECT month, 'station', station, t, a FROM g
)
SELECT month, bucket, cost, CASE WHEN t > 0 THEN cost / t END AS share,
       CASE WHEN a > 0 THEN cost / a END AS cost_per_ASM FROM l
"""

_PREV = """(CAST(substr(p.month, 1, 4) AS INTEGER) * 12 + CAST(substr(p.month, 6, 2) AS INTEGER))
         = (CAST(substr(e.month, 1, 4) AS INTEGER) * 12 + CAST(substr(e.month, 6, 2) AS INTEGER)) - 1"""

# Reference SQL for month-over-month margin and RASM changes per route and fleet.
ROUTE_MARGIN_TREND_SQL = f"""{_E}
SELECT e.month, e.origin, e.dest, e.fleet_type, e.margin, p.margin AS prev_margin,
       e.margin - p.margin AS margin_change, e.rasm, p.rasm AS prev_rasm, e.rasm - p.rasm AS rasm_change
FROM econ e LEFT JOIN econ p ON p.origin = e.origin AND p.dest = e.dest AND p.fleet_type = e.fleet_type AND {_PREV}
"""

# Reference SQL for yearly economics per directed market.
ROUTE_YEAR_SUMMARY_SQL = f"""{_E},
g AS (SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, origin, dest, COUNT(DISTINCT month) AS months_flown,
             CAST(SUM(departures) AS BIGINT) AS departures, SUM(ASMs) AS ASMs, SUM(RPMs) AS RPMs,
             CAST(SUM(pax) AS BIGINT) AS pax,
             SUM(revenue) AS revenue, SUM(total_cost) AS total_cost, SUM(margin) AS margin
      FROM econ GROUP BY ALL)
SELECT *, CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm, CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm,
          CASE WHEN ASMs > 0 THEN RPMs / ASMs END AS load_factor FROM g
"""

# Reference SQL for quarterly economics per route and fleet.
QUARTERLY_ROUTE_ECONOMICS_SQL = f"""{_E},
g AS (SELECT CAST(substr(month, 1, 4) AS INTEGER) AS year, (CAST(substr(month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS quarter,
             origin, dest, fleet_type, SUM(ASMs) AS ASMs, SUM(RPMs) AS RPMs, SUM(revenue) AS revenue,
             SUM(fuel_cost) AS fuel_cost, SUM(labor_cost) AS labor_cost, SUM(maint_cost) AS maint_cost,
             SUM(station_cost) AS station_cost, SUM(total_cost) AS total_cost, SUM(margin) AS margin
      FROM econ GROUP BY ALL)
SELECT *, CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm, CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm FROM g
"""

# Reference SQL for monthly economics per fleet type.
FLEET_ECONOMICS_SQL = f"""{_E},
g AS (SELECT month, fleet_type, CAST(SUM(departures) AS BIGINT) AS departures, SUM(block_hours) AS block_hours, SUM(ASMs) AS ASMs,
             SUM(revenue) AS revenue, SUM(fuel_cost) AS fuel_cost, SUM(total_cost) AS total_cost, SUM(margin) AS margin,
             COUNT(DISTINCT (origin, dest)) AS markets
      FROM econ GROUP BY ALL)
SELECT month, fleet_type, departures, block_hours, ASMs, revenue, fuel_cost, total_cost, margin,
       CASE WHEN ASMs > 0 THEN revenue / ASMs END AS rasm, CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm, markets
FROM g
"""

# Reference SQL for monthly activity and station cost per departure airport.
STATION_ECONOMICS_SQL = f"""{_E},
g AS (SELECT month, origin, CAST(SUM(departures) AS BIGINT) AS departures, CAST(SUM(pax) AS BIGINT) AS pax, SUM(station_cost) AS station_cost,
             SUM(revenue) AS revenue, SUM(total_cost) AS total_cost, SUM(margin) AS margin,
             COUNT(DISTINCT dest) AS destinations
      FROM econ GROUP BY ALL)
SELECT *, CASE WHEN departures > 0 THEN station_cost / departures END AS station_cost_per_departure FROM g
"""

# Reference SQL for both directions of airport pairs flown both ways.
DIRECTIONAL_PAIRS_SQL = f"""{_E},
m AS (SELECT month, origin, dest, CAST(SUM(pax) AS BIGINT) AS pax, SUM(margin) AS margin FROM econ GROUP BY ALL)
SELECT a.month, a.origin AS airport_a, a.dest AS airport_b, a.pax AS pax_ab, b.pax AS pax_ba,
       a.margin AS margin_ab, b.margin AS margin_ba,
       CASE WHEN a.pax + b.pax <> 0 THEN (a.pax - b.pax) / (a.pax + b.pax) END AS imbalance
FROM m a JOIN m b ON a.month = b.month AND a.origin = b.dest AND a.dest = b.origin
WHERE a.origin < a.dest
"""

# Reference SQL for runs of three or more consecutive losing months per market.
UNPROFITABLE_STREAKS_SQL = f"""{_E},
m AS (SELECT origin, dest, month, SUM(margin) AS margin,
             CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS idx
      FROM econ GROUP BY origin, dest, month),
l AS (SELECT *, idx - row_number() OVER (PARTITION BY origin, dest ORDER BY idx) AS run FROM m WHERE margin < 0),
g AS (SELECT origin, dest, MIN(idx) AS lo, MAX(idx) AS hi, COUNT(*) AS months, SUM(margin) AS total_margin
      FROM l GROUP BY origin, dest, run)
SELECT origin, dest, printf('%04d-%02d', lo // 12, lo % 12 + 1) AS start_month,
       printf('%04d-%02d', hi // 12, hi % 12 + 1) AS end_month, months, total_margin
FROM g WHERE months >= 3
"""

# Reference SQL for the month-over-month network margin bridge.
MARGIN_BRIDGE_SQL = f"""{_E},
m AS (SELECT month, SUM(revenue) AS revenue, SUM(fuel_cost) AS fuel_cost, SUM(labor_cost) AS labor_cost,
             SUM(maint_cost) AS maint_cost, SUM(station_cost) AS station_cost, SUM(margin) AS margin,
             CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS idx
      FROM econ GROUP BY month)
SELECT c.month, p.margin AS prev_margin, round_even(c.revenue - p.revenue, 2) AS revenue_change,
       round_even(c.fuel_cost - p.fuel_cost, 2) AS fuel_cost_change,
       round_even(c.labor_cost - p.labor_cost, 2) AS labor_cost_change,
       round_even(c.maint_cost - p.maint_cost, 2) AS maint_cost_change,
       round_even(c.station_cost - p.station_cost, 2) AS station_cost_change,
       c.margin, round_even(c.margin - p.margin, 2) AS margin_change
FROM m c JOIN m p ON p.idx = c.idx - 1
"""

# Reference SQL for the spread of each market's monthly margin.
ROUTE_MARGIN_VOLATILITY_SQL = f"""{_E},
m AS (SELECT origin, dest, month, SUM(margin) AS margin FROM econ GROUP BY ALL)
SELECT origin, dest, COUNT(*) AS months, AVG(margin) AS mean_margin, stddev_samp(margin) AS margin_stddev,
       MIN(margin) AS worst_margin, MAX(margin) AS best_margin,
       COUNT(*) FILTER (WHERE margin < 0) / COUNT(*) AS loss_share
FROM m WHERE margin IS NOT NULL GROUP BY origin, dest
"""
