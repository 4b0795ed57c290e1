"""Fares: quarterly DB1B ticket samples to monthly yield per directed market.

Samples are summed per carrier, quarter and market before the quarter is
spread over its months. The monthly share is constant within such a group, so
this gives the same totals as spreading each ticket row, while the shuffle
carries one row per market-quarter instead of one per sampled ticket.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    airport_code,
    carrier_code,
    confidence_band,
    guarded_ratio,
    month_quarter,
    month_year,
    number_or_zero,
    quarter_months,
    stage_bin,
)
from skyledger.functions.rules import CONFIDENCE_LABELS, FALLBACK_MONTH_SHARE, FALLBACK_YIELD
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY, MARKET_KEYS
from skyledger.sources.conform import (
    DB1B_AVERAGE_FARE,
    DB1B_CARRIER,
    DB1B_MARKET_FARE,
    DB1B_PASSENGERS,
    find_field,
    require_field,
)

FARE_COLUMNS = ["month", "origin", "dest", "yield_est", "avg_fare", "pax", "coverage", "confidence"]


def fare_rows(db1b: DataFrame, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Ticket-sample rows with resolved fields: carrier, year, quarter, market, pax ``p``, revenue ``r``.

    ``keep`` adds columns of the raw rows under names of their own.

    Revenue is the market fare column when present (a row total, not scaled
    by passengers), else average fare times passengers, else 0.
    """
    ccol = require_field(db1b, DB1B_CARRIER, "carrier")
    pcol = require_field(db1b, DB1B_PASSENGERS, "passengers")
    total = find_field(db1b.columns, DB1B_MARKET_FARE)
    average = find_field(db1b.columns, DB1B_AVERAGE_FARE)
    types = dict(db1b.dtypes)
    number = lambda name: number_or_zero(F.col(f"`{name}`"), text=types[name] == "string")
    p = number(pcol)
    if total is not None:
        r = number(total)
    elif average is not None:
        r = number(average) * p
    else:
        r = F.lit(0.0)
    return db1b.select(
        carrier_code(F.col(ccol).cast("string")).alias("carrier"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        airport_code("origin").alias("origin"),
        airport_code("dest").alias("dest"),
        p.alias("p"),
        r.alias("r"),
        *[column.alias(name) for name, column in (keep or {}).items()],
    )


def market_shares(segments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per month and market: flown RPMs, flown pax and the month's share of the quarter's pax.

    The quarter total is a window over (year, quarter, market); such a
    partition holds at most three monthly rows, so it never grows with data.
    """
    keys = keys or []
    monthly = segments.groupBy(*keys, *MARKET_KEYS).agg(
        F.sum("RPMs").alias("RPMs"), F.sum("pax").alias("seg_pax")
    )
    w = Window.partitionBy(*keys, month_year("month"), month_quarter("month"), "origin", "dest")
    quarter_pax = F.sum("seg_pax").over(w)
    return monthly.select(
        *keys, *MARKET_KEYS, "RPMs", "seg_pax", guarded_ratio(F.col("seg_pax"), quarter_pax).alias("share")
    )


def fares_with_traffic(rows: DataFrame, segments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Monthly fare table plus the flown RPMs and pax it was measured against.

    Sample rows without a year or quarter cannot be placed in a month and are
    left out; a quarter outside 1-4 fails the job.
    """
    keys = keys or []
    placed = rows.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    quarterly = placed.groupBy(*keys, "year", "quarter", "origin", "dest").agg(
        F.sum("p").alias("p"), F.sum("r").alias("r")
    )
    monthly = quarterly.select(
        *keys, F.explode(quarter_months("year", "quarter")).alias("month"), "origin", "dest", "p", "r"
    )
    joined = monthly.join(market_shares(segments, keys), [*keys, *MARKET_KEYS], "left")
    share = F.coalesce(F.col("share"), F.lit(FALLBACK_MONTH_SHARE))
    priced = joined.select(
        *keys,
        *MARKET_KEYS,
        (F.col("p") * share).alias("pax"),
        (F.col("r") * share).alias("rev"),
        "RPMs",
        F.coalesce(F.col("seg_pax"), F.lit(0)).alias("seg_pax"),
    )
    coverage = guarded_ratio("pax", "seg_pax", 0.0)
    return priced.select(
        *keys,
        *MARKET_KEYS,
        guarded_ratio("rev", "RPMs", FALLBACK_YIELD).alias("yield_est"),
        guarded_ratio("rev", "pax").alias("avg_fare"),
        "pax",
        coverage.alias("coverage"),
        confidence_band(coverage).alias("confidence"),
        "RPMs",
        "seg_pax",
    )


def fare_rollup(db1b: DataFrame, carrier: str = "WN") -> DataFrame:
    """One carrier's sampled passengers and revenue per year, quarter and directed market."""
    rows = fare_rows(db1b).where(F.col("carrier") == carrier.strip().upper())
    return rows.groupBy("year", "quarter", "origin", "dest").agg(F.sum("p").alias("pax"), F.sum("r").alias("rev"))


def fact_fares(db1b: DataFrame, segments: DataFrame, carrier: str = "WN") -> DataFrame:
    """Monthly yield, average fare, sampled pax and coverage per directed market of one carrier."""
    rows = fare_rows(db1b).where(F.col("carrier") == carrier.strip().upper()).drop("carrier")
    return fares_with_traffic(rows, segments).select(*FARE_COLUMNS)


def fact_fares_all_carriers(db1b: DataFrame, segments_all: DataFrame) -> DataFrame:
    """Monthly fare table of every carrier, each priced against its own traffic."""
    rows = fare_rows(db1b).where(F.col("carrier").isNotNull())
    return fares_with_traffic(rows, segments_all, ["carrier"]).select("carrier", *FARE_COLUMNS)


def fare_confidence_summary(fares: DataFrame) -> DataFrame:
    """Per month and confidence band: markets, sampled pax and markets with flights.

    Every band appears for every month: one aggregate per month holds each
    band's conditional counts and sums, and is exploded into the three bands.
    """
    aggs = []
    for i, band in enumerate(CONFIDENCE_LABELS):
        in_band = F.col("confidence") == band
        aggs += [
            F.count(F.when(in_band, 1)).alias(f"m{i}"),
            F.sum(F.when(in_band, F.col("pax"))).alias(f"p{i}"),
            F.count(F.when(in_band & (F.col("coverage") > 0), 1)).alias(f"f{i}"),
        ]
    g = fares.groupBy("month").agg(*aggs)
    bands = F.array(
        *[
            F.struct(
                F.lit(band).alias("confidence"),
                F.col(f"m{i}").alias("markets"),
                F.coalesce(F.col(f"p{i}"), F.lit(0.0)).alias("pax"),
                F.col(f"f{i}").alias("flown_markets"),
            )
            for i, band in enumerate(CONFIDENCE_LABELS)
        ]
    )
    return g.select("month", F.explode(bands).alias("b")).select("month", "b.*")


def unflown_fare_markets(fares: DataFrame, segments: DataFrame) -> DataFrame:
    """Fare markets and months that the carrier did not fly nonstop."""
    flown = segments.select(*MARKET_KEYS).distinct()
    return fares.join(flown, MARKET_KEYS, "left_anti").select("month", "origin", "dest", "pax", "avg_fare")


def fare_stage_curve(fares_traffic: DataFrame) -> DataFrame:
    """Fare yield and average fare by stage-length band per month.

    Takes the output of :func:`fares_with_traffic`, whose flown RPMs and pax
    give each market its stage length.
    """
    rows = fares_traffic.where(F.col("seg_pax") > 0).withColumn(
        "stage_bin", stage_bin(F.col("RPMs") / F.col("seg_pax"))
    ).where(F.col("stage_bin").isNotNull())
    has_fare = F.col("avg_fare").isNotNull()
    g = rows.groupBy("month", "stage_bin").agg(
        F.count(F.lit(1)).alias("markets"),
        F.sum("pax").alias("fare_pax"),
        F.sum(F.col("yield_est") * F.col("RPMs")).alias("wy"),
        F.sum("RPMs").alias("w"),
        F.sum(F.when(has_fare, F.col("avg_fare") * F.col("pax"))).alias("wf"),
        F.sum(F.when(has_fare, F.col("pax"))).alias("wp"),
    )
    return g.select(
        "month",
        "stage_bin",
        "markets",
        "fare_pax",
        F.when(F.col("w") > 0, F.col("wy") / F.col("w")).alias("mean_yield"),
        F.when(F.col("wp") > 0, F.col("wf") / F.col("wp")).alias("mean_fare"),
    )


_NUM = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"

# Reference SQL (DuckDB) for the monthly fare table of carrier WN, with the
# flown RPMs and pax each market was measured against.
FARES_TRAFFIC_SQL_BODY = f"""
  WITH fr AS (
    SELECT year, quarter, substr(origin, 1, 3) AS origin, substr(dest, 1, 3) AS dest,
           {_NUM.format(c='passengers')} AS p, {_NUM.format(c='market_fare')} AS r
    FROM db1b_markets
    WHERE upper(regexp_replace(reporting_carrier, '^\\s+|\\s+$', '', 'g')) = 'WN'
      AND year IS NOT NULL AND quarter IS NOT NULL
  ),
  q AS (SELECT year, quarter, origin, dest, SUM(p) AS p, SUM(r) AS r FROM fr GROUP BY ALL),
  mon AS (
    SELECT printf('%04d-%02d', year, quarter * 3 - 2 + i) AS month, origin, dest, p, r
    FROM q, range(3) t(i)
  ),
  mt AS (
    SELECT month, origin, dest, SUM(RPMs) AS RPMs, SUM(pax) AS seg_pax,
           CAST(substr(month, 1, 4) AS INTEGER) AS year,
           (CAST(substr(month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS quarter
    FROM seg GROUP BY month, origin, dest
  ),
  sh AS (
    SELECT month, origin, dest, RPMs, seg_pax,
           CASE WHEN SUM(seg_pax) OVER w > 0 THEN seg_pax / SUM(seg_pax) OVER w END AS share
    FROM mt WINDOW w AS (PARTITION BY year, quarter, origin, dest)
  ),
  pr AS (
    SELECT mon.month, mon.origin, mon.dest,
           mon.p * COALESCE(sh.share, 1.0 / 3.0) AS pax,
           mon.r * COALESCE(sh.share, 1.0 / 3.0) AS rev,
           sh.RPMs, COALESCE(sh.seg_pax, 0) AS seg_pax
    FROM mon LEFT JOIN sh ON mon.month = sh.month AND mon.origin = sh.origin AND mon.dest = sh.dest
  ),
  cv AS (
    SELECT *, CASE WHEN seg_pax > 0 THEN pax / seg_pax ELSE 0.0 END AS coverage FROM pr
  )
  SELECT month, origin, dest,
         CASE WHEN RPMs > 0 THEN rev / RPMs ELSE 0.125 END AS yield_est,
         CASE WHEN pax > 0 THEN rev / pax END AS avg_fare,
         pax, coverage,
         CASE WHEN coverage <= 0.25 THEN 'low' WHEN coverage <= 0.6 THEN 'medium' ELSE 'high' END AS confidence,
         RPMs, seg_pax
  FROM cv
"""

# Reference SQL for the monthly fare table of carrier WN.
FACT_FARES_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
ft AS ({FARES_TRAFFIC_SQL_BODY})
SELECT month, origin, dest, yield_est, avg_fare, pax, coverage, confidence FROM ft
"""

# Reference SQL for the per-month confidence-band summary of carrier WN's fares.
FARE_CONFIDENCE_SUMMARY_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
ft AS ({FARES_TRAFFIC_SQL_BODY}),
grid AS (SELECT m.month, b.confidence FROM (SELECT DISTINCT month FROM ft) m,
         (VALUES ('low'), ('medium'), ('high')) b(confidence)),
c AS (SELECT month, confidence, COUNT(*) AS markets, SUM(pax) AS pax,
             COUNT(*) FILTER (WHERE coverage > 0) AS flown_markets FROM ft GROUP BY ALL)
SELECT g.month, g.confidence, COALESCE(c.markets, 0) AS markets, COALESCE(c.pax, 0.0) AS pax,
       COALESCE(c.flown_markets, 0) AS flown_markets
FROM grid g LEFT JOIN c USING (month, confidence)
"""

# Reference SQL for fare markets of WN that it did not fly nonstop.
UNFLOWN_FARE_MARKETS_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
ft AS ({FARES_TRAFFIC_SQL_BODY})
SELECT month, origin, dest, pax, avg_fare FROM ft
WHERE NOT EXISTS (SELECT 1 FROM seg s WHERE s.month = ft.month AND s.origin = ft.origin AND s.dest = ft.dest)
"""

STAGE_BIN_SQL_CASE = (
    "CASE WHEN {x} > -1 AND {x} <= 250 THEN '<250' WHEN {x} > 250 AND {x} <= 500 THEN '250-500' "
    "WHEN {x} > 500 AND {x} <= 750 THEN '500-750' WHEN {x} > 750 AND {x} <= 1000 THEN '750-1000' "
    "WHEN {x} > 1000 AND {x} <= 1500 THEN '1000-1500' WHEN {x} > 1500 AND {x} <= 2000 THEN '1500-2000' "
    "WHEN {x} > 2000 AND {x} <= 3000 THEN '2000-3000' WHEN {x} > 3000 AND {x} <= 5000 THEN '3000-5000' END"
)

# Reference SQL for fare yield and fare by stage band per month (carrier WN).
FARE_STAGE_CURVE_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
ft AS ({FARES_TRAFFIC_SQL_BODY}),
b AS (SELECT *, {STAGE_BIN_SQL_CASE.format(x='(RPMs / seg_pax)')} AS stage_bin FROM ft WHERE seg_pax > 0)
SELECT month, stage_bin, COUNT(*) AS markets, SUM(pax) AS fare_pax,
       CASE WHEN SUM(RPMs) > 0 THEN SUM(yield_est * RPMs) / SUM(RPMs) END AS mean_yield,
       CASE WHEN SUM(pax) FILTER (WHERE avg_fare IS NOT NULL) > 0
            THEN SUM(avg_fare * pax) FILTER (WHERE avg_fare IS NOT NULL) / SUM(pax) FILTER (WHERE avg_fare IS NOT NULL) END AS mean_fare
FROM b WHERE stage_bin IS NOT NULL GROUP BY month, stage_bin
"""

# Reference SQL for carrier WN's quarterly fare-sample sums per market.
FARE_ROLLUP_SQL = f"""
SELECT year, quarter, substr(origin, 1, 3) AS origin, substr(dest, 1, 3) AS dest,
       SUM({_NUM.format(c='passengers')}) AS pax, SUM({_NUM.format(c='market_fare')}) AS rev
FROM db1b_markets
WHERE upper(regexp_replace(reporting_carrier, '^\\s+|\\s+$', '', 'g')) = 'WN'
GROUP BY ALL
"""
