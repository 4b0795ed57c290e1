"""Approximate summaries of the ticket sample: fare quantiles, distinct counts, heavy markets.

Quantiles and distinct counts use Spark's mergeable sketches (``percentile_approx``
and HyperLogLog++ in ``approx_count_distinct``), which combine partial states
map-side, so one very large carrier or market never needs its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import airport_code, carrier_code, number_or_zero


def _keys(db1b: DataFrame) -> DataFrame:
    return db1b.select(
        "*",
        carrier_code(F.col("reporting_carrier")).alias("_carrier"),
        F.upper(airport_code("origin")).alias("_o"),
        F.upper(airport_code("dest")).alias("_d"),
    )


def fare_percentiles(db1b: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fares per carrier, quarter and market.

    Rows count once each (not weighted by passengers); only positive fares
    count. ``accuracy`` bounds the rank error to 1/accuracy of the group size.
    """
    f = F.col("market_fare")
    rows = _keys(db1b).where(F.col("_carrier").isNotNull() & f.isNotNull() & ~F.isnan(f) & (f > 0))
    g = rows.groupBy(
        F.col("_carrier").alias("carrier"), "year", "quarter", F.col("_o").alias("origin"), F.col("_d").alias("dest")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("market_fare", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "carrier", "year", "quarter", "origin", "dest", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_market_counts(db1b: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct markets and itineraries per carrier and quarter."""
    rows = _keys(db1b).where(F.col("_carrier").isNotNull())
    return rows.groupBy(F.col("_carrier").alias("carrier"), "year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.concat_ws("|", "_o", "_d"), rsd).alias("markets"),
        F.approx_count_distinct("itin_id", rsd).alias("itineraries"),
    )


def heavy_hitter_markets(db1b: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Markets carrying at least ``min_share`` of a quarter's sampled passengers.

    Market sums are combined map-side before the shuffle (one partial row per
    market per task), which is exact and cheaper than a sketch at these key
    counts; the quarter total is a second small aggregate joined on quarter.
    """
    rows = _keys(db1b).select("year", "quarter", "_o", "_d", number_or_zero(F.col("passengers")).alias("p"))
    markets = rows.groupBy("year", "quarter", F.col("_o").alias("origin"), F.col("_d").alias("dest")).agg(
        F.sum("p").alias("pax")
    )
    totals = markets.groupBy("year", "quarter").agg(F.sum("pax").alias("_total"))
    j = markets.join(F.broadcast(totals), ["year", "quarter"], "inner")
    return j.where((F.col("_total") > 0) & (F.col("pax") >= F.lit(min_share) * F.col("_total"))).select(
        "year", "quarter", "origin", "dest", "pax"
    )


# Reference SQL (DuckDB) for markets with at least 1% of a quarter's sampled passengers.
HEAVY_HITTER_MARKETS_SQL = """
WITH r AS (SELECT year, quarter, upper(substr(origin, 1, 3)) AS origin, upper(substr(dest, 1, 3)) AS dest,
                  CASE WHEN passengers IS NULL OR isnan(passengers) THEN 0.0 ELSE passengers END AS p
           FROM db1b_markets),
m AS (SELECT year, quarter, origin, dest, SUM(p) AS pax FROM r GROUP BY ALL),
t AS (SELECT year, quarter, SUM(pax) AS total FROM m GROUP BY ALL)
SELECT m.year, m.quarter, m.origin, m.dest, m.pax FROM m JOIN t USING (year, quarter)
WHERE t.total > 0 AND m.pax >= 0.01 * t.total
"""
