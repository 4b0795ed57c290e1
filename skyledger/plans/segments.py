"""Flown traffic: raw T-100 rows to monthly route and fleet activity.

The rollup is split into additive sums (which a stream or a restated month can
merge) and the measures derived from them, so the batch job, the streaming job
and the all-carrier job share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    carrier_code,
    guarded_ratio,
    month_key,
    month_quarter,
    month_year,
    rate_lookup,
)
from skyledger.functions.rules import DEFAULT_RULES, AllocationRules, default_burn_rate

SEGMENT_KEYS = ["month", "origin", "dest", "fleet_type"]
MARKET_KEYS = ["month", "origin", "dest"]
SEGMENT_COLUMNS = SEGMENT_KEYS + ["departures", "block_hours", "ASMs", "RPMs", "pax"]

# Additive per-group sums from which the segment measures are derived.
SUM_COLUMNS = ["dep_sum", "ramp_sum", "seats_sum", "pax_sum", "dist_sum", "dist_n"]


def conform_segments(t100: DataFrame, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Raw rows with a normalised carrier, a month key and a text fleet type.

    Rows missing year, month, origin, dest or aircraft type cannot be placed and
    are dropped; every service class and every repeated row is kept. ``keep``
    adds columns of the raw rows under names of their own.
    """
    return t100.select(
        carrier_code("carrier").alias("carrier"),
        month_key("year", "month").alias("month"),
        F.col("origin"),
        F.col("dest"),
        F.col("aircraft_type").cast("string").alias("fleet_type"),
        "departures_performed",
        "ramp_to_ramp",
        "seats",
        "passengers",
        "distance",
        *[column.alias(name) for name, column in (keep or {}).items()],
    ).where(
        F.col("month").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("dest").isNotNull()
        & F.col("fleet_type").isNotNull()
    )


def carrier_rows(t100: DataFrame, carrier: str = "WN") -> DataFrame:
    """Conformed rows of one carrier (a null carrier never matches)."""
    return conform_segments(t100).where(F.col("carrier") == F.lit(carrier.strip().upper()))


def segment_sums(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Additive sums per group; nulls skipped, so a group of only nulls sums to 0."""
    keys = keys or SEGMENT_KEYS
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum("departures_performed"), F.lit(0.0)).alias("dep_sum"),
        F.coalesce(F.sum("ramp_to_ramp"), F.lit(0.0)).alias("ramp_sum"),
        F.coalesce(F.sum("seats"), F.lit(0.0)).alias("seats_sum"),
        F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("pax_sum"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("dist_sum"),
        F.count("distance").alias("dist_n"),
    )


def segment_measures(sums: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Segment measures from the additive sums; groups without capacity are dropped.

    Distance is the plain mean of the group's non-null distances (0 if none),
    so ASMs and RPMs are summed seats and passengers times that mean.
    """
    keys = keys or SEGMENT_KEYS
    mean_distance = F.when(F.col("dist_n") > 0, F.col("dist_sum") / F.col("dist_n")).otherwise(F.lit(0.0))
    return sums.select(
        *keys,
        F.col("dep_sum").cast("bigint").alias("departures"),
        (F.col("ramp_sum") / 60.0).alias("block_hours"),
        (F.col("seats_sum") * mean_distance).alias("ASMs"),
        (F.col("pax_sum") * mean_distance).alias("RPMs"),
        F.col("pax_sum").cast("bigint").alias("pax"),
    ).where(F.col("ASMs") > 0)


def fact_segments(t100: DataFrame, carrier: str = "WN") -> DataFrame:
    """One carrier's monthly activity per directed market and aircraft type."""
    return segment_measures(segment_sums(carrier_rows(t100, carrier)))


def fact_segments_all_carriers(t100: DataFrame) -> DataFrame:
    """The same rollup for every normalised carrier at once (null carriers dropped)."""
    keys = ["carrier"] + SEGMENT_KEYS
    rows = conform_segments(t100).where(F.col("carrier").isNotNull())
    return segment_measures(segment_sums(rows, keys), keys)


def segment_rollup(t100: DataFrame, carrier: str = "WN") -> DataFrame:
    """The additive sums behind one carrier's segment facts, before capacity-less groups are dropped."""
    return segment_sums(carrier_rows(t100, carrier))


def distinct_periods(segments: DataFrame) -> DataFrame:
    """The months flown, with their year, one row each."""
    return segments.select("month").distinct().select("month", month_year("month").alias("year"))


def market_traffic(segments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Monthly traffic per directed market with fleets collapsed."""
    keys = keys or MARKET_KEYS
    return segments.groupBy(*keys).agg(
        F.sum("ASMs").alias("ASMs"),
        F.sum("RPMs").alias("RPMs"),
        F.sum("pax").alias("pax"),
        F.sum("departures").alias("departures"),
        F.count(F.lit(1)).alias("fleets"),
    )


def quarter_share(segments: DataFrame) -> DataFrame:
    """Each month's share of its market's quarterly passengers.

    The quarter total is a window over (year, quarter, market), whose
    partition holds at most three monthly rows.
    """
    monthly = (
        segments.groupBy(*MARKET_KEYS)
        .agg(F.sum("pax").alias("month_pax"))
        .withColumn("year", month_year("month"))
        .withColumn("quarter", month_quarter("month"))
    )
    quarter_pax = F.sum("month_pax").over(Window.partitionBy("year", "quarter", "origin", "dest"))
    return monthly.select(
        "month",
        "origin",
        "dest",
        "year",
        "quarter",
        "month_pax",
        quarter_pax.alias("quarter_pax"),
        guarded_ratio(F.col("month_pax"), quarter_pax).alias("share"),
    )


def fuel_driver(fleet_type: str | Column = "fleet_type", rules: AllocationRules = DEFAULT_RULES) -> Column:
    """Block hours times the fleet's burn rate (unknown fleets get the lowest rate)."""
    rate = rate_lookup(fleet_type, rules.burn_rates, default_burn_rate(rules.burn_rates))
    return F.col("block_hours") * rate


def driver_totals(segments: DataFrame, rules: AllocationRules = DEFAULT_RULES, keys: list[str] | None = None) -> DataFrame:
    """Monthly totals of each allocation driver."""
    keys = keys or ["month"]
    return segments.groupBy(*keys).agg(
        F.sum(fuel_driver("fleet_type", rules)).alias("fuel_driver"),
        F.sum("block_hours").alias("block_hours"),
        F.sum("departures").alias("departures"),
        F.sum("pax").alias("pax"),
    )


def fleet_utilization(segments: DataFrame) -> DataFrame:
    """Monthly utilisation and load per fleet type."""
    g = segments.groupBy("month", "fleet_type").agg(
        F.sum("departures").alias("departures"),
        F.sum("block_hours").alias("block_hours"),
        F.sum("ASMs").alias("ASMs"),
        F.sum("RPMs").alias("RPMs"),
        F.sum("pax").alias("pax"),
    )
    return g.select(
        "*",
        guarded_ratio("block_hours", "departures").alias("hours_per_departure"),
        guarded_ratio("RPMs", "ASMs").alias("load_factor"),
        guarded_ratio("RPMs", "pax").alias("stage_length"),
    )


def route_entry_exit(segments: DataFrame) -> DataFrame:
    """First and last month each directed market was flown, and whether it entered or exited.

    The network's first and last months come from a one-row aggregate used as
    a scalar subquery, so no market has to meet every other in one task.
    """
    span = segments.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    per_market = segments.groupBy("origin", "dest").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.countDistinct("month").alias("months_flown"),
    )
    return per_market.select(
        "*",
        (F.col("first_month") > span.select("lo").scalar()).alias("entered"),
        (F.col("last_month") < span.select("hi").scalar()).alias("exited"),
    )


# Reference SQL (DuckDB) for the monthly route and fleet rollup of carrier WN.
FACT_SEGMENTS_SQL_BODY = """
  SELECT month, origin, dest, fleet_type,
         CAST(trunc(dep_sum) AS BIGINT) AS departures,
         ramp_sum / 60.0 AS block_hours,
         seats_sum * d AS ASMs,
         pax_sum * d AS RPMs,
         CAST(trunc(pax_sum) AS BIGINT) AS pax
  FROM (
    SELECT month, origin, dest, fleet_type,
           COALESCE(SUM(departures_performed), 0.0) AS dep_sum,
           COALESCE(SUM(ramp_to_ramp), 0.0) AS ramp_sum,
           COALESCE(SUM(seats), 0.0) AS seats_sum,
           COALESCE(SUM(passengers), 0.0) AS pax_sum,
           CASE WHEN COUNT(distance) > 0 THEN SUM(distance) / COUNT(distance) ELSE 0.0 END AS d
    FROM (
      SELECT printf('%04d-%02d', year, month) AS month, origin, dest,
             CAST(aircraft_type AS VARCHAR) AS fleet_type,
             departures_performed, ramp_to_ramp, seats, passengers, distance
      FROM t100_segments
      WHERE upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) = 'WN'
        AND year IS NOT NULL AND month IS NOT NULL AND origin IS NOT NULL
        AND dest IS NOT NULL AND aircraft_type IS NOT NULL
    ) r
    GROUP BY month, origin, dest, fleet_type
  ) g
  WHERE seats_sum * d > 0
"""

FACT_SEGMENTS_SQL = FACT_SEGMENTS_SQL_BODY

# Reference SQL for monthly traffic per directed market, fleets collapsed.
MARKET_TRAFFIC_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY})
SELECT month, origin, dest, SUM(ASMs) AS ASMs, SUM(RPMs) AS RPMs,
       CAST(SUM(pax) AS BIGINT) AS pax, CAST(SUM(departures) AS BIGINT) AS departures, COUNT(*) AS fleets
FROM seg GROUP BY month, origin, dest
"""

# Reference SQL for each month's share of its market's quarterly passengers.
QUARTER_SHARE_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
m AS (
  SELECT month, origin, dest, CAST(SUM(pax) AS BIGINT) AS month_pax,
         CAST(substr(month, 1, 4) AS INTEGER) AS year,
         (CAST(substr(month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS quarter
  FROM seg GROUP BY month, origin, dest
)
SELECT month, origin, dest, year, quarter, month_pax,
       CAST(SUM(month_pax) OVER (PARTITION BY year, quarter, origin, dest) AS BIGINT) AS quarter_pax,
       CASE WHEN SUM(month_pax) OVER (PARTITION BY year, quarter, origin, dest) > 0
            THEN month_pax / SUM(month_pax) OVER (PARTITION BY year, quarter, origin, dest) END AS share
FROM m
"""

# Reference SQL for the monthly totals of each allocation driver.
DRIVER_TOTALS_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY})
SELECT month,
       SUM(block_hours * CASE fleet_type WHEN 'B737-700' THEN 800.0 WHEN 'B737-800' THEN 880.0
                                         WHEN 'B737-8' THEN 890.0 ELSE 800.0 END) AS fuel_driver,
       SUM(block_hours) AS block_hours, CAST(SUM(departures) AS BIGINT) AS departures,
       CAST(SUM(pax) AS BIGINT) AS pax
FROM seg GROUP BY month
"""

# Reference SQL for monthly utilisation per fleet type.
FLEET_UTILIZATION_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
g AS (
  SELECT month, fleet_type, CAST(SUM(departures) AS BIGINT) AS departures, SUM(block_hours) AS block_hours,
         SUM(ASMs) AS ASMs, SUM(RPMs) AS RPMs, CAST(SUM(pax) AS BIGINT) AS pax
  FROM seg GROUP BY month, fleet_type
)
SELECT *, CASE WHEN departures > 0 THEN block_hours / departures END AS hours_per_departure,
          CASE WHEN ASMs > 0 THEN RPMs / ASMs END AS load_factor,
          CASE WHEN pax > 0 THEN RPMs / pax END AS stage_length
FROM g
"""

# Reference SQL for when each directed market was first and last flown.
ROUTE_ENTRY_EXIT_SQL = f"""
WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
g AS (
  SELECT origin, dest, MIN(month) AS first_month, MAX(month) AS last_month,
         COUNT(DISTINCT month) AS months_flown
  FROM seg GROUP BY origin, dest
)
SELECT g.*, first_month > (SELECT MIN(month) FROM seg) AS entered,
            last_month < (SELECT MAX(month) FROM seg) AS exited
FROM g
"""

# Reference SQL for the multi-carrier rollup.
FACT_SEGMENTS_ALL_CARRIERS_SQL = """
SELECT carrier, month, origin, dest, fleet_type,
       CAST(trunc(dep_sum) AS BIGINT) AS departures, ramp_sum / 60.0 AS block_hours,
       seats_sum * d AS ASMs, pax_sum * d AS RPMs, CAST(trunc(pax_sum) AS BIGINT) AS pax
FROM (
  SELECT carrier, month, origin, dest, fleet_type,
         COALESCE(SUM(departures_performed), 0.0) AS dep_sum,
         COALESCE(SUM(ramp_to_ramp), 0.0) AS ramp_sum,
         COALESCE(SUM(seats), 0.0) AS seats_sum,
         COALESCE(SUM(passengers), 0.0) AS pax_sum,
         CASE WHEN COUNT(distance) > 0 THEN SUM(distance) / COUNT(distance) ELSE 0.0 END AS d
  FROM (
    SELECT upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) AS carrier,
           printf('%04d-%02d', year, month) AS month, origin, dest,
           CAST(aircraft_type AS VARCHAR) AS fleet_type,
           departures_performed, ramp_to_ramp, seats, passengers, distance
    FROM t100_segments
    WHERE carrier IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND origin IS NOT NULL
      AND dest IS NOT NULL AND aircraft_type IS NOT NULL
  ) r
  GROUP BY carrier, month, origin, dest, fleet_type
) g
WHERE seats_sum * d > 0
"""

# Reference SQL for the additive segment sums of carrier WN.
SEGMENT_ROLLUP_SQL = """
SELECT month, origin, dest, fleet_type,
       COALESCE(SUM(departures_performed), 0.0) AS dep_sum, COALESCE(SUM(ramp_to_ramp), 0.0) AS ramp_sum,
       COALESCE(SUM(seats), 0.0) AS seats_sum, COALESCE(SUM(passengers), 0.0) AS pax_sum,
       COALESCE(SUM(distance), 0.0) AS dist_sum, COUNT(distance) AS dist_n
FROM (
  SELECT printf('%04d-%02d', year, month) AS month, origin, dest, CAST(aircraft_type AS VARCHAR) AS fleet_type,
         departures_performed, ramp_to_ramp, seats, passengers, distance
  FROM t100_segments
  WHERE upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) = 'WN'
    AND year IS NOT NULL AND month IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND aircraft_type IS NOT NULL
) r
GROUP BY month, origin, dest, fleet_type
"""

# Reference SQL for the months flown by carrier WN.
DISTINCT_PERIODS_SQL = f"""WITH seg AS ({FACT_SEGMENTS_SQL_BODY})
SELECT DISTINCT month, CAST(substr(month, 1, 4) AS INTEGER) AS year FROM seg
"""
