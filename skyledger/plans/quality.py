"""Data-quality checks, raw-extract audits and reconciliation of allocated costs.

Each rule is a boolean column and every rule is counted in one aggregate pass,
then turned into one row per rule, so a check costs a single scan.
"""

from __future__ import annotations

import warnings
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import (
    carrier_code,
    guarded_ratio,
    month_key,
    strip_ws,
)
from skyledger.functions.rules import COST_COLUMNS, POOL_COLUMNS
from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.plans.economics import ECONOMICS_SQL_CTES
from skyledger.plans.segments import FACT_SEGMENTS_SQL_BODY, SEGMENT_COLUMNS, SEGMENT_KEYS, fuel_driver


class QualityCheckFailed(Exception):
    """Raised by :func:`enforce_quality_checks` when a rule has violations."""


def _rule_report(df: DataFrame, failing: dict[str, Column], group: list[str] | None = None) -> DataFrame:
    """Rows checked and rows failing each rule, one row per (group, rule)."""
    group = group or []
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(cond, 1)).alias(f"_f_{i}") for i, cond in enumerate(failing.values())
    ]
    g = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.col(f"_f_{i}").alias("failing"))
                for i, name in enumerate(failing)
            ]
        )
    ).alias("r")
    return g.select(*group, "rows", stack).select(*group, "r.rule", "rows", F.col("r.failing").alias("failing"))


def quality_checks(segments: DataFrame) -> DataFrame:
    """Capacity and departure rules over every segment row.

    A row fails a rule when the rule is false or a value it needs is null; an
    empty table passes.
    """
    rules = {
        "rpms_within_asms": ~F.coalesce(F.col("ASMs") >= F.col("RPMs"), F.lit(False)),
        "departures_non_negative": ~F.coalesce(F.col("departures") >= 0, F.lit(False)),
    }
    r = _rule_report(segments, rules)
    return r.select(
        "rule", "rows", F.col("failing").alias("violations"), (F.col("failing") == 0).alias("passed")
    )


def enforce_quality_checks(report: DataFrame, strict: bool = True) -> None:
    """Raise, or only warn unless ``strict``, naming the rules that the (two-row) report shows as violated."""
    bad = [r["rule"] for r in report.where(~F.col("passed")).select("rule").collect()]
    if bad:
        message = f"quality rules violated: {', '.join(sorted(bad))}"
        if strict:
            raise QualityCheckFailed(message)
        warnings.warn(message, stacklevel=2)


def segment_rules() -> dict[str, Column]:
    """What makes a raw T-100 row unusable: each rule's name and whether a row breaks it."""
    any_null = lambda *cols: reduce(or_, [F.col(c).isNull() for c in cols])
    return {
        "null_key": any_null("year", "month", "carrier", "origin", "dest", "aircraft_type"),
        "negative_departures": F.coalesce(F.col("departures_performed") < 0, F.lit(False)),
        "passengers_over_seats": F.coalesce(F.col("passengers") > F.col("seats"), F.lit(False)),
        "bad_distance": F.col("distance").isNull() | ~(F.col("distance") > 0),
        "null_measure": any_null("departures_performed", "seats", "passengers", "ramp_to_ramp"),
    }


def raw_segment_validation(t100: DataFrame) -> DataFrame:
    """Raw T-100 rows breaking each basic rule, over all carriers and repeated rows."""
    return _rule_report(t100, segment_rules()).select("rule", "rows", F.col("failing").alias("failing_rows"))


def duplicate_extract_rows(t100: DataFrame, rows_per_task: int = 750_000) -> DataFrame:
    """Per extract file: rows, distinct rows and extra copies (nothing is removed).

    Copies are counted by grouping on every column. Whole rows take many times
    their stored size in memory, so they are first dealt to tasks of about
    ``rows_per_task`` rows, equal ones together, and only counted there.
    """
    tasks = 1 + t100.count() // rows_per_task
    copies = t100.repartition(tasks, *t100.columns).groupBy(*t100.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = copies.groupBy("source_file").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return g.select(
        "source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies")
    )


def carrier_code_audit(t100: DataFrame) -> DataFrame:
    """Each raw carrier spelling, its normalised code and row count."""
    g = t100.groupBy(F.col("carrier").alias("carrier_raw")).agg(F.count(F.lit(1)).alias("rows"))
    code = carrier_code("carrier_raw")
    return g.select(
        "carrier_raw",
        code.alias("carrier_code"),
        "rows",
        F.coalesce(F.col("carrier_raw") == code, F.lit(False)).alias("is_clean"),
    )


def late_row_audit(t100: DataFrame, cutoff_days: int = 120) -> DataFrame:
    """Per flight month: rows, rows published more than ``cutoff_days`` after the month began, their pax share."""
    rows = t100.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    start_day = F.unix_date(F.try_to_date(F.format_string("%04d-%02d-01", "year", "month"), "yyyy-MM-dd"))
    limit_micros = (start_day + F.lit(int(cutoff_days))).cast("bigint") * F.lit(86_400_000_000)
    late = F.unix_micros("extracted_at") > limit_micros
    g = rows.groupBy(month_key("year", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.sum(F.when(late, F.col("passengers"))).alias("_late_pax"),
        F.sum("passengers").alias("_pax"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    share = F.when(F.col("_pax") != 0, F.coalesce(F.col("_late_pax"), F.lit(0.0)) / F.col("_pax"))
    return g.select("month", "rows", "late_rows", share.alias("late_pax_share"), "last_extracted_at")


FARE_RULES = ("bad_passengers", "missing_fare", "zero_fare", "bad_code", "missing_carrier")


def fare_rule_columns(db1b: DataFrame) -> dict[str, Column]:
    p, f, rc = F.col("passengers"), F.col("market_fare"), F.col("reporting_carrier")
    code_ok = F.col("origin").rlike(r"^[A-Z]{3}\z") & F.col("dest").rlike(r"^[A-Z]{3}\z")
    return {
        "bad_passengers": p.isNull() | F.isnan(p) | ~(p > 0),
        "missing_fare": f.isNull() | F.isnan(f),
        "zero_fare": F.coalesce(f == 0, F.lit(False)),
        "bad_code": ~F.coalesce(code_ok, F.lit(False)),
        "missing_carrier": rc.isNull() | (strip_ws(rc) == ""),
    }


def fare_sample_validation(db1b: DataFrame) -> DataFrame:
    """Ticket-sample rows breaking each rule, per quarter; every rule appears for every quarter."""
    r = _rule_report(db1b, fare_rule_columns(db1b), ["year", "quarter"])
    return r.select("year", "quarter", "rule", "rows", F.col("failing").alias("failing_rows"))


def fare_sample_failures(db1b: DataFrame) -> DataFrame:
    """Ticket-sample rows that break at least one rule, with the rules they break."""
    rules = fare_rule_columns(db1b)
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]), lambda x: x.isNotNull()
    )
    return db1b.withColumn("rules", broken).where(F.size("rules") > 0)


def _bucket_totals(econ: DataFrame) -> DataFrame:
    return econ.groupBy("month").agg(*[F.sum(COST_COLUMNS[b]).alias(b) for b in COST_COLUMNS])


def reconciliation(econ: DataFrame, financials: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Allocated cost against the reported pool per month and bucket, with relative drift."""
    allocated = _bucket_totals(econ).unpivot("month", list(COST_COLUMNS), "bucket", "allocated")
    pools = financials.select("month", *[F.col(POOL_COLUMNS[b]).alias(b) for b in POOL_COLUMNS]).unpivot(
        "month", list(POOL_COLUMNS), "bucket", "pool"
    )
    j = allocated.join(pools, ["month", "bucket"], "left")
    drift = F.when(F.col("pool") != 0, (F.col("allocated") - F.col("pool")) / F.col("pool"))
    ok = F.when(F.col("pool") == 0, F.col("allocated") == 0).otherwise(F.abs(drift) <= tolerance)
    return j.select("month", "bucket", "allocated", "pool", drift.alias("drift"), F.coalesce(ok, F.lit(False)).alias("ok"))


def residual_spread(econ: DataFrame, financials: DataFrame) -> DataFrame:
    """Scale each bucket's costs so that a month's costs add up to its pool.

    Where a bucket's allocated sum is not positive its costs are left as they are.
    Monthly sums and pools have one row per month and are broadcast back.
    """
    sums = _bucket_totals(econ).select("month", *[F.col(b).alias(f"_s_{b}") for b in COST_COLUMNS])
    pools = financials.select("month", *[F.col(POOL_COLUMNS[b]).alias(f"_p_{b}") for b in POOL_COLUMNS])
    j = econ.join(F.broadcast(sums), "month", "left").join(F.broadcast(pools), "month", "left")
    for b, c in COST_COLUMNS.items():
        s, p = F.col(f"_s_{b}"), F.col(f"_p_{b}")
        j = j.withColumn(c, F.when(s > 0, F.col(c) * p / s).otherwise(F.col(c)))
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in list(COST_COLUMNS.values())[1:]),
                F.coalesce(F.col(COST_COLUMNS["fuel"]), F.lit(0.0)))
    j = (
        j.withColumn("total_cost", total)
        .withColumn("casm", guarded_ratio("total_cost", "ASMs"))
        .withColumn("margin", F.col("revenue") - F.col("total_cost"))
        .withColumn("margin_per_ASM", guarded_ratio("margin", "ASMs"))
    )
    return j.select(*econ.columns)


def gallon_calibration(econ: DataFrame, financials: DataFrame, rules: AllocationRules = DEFAULT_RULES) -> DataFrame:
    """Each month's reported gallons spread over its routes by the fuel driver."""
    rows = econ.select(*SEGMENT_KEYS, "block_hours").withColumn("_fd", fuel_driver("fleet_type", rules))
    totals = rows.groupBy("month").agg(F.sum("_fd").alias("_fd_total"))
    gal = financials.select("month", "fuel_gallons")
    j = rows.join(F.broadcast(totals), "month", "left").join(F.broadcast(gal), "month", "left")
    share = F.when(F.col("_fd_total") > 0, F.col("_fd") / F.col("_fd_total")).otherwise(F.lit(0.0))
    j = j.withColumn("fuel_share", share).withColumn("gallons", F.col("fuel_share") * F.col("fuel_gallons"))
    return j.select(
        *SEGMENT_KEYS, "fuel_share", "gallons", guarded_ratio("gallons", "block_hours").alias("gallons_per_block_hour")
    )


def weighted_allocation(segments: DataFrame, financials: DataFrame, rules: AllocationRules = DEFAULT_RULES) -> DataFrame:
    """Costs of every pool for every segment row under any weighted blend of driver shares."""
    from skyledger.operators.allocation import allocate

    rows = segments.select(*SEGMENT_COLUMNS).withColumn("fuel_driver", fuel_driver("fleet_type", rules))
    cost_cols = {p: f"_cost_{p}" for p in rules.weights}
    out = allocate(rows, financials, rules.weights, POOL_COLUMNS, cost_cols, period=["month"])
    return out.unpivot(SEGMENT_KEYS, list(cost_cols.values()), "pool", "cost").select(
        *SEGMENT_KEYS, F.regexp_replace("pool", "^_cost_", "").alias("pool"), "cost"
    )


_E = f"WITH {ECONOMICS_SQL_CTES}"

# Reference SQL (DuckDB) for the capacity and departure rules over WN's segment rows.
QUALITY_CHECKS_SQL = f"""WITH seg AS ({FACT_SEGMENTS_SQL_BODY}),
c AS (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE NOT COALESCE(ASMs >= RPMs, false)) AS v1,
             COUNT(*) FILTER (WHERE NOT COALESCE(departures >= 0, false)) AS v2 FROM seg)
SELECT 'rpms_within_asms' AS rule, n AS rows, v1 AS violations, v1 = 0 AS passed FROM c
UNION ALL
SELECT 'departures_non_negative', n, v2, v2 = 0 FROM c
"""

# Reference SQL for basic rule failures over all raw T-100 rows.
RAW_SEGMENT_VALIDATION_SQL = """WITH c AS (
  SELECT COUNT(*) AS n,
    COUNT(*) FILTER (WHERE year IS NULL OR month IS NULL OR carrier IS NULL OR origin IS NULL OR dest IS NULL
                     OR aircraft_type IS NULL) AS f1,
    COUNT(*) FILTER (WHERE departures_performed < 0) AS f2,
    COUNT(*) FILTER (WHERE passengers > seats) AS f3,
    COUNT(*) FILTER (WHERE distance IS NULL OR NOT (distance > 0)) AS f4,
    COUNT(*) FILTER (WHERE departures_performed IS NULL OR seats IS NULL OR passengers IS NULL
                     OR ramp_to_ramp IS NULL) AS f5
  FROM t100_segments)
SELECT 'null_key' AS rule, n AS rows, f1 AS failing_rows FROM c UNION ALL
SELECT 'negative_departures', n, f2 FROM c UNION ALL
SELECT 'passengers_over_seats', n, f3 FROM c UNION ALL
SELECT 'bad_distance', n, f4 FROM c UNION ALL
SELECT 'null_measure', n, f5 FROM c
"""

# Reference SQL for exact repeats per extract file.
DUPLICATE_EXTRACT_ROWS_SQL = """
SELECT source_file, COUNT(*) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t100_segments d
                                         WHERE d.source_file = t.source_file)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM t100_segments d
                                         WHERE d.source_file = t.source_file)) AS extra_copies
FROM t100_segments t GROUP BY source_file
"""

# Reference SQL for raw carrier spellings and their normalised codes.
CARRIER_CODE_AUDIT_SQL = """
SELECT carrier AS carrier_raw, upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) AS carrier_code,
       COUNT(*) AS rows,
       COALESCE(carrier = upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')), false) AS is_clean
FROM t100_segments GROUP BY carrier
"""

# Reference SQL for late restatements per flight month (cutoff 120 days).
LATE_ROW_AUDIT_SQL = """
WITH r AS (
  SELECT printf('%04d-%02d', year, month) AS month, passengers, extracted_at,
         epoch_us(extracted_at) > (CAST(make_date(year, month, 1) - DATE '1970-01-01' AS BIGINT) + 120) * 86400000000 AS late
  FROM t100_segments WHERE year IS NOT NULL AND month IS NOT NULL
)
SELECT month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       CASE WHEN SUM(passengers) <> 0 THEN COALESCE(SUM(passengers) FILTER (WHERE late), 0.0) / SUM(passengers) END
         AS late_pax_share,
       MAX(extracted_at) AS last_extracted_at
FROM r GROUP BY month
"""

# Reference SQL for ticket-sample rule failures per quarter.
FARE_SAMPLE_VALIDATION_SQL = """
WITH c AS (
  SELECT year, quarter, COUNT(*) AS n,
    COUNT(*) FILTER (WHERE passengers IS NULL OR isnan(passengers) OR NOT (passengers > 0)) AS f1,
    COUNT(*) FILTER (WHERE market_fare IS NULL OR isnan(market_fare)) AS f2,
    COUNT(*) FILTER (WHERE market_fare = 0) AS f3,
    COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(origin, '[A-Z]{3}') AND regexp_full_match(dest, '[A-Z]{3}'), false)) AS f4,
    COUNT(*) FILTER (WHERE reporting_carrier IS NULL OR regexp_replace(reporting_carrier, '^\\s+|\\s+$', '', 'g') = '') AS f5
  FROM db1b_markets GROUP BY year, quarter)
SELECT year, quarter, 'bad_passengers' AS rule, n AS rows, f1 AS failing_rows FROM c UNION ALL
SELECT year, quarter, 'missing_fare', n, f2 FROM c UNION ALL
SELECT year, quarter, 'zero_fare', n, f3 FROM c UNION ALL
SELECT year, quarter, 'bad_code', n, f4 FROM c UNION ALL
SELECT year, quarter, 'missing_carrier', n, f5 FROM c
"""

_BUCKETS = f"""bt AS (SELECT month, SUM(fuel_cost) AS fuel, SUM(labor_cost) AS labor, SUM(maint_cost) AS maintenance,
                    SUM(station_cost) AS station FROM econ GROUP BY month),
bl AS (
  SELECT bt.month, 'fuel' AS bucket, fuel AS allocated, fin.fuel_expense AS pool FROM bt JOIN fin USING (month) UNION ALL
  SELECT bt.month, 'labor', labor, fin.labor_expense FROM bt JOIN fin USING (month) UNION ALL
  SELECT bt.month, 'maintenance', maintenance, fin.maint_expense FROM bt JOIN fin USING (month) UNION ALL
  SELECT bt.month, 'station', station, fin.station_other FROM bt JOIN fin USING (month)
)"""

# Reference SQL for allocated cost against the reported pool (tolerance 0.02).
RECONCILIATION_SQL = f"""{_E}, {_BUCKETS}
SELECT month, bucket, allocated, pool, CASE WHEN pool <> 0 THEN (allocated - pool) / pool END AS drift,
       COALESCE(CASE WHEN pool = 0 THEN allocated = 0 ELSE abs((allocated - pool) / pool) <= 0.02 END, false) AS ok
FROM bl
"""

# Reference SQL for costs rescaled so each month's bucket ties to its pool.
RESIDUAL_SPREAD_SQL = f"""{_E},
bt AS (SELECT month, SUM(fuel_cost) AS sf, SUM(labor_cost) AS sl, SUM(maint_cost) AS sm, SUM(station_cost) AS ss
       FROM econ GROUP BY month),
r AS (
  SELECT e.month, e.origin, e.dest, e.fleet_type, e.departures, e.block_hours, e.ASMs, e.RPMs, e.pax, e.revenue, e.rasm,
         CASE WHEN sf > 0 THEN e.fuel_cost * fin.fuel_expense / sf ELSE e.fuel_cost END AS fuel_cost,
         CASE WHEN sl > 0 THEN e.labor_cost * fin.labor_expense / sl ELSE e.labor_cost END AS labor_cost,
         CASE WHEN sm > 0 THEN e.maint_cost * fin.maint_expense / sm ELSE e.maint_cost END AS maint_cost,
         CASE WHEN ss > 0 THEN e.station_cost * fin.station_other / ss ELSE e.station_cost END AS station_cost
  FROM econ e JOIN bt USING (month) JOIN fin USING (month)
),
t AS (SELECT *, fuel_cost + labor_cost + maint_cost + station_cost AS total_cost FROM r)
SELECT month, origin, dest, fleet_type, departures, block_hours, ASMs, RPMs, pax, revenue, rasm,
       fuel_cost, labor_cost, maint_cost, station_cost, total_cost,
       CASE WHEN ASMs > 0 THEN total_cost / ASMs END AS casm, revenue - total_cost AS margin,
       CASE WHEN ASMs > 0 THEN (revenue - total_cost) / ASMs END AS margin_per_ASM
FROM t
"""

# Reference SQL for reported gallons spread over routes by the fuel driver.
GALLON_CALIBRATION_SQL = f"""{_E},
g AS (SELECT eb.month, eb.origin, eb.dest, eb.fleet_type, eb.block_hours,
             CASE WHEN tot.t_fd > 0 THEN eb.fuel_driver / tot.t_fd ELSE 0.0 END AS fuel_share, fin.fuel_gallons
      FROM eb JOIN tot USING (month) JOIN fin USING (month))
SELECT month, origin, dest, fleet_type, fuel_share, fuel_share * fuel_gallons AS gallons,
       CASE WHEN block_hours > 0 THEN fuel_share * fuel_gallons / block_hours END AS gallons_per_block_hour
FROM g
"""

# Reference SQL for the default-weight allocation as one row per segment row and pool.
WEIGHTED_ALLOCATION_SQL = f"""{_E}
SELECT month, origin, dest, fleet_type, 'fuel' AS pool, fuel_cost AS cost FROM econ UNION ALL
SELECT month, origin, dest, fleet_type, 'labor', labor_cost FROM econ UNION ALL
SELECT month, origin, dest, fleet_type, 'maintenance', maint_cost FROM econ UNION ALL
SELECT month, origin, dest, fleet_type, 'station', station_cost FROM econ
"""
