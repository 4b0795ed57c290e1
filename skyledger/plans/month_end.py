"""Publishing months: which are complete enough to publish, and how published figures moved with later extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import carrier_code, month_key
from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.plans import economics, fares, financials, segments
from skyledger.plans.clean_load import (
    CLEAN_SEGMENT_LOAD_SQL,
    DISTINCT_SEGMENTS_SQL_BODY,
    SOUND_SEGMENT_SQL,
    broken_rows,
    clean_rows,
    clean_segment_load,
)
from skyledger.plans.quality import reconciliation
from skyledger.plans.refresh import store_fact
from skyledger.session import cut_lineage
from skyledger.sources.sinks import table_path
from skyledger.sources.tables import Extracts


def month_close(
    extracts: Extracts, store: str, carrier: str = "WN", tolerance: float = 0.02, rules: AllocationRules = DEFAULT_RULES
) -> DataFrame:
    """Decide for each month of the traffic whether its route economics can be published, and store those that can.

    A month is published if fuel and expenses are reported for it, the allocated
    costs match the pools within ``tolerance``, and no larger share of its rows
    is broken. Economics come from sound rows alone, equal ones counted once.
    What is stored for a month held back stays as it was. Broken rows are stored
    with the rules they break in the carrier's ``loads/segments_set_aside``.

    Returns each month's rows, the three tests, the decision, and the margin if
    published.
    """
    own = extracts.t100.where(carrier_code("carrier") == carrier.strip().upper())
    activity = clean_segment_load(own, table_path(store, "loads", carrier)).drop("carrier")
    month = month_key("year", "month").alias("month")
    rows = clean_rows(own).select(month, F.lit(0).alias("broken")).union(broken_rows(own).select(month, F.lit(1)))
    rows = rows.where("month is not null").groupBy("month").agg(F.count("*").alias("rows"), F.sum("broken").alias("set_aside"))

    fuel, opex = financials.monthly_fuel(extracts.p12a, carrier), financials.monthly_opex(extracts.p52, carrier)
    pools = cut_lineage(financials.fact_financials(fuel, opex, activity))
    complete = fuel.select("month").intersect(opex.select("month")).withColumn("complete", F.lit(True))
    # A quarter's fares are spread over all its months, also those without pools.
    prices = fares.fact_fares(extracts.db1b, activity, carrier)
    costed = activity.join(pools.select("month"), "month", "left_semi")
    econ = cut_lineage(economics.route_economics(costed, pools, prices, rules))
    ties = reconciliation(econ, pools, tolerance).groupBy("month").agg(F.every("ok").alias("ties"))
    margins = econ.groupBy("month").agg(F.sum("margin").alias("margin"))

    yes = lambda c: F.coalesce(c, F.lit(False))
    published = F.col("sources_complete") & F.col("reconciled") & (F.col("set_aside") / F.col("rows") <= tolerance)
    decided = rows.join(complete, "month", "left").join(ties, "month", "left").join(margins, "month", "left")
    decided = decided.select("month", "rows", "set_aside", yes("complete").alias("sources_complete"), yes("ties").alias("reconciled"), "margin")
    decided = decided.withColumn("published", published)
    report = cut_lineage(decided.select(*decided.columns[:5], "published", F.when(F.col("published"), F.col("margin")).alias("margin")))
    store_fact(econ.join(report.where("published").select("month"), "month", "left_semi"), store, "fact_route_economics", carrier)
    return report


def month_restatement_history(extracts: Extracts, carrier: str = "WN", rules: AllocationRules = DEFAULT_RULES) -> DataFrame:
    """Each flight month's traffic, revenue and margin as they stood at the end of every month of publication.

    ``as_of`` takes every month (UTC) in which traffic rows of the carrier were
    published; economics then rest on the rows published by its end, and on the
    other extracts as a whole. Rows without a time of publication always count.
    ``pax_share`` compares passengers with those known at the last ``as_of``.

    All times are computed in one plan: rows are summed by month of publication
    first, and only these sums are added up for each later ``as_of``.
    """
    code = carrier.strip().upper()
    day = F.date_from_unix_date(F.floor(F.unix_micros("extracted_at") / 86_400_000_000).cast("int"))
    published = F.date_format(day, "yyyy-MM")
    own = extracts.t100.where(carrier_code("carrier") == code)
    # One value for each calendar month.
    times = sorted(r[0] for r in own.select(published).distinct().collect() if r[0])
    every = F.lit(times).cast("array<string>")

    keys = ["as_of", *segments.SEGMENT_KEYS]
    parts = segments.segment_sums(segments.conform_segments(own, {"published": published}), ["published", *segments.SEGMENT_KEYS])
    later = F.filter(every, lambda t: F.col("published").isNull() | (t >= F.col("published")))
    known = parts.withColumn("as_of", F.explode(later)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in segments.SUM_COLUMNS])
    activity = cut_lineage(segments.segment_measures(known, keys))

    at_all_times = lambda df: df.withColumn("as_of", F.explode(every))
    fuel, opex = financials.monthly_fuel(extracts.p12a, carrier), financials.monthly_opex(extracts.p52, carrier)
    pools = at_all_times(financials.fact_financials(fuel, opex, activity))
    sold = fares.fare_rollup(extracts.db1b, carrier).withColumnsRenamed({"pax": "p", "rev": "r"})
    prices = fares.fares_with_traffic(at_all_times(sold), activity, ["as_of"])
    econ = economics.route_economics(activity, pools, prices, rules, keys=["as_of"])

    sums = [F.sum(c).cast("double").alias(c) for c in ("pax", "revenue", "margin")]
    months = econ.groupBy("as_of", "month").agg(F.count("*").alias("routes"), *sums)
    # A month's partition holds one row for each as_of.
    last = F.max(F.when(F.col("as_of") == F.lit(times[-1] if times else None), F.col("pax"))).over(Window.partitionBy("month"))
    return months.withColumn("pax_share", F.when(last > 0, F.col("pax") / last))


# Reference SQL (DuckDB) for which months of carrier WN can be published.
MONTH_CLOSE_SQL = f"""WITH {economics.ECONOMICS_SQL_CTES.replace(
    segments.FACT_SEGMENTS_SQL_BODY, f"SELECT * EXCLUDE (carrier) FROM ({CLEAN_SEGMENT_LOAD_SQL}) WHERE carrier = 'WN'"
)},
r AS (
  SELECT printf('%04d-%02d', year, month) AS month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE NOT COALESCE({SOUND_SEGMENT_SQL}, FALSE)) AS set_aside
  FROM ({DISTINCT_SEGMENTS_SQL_BODY})
  WHERE upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) = 'WN' AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
),
a AS (
  SELECT month, SUM(margin) AS margin, SUM(fuel_cost) AS f, SUM(labor_cost) AS l, SUM(maint_cost) AS m, SUM(station_cost) AS s
  FROM econ GROUP BY month
),
t AS (
  SELECT month, margin, abs(f - fuel_expense) <= 0.02 * abs(fuel_expense) AND abs(l - labor_expense) <= 0.02 * abs(labor_expense)
         AND abs(m - maint_expense) <= 0.02 * abs(maint_expense) AND abs(s - station_other) <= 0.02 * abs(station_other) AS ties
  FROM a JOIN fin USING (month)
),
d AS (
  SELECT month, rows, set_aside, month IN (SELECT month FROM fuel) AND month IN (SELECT month FROM opex) AS sources_complete,
         COALESCE(ties, FALSE) AS reconciled, margin
  FROM r LEFT JOIN t USING (month)
)
SELECT * EXCLUDE (margin), sources_complete AND reconciled AND set_aside / rows <= 0.02 AS published,
       CASE WHEN sources_complete AND reconciled AND set_aside / rows <= 0.02 THEN margin END AS margin
FROM d
"""
