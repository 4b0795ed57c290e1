"""Batch refresh jobs that store the fact tables, the economics and the memo reports.

Each step reads the previous step's stored table rather than recomputing it,
which both cuts lineage (a lost executor recomputes from stored files, not
from the raw extracts) and makes the run restartable: every step is a pure
function of its inputs and replaces what it stored before, so running a step
again after a stop gives the same stored rows, never a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.plans import economics, fares, financials, reports, segments
from skyledger.session import cut_lineage
from skyledger.sources.sinks import table_path, write_partitioned, write_report, write_table
from skyledger.sources.tables import FACT_SCHEMAS, Extracts


def end_to_end_refresh(
    spark: SparkSession,
    root: str,
    store: str,
    carrier: str = "WN",
    month: str = "2023-07",
    rules: AllocationRules = DEFAULT_RULES,
) -> DataFrame:
    """Raw extracts to stored facts, route economics and the memo reports of ``month``.

    Replaces the carrier's stored tables as a whole, so months that left the
    extracts leave the store. Returns the stored route economics.
    """
    ext = Extracts.load(spark, root)
    seg = store_fact(segments.fact_segments(ext.t100, carrier), store, "fact_segments", carrier, "all")
    fuel = financials.monthly_fuel(ext.p12a, carrier)
    opex = financials.monthly_opex(ext.p52, carrier)
    fin = store_fact(financials.fact_financials(fuel, opex, seg), store, "fact_financials", carrier, "all")
    far = store_fact(fares.fact_fares(ext.db1b, seg, carrier), store, "fact_fares", carrier, "all")
    econ = store_fact(economics.route_economics(seg, fin, far, rules), store, "fact_route_economics", carrier, "all")
    write_memo_reports(econ, store, month, carrier)
    return econ


def store_fact(df: DataFrame, store: str, name: str, carrier: str, replace: str | Sequence[str] = ()) -> DataFrame:
    """Store the months of a carrier's fact table that ``df`` has, and return them as stored.

    Other months stay, but for those that ``replace`` names (``"all"``: every one).
    """
    rows = df.select(*FACT_SCHEMAS[name].names).hint("rebalance", "month")
    return write_partitioned(rows, table_path(store, name, carrier), replace=replace)


def write_memo_reports(econ: DataFrame, store: str, month: str, carrier: str = "WN") -> None:
    """Top 20, bottom 20 and the stage curve of one month, each a small CSV report."""
    store_report(reports.top_routes(econ, month), store, f"top20_routes/{month}", carrier)
    store_report(reports.bottom_routes(econ, month), store, f"bottom20_routes/{month}", carrier)
    store_report(reports.stage_curve(econ, month), store, f"stage_curve/{month}", carrier)


def store_report(report: DataFrame, store: str, name: str, carrier: str) -> DataFrame:
    """Write a small report as CSV, and return its rows without computing them again."""
    report = cut_lineage(report)
    write_report(report, table_path(store, f"reports/{name}", carrier))
    return report


def _quarter_months(month: str) -> list[str]:
    y, m = int(month[:4]), int(month[5:7])
    first = (m - 1) // 3 * 3 + 1
    return [f"{y:04d}-{first + i:02d}" for i in range(3)]


def restated_month_refresh(
    spark: SparkSession,
    root: str,
    store: str,
    month: str,
    carrier: str = "WN",
    rules: AllocationRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the stored facts touched by a restated month from all current raw rows.

    Segments, pools and economics are rewritten for ``month``; fares for every
    month of its quarter, whose monthly shares depend on all three months.
    Filters on the raw year and month columns reach the Parquet scans. Returns
    the stored economics of ``month``.
    """
    ext = Extracts.load(spark, root).quarter_of(month)
    seg_q = cut_lineage(segments.fact_segments(ext.t100, carrier))
    seg = store_fact(seg_q.where(F.col("month") == month), store, "fact_segments", carrier, [month])
    fuel = financials.monthly_fuel(ext.p12a, carrier)
    opex = financials.monthly_opex(ext.p52, carrier)
    fin = store_fact(financials.fact_financials(fuel, opex, seg), store, "fact_financials", carrier, [month])
    far = store_fact(fares.fact_fares(ext.db1b, seg_q, carrier), store, "fact_fares", carrier, _quarter_months(month))
    econ = economics.allocate_month(seg, fin, far, month, rules)
    return store_fact(econ, store, "fact_route_economics", carrier, [month])


def allocate_month_and_store(
    spark: SparkSession,
    root: str,
    store: str,
    month: str = "2023-07",
    carrier: str = "WN",
    rules: AllocationRules = DEFAULT_RULES,
) -> DataFrame:
    """Allocate one month from the raw extracts and replace only that month's stored economics."""
    ext = Extracts.load(spark, root).quarter_of(month)
    seg_q = cut_lineage(segments.fact_segments(ext.t100, carrier))
    fuel = financials.monthly_fuel(ext.p12a, carrier)
    opex = financials.monthly_opex(ext.p52, carrier)
    fin = financials.fact_financials(fuel, opex, seg_q)
    far = fares.fact_fares(ext.db1b, seg_q, carrier)
    econ = economics.allocate_month(seg_q, fin, far, month, rules)
    return store_fact(econ, store, "fact_route_economics", carrier, [month])


def write_fuel_shock(shocked: DataFrame, store: str, carrier: str = "WN") -> None:
    """Store shocked pools as their own table; the baseline pools are never rewritten."""
    write_partitioned(shocked, table_path(store, "fact_financials_shocked", carrier), replace="all")


def write_side_table(df: DataFrame, store: str, name: str) -> None:
    write_table(df, table_path(store, name))

