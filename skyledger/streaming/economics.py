"""Keep stored route economics current while T-100 rows stream in.

Segment sums are maintained as in :mod:`skyledger.streaming.rollups`. The fuel,
expense and fare extracts do not stream, so they are summed up once, when the
refresh starts. After each micro-batch the job recomputes, from the stored sums
and those of the extracts, only the quarters the batch touched: fares
for every month of those quarters (monthly shares move when any month of the
quarter changes), and pools and economics for those months. Each step is a pure
function of its inputs and replaces those months as a whole, so a replayed
batch after a restart stores the same rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.rules import DEFAULT_RULES, AllocationRules
from skyledger.plans import economics, fares, financials
from skyledger.plans.refresh import store_fact
from skyledger.session import cut_lineage
from skyledger.sources.sinks import table_path
from skyledger.sources.tables import Extracts, read_fact
from skyledger.streaming.rollups import read_segments_rollup, start_segments_rollup


def _quarter_months(months: list[str]) -> list[str]:
    out = set()
    for m in months:
        y, n = int(m[:4]), int(m[5:7])
        first = (n - 1) // 3 * 3 + 1
        out.update(f"{y:04d}-{first + i:02d}" for i in range(3))
    return sorted(out)


class ExtractSums(NamedTuple):
    """What one carrier's refresh needs of the extracts that do not stream."""

    fares: DataFrame
    fuel: DataFrame
    opex: DataFrame


def extract_sums(extracts: Extracts, carrier: str = "WN") -> ExtractSums:
    """Quarterly fare sums per market, and monthly fuel and expenses; each extract is read once."""
    return ExtractSums(
        cut_lineage(fares.fare_rollup(extracts.db1b, carrier).withColumnsRenamed({"pax": "p", "rev": "r"})),
        cut_lineage(financials.monthly_fuel(extracts.p12a, carrier)),
        cut_lineage(financials.monthly_opex(extracts.p52, carrier)),
    )


def refresh_months(
    spark: SparkSession,
    sums: ExtractSums,
    store: str,
    touched: list[str],
    carrier: str = "WN",
    rules: AllocationRules = DEFAULT_RULES,
) -> None:
    """Recompute stored fares, pools and economics for the quarters of ``touched`` months."""
    if not touched:
        return
    months = _quarter_months(touched)
    in_months = F.col("month").isin(months)
    seg = read_segments_rollup(spark, table_path(store, "segment_sums", carrier)).where(in_months)
    quarters = sorted({(int(m[:4]), (int(m[5:7]) - 1) // 3 + 1) for m in months})
    qcond = None
    for y, q in quarters:
        c = (F.col("year") == y) & (F.col("quarter") == q)
        qcond = c if qcond is None else qcond | c
    far = fares.fares_with_traffic(sums.fares.where(qcond), seg).select(*fares.FARE_COLUMNS)
    far = store_fact(far, store, "fact_fares", carrier, months)
    fin = financials.fact_financials(sums.fuel.where(in_months), sums.opex.where(in_months), seg)
    fin = store_fact(fin, store, "fact_financials", carrier, months)
    store_fact(economics.route_economics(seg, fin, far, rules), store, "fact_route_economics", carrier, months)


def start_economics_refresh(
    stream: DataFrame,
    extracts: Extracts,
    store: str,
    checkpoint: str,
    carrier: str = "WN",
    rules: AllocationRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming refresh; the stored economics live under ``store``."""
    spark = stream.sparkSession
    sums = extract_sums(extracts, carrier)

    def after(touched: list[str]) -> None:
        refresh_months(spark, sums, store, touched, carrier, rules)

    return start_segments_rollup(
        stream,
        table_path(store, "segment_sums", carrier),
        checkpoint,
        carrier,
        available_now=available_now,
        after_batch=after,
    )


def read_economics(spark: SparkSession, store: str, carrier: str = "WN") -> DataFrame:
    return read_fact(spark, table_path(store, "fact_route_economics", carrier), "fact_route_economics")
