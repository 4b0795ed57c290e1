"""How far route rankings depend on the weights that costs are allocated by."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.rules import DEFAULT_RULES, POOL_COLUMNS, AllocationRules
from skyledger.operators.allocation import allocate
from skyledger.operators.ranking import margin_order, top_k_per_group
from skyledger.plans.economics import ECONOMICS_SQL_CTES, priced_segments
from skyledger.plans.segments import SEGMENT_KEYS, fuel_driver
from skyledger.session import cut_lineage

#: The two drivers that share each pool, and the weights tried for the first of them, in tenths.
TUNED = {
    "labor": ("block_hours", "departures", range(5, 10)),
    "maintenance": ("block_hours", "departures", range(6, 11)),
    "station": ("departures", "pax", range(3, 8)),
}


def ranking_robustness(
    segments: DataFrame, financials: DataFrame, fares: DataFrame, k: int = 20, rules: AllocationRules = DEFAULT_RULES
) -> DataFrame:
    """Rows among a month's ``k`` best or worst margins under any set of weights, and under what share of the sets.

    ``min_margin`` and ``max_margin`` are the row's extremes over all sets. Each
    pool is allocated by either driver alone once; every set's costs are a blend
    of the two. Only rows that can reach a list at all are ranked for every set: a
    row whose best margin is below the worst ones of ``k`` others never does.
    """
    ends = {f"{pool}_{driver}": (pool, driver) for pool, (*drivers, _) in TUNED.items() for driver in drivers}
    pools = financials.select("month", F.col(POOL_COLUMNS["fuel"]).alias("fuel"), *[F.col(POOL_COLUMNS[p]).alias(n) for n, (p, _) in ends.items()])
    weights = {"fuel": rules.weights["fuel"]} | {name: {driver: 1.0} for name, (_, driver) in ends.items()}
    with_driver = lambda rows: rows.withColumn("fuel_driver", fuel_driver("fleet_type", rules))
    costs = allocate(
        with_driver(priced_segments(segments, fares, rules)), pools, weights, {p: p for p in weights},
        {p: f"_{p}" for p in weights}, totals_from=with_driver(segments),
    ).fillna(0.0, [f"_{p}" for p in weights])

    sets = [F.struct(*[F.lit(w / 10).alias(p) for p, w in zip(TUNED, tried)]) for tried in product(*[t[2] for t in TUNED.values()])]

    def margin(w):
        total = F.col("_fuel")
        for pool, (first, second, _) in TUNED.items():
            total = total + w[pool] * F.col(f"_{pool}_{first}") + (1 - w[pool]) * F.col(f"_{pool}_{second}")
        return F.col("revenue") - total

    margins = F.transform(F.array(*sets), margin)
    rows = cut_lineage(costs.withColumns({"min_margin": F.array_min(margins), "max_margin": F.array_max(margins)}))
    # One row for each month that has k rows.
    kth = lambda column, best: top_k_per_group(rows, ["month"], k, margin_order(best, column)).where(F.col("rank") == k).select("month", column)
    bars = kth("min_margin", True).toDF("month", "_top").join(kth("max_margin", False).toDF("month", "_bottom"), "month")
    near = rows.join(bars, "month", "left").where("_top is null or max_margin >= _top or min_margin <= _bottom")

    extremes = ["min_margin", "max_margin"]
    each = near.select(*SEGMENT_KEYS, *extremes, F.posexplode(margins).alias("set", "margin"))
    listed = lambda best: top_k_per_group(each, ["month", "set"], k, margin_order(best)).select(*SEGMENT_KEYS, *extremes, F.lit(best).alias("best"))
    share = lambda best: F.count(F.when(F.col("best") == best, 1)) / len(sets)
    found = listed(True).union(listed(False)).groupBy(*SEGMENT_KEYS, *extremes)
    return found.agg(share(True).alias("top_share"), share(False).alias("bottom_share")).select(
        *SEGMENT_KEYS, "top_share", "bottom_share", *extremes
    )


# Reference SQL (DuckDB) for how often carrier WN's rows are among a month's twenty best or worst over 125 sets of weights.
RANKING_ROBUSTNESS_SQL = f"""WITH {ECONOMICS_SQL_CTES},
w AS (SELECT a / 10.0 AS a, b / 10.0 AS b, s / 10.0 AS s FROM range(5, 10) x(a), range(6, 11) y(b), range(3, 8) z(s)),
m AS (
  SELECT month, origin, dest, fleet_type, a, b, s,
         RPMs * yield_used - fuel_expense * s_fd - labor_expense * (a * s_bh + (1 - a) * s_dep)
           - maint_expense * (b * s_bh + (1 - b) * s_dep) - station_other * (s * s_dep + (1 - s) * s_pax) AS margin
  FROM sh, w
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month, a, b, s ORDER BY margin DESC, origin, dest, fleet_type) AS top,
         row_number() OVER (PARTITION BY month, a, b, s ORDER BY margin, origin, dest, fleet_type) AS bottom
  FROM m
)
SELECT month, origin, dest, fleet_type, COUNT(*) FILTER (WHERE top <= 20) / 125 AS top_share,
       COUNT(*) FILTER (WHERE bottom <= 20) / 125 AS bottom_share, MIN(margin) AS min_margin, MAX(margin) AS max_margin
FROM r GROUP BY ALL HAVING MIN(top) <= 20 OR MIN(bottom) <= 20
"""
