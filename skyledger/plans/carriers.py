"""Multi-carrier views: market shares, concentration and carrier unit-cost benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.expressions import guarded_ratio, index_to_month, month_index
from skyledger.plans.economics import ECONOMICS_SQL_CTES
from skyledger.plans.segments import FACT_SEGMENTS_ALL_CARRIERS_SQL, MARKET_KEYS


def carrier_market_share(segments_all: DataFrame) -> DataFrame:
    """Each carrier's share of passengers in every directed market and month, with its rank.

    The market total is a window over (month, origin, dest), whose partition
    holds only the carriers of one market-month.
    """
    m = segments_all.groupBy("carrier", *MARKET_KEYS).agg(F.sum("pax").alias("pax"))
    w = Window.partitionBy(*MARKET_KEYS)
    ranked = Window.partitionBy(*MARKET_KEYS).orderBy(F.col("pax").desc(), F.col("carrier").asc())
    market = F.sum("pax").over(w)
    return m.select(
        *MARKET_KEYS,
        "carrier",
        "pax",
        market.alias("market_pax"),
        F.when(market != 0, F.col("pax") / market).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )


def market_concentration(shares: DataFrame) -> DataFrame:
    """Carriers, leader and Herfindahl index of each market-month with passengers."""
    g = shares.where(F.col("market_pax") > 0).groupBy(*MARKET_KEYS).agg(
        F.count(F.when(F.col("pax") > 0, 1)).alias("carriers"),
        F.min_by("carrier", "rank").alias("leader"),
        F.min_by("share", "rank").alias("leader_share"),
        (F.lit(10000.0) * F.sum(F.col("share") * F.col("share"))).alias("hhi"),
    )
    return g


def carrier_unit_benchmark(econ_all: DataFrame) -> DataFrame:
    """Carrier-month unit economics with each carrier's CASM rank within the month.

    The rank window is partitioned by month over rows already reduced to one
    per carrier and month.
    """
    cols = ["ASMs", "RPMs", "revenue", "total_cost", "margin"]
    g = econ_all.groupBy("carrier", "month").agg(*[F.sum(c).alias(c) for c in cols])
    g = g.select(
        "carrier",
        "month",
        *cols,
        guarded_ratio("RPMs", "ASMs").alias("load_factor"),
        guarded_ratio("revenue", "ASMs").alias("rasm"),
        guarded_ratio("total_cost", "ASMs").alias("casm"),
        guarded_ratio("margin", "ASMs").alias("margin_per_ASM"),
    )
    ranked = g.where(F.col("casm").isNotNull()).withColumn(
        "casm_rank", F.rank().over(Window.partitionBy("month").orderBy("casm"))
    )
    unranked = g.where(F.col("casm").isNull()).withColumn("casm_rank", F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def rival_entry_impact(segments_all: DataFrame, econ: DataFrame, carrier: str = "WN", months: int = 3) -> DataFrame:
    """A carrier's passengers, yield and margin in a market before and after other carriers began to fly it.

    One row per directed market and month in which others carry passengers there
    for the first time, if the carrier itself flew the market in the ``months``
    before and in those from then on, and the traffic data cover both periods.
    Passengers and margin are means over the months it flew there.
    ``network_pax_ratio`` compares its passengers in all markets.
    """
    code = carrier.strip().upper()
    t = month_index("month").alias("t")
    flown = segments_all.groupBy("carrier", t, "origin", "dest").agg(F.sum("pax").alias("pax")).where("pax > 0")
    first = flown.where(F.col("carrier") != code).groupBy("carrier", "origin", "dest").agg(F.min("t").alias("entry"))
    span = segments_all.agg(F.min(t).alias("first"), F.max(t).alias("last"))
    entries = first.groupBy("origin", "dest", "entry").agg(F.count("*").alias("entrants")).where(
        (F.col("entry") - months >= span.select("first").scalar()) & (F.col("entry") + months - 1 <= span.select("last").scalar())
    )

    measures = ["pax", "revenue", "RPMs", "margin"]
    own = econ.groupBy(t, "origin", "dest").agg(*[F.sum(c).alias(c) for c in measures]).where("pax > 0")
    around = entries.withColumn("t", F.explode(F.sequence(F.col("entry") - months, F.col("entry") + months - 1)))
    after = F.col("t") >= F.col("entry")
    periods = {"before": ~after, "after": after}
    sums = [F.sum(F.when(when, F.col(c))).alias(f"{c}_{name}") for name, when in periods.items() for c in measures]
    counts = [F.count(F.when(when, 1)).alias(f"n_{name}") for name, when in periods.items()]
    compared = around.join(own, ["t", "origin", "dest"]).groupBy("entry", "origin", "dest", "entrants").agg(*sums, *counts)

    # One row for each month: the carrier's passengers in all markets in the periods around it.
    network = segments_all.where(F.col("carrier") == code).groupBy(t).agg(F.sum("pax").alias("pax"))
    near = network.select("t", "pax", F.explode(F.sequence(F.col("t") - months + 1, F.col("t") + months)).alias("entry"))
    total = lambda when: F.sum(F.when(when, F.col("pax")))
    network = near.groupBy("entry").agg(guarded_ratio(total(after), total(~after)).alias("network_pax_ratio"))

    mean = lambda c: [(F.col(f"{c}_{name}") / F.col(f"n_{name}")).alias(f"{c}_{name}") for name in periods]
    return compared.where("n_before > 0 and n_after > 0").join(network, "entry", "left").select(
        index_to_month("entry").alias("month"), "origin", "dest", "entrants", *mean("pax"),
        *[guarded_ratio(f"revenue_{name}", f"RPMs_{name}").alias(f"yield_{name}") for name in periods],
        *mean("margin"), "network_pax_ratio",
    )


# Reference SQL (DuckDB) for carrier passenger shares per directed market and month.
CARRIER_MARKET_SHARE_SQL = f"""WITH seg AS ({FACT_SEGMENTS_ALL_CARRIERS_SQL}),
m AS (SELECT carrier, month, origin, dest, CAST(SUM(pax) AS BIGINT) AS pax FROM seg GROUP BY ALL)
SELECT month, origin, dest, carrier, pax, CAST(SUM(pax) OVER w AS BIGINT) AS market_pax,
       CASE WHEN SUM(pax) OVER w <> 0 THEN pax / SUM(pax) OVER w END AS share,
       CAST(row_number() OVER (PARTITION BY month, origin, dest ORDER BY pax DESC, carrier) AS INTEGER) AS rank
FROM m WINDOW w AS (PARTITION BY month, origin, dest)
"""

# Reference SQL for competition per directed market and month.
MARKET_CONCENTRATION_SQL = f"""WITH s AS ({CARRIER_MARKET_SHARE_SQL})
SELECT month, origin, dest, COUNT(*) FILTER (WHERE pax > 0) AS carriers,
       arg_min(carrier, rank) AS leader, arg_min(share, rank) AS leader_share,
       10000.0 * SUM(share * share) AS hhi
FROM s WHERE market_pax > 0 GROUP BY month, origin, dest
"""

# Reference SQL (DuckDB) for what rivals' entries did to carrier WN's markets, three months before and after.
RIVAL_ENTRY_IMPACT_SQL = f"""WITH {ECONOMICS_SQL_CTES},
every AS (SELECT *, CAST(month[1:4] AS INTEGER) * 12 + CAST(month[6:7] AS INTEGER) - 1 AS t FROM ({FACT_SEGMENTS_ALL_CARRIERS_SQL})),
f AS (SELECT carrier, t, origin, dest FROM every GROUP BY ALL HAVING SUM(pax) > 0),
e AS (
  SELECT origin, dest, entry, COUNT(*) AS entrants
  FROM (SELECT carrier, origin, dest, MIN(t) AS entry FROM f WHERE carrier <> 'WN' GROUP BY ALL)
  WHERE entry - 3 >= (SELECT MIN(t) FROM every) AND entry + 2 <= (SELECT MAX(t) FROM every) GROUP BY ALL
),
own AS (
  SELECT CAST(month[1:4] AS INTEGER) * 12 + CAST(month[6:7] AS INTEGER) - 1 AS t, origin, dest, SUM(pax) AS pax,
         SUM(revenue) AS revenue, SUM(RPMs) AS rpms, SUM(margin) AS margin
  FROM econ GROUP BY ALL HAVING SUM(pax) > 0
)
SELECT printf('%04d-%02d', entry // 12, entry % 12 + 1) AS month, origin, dest, entrants,
       AVG(pax) FILTER (WHERE t < entry) AS pax_before, AVG(pax) FILTER (WHERE t >= entry) AS pax_after,
       SUM(revenue) FILTER (WHERE t < entry) / nullif(SUM(rpms) FILTER (WHERE t < entry), 0) AS yield_before,
       SUM(revenue) FILTER (WHERE t >= entry) / nullif(SUM(rpms) FILTER (WHERE t >= entry), 0) AS yield_after,
       AVG(margin) FILTER (WHERE t < entry) AS margin_before, AVG(margin) FILTER (WHERE t >= entry) AS margin_after,
       (SELECT SUM(pax) FILTER (WHERE n.t >= entry) / nullif(SUM(pax) FILTER (WHERE n.t < entry), 0)
        FROM every n WHERE carrier = 'WN' AND n.t BETWEEN entry - 3 AND entry + 2) AS network_pax_ratio
FROM e JOIN own USING (origin, dest) WHERE t BETWEEN entry - 3 AND entry + 2
GROUP BY origin, dest, entry, entrants HAVING COUNT(*) FILTER (WHERE t < entry) > 0 AND COUNT(*) FILTER (WHERE t >= entry) > 0
"""
