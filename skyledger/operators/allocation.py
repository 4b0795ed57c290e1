"""Allocate period cost pools to rows by weighted shares of activity drivers.

``cost = pool * sum(weight * driver / period total of driver)``, where a share
is 0 when the period's driver total is not positive. The period totals are one
aggregate, joined with the pools first and then once with the rows. When the
period is a month alone that table holds at most one row per calendar month, so
it is broadcast. With a wider period key (carrier and month) the join also has a
salt, so that a carrier with a large part of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SALTS = 32


def _join_periods(rows: DataFrame, amounts: DataFrame, period: Sequence[str]) -> DataFrame:
    """Add the columns of ``amounts``, which has one row per period, to each row of the period."""
    if list(period) == ["month"]:
        return rows.join(F.broadcast(amounts), list(period), "left")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    copies = amounts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*period, "_salt"], "left").drop("_salt")


def checked_pools(pools: DataFrame, period: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per period with a row count, so that callers can reject a missing or repeated row."""
    return pools.groupBy(*period).agg(
        F.count(F.lit(1)).alias("_pool_rows"), *[F.max(c).alias(c) for c in columns]
    )


def guarded_pool(column: str, period: Sequence[str]) -> Column:
    """The pool value, failing the job when its period has no pool row or more than one."""
    where = F.concat_ws(" ", *[F.col(k).cast("string") for k in period])
    msg = F.format_string(
        "expected exactly one pool row for %s, found %d",
        where,
        F.coalesce(F.col("_pool_rows"), F.lit(0)),
    )
    return F.when(F.col("_pool_rows") == 1, F.col(column)).otherwise(F.raise_error(msg))


def driver_period_totals(rows: DataFrame, period: Sequence[str], drivers: Sequence[str]) -> DataFrame:
    return rows.groupBy(*period).agg(*[F.sum(d).alias(f"_total_{d}") for d in drivers])


def blended_share(weights: Mapping[str, float]) -> Column:
    """Weighted sum of driver shares; a share is 0 where its period total is not positive."""
    out = None
    for driver, w in weights.items():
        total = F.col(f"_total_{driver}")
        share = F.when(total > 0, F.col(driver) / total).otherwise(F.lit(0.0))
        term = F.lit(float(w)) * share
        out = term if out is None else out + term
    return out if out is not None else F.lit(0.0)


def allocate(
    rows: DataFrame,
    pools: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    pool_columns: Mapping[str, str],
    cost_columns: Mapping[str, str],
    period: Sequence[str] = ("month",),
    strict: bool = True,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add one cost column per pool to ``rows``.

    ``rows`` must carry the period keys and every driver named in ``weights``;
    ``pools`` carries the period keys and the pool amounts. With ``strict`` a
    period of ``rows`` that has no pool row, or several, fails the job.
    ``totals_from`` may name a shorter plan with the same rows, such as ``rows``
    before a lookup, to sum the drivers from.
    """
    period = list(period)
    drivers = sorted({d for ws in weights.values() for d in ws})
    totals = driver_period_totals(rows if totals_from is None else totals_from, period, drivers)
    pool_cols = [pool_columns[p] for p in weights]
    pooled = checked_pools(pools.select(*period, *pool_cols), period, pool_cols)
    joined = _join_periods(rows, totals.join(pooled, period, "left"), period)
    costs = []
    for pool, ws in weights.items():
        amount = guarded_pool(pool_columns[pool], period) if strict else F.col(pool_columns[pool])
        costs.append((amount * blended_share(ws)).alias(cost_columns[pool]))
    return joined.select(*rows.columns, *costs)
