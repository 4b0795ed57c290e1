"""Month close, restatement history, connecting fares, price response, rankings and rival entries: worked cases and laws."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import builders
from skyledger import jobs
from skyledger.plans import carriers, month_end, pricing
from skyledger.plans.facts import CarrierFacts
from skyledger.sources.sinks import read_partitioned, table_path
from skyledger.sources.tables import Extracts, read_fact

MARKET = ["year", "quarter", "origin", "dest"]


# Month close ----------------------------------------------------------------------

def test_only_complete_months_are_published(spark, workdir):
    sound = [{"month": m, "dest": f"B{k:02}"} for m in (7, 8, 9) for k in range(60)]
    broken = [{"month": 7, "dest": "XXX", "seats": None}] * 2 + [{"month": 8, "dest": f"X{k}", "distance": 0.0} for k in range(5)]
    other = [{"month": 10, "carrier": "ZZ"}, {"month": None}]
    extracts = lambda rows: Extracts(
        builders.t100(spark, rows), builders.db1b(spark, [{}]),
        builders.p12a(spark, [{"month": m} for m in (7, 8)]), builders.p52(spark, [{}]),
    )
    for _ in range(2):
        got = {r.month: r for r in month_end.month_close(extracts([*sound, *broken, *other]), workdir).collect()}
        assert {m: tuple(r)[1:6] for m, r in got.items()} == {
            "2023-07": (61, 1, True, True, True),  # one broken row, given twice, among 61
            "2023-08": (65, 5, True, True, False),
            "2023-09": (60, 0, False, True, False),
        }
        econ = read_fact(spark, table_path(workdir, "fact_route_economics", "WN"), "fact_route_economics")
        assert {r.month for r in econ.select("month").distinct().collect()} == {"2023-07"}
        assert got["2023-07"].margin == pytest.approx(econ.agg(F.sum("margin")).first()[0])
        assert got["2023-08"].margin is None
    aside = read_partitioned(spark, f"{table_path(workdir, 'loads', 'WN')}/segments_set_aside", _aside_schema(spark))
    assert sorted((r.dest, tuple(r.rules)) for r in aside.where("month = 7").collect()) == [("XXX", ("null_measure",))]
    assert aside.count() == 7

    # A month that can't be published any more keeps what was stored for it.
    month_end.month_close(extracts(broken), workdir)
    again = read_fact(spark, table_path(workdir, "fact_route_economics", "WN"), "fact_route_economics")
    assert again.count() == 60


def _aside_schema(spark):
    rows = builders.t100(spark, [{}])
    return rows.withColumns({"rules": F.array(F.lit("")), "flight_month": F.lit("")}).schema


def test_a_carrier_without_pools_has_no_published_month(spark, workdir):
    none = Extracts(builders.t100(spark, [{}]), *[f(spark, [{}]).limit(0) for f in (builders.db1b, builders.p12a, builders.p52)])
    (row,) = month_end.month_close(none, workdir).collect()
    assert tuple(row) == ("2023-07", 1, 0, False, False, False, None)


# Restatement history --------------------------------------------------------------

def test_history_equals_a_run_over_the_rows_published_by_then(spark, sf001):
    every = Extracts.load(spark, sf001)
    got = month_end.month_restatement_history(every).toPandas()
    times = sorted(got.as_of.unique())
    for as_of in (times[0], times[7], times[-1]):
        end = (pd.Period(as_of) + 1).strftime("%Y-%m-01 00:00:00+00:00")
        then = Extracts(every.t100.where(F.col("extracted_at") < F.lit(end).cast("timestamp")), every.db1b, every.p12a, every.p52)
        want = CarrierFacts(then).economics.groupBy("month").agg(
            F.count("*").alias("routes"), *[F.sum(c).cast("double").alias(c) for c in ("pax", "revenue", "margin")]
        )
        want = want.toPandas().sort_values("month").reset_index(drop=True)
        part = got[got.as_of == as_of].sort_values("month").reset_index(drop=True)
        pd.testing.assert_frame_equal(part[want.columns], want, rtol=1e-9)
    last = got[got.as_of == times[-1]]
    assert len(last) == 24 and (last.pax_share == 1).all()
    assert (got.pax_share < 1).any()


def test_history_of_one_restated_month(spark):
    at = lambda *day: datetime.datetime(*day, tzinfo=datetime.timezone.utc)
    t100 = builders.t100(spark, [
        {"extracted_at": at(2023, 9, 30, 23, 59, 59)}, {"extracted_at": at(2023, 12, 1), "passengers": 200.0}, {"passengers": 10.0},
        {"extracted_at": at(2023, 10, 1), "origin": None},
    ])
    rows = month_end.month_restatement_history(
        Extracts(t100, builders.db1b(spark, [{}]), builders.p12a(spark, [{}]), builders.p52(spark, [{}]))
    )
    got = {r.as_of: (r.routes, r.pax, r.pax_share) for r in rows.collect()}
    assert got == {"2023-09": (1, 810.0, 810 / 1010), "2023-10": (1, 810.0, 810 / 1010), "2023-12": (1, 1010.0, 1.0)}
    empty = Extracts(t100.limit(0), builders.db1b(spark, [{}]), builders.p12a(spark, [{}]), builders.p52(spark, [{}]))
    assert month_end.month_restatement_history(empty).isEmpty()


# Fares ----------------------------------------------------------------------------

def test_connecting_fares_go_over_the_shortest_way(spark):
    flight = lambda o, d, miles: ("2023-07", o, d, "X", 1, 1.0, 2.0 * miles * 10, 10.0 * miles, 10)
    seg = builders.segments(spark, [
        flight("AAA", "HUB", 100), flight("HUB", "BBB", 300), flight("AAA", "ALT", 300), flight("ALT", "BBB", 100),
        flight("AAA", "FAR", 900), flight("FAR", "BBB", 900), flight("AAA", "AAA", 1),
    ])
    db1b = builders.db1b(spark, [
        {"passengers": 2.0, "market_fare": 400.0}, {"dest": "hubX", "market_fare": 50.0}, {"dest": "ZZZ"},
        {"origin": "BBB", "dest": "BBB"}, {"quarter": 4}, {"reporting_carrier": "ZZ"}, {"passengers": None, "market_fare": float("nan")},
    ])
    got = {(r.origin, r.dest): tuple(r)[4:] for r in pricing.connecting_revenue(db1b, seg).collect()}
    # ALT and HUB are equally far; ALT comes first.
    assert got.pop(("AAA", "ALT")) == (0.0, 2.0, 300.0, 1.0)
    assert got.pop(("ALT", "BBB")) == (0.0, 2.0, 100.0, 1.0)
    assert got.pop(("AAA", "HUB")) == (50.0, 0.0, 0.0, 0.0)
    assert set(got.values()) == {(0.0, 0.0, 0.0, None)} and len(got) == 4


def test_price_response_equals_least_squares_with_dummies(spark, sf001):
    facts = CarrierFacts.load(spark, sf001)
    seg = facts.segments.toPandas()
    seg["year"], seg["quarter"] = seg.month.str[:4].astype(int), (seg.month.str[5:].astype(int) + 2) // 3
    db1b = facts.extracts.db1b.where("upper(trim(BOTH ' \t' FROM reporting_carrier)) = 'WN' and market_fare > 0 and not isnan(market_fare)").toPandas()
    for frame in (seg, db1b):
        for c in ("origin", "dest"):
            frame[c] = frame[c].str[:3].str.upper()
    both = pd.concat([seg.groupby(MARKET).pax.sum(), db1b.groupby(MARKET).market_fare.mean()], axis=1, join="inner").reset_index()
    both = both[both.pax > 0]
    x, y = np.log(both.market_fare.to_numpy()), np.log(both.pax.to_numpy(float))
    dummies = pd.get_dummies(pd.DataFrame({"m": both.origin + both.dest, "t": both.year * 4 + both.quarter}), columns=["m", "t"]).to_numpy(float)
    off = lambda v: v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]
    x, y = off(x), off(y)
    (got,) = pricing.price_response(facts.extracts.db1b, facts.segments).collect()
    assert (got.observations, got.markets) == (len(both), len(both.groupby(["origin", "dest"])))
    assert got.elasticity == pytest.approx(x @ y / (x @ x), rel=1e-6)
    assert got.r2 == pytest.approx((x @ y) ** 2 / (x @ x) / (y @ y), rel=1e-6)
    dearer = facts.extracts.db1b.withColumn("market_fare", F.col("market_fare") * 7)
    assert tuple(pricing.price_response(dearer, facts.segments).first()) == pytest.approx(tuple(got), rel=1e-6)


def test_price_response_without_own_price_moves(spark):
    flight = lambda month, d, pax: (month, "AAA", d, "X", 1, 1.0, 10.0, 5.0, pax)
    seg = builders.segments(spark, [flight(m, d, p) for m, d, p in [("2023-07", "B", 10), ("2023-10", "B", 30), ("2023-07", "C", 7), ("2023-10", "C", 9)]])
    fare = lambda factor: builders.db1b(spark, [
        {"quarter": q, "dest": d, "market_fare": f} for q, d, f in [(3, "B", 100.0), (4, "B", 110.0), (3, "C", 200.0), (4, "C", 220.0 * factor)]
    ])
    # Both markets' fares rise by a tenth, so the quarter explains them.
    assert tuple(pricing.price_response(fare(1.0), seg).first()) == (None, 4, 2, None)
    (got,) = pricing.price_response(fare(2.0), seg).collect()
    assert got.elasticity == pytest.approx(np.log(9 / 7 / 3) / np.log(2)) and got.r2 == pytest.approx(1)
    assert tuple(pricing.price_response(fare(1.0).limit(0), seg).first()) == (None, 0, 0, None)


# Rankings and rivals --------------------------------------------------------------

def test_ranking_shares_fill_every_list(spark, sf001):
    rows = jobs.ranking_robustness_job(spark, sf001, k=5).toPandas()
    sums = rows.groupby("month")[["top_share", "bottom_share"]].sum()
    assert len(sums) == 24 and np.allclose(sums, 5)
    assert (rows.min_margin <= rows.max_margin).all()
    # Under the usual weights, which are among those tried, the best rows are in the lists.
    best = jobs.top_routes_job(spark, sf001, k=5).select("month", "origin", "dest", "fleet_type").toPandas()
    assert len(best.merge(rows[rows.top_share > 0])) == 5


def test_entry_of_two_rivals(spark):
    t = lambda k: f"2023-{k:02}"
    seg = [("WN", t(k), "AAA", "BBB", "X", 1, 1.0, 100.0, 50.0, 100 if k < 5 else 60) for k in range(1, 9) if k != 3]
    seg += [("WN", t(k), "CCC", "DDD", "X", 1, 1.0, 100.0, 50.0, 100) for k in range(1, 9)]
    seg += [(c, t(k), "AAA", "BBB", "X", 1, 1.0, 100.0, 50.0, p) for c, k, p in [("P", 5, 9), ("Q", 5, 9), ("R", 2, 9), ("S", 4, 0), ("S", 8, 9)]]
    names = ["carrier", *builders.FACT_SEGMENTS_SCHEMA.names]
    every = spark.createDataFrame(seg, names)
    econ = every.where("carrier = 'WN'").withColumns({"revenue": F.col("pax") * 2.0, "margin": F.col("pax") - 70.0})
    (got,) = carriers.rival_entry_impact(every, econ).collect()
    # R comes too early and S too late to compare three months. March was not flown.
    assert tuple(got)[:4] == ("2023-05", "AAA", "BBB", 2)
    assert tuple(got)[4:] == pytest.approx((100, 60, 4, 2.4, 30, -10, 480 / 500))
