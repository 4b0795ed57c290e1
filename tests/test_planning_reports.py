"""Clean loads, fleet costs, profit concentration, revenue drivers, new routes and forecasts on small worked cases and as laws."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

import builders
from skyledger import jobs
from skyledger.operators.ranking import margin_order, rank_all
from skyledger.plans import clean_load, fleet_costs, outlook, profit
from skyledger.plans.facts import CarrierFacts
from skyledger.sources.sinks import read_partitioned
from skyledger.sources.tables import ROUTE_ECONOMICS_SCHEMA, read_raw

SEG = ["month", "origin", "dest", "fleet_type"]


def economics(spark, rows):
    """Route economics of the given values; what a row leaves out is 0."""
    base = {f.name: 0 if f.dataType.typeName() == "long" else 0.0 for f in ROUTE_ECONOMICS_SCHEMA} | dict(
        month="2023-07", origin="AAA", dest="BBB", fleet_type="X"
    )
    return spark.createDataFrame([tuple({**base, **r}.values()) for r in rows], ROUTE_ECONOMICS_SCHEMA)


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return CarrierFacts.load(spark, sf001)


# Clean load -----------------------------------------------------------------------

def stored(spark, store, t100):
    aside = clean_load.broken_rows(t100).withColumn("flight_month", F.lit(""))
    return sorted((r.origin or "", tuple(r.rules)) for r in read_partitioned(spark, f"{store}/segments_set_aside", aside.schema).collect())


def test_a_load_sets_broken_rows_aside_once_with_every_reason(spark, workdir):
    nan = float("nan")
    t100 = builders.t100(spark, [
        {}, {}, {"freight": nan}, {"freight": None, "mail": 5.0}, {"freight": 5.0, "mail": None},
        {"origin": "CCC", "passengers": 2000.0, "distance": 0.0}, {"origin": "CCC", "passengers": 2000.0, "distance": 0.0},
        {"origin": "DDD", "seats": None}, {"origin": "EEE", "distance": nan}, {"origin": None, "departures_performed": -1.0},
        {"origin": "FFF", "month": None},
    ])
    broken = [
        ("", ("null_key", "negative_departures")), ("CCC", ("passengers_over_seats", "bad_distance")),
        ("DDD", ("null_measure",)), ("EEE", ("bad_distance",)), ("FFF", ("null_key",)),
    ]
    for _ in range(2):
        activity = clean_load.clean_segment_load(t100, workdir).collect()
        # Four of the first five rows differ: twice the same one, NaN freight, and two that lack other columns.
        assert [(r.origin, r.departures, r.pax) for r in activity] == [("AAA", 40, 3200)]
        assert stored(spark, workdir, t100) == broken
    later = builders.t100(spark, [{"month": 8}, {"month": 8, "origin": "GGG", "seats": None}, {"origin": "HHH", "year": None}])
    clean_load.clean_segment_load(later, workdir)
    assert stored(spark, workdir, t100) == sorted([*broken, ("GGG", ("null_measure",)), ("HHH", ("null_key",))])


def test_clean_activity_breaks_no_quality_rule(spark, sf001, workdir):
    rows = jobs.clean_segment_load_job(spark, sf001, store=workdir)
    assert rows.where("not (ASMs >= RPMs and departures >= 0)").isEmpty()


# Fleet costs ----------------------------------------------------------------------

def test_types_pay_their_own_expenses_and_share_those_of_types_not_flown(spark):
    econ = economics(spark, [
        {"fleet_type": "A", "block_hours": 30.0, "departures": 10, "revenue": 9e6, "fuel_cost": 1.0, "station_cost": 2.0},
        {"fleet_type": "A", "dest": "CCC", "block_hours": 10.0, "departures": 10},
        {"fleet_type": "B", "block_hours": 60.0, "departures": 20},
    ])
    cost = lambda fleet, crew, maint: {"aircraft_type": fleet, "pilot_fly_ops": crew, "tot_dir_maint": maint}
    p52 = builders.p52(spark, [cost("A", 300.0, 600.0), cost("B", 30.0, 60.0), cost("C", 3000.0, 3000.0)])
    got = {(r.fleet_type, r.dest): r for r in fleet_costs.fleet_matched_economics(econ, p52).collect()}
    # A month has a third of the quarter, in dollars: 100,000 for type A, 1,000,000 for type C, which did not fly.
    first = got["A", "BBB"]
    assert first.labor_cost == pytest.approx(1e5 * (0.7 * 0.75 + 0.3 * 0.5) + 1e6 * (0.7 * 0.3 + 0.3 * 0.25))
    assert first.maint_cost == pytest.approx(2e5 * 0.75 + 1e6 * 0.3)
    assert first.total_cost == pytest.approx(first.labor_cost + first.maint_cost + 3)
    assert first.margin == pytest.approx(9e6 - first.total_cost)
    assert sum(r.labor_cost for r in got.values()) == pytest.approx(1_110_000)


def test_costs_by_fleet_add_up_to_the_pools(spark, facts):
    got = fleet_costs.fleet_matched_economics(facts.economics, facts.extracts.p52)
    sums = got.groupBy("month").agg(F.sum("labor_cost").alias("labor"), F.sum("maint_cost").alias("maint"))
    rows = sums.join(facts.financials, "month").collect()
    assert len(rows) == 24
    for r in rows:
        assert (r.labor, r.maint) == pytest.approx((r.labor_expense, r.maint_expense))


# Profit ---------------------------------------------------------------------------

def test_ranks_of_a_group_spread_over_tasks(spark):
    rows = [("big", float(k * 37 % 500 // 2), f"o{k}", "d", "f") for k in range(2000)] + [("small", None, "o", "d", "f")]
    frame = spark.createDataFrame(rows, "month string, margin double, origin string, dest string, fleet_type string")
    got = rank_all(frame, ["month"], margin_order(True)).collect()
    want = sorted(rows[:-1], key=lambda r: (-r[1], r[2]))
    assert [tuple(r)[:5] for r in sorted(got, key=lambda r: r["rank"]) if r.month == "big"] == want
    assert sorted(r["rank"] for r in got if r.month == "big") == list(range(1, 2001))
    assert {(r.month, r["size"]) for r in got} == {("big", 2000), ("small", 1)}


def test_pareto_has_no_window_over_a_months_rows(spark):
    margins = [50.0, 40.0, 30.0, 20.0, 10.0, 0.0, 0.0, -10.0, -20.0, -20.0, None]
    econ = economics(spark, [{"origin": f"A{k:02}", "margin": m} for k, m in enumerate(margins)])
    report = profit.route_contribution_pareto(econ)
    windows = re.findall(r"Window \[.*", report._jdf.queryExecution().optimizedPlan().toString())
    # Both count the rows that tasks hold; none orders a month's margins.
    assert windows and all("_rows" in w and "margin" not in w for w in windows)
    got = {r.percent: r for r in report.collect()}
    assert [got[k].rows for k in range(10, 101, 10)] == [math.ceil(11 * k / 100) for k in range(10, 101, 10)]
    assert [got[k].top_margin for k in (10, 50, 100)] == [90.0, 150.0, 100.0]
    assert got[50].share == 1.5 and got[100].share == 1.0


def test_revenue_drivers_of_three_markets(spark):
    flight = lambda month, dest, a, r, v: {"month": month, "dest": dest, "ASMs": a, "RPMs": r, "revenue": v}
    econ = economics(spark, [
        flight("2023-07", "BBB", 100.0, 50.0, 10.0), flight("2024-07", "BBB", 200.0, 120.0, 30.0),
        flight("2023-07", "OLD", 10.0, 5.0, 7.0), flight("2024-07", "NEW", 10.0, 5.0, 9.0), flight("2024-08", "BBB", 1.0, 1.0, 1.0),
    ])
    got = {(r.month, r.dest): tuple(r)[3:] for r in profit.revenue_variance_drivers(econ).collect()}
    # Twice the seats bring 10, 20 more passenger miles at last year's 0.2 bring 4, and the rest is the higher yield.
    assert got["2024-07", "BBB"] == pytest.approx((30, 10, 0, 10, 4, 6))
    assert got["2024-07", "OLD"] == (0, 7, -7, 0, 0, 0) and got["2024-07", "NEW"] == (9, 0, 9, 0, 0, 0)
    assert len(got) == 3


def test_revenue_effects_add_up(spark, facts):
    rows = profit.revenue_variance_drivers(facts.economics)
    off = F.col("network_effect") + F.col("capacity_effect") + F.col("load_factor_effect") + F.col("yield_effect")
    assert rows.count() > 0
    assert rows.where(F.abs(off - F.col("revenue") + F.col("prev_revenue")) > 0.05).isEmpty()


# Outlook --------------------------------------------------------------------------

def test_screen_of_a_market_never_flown(spark):
    seg = builders.segments(spark, [("2023-07", "aaa", "BBB", "X", 1, 1.0, 1.0, 1.0, 1)])
    econ = economics(spark, [
        {"pax": 10, "RPMs": 4000.0, "total_cost": 800.0}, {"month": "2023-08", "pax": 10, "RPMs": 3000.0, "total_cost": 600.0},
        {"dest": "FAR", "pax": 1, "RPMs": 2000.0, "total_cost": 9e9},
    ])
    db1b = builders.db1b(spark, [
        {}, {"dest": "CCC", "passengers": 2.0, "market_fare": 150.0, "market_distance": 450.0},
        {"dest": "cccX", "passengers": 1.0, "market_fare": 180.0, "market_distance": 400.0},
        {"dest": "DDD", "passengers": 0.0, "market_distance": None}, {"dest": "EEE", "market_distance": 700.0},
        {"dest": "GGG", "reporting_carrier": "ZZ"},
    ])
    got = {r.dest: tuple(r)[2:] for r in outlook.new_route_screen(db1b, seg, econ).collect()}
    # A mile costs 0.2 between 250 and 500 miles; nothing is flown between 500 and 750.
    assert got == {
        "CCC": (3.0, 110.0, 400.0, "250-500", 80.0, True), "DDD": (0.0, None, None, None, None, None),
        "EEE": (1.0, 100.0, 700.0, "500-750", None, None),
    }


def test_forecast_follows_level_and_season(spark):
    month = lambda t: f"{2023 + t // 12}-{t % 12 + 1:02}"
    # A year of 100, but 200 in January, then 150 a month from the next February on.
    values = [200.0] + [100.0] * 11 + [200.0] + [150.0] * 2
    econ = economics(spark, [
        {"month": month(t), "revenue": v, "ASMs": v, "RPMs": v, "pax": int(v), "block_hours": v, "departures": int(v)} for t, v in enumerate(values)
    ])
    fin = builders.financials(spark, [(month(t), v, v, v, v, v) for t, v in enumerate(values)])
    got = outlook.route_pnl_forecast(econ, fin, recent=3).orderBy("month").collect()
    assert [r.month for r in got] == ["2024-04", "2024-05", "2024-06"]
    # The last three months mean 166.7; a year earlier April stood at 100 against 133.3 in the same three months.
    assert [(r.ASMs, r.revenue) for r in got] == [pytest.approx((125.0, 125.0))] * 3
    assert [r.total_cost for r in got] == pytest.approx([500.0] * 3)
    short = outlook.route_pnl_forecast(econ.where("month < '2023-04'"), fin.where("month < '2023-04'"), recent=3).collect()
    assert [r.revenue for r in short] == pytest.approx([400 / 3] * 3)


def test_forecast_of_a_held_back_quarter(spark, facts):
    known = F.col("month") < "2024-10"
    forecast = outlook.route_pnl_forecast(facts.economics.where(known), facts.financials.where(known)).toPandas()
    real = facts.economics.where(~known).toPandas()
    for column in ("RPMs", "total_cost"):
        assert forecast[column].sum() == pytest.approx(real[column].sum(), rel=0.3)
    # Routes come and go, so the quarter before is a poor guide to single rows; the forecast must be a better one.
    carried = facts.economics.where(F.quarter(F.to_date("month", "yyyy-MM")) == 3).where("month > '2024'").toPandas()
    carried["month"] = carried.month.map({"2024-07": "2024-10", "2024-08": "2024-11", "2024-09": "2024-12"})

    def off(guess, column):
        both = guess.merge(real, on=SEG, how="outer").fillna(0)
        return (both[f"{column}_x"] - both[f"{column}_y"]).abs().sum()

    for column in ("RPMs", "total_cost"):
        assert off(forecast, column) < off(carried, column)


def test_forecast_costs_add_up_to_forecast_pools(spark, facts):
    got = outlook.route_pnl_forecast(facts.economics, facts.financials)
    months = got.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("fuel_cost", "labor_cost", "maint_cost", "station_cost")])
    one = facts.economics.withColumns({"origin": F.lit("ALL"), "dest": F.lit("ALL"), "fleet_type": F.lit("X")})
    # The same pools, whatever routes they are spread over.
    whole = outlook.route_pnl_forecast(one, facts.financials).groupBy("month").agg(F.sum("total_cost").alias("all"))
    rows = months.join(whole, "month").collect()
    assert len(rows) == 3
    for r in rows:
        assert r.fuel_cost + r.labor_cost + r.maint_cost + r.station_cost == pytest.approx(r.all)


def test_an_extract_without_flights_gives_empty_reports(spark, facts):
    none = facts.economics.limit(0)
    assert profit.route_contribution_pareto(none).isEmpty() and profit.revenue_variance_drivers(none).isEmpty()
    assert outlook.route_pnl_forecast(none, facts.financials).isEmpty()
    assert fleet_costs.fleet_matched_economics(none, read_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "p52_expenses")).isEmpty()
