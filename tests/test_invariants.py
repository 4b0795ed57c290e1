"""Laws the jobs must keep on real tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import economics, scenarios
from skyledger.plans.facts import CarrierFacts
from skyledger.sources.tables import Extracts

SEG = ["month", "origin", "dest", "fleet_type"]


def _pdf(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_one_economics_row_per_segment_row(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    seg = _pdf(f.segments.select(*SEG), SEG)
    econ = _pdf(f.economics.select(*SEG), SEG)
    pd.testing.assert_frame_equal(seg, econ)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = _pdf(jobs.route_economics_job(spark, sf001), SEG)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        ext = Extracts.load(spark, sf001)
        ext.t100 = ext.t100.repartition(5)
        ext.db1b = ext.db1b.repartition(7)
        other = _pdf(CarrierFacts(ext).economics, SEG)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    pd.testing.assert_frame_equal(base, other, check_exact=False, rtol=1e-9)


def test_null_scenario_reproduces_the_baseline(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    grid = scenarios.scenario_grid(f.economics_with_yield, f.extracts.scenarios).where(F.col("scenario_id") == 1)
    got = _pdf(grid.drop("scenario_id"), SEG)
    want = _pdf(f.economics.select(*SEG, "RPMs", "revenue", "fuel_cost", "total_cost", "margin", "rasm", "casm"), SEG)
    pd.testing.assert_frame_equal(got, want)


def test_quarter_shares_sum_to_one(spark, sf001):
    q = jobs.quarter_share_job(spark, sf001).where(F.col("share").isNotNull())
    sums = q.groupBy("year", "quarter", "origin", "dest").agg(F.sum("share").alias("s")).toPandas()
    assert ((sums.s - 1.0).abs() < 1e-12).all()


def test_calibrated_gallons_tie_to_reported_gallons(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    g = jobs.gallon_calibration_job(spark, sf001).groupBy("month").agg(F.sum("gallons").alias("g"))
    j = g.join(f.financials, "month").toPandas()
    assert len(j) > 0
    assert ((j.g - j.fuel_gallons).abs() <= 1e-9 * j.fuel_gallons.abs() + 1e-6).all()


def test_residual_spread_ties_each_bucket_to_its_pool(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    r = jobs.residual_spread_job(spark, sf001).groupBy("month").agg(
        F.sum("fuel_cost").alias("fuel"), F.sum("labor_cost").alias("labor"),
        F.sum("maint_cost").alias("maint"), F.sum("station_cost").alias("station"),
    )
    j = r.join(f.financials, "month").toPandas()
    for got, pool in (("fuel", "fuel_expense"), ("labor", "labor_expense"), ("maint", "maint_expense"),
                      ("station", "station_other")):
        assert ((j[got] - j[pool]).abs() <= 1e-9 * j[pool].abs() + 1e-6).all()


def test_default_rules_allocate_every_pool_fully(spark, sf001):
    rec = jobs.reconciliation_job(spark, sf001).toPandas()
    assert rec.ok.all() and (rec.drift.abs() < 1e-9).all()


def test_weighted_allocation_with_default_rules_equals_route_costs(spark, sf001):
    w = jobs.weighted_allocation_job(spark, sf001).groupBy(*SEG).pivot(
        "pool", ["fuel", "labor", "maintenance", "station"]).agg(F.first("cost"))
    e = jobs.route_economics_job(spark, sf001).select(*SEG, "fuel_cost", "labor_cost", "maint_cost", "station_cost")
    got = _pdf(w, SEG)
    want = _pdf(e, SEG)
    for a, b in (("fuel", "fuel_cost"), ("labor", "labor_cost"), ("maintenance", "maint_cost"), ("station", "station_cost")):
        assert got[a].tolist() == pytest.approx(want[b].tolist(), rel=1e-12)


def test_one_month_alone_equals_that_month_of_the_full_run(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    one = economics.allocate_month(f.segments, f.financials, f.fares, "2023-11")
    full = f.economics.where(F.col("month") == "2023-11")
    pd.testing.assert_frame_equal(_pdf(one, SEG), _pdf(full, SEG), check_exact=False, rtol=1e-12)


def test_carrier_facts_from_stored_all_carrier_segments(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    jobs.store_fact_segments_all_carriers(spark, sf001, store)
    stored = CarrierFacts.from_stored_segments(spark, sf001, f"{store}/fact_segments_all_carriers", "WN")
    plan = stored.segments._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(carrier,WN)" in plan
    got = _pdf(stored.economics, SEG)
    want = _pdf(jobs.route_economics_job(spark, sf001), SEG)
    pd.testing.assert_frame_equal(got, want, check_exact=False, rtol=1e-9)


def test_reports_from_a_store_prune_to_the_month(spark, sf001, tmp_path):
    from skyledger.plans import reports

    store = str(tmp_path / "store")
    jobs.end_to_end_refresh_job(spark, sf001, store=store).count()
    facts = CarrierFacts.from_store(spark, sf001, store)
    top = reports.top_routes(facts.economics, "2023-07")
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan and "= 2023-07)" in plan
    want = _pdf(jobs.top_routes_job(spark, sf001), SEG)
    pd.testing.assert_frame_equal(_pdf(top, SEG), want, check_exact=False, rtol=1e-9)
