"""Jobs whose results are checked against brute-force versions, laws, or error bounds."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans import economics, fits, network, sampling
from skyledger.plans.facts import CarrierFacts
from skyledger.sources.sinks import table_path
from skyledger.sources.tables import read_fact, read_raw

SEG = ["month", "origin", "dest", "fleet_type"]


def _pdf(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_network_components_match_union_find(spark, sf001):
    seg = jobs.fact_segments_job(spark, sf001).select("month", "origin", "dest").toPandas()
    got = jobs.network_components_job(spark, sf001).toPandas()
    for month, grp in seg.groupby("month"):
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for o, d in zip(grp.origin, grp.dest):
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = set(grp.origin) | set(grp.dest)
        comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
        size = {c: sum(1 for n in nodes if comp[n] == c) for c in comp.values()}
        g = got[got.month == month].set_index("airport")
        assert set(g.index) == nodes
        for n in nodes:
            assert g.loc[n, "component"] == comp[n]
            assert g.loc[n, "component_size"] == size[comp[n]]


def test_burn_rates_match_least_norm_solution(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    h = f.segments.groupBy("month", "fleet_type").agg(F.sum("block_hours").alias("h")).toPandas()
    g = f.financials.select("month", "fuel_gallons").toPandas().set_index("month")["fuel_gallons"]
    flown = h.pivot(index="month", columns="fleet_type", values="h")
    flown = flown.loc[[m for m in flown.index if m in g.index]]
    x = flown.fillna(0.0)
    beta = np.linalg.pinv(x.to_numpy()) @ g.loc[x.index].to_numpy()
    got = jobs.burn_rate_calibration_job(spark, sf001).toPandas().set_index("fleet_type")
    for i, fleet in enumerate(x.columns):
        assert got.loc[fleet, "gallons_per_block_hour"] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert got.loc[fleet, "months"] == int(flown[fleet].notna().sum())


def test_driver_rates_match_numpy(spark, sf001):
    from skyledger.plans.segments import driver_totals

    f = CarrierFacts.load(spark, sf001)
    obs = f.financials.join(driver_totals(f.segments), "month").toPandas()
    got = jobs.driver_rate_fit_job(spark, sf001).toPandas().set_index(["pool", "driver"])
    for pool, (y, x1, x2) in fits.FIT_POOLS.items():
        X = obs[[x1, x2]].astype(float).to_numpy()
        Y = obs[y].astype(float).to_numpy()
        beta = np.linalg.pinv(X) @ Y
        rss = float(((Y - X @ beta) ** 2).sum())
        tss = float(((Y - Y.mean()) ** 2).sum())
        assert got.loc[(pool, x1), "rate"] == pytest.approx(beta[0], rel=1e-6)
        assert got.loc[(pool, x2), "rate"] == pytest.approx(beta[1], rel=1e-6)
        assert got.loc[(pool, x1), "r2"] == pytest.approx(1 - rss / tss, rel=1e-6, abs=1e-9)


def test_dependent_drivers_get_least_norm_rates(spark):
    df = spark.createDataFrame([(2.0, 1.0, 2.0), (4.0, 2.0, 4.0), (6.0, 3.0, 6.0)], "y double, a double, b double")
    from skyledger.operators.regression import two_driver_solution, two_driver_sums

    b1, b2, r2 = two_driver_solution()
    r = two_driver_sums(df, "y", "a", "b").select(b1.alias("b1"), b2.alias("b2"), r2.alias("r2")).first()
    want = np.linalg.pinv(np.array([[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])) @ np.array([2.0, 4.0, 6.0])
    assert (r.b1, r.b2) == (pytest.approx(want[0]), pytest.approx(want[1]))
    assert r.r2 == pytest.approx(1.0)


def test_fare_percentiles_within_rank_tolerance(spark, sf001):
    raw = read_raw(spark, sf001, "db1b_markets").toPandas()
    raw["carrier"] = raw.reporting_carrier.str.strip().str.upper()
    raw["o"] = raw.origin.str[:3].str.upper()
    raw["d"] = raw.dest.str[:3].str.upper()
    raw = raw[raw.carrier.notna() & raw.market_fare.notna() & (raw.market_fare > 0)]
    got = jobs.fare_percentiles_job(spark, sf001).toPandas()
    assert len(got) == raw.groupby(["carrier", "year", "quarter", "o", "d"]).ngroups
    exact = raw.groupby(["carrier", "year", "quarter", "o", "d"]).market_fare.apply(lambda s: np.sort(s.to_numpy()))
    for r in got.itertuples():
        vals = exact[(r.carrier, r.year, r.quarter, r.origin, r.dest)]
        assert r.n == len(vals)
        tol = max(1, math.ceil(0.01 * len(vals)))
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * len(vals)))
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= tol


def test_approximate_counts_within_five_percent(spark, sf001):
    raw = read_raw(spark, sf001, "db1b_markets").toPandas()
    raw["carrier"] = raw.reporting_carrier.str.strip().str.upper()
    raw = raw[raw.carrier.notna()]
    raw["m"] = raw.origin.str[:3].str.upper() + "|" + raw.dest.str[:3].str.upper()
    exact = raw.groupby(["carrier", "year", "quarter"]).agg(rows=("m", "size"), markets=("m", "nunique"),
                                                             itins=("itin_id", "nunique"))
    got = jobs.approx_market_counts_job(spark, sf001).toPandas().set_index(["carrier", "year", "quarter"])
    assert len(got) == len(exact)
    for k, e in exact.iterrows():
        g = got.loc[k]
        assert g.rows == e.rows
        assert abs(g.markets - e.markets) <= 0.05 * e.markets
        assert abs(g.itineraries - e.itins) <= 0.05 * e.itins


def test_every_carrier_equals_its_own_single_carrier_run(spark, sf001):
    allc = jobs.route_economics_all_carriers_job(spark, sf001)
    pools = jobs.carrier_monthly_pools_job(spark, sf001)
    for carrier in ["WN", "9IX"]:
        one = _pdf(jobs.route_economics_job(spark, sf001, carrier=carrier), SEG)
        got = _pdf(allc.where(F.col("carrier") == carrier).drop("carrier"), SEG)
        pd.testing.assert_frame_equal(one, got, check_exact=False, rtol=1e-9)
        fin = _pdf(jobs.fact_financials_job(spark, sf001, carrier=carrier), ["month"])
        got = _pdf(pools.where(F.col("carrier") == carrier).drop("carrier"), ["month"])
        pd.testing.assert_frame_equal(fin, got, check_exact=False, rtol=1e-9)


def test_unit_benchmark_ranks_like_pandas(spark, sf001):
    got = jobs.carrier_unit_benchmark_job(spark, sf001).toPandas()
    ranked = got[got.casm.notna()].copy()
    ranked["want"] = ranked.groupby("month").casm.rank(method="min").astype(int)
    assert (ranked.casm_rank == ranked.want).all()
    assert got[got.casm.isna()].casm_rank.isna().all()


def test_stage_curve_by_month_equals_single_month(spark, sf001):
    econ = CarrierFacts.load(spark, sf001).economics
    from skyledger.plans import reports

    by_month = _pdf(reports.stage_curve_by_month(econ).where("month = '2023-07'").drop("month"), ["stage_bin"])
    single = _pdf(reports.stage_curve(econ, "2023-07"), ["stage_bin"])
    pd.testing.assert_frame_equal(by_month, single, check_exact=False, rtol=1e-12)


def test_top_routes_by_month_equals_top_routes(spark, sf001):
    by_month = jobs.top_routes_by_month_job(spark, sf001).where("month = '2023-07'").orderBy("rank")
    single = jobs.top_routes_job(spark, sf001)
    assert [tuple(r) for r in by_month.select(*SEG).collect()] == [tuple(r) for r in single.select(*SEG).collect()]


def test_allocate_month_equals_that_month_of_full_run(spark, sf001, workdir):
    store = os.path.join(workdir, "store")
    got = _pdf(jobs.allocate_month_job(spark, sf001, "2023-07", store=store), SEG)
    full = _pdf(jobs.route_economics_job(spark, sf001).where("month = '2023-07'"), SEG)
    pd.testing.assert_frame_equal(got, full, check_exact=False, rtol=1e-9)
    jobs.allocate_month_job(spark, sf001, "2023-08", store=store).count()
    again = _pdf(jobs.allocate_month_job(spark, sf001, "2023-07", store=store), SEG)
    pd.testing.assert_frame_equal(got, again)
    stored = read_fact(spark, table_path(store, "fact_route_economics", "WN"), "fact_route_economics")
    assert sorted(r.month for r in stored.select("month").distinct().collect()) == ["2023-07", "2023-08"]


def test_end_to_end_refresh_is_restartable(spark, sf001, workdir):
    store = os.path.join(workdir, "store")
    first = _pdf(jobs.end_to_end_refresh_job(spark, sf001, store=store), SEG)
    second = _pdf(jobs.end_to_end_refresh_job(spark, sf001, store=store), SEG)
    full = _pdf(jobs.route_economics_job(spark, sf001), SEG)
    pd.testing.assert_frame_equal(first, second)
    pd.testing.assert_frame_equal(first, full, check_exact=False, rtol=1e-9)
    for name in ("fact_segments", "fact_financials", "fact_fares"):
        t = read_fact(spark, table_path(store, name, "WN"), name)
        keys = [c for c in ("month", "origin", "dest", "fleet_type") if c in t.columns]
        assert t.count() == t.select(*keys).distinct().count()
    assert os.path.isdir(table_path(store, "reports/top20_routes/2023-07", "WN"))


def test_restated_month_matches_full_run_and_leaves_other_months(spark, sf001, workdir):
    store = os.path.join(workdir, "store")
    jobs.end_to_end_refresh_job(spark, sf001, store=store).count()
    before = read_fact(spark, table_path(store, "fact_route_economics", "WN"), "fact_route_economics")
    before = _pdf(before.where("month <> '2023-07'"), SEG)
    got = _pdf(jobs.restated_month_refresh_job(spark, sf001, "2023-07", store=store), SEG)
    full = _pdf(jobs.route_economics_job(spark, sf001).where("month = '2023-07'"), SEG)
    pd.testing.assert_frame_equal(got, full, check_exact=False, rtol=1e-9)
    after = read_fact(spark, table_path(store, "fact_route_economics", "WN"), "fact_route_economics")
    pd.testing.assert_frame_equal(before, _pdf(after.where("month <> '2023-07'"), SEG))


def test_demand_forecast_matches_numpy_trend(spark, sf001):
    seg = jobs.fact_segments_job(spark, sf001).toPandas()
    got = jobs.route_demand_forecast_job(spark, sf001).toPandas()
    seg["t"] = seg.month.str[:4].astype(int) * 12 + seg.month.str[5:7].astype(int) - 1
    last = seg.t.max()
    assert got.month.min() > seg.month.max()
    for (o, d, f), grp in list(seg.groupby(["origin", "dest", "fleet_type"]))[:60]:
        g = got[(got.origin == o) & (got.dest == d) & (got.fleet_type == f)].sort_values("horizon")
        assert len(g) == 3
        months = np.arange(grp.t.min(), last + 1)
        pax = grp.groupby("t").pax.sum().reindex(months, fill_value=0).to_numpy(float)
        x = months - last
        slope, level = np.polyfit(x, pax, 1) if len(x) > 1 else (0.0, pax[0])
        assert g.pax_forecast.to_numpy() == pytest.approx([max(0.0, level + slope * k) for k in (1, 2, 3)], rel=1e-6, abs=1e-4)


def test_heavy_hitters_respect_share_bounds(spark, sf001):
    raw = read_raw(spark, sf001, "db1b_markets").toPandas()
    raw["p"] = raw.passengers.fillna(0.0)
    raw["o"] = raw.origin.str[:3].str.upper()
    raw["d"] = raw.dest.str[:3].str.upper()
    m = raw.groupby(["year", "quarter", "o", "d"]).p.sum().reset_index()
    m["share"] = m.p / m.groupby(["year", "quarter"]).p.transform("sum")
    got = sampling.heavy_hitter_markets(read_raw(spark, sf001, "db1b_markets")).toPandas()
    keys = set(zip(got.year, got.quarter, got.origin, got.dest))
    assert all((r.year, r.quarter, r.o, r.d) in keys for r in m[m.share >= 0.01].itertuples())
    assert not any((r.year, r.quarter, r.o, r.d) in keys for r in m[m.share < 0.005].itertuples())


def test_plans_use_no_python_functions(spark, sf001):
    f = CarrierFacts.load(spark, sf001)
    for df in (f.economics, f.fares, economics.route_economics(f.segments, f.financials, f.fares)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_month_filter_reaches_the_scan(spark, sf001):
    raw = read_raw(spark, sf001, "t100_segments").where((F.col("year") == 2023) & (F.col("month") == 7))
    plan = raw.select("carrier")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), EqualTo(year,2023), EqualTo(month,7)]" in plan


def test_network_reach_counts_are_consistent(spark, sf001):
    got = network.network_reach(jobs.fact_segments_job(spark, sf001)).toPandas()
    assert (got.reach == got.nonstop + got.one_stop).all()


def test_allocate_month_without_flights_returns_no_rows(spark, sf001, workdir):
    store = os.path.join(workdir, "empty-store")
    got = jobs.allocate_month_job(spark, sf001, "1999-01", store=store)
    assert got.count() == 0
    assert got.columns[:4] == SEG
