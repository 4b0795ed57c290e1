"""Hand-built edge cases for conforming, rollups, pools, fares, allocation and stored tables."""

import os

import pytest
from pyspark.sql import functions as F

import builders
from skyledger import jobs
from skyledger.functions.rules import AllocationRules
from skyledger.plans import economics, fares, financials, quality, reports, scenarios, segments
from skyledger.sources.conform import find_field, opex_pool_columns, require_field
from skyledger.sources.sinks import table_path, write_partitioned
from skyledger.sources.tables import T100_SCHEMA, read_fact, read_raw_csv


def test_csv_files_with_reordered_mixed_case_headers_line_up(spark, workdir):
    cols = [f.name for f in T100_SCHEMA.fields]
    a = os.path.join(workdir, "a.csv")
    b = os.path.join(workdir, "b.csv")
    row = {c: "" for c in cols}
    row.update(year="2023", month="7", carrier="WN", origin="AAA", dest="BBB", aircraft_type="B737-700",
               departures_performed="2", seats="200", passengers="150", distance="400", ramp_to_ramp="120")
    with open(a, "w") as f:
        f.write(",".join(c.upper() for c in cols) + "\n" + ",".join(row[c] for c in cols) + "\n")
    rev = list(reversed(cols))
    with open(b, "w") as f:
        f.write(",".join(" " + c.title() for c in rev) + "\n" + ",".join(row[c] for c in rev) + "\n")
    df = read_raw_csv(spark, [a, b], T100_SCHEMA)
    got = df.select("year", "month", "origin", "dest", "seats", "distance").collect()
    assert len(got) == 2 and all(r.origin == "AAA" and r.seats == 200.0 and r.distance == 400.0 for r in got)
    seg = segments.fact_segments(df).collect()
    assert len(seg) == 1 and seg[0].departures == 4


def test_alias_resolution():
    assert find_field(["CARRIER", "UNIQUECARRIER"], ["CARRIER", "UNIQUECARRIER"]) == "CARRIER"
    assert find_field(["UNIQUE_CARRIER"], ["CARRIER", "UNIQUECARRIER"]) == "UNIQUE_CARRIER"
    assert find_field(["foo"], ["CARRIER"]) is None

    class Fake:
        columns = ["YEAR", "MONTH"]

    with pytest.raises(KeyError, match="carrier"):
        require_field(Fake(), ["CARRIER"], "carrier")


def test_pattern_columns_can_feed_two_pools():
    pools = opex_pool_columns(["CARRIER", "YEAR", "QUARTER", "MAINT_PERSONNEL", "STATION_COSTS"])
    assert pools["labor"] == ["MAINT_PERSONNEL"]
    assert pools["maintenance"] == ["MAINT_PERSONNEL"]
    assert pools["station"] == ["STATION_COSTS"]
    with pytest.raises(KeyError, match="station"):
        opex_pool_columns(["CARRIER", "PILOT_FLY_OPS", "TOT_DIR_MAINT"])


def test_carrier_spelling_null_keys_and_mean_distance(spark):
    raw = builders.t100(spark, [
        {"carrier": "\tWn ", "distance": 100.0, "seats": 10.0, "passengers": 5.0},
        {"carrier": "WN", "distance": 300.0, "seats": 30.0, "passengers": 5.0},
        {"carrier": "WN", "origin": None},
        {"carrier": None},
        {"carrier": "AA"},
    ])
    rows = segments.fact_segments(raw).collect()
    assert len(rows) == 1
    assert rows[0].ASMs == 8000.0  # (10 + 30) * mean(100, 300)
    assert rows[0].RPMs == 2000.0
    empty = segments.fact_segments(raw, "ZZ")
    assert empty.count() == 0 and empty.schema == segments.fact_segments(raw).schema


def test_amounts_that_are_not_plain_numbers_count_zero(spark):
    rows = [{"oth_flt_fly_ops": v, "pilot_fly_ops": 0.0} for v in ["n/a", "NaN", "1,200", "", " 12 "]]
    rows.append({"pilot_fly_ops": float("nan"), "oth_flt_fly_ops": "0"})
    out = financials.monthly_opex(builders.p52(spark, rows)).orderBy("month").collect()
    assert len(out) == 3
    assert out[0].labor_expense == pytest.approx(12 * 1000 / 3)


def test_thousands_scaling_is_off_when_any_carrier_reaches_1e9(spark):
    rows = [{}, {"carrier": "AA", "tot_air_op_expenses": 1e9}]
    out = financials.monthly_opex(builders.p52(spark, rows)).collect()
    assert {r.maint_expense for r in out} == {20.0}
    scaled = financials.monthly_opex(builders.p52(spark, [{}])).collect()
    assert {r.maint_expense for r in scaled} == {20000.0}


def test_quarter_outside_range_fails(spark):
    with pytest.raises(Exception, match="quarter outside 1-4"):
        financials.monthly_opex(builders.p52(spark, [{"quarter": 5}])).collect()


def test_month_with_expenses_but_no_fuel_gets_zero_fuel(spark):
    seg = builders.segments(spark, [("2023-08", "AAA", "BBB", "B737-700", 1, 1.0, 1.0, 1.0, 1)])
    fuel = financials.monthly_fuel(builders.p12a(spark, [{"month": 7}]))
    opex = financials.monthly_opex(builders.p52(spark, [{}]))
    fin = financials.fact_financials(fuel, opex, seg).collect()
    assert len(fin) == 1 and fin[0].month == "2023-08" and fin[0].fuel_expense == 0.0 and fin[0].labor_expense > 0


def test_shares_fallback_and_coverage(spark):
    seg = builders.segments(spark, [
        ("2023-07", "AAA", "BBB", "B737-700", 1, 1.0, 1000.0, 900.0, 9),
        ("2023-07", "CCC", "DDD", "B737-700", 1, 1.0, 1000.0, 0.0, 0),
    ])
    raw = builders.db1b(spark, [
        {"passengers": 90.0, "market_fare": 900.0},
        {"origin": "CCC", "dest": "DDD", "passengers": 30.0, "market_fare": 60.0},
    ])
    out = {(r.month, r.origin): r for r in fares.fact_fares(raw, seg).collect()}
    assert out[("2023-07", "AAA")].pax == 90.0
    assert out[("2023-08", "AAA")].pax == pytest.approx(30.0)
    assert out[("2023-09", "AAA")].pax == pytest.approx(30.0)
    assert out[("2023-07", "AAA")].yield_est == pytest.approx(1.0)
    assert out[("2023-07", "AAA")].coverage == pytest.approx(10.0) and out[("2023-07", "AAA")].confidence == "high"
    ccc = out[("2023-07", "CCC")]
    assert ccc.pax == pytest.approx(10.0) and ccc.yield_est == 0.125 and ccc.coverage == 0.0 and ccc.confidence == "low"


def test_average_fare_only_and_no_fare_column(spark):
    seg = builders.segments(spark, [("2023-07", "AAA", "BBB", "B737-700", 1, 1.0, 1000.0, 900.0, 9)])
    raw = builders.db1b(spark, [{"passengers": 3.0}]).withColumnRenamed("market_fare", "avg_fare")
    r = fares.fact_fares(raw, seg).where("month = '2023-07'").first()
    assert r.avg_fare == pytest.approx(100.0)
    none = builders.db1b(spark, [{"passengers": 3.0}]).drop("market_fare")
    r = fares.fact_fares(none, seg).where("month = '2023-07'").first()
    assert r.yield_est == 0.0


def test_confidence_band_edges(spark):
    df = spark.createDataFrame([(0.25,), (0.6,), (3.0,)], "c double")
    from skyledger.functions.expressions import confidence_band

    assert [r.b for r in df.select(confidence_band("c").alias("b")).collect()] == ["low", "medium", "high"]


def test_flown_month_without_single_pool_row_fails(spark):
    seg = builders.segments(spark, [("2023-07", "AAA", "BBB", "B737-700", 1, 1.0, 1.0, 1.0, 1)])
    far = builders.fares(spark, [])
    with pytest.raises(Exception, match="exactly one pool row"):
        economics.route_economics(seg, builders.financials(spark, []), far).collect()
    two = builders.financials(spark, [("2023-07", 1.0, 1.0, 1.0, 1.0, 1.0)] * 2)
    with pytest.raises(Exception, match="exactly one pool row"):
        economics.route_economics(seg, two, far).collect()


def test_unknown_fleet_and_empty_rate_table(spark):
    seg = builders.segments(spark, [
        ("2023-07", "AAA", "BBB", "B737-700", 1, 10.0, 1.0, 1.0, 1),
        ("2023-07", "CCC", "DDD", "838", 1, 10.0, 1.0, 1.0, 1),
    ])
    fin = builders.financials(spark, [("2023-07", 100.0, 0.0, 0.0, 0.0, 0.0)])
    far = builders.fares(spark, [])
    out = {r.fleet_type: r.fuel_cost for r in economics.route_economics(seg, fin, far).collect()}
    assert out["838"] == pytest.approx(50.0)
    no_rates = AllocationRules(burn_rates={})
    out = {r.fleet_type: r.fuel_cost for r in economics.route_economics(seg, fin, far, no_rates).collect()}
    assert out["838"] == pytest.approx(50.0)


def test_zero_block_hours_leave_part_of_pools_unallocated(spark):
    seg = builders.segments(spark, [
        ("2023-07", "AAA", "BBB", "B737-700", 1, 0.0, 1.0, 1.0, 1),
        ("2023-07", "CCC", "DDD", "B737-700", 1, 0.0, 1.0, 1.0, 1),
    ])
    fin = builders.financials(spark, [("2023-07", 100.0, 100.0, 100.0, 0.0, 0.0)])
    econ = economics.route_economics(seg, fin, builders.fares(spark, []))
    tot = econ.agg(F.sum("fuel_cost"), F.sum("labor_cost"), F.sum("maint_cost")).first()
    assert tuple(tot) == (0.0, pytest.approx(30.0), 0.0)
    rec = {r.bucket: r for r in quality.reconciliation(econ, fin).collect()}
    assert not rec["fuel"].ok and not rec["labor"].ok and rec["station"].ok


def test_null_pool_and_zero_asms(spark):
    seg = builders.segments(spark, [("2023-07", "AAA", "BBB", "B737-700", 1, 1.0, 0.0, 0.0, 1)])
    fin = builders.financials(spark, [("2023-07", None, 10.0, 0.0, 0.0, 0.0)])
    r = economics.route_economics(seg, fin, builders.fares(spark, [])).first()
    assert r.fuel_cost is None and r.total_cost == pytest.approx(10.0)
    assert r.rasm is None and r.casm is None and r.margin_per_ASM is None


def test_stage_band_edges_and_dropped_rows(spark):
    seg = builders.segments(spark, [
        ("2023-07", "A1", "B1", "B737-700", 1, 1.0, 1000.0, 250.0, 1),
        ("2023-07", "A2", "B2", "B737-700", 1, 1.0, 1000.0, 5000.0, 1),
        ("2023-07", "A3", "B3", "B737-700", 1, 1.0, 1000.0, 5001.0, 1),
        ("2023-07", "A4", "B4", "B737-700", 1, 1.0, 1000.0, 0.0, 0),
        ("2023-07", "A5", "B5", "B737-700", 1, 1.0, 500.0, 600.0, 1),
        ("2023-07", "A5", "B5", "B737-800", 1, 1.0, 700.0, 600.0, 1),
    ])
    fin = builders.financials(spark, [("2023-07", 1.0, 1.0, 1.0, 1.0, 1.0)])
    econ = economics.route_economics(seg, fin, builders.fares(spark, []))
    bins = {(r.origin, r.fleet_type): r.stage_bin for r in reports.route_stage_bins(econ).collect()}
    assert bins[("A1", "B737-700")] == "<250" and bins[("A2", "B737-700")] == "3000-5000"
    assert bins[("A3", "B737-700")] is None and bins[("A4", "B737-700")] is None
    assert bins[("A5", "B737-700")] == "500-750" and bins[("A5", "B737-800")] == "500-750"
    curve = {r.stage_bin: r for r in reports.stage_curve(econ).collect()}
    assert curve["500-750"].routes == 2 and curve["500-750"].asm_m == pytest.approx(0.0012)
    assert sum(r.routes for r in curve.values()) == 4


def test_shock_twice_is_the_same_and_baseline_is_unchanged(spark):
    fin = builders.financials(spark, [("2023-07", 100.0, 1.0, 1.0, 1.0, 1.0), ("2023-08", 100.0, 1.0, 1.0, 1.0, 1.0)])
    once = scenarios.fuel_shock(fin, "2023-07", 10).orderBy("month").collect()
    twice = scenarios.fuel_shock(fin, "2023-07", 10).orderBy("month").collect()
    assert once == twice
    assert [r.fuel_expense for r in once] == [pytest.approx(110.0), 100.0]
    assert [r.fuel_expense for r in fin.orderBy("month").collect()] == [100.0, 100.0]


def test_writing_a_second_month_keeps_the_first(spark, workdir):
    path = os.path.join(workdir, "fact_segments")
    a = builders.segments(spark, [("2023-07", "AAA", "BBB", "B737-700", 1, 1.0, 1.0, 1.0, 1)])
    b = builders.segments(spark, [("2023-08", "AAA", "BBB", "B737-700", 2, 1.0, 1.0, 1.0, 1)])
    write_partitioned(a, path)
    write_partitioned(b, path)
    write_partitioned(b, path)
    got = sorted((r.month, r.departures) for r in read_fact(spark, path, "fact_segments").collect())
    assert got == [("2023-07", 1), ("2023-08", 2)]


def test_quality_rules_count_each_violation(spark):
    seg = builders.segments(spark, [
        ("2023-07", "A1", "B1", "X", 1, 1.0, 10.0, 20.0, 1),
        ("2023-07", "A2", "B2", "X", -1, 1.0, 10.0, 5.0, 1),
        ("2023-07", "A3", "B3", "X", 1, 1.0, None, 5.0, 1),
        ("2023-07", "A4", "B4", "X", 1, 1.0, 10.0, 5.0, 1),
    ])
    rep = {r.rule: r for r in quality.quality_checks(seg).collect()}
    assert rep["rpms_within_asms"].violations == 2 and rep["departures_non_negative"].violations == 1
    assert rep["rpms_within_asms"].rows == 4 and not rep["rpms_within_asms"].passed
    with pytest.raises(quality.QualityCheckFailed, match="rpms_within_asms"):
        quality.enforce_quality_checks(quality.quality_checks(seg))
    with pytest.warns(UserWarning, match="departures_non_negative, rpms_within_asms"):
        quality.enforce_quality_checks(quality.quality_checks(seg), strict=False)
    empty = quality.quality_checks(seg.limit(0)).collect()
    assert all(r.passed and r.rows == 0 for r in empty)


def test_quality_job_signals_violated_rules(spark, sf001, workdir):
    for name in ("db1b_markets", "p12a_fuel", "p52_expenses", "scenarios"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    # Made up for the test: every flight carries twice its seats.
    full = spark.read.parquet(f"{sf001}/t100_segments.parquet").withColumn("passengers", 2 * F.col("seats"))
    full.write.parquet(f"{workdir}/t100_segments.parquet")
    with pytest.warns(UserWarning, match="rpms_within_asms"):
        report = {r.rule: r for r in jobs.quality_checks_job(spark, workdir).collect()}
    assert report["rpms_within_asms"].violations > 0
    with pytest.raises(quality.QualityCheckFailed, match="rpms_within_asms"):
        jobs.quality_checks_job(spark, workdir, strict=True)


def test_load_factor_shock_of_zero_is_the_baseline(spark):
    seg = builders.segments(spark, [
        ("2023-07", "A1", "B1", "X", 1, 1.0, 10.0, 12.0, 1),
        ("2023-07", "A2", "B2", "X", 1, 1.0, 10.0, 5.0, 1),
    ])
    fin = builders.financials(spark, [("2023-07", 1.0, 1.0, 1.0, 1.0, 1.0)])
    ey = economics.route_economics(seg, fin, builders.fares(spark, []), keep_yield=True)
    base = economics.route_economics(seg, fin, builders.fares(spark, [])).orderBy("origin").collect()
    assert scenarios.load_factor_shock(ey, "2023-07", 0).orderBy("origin").collect() == base
    up = {r.origin: r.RPMs for r in scenarios.load_factor_shock(ey, "2023-07", 2).collect()}
    assert up["A2"] == pytest.approx(5.2) and up["A1"] == pytest.approx(10.0)


def test_scenarios_cover_their_month_or_all(spark):
    seg = builders.segments(spark, [
        ("2023-07", "A1", "B1", "X", 1, 1.0, 10.0, 5.0, 1),
        ("2023-08", "A1", "B1", "X", 1, 1.0, 10.0, 5.0, 1),
    ])
    fin = builders.financials(spark, [("2023-07", 10.0, 1.0, 1.0, 1.0, 1.0), ("2023-08", 10.0, 1.0, 1.0, 1.0, 1.0)])
    ey = economics.route_economics(seg, fin, builders.fares(spark, []), keep_yield=True)
    scen = spark.createDataFrame(
        [(1, "base", None, 0.0, 0.0), (2, "july", "2023-07", 10.0, 1.0)],
        "scenario_id bigint, scenario_name string, month string, fuel_pct double, lf_pts double",
    )
    rows = scenarios.scenario_grid(ey, scen).orderBy("scenario_id", "month").collect()
    assert [(r.scenario_id, r.month) for r in rows] == [(1, "2023-07"), (1, "2023-08"), (2, "2023-07")]


def test_components_of_a_long_chain(spark):
    from skyledger.operators.graph import connected_components

    edges = spark.createDataFrame([("m", k, k + 1) for k in range(60)] + [("n", 5, 7)], "month string, src long, dst long")
    got = {(r.month, r.node): r.component for r in connected_components(edges, ["month"]).collect()}
    assert got == {**{("m", k): 0 for k in range(61)}, ("n", 5): 5, ("n", 7): 5}


def test_components_of_a_shuffled_chain_take_few_rounds(spark, monkeypatch):
    import random

    from skyledger.operators import graph

    rounds, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    ids = random.Random(5).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = graph.connected_components(edges, []).collect()
    assert sorted(r.node for r in got) == list(range(200)) and {r.component for r in got} == {0}
    assert len(rounds) < 20


def test_fuel_shock_job_stores_shocked_pools_beside_baseline(spark, sf001, workdir):
    from skyledger import jobs

    store = os.path.join(workdir, "store")
    shocked = jobs.fuel_shock_job(spark, sf001, store=store).orderBy("month").collect()
    stored = read_fact(spark, table_path(store, "fact_financials_shocked", "WN"), "fact_financials").orderBy("month").collect()
    assert shocked == stored
    base = {r.month: r.fuel_expense for r in jobs.fact_financials_job(spark, sf001).collect()}
    assert {r.month: r.fuel_expense for r in stored}["2023-07"] == pytest.approx(base["2023-07"] * 1.1)


def test_fare_sample_failures_side_table(spark, sf001, workdir):
    from skyledger import jobs

    store = os.path.join(workdir, "store")
    report = jobs.fare_sample_validation_job(spark, sf001, store=store)
    side = spark.read.parquet(table_path(store, "fare_sample_failures"))
    per_rule = {r.rule: r.n for r in side.select(F.explode("rules").alias("rule")).groupBy("rule").count()
                .withColumnRenamed("count", "n").collect()}
    totals = {r.rule: r.f for r in report.groupBy("rule").agg(F.sum("failing_rows").alias("f")).collect()}
    assert {k: v for k, v in totals.items() if v} == per_rule


def test_fare_rows_without_a_quarter_are_left_out(spark):
    seg = builders.segments(spark, [("2023-07", "AAA", "BBB", "B737-700", 1, 1.0, 1000.0, 900.0, 9)])
    raw = builders.db1b(spark, [{"passengers": 90.0}, {"passengers": 5.0, "quarter": None}])
    out = fares.fact_fares(raw, seg).where("month = '2023-07'").first()
    assert out.pax == 90.0


def test_all_carrier_run_names_carrier_and_month_without_pools(spark):
    seg = spark.createDataFrame(
        [("WN", "2023-07", "AAA", "BBB", "X", 1, 1.0, 1.0, 1.0, 1), ("ZZ", "2023-07", "AAA", "BBB", "X", 1, 1.0, 1.0, 1.0, 1)],
        "carrier string, month string, origin string, dest string, fleet_type string, departures bigint, "
        "block_hours double, ASMs double, RPMs double, pax bigint",
    )
    fin = spark.createDataFrame(
        [("WN", "2023-07", 1.0, 1.0, 1.0, 1.0, 1.0)],
        "carrier string, month string, fuel_expense double, labor_expense double, maint_expense double, "
        "station_other double, fuel_gallons double",
    )
    far = builders.fares(spark, []).withColumn("carrier", F.lit("WN"))
    with pytest.raises(Exception, match="ZZ 2023-07"):
        economics.route_economics(seg, fin, far, keys=["carrier"]).collect()


def test_custom_rules_use_any_driver_and_unnormalized_weights(spark):
    from skyledger.plans.quality import weighted_allocation

    seg = builders.segments(spark, [
        ("2023-07", "A1", "B1", "B737-700", 1, 1.0, 10.0, 5.0, 30),
        ("2023-07", "A2", "B2", "B737-800", 3, 1.0, 10.0, 5.0, 10),
    ])
    fin = builders.financials(spark, [("2023-07", 100.0, 100.0, 100.0, 100.0, 0.0)])
    rules = AllocationRules(weights={"labor": {"pax": 1.0, "departures": 1.0}, "station": {"fuel_driver": 0.5}})
    out = {(r.origin, r.pool): r.cost for r in weighted_allocation(seg, fin, rules).collect()}
    assert out[("A1", "labor")] == pytest.approx(100.0 * (30 / 40 + 1 / 4))
    assert out[("A2", "labor")] == pytest.approx(100.0 * (10 / 40 + 3 / 4))
    assert out[("A1", "station")] == pytest.approx(100.0 * 0.5 * 800 / (800 + 880))
    assert {p for _, p in out} == {"labor", "station"}


def test_pattern_fallback_matches_reference_sql():
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE VIEW p52_expenses AS SELECT 'WN' AS carrier, 1.0 AS maint_personnel, 2.0 AS \"Station Costs\"")
    got = sorted(tuple(r) for r in con.execute(financials.OPEX_COLUMN_SELECTION_SQL).fetchall())
    pools = opex_pool_columns(["carrier", "maint_personnel", "Station Costs"])
    want = sorted((p, c) for p, cols in pools.items() for c in cols)
    assert got == want == [("labor", "maint_personnel"), ("maintenance", "maint_personnel"), ("station", "Station Costs")]


def test_repeated_rows_are_counted_over_many_tasks(spark):
    from skyledger.plans.quality import duplicate_extract_rows

    rows = [("a.csv", 1.0, None)] * 3 + [("a.csv", None, 1.0), ("b.csv", 0.0, 2.0), ("b.csv", -0.0, 2.0), (None, None, None)]
    table = spark.createDataFrame(rows, "source_file string, seats double, passengers double")
    got = {tuple(r) for r in duplicate_extract_rows(table, rows_per_task=2).collect()}
    assert got == {("a.csv", 4, 2, 2), ("b.csv", 2, 1, 1), (None, 1, 1, 0)}
