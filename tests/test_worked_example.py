"""Three made-up routes in one month, with costs that come out in round numbers.

Block hours are 100, 100 and 200, departures 60, 40 and 100, passengers 6,000,
4,000 and 10,000. So labor (0.7 block hours, 0.3 departures) splits 26.5, 23.5
and 50 percent, maintenance 25, 25 and 50, and station cost 30, 20 and 50. Fuel
drivers are block hours times the fleet's burn rate: 80,000, 80,000 and 176,000.
Every route is 600 miles long.
"""

import pytest

import builders
from skyledger.plans import economics, reports, scenarios

MONTH = "2023-07"
SEGMENTS = [
    (MONTH, "GEG", "BOI", "B737-700", 60, 100.0, 5e6, 3.6e6, 6000),
    (MONTH, "BOI", "GEG", "B737-700", 40, 100.0, 5e6, 2.4e6, 4000),
    (MONTH, "BOI", "RNO", "B737-800", 100, 200.0, 10e6, 6e6, 10000),
]
FARES = [
    (MONTH, "GEG", "BOI", 0.25, 150.0, 6000.0, None, None),
    (MONTH, "BOI", "GEG", 0.50, 300.0, 4000.0, None, None),
    (MONTH, "BOI", "RNO", 0.40, 240.0, 10000.0, None, None),
]
POOLS = [(MONTH, 3_360_000.0, 1_000_000.0, 400_000.0, 600_000.0, 1e6)]

# Thousands of dollars: revenue, fuel, labor, maintenance, station, total, margin.
EXPECTED = {
    ("GEG", "BOI"): (900, 800, 265, 100, 180, 1345, -445),
    ("BOI", "GEG"): (1200, 800, 235, 100, 120, 1255, -55),
    ("BOI", "RNO"): (2400, 1760, 500, 200, 300, 2760, -360),
}
COLUMNS = ("revenue", "fuel_cost", "labor_cost", "maint_cost", "station_cost", "total_cost", "margin")


@pytest.fixture(scope="module")
def facts(spark):
    return builders.segments(spark, SEGMENTS), builders.financials(spark, POOLS), builders.fares(spark, FARES)


def test_costs_and_margins(facts):
    rows = {(r.origin, r.dest): r for r in economics.route_economics(*facts).collect()}
    assert {k: tuple(round(r[c] / 1000, 6) for c in COLUMNS) for k, r in rows.items()} == EXPECTED
    assert rows["BOI", "GEG"].rasm == pytest.approx(0.24)
    assert rows["BOI", "GEG"].casm == pytest.approx(0.251)


def test_dearer_fuel_takes_a_tenth_of_fuel_cost_from_the_margin(facts, spark):
    segments, pools, fares = facts
    shocked = economics.route_economics(segments, scenarios.fuel_shock(pools, MONTH, 10), fares)
    assert {(r.origin, r.dest): round(r.margin / 1000, 6) for r in shocked.collect()} == {
        ("GEG", "BOI"): -525, ("BOI", "GEG"): -135, ("BOI", "RNO"): -536
    }
    compared = scenarios.scenario_compare(segments, pools, fares).collect()
    assert sorted(r.d_margin for r in compared) == [-176_000, -80_000, -80_000]


def test_all_routes_fall_into_one_stage_band(facts):
    curve = {r.stage_bin: r for r in reports.stage_curve(economics.route_economics(*facts), MONTH).collect()}
    band = curve.pop("500-750")
    assert (band.routes, band.asm_m) == (3, pytest.approx(20))
    assert (band.rasm, band.casm) == (pytest.approx(0.225), pytest.approx(0.268))
    assert len(curve) == 7 and all(r.routes == 0 for r in curve.values())
