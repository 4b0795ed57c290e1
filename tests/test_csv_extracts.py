"""CSV extracts as users download them: several traffic files, drifting headers, missing fields."""

import os

import pytest

from skyledger import jobs
from skyledger.sources.tables import read_raw

# Made up for the test: two layouts of one traffic extract, with a row that comes twice and values that are missing.
FIRST = """YEAR,MONTH,CARRIER,ORIGIN,DEST,AIRCRAFT_TYPE,DEPARTURES_PERFORMED,RAMP_TO_RAMP,SEATS,PASSENGERS,DISTANCE
2023,7,WN,AAA,BBB,B737-700,10,600,1000,800,500
2023,7,WN,AAA,BBB,B737-700,10,600,1000,800,500
2023,7, wn ,AAA,BBB,B737-800,NaN,60,100,,500
"""
SECOND = """ Distance , Passengers ,Seats,ramp_to_ramp,Departures Performed,aircraft-type,dest,origin,carrier,month,year,Note
500,80,100,60,1,B737-700,BBB,AAA,WN,8,2023,x
"""
FUEL = "YEAR,MONTH,CARRIER,SDOMGALLONS,SDOMCOST\n2023,7,WN,10,100\n2023,7,WN,NaN,NaN\n2023,8,WN,1,12000000.5\n"
OPEX = "YEAR,QUARTER,CARRIER,PILOTFLYOPS,TOTDIRMAINT,TOTAIROPEXPENSES\n2023,3,WN,3,6,9\n"
FARES = "YEAR,QUARTER,RPCARRIER,ORIGIN,DEST,PAX,MKTFARE\n2023,3,WN,AAA,BBB,84,1.05E4\n"


@pytest.fixture
def extracts(tmp_path):
    for name, text in {
        "t100_segments_a.csv": FIRST, "t100_segments_b.csv": SECOND, "p12a_fuel.csv": FUEL, "p52_expenses.csv": OPEX,
        "db1b_markets.csv": FARES,
    }.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_traffic_files_of_different_layouts_are_one_extract(spark, extracts):
    rows = {(r.month, r.fleet_type): r for r in jobs.fact_segments_job(spark, extracts).collect()}
    assert set(rows) == {("2023-07", "B737-700"), ("2023-07", "B737-800"), ("2023-08", "B737-700")}
    twice = rows["2023-07", "B737-700"]
    assert (twice.departures, twice.block_hours, twice.ASMs, twice.pax) == (20, 20.0, 1_000_000.0, 1600)
    other = rows["2023-07", "B737-800"]
    assert (other.departures, other.ASMs, other.pax) == (0, 50_000.0, 0)
    assert rows["2023-08", "B737-700"].RPMs == 40_000.0


def test_economics_need_no_scenarios_and_take_nan_as_missing(spark, extracts):
    fuel = {r.month: (r.fuel_expense, r.fuel_gallons) for r in jobs.monthly_fuel_job(spark, extracts).collect()}
    assert fuel == {"2023-07": (100.0, 10.0), "2023-08": (12_000_000.5, 1.0)}
    economics = jobs.route_economics_job(spark, extracts).collect()
    assert len(economics) == 3
    # 1680 passengers flew in the quarter, 80 of them in August; the fare total is split the same way.
    august = next(r for r in economics if r.month == "2023-08")
    assert august.revenue == pytest.approx(10_500 * 80 / 1680)
    assert (august.fuel_cost, august.labor_cost, august.maint_cost) == pytest.approx((12_000_000.5, 1000, 2000))


@pytest.mark.parametrize("name,text,lost,field", [
    ("t100_segments_b.csv", SECOND, " Distance ", "distance"),
    ("p12a_fuel.csv", FUEL, "SDOMCOST", "sdomt_cost"),
    ("db1b_markets.csv", FARES, "PAX", "passengers"),
])
def test_a_file_without_a_needed_field_is_named(spark, extracts, name, text, lost, field):
    with open(os.path.join(extracts, name), "w") as f:
        f.write(text.replace(lost, "OTHER", 1))
    with pytest.raises(KeyError, match=f"{name} has no column for {field}"):
        jobs.route_economics_job(spark, extracts)


def test_expense_files_must_agree_on_their_pools(spark, extracts):
    with open(os.path.join(extracts, "p52_expenses_2.csv"), "w") as f:
        f.write("YEAR,QUARTER,CARRIER,WAGES,TOTDIRMAINT,TOTAIROPEXPENSES\n2023,4,WN,3,6,9\n")
    with pytest.raises(ValueError, match="different columns"):
        read_raw(spark, extracts, "p52_expenses")
