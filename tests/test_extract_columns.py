"""Extracts with other column names, fewer columns or stored as CSV give the same facts."""

import os

import pytest

from skyledger import jobs
from skyledger.sources.tables import read_raw

TABLES = ("t100_segments", "db1b_markets", "p12a_fuel", "p52_expenses", "scenarios")
OTHER_NAMES = {
    "sdomt_gallons": "STDOMGALLONS", "sdomt_cost": "STDOMCOST", "passengers": "PAX", "market_fare": "MKTFARE",
    "reporting_carrier": "RPCARRIER", "pilot_fly_ops": "PILOTFLYOPS", "oth_flt_fly_ops": "OTHFLTFLYOPS",
    "benefits_fly_ops": "BENEFITSFLYOPS", "tot_dir_maint": "TOTDIRMAINT", "tot_air_op_expenses": "TOTAIROPEXPENSES",
}
NEEDED = (
    "year", "month", "carrier", "origin", "dest", "aircraft_type", "departures_performed", "seats", "passengers",
    "distance", "ramp_to_ramp", "air_time",
)


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module", params=["parquet", "csv"])
def renamed(request, spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("renamed"))
    for name in TABLES:
        table = read_raw(spark, small, name)
        if name == "t100_segments":
            table = table.select(*NEEDED)
        elif name != "scenarios":
            table = table.withColumnsRenamed(OTHER_NAMES)
        getattr(table.write.option("header", True), request.param)(f"{root}/{name}.{request.param}")
    return root


@pytest.mark.parametrize("job", ["fact_segments_job", "monthly_fuel_job", "monthly_opex_job", "fact_fares_job"])
def test_same_facts_under_other_names(spark, small, renamed, job):
    rows = lambda root: sorted(tuple(r) for r in getattr(jobs, job)(spark, root).collect())
    got, want = rows(renamed), rows(small)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert all(x == y or x == pytest.approx(y, rel=1e-9) for x, y in zip(a, b))


def test_chosen_expense_columns_are_named_as_stored(spark, renamed):
    assert "PILOTFLYOPS" in {r.column_name for r in jobs.opex_column_selection_job(spark, renamed).collect()}


def test_fuel_without_a_cost_column_fails_by_name(spark, small, tmp_path):
    for name in TABLES:
        table = read_raw(spark, small, name)
        if name == "p12a_fuel":
            table = table.drop("sdomt_cost", "total_cost", "tint_cost")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(KeyError, match="fuel cost"):
        jobs.monthly_fuel_job(spark, str(tmp_path))
