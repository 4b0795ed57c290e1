"""Stored tables after later writes: months that vanish, writes that stop half way, carriers side by side."""

import os
import re

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.plans.facts import CarrierFacts
from skyledger.sources.sinks import read_partitioned, table_path, unused_folders, write_partitioned
from skyledger.sources.tables import read_fact, read_raw


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def without_december(spark, small, tmp_path):
    """The extracts without any flight of 2024-12."""
    root = str(tmp_path / "extracts")
    for name in ("db1b_markets", "p12a_fuel", "p52_expenses", "scenarios"):
        read_raw(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    flights = read_raw(spark, small, "t100_segments")
    flights.where("not (year = 2024 and month <=> 12)").write.parquet(f"{root}/t100_segments.parquet")
    return root


def _months(df):
    return {r.month for r in df.select("month").distinct().collect()}


def test_a_month_that_left_the_extracts_leaves_the_store(spark, small, without_december, tmp_path):
    store = str(tmp_path / "store")
    before = _months(jobs.end_to_end_refresh_job(spark, small, store=store))
    assert jobs.restated_month_refresh_job(spark, without_december, "2024-12", store=store).count() == 0
    assert _months(CarrierFacts.from_store(spark, small, store).economics) == before - {"2024-12"}
    assert _months(jobs.end_to_end_refresh_job(spark, without_december, store=store)) == before - {"2024-12"}


def test_a_write_that_stopped_half_way_is_not_read(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda month, value: spark.range(1).select(F.lit(month).alias("month"), F.lit(value).alias("value"))
    write_partitioned(rows("2024-01", 1).union(rows("2024-02", 2)), path)
    # Made up for the test: rows of a write that never came to its last step.
    rows("2024-01", 9).write.partitionBy("month").parquet(f"{path}/rows/run=stopped")
    read = lambda: sorted(tuple(r) for r in read_partitioned(spark, path, rows("", 0).schema).collect())
    assert read() == [("2024-01", 1), ("2024-02", 2)]
    write_partitioned(rows("2024-01", 3), path)
    assert read() == [("2024-01", 3), ("2024-02", 2)]
    write_partitioned(rows("2024-03", 4), path, replace=["2024-01"])
    assert read() == [("2024-02", 2), ("2024-03", 4)]
    write_partitioned(rows("2024-04", 5), path, replace="all")
    assert read() == [("2024-04", 5)]
    write_partitioned(rows("2024-04", 5).limit(0), path, replace="all")
    assert read() == []


def test_facts_of_a_later_extract_join_the_stored_months(spark, small, tmp_path):
    flights = read_raw(spark, small, "t100_segments")
    for year in (2023, 2024):
        flights.where(f"year = {year}").write.parquet(f"{tmp_path}/{year}/t100_segments.parquet")
        own = _months(jobs.fact_segments_job(spark, f"{tmp_path}/{year}", store=f"{tmp_path}/store"))
        assert own == {f"{year}-{m:02d}" for m in range(1, 13)}
    assert len(_months(read_fact(spark, table_path(f"{tmp_path}/store", "fact_segments", "WN"), "fact_segments"))) == 24


def test_readers_open_the_newest_files_only_and_old_ones_go(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda value: spark.range(3).select(F.format_string("2024-%02d", F.col("id") + 1).alias("month"), F.lit(value).alias("value"))
    run = lambda df: {re.search("run=[0-9a-f]+", f)[0] for f in df.inputFiles()}
    first = run(write_partitioned(rows(1), path))
    second = write_partitioned(rows(2), path)
    table = read_partitioned(spark, path, second.schema)
    assert run(table) == run(second) != first
    # The table as it was before the last write can still be read; what is older is gone.
    assert set(os.listdir(f"{path}/rows")) == first | run(second)
    last = write_partitioned(rows(3).where("month = '2024-02'"), path)
    assert set(os.listdir(f"{path}/rows")) == run(second) | run(last)
    assert sorted(r.value for r in table.collect()) == [2, 2, 2]
    assert sorted(r.value for r in read_partitioned(spark, path, second.schema).collect()) == [2, 2, 3]
    # Made up for the test: what a stopped write of another process left.
    rows(9).write.partitionBy("month").parquet(f"{path}/rows/run=stopped")
    assert [os.path.basename(f) for f in unused_folders(spark, path)] == ["run=stopped"]


def test_carriers_do_not_share_stored_tables(spark, small, tmp_path):
    store = str(tmp_path / "store")
    other = read_raw(spark, small, "t100_segments").where("carrier = upper(trim(carrier)) and carrier <> 'WN'").first().carrier
    rows = jobs.fact_segments_job(spark, small, "WN", store=store).count()
    assert jobs.fact_segments_job(spark, small, other, store=store).count() > 0
    assert read_fact(spark, table_path(store, "fact_segments", "WN"), "fact_segments").count() == rows


def test_route_economics_reads_the_fares_once(spark, small):
    facts = CarrierFacts.load(spark, small)
    plan = facts.economics._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*market_fare", plan)) == 1


def test_reports_on_one_month_filter_the_raw_scans(spark, small):
    facts = CarrierFacts.load(spark, small, materialize=False, month="2023-07")
    plan = facts.segments._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,2023)" in plan and "GreaterThanOrEqual(month,7)" in plan
