"""Entry points: one function per job, taking a Spark session and the folder of raw extracts.

Each job reads the raw Parquet or CSV extracts under ``root`` (``t100_segments``,
``db1b_markets``, ``p12a_fuel``, ``p52_expenses``, ``scenarios``) and returns a
DataFrame. Most store an intermediate table while it is being built. Jobs for
facts and monthly reports also write their result under ``store``, by default a
new folder inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.rules import DEFAULT_RULES
from skyledger.plans import (
    carriers,
    clean_load,
    economics,
    fares,
    financials,
    fits,
    fleet_costs,
    month_end,
    network,
    outlook,
    pricing,
    profit,
    quality,
    refresh,
    reports,
    robustness,
    sampling,
    scenarios,
    segments,
)
from skyledger.plans.facts import AllCarrierFacts, CarrierFacts, store_segments_all_carriers
from skyledger.session import cut_lineage
from skyledger.sources.sinks import default_store, table_path, write_partitioned
from skyledger.sources.tables import Extracts


def _facts(spark: SparkSession, root: str, carrier: str, month: str | None = None) -> CarrierFacts:
    return CarrierFacts.load(spark, root, carrier, month=month)


def _stored(spark: SparkSession, fact: DataFrame, store: str | None, name: str, carrier: str) -> DataFrame:
    return refresh.store_fact(fact, store or default_store(spark), name, carrier)


# Fact tables -----------------------------------------------------------------

def fact_segments_job(spark: SparkSession, root: str, carrier: str = "WN", store: str | None = None) -> DataFrame:
    """Monthly activity of one carrier; only the months that the extract has are replaced in the store."""
    return _stored(spark, segments.fact_segments(Extracts.load(spark, root).t100, carrier), store, "fact_segments", carrier)


def fact_segments_all_carriers_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    rows = segments.fact_segments_all_carriers(Extracts.load(spark, root).t100)
    return write_partitioned(rows, table_path(store or default_store(spark), "fact_segments_all_carriers"), replace="all")


def monthly_fuel_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return _facts(spark, root, carrier).fuel


def monthly_opex_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return _facts(spark, root, carrier).opex


def fact_financials_job(spark: SparkSession, root: str, carrier: str = "WN", store: str | None = None) -> DataFrame:
    return _stored(spark, _facts(spark, root, carrier).financials, store, "fact_financials", carrier)


def carrier_monthly_pools_job(spark: SparkSession, root: str) -> DataFrame:
    return AllCarrierFacts.load(spark, root).financials


def fact_fares_job(spark: SparkSession, root: str, carrier: str = "WN", store: str | None = None) -> DataFrame:
    return _stored(spark, _facts(spark, root, carrier).fares, store, "fact_fares", carrier)


def route_economics_job(spark: SparkSession, root: str, carrier: str = "WN", store: str | None = None) -> DataFrame:
    return _stored(spark, _facts(spark, root, carrier).economics, store, "fact_route_economics", carrier)


def route_economics_all_carriers_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    rows = AllCarrierFacts.load(spark, root).economics
    path = table_path(store or default_store(spark), "fact_route_economics_all_carriers")
    return write_partitioned(rows, path, replace="all")


def allocate_month_job(
    spark: SparkSession, root: str, month: str = "2023-07", carrier: str = "WN", store: str | None = None
) -> DataFrame:
    return refresh.allocate_month_and_store(spark, root, store or default_store(spark), month, carrier)


def segment_rollup_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return segments.segment_rollup(Extracts.load(spark, root).t100, carrier)


def distinct_periods_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return segments.distinct_periods(_facts(spark, root, carrier).segments)


def opex_rollup_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return financials.quarterly_opex(Extracts.load(spark, root).p52, carrier)


def fare_rollup_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return fares.fare_rollup(Extracts.load(spark, root).db1b, carrier)


def segments_with_fares_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return economics.priced_segments(f.segments, f.fares, f.rules)


def market_traffic_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return _facts(spark, root, carrier).market


def quarter_share_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return segments.quarter_share(_facts(spark, root, carrier).segments)


def driver_totals_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return segments.driver_totals(_facts(spark, root, carrier).segments)


def fleet_utilization_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return segments.fleet_utilization(_facts(spark, root, carrier).segments)


def route_entry_exit_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return segments.route_entry_exit(_facts(spark, root, carrier).segments)


def source_month_coverage_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return financials.source_month_coverage(f.segments, f.fuel, f.opex, f.extracts.db1b, carrier)


def opex_column_selection_job(spark: SparkSession, root: str) -> DataFrame:
    return financials.opex_column_selection(spark, Extracts.load(spark, root).p52)


# Fares ---------------------------------------------------------------------------

def fare_confidence_summary_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return fares.fare_confidence_summary(_facts(spark, root, carrier).fares)


def unflown_fare_markets_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return fares.unflown_fare_markets(f.fares, f.segments)


def fare_stage_curve_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return fares.fare_stage_curve(_facts(spark, root, carrier).fares_traffic)


# Reports -------------------------------------------------------------------------

def top_routes_job(
    spark: SparkSession, root: str, month: str = "2023-07", k: int = 20, carrier: str = "WN", store: str | None = None
) -> DataFrame:
    report = reports.top_routes(_facts(spark, root, carrier, month).economics, month, k)
    return refresh.store_report(report, store or default_store(spark), f"top{k}_routes/{month}", carrier)


def bottom_routes_job(
    spark: SparkSession, root: str, month: str = "2023-07", k: int = 20, carrier: str = "WN", store: str | None = None
) -> DataFrame:
    report = reports.bottom_routes(_facts(spark, root, carrier, month).economics, month, k)
    return refresh.store_report(report, store or default_store(spark), f"bottom{k}_routes/{month}", carrier)


def top_routes_by_month_job(spark: SparkSession, root: str, k: int = 20, carrier: str = "WN") -> DataFrame:
    return reports.top_routes_by_month(_facts(spark, root, carrier).economics, k)


def stage_curve_job(
    spark: SparkSession, root: str, month: str = "2023-07", carrier: str = "WN", store: str | None = None
) -> DataFrame:
    report = reports.stage_curve(_facts(spark, root, carrier, month).economics, month)
    return refresh.store_report(report, store or default_store(spark), f"stage_curve/{month}", carrier)


def stage_curve_by_month_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.stage_curve_by_month(_facts(spark, root, carrier).economics)


def route_stage_bins_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.route_stage_bins(_facts(spark, root, carrier).economics)


def network_summary_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.network_summary(_facts(spark, root, carrier).economics)


def monthly_network_pnl_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.monthly_network_pnl(_facts(spark, root, carrier).economics)


def cost_mix_by_month_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.cost_mix_by_month(_facts(spark, root, carrier).economics)


def route_margin_trend_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.route_margin_trend(_facts(spark, root, carrier).economics)


def route_year_summary_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.route_year_summary(_facts(spark, root, carrier).economics)


def quarterly_route_economics_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.quarterly_route_economics(_facts(spark, root, carrier).economics)


def fleet_economics_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.fleet_economics(_facts(spark, root, carrier).economics)


def station_economics_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.station_economics(_facts(spark, root, carrier).economics)


def directional_pairs_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.directional_pairs(_facts(spark, root, carrier).economics)


def unprofitable_streaks_job(spark: SparkSession, root: str, min_length: int = 3, carrier: str = "WN") -> DataFrame:
    return reports.unprofitable_streaks(_facts(spark, root, carrier).economics, min_length)


def margin_bridge_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.margin_bridge(_facts(spark, root, carrier).economics)


def route_margin_volatility_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return reports.route_margin_volatility(_facts(spark, root, carrier).economics)


def fleet_matched_economics_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return fleet_costs.fleet_matched_economics(f.economics, f.extracts.p52, carrier)


def route_contribution_pareto_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return profit.route_contribution_pareto(_facts(spark, root, carrier).economics)


def revenue_variance_drivers_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return profit.revenue_variance_drivers(_facts(spark, root, carrier).economics)


def station_cost_drivers_job(spark: SparkSession, root: str, threshold: float = 0.1, carrier: str = "WN") -> DataFrame:
    return profit.station_cost_drivers(_facts(spark, root, carrier).economics, threshold)


def new_route_screen_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return outlook.new_route_screen(f.extracts.db1b, f.segments, f.economics, carrier)


def route_pnl_forecast_job(spark: SparkSession, root: str, horizon: int = 3, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return outlook.route_pnl_forecast(f.economics, f.financials, horizon)


# Scenarios ---------------------------------------------------------------------------

def fuel_shock_job(
    spark: SparkSession, root: str, month: str = "2023-07", pct: float = 10.0, carrier: str = "WN",
    store: str | None = None,
) -> DataFrame:
    """Shocked pools, also stored as their own table beside (never over) the baseline pools."""
    shocked = scenarios.fuel_shock(_facts(spark, root, carrier).financials, month, pct)
    refresh.write_fuel_shock(shocked, store or default_store(spark), carrier)
    return shocked


def load_factor_shock_job(spark: SparkSession, root: str, month: str = "2023-07", pts: float = 2.0, carrier: str = "WN") -> DataFrame:
    return scenarios.load_factor_shock(_facts(spark, root, carrier, month).economics_with_yield, month, pts)


def scenario_compare_job(spark: SparkSession, root: str, month: str = "2023-07", pct: float = 10.0, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier, month)
    return scenarios.scenario_compare(f.segments, f.financials, f.fares, month, pct)


def scenario_grid_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return scenarios.scenario_grid(f.economics_with_yield, f.extracts.scenarios)


def scenario_top_routes_job(spark: SparkSession, root: str, k: int = 10, carrier: str = "WN") -> DataFrame:
    return scenarios.scenario_top_routes(scenario_grid_job(spark, root, carrier), k)


def scenario_network_summary_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return scenarios.scenario_network_summary(scenario_grid_job(spark, root, carrier))


def network_sensitivity_grid_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return scenarios.network_sensitivity_grid(_facts(spark, root, carrier).economics_with_yield)


def breakeven_fuel_change_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return scenarios.breakeven_fuel_change(_facts(spark, root, carrier).economics)


def breakeven_load_factor_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return scenarios.breakeven_load_factor(_facts(spark, root, carrier).economics)


def fare_based_revenue_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return scenarios.fare_based_revenue(f.economics, f.fares)


# Quality, audits and reconciliation --------------------------------------------------

def quality_checks_job(spark: SparkSession, root: str, carrier: str = "WN", strict: bool = False) -> DataFrame:
    """The report of both rules; violated rules are named in a warning, or stop the run if ``strict``."""
    report = cut_lineage(quality.quality_checks(_facts(spark, root, carrier).segments))
    quality.enforce_quality_checks(report, strict)
    return report


def clean_segment_load_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Clean monthly activity of every carrier; broken rows are stored beside it with their reasons."""
    return clean_load.clean_segment_load(Extracts.load(spark, root).t100, store or default_store(spark))


def month_close_job(
    spark: SparkSession, root: str, carrier: str = "WN", tolerance: float = 0.02, store: str | None = None
) -> DataFrame:
    """Which months can be published; their route economics are stored, those of other months are left as they were."""
    return month_end.month_close(Extracts.load(spark, root), store or default_store(spark), carrier, tolerance)


def month_restatement_history_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return month_end.month_restatement_history(Extracts.load(spark, root), carrier)


def raw_segment_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_segment_validation(Extracts.load(spark, root).t100)


def duplicate_extract_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_extract_rows(Extracts.load(spark, root).t100)


def carrier_code_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.carrier_code_audit(Extracts.load(spark, root).t100)


def late_row_audit_job(spark: SparkSession, root: str, cutoff_days: int = 120) -> DataFrame:
    return quality.late_row_audit(Extracts.load(spark, root).t100, cutoff_days)


def fare_sample_validation_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rule failures per quarter; the failing rows, with their rules, are stored as a side table."""
    db1b = Extracts.load(spark, root).db1b
    refresh.write_side_table(quality.fare_sample_failures(db1b), store or default_store(spark), "fare_sample_failures")
    return quality.fare_sample_validation(db1b)


def reconciliation_job(spark: SparkSession, root: str, tolerance: float = 0.02, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return quality.reconciliation(f.economics, f.financials, tolerance)


def residual_spread_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return quality.residual_spread(f.economics, f.financials)


def gallon_calibration_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return quality.gallon_calibration(f.economics, f.financials)


def weighted_allocation_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return quality.weighted_allocation(f.segments, f.financials, DEFAULT_RULES)


# Carriers and markets ------------------------------------------------------------------

def carrier_market_share_job(spark: SparkSession, root: str) -> DataFrame:
    return carriers.carrier_market_share(AllCarrierFacts.load(spark, root).segments)


def market_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return carriers.market_concentration(carrier_market_share_job(spark, root))


def carrier_unit_benchmark_job(spark: SparkSession, root: str) -> DataFrame:
    return carriers.carrier_unit_benchmark(AllCarrierFacts.load(spark, root).economics)


def rival_entry_impact_job(spark: SparkSession, root: str, carrier: str = "WN", months: int = 3) -> DataFrame:
    every = AllCarrierFacts.load(spark, root)
    return carriers.rival_entry_impact(every.segments, every.of(carrier).economics, carrier, months)


def connecting_revenue_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return pricing.connecting_revenue(f.extracts.db1b, f.segments, carrier)


def price_response_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return pricing.price_response(f.extracts.db1b, f.segments, carrier)


def ranking_robustness_job(spark: SparkSession, root: str, k: int = 20, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return robustness.ranking_robustness(f.segments, f.financials, f.fares, k)


def fare_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return sampling.fare_percentiles(Extracts.load(spark, root).db1b)


def approx_market_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sampling.approx_market_counts(Extracts.load(spark, root).db1b)


def heavy_hitter_markets_job(spark: SparkSession, root: str) -> DataFrame:
    return sampling.heavy_hitter_markets(Extracts.load(spark, root).db1b)


# Network and fits ----------------------------------------------------------------------

def network_components_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return network.network_components(_facts(spark, root, carrier).segments)


def network_reach_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return network.network_reach(_facts(spark, root, carrier).segments)


def burn_rate_calibration_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return fits.burn_rate_calibration(spark, f.segments, f.financials)


def driver_rate_fit_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    f = _facts(spark, root, carrier)
    return fits.driver_rate_fit(f.segments, f.financials)


def yield_curve_fit_job(spark: SparkSession, root: str, carrier: str = "WN") -> DataFrame:
    return fits.yield_curve_fit(_facts(spark, root, carrier).fares_traffic)


def route_demand_forecast_job(spark: SparkSession, root: str, horizon: int = 3, carrier: str = "WN") -> DataFrame:
    return fits.route_demand_forecast(_facts(spark, root, carrier).segments, horizon)


# Stored refreshes -----------------------------------------------------------------------

def end_to_end_refresh_job(
    spark: SparkSession, root: str, carrier: str = "WN", month: str = "2023-07", store: str | None = None
) -> DataFrame:
    return refresh.end_to_end_refresh(spark, root, store or default_store(spark), carrier, month)


def restated_month_refresh_job(
    spark: SparkSession, root: str, month: str = "2023-07", carrier: str = "WN", store: str | None = None
) -> DataFrame:
    return refresh.restated_month_refresh(spark, root, store or default_store(spark), month, carrier)


def store_fact_segments_all_carriers(spark: SparkSession, root: str, store: str) -> None:
    """One scan of the raw traffic for all carriers, stored by month and sorted by carrier."""
    store_segments_all_carriers(Extracts.load(spark, root).t100, table_path(store, "fact_segments_all_carriers"))


def store_route_economics_all_carriers(spark: SparkSession, root: str, store: str) -> None:
    write_partitioned(AllCarrierFacts.load(spark, root).economics, table_path(store, "fact_route_economics_all_carriers"), replace="all")

