"""Every job with reference SQL agrees with DuckDB on the sf0.01 tables and on the odd tables."""

import pytest

from helpers import compare_with_sql
from skyledger import jobs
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
    reports,
    robustness,
    sampling,
    scenarios,
    segments,
)

SEG = ["month", "origin", "dest", "fleet_type"]
MKT = ["month", "origin", "dest"]

CASES = {
    "fact_segments": (jobs.fact_segments_job, segments.FACT_SEGMENTS_SQL, SEG),
    "fact_segments_all_carriers": (jobs.fact_segments_all_carriers_job, segments.FACT_SEGMENTS_ALL_CARRIERS_SQL, ["carrier", *SEG]),
    "market_traffic": (jobs.market_traffic_job, segments.MARKET_TRAFFIC_SQL, MKT),
    "quarter_share": (jobs.quarter_share_job, segments.QUARTER_SHARE_SQL, MKT),
    "driver_totals": (jobs.driver_totals_job, segments.DRIVER_TOTALS_SQL, ["month"]),
    "fleet_utilization": (jobs.fleet_utilization_job, segments.FLEET_UTILIZATION_SQL, ["month", "fleet_type"]),
    "route_entry_exit": (jobs.route_entry_exit_job, segments.ROUTE_ENTRY_EXIT_SQL, ["origin", "dest"]),
    "monthly_fuel": (jobs.monthly_fuel_job, financials.MONTHLY_FUEL_SQL, ["month"]),
    "monthly_opex": (jobs.monthly_opex_job, financials.MONTHLY_OPEX_SQL, ["month"]),
    "opex_column_selection": (jobs.opex_column_selection_job, financials.OPEX_COLUMN_SELECTION_SQL, ["pool", "column_name"]),
    "fact_financials": (jobs.fact_financials_job, financials.FACT_FINANCIALS_SQL, ["month"]),
    "fact_fares": (jobs.fact_fares_job, fares.FACT_FARES_SQL, MKT),
    "fare_confidence_summary": (jobs.fare_confidence_summary_job, fares.FARE_CONFIDENCE_SUMMARY_SQL, ["month", "confidence"]),
    "unflown_fare_markets": (jobs.unflown_fare_markets_job, fares.UNFLOWN_FARE_MARKETS_SQL, MKT),
    "fare_stage_curve": (jobs.fare_stage_curve_job, fares.FARE_STAGE_CURVE_SQL, ["month", "stage_bin"]),
    "route_economics": (jobs.route_economics_job, economics.ROUTE_ECONOMICS_SQL, SEG),
    "top_routes": (jobs.top_routes_job, reports.TOP_ROUTES_SQL, SEG),
    "bottom_routes": (jobs.bottom_routes_job, reports.BOTTOM_ROUTES_SQL, SEG),
    "top_routes_by_month": (jobs.top_routes_by_month_job, reports.TOP_ROUTES_BY_MONTH_SQL, ["month", "rank"]),
    "stage_curve": (jobs.stage_curve_job, reports.STAGE_CURVE_SQL, ["stage_bin"]),
    "stage_curve_by_month": (jobs.stage_curve_by_month_job, reports.STAGE_CURVE_BY_MONTH_SQL, ["month", "stage_bin"]),
    "route_stage_bins": (jobs.route_stage_bins_job, reports.ROUTE_STAGE_BINS_SQL, SEG),
    "network_summary": (jobs.network_summary_job, reports.NETWORK_SUMMARY_SQL, ["month"]),
    "monthly_network_pnl": (jobs.monthly_network_pnl_job, reports.MONTHLY_NETWORK_PNL_SQL, ["month"]),
    "cost_mix_by_month": (jobs.cost_mix_by_month_job, reports.COST_MIX_BY_MONTH_SQL, ["month", "bucket"]),
    "route_margin_trend": (jobs.route_margin_trend_job, reports.ROUTE_MARGIN_TREND_SQL, SEG),
    "route_year_summary": (jobs.route_year_summary_job, reports.ROUTE_YEAR_SUMMARY_SQL, ["year", "origin", "dest"]),
    "quarterly_route_economics": (
        jobs.quarterly_route_economics_job, reports.QUARTERLY_ROUTE_ECONOMICS_SQL,
        ["year", "quarter", "origin", "dest", "fleet_type"],
    ),
    "fleet_economics": (jobs.fleet_economics_job, reports.FLEET_ECONOMICS_SQL, ["month", "fleet_type"]),
    "station_economics": (jobs.station_economics_job, reports.STATION_ECONOMICS_SQL, ["month", "origin"]),
    "directional_pairs": (jobs.directional_pairs_job, reports.DIRECTIONAL_PAIRS_SQL, ["month", "airport_a", "airport_b"]),
    "unprofitable_streaks": (jobs.unprofitable_streaks_job, reports.UNPROFITABLE_STREAKS_SQL, ["origin", "dest", "start_month"]),
    "fuel_shock": (jobs.fuel_shock_job, scenarios.FUEL_SHOCK_SQL, ["month"]),
    "load_factor_shock": (jobs.load_factor_shock_job, scenarios.LOAD_FACTOR_SHOCK_SQL, SEG),
    "scenario_grid": (jobs.scenario_grid_job, scenarios.SCENARIO_GRID_SQL, ["scenario_id", *SEG]),
    "scenario_top_routes": (jobs.scenario_top_routes_job, scenarios.SCENARIO_TOP_ROUTES_SQL, ["scenario_id", "month", "rank"]),
    "scenario_network_summary": (jobs.scenario_network_summary_job, scenarios.SCENARIO_NETWORK_SUMMARY_SQL, ["scenario_id", "month"]),
    "scenario_compare": (jobs.scenario_compare_job, scenarios.SCENARIO_COMPARE_SQL, SEG),
    "breakeven_fuel_change": (jobs.breakeven_fuel_change_job, scenarios.BREAKEVEN_FUEL_CHANGE_SQL, SEG),
    "breakeven_load_factor": (jobs.breakeven_load_factor_job, scenarios.BREAKEVEN_LOAD_FACTOR_SQL, SEG),
    "fare_based_revenue": (jobs.fare_based_revenue_job, scenarios.FARE_BASED_REVENUE_SQL, SEG),
    "quality_checks": (jobs.quality_checks_job, quality.QUALITY_CHECKS_SQL, ["rule"]),
    "raw_segment_validation": (jobs.raw_segment_validation_job, quality.RAW_SEGMENT_VALIDATION_SQL, ["rule"]),
    "duplicate_extract_rows": (jobs.duplicate_extract_rows_job, quality.DUPLICATE_EXTRACT_ROWS_SQL, ["source_file"]),
    "carrier_code_audit": (jobs.carrier_code_audit_job, quality.CARRIER_CODE_AUDIT_SQL, ["carrier_raw"]),
    "late_row_audit": (jobs.late_row_audit_job, quality.LATE_ROW_AUDIT_SQL, ["month"]),
    "fare_sample_validation": (jobs.fare_sample_validation_job, quality.FARE_SAMPLE_VALIDATION_SQL, ["year", "quarter", "rule"]),
    "reconciliation": (jobs.reconciliation_job, quality.RECONCILIATION_SQL, ["month", "bucket"]),
    "residual_spread": (jobs.residual_spread_job, quality.RESIDUAL_SPREAD_SQL, SEG),
    "gallon_calibration": (jobs.gallon_calibration_job, quality.GALLON_CALIBRATION_SQL, SEG),
    "weighted_allocation": (jobs.weighted_allocation_job, quality.WEIGHTED_ALLOCATION_SQL, [*SEG, "pool"]),
    "carrier_market_share": (jobs.carrier_market_share_job, carriers.CARRIER_MARKET_SHARE_SQL, ["month", "origin", "dest", "carrier"]),
    "market_concentration": (jobs.market_concentration_job, carriers.MARKET_CONCENTRATION_SQL, MKT),
    "network_reach": (jobs.network_reach_job, network.NETWORK_REACH_SQL, ["month", "airport"]),
    "yield_curve_fit": (jobs.yield_curve_fit_job, fits.YIELD_CURVE_FIT_SQL, ["rows"]),
    "heavy_hitter_markets": (jobs.heavy_hitter_markets_job, sampling.HEAVY_HITTER_MARKETS_SQL, ["year", "quarter", "origin", "dest"]),
    "segment_rollup": (jobs.segment_rollup_job, segments.SEGMENT_ROLLUP_SQL, SEG),
    "distinct_periods": (jobs.distinct_periods_job, segments.DISTINCT_PERIODS_SQL, ["month"]),
    "opex_rollup": (jobs.opex_rollup_job, financials.QUARTERLY_OPEX_SQL, ["year", "quarter"]),
    "fare_rollup": (jobs.fare_rollup_job, fares.FARE_ROLLUP_SQL, ["year", "quarter", "origin", "dest"]),
    "segments_with_fares": (jobs.segments_with_fares_job, economics.SEGMENTS_WITH_FARES_SQL, SEG),
    "network_sensitivity_grid": (
        jobs.network_sensitivity_grid_job, scenarios.NETWORK_SENSITIVITY_GRID_SQL, ["month", "fuel_pct", "lf_pts"],
    ),
    "clean_segment_load": (jobs.clean_segment_load_job, clean_load.CLEAN_SEGMENT_LOAD_SQL, ["carrier", *SEG]),
    "fleet_matched_economics": (jobs.fleet_matched_economics_job, fleet_costs.FLEET_MATCHED_ECONOMICS_SQL, SEG),
    "route_contribution_pareto": (jobs.route_contribution_pareto_job, profit.ROUTE_CONTRIBUTION_PARETO_SQL, ["month", "percent"]),
    "revenue_variance_drivers": (jobs.revenue_variance_drivers_job, profit.REVENUE_VARIANCE_DRIVERS_SQL, MKT),
    "station_cost_drivers": (jobs.station_cost_drivers_job, profit.STATION_COST_DRIVERS_SQL, ["month", "origin"]),
    "new_route_screen": (jobs.new_route_screen_job, outlook.NEW_ROUTE_SCREEN_SQL, ["origin", "dest"]),
    "month_close": (jobs.month_close_job, month_end.MONTH_CLOSE_SQL, ["month"]),
    "connecting_revenue": (jobs.connecting_revenue_job, pricing.CONNECTING_REVENUE_SQL, ["year", "quarter", "origin", "dest"]),
    "ranking_robustness": (jobs.ranking_robustness_job, robustness.RANKING_ROBUSTNESS_SQL, SEG),
    "rival_entry_impact": (jobs.rival_entry_impact_job, carriers.RIVAL_ENTRY_IMPACT_SQL, MKT),
    "margin_bridge": (jobs.margin_bridge_job, reports.MARGIN_BRIDGE_SQL, ["month"]),
    "route_margin_volatility": (jobs.route_margin_volatility_job, reports.ROUTE_MARGIN_VOLATILITY_SQL, ["origin", "dest"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql, keys = CASES[name]
    problems = compare_with_sql(job(spark, root), sql, root, keys)
    assert not problems, problems
