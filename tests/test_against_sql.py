"""Every job with a DuckDB statement of its result returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from critgrid.plans import assets, backlog, estimates, forecast, freshness, history, identity, landing, quality, register, reports, scores
from critgrid.streaming import landing as stream_landing
from critgrid.streaming import totals as stream_totals
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_over

CASES = [
    (backlog.refine_backlog, backlog.REFINE_BACKLOG_SQL),
    (scores.dim_customer_count_l1, scores.DIM_CUSTOMER_COUNT_L1_SQL),
    (scores.dim_load_serving_l1, scores.DIM_LOAD_SERVING_L1_SQL),
    (scores.fact_load_serving_l2, scores.FACT_LOAD_SERVING_L2_SQL),
    (scores.fact_customer_count_l2, scores.FACT_CUSTOMER_COUNT_L2_SQL),
    (scores.quality_of_supply_l3, scores.QUALITY_OF_SUPPLY_L3_SQL),
    (scores.criticality_score_l4, scores.CRITICALITY_SCORE_SQL),
    (scores.criticality_scoring_run, scores.CRITICALITY_SCORE_SQL),
    (scores.scoring_run_audit, scores.SCORING_RUN_AUDIT_SQL),
    (scores.criticality_score_latest, scores.CRITICALITY_SCORE_SQL),
    (scores.criticality_score_exact, scores.CRITICALITY_SCORE_EXACT_SQL),
    (scores.customer_count_as_of, scores.CUSTOMER_COUNT_AS_OF_SQL),
    (scores.criticality_scoring_backfill, scores.CRITICALITY_SCORING_BACKFILL_SQL),
    (scores.criticality_history, scores.CRITICALITY_HISTORY_SQL),
    (scores.score_drift_between_runs, scores.SCORE_DRIFT_BETWEEN_RUNS_SQL),
    (scores.score_change_reasons, scores.SCORE_CHANGE_REASONS_SQL),
    (freshness.fresh_files_check, freshness.FRESH_FILES_CHECK_SQL),
    (freshness.fresh_tables_check, freshness.FRESH_TABLES_CHECK_SQL),
    (freshness.partition_backlog_check, freshness.PARTITION_BACKLOG_CHECK_SQL),
    (freshness.run_gate, freshness.RUN_GATE_SQL),
    (freshness.partition_spec_parse, freshness.PARTITION_SPEC_PARSE_SQL),
    (freshness.latest_period_per_table, freshness.LATEST_PERIOD_PER_TABLE_SQL),
    (freshness.stage_output_periods, freshness.STAGE_OUTPUT_PERIODS_SQL),
    (landing.landing_volume_by_source_day, landing.LANDING_VOLUME_BY_SOURCE_DAY_SQL),
    (landing.stale_feeders, landing.STALE_FEEDERS_SQL),
    (landing.file_name_date_mismatch, landing.FILE_NAME_DATE_MISMATCH_SQL),
    (landing.newest_file_per_source, landing.NEWEST_FILE_PER_SOURCE_SQL),
    (history.customer_impact_history, history.CUSTOMER_IMPACT_HISTORY_SQL),
    (history.load_serving_tier_history, history.LOAD_SERVING_TIER_HISTORY_SQL),
    (history.impact_band_changes, history.IMPACT_BAND_CHANGES_SQL),
    (history.tier_changes, history.TIER_CHANGES_SQL),
    (history.asset_lifecycle, history.ASSET_LIFECYCLE_SQL),
    (history.monthly_customer_totals, history.MONTHLY_CUSTOMER_TOTALS_SQL),
    (history.customer_count_yoy, history.CUSTOMER_COUNT_YOY_SQL),
    (history.rolling_customer_average, history.ROLLING_CUSTOMER_AVERAGE_SQL),
    (history.snapshot_row_count_trend, history.SNAPSHOT_ROW_COUNT_TREND_SQL),
    (history.impact_band_transition_matrix, history.IMPACT_BAND_TRANSITION_MATRIX_SQL),
    (history.snapshot_gap_report, history.SNAPSHOT_GAP_REPORT_SQL),
    (quality.asset_input_coverage, quality.ASSET_INPUT_COVERAGE_SQL),
    (quality.unregistered_assets, quality.UNREGISTERED_ASSETS_SQL),
    (quality.key_text_mismatches, quality.KEY_TEXT_MISMATCHES_SQL),
    (quality.serial_mismatch_report, quality.SERIAL_MISMATCH_REPORT_SQL),
    (quality.substation_label_conflicts, quality.SUBSTATION_LABEL_CONFLICTS_SQL),
    (quality.validate_customer_count, quality.VALIDATE_CUSTOMER_COUNT_SQL),
    (quality.validate_load_serving_flags, quality.VALIDATE_LOAD_SERVING_FLAGS_SQL),
    (quality.flag_conflict_rate_by_month, quality.FLAG_CONFLICT_RATE_BY_MONTH_SQL),
    (quality.unparseable_value_profile, quality.UNPARSEABLE_VALUE_PROFILE_SQL),
    (quality.rating_range_violations, quality.RATING_RANGE_VIOLATIONS_SQL),
    (quality.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (quality.duplicate_keys_report, quality.DUPLICATE_KEYS_REPORT_SQL),
    (quality.late_landed_rows, quality.LATE_LANDED_ROWS_SQL),
    (quality.correction_file_impact, quality.CORRECTION_FILE_IMPACT_SQL),
    (reports.substation_criticality_summary, reports.SUBSTATION_CRITICALITY_SUMMARY_SQL),
    (reports.top_critical_assets_per_substation, reports.TOP_CRITICAL_ASSETS_PER_SUBSTATION_SQL),
    (reports.customers_by_impact_band, reports.CUSTOMERS_BY_IMPACT_BAND_SQL),
    (reports.criticality_distribution, reports.CRITICALITY_DISTRIBUTION_SQL),
    (reports.customers_at_risk_by_substation, reports.CUSTOMERS_AT_RISK_BY_SUBSTATION_SQL),
    (reports.criticality_by_asset_class, reports.CRITICALITY_BY_ASSET_CLASS_SQL),
    (reports.substation_criticality_trend, reports.SUBSTATION_CRITICALITY_TREND_SQL),
    (reports.quality_of_supply_drivers, reports.QUALITY_OF_SUPPLY_DRIVERS_SQL),
    (reports.asset_risk_register, reports.ASSET_RISK_REGISTER_SQL),
    (assets.asset_month_mart, assets.ASSET_MONTH_MART_SQL),
    (assets.ratings_completed, assets.RATINGS_COMPLETED_SQL),
    (assets.asset_loading_stage, assets.ASSET_LOADING_STAGE_SQL),
    (forecast.customer_growth_forecast, forecast.CUSTOMER_GROWTH_FORECAST_SQL),
    (register.register_changes, register.REGISTER_CHANGES_SQL),
    (register.asset_register_scd2, register.ASSET_REGISTER_SCD2_SQL),
    (register.merge_current_asset_state, register.MERGE_CURRENT_ASSET_STATE_SQL),
    (register.register_attribute_changes, register.REGISTER_ATTRIBUTE_CHANGES_SQL),
    (stream_landing.stream_land_customer_count, stream_landing.STREAM_LAND_CUSTOMER_COUNT_SQL),
    (stream_totals.stream_customer_totals, stream_totals.STREAM_CUSTOMER_TOTALS_SQL),
    (stream_totals.stream_file_arrivals, stream_totals.STREAM_FILE_ARRIVALS_SQL),
    (estimates.approx_heavy_substations, estimates.APPROX_HEAVY_SUBSTATIONS_SQL),
    (identity.asset_identity_clusters, identity.ASSET_IDENTITY_CLUSTERS_SQL),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_job_matches_statement(spark, folder, job, sql):
    source = data_dir(folder)
    got = job(spark, source).toPandas()
    want = duck_over(source).execute(sql).df()
    assert_same_rows(got, want)
