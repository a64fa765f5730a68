"""Each query against its DuckDB reference SQL over the small tables and the odd ones."""

from __future__ import annotations

import pytest

from airmon.plans import (episodes, evaluation, exports, monitors, profiles, quality, regions, requests, review, standards,
                          statistics, variogram)
from helpers import assert_same_rows, duck_rows

CASES = [
    (profiles.distinct_parameters, profiles.DISTINCT_PARAMETERS_SQL),
    (profiles.distinct_sites, profiles.DISTINCT_SITES_SQL),
    (profiles.distinct_locations, profiles.DISTINCT_LOCATIONS_SQL),
    (profiles.site_id, profiles.SITE_ID_SQL),
    (profiles.normalize_units, profiles.NORMALIZE_UNITS_SQL),
    (profiles.unknown_units, profiles.UNKNOWN_UNITS_SQL),
    (profiles.parameter_unit_inventory, profiles.PARAMETER_UNIT_INVENTORY_SQL),
    (profiles.county_code_collisions, profiles.COUNTY_CODE_COLLISIONS_SQL),
    (profiles.collocated_sites, profiles.COLLOCATED_SITES_SQL),
    (profiles.state_parameter_coverage, profiles.STATE_PARAMETER_COVERAGE_SQL),
    (profiles.convert_to_ugm3, profiles.CONVERT_TO_UGM3_SQL),
    (profiles.convert_to_ppm, profiles.CONVERT_TO_PPM_SQL),
    (profiles.convert_to_ppb, profiles.CONVERT_TO_PPB_SQL),
    (profiles.join_parameter_registry, profiles.JOIN_PARAMETER_REGISTRY_SQL),
    (profiles.filter_states, profiles.FILTER_STATES_SQL),
    (profiles.filter_counties, profiles.FILTER_COUNTIES_SQL),
    (profiles.filter_parameter, profiles.FILTER_PARAMETER_SQL),
    (profiles.select_measure, profiles.SELECT_MEASURE_SQL),
    (profiles.daily_interval, profiles.DAILY_INTERVAL_SQL),
    (profiles.hourly_interval, profiles.HOURLY_INTERVAL_SQL),
    (profiles.format_interval, profiles.FORMAT_INTERVAL_SQL),
    (profiles.calendar_parts, profiles.CALENDAR_PARTS_SQL),
    (quality.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (quality.merge_revisions, quality.MERGE_REVISIONS_SQL),
    (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    (exports.amet_hourly_export, exports.AMET_HOURLY_EXPORT_SQL),
    (exports.amet_daily_export, exports.AMET_DAILY_EXPORT_SQL),
    (exports.amet_legacy_daily_export, exports.AMET_LEGACY_DAILY_EXPORT_SQL),
    (exports.ext_site_export, exports.EXT_SITE_EXPORT_SQL),
    (exports.ext_daily_site_export, exports.EXT_DAILY_SITE_EXPORT_SQL),
    (exports.ext_poc_export, exports.EXT_POC_EXPORT_SQL),
    (statistics.site_annual_mean, statistics.SITE_ANNUAL_MEAN_SQL),
    (statistics.hourly_to_daily_rollup, statistics.HOURLY_TO_DAILY_ROLLUP_SQL),
    (monitors.scan_monitor_records, monitors.SCAN_MONITOR_RECORDS_SQL),
    (monitors.parse_monitor_objectives, monitors.PARSE_MONITOR_OBJECTIVES_SQL),
    (monitors.first_objective_per_monitor, monitors.FIRST_OBJECTIVE_PER_MONITOR_SQL),
    (monitors.join_monitor_objective, monitors.JOIN_MONITOR_OBJECTIVE_SQL),
    (regions.state_adjacency_edges, regions.STATE_ADJACENCY_EDGES_SQL),
    (regions.state_dimension, regions.STATE_DIMENSION_SQL),
    (regions.state_neighbors, regions.STATE_NEIGHBORS_SQL),
    (exports.ordered_export, exports.ORDERED_EXPORT_SQL),
    (profiles.site_coordinate_conflicts, profiles.SITE_COORDINATE_CONFLICTS_SQL),
    (profiles.site_coordinate_repair, profiles.SITE_COORDINATE_REPAIR_SQL),
    (profiles.site_position_history, profiles.SITE_POSITION_HISTORY_SQL),
    (monitors.monitor_objective_refresh, monitors.MONITOR_OBJECTIVE_REFRESH_SQL),
    (monitors.monitor_objective_conflicts, monitors.MONITOR_OBJECTIVE_CONFLICTS_SQL),
    (monitors.orphan_monitor_records, monitors.ORPHAN_MONITOR_RECORDS_SQL),
    (monitors.observations_without_objective, monitors.OBSERVATIONS_WITHOUT_OBJECTIVE_SQL),
    (statistics.threshold_exceedance_hours, statistics.THRESHOLD_EXCEEDANCE_HOURS_SQL),
    (statistics.monthly_data_capture, statistics.MONTHLY_DATA_CAPTURE_SQL),
    (exports.ext_objective_export, exports.EXT_OBJECTIVE_EXPORT_SQL),
    (exports.stok_regional_export, exports.STOK_REGIONAL_EXPORT_SQL),
    (exports.stok_repaired_export, exports.STOK_REPAIRED_EXPORT_SQL),
    (statistics.collocated_poc_spread, statistics.COLLOCATED_POC_SPREAD_SQL),
    (statistics.gmt_offset_consistency, statistics.GMT_OFFSET_CONSISTENCY_SQL),
    (profiles.late_revision_report, profiles.LATE_REVISION_REPORT_SQL),
    (profiles.archive_row_counts, profiles.ARCHIVE_ROW_COUNTS_SQL),
    (statistics.top_sites_by_annual_mean, statistics.TOP_SITES_BY_ANNUAL_MEAN_SQL),
    (statistics.hourly_daily_reconciliation, statistics.HOURLY_DAILY_RECONCILIATION_SQL),
    (requests.export_request_validation, requests.EXPORT_REQUEST_VALIDATION_SQL),
    (requests.catalog_missing_archives, requests.CATALOG_MISSING_ARCHIVES_SQL),
    (requests.ingest_incremental, requests.INGEST_INCREMENTAL_SQL),
    (requests.scan_by_catalog, requests.SCAN_BY_CATALOG_SQL),
    (regions.state_lookup_load, regions.STATE_LOOKUP_LOAD_SQL),
    (regions.filter_neighbor_states, regions.FILTER_NEIGHBOR_STATES_SQL),
    (regions.neighbor_hops, regions.NEIGHBOR_HOPS_SQL),
    (regions.neighbor_components, regions.NEIGHBOR_COMPONENTS_SQL),
    (statistics.neighbor_region_daily_means, statistics.NEIGHBOR_REGION_DAILY_MEANS_SQL),
    (statistics.rolling_mean_hours, statistics.ROLLING_MEAN_HOURS_SQL),
    (statistics.poc_pair_calibration, statistics.POC_PAIR_CALIBRATION_SQL),
    (statistics.fill_missing_from_collocated, statistics.FILL_MISSING_FROM_COLLOCATED_SQL),
    (exports.own_registry_export, exports.OWN_REGISTRY_EXPORT_SQL),
    (monitors.objective_history, monitors.OBJECTIVE_HISTORY_SQL),
    (standards.ozone_design_values, standards.OZONE_DESIGN_VALUES_SQL),
    (standards.aqi_daily_breakpoints, standards.AQI_DAILY_BREAKPOINTS_SQL),
    (variogram.space_time_variogram, variogram.SPACE_TIME_VARIOGRAM_SQL),
    (review.instrument_fault_periods, review.INSTRUMENT_FAULT_PERIODS_SQL),
    (review.export_corrections, review.EXPORT_CORRECTIONS_SQL),
    (evaluation.amet_model_evaluation, evaluation.AMET_MODEL_EVALUATION_SQL),
    (episodes.pollution_episodes, episodes.POLLUTION_EPISODES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, duck, small_dir, query, sql):
    df = query(spark, small_dir)
    assert_same_rows(df.collect(), duck_rows(duck, sql, df.columns))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd_duck, odd_dir, query, sql):
    df = query(spark, odd_dir)
    assert_same_rows(df.collect(), duck_rows(odd_duck, sql, df.columns))
