"""Quarterly queries against their reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from panelcast.plans import extract, quarterly, quarterly_jobs as qj, quarterly_sql as Q
from tests.helpers import assert_same, sql_frame

CASES = [
    ("obs_value_parse", extract.obs_value_parse, Q.OBS_VALUE_PARSE_SQL, ["obs_text"]),
    ("gdp_level_series", extract.gdp_level_series, Q.GDP_LEVEL_SERIES_SQL, ["country_code", "year_quarter"]),
    ("component_levels", extract.component_levels, Q.COMPONENT_LEVELS_SQL, ["country_code", "year_quarter"]),
    ("published_growth", extract.published_growth, Q.PUBLISHED_GROWTH_SQL, ["country_code", "year_quarter"]),
    ("key_indicators", extract.key_indicators, Q.KEY_INDICATORS_SQL, ["country_code", "year_quarter"]),
    ("panel_outer_join", extract.panel_outer_join, Q.PANEL_OUTER_JOIN_SQL, ["country_code", "year_quarter"]),
    ("monthly_indicator", extract.monthly_indicator, Q.MONTHLY_INDICATOR_SQL, ["country_code", "year_month"]),
    ("quarterly_panel", quarterly.quarterly_panel, Q.QUARTERLY_PANEL_SQL, ["country_code", "year_quarter"]),
    ("growth_from_level", quarterly.growth_from_level, Q.GROWTH_FROM_LEVEL_SQL, ["country_code", "year_quarter"]),
    ("component_growth", quarterly.component_growth, Q.COMPONENT_GROWTH_SQL, ["country_code", "year_quarter"]),
    ("target_lags", qj.target_lags, Q.TARGET_LAGS_SQL, ["country_code", "year_quarter"]),
    ("macro_lags", qj.macro_lags, Q.MACRO_LAGS_SQL, ["country_code", "year_quarter"]),
    ("lag_calendar", qj.lag_calendar, Q.LAG_CALENDAR_SQL, ["country_code", "year_quarter"]),
    ("h_step_targets", qj.h_step_targets, Q.H_STEP_TARGETS_SQL, ["country_code", "year_quarter"]),
    ("calendar_gaps", qj.calendar_gaps, Q.CALENDAR_GAPS_SQL, ["country_code", "year_quarter"]),
    ("reconcile_cells", qj.reconcile_cells, Q.RECONCILE_CELLS_SQL, ["measure", "country_code", "year_quarter"]),
    ("growth_reconciliation", qj.growth_reconciliation, Q.GROWTH_RECONCILIATION_SQL, ["measure"]),
    ("reconcile_worst", qj.reconcile_worst, Q.RECONCILE_WORST_SQL, ["measure", "rank"]),
    ("coverage_log", qj.coverage_log, Q.COVERAGE_LOG_SQL, ["country_code"]),
    ("coverage_total", qj.coverage_total, Q.COVERAGE_TOTAL_SQL, None),
    ("dropped_entities", qj.dropped_entities, Q.DROPPED_ENTITIES_SQL, ["country_code"]),
    ("entities_with_indicator", qj.entities_with_indicator, Q.ENTITIES_WITH_INDICATOR_SQL, ["area_code"]),
    ("stack_monthly", qj.stack_monthly, Q.STACK_MONTHLY_SQL, ["country_code", "year_quarter"]),
    ("release_dates", qj.release_dates, Q.RELEASE_DATES_SQL, ["indicator", "year_quarter"]),
    ("vintage_mask", qj.vintage_mask, Q.VINTAGE_MASK_SQL, ["country_code", "year_quarter"]),
    ("feature_matrix", qj.feature_matrix_build, Q.FEATURE_MATRIX_SQL, ["country_code", "year_quarter"]),
    ("drop_report", qj.drop_report, Q.DROP_REPORT_SQL, None),
    ("feature_spec_a", qj.feature_spec_a, Q.FEATURE_SPEC_A_SQL, ["country_code", "year_quarter"]),
    ("feature_spec_b", qj.feature_spec_b, Q.FEATURE_SPEC_B_SQL, ["country_code", "year_quarter"]),
    ("vintage_mask_multi", qj.vintage_mask_multi, Q.VINTAGE_MASK_MULTI_SQL, ["vintage", "country_code", "year_quarter"]),
    ("realtime_gdp_lags", qj.realtime_gdp_lags, Q.REALTIME_GDP_LAGS_SQL, ["country_code", "year_quarter"]),
    ("reconcile_line", qj.reconcile_line, Q.RECONCILE_LINE_SQL, None),
    ("panel_by_year_partitions", qj.panel_by_year_partitions, Q.PANEL_BY_YEAR_SQL, ["country_code", "year_quarter"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, fn, sql, key):
    assert_same(fn(spark, sf_dir), sql_frame(sf_dir, sql), key)


@pytest.mark.parametrize(
    "name,fn,sql,key", [c for c in CASES if c[0] in {"quarterly_panel", "monthly_indicator", "feature_matrix", "stack_monthly"}],
    ids=lambda c: c if isinstance(c, str) else None,
)
def test_matches_sql_on_odd_tables(spark, odd_dir, name, fn, sql, key):
    assert_same(fn(spark, odd_dir), sql_frame(odd_dir, sql), key)
