"""Annual panel queries against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from panelcast.plans import annual as A
from panelcast.plans import annual_sql as S
from tests.helpers import assert_same, sql_frame

CASES = [
    ("annual_panel", A.annual_panel_build, S.ANNUAL_PANEL_SQL, ["country_code", "year"]),
    ("annual_features", A.annual_feature_build, S.ANNUAL_FEATURES_SQL, ["country_code", "year"]),
    ("temporal_split", A.temporal_split, S.TEMPORAL_SPLIT_SQL, ["split"]),
    ("panel_shape", A.panel_shape, S.PANEL_SHAPE_SQL, None),
    ("nonmember_entities", A.nonmember_entities, S.NONMEMBER_ENTITIES_SQL, ["area_code"]),
    ("label_lookup", A.label_lookup, S.LABEL_LOOKUP_SQL, ["column_name"]),
    ("outlier_inspection", A.outlier_inspection, S.OUTLIER_INSPECTION_SQL, None),
    ("outlier_rows", A.outlier_rows, S.OUTLIER_ROWS_SQL, ["country_code", "year"]),
    ("histogram_40", A.histogram_40, S.HISTOGRAM_40_SQL, ["bin"]),
    ("entity_peak", A.entity_peak, S.ENTITY_PEAK_SQL, ["country_code"]),
    ("missingness_report", A.missingness_report, S.MISSINGNESS_REPORT_SQL, ["country_code"]),
    ("missing_by_variable", A.missing_by_variable, S.MISSING_BY_VARIABLE_SQL, ["variable"]),
    ("missing_flags", A.missing_flags, S.MISSING_FLAGS_SQL, ["country_code"]),
    ("missing_binary", A.missing_binary, S.MISSING_BINARY_SQL, ["country_code", "year"]),
    ("missing_severity", A.missing_severity, S.MISSING_SEVERITY_SQL, ["country_code", "variable"]),
    ("coverage_windows", A.coverage_windows, S.COVERAGE_WINDOWS_SQL, ["country_code", "variable"]),
    ("pattern_crosstab", A.pattern_crosstab, S.PATTERN_CROSSTAB_SQL, ["variable"]),
    ("entirely_missing_list", A.entirely_missing_list, S.ENTIRELY_MISSING_LIST_SQL, ["variable"]),
    ("missing_classes", A.missing_classes, S.MISSING_CLASSES_SQL, ["variable"]),
    ("complete_cases", A.complete_cases, S.COMPLETE_CASES_SQL, None),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, fn, sql, key):
    assert_same(fn(spark, sf_dir), sql_frame(sf_dir, sql), key)


ODD = {"annual_panel", "annual_features", "missingness_report", "coverage_windows", "histogram_40", "entity_peak"}


@pytest.mark.parametrize("name,fn,sql,key", [c for c in CASES if c[0] in ODD], ids=sorted(ODD, key=[c[0] for c in CASES].index))
def test_matches_sql_on_odd_tables(spark, odd_dir, name, fn, sql, key):
    assert_same(fn(spark, odd_dir), sql_frame(odd_dir, sql), key)
