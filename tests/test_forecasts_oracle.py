"""Forecast evaluation and fixed-effects autoregression queries against their reference SQL."""

from __future__ import annotations

import pytest

from panelcast.plans import forecasts as P
from panelcast.plans import forecasts_sql as S
from tests.helpers import assert_same, sql_frame

CASES = [
    ("prediction_errors", P.prediction_errors, S.PREDICTION_ERRORS_SQL, ["run_id", "model", "area_code", "year"]),
    ("predictions_wide", P.predictions_wide, S.PREDICTIONS_WIDE_SQL, ["country_code", "year"]),
    ("metrics_overall", P.metrics_overall, S.METRICS_OVERALL_SQL, ["run_id", "model"]),
    ("metrics_by_cut", P.metrics_by_cut, S.METRICS_BY_CUT_SQL, ["run_id", "model", "cut"]),
    ("rmse_by_period", P.rmse_by_period, S.RMSE_BY_PERIOD_SQL, ["run_id", "model", "year"]),
    ("rmse_by_horizon", P.rmse_by_horizon, S.RMSE_BY_HORIZON_SQL, ["run_id", "model", "horizon"]),
    ("winner_by_cut", P.winner_by_cut, S.WINNER_BY_CUT_SQL, ["run_id", "cut"]),
    ("entity_prediction_series", P.entity_prediction_series, S.ENTITY_PREDICTION_SERIES_SQL, ["year"]),
    ("fe_ar1_coef", P.fe_ar1_coef, S.FE_AR1_COEF_SQL, ["country_code"]),
    ("fe_ar1_predict", P.fe_ar1_predict, S.FE_AR1_PREDICT_SQL, ["country_code", "year"]),
    ("scale_unit_std", P.scale_unit_std, S.SCALE_UNIT_STD_SQL, ["country_code", "year", "feature"]),
    ("rolling_origin_backtest", P.rolling_origin_backtest, S.ROLLING_ORIGIN_BACKTEST_SQL, ["origin", "country_code"]),
    ("ar1_robustness", P.ar1_robustness, S.AR1_ROBUSTNESS_SQL, ["cut", "model"]),
    ("backtest_accuracy", P.backtest_accuracy, S.BACKTEST_ACCURACY_SQL, ["origin"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, fn, sql, key):
    assert_same(fn(spark, sf_dir), sql_frame(sf_dir, sql), key, rel=1e-7)


ODD = {"prediction_errors", "metrics_by_cut", "fe_ar1_predict"}


@pytest.mark.parametrize("name,fn,sql,key", [c for c in CASES if c[0] in ODD], ids=[c[0] for c in CASES if c[0] in ODD])
def test_matches_sql_on_odd_tables(spark, odd_dir, name, fn, sql, key):
    assert_same(fn(spark, odd_dir), sql_frame(odd_dir, sql), key, rel=1e-7)
