"""Reference SQL (DuckDB dialect) stating what the forecast evaluation queries return."""

from __future__ import annotations

from panelcast.plans.annual_sql import ANNUAL_FEATURES_SQL

PREDICTION_ERRORS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, model, area_code, time_period
                                 ORDER BY created_at DESC, forecast_id DESC) AS rn
    FROM model_forecasts) WHERE rn = 1
)
SELECT run_id, model, area_code, CAST(time_period AS INTEGER) AS year, horizon, predicted, actual,
       predicted - actual AS error, abs(predicted - actual) AS abs_error,
       CASE WHEN CAST(time_period AS INTEGER) = 2020 THEN '2020'
            WHEN CAST(time_period AS INTEGER) = 2021 THEN '2021'
            WHEN CAST(time_period AS INTEGER) IN (2022, 2023) THEN '2022-23' ELSE 'other' END AS episode
FROM cur WHERE predicted IS NOT NULL AND actual IS NOT NULL
"""

_E = f"({PREDICTION_ERRORS_SQL})"

PREDICTIONS_WIDE_SQL = f"""
SELECT g.area_code AS country_code, g.year, a.area_name AS country_name, g.actual AS gdpv_annpct,
       g.predicted AS gbt_pred, r.predicted AS rf_pred
FROM {_E} g JOIN {_E} r ON g.area_code = r.area_code AND g.year = r.year
LEFT JOIN areas a ON a.area_code = g.area_code
WHERE g.run_id = 'baseline-2024' AND r.run_id = 'baseline-2024' AND g.model = 'gbt' AND r.model = 'rf'
"""

_ACC = """count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN var_pop(actual) * count(*) <> 0
            THEN 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2"""

METRICS_OVERALL_SQL = f"SELECT run_id, model, {_ACC} FROM {_E} GROUP BY 1, 2"

_CUTS = """(VALUES ('full_test', []::INTEGER[]), ('excl_2020', [2020]), ('excl_2020_21', [2020, 2021]),
               ('excl_2020_23', [2020, 2021, 2022, 2023])) c(cut, excluded)"""

METRICS_BY_CUT_SQL = f"""
SELECT run_id, model, cut, {_ACC}
FROM {_E} e CROSS JOIN {_CUTS}
WHERE NOT list_contains(excluded, e.year)
GROUP BY 1, 2, 3
"""

RMSE_BY_PERIOD_SQL = f"SELECT run_id, model, year, count(*) AS n, sqrt(avg(error * error)) AS rmse FROM {_E} GROUP BY 1, 2, 3"

RMSE_BY_HORIZON_SQL = f"""
SELECT run_id, model, horizon, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs_error) AS mae
FROM {_E} GROUP BY 1, 2, 3
"""

WINNER_BY_CUT_SQL = f"""
SELECT run_id, cut, arg_min(model, (rmse, model)) AS best_model, min(rmse) AS best_rmse, count(*) AS n_models
FROM ({METRICS_BY_CUT_SQL}) GROUP BY 1, 2
"""

ENTITY_PREDICTION_SERIES_SQL = f"""
SELECT year, round(gdpv_annpct, 2) AS gdpv_annpct, round(gbt_pred, 2) AS gbt_pred
FROM ({PREDICTIONS_WIDE_SQL}) WHERE country_code = 'XAR'
"""

_TRAIN = f"(SELECT * FROM ({ANNUAL_FEATURES_SQL}) WHERE year < 2019)"
_TEST = f"(SELECT * FROM ({ANNUAL_FEATURES_SQL}) WHERE year >= 2019)"

FE_AR1_COEF_SQL = f"""
WITH t AS (SELECT country_code, gdp_lag1 AS x, gdpv_annpct AS y FROM {_TRAIN}),
m AS (SELECT country_code, count(*) AS n_train, avg(x) AS xb, avg(y) AS yb FROM t GROUP BY 1),
s AS (SELECT CASE WHEN sum((x - xb) * (x - xb)) <> 0
                  THEN sum((x - xb) * (y - yb)) / sum((x - xb) * (x - xb)) END AS slope,
             avg(x) AS mx, avg(y) AS my
      FROM t JOIN m USING (country_code))
SELECT m.country_code, m.n_train, s.slope, m.yb - s.slope * m.xb AS intercept,
       s.my - s.slope * s.mx AS pooled_intercept
FROM m CROSS JOIN s
"""

FE_AR1_PREDICT_SQL = f"""
WITH c AS ({FE_AR1_COEF_SQL}),
g AS (SELECT DISTINCT slope, pooled_intercept FROM c
      UNION ALL SELECT NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM c))
SELECT t.country_code, t.year, t.gdpv_annpct,
       CASE WHEN g.slope IS NOT NULL
            THEN coalesce(CASE WHEN c.country_code IS NOT NULL THEN c.intercept END, g.pooled_intercept)
                 + g.slope * t.gdp_lag1 END AS ar1_pred,
       c.country_code IS NOT NULL AS seen
FROM {_TEST} t LEFT JOIN c ON c.country_code = t.country_code CROSS JOIN g
"""

SCALE_UNIT_STD_SQL = f"""
WITH f AS ({ANNUAL_FEATURES_SQL}),
l AS (
  SELECT country_code, year, feature, value FROM f
  UNPIVOT (value FOR feature IN (gdp_lag1, gdp_lag2, gdp_accel, unr_lag1, unr_lag2, cbgdpr_lag1,
           cbgdpr_lag2, itv_annpct_lag1, itv_annpct_lag2, xgsv_annpct_lag1, xgsv_annpct_lag2,
           mgsv_annpct_lag1, mgsv_annpct_lag2))
),
s AS (SELECT feature, stddev_samp(value) AS sd FROM l WHERE year < 2019 GROUP BY 1)
SELECT l.country_code, l.year, l.feature, l.value,
       CASE WHEN s.sd IS NULL OR s.sd = 0 THEN 0.0 ELSE l.value / s.sd END AS scaled
FROM l LEFT JOIN s USING (feature)
"""

ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH f AS ({ANNUAL_FEATURES_SQL}),
o AS (SELECT CAST(range AS INTEGER) AS origin FROM range(2010, 2019)),
t AS (SELECT o.origin, f.country_code, f.gdp_lag1 AS x, f.gdpv_annpct AS y FROM f JOIN o ON f.year < o.origin),
m AS (SELECT origin, country_code, avg(x) AS xb, avg(y) AS yb FROM t GROUP BY 1, 2),
s AS (SELECT t.origin,
             CASE WHEN sum((x - xb) * (x - xb)) <> 0 THEN sum((x - xb) * (y - yb)) / sum((x - xb) * (x - xb)) END AS slope,
             avg(x) AS mx, avg(y) AS my
      FROM t JOIN m USING (origin, country_code) GROUP BY t.origin),
p AS (
  SELECT o.origin, f.country_code, f.gdpv_annpct AS actual,
         CASE WHEN s.slope IS NOT NULL
              THEN CASE WHEN m.country_code IS NOT NULL THEN m.yb - s.slope * m.xb ELSE s.my - s.slope * s.mx END
                   + s.slope * f.gdp_lag1 END AS pred
  FROM f JOIN o ON f.year = o.origin
  LEFT JOIN m ON m.origin = o.origin AND m.country_code = f.country_code
  LEFT JOIN s ON s.origin = o.origin
)
SELECT origin, country_code, actual, pred, pred - actual AS error FROM p
"""

AR1_ROBUSTNESS_SQL = f"""
WITH a AS (SELECT * FROM ({FE_AR1_PREDICT_SQL}) WHERE ar1_pred IS NOT NULL),
w AS ({PREDICTIONS_WIDE_SQL}),
j AS (SELECT a.country_code, a.year, a.gdpv_annpct AS actual, a.ar1_pred, w.gbt_pred, w.rf_pred
      FROM a JOIN w ON a.country_code = w.country_code AND a.year = w.year),
l AS (SELECT country_code, year, actual, 'gbt' AS model, gbt_pred - actual AS error FROM j
      UNION ALL SELECT country_code, year, actual, 'rf', rf_pred - actual FROM j
      UNION ALL SELECT country_code, year, actual, 'ar1_fe', ar1_pred - actual FROM j),
m AS (SELECT cut, model, {_ACC} FROM l CROSS JOIN {_CUTS} WHERE NOT list_contains(excluded, l.year) GROUP BY 1, 2)
SELECT cut, model, n, rmse, mae, r2,
       model = first(model) OVER (PARTITION BY cut ORDER BY rmse, model) AS is_best
FROM m
"""

BACKTEST_ACCURACY_SQL = f"""
WITH b AS (SELECT * FROM ({ROLLING_ORIGIN_BACKTEST_SQL}) WHERE pred IS NOT NULL)
SELECT coalesce(CAST(origin AS VARCHAR), 'all') AS origin, count(*) AS n, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae,
       CASE WHEN var_pop(actual) * count(*) <> 0 THEN 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2
FROM b GROUP BY ROLLUP (origin)
"""
