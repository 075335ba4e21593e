"""Reference SQL (DuckDB dialect) stating what the annual queries return.

Tables are views named after them; each constant is compared with its Spark query in the tests.
"""

from __future__ import annotations

from panelcast.plans.quarterly_sql import PARSED_VALUE

_VARS = ["cbgdpr", "gdpv_annpct", "itv_annpct", "mgsv_annpct", "unr", "xgsv_annpct"]
_LAGGED = ["unr", "cbgdpr", "itv_annpct", "xgsv_annpct", "mgsv_annpct"]

ANNUAL_PANEL_SQL = f"""
WITH r AS (
  SELECT REF_AREA AS country_code, CAST(TIME_PERIOD AS INTEGER) AS year, lower(MEASURE) AS m,
         {PARSED_VALUE} AS value, LAST_UPDATE
  FROM annual_obs
  WHERE MEASURE IN ('GDPV_ANNPCT', 'UNR', 'CBGDPR', 'ITV_ANNPCT', 'XGSV_ANNPCT', 'MGSV_ANNPCT')
    AND regexp_full_match(TIME_PERIOD, '[0-9]{{4}}')
    AND REF_AREA IN (SELECT area_code FROM areas WHERE in_scope)
), v AS (SELECT * FROM r WHERE value IS NOT NULL),
best AS (
  SELECT country_code, year, m, value FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, year, m ORDER BY LAST_UPDATE DESC, value) AS rn
    FROM v) WHERE rn = 1
)
SELECT b.country_code, a.area_name AS country_name, b.year,
       {", ".join(f"max(value) FILTER (WHERE m = '{x}') AS {x}" for x in _VARS)}
FROM best b JOIN areas a ON a.area_code = b.country_code
GROUP BY b.country_code, a.area_name, b.year
"""

_LAG_SEL = ", ".join(
    ["lag(gdpv_annpct, 1) OVER w AS gdp_lag1", "lag(gdpv_annpct, 2) OVER w AS gdp_lag2",
     "lag(gdpv_annpct, 1) OVER w - lag(gdpv_annpct, 2) OVER w AS gdp_accel"]
    + [f"lag({v}, {k}) OVER w AS {v}_lag{k}" for v in _LAGGED for k in (1, 2)]
)
_FEATURE_COLS = (
    ["country_code", "country_name", "year"] + _VARS + ["gdp_lag1", "gdp_lag2", "gdp_accel"]
    + [f"{v}_lag{k}" for v in _LAGGED for k in (1, 2)]
)

ANNUAL_FEATURES_SQL = f"""
SELECT * FROM (
  SELECT country_code, country_name, year, {", ".join(_VARS)}, {_LAG_SEL}
  FROM ({ANNUAL_PANEL_SQL})
  WINDOW w AS (PARTITION BY country_code ORDER BY year)
) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURE_COLS)}
"""

TEMPORAL_SPLIT_SQL = f"""
WITH f AS (SELECT *, CASE WHEN year < 2019 THEN 'train' ELSE 'test' END AS split FROM ({ANNUAL_FEATURES_SQL})),
s AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
SELECT s.split, CAST(min(f.year) AS INTEGER) AS first_year, CAST(max(f.year) AS INTEGER) AS last_year,
       count(f.year) AS n_rows, count(DISTINCT f.country_code) AS n_areas
FROM s LEFT JOIN f ON s.split = f.split GROUP BY s.split
"""

PANEL_SHAPE_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT country_code) AS n_areas,
       min(country_code) AS first_area, max(country_code) AS last_area,
       min(year) AS first_year, max(year) AS last_year,
       {", ".join(f"count({v}) AS n_{v}" for v in _VARS)}
FROM ({ANNUAL_PANEL_SQL})
"""

NONMEMBER_ENTITIES_SQL = """
SELECT REF_AREA AS area_code, count(*) AS n_rows FROM annual_obs
WHERE REF_AREA NOT IN (SELECT area_code FROM areas WHERE in_scope) OR REF_AREA IS NULL
GROUP BY 1
"""

LABEL_LOOKUP_SQL = (
    "SELECT c.column_name, coalesce(l.short_label, c.column_name) AS label FROM (VALUES "
    + ", ".join(f"('{c}')" for c in _FEATURE_COLS)
    + ") c(column_name) LEFT JOIN variable_labels l ON l.code = c.column_name"
)

OUTLIER_INSPECTION_SQL = f"""
SELECT count(*) AS n, avg(unr) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(unr) END AS sd,
       avg(unr) + 2 * stddev_samp(unr) AS mean_plus_2sd, avg(unr) + 3 * stddev_samp(unr) AS mean_plus_3sd,
       18.0 AS threshold, count(*) FILTER (WHERE unr > 18) AS n_above
FROM ({ANNUAL_PANEL_SQL}) WHERE unr IS NOT NULL
"""

OUTLIER_ROWS_SQL = f"""
WITH p AS ({ANNUAL_PANEL_SQL}),
m AS (SELECT avg(unr) AS mean, stddev_samp(unr) AS sd FROM p WHERE unr IS NOT NULL)
SELECT country_code, year, unr, CASE WHEN sd <> 0 THEN (unr - mean) / sd END AS z
FROM p, m WHERE unr > 18
"""

HISTOGRAM_40_SQL = f"""
WITH v AS (SELECT unr AS v FROM ({ANNUAL_PANEL_SQL}) WHERE unr IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS start,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS stop FROM v),
g AS (SELECT start, (stop - start) / 40 AS w FROM r WHERE start IS NOT NULL),
b AS (SELECT CAST(least(floor((v - start) / w), 39) AS INTEGER) AS bin FROM v, g),
bins AS (SELECT CAST(i AS INTEGER) AS bin, start, w FROM g, range(40) t(i))
SELECT bins.bin, start + bins.bin * w AS lower, start + (bins.bin + 1) * w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS n
FROM bins
"""

ENTITY_PEAK_SQL = f"""
SELECT country_code, CAST(min(year) FILTER (WHERE unr = mx) AS INTEGER) AS peak_year, max(mx) AS peak_unr
FROM (SELECT *, max(unr) OVER (PARTITION BY country_code) AS mx FROM ({ANNUAL_PANEL_SQL}) WHERE unr IS NOT NULL)
GROUP BY country_code
"""

MISSINGNESS_REPORT_SQL = f"""
WITH p AS ({ANNUAL_PANEL_SQL})
SELECT a.area_code AS country_code,
       {", ".join(f"coalesce(round(100 * avg(CASE WHEN p.year IS NULL THEN NULL WHEN p.{v} IS NULL THEN 1.0 ELSE 0.0 END), 1), 100.0) AS pct_missing_{v}" for v in _VARS)}
FROM areas a LEFT JOIN p ON p.country_code = a.area_code
WHERE a.in_scope GROUP BY a.area_code
"""

MISSING_BY_VARIABLE_SQL = f"""
WITH p AS ({ANNUAL_PANEL_SQL})
{" UNION ALL ".join(f"SELECT '{v}' AS variable, count(*) FILTER (WHERE {v} IS NULL) AS n_null, CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {v} IS NULL) / count(*) END AS pct_null FROM p" for v in _VARS)}
"""

MISSING_FLAGS_SQL = f"""
SELECT country_code, greatest({", ".join(f"pct_missing_{v}" for v in _VARS)}) AS max_pct_missing,
       greatest({", ".join(f"pct_missing_{v}" for v in _VARS)}) > 20 AS above_20,
       greatest({", ".join(f"pct_missing_{v}" for v in _VARS)}) = 0 AS fully_covered
FROM ({MISSINGNESS_REPORT_SQL})
"""

MISSING_BINARY_SQL = f"""
SELECT country_code, year, {", ".join(f"CAST({v} IS NULL AS INTEGER) AS miss_{v}" for v in _VARS)}
FROM ({ANNUAL_PANEL_SQL})
"""

MISSING_SEVERITY_SQL = f"""
WITH r AS ({MISSINGNESS_REPORT_SQL}),
l AS ({" UNION ALL ".join(f"SELECT country_code, '{v}' AS variable, pct_missing_{v} AS pct_missing FROM r" for v in _VARS)})
SELECT country_code, variable, pct_missing,
       CASE WHEN pct_missing > 40 THEN 'red' WHEN pct_missing > 15 THEN 'yellow'
            WHEN pct_missing = 0 THEN 'green' END AS severity
FROM l
"""

COVERAGE_WINDOWS_SQL = f"""
WITH p AS ({ANNUAL_PANEL_SQL}),
l AS ({" UNION ALL ".join(f"SELECT country_code, year, '{v}' AS variable, {v} AS v FROM p" for v in _VARS)}),
g AS (
  SELECT country_code, variable, CAST(min(year) FILTER (WHERE v IS NOT NULL) AS INTEGER) AS first_year,
         CAST(max(year) FILTER (WHERE v IS NOT NULL) AS INTEGER) AS last_year,
         CAST(count(v) AS INTEGER) AS n_available, CAST(count(*) AS INTEGER) AS n_total
  FROM l GROUP BY 1, 2
)
SELECT *, round(100.0 * n_available / n_total, 1) AS pct_available,
       CASE WHEN n_available = 0 THEN 'entirely_missing'
            WHEN n_available < last_year - first_year + 1 THEN 'has_gaps' ELSE 'contiguous' END AS pattern
FROM g
"""

PATTERN_CROSSTAB_SQL = f"""
WITH c AS ({COVERAGE_WINDOWS_SQL}),
vs AS (SELECT * FROM (VALUES {", ".join(f"('{v}')" for v in _VARS)}) t(variable))
SELECT vs.variable,
       count(c.pattern) FILTER (WHERE c.pattern = 'contiguous') AS contiguous,
       count(c.pattern) FILTER (WHERE c.pattern = 'entirely_missing') AS entirely_missing,
       count(c.pattern) FILTER (WHERE c.pattern = 'has_gaps') AS has_gaps
FROM vs LEFT JOIN c ON c.variable = vs.variable GROUP BY vs.variable
"""

ENTIRELY_MISSING_LIST_SQL = f"""
SELECT variable, string_agg(country_code, ', ' ORDER BY country_code) AS areas, count(*) AS n_areas
FROM ({COVERAGE_WINDOWS_SQL}) WHERE pattern = 'entirely_missing' GROUP BY variable
"""

MISSING_CLASSES_SQL = f"""
WITH c AS ({COVERAGE_WINDOWS_SQL}),
y AS (SELECT min(year) AS y0, max(year) AS y1 FROM ({ANNUAL_PANEL_SQL})),
vs AS (SELECT * FROM (VALUES {", ".join(f"('{v}')" for v in _VARS)}) t(variable))
SELECT vs.variable,
       count(c.pattern) FILTER (WHERE c.pattern = 'entirely_missing') AS n_empty,
       count(c.pattern) FILTER (WHERE c.first_year > y.y0 + 2) AS n_late_start,
       count(c.pattern) FILTER (WHERE c.last_year < y.y1 - 2) AS n_early_end,
       count(c.pattern) FILTER (WHERE c.pattern = 'has_gaps') AS n_gaps
FROM vs CROSS JOIN y LEFT JOIN c ON c.variable = vs.variable GROUP BY vs.variable
"""

COMPLETE_CASES_SQL = f"""
WITH p AS (SELECT *, ({" AND ".join(f"{v} IS NOT NULL" for v in _VARS)}) AS ok FROM ({ANNUAL_PANEL_SQL}))
SELECT count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_complete,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ok) / count(*) END AS share_complete,
       count(DISTINCT country_code) FILTER (WHERE ok) AS n_areas_complete,
       min(year) FILTER (WHERE ok) AS first_year, max(year) FILTER (WHERE ok) AS last_year
FROM p
"""
