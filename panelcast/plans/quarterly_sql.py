"""Reference SQL (DuckDB dialect) stating what the quarterly queries return.

Each constant reads the tables as views named after them (``qna_obs``, ``areas``, ...) and is
compared with the Spark query in the tests. They are specifications, not the execution path.
"""

from __future__ import annotations


def _parse(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    ok = f"regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {ok} AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"


PARSED_VALUE = _parse("OBS_VALUE")
QUARTER_OK = "regexp_full_match(TIME_PERIOD, '[0-9]{4}-Q[1-4]')"
IN_SCOPE = "REF_AREA IN (SELECT area_code FROM areas WHERE in_scope)"
LEVEL_FILTER = (
    "PRICE_BASE = 'L' AND ADJUSTMENT = 'Y' AND SECTOR = 'S1' AND FREQ = 'Q' AND UNIT_MEASURE = 'XDC'"
)

OBS_VALUE_PARSE_SQL = f"""
SELECT obs_text, {_parse('obs_text')} AS value
FROM (SELECT DISTINCT OBS_VALUE AS obs_text FROM kei_obs)
"""

_LEVELS = f"""
SELECT REF_AREA AS country_code, TIME_PERIOD AS year_quarter, TRANSACTION AS series,
       {PARSED_VALUE} AS value
FROM qna_obs
WHERE {LEVEL_FILTER} AND TRANSACTION IN ('B1GQ', 'P51G', 'P6', 'P7') AND {QUARTER_OK} AND {IN_SCOPE}
"""

_GROWTH = f"""
SELECT REF_AREA AS country_code, TIME_PERIOD AS year_quarter, TRANSFORMATION AS series,
       {PARSED_VALUE} AS value
FROM qna_growth_obs
WHERE TRANSACTION = 'B1GQ' AND ADJUSTMENT = 'Y' AND TRANSFORMATION IN ('G1', 'GY')
  AND {QUARTER_OK} AND {IN_SCOPE}
"""

_KEI = f"""
SELECT REF_AREA AS country_code, TIME_PERIOD AS year_quarter, MEASURE AS series,
       {PARSED_VALUE} AS value
FROM kei_obs
WHERE FREQ = 'Q' AND ADJUSTMENT = 'Y'
  AND ((MEASURE = 'UNEMP' AND UNIT_MEASURE = 'PT_LF') OR (MEASURE = 'CA_GDP' AND UNIT_MEASURE = 'PT_B1GQ'))
  AND {QUARTER_OK} AND {IN_SCOPE}
"""

GDP_LEVEL_SERIES_SQL = f"""
SELECT country_code, year_quarter, avg(value) AS gdp_level_real
FROM ({_LEVELS}) WHERE series = 'B1GQ' AND value IS NOT NULL
GROUP BY 1, 2
"""

COMPONENT_LEVELS_SQL = f"""
SELECT country_code, year_quarter,
       avg(value) FILTER (WHERE series = 'P51G') AS itv_level,
       avg(value) FILTER (WHERE series = 'P7') AS mgsv_level,
       avg(value) FILTER (WHERE series = 'P6') AS xgsv_level
FROM ({_LEVELS}) WHERE series IN ('P51G', 'P6', 'P7') AND value IS NOT NULL
GROUP BY 1, 2
"""

PUBLISHED_GROWTH_SQL = f"""
SELECT country_code, year_quarter,
       avg(value) FILTER (WHERE series = 'G1') AS gdpv_qq_published,
       avg(value) FILTER (WHERE series = 'GY') AS gdpv_yy_published
FROM ({_GROWTH}) WHERE value IS NOT NULL
GROUP BY 1, 2
"""

KEY_INDICATORS_SQL = f"""
SELECT country_code, year_quarter,
       avg(value) FILTER (WHERE series = 'CA_GDP') AS cbgdpr,
       avg(value) FILTER (WHERE series = 'UNEMP') AS unr
FROM ({_KEI}) WHERE value IS NOT NULL
GROUP BY 1, 2
"""

PANEL_OUTER_JOIN_SQL = f"""
SELECT coalesce(g.country_code, c.country_code) AS country_code,
       coalesce(g.year_quarter, c.year_quarter) AS year_quarter,
       g.gdp_level_real, c.itv_level, c.mgsv_level, c.xgsv_level
FROM ({GDP_LEVEL_SERIES_SQL}) g
FULL OUTER JOIN ({COMPONENT_LEVELS_SQL}) c
  ON g.country_code = c.country_code AND g.year_quarter = c.year_quarter
"""

MONTHLY_INDICATOR_SQL = f"""
WITH m AS (
  SELECT REF_AREA AS country_code, TIME_PERIOD AS year_month, {PARSED_VALUE} AS cli, LAST_UPDATE
  FROM cli_obs
  WHERE MEASURE = 'LI' AND ADJUSTMENT = 'AA' AND TRANSFORMATION = 'IX' AND FREQ = 'M'
    AND regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND {IN_SCOPE}
), v AS (SELECT * FROM m WHERE cli IS NOT NULL),
latest AS (SELECT country_code, year_month, max(LAST_UPDATE) AS lu FROM v GROUP BY 1, 2)
SELECT v.country_code, v.year_month, avg(v.cli) AS cli
FROM v JOIN latest l ON v.country_code = l.country_code AND v.year_month = l.year_month
 AND v.LAST_UPDATE = l.lu
GROUP BY 1, 2
"""


def _g_simple(level: str, back: int) -> str:
    prev = f"lag({level}, {back}) OVER w"
    return f"(CASE WHEN {prev} <> 0 THEN ({level} / {prev} - 1) * 100 END)"


def _g_ann(level: str) -> str:
    prev = f"lag({level}, 1) OVER w"
    r = f"({level} / {prev})"
    return f"(CASE WHEN {prev} <> 0 THEN ({r} * {r} * {r} * {r} - 1) * 100 END)"


GROWTH_FROM_LEVEL_SQL = f"""
SELECT country_code, year_quarter, gdp_level_real,
       {_g_simple('gdp_level_real', 1)} AS gdpv_qq_simple,
       {_g_ann('gdp_level_real')} AS gdpv_qq_annualised,
       {_g_simple('gdp_level_real', 4)} AS gdpv_yy_computed
FROM ({GDP_LEVEL_SERIES_SQL})
WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
"""

COMPONENT_GROWTH_SQL = f"""
SELECT country_code, year_quarter,
       {_g_ann('itv_level')} AS itv_annpct, {_g_simple('itv_level', 4)} AS itv_yy,
       {_g_ann('xgsv_level')} AS xgsv_annpct, {_g_simple('xgsv_level', 4)} AS xgsv_yy,
       {_g_ann('mgsv_level')} AS mgsv_annpct, {_g_simple('mgsv_level', 4)} AS mgsv_yy
FROM ({COMPONENT_LEVELS_SQL})
WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
"""

QUARTERLY_PANEL_SQL = f"""
SELECT j.country_code, j.year_quarter, gdp_level_real, itv_level, xgsv_level, mgsv_level,
       {_g_simple('gdp_level_real', 1)} AS gdpv_qq_simple,
       {_g_ann('gdp_level_real')} AS gdpv_qq_annualised,
       {_g_simple('gdp_level_real', 4)} AS gdpv_yy_computed,
       {_g_ann('itv_level')} AS itv_annpct, {_g_simple('itv_level', 4)} AS itv_yy,
       {_g_ann('xgsv_level')} AS xgsv_annpct, {_g_simple('xgsv_level', 4)} AS xgsv_yy,
       {_g_ann('mgsv_level')} AS mgsv_annpct, {_g_simple('mgsv_level', 4)} AS mgsv_yy,
       k.cbgdpr, k.unr, p.gdpv_qq_published, p.gdpv_yy_published
FROM ({PANEL_OUTER_JOIN_SQL}) j
LEFT JOIN ({KEY_INDICATORS_SQL}) k ON j.country_code = k.country_code AND j.year_quarter = k.year_quarter
LEFT JOIN ({PUBLISHED_GROWTH_SQL}) p ON j.country_code = p.country_code AND j.year_quarter = p.year_quarter
WINDOW w AS (PARTITION BY j.country_code ORDER BY j.year_quarter)
"""

_PANEL = f"({QUARTERLY_PANEL_SQL})"

PANEL_BY_YEAR_SQL = f"""
SELECT *, CAST(substr(year_quarter, 1, 4) AS INT) AS year FROM ({QUARTERLY_PANEL_SQL})
"""

TARGET_LAGS_SQL = f"""
SELECT country_code, year_quarter, gdpv_qq_annualised,
       lag(gdpv_qq_annualised, 1) OVER w AS gdp_lag1, lag(gdpv_qq_annualised, 2) OVER w AS gdp_lag2,
       lag(gdpv_qq_annualised, 3) OVER w AS gdp_lag3, lag(gdpv_qq_annualised, 4) OVER w AS gdp_lag4,
       lag(gdpv_qq_annualised, 1) OVER w - lag(gdpv_qq_annualised, 2) OVER w AS gdp_accel
FROM {_PANEL}
WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
"""

_MACRO = ["unr", "cbgdpr", "itv_annpct", "xgsv_annpct", "mgsv_annpct"]
_MACRO_LAGS = ", ".join(f"lag({v}, {k}) OVER w AS {v}_lag{k}" for v in _MACRO for k in (1, 2, 3, 4))

MACRO_LAGS_SQL = f"""
SELECT country_code, year_quarter, {_MACRO_LAGS}
FROM {_PANEL}
WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
"""

_QIDX = "(CAST(substr({p}, 1, 4) AS INTEGER) * 4 + CAST(substr({p}, 7, 1) AS INTEGER) - 1)"

LAG_CALENDAR_SQL = f"""
WITH p AS (SELECT country_code, year_quarter, gdpv_qq_annualised AS v,
                  {_QIDX.format(p='year_quarter')} AS idx FROM {_PANEL})
SELECT a.country_code, a.year_quarter,
       (SELECT max(b.v) FROM p b WHERE b.country_code = a.country_code AND b.idx = a.idx - 1) AS gdp_lag1_cal,
       (SELECT max(b.v) FROM p b WHERE b.country_code = a.country_code AND b.idx = a.idx - 2) AS gdp_lag2_cal,
       (SELECT max(b.v) FROM p b WHERE b.country_code = a.country_code AND b.idx = a.idx - 3) AS gdp_lag3_cal,
       (SELECT max(b.v) FROM p b WHERE b.country_code = a.country_code AND b.idx = a.idx - 4) AS gdp_lag4_cal
FROM p a
"""

H_STEP_TARGETS_SQL = f"""
SELECT country_code, year_quarter,
       lead(gdpv_qq_annualised, 1) OVER w AS target_h1, lead(gdpv_qq_annualised, 2) OVER w AS target_h2,
       lead(gdpv_qq_annualised, 3) OVER w AS target_h3, lead(gdpv_qq_annualised, 4) OVER w AS target_h4
FROM {_PANEL}
WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
"""

CALENDAR_GAPS_SQL = f"""
WITH s AS (
  SELECT country_code, year_quarter, lag(year_quarter) OVER w AS prev_quarter,
         {_QIDX.format(p='year_quarter')} - {_QIDX.format(p='lag(year_quarter) OVER w')} AS step
  FROM ({GDP_LEVEL_SERIES_SQL})
  WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
)
SELECT country_code, year_quarter, prev_quarter, CAST(step - 1 AS INTEGER) AS missing_quarters
FROM s WHERE step > 1
"""

RECONCILE_CELLS_SQL = f"""
WITH p AS {_PANEL},
l AS (
  SELECT 'qq_simple' AS measure, country_code, year_quarter, gdpv_qq_simple AS computed,
         gdpv_qq_published AS published FROM p
  UNION ALL
  SELECT 'yy', country_code, year_quarter, gdpv_yy_computed, gdpv_yy_published FROM p
)
SELECT measure, country_code, year_quarter, computed, published,
       abs(computed - published) AS abs_diff_pp, abs(computed - published) > 0.1 AS breach
FROM l WHERE computed IS NOT NULL AND published IS NOT NULL
"""

GROWTH_RECONCILIATION_SQL = f"""
WITH c AS ({RECONCILE_CELLS_SQL}),
m AS (SELECT * FROM (VALUES ('qq_simple'), ('yy')) t(measure))
SELECT m.measure, count(c.measure) AS n_total, count(c.measure) FILTER (WHERE c.breach) AS n_breach,
       CASE WHEN count(c.measure) > 0
            THEN round(count(c.measure) FILTER (WHERE c.breach) / count(c.measure), 4) END AS share_breach,
       max(c.abs_diff_pp) AS max_abs_diff_pp, 0.1 AS tolerance_pp
FROM m LEFT JOIN c ON m.measure = c.measure
GROUP BY m.measure
"""

RECONCILE_WORST_SQL = f"""
SELECT measure, CAST(rank AS INTEGER) AS rank, country_code, year_quarter, computed, published,
       round(abs_diff_pp, 3) AS abs_diff_pp
FROM (
  SELECT *, row_number() OVER (PARTITION BY measure
                               ORDER BY abs_diff_pp DESC, country_code, year_quarter) AS rank
  FROM ({RECONCILE_CELLS_SQL})
) WHERE rank <= 10
"""

COVERAGE_LOG_SQL = f"""
SELECT country_code, min(year_quarter) AS start, max(year_quarter) AS "end", count(*) AS n_obs
FROM {_PANEL} GROUP BY 1
"""

COVERAGE_TOTAL_SQL = f"""
SELECT min(start) AS first_start, max("end") AS last_end, count(*) AS n_areas,
       CAST(coalesce(sum(n_obs), 0) AS BIGINT) AS n_rows
FROM ({COVERAGE_LOG_SQL})
"""

DROPPED_ENTITIES_SQL = f"""
SELECT area_code AS country_code FROM areas
WHERE in_scope AND area_code NOT IN (SELECT country_code FROM {_PANEL})
"""

ENTITIES_WITH_INDICATOR_SQL = f"""
SELECT a.area_code, count(m.country_code) > 0 AS has_indicator, count(m.country_code) AS n_months
FROM areas a LEFT JOIN ({MONTHLY_INDICATOR_SQL}) m ON a.area_code = m.country_code
WHERE a.in_scope GROUP BY a.area_code
"""

_MIDX = "(CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1)"
_STACK_COLS = ",\n".join(
    f"  max(m.cli) FILTER (WHERE m.idx = k.end_idx - {3 * q + 2 - mm}) AS cli_q{q}_m{mm}"
    for q in (1, 2, 3, 4)
    for mm in (0, 1, 2)
)

STACK_MONTHLY_SQL = f"""
WITH k AS (
  SELECT DISTINCT country_code, year_quarter,
         CAST(substr(year_quarter, 1, 4) AS INTEGER) * 12 + CAST(substr(year_quarter, 7, 1) AS INTEGER) * 3 - 1
           AS end_idx
  FROM {_PANEL}
), m AS (SELECT country_code, {_MIDX} AS idx, cli FROM ({MONTHLY_INDICATOR_SQL}))
SELECT k.country_code, k.year_quarter,
{_STACK_COLS}
FROM k LEFT JOIN m ON k.country_code = m.country_code AND m.idx BETWEEN k.end_idx - 14 AND k.end_idx - 3
GROUP BY k.country_code, k.year_quarter
"""

_QEND = (
    "last_day(make_date(CAST(substr(year_quarter, 1, 4) AS INTEGER), "
    "CAST(substr(year_quarter, 7, 1) AS INTEGER) * 3, 1))"
)

RELEASE_DATES_SQL = f"""
SELECT r.indicator, q.year_quarter, {_QEND} AS period_end,
       CAST({_QEND} + r.lag_days * INTERVAL 1 DAY AS DATE) AS publication_date
FROM (SELECT DISTINCT year_quarter FROM ({GDP_LEVEL_SERIES_SQL})) q CROSS JOIN release_lags r
"""


def _vis(ind: str, vintage: str) -> str:
    lag = f"(SELECT lag_days FROM release_lags WHERE indicator = '{ind}')"
    return f"CAST({_QEND} + {lag} * INTERVAL 1 DAY AS DATE) <= DATE '{vintage}'"


def vintage_mask_sql(vintage: str) -> str:
    """Masked panel for one vintage date (ISO text)."""
    cols = [
        ("gdpv_qq_simple", "gdpv_qq"), ("gdpv_qq_annualised", "gdpv_qq"),
        ("gdpv_yy_computed", "gdpv_yy"), ("itv_annpct", "itv_annpct"),
        ("xgsv_annpct", "xgsv_annpct"), ("mgsv_annpct", "mgsv_annpct"),
        ("cbgdpr", "cbgdpr"), ("unr", "unr"),
    ]
    masked = ", ".join(f"CASE WHEN {_vis(i, vintage)} THEN {c} END AS {c}" for c, i in cols)
    return f"SELECT country_code, year_quarter, gdp_level_real, {masked} FROM {_PANEL}"


VINTAGE_MASK_SQL = vintage_mask_sql("2001-05-20")

_LAG_COLS = [c for c in ("gdp_lag1", "gdp_lag2", "gdp_lag3", "gdp_lag4")]

FEATURE_MATRIX_SQL = f"""
WITH p AS {_PANEL},
t AS ({TARGET_LAGS_SQL}),
m AS ({MACRO_LAGS_SQL}),
s AS ({STACK_MONTHLY_SQL})
SELECT p.*, t.gdp_lag1, t.gdp_lag2, t.gdp_lag3, t.gdp_lag4, t.gdp_accel,
       {", ".join(f"m.{v}_lag{k}" for v in _MACRO for k in (1, 2, 3, 4))},
       {", ".join(f"s.cli_q{q}_m{mm}" for q in (1, 2, 3, 4) for mm in (0, 1, 2))}
FROM p
JOIN t ON p.country_code = t.country_code AND p.year_quarter = t.year_quarter
JOIN m ON p.country_code = m.country_code AND p.year_quarter = m.year_quarter
JOIN s ON p.country_code = s.country_code AND p.year_quarter = s.year_quarter
WHERE t.gdp_lag1 IS NOT NULL AND t.gdp_lag2 IS NOT NULL AND t.gdp_lag3 IS NOT NULL
  AND t.gdp_lag4 IS NOT NULL AND t.gdp_accel IS NOT NULL
  AND {" AND ".join(f"m.{v}_lag{k} IS NOT NULL" for v in _MACRO for k in (1, 2, 3, 4))}
"""

DROP_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM {_PANEL}) AS n_before, count(*) AS n_after,
       (SELECT count(*) FROM {_PANEL}) - count(*) AS n_dropped,
       count(DISTINCT country_code) AS n_areas_after
FROM ({FEATURE_MATRIX_SQL})
"""

_SPEC_A = (
    "country_code, year_quarter, gdpv_qq_annualised, gdp_lag1, gdp_lag2, gdp_lag3, gdp_lag4, gdp_accel, "
    + ", ".join(f"{v}_lag{k}" for v in _MACRO for k in (1, 2, 3, 4))
)
_CLI = ", ".join(f"cli_q{q}_m{mm}" for q in (1, 2, 3, 4) for mm in (0, 1, 2))

FEATURE_SPEC_A_SQL = f"SELECT {_SPEC_A} FROM ({FEATURE_MATRIX_SQL})"

FEATURE_SPEC_B_SQL = f"""
SELECT {_SPEC_A}, {_CLI} FROM ({FEATURE_MATRIX_SQL})
WHERE {" AND ".join(f"cli_q{q}_m{mm} IS NOT NULL" for q in (1, 2, 3, 4) for mm in (0, 1, 2))}
"""

VINTAGE_MASK_MULTI_SQL = " UNION ALL ".join(
    f"SELECT DATE '{v}' AS vintage, * FROM ({vintage_mask_sql(v)})"
    for v in ("1997-02-15", "1999-11-15", "2001-05-20")
)

REALTIME_GDP_LAGS_SQL = f"""
SELECT DATE '2001-05-20' AS vintage, country_code, year_quarter, gdpv_qq_annualised,
       lag(gdpv_qq_annualised, 1) OVER w AS gdp_lag1, lag(gdpv_qq_annualised, 2) OVER w AS gdp_lag2,
       lag(gdpv_qq_annualised, 3) OVER w AS gdp_lag3, lag(gdpv_qq_annualised, 4) OVER w AS gdp_lag4,
       lag(gdpv_qq_annualised, 1) OVER w - lag(gdpv_qq_annualised, 2) OVER w AS gdp_accel
FROM ({VINTAGE_MASK_SQL})
WINDOW w AS (PARTITION BY country_code ORDER BY year_quarter)
"""

RECONCILE_LINE_SQL = f"""
WITH s AS ({GROWTH_RECONCILIATION_SQL}),
l AS (SELECT * FROM (VALUES (0, 'qq_simple', 'Simple Q/Q vs G1'), (1, 'yy', 'Y/Y vs GY')) t(ord, measure, label))
SELECT string_agg(
         CASE WHEN s.n_total = 0 THEN l.label || ': N/A'
              ELSE printf('%s: %d/%d breach 0.1pp (max %.3f)', l.label, s.n_breach, s.n_total,
                          round(s.max_abs_diff_pp, 3)) END,
         ' | ' ORDER BY l.ord) AS line
FROM l JOIN s ON s.measure = l.measure
"""
