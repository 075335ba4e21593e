"""Reference SQL (DuckDB dialect) of the export checks, for the tests."""

from __future__ import annotations

from panelcast.plans.export_quality import QNA_COLUMNS, SERIES, SHARED_CELL
from panelcast.plans.quarterly_sql import PARSED_VALUE, QUARTER_OK
from panelcast.sources.tables import QNA_CELL

OBS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(QNA_COLUMNS)},
         CASE WHEN NOT coalesce(regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-Q[1-4]'), false) THEN 'bad_period'
              WHEN {PARSED_VALUE} IS NULL THEN 'bad_value' END AS reason
  FROM qna_obs
) WHERE reason IS NOT NULL
"""

_CELL = ", ".join(QNA_CELL)

DUPLICATE_CELLS_SQL = f"""
SELECT {_CELL}, count(*) AS n_rows, count(DISTINCT {PARSED_VALUE}) AS n_values,
       min(LAST_UPDATE) AS first_update, max(LAST_UPDATE) AS last_update
FROM qna_obs WHERE regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-Q[1-4]')
GROUP BY {_CELL} HAVING count(*) > 1
"""

CELL_REVISIONS_SQL = f"""
WITH v AS (
  SELECT {_CELL}, LAST_UPDATE, {PARSED_VALUE} AS value FROM qna_obs
  WHERE regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-Q[1-4]')
), r AS (SELECT * FROM v WHERE value IS NOT NULL),
b AS (SELECT {_CELL}, LAST_UPDATE, avg(value) AS v FROM r GROUP BY ALL),
c AS (
  SELECT {_CELL}, count(*) AS n_rel, arg_min(v, LAST_UPDATE) AS v_first, arg_max(v, LAST_UPDATE) AS v_last
  FROM b GROUP BY {_CELL}
)
SELECT REF_AREA, TRANSACTION, count(*) AS n_revised, avg(abs(v_last - v_first)) AS mean_abs_revision,
       max(abs(v_last - v_first)) AS max_abs_revision
FROM c WHERE n_rel >= 2 GROUP BY 1, 2
"""

REVISION_BY_VINTAGE_SQL = f"""
WITH r AS (
  SELECT {_CELL}, LAST_UPDATE, avg({PARSED_VALUE}) AS v FROM qna_obs
  WHERE regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-Q[1-4]') AND LAST_UPDATE IS NOT NULL
  GROUP BY ALL HAVING avg({PARSED_VALUE}) IS NOT NULL
), f AS (
  SELECT {_CELL}, arg_min(v, LAST_UPDATE) AS v_first, min(LAST_UPDATE) AS first_update
  FROM r GROUP BY ALL
), l AS (
  SELECT r.TRANSACTION, r.v, f.v_first,
         CAST(floor(datediff('day',
           last_day(make_date(CAST(substr(r.TIME_PERIOD, 1, 4) AS INT), CAST(substr(r.TIME_PERIOD, 7, 1) AS INT) * 3, 1)),
           CAST(r.LAST_UPDATE AS DATE)) / 365.25) AS INT) AS years_after_period,
         CASE WHEN f.v_first <> 0 THEN 100.0 * (r.v - f.v_first) / abs(f.v_first) END AS pct
  FROM r JOIN f ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in QNA_CELL)}
  WHERE r.LAST_UPDATE > f.first_update
)
SELECT TRANSACTION, years_after_period, count(*) AS n_releases, count(pct) AS n_with_pct,
       avg(pct) AS mean_revision_pct, avg(abs(pct)) AS mean_abs_revision_pct,
       max(abs(pct)) AS max_abs_revision_pct
FROM l GROUP BY 1, 2
"""

SERIES_COUNT_EXACT_SQL = f"""
SELECT REF_AREA, count(DISTINCT ({", ".join(SERIES)})) AS n_series_exact, count(*) AS n_rows
FROM qna_obs GROUP BY 1
"""

RELEASE_LAG_CHECK_SQL = """
WITH v AS (
  SELECT REF_AREA, TIME_PERIOD, TRANSACTION AS s, OBS_VALUE, LAST_UPDATE,
         last_day(make_date(CAST(substr(TIME_PERIOD, 1, 4) AS INT), CAST(substr(TIME_PERIOD, 7, 1) AS INT) * 3, 1)) AS period_end
  FROM qna_obs WHERE TRANSACTION IN ('B1GQ', 'P51G', 'P6', 'P7') AND PRICE_BASE = 'L' AND ADJUSTMENT = 'Y' AND SECTOR = 'S1'
    AND FREQ = 'Q' AND UNIT_MEASURE = 'XDC' AND regexp_full_match(TIME_PERIOD, '[0-9]{4}-Q[1-4]')
  UNION ALL
  SELECT REF_AREA, TIME_PERIOD, MEASURE, OBS_VALUE, LAST_UPDATE,
         last_day(make_date(CAST(substr(TIME_PERIOD, 1, 4) AS INT), CAST(substr(TIME_PERIOD, 7, 1) AS INT) * 3, 1))
  FROM kei_obs WHERE FREQ = 'Q' AND ADJUSTMENT = 'Y' AND regexp_full_match(TIME_PERIOD, '[0-9]{4}-Q[1-4]')
    AND ((MEASURE = 'UNEMP' AND UNIT_MEASURE = 'PT_LF') OR (MEASURE = 'CA_GDP' AND UNIT_MEASURE = 'PT_B1GQ'))
  UNION ALL
  SELECT REF_AREA, TIME_PERIOD, MEASURE, OBS_VALUE, LAST_UPDATE, last_day(CAST(TIME_PERIOD || '-01' AS DATE))
  FROM cli_obs WHERE MEASURE = 'LI' AND ADJUSTMENT = 'AA' AND TRANSFORMATION = 'IX' AND FREQ = 'M'
    AND regexp_full_match(TIME_PERIOD, '[0-9]{4}-(0[1-9]|1[0-2])')
), c AS (
  SELECT s, date_diff('day', period_end, CAST(min(LAST_UPDATE) AS DATE)) AS delay
  FROM v JOIN areas ON REF_AREA = area_code AND in_scope
  WHERE regexp_full_match(trim(OBS_VALUE), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  GROUP BY REF_AREA, TIME_PERIOD, s, period_end
), i AS (SELECT * FROM (VALUES ('gdpv_qq', 'B1GQ'), ('gdpv_yy', 'B1GQ'), ('itv_annpct', 'P51G'), ('xgsv_annpct', 'P6'),
         ('mgsv_annpct', 'P7'), ('unr', 'UNEMP'), ('cbgdpr', 'CA_GDP'), ('cli', 'LI')) t(indicator, s))
SELECT l.indicator, l.lag_days, count(delay) AS n_cells, CAST(quantile_disc(delay, 0.5) AS INT) AS median_delay,
       CAST(quantile_disc(delay, 0.95) AS INT) AS needed_lag, avg(CASE WHEN delay > lag_days THEN 1.0 ELSE 0 END) FILTER (delay IS NOT NULL) AS share_late
FROM release_lags l JOIN i USING (indicator) LEFT JOIN c USING (s) GROUP BY 1, 2
"""

_SHARED = ", ".join(["REF_AREA", *SHARED_CELL])

GROWTH_LEVEL_OVERLAP_SQL = f"""
WITH sent AS (
  SELECT {_SHARED}, true AS is_level FROM qna_obs WHERE {QUARTER_OK} AND {PARSED_VALUE} IS NOT NULL
  UNION ALL
  SELECT {_SHARED}, false FROM qna_growth_obs WHERE {QUARTER_OK} AND {PARSED_VALUE} IS NOT NULL
), cells AS (
  SELECT {_SHARED}, bool_or(is_level) AS l, bool_or(NOT is_level) AS g FROM sent GROUP BY {_SHARED}
)
SELECT REF_AREA, count(*) FILTER (l) AS n_levels, count(*) FILTER (g) AS n_growth,
       count(*) FILTER (l AND g) AS n_both, count(*) FILTER (g AND NOT l) AS n_growth_only
FROM cells GROUP BY REF_AREA
"""
