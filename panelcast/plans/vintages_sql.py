"""Reference SQL (DuckDB dialect) of the reconciliation by vintage, for the tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from panelcast.plans.quarterly_sql import IN_SCOPE, LEVEL_FILTER, PARSED_VALUE, QUARTER_OK
from panelcast.plans.vintages import DEFAULT_VINTAGES, TOLERANCE_PP


def vintage_reconciliation_sql(vintages: Sequence[date] = DEFAULT_VINTAGES, tolerance_pp: float = TOLERANCE_PP) -> str:
    """Reference SQL (DuckDB dialect) of ``vintage_reconciliation``, for the tests."""
    dates = ", ".join(f"DATE '{v.isoformat()}'" for v in vintages)
    idx = "CAST(substr(year_quarter, 1, 4) AS INT) * 4 + CAST(substr(year_quarter, 7, 1) AS INT) - 1"

    def growth(back: int) -> str:
        return f"CASE WHEN p{back}.level <> 0 THEN (a.level / p{back}.level - 1) * 100 END"

    def join(back: int) -> str:
        return (
            f"LEFT JOIN w p{back} ON p{back}.vintage = a.vintage AND "
            f"p{back}.country_code = a.country_code AND p{back}.idx = a.idx - {back}"
        )

    return f"""
WITH r0 AS (
  SELECT REF_AREA AS country_code, TIME_PERIOD AS year_quarter, 'level' AS series, LAST_UPDATE,
         {PARSED_VALUE} AS value
  FROM qna_obs
  WHERE TRANSACTION = 'B1GQ' AND {LEVEL_FILTER} AND {QUARTER_OK} AND {IN_SCOPE} AND LAST_UPDATE IS NOT NULL
  UNION ALL
  SELECT REF_AREA, TIME_PERIOD, TRANSFORMATION, LAST_UPDATE, {PARSED_VALUE}
  FROM qna_growth_obs
  WHERE TRANSACTION = 'B1GQ' AND ADJUSTMENT = 'Y' AND TRANSFORMATION IN ('G1', 'GY')
    AND {QUARTER_OK} AND {IN_SCOPE} AND LAST_UPDATE IS NOT NULL
), r AS (
  SELECT country_code, year_quarter, series, LAST_UPDATE, avg(value) AS value
  FROM r0 GROUP BY ALL HAVING avg(value) IS NOT NULL
), v AS (SELECT unnest([{dates}]) AS vintage),
w AS (
  SELECT v.vintage, r.country_code, r.year_quarter, {idx} AS idx,
         arg_max(r.value, CASE WHEN r.series = 'level' THEN r.LAST_UPDATE END) AS level,
         arg_max(r.value, CASE WHEN r.series = 'G1' THEN r.LAST_UPDATE END) AS g1,
         arg_max(r.value, CASE WHEN r.series = 'GY' THEN r.LAST_UPDATE END) AS gy
  FROM r JOIN v ON CAST(r.LAST_UPDATE AS DATE) <= v.vintage
  GROUP BY 1, 2, 3
), g AS (
  SELECT a.vintage, {growth(1)} AS qq, {growth(4)} AS yy, a.g1, a.gy
  FROM w a {join(1)} {join(4)}
), l AS (
  SELECT vintage, 'qq_simple' AS measure, abs(qq - g1) AS d FROM g WHERE qq IS NOT NULL AND g1 IS NOT NULL
  UNION ALL
  SELECT vintage, 'yy', abs(yy - gy) FROM g WHERE yy IS NOT NULL AND gy IS NOT NULL
), m AS (SELECT vintage, measure FROM v CROSS JOIN (VALUES ('qq_simple'), ('yy')) t(measure))
SELECT m.vintage, m.measure, count(l.d) AS n_total, count_if(l.d > {float(tolerance_pp)}) AS n_breach,
       CASE WHEN count(l.d) > 0 THEN round(count_if(l.d > {float(tolerance_pp)}) / count(l.d), 4) END AS share_breach,
       avg(l.d) AS mean_abs_diff_pp, max(l.d) AS max_abs_diff_pp, {float(tolerance_pp)} AS tolerance_pp
FROM m LEFT JOIN l ON l.vintage = m.vintage AND l.measure = m.measure
GROUP BY 1, 2
"""


VINTAGE_RECONCILIATION_SQL = vintage_reconciliation_sql()
