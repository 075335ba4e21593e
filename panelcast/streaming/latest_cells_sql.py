"""Reference SQL (DuckDB dialect) of the current values, for the tests."""

from __future__ import annotations

from panelcast.plans.quarterly_sql import PARSED_VALUE
from panelcast.sources.tables import QNA_CELL

LATEST_CELLS_SQL = f"""
WITH v AS (
  SELECT {", ".join(QNA_CELL)}, LAST_UPDATE, {PARSED_VALUE} AS value FROM qna_obs
  WHERE regexp_full_match(TIME_PERIOD, '[0-9]{{4}}-Q[1-4]')
), n AS (SELECT {", ".join(QNA_CELL)}, count(*) AS n_rows FROM v GROUP BY ALL),
l AS (SELECT {", ".join(QNA_CELL)}, max(LAST_UPDATE) AS lu FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT {", ".join(f"l.{c}" for c in QNA_CELL)}, avg(v.value) AS value, l.lu AS last_update, max(n.n_rows) AS n_rows
FROM l JOIN v USING ({", ".join(QNA_CELL)}) JOIN n USING ({", ".join(QNA_CELL)})
WHERE v.LAST_UPDATE = l.lu AND v.value IS NOT NULL
GROUP BY ALL
"""
