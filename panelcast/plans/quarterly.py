"""The quarterly area panel: levels, growth, indicators and published growth in one wide frame.

Plan shape of ``quarterly_panel``: the three exports are filtered at the scan, read into one long
stream (area, quarter, series, value) and pivoted by conditional means in one hash aggregate whose
map-side partial step collapses repeated cells before the shuffle, so no area — however many rows
it sends — lands whole in one task. Only the pivoted panel (one row per area and quarter) then meets
the allow-list of areas and is shuffled by area for the growth window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.reshape import keep_areas, pivot_mean
from panelcast.operators.timeseries import growth_columns
from panelcast.plans.extract import (
    COMPONENT_LEVELS,
    GDP_LEVEL,
    KEY,
    KEY_INDICATORS,
    PUBLISHED_GROWTH,
    Rows,
    all_rows,
    component_levels,
    gdp_level_series,
    key_indicators_long,
    published_growth_long,
    qna_levels_long,
)
from panelcast.sources.tables import in_scope_areas

LEVEL_COLUMNS = ["gdp_level_real", "itv_level", "xgsv_level", "mgsv_level"]

# (output, level column, kind, rows back)
GDP_GROWTH = [
    ("gdpv_qq_simple", "gdp_level_real", "simple", 1),
    ("gdpv_qq_annualised", "gdp_level_real", "annualised", 1),
    ("gdpv_yy_computed", "gdp_level_real", "simple", 4),
]
COMPONENT_GROWTH = [
    ("itv_annpct", "itv_level", "annualised", 1),
    ("itv_yy", "itv_level", "simple", 4),
    ("xgsv_annpct", "xgsv_level", "annualised", 1),
    ("xgsv_yy", "xgsv_level", "simple", 4),
    ("mgsv_annpct", "mgsv_level", "annualised", 1),
    ("mgsv_yy", "mgsv_level", "simple", 4),
]

PANEL_COLUMNS = [
    "country_code", "year_quarter", *LEVEL_COLUMNS,
    *[g[0] for g in GDP_GROWTH], *[g[0] for g in COMPONENT_GROWTH],
    "cbgdpr", "unr", "gdpv_qq_published", "gdpv_yy_published",
]


def panel_series_long(spark: SparkSession, base_dir: str, rows_of: Rows = all_rows) -> DataFrame:
    """Rows of all three exports that feed the panel: country_code, year_quarter, series, value."""
    return (
        qna_levels_long(spark, base_dir, list({**GDP_LEVEL, **COMPONENT_LEVELS}), rows_of)
        .unionByName(published_growth_long(spark, base_dir, rows_of))
        .unionByName(key_indicators_long(spark, base_dir, rows_of))
    )


def quarterly_panel(spark: SparkSession, base_dir: str, rows_of: Rows = all_rows) -> DataFrame:
    """Lazy plan of the wide area-quarter panel (19 columns, key country_code, year_quarter).

    Rows: keys with a gdp or component level (the full outer join of the two); indicators and
    published growth are attached where present and add no rows. Growth is positional per area.
    ``rows_of`` narrows the export rows, for a panel of some areas or of an earlier time.
    """
    series = {**GDP_LEVEL, **COMPONENT_LEVELS, **KEY_INDICATORS, **PUBLISHED_GROWTH}
    long = panel_series_long(spark, base_dir, rows_of)
    wide = keep_areas(pivot_mean(long, KEY, "series", "value", series), in_scope_areas(spark, base_dir))
    has_level = F.col(LEVEL_COLUMNS[0]).isNotNull()
    for c in LEVEL_COLUMNS[1:]:
        has_level = has_level | F.col(c).isNotNull()
    wide = wide.filter(has_level)
    growth = growth_columns("country_code", "year_quarter", GDP_GROWTH + COMPONENT_GROWTH)
    return wide.select(
        *KEY, *LEVEL_COLUMNS, *growth, "cbgdpr", "unr", "gdpv_qq_published", "gdpv_yy_published"
    )


def growth_from_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-on-quarter, annualised and year-on-year growth of the gdp level series alone."""
    gdp = gdp_level_series(spark, base_dir)
    return gdp.select(*KEY, "gdp_level_real", *growth_columns("country_code", "year_quarter", GDP_GROWTH))


def component_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised and year-on-year growth of the component level series alone."""
    comp = component_levels(spark, base_dir)
    return comp.select(*KEY, *growth_columns("country_code", "year_quarter", COMPONENT_GROWTH))

