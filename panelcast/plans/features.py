"""Quarterly model features: target and indicator lags, leads, calendar lags, monthly stacking,
release dates and vintage views of the panel.

Every function takes the panel as a DataFrame, so callers choose between the lazy panel plan and
the written panel table. All lags of one call share one window (one shuffle by area).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.calendar import (
    attach_stacked,
    mask_for_vintage,
    mask_for_vintages,
    published_months,
    release_dates,
    stack_monthly,
    stacked_names,
)
from panelcast.operators.timeseries import (
    calendar_lags,
    complete_rows,
    lag_columns,
    lead_columns,
)
from panelcast.plans.extract import KEY

LAGS = (1, 2, 3, 4)
TARGET = "gdpv_qq_annualised"
MACRO_VARIABLES = ["unr", "cbgdpr", "itv_annpct", "xgsv_annpct", "mgsv_annpct"]
TARGET_LAG_COLUMNS = [f"gdp_lag{k}" for k in LAGS] + ["gdp_accel"]
MACRO_LAG_COLUMNS = [f"{v}_lag{k}" for v in MACRO_VARIABLES for k in LAGS]
CLI_COLUMNS = stacked_names("cli")

# Release-calendar indicator -> panel columns it publishes.
VINTAGE_MAP = {
    "gdpv_qq": ["gdpv_qq_simple", "gdpv_qq_annualised"],
    "gdpv_yy": ["gdpv_yy_computed"],
    "unr": ["unr"],
    "cbgdpr": ["cbgdpr"],
    "itv_annpct": ["itv_annpct"],
    "xgsv_annpct": ["xgsv_annpct"],
    "mgsv_annpct": ["mgsv_annpct"],
}
VINTAGE_COLUMNS = [
    "country_code", "year_quarter", "gdp_level_real", "gdpv_qq_simple", "gdpv_qq_annualised",
    "gdpv_yy_computed", "itv_annpct", "xgsv_annpct", "mgsv_annpct", "cbgdpr", "unr",
]
# Vintage dates used when a caller gives none.
DEFAULT_VINTAGE = date(2001, 5, 20)
DEFAULT_VINTAGES = [date(1997, 2, 15), date(1999, 11, 15), date(2001, 5, 20)]


def _target_lag_select(value: str = TARGET) -> list:
    lags = lag_columns("country_code", "year_quarter", [value], LAGS, fmt="gdp_lag{k}")
    return lags


def target_lags(panel: DataFrame) -> DataFrame:
    """Lags 1-4 of annualised gdp growth (positional) and acceleration lag1 - lag2."""
    with_lags = panel.select(*KEY, TARGET, *_target_lag_select())
    return with_lags.withColumn("gdp_accel", F.col("gdp_lag1") - F.col("gdp_lag2"))


def macro_lags(panel: DataFrame) -> DataFrame:
    """Lags 1-4 of the five indicators (positional), one window for all twenty columns."""
    return panel.select(*KEY, *lag_columns("country_code", "year_quarter", MACRO_VARIABLES, LAGS))


def lag_calendar(panel: DataFrame) -> DataFrame:
    """Annualised gdp growth exactly k quarters earlier (k 1..4)."""
    return calendar_lags(panel, "country_code", "year_quarter", TARGET, LAGS, "gdp_lag{k}_cal")


def h_step_targets(panel: DataFrame, horizons: Sequence[int] = LAGS) -> DataFrame:
    """Annualised gdp growth h rows ahead (h 1..4): direct multi-step targets."""
    return panel.select(
        *KEY, *lead_columns("country_code", "year_quarter", TARGET, horizons, "target_h{h}")
    )


def stacked_monthly(panel: DataFrame, monthly: DataFrame) -> DataFrame:
    """Twelve monthly indicator values of the four preceding quarters per panel key."""
    return stack_monthly(panel.select(*KEY), monthly)


def feature_matrix(panel: DataFrame, monthly: DataFrame) -> DataFrame:
    """Panel + target lags + indicator lags + stacked monthly values; rows with complete lags.

    Lags are taken over the whole panel before any row is dropped; the filter keeps rows whose
    '_lag' columns and gdp_accel are non-null, and the stacked monthly values are joined to the
    kept rows on (area, quarter index) without a second pass over the panel.
    """
    w_cols = lag_columns("country_code", "year_quarter", [TARGET], LAGS, fmt="gdp_lag{k}") + lag_columns(
        "country_code", "year_quarter", MACRO_VARIABLES, LAGS
    )
    lagged = panel.select(*panel.columns, *w_cols).withColumn(
        "gdp_accel", F.col("gdp_lag1") - F.col("gdp_lag2")
    )
    lagged = lagged.select(*panel.columns, *TARGET_LAG_COLUMNS, *MACRO_LAG_COLUMNS)
    required = [c for c in lagged.columns if "_lag" in c or c == "gdp_accel"]
    kept = complete_rows(lagged, required)
    return attach_stacked(kept, monthly).select(*lagged.columns, *CLI_COLUMNS)


SPEC_A_COLUMNS = [*KEY, TARGET, *TARGET_LAG_COLUMNS, *MACRO_LAG_COLUMNS]
SPEC_B_COLUMNS = [*SPEC_A_COLUMNS, *CLI_COLUMNS]


def feature_spec_a(features: DataFrame) -> DataFrame:
    """Target with its own and the indicator lags; all rows of the feature matrix."""
    return features.select(*SPEC_A_COLUMNS)


def feature_spec_b(features: DataFrame) -> DataFrame:
    """Specification A plus the twelve stacked monthly values, rows where all twelve exist."""
    return complete_rows(features.select(*SPEC_B_COLUMNS), CLI_COLUMNS)


def quarter_release_dates(release_lags: DataFrame, series: DataFrame) -> DataFrame:
    """Publication date of each indicator for each quarter present in ``series``."""
    return release_dates(release_lags, series.select("year_quarter"))


def vintage_view(panel: DataFrame, release_lags: DataFrame, vintage: date | str) -> DataFrame:
    """The panel as visible on ``vintage``: unpublished growth and indicator cells are NULL."""
    return mask_for_vintage(panel, release_lags, VINTAGE_MAP, vintage, VINTAGE_COLUMNS)


def vintage_views(
    spark: SparkSession, panel: DataFrame, release_lags: DataFrame, vintages: Sequence[date | str]
) -> DataFrame:
    """The masked panel for each distinct vintage date, keyed (vintage, country_code, year_quarter)."""
    return mask_for_vintages(spark, panel, release_lags, VINTAGE_MAP, vintages, VINTAGE_COLUMNS)


def realtime_gdp_lags(panel: DataFrame, release_lags: DataFrame, vintage: date | str) -> DataFrame:
    """Target lags computed on the panel masked for ``vintage``."""
    masked = vintage_view(panel, release_lags, vintage)
    lags = target_lags(masked)
    return lags.select(F.lit(vintage).cast("date").alias("vintage"), *lags.columns)


def features_on(panel: DataFrame, monthly: DataFrame, release_lags: DataFrame, vintage: date | str) -> DataFrame:
    """Specification B as it could be built on ``vintage``, from what had been published by then.

    Quarters whose own growth was not out yet stay, without a target: they are the ones to forecast.
    """
    seen = mask_for_vintage(panel, release_lags, VINTAGE_MAP, vintage)
    return feature_spec_b(feature_matrix(seen, published_months(monthly, release_lags, "cli", vintage)))
