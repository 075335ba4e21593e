"""Extraction of area-period series from the statistics exports.

Each extraction keeps one family of series (exact dimension codes), a well-formed period, in-scope
areas and parsed values, then averages repeated cells: repeats and revisions sent for the same
cell all count, as the pipeline this library serves has always averaged duplicates. The monthly
indicator is the exception: later releases replace earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.periods import is_month, is_quarter
from panelcast.functions.values import parse_obs_value
from panelcast.operators.reshape import (
    dimension_filter,
    keep_areas,
    latest_mean,
    pairs_filter,
    pivot_mean,
)
from panelcast.sources.tables import in_scope_areas, read_table

# Dimension codes of the quarterly volume series: chain-linked volumes, seasonally adjusted,
# total economy, quarterly, national currency.
LEVEL_DIMS = {"PRICE_BASE": "L", "ADJUSTMENT": "Y", "SECTOR": "S1", "FREQ": "Q", "UNIT_MEASURE": "XDC"}

# Transaction code -> panel column, in output order.
GDP_LEVEL = {"B1GQ": "gdp_level_real"}
COMPONENT_LEVELS = {"P51G": "itv_level", "P7": "mgsv_level", "P6": "xgsv_level"}
# Published growth transformation -> panel column.
PUBLISHED_GROWTH = {"G1": "gdpv_qq_published", "GY": "gdpv_yy_published"}
# Key indicator measure -> panel column, and the allowed (measure, unit) pairs.
KEY_INDICATORS = {"CA_GDP": "cbgdpr", "UNEMP": "unr"}
KEY_INDICATOR_PAIRS = [("UNEMP", "PT_LF"), ("CA_GDP", "PT_B1GQ")]
# Monthly composite leading indicator: amplitude adjusted index.
CLI_DIMS = {"MEASURE": "LI", "ADJUSTMENT": "AA", "TRANSFORMATION": "IX", "FREQ": "M"}

KEY = ["country_code", "year_quarter"]

# A further choice of export rows (by area or release time), made before any value is read.
Rows = Callable[[DataFrame], DataFrame]


def all_rows(obs: DataFrame) -> DataFrame:
    return obs


def _long(df: DataFrame, series_col: str) -> DataFrame:
    return df.select(
        F.col("REF_AREA").alias("country_code"),
        F.col("TIME_PERIOD").alias("year_quarter"),
        F.col(series_col).alias("series"),
        parse_obs_value("OBS_VALUE").alias("value"),
    )


def qna_levels_long(
    spark: SparkSession, base_dir: str, transactions: list[str], rows_of: Rows = all_rows
) -> DataFrame:
    """Long rows (country_code, year_quarter, series, value) of quarterly volume levels."""
    obs = read_table(spark, base_dir, "qna_obs")
    rows = obs.filter(
        dimension_filter({"TRANSACTION": transactions, **LEVEL_DIMS}) & is_quarter("TIME_PERIOD")
    )
    return _long(rows_of(rows), "TRANSACTION")


def published_growth_long(spark: SparkSession, base_dir: str, rows_of: Rows = all_rows) -> DataFrame:
    """Long rows of published gdp growth (price base, sector, frequency and unit left open)."""
    obs = read_table(spark, base_dir, "qna_growth_obs")
    rows = obs.filter(
        dimension_filter(
            {"TRANSACTION": "B1GQ", "ADJUSTMENT": "Y", "TRANSFORMATION": list(PUBLISHED_GROWTH)}
        )
        & is_quarter("TIME_PERIOD")
    )
    return _long(rows_of(rows), "TRANSFORMATION")


def key_indicators_long(spark: SparkSession, base_dir: str, rows_of: Rows = all_rows) -> DataFrame:
    """Long rows of quarterly key indicators, only correctly paired measure and unit."""
    obs = read_table(spark, base_dir, "kei_obs")
    rows = obs.filter(
        dimension_filter({"FREQ": "Q", "ADJUSTMENT": "Y"})
        & pairs_filter(["MEASURE", "UNIT_MEASURE"], KEY_INDICATOR_PAIRS)
        & is_quarter("TIME_PERIOD")
    )
    return _long(rows_of(rows), "MEASURE")


def _wide(long: DataFrame, columns: dict[str, str], spark: SparkSession, base_dir: str) -> DataFrame:
    wide = pivot_mean(long, KEY, "series", "value", columns)
    return keep_areas(wide, in_scope_areas(spark, base_dir))


def gdp_level_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real gdp level per in-scope area and quarter (mean of repeated cells)."""
    return _wide(qna_levels_long(spark, base_dir, list(GDP_LEVEL)), GDP_LEVEL, spark, base_dir)


def component_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Investment, import and export volume levels, one row per in-scope area and quarter."""
    long = qna_levels_long(spark, base_dir, list(COMPONENT_LEVELS))
    return _wide(long, COMPONENT_LEVELS, spark, base_dir)


def published_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published q/q and y/y gdp growth per in-scope area and quarter."""
    return _wide(published_growth_long(spark, base_dir), PUBLISHED_GROWTH, spark, base_dir)


def key_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly current account share and unemployment rate per in-scope area and quarter."""
    return _wide(key_indicators_long(spark, base_dir), KEY_INDICATORS, spark, base_dir)


def panel_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer join of gdp level and component levels on (area, quarter).

    Both sides come from the same export with the same filters, so the outer join is planned as
    one scan and one aggregate: a key exists on either side exactly when one of the four
    transactions has a value there, and each side's columns are conditional means.
    """
    columns = {**GDP_LEVEL, **COMPONENT_LEVELS}
    long = qna_levels_long(spark, base_dir, list(columns))
    return _wide(long, columns, spark, base_dir)


def monthly_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly leading indicator per in-scope area and month; corrections replace earlier values.

    Per (area, month) the mean of the values at the latest LAST_UPDATE.
    """
    obs = read_table(spark, base_dir, "cli_obs")
    rows = obs.filter(dimension_filter(CLI_DIMS) & is_month("TIME_PERIOD")).select(
        F.col("REF_AREA").alias("country_code"),
        F.col("TIME_PERIOD").alias("year_month"),
        parse_obs_value("OBS_VALUE").alias("cli"),
        "LAST_UPDATE",
    )
    cells = latest_mean(
        rows.filter(F.col("cli").isNotNull()), ["country_code", "year_month"], "LAST_UPDATE", "cli"
    )
    return keep_areas(cells, in_scope_areas(spark, base_dir)).select("country_code", "year_month", "cli")


def obs_value_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct OBS_VALUE text of the key-indicator export with its parsed value."""
    obs = read_table(spark, base_dir, "kei_obs")
    texts = obs.select(F.col("OBS_VALUE").alias("obs_text")).distinct()
    return texts.select("obs_text", parse_obs_value("obs_text").alias("value"))
