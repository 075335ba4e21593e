"""How long figures really take to be published, beside the release calendar that every vintage view relies on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import is_month, is_quarter, month_end, quarter_end
from panelcast.functions.values import parse_obs_value
from panelcast.operators.reshape import dimension_filter, keep_areas, pairs_filter
from panelcast.plans.extract import CLI_DIMS, KEY_INDICATOR_PAIRS, LEVEL_DIMS
from panelcast.sources.tables import in_scope_areas, read_table

# Series of an export -> indicators of the release calendar that it publishes.
LEVEL_INDICATORS = {"B1GQ": ["gdpv_qq", "gdpv_yy"], "P51G": ["itv_annpct"], "P6": ["xgsv_annpct"], "P7": ["mgsv_annpct"]}
KEY_INDICATORS = {"UNEMP": ["unr"], "CA_GDP": ["cbgdpr"]}
MONTHLY_INDICATORS = {"LI": ["cli"]}


def _first_days(obs: DataFrame, series: str, indicators: dict[str, list[str]], period_end: Column) -> DataFrame:
    """First publication of each cell: area, indicator, last day of the period and UTC day, as days since 1970."""
    names = F.create_map(*[x for code, names in indicators.items() for x in (F.lit(code), F.array(*map(F.lit, names)))])
    valued = obs.filter(parse_obs_value("OBS_VALUE").isNotNull())
    cells = valued.groupBy(F.col("REF_AREA").alias("country_code"), "TIME_PERIOD", series).agg(
        F.min("LAST_UPDATE").alias("first_update")
    )
    day = F.floor(F.unix_seconds("first_update") / 86400)
    return cells.select(
        "country_code", F.explode(names[F.col(series)]).alias("indicator"), (day - F.unix_date(period_end)).cast("int").alias("delay")
    )


def publication_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from the end of a period to its first value, for every cell of each indicator: country_code, indicator, delay."""
    level = dimension_filter({"TRANSACTION": list(LEVEL_INDICATORS), **LEVEL_DIMS}) & is_quarter("TIME_PERIOD")
    key = (
        dimension_filter({"FREQ": "Q", "ADJUSTMENT": "Y"})
        & pairs_filter(["MEASURE", "UNIT_MEASURE"], KEY_INDICATOR_PAIRS)
        & is_quarter("TIME_PERIOD")
    )
    monthly = dimension_filter(CLI_DIMS) & is_month("TIME_PERIOD")
    quarter, month = quarter_end("TIME_PERIOD"), month_end("TIME_PERIOD")
    delays = (
        _first_days(read_table(spark, base_dir, "qna_obs").filter(level), "TRANSACTION", LEVEL_INDICATORS, quarter)
        .unionByName(_first_days(read_table(spark, base_dir, "kei_obs").filter(key), "MEASURE", KEY_INDICATORS, quarter))
        .unionByName(_first_days(read_table(spark, base_dir, "cli_obs").filter(monthly), "MEASURE", MONTHLY_INDICATORS, month))
    )
    return keep_areas(delays, in_scope_areas(spark, base_dir))


def release_lag_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed and real delays of each indicator of the release calendar.

    ``median_delay`` and ``needed_lag`` are the fewest days within which half and 95 % of the cells were out;
    ``share_late`` is the share that came later than listed. Cells are first counted by delay, so the exact
    percentiles need no sort of all cells.
    """
    lags = read_table(spark, base_dir, "release_lags")
    known = sorted({name for names in (LEVEL_INDICATORS, KEY_INDICATORS, MONTHLY_INDICATORS) for n in names.values() for name in n})
    counts = publication_delays(spark, base_dir).groupBy("indicator", "delay").agg(F.count(F.lit(1)).alias("cells"))
    by_indicator = Window.partitionBy("indicator")
    upto = F.sum("cells").over(by_indicator.orderBy("delay")) / F.sum("cells").over(by_indicator)
    shares = counts.withColumn("upto", upto).join(F.broadcast(lags), "indicator")
    found = shares.groupBy("indicator").agg(
        F.sum("cells").alias("n_cells"),
        F.min(F.when(F.col("upto") >= 0.5, F.col("delay"))).alias("median_delay"),
        F.min(F.when(F.col("upto") >= 0.95, F.col("delay"))).alias("needed_lag"),
        (F.sum(F.when(F.col("delay") > F.col("lag_days"), F.col("cells")).otherwise(0)) / F.sum("cells")).alias("share_late"),
    )
    return lags.filter(F.col("indicator").isin(known)).join(found, "indicator", "left").select(
        "indicator", "lag_days", F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"), "median_delay", "needed_lag", "share_late"
    )
