"""Filling the annual panel's missing cells, so that incomplete rows need not be dropped.

Every measure is a table of areas by years. It is approximated by the level of each area plus the common movement of
each year, a factorisation of rank two, fitted by alternating least squares: areas given years, then years given
areas. Both effects are shrunk towards zero, so an area with few figures leans on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.values import finite
from panelcast.plans.annual import PANEL_KEY, VARIABLES, annual_panel
from panelcast.sources import sinks

AREA, YEAR = ["variable", "country_code"], ["variable", "year"]


def panel_cells(panel: DataFrame) -> DataFrame:
    """One row for each cell of the panel: country_code, year, variable, observed."""
    return panel.select(*PANEL_KEY, *VARIABLES).unpivot(PANEL_KEY, VARIABLES, "variable", "observed")


def fill_cells(cells: DataFrame, known: Column, rounds: int = 3, shrink: float = 3.0) -> DataFrame:
    """The cells with ``estimate`` for each, learned only from those for which ``known`` holds.

    ``shrink`` counts as so many further figures of zero for every area and year. A variable without any known value
    gets no estimate.
    """
    usable = cells.filter(known & F.col("observed").isNotNull())
    scales = F.broadcast(  # a row for each measure
        usable.groupBy("variable").agg(F.avg("observed").alias("mean"), F.stddev("observed").alias("sd"))
    )
    scaled = usable.join(scales, "variable").select(
        *PANEL_KEY, "variable", F.coalesce((F.col("observed") - F.col("mean")) / F.nullif("sd", F.lit(0.0)), F.lit(0.0)).alias("z")
    )

    def effect(keys: list[str], name: str, other: DataFrame | None) -> DataFrame:
        rows = scaled if other is None else scaled.join(other, [c for c in other.columns if c in scaled.columns])
        rest = F.col("z") - (F.lit(0.0) if other is None else F.col(other.columns[-1]))
        return rows.groupBy(*keys).agg((F.sum(rest) / (F.count(F.lit(1)) + shrink)).alias(name))

    by_year = None
    for _ in range(rounds):
        by_area = effect(AREA, "level", by_year)
        by_year = effect(YEAR, "movement", by_area)
    joined = cells.join(scales, "variable", "left").join(by_area, AREA, "left").join(by_year, YEAR, "left")
    effects = F.coalesce("level", F.lit(0.0)) + F.coalesce("movement", F.lit(0.0))
    estimate = F.coalesce(finite(F.col("mean") + effects * F.coalesce("sd", F.lit(0.0))), "mean")
    return joined.select(*cells.columns, estimate.alias("estimate"))


def hidden_cell_errors(cells: DataFrame, share: float = 0.1) -> DataFrame:
    """Error of the estimates and of area means on known cells that are hidden from both, in standard deviations.

    One row: n_hidden, rmse_filled, rmse_area_mean.
    """
    hidden = F.pmod(F.xxhash64(*PANEL_KEY, "variable"), F.lit(1000)) < 1000 * share
    known = cells.filter("observed IS NOT NULL")
    shown = known.filter(~hidden)
    sds = known.groupBy("variable").agg(F.stddev("observed").alias("spread"), F.avg("observed").alias("overall"))
    means = shown.groupBy(*AREA).agg(F.avg("observed").alias("area_mean"))
    tested = fill_cells(known, ~hidden).filter(hidden).join(F.broadcast(sds), "variable").join(means, AREA, "left")

    def rmse(estimate: Column) -> Column:
        error = (estimate - F.col("observed")) / F.nullif("spread", F.lit(0.0))
        return F.sqrt(F.avg(error * error))

    return tested.agg(
        F.count(F.lit(1)).alias("n_hidden"),
        rmse(F.col("estimate")).alias("rmse_filled"),
        rmse(F.coalesce("area_mean", "overall")).alias("rmse_area_mean"),
    )


def annual_panel_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the annual panel, observed or filled.

    Writes the filled panel with one column for each measure, and the errors on hidden cells beside those of area means.
    """
    out = sinks.run_dir(spark, "imputation")
    cells = panel_cells(annual_panel(spark, base_dir))
    cells = spark.read.schema(cells.schema).parquet(sinks.write_parquet(cells, f"{out}/cells"))
    filled = fill_cells(cells, F.lit(True)).select(
        *PANEL_KEY, "variable", "observed", F.col("observed").isNull().alias("imputed"), F.coalesce("observed", "estimate").alias("filled")
    )
    filled = spark.read.schema(filled.schema).parquet(sinks.write_parquet(filled, f"{out}/filled_cells"))
    wide = filled.groupBy(*PANEL_KEY).agg(*[F.max(F.when(F.col("variable") == v, F.col("filled"))).alias(v) for v in VARIABLES])
    sinks.write_parquet(wide, f"{out}/filled_panel")
    sinks.write_parquet(hidden_cell_errors(cells), f"{out}/hidden_cell_errors")
    return filled
