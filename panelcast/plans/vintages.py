"""Reconciliation of computed with published growth as it looked on past vintage dates.

A vintage date ``v`` sees, for every cell, the release with the latest LAST_UPDATE on or before
``v`` (the mean of that release's rows). On that view, quarter-on-quarter and year-on-year growth
are computed from the gdp volume level against the level exactly one and four quarters earlier and
compared with the growth the office published, also as known on ``v``. The summary per vintage
and measure shows how far first and early releases of the two exports disagreed, compared with
the gaps in the latest data.

Plan shape: every release of a cell holds from its own date until the next one's. A growth figure is a join
of intervals: the level, the level one or four quarters earlier and the published figure, where all three
overlap. That gives about one row for each release, however many vintages there are; the vintages within its
interval are only counted in, in an aggregate that combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import is_quarter, quarter_index
from panelcast.functions.values import parse_obs_value
from panelcast.operators.reshape import dimension_filter, keep_areas
from panelcast.operators.timeseries import simple_growth
from panelcast.plans.extract import LEVEL_DIMS
from panelcast.sources.tables import in_scope_areas, read_table

TOLERANCE_PP = 0.1

# (measure, published series, quarters back)
VINTAGE_CHECKS = [("qq_simple", "G1", 1), ("yy", "GY", 4)]


def yearly_vintages(first_year: int = 1995, last_year: int = 2026, month: int = 6, day: int = 30) -> list[date]:
    """One vintage date per year (30 June by default)."""
    return [date(y, month, day) for y in range(first_year, last_year + 1)]


DEFAULT_VINTAGES = yearly_vintages()


def _releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """(country_code, year_quarter, series, LAST_UPDATE, value): one row per cell and release.

    ``series`` is 'level' for the gdp volume level and 'G1' / 'GY' for published growth.
    """
    levels = read_table(spark, base_dir, "qna_obs").filter(
        dimension_filter({"TRANSACTION": "B1GQ", **LEVEL_DIMS}) & is_quarter("TIME_PERIOD")
    )
    growth = read_table(spark, base_dir, "qna_growth_obs").filter(
        dimension_filter({"TRANSACTION": "B1GQ", "ADJUSTMENT": "Y", "TRANSFORMATION": ["G1", "GY"]})
        & is_quarter("TIME_PERIOD")
    )

    def rows(df: DataFrame, series: Column) -> DataFrame:
        return df.filter(F.col("LAST_UPDATE").isNotNull()).select(
            F.col("REF_AREA").alias("country_code"),
            F.col("TIME_PERIOD").alias("year_quarter"),
            series.alias("series"),
            "LAST_UPDATE",
            parse_obs_value("OBS_VALUE").alias("value"),
        )

    both = rows(levels, F.lit("level")).unionByName(rows(growth, F.col("TRANSFORMATION")))
    keys = ["country_code", "year_quarter", "series", "LAST_UPDATE"]
    releases = both.groupBy(*keys).agg(F.avg("value").alias("value")).filter(F.col("value").isNotNull())
    return keep_areas(releases, in_scope_areas(spark, base_dir))


def release_intervals(releases: DataFrame) -> DataFrame:
    """Each release with the dates ``since`` (inclusive) and ``until`` (exclusive) between which it was the latest.

    Of several releases on one day the last one counts.
    """
    cell = Window.partitionBy("country_code", "year_quarter", "series").orderBy("LAST_UPDATE")
    following = F.to_date(F.lead("LAST_UPDATE").over(cell))
    return releases.select(
        "country_code", quarter_index("year_quarter").alias("idx"), "series", "value",
        F.to_date("LAST_UPDATE").alias("since"), F.coalesce(following, F.lit(date.max)).alias("until"),
    ).filter("since < until")


def growth_intervals(intervals: DataFrame, published: str, back: int) -> DataFrame:
    """Computed and published growth over ``back`` quarters, for the time in which no part of either changed."""

    def part(series: str, name: str, later: int = 0) -> DataFrame:
        rows = intervals.filter(F.col("series") == series)
        return rows.select(
            "country_code", (F.col("idx") + later).alias("idx"), F.col("value").alias(name),
            F.struct("since", "until").alias(f"{name}_time"),
        )

    parts = ["level", "earlier", "published"]
    joined = part("level", "level").join(part("level", "earlier", back), ["country_code", "idx"])
    joined = joined.join(part(published, "published"), ["country_code", "idx"])
    since, until = (
        pick(*[F.col(f"{p}_time")[end] for p in parts]) for pick, end in ((F.greatest, "since"), (F.least, "until"))
    )
    growth = simple_growth(F.col("level"), F.col("earlier"))
    return joined.select(growth.alias("computed"), "published", since.alias("since"), until.alias("until")).filter(
        "since < until AND computed IS NOT NULL"
    )


def vintage_reconciliation(
    spark: SparkSession,
    base_dir: str,
    vintages: Sequence[date] | None = None,
    tolerance_pp: float = TOLERANCE_PP,
) -> DataFrame:
    """Per vintage and measure: cells compared, breaches above the tolerance and their size.

    One row for every vintage and measure, also when nothing could be compared on that date.
    """
    vintages = sorted(set(DEFAULT_VINTAGES if vintages is None else vintages))
    intervals = release_intervals(_releases(spark, base_dir))
    found = [
        growth_intervals(intervals, published, back).select(F.lit(measure).alias("measure"), "*")
        for measure, published, back in VINTAGE_CHECKS
    ]
    dates = F.array(*map(F.lit, vintages)).cast("array<date>")
    cells = found[0].unionByName(found[1]).select(
        F.explode(F.filter(dates, lambda v: (v >= F.col("since")) & (v < F.col("until")))).alias("vintage"),
        "measure", F.abs(F.col("computed") - F.col("published")).alias("abs_diff_pp"),
    )
    agg = cells.groupBy("vintage", "measure").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col("abs_diff_pp") > F.lit(float(tolerance_pp))).alias("n_breach"),
        F.avg("abs_diff_pp").alias("mean_abs_diff_pp"),
        F.max("abs_diff_pp").alias("max_abs_diff_pp"),
    )
    grid = F.broadcast(
        spark.createDataFrame(
            [(v, m) for v in vintages for m, _, _ in VINTAGE_CHECKS], "vintage date, measure string"
        )
    )
    joined = grid.join(agg, ["vintage", "measure"], "left")
    n_total = F.coalesce(F.col("n_total"), F.lit(0)).cast("bigint")
    n_breach = F.coalesce(F.col("n_breach"), F.lit(0)).cast("bigint")
    return joined.select(
        "vintage", "measure",
        n_total.alias("n_total"),
        n_breach.alias("n_breach"),
        F.round(F.when(n_total > 0, n_breach / n_total), 4).alias("share_breach"),
        "mean_abs_diff_pp", "max_abs_diff_pp",
        F.lit(float(tolerance_pp)).alias("tolerance_pp"),
    )
