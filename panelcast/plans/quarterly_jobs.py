"""Quarterly jobs over the statistics exports: each function takes (spark, base_dir) and returns
a DataFrame; the whole jobs also write their tables and reports to a fresh run folder.

Whole jobs write the panel once and read it back for every report, so reports never recompute the
panel plan and a lost executor only recomputes from the written table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import coverage as cov
from panelcast.operators import reconcile as rec
from panelcast.plans import extract, features
from panelcast.functions.periods import quarter_year
from panelcast.plans.quarterly import quarterly_panel
from panelcast.sources import sinks
from panelcast.sources.tables import in_scope_areas, read_table

TOLERANCE_PP = 0.1


# ---- panel-derived queries (lazy) -------------------------------------------------------------


def target_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.target_lags(quarterly_panel(spark, base_dir))


def macro_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.macro_lags(quarterly_panel(spark, base_dir))


def lag_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.lag_calendar(quarterly_panel(spark, base_dir))


def h_step_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.h_step_targets(quarterly_panel(spark, base_dir))


def stack_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = quarterly_panel(spark, base_dir)
    return features.stacked_monthly(panel, extract.monthly_indicator(spark, base_dir))


def release_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    lags = read_table(spark, base_dir, "release_lags")
    return features.quarter_release_dates(lags, extract.gdp_level_series(spark, base_dir))


def vintage_mask(spark: SparkSession, base_dir: str, vintage: date = features.DEFAULT_VINTAGE) -> DataFrame:
    lags = read_table(spark, base_dir, "release_lags")
    return features.vintage_view(quarterly_panel(spark, base_dir), lags, vintage)


def vintage_mask_multi(
    spark: SparkSession, base_dir: str, vintages: list[date] | None = None
) -> DataFrame:
    lags = read_table(spark, base_dir, "release_lags")
    vs = features.DEFAULT_VINTAGES if vintages is None else vintages
    return features.vintage_views(spark, quarterly_panel(spark, base_dir), lags, vs)


def realtime_gdp_lags(
    spark: SparkSession, base_dir: str, vintage: date = features.DEFAULT_VINTAGE
) -> DataFrame:
    lags = read_table(spark, base_dir, "release_lags")
    return features.realtime_gdp_lags(quarterly_panel(spark, base_dir), lags, vintage)


def vintage_features(
    spark: SparkSession, base_dir: str, vintage: date = features.DEFAULT_VINTAGE
) -> DataFrame:
    """Target, lags and monthly indicator (specification B) as they could be built on a past date."""
    lags = read_table(spark, base_dir, "release_lags")
    panel, monthly = quarterly_panel(spark, base_dir), extract.monthly_indicator(spark, base_dir)
    return features.features_on(panel, monthly, lags, vintage)


def calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    from panelcast.operators.timeseries import calendar_gaps as gaps

    return gaps(extract.gdp_level_series(spark, base_dir), "country_code", "year_quarter")


def reconcile_cells(spark: SparkSession, base_dir: str, tolerance_pp: float = TOLERANCE_PP) -> DataFrame:
    return rec.reconcile_cells(quarterly_panel(spark, base_dir), tolerance_pp)


def growth_reconciliation(
    spark: SparkSession, base_dir: str, tolerance_pp: float = TOLERANCE_PP
) -> DataFrame:
    """Summary per measure; writes the report (summary and worst cells) to a run folder."""
    out = sinks.run_dir(spark, "growth-reconciliation")
    cells = rec.reconcile_cells(quarterly_panel(spark, base_dir), tolerance_pp)
    cells_path = sinks.write_parquet(cells, f"{out}/cells")
    cells = spark.read.parquet(cells_path)
    summary = rec.reconcile_summary(spark, cells, tolerance_pp)
    sinks.write_parquet(summary, f"{out}/summary")
    sinks.write_parquet(rec.reconcile_worst(cells), f"{out}/worst")
    return spark.read.parquet(f"{out}/summary")


def reconcile_worst(spark: SparkSession, base_dir: str, tolerance_pp: float = TOLERANCE_PP) -> DataFrame:
    return rec.reconcile_worst(rec.reconcile_cells(quarterly_panel(spark, base_dir), tolerance_pp))


def reconcile_line(spark: SparkSession, base_dir: str, tolerance_pp: float = TOLERANCE_PP) -> DataFrame:
    cells = rec.reconcile_cells(quarterly_panel(spark, base_dir), tolerance_pp)
    return rec.reconcile_line(spark, rec.reconcile_summary(spark, cells, tolerance_pp), tolerance_pp)


def coverage_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage per area; writes the report with totals and dropped areas."""
    out = sinks.run_dir(spark, "coverage")
    panel_path = sinks.write_parquet(quarterly_panel(spark, base_dir), f"{out}/panel")
    return _coverage_reports(spark, base_dir, spark.read.parquet(panel_path), out)


def _coverage_reports(spark: SparkSession, base_dir: str, panel: DataFrame, out: str) -> DataFrame:
    by_area = cov.coverage_by_entity(panel)
    path = sinks.write_parquet(by_area, f"{out}/coverage_by_area")
    by_area = spark.read.parquet(path)
    sinks.write_parquet(cov.coverage_total(by_area), f"{out}/coverage_total")
    dropped = cov.missing_members(in_scope_areas(spark, base_dir), panel, "country_code", "country_code")
    sinks.write_parquet(dropped, f"{out}/dropped_areas")
    return by_area


def coverage_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return cov.coverage_total(cov.coverage_by_entity(quarterly_panel(spark, base_dir)))


def dropped_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = quarterly_panel(spark, base_dir)
    return cov.missing_members(in_scope_areas(spark, base_dir), panel, "country_code", "country_code")


def entities_with_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = extract.monthly_indicator(spark, base_dir)
    return cov.member_counts(in_scope_areas(spark, base_dir), monthly, "country_code", "n_months")


# ---- whole jobs --------------------------------------------------------------------------------


def monthly_indicator_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the monthly indicator table; returns the written table."""
    out = sinks.run_dir(spark, "monthly-indicator")
    path = sinks.write_parquet(extract.monthly_indicator(spark, base_dir), f"{out}/monthly")
    return spark.read.parquet(path)


def build_quarterly(spark: SparkSession, base_dir: str, out: str, tolerance_pp: float = TOLERANCE_PP) -> dict[str, str]:
    """Write the panel, the monthly table and the reconciliation and coverage reports under ``out``.

    Returns the paths written, by name.
    """
    paths = {
        "panel": sinks.write_parquet(quarterly_panel(spark, base_dir), f"{out}/panel"),
        "monthly": sinks.write_parquet(extract.monthly_indicator(spark, base_dir), f"{out}/monthly"),
    }
    panel = spark.read.parquet(paths["panel"])
    cells = rec.reconcile_cells(panel, tolerance_pp)
    paths["reconciliation_cells"] = sinks.write_parquet(cells, f"{out}/reconciliation_cells")
    cells = spark.read.parquet(paths["reconciliation_cells"])
    paths["reconciliation_summary"] = sinks.write_parquet(
        rec.reconcile_summary(spark, cells, tolerance_pp), f"{out}/reconciliation_summary"
    )
    paths["reconciliation_worst"] = sinks.write_parquet(
        rec.reconcile_worst(cells), f"{out}/reconciliation_worst"
    )
    _coverage_reports(spark, base_dir, panel, out)
    paths["coverage_by_area"] = f"{out}/coverage_by_area"
    paths["coverage_total"] = f"{out}/coverage_total"
    paths["dropped_areas"] = f"{out}/dropped_areas"
    return paths


def quarterly_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole quarterly job; returns the written panel."""
    paths = build_quarterly(spark, base_dir, sinks.run_dir(spark, "quarterly-panel"))
    return spark.read.parquet(paths["panel"])


def write_panel_by_year(panel: DataFrame, path: str) -> str:
    """Write a quarterly panel as one folder per calendar year (``year=YYYY``).

    Readers that filter on ``year`` then list and open only the matching folders (partition
    pruning), which keeps a query over a few recent years cheap however long the panel grows.
    The rows of a year are brought together before they are written, so that a folder holds few files of a good
    size; adaptive execution splits a very large year over several writers.
    """
    by_year = panel.withColumn("year", quarter_year("year_quarter")).hint("rebalance", "year")
    return sinks.write_parquet(by_year, path, ["year"])


def read_panel_years(spark: SparkSession, path: str, first_year: int, last_year: int) -> DataFrame:
    """The rows of a year-partitioned panel from ``first_year`` to ``last_year`` inclusive."""
    return spark.read.parquet(path).filter(F.col("year").between(first_year, last_year))


def panel_by_year_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the quarterly panel, write it partitioned by year, return the whole written table."""
    out = sinks.run_dir(spark, "panel-by-year")
    panel = quarterly_panel(spark, base_dir)
    path = write_panel_by_year(panel, f"{out}/panel")
    # With the schema given, a panel without rows, and so without files, can be read too.
    return spark.read.schema(panel.schema.add("year", "integer")).parquet(path)


def build_features(
    spark: SparkSession, base_dir: str, out: str, built: dict[str, str] | None = None
) -> dict[str, str]:
    """Feature matrix from the written panel and monthly tables.

    ``built`` are the paths that ``build_quarterly`` returned; without them that job runs first.
    """
    paths = dict(built) if built else build_quarterly(spark, base_dir, out)
    panel = spark.read.parquet(paths["panel"])
    monthly = spark.read.parquet(paths["monthly"])
    paths["features"] = sinks.write_parquet(features.feature_matrix(panel, monthly), f"{out}/features")
    feats = spark.read.parquet(paths["features"])
    paths["drop_report"] = sinks.write_parquet(_drop_report(panel, feats), f"{out}/drop_report")
    return paths


def _drop_report(panel: DataFrame, feats: DataFrame) -> DataFrame:
    before = panel.agg(F.count(F.lit(1)).alias("n_before"))
    after = feats.agg(
        F.count(F.lit(1)).alias("n_after"), F.count_distinct("country_code").alias("n_areas_after")
    )
    return before.crossJoin(after).select(
        "n_before", "n_after", (F.col("n_before") - F.col("n_after")).alias("n_dropped"), "n_areas_after"
    )


def feature_matrix_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole feature job; returns the written feature matrix (56 columns)."""
    paths = build_features(spark, base_dir, sinks.run_dir(spark, "feature-matrix"))
    return spark.read.parquet(paths["features"])


def _lazy_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_matrix(
        quarterly_panel(spark, base_dir), extract.monthly_indicator(spark, base_dir)
    )


def drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _drop_report(quarterly_panel(spark, base_dir), _lazy_features(spark, base_dir))


def feature_spec_a(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_spec_a(_lazy_features(spark, base_dir))


def feature_spec_b(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_spec_b(_lazy_features(spark, base_dir))
