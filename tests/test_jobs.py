"""Whole jobs write every table they promise, into fresh folders, and never overwrite a path."""

from __future__ import annotations

import os

import pytest

from panelcast.plans import annual, extract, forecasts, quarterly
from panelcast.plans import quarterly_jobs as qj
from panelcast.sources import sinks
from panelcast.sources.tables import read_table


def test_feature_job_writes_all_tables(spark, small_dir):
    out = sinks.run_dir(spark, "test-features")
    paths = qj.build_features(spark, small_dir, out)
    expected = {
        "panel", "monthly", "reconciliation_cells", "reconciliation_summary", "reconciliation_worst",
        "coverage_by_area", "coverage_total", "dropped_areas", "features", "drop_report",
    }
    assert set(paths) == expected
    tables = {k: spark.read.parquet(v) for k, v in paths.items()}
    n_panel = tables["panel"].count()
    assert n_panel == quarterly.quarterly_panel(spark, small_dir).count()
    assert tables["monthly"].count() == extract.monthly_indicator(spark, small_dir).count()
    assert tables["reconciliation_summary"].count() == 2
    assert tables["coverage_total"].first().n_rows == n_panel
    report = tables["drop_report"].first()
    assert (report.n_before, report.n_after) == (n_panel, tables["features"].count())
    assert len(tables["features"].columns) == 56


def test_annual_job_writes_csv_with_header(spark, small_dir):
    panel = annual.annual_panel_build(spark, small_dir)
    n = panel.count()
    root = sinks.local_path(panel.inputFiles()[0]).rsplit("/panel/", 1)[0]
    csv = spark.read.option("header", True).csv(f"{root}/panel_csv")
    assert csv.columns == panel.columns
    assert csv.count() == n


def csv_beside(spark, table, name: str, csv: str):
    """The CSV that a job wrote beside its table, in file order, with the table's types."""
    root = sinks.local_path(table.inputFiles()[0]).rsplit(f"/{name}/", 1)[0]
    files = sorted(f for f in os.listdir(f"{root}/{csv}") if f.endswith(".csv"))
    return [r for f in files for r in spark.read.option("header", True).schema(table.schema).csv(f"{root}/{csv}/{f}").collect()]


def test_feature_csv_holds_the_features(spark, small_dir):
    features = annual.annual_feature_build(spark, small_dir)
    written = csv_beside(spark, features, "features", "features_csv")
    assert sorted(written) == sorted(features.collect()) and written


def test_prediction_csv_is_sorted_by_area_and_year(spark, small_dir):
    wide = forecasts.predictions_wide(spark, small_dir)
    written = csv_beside(spark, wide, "wide", "wide_csv")
    assert written == sorted(wide.collect(), key=lambda r: (r.country_code, r.year)) and written


def test_run_folders_are_new_and_writes_never_overwrite(spark, small_dir):
    a, b = sinks.run_dir(spark, "job"), sinks.run_dir(spark, "job")
    assert a != b and not sinks.exists(a)
    df = read_table(spark, small_dir, "release_lags")
    sinks.write_parquet(df, f"{a}/t")
    with pytest.raises(Exception):
        sinks.write_parquet(df, f"{a}/t")
    assert spark.read.parquet(f"{a}/t").count() == df.count()


def test_shared_dir_comes_from_the_session(spark):
    shared = sinks.shared_dir(spark)
    assert os.path.isdir(sinks.local_path(shared))
    assert sinks.run_dir(spark, "x").startswith(shared)


def test_quarantine_counts_table(spark, odd_dir):
    from panelcast.plans import export_quality

    rows = export_quality.obs_quarantine(spark, odd_dir)
    root = sinks.local_path(rows.inputFiles()[0]).rsplit("/quarantine/", 1)[0]
    counts = {r.reason: r.n_rows for r in spark.read.parquet(f"{root}/counts").collect()}
    assert set(counts) <= {"good", "bad_period", "bad_value"}
    assert sum(counts.values()) == read_table(spark, odd_dir, "qna_obs").count()
    assert counts.get("bad_period", 0) + counts.get("bad_value", 0) == rows.count()


def test_year_partitioned_panel_prunes_folders(spark, small_dir):
    path = f"{sinks.run_dir(spark, 'panel-by-year-test')}/panel"
    qj.write_panel_by_year(quarterly.quarterly_panel(spark, small_dir), path)
    folders = sorted(d for d in os.listdir(sinks.local_path(path)) if d.startswith("year="))
    assert folders and all(len(d) == len("year=2000") for d in folders)
    picked = qj.read_panel_years(spark, path, 2010, 2012)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "year#" in plan
    years = {r["year"] for r in picked.select("year").distinct().collect()}
    assert years <= {2010, 2011, 2012}
    expected = quarterly.quarterly_panel(spark, small_dir).filter("year_quarter >= '2010' AND year_quarter < '2013'")
    assert picked.count() == expected.count()
