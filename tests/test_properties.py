"""Laws that tie queries together, checked on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcast.plans import extract, features, quarterly
from panelcast.plans import quarterly_jobs as qj
from panelcast.sources.tables import read_table

KEY = ["country_code", "year_quarter"]
MASKED = [c for cols in features.VINTAGE_MAP.values() for c in cols]


def _nonnull(df):
    return df.agg(*[F.count(c).alias(c) for c in MASKED]).first().asDict()


def test_vintage_laws(spark, sf_dir):
    panel = quarterly.quarterly_panel(spark, sf_dir).cache()
    lags = read_table(spark, sf_dir, "release_lags")
    future = features.vintage_view(panel, lags, dt.date(2200, 1, 1))
    assert future.exceptAll(panel.select(*features.VINTAGE_COLUMNS)).count() == 0
    past = _nonnull(features.vintage_view(panel, lags, dt.date(1900, 1, 1)))
    assert all(v == 0 for v in past.values())
    counts = [_nonnull(features.vintage_view(panel, lags, d)) for d in features.DEFAULT_VINTAGES]
    for earlier, later in zip(counts, counts[1:]):
        assert all(later[c] >= earlier[c] for c in MASKED)
    multi = features.vintage_views(spark, panel, lags, features.DEFAULT_VINTAGES + [features.DEFAULT_VINTAGES[0]])
    assert multi.count() == panel.count() * len(features.DEFAULT_VINTAGES)
    one = multi.filter(F.col("vintage") == F.lit(features.DEFAULT_VINTAGE)).drop("vintage")
    assert one.exceptAll(features.vintage_view(panel, lags, features.DEFAULT_VINTAGE)).count() == 0
    panel.unpersist()


def test_realtime_lags_far_future_equal_target_lags(spark, sf_dir):
    panel = quarterly.quarterly_panel(spark, sf_dir)
    lags = read_table(spark, sf_dir, "release_lags")
    rt = features.realtime_gdp_lags(panel, lags, dt.date(2200, 1, 1)).drop("vintage")
    assert rt.exceptAll(features.target_lags(panel)).count() == 0


def test_calendar_lag_equals_row_lag_without_gaps(spark, sf_dir):
    gaps = qj.calendar_gaps(spark, sf_dir).select("country_code").distinct()
    cal = qj.lag_calendar(spark, sf_dir).join(gaps, "country_code", "left_anti")
    pos = qj.target_lags(spark, sf_dir).join(gaps, "country_code", "left_anti")
    joined = cal.join(pos, KEY)
    for k in (1, 2, 3, 4):
        diff = joined.filter(~F.col(f"gdp_lag{k}_cal").eqNullSafe(F.col(f"gdp_lag{k}"))).count()
        assert diff == 0


def test_outer_join_row_law(spark, sf_dir):
    gdp = extract.gdp_level_series(spark, sf_dir)
    comp = extract.component_levels(spark, sf_dir)
    only_right = comp.join(gdp, KEY, "left_anti").count()
    assert extract.panel_outer_join(spark, sf_dir).count() == gdp.count() + only_right


def test_coverage_totals_match_panel(spark, sf_dir):
    total = qj.coverage_total(spark, sf_dir).first()
    assert total.n_rows == quarterly.quarterly_panel(spark, sf_dir).count()


def test_leads_mirror_lags(spark, sf_dir):
    leads = qj.h_step_targets(spark, sf_dir)
    lags = qj.target_lags(spark, sf_dir)
    w = leads.join(lags, KEY)
    from pyspark.sql import Window

    order = Window.partitionBy("country_code").orderBy("year_quarter")
    check = w.select(
        F.col("target_h1"), F.lead("gdpv_qq_annualised", 1).over(order).alias("next")
    ).filter(~F.col("target_h1").eqNullSafe(F.col("next")))
    assert check.count() == 0


def test_feature_specs_cover_feature_rows(spark, sf_dir):
    a = qj.feature_spec_a(spark, sf_dir)
    b = qj.feature_spec_b(spark, sf_dir)
    report = qj.drop_report(spark, sf_dir).first()
    assert a.count() == report.n_after
    assert report.n_before - report.n_after == report.n_dropped
    assert b.count() <= a.count()
    assert b.join(a, KEY, "left_anti").count() == 0
