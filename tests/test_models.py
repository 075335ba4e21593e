"""Spark ML nowcasting models: fixed rows, sane forecasts, agreement with the closed form."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators.metrics import CUTS
from panelcast.plans import annual, forecasts, models


@pytest.fixture(scope="module")
def test_rows(spark, small_dir):
    feats = annual.annual_feature_frame(spark, small_dir)
    return {(r.country_code, r.year): r.gdpv_annpct for r in feats.filter("year >= 2019").collect()}


def test_gbt_rows_and_finite_forecasts(spark, small_dir, test_rows):
    got = models.gbt_nowcast_train(spark, small_dir).collect()
    assert {(r.country_code, r.year): r.gdpv_annpct for r in got} == test_rows
    assert all(math.isfinite(r.gbt_pred) for r in got)


def test_rf_forecasts_within_training_label_range(spark, small_dir, test_rows):
    feats = annual.annual_feature_frame(spark, small_dir).filter("year < 2019")
    lo, hi = feats.agg({"gdpv_annpct": "min"}).first()[0], feats.agg({"gdpv_annpct": "max"}).first()[0]
    got = models.rf_nowcast_train(spark, small_dir).collect()
    assert {(r.country_code, r.year): r.gdpv_annpct for r in got} == test_rows
    assert all(lo - 1e-9 <= r.rf_pred <= hi + 1e-9 for r in got)


def test_dummy_regression_equals_closed_form_for_seen_areas(spark, sf_dir):
    ml = {(r.country_code, r.year): r.ar1_pred for r in models.ar1_fe_model(spark, sf_dir).collect()}
    closed = forecasts.fe_ar1_predict(spark, sf_dir).collect()
    assert len(ml) == len(closed)
    for r in closed:
        if r.seen:
            assert abs(ml[(r.country_code, r.year)] - r.ar1_pred) <= 1e-6


def test_importances_are_a_distribution(spark, small_dir):
    rows = models.gbt_feature_importance(spark, small_dir).collect()
    assert len(rows) == 14
    assert {r.feature for r in rows} == set(models.FEATURES)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, 15))
    by_rank = sorted(rows, key=lambda r: r.rank)
    assert all(a.importance >= b.importance for a, b in zip(by_rank, by_rank[1:]))
    assert next(r for r in rows if r.feature == "gdp_lag1").label != "gdp_lag1"


def test_cross_validated_grid(spark, small_dir):
    rows = sorted(models.gbt_cv_grid(spark, small_dir).collect(), key=lambda r: r.max_depth)
    assert [(r.max_depth, r.step_size) for r in rows] == [(3, 0.1), (5, 0.1)]
    assert all(r.avg_rmse > 0 and math.isfinite(r.avg_rmse) for r in rows)
    assert [r.is_best for r in rows] == [r is min(rows, key=lambda r: r.avg_rmse) for r in rows]


def test_validation_in_time_order(spark, small_dir):
    feats = annual.annual_feature_frame(spark, small_dir).filter("year < 2019").cache()
    years = [r.year for r in feats.select("year").collect()]
    found = models.gbt_expanding_cv(spark, small_dir, valid_years=[1900, 2016, 2017], rounds=5).collect()
    assert {(r.valid_year, r.max_depth) for r in found} == {(y, d) for y in (2016, 2017) for d in (3, 5)}
    for r in found:
        assert (r.n_train, r.n_valid) == (sum(y < r.valid_year for y in years), years.count(r.valid_year))
    means = {d: sum(r.rmse for r in found if r.max_depth == d) / 2 for d in (3, 5)}
    assert {r.max_depth for r in found if r.is_best} == {min(means, key=means.get)}
    # Other figures from the validated year on leave the models, and so the errors on that year's true rows, as they were.
    before = models.score_in_time_order(feats, [2016], [3], 0.1, 5)
    later = feats.withColumn("gdpv_annpct", F.when(F.col("year") > 2016, 1e6).otherwise(F.col("gdpv_annpct")))
    after = models.score_in_time_order(later.filter("year <> 2017"), [2016], [3], 0.1, 5)
    assert before == after
    assert models.score_in_time_order(feats.limit(0), [2016], [3], 0.1, 5) == []


def test_metrics_document(spark, small_dir):
    """The written JSON has readable importances, both validated depths and all four sample cuts of every model."""
    document = models.evaluation_metrics_document(spark, small_dir).first().asDict(recursive=True)
    labels = {r.short_label for r in spark.read.parquet(f"{small_dir}/variable_labels.parquet").collect()}
    importances = document["feature_importance"]
    assert len(importances) == 14 and len(labels & set(importances)) >= 4
    assert sum(importances.values()) == pytest.approx(1)
    assert document["best_hyperparams"]["maxDepth"] in (3, 5) and len(document["cv_avg_rmse"]) == 2
    assert set(document["robustness"]) == {name for name, _ in CUTS}
    for figures in (document["models"], *document["robustness"].values()):
        assert set(figures) == {"gbt", "rf", "ar1_fe"}
        assert all(f["rmse"] >= f["mae"] > 0 for f in figures.values())
