"""Quarterly nowcasts beat area means, and use nothing that was not known."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.plans import nowcast
from panelcast.plans.features import TARGET
from panelcast.plans.quarterly import quarterly_panel
from panelcast.sources import sinks
from tests.conftest import data_root


def test_current_nowcasts_beat_earlier_means(spark):
    base = os.path.join(data_root(), "sf0.1")
    found = nowcast.current_nowcast(spark, base).toPandas().set_index("country_code")
    growth = quarterly_panel(spark, base).select("country_code", "year_quarter", TARGET).dropna().toPandas()
    growth = growth.sort_values("year_quarter").groupby("country_code")
    last = growth.tail(1).set_index("country_code").reindex(found.index)
    assert (found["last_quarter"] == last["year_quarter"]).all() and len(found) == len(last)
    np.testing.assert_allclose(found["last_growth"], last[TARGET])
    assert np.isfinite(found[["check_pred", "nowcast"]].to_numpy()).all()
    year, quarter = found["last_quarter"].str[:4].astype(int), found["last_quarter"].str[6].astype(int)
    assert (found["nowcast_quarter"] == (year + quarter // 4).astype(str) + "-Q" + (quarter % 4 + 1).astype(str)).all()
    means = growth[TARGET].apply(lambda g: g.iloc[:-1].mean()).reindex(found.index)
    rmse = ((found["check_pred"] - found["last_growth"]) ** 2).mean() ** 0.5
    assert rmse < 0.95 * ((means - found["last_growth"]) ** 2).mean() ** 0.5


def test_last_figures_never_reach_their_estimates(spark):
    # Made up: twelve areas with twenty quarters; changing every last figure changes no check estimate.
    def quarters(last: float):
        rows = [(f"A{a}", i, float((a * i) % 7) if i < 19 else last, 19) for a in range(12) for i in range(20)]
        frame = spark.createDataFrame([(c, f"{2000 + i // 4}-Q{i % 4 + 1}", g) for c, i, g, _ in rows], f"country_code string, year_quarter string, {TARGET} double")
        panel = frame.withColumns({c: F.lit(None).cast("double") for c in nowcast.NATIONAL_ACCOUNTS[1:]})
        empty = spark.createDataFrame([], "country_code string, year_quarter string, unr double, cbgdpr double")
        monthly = spark.createDataFrame([], "country_code string, year_month string, cli double")
        found = nowcast.fit_and_estimate(nowcast.with_predictors(nowcast.quarters_with_data(panel, empty, monthly)))
        return {r.country_code: r.estimate for r in found.filter("idx = last").collect()}

    assert quarters(1.0) == pytest.approx(quarters(500.0))


def test_quarterly_models(spark, sf_dir):
    found = nowcast.quarterly_nowcast_train(spark, sf_dir, rounds=20)
    rows = found.toPandas()
    root = sinks.local_path(found.inputFiles()[0]).rsplit("/forecasts/", 1)[0]
    features = spark.read.parquet(f"{root}/features").toPandas()
    assert np.isfinite(rows["pred_a"]).all() and len(rows) == (features["year_quarter"] >= "2019-Q1").sum()
    train = features[features["year_quarter"] < "2019-Q1"]
    means = rows["country_code"].map(train.groupby("country_code")[TARGET].mean()).fillna(train[TARGET].mean())
    assert ((rows["pred_a"] - rows["actual"]) ** 2).mean() < ((means - rows["actual"]) ** 2).mean()
    complete = features[features["year_quarter"] >= "2019-Q1"].dropna(subset=nowcast.SPEC_B_LAGS)
    with_b = rows[rows["pred_b"].notna()]
    keys = [set(zip(frame["country_code"], frame["year_quarter"])) for frame in (complete, with_b)]
    assert keys[0] == keys[1]
    accuracy = {r["model"]: r["n"] for r in spark.read.parquet(f"{root}/accuracy").collect()}
    assert accuracy == dict.fromkeys(["pred_a", "pred_b"], len(with_b)) != {}
