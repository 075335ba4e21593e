"""The backtest over several horizons against fitting every origin anew in pandas."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.plans import forecasts
from panelcast.plans.annual import annual_panel
from panelcast.sources import sinks


def refit(panel, origin: int, horizon: int) -> dict | None:
    """Fixed-effects fit on the pairs known at the origin, and its errors ``horizon`` years later."""
    growth = panel.dropna(subset=["gdpv_annpct"]).set_index(["country_code", "year"])["gdpv_annpct"]
    pairs = growth.rename("y").reset_index()
    pairs["x"] = [growth.get((c, t - horizon), np.nan) for c, t in zip(pairs["country_code"], pairs["year"])]
    pairs = pairs.dropna()
    train, test = pairs[pairs["year"] <= origin], pairs[pairs["year"] == origin + horizon]
    means = train.groupby("country_code")[["x", "y"]].mean()
    centred = train[["x", "y"]] - means.reindex(train["country_code"]).to_numpy()
    if not len(test) or not (centred["x"] ** 2).sum():
        return None
    slope = (centred["x"] * centred["y"]).sum() / (centred["x"] ** 2).sum()
    overall = train[["x", "y"]].mean()
    own = means.reindex(test["country_code"]).fillna(overall).to_numpy()
    error = own[:, 1] + slope * (test["x"] - own[:, 0]) - test["y"]
    naive = own[:, 1] - test["y"]
    rmse, rmse_naive = (error**2).mean() ** 0.5, (naive**2).mean() ** 0.5
    return {"n": len(test), "rmse": rmse, "mae": error.abs().mean(), "rmse_naive": rmse_naive, "skill": 1 - (rmse / rmse_naive) ** 2}


def test_equals_refitting_every_origin(spark, sf_dir):
    panel = annual_panel(spark, sf_dir).toPandas()
    result = forecasts.multi_horizon_backtest(spark, sf_dir)
    found = {(r.origin, r.horizon): r.asDict() for r in result.collect()}
    expected = {(o, h): refit(panel, o, h) for o in range(2016, 2027) for h in (1, 2, 3)}
    assert set(found) == {key for key, row in expected.items() if row}
    for key, row in found.items():
        assert {c: row[c] for c in expected[key]} == pytest.approx(expected[key], rel=1e-9)
    root = sinks.local_path(result.inputFiles()[0]).rsplit("/forecasts/", 1)[0]
    by_horizon = {r.horizon: r.n for r in spark.read.parquet(f"{root}/by_horizon").collect()}
    assert by_horizon == {h: sum(r["n"] for (_, k), r in found.items() if k == h) for h in (1, 2, 3)}
