"""The panel in buckets: the same lags and targets as from the plain panel, and no shuffle to compute them."""

from __future__ import annotations

import pytest

from panelcast.plans import bucketed_panel, features
from panelcast.plans.extract import KEY
from panelcast.plans.quarterly import quarterly_panel
from tests.helpers import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_same_lags_and_targets_as_from_the_plain_panel(spark, request, which):
    base = request.getfixturevalue(which)
    panel = quarterly_panel(spark, base)
    parts = [features.target_lags(panel).drop("gdp_accel"), features.macro_lags(panel), features.h_step_targets(panel)]
    expected = parts[0].join(parts[1], KEY).join(parts[2].drop(features.TARGET), KEY).toPandas()
    found = bucketed_panel.bucketed_panel_lags(spark, base)
    assert len(expected) > 0
    assert_same(found, expected[found.columns], KEY)


def test_windows_over_the_buckets_need_no_shuffle(spark, small_dir):
    found = bucketed_panel.bucketed_panel_lags(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    assert "Exchange" not in plan


def test_empty_panel(spark, small_dir, tmp_path):
    empty = quarterly_panel(spark, small_dir).filter("false")
    table = bucketed_panel.write_bucketed(empty, str(tmp_path / "empty"), "empty_bucketed_panel")
    assert bucketed_panel.lags_and_targets(table).count() == 0
