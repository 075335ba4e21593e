"""Panel refresh against a full rebuild, and filled cells against area means."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.plans import imputation, panel_refresh
from panelcast.plans.annual import VARIABLES, annual_panel
from panelcast.plans.quarterly import quarterly_panel
from panelcast.sources import sinks
from panelcast.sources.tables import SCHEMAS
from tests.helpers import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("cut", [dt.datetime(2010, 1, 1, tzinfo=UTC), panel_refresh.DEFAULT_CUT])
def test_refreshed_panel_equals_a_full_rebuild(spark, odd_dir, cut):
    changes = panel_refresh.panel_refresh(spark, odd_dir, cut)
    root = sinks.local_path(changes.inputFiles()[0]).rsplit("/changes/", 1)[0]
    new = quarterly_panel(spark, odd_dir)
    assert_same(spark.read.parquet(f"{root}/panel"), new.toPandas(), ["country_code", "year_quarter"], rel=1e-8)
    old = quarterly_panel(spark, odd_dir, lambda obs: obs.filter(~panel_refresh.arrived(cut)))
    keys = {(r.country_code, r.year_quarter) for r in old.select("country_code", "year_quarter").collect()}
    found = changes.collect()
    assert found and all((r.change == "new") == ((r.country_code, r.year_quarter) not in keys) for r in found)


def test_nothing_arrives_after_the_last_release(spark, odd_dir):
    assert panel_refresh.panel_refresh(spark, odd_dir, dt.datetime(2100, 1, 1, tzinfo=UTC)).count() == 0


def test_one_revised_cell_touches_one_area(spark, tmp_path):
    # Levels made up for the test: two areas with six quarters each; the first one revises its third quarter later.
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2026, 9, 1)

    def level(area, quarter, value, updated):
        row = dict.fromkeys(SCHEMAS["qna_obs"].fieldNames()) | {
            "REF_AREA": area, "TIME_PERIOD": quarter, "FREQ": "Q", "TRANSACTION": "B1GQ", "SECTOR": "S1", "PRICE_BASE": "L",
            "ADJUSTMENT": "Y", "UNIT_MEASURE": "XDC", "OBS_VALUE": value, "LAST_UPDATE": updated,
        }
        return tuple(row.values())

    quarters = ["2000-Q1", "2000-Q2", "2000-Q3", "2000-Q4", "2001-Q1", "2001-Q2"]
    rows = [level(a, q, str(100 + i), early) for a in ("XAA", "XBB") for i, q in enumerate(quarters)]
    tables = {"qna_obs": [*rows, level("XAA", "2000-Q3", "200", late), level("XBB", "2000-Q3", "n/a", late)]}
    tables["areas"] = [(a, a, None, "national", True) for a in ("XAA", "XBB")]
    for name in ("qna_obs", "areas", "qna_growth_obs", "kei_obs"):
        spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    cut = panel_refresh.DEFAULT_CUT
    assert [r.REF_AREA for r in panel_refresh.areas_with_arrivals(spark, str(tmp_path), cut).collect()] == ["XAA"]
    found = panel_refresh.panel_refresh(spark, str(tmp_path), cut).orderBy("year_quarter").collect()
    assert [(r.country_code, r.year_quarter, r.change) for r in found] == [("XAA", "2000-Q3", "changed"), ("XAA", "2000-Q4", "changed")]
    assert found[0].gdp_level_real == 151


def test_every_missing_cell_is_filled(spark, sf_dir):
    panel = annual_panel(spark, sf_dir)
    filled = imputation.annual_panel_imputation(spark, sf_dir)
    assert filled.count() == panel.count() * len(VARIABLES)
    wrong = F.col("filled").isNull() | F.isnan("filled") | (F.col("imputed") != F.col("observed").isNull()) | (F.col("observed") != F.col("filled"))
    assert filled.filter(wrong).count() == 0
    root = sinks.local_path(filled.inputFiles()[0]).rsplit("/filled_cells/", 1)[0]
    errors = spark.read.parquet(f"{root}/hidden_cell_errors").first()
    assert errors.n_hidden > 400 and errors.rmse_filled < 0.97 * errors.rmse_area_mean
    wide = spark.read.parquet(f"{root}/filled_panel")
    assert wide.count() == panel.count() and wide.na.drop().count() == panel.count()


def test_common_movement_fills_the_gap(spark):
    # Made up: each area has its own level, and all move together; one year of one area is missing.
    rows = [(f"A{a}", y, "unr", None if (a, y) == (3, 5) else 10.0 * a + (y % 4) ** 2) for a in range(30) for y in range(12)]
    rows.append(("A1", 1, "cbgdpr", None))
    cells = spark.createDataFrame(rows, "country_code string, year int, variable string, observed double")
    found = {(r.country_code, r.variable): r.estimate for r in imputation.fill_cells(cells, F.lit(True), shrink=0.01).filter("observed IS NULL").collect()}
    assert found["A3", "unr"] == pytest.approx(31.0, abs=0.5)
    assert found["A1", "cbgdpr"] is None
