"""Growth reconciliation per vintage date: reference SQL and hand-made releases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelcast.plans import vintages as V
from panelcast.plans.vintages_sql import VINTAGE_RECONCILIATION_SQL
from tests.helpers import assert_same, sql_frame


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    got = V.vintage_reconciliation(spark, base)
    assert_same(got, sql_frame(base, VINTAGE_RECONCILIATION_SQL), ["vintage", "measure"])


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_each_vintage_sees_only_releases_up_to_it(spark, tmp_path):
    # Made-up releases: area XAA sends 2000-Q1..Q2 levels in 2000 and revises Q2 in 2002;
    # published q/q growth for Q2 arrives in 2000 and never changes.
    base = str(tmp_path)
    ts = dt.datetime
    qna = "REF_AREA string, TIME_PERIOD string, FREQ string, TRANSACTION string, ACTIVITY string, " \
          "SECTOR string, PRICE_BASE string, ADJUSTMENT string, UNIT_MEASURE string, UNIT_MULT int, " \
          "OBS_VALUE string, OBS_STATUS string, LAST_UPDATE timestamp"
    dims = ("Q", "B1GQ", "_T", "S1", "L", "Y", "XDC", 6)
    _write(spark, base, "qna_obs", [
        ("XAA", "2000-Q1", *dims, "100", None, ts(2000, 5, 1)),
        ("XAA", "2000-Q2", *dims, "101", None, ts(2000, 8, 1)),
        ("XAA", "2000-Q2", *dims, " 102 ", None, ts(2002, 3, 1)),
        ("XAA", "2000-Q2", *dims, "n/a", None, ts(2003, 3, 1)),
    ], qna)
    growth = "REF_AREA string, TIME_PERIOD string, FREQ string, TRANSACTION string, PRICE_BASE string, " \
             "ADJUSTMENT string, TRANSFORMATION string, UNIT_MEASURE string, OBS_VALUE string, LAST_UPDATE timestamp"
    _write(spark, base, "qna_growth_obs", [
        ("XAA", "2000-Q2", "Q", "B1GQ", "L", "Y", "G1", "PC", "1.0", ts(2000, 8, 2)),
    ], growth)
    _write(spark, base, "areas", [("XAA", "Area A", None, "national", True)],
           "area_code string, area_name string, parent_code string, area_level string, in_scope boolean")
    vs = [dt.date(2000, 6, 30), dt.date(2001, 6, 30), dt.date(2003, 6, 30)]
    got = {(r["vintage"], r["measure"]): r for r in V.vintage_reconciliation(spark, base, vs).collect()}
    assert len(got) == 6
    assert got[(vs[0], "qq_simple")]["n_total"] == 0 and got[(vs[0], "qq_simple")]["share_breach"] is None
    early = got[(vs[1], "qq_simple")]
    assert early["n_total"] == 1 and early["n_breach"] == 0
    assert early["max_abs_diff_pp"] == pytest.approx(0.0, abs=1e-9)
    late = got[(vs[2], "qq_simple")]
    assert late["n_breach"] == 1 and late["max_abs_diff_pp"] == pytest.approx(1.0, abs=1e-9)
    assert all(got[(v, "yy")]["n_total"] == 0 for v in vs)
