"""Quality gates of the quarterly export against reference SQL; the sketch count within 5 percent."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.plans import export_quality as X
from panelcast.plans import export_quality_sql as S
from tests.helpers import assert_same, sql_frame

CASES = [
    ("obs_quarantine", X.obs_quarantine, S.OBS_QUARANTINE_SQL, None),
    ("duplicate_cells", X.duplicate_cells, S.DUPLICATE_CELLS_SQL, X.QNA_CELL),
    ("cell_revisions", X.cell_revisions, S.CELL_REVISIONS_SQL, ["REF_AREA", "TRANSACTION"]),
    ("revision_by_vintage", X.revision_by_vintage, S.REVISION_BY_VINTAGE_SQL, ["TRANSACTION", "years_after_period"]),
    ("growth_level_overlap", X.growth_level_overlap, S.GROWTH_LEVEL_OVERLAP_SQL, ["REF_AREA"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn, sql, key):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), sql_frame(base, sql), key)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_series_count_within_five_percent(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r["REF_AREA"]: r for r in X.approx_series_count(spark, base).collect()}
    exact = sql_frame(base, S.SERIES_COUNT_EXACT_SQL)
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        g = got[rec.REF_AREA]
        assert g["n_rows"] == rec.n_rows
        assert abs(g["n_series_approx"] - rec.n_series_exact) <= 0.05 * rec.n_series_exact


def test_quarantine_partitions_the_input(spark, odd_dir):
    from panelcast.sources.tables import read_table

    total = read_table(spark, odd_dir, "qna_obs").count()
    checked = X.reasons(read_table(spark, odd_dir, "qna_obs"))
    good = checked.filter("reason IS NULL").count()
    assert X.obs_quarantine(spark, odd_dir).count() + good == total


def test_revision_profile_on_hand_made_releases(spark, tmp_path):
    import os

    # Made-up releases. Cell 1 (ACTIVITY missing) is first sent at 100 in 2001 and twice in 2002
    # at 110 and 130 (one release, mean 120), then at 90 in 2004. Cell 2 starts at zero, so its
    # revision has no percentage. A row without LAST_UPDATE cannot be placed and is left out.
    ts = dt.datetime
    schema = (
        "REF_AREA string, TIME_PERIOD string, FREQ string, TRANSACTION string, ACTIVITY string, "
        "SECTOR string, PRICE_BASE string, ADJUSTMENT string, UNIT_MEASURE string, UNIT_MULT int, "
        "OBS_VALUE string, OBS_STATUS string, LAST_UPDATE timestamp"
    )
    one = ("XAA", "2000-Q4", "Q", "B1GQ", None, "S1", "L", "Y", "XDC", 6)
    two = ("XAA", "2000-Q4", "Q", "P6", "_T", "S1", "L", "Y", "XDC", 6)
    rows = [
        (*one, "100", None, ts(2001, 2, 1)),
        (*one, "110", None, ts(2002, 2, 1)),
        (*one, "1,30", None, ts(2002, 2, 1)),
        (*one, "130", None, ts(2002, 2, 1)),
        (*one, "90", None, ts(2004, 2, 1)),
        (*one, "500", None, None),
        (*two, "0", None, ts(2001, 2, 1)),
        (*two, "5", None, ts(2001, 3, 1)),
    ]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(str(tmp_path), "qna_obs.parquet"))
    got = {(r["TRANSACTION"], r["years_after_period"]): r for r in X.revision_by_vintage(spark, str(tmp_path)).collect()}
    assert set(got) == {("B1GQ", 1), ("B1GQ", 3), ("P6", 0)}
    assert got[("B1GQ", 1)]["n_releases"] == 1
    assert got[("B1GQ", 1)]["mean_revision_pct"] == pytest.approx(20.0)
    assert got[("B1GQ", 3)]["mean_abs_revision_pct"] == pytest.approx(10.0)
    assert got[("B1GQ", 3)]["mean_revision_pct"] == pytest.approx(-10.0)
    p6 = got[("P6", 0)]
    assert p6["n_releases"] == 1 and p6["n_with_pct"] == 0 and p6["mean_revision_pct"] is None


def test_overlap_of_large_groups_within_its_error(spark):
    from panelcast.operators.coverage import approx_overlap

    left = spark.range(200_000).selectExpr("id % 2 AS part", "id", "NULL AS none")
    right = spark.range(100_000, 300_000).selectExpr("id % 2 AS part", "id", "NULL AS none")
    found = {r.part: tuple(r)[1:] for r in approx_overlap(left.union(left), right, "part", ["id", "none"]).collect()}
    for counts in found.values():
        assert counts == pytest.approx((100_000, 100_000, 50_000, 50_000), abs=0.04 * 150_000)
    assert set(found) == {0, 1}
    assert approx_overlap(left.filter("false"), right.filter("false"), "part", ["id"]).count() == 0


def test_only_rows_of_repeated_cells_are_grouped_by_their_codes(spark, tmp_path):
    from panelcast.sources.tables import SCHEMAS

    # Made-up rows. A missing code leaves a hash as it was, so the two single cells share theirs.
    def row(sector, price_base, value, day):
        return ("XAA", "2000-Q4", "Q", "B1GQ", None, sector, price_base, "Y", "XDC", 6, value, None, dt.datetime(2001, 2, day))

    rows = [
        row("L", None, "1", 1), row(None, "L", "2", 1),
        row("S1", "L", "3", 2), row("S1", "L", "3.0", 1), row("S1", "L", "..", 4), row("S1", "L", "5", 3),
        row(None, None, None, 1), row(None, None, None, 1),
    ]
    spark.createDataFrame(rows, SCHEMAS["qna_obs"]).write.parquet(str(tmp_path / "qna_obs.parquet"))
    found = X.duplicate_cells(spark, str(tmp_path))
    got = {(r.SECTOR, r.PRICE_BASE): (r.n_rows, r.n_values, r.first_update.day, r.last_update.day) for r in found.collect()}
    assert got == {("S1", "L"): (4, 2, 1, 4), (None, None): (2, 0, 1, 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [REF_AREA") < plan.index("Join LeftSemi")
