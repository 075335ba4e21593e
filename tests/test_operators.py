"""Operators on small hand-made frames, including odd rows: dirty value text, repeated cells, a
zero level, a gap in a series, boundary release days, tied models and a known regression slope.

All codes, names and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.values import parse_obs_value
from panelcast.operators import calendar, coverage, fixed_effects, metrics, reconcile, reshape, timeseries
from panelcast.plans import annual


def test_value_parsing(spark):
    cases = [
        ("1.5", 1.5), ("", None), ("x", None), ("NaN", None), (" 2 ", 2.0), (None, None),
        ("1,234.5", None), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("-3E-2", -0.03),
        ("Infinity", None), ("1e999", None), ("+4", 4.0), ("..", None), ("-", None), ("n/a", None),
        ("  6435.1", 6435.1), ("1.5d", None), ("0x10", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.v for r in df.select(parse_obs_value("t").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_pivot_mean_averages_repeats_and_drops_all_null_keys(spark):
    rows = [
        ("XAA", "2020-Q1", "B1GQ", 10.0), ("XAA", "2020-Q1", "B1GQ", 20.0),  # repeated cell
        ("XAA", "2020-Q1", "P6", None),
        ("XAA", "2020-Q2", "P6", None),  # key with only null cells
        ("XAA", "2020-Q3", "P6", 3.0), ("XAA", "2020-Q3", "ZZZ", 9.0),
    ]
    long = spark.createDataFrame(rows, "country_code string, year_quarter string, series string, value double")
    wide = reshape.pivot_mean(
        long, ["country_code", "year_quarter"], "series", "value", {"B1GQ": "gdp", "P6": "x", "P7": "m"}
    )
    got = {r.year_quarter: (r.gdp, r.x, r.m) for r in wide.collect()}
    assert got == {"2020-Q1": (15.0, None, None), "2020-Q3": (None, 3.0, None)}
    assert wide.columns == ["country_code", "year_quarter", "gdp", "x", "m"]


def test_latest_values(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [("a", t1, 1.0), ("a", t2, 4.0), ("a", t2, 2.0), ("b", t1, 5.0)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    mean = {r.k: r.v for r in reshape.latest_mean(df, ["k"], "ts", "v").collect()}
    small = {r.k: r.v for r in reshape.latest_smallest(df, ["k"], "ts", "v").collect()}
    assert mean == {"a": 3.0, "b": 5.0}
    assert small == {"a": 2.0, "b": 5.0}


def _series(spark, rows):
    return spark.createDataFrame(rows, "country_code string, year_quarter string, level double")


def test_growth_on_zero_level_is_null(spark):
    df = _series(spark, [("XAA", "2020-Q1", 0.0), ("XAA", "2020-Q2", 5.0), ("XAA", "2020-Q3", 10.0)])
    cols = timeseries.growth_columns(
        "country_code", "year_quarter", [("g", "level", "simple", 1), ("a", "level", "annualised", 1)]
    )
    got = {r.year_quarter: (r.g, r.a) for r in df.select("year_quarter", *cols).collect()}
    assert got["2020-Q1"] == (None, None)
    assert got["2020-Q2"] == (None, None)
    assert got["2020-Q3"] == pytest.approx((100.0, 1500.0))


def test_positional_and_calendar_lags_differ_across_a_gap(spark):
    df = spark.createDataFrame(
        [("XAA", "2020-Q1", 1.0), ("XAA", "2020-Q2", 2.0), ("XAA", "2020-Q4", 4.0)],
        "country_code string, year_quarter string, gdpv_qq_annualised double",
    )
    pos = {r.year_quarter: r.v_lag1 for r in df.select(
        "year_quarter", *timeseries.lag_columns("country_code", "year_quarter", ["gdpv_qq_annualised"], [1], "v_lag{k}")
    ).collect()}
    cal = {r.year_quarter: r.c1 for r in timeseries.calendar_lags(
        df, "country_code", "year_quarter", "gdpv_qq_annualised", [1, 2], "c{k}"
    ).collect()}
    assert pos == {"2020-Q1": None, "2020-Q2": 1.0, "2020-Q4": 2.0}
    assert cal == {"2020-Q1": None, "2020-Q2": 1.0, "2020-Q4": None}
    gaps = timeseries.calendar_gaps(df, "country_code", "year_quarter").collect()
    assert [(g.year_quarter, g.prev_quarter, g.missing_quarters) for g in gaps] == [("2020-Q4", "2020-Q2", 1)]


def test_stack_monthly_offsets(spark):
    months = [f"{2022 + (9 + i) // 12}-{(9 + i) % 12 + 1:02d}" for i in range(15)]  # 2022-10 .. 2023-12
    monthly = spark.createDataFrame(
        [("XAA", m, float(i + 1)) for i, m in enumerate(months)], "country_code string, year_month string, cli double"
    )
    keys = spark.createDataFrame([("XAA", "2024-Q1"), ("XBB", "2024-Q1")], "country_code string, year_quarter string")
    rows = {r.country_code: r for r in calendar.stack_monthly(keys, monthly).collect()}
    a = rows["XAA"]
    assert (a.cli_q1_m2, a.cli_q1_m0, a.cli_q4_m0) == (15.0, 13.0, 4.0)
    assert a.cli_q4_m2 == 6.0
    assert all(rows["XBB"][c] is None for c in calendar.stacked_names("cli"))


def test_vintage_boundary_days(spark):
    lags = spark.createDataFrame([("a", 30), ("b", 60), ("c", 90)], "indicator string, lag_days int")
    panel = spark.createDataFrame([("XAA", "2024-Q1", 1.0, 2.0, 3.0)], "country_code string, year_quarter string, x double, y double, z double")
    mapping = {"a": ["x"], "b": ["y"], "c": ["z"]}

    def seen(day):
        r = calendar.mask_for_vintage(panel, lags, mapping, day).first()
        return (r.x is not None, r.y is not None, r.z is not None)

    assert seen(dt.date(2024, 4, 29)) == (False, False, False)
    assert seen(dt.date(2024, 4, 30)) == (True, False, False)
    assert seen(dt.date(2024, 5, 30)) == (True, True, False)
    assert seen(dt.date(2024, 6, 29)) == (True, True, True)
    multi = calendar.mask_for_vintages(
        spark, panel, lags, mapping, ["2024-04-30", "2024-04-30", "2024-06-29"]
    ).collect()
    assert len(multi) == 2


def test_vintage_without_calendar_entry_is_an_error(spark):
    lags = spark.createDataFrame([("a", 30)], "indicator string, lag_days int")
    panel = spark.createDataFrame([("XAA", "2024-Q1", 1.0)], "country_code string, year_quarter string, y double")
    with pytest.raises(Exception, match="no release lag"):
        calendar.mask_for_vintage(panel, lags, {"b": ["y"]}, "2030-01-01").collect()


def test_reconcile_with_nothing_compared(spark):
    panel = spark.createDataFrame(
        [("XAA", "2020-Q1", None, None, 1.0, None)],
        "country_code string, year_quarter string, gdpv_qq_simple double, gdpv_qq_published double, "
        "gdpv_yy_computed double, gdpv_yy_published double",
    )
    cells = reconcile.reconcile_cells(panel)
    summary = {r.measure: r for r in reconcile.reconcile_summary(spark, cells).collect()}
    assert set(summary) == {"qq_simple", "yy"}
    assert summary["yy"].n_total == 0 and summary["yy"].share_breach is None
    line = reconcile.reconcile_line(spark, reconcile.reconcile_summary(spark, cells)).first().line
    assert line == "Simple Q/Q vs G1: N/A | Y/Y vs GY: N/A"


def test_reconcile_breach_is_strict_and_worst_ties_by_key(spark):
    panel = spark.createDataFrame(
        [("XBB", "2020-Q1", 1.0, 1.25, None, None), ("XAA", "2020-Q2", 1.0, 1.25, None, None),
         ("XAA", "2020-Q1", 1.0, 1.0, None, None)],
        "country_code string, year_quarter string, gdpv_qq_simple double, gdpv_qq_published double, "
        "gdpv_yy_computed double, gdpv_yy_published double",
    )
    cells = reconcile.reconcile_cells(panel, tolerance_pp=0.25)
    assert cells.filter("breach").count() == 0
    worst = reconcile.reconcile_worst(cells).orderBy("rank").collect()
    assert [(w.country_code, w.year_quarter) for w in worst] == [("XAA", "2020-Q2"), ("XBB", "2020-Q1"), ("XAA", "2020-Q1")]
    line = reconcile.reconcile_line(spark, reconcile.reconcile_summary(spark, cells, 0.25), 0.25).first().line
    assert line == "Simple Q/Q vs G1: 0/3 breach 0.25pp (max 0.250) | Y/Y vs GY: N/A"


def test_coverage_patterns(spark):
    rows = []
    for y in range(2000, 2006):
        rows.append(("XAA", "Aa", y, None, float(y) if y != 2002 else None, 1.0, None, 1.0, 1.0 if y >= 2003 else None))
    panel = spark.createDataFrame(
        rows, "country_code string, country_name string, year int, cbgdpr double, gdpv_annpct double, "
        "itv_annpct double, mgsv_annpct double, unr double, xgsv_annpct double",
    )
    cw = {r.variable: r for r in annual.coverage_windows_of(panel).collect()}
    assert cw["cbgdpr"].pattern == "entirely_missing" and cw["cbgdpr"].first_year is None
    assert cw["gdpv_annpct"].pattern == "has_gaps" and cw["gdpv_annpct"].n_available == 5
    assert cw["itv_annpct"].pattern == "contiguous" and cw["itv_annpct"].pct_available == 100.0
    assert (cw["xgsv_annpct"].first_year, cw["xgsv_annpct"].pct_available) == (2003, 50.0)


def test_histogram_single_value_and_max_in_last_bin(spark):
    one = spark.createDataFrame([(5.0,), (5.0,)], "unr double")
    h = annual.histogram_of(one).orderBy("bin").collect()
    assert len(h) == 40 and sum(r.n for r in h) == 2
    assert h[0].lower == pytest.approx(4.5) and h[-1].upper == pytest.approx(5.5)
    spread = spark.createDataFrame([(0.0,), (4.0,), (None,)], "unr double")
    h = annual.histogram_of(spread).orderBy("bin").collect()
    assert (h[0].n, h[-1].n, sum(r.n for r in h)) == (1, 1, 2)
    empty = spark.createDataFrame([(None,)], "unr double")
    assert annual.histogram_of(empty).count() == 0


def test_winner_ties_go_to_smallest_model_name(spark):
    m = spark.createDataFrame([("c", "rf", 1.0), ("c", "gbt", 1.0), ("c", "ar1", 2.0)], "cut string, model string, rmse double")
    w = metrics.winners(m, ["cut"]).first()
    assert (w.best_model, w.best_rmse, w.n_models) == ("gbt", 1.0, 3)


def test_accuracy_matches_hand_computation(spark):
    rows = [(1.0, 2.0), (3.0, 2.0), (2.0, 5.0)]  # (actual, pred)
    df = spark.createDataFrame(rows, "actual double, pred double").withColumn("error", F.col("pred") - F.col("actual"))
    r = df.agg(*metrics.accuracy()).first()
    e = [p - a for a, p in rows]
    mean = sum(a for a, _ in rows) / 3
    sst = sum((a - mean) ** 2 for a, _ in rows)
    assert r.n == 3
    assert r.rmse == pytest.approx((sum(x * x for x in e) / 3) ** 0.5)
    assert r.mae == pytest.approx(sum(abs(x) for x in e) / 3)
    assert r.r2 == pytest.approx(1 - sum(x * x for x in e) / sst)


def test_fixed_effects_recovers_known_slope(spark):
    train = spark.createDataFrame(
        [(e, float(x), a + 2.0 * x) for e, a in (("XAA", 1.0), ("XBB", -3.0)) for x in (0, 1, 3, 4)],
        "country_code string, gdp_lag1 double, gdpv_annpct double",
    )
    per_entity, global_fit = fixed_effects.fit(train)
    coef = {r.country_code: r for r in per_entity.collect()}
    assert coef["XAA"].slope == pytest.approx(2.0) and coef["XAA"].intercept == pytest.approx(1.0)
    assert coef["XBB"].intercept == pytest.approx(-3.0)
    assert coef["XAA"].pooled_intercept == pytest.approx(-1.0)
    test = spark.createDataFrame([("XAA", 1.0), ("XCC", 1.0)], "country_code string, gdp_lag1 double")
    pred = {r.country_code: (r.ar1_pred, r.seen) for r in fixed_effects.predict(test, per_entity, global_fit).collect()}
    assert pred["XAA"] == (pytest.approx(3.0), True)
    assert pred["XCC"] == (pytest.approx(1.0), False)


def test_fixed_effects_flat_regressor_gives_null_slope(spark):
    train = spark.createDataFrame([("XAA", 1.0, 2.0), ("XAA", 1.0, 3.0)], "country_code string, gdp_lag1 double, gdpv_annpct double")
    per_entity, global_fit = fixed_effects.fit(train)
    assert per_entity.first().slope is None
    pred = fixed_effects.predict(train, per_entity, global_fit).collect()
    assert all(r.ar1_pred is None for r in pred)


def test_membership_helpers(spark):
    allow = spark.createDataFrame([("XAA",), ("XBB",)], "area_code string")
    obs = spark.createDataFrame([("XAA",), ("XZZ",), ("XZZ",), (None,)], "REF_AREA string")
    non = {r.area_code: r.n_rows for r in coverage.nonmembers(obs, allow, "REF_AREA").collect()}
    assert non == {"XZZ": 2, None: 1}
    missing = [r.c for r in coverage.missing_members(allow, obs, "REF_AREA", "c").collect()]
    assert missing == ["XBB"]
