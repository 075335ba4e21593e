"""Hand-made rows at the edges: odd periods, overflow, repeated rows of one area, empty exports."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelcast.functions.periods import is_month, is_quarter, is_year
from panelcast.operators.timeseries import annualised_growth, simple_growth
from panelcast.plans import annual, extract, quarterly, quarterly_jobs, vintages
from panelcast.sources import sinks
from panelcast.sources.tables import SCHEMAS

AREAS = [("XAA", "A", None, "national", True), ("XBB", "B", None, "national", True), ("XCC", "C", None, "national", False)]
LEVEL = ("Q", "B1GQ", "_T", "S1", "L", "Y", "XDC", 6)


def exports(spark, **rows) -> str:
    """A folder with every export table, empty unless rows are given."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        found = rows.get(name, AREAS if name == "areas" else [])
        spark.createDataFrame(found, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def level(area: str, quarter: str, value: str) -> tuple:
    return (area, quarter, *LEVEL, value, None, datetime(2020, 1, 1))


def test_periods_end_where_they_should(spark):
    df = spark.createDataFrame([("2003-Q1", "2003-01", "2003"), ("2003-Q1\n", "2003-01\n", "2003\n")], "q string, m string, y string")
    assert [tuple(r) for r in df.select(is_quarter("q"), is_month("m"), is_year("y")).collect()] == [(True,) * 3, (False,) * 3]


def test_growth_is_never_infinite(spark):
    df = spark.createDataFrame([(1.0, 1e80), (1e-300, 1e300), (0.0, 1.0), (2.0, 3.0)], "a double, b double")
    rows = df.select(simple_growth(F.col("b"), F.col("a")), annualised_growth(F.col("b"), F.col("a"))).collect()
    assert [r[1] for r in rows] == [None, None, None, pytest.approx(406.25)]
    assert [r[0] for r in rows] == [pytest.approx(1e82), None, None, pytest.approx(50.0)]


def test_area_with_many_repeated_rows(spark):
    rows = [level("XAA", "2001-Q1", "1")] * 3000 + [level("XAA", "2001-Q1", "4")] * 1000
    rows += [level("XBB", "2001-Q1", "5"), level("XCC", "2001-Q1", "6")]
    series = extract.gdp_level_series(spark, exports(spark, qna_obs=rows))
    assert {r.country_code: r.gdp_level_real for r in series.collect()} == {"XAA": 1.75, "XBB": 5.0}


def test_rows_are_aggregated_before_they_meet_the_allow_list(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quarterly.quarterly_panel(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftSemi" in plan.split("HashAggregate")[0]  # the plan reads from the result down to the scans


def test_empty_exports(spark):
    base = exports(spark)
    assert {tuple(r) for r in annual.temporal_split(spark, base).collect()} == {("train", None, None, 0, 0), ("test", None, None, 0, 0)}
    panel = quarterly_jobs.panel_by_year_partitions(spark, base)
    assert panel.count() == 0 and panel.columns[-1] == "year"


def test_split_writes_two_tables(spark, small_dir):
    features = annual.annual_feature_frame(spark, small_dir)
    out = sinks.run_dir(spark, "test-split")
    annual.write_split(features, out, cutoff=2019)
    train, test = (spark.read.parquet(f"{out}/{name}") for name in ("train", "test"))
    assert train.agg(F.max("year")).first()[0] < 2019 <= test.agg(F.min("year")).first()[0]
    assert train.count() + test.count() == features.count()


def test_absent_areas_are_those_without_any_row_in_the_export(spark):
    rows = [
        ("XAA", None, "UNR", None, "2001", "n/a", datetime(2020, 1, 1)),
        ("XCC", None, "UNR", None, "2001", "3", datetime(2020, 1, 1)),
    ]
    panel = annual.annual_panel_build(spark, exports(spark, annual_obs=rows))
    assert panel.count() == 0
    root = sinks.shared_dir(spark)
    absent = spark.read.parquet(f"{root}/annual-panel-*/absent_areas").filter("country_code IN ('XAA', 'XBB')").collect()
    assert [r.country_code for r in absent] == ["XBB"]


def test_vintage_lists(spark, small_dir):
    once = vintages.vintage_reconciliation(spark, small_dir, [date(2015, 6, 30)])
    twice = vintages.vintage_reconciliation(spark, small_dir, [date(2015, 6, 30)] * 2)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert vintages.vintage_reconciliation(spark, small_dir, []).count() == 0
    assert quarterly_jobs.vintage_mask_multi(spark, small_dir, []).count() == 0
