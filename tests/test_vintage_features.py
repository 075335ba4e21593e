"""Features as they could be built on a past date."""

from __future__ import annotations

from panelcast.operators.calendar import published_months
from panelcast.plans import quarterly_jobs as qj


def test_months_appear_on_their_publication_day(spark):
    months = spark.createDataFrame(
        [("AAA", "2000-02", 1.0), ("AAA", "2000-03", 2.0), ("AAA", "1999-12", 3.0)], "area string, year_month string, cli double"
    )
    lags = spark.createDataFrame([("cli", 30), ("unr", 60)], "indicator string, lag_days int")

    def seen(vintage: str) -> list[str]:
        return sorted(r.year_month for r in published_months(months, lags, "cli", vintage).collect())

    assert seen("2000-01-29") == []
    assert seen("2000-01-30") == ["1999-12"]
    assert seen("2000-03-29") == ["1999-12"]
    assert seen("2000-03-30") == ["1999-12", "2000-02"]  # 29 February and 30 days
    assert seen("2000-04-30") == ["1999-12", "2000-02", "2000-03"]


def test_far_future_knows_everything_and_a_past_date_only_its_past(spark, small_dir):
    full = qj.feature_spec_b(spark, small_dir)
    future = qj.vintage_features(spark, small_dir, "2100-01-01")
    assert future.columns == full.columns
    rows = {(r.country_code, r.year_quarter): r for r in full.collect()}
    assert {(r.country_code, r.year_quarter): r for r in future.collect()} == rows != {}
    past = qj.vintage_features(spark, small_dir, "2010-05-20").collect()
    assert past
    for row in past:
        known = rows[row.country_code, row.year_quarter].asDict()
        # Growth is out 60 days after a quarter: the first quarter of 2010 on 30 May.
        if row.year_quarter >= "2010-Q1":
            known["gdpv_qq_annualised"] = None
        assert row.asDict() == known
        assert row.year_quarter <= "2010-Q2"
