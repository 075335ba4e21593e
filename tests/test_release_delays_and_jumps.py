"""Publication delays and growth fences against plain counts."""

from __future__ import annotations

import numpy as np

from panelcast.plans import release_delays, series_jumps
from panelcast.plans.export_quality_sql import RELEASE_LAG_CHECK_SQL
from tests.helpers import assert_same, sql_frame

def test_release_lags_match_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_same(release_delays.release_lag_check(spark, base), sql_frame(base, RELEASE_LAG_CHECK_SQL), ["indicator"])


def test_jump_screen_equals_plain_counts(spark, small_dir):
    found = series_jumps.series_jump_screen(spark, small_dir).toPandas().set_index("REF_AREA")
    cells = series_jumps.current_values(series_jumps.batch_state(series_jumps.read_table(spark, small_dir, "qna_obs"))).toPandas()
    cells["idx"] = cells["TIME_PERIOD"].str[:4].astype(int) * 4 + cells["TIME_PERIOD"].str[6].astype(int)
    value = {(*key, i): v for *key, i, v in cells[[*series_jumps.SERIES, "idx", "value"]].itertuples(index=False)}
    growth = {}
    for (*series, i), v in value.items():
        before = value.get((*series, i - 1))
        if before:
            growth.setdefault(series[0], []).append((v / before - 1) * 100)
    assert set(found.index) == set(growth)
    for area, figures in growth.items():
        row, figures = found.loc[area], np.array(figures)
        assert row["n"] == len(figures)
        for name, p in series_jumps.QUARTILES.items():
            assert np.isclose(figures, row[name], rtol=1e-12).any()
            assert (figures < row[name] - 1e-9).mean() <= p + 0.01 and (figures <= row[name] + 1e-9).mean() >= p - 0.01
        assert row["n_outside"] == ((figures < row["lower"]) | (figures > row["upper"])).sum()


def test_outliers_do_not_shift_the_fences(spark):
    rows = [("A", float(i % 100)) for i in range(20_000)] + [("A", 1e9)] * 900
    fences = series_jumps.growth_fences(spark.createDataFrame(rows, "REF_AREA string, growth double"), 3.0).first()
    assert abs(fences["median"] - 52) < 3 and fences["upper"] < 300
