"""Calendar operators: monthly-to-quarterly stacking, release dates and vintage masks.

* Stacking places the monthly indicator of the four preceding quarters beside each area-quarter.
  Column ``q{q}_m{m}`` is month m (0-based) of calendar quarter t - q. Each monthly row is sent to
  the four quarters it serves (``explode``), grouped once on (area, target quarter) with twelve
  conditional columns and left-joined to the panel keys: one aggregate and one join.
* A cell of period p for indicator i is published on ``quarter_end(p) + lag_days(i)``; on vintage
  date V it is visible when that date is on or before V. The release-lag dimension is pivoted to a
  single row in the plan and attached with a broadcast cross join (one row: a proven size bound).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.periods import month_end, month_index, quarter_end, quarter_index

STACK_QUARTERS = (1, 2, 3, 4)
STACK_MONTHS = (0, 1, 2)


def stacked_names(prefix: str = "cli") -> list[str]:
    return [f"{prefix}_q{q}_m{m}" for q in STACK_QUARTERS for m in STACK_MONTHS]


def stacked_by_quarter(
    monthly: DataFrame,
    entity: str = "country_code",
    month: str = "year_month",
    value: str = "cli",
) -> DataFrame:
    """Twelve stacked monthly values per (entity, target quarter index ``_target``).

    ``monthly`` must hold one row per (entity, month). Each monthly row serves four target
    quarters; one grouped aggregate with twelve conditional columns collects them.
    """
    m = monthly.select(entity, month_index(month).alias("_mi"), F.col(value).alias("_v"))
    served = m.select(
        entity,
        F.floor(F.col("_mi") / 3).cast("int").alias("_qi"),
        (F.col("_mi") % 3).cast("int").alias("_m"),
        F.explode(F.array(*[F.lit(q) for q in STACK_QUARTERS])).alias("_q"),
        "_v",
    ).select(entity, (F.col("_qi") + F.col("_q")).alias("_target"), "_q", "_m", "_v")
    return served.groupBy(entity, "_target").agg(
        *[
            F.max(F.when((F.col("_q") == q) & (F.col("_m") == mm), F.col("_v"))).alias(
                f"{value}_q{q}_m{mm}"
            )
            for q in STACK_QUARTERS
            for mm in STACK_MONTHS
        ]
    )


def attach_stacked(
    rows: DataFrame,
    monthly: DataFrame,
    entity: str = "country_code",
    period: str = "year_quarter",
    month: str = "year_month",
    value: str = "cli",
) -> DataFrame:
    """``rows`` with the twelve stacked monthly columns appended (NULL where a month is absent)."""
    by_target = stacked_by_quarter(monthly, entity, month, value)
    keyed = rows.withColumn("_target", quarter_index(period))
    return keyed.join(by_target, [entity, "_target"], "left").drop("_target")


def stack_monthly(
    keys: DataFrame,
    monthly: DataFrame,
    entity: str = "country_code",
    period: str = "year_quarter",
    month: str = "year_month",
    value: str = "cli",
) -> DataFrame:
    """Twelve stacked monthly values per distinct (entity, quarter) of ``keys``."""
    k = keys.select(entity, period).distinct()
    out = attach_stacked(k, monthly, entity, period, month, value)
    return out.select(entity, period, *stacked_names(value))


def release_lag_row(release_lags: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """One row, one ``lag_<indicator>`` column per indicator (NULL when the calendar lacks it)."""
    return release_lags.agg(
        *[
            F.max(F.when(F.col("indicator") == F.lit(i), F.col("lag_days"))).alias(f"lag_{i}")
            for i in indicators
        ]
    )


def release_dates(release_lags: DataFrame, periods: DataFrame, period: str = "year_quarter") -> DataFrame:
    """Publication date of each indicator for each quarter: quarter end plus the release lag.

    Both inputs are small (a fixed calendar and the distinct quarters); the product is their size.
    """
    p = periods.select(period).distinct().withColumn("period_end", quarter_end(period))
    return p.crossJoin(F.broadcast(release_lags.select("indicator", "lag_days"))).select(
        "indicator",
        period,
        "period_end",
        F.date_add("period_end", F.col("lag_days")).alias("publication_date"),
    )


def published_months(
    monthly: DataFrame, release_lags: DataFrame, indicator: str, vintage: date | str, month: str = "year_month"
) -> DataFrame:
    """The rows of a monthly series whose month was published on or before ``vintage``.

    A month is published the indicator's release lag after its last day.
    """
    lag = F.broadcast(release_lag_row(release_lags, [indicator]))
    seen = _on_time(month_end(month), F.col(f"lag_{indicator}"), F.lit(vintage).cast("date"), indicator)
    return monthly.crossJoin(lag).filter(seen).select(*monthly.columns)


def _on_time(period_end: Column, lag: Column, vintage: Column, indicator: str) -> Column:
    checked = F.when(
        lag.isNull(), F.raise_error(F.lit(f"no release lag for indicator {indicator}"))
    ).otherwise(lag)
    return F.date_add(period_end, checked.cast("int")) <= vintage


def mask_columns(
    columns: Sequence[str],
    mapping: Mapping[str, Sequence[str]],
    period: str,
    vintage: Column,
) -> list[Column]:
    """``columns`` with each mapped cell kept only if published on or before ``vintage``.

    Expects ``lag_<indicator>`` columns on the frame (see ``release_lag_row``).
    """
    owner = {c: i for i, cols in mapping.items() for c in cols}
    end, out = quarter_end(period), []
    for c in columns:
        if c in owner:
            ind = owner[c]
            out.append(F.when(_on_time(end, F.col(f"lag_{ind}"), vintage, ind), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


def mask_for_vintage(
    panel: DataFrame,
    release_lags: DataFrame,
    mapping: Mapping[str, Sequence[str]],
    vintage: date | str,
    columns: Sequence[str] | None = None,
    period: str = "year_quarter",
) -> DataFrame:
    """The panel as visible on ``vintage``: unpublished mapped cells are NULL, rows unchanged."""
    cols = list(columns or panel.columns)
    lags = F.broadcast(release_lag_row(release_lags, list(mapping)))
    v = F.lit(vintage).cast("date")
    return panel.crossJoin(lags).select(*mask_columns(cols, mapping, period, v))


def mask_for_vintages(
    spark: SparkSession,
    panel: DataFrame,
    release_lags: DataFrame,
    mapping: Mapping[str, Sequence[str]],
    vintages: Sequence[date | str],
    columns: Sequence[str] | None = None,
    period: str = "year_quarter",
) -> DataFrame:
    """One masked copy of the panel per distinct vintage date, keyed (vintage, entity, period).

    The vintage list is a caller parameter (its length bounds the broadcast side).
    """
    cols = list(columns or panel.columns)
    vs = spark.createDataFrame([(str(v),) for v in vintages], "v string").select(
        F.col("v").cast("date").alias("vintage")
    ).distinct()
    lags = release_lag_row(release_lags, list(mapping))
    side = F.broadcast(vs.crossJoin(lags))
    return panel.crossJoin(side).select(
        "vintage", *mask_columns(cols, mapping, period, F.col("vintage"))
    )
