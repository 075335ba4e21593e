"""Per-entity time-series operators on entity-period panels: growth, lags, leads, gaps.

Positional operators (previous *row*) use one window ``partitionBy(entity).orderBy(period)``; every
lag of every column goes into a single ``select`` so Catalyst plans one Window node and one shuffle
for all of them. Calendar operators (previous *quarter*) use the integer period index and an
equi-join, which also spreads one long series over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import quarter_index
from panelcast.functions.values import finite, safe_ratio


def entity_window(entity: str, period: str) -> Window:
    return Window.partitionBy(entity).orderBy(period)


def simple_growth(level: Column, prev: Column) -> Column:
    """(L / L_prev - 1) * 100; NULL when either is NULL, the earlier level is zero or the result overflows."""
    return finite((safe_ratio(level, prev) - 1) * 100)


def annualised_growth(level: Column, prev: Column) -> Column:
    """((L / L_prev)^4 - 1) * 100, same NULL rules."""
    r = safe_ratio(level, prev)
    return finite((r * r * r * r - 1) * 100)


def growth_columns(
    entity: str, period: str, specs: Sequence[tuple[str, str, str, int]]
) -> list[Column]:
    """Growth columns from level columns.

    ``specs`` holds (output name, level column, kind, rows back) with kind 'simple' or 'annualised'.
    """
    w = entity_window(entity, period)
    out = []
    for name, level, kind, back in specs:
        prev = F.lag(level, back).over(w)
        fn = annualised_growth if kind == "annualised" else simple_growth
        out.append(fn(F.col(level), prev).alias(name))
    return out


def lag_columns(
    entity: str, period: str, columns: Sequence[str], ks: Sequence[int], fmt: str = "{col}_lag{k}"
) -> list[Column]:
    """Positional lags: value k rows earlier in the entity's period order."""
    w = entity_window(entity, period)
    return [F.lag(c, k).over(w).alias(fmt.format(col=c, k=k)) for c in columns for k in ks]


def lead_columns(
    entity: str, period: str, column: str, hs: Sequence[int], fmt: str
) -> list[Column]:
    """Positional leads: value h rows later in the entity's period order."""
    w = entity_window(entity, period)
    return [F.lead(column, h).over(w).alias(fmt.format(h=h)) for h in hs]


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null."""
    return df.na.drop(how="any", subset=list(columns)) if columns else df


def calendar_lags(
    panel: DataFrame,
    entity: str,
    period: str,
    value: str,
    ks: Sequence[int],
    fmt: str,
) -> DataFrame:
    """Calendar-safe lags of ``value``: the value exactly k quarters earlier (NULL if no such row).

    Each source row is sent forward to the quarters it serves (idx + k), grouped on
    (entity, target idx) with one conditional column per k, and joined back to the panel keys. One
    aggregate and one join on the same keys; nothing depends on row positions.
    """
    src = panel.select(
        entity, (quarter_index(period)).alias("_idx"), F.col(value).alias("_v")
    ).filter(F.col("_v").isNotNull())
    ks = list(ks)
    shifted = src.select(
        entity,
        F.explode(F.array(*[F.lit(k) for k in ks])).alias("_k"),
        "_idx",
        "_v",
    ).select(entity, (F.col("_idx") + F.col("_k")).alias("_idx"), "_k", "_v")
    by_target = shifted.groupBy(entity, "_idx").agg(
        *[F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(fmt.format(k=k)) for k in ks]
    )
    keys = panel.select(entity, period, quarter_index(period).alias("_idx"))
    return keys.join(by_target, [entity, "_idx"], "left").select(
        entity, period, *[fmt.format(k=k) for k in ks]
    )


def calendar_gaps(series: DataFrame, entity: str, period: str) -> DataFrame:
    """Rows whose previous row lies more than one quarter earlier: where positional lags skip time."""
    w = entity_window(entity, period)
    idx = quarter_index(period)
    prev_period = F.lag(period, 1).over(w)
    step = idx - quarter_index(prev_period)
    return (
        series.select(entity, period, prev_period.alias("prev_quarter"), step.alias("_step"))
        .filter(F.col("_step") > 1)
        .select(
            entity,
            period,
            "prev_quarter",
            (F.col("_step") - 1).cast("int").alias("missing_quarters"),
        )
    )
