"""Dimension filters, allow-lists and long-to-wide reshaping of observation tables.

A long export has one row per (dimension codes, period) with a text value. Extraction keeps the rows
of the wanted series (a dimension spec), reads the value leniently, keeps in-scope areas and pivots
series into columns. Pivots are written as conditional aggregates over an explicit column list: one
hash aggregate with a map-side partial step, no discovery job for the pivot values, and a column for
every requested series even when the data has none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Spec = Mapping[str, "str | Sequence[str]"]


def dimension_filter(spec: Spec) -> Column:
    """Conjunction of exact matches: ``{dim: value}`` is equality, ``{dim: [v, ...]}`` is IN.

    Both forms reach the Parquet scan as pushed filters.
    """
    conds = []
    for dim, want in spec.items():
        if isinstance(want, str):
            conds.append(F.col(dim) == F.lit(want))
        else:
            conds.append(F.col(dim).isin(list(want)))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def pairs_filter(cols: Sequence[str], pairs: Sequence[Sequence[str]]) -> Column:
    """Rows whose tuple of ``cols`` equals one of ``pairs`` (crossed combinations excluded)."""
    alts = [
        reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in zip(cols, pair)])
        for pair in pairs
    ]
    return reduce(lambda a, b: a | b, alts)


def keep_areas(df: DataFrame, allow: DataFrame, key: str = "country_code") -> DataFrame:
    """Rows whose ``key`` is on the allow-list (a frame with column ``area_code``).

    A semi join: the planner broadcasts the allow-list when its measured size is small and falls
    back to a shuffle join when it is not, so a growing area dimension never overflows a broadcast.
    """
    return df.join(allow.withColumnRenamed("area_code", key), on=key, how="left_semi")


def pivot_mean(
    long: DataFrame,
    keys: Sequence[str],
    series_col: str,
    value_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Wide frame: one row per key with at least one non-null value, one mean column per series.

    ``columns`` maps a series value to its output column name, in output order. Null values are
    dropped first, so a key whose cells are all null vanishes, as a mean pivot does.
    """
    rows = long.filter(F.col(series_col).isin(list(columns)))
    aggs = [
        F.avg(F.when(F.col(series_col) == F.lit(code), F.col(value_col))).alias(name)
        for code, name in columns.items()
    ]
    # Keys without a value are dropped after the aggregate rather than by a row filter, which
    # Catalyst would push below the value expression and so evaluate that expression twice.
    wide = rows.groupBy(*keys).agg(*aggs, F.count(value_col).alias("_n_values"))
    return wide.filter(F.col("_n_values") > 0).drop("_n_values")


def latest_mean(df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str) -> DataFrame:
    """Per key, the mean value of the rows at the key's latest ``ts_col`` (later releases replace).

    Rows with a null value must be removed beforehand. Two hash aggregates: (key, time) first, with
    a map-side partial step that collapses repeated copies before any shuffle, then the latest
    time per key by ``max_by`` (times are unique per key by then). A key sent a billion times
    still reaches the second step as one row per release.
    """
    per_release = df.groupBy(*keys, ts_col).agg(F.avg(value_col).alias("_v"))
    return per_release.groupBy(*keys).agg(
        F.max_by("_v", ts_col).alias(value_col), F.max(ts_col).alias(ts_col)
    )


def latest_smallest(df: DataFrame, keys: Sequence[str], ts_col: str, value_col: str) -> DataFrame:
    """Per key, the value of the row with the latest ``ts_col``; ties there take the smallest value.

    Same two-step shape as ``latest_mean``, with the minimum per (key, time).
    """
    per_release = df.groupBy(*keys, ts_col).agg(F.min(value_col).alias("_v"))
    return per_release.groupBy(*keys).agg(
        F.max_by("_v", ts_col).alias(value_col), F.max(ts_col).alias(ts_col)
    )
