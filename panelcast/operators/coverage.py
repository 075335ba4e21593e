"""Coverage and membership checks of entity-period panels and their allow-lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coverage_by_entity(
    panel: DataFrame, entity: str = "country_code", period: str = "year_quarter"
) -> DataFrame:
    """First and last period (text order) and row count per entity."""
    return panel.groupBy(entity).agg(
        F.min(period).alias("start"), F.max(period).alias("end"), F.count(F.lit(1)).alias("n_obs")
    )


def coverage_total(coverage: DataFrame, entity: str = "country_code") -> DataFrame:
    """One row: overall first start, last end, number of entities and of rows."""
    return coverage.agg(
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
        F.count(entity).alias("n_areas"),
        F.coalesce(F.sum("n_obs"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def missing_members(allow: DataFrame, present: DataFrame, key: str, out: str) -> DataFrame:
    """Allow-listed codes (``area_code``) with no row in ``present`` (column ``key``).

    The present codes are de-duplicated first (a map-side partial aggregate), so the anti join
    sees one row per code however many rows a code has.
    """
    have = present.select(F.col(key).alias("area_code")).distinct()
    return allow.join(have, "area_code", "left_anti").select(F.col("area_code").alias(out))


def nonmembers(observed: DataFrame, allow: DataFrame, key: str) -> DataFrame:
    """Distinct observed codes that are not allow-listed, with their row counts.

    The count is grouped first (map-side partial), so a hot code costs one partial row per task.
    """
    counts = observed.groupBy(F.col(key).alias("area_code")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(allow, "area_code", "left_anti")


def member_counts(allow: DataFrame, rows: DataFrame, key: str, count_name: str) -> DataFrame:
    """Per allow-listed code: whether it has rows and how many (0 when none)."""
    counts = rows.groupBy(F.col(key).alias("area_code")).agg(F.count(F.lit(1)).alias("_n"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return allow.join(counts, "area_code", "left").select(
        "area_code", (n > 0).alias("has_indicator"), n.alias(count_name)
    )


def approx_overlap(left: DataFrame, right: DataFrame, group: str, member: Sequence[str], lg_entries: int = 14) -> DataFrame:
    """How many members two tables have in each group, and how many of them are in both or only in ``right``.

    Members are distinct values of the columns ``member``, where NULL is a value of its own. They are counted by theta
    sketches, which partial aggregates merge, so no group's members meet in one task. Counts are exact up to
    ``2^lg_entries`` members; beyond, their standard error is about ``2^(-lg_entries / 2)`` of all members of the group.
    """
    key = F.xxhash64(*[part for c in member for part in (F.col(c).isNull(), F.col(c))])
    rows = left.select(group, key.alias("_left")).unionByName(right.select(group, key.alias("_right")), allowMissingColumns=True)
    size = F.theta_sketch_estimate
    sketches = rows.groupBy(group).agg(*[F.theta_sketch_agg(c, lg_entries).alias(c) for c in ("_left", "_right")])
    return sketches.select(
        group,
        size("_left").alias("n_left"),
        size("_right").alias("n_right"),
        size(F.theta_intersection("_left", "_right")).alias("n_both"),
        size(F.theta_difference("_right", "_left")).alias("n_right_only"),
    )
