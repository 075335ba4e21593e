"""Bringing a written quarterly panel up to date after new and revised export rows.

A level that arrives changes its own quarter and, through growth on earlier rows, later quarters of the same area,
but never another area. So only areas with arriving values are computed again, from all their rows; what differs
from the written panel is merged into it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.reshape import keep_areas
from panelcast.plans.extract import KEY
from panelcast.plans.quarterly import PANEL_COLUMNS, panel_series_long, quarterly_panel
from panelcast.sources import sinks
from panelcast.sources.tables import in_scope_areas

VALUES = [c for c in PANEL_COLUMNS if c not in KEY]
DEFAULT_CUT = datetime(2026, 8, 15, tzinfo=timezone.utc)
TOLERANCE = 1e-9


def arrived(cut: datetime) -> Column:
    """Whether an export row was released at or after ``cut``; rows without a time count as old."""
    return F.coalesce(F.col("LAST_UPDATE") >= F.lit(cut), F.lit(False))


def areas_with_arrivals(spark: SparkSession, base_dir: str, cut: datetime) -> DataFrame:
    """In-scope areas with a value that feeds the panel and arrived at or after ``cut``: one column REF_AREA."""
    values = panel_series_long(spark, base_dir, lambda obs: obs.filter(arrived(cut))).filter("value IS NOT NULL")
    areas = keep_areas(values.select("country_code").distinct(), in_scope_areas(spark, base_dir))
    return areas.select(F.col("country_code").alias("REF_AREA"))


def differs(new: Column, old: Column) -> Column:
    """One is NULL and the other not, or they lie further apart than rounding can explain."""
    apart = F.abs(new - old) > TOLERANCE * F.greatest(F.lit(1.0), F.abs(new), F.abs(old))
    return (new.isNull() != old.isNull()) | F.coalesce(apart, F.lit(False))


def panel_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks (change ``new``) or has with other values (``changed``)."""
    before = old.select(*KEY, F.struct(*VALUES).alias("old"))
    any_differs = F.exists(F.array(*[differs(F.col(c), F.col(f"old.{c}")) for c in VALUES]), lambda d: d)
    change = F.when(F.col("old").isNull(), "new").when(any_differs, "changed")
    found = new.join(before, KEY, "left").withColumn("change", change)
    return found.filter("change IS NOT NULL").select(*KEY, "change", *VALUES)


def refresh_panel(spark: SparkSession, base_dir: str, panel_path: str, cut: datetime, out: str) -> dict[str, str]:
    """Merge all rows released from ``cut`` on into the panel written at ``panel_path``, as a new table under ``out``.

    Returns the paths of the tables ``changes`` and ``panel``. Rows of areas without arrivals are carried over as they are.
    """
    touched = areas_with_arrivals(spark, base_dir, cut)
    areas_path = sinks.write_parquet(touched, f"{out}/touched_areas")
    touched = spark.read.schema(touched.schema).parquet(areas_path)
    old = spark.read.schema(", ".join(f"{c} {'string' if c in KEY else 'double'}" for c in PANEL_COLUMNS)).parquet(panel_path)
    recomputed = quarterly_panel(spark, base_dir, lambda obs: obs.join(touched, "REF_AREA", "left_semi"))
    changes = panel_changes(old, recomputed)
    paths = {"changes": sinks.write_parquet(changes, f"{out}/changes")}
    changes = spark.read.schema(changes.schema).parquet(paths["changes"])
    merged = old.join(changes.select(*KEY), KEY, "left_anti").unionByName(changes.drop("change"))
    return paths | {"panel": sinks.write_parquet(merged.select(*PANEL_COLUMNS), f"{out}/panel")}


def panel_refresh(spark: SparkSession, base_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Write the panel as of ``cut``, refresh it with the rows released since, and return what changed."""
    out = sinks.run_dir(spark, "panel-refresh")
    before = quarterly_panel(spark, base_dir, lambda obs: obs.filter(~arrived(cut)))
    paths = refresh_panel(spark, base_dir, sinks.write_parquet(before, f"{out}/old_panel"), cut, f"{out}/refresh")
    return spark.read.parquet(paths["changes"])
