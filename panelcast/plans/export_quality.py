"""Quality gates on the quarterly export before any pivot or lag: quarantine of unusable rows,
repeated cells, revisions between releases and a cheap series count per area.

Every grouping is a hash aggregate with a map-side partial step, so a hot area or a cell sent
many times over is reduced before that grouping's shuffle; the per-area series count uses a mergeable sketch
so a hot area's rows are combined map-side instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.periods import is_quarter, quarter_end
from panelcast.functions.values import parse_obs_value, safe_ratio
from panelcast.operators.coverage import approx_overlap
from panelcast.sources import sinks
from panelcast.sources.tables import QNA_CELL, SCHEMAS, read_table

QNA_COLUMNS = [f.name for f in SCHEMAS["qna_obs"].fields]
SERIES = ["FREQ", "TRANSACTION", "ACTIVITY", "SECTOR", "PRICE_BASE", "ADJUSTMENT", "UNIT_MEASURE"]
# The dimensions that level and growth exports share, apart from the area.
SHARED_CELL = ["TIME_PERIOD", "TRANSACTION", "PRICE_BASE", "ADJUSTMENT"]


def reasons(obs: DataFrame) -> DataFrame:
    """Every row with ``reason``: 'bad_period', 'bad_value' or NULL for a usable row."""
    reason = (
        F.when(~is_quarter("TIME_PERIOD"), F.lit("bad_period"))
        .when(parse_obs_value("OBS_VALUE").isNull(), F.lit("bad_value"))
    )
    return obs.select(*QNA_COLUMNS, reason.alias("reason"))


def obs_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that cannot be used, with the first reason that applies.

    The job writes them to a quarantine table and, in the same pass, counts good and bad rows per reason.
    """
    out = sinks.run_dir(spark, "quarantine")
    checked = reasons(read_table(spark, base_dir, "qna_obs"))
    seen, reason = Observation(), F.coalesce("reason", F.lit("good"))
    counted = checked.observe(seen, *[F.count_if(reason == r).alias(r) for r in ("good", "bad_period", "bad_value")])
    sinks.write_parquet(counted.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    found = [(name, n) for name, n in seen.get.items() if n]
    counts = spark.createDataFrame(found, "reason string, n_rows long")
    sinks.write_parquet(counts, f"{out}/counts")
    return spark.read.parquet(f"{out}/quarantine")


def _valid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = read_table(spark, base_dir, "qna_obs").filter(is_quarter("TIME_PERIOD"))
    return obs.select(*QNA_CELL, parse_obs_value("OBS_VALUE").alias("value"), "LAST_UPDATE")


def duplicate_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells that arrive more than once, with distinct values and first/last update.

    An export should hold a cell once, so repeats are the exception. Counting hashes of cells finds them in little
    memory, and only their rows are grouped by the nine dimension codes. Single cells that share a hash pass too and are
    left out at the end.
    """
    cells = _valid_cells(spark, base_dir).withColumn("_hash", F.xxhash64(*QNA_CELL))
    repeated = cells.groupBy("_hash").count().filter(F.col("count") > 1)
    # A hash join on the short list of repeats spares sorting the whole export.
    rows = cells.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    return rows.groupBy(*QNA_CELL).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_values"),
        F.min("LAST_UPDATE").alias("first_update"),
        F.max("LAST_UPDATE").alias("last_update"),
    ).filter(F.col("n_rows") > 1)


def cell_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far revised cells moved from first to latest release, per area and transaction.

    Hash aggregates only: the mean per (cell, release), then per cell the number of releases and
    the first and latest release means (``min_by``/``max_by``), then per area and transaction.
    """
    cells = _valid_cells(spark, base_dir).filter(F.col("value").isNotNull())
    per_release = cells.groupBy(*QNA_CELL, "LAST_UPDATE").agg(F.avg("value").alias("_v"))
    per_cell = per_release.groupBy(*QNA_CELL).agg(
        F.count(F.lit(1)).alias("_n_releases"),
        F.min_by("_v", "LAST_UPDATE").alias("_v_first"),
        F.max_by("_v", "LAST_UPDATE").alias("_v_last"),
    ).filter(F.col("_n_releases") >= 2)
    rev = F.abs(F.col("_v_last") - F.col("_v_first"))
    return per_cell.groupBy("REF_AREA", "TRANSACTION").agg(
        F.count(F.lit(1)).alias("n_revised"),
        F.avg(rev).alias("mean_abs_revision"),
        F.max(rev).alias("max_abs_revision"),
    )


def revision_by_vintage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far later releases move a cell from its first release, by the release's age.

    Each release of a cell after its first is compared with the first release, in percent of the
    first value, and grouped per transaction by whole years (of 365.25 days) between the end of
    the cell's quarter and the release date. The profile shows how long figures keep moving after
    publication, which is what a release calendar's lags and a vintage mask assume.

    Hash aggregates build the mean per (cell, release) and the first release per cell; one join on
    the cell key (null-safe, as dimension codes may be missing) pairs releases with their first.
    That join is many releases to one first release per cell, so a cell sent very often is split by
    the adaptive skew-join handling rather than kept in one task; no window sorts a cell's rows.
    """
    obs = read_table(spark, base_dir, "qna_obs").filter(
        is_quarter("TIME_PERIOD") & F.col("LAST_UPDATE").isNotNull()
    )
    cells = obs.select(*QNA_CELL, parse_obs_value("OBS_VALUE").alias("value"), "LAST_UPDATE")
    per_release = (
        cells.groupBy(*QNA_CELL, "LAST_UPDATE")
        .agg(F.avg("value").alias("_v"))
        .filter(F.col("_v").isNotNull())
    )
    first = per_release.groupBy(*QNA_CELL).agg(
        F.min_by("_v", "LAST_UPDATE").alias("_v_first"),
        F.min("LAST_UPDATE").alias("_first_update"),
    )
    first = first.select(*[F.col(c).alias(f"_f_{c}") for c in QNA_CELL], "_v_first", "_first_update")
    on = [per_release[c].eqNullSafe(first[f"_f_{c}"]) for c in QNA_CELL]
    later = per_release.join(first, on).filter(F.col("LAST_UPDATE") > F.col("_first_update"))
    pct = F.lit(100.0) * safe_ratio(F.col("_v") - F.col("_v_first"), F.abs(F.col("_v_first")))
    days = F.datediff(F.to_date("LAST_UPDATE"), quarter_end("TIME_PERIOD"))
    years = F.floor(days / F.lit(365.25)).cast("int")
    return later.groupBy("TRANSACTION", years.alias("years_after_period")).agg(
        F.count(F.lit(1)).alias("n_releases"),
        F.count(pct).alias("n_with_pct"),
        F.avg(pct).alias("mean_revision_pct"),
        F.avg(F.abs(pct)).alias("mean_abs_revision_pct"),
        F.max(F.abs(pct)).alias("max_abs_revision_pct"),
    )


def approx_series_count(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series per area (HyperLogLog++, relative sd ``rsd``) and exact row count.

    A single aggregate: sketches are built map-side and merged, so a hot area never funnels its
    rows through one task.
    """
    obs = read_table(spark, base_dir, "qna_obs")
    series = F.struct(*[F.col(c) for c in SERIES])
    return obs.groupBy("REF_AREA").agg(
        F.approx_count_distinct(series, rsd).alias("n_series_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def growth_level_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area: cells with a level, with published growth, with both, and with growth that no level backs.

    Only cells with growth and level can be reconciled. Cells count once, however often they were sent.
    """
    levels, growth = (
        read_table(spark, base_dir, name).filter(is_quarter("TIME_PERIOD") & parse_obs_value("OBS_VALUE").isNotNull())
        for name in ("qna_obs", "qna_growth_obs")
    )
    found = approx_overlap(levels, growth, "REF_AREA", SHARED_CELL)
    return found.withColumnsRenamed({"n_left": "n_levels", "n_right": "n_growth", "n_right_only": "n_growth_only"})
