"""Implausible jumps in the series of the quarterly export, by fences that the jumps themselves cannot shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import quarter_index
from panelcast.operators.timeseries import simple_growth
from panelcast.sources import sinks
from panelcast.sources.tables import QNA_CELL, read_table
from panelcast.streaming.latest_cells import batch_state, current_values

SERIES = [c for c in QNA_CELL if c != "TIME_PERIOD"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def quarterly_growth(cells: DataFrame) -> DataFrame:
    """Each cell's growth on the quarter before in its series, in percent; cells without one are left out."""
    in_time = Window.partitionBy(*SERIES).orderBy("_idx")
    before = F.first("value").over(in_time.rangeBetween(-1, -1))
    indexed = cells.withColumn("_idx", quarter_index("TIME_PERIOD"))
    return indexed.select(*QNA_CELL, "value", simple_growth(F.col("value"), before).alias("growth")).filter("growth IS NOT NULL")


def growth_fences(growth: DataFrame, k: float, sketch_size: int = 1000) -> DataFrame:
    """Quartiles of every area's growth figures, and fences ``k`` quartile ranges outside them.

    Each quartile is one of the figures. They come from mergeable KLL sketches, built before the shuffle, so the area
    with the most series needs no sort; with ``sketch_size`` items their ranks are off by about 0.3 %.
    """
    sketch = F.kll_sketch_agg_double("growth", F.lit(sketch_size))
    sketched = growth.groupBy("REF_AREA").agg(F.count(F.lit(1)).alias("n"), sketch.alias("s"))
    found = sketched.select(
        "REF_AREA", "n", *[F.kll_sketch_get_quantile_double("s", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    )
    width = k * (F.col("q3") - F.col("q1"))
    return found.withColumns({"lower": F.col("q1") - width, "upper": F.col("q3") + width})


def series_jump_screen(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Quartiles, fences and the number of growth figures outside them, for each area with all its series together.

    Values are the latest released ones. The job writes the cells outside with their growth.
    """
    out = sinks.run_dir(spark, "series-jumps")
    cells = current_values(batch_state(read_table(spark, base_dir, "qna_obs")))
    growth = quarterly_growth(cells)
    growth = spark.read.schema(growth.schema).parquet(sinks.write_parquet(growth, f"{out}/growth"))
    fences = growth_fences(growth, k)
    fences = spark.read.schema(fences.schema).parquet(sinks.write_parquet(fences, f"{out}/fences"))
    outside = growth.join(fences.select("REF_AREA", "lower", "upper"), "REF_AREA").filter("growth < lower OR growth > upper")
    outside = spark.read.schema(outside.schema).parquet(sinks.write_parquet(outside, f"{out}/outside"))
    counts = outside.groupBy("REF_AREA").agg(F.count(F.lit(1)).alias("found"))
    return fences.join(counts, "REF_AREA", "left").select(*fences.columns, F.coalesce("found", F.lit(0)).cast("long").alias("n_outside"))
