"""Reconciliation of computed growth with independently published growth.

The panel is made long — one row per (measure, entity, period) with both values present — so any
number of measure pairs share one plan. Summaries are one grouped aggregate over that long frame;
the worst deviations per measure use a ranked window whose top-k limit Spark applies before the
shuffle (``WindowGroupLimit``), so a measure with billions of cells still sends only k rows per
task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# (measure, computed column, published column, label used in the one-line summary)
GROWTH_CHECKS = [
    ("qq_simple", "gdpv_qq_simple", "gdpv_qq_published", "Simple Q/Q vs G1"),
    ("yy", "gdpv_yy_computed", "gdpv_yy_published", "Y/Y vs GY"),
]


def reconcile_cells(
    panel: DataFrame,
    tolerance_pp: float = 0.1,
    checks: Sequence[tuple[str, str, str, str]] = GROWTH_CHECKS,
    entity: str = "country_code",
    period: str = "year_quarter",
) -> DataFrame:
    """Cells where both values exist, with absolute deviation and a breach flag (> tolerance)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(c).alias("computed"),
                F.col(p).alias("published"),
            )
            for m, c, p, _ in checks
        ]
    )
    long = panel.select(entity, period, F.inline(pairs))
    long = long.filter(F.col("computed").isNotNull() & F.col("published").isNotNull())
    diff = F.abs(F.col("computed") - F.col("published"))
    return long.select(
        "measure", entity, period, "computed", "published",
        diff.alias("abs_diff_pp"),
        (diff > F.lit(float(tolerance_pp))).alias("breach"),
    )


def _measures(spark: SparkSession, checks: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    rows = [(i, m, label) for i, (m, _, _, label) in enumerate(checks)]
    return spark.createDataFrame(rows, "ord int, measure string, label string")


def reconcile_summary(
    spark: SparkSession,
    cells: DataFrame,
    tolerance_pp: float = 0.1,
    checks: Sequence[tuple[str, str, str, str]] = GROWTH_CHECKS,
) -> DataFrame:
    """One row per measure, also for a measure with nothing compared."""
    agg = cells.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if("breach").alias("n_breach"),
        F.max("abs_diff_pp").alias("max_abs_diff_pp"),
    )
    measures = F.broadcast(_measures(spark, checks))
    joined = measures.join(agg, "measure", "left")
    n_total = F.coalesce(F.col("n_total"), F.lit(0)).cast("bigint")
    n_breach = F.coalesce(F.col("n_breach"), F.lit(0)).cast("bigint")
    return joined.select(
        "measure",
        n_total.alias("n_total"),
        n_breach.alias("n_breach"),
        F.round(F.when(n_total > 0, n_breach / n_total), 4).alias("share_breach"),
        "max_abs_diff_pp",
        F.lit(float(tolerance_pp)).alias("tolerance_pp"),
    )


def reconcile_worst(
    cells: DataFrame, k: int = 10, entity: str = "country_code", period: str = "year_quarter"
) -> DataFrame:
    """The k largest deviations per measure; ties by entity then period, ascending."""
    w = Window.partitionBy("measure").orderBy(F.desc("abs_diff_pp"), F.asc(entity), F.asc(period))
    ranked = cells.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "measure", F.col("rank").cast("int").alias("rank"), entity, period,
        "computed", "published", F.round("abs_diff_pp", 3).alias("abs_diff_pp"),
    )


def _decimal_text(x: float) -> str:
    return repr(float(x)).rstrip("0").rstrip(".") if "e" not in repr(float(x)) else repr(float(x))


def reconcile_line(
    spark: SparkSession,
    summary: DataFrame,
    tolerance_pp: float = 0.1,
    checks: Sequence[tuple[str, str, str, str]] = GROWTH_CHECKS,
) -> DataFrame:
    """One row, one text column ``line``: every check's part joined by ' | ' in check order."""
    tol = _decimal_text(tolerance_pp)
    labelled = summary.join(F.broadcast(_measures(spark, checks)), "measure")
    part = F.when(
        F.col("n_total") == 0, F.concat(F.col("label"), F.lit(": N/A"))
    ).otherwise(
        F.format_string(
            f"%s: %d/%d breach {tol}pp (max %.3f)",
            F.col("label"), F.col("n_breach"), F.col("n_total"), F.round("max_abs_diff_pp", 3),
        )
    )
    parts = F.sort_array(F.collect_list(F.struct(F.col("ord"), part.alias("text"))))
    return labelled.agg(F.array_join(parts["text"], " | ").alias("line"))
