"""Forecast accuracy metrics as grouped aggregates.

RMSE, MAE and R squared come from one pass of partial aggregates (sum of squared errors, mean
absolute error, count and the population variance of the actuals), so any grouping — model,
round, sample cut, year, horizon — is one hash aggregate with a map-side combine, however many
rows one model holds. R squared = 1 - SSE / (n * var_pop(actual)), NULL when the actuals do not
vary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sample cuts: name -> years left out.
CUTS = [
    ("full_test", []),
    ("excl_2020", [2020]),
    ("excl_2020_21", [2020, 2021]),
    ("excl_2020_23", [2020, 2021, 2022, 2023]),
]


def accuracy(error: str = "error", actual: str = "actual") -> list[Column]:
    e = F.col(error)
    n = F.count(F.lit(1))
    sse = F.sum(e * e)
    sst = F.var_pop(actual) * n
    return [
        n.alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(sst != 0, 1 - sse / sst).alias("r2"),
    ]


def metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(*accuracy())


def cuts_frame(spark: SparkSession, cuts: Sequence[tuple[str, Sequence[int]]] = CUTS) -> DataFrame:
    return spark.createDataFrame(
        [(i, name, list(map(int, years))) for i, (name, years) in enumerate(cuts)],
        "cut_order int, cut string, excluded array<int>",
    )


def with_cuts(
    spark: SparkSession, df: DataFrame, year: str = "year", cuts: Sequence[tuple[str, Sequence[int]]] = CUTS
) -> DataFrame:
    """Each row once per sample cut that keeps its year (a broadcast of the short cut list)."""
    c = F.broadcast(cuts_frame(spark, cuts))
    return df.crossJoin(c).filter(~F.array_contains(F.col("excluded"), F.col(year)))


def winners(m: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: model with the smallest rmse, ties to the smallest model name; models compared."""
    best = F.min(F.struct(F.col("rmse").alias("r"), F.col("model").alias("m")))
    return m.groupBy(*by).agg(best.alias("b"), F.count(F.lit(1)).alias("n_models")).select(
        *by, F.col("b.m").alias("best_model"), F.col("b.r").alias("best_rmse"), "n_models"
    )


def episode(year: Column) -> Column:
    """Episode of a target year: '2020', '2021', '2022-23' or 'other'."""
    return (
        F.when(year == 2020, F.lit("2020"))
        .when(year == 2021, F.lit("2021"))
        .when(year.isin(2022, 2023), F.lit("2022-23"))
        .otherwise(F.lit("other"))
    )
