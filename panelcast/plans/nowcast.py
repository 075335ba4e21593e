"""Nowcasts of quarterly gdp growth: boosted trees with and without the monthly leading indicator, and the current
estimate for every area's first quarter without a figure.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.periods import month_index, quarter_index
from panelcast.operators.metrics import accuracy
from panelcast.plans import extract
from panelcast.plans.extract import KEY
from panelcast.plans.features import (
    CLI_COLUMNS,
    MACRO_LAG_COLUMNS,
    TARGET,
    TARGET_LAG_COLUMNS,
    feature_matrix,
    feature_spec_a,
    feature_spec_b,
)
from panelcast.plans.models import gbt_pipeline
from panelcast.plans.quarterly import quarterly_panel
from panelcast.sources import sinks

FIRST_TEST_QUARTER = "2019-Q1"
SPEC_A_LAGS = [*TARGET_LAG_COLUMNS, *MACRO_LAG_COLUMNS]
SPEC_B_LAGS = [*SPEC_A_LAGS, *CLI_COLUMNS]


def fit_growth_trees(train: DataFrame, columns: list[str], rounds: int = 100) -> PipelineModel | None:
    """Boosted trees for annualised growth; None without training rows."""
    return None if train.isEmpty() else gbt_pipeline(max_iter=rounds, label=TARGET, columns=columns).fit(train)


def quarterly_nowcast_train(
    spark: SparkSession, base_dir: str, first_test: str = FIRST_TEST_QUARTER, rounds: int = 100
) -> DataFrame:
    """Forecasts of the test quarters by two models: lags alone (``pred_a``), and with the monthly indicator (``pred_b``).

    Each model trains on the rows that have all its columns before ``first_test``. Writes the forecasts and a report of
    both models' accuracy on the rows that both forecast. A model without training rows forecasts nothing.
    """
    out = sinks.run_dir(spark, "quarterly-nowcast")
    matrix = feature_matrix(quarterly_panel(spark, base_dir), extract.monthly_indicator(spark, base_dir))
    matrix = matrix.filter(F.col(TARGET).isNotNull())
    matrix = spark.read.schema(matrix.schema).parquet(sinks.write_parquet(matrix, f"{out}/features"))
    result = matrix.filter(F.col("year_quarter") >= first_test).select(*KEY, F.col(TARGET).alias("actual"))
    for name, rows, columns in (
        ("pred_a", feature_spec_a(matrix), SPEC_A_LAGS),
        ("pred_b", feature_spec_b(matrix), SPEC_B_LAGS),
    ):
        model = fit_growth_trees(rows.filter(F.col("year_quarter") < first_test), columns, rounds)
        if model is None:
            result = result.withColumn(name, F.lit(None).cast("double"))
        else:
            forecasts = model.transform(rows.filter(F.col("year_quarter") >= first_test))
            result = result.join(forecasts.select(*KEY, F.col("prediction").alias(name)), KEY, "left")
    result = spark.read.schema(result.schema).parquet(sinks.write_parquet(result, f"{out}/forecasts"))
    both = result.filter("pred_a IS NOT NULL AND pred_b IS NOT NULL")
    errors = [
        both.select(F.lit(name).alias("model"), "actual", (F.col(name) - F.col("actual")).alias("error")) for name in ("pred_a", "pred_b")
    ]
    sinks.write_parquet(errors[0].unionByName(errors[1]).groupBy("model").agg(*accuracy()), f"{out}/accuracy")
    return result


# ---- current nowcast ---------------------------------------------------------------------------

# Columns known for earlier quarters only, and those that are out before the quarter's own gdp figures.
NATIONAL_ACCOUNTS = ["growth", "itv_annpct", "xgsv_annpct", "mgsv_annpct", "gdpv_qq_published"]
EARLY = ["unr", "cbgdpr", "cli", "others"]
PREDICTORS = [
    *[f"growth_{k}" for k in (1, 2, 3, 4)], "growth_before", *[f"{c}_1" for c in NATIONAL_ACCOUNTS[1:]],
    *[f"{c}_{k}" for c in EARLY for k in (0, 1)],
]


def quarter_text(index: Column) -> Column:
    """YYYY-Qn of a quarter index."""
    return F.format_string("%04d-Q%d", F.floor(index / 4).cast("int"), (index % 4 + 1).cast("int"))


def quarters_with_data(panel: DataFrame, key_indicators: DataFrame, monthly: DataFrame) -> DataFrame:
    """All that is known of each area and quarter, and of the quarter after its last growth figure.

    ``last`` is the index of the area's last quarter with growth; areas without any are left out. ``others`` is the
    mean growth of other areas in the quarter, without any area's last figure.
    """
    quarterly = panel.select("country_code", quarter_index("year_quarter").alias("idx"), F.col(TARGET).alias("growth"), *NATIONAL_ACCOUNTS[1:])
    last = quarterly.filter("growth IS NOT NULL").groupBy("country_code").agg(F.max("idx").alias("last"))
    parts = [
        quarterly,
        key_indicators.select("country_code", quarter_index("year_quarter").alias("idx"), "unr", "cbgdpr"),
        monthly.select("country_code", F.floor(month_index("year_month") / 3).cast("int").alias("idx"), "cli"),
        last.select("country_code", (F.col("last") + 1).alias("idx")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    known = rows.groupBy("country_code", "idx").agg(*[F.avg(c).alias(c) for c in (*NATIONAL_ACCOUNTS, *EARLY[:-1])])
    known = known.join(last, "country_code")
    earlier = F.when(F.col("idx") < F.col("last"), F.col("growth"))
    totals = known.groupBy("idx").agg(F.sum(earlier).alias("sum"), F.count(earlier).alias("count"))
    own, counted = F.coalesce(earlier, F.lit(0.0)), earlier.isNotNull().cast("int")
    others = F.try_divide(F.col("sum") - own, F.col("count") - counted)
    return known.join(F.broadcast(totals), "idx").withColumn("others", others).drop("sum", "count")


def with_predictors(quarters: DataFrame) -> DataFrame:
    """Values of earlier quarters by the calendar, beside each quarter; missing ones are NULL."""
    in_time = Window.partitionBy("country_code").orderBy("idx")

    def back(column: str, k: int) -> Column:
        return F.first(column).over(in_time.rangeBetween(-k, -k)).alias(f"{column}_{k}")

    columns = [back(*name.rsplit("_", 1)[:1], int(name.rsplit("_", 1)[1])) for name in PREDICTORS if name != "growth_before"]
    before = F.avg("growth").over(in_time.rangeBetween(Window.unboundedPreceding, -1)).alias("growth_before")
    return quarters.select("country_code", "idx", "last", "growth", before, *columns)


def fit_and_estimate(rows: DataFrame) -> DataFrame:
    """Growth estimated by a linear regression on the quarters before each area's last one: column ``estimate``.

    Predictors are held within their 1 % and 99 % quantiles, and missing ones take the median, so neither wild figures
    nor gaps drop an area or blow up its estimate.
    """
    train = rows.filter("growth IS NOT NULL AND idx < last")
    wanted = ["growth", *PREDICTORS]
    limits = train.agg(*[F.percentile_approx(c, [0.01, 0.5, 0.99], 1000).alias(c) for c in wanted]).first()

    def tamed(column: str) -> Column:
        if limits[column] is None:
            return F.lit(0.0).alias(column)
        low, middle, high = limits[column]
        held = F.least(F.greatest(F.col(column), F.lit(low)), F.lit(high))  # both pass over a NULL
        return F.when(F.col(column).isNull(), middle).otherwise(held).alias(column)

    if limits["growth"] is None:
        return rows.withColumn("estimate", F.coalesce("growth_before", F.lit(0.0)))
    assembler = VectorAssembler(inputCols=PREDICTORS, outputCol="features")
    model = LinearRegression(labelCol="growth", regParam=0.01).fit(assembler.transform(train.select(*map(tamed, wanted))))
    predictors = [tamed(c) for c in PREDICTORS]
    found = model.transform(assembler.transform(rows.select("country_code", "idx", "last", "growth", *predictors)))
    return found.select("country_code", "idx", "last", "growth", F.col("prediction").alias("estimate"))


def current_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of every area's first quarter without a figure, estimated from all that has been published.

    ``check_pred`` estimates the last known figure in the same way, by a model that has seen no area's last figure.
    Estimates use national accounts of earlier quarters, and key indicators, the monthly leading indicator and the growth
    of other areas up to the quarter itself. The nowcasts are also written as a table.
    """
    out = sinks.run_dir(spark, "current-nowcast")
    quarters = quarters_with_data(
        quarterly_panel(spark, base_dir), extract.key_indicators(spark, base_dir), extract.monthly_indicator(spark, base_dir)
    )
    rows = with_predictors(quarters)
    rows = spark.read.schema(rows.schema).parquet(sinks.write_parquet(rows, f"{out}/quarters"))
    is_last = F.col("idx") == F.col("last")
    nowcasts = fit_and_estimate(rows).filter(is_last | (F.col("idx") == F.col("last") + 1)).groupBy("country_code").agg(
        quarter_text(F.max("last")).alias("last_quarter"),
        F.max(F.when(is_last, F.col("growth"))).alias("last_growth"),
        F.max(F.when(is_last, F.col("estimate"))).alias("check_pred"),
        quarter_text(F.max("last") + 1).alias("nowcast_quarter"),
        F.max(F.when(~is_last, F.col("estimate"))).alias("nowcast"),
    )
    return spark.read.schema(nowcasts.schema).parquet(sinks.write_parquet(nowcasts, f"{out}/nowcasts"))
