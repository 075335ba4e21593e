"""Nowcasting models on the annual features with Spark ML: boosted trees, random forest, a
cross-validated depth choice, feature importances, the fixed-effects autoregression as a trained
linear model, and one nested evaluation document.

Train and test sets are written once per job and read back, so every fit scans a small table
instead of replaying the panel plan, and the fitted pipeline only ever sees training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.metrics import accuracy, with_cuts
from panelcast.plans.annual import LAG_FEATURES, annual_feature_frame, write_split
from panelcast.sources import sinks
from panelcast.sources.tables import read_table

LABEL = "gdpv_annpct"
INDEX = "country_idx"
FEATURES = [INDEX, *LAG_FEATURES]
SEED = 42


def _prep_stages(columns: Sequence[str] = LAG_FEATURES) -> list:
    return [
        StringIndexer(inputCol="country_code", outputCol=INDEX, handleInvalid="keep"),
        VectorAssembler(inputCols=[INDEX, *columns], outputCol="raw_features", handleInvalid="skip"),
        StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=False),
    ]


def gbt_pipeline(
    max_depth: int = 4, step_size: float = 0.1, max_iter: int = 100, label: str = LABEL, columns: Sequence[str] = LAG_FEATURES
) -> Pipeline:
    """Boosted trees on an area index and the lag columns, scaled to unit deviation."""
    gbt = GBTRegressor(
        labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
        stepSize=step_size, seed=SEED,
    )
    return Pipeline(stages=[*_prep_stages(columns), gbt])


def rf_pipeline(num_trees: int = 100, max_depth: int = 5) -> Pipeline:
    rf = RandomForestRegressor(
        labelCol=LABEL, featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=SEED
    )
    return Pipeline(stages=[*_prep_stages(), rf])


def _predict(model: PipelineModel, test: DataFrame, name: str) -> DataFrame:
    return model.transform(test).select("country_code", "year", LABEL, F.col("prediction").alias(name))


def gbt_nowcast_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees (100 rounds, depth 4) on years before 2019; forecasts for the test years."""
    train, test = write_split(annual_feature_frame(spark, base_dir), sinks.run_dir(spark, "gbt-nowcast"))
    return _predict(gbt_pipeline().fit(train), test, "gbt_pred")


def rf_nowcast_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 5) on years before 2019; forecasts for the test years."""
    train, test = write_split(annual_feature_frame(spark, base_dir), sinks.run_dir(spark, "rf-nowcast"))
    return _predict(rf_pipeline().fit(train), test, "rf_pred")


def cross_validate(spark: SparkSession, train: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Two-fold CV over depth {3, 5} x step {0.1}; returns the grid scores and the refitted best."""
    pipe = gbt_pipeline()
    gbt = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).addGrid(gbt.stepSize, [0.1]).build()
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(
        estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator, numFolds=2, seed=SEED, parallelism=2
    )
    model = cv.fit(train)
    scores = [
        (int(pm[gbt.maxDepth]), float(pm[gbt.stepSize]), float(m)) for pm, m in zip(grid, model.avgMetrics)
    ]
    best = min(scores, key=lambda s: (s[2], s[0]))
    rows = [(d, s, m, (d, s) == best[:2]) for d, s, m in scores]
    frame = spark.createDataFrame(rows, "max_depth int, step_size double, avg_rmse double, is_best boolean")
    return frame, model.bestModel


def gbt_cv_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _ = write_split(annual_feature_frame(spark, base_dir), sinks.run_dir(spark, "gbt-cv"))
    scores, _ = cross_validate(spark, train)
    return scores


def score_in_time_order(
    train: DataFrame, valid_years: Sequence[int], depths: Sequence[int], step_size: float, rounds: int, at_once: int = 4
) -> list[tuple[int, int, float, int, int, float]]:
    """Error of every depth on each year, by models that are fitted, index and scaling included, on earlier years only.

    Returns (valid_year, max_depth, step_size, n_train, n_valid, rmse) where both sides have rows.
    """
    sizes = {r["year"]: r["count"] for r in train.groupBy("year").count().collect()}
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol="prediction", metricName="rmse")

    def score(year: int, depth: int) -> tuple[int, int, float, int, int, float]:
        model = gbt_pipeline(depth, step_size, rounds).fit(train.filter(F.col("year") < year))
        rmse = evaluator.evaluate(model.transform(train.filter(F.col("year") == year)))
        return year, depth, step_size, sum(n for y, n in sizes.items() if y < year), sizes[year], rmse

    tasks = [(y, d) for y in sorted(set(valid_years)) if y in sizes and min(sizes) < y for d in sorted(set(depths))]
    run = inheritable_thread_target(train.sparkSession)(score)
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda task: run(*task), tasks))


def gbt_expanding_cv(
    spark: SparkSession,
    base_dir: str,
    valid_years: Sequence[int] = (2016, 2017, 2018),
    depths: Sequence[int] = (3, 5),
    step_size: float = 0.1,
    rounds: int = 100,
) -> DataFrame:
    """Choose the depth of the boosted trees by validation in time order.

    One row for each validated year and depth; ``is_best`` marks the depth with the lowest mean error over its years
    (ties: the smaller). The best depth is fitted again on all training years and written as a model. Without any
    year to validate there are no rows and no model.
    """
    out = sinks.run_dir(spark, "gbt-expanding-cv")
    train, _ = write_split(annual_feature_frame(spark, base_dir), out)
    scores = score_in_time_order(train, valid_years, depths, step_size, rounds)
    errors: dict[int, list[float]] = {}
    for _, depth, _, _, _, rmse in scores:
        errors.setdefault(depth, []).append(rmse)
    best = min(errors, key=lambda depth: (sum(errors[depth]) / len(errors[depth]), depth), default=None)
    if best is not None:
        gbt_pipeline(best, step_size, rounds).fit(train).write().save(f"{out}/best_model")
    schema = "valid_year int, max_depth int, step_size double, n_train long, n_valid long, rmse double, is_best boolean"
    return spark.createDataFrame([(*s, s[1] == best) for s in scores], schema)


def importances(spark: SparkSession, base_dir: str, model: PipelineModel) -> DataFrame:
    """Feature importances of the fitted trees with readable labels and ranks."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    imp = spark.createDataFrame(list(zip(FEATURES, map(float, values))), "feature string, importance double")
    labels = read_table(spark, base_dir, "variable_labels").select(
        F.col("code").alias("feature"), "short_label"
    )
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.join(F.broadcast(labels), "feature", "left").select(
        "feature", F.coalesce("short_label", "feature").alias("label"), "importance",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def gbt_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _ = write_split(annual_feature_frame(spark, base_dir), sinks.run_dir(spark, "gbt-importance"))
    return importances(spark, base_dir, gbt_pipeline().fit(train))


def ar1_fe_pipeline() -> Pipeline:
    """y ~ gdp_lag1 + one dummy per training area (the dummies span the intercept).

    Unpenalised least squares solved by L-BFGS to a tight tolerance; the normal-equation solver
    forms second moments in one pass and loses digits to cancellation on this design.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="country_code", outputCol=INDEX, handleInvalid="keep"),
        OneHotEncoder(inputCols=[INDEX], outputCols=["area_dummies"], dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=["gdp_lag1", "area_dummies"], outputCol="features"),
        LinearRegression(
            labelCol=LABEL, featuresCol="features", regParam=0.0, fitIntercept=False,
            solver="l-bfgs", tol=1e-12, maxIter=1000,
        ),
    ])


def ar1_fe_model(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = write_split(annual_feature_frame(spark, base_dir), sinks.run_dir(spark, "ar1-fe-model"))
    return _predict(ar1_fe_pipeline().fit(train), test, "ar1_pred")


def evaluation_document(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """One-row frame holding the nested metrics document (also written as JSON under ``out``)."""
    train, test = write_split(annual_feature_frame(spark, base_dir), out)
    gbt = gbt_pipeline().fit(train)
    rf = rf_pipeline().fit(train)
    ar1 = ar1_fe_pipeline().fit(train)
    preds = (
        _predict(gbt, test, "gbt").join(_predict(rf, test, "rf").drop(LABEL), ["country_code", "year"])
        .join(_predict(ar1, test, "ar1_fe").drop(LABEL), ["country_code", "year"])
    )
    sinks.write_parquet(preds, f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    long = preds.select(
        "country_code", "year", F.col(LABEL).alias("actual"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("pred")) for m in ("gbt", "rf", "ar1_fe")])),
    ).withColumn("error", F.col("pred") - F.col("actual"))
    by_cut = with_cuts(spark, long).groupBy("cut", "model").agg(*accuracy())
    overall = by_cut.filter(F.col("cut") == "full_test")
    scores, _ = cross_validate(spark, train)
    imp = importances(spark, base_dir, gbt)

    def metric_map() -> F.Column:
        return F.map_from_entries(F.collect_list(F.struct("model", F.struct("n", "rmse", "mae", "r2"))))

    doc = (
        overall.agg(metric_map().alias("models"))
        .crossJoin(imp.agg(F.map_from_entries(F.collect_list(F.struct("label", "importance"))).alias("feature_importance")))
        .crossJoin(
            scores.agg(
                F.max_by(F.struct(F.col("max_depth").alias("maxDepth"), F.col("step_size").alias("stepSize")), F.col("is_best").cast("int")).alias("best_hyperparams"),
                F.transform(F.sort_array(F.collect_list(F.struct("max_depth", "avg_rmse"))), lambda s: s["avg_rmse"]).alias("cv_avg_rmse"),
            )
        )
        .crossJoin(
            by_cut.groupBy("cut").agg(metric_map().alias("m")).agg(
                F.map_from_entries(F.collect_list(F.struct("cut", "m"))).alias("robustness")
            )
        )
    )
    sinks.write_json(doc, f"{out}/metrics_json")
    return spark.read.json(f"{out}/metrics_json")


def evaluation_metrics_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation_document(spark, base_dir, sinks.run_dir(spark, "evaluation"))
