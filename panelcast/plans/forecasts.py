"""Forecast evaluation: current stored forecasts, their errors and accuracy by round, model, cut,
year and horizon; plus the fixed-effects autoregression benchmark fitted in closed form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import fixed_effects as fe
from panelcast.operators.metrics import accuracy, episode, metrics, winners, with_cuts
from panelcast.plans.annual import CUTOFF_YEAR, LAG_FEATURES, annual_feature_frame, annual_panel
from panelcast.sources import sinks
from panelcast.sources.tables import read_table

DEFAULT_RUN = "baseline-2024"
FORECAST_KEY = ["run_id", "model", "area_code", "time_period"]
DEFAULT_AREA = "XAR"
DEFAULT_ORIGINS = list(range(2010, 2019))


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per (run, model, area, period) the latest submission (ties: largest forecast_id).

    Two hash aggregates: per (key, submission time) the row with the largest id, then per key the
    latest submission time; resubmitted copies collapse map-side before each shuffle.
    """
    per_time = forecasts.groupBy(*FORECAST_KEY, "created_at").agg(
        *[F.max_by(c, "forecast_id").alias(c) for c in ("horizon", "predicted", "actual")]
    )
    return per_time.groupBy(*FORECAST_KEY).agg(
        *[F.max_by(c, "created_at").alias(c) for c in ("horizon", "predicted", "actual")]
    )


def errors_of(forecasts: DataFrame) -> DataFrame:
    cur = current_forecasts(forecasts).filter(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    year = F.col("time_period").try_cast("int")
    err = F.col("predicted") - F.col("actual")
    return cur.select(
        "run_id", "model", "area_code", year.alias("year"), "horizon", "predicted", "actual",
        err.alias("error"), F.abs(err).alias("abs_error"), episode(year).alias("episode"),
    )


def prediction_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return errors_of(read_table(spark, base_dir, "model_forecasts"))


def wide_of(spark: SparkSession, base_dir: str, errors: DataFrame, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Actual and gbt/rf forecasts side by side for one round (areas having both models)."""
    e = errors.filter((F.col("run_id") == run_id) & F.col("model").isin("gbt", "rf"))
    w = e.groupBy("area_code", "year").agg(
        F.max(F.when(F.col("model") == "gbt", F.col("actual"))).alias("gdpv_annpct"),
        F.max(F.when(F.col("model") == "gbt", F.col("predicted"))).alias("gbt_pred"),
        F.max(F.when(F.col("model") == "rf", F.col("predicted"))).alias("rf_pred"),
        F.count_if(F.col("model") == "gbt").alias("_g"),
        F.count_if(F.col("model") == "rf").alias("_r"),
    ).filter((F.col("_g") > 0) & (F.col("_r") > 0))
    names = read_table(spark, base_dir, "areas").select("area_code", F.col("area_name").alias("country_name"))
    return w.join(names, "area_code", "left").select(
        F.col("area_code").alias("country_code"), "year", "country_name", "gdpv_annpct", "gbt_pred", "rf_pred"
    )


def predictions_wide(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Wide predictions of one round; the job writes them sorted by (country_code, year) as CSV."""
    wide = wide_of(spark, base_dir, prediction_errors(spark, base_dir), run_id)
    out = sinks.run_dir(spark, "predictions-wide")
    sinks.write_parquet(wide, f"{out}/wide")
    written = spark.read.parquet(f"{out}/wide")
    sinks.write_csv(written.orderBy("country_code", "year"), f"{out}/wide_csv")
    return written


def metrics_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics(prediction_errors(spark, base_dir), ["run_id", "model"])


def metrics_by_cut_of(spark: SparkSession, errors: DataFrame) -> DataFrame:
    return metrics(with_cuts(spark, errors), ["run_id", "model", "cut"])


def metrics_by_cut(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics_by_cut_of(spark, prediction_errors(spark, base_dir))


def rmse_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    e = prediction_errors(spark, base_dir)
    return e.groupBy("run_id", "model", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")
    )


def rmse_by_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    e = prediction_errors(spark, base_dir)
    return e.groupBy("run_id", "model", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("abs_error").alias("mae"),
    )


def winner_by_cut(spark: SparkSession, base_dir: str) -> DataFrame:
    return winners(metrics_by_cut(spark, base_dir), ["run_id", "cut"])


def entity_prediction_series(
    spark: SparkSession, base_dir: str, area_code: str = DEFAULT_AREA, run_id: str = DEFAULT_RUN
) -> DataFrame:
    wide = wide_of(spark, base_dir, prediction_errors(spark, base_dir), run_id)
    return wide.filter(F.col("country_code") == area_code).select(
        "year", F.round("gdpv_annpct", 2).alias("gdpv_annpct"), F.round("gbt_pred", 2).alias("gbt_pred")
    )


# ---- fixed-effects autoregression ----------------------------------------------------------------


def _train_test(spark: SparkSession, base_dir: str, cutoff: int = CUTOFF_YEAR) -> tuple[DataFrame, DataFrame]:
    feats = annual_feature_frame(spark, base_dir)
    return feats.filter(F.col("year") < cutoff), feats.filter(F.col("year") >= cutoff)


def fe_ar1_coef(spark: SparkSession, base_dir: str) -> DataFrame:
    train, _ = _train_test(spark, base_dir)
    per_entity, _ = fe.fit(train)
    return per_entity.select("country_code", "n_train", "slope", "intercept", "pooled_intercept")


def fe_ar1_predict_of(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _train_test(spark, base_dir)
    per_entity, global_fit = fe.fit(train)
    pred = fe.predict(test, per_entity, global_fit)
    return pred.select("country_code", "year", "gdpv_annpct", "ar1_pred", "seen")


def fe_ar1_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe_ar1_predict_of(spark, base_dir)


def robustness_of(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    ar1 = fe_ar1_predict_of(spark, base_dir).filter(F.col("ar1_pred").isNotNull())
    wide = wide_of(spark, base_dir, prediction_errors(spark, base_dir), run_id)
    j = ar1.join(wide.select("country_code", "year", "gbt_pred", "rf_pred"), ["country_code", "year"])
    models = F.array(
        F.struct(F.lit("gbt").alias("model"), F.col("gbt_pred").alias("pred")),
        F.struct(F.lit("rf").alias("model"), F.col("rf_pred").alias("pred")),
        F.struct(F.lit("ar1_fe").alias("model"), F.col("ar1_pred").alias("pred")),
    )
    long = j.select("country_code", "year", F.col("gdpv_annpct").alias("actual"), F.inline(models))
    long = long.withColumn("error", F.col("pred") - F.col("actual"))
    m = with_cuts(spark, long).groupBy("cut", "model").agg(*accuracy())
    best = winners(m, ["cut"]).select("cut", "best_model")
    return m.join(F.broadcast(best), "cut").select(
        "cut", "model", "n", "rmse", "mae", "r2", (F.col("model") == F.col("best_model")).alias("is_best")
    )


def ar1_robustness(spark: SparkSession, base_dir: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Whole robustness job: results per cut and model, written as a JSON document per row."""
    out = sinks.run_dir(spark, "ar1-robustness")
    sinks.write_parquet(robustness_of(spark, base_dir, run_id), f"{out}/results")
    res = spark.read.parquet(f"{out}/results")
    sinks.write_json(res, f"{out}/results_json")
    return res


def _origins(spark: SparkSession, origins: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(y),) for y in sorted(set(origins))], "origin int")


def rolling_origin_backtest(
    spark: SparkSession, base_dir: str, origins: Sequence[int] = DEFAULT_ORIGINS
) -> DataFrame:
    """Refit at each origin year on earlier years only and forecast the origin year.

    The origin list is a parameter. Every origin reads its fit off one pass of running moments per area.
    """
    feats = annual_feature_frame(spark, base_dir)
    o = _origins(spark, origins)
    per_entity, global_fit = fe.fit_at_origins(feats, o, known_after=1)
    test = feats.join(F.broadcast(o), F.col("year") == F.col("origin"))
    pred = fe.predict(test, per_entity, global_fit, sample=["origin"])
    return pred.select(
        "origin", "country_code", F.col("gdpv_annpct").alias("actual"), F.col("ar1_pred").alias("pred"),
        (F.col("ar1_pred") - F.col("gdpv_annpct")).alias("error"),
    )


def backtest_accuracy(
    spark: SparkSession, base_dir: str, origins: Sequence[int] = DEFAULT_ORIGINS
) -> DataFrame:
    """Accuracy of the rolling-origin backtest per origin year, plus one 'all' row over every origin.

    Shows whether the autoregression's out-of-sample error drifts as the training window grows.
    Both groupings come from one aggregate with grouping sets (a rollup over the origin).
    """
    bt = rolling_origin_backtest(spark, base_dir, origins).filter(F.col("pred").isNotNull())
    agg = bt.rollup("origin").agg(*accuracy())
    return agg.select(
        F.coalesce(F.col("origin").cast("string"), F.lit("all")).alias("origin"), "n", "rmse", "mae", "r2"
    )


def horizon_pairs(panel: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Growth in a year (``y``) beside growth exactly ``horizon`` calendar years earlier (``x``), where both exist."""
    known = panel.select("country_code", "year", F.col("gdpv_annpct").alias("y")).filter("y IS NOT NULL")
    steps = F.explode(F.array(*[F.lit(int(h)) for h in sorted(set(horizons))])).alias("horizon")
    earlier = known.select("country_code", "year", F.col("y").alias("x"), steps)
    earlier = earlier.withColumn("year", F.col("year") + F.col("horizon"))
    return earlier.join(known, ["country_code", "year"]).select("horizon", "country_code", "year", "x", "y")


def multi_horizon_forecasts(spark: SparkSession, pairs: DataFrame, origins: Sequence[int]) -> DataFrame:
    """Direct forecasts of ``horizon`` years after each origin, fitted on the pairs known at the origin."""
    o, keys = _origins(spark, origins), ["origin", "horizon"]
    per_area, overall = fe.fit_at_origins(pairs, o, known_after=0, x="x", y="y", sample=["horizon"])
    ahead = pairs.join(F.broadcast(o), F.col("year") == F.col("origin") + F.col("horizon"))
    pred = fe.predict(ahead, per_area, overall, x="x", sample=keys).filter("ar1_pred IS NOT NULL")
    means = per_area.select(*keys, "country_code", "mean")
    naive = pred.join(means, [*keys, "country_code"], "left").join(F.broadcast(overall.select(*keys, "pooled_mean")), keys)
    return naive.select(
        *keys, "country_code", "year", F.col("y").alias("actual"), F.col("ar1_pred").alias("pred"),
        F.coalesce("mean", "pooled_mean").alias("naive"),
    )


def horizon_accuracy(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Errors of forecasts beside those of forecasting the mean; ``skill`` is the share of squared error saved."""
    error, naive = F.col("pred") - F.col("actual"), F.col("naive") - F.col("actual")
    found = forecasts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(naive * naive)).alias("rmse_naive"),
    )
    ratio = F.col("rmse") / F.col("rmse_naive")
    return found.withColumn("skill", F.when(F.col("rmse_naive") != 0, 1 - ratio * ratio))


def multi_horizon_backtest(
    spark: SparkSession, base_dir: str, origins: Sequence[int] = range(2016, 2027), horizons: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """How the error of the fixed-effects autoregression grows with the years ahead, by origin and horizon.

    Writes the single forecasts and a report for each horizon over all origins. Forecasts of an origin use no later year.
    """
    out = sinks.run_dir(spark, "multi-horizon")
    forecasts = multi_horizon_forecasts(spark, horizon_pairs(annual_panel(spark, base_dir), horizons), origins)
    written = spark.read.schema(forecasts.schema).parquet(sinks.write_parquet(forecasts, f"{out}/forecasts"))
    sinks.write_parquet(horizon_accuracy(written, ["horizon"]), f"{out}/by_horizon")
    return horizon_accuracy(written, ["origin", "horizon"])


def scale_unit_std(spark: SparkSession, base_dir: str, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Lag features divided by their training-years sample standard deviation (no centring)."""
    feats = annual_feature_frame(spark, base_dir)
    sds = feats.filter(F.col("year") < cutoff).agg(
        *[F.stddev_samp(c).alias(f"_sd_{c}") for c in LAG_FEATURES]
    )
    long = feats.crossJoin(F.broadcast(sds)).select(
        "country_code", "year",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"_sd_{c}").alias("s"))
            for c in LAG_FEATURES
        ])),
    )
    s = F.col("s")
    scaled = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise(F.col("value") / s)
    return long.select("country_code", "year", "feature", "value", scaled.alias("scaled"))

