"""The annual area panel and its diagnostics: features, split, shape, outliers and missingness.

The panel pivots six outlook measures to one row per in-scope area and year. Each measure's cell
takes the row with the latest LAST_UPDATE (ties: smallest value): hash aggregates over (cell,
release) and then (cell), so repeated copies collapse map-side before a shuffle, then one pivot
aggregate per (area, year).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.periods import is_year
from panelcast.functions.values import parse_obs_value
from panelcast.operators.coverage import missing_members, nonmembers
from panelcast.operators.reshape import latest_smallest, pivot_mean
from panelcast.operators.timeseries import complete_rows, lag_columns
from panelcast.sources import sinks
from panelcast.sources.tables import in_scope_areas, read_table

# Outlook measure code -> panel column; columns in name order.
MEASURES = {
    "CBGDPR": "cbgdpr",
    "GDPV_ANNPCT": "gdpv_annpct",
    "ITV_ANNPCT": "itv_annpct",
    "MGSV_ANNPCT": "mgsv_annpct",
    "UNR": "unr",
    "XGSV_ANNPCT": "xgsv_annpct",
}
VARIABLES = list(MEASURES.values())
PANEL_KEY = ["country_code", "year"]
PANEL_COLUMNS = ["country_code", "country_name", "year", *VARIABLES]

LAGGED = ["unr", "cbgdpr", "itv_annpct", "xgsv_annpct", "mgsv_annpct"]
FEATURE_COLUMNS = [
    *PANEL_COLUMNS, "gdp_lag1", "gdp_lag2", "gdp_accel",
    *[f"{v}_lag{k}" for v in LAGGED for k in (1, 2)],
]
LAG_FEATURES = ["gdp_lag1", "gdp_lag2", "gdp_accel", *[f"{v}_lag{k}" for v in LAGGED for k in (1, 2)]]
CUTOFF_YEAR = 2019
UNR_THRESHOLD = 18.0
HISTOGRAM_BINS = 40


def annual_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lazy plan of the annual panel (9 columns, key country_code, year)."""
    obs = read_table(spark, base_dir, "annual_obs")
    rows = obs.filter(F.col("MEASURE").isin(list(MEASURES)) & is_year("TIME_PERIOD")).select(
        F.col("REF_AREA").alias("country_code"),
        F.col("TIME_PERIOD").try_cast("int").alias("year"),
        "MEASURE",
        parse_obs_value("OBS_VALUE").alias("value"),
        "LAST_UPDATE",
    ).filter(F.col("value").isNotNull())
    cells = latest_smallest(rows, ["country_code", "year", "MEASURE"], "LAST_UPDATE", "value")
    wide = pivot_mean(cells, ["country_code", "year"], "MEASURE", "value", MEASURES)
    names = read_table(spark, base_dir, "areas").filter("in_scope").select(
        F.col("area_code").alias("country_code"), F.col("area_name").alias("country_name")
    )
    return wide.join(names, "country_code").select(*PANEL_COLUMNS)


def annual_features(panel: DataFrame) -> DataFrame:
    """Lags 1-2 (positional) of growth and five indicators; rows with any null dropped."""
    lags = lag_columns("country_code", "year", ["gdpv_annpct"], (1, 2), fmt="gdp_lag{k}")
    lags += lag_columns("country_code", "year", LAGGED, (1, 2))
    out = panel.select(*PANEL_COLUMNS, *lags).withColumn(
        "gdp_accel", F.col("gdp_lag1") - F.col("gdp_lag2")
    )
    return complete_rows(out.select(*FEATURE_COLUMNS), FEATURE_COLUMNS)


def annual_feature_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual_features(annual_panel(spark, base_dir))


# ---- whole jobs --------------------------------------------------------------------------------


def annual_panel_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole annual job: panel written as CSV with a header, plus in-scope areas absent from the export."""
    out = sinks.run_dir(spark, "annual-panel")
    panel = annual_panel(spark, base_dir)
    sinks.write_parquet(panel, f"{out}/panel")
    written = spark.read.parquet(f"{out}/panel")
    sinks.write_csv(written, f"{out}/panel_csv")
    export = read_table(spark, base_dir, "annual_obs").select("REF_AREA")
    absent = missing_members(in_scope_areas(spark, base_dir), export, "REF_AREA", "country_code")
    sinks.write_parquet(absent, f"{out}/absent_areas")
    return written


def annual_feature_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole annual feature job: features written as CSV, with a before/after row count report."""
    out = sinks.run_dir(spark, "annual-features")
    sinks.write_parquet(annual_panel(spark, base_dir), f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    sinks.write_parquet(annual_features(panel), f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    sinks.write_csv(feats, f"{out}/features_csv")
    report = panel.agg(F.count(F.lit(1)).alias("n_before")).crossJoin(
        feats.agg(F.count(F.lit(1)).alias("n_after"))
    )
    sinks.write_parquet(report, f"{out}/drop_report")
    return feats


def write_split(features: DataFrame, out: str, cutoff: int = CUTOFF_YEAR) -> tuple[DataFrame, DataFrame]:
    """Write the rows before the cut-off year and the rest as tables ``train`` and ``test``; read them back."""
    spark = features.sparkSession
    sinks.write_parquet(features, f"{out}/features")
    written = spark.read.schema(features.schema).parquet(f"{out}/features")
    sides = {"train": F.col("year") < cutoff, "test": F.col("year") >= cutoff}
    for name, side in sides.items():
        sinks.write_parquet(written.filter(side), f"{out}/{name}")
    return tuple(spark.read.schema(features.schema).parquet(f"{out}/{name}") for name in sides)


def split_summary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Year range, rows and areas of either side; an empty side has a row too."""
    first, second = (
        side.agg(
            F.min("year").alias("first_year"), F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("country_code").alias("n_areas"),
        ).select(F.lit(name).alias("split"), "*")
        for name, side in (("train", train), ("test", test))
    )
    return first.unionByName(second)


def temporal_split(spark: SparkSession, base_dir: str, cutoff: int = CUTOFF_YEAR) -> DataFrame:
    """Train/test split summary; the job writes the two sides as tables."""
    out = sinks.run_dir(spark, "temporal-split")
    return split_summary(*write_split(annual_feature_frame(spark, base_dir), out, cutoff))


def panel_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = annual_panel(spark, base_dir)
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("country_code").alias("n_areas"),
        F.min("country_code").alias("first_area"),
        F.max("country_code").alias("last_area"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *[F.count(v).alias(f"n_{v}") for v in VARIABLES],
    )


def nonmember_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    obs = read_table(spark, base_dir, "annual_obs")
    return nonmembers(obs, in_scope_areas(spark, base_dir), "REF_AREA")


def label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable label per column of the annual feature matrix (the code when no label exists)."""
    cols = annual_feature_frame(spark, base_dir).columns
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, column_name string")
    labels = read_table(spark, base_dir, "variable_labels").select(
        F.col("code").alias("column_name"), "short_label"
    )
    return names.join(F.broadcast(labels), "column_name", "left").select(
        "column_name", F.coalesce("short_label", "column_name").alias("label")
    )


# ---- outliers ----------------------------------------------------------------------------------


def unr_moments(panel: DataFrame, threshold: float = UNR_THRESHOLD) -> DataFrame:
    v = panel.filter(F.col("unr").isNotNull())
    sd = F.stddev_samp("unr")
    return v.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("unr").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, sd).alias("sd"),
        F.count_if(F.col("unr") > F.lit(float(threshold))).alias("n_above"),
    ).select(
        "n", "mean", "sd",
        (F.col("mean") + 2 * F.col("sd")).alias("mean_plus_2sd"),
        (F.col("mean") + 3 * F.col("sd")).alias("mean_plus_3sd"),
        F.lit(float(threshold)).alias("threshold"),
        "n_above",
    )


def outlier_rows_of(panel: DataFrame, threshold: float = UNR_THRESHOLD) -> DataFrame:
    m = F.broadcast(unr_moments(panel, threshold).select("mean", "sd"))
    z = F.when(F.col("sd") != 0, (F.col("unr") - F.col("mean")) / F.col("sd"))
    return panel.filter(F.col("unr") > F.lit(float(threshold))).crossJoin(m).select(
        "country_code", "year", "unr", z.alias("z")
    )


def histogram_of(panel: DataFrame, column: str = "unr", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram; the maximum falls in the last bin; no rows for empty input."""
    v = panel.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    rng = v.agg(F.min("v").alias("a"), F.max("v").alias("b")).filter(F.col("a").isNotNull())
    rng = rng.select(
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("start"),
        F.when(F.col("a") == F.col("b"), F.col("a") + 0.5).otherwise(F.col("b")).alias("stop"),
    ).select("start", ((F.col("stop") - F.col("start")) / bins).alias("w"))
    rng = F.broadcast(rng)
    binned = v.crossJoin(rng).select(
        F.least(F.floor((F.col("v") - F.col("start")) / F.col("w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    edges = rng.select("start", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.col("start") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("start") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def peaks_of(panel: DataFrame, column: str = "unr") -> DataFrame:
    """Largest value per area and the earliest year it occurs."""
    best = F.max(F.struct(F.col(column).alias("v"), (-F.col("year")).alias("neg_year")))
    return panel.filter(F.col(column).isNotNull()).groupBy("country_code").agg(best.alias("b")).select(
        "country_code", (-F.col("b.neg_year")).cast("int").alias("peak_year"), F.col("b.v").alias(f"peak_{column}")
    )


def outlier_inspection(spark: SparkSession, base_dir: str, threshold: float = UNR_THRESHOLD) -> DataFrame:
    """Whole outlier job: moments row returned; histogram, peaks and outlier rows written."""
    out = sinks.run_dir(spark, "outliers")
    sinks.write_parquet(annual_panel(spark, base_dir), f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    sinks.write_parquet(histogram_of(panel), f"{out}/histogram")
    sinks.write_parquet(peaks_of(panel), f"{out}/peaks")
    sinks.write_parquet(outlier_rows_of(panel, threshold), f"{out}/outlier_rows")
    return unr_moments(panel, threshold)


def outlier_rows(spark: SparkSession, base_dir: str, threshold: float = UNR_THRESHOLD) -> DataFrame:
    return outlier_rows_of(annual_panel(spark, base_dir), threshold)


def histogram_40(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram_of(annual_panel(spark, base_dir))


def entity_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return peaks_of(annual_panel(spark, base_dir))


# ---- missingness -------------------------------------------------------------------------------


def _pct_missing(v: str) -> Column:
    return F.round(100 * F.avg(F.col(v).isNull().cast("double")), 1)


def missingness_of(panel: DataFrame, allow: DataFrame) -> DataFrame:
    """Percent of missing years per in-scope area and variable; 100 for an area with no rows."""
    per_area = panel.groupBy("country_code").agg(
        *[_pct_missing(v).alias(f"pct_missing_{v}") for v in VARIABLES]
    )
    areas = allow.select(F.col("area_code").alias("country_code"))
    return areas.join(per_area, "country_code", "left").select(
        "country_code",
        *[F.coalesce(f"pct_missing_{v}", F.lit(100.0)).alias(f"pct_missing_{v}") for v in VARIABLES],
    )


def missing_binary_of(panel: DataFrame) -> DataFrame:
    return panel.select(
        *PANEL_KEY, *[F.col(v).isNull().cast("int").alias(f"miss_{v}") for v in VARIABLES]
    )


def coverage_windows_of(panel: DataFrame) -> DataFrame:
    """Per (area, variable): first/last year with data, counts, percent and gap pattern.

    One grouped aggregate per area over all six variables, then turned into six rows per area.
    """
    aggs = []
    for v in VARIABLES:
        has = F.col(v).isNotNull()
        aggs += [
            F.min(F.when(has, F.col("year"))).alias(f"{v}__first"),
            F.max(F.when(has, F.col("year"))).alias(f"{v}__last"),
            F.count(v).alias(f"{v}__n"),
        ]
    per_area = panel.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_total"), *aggs)
    long = per_area.select(
        "country_code", "n_total",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(v).alias("variable"),
                        F.col(f"{v}__first").alias("first_year"),
                        F.col(f"{v}__last").alias("last_year"),
                        F.col(f"{v}__n").alias("n_available"),
                    )
                    for v in VARIABLES
                ]
            )
        ),
    )
    n_av = F.col("n_available")
    pattern = (
        F.when(n_av == 0, F.lit("entirely_missing"))
        .when(n_av < F.col("last_year") - F.col("first_year") + 1, F.lit("has_gaps"))
        .otherwise(F.lit("contiguous"))
    )
    return long.select(
        "country_code", "variable",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        n_av.cast("int").alias("n_available"),
        F.col("n_total").cast("int").alias("n_total"),
        F.round(100 * n_av / F.col("n_total"), 1).alias("pct_available"),
        pattern.alias("pattern"),
    )


def _variables(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, v) for i, v in enumerate(VARIABLES)], "pos int, variable string")


def missingness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole missingness job: the per-area table plus the missing-cell matrix and coverage windows."""
    out = sinks.run_dir(spark, "missingness")
    sinks.write_parquet(annual_panel(spark, base_dir), f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    sinks.write_parquet(missingness_of(panel, in_scope_areas(spark, base_dir)), f"{out}/by_area")
    sinks.write_parquet(missing_binary_of(panel), f"{out}/missing_binary")
    sinks.write_parquet(coverage_windows_of(panel), f"{out}/coverage_windows")
    return spark.read.parquet(f"{out}/by_area")


def _report(spark: SparkSession, base_dir: str) -> DataFrame:
    return missingness_of(annual_panel(spark, base_dir), in_scope_areas(spark, base_dir))


def missing_by_variable(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = annual_panel(spark, base_dir)
    n = F.count(F.lit(1))
    wide = panel.agg(n.alias("n_rows"), *[F.count_if(F.col(v).isNull()).alias(v) for v in VARIABLES])
    long = wide.select(
        "n_rows",
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("n_null")) for v in VARIABLES])),
    )
    return long.select(
        "variable", F.col("n_null").cast("bigint").alias("n_null"),
        F.when(F.col("n_rows") > 0, 100 * F.col("n_null") / F.col("n_rows")).alias("pct_null"),
    )


def missing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = _report(spark, base_dir)
    worst = F.greatest(*[F.col(f"pct_missing_{v}") for v in VARIABLES])
    return rep.select("country_code", worst.alias("max_pct_missing")).select(
        "country_code", "max_pct_missing",
        (F.col("max_pct_missing") > 20).alias("above_20"),
        (F.col("max_pct_missing") == 0).alias("fully_covered"),
    )


def missing_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_binary_of(annual_panel(spark, base_dir))


def missing_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    rep = _report(spark, base_dir)
    long = rep.select(
        "country_code",
        F.inline(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(f"pct_missing_{v}").alias("pct_missing"))
            for v in VARIABLES
        ])),
    )
    p = F.col("pct_missing")
    sev = F.when(p > 40, "red").when(p > 15, "yellow").when(p == 0, "green")
    return long.select("country_code", "variable", "pct_missing", sev.alias("severity"))


def coverage_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage_windows_of(annual_panel(spark, base_dir))


def pattern_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    cw = coverage_windows_of(annual_panel(spark, base_dir))
    counts = cw.groupBy("variable").agg(
        *[F.count_if(F.col("pattern") == p).alias(p) for p in ("contiguous", "entirely_missing", "has_gaps")]
    )
    return F.broadcast(_variables(spark)).join(counts, "variable", "left").select(
        "variable",
        *[F.coalesce(p, F.lit(0)).cast("bigint").alias(p) for p in ("contiguous", "entirely_missing", "has_gaps")],
    )


def entirely_missing_list(spark: SparkSession, base_dir: str) -> DataFrame:
    cw = coverage_windows_of(annual_panel(spark, base_dir)).filter(F.col("pattern") == "entirely_missing")
    return cw.groupBy("variable").agg(
        F.array_join(F.sort_array(F.collect_list("country_code")), ", ").alias("areas"),
        F.count(F.lit(1)).alias("n_areas"),
    )


def missing_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = annual_panel(spark, base_dir)
    cw = coverage_windows_of(panel)
    span = F.broadcast(panel.agg(F.min("year").alias("y0"), F.max("year").alias("y1")))
    counts = cw.crossJoin(span).groupBy("variable").agg(
        F.count_if(F.col("pattern") == "entirely_missing").alias("n_empty"),
        F.count_if(F.col("first_year") > F.col("y0") + 2).alias("n_late_start"),
        F.count_if(F.col("last_year") < F.col("y1") - 2).alias("n_early_end"),
        F.count_if(F.col("pattern") == "has_gaps").alias("n_gaps"),
    )
    cols = ["n_empty", "n_late_start", "n_early_end", "n_gaps"]
    return F.broadcast(_variables(spark)).join(counts, "variable", "left").select(
        "variable", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = annual_panel(spark, base_dir)
    complete = F.lit(True)
    for v in VARIABLES:
        complete = complete & F.col(v).isNotNull()
    p = panel.withColumn("_complete", complete)
    n = F.count(F.lit(1))
    return p.agg(
        n.alias("n_rows"),
        F.count_if("_complete").alias("n_complete"),
        F.when(n > 0, F.count_if("_complete") / n).alias("share_complete"),
        F.count_distinct(F.when(F.col("_complete"), F.col("country_code"))).alias("n_areas_complete"),
        F.min(F.when(F.col("_complete"), F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("_complete"), F.col("year"))).alias("last_year"),
    )
