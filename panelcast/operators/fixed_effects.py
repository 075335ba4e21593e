"""First-order autoregression with one intercept per entity (the within estimator), in closed form.

    y = a_i + b * x,  b = sum((x - xbar_i)(y - ybar_i)) / sum((x - xbar_i)^2),  a_i = ybar_i - b xbar_i

Per-entity moments come from one grouped aggregate, the slope from a second, small aggregate over
the per-entity rows; the fit for many training samples at once (one per forecast origin) groups by
the sample id as well. No driver round trip: the slope travels as a one-row frame per sample,
broadcast to the predictions.
Entities unseen in training get the pooled intercept mean(y) - b * mean(x).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _moments(x: str, y: str, over: Window | None = None) -> list[Column]:
    """Count, means and co-moments of a group, or of the rows up to each row of a window."""

    def of(column: Column) -> Column:
        return column if over is None else column.over(over)

    n = of(F.count(F.lit(1)))
    return [
        n.alias("n_train"),
        of(F.avg(x)).alias("_xbar"),
        of(F.avg(y)).alias("_ybar"),
        (of(F.covar_pop(x, y)) * n).alias("_sxy"),
        (of(F.var_pop(x)) * n).alias("_sxx"),
    ]


def fit(
    train: DataFrame,
    entity: str = "country_code",
    x: str = "gdp_lag1",
    y: str = "gdpv_annpct",
    sample: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Returns (per-entity coefficients, per-sample slope and pooled intercept).

    Per-entity frame: sample keys, entity, n_train, slope, intercept, pooled_intercept, mean (of y).
    Per-sample frame: sample keys, slope, pooled_intercept, pooled_mean (of y).

    One aggregate per entity gives n, the means and the within-entity co-moments
    (``covar_pop * n``, ``var_pop * n``: Spark's streaming co-moment updates, stable for series
    with a large level), and one aggregate over those per-entity rows gives the slope.
    """
    per = train.groupBy(*sample, entity).agg(*_moments(x, y))
    return _from_moments(per, entity, list(sample))


def fit_at_origins(
    rows: DataFrame,
    origins: DataFrame,
    known_after: int,
    period: str = "year",
    entity: str = "country_code",
    x: str = "gdp_lag1",
    y: str = "gdpv_annpct",
    sample: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """``fit`` for every origin, on the rows whose period lies at least ``known_after`` before it.

    ``origins`` is a short list with one column ``origin``, which leads the sample keys of the result. Running
    moments are computed once for each entity; each holds from its row's period to the next row's, and an origin
    reads off the one that holds then. No training row is repeated for later origins.
    """
    s = ["origin", *sample]
    in_time = Window.partitionBy(*sample, entity).orderBy(period)
    running = rows.select(*sample, entity, period, *_moments(x, y, in_time)).dropDuplicates([*sample, entity, period])
    running = running.withColumn("_until", F.lead(period).over(in_time))
    latest = F.col("origin") - known_after
    holds = (F.col(period) <= latest) & (F.col("_until").isNull() | (latest < F.col("_until")))
    per = running.join(F.broadcast(origins.distinct()), holds)
    return _from_moments(per, entity, s)


def _from_moments(per: DataFrame, entity: str, s: list[str]) -> tuple[DataFrame, DataFrame]:
    sums = per.groupBy(*s).agg(
        F.sum("_sxy").alias("_sxy"),
        F.sum("_sxx").alias("_sxx"),
        (F.sum(F.col("_xbar") * F.col("n_train")) / F.sum("n_train")).alias("_mx"),
        (F.sum(F.col("_ybar") * F.col("n_train")) / F.sum("n_train")).alias("_my"),
    )
    slope = F.when(F.col("_sxx") != 0, F.col("_sxy") / F.col("_sxx"))
    global_fit = sums.select(*s, slope.alias("slope"), "_mx", "_my").select(
        *s, "slope", (F.col("_my") - F.col("slope") * F.col("_mx")).alias("pooled_intercept"), F.col("_my").alias("pooled_mean")
    )
    shared = F.broadcast(global_fit.drop("pooled_mean"))
    per_entity = (per.join(shared, s) if s else per.crossJoin(shared)).select(
        *s, entity, "n_train", "slope",
        (F.col("_ybar") - F.col("slope") * F.col("_xbar")).alias("intercept"),
        "pooled_intercept", F.col("_ybar").alias("mean"),
    )
    return per_entity, global_fit


def predict(
    rows: DataFrame,
    per_entity: DataFrame,
    global_fit: DataFrame,
    entity: str = "country_code",
    x: str = "gdp_lag1",
    sample: Sequence[str] = (),
) -> DataFrame:
    """Rows with ``seen`` (entity had training rows) and ``ar1_pred``."""
    s = list(sample)
    coef = per_entity.select(*s, entity, F.col("intercept").alias("_a"), F.col("n_train").alias("_n"))
    g = global_fit.select(*s, F.col("slope").alias("_b"), F.col("pooled_intercept").alias("_a0"))
    joined = rows.join(coef, [*s, entity], "left")
    joined = joined.crossJoin(F.broadcast(g)) if not s else joined.join(F.broadcast(g), s, "left")
    seen = F.col("_n").isNotNull()
    a = F.when(seen, F.col("_a")).otherwise(F.col("_a0"))
    return joined.withColumn("seen", seen).withColumn(
        "ar1_pred", F.when(F.col("_b").isNotNull(), a + F.col("_b") * F.col(x))
    ).drop("_a", "_n", "_b", "_a0")
