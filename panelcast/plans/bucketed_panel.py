"""The quarterly panel stored in buckets by area, so that per-area windows need no shuffle.

Lags, leads and growth all work along one area's quarters. A plain table has to be shuffled by area for each job that
computes them; a bucketed one is shuffled once, when it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.timeseries import lag_columns, lead_columns
from panelcast.plans.extract import KEY
from panelcast.plans.features import LAGS, MACRO_VARIABLES, TARGET
from panelcast.plans.quarterly import quarterly_panel
from panelcast.sources import sinks

BUCKETS = 64


def write_bucketed(panel: DataFrame, path: str, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Write a panel as catalog table ``table`` with its files under ``path``, and return the table.

    Each bucket is one sorted file. Other sessions find the buckets only through a catalog that they share; the files
    alone read as a plain table.
    """
    entity, period = KEY
    (
        panel.repartition(buckets, entity)
        .write.bucketBy(buckets, entity)
        .sortBy(entity, period)
        .option("path", path)
        .saveAsTable(table)
    )
    return panel.sparkSession.table(table)


def lags_and_targets(panel: DataFrame) -> DataFrame:
    """Growth with its lags, the indicators' lags and the growth one to four quarters ahead, counting panel rows."""
    entity, period = KEY
    return panel.select(
        *KEY,
        TARGET,
        *lag_columns(entity, period, [TARGET], LAGS, fmt="gdp_lag{k}"),
        *lag_columns(entity, period, MACRO_VARIABLES, LAGS),
        *lead_columns(entity, period, TARGET, LAGS, "target_h{h}"),
    )


def bucketed_panel_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the quarterly panel in buckets and compute all lags and multi-step targets from it without a shuffle."""
    path = sinks.run_dir(spark, "bucketed_panel")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    return lags_and_targets(write_bucketed(quarterly_panel(spark, base_dir), path, table))
