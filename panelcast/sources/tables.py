"""Readers for the statistics exports and their dimensions.

Each table is one Parquet dataset ``{base_dir}/{name}.parquet``. Scans use an explicit schema, so
no file footer sampling decides types, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D, B, T = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "areas": _schema(
        ("area_code", S), ("area_name", S), ("parent_code", S), ("area_level", S), ("in_scope", B)
    ),
    "release_lags": _schema(("indicator", S), ("lag_days", I)),
    "variable_labels": _schema(("code", S), ("short_label", S), ("definition", S)),
    "qna_obs": _schema(
        ("REF_AREA", S), ("TIME_PERIOD", S), ("FREQ", S), ("TRANSACTION", S), ("ACTIVITY", S),
        ("SECTOR", S), ("PRICE_BASE", S), ("ADJUSTMENT", S), ("UNIT_MEASURE", S), ("UNIT_MULT", I),
        ("OBS_VALUE", S), ("OBS_STATUS", S), ("LAST_UPDATE", T),
    ),
    "qna_growth_obs": _schema(
        ("REF_AREA", S), ("TIME_PERIOD", S), ("FREQ", S), ("TRANSACTION", S), ("PRICE_BASE", S),
        ("ADJUSTMENT", S), ("TRANSFORMATION", S), ("UNIT_MEASURE", S), ("OBS_VALUE", S),
        ("LAST_UPDATE", T),
    ),
    "kei_obs": _schema(
        ("REF_AREA", S), ("TIME_PERIOD", S), ("FREQ", S), ("MEASURE", S), ("ADJUSTMENT", S),
        ("UNIT_MEASURE", S), ("OBS_VALUE", S), ("LAST_UPDATE", T),
    ),
    "cli_obs": _schema(
        ("REF_AREA", S), ("TIME_PERIOD", S), ("FREQ", S), ("MEASURE", S), ("ADJUSTMENT", S),
        ("TRANSFORMATION", S), ("OBS_VALUE", S), ("LAST_UPDATE", T),
    ),
    "annual_obs": _schema(
        ("REF_AREA", S), ("REF_AREA_LABEL", S), ("MEASURE", S), ("MEASURE_LABEL", S),
        ("TIME_PERIOD", S), ("OBS_VALUE", S), ("LAST_UPDATE", T),
    ),
    "model_forecasts": _schema(
        ("forecast_id", L), ("run_id", S), ("model", S), ("area_code", S), ("target", S),
        ("time_period", S), ("horizon", I), ("predicted", D), ("actual", D), ("created_at", T),
    ),
}

# The nine dimension columns that identify one cell of the quarterly export.
QNA_CELL = [
    "REF_AREA", "TIME_PERIOD", "FREQ", "TRANSACTION", "ACTIVITY", "SECTOR", "PRICE_BASE",
    "ADJUSTMENT", "UNIT_MEASURE",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one export or dimension table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def in_scope_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The allow-list: area codes with in_scope true, one column ``area_code``."""
    areas = read_table(spark, base_dir, "areas")
    return areas.filter("in_scope").select("area_code")
