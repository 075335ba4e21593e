"""Cutting a plan's lineage, so that a lost executor costs only the work since the last cut."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.sources.sinks import run_dir, shared_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)  # sets the folder in a local session that has none
    return df.checkpoint()


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in a new folder beside the checkpoints and read it back.

    Unlike a checkpoint the table is compressed, and later steps read only the columns they need.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
