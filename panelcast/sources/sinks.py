"""Writers for job outputs and the shared folder they go to.

Jobs write into a fresh folder per run under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never into a path that already exists, so a rerun or a retried task
never removes data it did not make. Written tables double as lineage cuts: a later stage reads the
table back instead of recomputing its whole plan after an executor loss.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a fresh private folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    made = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir() or made


def run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, not yet existing folder for one run of a job."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").json(path)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be listed."""
    return path[5:] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
