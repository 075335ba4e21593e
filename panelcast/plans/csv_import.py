"""From the statistics office's CSV exports to the written quarterly panel, in one run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from panelcast.plans.quarterly_jobs import build_quarterly
from panelcast.sources import sinks
from panelcast.sources.csv_exports import import_csv_exports
from panelcast.sources.tables import read_table, table_path


def build_from_csv(spark: SparkSession, files: Mapping[str, str], base_dir: str, out: str, multi_line: bool = True) -> dict[str, str]:
    """Import CSV exports and build the quarterly panel with its reports from them, all under the new folder ``out``.

    ``files`` gives the CSV file or folder of qna_obs, qna_growth_obs, kei_obs and cli_obs; the areas come from
    ``base_dir``. Returns the paths written, by name. Fields may hold line breaks unless ``multi_line`` is off, which
    saves a pass over the files.
    """
    tables = f"{out}/tables"
    paths = import_csv_exports(spark, files, tables, multi_line)
    paths["areas"] = sinks.write_parquet(read_table(spark, base_dir, "areas"), table_path(tables, "areas"))
    return paths | build_quarterly(spark, tables, out)
