"""CSV exports as a statistics office sends them, brought into the layout that every job reads.

Columns are found by their names in the header line, in any order and letter case. Exports with labels have a
text column beside each code column (``REF_AREA`` and ``Reference area``); exports without them lack it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.sources import sinks
from panelcast.sources.tables import SCHEMAS, table_path

# Header of a label column -> column of the declared schema.
LABEL_HEADERS = {"Reference area": "REF_AREA_LABEL", "Measure": "MEASURE_LABEL"}


# 1 for a line that opens or closes a field across lines, 0 for others: quotes come in pairs otherwise.
# Quotes are counted in bytes, which spares decoding each line and also holds for texts that are not UTF-8.
TURNS = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""


def joined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files below their header lines, as text; those with line breaks are put together again.

    Large files are read by many tasks. A line is within a field if an odd number of lines before it in its file turn,
    which is counted in each part of a file and then summed over the parts before it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.expr(TURNS).alias("turns"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("line"),
    )
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("turns").alias("turned"))
    parts = parts.select("file", "part", F.coalesce(F.sum("turned").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("file", "part").orderBy("line")
    numbered = lines.join(parts, ["file", "part"]).select(
        "*",
        (F.col("before") + F.sum("turns").over(so_far.rowsBetween(Window.unboundedPreceding, 0))).alias("turn"),
        ((F.col("part") == 0) & (F.row_number().over(so_far) == 1)).alias("header"),
    )
    alone = (F.col("turns") == 0) & (F.col("turn") % 2 == 0)
    record = F.col("turn") - F.when(F.col("turn") % 2 == 0, 1).otherwise(0)  # the closing line belongs to the opening one
    joined = (
        numbered.filter(~alone).groupBy("file", record.alias("record"))
        .agg(F.sort_array(F.collect_list(F.struct("part", "line", "value"))).alias("lines"), F.max("header").alias("header"))
        .select(F.array_join("lines.value", "\n").alias("value"), "header")
    )
    records = numbered.filter(alone).select("value", "header").unionByName(joined).filter("NOT header")
    return records.select(F.regexp_replace("value", "\r$", "").alias("value")).filter("value <> ''")


def read_csv_export(spark: SparkSession, path: str, name: str, multi_line: bool = False) -> DataFrame:
    """One CSV file, or a folder of files with one header, with the declared columns of table ``name``.

    Columns that the file lacks are NULL, but a missing label column repeats its code; other columns are
    left out. Empty fields and numbers or times that can't be read are NULL. Texts in quotes may hold commas
    and doubled quotes; ``multi_line`` also allows line breaks in them. It takes one more pass over the files, which must
    then have every quote in a text doubled, and a shuffle if there are such breaks.
    """
    reader = spark.read.option("escape", '"').option("multiLine", multi_line)
    header = reader.csv(path).first()
    if header is None:
        return spark.createDataFrame([], SCHEMAS[name])
    # Code and label columns can differ in letter case alone, so columns are taken by their places.
    places = [f"c{i}" for i in range(len(header))]
    titles = [(title or "").strip().removeprefix("\ufeff") for title in header]
    found = {LABEL_HEADERS[t]: c for t, c in zip(titles, places) if t in LABEL_HEADERS}
    codes = {t.lower(): c for t, c in reversed(list(zip(titles, places))) if t not in LABEL_HEADERS}
    schema = ", ".join(f"{c} string" for c in places)
    if multi_line and not spark.read.text(path).filter(f"{TURNS} = 1").isEmpty():
        rows = joined_lines(spark, path).select(F.from_csv("value", schema, {"escape": '"'}).alias("r")).select("r.*")
    else:
        rows = reader.option("multiLine", False).option("header", True).schema(schema).csv(path)

    def column(field):
        source = found.get(field.name) or codes.get(field.name.lower())
        if source is None and field.name.endswith("_LABEL"):
            source = codes.get(field.name.removesuffix("_LABEL").lower())
        value = F.lit(None) if source is None else F.col(source)
        return value.try_cast(field.dataType).alias(field.name)

    return rows.select(*map(column, SCHEMAS[name].fields))


def import_csv_exports(
    spark: SparkSession, files: Mapping[str, str], base_dir: str, multi_line: bool = False
) -> dict[str, str]:
    """Write CSV exports as the tables of a folder, from which all jobs read. Returns the paths by table.

    ``files`` gives the path of each table's CSV export. Existing tables are never overwritten.
    """
    return {
        name: sinks.write_parquet(read_csv_export(spark, path, name, multi_line), table_path(base_dir, name))
        for name, path in files.items()
    }
