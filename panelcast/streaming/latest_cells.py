"""Current values of the quarterly export as rows keep arriving: a Structured Streaming upsert.

Files of the export are read as a stream. Each micro-batch is reduced to one partial state per
cell — latest release time among rows with a value, sum and count of values at that time, rows
seen — and appended to the current-values table. Readers merge a cell's states. The merge is
commutative and associative, so any arrival order and any batching give the same table; a late
row with an older release never replaces a newer value.

Exactly once across restarts: the stream's checkpoint replays an unfinished batch with the same
id and the same files, and a batch whose stream and id are in the table's log is skipped. No
folder is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from panelcast.functions.periods import is_quarter
from panelcast.functions.values import parse_obs_value
from panelcast.sources import sinks
from panelcast.sources.tables import QNA_CELL, SCHEMAS, table_path

STATE_COLUMNS = ["_lu", "_sum", "_cnt", "_n"]
VERSION_SCHEMA = "generation int, stream string, batch_id bigint, path string"
STATE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in QNA_CELL]
    + [
        StructField("_lu", TimestampType()),
        StructField("_sum", DoubleType()),
        StructField("_cnt", LongType()),
        StructField("_n", LongType()),
    ]
)


def batch_state(rows: DataFrame) -> DataFrame:
    """Per-cell partial state of a batch of export rows with a well-formed period.

    Most cells come once in a batch, and their row is their state. Counting hashes of cells finds the others in little
    memory. These go through hash aggregates per (cell, release) and then per cell, which reduce repeated copies map-side.
    """
    v = rows.filter(is_quarter("TIME_PERIOD")).select(
        *QNA_CELL, parse_obs_value("OBS_VALUE").alias("_v"), "LAST_UPDATE", F.xxhash64(*QNA_CELL).alias("_hash")
    )
    # A hash join on the short list of repeats spares sorting the whole batch.
    repeated = v.groupBy("_hash").count().filter(F.col("count") > 1).hint("shuffle_hash")
    valued = F.col("_v").isNotNull() & F.col("LAST_UPDATE").isNotNull()
    single = v.join(repeated, "_hash", "left_anti").select(
        *QNA_CELL,
        F.when(valued, F.col("LAST_UPDATE")).alias("_lu"),
        F.when(valued, F.lit(0.0) + F.col("_v")).alias("_sum"),  # as in a sum, -0 becomes 0
        valued.cast("bigint").alias("_cnt"),
        F.lit(1).cast("bigint").alias("_n"),
    )
    per_release = v.join(repeated, "_hash", "left_semi").groupBy(*QNA_CELL, "LAST_UPDATE").agg(
        F.sum("_v").alias("_s"), F.count("_v").alias("_c"), F.count(F.lit(1)).alias("_rows")
    )
    valued_lu = F.when(F.col("_c") > 0, F.col("LAST_UPDATE"))
    several = per_release.groupBy(*QNA_CELL).agg(
        F.max(valued_lu).alias("_lu"),
        F.max_by("_s", valued_lu).alias("_sum"),
        F.coalesce(F.max_by("_c", valued_lu), F.lit(0)).cast("bigint").alias("_cnt"),
        F.sum("_rows").cast("bigint").alias("_n"),
    )
    return single.unionByName(several)


def merged_states(states: DataFrame, parts: int) -> DataFrame:
    """One state per cell from ``parts`` sets of states, in any order. Each set has one state per cell at most."""
    if parts < 2:
        return states
    per_release = states.groupBy(*QNA_CELL, "_lu").agg(*[F.sum(c).alias(c) for c in STATE_COLUMNS[1:]])
    return per_release.groupBy(*QNA_CELL).agg(
        F.max("_lu").alias("_lu"),
        F.max_by("_sum", "_lu").alias("_sum"),
        F.coalesce(F.max_by("_cnt", "_lu"), F.lit(0)).alias("_cnt"),
        F.sum("_n").alias("_n"),
    )


def current_values(state: DataFrame) -> DataFrame:
    """Public view of a state table: cells with a value, their latest value, time and row count."""
    return state.filter(F.col("_cnt") > 0).select(
        *QNA_CELL,
        (F.col("_sum") / F.col("_cnt")).alias("value"),
        F.col("_lu").alias("last_update"),
        F.col("_n").alias("n_rows"),
    )


class CurrentValuesTable:
    """The current-values state as appended changes: every batch writes the cells it changed, and no others.

    A batch's changes go to a new folder; one row of (generation, stream, batch_id, path) in the log makes
    them visible. ``compact`` starts a new generation with a single folder, so that readers open few files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/versions"

    def _entries(self) -> list:
        """Log rows of the latest generation: one for each batch since the last compaction."""
        try:
            log = self.spark.read.schema(VERSION_SCHEMA).parquet(self.log)
        except AnalysisException as exc:  # the log does not exist before the first batch
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        latest = log.agg(F.max("generation")).first()[0]
        return log.filter(F.col("generation") == latest).collect() if latest is not None else []

    def _write(self, state: DataFrame, generation: int, batches: dict[str, int]) -> None:
        path = f"{self.root}/changes/{uuid.uuid4().hex}"
        state.select(*STATE_SCHEMA.fieldNames()).write.parquet(path)
        rows = [(generation, stream, batch_id, path) for stream, batch_id in batches.items()]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)

    def last_batches(self) -> dict[str, int]:
        """The last batch taken in from each stream."""
        last: dict[str, int] = {}
        for entry in self._entries():
            last[entry["stream"]] = max(entry["batch_id"], last.get(entry["stream"], -1))
        return last

    def _folders(self) -> list[str]:
        """The folders that hold the appended states, each with one state per cell at most."""
        return sorted({entry["path"] for entry in self._entries()})

    def _states(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*folders)

    def changes(self) -> DataFrame:
        """All appended states; a cell may have several."""
        return self._states(self._folders())

    def state(self) -> DataFrame:
        folders = self._folders()
        return merged_states(self._states(folders), len(folders))

    def upsert(self, batch: DataFrame, batch_id: int, stream: str) -> None:
        """Take in one batch of a stream; a batch that was taken in before changes nothing."""
        entries = self._entries()
        if any(entry["stream"] == stream and entry["batch_id"] >= batch_id for entry in entries):
            return
        generation = entries[0]["generation"] if entries else 0
        self._write(batch_state(batch), generation, {stream: batch_id})

    def compact(self) -> None:
        """Rewrite the table with one state per cell. No stream may write to it meanwhile."""
        entries = self._entries()
        if entries:
            self._write(self.state(), entries[0]["generation"] + 1, self.last_batches())


def start_latest_cells(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, CurrentValuesTable]:
    """Start the stream from ``source``, one Parquet file or a folder of them, into the table at ``table_root``.

    Several streams, each with a checkpoint of its own, may feed one table one after another.
    """
    reader = spark.readStream.schema(SCHEMAS["qna_obs"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a folder; a pattern, even one that fits a single name, may match a file too.
    source = source.rstrip("/")
    rows = reader.parquet(f"{source[:-1]}[{source[-1]}]")
    table = CurrentValuesTable(spark, table_root)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.upsert(batch, batch_id, stream)

    writer = rows.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), table


def latest_cell_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the export in ``base_dir`` until caught up; return the current values."""
    root = sinks.run_dir(spark, "latest-cells")
    query, table = start_latest_cells(
        spark, table_path(base_dir, "qna_obs"), f"{root}/table", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return current_values(table.state())


# What the current-values table holds once every row has arrived (DuckDB dialect).
