"""The current-values stream: same result as a batch statement for any arrival order, and a
restart over the same checkpoint neither loses nor double counts rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelcast.sources.tables import QNA_CELL, SCHEMAS, read_table
from panelcast.streaming.latest_cells import (
    CurrentValuesTable,
    batch_state,
    current_values,
    latest_cell_stream,
    start_latest_cells,
)
from panelcast.streaming.latest_cells_sql import LATEST_CELLS_SQL
from tests.helpers import assert_same, sql_frame


def _split_source(spark, base, parts, seed):
    """Copy the export into ``parts`` files in shuffled order (rows reach the stream out of order)."""
    src = tempfile.mkdtemp(prefix="run-src-", dir="/tmp")
    obs = read_table(spark, base, "qna_obs").orderBy(F.rand(seed))
    obs.withColumn("_part", (F.rand(seed + 1) * parts).cast("int")).repartition(parts, "_part").drop(
        "_part"
    ).write.parquet(os.path.join(src, "batch"))
    return os.path.join(src, "batch")


def test_stream_equals_batch_statement_for_any_order(spark, odd_dir):
    expected = sql_frame(odd_dir, LATEST_CELLS_SQL)
    src = _split_source(spark, odd_dir, 5, seed=7)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q, table = start_latest_cells(spark, src, f"{root}/t", f"{root}/c", files_per_batch=1)
    q.awaitTermination()
    assert max(table.last_batches().values()) >= 4
    assert_same(current_values(table.state()), expected, QNA_CELL)


def test_restart_does_not_double_count(spark, odd_dir):
    expected = sql_frame(odd_dir, LATEST_CELLS_SQL)
    src = _split_source(spark, odd_dir, 4, seed=11)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    # First run sees only two files; a second run over the same checkpoint sees them all.
    first = tempfile.mkdtemp(prefix="run-src1-", dir="/tmp")
    for f in files[:2]:
        os.symlink(os.path.join(src, f), os.path.join(first, f))
    q, _ = start_latest_cells(spark, first, f"{root}/t", f"{root}/c", files_per_batch=1)
    q.awaitTermination()
    for f in files[2:]:
        os.symlink(os.path.join(src, f), os.path.join(first, f))
    q, table = start_latest_cells(spark, first, f"{root}/t", f"{root}/c", files_per_batch=1)
    q.awaitTermination()
    # Replaying the same batch id is a no-op.
    ((stream, last_id),) = table.last_batches().items()
    table.upsert(read_table(spark, odd_dir, "qna_obs"), last_id, stream)
    assert_same(current_values(table.state()), expected, QNA_CELL)


def test_file_and_folder_give_the_same_cells(spark, odd_dir):
    expected = sql_frame(odd_dir, LATEST_CELLS_SQL)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, odd_dir, "qna_obs").repartition(3).write.parquet(f"{folder}/qna_obs.parquet")
    assert len(expected) > 0
    assert_same(latest_cell_stream(spark, odd_dir), expected, QNA_CELL)
    assert_same(latest_cell_stream(spark, folder), expected, QNA_CELL)


def test_second_source_with_its_own_checkpoint_adds_its_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    obs = read_table(spark, odd_dir, "qna_obs")
    early = F.coalesce(F.col("TIME_PERIOD") < "2005", F.lit(True))
    for name, rows in (("a", obs.filter(early)), ("b", obs.filter(~early))):
        rows.write.parquet(f"{root}/{name}")
        query, table = start_latest_cells(spark, f"{root}/{name}", f"{root}/t", f"{root}/c-{name}")
        query.awaitTermination()
    assert len(table.last_batches()) == 2
    assert_same(current_values(table.state()), sql_frame(odd_dir, LATEST_CELLS_SQL), QNA_CELL)


def test_batch_writes_only_changed_cells_and_compaction_keeps_the_result(spark, odd_dir):
    table = CurrentValuesTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    obs = read_table(spark, odd_dir, "qna_obs")
    table.upsert(obs, 0, "s")
    cells = table.changes().count()
    # Made-up revisions of one cell in each of three years.
    revised = current_values(table.state()).filter("TIME_PERIOD LIKE '%-Q1'").dropDuplicates(["TIME_PERIOD"]).limit(3)
    revised = revised.select(*QNA_CELL, F.lit("7").alias("OBS_VALUE"), F.lit("2099-01-01").cast("timestamp").alias("LAST_UPDATE"))
    revised = spark.createDataFrame(revised.collect(), revised.schema)
    table.upsert(revised, 1, "s")
    assert table.changes().count() == cells + 3
    before = {tuple(r) for r in current_values(table.state()).collect()}
    assert sum(r[len(QNA_CELL)] == 7.0 and r[len(QNA_CELL) + 1].year == 2099 for r in before) == 3
    table.compact()
    assert {tuple(r) for r in current_values(table.changes()).collect()} == before
    table.upsert(revised, 1, "s")
    assert {tuple(r) for r in current_values(table.state()).collect()} == before


def test_a_single_set_of_states_is_read_as_it_is(spark, odd_dir):
    def merges():
        return "Aggregate" in table.state()._jdf.queryExecution().optimizedPlan().toString()

    table = CurrentValuesTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    obs = read_table(spark, odd_dir, "qna_obs")
    assert table.state().count() == 0
    table.upsert(obs, 0, "s")
    assert not merges()
    assert_same(current_values(table.state()), sql_frame(odd_dir, LATEST_CELLS_SQL), QNA_CELL)
    table.upsert(obs.limit(5), 1, "s")
    assert merges()
    table.compact()
    assert not merges()


def test_cells_that_come_once_in_a_batch_are_not_grouped(spark):
    # Made-up rows. A missing code leaves a hash as it was, so the first two cells share theirs.
    def row(sector, price_base, value, day):
        updated = dt.datetime(2001, 2, day) if day else None
        return ("XAA", "2000-Q4", "Q", "B1GQ", None, sector, price_base, "Y", "XDC", 6, value, None, updated)

    rows = [
        row("L", None, "1", 1), row(None, "L", "2", 1),
        row("S1", "V", "-0", 3), row("S2", "V", "..", 3), row("S3", "V", "4", None),
        row("S1", "L", "3", 2), row("S1", "L", "5", 2), row("S1", "L", "7", 1), row("S1", "L", None, 4),
    ]
    states = batch_state(spark.createDataFrame(rows, SCHEMAS["qna_obs"]))
    found = {(r.SECTOR, r.PRICE_BASE): (r._lu and r._lu.day, str(r._sum), r._cnt, r._n) for r in states.collect()}
    assert found == {
        ("L", None): (1, "1.0", 1, 1), (None, "L"): (1, "2.0", 1, 1),
        ("S1", "V"): (3, "0.0", 1, 1), ("S2", "V"): (None, "None", 0, 1), ("S3", "V"): (None, "None", 0, 1),
        ("S1", "L"): (2, "8.0", 2, 4),
    }
    assert "Join LeftAnti" in states._jdf.queryExecution().optimizedPlan().toString()
