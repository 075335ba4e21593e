"""CSV exports, with and without labels, give the tables and panels of their Parquet copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.plans.quarterly import quarterly_panel
from panelcast.sources.csv_exports import TURNS, import_csv_exports, read_csv_export
from panelcast.sources.tables import read_table

QUARTERLY = ["areas", "qna_obs", "qna_growth_obs", "kei_obs"]


def test_csv_copies_give_the_same_panel(spark, odd_dir, tmp_path):
    files = {}
    for name in QUARTERLY:
        files[name] = f"{tmp_path}/{name}-csv"
        writer = read_table(spark, odd_dir, name).write.option("header", True).option("escape", '"')
        writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(files[name])
    import_csv_exports(spark, files, f"{tmp_path}/tables")
    for name in QUARTERLY:
        copy, table = read_table(spark, f"{tmp_path}/tables", name), read_table(spark, odd_dir, name)
        assert copy.count() == table.count()
        table = table.replace("", None)  # an empty field is a missing one
        assert copy.exceptAll(table).limit(5).collect() == [], name
    expected = {(r.country_code, r.year_quarter): r.gdp_level_real for r in quarterly_panel(spark, odd_dir).collect()}
    found = quarterly_panel(spark, f"{tmp_path}/tables").collect()
    assert {(r.country_code, r.year_quarter): r.gdp_level_real for r in found} == expected != {}


@pytest.mark.parametrize("note", ["plain", 'two\nlines, ""and"" a\r\nthird\n'])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_a_file_whose_fields_may_hold_line_breaks(spark, tmp_path, note, end):
    # Rows made up for the test; every third has the note.
    notes = [note if i % 3 == 0 else "" for i in range(200)]
    (tmp_path / "in").mkdir()
    for part in range(2):
        rows = [f'{i},"{notes[i]}", M{i} ' for i in range(part * 100, part * 100 + 100)]
        (tmp_path / "in" / f"{part}.csv").write_bytes(end.join(["REF_AREA,OBS_VALUE,MEASURE", *rows, ""]).encode())
    sizes = {
        "spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        table = read_csv_export(spark, str(tmp_path / "in"), "annual_obs", multi_line=True)
        found = {int(r.REF_AREA): (r.OBS_VALUE, r.MEASURE) for r in table.collect()}
        assert table.count() == 200
        assert max(r.n for r in table.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()) < 100
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: (notes[i].replace('""', '"') or None, f" M{i} ") for i in range(200)}


def test_quotes_are_counted_in_any_encoding(spark, tmp_path):
    # Lines made up for the test. In UTF-8 the Latin-1 byte of "é" would start a longer character and hide the quote after it.
    lines = ['"é","a ""b"""'.encode("latin-1"), '"é"'.encode("latin-1"), '"é"'.encode(), '"é ""'.encode(), b'b"', b"", b"c"]
    (tmp_path / "lines.csv").write_bytes(b"\n".join(lines))
    rows = spark.read.text(str(tmp_path / "lines.csv")).selectExpr(f"{TURNS} AS turns").collect()
    assert [r.turns for r in rows] == [0, 0, 0, 1, 1, 0, 0]


def test_labelled_and_code_only_headers(spark, tmp_path):
    # Rows made up for the test.
    labelled = tmp_path / "labelled.csv"
    labelled.write_text(
        "STRUCTURE,REF_AREA,Reference area,MEASURE,Measure,TIME_PERIOD,OBS_VALUE,Note\n"
        'D,AAA,"Aland, ""old""",M1,Output,2001, 1.5 ,"a, b"\n'
        "D,BBB,,M1,Output,2002,,\n"
    )
    first, second = read_csv_export(spark, str(labelled), "annual_obs").orderBy("REF_AREA").collect()
    assert first.asDict() == {
        "REF_AREA": "AAA", "REF_AREA_LABEL": 'Aland, "old"', "MEASURE": "M1", "MEASURE_LABEL": "Output",
        "TIME_PERIOD": "2001", "OBS_VALUE": " 1.5 ", "LAST_UPDATE": None,
    }
    assert (second.REF_AREA_LABEL, second.OBS_VALUE) == (None, None)
    codes = tmp_path / "codes.csv"
    codes.write_text("time_period,ref_area,measure,obs_value,last_update\n2001,AAA,M1,2,2020-01-02T03:04:05\n2002,AAA,M1,3,soon\n")
    rows = read_csv_export(spark, str(codes), "annual_obs").orderBy("TIME_PERIOD").collect()
    assert [(r.REF_AREA_LABEL, r.MEASURE_LABEL, r.OBS_VALUE) for r in rows] == [("AAA", "M1", "2"), ("AAA", "M1", "3")]
    assert str(rows[0].LAST_UPDATE) == "2020-01-02 03:04:05" and rows[1].LAST_UPDATE is None
    (tmp_path / "empty.csv").write_text("")
    assert read_csv_export(spark, str(tmp_path / "empty.csv"), "annual_obs").count() == 0
