"""The whole pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from panelcast.sources.tables import read_table


def test_stages_drop_what_they_should(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = docs.count()
        assert 0.5 * before < after <= before, name
        before = after


def test_run(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).toPandas()
    assert (pieces.groupby("sequence_id")["length"].sum() == 2048)[:-1].all()
    assert pieces["doc_id"].nunique() > 100


def test_run_on_odd_and_empty_tables(spark, odd_dir, tmp_path):
    docs = read_table(spark, odd_dir, "documents")
    odd = docs.unionByName(docs.limit(50)).withColumn("doc", docs["doc_id"])  # repeated rows, and a name used inside
    for name, table in (("odd", odd), ("empty", odd.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/odd").toPandas()
    assert pieces.groupby("doc_id")["length"].sum().equals(pieces.groupby("doc_id")["doc_tokens"].first())
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
