"""The operators applied to whole tables: names and types of the columns, and values against direct calls."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from panelcast.llm import merge_dropout, packing, quality_rules, simhash, token_counts, vector_index
from panelcast.llm.pieces import load_pieces
from tests.llm.documents import by_id, frame


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_quality_of_all_documents(spark, small_dir, texts):
    found = quality_rules.document_quality(spark, small_dir)
    measures = [(m, "bigint") for m in quality_rules.MEASURES]
    assert found.dtypes == [("doc_id", "bigint"), *measures, ("base_failed", "boolean"), ("kept", "boolean")]
    rows = by_id(found)
    assert {i: tuple(rows[i][m] for m in quality_rules.MEASURES) for i in rows} == {i: quality_rules.measure(t) for i, t in texts.items()}


def test_all_documents_encoded(spark, small_dir, texts):
    found = merge_dropout.encoded_documents(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("n_ids", "int"), ("ids", "array<int>"), ("restored", "boolean")]
    rows, pieces = by_id(found), load_pieces(None)
    assert set(rows) == set(texts) and all(r.restored and r.n_ids == len(r.ids) for r in rows.values())
    assert all(merge_dropout.decode(np.array(rows[i].ids, int), pieces) == (texts[i] or "") for i in list(texts)[:50] if texts[i])


def test_tokens_of_all_documents(spark, small_dir, texts):
    found = token_counts.document_token_counts(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint")]
    counter = token_counts.Counter(load_pieces(None))
    assert {i: r.n_tokens for i, r in by_id(found).items()} == {i: counter.count(t) for i, t in texts.items()}


def test_token_counts_of_repeated_rows_and_an_empty_table(spark):
    docs = frame(spark, ["one two", None, ""])
    counts = docs.unionByName(docs).select("doc_id", token_counts.count_tokens()("text").alias("n")).collect()
    assert len(counts) == 6 and len(set(counts)) == 3
    assert docs.limit(0).select(token_counts.count_tokens()("text")).count() == 0


def test_packing_plan_of_all_documents(spark, small_dir, texts):
    found = packing.packed_documents(spark, small_dir)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert found.dtypes == [(name, "bigint") for name in names]
    encoder = packing.byte_bpe()
    ids = {i: encoder.ids(t).astype("<u4") for i, t in texts.items()}
    for r in found.collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (zlib.crc32(piece.tobytes()), len(ids[r.doc_id])) == (r.ids_crc32, r.doc_tokens)


def test_groups_of_all_documents(spark, small_dir, texts):
    found = simhash.document_groups(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("fingerprint", "string"), ("component_id", "bigint")]
    rows = by_id(found)
    prints = {i: simhash.fingerprint(t, 4) % 2**64 for i, t in texts.items()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    for i in prints:
        near = [rows[j].component_id for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4]
        assert set(near) == {rows[i].component_id} and rows[i].component_id <= i


def test_neighbours_of_every_twentieth_vector(spark, small_dir):
    found = vector_index.embedding_neighbours(spark, small_dir)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    vectors = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    rows = found.toPandas()
    usable = [i for i, v in vectors.items() if i % 20 == 0 and np.isfinite(v).all() and v.any()]
    assert sorted(rows["query_id"].unique()) == sorted(usable)
    exact = [(vectors[q] * vectors[v]).sum() for q, v in zip(rows["query_id"], rows["vec_id"])]
    np.testing.assert_allclose(rows["score"], exact, rtol=1e-12)
