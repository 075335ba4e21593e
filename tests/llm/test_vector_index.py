"""Neighbours against all inner products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.llm.vector_index import fit_lists, measured_reach, nearest_lists, nearest_neighbours
from panelcast.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, list int, block int, vector string"


def exact(ids: np.ndarray, vectors: np.ndarray, query: int, count: int) -> list[tuple[float, int]]:
    scores = (vectors * vectors[list(ids).index(query)]).sum(axis=1)
    return sorted(((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != query))[:count]


def test_recall_and_scores(spark, sf_dir):
    real = read_table(spark, sf_dir, "embeddings").select("embedding").limit(500).collect()
    r = np.random.default_rng(3)
    base = np.array([x.embedding for x in real])
    vectors = np.concatenate([base, *(base * r.uniform(0.5, 2, (len(base), 1)) + r.normal(0, 0.3 * base.std(), base.shape) for _ in range(9))])
    vectors = vectors.astype(np.float32).astype(float)
    ids = np.arange(len(vectors))
    table = spark.createDataFrame([(int(i), v.tolist(), 1, 2, "x") for i, v in zip(ids, vectors)], SCHEMA)
    for block in (4096, 60):  # the second size cuts most lists into several blocks
        found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), list_size=100, block=block).toPandas()
        assert (found.groupby("query_id").size() == 20).all() and found["query_id"].nunique() == len(vectors) // 20
        hits = 0
        for query, rows in found.sort_values("rank").groupby("query_id"):
            assert rows["rank"].tolist() == list(range(1, 21))
            order = list(zip((-rows["score"]).tolist(), rows["vec_id"].tolist()))
            assert order == sorted(order)
            best = exact(ids, vectors, query, 20)
            hits += len({i for _, i in best} & set(rows["vec_id"]))
            np.testing.assert_allclose(rows["score"], (vectors[rows["vec_id"]] * vectors[query]).sum(axis=1), rtol=1e-12)
        assert hits / len(found) >= 0.9


def test_recall_with_many_more_lists_than_are_read(spark):
    """Vectors without any clusters in 1024 lists."""
    vectors = np.random.default_rng(5).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}))
    found = nearest_neighbours(table, table.filter("vec_id % 100 = 0"), list_size=20).toPandas()
    assert found["query_id"].nunique() == 200
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(rows["vec_id"]))
    assert hits / (200 * 20) >= 0.9


def test_lists_of_two_levels_read_few_clustered_vectors(spark):
    r = np.random.default_rng(8)
    vectors = r.normal(size=(600, 32))[r.integers(600, size=30_000)] + r.normal(scale=0.4, size=(30_000, 32))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(vectors)), "vector": vectors.tolist()})).cache()
    lists = fit_lists(table, 15, 32_768)
    assert 1024 < len(lists.centroids) <= 4096
    filed = table.withColumn("list", F.explode(nearest_lists(lists, 4, 1.05, True)("vector"))).cache()
    queries = table.filter("vec_id % 20 = 0")
    width, ratio = measured_reach(lists, filed, table, queries, 10, 0.95, 100)
    read = queries.select(F.size(nearest_lists(lists, width, ratio, False)("vector")).alias("n")).agg(F.avg("n")).first()[0]
    assert read < len(lists.centroids) / 20
    found = nearest_neighbours(table.withColumnRenamed("vector", "embedding"), queries.withColumnRenamed("vector", "embedding"), 10, 15)
    hits = 0
    for query, rows in found.toPandas().groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(rows["vec_id"]))
    assert hits / (1500 * 10) >= 0.9


def test_very_small_vectors_and_repeated_ids(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 8)) * 1e-7
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (5, [0.0, 1e-12] * 4)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0")).toPandas()
    for query, rows in found.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        assert rows["vec_id"].tolist() == np.argsort(-scores, kind="stable")[:20].tolist()


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (5, [2.0, 1.0]), (3, [2.0, 7.0]), (4, [2.0, -7.0]), (20, [-1.0, 0.0]), (7, [0.0, 0.0]),
        (8, None), (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [None, 1.0]), (40, None), (60, [0.0, 0.0]),
    ]
    table = spark.createDataFrame([(i, v, 1, 1, None) for i, v in rows], SCHEMA)
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), count=3)
    ranked = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert ranked == {
        (0, 1): (3, 2.0), (0, 2): (4, 2.0), (0, 3): (5, 2.0), (20, 1): (0, -1.0), (20, 2): (3, -2.0), (20, 3): (4, -2.0),
    }


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(0, None, 1, 1, None)], SCHEMA)
    assert nearest_neighbours(table, table).count() == 0
    assert nearest_neighbours(table.filter(F.lit(False)), table).count() == 0


def test_one_vector_in_great_number(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0], 1, 1, None) for i in range(3000)], SCHEMA)
    found = nearest_neighbours(table, table.filter("vec_id = 20"), count=4, block=100)
    assert sorted((r["rank"], r.vec_id) for r in found.collect()) == [(1, 0), (2, 1), (3, 2), (4, 3)]
