"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Vectors are filed in lists around centroids. A vector near a boundary is filed in several lists, so that few
lists have to be read for a query. A small in-memory graph of the centroids finds the lists near a vector,
and only lists about as close as the closest one are searched. How close is measured: sample queries are compared
with all vectors, and the limit is set where they find the wanted share of their true neighbours. Clustered
vectors so need few lists, and vectors without any structure many. Long lists are read in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from pyspark.sql.window import Window

from panelcast.llm.lineage import cut_lineage
from panelcast.sources.tables import read_table

LINKS = 24
BATCH = 256
# Centroids whose neighbours are looked at in one step of the graph search.
EXPANDED = 8
# Sampled vectors for each list, and lists made from one sample before it is split over tasks.
PER_LIST = 16
FIRST_LISTS = 1024


class Lists(NamedTuple):
    """Centroids of the lists with their graph, and the largest vector length of the collection."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float

    def unit(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors with one more dimension that makes them all equally long.

        The largest inner product with a query is then also the smallest distance to it.
        """
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])

    def near(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` closest centroids to each point that the graph search meets: numbers and distances."""
        width = min(width, len(self.centroids))
        numbers, distances = np.zeros((len(points), width), np.int32), np.zeros((len(points), width))
        for at in range(0, len(points), BATCH):
            part = slice(at, at + BATCH)
            numbers[part], distances[part] = self._search(points[part], width)
        return numbers, distances

    def _search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))[:, None]
        beam = np.repeat(np.linspace(0, len(self.centroids) - 1, width).astype(np.int32)[None], len(points), axis=0)
        far = self._distances(points, beam)
        seen = np.zeros((len(points), len(self.centroids)), bool)
        seen[rows, beam] = True
        claims = np.zeros(seen.shape, np.int16)
        done = np.zeros_like(beam, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            beam, far, done = (np.take_along_axis(x, order, 1) for x in (beam, far, done))
            if done.all():
                return beam, far
            step = np.argsort(done, axis=1, kind="stable")[:, :EXPANDED]  # the closest centroids not yet expanded
            done[rows, step] = True
            around = self.links[beam[rows, step]].reshape(len(points), -1)
            place = np.arange(around.shape[1], dtype=np.int16)
            claims[rows, around] = place  # of equal neighbours only one keeps its claim
            new = ~seen[rows, around] & (claims[rows, around] == place)
            seen[rows, around] = True
            reach = np.where(new, self._distances(points, around), np.inf)
            beam, far, done = (np.concatenate(x, 1) for x in ((beam, around), (far, reach), (done, ~new)))

    def _distances(self, points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[:, None] - self.centroids[numbers], axis=2)


def balanced_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of equally large groups, made by halving along the direction in which a group spreads most."""
    groups = [points]
    while len(groups) < lists:
        halves = []
        for group in groups:
            centred = group - group.mean(axis=0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = np.argsort(centred @ direction, kind="stable")
            halves += [half for half in np.array_split(group[order], 2) if len(half)]
        if len(halves) == len(groups):
            break
        groups = halves
    return np.array([group.mean(axis=0) for group in groups])


def linked(centroids: np.ndarray) -> np.ndarray:
    """For each centroid the numbers of its closest ones, itself included, and of the next in a ring through all."""
    links = np.zeros((len(centroids), min(LINKS, len(centroids))), np.int32)
    squares = (centroids**2).sum(axis=1)
    for at in range(0, len(centroids), BATCH):
        apart = squares - 2 * centroids[at : at + BATCH] @ centroids.T
        links[at : at + BATCH] = np.argpartition(apart, links.shape[1] - 1, axis=1)[:, : links.shape[1]]
    links[:, -1] = (np.arange(len(centroids)) + 1) % len(centroids)
    return links


def fit_lists(vectors: DataFrame, list_size: int, most_lists: int) -> Lists | None:
    """Centroids for lists of about ``list_size`` vectors, at most about ``most_lists``; None for an empty table.

    Up to 1024 lists come from one sample of 16 vectors for each. If more are wanted, a sample of 16 vectors for each
    of them is divided among the first lists, and Spark's tasks split every share further.
    """
    size, longest = vectors.agg(F.count(F.lit(1)), F.max(F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)"))).first()
    if not size:
        return None
    wanted = max(1, min(size // list_size, most_lists))
    first = min(wanted, FIRST_LISTS)
    mixed = F.xxhash64("vec_id", "vector")
    picked = vectors.select("vector").orderBy(mixed).limit(PER_LIST * max(first, 64)).collect()
    lists = Lists(np.zeros((0, 0)), np.zeros((0, 0), np.int32), float(np.sqrt(longest)))
    centroids = balanced_centroids(lists.unit(np.array([r[0] for r in picked])), first)
    lists = lists._replace(centroids=centroids, links=linked(centroids))
    if wanted <= first:
        return lists

    def split(members: pd.DataFrame) -> pd.DataFrame:
        points = lists.unit(np.stack(members["vector"].to_numpy()))
        return pd.DataFrame({"centroid": balanced_centroids(points, max(1, round(len(points) / PER_LIST))).tolist()})

    share = vectors.filter(F.pmod(mixed, F.lit(size)) < PER_LIST * wanted)
    nearest = F.element_at(nearest_lists(lists, 1, 1.0, True)("vector"), 1)
    parts = share.select("vector", nearest.alias("list")).groupBy("list").applyInPandas(split, "centroid array<double>")
    centroids = np.array(sorted(r[0] for r in parts.collect()))
    return lists._replace(centroids=centroids, links=linked(centroids))


def directions(queries: np.ndarray) -> np.ndarray:
    """Queries among the stored vectors of ``Lists.unit``."""
    return np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])


def relative(distances: np.ndarray) -> np.ndarray:
    """Distances to centroids, closest first, as multiples of the closest."""
    return (distances + 1e-9) / (distances[:, :1] + 1e-9)


def nearest_lists(lists: Lists, width: int, ratio: float, stored: bool):
    """Column function: lists of a vector, up to ``width``, not farther than ``ratio`` times the closest."""

    @F.pandas_udf(ArrayType(IntegerType()))
    def find(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_numpy()).astype(float)
        points = lists.unit(points) if stored else directions(points)
        numbers, distances = lists.near(points, width)
        return pd.Series([n[r <= ratio] for n, r in zip(numbers, relative(distances))])

    return find


def best_in_block(count: int):
    """For each query of a group, its best ``count`` stored vectors in the group."""

    def search(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = np.stack(queries["vector"].to_numpy()), np.stack(stored["vector"].to_numpy())
        ids, own = stored["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        scores = np.where(own[:, None] == ids[None], -np.inf, q @ v.T)
        # The matrix product may round equal vectors apart, so whatever comes that close to the last place is scored anew.
        last = np.partition(scores, -count, axis=1)[:, -count] if count < len(ids) else np.full(len(own), -np.inf)
        blur = 1e-13 * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max()
        row, pick = np.nonzero((scores >= (last - blur)[:, None]) & (scores > -np.inf))
        exact = (q[row] * v[pick]).sum(axis=1)
        order = np.lexsort((ids[pick], -exact, row))
        row, pick, exact = row[order], pick[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < count
        return pd.DataFrame({"query_id": own[row], "vec_id": ids[pick], "score": exact})[best]

    return search


def best_of_table(queries: pd.DataFrame, stored: DataFrame, count: int) -> DataFrame:
    """The true ``count`` best stored vectors of a few queries, from all inner products."""

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            best = pd.concat([best, best_in_block(count)(queries, batch)])
            best = best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(count)
        if best is not None:
            yield best

    found = stored.mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def measured_reach(
    lists: Lists, filed: DataFrame, stored: DataFrame, asked: DataFrame, count: int, recall: float, trials: int
) -> tuple[int, float]:
    """How many lists to look up for a query, and up to which multiple of the closest distance to read them.

    ``trials`` queries are compared with all stored vectors. The two limits are the smallest tried that lead them to
    the share ``recall`` of their true neighbours.
    """
    sample = asked.orderBy(F.xxhash64("vec_id", "vector")).limit(trials).toPandas().drop_duplicates("vec_id")
    if sample.empty:
        return 1, 1.0
    best = best_of_table(sample, stored, count).select("query_id", "vec_id")
    places = filed.select("vec_id", "list").join(F.broadcast(best), "vec_id").toPandas()
    if places.empty:
        return 1, 1.0
    points = directions(np.stack(sample["vector"].to_numpy()))
    row = pd.Series(np.arange(len(sample)), sample["vec_id"])[places["query_id"]].to_numpy()
    width = 64
    while True:
        numbers, distances = lists.near(points, width)
        reached = np.full((len(points), len(lists.centroids)), np.inf)
        np.put_along_axis(reached, numbers, relative(distances), 1)
        needed = places.assign(ratio=reached[row, places["list"]]).groupby(["query_id", "vec_id"])["ratio"].min()
        ratio = float(np.quantile(needed, recall, method="higher"))
        if np.isfinite(ratio):
            return width, ratio
        if width >= len(lists.centroids):
            return width, float("inf")
        width *= 2


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    list_size: int = 200,
    most_lists: int = 32_768,
    copies: int = 4,
    copy_ratio: float = 1.05,
    recall: float = 0.95,
    trials: int = 256,
    block: int = 4096,
) -> DataFrame:
    """The ``count`` nearest stored vectors of each query: query_id, rank (from 1), vec_id and score.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored. Nearness is the inner product
    in double precision; ties go to the smaller vec_id, and a query's own vec_id is no candidate. Vectors that
    are NULL, zero, or hold a NULL or non-finite component take no part; of vectors that share a vec_id the nearest
    counts. A stored vector is filed in up to ``copies`` lists within ``copy_ratio`` of its closest. A query reads as
    many lists as it takes to find the share ``recall`` of the true neighbours, measured on ``trials`` queries. Lists
    and their queries meet in groups of at most about ``block`` rows of either side. The centroids of up to
    ``most_lists`` lists are held in the memory of each task; in larger tables the lists grow longer.
    """
    stored, asked = (cut_lineage(_usable(table)) for table in (vectors, queries))
    lists = fit_lists(stored, list_size, most_lists)
    if lists is None:
        return stored.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    filed = cut_lineage(stored.withColumn("list", F.explode(nearest_lists(lists, copies, copy_ratio, True)("vector"))))
    width, ratio = measured_reach(lists, filed, stored, asked, count, recall, trials)
    probes = cut_lineage(asked.withColumn("list", F.explode(nearest_lists(lists, width, ratio, False)("vector"))))
    blocks, rounds = (
        table.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
        for table, name in ((filed, "blocks"), (probes, "rounds"))
    )
    sizes = F.broadcast(blocks.join(rounds, "list"))  # a row for each list
    own_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    own_round = F.pmod(F.xxhash64("vec_id"), F.col("rounds")).cast("int")
    shelves = filed.join(sizes, "list").select(
        "list", own_block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), "vec_id", "vector"
    )
    readers = probes.join(sizes, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), own_round.alias("round"), "vec_id", "vector"
    )
    keys = ["list", "block", "round"]
    found = (
        readers.groupBy(*keys)
        .cogroup(shelves.groupBy(*keys))
        .applyInPandas(best_in_block(count), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(table: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of the table ``embeddings`` among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
