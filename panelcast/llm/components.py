"""Connected components of a link table, without ever holding a component or its links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.lineage import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: its larger ones, or its smaller ones."""
    around = _both_ways(links)
    if not only_larger:
        around = around.filter("b < a")
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.hint("merge").join(smallest, "a")  # both grow with the links, so neither is broadcast
    if only_larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = smallest.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").unionByName(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of every linked node's component, as ``node`` and ``root``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links don't matter. Each
    round moves links towards the smallest node nearby, which leaves stars after about log n rounds. The
    smallest node itself isn't listed as a node.
    """
    links = cut_lineage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = cut_lineage(_to_smallest(_to_smallest(links, only_larger=True), only_larger=False))
