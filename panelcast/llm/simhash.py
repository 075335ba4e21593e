"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, grouped.

Pairs are found by a generalised pigeonhole rule. The 64 bits are split into parts and every part gets
a threshold of its own; if the thresholds plus one each add up to the allowed distance plus one, two
fingerprints that close must agree within the threshold in at least one part. Bits that tend to be
equal together share a part, so that the other parts tell more apart, and a dynamic programme over
estimated candidate counts picks the thresholds.

Tables that grow with the documents are joined by sorted shuffles (the hint "merge"), so that none of them
is broadcast through the driver.
"""

from __future__ import annotations

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from panelcast.llm.components import connected_components
from panelcast.llm.lineage import cut_lineage
from panelcast.sources.tables import read_table

BITS, SEED = 64, 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words than a shingle is one
    shingle. A bit is set if it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints_of(shingle: int):
    """Column function: the fingerprint of a text column."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return fingerprints


class Part(NamedTuple):
    """Some of the 64 bits, and in how many of them two near fingerprints may differ there."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def flips(self) -> list[int]:
        """Every way to change at most ``threshold`` of the part's bits."""
        return [
            sum(1 << b for b in chosen)
            for changed in range(self.threshold + 1)
            for chosen in combinations(self.bits, changed)
        ]


def group_bits(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into parts of even width, each filled with the bits most correlated with it."""
    if len(sample) > 1:
        columns = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
        columns -= columns.mean(axis=0)
        scale = np.sqrt((columns**2).sum(axis=0)) + 1e-9
        close = np.abs(columns.T @ columns) / np.outer(scale, scale)
    else:
        close = np.zeros((BITS, BITS))
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(sorted(free), key=lambda b: close[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < -(-(len(free) + len(group)) // left):
            group.append(max(sorted(free), key=lambda b: close[b, group].sum()))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def share_within(sample: np.ndarray, bits: tuple[int, ...], threshold: int) -> float:
    """Estimated share of pairs that differ in at most ``threshold`` of the bits."""
    even = sum(comb(len(bits), d) for d in range(threshold + 1)) / 2.0 ** len(bits)
    if len(sample) < 2:
        return even
    part = sample & np.uint64(sum(1 << b for b in bits))
    near = sum(int((np.bitwise_count(part[i] ^ part[i + 1 :]) <= threshold).sum()) for i in range(len(part) - 1))
    return max(even, near / comb(len(part), 2))


def plan_parts(sample: np.ndarray, size: int, distance: int) -> list[Part]:
    """Parts and thresholds with the lowest estimated work for ``size`` fingerprints.

    Work is the signatures looked up plus the candidate pairs they bring. For each number of parts a
    dynamic programme spreads ``distance + 1`` over the parts; one that gets nothing is not used.
    """
    best: tuple[float, list[Part]] | None = None
    for count in range(2, distance + 2):
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in group_bits(sample, count):
            longer = dict(plans)
            for threshold in range(min(2, distance) + 1):
                lookups = 1 + sum(comb(len(bits), d) for d in range(threshold + 1))
                work = size * lookups + size * size / 2 * share_within(sample, bits, threshold)
                for spent, (so_far, parts) in plans.items():
                    total = spent + threshold + 1
                    if total <= distance + 1 and so_far + work < longer.get(total, (np.inf,))[0]:
                        longer[total] = so_far + work, [*parts, Part(bits, threshold)]
            plans = longer
        found = plans.get(distance + 1)
        if found and (best is None or found[0] < best[0]):
            best = found
    return best[1] if best else [Part(tuple(range(BITS)), distance)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_pairs(fingerprints: DataFrame, distance: int, sample_size: int = 1500, rows_per_task: int = 500_000) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``fingerprint``) that differ in at most ``distance`` bits.

    The parts are planned on ``sample_size`` fingerprints; any plan finds every pair. Each fingerprint is looked up in
    many places, so they are spread over tasks that look up about ``rows_per_task`` each.
    """
    size = fingerprints.count()
    picked = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(sample_size).collect()
    parts = plan_parts(np.array([r[0] for r in picked], np.int64).view(np.uint64), size, distance)
    lookups = size * sum(1 + len(p.flips()) for p in parts)
    fingerprints = fingerprints.repartition(1 + lookups // rows_per_task, "fingerprint")
    own = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(_signed(p.mask)).alias("mask")) for i, p in enumerate(parts)]))
    stored = fingerprints.select(F.col("fingerprint").alias("b"), own.alias("s")).select(
        "b", F.col("s.part").alias("part"), F.col("b").bitwiseAND(F.col("s.mask")).alias("value")
    )
    probes = fingerprints.select(F.col("fingerprint").alias("a"), own.alias("s")).select(
        "a",
        F.col("s.part").alias("part"),
        F.explode(
            F.transform(
                F.element_at(F.array(*[F.array(*[F.lit(_signed(f)) for f in p.flips()]) for p in parts]), F.col("s.part") + 1),
                lambda flip: F.col("a").bitwiseAND(F.col("s.mask")).bitwiseXOR(flip),
            )
        ).alias("value"),
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Spark's size estimate leaves out that exploding multiplies the rows, so it would broadcast far too many of them.
    return probes.hint("merge").join(stored, ["part", "value"]).filter((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def group_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Smallest fingerprint (``root``) of each one's group; groups link fingerprints within ``distance`` bits."""
    distinct = cut_lineage(fingerprints.select("fingerprint").distinct())
    roots = connected_components(near_pairs(distinct, distance))
    return distinct.hint("merge").join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group of every document: doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints of ``shingle``-word shingles link at ``distance`` or fewer differing bits, and
    component_id is the smallest doc_id in the linked group. Missing and empty texts have fingerprint
    zero and link like any other. Repeated rows stay; only doc_id and text are read.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprints_of(shingle)("text").alias("fingerprint")))
    roots = group_fingerprints(marked, distance)
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).hint("merge").join(roots, "fingerprint")
    groups = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (
        marked.hint("merge").join(roots.hint("merge").join(groups, "root"), "fingerprint")
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with all its columns.

    Rows without a doc_id are kept only if their whole group has none. Of rows that repeat id and text
    one stays.
    """
    text = F.xxhash64("text")
    marked = cut_lineage(
        docs.select("doc_id", text.alias("text_hash"), fingerprints_of(shingle)("text").alias("fingerprint"))
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    per_fingerprint = marked.groupBy("fingerprint").agg(first)
    chosen = (
        per_fingerprint.hint("merge").join(group_fingerprints(marked, distance), "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("keep_id"), F.col("first.text_hash").alias("keep_hash"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), text.alias("text_hash"))
    kept = rows.hint("merge").join(chosen, rows["id"].eqNullSafe(chosen["keep_id"]) & (rows["text_hash"] == chosen["keep_hash"]), "left_semi")
    same = Window.partitionBy("id", "text_hash").orderBy(F.lit(1))
    return kept.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("doc.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the table ``documents``."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
