"""What each of several filters removes, in every order in which they could run.

Whether a document gets through a set of filters depends only on which filters it fails. One 32-bit word
tells for all 32 subsets of five filters whether it survives them. Adding the words up bit by bit gives the
survivors of every subset, and from those follow the figures of all 120 orders. So the texts are read once,
whatever the number of orders.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from panelcast.llm.lineage import store
from panelcast.sources.tables import read_table

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = re.compile(rb"[#$%&*|]")

# For each set of failed filters, the subsets that a document survives, one bit each.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

COUNTS = ["kept", "good", "toxic"]
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_alone(raw: bytes) -> int:
    """Filters A to D that a text fails, as bits: short, repetitive, many capitals, symbols."""
    words = raw.split()
    points = len(raw.decode("utf-8", "surrogatepass"))
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * points) << 2
        | (SYMBOLS.search(raw) is not None) << 3
    )


@F.pandas_udf(StructType([StructField("failed", IntegerType()), StructField("digest", BinaryType())]))
def check_texts(texts: pd.Series) -> pd.DataFrame:
    raws = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    digests = [hashlib.blake2b(raw, digest_size=16).digest() for raw in raws]
    return pd.DataFrame({"failed": list(map(failed_alone, raws)), "digest": digests})


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight and a carry of twice the
    weight, for all bits at once, until at most two words of each weight are left to be counted.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            a, b, c = words[: len(words) // 3 * 3].reshape(3, -1)
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate((odd ^ c, words[len(words) // 3 * 3 :]))
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def count_survivors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Survivors of every subset among a task's documents, by part: all, good and toxic ones."""
    totals = defaultdict(lambda: np.zeros((len(COUNTS), SUBSETS), np.int64))
    for batch in batches:
        words = SURVIVED[batch["failed"].to_numpy()]
        masks = np.ones(len(batch), bool), batch["good"].to_numpy(bool), batch["toxic"].to_numpy(bool)
        for part, rows in batch.groupby("part").indices.items():
            totals[part] += [positional_popcount(words[rows][mask[rows]]) for mask in masks]
    for part, total in totals.items():
        yield pd.DataFrame({"part": part, "subset": range(SUBSETS), **dict(zip(COUNTS, total))})


def report_orders(part: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters for one part, from its 32 survivor counts."""
    kept, good, toxic = part.sort_values("subset")[COUNTS].to_numpy().T.tolist()
    rows, shapley = [], [0] * len(FILTERS)
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            own = 1 << number
            after = before | own
            removed = kept[before] - kept[after]
            shapley[number] += removed
            unique = kept[SUBSETS - 1 - own] - kept[SUBSETS - 1]
            redundant = kept[0] - kept[own] - removed
            lost = good[before] - good[after], toxic[before] - toxic[after]
            name = "".join(FILTERS[i] for i in order)
            rows.append([part["part"].iloc[0], name, step, kept[after], removed, redundant, unique, *lost, number])
            before = after
    for row in rows:
        row[-1] = shapley[row[-1]]
    return pd.DataFrame(rows, columns=[field.split()[0] for field in REPORT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part (language) of ``docs``, in all 120 orders and at every step.

    A document fails A with fewer than 200 words, B if under half of its words are distinct, C if more
    than 3 % of its characters are A-Z, D if it holds one of ``#$%&*|``, and E if a smaller doc_id has the
    same text. Returns for each part, filter_order and step: documents kept after the step, removed by it,
    redundant (they fail it but were gone before), unique_fails (they fail no other filter), good_lost and
    toxic_lost (removed ones labelled so), and shapley (removed by the step's filter over all orders).

    A missing text is empty, a missing ``lang`` the part ``""``. A document without doc_id counts as a copy
    if one with doc_id has its text. Rows that repeat id and text are not copies of each other. If ``labels``
    repeats a doc_id, a label counts if any row has it. An empty table gives no rows.
    """
    part = F.coalesce("lang", F.lit("")).alias("part")
    checked = store(docs.select("doc_id", part, check_texts("text").alias("c")).select("doc_id", "part", "c.*"), "filter-checks")
    # The first document of each text is looked up by its own id, so a text with many copies is no hot key.
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    marks = labels.groupBy("doc_id").agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    is_first = checked["doc_id"].eqNullSafe(firsts["first_id"]) & (checked["digest"] == firsts["first_digest"])
    words = (
        checked.join(marks, "doc_id", "left")
        .join(firsts, is_first, "left")
        .select(
            "part",
            (F.col("failed") + F.when(F.col("first_digest").isNull(), COPY).otherwise(0)).alias("failed"),
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        )
    )
    counted = words.mapInPandas(count_survivors, "part string, subset int, kept long, good long, toxic long")
    totals = counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return totals.groupBy("part").applyInPandas(report_orders, REPORT)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit over the tables ``documents`` and ``labels``."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
