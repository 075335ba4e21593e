"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts, and digits or signs that stand
for letters. An Aho-Corasick automaton then finds lexicon entries at the starts of words, in one pass
whatever the size of the lexicon. Matches inside an exception phrase don't count. The weight found,
set against the length of the text, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.lineage import cut_lineage
from panelcast.sources.tables import read_table

# Cyrillic and Greek letters that look like Latin ones, and the letters they pass for.
HOMOGLYPHS = str.maketrans("аеорсухіјѕԁһкмтвнαεικνορτυχ", "aeopcyxijsdhkmtbhaeikvoptux")
# Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
SUBSTITUTED = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])|(?<![\w@$])[013457@$]+(?=[^\W\d_][^\W_])")
NOT_LETTERS = re.compile(r"[\W\d_]+")
FOREIGN = re.compile("[Ͱ-ԯ]")

# Everyday phrases that hold a word of abuse without meaning it.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "trash bag", "pond scum", "soap scum", "sore loser")

PREFIX_LENGTHS = range(4, 11)


def fold(text: str) -> str:
    """Words in plain lower-case letters, one space before each and one at the end."""
    text = text.lower()
    if FOREIGN.search(text):
        text = text.translate(HOMOGLYPHS)
    text = SUBSTITUTED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return f" {NOT_LETTERS.sub(' ', text).strip()} "


def entries_of(text: str) -> set[str]:
    """Possible lexicon entries in a folded text: word starts (`` star``) and whole words (`` word ``)."""
    found = set()
    for word in set(text.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in PREFIX_LENGTHS if n <= len(word))
    return found


class Lexicon(NamedTuple):
    """Entries with their weights, exception phrases, and the curve from weight to score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def weigh(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of a text's matches: the logarithm of its sum, and the sum for every ten words.

    Each word counts once, with the longest entry that fits its start.
    """
    if not text or not len(automaton):
        return 0.0, 0.0
    folded = fold(text)
    best: dict[int, tuple[int, float]] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        elif length > best.get(start, (0,))[0]:
            best[start] = length, weight
    excused.sort()
    total, upto, phrase = 0.0, 0, 0  # both lists go by place, so one walk along the text compares them
    for at in sorted(best):
        while phrase < len(excused) and excused[phrase][0] <= at:
            upto, phrase = max(upto, excused[phrase][1]), phrase + 1
        if at >= upto:
            total += best[at][1]
    return float(np.log1p(total)), 10 * total / max(10, folded.count(" ") - 1)


def entry_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of either label that hold each possible entry, counted by batch."""
    for batch in batches:
        counts = {label: Counter() for label in (0, 1)}
        for text, label in zip(batch["text"], batch["toxic"]):
            counts[label].update(entries_of(fold(text)))
        for label, found in counts.items():
            yield pd.DataFrame({"entry": list(found), "toxic": label, "docs": list(found.values())})


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` documents of each label, picked by a hash of their id: text, toxic, half."""
    pick = F.xxhash64("doc_id")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id IS NOT NULL")
    chosen = [known.filter(F.col("toxic") == label).distinct().orderBy(pick).limit(per_label) for label in (0, 1)]
    ids = chosen[0].unionByName(chosen[1])
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(ids), "doc_id")
    return rows.select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))


def learn_entries(
    sample: DataFrame, least_share: float, least_odds: float, largest: int, exceptions: tuple[str, ...]
) -> Lexicon:
    """Lexicon of the entries that tell the toxic texts of a sample from the others."""
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    counts = sample.select("text", "toxic").mapInPandas(entry_counts, "entry string, toxic int, docs long")
    in_toxic, in_clean = (F.coalesce(F.sum(F.when(F.col("toxic") == v, F.col("docs"))), F.lit(0)) for v in (1, 0))
    odds = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    heavy = (
        counts.groupBy("entry")
        .agg(in_toxic.alias("t"), in_clean.alias("c"))
        .filter((F.col("t") >= max(3, least_share * toxic)) & (odds >= least_odds))
        .select("entry", F.log(odds).alias("weight"))
        .orderBy(F.desc("weight"), "entry")
        .limit(largest)
    )
    return Lexicon({r["entry"]: r["weight"] for r in heavy.collect()}, exceptions)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 3000,
    least_share: float = 0.03,
    least_odds: float = 4.0,
    largest: int = 5000,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """Learn entries, weights and the score's curve from labelled documents.

    ``per_label`` bounds the documents taken for each label. An entry must occur in ``least_share`` of
    the toxic ones and be ``least_odds`` times likelier there; the ``largest`` heaviest are kept. The
    curve comes from one half of the sample, weighed with entries learned from the other half; the
    entries returned are learned from all of it. Missing labels and texts are left out. Entries inside one of the
    ``exceptions``, phrases of plain lower-case words, don't count.
    """
    sample = cut_lineage(labelled_sample(docs, labels, per_label))
    first = learn_entries(sample.filter("half = 0"), least_share, least_odds, largest, exceptions)
    points = sample.filter("half = 1").select("toxic", weights_of(first)("text").alias("w"))
    curve = fit_curve(points.select("toxic", "w.*").toPandas())
    return learn_entries(sample, least_share, least_odds, largest, exceptions)._replace(curve=curve)


def fit_curve(points: pd.DataFrame) -> tuple[float, float, float]:
    """Logistic regression of ``toxic`` on the two weights, by Newton's method with a small ridge."""
    if points["toxic"].nunique() < 2:
        return Lexicon({}).curve
    x = np.column_stack([np.ones(len(points)), points["total"], points["density"]])
    y, b, ridge = points["toxic"].to_numpy(float), np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b = b + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ b)
    return tuple(map(float, b))


def weights_of(lexicon: Lexicon):
    """Column function: struct of total and density for a text column."""

    @F.pandas_udf("total double, density double")
    def weigh_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.DataFrame([weigh(t, automaton) for t in texts], columns=["total", "density"])

    return weigh_all


def toxicity(lexicon: Lexicon, text: str) -> Column:
    """Score from 0 to 1 of a text column; an empty or missing text scores as one without matches."""
    w = weights_of(lexicon)(text)
    bias, by_total, by_density = lexicon.curve
    return 1 / (1 + F.exp(-(bias + by_total * w["total"] + by_density * w["density"])))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those not held out.

    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on), one row for each row of the table.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(fit_lexicon(docs, labels), "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
