"""Language identification in two steps: the language family, then the language within it.

Texts become counts of hashed byte trigrams. A multinomial logistic regression picks the family.
Within a family, where languages share much of their spelling, every pair of languages has a linear
support vector machine of its own and the language that wins most of its pairs is chosen.

Both steps only choose between the languages they know. Whether a text is in any of them is told by how likely
its trigrams are in each language.
"""

from __future__ import annotations

import re
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from pyspark.sql.window import Window

from panelcast.llm.lineage import cut_lineage
from panelcast.sources.tables import read_table

UNKNOWN = "und"
DIMENSIONS = 4096
NO_LETTERS = re.compile(r"[\W\d_]+")

# Branches of related languages, by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def trigram_counts(text: str) -> np.ndarray:
    """Unit vector of the text's hashed byte trigrams in lower case; zero for under three bytes."""
    raw = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    codes = raw[:-2] | (raw[1:-1] << np.uint32(8)) | (raw[2:] << np.uint32(16))
    slots = (codes * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(slots, minlength=DIMENSIONS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


@F.pandas_udf(ArrayType(FloatType()))
def trigram_features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: trigram_counts(t or ""))


def word_shares(text: str) -> np.ndarray:
    """Shares of the hashed trigrams in the text's letters, damped for repeated ones; numbers and signs are left out."""
    counts = trigram_counts(NO_LETTERS.sub(" ", text))
    return counts / max(counts.sum(), 1)


@F.pandas_udf(ArrayType(FloatType()))
def word_features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: word_shares(t or ""))


class PairModel(NamedTuple):
    """Separates two languages: a positive margin speaks for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    """Families with their weights, and the pair models of the languages within each.

    ``profiles`` holds for each language how much likelier than by chance every trigram is (logarithm), and
    ``limits`` the least mean of that for a text in the language.
    """

    families: list[str]
    family_weights: np.ndarray
    family_intercepts: np.ndarray
    members: dict[str, list[str]]
    pairs: dict[str, list[PairModel]]
    profiles: np.ndarray
    limits: np.ndarray

    def knows(self, text: str) -> bool:
        """Whether the text's trigrams are likely enough in one of the languages."""
        return bool((self.profiles @ word_shares(text) >= self.limits).any())

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` with 0 for a text without letters."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = trigram_counts(text)
        logits = self.family_weights @ x + self.family_intercepts
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        family, certainty = self.families[best], float(odds[best] / odds.sum())
        wins = dict.fromkeys(self.members[family], 0.0)
        closest = dict.fromkeys(wins, 1.0)
        for pair in self.pairs[family]:
            p = float(1 / (1 + np.exp(-4 * np.clip(pair.weights @ x + pair.intercept, -20, 20))))
            wins[pair.first if p >= 0.5 else pair.second] += 1 + abs(p - 0.5)  # a fraction settles ties
            closest[pair.first] = min(closest[pair.first], p)
            closest[pair.second] = min(closest[pair.second], 1 - p)
        language = max(wins, key=wins.get)
        return language, certainty * closest[language]


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` labelled texts of each language, picked by a hash of the text."""
    ids = labelled.select("lang", F.xxhash64("text").alias("pick"))
    # A threshold leaves about four times the rows wanted, so that no language is ranked as a whole.
    # The shares are one row for each language, of which the model holds weights anyway.
    shares = ids.groupBy("lang").agg((4e6 * per_language / F.approx_count_distinct("pick")).alias("millionths"))
    few = ids.join(F.broadcast(shares), "lang").filter(F.pmod("pick", F.lit(1_000_000)) < F.col("millionths")).select("lang", "pick")
    order = Window.partitionBy("lang").orderBy("pick")
    chosen = few.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
    picked = labelled.withColumn("pick", F.xxhash64("text")).join(
        F.broadcast(chosen.select("lang", "pick")), ["lang", "pick"], "left_semi"
    )
    return picked.select("lang", "text")


def fit_languages(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """Fit both steps on texts (``text``, ``lang``) with a known language.

    ``per_language`` bounds the texts taken from each language; a text that occurs often counts once. Missing
    texts and languages are left out, further columns ignored. Without any label the model
    knows no language and answers ``und``.
    """
    usable = labelled.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    sample = training_sample(usable, per_language).dropDuplicates(["lang", "text"])
    rows = cut_lineage(
        sample.select("lang", array_to_vector(trigram_features("text")).alias("features"), word_features("text").alias("words"))
    )
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(FAMILY_OF.get(language, language), []).append(language)
    families = sorted(members)
    weights, intercepts = np.zeros((len(families), DIMENSIONS)), np.zeros(len(families))
    if len(families) > 1:
        model = LogisticRegression(family="multinomial", maxIter=25, regParam=1e-4, standardization=False).fit(
            rows.select("features", _position("lang", {m: i for i, f in enumerate(families) for m in members[f]}))
        )
        weights, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    pairs = {
        family: [_fit_pair(rows, first, second) for first, second in combinations(members[family], 2)]
        for family in families
    }
    return LanguageModel(families, weights, intercepts, members, pairs, *_fit_profiles(rows))


def _fit_profiles(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Profile of each language, and its limit: 0 (chance), or lower if over a hundredth of its texts lie below."""
    means = rows.groupBy("lang").agg(Summarizer.mean(array_to_vector("words")).alias("mean")).collect()
    profiles = {r["lang"]: np.log(r["mean"].toArray() * DIMENSIONS + 0.05) for r in means}

    @F.pandas_udf("double")
    def likeness(langs: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([float(profiles[lang] @ w) for lang, w in zip(langs, words)])

    least = rows.groupBy("lang").agg(F.percentile_approx(likeness("lang", "words"), 0.01).alias("least")).collect()
    limits = {r["lang"]: min(0.0, r["least"]) for r in least}
    return np.array([*profiles.values()]).reshape(-1, DIMENSIONS), np.array([limits[lang] for lang in profiles])


def _position(column: str, positions: dict[str, int]) -> Column:
    """The label column: the number given to each value."""
    cases = [F.when(F.col(column) == value, F.lit(float(number))) for value, number in positions.items()]
    return F.coalesce(*cases).alias("label")


def _fit_pair(rows: DataFrame, first: str, second: str) -> PairModel:
    two = rows.filter(F.col("lang").isin(first, second)).select("features", _position("lang", {second: 0, first: 1}))
    model = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(two)
    return PairModel(first, second, model.coefficients.toArray(), float(model.intercept))


def predict_languages(model: LanguageModel):
    """Column function: struct of lang_pred and score for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def in_known_language(model: LanguageModel, least_score: float):
    """Column function: whether a text is in a language of the model, told with at least ``least_score``."""

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        found = [model.predict(t) for t in texts]
        return pd.Series([p != UNKNOWN and s >= least_score and model.knows(t) for t, (p, s) in zip(texts, found)], dtype=bool)

    return known


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, that no language model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out.

    Returns doc_id, held_out, lang_pred and score, one row for each row of the table. Only texts are looked at;
    a text that is missing or has no letter is ``und``.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_languages(model)("text").alias("p"))
    return found.select("doc_id", "held_out", "p.*")


def keep_known_languages(docs: DataFrame, least_score: float = 0.2) -> DataFrame:
    """Documents whose text is in a language that the labelled ones teach, with all their columns.

    Rejects texts without letters, those unlike every language taught, and those scored below ``least_score``. If no
    document is labelled, nothing can be told apart and only the texts without letters go. Repeated rows all stay or all go.
    """
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    if model.families:
        known = in_known_language(model, least_score)("text")
    else:
        known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.struct(*docs.columns).alias("doc"), known.alias("known"))
    return found.filter("known").select("doc.*")
