"""Quality rules per document, judged together with the record of the document's host.

Every document is measured in one pass over its text. Two rules reject a document outright: too few
words, or too many words inside repeated 8-word passages. Milder rules (symbols, repeated lines, odd
word lengths) only count against a host. A host whose failure rate is high, after shrinking small
hosts towards the overall rate, loses the benefit of the doubt: its documents must pass the milder
rules too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelcast.llm.lineage import cut_lineage
from panelcast.sources.tables import read_table

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIX = np.uint64(0x9E3779B97F4A7C15)

# The list of strict hosts is sent to every executor up to this size.
BROADCAST_BYTES = 32 << 20

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class HostLimits(NamedTuple):
    """Limits of the milder rules, and the failure rate from which a host is held to them."""

    symbols_per_char: float = 0.1
    repeated_lines_per_word: float = 0.1
    shortest_mean_word: float = 2.0
    longest_mean_word: float = 15.0
    host_failure_rate: float = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur at least twice in the list."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * MIX + codes[i : i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``; all zero for a missing text."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split on exactly the six ASCII white-space characters
    spaces = len(raw) - len(raw.translate(None, WHITE_SPACE))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


# Spark copies a deterministic function into each filter that it moves below a join, and would measure twice.
text_measures = text_measures.asNondeterministic()


def base_failed(m: Column) -> Column:
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def mild_failed(m: Column, limits: HostLimits) -> Column:
    mean_word = m["word_chars"] / F.greatest(m["n_words"], F.lit(1))
    return (
        (m["n_symbols"] > limits.symbols_per_char * m["word_chars"])
        | (m["n_dup_lines"] > limits.repeated_lines_per_word * m["n_words"])
        | (mean_word < limits.shortest_mean_word)
        | (mean_word > limits.longest_mean_word)
    )


def strict_hosts(failures: DataFrame, limit: float) -> DataFrame:
    """Hosts (``host``, ``docs``, ``failed``) whose shrunk failure rate is above ``limit``.

    The prior is a beta distribution fitted by moments: its mean is the overall failure rate, its
    strength follows from how much more the hosts' rates spread than chance alone would make them.
    """
    s = failures.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("docs").alias("docs"),
        F.sum("failed").alias("failed"),
        F.sum(F.col("failed") * F.col("failed") / F.col("docs")).alias("squares"),
    ).first()
    docs = s["docs"] or 1
    mean = (s["failed"] or 0) / docs
    chance = mean * (1 - mean)
    strength = 1.0
    if chance > 0:
        share = s["hosts"] / docs
        spread = max(0.0, (s["squares"] / docs - mean * mean) / chance - share) / max(1e-9, 1 - share)
        strength = min(1e6, max(1.0, 1 / max(spread, 1e-9) - 1))
    shrunk = (F.col("failed") + F.lit(mean * strength)) / (F.col("docs") + F.lit(strength))
    return failures.filter(shrunk > limit).select("host", F.lit(True).alias("strict"))


def _judged(docs: DataFrame, limits: HostLimits) -> DataFrame:
    """Every document as a struct ``doc``, beside its verdict as a struct ``quality``.

    The texts are measured twice, once for the hosts' record and once for the result: that is cheaper
    than moving texts through a shuffle to meet stored measures.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    failures = cut_lineage(
        docs.select(host.alias("host"), text_measures("text").alias("m"))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.count_if(base_failed(F.col("m")) | mild_failed(F.col("m"), limits)).alias("failed"),
        )
    )
    strict = strict_hosts(failures, limits.host_failure_rate)
    size = strict.agg(F.sum(F.octet_length("host") + 16)).first()[0] or 0
    if size <= BROADCAST_BYTES:  # else a shuffle join, in which Spark splits the documents of large hosts
        strict = F.broadcast(strict)
    m = F.col("m")
    kept = ~base_failed(m) & ~(F.col("strict").isNotNull() & mild_failed(m, limits))
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), host.alias("host"), text_measures("text").alias("m"))
        .join(strict, "host", "left")
        .select("doc", F.struct("m.*", base_failed(m).alias("base_failed"), kept.alias("kept")).alias("quality"))
    )


def judge_documents(docs: DataFrame, limits: HostLimits = HostLimits()) -> DataFrame:
    """The measures, base_failed and kept of every document, after its ``doc_id``.

    ``docs`` needs doc_id, text and source (its host; NULL is a host of its own); further columns are
    ignored and repeated rows stay. A missing or empty text has measures of zero and fails.
    """
    return _judged(docs.select("doc_id", "source", "text"), limits).select("doc.doc_id", "quality.*")


def keep_good_documents(docs: DataFrame, limits: HostLimits = HostLimits()) -> DataFrame:
    """The documents that the rules keep, with all their own columns."""
    return _judged(docs, limits).filter("quality.kept").select("doc.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document in the table ``documents``."""
    return judge_documents(read_table(spark, base_dir, "documents"))
