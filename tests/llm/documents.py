"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns bear names that the operators use inside.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "doc string, host string, key int, fingerprint string, spans string, score double"
)

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "Word word\nword word\n\nWord word",
    "ÀÉ ßtraße 東京 \U0001f600   non-breaking line",
    "<|endoftext|> <s> <unk> ▁▁ \x00 \x1f",
    "no spaces " + "x" * 5000,
    "11 22 ??? !!!",
]


def prose(seed: int, words: int, vocabulary: int = 900) -> str:
    """Invented words in lines of about twelve."""
    r = random.Random(seed)
    spelled = ["".join(random.Random(i).choices("abcdefgilmnoprstu", k=3 + i % 7)) for i in range(vocabulary)]
    return "".join(r.choice(spelled) + r.choice([" "] * 11 + ["\n"]) for _ in range(words)).strip()


def frame(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """A document for each text, with ids from 1 on."""
    sources = sources or ["a.example"] * len(texts)
    rows = [
        (i, t, None, s, None if t is None else len(t), "x", "y", 3, "z", None, 0.5)
        for i, (t, s) in enumerate(zip(texts, sources), 1)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df: DataFrame) -> dict:
    """Rows by doc_id, which must be unique."""
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found
