"""Removal of passages that earlier documents have, against comparing every window of every document."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from panelcast.llm.anchors import CHUNK
from panelcast.llm.shared_passages import WINDOW, document_shared_passages, remove_shared_passages
from tests.llm.documents import ODD_TEXTS, by_id, frame, prose


def brute(texts: list[str | None]) -> list[tuple]:
    seen, found = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
        gone = set()
        for i, window in enumerate(windows):
            if window in seen:
                gone.update(range(i, i + WINDOW))
        seen.update(windows)
        found.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


def check(spark, texts: list[str | None]) -> None:
    rows = remove_shared_passages(frame(spark, texts)).select("doc.doc_id", "n_words", "n_removed", "kept")
    found = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert [found[i] for i in range(1, len(texts) + 1)] == brute(texts)


@pytest.mark.parametrize("seed", range(3))
def test_passages_put_together_at_random(spark, seed):
    r = random.Random(seed)
    passages = [prose(100 + i, r.choice([49, 50, 51, 70, 120, 300])) for i in range(12)]
    texts = []
    for i in range(80):
        parts = [" ".join(r.choice(passages).split()[r.choice([0, 0, 3, 20]) :][: r.choice([49, 50, 64, 999])]) for _ in range(r.randrange(4))]
        texts.append(r.choice([" ", "\n\t", " tie "]).join([prose(seed * 1000 + i, r.randrange(40)), *parts, prose(seed * 999 + i, r.randrange(9))]))
    check(spark, [*texts, *texts[:3], *ODD_TEXTS])


def test_one_passage_in_ever_different_surroundings(spark):
    passage = prose(7, 64)
    check(spark, [f"{prose(i, 30)} {passage} {prose(-i, 30)}" for i in range(1, 400)])


def test_repeated_words_and_repeats_within_a_document(spark):
    passage = prose(2, 60)
    check(spark, [f"{passage} {passage}", "a " * 49, "a " * 50, "a " * 60, "a b " * 30, f"b {'a ' * 50}", passage, f"{passage} {passage}"])


def test_text_longer_than_a_chunk(spark):
    passage = prose(5, 100)
    words = [str(i) for i in range(CHUNK + 5000)]
    at = CHUNK - 75  # across the cut
    long = " ".join([*words[:at], passage, *words[at:]])
    rows = {r.doc.doc_id: r for r in remove_shared_passages(frame(spark, [f"first {passage} last", long])).collect()}
    assert (rows[1].n_removed, rows[2].n_removed, rows[2].n_words) == (0, 100, CHUNK + 5100)
    assert rows[2].kept == " ".join(words)


def test_rows_without_id_and_repeated_rows(spark):
    text = prose(1, 70)
    docs = spark.createDataFrame(
        [(None, text, 1), (None, text, 2), (4, text, 3), (4, text, 4), (9, text, 5)], "doc_id long, text string, rank int"
    )
    found = {r.doc["rank"]: r.n_removed for r in remove_shared_passages(docs).collect()}
    assert found == {1: 70, 2: 70, 3: 0, 4: 0, 5: 70}
    assert remove_shared_passages(docs.filter("doc_id IS NULL")).agg(F.sum("n_removed")).first()[0] == 0
    assert remove_shared_passages(docs.limit(0)).count() == 0


def test_query_describes_every_document(spark, small_dir):
    found = document_shared_passages(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    expected = brute([docs[i] for i in sorted(docs)])
    rows = by_id(found)
    assert [tuple(rows[i])[1:] for i in sorted(docs)] == [
        (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for n, gone, kept in expected
    ]
