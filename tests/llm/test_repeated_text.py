"""Repeated 200-byte strings against a count of every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.llm import repeated_text
from panelcast.llm.anchors import CHUNK, MATCH
from panelcast.llm.repeated_text import cut_segments, document_repeats, remove_repeats, strip_repeats
from tests.llm.documents import ODD_TEXTS, by_id, frame, prose


def brute(texts: list[str | None]) -> list[tuple]:
    raws = [(t or "").encode() for t in texts]
    often = Counter(raw[i : i + MATCH] for raw in raws for i in range(len(raw) - MATCH + 1))
    found = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - MATCH + 1):
            if often[raw[i : i + MATCH]] > 1:
                gone[i : i + MATCH] = b"\1" * MATCH
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        found.append((len(raw), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return found


def check(spark, texts: list[str | None], **limits: int) -> None:
    found = remove_repeats(frame(spark, texts), **limits).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha")
    )
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert [rows[i] for i in range(1, len(texts) + 1)] == brute(texts)


@pytest.mark.parametrize("seed", range(4))
def test_passages_put_together_at_random(spark, seed):
    r = random.Random(seed)
    passages = [prose(100 + i, r.choice([20, 32, 36, 45, 80])) for i in range(12)]
    texts = []
    for i in range(60):
        parts = [r.choice(passages)[r.choice([0, 0, 5]) :][: r.choice([190, 199, 200, 201, 230, 999])] for _ in range(r.randrange(4))]
        texts.append(r.choice(["", " ", "é"]).join([prose(seed * 1000 + i, r.randrange(40)), *parts, prose(seed * 999 + i, r.randrange(9))]))
    check(spark, [*texts, *texts[:3], *ODD_TEXTS])
    check(spark, [*texts, *texts[:3], *ODD_TEXTS], crowded=3)


def test_runs_of_one_byte_and_short_periods(spark):
    check(spark, ["a" * 199, "a" * 200, "b" * 201, "ab" * 150, "abc" * 67 + "x" + "abc" * 67, "é" * 150, "x" + "a" * 205])


def test_exact_copies_in_great_number(spark):
    check(spark, [prose(1, 60)] * 300 + [prose(1, 60) + " tail", "head " + prose(1, 60), prose(2, 60)])


def test_one_passage_in_ever_different_surroundings(spark):
    passage = prose(7, 60)
    check(spark, [f"{prose(i, 30)} {passage} {prose(-i, 30)}" for i in range(1, 120)], crowded=50)


def test_tasks_hold_a_bounded_number_of_segments(spark, monkeypatch):
    def bounded(step):
        def run(batches):
            rows = list(batches)
            assert sum(map(len, rows)) < 300
            yield from step(iter(rows))

        return run

    for limit, step in (("MATCHED_AT_ONCE", "match_segments"), ("SORTED_AT_ONCE", "sort_segments")):
        monkeypatch.setattr(repeated_text, limit, 100, raising=False)
        monkeypatch.setattr(repeated_text, step, bounded(getattr(repeated_text, step)))
    passages = [prose(i, 60) for i in range(150)]
    check(spark, [f"{prose(1000 + i, 9)} {passages[i % 150]} {prose(2000 + i, 9)}" for i in range(450)])


def test_a_long_run_of_one_character_makes_few_segments():
    texts = pd.DataFrame({"doc": [1, 2], "copy": [3, 4], "text": [b"a" * 2_000_000, b"x" * 100]})
    assert sum(map(len, cut_segments([texts]))) < 10


def test_text_longer_than_a_chunk(spark):
    passage = prose(5, 100)
    long = "".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(2 * CHUNK // 64))
    at = CHUNK - 150  # across the first cut
    texts = [long[:at] + passage + long[at:], f"begin {passage} end"]
    rows = {r.doc.doc_id: r for r in remove_repeats(frame(spark, texts)).collect()}
    assert bytes(rows[1].kept).decode() == long
    assert bytes(rows[2].kept) == b"begin  end"


def test_stripped_documents_keep_their_columns(spark):
    passage = "ü" * 10 + prose(3, 60)
    docs = frame(spark, [f"one {passage}", f"two {passage}", None, "", "short"])
    stripped = strip_repeats(docs)
    assert stripped.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in stripped.collect()} == {
        1: ("one", 3), 2: ("two", 3), 3: (None, None), 4: ("", 0), 5: ("short", 5)
    }
    assert strip_repeats(frame(spark, [])).count() == 0


def test_query_describes_every_document(spark, small_dir):
    found = document_repeats(spark, small_dir)
    assert found.dtypes == [("doc_id", "bigint"), *[(c, "bigint") for c in ("n_bytes", "n_removed", "n_spans")], ("kept_sha256", "string")]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = by_id(found)
    assert [tuple(rows[i])[1:] for i in sorted(docs)] == brute([docs[i] for i in sorted(docs)])
