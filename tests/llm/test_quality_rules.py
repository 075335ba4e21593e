"""Quality measures against a plain count, and the effect of a host's record."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from panelcast.llm import quality_rules
from panelcast.llm.quality_rules import judge_documents, keep_good_documents
from tests.llm.documents import ODD_TEXTS, by_id, frame, prose


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_measures(spark):
    passage = prose(1, 9)
    texts = [
        *ODD_TEXTS, *ODD_TEXTS, prose(2, 20), prose(3, 19), f"{passage} {prose(4, 40)} {passage}",
        "a b c d e f g h " * 30, "# * $ % & | < >\n" * 4, "x\r\nx\r\ny\x0bz\n", prose(5, 60_000),
    ]
    rows = by_id(judge_documents(frame(spark, texts, [None, "h"] * (len(texts) // 2) + ["h"] * (len(texts) % 2))))
    for i, text in enumerate(texts, 1):
        r, m = rows[i], counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == m
        assert r.base_failed == (m[0] < 20 or 100 * m[4] > 30 * m[0])
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("broadcast_bytes", [quality_rules.BROADCAST_BYTES, 0])
def test_doubtful_documents_go_only_from_bad_hosts(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(quality_rules, "BROADCAST_BYTES", broadcast_bytes)
    doubtful = " ".join(f"{w} ||" for w in prose(9, 60).split())
    texts = [doubtful] * 60 + [prose(1, 50)] + [prose(i, 50) for i in range(60)] + [doubtful]
    docs = frame(spark, texts, ["bad.example"] * 61 + ["good.example"] * 61)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert set(by_id(kept)) == set(range(61, 123))


def test_empty_table(spark):
    assert judge_documents(frame(spark, [])).count() == 0
    assert keep_good_documents(frame(spark, [])).count() == 0
