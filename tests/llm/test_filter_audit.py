"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from panelcast.llm.filter_audit import audit_filters, document_filter_audit, positional_popcount
from tests.llm.documents import ODD_TEXTS, frame, prose

LABELS = "doc_id long, quality int, toxic int"


def fails(texts: list[str | None]) -> list[str]:
    """Letters of the filters that each text fails, in words of the plain definitions."""
    found = []
    for i, text in enumerate(texts):
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        found.append(
            "A" * (len(words) < 200)
            + "B" * (100 * len(set(words)) < 50 * len(words))
            + "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text))
            + "D" * any(c in text for c in "#$%&*|")
            + "E" * any((t or "") == text for t in texts[:i])
        )
    return found


def brute(texts, parts, quality, toxic) -> dict:
    failed, rows = fails(texts), {}
    for part in set(parts):
        mine = [i for i, p in enumerate(parts) if p == part]
        over_orders = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                failing = sum(f in failed[i] for i in mine)
                left = [i for i in left if f not in failed[i]]
                over_orders[f] += len(gone)
                rows[part or "", "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(failed[i] == f for i in mine),
                    sum(quality.get(i + 1) == 1 for i in gone), sum(toxic.get(i + 1) == 1 for i in gone), f,
                ]
        for (p, _, _), row in rows.items():
            if p == (part or ""):
                row[-1] = over_orders[row[-1]]
    return rows


def test_every_order_equals_running_the_filters(spark):
    r = random.Random(3)
    texts = []
    for i in range(90):
        text = prose(i, r.choice([20, 199, 200, 260, 420]), r.choice([60, 900]))
        texts.append(r.choice([text, text, text.title(), f"{text} {r.choice('#$%&*|')}", texts[i // 2] if i else text]))
    texts += ODD_TEXTS + ["", None]
    parts = [r.choice(["en", "en", "fr", None]) for _ in texts]
    quality, toxic = ({i: r.choice([0, 1, None]) for i in range(1, len(texts), 2)} for _ in range(2))
    docs = frame(spark, texts).drop("lang")
    langs = spark.createDataFrame(list(enumerate(parts, 1)), "doc_id long, lang string")
    labels = spark.createDataFrame([(i, quality[i], toxic[i]) for i in quality], LABELS)
    found = audit_filters(docs.join(langs, "doc_id"), labels).collect()
    assert {tuple(row[:3]): list(row[3:]) for row in found} == brute(texts, parts, quality, toxic)
    assert len(found) == 600 * len(set(parts))


def test_repeated_rows_missing_ids_and_repeated_labels(spark):
    docs = spark.createDataFrame(
        [(5, "same", "en"), (5, "same", "en"), (None, "same", "en"), (None, "alone", "en"), (None, "alone", "en")],
        "doc_id long, text string, lang string",
    )
    labels = spark.createDataFrame([(5, 0, 1), (5, 1, None), (None, 1, 1)], LABELS)
    rows = {(r.filter_order, r.step): r for r in audit_filters(docs, labels).collect()}
    assert rows["EABCD", 1].removed == 1  # the row without an id whose text document 5 has
    assert (rows["ABCDE", 1].removed, rows["ABCDE", 1].good_lost, rows["ABCDE", 1].toxic_lost) == (5, 2, 2)


def test_empty_table(spark):
    assert audit_filters(frame(spark, []), spark.createDataFrame([], LABELS)).count() == 0


def test_positional_popcount():
    random_words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    for size in (0, 1, 2, 3, 8, 1001):
        words = random_words[:size]
        assert positional_popcount(words).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(32)]


def test_query_counts_every_document(spark, small_dir):
    found = document_filter_audit(spark, small_dir)
    assert found.dtypes == [
        ("part", "string"), ("filter_order", "string"), ("step", "int"), ("kept", "bigint"), ("removed", "bigint"),
        ("redundant", "bigint"), ("unique_fails", "bigint"), ("good_lost", "bigint"), ("toxic_lost", "bigint"), ("shapley", "bigint"),
    ]
    first = found.filter("filter_order = 'ABCDE' AND step = 1").selectExpr("sum(kept + removed)").first()[0]
    assert first == spark.read.parquet(f"{small_dir}/documents.parquet").count()
