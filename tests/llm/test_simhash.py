"""Fingerprints against their definition, and groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from panelcast.llm import components, simhash
from panelcast.llm.lineage import cut_lineage
from panelcast.llm.simhash import fingerprint, keep_one_of_each, near_duplicates, near_pairs
from tests.llm.documents import ODD_TEXTS, by_id, frame, prose


def defined(text: str | None, shingle: int = 4) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [*ODD_TEXTS, *(prose(i, i) for i in range(1, 40)), prose(1, 3000)]:
        assert fingerprint(text, 4) % (1 << 64) == defined(text)


def clusters(seed: int) -> list[int]:
    """Fingerprints around a few centres, some of which share most of their bits."""
    r = random.Random(seed)
    centres = [r.getrandbits(64) for _ in range(30)]
    centres += [c ^ (1 << r.randrange(64)) for c in centres[:10]]
    flip = lambda c: c ^ sum({1 << r.randrange(64) for _ in range(r.randrange(7))})
    return sorted({flip(r.choice(centres)) for _ in range(900)} | {0, 1, (1 << 64) - 1})


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_pairs_are_all_found(spark, distance):
    values = np.array(clusters(distance), np.uint64)
    signed = values.view(np.int64)
    pairs = near_pairs(spark.createDataFrame([(int(v),) for v in signed], "fingerprint long"), distance).collect()
    close = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None]) <= distance, 1))
    assert {frozenset((p.a, p.b)) for p in pairs} == {frozenset((int(signed[i]), int(signed[j]))) for i, j in close}
    assert len(pairs) == len(close)


def test_lookups_are_not_broadcast(spark, capsys):
    pairs = near_pairs(spark.createDataFrame([(i * 977,) for i in range(400)], "fingerprint long"), 4)
    pairs.collect()  # Spark settles the kinds of joins while it runs
    pairs.explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_groups(spark):
    base = prose(1, 600)
    near = [base.replace(w, w + "x", 1) for w in base.split()[5:400:23]]
    texts = [*ODD_TEXTS, base.upper(), *near, *[prose(2, 200)] * 40, *(prose(i, 90) for i in range(10, 60))]
    docs = frame(spark, texts)
    marks = [defined(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        before = list(root)
        root = [min(root[j] for j, m in enumerate(marks) if (m ^ own).bit_count() <= 4) for own in marks]
        if root == before:
            break
    found = by_id(near_duplicates(docs))
    for i, own in enumerate(marks):
        assert found[i + 1].fingerprint == f"{own:016x}"
        assert found[i + 1].component_id == root[i] + 1
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i + 1 for i in root})


def test_groups_are_found_without_broadcasting_lookups(spark, monkeypatch):
    plans = []

    def watched(fingerprints, distance):
        pairs = near_pairs(fingerprints, distance)
        pairs.collect()
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return pairs

    monkeypatch.setattr(simhash, "near_pairs", watched)
    assert near_duplicates(frame(spark, [prose(i, 40) for i in range(60)])).count() == 60
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


@pytest.mark.parametrize("grouped", [near_duplicates, keep_one_of_each])
def test_no_table_is_broadcast(spark, monkeypatch, grouped):
    plans = []

    def ran(df):
        df.collect()  # Spark settles the kinds of joins while it runs
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for module in (simhash, components):
        monkeypatch.setattr(module, "cut_lineage", lambda df: cut_lineage(ran(df)))
    base = prose(1, 600)
    ran(grouped(frame(spark, [base, *(base.replace(w, w + "x", 1) for w in base.split()[5:400:23])])))
    assert sum("SortMergeJoin" in p for p in plans) > 2
    assert not any("BroadcastExchange" in p for p in plans)


def test_repeated_rows_and_missing_ids(spark):
    docs = frame(spark, [prose(1, 50), prose(2, 50)])
    twice = docs.union(docs).union(docs.selectExpr("CAST(NULL AS long) AS doc_id", *docs.columns[1:]))
    assert sorted(r.doc_id for r in keep_one_of_each(twice).collect()) == [1, 2]
    assert near_duplicates(twice).count() == 6
    assert near_duplicates(frame(spark, [])).count() == keep_one_of_each(frame(spark, [])).count() == 0
