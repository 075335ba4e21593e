"""Packed sequences hold every token once, without gaps, and with similar documents side by side."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from panelcast.llm.packing import END, hilbert_keys, pack_documents
from tests.llm.documents import ODD_TEXTS, frame, prose


def test_every_token_lies_in_one_piece(spark):
    texts = [*ODD_TEXTS, *(prose(i, 10 + 37 * i % 900) for i in range(80)), prose(7, 40_000), *[prose(3, 30)] * 50]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for per_range in (4_000_000, 20_000):  # one range, and many
        pieces = pack_documents(frame(spark, texts), tokens_per_range=per_range).toPandas()
        by_doc = {k: rows.sort_values("start") for k, rows in pieces.groupby("doc_id")}
        for i, text in enumerate(texts, 1):
            rows = by_doc[i]
            ids = np.concatenate([np.frombuffer(b, "<u4") for b in rows["ids"]]).tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
            assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]]
            assert (rows["doc_tokens"] == len(ids)).all()
        total, sizes = pieces["length"].sum(), []
        for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
            assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
            sizes.append(rows["length"].sum())
        assert sizes[:-1] == [2048] * (total // 2048 - (total % 2048 == 0)) and sizes[-1] <= 2048


def test_long_white_space_and_special_tokens(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "<|endoftext|>", "one<|endoftext|>two"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(frame(spark, texts)).toPandas().sort_values("start")
    found = {k: np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() for k, rows in pieces.groupby("doc_id")}
    assert found[3] == [50256, END]
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, END] for i, t in enumerate(texts, 1)}


def test_neighbours_on_the_curve_are_alike(spark):
    """Texts of three kinds of words: nearly all pieces that follow one another are of one kind."""
    kinds = [[w for w in prose(k, 40).split()] for k in (1, 2, 3)]
    r = np.random.default_rng(0)
    texts = [" ".join(r.choice(kinds[i % 3], 60)) for i in range(150)]
    pieces = pack_documents(frame(spark, texts)).toPandas().sort_values(["sequence_id", "offset"])
    kind = (pieces.drop_duplicates("doc_id")["doc_id"].to_numpy() - 1) % 3
    assert (kind[1:] != kind[:-1]).mean() < 0.3


def test_hilbert_curve_steps_to_a_neighbouring_point():
    side = np.arange(8)
    grid = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, depth=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_empty_table(spark):
    assert pack_documents(frame(spark, [])).count() == 0
