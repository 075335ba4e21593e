"""Piece encoding and token counts against the tokenizer libraries, and round trips."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from panelcast.llm.merge_dropout import Encoder, decode, encode_documents, merge_segment
from panelcast.llm.pieces import MODEL, SPACE, load_pieces, text_segments
from panelcast.llm.token_counts import Counter, count_tokens
from panelcast.sources.tables import read_table
from tests.llm.documents import ODD_TEXTS, by_id, frame, prose

TEXT = st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\tabcdetions.éß▁"), max_size=80)


@cache
def encoder_of(seed: int, dropout: float) -> Encoder:
    return Encoder(load_pieces(), seed, dropout)


def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def unigram() -> Tokenizer:
    """The library's own unigram tokenizer over the same pieces and scores."""
    model = library()
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    return Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))


def unigram_count(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


def test_without_dropout_ids_are_the_librarys(spark, sf_dir):
    model, encoder = library(), Encoder(load_pieces(), dropout=0.0)
    texts = [r.text for r in read_table(spark, sf_dir, "documents").select("text").collect()][:300]
    for text in [*texts, *(t for t in ODD_TEXTS if t)]:
        text = text.replace(SPACE, "")  # the library takes this sign for a space and can't give it back
        assert encoder.encode(text).tolist() == model.encode(text), text[:80]


@settings(max_examples=300, deadline=None)
@given(TEXT, st.integers(0, 5), st.sampled_from([0.0, 0.1, 0.5, 1.0]))
def test_every_segmentation_decodes_to_the_text(text, seed, dropout):
    pieces = load_pieces()
    assert decode(encoder_of(seed, dropout).encode(text), pieces) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \nabcdetionrs"), max_size=200), st.sampled_from([0.0, 0.1, 0.5, 1.0]))
def test_words_merged_side_by_side_are_merged_as_alone(text, dropout):
    pieces = load_pieces()
    words = [w for w in text_segments(text) if len(w) <= 32]
    if words:
        ids, starts, sizes = encoder_of(0, dropout).encode_words(np.array(words, object), 7)
        for word, start, size in zip(words, starts, sizes):
            assert ids[start : start + size].tolist() == merge_segment(word, pieces, 7, dropout)


def test_dropout_varies_with_the_seed_alone(spark):
    docs = frame(spark, [*ODD_TEXTS, prose(1, 400), prose(1, 400), prose(2, 50_000)])
    one, again, other = (by_id(encode_documents(docs, seed=s, dropout=0.3)) for s in (1, 1, 2))
    plain = by_id(encode_documents(docs, dropout=0.0))
    assert one == again
    assert all(r.restored for r in [*one.values(), *other.values(), *plain.values()])
    last = len(ODD_TEXTS) + 1
    assert one[last].ids == one[last + 1].ids != other[last].ids
    assert plain[last].n_ids < one[last].n_ids
    assert one[1].ids == one[2].ids == []
    assert encode_documents(frame(spark, [])).count() == 0


def test_every_occurrence_of_a_word_is_varied_on_its_own():
    pieces, keys = load_pieces(), np.random.default_rng(1).integers(0, 2**63, 4000).tolist()
    whole = pieces.ids[" the"]
    alone = sum(merge_segment(" the", pieces, key, 0.1) == [whole] for key in keys) / 4000
    assert 0.73 <= alone < 0.95  # three merges in a row, or other ways to the same piece
    for seed in range(4):
        ids = encoder_of(seed, 0.1).encode("the " * 4000)
        assert abs((ids == whole).sum() / 4000 - alone) < 0.03


def test_counts_are_the_unigram_tokenizers(spark, sf_dir):
    tokenizer = unigram()
    docs = read_table(spark, sf_dir, "documents").select("text").limit(200)
    odd = frame(spark, [*ODD_TEXTS, "a" * 100, " " * 50, "\n\n \n"]).select("text")
    for text, count in docs.union(odd).select("text", count_tokens()("text")).collect():
        assert count == unigram_count(tokenizer, text), repr(text)[:80]


@settings(max_examples=300, deadline=None)
@given(TEXT)
def test_counts_of_any_text(text):
    assert Counter(load_pieces()).count(text) == unigram_count(unigram_once(), text)


def unigram_once(made: list = []) -> Tokenizer:
    if not made:
        made.append(unigram())
    return made[0]


def test_ids_are_small_integers():
    assert Encoder(load_pieces()).encode("a b").dtype == np.int32
