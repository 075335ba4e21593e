"""Toxicity scores of documents whose labels were held back, and the lexicon's handling of odd spellings."""

from __future__ import annotations

import os
import random
import time

import pytest

from panelcast.llm.toxicity import Lexicon, document_toxicity, fit_lexicon, fold, toxicity, weigh
from panelcast.sources.tables import read_table
from tests.conftest import data_root
from tests.llm.documents import ODD_TEXTS, frame

# Mild insults, made up for the test.
LEXICON = Lexicon({" idiot": 2.0, " idiotic": 3.0, " scum ": 1.5}, exceptions=("pond scum",))


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = document_toxicity(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    unseen = found[found["held_out"] & found["toxic"].notna()]
    hits = ((unseen["predicted"] == 1) & (unseen["toxic"] == 1)).sum()
    assert hits / (unseen["predicted"] == 1).sum() > 0.9
    assert hits / (unseen["toxic"] == 1).sum() > 0.8
    assert found["score"].between(0, 1).all()


def test_disguised_spellings_weigh_the_same():
    automaton = LEXICON.automaton()
    plain = weigh("you idiot there", automaton)
    assert plain[0] > 0
    for text in ("you IDIOT there", "you 1d10t there", "you іdіоt there", "you, idi0t. there"):
        assert weigh(text, automaton) == plain, text


def test_longest_entry_counts_once_and_exceptions_not_at_all():
    automaton = LEXICON.automaton()
    assert weigh("idiotic", automaton) == weigh("idiotical", automaton) > weigh("idiot", automaton)
    assert weigh("pond scum", automaton) == (0.0, 0.0)
    assert weigh("pond scum scum", automaton)[0] == weigh("such scum", automaton)[0]
    assert weigh("scumble", automaton) == (0.0, 0.0)


def test_weights_equal_a_plain_search():
    r = random.Random(4)
    for _ in range(200):
        words = r.choices(["idiot", "scum", "pond", "soap", "clean", "idiotic"], k=r.randrange(1, 30))
        excused = [i > 0 and words[i - 1] == "pond" and w == "scum" for i, w in enumerate(words)]
        weight = {"idiot": 2.0, "idiotic": 3.0, "scum": 1.5}
        total = sum(weight.get(w, 0) for w, e in zip(words, excused) if not e)
        assert weigh(" ".join(words), LEXICON.automaton())[1] == pytest.approx(10 * total / max(10, len(words)))


def test_ten_megabytes_of_exceptions_take_seconds():
    began = time.monotonic()
    assert weigh("pond scum " * 1_000_000, LEXICON.automaton()) == (0.0, 0.0)
    assert time.monotonic() - began < 30


def test_long_texts_dilute_a_match():
    automaton = LEXICON.automaton()
    assert weigh("idiot " + "word " * 1000, automaton)[1] < weigh("idiot word", automaton)[1] / 50


def test_numbers_stay_numbers():
    assert fold("in 2050 at 10:30") == " in at "


def test_odd_texts_and_no_labels(spark):
    docs = frame(spark, [*ODD_TEXTS, "idiot " * 100_000])
    scores = [r[0] for r in docs.select(toxicity(LEXICON, "text")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == min(scores)
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = fit_lexicon(docs, nothing)
    assert lexicon.weights == {}
    assert len({r[0] for r in docs.select(toxicity(lexicon, "text")).collect()}) == 1


def test_repeated_rows_and_an_empty_table(spark):
    docs = frame(spark, ["idiot", "idiot", "fine"])
    scored = docs.unionByName(docs).select("doc_id", toxicity(LEXICON, "text").alias("s")).distinct()
    assert scored.count() == 3  # all rows stay, and alike texts have one score
    assert docs.limit(0).select(toxicity(LEXICON, "text")).count() == 0
