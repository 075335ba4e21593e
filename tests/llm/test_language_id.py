"""Languages of texts that no model has learned from."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.llm.language_id import document_languages, fit_languages, keep_known_languages, predict_languages
from panelcast.sources.tables import read_table
from tests.llm.documents import ODD_TEXTS, frame


def test_held_out_accuracy(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    found = document_languages(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(found) == docs.count()
    assert found["score"].between(0, 1).all()
    unseen = found[found["held_out"]]
    assert len(unseen) > 100
    assert (unseen["lang"] == unseen["lang_pred"]).mean() > 0.97


def test_odd_texts(spark, sf_dir):
    model = fit_languages(read_table(spark, sf_dir, "documents"), per_language=50)
    docs = frame(spark, ODD_TEXTS + ["the " * 200_000])
    found = {r.text: r.p for r in docs.select("text", predict_languages(model)("text").alias("p")).collect()}
    for text, p in found.items():
        assert (p.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= p.score <= 1


def test_texts_in_untaught_languages_go(spark, sf_dir):
    taught = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    untaught = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
    ]
    others = spark.createDataFrame([(-i, t, None) for i, t in enumerate(untaught, 1)], taught.schema)
    kept = {r.doc_id for r in keep_known_languages(taught.union(others)).select("doc_id").collect()}
    assert not kept & {-1, -2, -3}
    clean = {r.doc_id for r in taught.filter("lang IS NOT NULL AND length(text) >= 100").select("doc_id").collect()}
    assert len(clean - kept) <= 0.002 * len(clean)


def test_without_labels_only_texts_without_letters_go(spark):
    docs = frame(spark, ["some words", "12 34", None, "", "some words"])
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]
    assert keep_known_languages(frame(spark, [])).count() == 0


def test_one_language(spark):
    docs = frame(spark, ["eins zwei drei", "vier fünf sechs", "7"]).withColumn("lang", F.lit("de"))
    assert sorted(r.doc_id for r in keep_known_languages(docs).collect()) == [1, 2]
