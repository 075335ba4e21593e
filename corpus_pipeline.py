"""Turns the table ``documents`` into packed training sequences.

Each stage takes (spark, docs, base_dir), works on all the documents that the stage before it kept, and
returns the columns of ``documents``; the last returns the pieces of the sequences. Between stages the
documents are written and read back, so a lost executor never costs more than one stage.

Every run leaves the documents of each stage, and tables that stages wrote for themselves, in new folders under
``spark.checkpoint.dir``. Nothing removes them: whoever runs the pipeline may delete them once its result is stored.
Columns beyond those of ``documents`` pass through all stages but the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.language_id import keep_known_languages
from panelcast.llm.lineage import store
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality_rules import keep_good_documents
from panelcast.llm.repeated_text import strip_repeats
from panelcast.llm.simhash import keep_one_of_each
from panelcast.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves, and doubtful ones of bad hosts.

    Missing and empty texts go, a missing source counts as one host, and repeated rows all stay or all go.
    """
    return keep_good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no known language.

    ``lang`` may be missing: it only teaches the languages. Texts without letters go; repeated rows all stay or all go.
    """
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    One row stays of those that repeat id and text, and one without doc_id only if no other of its group has one.
    """
    return keep_one_of_each(docs, shingle=4, distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts, and bring ``n_chars`` up to date.

    All rows stay, even if nothing is left of a text; a missing text stays missing.
    """
    return strip_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens.

    A missing or empty text is an end token alone; repeated rows are packed as often as they occur.
    """
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("language ID", language),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents`` of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
