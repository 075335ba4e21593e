"""Removing passages that an earlier document has too: seed and extend on words.

1. Seeds: of every window of 50 words, the 20-word string with the smallest hash is the anchor (winnowing).
   Neighbouring windows with one anchor form a stretch. Equal windows have the same anchor at the same place,
   so only stretches that share an anchor with a smaller doc_id can lose words.
2. Documents are joined on their anchors. Where all stretches around an anchor are equal, the match spans them.
3. Elsewhere the match is extended from the anchor to both sides: each place that a window can take around it is
   looked up among the other documents with the anchor. Overlapping windows make up the longest repeats.

All lookups are aggregates and joins by hash, so a passage in very many documents is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelcast.llm.anchors import CHUNK, INVERSES, PLACES, POWERS, mixed
from panelcast.llm.lineage import store
from panelcast.sources.tables import read_table

WINDOW, SEED = 50, 20
SALTS = np.array([0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47], np.uint64)

DOCUMENT = ["rank", "copy"]
STRETCH = "anchor long, content long, rank long, copy long, first int, windows int, settled boolean"
PLACE = "low long, high long, rank long, copy long, first int, settled boolean"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, ended by ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_codes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def strings(codes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the word strings from ``first`` up to ``last``, by prefix sums."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * POWERS[: len(codes)])))
    return mixed((sums[last] - sums[first]) * INVERSES[first])


def stretches(codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of every stretch of a document."""
    found = [tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))]
    for at in range(0, len(codes) - WINDOW + 1, CHUNK - WINDOW + 1):
        part = codes[at : at + CHUNK]
        starts = np.arange(len(part) - SEED + 1)
        seeds = strings(part, starts, starts + SEED)
        least, width = (seeds & ~PLACES) | starts.astype(np.uint64), 1
        while width <= WINDOW - SEED:
            step = min(width, WINDOW - SEED + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        place = (least & PLACES).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        windows = np.diff(np.append(first, len(place)))
        shape = ((place[first] - first) * WINDOW + windows).astype(np.uint64)
        content = mixed(strings(part, first, first + windows + WINDOW - 1) + mixed(shape))
        found.append((seeds[place[first]], content, first + at, windows))
    return tuple(np.concatenate(column) for column in zip(*found))


def repeats_earlier(rank: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """Whether a row with the same key and a smaller rank is among the rows."""
    order = np.lexsort((rank, *key))
    new = np.concatenate(([True], np.any([k[order][1:] != k[order][:-1] for k in key], axis=0)))[: len(order)]
    least = rank[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else rank
    found = np.zeros(len(order), bool)
    found[order] = rank[order] > least
    return found


def cut_stretches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of each document. Those that an earlier document of the batch has are settled.

    Settled neighbours are one row, and need no further lookup, so copies cost next to nothing.
    """
    for batch in batches:
        cut = [stretches(word_codes(text)) for text in batch["text"]]
        sizes = [len(c[0]) for c in cut]
        anchor, content, first, windows = (np.concatenate(column) for column in zip(*cut))
        number = np.repeat(np.arange(len(cut)), sizes)
        rank, copy = (batch[c].to_numpy()[number] for c in DOCUMENT)
        settled = repeats_earlier(rank, content, anchor)
        goes_on = settled[1:] & settled[:-1] & (number[1:] == number[:-1])
        head = np.flatnonzero(np.concatenate(([True], ~goes_on))[: len(number)])
        total = np.add.reduceat(windows, head) if len(head) else windows
        yield pd.DataFrame(
            {
                "anchor": np.where(settled, np.uint64(0), anchor)[head].view(np.int64),
                "content": np.where(settled, np.uint64(0), content)[head].view(np.int64),
                "rank": rank[head], "copy": copy[head], "first": first[head], "windows": total, "settled": settled[head],
            }
        )


def extend_stretches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every place of a window around the anchors in question, with a 128-bit hash of its words."""
    for batch in batches:
        found = []
        for rank, copy, text, first, windows in zip(*(batch[c] for c in (*DOCUMENT, "text", "firsts", "windows"))):
            codes = word_codes(text)
            place = np.unique(np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum()))
            hashes = [np.zeros(len(place), np.uint64) for _ in SALTS]
            for at in range(0, len(codes), CHUNK - WINDOW + 1):
                inside = np.flatnonzero((place >= at) & (place <= at + CHUNK - WINDOW))
                for salt, hashed in zip(SALTS, hashes):
                    start = place[inside] - at
                    hashed[inside] = strings(mixed(codes[at : at + CHUNK] ^ salt), start, start + WINDOW)
            found.append((*hashes, np.full(len(place), rank), np.full(len(place), copy), place))
        low, high, rank, copy, place = (np.concatenate(column) for column in zip(*found))
        settled = repeats_earlier(rank, low, high)
        yield pd.DataFrame(
            {"low": low.view(np.int64), "high": high.view(np.int64), "rank": rank, "copy": copy, "first": place, "settled": settled}
        )


def cut_out(texts: pd.Series, firsts: pd.Series, windows: pd.Series) -> pd.DataFrame:
    """Texts without the words that the given windows cover."""
    rows = []
    for text, first, count in zip(texts, firsts, windows):
        words = words_of(text)
        kept = words
        if first is not None:
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + count + WINDOW - 1, -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def with_earlier(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key also occurs in a document of smaller rank."""
    ranks = rows.groupBy(key).agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
    return rows.join(ranks.filter("least < most").drop("most"), key).filter("rank > least").drop("least")


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """Every document as a struct ``doc``, with its text after removing passages of earlier documents.

    Words end at ASCII white space. A word goes if it lies in a window of 50 words (``WINDOW``) that also starts
    in a document with a smaller doc_id; the first document with a passage keeps it, and repeats within one document
    stay. Returns doc, n_words, n_removed and kept (the remaining words with one space between them).

    A missing text has no words. Documents without doc_id come after all others, and lose nothing to each other;
    nor do rows that repeat a doc_id. All rows and columns stay.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("rank"), F.xxhash64("text").alias("copy")
    keyed = docs.select(*own, "text")
    cut = store(keyed.mapInPandas(cut_stretches, STRETCH), "stretches")
    # Joined on anchors: whole stretches where all are equal, the others asked for more closely.
    open_ = cut.filter("NOT settled").drop("settled")
    seeds = open_.groupBy("anchor").agg(
        F.min("rank").alias("least"), F.max("rank").alias("most"), (F.min("content") == F.max("content")).alias("equal")
    )
    met = store(
        open_.join(seeds.filter("least < most").drop("most"), "anchor")
        .filter("NOT equal OR rank > least")
        .select(*DOCUMENT, "first", "windows", "equal"),
        "shared-anchors",
    )
    asked = met.filter("NOT equal").groupBy(*DOCUMENT).agg(_lists())
    asked = asked.select(*DOCUMENT, "spans.firsts", "spans.windows")
    places = store(keyed.join(asked, DOCUMENT).mapInPandas(extend_stretches, PLACE), "extensions")
    extended = places.filter("settled").unionByName(with_earlier(places.filter("NOT settled"), ["low", "high"]))
    spans = (
        cut.filter("settled").select(*DOCUMENT, "first", "windows")
        .unionByName(met.filter("equal").select(*DOCUMENT, "first", "windows"))
        .unionByName(extended.select(*DOCUMENT, "first", F.lit(1).alias("windows")))
        .groupBy(*DOCUMENT)
        .agg(_lists())
    )
    remaining = F.pandas_udf(
        cut_out, StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
    )
    return (
        docs.select(F.struct(*docs.columns).alias("doc"), *own)
        .join(spans, DOCUMENT, "left")
        .select("doc", remaining("doc.text", "spans.firsts", "spans.windows").alias("r"))
        .select("doc", "r.*")
    )


def _lists():
    """First windows and numbers of windows of a document's stretches, as two lists in one order."""
    rows = F.collect_list(F.struct("first", "windows"))
    return F.struct(rows["first"].alias("firsts"), rows["windows"].alias("windows")).alias("spans")


def document_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps, with a checksum of the remaining words."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = remove_shared_passages(docs)
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
