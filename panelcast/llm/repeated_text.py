"""Removing long byte strings that occur more than once in a collection of texts.

1. Texts are cut into segments by content (``anchors``). Only segments with an equal anchor can share a
   string of the given length.
2. Segments meet by anchor. Whole segments that are equal are repeated throughout. An anchor with
   different segments needs a closer look at one of each kind.
3. Those few segments are fetched and suffix-sorted (``suffix_sort``), which finds the shared strings at
   the edges of copied passages.
4. A passage in very many documents crowds its anchors with segments that all differ in what surrounds it.
   They are not gathered: each of their suffixes is looked up by a hash of its first 200 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from panelcast.llm.anchors import CHUNK, INVERSES, MATCH, POWERS, mixed, segments
from panelcast.llm.lineage import cut_lineage, store
from panelcast.llm.suffix_sort import Segments, repeated_spans
from panelcast.sources.tables import read_table

# Documents go by id and text hash, so that neither rows without an id nor equal hashes mix up two texts.
DOC = ["doc", "copy"]
SEGMENT = "anchor long, content long, doc long, copy long, start int, end int, lead int, settled boolean"
SPAN = "doc long, copy long, start int, end int, lead int, anchor long, wanted boolean"
SUFFIX = "low long, high long, doc long, copy long, start int, end int"

CROWDED = 2000  # segments around one anchor that a task still takes at once
BROADCAST = 100_000  # anchors
MATCHED_AT_ONCE = 200_000  # segments that a task matches, about
SORTED_AT_ONCE = 20_000  # segments that a task sorts, about; each of their bytes takes some 30 in memory
SLOTS = 1 << 24  # bits of the bitmap of crowded anchors
SALTS = np.array([0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47], np.uint64)


def contents(text: bytes, start: np.ndarray, end: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """Cryptographic checksums of segments and their anchors' places: equal ones hold the same bytes."""
    found = [
        hashlib.blake2b(text[a:b], digest_size=8, salt=c.to_bytes(8, "little")).digest()
        for a, b, c in zip(start.tolist(), end.tolist(), lead.tolist())
    ]
    return np.frombuffer(b"".join(found), np.uint64)


def beyond_two(*key: np.ndarray) -> np.ndarray:
    """Whether at least two rows before it, in some order, have the same key as a row."""
    order = np.lexsort(key)
    found = np.zeros(len(order), bool)
    found[order[2:]] = np.all([k[order][2:] == k[order][:-2] for k in key], axis=0)
    return found


def cut_segments(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments of each text. Beyond two equal ones in a batch, the rest are settled: surely repeated.

    Settled segments meet no others, so a passage in very many texts doesn't pile up; settled neighbours are
    one row, however long the run.
    """
    for batch in batches:
        texts = [bytes(text) for text in batch["text"]]
        cut = [segments(text) for text in texts]
        anchor, start, end, lead = (np.concatenate(column) for column in zip(*cut))
        content = np.concatenate([contents(text, *c[1:]) for text, c in zip(texts, cut)])
        number = np.repeat(np.arange(len(cut)), [len(c[0]) for c in cut])
        settled = beyond_two(content, anchor)
        goes_on = settled[1:] & settled[:-1] & (number[1:] == number[:-1])
        first = np.flatnonzero(np.concatenate(([True], ~goes_on))[: len(number)])
        last = np.append(first[1:], len(number))[: len(first)] - 1
        yield pd.DataFrame(
            {
                "anchor": np.where(settled, np.uint64(0), anchor)[first].view(np.int64),
                "content": np.where(settled, np.uint64(0), content)[first].view(np.int64),
                **{c: batch[c].to_numpy()[number[first]] for c in DOC},
                "start": start[first], "end": end[last], "lead": lead[first], "settled": settled[first],
            }
        )


def match_segments(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of repeated segments, and with their anchor the segments that need a closer look.

    Of equal segments only one is looked at, as a partner for others; ``wanted`` marks those whose own
    repeats are still unknown.
    """
    rows = list(batches)
    if not rows:
        return
    every = pd.concat(rows, ignore_index=True)
    anchor, content = every["anchor"].to_numpy(), every["content"].to_numpy()
    order = np.lexsort((content, anchor))
    anchor, content = anchor[order], content[order]
    new_anchor = np.concatenate(([True], anchor[1:] != anchor[:-1]))[: len(anchor)]
    new_kind = new_anchor | np.concatenate(([True], content[1:] != content[:-1]))[: len(anchor)]
    of_anchor, of_kind = np.cumsum(new_anchor) - 1, np.cumsum(new_kind) - 1
    single = np.bincount(of_kind)[of_kind] == 1 if len(anchor) else new_kind
    yield _span(every.iloc[order[~single]])
    kinds = np.bincount(of_anchor, weights=new_kind)[of_anchor] if len(anchor) else of_anchor
    unknown = np.bincount(of_anchor, weights=single)[of_anchor] if len(anchor) else of_anchor
    look = new_kind & (kinds > 1) & (unknown > 0)
    yield every.iloc[order[look]].assign(wanted=single[look])[[*DOC, "start", "end", "lead", "anchor", "wanted"]]


def _span(rows: pd.DataFrame) -> pd.DataFrame:
    found = rows[[*DOC, "start", "end", "lead"]]
    return found.assign(anchor=pd.array([None] * len(found), "Int64"), wanted=False)


def sort_segments(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans within the wanted segments that other segments of the same anchor repeat."""
    rows = list(batches)
    if not rows:
        return
    every = pd.concat(rows, ignore_index=True).sort_values("anchor", ignore_index=True)
    sizes = every["bytes"].map(len).to_numpy()
    start = np.cumsum(sizes) - sizes
    group = np.unique(every["anchor"], return_inverse=True)[1]
    data = np.frombuffer(b"".join(every["bytes"]), np.uint8)
    number, first, last = repeated_spans(Segments(data, start, start + sizes, start + every["lead"].to_numpy(), group))
    wanted = every["wanted"].to_numpy()[number]
    number, first, last = number[wanted], first[wanted], last[wanted]
    shift = every["start"].to_numpy()[number] - start[number]
    yield pd.DataFrame({**{c: every[c].to_numpy()[number] for c in DOC}, "start": first + shift, "end": last + shift})


def anchor_bitmap(anchors: DataFrame) -> np.ndarray:
    """One bit for every value of the anchors' low bits: 2 MB, however many anchors there are."""
    slot = F.pmod("anchor", F.lit(SLOTS)) + 1  # bitmap buckets count from one
    parts = anchors.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(SLOTS // 8, np.uint8)
    for part in parts.collect():
        found = np.frombuffer(part.bits, np.uint8)
        bits[(part.bucket - 1) * len(found) :][: len(found)] = found
    return bits


def hashed_suffixes(text: bytes, bits: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Places in segments whose anchor is in the bitmap, with a 128-bit hash of the ``MATCH`` bytes from there on."""
    anchor, starts, ends, _ = segments(text)
    slot = (anchor & np.uint64(SLOTS - 1)).astype(np.int64)
    inside = bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
    # Segments overlap but share no window, so every place comes up once.
    counts = (ends - starts - MATCH + 1)[inside]
    place = np.sort(np.repeat(starts[inside] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data), CHUNK - MATCH + 1):
        here = place[np.searchsorted(place, at) : np.searchsorted(place, at + CHUNK - MATCH, "right")]
        if not len(here):
            continue
        start = here - at
        chunk = data[at : at + CHUNK].astype(np.uint64)
        hashes = []
        for salt in SALTS:
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(chunk + salt) * POWERS[: len(chunk)])))
            hashes.append(mixed((sums[start + MATCH] - sums[start]) * INVERSES[start]))
        yield *hashes, here


def hash_suffixes(bits: np.ndarray):
    """Step over texts that returns the suffixes to be looked up, by the hash of their first ``MATCH`` bytes.

    Beyond two equal ones in a batch, the rest are surely repeated: those come as spans with an ``end``, neighbours
    as one, under a key of their own so that common strings don't pile up.
    """

    def looked_up(found: list[tuple]) -> pd.DataFrame:
        low, high, start = (np.concatenate([f[i] for f in found]) for i in range(3))
        doc, copy = (np.repeat([f[i] for f in found], [len(f[2]) for f in found]) for i in (3, 4))
        settled = beyond_two(low, high)
        goes_on = settled[1:] & settled[:-1] & (start[1:] == start[:-1] + 1) & (doc[1:] == doc[:-1]) & (copy[1:] == copy[:-1])
        first = np.flatnonzero(np.concatenate(([True], ~goes_on)))
        last = np.append(first[1:], len(start)) - 1
        done = settled[first]
        return pd.DataFrame(
            {
                "low": np.where(done, copy[first], low[first].view(np.int64)),
                "high": np.where(done, start[first], high[first].view(np.int64)),
                "doc": doc[first], "copy": copy[first], "start": start[first],
                "end": pd.Series(start[last] + MATCH, dtype="Int64").where(done),
            }
        )

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for doc, copy, text in zip(*(batch[c] for c in (*DOC, "text"))):
                for low, high, start in hashed_suffixes(bytes(text), bits):
                    found.append((low, high, start, doc, copy))
                    size += len(start)
                    if size >= CHUNK:
                        yield looked_up(found)
                        found, size = [], 0
            if found:
                yield looked_up(found)

    return run


def crowded_spans(keyed: DataFrame, crowds: DataFrame) -> DataFrame:
    """Spans within the segments of crowded anchors that begin a suffix with equal first bytes elsewhere.

    The texts are read once more instead of shuffled. A segment that only shares a bit of the bitmap with a crowded
    anchor is looked up too, which costs time but changes no result.
    """
    suffixes = keyed.mapInPandas(hash_suffixes(anchor_bitmap(crowds)), SUFFIX)
    equal = F.count(F.lit(1)).over(Window.partitionBy("low", "high"))
    found = suffixes.withColumn("equal", equal).filter("end IS NOT NULL OR equal > 1")
    return found.select(*DOC, "start", F.coalesce("end", F.col("start") + MATCH).alias("end"))


def without_spans(decoded: bool):
    """Column function: what is left of a text's bytes without the given spans, as binary or decoded.

    Decoding drops a character that has lost some of its bytes.
    """
    kept_type = StringType() if decoded else BinaryType()

    @F.pandas_udf(StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", kept_type)]))
    def cut_out(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            kept, n_spans = bytes(text), 0
            if start is not None and len(start):
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                fresh = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                start, end = start[fresh], end[np.append(fresh[1:] - 1, len(end) - 1)]
                kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)]))
                n_spans = len(start)
            rows.append((len(text) - len(kept), n_spans, kept.decode("utf-8", "ignore") if decoded else kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return cut_out


def remove_repeats(docs: DataFrame, decoded: bool = False, crowded: int = CROWDED) -> DataFrame:
    """Every document as a struct ``doc``, with its text's bytes after removing all repeated strings.

    A byte goes if it lies in a string of 200 bytes (``anchors.MATCH``) that also starts somewhere else, in
    the same text or another; overlaps count, and every occurrence goes. Returns doc, n_bytes, n_removed,
    n_spans (unbroken runs removed) and kept (binary, or text if ``decoded``). A missing text is empty. All rows and
    columns stay; rows that are alike in text and doc_id are copies of each other.

    Anchors with more than ``crowded`` segments take the way that spreads over all tasks.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.xxhash64("doc_id", "text").alias("copy")
    keyed = docs.select(*own, text.alias("text"))
    cut = store(keyed.mapInPandas(cut_segments, SEGMENT), "segments")
    open_ = cut.filter("NOT settled").drop("settled")
    crowds = cut_lineage(open_.groupBy("anchor").count().filter(F.col("count") > crowded).select("anchor"))
    n_crowds = crowds.count()
    few = open_
    if n_crowds:
        crowds = F.broadcast(crowds) if n_crowds <= BROADCAST else crowds
        few = open_.join(crowds, "anchor", "left_anti")
    # Tasks hold all their segments in memory, so their number grows with the segments.
    few = few.repartition(1 + open_.count() // MATCHED_AT_ONCE, "anchor")
    matched = store(few.mapInPandas(match_segments, SPAN), "matches")
    looked_at = matched.filter("anchor IS NOT NULL")
    asked = looked_at.groupBy(*DOC).agg(F.collect_list(F.struct("start", "end", "lead", "anchor", "wanted")).alias("asked"))
    fetched = (
        keyed.dropDuplicates(DOC).join(asked, DOC)
        .select(*DOC, "text", F.explode("asked").alias("s"))
        .select(*DOC, "s.*", F.expr("substring(text, s.start + 1, s.end - s.start)").alias("bytes"))
    )
    spans = (
        fetched.repartition(1 + looked_at.count() // SORTED_AT_ONCE, "anchor").mapInPandas(sort_segments, "doc long, copy long, start int, end int")
        .unionByName(matched.filter("anchor IS NULL").select(*DOC, "start", "end"))
        .unionByName(cut.filter("settled").select(*DOC, "start", "end"))
    )
    if n_crowds:
        spans = spans.unionByName(crowded_spans(keyed, crowds))
    removed = spans.groupBy(*DOC).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        docs.select(F.struct(*docs.columns).alias("row"), *own)
        .join(removed, DOC, "left")
        .withColumn("bytes", F.coalesce(F.encode("row.text", "UTF-8"), F.lit(b"")))
        .select(
            F.col("row").alias("doc"),
            F.octet_length("bytes").cast("long").alias("n_bytes"),
            without_spans(decoded)("bytes", F.col("spans.start"), F.col("spans.end")).alias("r"),
        )
        .select("doc", "n_bytes", "r.*")
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every document, with a checksum of the bytes kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def strip_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated strings removed from ``text``, and ``n_chars`` brought up to date.

    A character that loses some of its bytes goes as a whole. A missing text stays missing.
    """
    left = remove_repeats(docs, decoded=True).withColumn("left", F.when(F.col("doc.text").isNotNull(), F.col("kept")))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return left.select(*[(new[c] if c in new else F.col("doc")[c]).alias(c) for c in docs.columns])
