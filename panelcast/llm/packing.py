"""Packing documents into training sequences of fixed length, with similar documents side by side.

Every document is tokenized once. Its hashed token counts are projected to a few dimensions, and the
Hilbert curve through those dimensions gives one sort key under which similar documents lie close
together. The token stream in that order is cut every ``length`` tokens, so only the last sequence has
padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from panelcast.llm.lineage import store
from panelcast.sources.tables import read_table

VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
END = 1

# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that only the slower of the two encoders takes: special tokens, and white space without end.
UNUSUAL = re.compile(r"<\|endoftext\|>|\s{10000}")

COUNTERS, DIMENSIONS, DEPTH, TIE_BITS = 4096, 4, 10, 12
PROJECTION = np.random.default_rng(11).standard_normal((COUNTERS, DIMENSIONS)).astype(np.float32)

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Encoder(NamedTuple):
    """Two encoders with one vocabulary, which give the same ids: a fast one, and one that takes every text."""

    fast: tiktoken.Encoding
    full: Tokenizer

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a text as 16-bit numbers, with the end token. The string of a special token becomes that token."""
        text = text or ""
        if UNUSUAL.search(text):
            found = self.full.encode_batch_fast([text], add_special_tokens=False)[0].ids  # leaves out the offsets
        else:
            found = self.fast.encode_ordinary(text)
        return np.array([*found, END], np.uint16)


@lru_cache(maxsize=2)
def byte_bpe(folder: str | None = None) -> Encoder:
    """The byte-level BPE tokenizer in a folder of tokenizer files (default: ``TOKENIZER_DIR``)."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Encoder(fast, Tokenizer.from_file(os.path.join(folder, VOCABULARY)))


def hilbert_keys(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Position along the Hilbert curve of points on a grid with ``2 ** depth`` steps a side."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(depth - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            inverted = (x[i] & bit) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inverted, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(depth - 1, 0, -1):
        flips ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each token list, from its hashed counts projected to a few dimensions."""
    points = np.zeros((len(documents), DIMENSIONS), np.float32)
    for i, ids in enumerate(documents):
        counts = np.sqrt(np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20), minlength=COUNTERS))
        points[i] = (counts / np.linalg.norm(counts)).astype(np.float32) @ PROJECTION
    return hilbert_keys(np.floor((1 << DEPTH) / (1 + np.exp(-1.7 * points))).clip(0, (1 << DEPTH) - 1))


def tokenize(folder: str | None):
    """Column function: curve key, token count and token ids (16-bit, with the end token) of a text column."""
    fields = [StructField("key", LongType()), StructField("tokens", LongType()), StructField("ids", BinaryType())]

    @F.pandas_udf(StructType(fields))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = byte_bpe(folder)
        for texts in batches:
            ids = list(map(encoder.ids, texts))
            yield pd.DataFrame({"key": curve_keys(ids), "tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids]})

    return encode


def cut_stream(length: int, first_token: dict[int, int]):
    """Cuts the documents of a partition, sorted within ``range``, where the sequences end.

    ``first_token`` is the place in the whole stream of each range's first token.
    """

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, at = None, 0
        for batch in batches:
            pieces = []
            for part, doc_id, tokens, raw in zip(batch["range"], batch["doc_id"], batch["tokens"], batch["ids"]):
                if part != current:
                    current, at = part, first_token[part]
                ids, start = np.frombuffer(raw, np.uint16).astype("<u4"), 0
                while start < tokens:
                    size = min(tokens - start, length - at % length)
                    pieces.append((doc_id, start, size, tokens, at // length, at % length, ids[start : start + size].tobytes()))
                    start, at = start + size, at + size
            columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})

    return cut


def pack_documents(
    docs: DataFrame, length: int = 2048, tokenizers: str | None = None, tokens_per_range: int = 4_000_000
) -> DataFrame:
    """Packed sequences, one row per piece of a document.

    Returns doc_id, start (tokens of the document before the piece), length, doc_tokens, sequence_id,
    offset in the sequence, and ids (little-endian unsigned 32-bit). Every document ends with token 1; a
    missing or empty text is that token alone. Only doc_id and text are read, repeated rows are packed
    as often as they occur, and an empty table gives no pieces. The stream is sorted in ranges of the
    curve of about ``tokens_per_range`` tokens; a sequence may span two.
    """
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << TIE_BITS))  # tells copies apart, which share a key
    encoded = store(
        docs.select("doc_id", spread.alias("tie"), tokenize(tokenizers)("text").alias("t")).select(
            "doc_id", "t.tokens", "t.ids", (F.shiftleft("t.key", TIE_BITS) + F.col("tie")).cast("double").alias("key")
        ),
        "tokens",
    )
    total = encoded.agg(F.sum("tokens")).first()[0] or 0
    ranges = min(20_000, max(1, total // tokens_per_range))
    # One entry for every started 1000 tokens, so that ranges hold equal numbers of tokens, not of documents.
    weighed = encoded.select("key", F.explode(F.sequence(F.lit(0), F.expr("tokens div 1000"))))
    inner = weighed.approxQuantile("key", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    splits = [-float("inf"), *sorted(set(inner)), float("inf")]
    if len(splits) == 2:
        placed = encoded.withColumn("range", F.lit(0))
    else:
        placed = Bucketizer(splits=splits, inputCol="key", outputCol="place").transform(encoded)
        placed = placed.withColumn("range", F.col("place").cast("int")).drop("place")
    first_token, at = {}, 0
    for row in placed.groupBy("range").agg(F.sum("tokens").alias("tokens")).orderBy("range").collect():
        first_token[row["range"]] = at
        at += row["tokens"]
    return (
        placed.repartitionById(len(splits) - 1, "range")
        .sortWithinPartitions("range", "key", "doc_id", "tokens", "ids")
        .select("range", "doc_id", "tokens", "ids")
        .mapInPandas(cut_stream(length, first_token), PIECES)
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packing plan of the table ``documents``, with a checksum of each piece's ids instead of the ids."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
