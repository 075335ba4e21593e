"""SentencePiece encoding in which some merges are skipped, and decoding that restores every text.

Pieces are merged in the order of their scores from an agenda. Seeded dropout skips a merge by a keyed hash,
so one text has different segmentations under different seeds, yet each can be computed again at any time.
The text and the word's place in it are part of the key, so every occurrence of a word is varied on its own. The
merges of a plain word are found once for a batch of texts; occurrences that skip none of them share its ids, and
only the others are merged again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pieces import Pieces, load_pieces, text_segments
from panelcast.sources.tables import read_table

SHORT = 32  # characters of a word that is merged side by side with others
BLOCK = 8192  # words merged side by side
BATCH_CHARS = 2_000_000  # characters whose words are held at a time, unless one text is longer
UNUSED = np.int32(2**31 - 1)
WORD_64 = 2**64 - 1
PART = 0xBF58476D1CE4E5B9  # sets the keys of neighbouring words and parts apart


def skipped(word, left, merged, dropout: float):
    """Whether a merge is skipped, from the key of the word's occurrence, the place and the id of the merged piece.

    Takes Python integers or unsigned 64-bit arrays.
    """
    mixed = (word ^ (left << 32 | merged)) * 0x9E3779B97F4A7C15 & WORD_64
    mixed = (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93 & WORD_64
    return (mixed ^ mixed >> 32) >> 11 < dropout * 2**53


def merge_segment(segment: str, pieces: Pieces, key: int = 0, dropout: float = 0.0) -> list[int]:
    """Ids of one segment of any length. Of two merges with equal scores the left one goes first."""
    parts: list[str | None] = list(segment)
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    scores = pieces.scores
    agenda = [
        (-scores[pair], i, pair) for i, pair in enumerate(map(str.__add__, segment, segment[1:])) if pair in scores
    ]
    heapify(agenda)
    while agenda:
        _, left, merged = heappop(agenda)
        if parts[left] is None:
            continue
        right = after[left]
        if right >= len(parts) or parts[left] + parts[right] != merged:
            continue
        if skipped(key, left, pieces.ids[merged], dropout):
            continue
        parts[left], parts[right] = merged, None
        after[left] = right = after[right]
        if right < len(parts):
            before[right] = left
            if (pair := merged + parts[right]) in scores:
                heappush(agenda, (-scores[pair], left, pair))
        if (first := before[left]) >= 0 and (pair := parts[first] + merged) in scores:
            heappush(agenda, (-scores[pair], first, pair))
    ids = []
    for part in parts:
        if part in pieces.ids:
            ids.append(pieces.ids[part])
        elif part is not None:
            ids.extend(pieces.byte_ids[b] for b in part.encode("utf-8", "surrogatepass"))
    return ids


class Merges:
    """All merges of a vocabulary as arrays, to merge many short words side by side.

    ``pairs`` holds the pairs of ids that merge, sorted; ``made`` the merged ids; ``turns`` their places in the
    order of scores. ``letters`` gives the id of a character, or -1.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.letters = np.full(0x110000, -1, np.int64)
        order = {score: turn for turn, score in enumerate(sorted(set(pieces.scores.values()), reverse=True))}
        found = []
        for piece, i in pieces.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
            for cut in range(1, len(piece)):
                if (a := pieces.ids.get(piece[:cut])) is not None and (b := pieces.ids.get(piece[cut:])) is not None:
                    found.append((a << 32 | b, i, order[pieces.scores[piece]]))
        self.pairs, self.made, turns = np.array(sorted([*found, (2**63 - 1, 0, 0)]), np.int64).T.copy()
        self.turns = (turns * SHORT).astype(np.int32)

    def candidates(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Agenda entry (turn, then place) and merged id of each pair; UNUSED where it doesn't merge."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        entry = np.where((self.pairs[at] == pair) & (right >= 0), self.turns[at] + place, UNUSED)
        return entry.astype(np.int32), self.made[at]

    def merge(self, words: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words of at most SHORT known characters, end to end, and the number of ids of each.

        The third array has a column for each merge that came up: the word's number, the place and the merged id.
        The words are the columns of the arrays. Each turn takes the best entry of every word's agenda.
        """
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        filled = np.arange(width)[:, None] < lengths
        parts = np.full((width + 1, n), -1, np.int64)  # the last row stands for the places outside the words
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        parts[:-1].T[filled.T] = self.letters[letters]
        places = np.arange((width + 1) * n).reshape(width + 1, n)
        after, before = np.roll(places, -1, 0).ravel(), np.roll(places, 1, 0).ravel()
        agenda, made = np.full((width + 1, n), UNUSED, np.int32), np.zeros((width + 1, n), np.int64)
        agenda[:-1], made[:-1] = self.candidates(parts[:-1], parts[1:], np.arange(width)[:, None])
        steps = [np.zeros((3, 0), np.int64)]
        flat, entries, merged = parts.ravel(), agenda.ravel(), made.ravel()
        while True:
            best = agenda.min(0)
            word = np.flatnonzero(best != UNUSED)
            if not len(word):
                break
            place = best[word].astype(np.int64) % SHORT
            left = place * n + word
            entries[left] = UNUSED
            steps.append(np.stack((word, place, merged[left])))
            if dropout:
                skip = skipped(keys[word], place.astype(np.uint64), merged[left].astype(np.uint64), dropout)
                left = left[~skip]
            right = after[left]
            piece, end, first = merged[left], after[right], before[left]
            flat[left], flat[right], entries[right] = piece, -1, UNUSED
            after[left], before[end] = end, left
            entries[left], merged[left] = self.candidates(piece, flat[end], left // n)
            entries[first], merged[first] = self.candidates(flat[first], piece, first // n)
        rest = parts[:-1].T
        kept = rest >= 0
        return rest[kept].astype(np.int32), kept.sum(1), np.concatenate(steps, 1)


class Encoder:
    """Encodes texts under one seed."""

    def __init__(self, pieces: Pieces, seed: int = 0, dropout: float = 0.1):
        self.pieces, self.seed, self.dropout = pieces, seed, dropout
        self.merges = Merges(pieces)
        self.known = frozenset(p for p in pieces.ids if len(p) == 1)

    def merge_blocks(self, words: np.ndarray, keys: np.ndarray, dropout: float):
        """Like ``Merges.merge`` for any number of words, with the words in order of their lengths, which comes first."""
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
        ids, sizes, steps = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros((3, 0), np.int64)]
        for start in range(0, len(words), BLOCK):
            block = order[start : start + BLOCK]
            found, number, met = self.merges.merge(words[block].tolist(), keys[block], dropout)
            met[0] = block[met[0]]
            ids.append(found)
            sizes.append(number)
            steps.append(met)
        return order, np.concatenate(ids), np.concatenate(sizes), np.concatenate(steps, 1)

    def disturbed(self, codes: np.ndarray, keys: np.ndarray, steps: np.ndarray, words: int) -> np.ndarray:
        """Which occurrences skip one of their word's merges (``steps``); ``codes`` are the numbers of the words."""
        _, place, merged = steps[:, np.argsort(steps[0], kind="stable")].astype(np.uint64)
        count = np.bincount(steps[0], minlength=words)
        first, size = (np.cumsum(count) - count)[codes], count[codes]
        owner = np.repeat(np.arange(len(codes)), size)
        step = np.arange(len(owner)) + np.repeat(first - np.cumsum(size) + size, size)
        found = np.zeros(len(codes), bool)
        found[owner[skipped(keys[owner], place[step], merged[step], self.dropout)]] = True
        return found

    def encode_words(self, words: np.ndarray, keys: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of segments, each under its key; where each one's ids start, and their number."""
        keys = np.broadcast_to(np.asarray(keys, np.uint64), len(words))
        codes, different = pd.factorize(words)
        plain = np.fromiter((len(w) <= SHORT and self.known.issuperset(w) for w in different), bool, len(different))
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)

        short = np.flatnonzero(plain)
        number = np.cumsum(plain) - 1  # of a plain word among the plain ones
        order, shared, size, steps = self.merge_blocks(different[short], np.zeros(len(short), np.uint64), 0.0)
        own_size, own_start = np.zeros(len(short), np.int64), np.zeros(len(short), np.int64)
        own_size[order], own_start[order] = size, np.cumsum(size) - size
        mine = np.flatnonzero(plain[codes])
        sizes[mine], starts[mine] = own_size[number[codes[mine]]], own_start[number[codes[mine]]]
        ids, at = [shared], len(shared)

        if self.dropout:
            again = mine[self.disturbed(number[codes[mine]], keys[mine], steps, len(short))]
            order, found, size, _ = self.merge_blocks(words[again], keys[again], self.dropout)
            sizes[again[order]], starts[again[order]] = size, at + np.cumsum(size) - size
            ids.append(found)
            at += len(found)

        for i in np.flatnonzero(~plain[codes]):
            found = [
                piece
                for n, part in enumerate(self.pieces.parts(words[i]))
                for piece in merge_segment(part, self.pieces, int(keys[i]) + n * PART & WORD_64, self.dropout)
            ]
            sizes[i], starts[i] = len(found), at
            ids.append(np.array(found, np.int32))
            at += len(found)
        return np.concatenate(ids), starts, sizes

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        found: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
        parts = pd.Series(np.cumsum([len(t) for t in texts], dtype=np.int64) // BATCH_CHARS)
        for rows in parts.groupby(parts).indices.values():
            segments = [text_segments(texts[i]) for i in rows]
            counts = np.array([len(s) for s in segments])
            ends = np.cumsum(counts)
            if not ends[-1]:
                continue
            hashes = [xxhash.xxh64_intdigest(texts[i].encode("utf-8", "surrogatepass"), self.seed) for i in rows]
            place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            keys = (np.repeat(np.array(hashes, np.uint64), counts) + place.astype(np.uint64)) * np.uint64(PART)
            words = np.array([s for part in segments for s in part], object)
            ids, starts, size = self.encode_words(words, keys ^ keys >> np.uint64(32))
            stops = np.cumsum(size)
            joined = ids[np.repeat(starts - stops + size, size) + np.arange(stops[-1])]
            bounds = np.concatenate([[0], stops])[ends]
            for i, text_ids in zip(rows, np.split(joined, bounds[:-1])):
                found[i] = text_ids
        return found

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that was encoded to ``ids``, under any seed and dropout."""
    return b"".join(map(pieces.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=1)
def shared_encoder(tokenizers: str | None, seed: int, dropout: float) -> Encoder:
    """The encoder of this worker, whose tables serve all its tasks."""
    return Encoder(load_pieces(tokenizers), seed, dropout)


def encode_documents(
    docs: DataFrame, seed: int = 0, dropout: float = 0.1, tokenizers: str | None = None
) -> DataFrame:
    """Ids of every document: doc_id, n_ids, ids and restored (decoding gives the text back).

    A missing or empty text has no ids. A ``▁`` in a text, which the plain tokenizer would turn into a space,
    is spelled in bytes. ``dropout`` is the share of merges skipped; without any the ids are
    those of the plain tokenizer. Only doc_id and text are read; repeated rows get equal ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizers, seed, dropout)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = encoder.encode_all(texts)
            restored = [decode(i, encoder.pieces) == t for i, t in zip(found, texts)]
            sizes = np.array([len(i) for i in found], np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
            columns = [batch["doc_id"], pa.array(sizes), ids, pa.array(restored)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_ids", "ids", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_ids int, ids array<int>, restored boolean"
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the table ``documents``, encoded with a tenth of the merges skipped."""
    return encode_documents(read_table(spark, base_dir, "documents"))
