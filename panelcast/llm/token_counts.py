"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a text segment in one pass. Dynamic programming then
carries only the best score and its number of pieces to each place, not the pieces themselves.

The vocabulary is that of a BPE model, whose scores are the ranks of its merges and stand in for log
probabilities. So the counts differ from those of the model's own encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelcast.llm.pieces import SPACE, Pieces, load_pieces, text_segments
from panelcast.sources.tables import read_table

REMEMBERED = 1_000_000


class Counter(dict):
    """Number of tokens by segment. New segments are counted on first use and kept up to a fixed number.

    Ties go as in the tokenizer: of two equally good ways to a place, the one with the longer last piece
    wins. A character that is in no piece counts as one token for each of its bytes.
    """

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.parts = pieces.parts
        self.single = {piece for piece in pieces.scores if len(piece) == 1}

    def __missing__(self, segment: str) -> int:
        parts = self.parts(segment)
        tokens = sum(map(self.__getitem__, parts)) if len(parts) > 1 else self.best_count(segment)
        if len(self) < REMEMBERED and len(segment) < 40:
            self[segment] = tokens
        return tokens

    def best_count(self, segment: str) -> int:
        if segment not in self.single and len(segment) == 1:
            return len(segment.encode("utf-8", "surrogatepass"))
        best, count, reached = [0.0] * (len(segment) + 1), [0] * (len(segment) + 1), 0
        for last, (length, score) in self.automaton.iter(segment):  # by end, the longest piece first
            end = last + 1
            total = best[end - length] + score
            if end != reached or total > best[end]:
                best[end], count[end], reached = total, count[end - length] + 1, end
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text, in which the tokenizer takes its own sign for a space as one."""
        return sum(map(self.__getitem__, text_segments((text or "").replace(SPACE, " "))))


def count_tokens(tokenizers: str | None = None):
    """Column function: number of tokens of a text column; 0 for a missing or empty text."""

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(load_pieces(tokenizers))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document: doc_id, n_tokens."""
    return read_table(spark, base_dir, "documents").select("doc_id", count_tokens()("text").alias("n_tokens"))
