"""A SentencePiece vocabulary, and the independent segments into which it divides a text."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
SPACE = "▁"

# No piece goes on after a word's end or over a line break, so these parts are tokenized on their own.
SEGMENT = re.compile(r" *[^ \n]+| +|\n")


class Pieces(NamedTuple):
    """Ids and scores of the pieces, spelled with plain spaces; ids of single bytes; bytes by id.

    ``joined`` holds all pairs of characters that stand side by side in a piece.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    spelled: list[bytes]
    joined: frozenset[str]

    def parts(self, segment: str) -> list[str]:
        """The segment, cut between characters that no piece has side by side."""
        cuts = [i for i, pair in enumerate(map(str.__add__, segment, segment[1:]), 1) if pair not in self.joined]
        return [segment[a:b] for a, b in zip([0, *cuts], [*cuts, len(segment)])] if cuts else [segment]


@lru_cache(maxsize=2)
def load_pieces(folder: str | None = None) -> Pieces:
    """The vocabulary in a folder of tokenizer files (default: ``TOKENIZER_DIR``)."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))
    ids, scores, byte_ids, spelled = {}, {}, [], []
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids.append(i)
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i):
            spelled.append(b"")
        else:
            text = piece.replace(SPACE, " ")
            ids[text], scores[text] = i, model.get_score(i)
            spelled.append(text.encode())
    joined = frozenset(pair for piece in ids for pair in map(str.__add__, piece, piece[1:]))
    return Pieces(ids, scores, byte_ids, spelled, joined)


def text_segments(text: str) -> list[str]:
    """The segments of a text, which starts with one extra space unless it is empty."""
    return SEGMENT.findall(f" {text}") if text else []
