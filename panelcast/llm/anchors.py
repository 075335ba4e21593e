"""Cutting bytes into overlapping segments at places that depend on the content alone.

Of every window of ``MATCH`` bytes the ``GRAM``-byte string with the smallest hash is the anchor.
Neighbouring windows with the same anchor form a segment. Equal windows have the same anchor at the same
place, wherever they stand, so a window can only repeat in segments with an equal anchor.
"""

from __future__ import annotations

import numpy as np

MATCH, GRAM = 200, 64
WINDOWS = MATCH - GRAM + 1

# Longer texts are cut into overlapping chunks, so that a place fits into the low bits of a hash.
PLACE_BITS = 20
CHUNK = 1 << PLACE_BITS
PLACES = np.uint64(CHUNK - 1)

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


POWERS = powers(BASE, CHUNK + 1)
INVERSES = powers(pow(BASE, -1, 1 << 64), CHUNK + 1)


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def _segments(data: np.ndarray) -> tuple[np.ndarray, ...]:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * POWERS[: len(data)])))
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * INVERSES[: len(data) - GRAM + 1])
    least = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < WINDOWS:
        step = min(width, WINDOWS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & PLACES).astype(np.int64)
    changes = np.flatnonzero(np.diff(places)) + 1
    first = np.concatenate(([0], changes))
    last = np.concatenate((changes - 1, [len(places) - 1]))
    anchor = places[first]
    return grams[anchor], first, last + MATCH, anchor - first


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor hash, start, end and anchor's distance from the start, for every segment.

    Each window of ``MATCH`` bytes lies in one segment; a shorter text has none.
    """
    data = np.frombuffer(text, np.uint8)
    found = []
    for at in range(0, max(1, len(data) - MATCH + 1), CHUNK - MATCH + 1):
        chunk = data[at : at + CHUNK]
        if len(chunk) >= MATCH:
            anchor, start, end, lead = _segments(chunk)
            found.append((anchor, start + at, end + at, lead))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(column) for column in zip(*found))
