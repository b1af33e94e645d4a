"""Vectorised hashing of words and shingles, for functions that run inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Odd multipliers below 2^64, with no structure of their own.
BASE = 0x9E3779B97F4A7C15
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
PIECE_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * MIX_1
    h = (h ^ (h >> np.uint64(27))) * MIX_2
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i below ``size``."""
    grow = np.full(size, BASE, dtype=np.uint64)
    shrink = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    grow[0] = shrink[0] = 1
    return np.cumprod(grow), np.cumprod(shrink)


def _hash_piece(data: np.ndarray) -> np.ndarray:
    separator = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(separator, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(data)).bit_length())
    grow, shrink = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * grow[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * shrink[starts])


def word_hashes(text: str | None, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order; words are runs without ASCII white space, A-Z lower-cased unless ``fold`` is off.

    Long texts are hashed in pieces cut between words, so memory follows the number of words.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    data = data.lower() if fold else data
    pieces, at = [], 0
    while len(data) - at > PIECE_BYTES:
        cut = max(data.rfind(s, at, at + PIECE_BYTES) for s in (b" ", b"\n"))
        if cut <= at:
            found = [c for s in (b" ", b"\n") if (c := data.find(s, at + PIECE_BYTES)) > 0]
            cut = min(found, default=len(data) - 1)
        pieces.append(_hash_piece(np.frombuffer(data, np.uint8, cut + 1 - at, at)))
        at = cut + 1
    if at < len(data):
        pieces.append(_hash_piece(np.frombuffer(data, np.uint8, len(data) - at, at)))
    return np.concatenate(pieces) if pieces else np.empty(0, dtype=np.uint64)


def range_hasher(words: np.ndarray):
    """A function of starts and ends: a 64-bit hash of the words of each range, equal for equal words wherever they stand."""
    grow, shrink = _powers(1 << max(20, len(words).bit_length()))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum((words | np.uint64(1)) * grow[: len(words)], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * shrink[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(rolled))
