"""Fast 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

_BYTE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case, split at blanks) and the end of each text among them."""
    raw = [t.encode() for t in texts]
    data = _LOWER[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    ends = np.cumsum([len(x) + 1 for x in raw])
    inner = np.flatnonzero(~_BLANK[data])
    if not len(inner):
        return np.zeros(0, np.uint64), np.zeros(len(raw), np.int64)
    first = np.flatnonzero(np.diff(inner, prepend=-2) != 1)
    lengths = np.diff(first, append=len(inner))
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    place = np.arange(len(inner)) - np.repeat(first, lengths)
    word = mix64(np.add.reduceat(_BYTE[data[inner]] * powers[place], first))
    return word, np.searchsorted(inner[first], ends)
