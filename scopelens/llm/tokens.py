"""Words, hashes and shingles of one text, computed on its UTF-8 bytes with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All hashes are 64 bits wide, depend on the bytes
alone and are the same on every machine.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Lower case, and ASCII punctuation as white space.
PLAIN = LOWER.copy()
PLAIN[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = 0x20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(1 << 16, 1 << int(n).bit_length())
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; null counts as empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each span; equal spans hash alike wherever they lie."""
    power, inverse = powers_to(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` consecutive values; none if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:len(hashes) - n + 1 + i]
    return mix(out)


def word_hashes(text: str | None, lower: bool = False, plain: bool = False) -> np.ndarray:
    """A hash per word, in lower case if wanted; ``plain`` also parts words at punctuation."""
    data = text_bytes(text)
    if lower or plain:
        data = (PLAIN if plain else LOWER)[data]
    return span_hashes(data, *word_spans(data))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's ``words``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes = word_hashes(text, lower=True)
    if 0 < len(hashes) < words:
        return windows(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(windows(hashes, words))
