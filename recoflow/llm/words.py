"""Hash every word of a batch of texts at once with NumPy.

A word is a run of bytes between gaps, with A-Z lower-cased.  Gaps are white space and, on demand,
ASCII punctuation.  Each word gets a 64-bit hash that is the same in every process.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20  # bytes hashed in one step, which bounds memory

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = SPACE.copy()
PUNCTUATION[:128] = [not chr(c).isalnum() for c in range(128)]


class Words(NamedTuple):
    """Hashes of all words; those of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


class Places(NamedTuple):
    """Where words start and end in the joined bytes of the texts."""

    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for positions below ``n``."""
    size = max(_BLOCK, 1 << (n - 1).bit_length()) if n else _BLOCK
    if size not in _POWERS:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _POWERS.clear()
        _POWERS[size] = _powers(_BASE, size), _powers(inverse, size)
    return _POWERS[size]


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array without nulls, and where each text starts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> Places:
    """Find the runs of bytes that are no gaps; a text's end also ends its last word."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a text starts here
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return Places(np.flatnonzero(starts), np.flatnonzero(ends) + 1)


def hash_words(texts: pa.Array, gaps: np.ndarray = SPACE) -> Words:
    """Hash the words of each text of a binary array; ``gaps`` marks the bytes between words."""
    raw, offsets = bytes_and_offsets(texts)
    places = find_words(raw, offsets, gaps)
    return Words(hash_places(LOWER[raw], places), np.searchsorted(places.starts, offsets))


def hash_places(data: np.ndarray, places: Places) -> np.ndarray:
    """Hash the bytes of each place."""
    starts, ends = places
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _power_tables(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[:high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(hashes)


def windows(words: Words, width: int) -> Words:
    """Hash each run of ``width`` words of a text; a shorter text with words is one run of its own."""
    hashes, first = words
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    total = np.zeros(len(hashes), dtype=np.uint64)
    step = np.uint64(0xBF58476D1CE4E5B9)
    power = np.uint64(1)
    with np.errstate(over="ignore"):
        for k in range(width):
            if k < len(hashes):
                total[:len(hashes) - k] += hashes[k:] * power
            power *= step
        for i in short:  # the run stops where the text does
            own, power = np.uint64(0), np.uint64(1)
            for h in hashes[first[i]:first[i + 1]]:
                own += h * power
                power *= step
            total[first[i]] = own
    keep = np.ones(len(hashes), dtype=bool)
    for k in range(1, width):  # runs that would cross into the next text
        last = first[1:] - k
        last = last[last > first[:-1]] if k else last
        keep[last] = False
    keep[first[:-1][short]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return Words(mix(total[keep]), kept[first])
