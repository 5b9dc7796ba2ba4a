"""Sets of hashed word runs (shingles) of whole texts, for many texts at once."""

from __future__ import annotations

import numpy as np

from spendlens.llm.common import mix64

BASE = 0x9E3779B97F4A7C15
#: A random 64-bit value for each byte.
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: ASCII white space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of stretches of bytes, equal for equal stretches wherever they stand.

    Sums of byte values times powers of an odd base, modulo 2^64; the base's inverse moves each to place 0.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _powers(pow(BASE, -1, 1 << 64), len(data))[starts])


def shingle_sets(run: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text of a run: A-Z lower-cased, cut at ASCII white space.

    A text with fewer than ``words`` words has its whole sequence as one shingle; one without words has none.
    """
    data = np.frombuffer(b" " + b" ".join(run).lower() + b" ", np.uint8)
    inside = ~SPACE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    hashes = run_hashes(data, starts, ends)
    borders = np.searchsorted(starts, 1 + np.cumsum([0, *(len(t) + 1 for t in run)]))
    joined = hashes[: max(0, len(hashes) - words + 1)]
    for k in range(1, words):
        joined = mix64(joined) + hashes[k : k + len(joined)]
    sets = []
    for first, last in zip(borders[:-1], borders[1:]):
        if last - first >= words:
            sets.append(np.unique(joined[first : last - words + 1]))
        elif last > first:
            whole = np.uint64(last - first)
            for h in hashes[first:last]:
                whole = mix64(np.array([whole]))[0] ^ h
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
