"""Two Bloom filters over hashes: seen at least once, and seen at least twice."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from spendlens.llm.common import mix64

#: Bits for each hash: at most 5 % of those seen once then meet two bits that others have set.
BITS_PER_HASH = 8
#: Largest filter that tasks hold (128 MB). Beyond what it serves, hashes are dealt into parts with a filter each.
LARGEST_FILTER = 1 << 30
#: Bits of one piece of a filter; tasks send the set bits of each piece as 16-bit numbers.
PIECE = 1 << 16


def _bits(hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    """The two bits of each hash, as rows."""
    return np.stack([hashes, hashes >> np.uint64(32)]) & np.uint64(filter_bits - 1)


def maybe_repeated(hashes: np.ndarray, seen_twice: np.ndarray) -> np.ndarray:
    """False for hashes that were certainly seen once only."""
    bits = _bits(hashes, 8 * len(seen_twice))
    return ((seen_twice[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def seen_twice_filter(texts: DataFrame, hashes_of: Callable[[pd.Series], np.ndarray], filter_bits: int) -> np.ndarray:
    """The filter of hashes seen at least twice in the only column of ``texts``, as packed bits.

    A task knows how often it saw a hash itself; a bit that several tasks set for a hash seen
    once counts as seen twice when the tasks' filters are merged.
    """

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = [hashes_of(batch.iloc[:, 0]) for batch in batches]
        hashes, times = np.unique(np.concatenate([*known, np.empty(0, np.uint64)]), return_counts=True)
        for twice in (False, True):
            bits = np.unique(_bits(hashes[times > 1] if twice else hashes, filter_bits))
            pieces, starts = np.unique(bits // PIECE, return_index=True)
            places = [p.astype(np.uint16).tobytes() for p in np.split(bits % PIECE, starts[1:])]
            yield pd.DataFrame({"piece": pieces.astype(np.int64), "twice": twice, "places": places[: len(pieces)]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = {}, {}
        for batch in batches:
            for piece, is_twice, places in batch.itertuples(index=False):
                at = np.frombuffer(places, np.uint16)
                ones = once.setdefault(piece, np.zeros(PIECE, bool))
                twos = twice.setdefault(piece, np.zeros(PIECE, bool))
                if is_twice:
                    twos[at] = True
                else:
                    twos[at] |= ones[at]
                    ones[at] = True
        for piece, bits in twice.items():
            if bits.any():
                yield pd.DataFrame({"piece": [piece], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    parts = texts.mapInPandas(seen, "piece long, twice boolean, places binary")
    found = np.zeros(filter_bits // 8, np.uint8)
    for piece, bits in parts.repartition("piece").mapInPandas(merged, "piece long, bits binary").toLocalIterator():
        found[piece * PIECE // 8 : (piece + 1) * PIECE // 8] = np.frombuffer(bits, np.uint8)
    return found


def repeat_tests(
    texts: DataFrame, hashes_of: Callable[[pd.Series], np.ndarray], hashes: int, largest: int = LARGEST_FILTER
) -> list[Callable[[np.ndarray], np.ndarray]]:
    """Tests that tell, for an array of hashes, which may occur twice or more in the only column of ``texts``.

    Their filters have room for ``hashes`` of them, so the share that is suspected wrongly does not
    grow with the table. A hash that occurs twice passes exactly one of the tests. Each filter is made by one
    pass over ``texts``, and up to a few hundred million hashes need just one.
    """
    wanted = max(PIECE, BITS_PER_HASH * hashes)
    parts = -(-wanted // largest)
    bits = max(PIECE, 1 << (-(-wanted // parts) - 1).bit_length())

    def test(part: int) -> Callable[[np.ndarray], np.ndarray]:
        def own(found: np.ndarray) -> np.ndarray:
            return mix64(found) % np.uint64(parts) == part if parts > 1 else np.ones(len(found), bool)

        def own_hashes(batch: pd.Series) -> np.ndarray:
            found = hashes_of(batch)
            return found[own(found)]

        seen_twice = seen_twice_filter(texts, own_hashes, bits)
        return lambda found: maybe_repeated(found, seen_twice) & own(found)

    return [test(part) for part in range(parts)]
