"""Finding benchmark items in training texts, exact, edited or paraphrased.

Two neighbouring words of an item are a seed where a text has them next to each other or with
one word between. A passage that gives half of an item away holds about a third of its seeds,
so the rarest two thirds are enough to meet every such passage. The text around a seed is
aligned with the item by the Smith-Waterman method, and its score against a perfect copy's
tells how much of the item the text gives away.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from spendlens.llm.bloom import PIECE, maybe_repeated, seen_twice_filter
from spendlens.llm.common import mix64, packed, replaced, stored
from spendlens.llm.near_duplicates import row_id

MATCH, MISMATCH, GAP = 2, -1, -1
#: Filter bits for each seed: of the word pairs that are none, fewer than one in 4,000 then look like one.
BITS_PER_SEED = 128
LEAKS = "array<struct<item_id:long,score:double,first_word:long,last_word:long>>"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, without punctuation at their ends."""
    if not isinstance(text, str):
        return []
    found = (w.strip(b".,;:!?\"'()[]") for w in text.encode("utf-8", "replace").lower().split())
    return [w for w in found if w]


def _codes(text: str | None) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _pairs(codes: np.ndarray, apart: int) -> np.ndarray:
    return codes[:-apart] << np.uint64(32) | codes[apart:]


def item_seeds(text: str) -> np.ndarray:
    """An item's seeds: its neighbouring words, the outer two of three as well, or its only word."""
    codes = _codes(text)
    if len(codes) == 1:
        return codes
    return np.concatenate([_pairs(codes, 1), _pairs(codes, 2)]) if len(codes) == 3 else _pairs(codes, 1)


def text_seeds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """All that can meet an item's seed in a text, and the word at which each begins."""
    codes = _codes(text)
    found = [codes, _pairs(codes, 1), _pairs(codes, 2)]
    return np.concatenate(found), np.concatenate([np.arange(len(f)) for f in found])


def seeds_needed(words: int, min_score: float) -> int:
    """How many of an item's seeds decide: a passage that scores ``min_score`` holds one of any so many.

    Between two matched words stands nothing or one inserted word (a seed), a changed or left-out word
    of the item, or two or more inserted words. The score bounds how many of the latter there are.
    """
    if words <= 3:
        return 3
    matched = np.arange(math.ceil(min_score * words), words + 1)
    errors = np.floor(MATCH * matched - min_score * MATCH * words + 1e-9).clip(0)
    changed = np.minimum(words - matched, errors)
    held = matched - 1 - changed - (errors - changed) // 2
    return words - max(1, int(held.min(initial=words)))


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman: best local score of an item in a passage, and the passage's first and last aligned word.

    One row per item word. Gaps within a row follow from a running maximum, so a row needs no inner loop.
    """
    n = len(passage)
    slope = np.arange(n + 1) * -GAP
    above, starts = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        row, origin = np.maximum(above + GAP, 0), starts.copy()
        diagonal = above[:-1] + step
        better = diagonal > row[1:]
        row[1:][better], origin[1:][better] = diagonal[better], starts[:-1][better]
        origin[row == 0] = np.flatnonzero(row == 0)
        lifted = row + slope
        reach = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == reach, np.arange(n + 1), 0))
        above, starts = reach - slope, origin[source]
        at = int(above.argmax())
        if above[at] > best[0]:
            best = (int(above[at]), int(starts[at]), at - 1)
    return best


def find_leak(words: Sequence[bytes], item: Sequence[bytes], seeds: Sequence[int], min_score: float) -> tuple[float, int, int] | None:
    """The best passage around ``seeds``, sorted places in a text, that gives an item away: (score, first word, last word)."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(item), 1)}
    coded, counts = np.array([numbers[w] for w in item]), Counter(item)
    reach = len(item) + math.ceil(MATCH * (1 - min(min_score, 1)) * len(item)) + 2
    wanted, best, low, high = min_score * MATCH * len(item), (0, 0, 0), None, 0
    for at in [*seeds, None]:
        if low is not None and (at is None or at - reach > high):
            passage = words[low:high]
            if MATCH * (Counter(passage) & counts).total() >= wanted:
                score, first, last = align(np.array([numbers.get(w, 0) for w in passage]), coded)
                best = max(best, (score, low + first, low + last), key=lambda b: b[0])
            low = None
        if at is not None:
            low = max(0, at - reach) if low is None else low
            high = min(len(words), at + reach)
    return (best[0] / (MATCH * len(item)), best[1], best[2]) if best[0] >= max(wanted, 1) else None


def all_seeds(items: DataFrame, min_score: float) -> DataFrame:
    """Every seed of each item, as (``seed``, ``item``), and how many of the item's seeds are ``needed``."""

    def of_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["item_text"]):
                seeds = item_seeds(text)
                yield pd.DataFrame({"seed": seeds.view(np.int64), "item": item, "needed": seeds_needed(len(words_of(text)), min_score)})

    return items.select("item", "item_text").mapInPandas(of_items, "seed long, item long, needed int")


def seed_filter(seeds: DataFrame, largest: int) -> np.ndarray:
    """A Bloom filter that knows every ``seed``. It has room for their number, up to ``largest`` bits."""
    bits = min(largest, max(PIECE, 1 << (BITS_PER_SEED * seeds.count() - 1).bit_length()))
    return seen_twice_filter(seeds.select("seed"), lambda s: np.repeat(mix64(s.to_numpy(np.int64).view(np.uint64)), 2), bits)


def rare_seeds(seeds: DataFrame, met: DataFrame) -> DataFrame:
    """The ``seeds`` to look for, as (``seed``, ``item``): of each item as many as are needed, the rarest first.

    ``met`` has a row for each place of the texts at which a ``seed`` stands.
    """
    counts = met.groupBy("seed").agg(F.count("*").alias("n"))
    rarest_first = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "seed")
    ranked = seeds.join(counts, "seed", "left").withColumn("rank", F.row_number().over(rarest_first))
    return ranked.where("rank <= needed").select("seed", "item").distinct()


def _marked(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_score: float = 0.5,
    filter_bits: int = 1 << 28,
) -> DataFrame:
    """The rows of ``docs`` as ``doc``, and their ``leaks``."""
    named = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("item_text")).dropna()
    items = named.groupBy("item_text").agg(F.collect_list("item_id").alias("ids")).withColumn("item", F.monotonically_increasing_id())
    items = stored(items, "benchmark_items")
    seeds = stored(all_seeds(items, min_score), "benchmark_seeds")
    sought = seed_filter(seeds, filter_bits)

    def meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                some, found = batch.iloc[first : first + 100], []
                for value in some["text"]:
                    codes, places = text_seeds(value)
                    hit = maybe_repeated(mix64(codes), sought)
                    found.append((codes[hit].view(np.int64), places[hit]))
                codes, places = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"id": some["id"].repeat([len(c) for c, _ in found]).array, "seed": codes, "at": places})

    @F.pandas_udf(LEAKS)
    def leaks_of(texts: pd.Series, candidates: pd.Series) -> pd.Series:
        answers = []
        for value, met in zip(texts, candidates):
            words, leaks = words_of(value), []
            for c in met if met is not None else ():
                if leak := find_leak(words, words_of(c["item_text"]), sorted(c["places"]), min_score):
                    leaks += [(i, *leak) for i in c["ids"]]
            answers.append(sorted(leaks))
        return pd.Series(answers, dtype=object)

    plain = [f.name for f in docs.schema if isinstance(f.dataType, AtomicType)]
    rows = packed(docs).withColumn("id", row_id(*plain))
    met = rows.select("id", F.col("doc")[text].alias("text")).mapInPandas(meetings, "id binary, seed long, at int")
    met = stored(met, "seeds_met")
    pairs = met.join(stored(rare_seeds(seeds, met), "rare_seeds"), "seed").groupBy("id", "item").agg(F.collect_set("at").alias("places"))
    candidates = pairs.join(items, "item").groupBy("id").agg(F.collect_list(F.struct("item_text", "ids", "places")).alias("candidates"))
    joined = rows.join(candidates, "id", "left")
    suspect = F.when(F.col("candidates").isNotNull(), F.col("doc")[text])
    return joined.select("doc", leaks_of(suspect, "candidates").alias("leaks"))


def with_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add to every row of ``docs`` the benchmark items that its text gives away.

    ``options`` name the columns ``text`` of ``docs`` and ``item_id`` and ``item_text`` of ``benchmark``, and
    set ``min_score`` (0.5) and ``filter_bits``.
    Returns the columns of ``docs`` with ``leaks`` behind them, an array of (``item_id``, ``score`` from
    ``min_score`` to 1, ``first_word``, ``last_word``); an input column of that name is replaced. Null and
    empty texts have no leaks. Items with a null id or without words match nothing; of an item of two
    words both must stand together. With a ``min_score`` of 0.5 or more, every other passage that
    reaches it is found. Repeated items are each reported. Texts and items meet in joins; only a
    Bloom filter is held in memory, which grows with the benchmark up to ``filter_bits``.
    """
    return replaced(_marked(docs, benchmark, **options), ["leaks"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that give no benchmark item away."""
    return _marked(docs, benchmark, **options).where(F.size("leaks") == 0).select("doc.*")
