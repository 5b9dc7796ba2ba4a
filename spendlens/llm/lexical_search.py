"""Ranked lexical search of many queries at once, sharing the sums that queries have in common.

What a term adds to a document's score is the same for every query that holds the term. Terms
that several queries hold are therefore added up once per document: neighbouring terms of the
queries are merged into shared sums, those again into larger ones, and a query's score is the sum
of the few that it ends up with. Documents are read once, into the terms that some query holds.
Scores are made in blocks inside the tasks; only each task's best documents are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import packed, stored

#: Terms of all queries of one block. Documents are read once per block, so that its plan fits every task.
BLOCK_TERMS = 500_000
#: Numbers that a task holds at once while it scores.
CELLS = 1 << 22

#: Bytes as terms have them: A-Z lower-cased, all other ASCII but letters and digits as a space.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all characters beyond ASCII, as UTF-8 with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split(b" ") if isinstance(text, str) else []


def counted_terms(text: str | None) -> Counter:
    """How often each term stands in a text."""
    counts = Counter(terms_of(text))
    del counts[b""]
    return counts


@dataclass(frozen=True)
class SharingPlan:
    """Sums to make for one document after the other: first of two earlier numbers each, then one per query.

    Numbers below ``terms`` are what the terms add; ``pairs`` gives level by level the two numbers
    that each further one adds up. ``queries`` has the numbers whose sum is a query's score.
    """

    terms: int
    pairs: list[np.ndarray]
    queries: list[list[int]]

    @property
    def numbers(self) -> int:
        return self.terms + sum(len(level) for level in self.pairs)

    def scores(self, added: np.ndarray) -> np.ndarray:
        """The scores, one row per query, from what each term (row) adds in each document (column)."""
        sums = np.empty((self.numbers, added.shape[1]), np.int64)
        sums[: self.terms] = added
        done = self.terms
        for level in self.pairs:
            sums[done : done + len(level)] = sums[level[:, 0]] + sums[level[:, 1]]
            done += len(level)
        return np.stack([sums[numbers].sum(axis=0) for numbers in self.queries])


def sharing_plan(queries: Sequence[Sequence[int]], terms: int) -> SharingPlan:
    """Merge neighbouring terms that several queries share until no two queries share a pair.

    A term may stand in a query several times. The terms of each query are first ordered by how many
    queries hold them, so that frequent ones meet as neighbours.
    """
    held = Counter(t for query in queries for t in set(query))
    rows = [sorted(query, key=lambda t: (-held[t], t)) for query in queries]
    levels, numbers = [], terms
    while True:
        users = Counter(pair for row in rows for pair in set(zip(row, row[1:])))
        merged: dict[tuple[int, int], int] = {}
        for at, row in enumerate(rows):
            short, i = [], 0
            while i < len(row):
                pair = tuple(row[i : i + 2])
                # Of two overlapping pairs, the one that more queries share is merged.
                if users[pair] > 1 and users[pair] >= users[tuple(row[i + 1 : i + 3])]:
                    short.append(merged.setdefault(pair, numbers + len(merged)))
                    i += 2
                else:
                    short.append(row[i])
                    i += 1
            rows[at] = short
        if not merged:
            return SharingPlan(terms, levels, rows)
        levels.append(np.array(list(merged)))
        numbers += len(merged)


def _term_table(docs: DataFrame, key: str, text: str, places: dict[bytes, int]) -> DataFrame:
    """Per row with at least one term: its key, number of terms, and the searched ones with their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, body in batch.itertuples(index=False):
                counts = counted_terms(body)
                if counts:
                    found = [(places[t], n) for t, n in counts.items() if t in places]
                    rows.append((name, sum(counts.values()), [p for p, _ in found], [n for _, n in found]))
            yield pd.DataFrame(rows, columns=["key", "length", "terms", "times"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(count, f"key {kind}, length long, terms array<int>, times array<long>")


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of every query: highest score first, then lowest key."""
    return found.sort_values(["query", "score", "key"], ascending=[True, False, True]).groupby("query").head(k)


def _search_block(items: DataFrame, docs: DataFrame, k: int, key: str, text: str) -> DataFrame:
    """``query``, ``key`` and ``score`` of the best documents of every row of ``items`` (``query``, ``text``)."""
    names, queries, places = [], [], {}
    for name, body in items.toLocalIterator():
        names.append(name)
        queries.append([places.setdefault(t, len(places)) for t in counted_terms(body).elements()])
    postings = stored(_term_table(docs, key, text, places), "query-terms")
    documents, words = postings.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(places), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    plan = sharing_plan(queries, len(places))
    at_once = max(1, CELLS // max(1, plan.numbers + len(queries)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, lowest = None, np.zeros(len(queries), np.int64)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                rows = batch.iloc[start : start + at_once]
                column = np.repeat(np.arange(len(rows)), rows["terms"].str.len())
                if not len(column):
                    continue
                term, times = np.concatenate(rows["terms"].to_list()), np.concatenate(rows["times"].to_list())
                damping = 25 + 75 * rows["length"].to_numpy() * documents // words
                added = np.zeros((len(places), len(rows)), np.int64)
                added[term, column] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[column]))
                scores = plan.scores(added)
                query, place = np.nonzero((scores > 0) & (scores >= lowest[:, None]))
                found = pd.DataFrame({"query": query, "key": rows["key"].to_numpy()[place], "score": scores[query, place]})
                best = _best(found if best is None else pd.concat([best, found]), k)
                ends = best.groupby("query")["score"].agg(["size", "min"])
                lowest[ends.index] = np.where(ends["size"] == k, ends["min"], 0)
        if best is not None:
            yield best.assign(query=[names[q] for q in best["query"]])

    if not places or not words:
        return postings.select(F.lit(0).cast("long").alias("query"), "key", F.lit(0).cast("long").alias("score")).where("false")
    return postings.mapInPandas(score, f"query long, key {postings.schema['key'].dataType.simpleString()}, score long")


def rank_documents(
    items: DataFrame, docs: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_text: str = "text", block_terms: int = BLOCK_TERMS
) -> DataFrame:
    """The ``k`` best documents for every row of ``items``, all of ``docs`` considered.

    Returns the columns of ``items`` with ``rank`` (from 1), ``key`` and ``score`` behind them as struct
    ``hit``. With N documents that have a term, df of which hold the query's term, a term's weight is
    floor(1000 ln((2N + 2) / (2 df + 1))). It counts tf / (tf + 0.008 m) times, where m is 25 plus 75 times the
    document's length over the mean length; all in integers, a term as often as the query repeats it.
    Equal scores go by ascending key. Documents and queries without terms match nothing. Repeated rows
    are ranked one by one, repeated queries each get all their documents.
    """
    numbered = stored(packed(items, "item").withColumn("query", F.monotonically_increasing_id()), "queries")
    bodies = numbered.select("query", F.col("item")[item_text].alias("text"))
    terms = bodies.agg(F.sum(F.char_length("text"))).first()[0] or 0
    # A term and the space behind it take two characters or more.
    blocks = 1 + terms // (2 * block_terms)
    found = None
    for block in range(blocks):
        hits = _search_block(bodies.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block), docs, k, key, text)
        found = hits if found is None else found.unionByName(hits)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return numbered.join(ranked, "query").select("item.*", F.struct("rank", "key", "score").alias("hit"))
