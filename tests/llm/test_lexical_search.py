"""Ranked search against a brute-force version."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from spendlens.llm.lexical_search import counted_terms, rank_documents, sharing_plan
from tests.llm.samples import ODD_TEXTS, documents, prose


def brute_force(items: list, texts: list, k: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    holding = Counter(t for doc in docs.values() for t in doc)
    words = sum(sum(doc.values()) for doc in docs.values())
    out = []
    for item, text in items:
        scores = []
        for i, doc in docs.items():
            damping = 25 + 75 * sum(doc.values()) * len(docs) // words
            weights = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1))) for t in doc}
            score = sum(weights[t] * (10**9 * doc[t] // (1000 * doc[t] + 8 * damping)) for t in terms(text) if t in doc)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def search(spark, items, texts, k=10, **options):
    queries = spark.createDataFrame(items, "item_id int, text string")
    found = rank_documents(queries, documents(spark, texts), k, **options)
    return sorted((r.item_id, r.hit.rank, r.hit.key, r.hit.score) for r in found.collect())


def test_terms_are_letters_digits_and_all_beyond_ascii():
    assert counted_terms("Ab-ab É9 é_X\x7f") == {b"ab": 2, "É9 é".encode(): 1, b"x": 1}
    assert not counted_terms(None) and not counted_terms(" -- ")


def test_ranking_agrees_with_brute_force(spark):
    texts = [prose(i % 37, 5 + i % 50) for i in range(120)] + ODD_TEXTS
    items = [(i, prose(i, 20)) for i in range(12)] + [(12, "word Word WORD"), (13, None), (14, "--"), (15, "nowhere"), (16, "same text a")]
    assert search(spark, items, texts) == sorted(brute_force(items, texts, 10))
    # Queries in several blocks rank alike.
    assert search(spark, items, texts, k=3, block_terms=100) == sorted(brute_force(items, texts, 3))


def test_shared_sums_give_the_plain_scores():
    rng = random.Random(5)
    queries = [[rng.randrange(12) for _ in range(rng.randrange(9))] for _ in range(40)]
    plan = sharing_plan(queries, 12)
    added = np.arange(36).reshape(12, 3) ** 2
    assert plan.scores(added).tolist() == [added[q].sum(axis=0).tolist() if q else [0, 0, 0] for q in queries]
    # Queries that repeat one another cost one sum each, however long they are.
    alike = sharing_plan([[3, 1, 2, 2, 0, 5, 7, 4]] * 50, 12)
    assert alike.numbers - 12 == 7 and {len(q) for q in alike.queries} == {1}


def test_repeated_queries_and_empty_tables(spark):
    twice = search(spark, [(1, "word"), (1, "word")], ODD_TEXTS)
    assert [r[:3] for r in twice] == [(1, 1, 3), (1, 1, 3)]
    assert search(spark, [(1, "word")], [None, "", "--"]) == []
    assert search(spark, [], ODD_TEXTS) == []
