"""Small made-up tables for the corpus tests, odd rows included."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and that with from have this they would there their what about which when".split(),
    "de": "der die und nicht ein zwischen auch sich werden schon über für müssen können".split(),
}


def prose(seed: int, words: int, language: str = "en") -> str:
    """Made-up prose: common words with invented endings, so that no two texts share long passages."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[language]) + rng.choice(("", "s", "ing", "ed", "er")) for _ in range(words))


def documents(spark, texts, **columns):
    """Documents 0, 1, ... with the given texts, and extra columns whose names the operators use themselves."""
    rows = [
        (i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["src"] * len(texts))[i], len(t or ""), "a", 1, "b", 2.0)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars int, doc string, id int, key string, size double"
    )


ODD_TEXTS = [None, "", " \t\n", "word", "Ünïcode ☃ text", "same text here", "same text here", "x" * 3000, "a b " * 4000]
