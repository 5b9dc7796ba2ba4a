"""Dropping lines that many documents repeat.

A first pass notes every line's hash in two Bloom filters, one for hashes seen at least
once and one for those seen at least twice. Only lines that the second filter suspects
are shuffled, with their whole text, to count their documents exactly and to find their
first occurrence. The filters are sized by the number of lines, so few others are shuffled
however large the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.bloom import LARGEST_FILTER, repeat_tests
from spendlens.llm.common import packed, replaced, stored


def line_keys(text: str | None) -> list[bytes]:
    """What each line of a text is compared by: stripped of ASCII white space, A-Z lower-cased."""
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
    return [line.strip() for line in data.lower().split(b"\n")]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(k, digest_size=8).digest() for k in keys), np.uint64)


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    key: str = "doc_id",
    text: str = "text",
    largest_filter: int = LARGEST_FILTER,
) -> DataFrame:
    """Drop lines whose key stands in at least ``min_documents`` rows of ``docs``.

    Returns the columns of ``docs``, ``text`` without the dropped lines, and behind them ``n_lines``
    (before dropping) and ``n_dropped``; input columns of these names are replaced. Lines compare
    without white space at their ends and without regard to the case of A-Z; keys shorter than
    ``min_chars`` code points always stay. With ``keep_first`` a line's first occurrence stays too, in the
    row of the lowest key. A null or empty text is one empty line and becomes empty. Rows are told
    apart by key and text, so equal rows count each, and lose the same lines.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    number = docs.agg(F.sum(F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"))) + 1)).first()[0] or 0
    tests = repeat_tests(docs.select(text), lambda texts: _hashes([k for t in texts for k in line_keys(t)]), number, largest_filter)

    def suspects(maybe_repeated: Callable[[np.ndarray], np.ndarray]):
        @F.pandas_udf("array<struct<line:string,place:int,first:boolean>>")
        def lines_of(texts: pd.Series) -> pd.Series:
            found = []
            for value in texts:
                keys = line_keys(value)
                met: set[bytes] = set()
                rows = []
                for place in np.flatnonzero(maybe_repeated(_hashes(keys))).tolist():
                    line = keys[place]
                    rows.append((line.decode("utf-8", "surrogatepass"), place, line not in met))
                    met.add(line)
                found.append(rows)
            return pd.Series(found, dtype=object)

        return lines_of

    @F.pandas_udf("string")
    def without(texts: pd.Series, places: pd.Series) -> pd.Series:
        kept = []
        for value, dropped in zip(texts, places):
            gone = set() if dropped is None else set(dropped.tolist())
            kept.append("\n".join(line for i, line in enumerate((value or "").split("\n")) if i not in gone))
        return pd.Series(kept, dtype=object)

    body = F.col("doc")[text]
    identity = [F.xxhash64(F.lit(seed), F.col("doc")[key], body).alias(f"id{seed}") for seed in (1, 2)]
    rows = packed(docs).select("doc", *identity)
    named = packed(docs.select(key, text)).select(*identity, F.col("doc")[key].alias("key"), body.alias("body"))
    found = [named.select("id1", "id2", "key", F.explode(suspects(test)("body")).alias("at")) for test in tests]
    lines = reduce(DataFrame.unionByName, found).select("id1", "id2", "key", "at.*").where(F.char_length("line") >= min_chars)
    repeated = stored(
        lines.groupBy("line")
        .agg(F.count_if("first").alias("documents"), F.min(F.struct("key", "id1", "id2", "place")).alias("origin"))
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "repeated-lines",
    )
    dropped = lines.join(repeated, "line")
    if keep_first:
        dropped = dropped.where(~F.struct("key", "id1", "id2", "place").eqNullSafe(F.col("origin")))
    dropped = dropped.groupBy("id1", "id2").agg(F.collect_set("place").alias("places"))
    joined = rows.join(dropped, ["id1", "id2"], "left").select(
        F.col("doc").withField(f"`{text}`", without(body, "places")).alias("doc"),
        (F.char_length(F.coalesce(body, F.lit(""))) - F.char_length(F.replace(F.coalesce(body, F.lit("")), F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return replaced(joined, ["n_lines", "n_dropped"])
