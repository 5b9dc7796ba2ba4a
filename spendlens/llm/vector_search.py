"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Every vector is turned by one random rotation and only the signs of its coordinates are
kept, with two scalars: its length, and how well the signs point its way. From these the
inner product with any query can be estimated together with a bound on the error
(J. Gao and C. Long, RaBitQ, 2024). Short vectors are padded with zeros before the turn, so
that their codes have enough bits for a narrow bound.

Codes are made once and stored. Only they meet the queries, in blocks; the original vectors are
fetched for those pairs alone whose upper bound reaches the k-th best estimate of their query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import stored

#: Standard deviations that the error bound spans.
SPAN = 2.5
#: Codes and queries that meet in one task. Codes are small, so many fit, and few pairs pass the bound of a large block.
CODES, QUERIES = 65536, 512
#: Queries whose estimates are held at once.
STEP = 32


def usable(vector: Column) -> Column:
    """True for vectors that are not null or zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """The rows of a random orthogonal matrix of ``bits`` columns that vectors padded with zeros meet."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, their lengths, and the inner product of signs and unit vector."""
    vectors = vectors.astype(np.float64)
    scale = np.abs(vectors).max(axis=1)
    units = vectors / scale[:, None]
    lengths = np.linalg.norm(units, axis=1)
    turned = (units / lengths[:, None]).astype(np.float32) @ turn
    return np.packbits(turned > 0, axis=1), lengths * scale, np.abs(turned).sum(axis=1) / math.sqrt(turn.shape[1])


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of unit queries (rows) with encoded vectors (columns), and upper bounds.

    The error shrinks with the angle: it comes from the part of the query that is square to the vector.
    """
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    spread = (np.sqrt(np.maximum(1 - fit**2, 0)) / fit * SPAN / math.sqrt(max(bits - 1, 1))).astype(np.float32)
    guess = (queries.astype(np.float32) @ turn) @ signs.T * (1 / fit / math.sqrt(bits)).astype(np.float32)
    nearest = np.clip(np.abs(guess) - spread, 0, 1)
    return guess, guess + spread * np.sqrt(1 - nearest * nearest) + np.float32(1e-5)


def _vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """One usable vector for each id, the smallest where an id has several."""
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))


def encoded(vectors: DataFrame, turn: np.ndarray, copies: int) -> DataFrame:
    """``id``, ``code``, ``length`` and ``fit`` of every vector, but of equal vectors only the first ``copies`` ids."""

    @F.pandas_udf("code binary, length double, fit double")
    def coded(batch: pd.Series) -> pd.DataFrame:
        if batch.empty:
            return pd.DataFrame({"code": [], "length": [], "fit": []})
        codes, lengths, fit = encode(np.stack(batch.to_list()), turn)
        return pd.DataFrame({"code": [c.tobytes() for c in codes], "length": lengths, "fit": fit})

    codes = vectors.select("id", F.xxhash64("vector").alias("hash"), coded("vector").alias("c")).select("id", "hash", "c.*")
    equal = Window.partitionBy("hash", "code").orderBy("id")
    return codes.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= copies).drop("nth", "hash")


def likely_neighbours(codes: DataFrame, queries: DataFrame, k: int, turn: np.ndarray, block_rows: tuple[int, int] = (CODES, QUERIES)) -> DataFrame:
    """Pairs of ``query_id`` and ``vec_id`` whose upper bound reaches the k-th best estimate of the query."""
    blocks = [max(1, math.ceil(side.count() / rows)) for side, rows in zip((codes, queries), block_rows)]
    sides = []
    for side, own, other in ((codes, 0, 1), (queries, 1, 0)):
        dealt = side.withColumn(f"b{own}", F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int"))
        sides.append(dealt.withColumn(f"b{other}", F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))).groupBy("b0", "b1"))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "guess": [], "most": []})]
        if found.empty or asked.empty:
            return parts[0]
        ids, lengths, fit = found["id"].to_numpy(), found["length"].to_numpy(), found["fit"].to_numpy()
        packed = np.frombuffer(b"".join(found["code"]), np.uint8).reshape(len(ids), -1)
        for start in range(0, len(asked), STEP):
            names = asked["id"].to_numpy()[start : start + STEP]
            unit = np.stack(asked["vector"].iloc[start : start + STEP].to_list()).astype(np.float64)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            guess, most = estimate(packed, fit, unit / np.linalg.norm(unit, axis=1, keepdims=True), turn)
            guess, most = guess * lengths, most * lengths
            own = names[:, None] == ids[None, :]
            guess[own] = most[own] = -np.inf
            least = np.partition(guess, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(names), -np.inf)
            of, at = np.nonzero((most >= least[:, None]) & ~own)
            parts.append(pd.DataFrame({"query_id": names[of], "vec_id": ids[at], "guess": guess[of, at], "most": most[of, at]}))
        return pd.concat(parts[1:])

    pairs = sides[0].cogroup(sides[1]).applyInPandas(search, "query_id long, vec_id long, guess double, most double")
    best = Window.partitionBy("query_id").orderBy(F.desc("guess")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    least = F.coalesce(F.nth_value("guess", k).over(best), F.lit(float("-inf")))
    return pairs.withColumn("least", least).where("most >= least").select("query_id", "vec_id")


def inner_products(a: pd.Series, b: pd.Series) -> pd.Series:
    """Inner products of rows, in double precision; equal rows give equal results."""
    if a.empty:
        return pd.Series([], dtype="float64")
    left, right = (np.stack(side.to_list()).astype(np.float64) for side in (a, b))
    return pd.Series(np.einsum("ij,ij->i", left, right))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    seed: int = 42,
    min_bits: int = 512,
    block_rows: tuple[int, int] = (CODES, QUERIES),
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id, all other
    rows where there are fewer than ``k``. A row is no neighbour of a query with its own id. Rows with a
    null id, and vectors that are null, zero, or hold a null or a number that is not finite, take no part
    on either side, nor do vectors of another length than most. Where an id has several vectors, the
    smallest one counts.

    Codes have a bit for each number of a vector and ``min_bits`` at least; more bits mean fewer
    vectors to fetch. Codes and queries meet in blocks of about ``block_rows`` rows. Of equal vectors
    only the first ``k + 1`` ids can be neighbours, so many copies of one vector cost no more than few.
    """
    found, asked = _vectors(vectors, key, vector), _vectors(queries, key, vector)
    length = found.agg(F.mode(F.size("vector"), True)).first()[0] or 1
    found, asked = (side.where(F.size("vector") == length) for side in (found, asked))
    turn = rotation(length, max(min_bits, 8 * math.ceil(length / 8)), seed)
    codes = stored(encoded(found, turn, k + 1), "vector_codes")
    pairs = likely_neighbours(codes, asked, k, turn, block_rows)
    originals = found.select(F.col("id").alias("vec_id"), F.col("vector").alias("a"))
    scored = pairs.join(originals, "vec_id").join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("b")), "query_id")
    score = F.pandas_udf(inner_products, "double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.select("query_id", "vec_id", score("a", "b").alias("score")).withColumn("rank", F.row_number().over(nearest))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
