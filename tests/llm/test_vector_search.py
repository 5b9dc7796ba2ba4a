"""Vector search against brute force, and the error bound of its codes."""

from __future__ import annotations

import numpy as np

from spendlens.llm.common import stored
from spendlens.llm.vector_search import encode, encoded, estimate, likely_neighbours, nearest_neighbours, rotation


def test_recall_and_exact_scores(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 32)).astype(np.float32)
    vectors[300:500] = vectors[0]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] + [1.0] * 31), (903, [None] + [1.0] * 31), (904, [1.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<float>")
    rows = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, block_rows=(400, 20)).collect()
    exact = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    right = 0
    for query in range(0, 900, 20):
        found = sorted((r for r in rows if r.query_id == query), key=lambda r: r.rank)
        best = np.lexsort((np.arange(900), -exact[query].round(9)))[:10]
        assert [r.rank for r in found] == list(range(1, 11))
        assert np.allclose([r.score for r in found], exact[query][[r.vec_id for r in found]])
        right += len({r.vec_id for r in found} & set(best.tolist()))
    assert len(rows) == 450 and right >= 0.95 * 450


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id = 1")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 2.0), (2, 3, 2.0)]
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_repeated_ids_count_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 5.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id = 1")).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 2, 2.0), (2, 3, 1.0)]


def test_vectors_are_fetched_for_few_pairs_only(spark):
    """Half of the vectors are copies of one."""
    vectors = np.random.default_rng(5).standard_normal((4000, 48))
    vectors[::2] = vectors[0]
    table = spark.createDataFrame([*enumerate(vectors.tolist())], "id long, vector array<double>")
    turn = rotation(48, 512, seed=1)
    codes = stored(encoded(table, turn, copies=11), "codes")
    assert codes.count() == 2011
    asked = table.where("id % 40 = 1")
    assert likely_neighbours(codes, asked, 10, turn, block_rows=(1000, 50)).count() < 0.05 * 100 * 4000


def test_error_bound_holds():
    rng = np.random.default_rng(9)
    vectors, queries = rng.standard_normal((500, 40)), rng.standard_normal((50, 40))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    turn = rotation(40, 512, seed=2)
    codes, lengths, fit = encode(vectors, turn)
    assert codes.shape == (500, 64) and np.allclose(lengths, np.linalg.norm(vectors, axis=1))
    guess, most = estimate(codes, fit, queries, turn)
    cosines = queries @ vectors.T / lengths
    assert abs((guess - cosines).mean()) < 0.001 and (cosines <= most).mean() > 0.98
