"""``rank_by`` against a brute-force rank, with ties, NULLs, one very common value and partitions."""

from __future__ import annotations

import random

import pytest

from spendlens.operators.ranking import rank_by


def brute_rank(rows, descending):
    out = []
    for part, value in rows:
        peers = [v for p, v in rows if p == part]
        if value is None:
            out.append(1 + sum(v is not None for v in peers))
        elif descending:
            out.append(1 + sum(v is not None and v > value for v in peers))
        else:
            out.append(1 + sum(v is not None and v < value for v in peers))
    return out


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_matches_brute_force(spark, descending, buckets):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        part = rng.choice(["a", "b", "c"])
        if i % 3 == 0:
            value = 5.0  # a third of all rows share one value
        elif i % 17 == 0:
            value = None
        else:
            value = float(rng.randint(0, 60))
        rows.append((part, value))
    rows.append(("d", None))  # a partition holding only NULLs
    df = spark.createDataFrame([(i, p, v) for i, (p, v) in enumerate(rows)], "id long, part string, v double")
    ranked = rank_by(df, "v", partition_by=["part"], descending=descending, buckets=buckets)
    got = {r.id: r["rank"] for r in ranked.collect()}
    expected = brute_rank(rows, descending)
    assert [got[i] for i in range(len(rows))] == expected


def test_without_partitions_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, None), (4, 1.0)], "id long, v double")
    got = {r.id: r["rank"] for r in rank_by(df, "v").collect()}
    assert got == {4: 1, 1: 2, 2: 2, 3: 4}
