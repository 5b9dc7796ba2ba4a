"""Quality rules against plain Python, and robust estimates against planted outliers."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendlens.llm.quality_outliers import MEASURES, chi_square_limit, drop_unusual_documents, judge_documents, minimum_covariance, with_distance
from tests.llm.samples import ODD_TEXTS, documents, prose


def measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_agree_with_plain_python(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["a b c a b c a", "x\nx\n\n \nx y\nx", "<a> & #1 | Ü|"]
    texts += ["".join(rng.choice("ab \n#") for _ in range(rng.randrange(200))) for _ in range(60)]
    found = judge_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r[m] for m in MEASURES) for r in found] == [measures(t) for t in texts]
    assert [r.base_failed for r in found] == [n < 50 or 100 * repeated > 50 * n for n, *_, repeated in map(measures, texts)]
    # Too few documents for estimates: the limits decide alone.
    assert all(r.kept is not r.base_failed and r.distance is None for r in found)


def test_estimates_ignore_planted_outliers(spark):
    rng = random.Random(1)
    rows = [("a", rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(800)] + [("a", 9 + rng.gauss(0, 0.1), 9.0) for _ in range(160)]
    points = spark.createDataFrame(rows, "group string, x double, y double").withColumn("y", F.col("x") + F.col("y"))
    fit = minimum_covariance(points, {"x": 0.01, "y": 0.01})
    [found] = fit.collect()
    assert abs(found.m_x) < 0.2 and abs(found.m_y) < 0.2
    # The 720 nearest are 90 % of the true rows and count as 75 %, so spreads come out a fifth too wide; plainly they are over 3.
    assert all(0.95 < found[root] < 1.3 for root in ("l_x_x", "l_y_x", "l_y_y"))
    far = with_distance(points.join(fit, "group"), ["x", "y"]).where(F.col("distance") > chi_square_limit(0.999, 2))
    assert 160 <= far.count() <= 170


def test_unusual_texts_go_and_usual_ones_stay(spark):
    usual = [prose(i, 80) for i in range(300)]
    # Made-up junk: each word carries symbols, or lists of cells.
    junk = [re.sub(" ", "### ", prose(900 + i, 80)) for i in range(40)] + [re.sub(" ", " | ", prose(950 + i, 80)) for i in range(40)]
    docs = documents(spark, usual + junk + [None], source=["a", "b", None] * 127)
    kept = drop_unusual_documents(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not [i for i in ids if i >= 300] and len(ids) >= 297


def test_chi_square_limits():
    assert chi_square_limit(0.95, 1) == pytest.approx(3.8415, abs=1e-3) and chi_square_limit(0.9999, 4) == pytest.approx(23.513, abs=1e-2)


def test_empty_table(spark):
    assert judge_documents(documents(spark, ODD_TEXTS).where("false")).count() == 0
