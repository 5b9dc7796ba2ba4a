"""Near-duplicates, repeated lines and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm import repeated_passages
from spendlens.llm.bloom import repeat_tests
from spendlens.llm.common import mix64
from spendlens.llm.components import connected_components
from spendlens.llm.line_dedup import drop_repeated_lines
from spendlens.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from spendlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import ODD_TEXTS, documents, prose


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_groups_equal_those_of_all_pairs(spark):
    texts = [*ODD_TEXTS, *[edited(prose(s, 120), k, k % 9) for s in range(6) for k in range(12)]]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = {r.key: r for r in duplicate_groups(documents(spark, texts), words=3, percent=85).collect()}
    assert [(found[i].component_id, found[i].n_shingles, found[i].kept) for i in range(len(texts))] == [
        (root[i], len(sets[i]), root[i] == i) for i in range(len(texts))
    ]
    kept = drop_near_duplicates(documents(spark, texts), words=3, percent=85)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(texts)) if root[i] == i]


def test_frequent_lines_go_and_the_first_can_stay(spark):
    texts = [f"  Menu \nown line {i}\nMENU" for i in range(5)] + [None, "", "menu", "other\n"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in drop_repeated_lines(docs, min_documents=6).collect()}
    assert [(r.text, r.n_lines, r.n_dropped) for _, r in sorted(rows.items())] == [
        *[(f"own line {i}", 3, 2) for i in range(5)], ("", 1, 0), ("", 1, 0), ("", 1, 1), ("other\n", 2, 0),
    ]
    assert {r.n_dropped for r in drop_repeated_lines(docs, min_documents=7).collect()} == {0}
    first = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_documents=6, keep_first=True).collect()}
    assert first[0] == "  Menu \nown line 0" and first[1] == "own line 1" and first[7] == ""


def test_hashes_in_several_filters_change_nothing(spark):
    lines = ["\n".join([prose(i % 7, 5), *(f"{i} {n}" for n in range(1500))]) for i in range(40)]
    docs = documents(spark, lines)
    # 60,000 lines need eight of the smallest filters, or one larger one.
    answers = [Counter(map(tuple, drop_repeated_lines(docs, 5, largest_filter=b).collect())) for b in (1 << 16, 1 << 22)]
    assert answers[0] == answers[1] and {r[-1] for r in answers[0]} == {1}


def test_few_hashes_seen_once_are_suspected_whatever_their_number(spark):
    for number, largest in ((3_000_000, 1 << 30), (600_000, 1 << 20)):
        rows = spark.range(0, number, numPartitions=8).select((F.col("id") - F.when(F.col("id") < 1000, F.col("id") % 2).otherwise(0)).alias("n"))
        tests = repeat_tests(rows, lambda n: mix64(n.to_numpy(np.int64).view(np.uint64)), number, largest)
        assert len(tests) == (1 if largest > 1 << 20 else 5)
        hashes = mix64(np.arange(number, dtype=np.uint64))
        found = np.sum([test(hashes) for test in tests], axis=0)
        assert found.max() == 1 and found[:1000:2].all() and found[1000:].mean() <= 0.05


def test_passages_equal_those_of_all_windows(spark):
    shared = [prose(s, 40) for s in range(3)]
    texts = [*ODD_TEXTS, *[prose(50 + i, i) + shared[i % 3][i:] + "é" * (i % 4) + shared[(i + 1) % 3] for i in range(20)]]
    texts += [shared[0] + " end"] * 4 + ["new start " + shared[0]] * 3
    seen, expected = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected.append((len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in rows] == expected


def test_a_passage_of_many_texts_does_not_gather_them_in_one_place(spark, monkeypatch):
    passage, most, search = prose(1, 60), [], repeated_passages._spans_of_groups

    def watched(rows, length):
        most.append(rows.groupBy("anchor").agg(F.countDistinct("stretch").alias("n")).agg(F.max("n")).first()[0])
        return search(rows, length)

    monkeypatch.setattr(repeated_passages, "CHUNK", 2000)
    monkeypatch.setattr(repeated_passages, "_spans_of_groups", watched)
    texts = [f"{prose(100 + i, 20)} {i} {passage} {i} {prose(500 + i, 20)}" for i in range(150)]
    rows = remove_repeated_passages(documents(spark, texts).repartition(4)).orderBy("doc_id").collect()
    seen, expected = set(), []
    for text in texts:
        data = text.encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        expected.append(bytes(b for p, b in enumerate(data) if p not in gone))
    assert [bytes(r.kept_bytes) for r in rows] == expected
    assert most[0] < 30


def test_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS).where("false")
    for operator in (drop_repeated_lines, drop_near_duplicates, remove_repeated_passages):
        assert operator(docs).count() == 0
