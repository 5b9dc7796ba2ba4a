"""Language, benchmark leaks, personal data and URLs: held-out rows, planted cases and odd rows, all made up."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm import decontamination
from spendlens.llm.bloom import maybe_repeated
from spendlens.llm.common import mix64
from spendlens.llm.decontamination import align, all_seeds, decontaminate, find_leak, item_seeds, rare_seeds, seeds_needed, text_seeds, with_leaks
from spendlens.llm.language_id import identify_languages
from spendlens.llm.personal_data import SKIP, Graph, SkipChainField, find_personal_data, pattern_spans
from spendlens.llm.url_filter import UrlRule, judge_urls
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_languages_of_undeclared_texts(spark):
    texts = [prose(i, 30, ("en", "de")[i % 2]) for i in range(80)]
    docs = documents(spark, [*texts, None, "", "12 34"], lang=[("en", "de")[i % 2] if i < 40 else None for i in range(83)])
    rows = identify_languages(docs, languages=("de", "en")).orderBy("doc_id").collect()
    assert [r.language for r in rows[40:80]] == ["en", "de"] * 20 and all(r.accepted for r in rows[:80])
    assert [(r.language, r.confidence, r.accepted) for r in rows[80:]] == [("und", 0, False)] * 3


def test_host_decides_what_the_text_leaves_open(spark):
    texts = [prose(i, 30, ("en", "de")[i % 2]) for i in range(80)] + ["was", "was"]
    docs = documents(spark, texts, lang=["en", "de"] * 40 + [None] * 2, source=["a.example.com", "b.example.de"] * 41)
    rows = identify_languages(docs, languages=("de", "en")).orderBy("doc_id").collect()
    assert [r.language for r in rows[80:]] == ["en", "de"]


def test_every_declared_text_teaches_its_language(spark):
    # Made-up words, each taught by a single text among thousands.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(20)]
    texts = [f"{('the time', 'der tag')[i % 2]} {i}" for i in range(12_000)] + [" ".join([w] * 5) for w in words] + words
    docs = documents(spark, texts, lang=["en", "de"] * 6_010 + [None] * 20)
    rows = identify_languages(docs, languages=("de", "en")).where("doc_id >= 12020").orderBy("doc_id").collect()
    assert [r.language for r in rows] == ["en", "de"] * 10


def test_edited_items_are_found_and_clean_texts_stay(spark):
    item = prose(1, 40)
    words = item.split()
    words[7], words[19], words[30:32] = "changed", "other", []
    texts = [*ODD_TEXTS, prose(2, 300), f"{prose(3, 50)} {item.upper()} {prose(4, 50)}", f"{prose(5, 50)} {' '.join(words)}"]
    benchmark = spark.createDataFrame([(5, item), (6, None), (None, item), (7, "too short")], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in with_leaks(documents(spark, texts), benchmark).collect()}
    leaking = {i: v for i, v in found.items() if v}
    assert set(leaking) == {10, 11} and [x.item_id for v in leaking.values() for x in v] == [5, 5]
    assert (leaking[10][0].score, leaking[10][0].first_word, leaking[10][0].last_word) == (1.0, 50, 89)
    assert sorted(r.doc_id for r in decontaminate(documents(spark, texts), benchmark).collect()) == list(range(10))


def test_items_with_every_few_words_changed_and_short_items_are_found(spark):
    item, short = prose(1, 40), ["alpha beta gamma delta", "epsilon zeta eta", "theta iota", "kappa"]
    edited = [" ".join("changed" if i % n == n - 1 else w for i, w in enumerate(item.split())) for n in (3, 4, 5)]
    texts = [f"{prose(10 + i, 50)} {x} {prose(30 + i, 50)}" for i, x in enumerate([*edited, item.replace(" ", " new "), *short, "epsilon new eta"])]
    benchmark = spark.createDataFrame(list(enumerate([item, *short])), "item_id long, text string")
    rows = with_leaks(documents(spark, [*texts, prose(9, 2000)]), benchmark).orderBy("doc_id").collect()
    assert [[x.item_id for x in r.leaks] for r in rows] == [[0]] * 4 + [[1], [2], [3], [4], [2], []]


def test_seeds_meet_every_passage_that_scores_enough():
    # Made-up items, edited at random, against an alignment with the whole text.
    draw, found = random.Random(3), 0
    for _ in range(4000):
        item = [f"w{draw.randrange(30)}" for _ in range(draw.randint(3, 14))]
        edits = draw.random()
        text = [x for w in item for x in ([w] if draw.random() > edits else draw.choice(([], ["x"], [w, "x"], [w, "x", "x"])))]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(item), 1)}
        if text and align(np.array([numbers.get(w, 0) for w in text]), np.array([numbers[w] for w in item]))[0] >= len(item):
            seeds = item_seeds(" ".join(item)).tolist()
            draw.shuffle(seeds)
            met = dict(zip(*(x.tolist() for x in text_seeds(" ".join(text)))))
            places = [met[s] for s in seeds[: seeds_needed(len(item), 0.5)] if s in met]
            assert places and find_leak([w.encode() for w in text], [w.encode() for w in item], sorted(places), 0.5)
            found += 1
    assert found > 1000


def test_seeds_to_look_for_are_the_rarest_in_all_texts(spark):
    # A made-up item, whose later words stand in more texts.
    item = [f"w{i}" for i in range(12)]
    items = spark.createDataFrame([(1, " ".join(item))], "item long, item_text string")
    by_place = item_seeds(" ".join(item)).view(np.int64).tolist()
    met = spark.createDataFrame([(s,) for i, s in enumerate(by_place) for _ in range(i)], "seed long")
    found = {r.seed for r in rare_seeds(all_seeds(items, 0.5), met).collect()}
    assert found == set(by_place[: seeds_needed(12, 0.5)]) and len(found) < len(by_place)


def test_the_filter_of_seeds_is_as_large_as_the_benchmark_needs(spark, monkeypatch):
    made = []
    build = decontamination.seen_twice_filter
    monkeypatch.setattr(decontamination, "seen_twice_filter", lambda *given: made.append(build(*given)) or made[-1])
    items = [prose(i, 40) for i in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert decontaminate(documents(spark, [*items, prose(99, 60)]), benchmark).count() == 1
    assert len(made) == 1 and made[0].nbytes <= 32 * 20 * 39
    assert all(maybe_repeated(mix64(item_seeds(i)), made[0]).all() for i in items)
    others = mix64(np.arange(1, 1_000_001, dtype=np.uint64))
    assert maybe_repeated(others, made[0]).mean() < 1 / 4000


def test_personal_data_by_pattern_and_by_likeness(spark):
    # Addresses and numbers are invented; the card number is a public test number.
    texts = [f"mail ann{i}@mail.example.org, call +1 (555) 555-01{i:02} from 10.0.0.{i}" for i in range(60)]
    texts += ["card 4111 1111 1111 1111 ☃ x@y.example", "call (555) 555-0199 now", "version 2.0. of 300.1.1.1", None, ""]
    rows = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    spans = [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows]
    assert spans[7] == [("email", "ann7@mail.example.org"), ("ip", "10.0.0.7"), ("phone", "+1 (555) 555-0107")]
    assert spans[60] == [("email", "x@y.example"), ("card", "4111 1111 1111 1111")]
    assert rows[61].pattern_spans == [] and spans[61] == [("phone", "(555) 555-0199")]
    assert rows[62].pattern_spans == [] and spans[63] == spans[64] == []


def test_the_last_of_many_mentions_learns_from_the_full_one():
    # An invented number, and made-up counts: short mentions are as often phone numbers (4) as not, repeats agree.
    graph = Graph(["+1 (555) 555-0123" + " or 555-0123" * 40])
    counts = {(2, graph.shapes[-1], 0): 500, (2, graph.shapes[-1], 4): 500}
    counts |= {(SKIP, 0, 0): 5000, (SKIP, 4, 4): 5000, (SKIP, 0, 4): 10}
    chance = SkipChainField(counts).marginals(graph)
    assert len(chance) == 43 and chance[3:, 4].min() > 0.9


def test_patterns_agree_with_plain_expressions():
    # Made-up fragments, joined at random, against the patterns in their plain form.
    parts = ["a.b", "@", "@x.org", "x@y", ".", "1.2.3.4", "300.1.1.1", "0" * 5000 + "1.2.3.4", "4111 1111", " 1111-1111", "+1 (555)", "555-0199", " ", "-"]
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices(parts, k=12))
        mails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        addresses = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        wanted = [("email", *m.span()) for m in mails]
        wanted += [("ip", *m.span()) for m in addresses if all((p.lstrip("0") or "0") in map(str, range(256)) for p in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[0] in ("email", "ip")] == wanted


def test_sparse_at_signs_in_a_long_text_take_linear_time():
    text = "word " * 400_000 + "x@y.example"
    started = time.process_time()
    assert pattern_spans(text) == [("email", len(text) - 11, len(text))]
    assert time.process_time() - started < 5


def test_longest_rule_wins_and_the_model_generalises(spark):
    urls = [f"https://{k}{i}.example.net/page/{i}" for i in range(100) for k in ("casino-win", "library")]
    labelled = spark.createDataFrame([(u, int("casino" in u)) for u in urls[:120]], "url string, blocked int")
    odd = ["HTTP://Sub.Example.ORG/es/x?q", "http://example.org/fr", "http://notexample.org", None, "no address", ""]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls[120:] + odd)], "page_id long, url string, host string")
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/")]
    rows = judge_urls(pages, rules, labelled).orderBy("page_id").collect()
    right = sum((r.verdict == "block") == ("casino" in r.url) for r in rows[:80])
    assert right >= 76
    assert [(r.host, r.path, r.rule) for r in rows[80:]] == [
        ("sub.example.org", "/es/x", "example.org/es/"), ("example.org", "/fr", "org/"), ("notexample.org", "", None), *[("", "", None)] * 3,
    ]
    assert rows[80].verdict == "block" and {r.verdict for r in rows} == {"allow", "block"}


def test_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS).where("false")
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert identify_languages(docs).count() == decontaminate(docs, benchmark).count() == find_personal_data(docs).count() == 0
    assert judge_urls(docs.withColumnRenamed("text", "url"), [UrlRule("allow", "org", "/")]).count() == 0
