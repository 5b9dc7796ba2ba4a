"""Whole queries over stored tables, digests included, against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from spendlens.llm import queries
from tests.llm.samples import ODD_TEXTS, documents, prose

WORD = r"[^\x20\x09-\x0D]+"
# All of these are made up for the test.
MENTIONS = [
    "a.b+c@mail.example.org", "@no.mailbox", "x@y", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
    "4111-1111-1111-1112", "+44 (0)20 7946 0000", "+1 555", "378282246310005", "Ünï@bücher.example", "é1.1.1.1", "\U0001f600 me@a.b",
]


def texts_of_corpus() -> list[str | None]:
    rng = random.Random(4)
    lines = [[prose(900 + i % 3, 4), f" {prose(900, 4).upper()}\t", prose(i, 30), " ".join(rng.sample(MENTIONS, 3)), ""] for i in range(40)]
    return [*ODD_TEXTS, *MENTIONS, *["\n".join(rng.sample(parts, 5)) for parts in lines]]


@pytest.fixture(scope="module")
def corpus(spark):
    from spendlens.sources.tables import new_run_dir

    folder, texts = new_run_dir(spark, "corpus"), texts_of_corpus()
    sources = [(None, "a", "b", "B", "é")[min(i % 7, 4)] for i in range(len(texts))]
    documents(spark, texts, source=sources, lang=["en"] * len(texts)).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, texts, sources


def rows_by_id(frame) -> list:
    rows = sorted(frame.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(rows)))
    return rows


def test_shards(spark, corpus):
    folder, texts, _ = corpus
    rows = rows_by_id(queries.document_shards(spark, folder))
    data = [(t or "").encode() for t in texts]
    assert [(r.size, r.text_crc32, r.law, r.grown_shard) for r in rows] == [(len(d) + 16, zlib.crc32(d), "rows", None) for d in data]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix(spark, corpus):
    folder, texts, sources = corpus
    rows = rows_by_id(queries.source_mix(spark, folder))
    sizes, total = [len(re.findall(WORD, t or "")) for t in texts], Counter()
    for source, size in zip(sources, sizes):
        total[source] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes) - sum(3 * total[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order if s not in full}
        over = {s for s in share if share[s] > 3 * total[s]}
        if not over:
            break
        full |= over
    targets = {s: share.get(s, 3 * total[s]) for s in order}
    assert [(r.size, r.source_size) for r in rows] == [(n, total[s]) for n, s in zip(sizes, sources)]
    assert [r.target for r in rows] == pytest.approx([targets[s] for s in sources])
    assert all(r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0) for r in rows)
    assert rows == rows_by_id(queries.source_mix(spark, folder))


def test_repeated_lines(spark, corpus):
    folder, texts, _ = corpus
    space = " \t\n\v\f\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(space))
    split = [(t or "").split("\n") for t in texts]
    found = Counter(k for lines in split for k in {key(line) for line in lines})
    kept = [[line for line in lines if not (key(line) and found[key(line)] >= 10)] for lines in split]
    assert sum(map(len, split)) - sum(map(len, kept)) > 40
    rows = rows_by_id(queries.repeated_lines(spark, folder))
    assert [(r.n_lines, r.n_dropped, r.kept_sha256) for r in rows] == [
        (len(a), len(a) - len(b), sha256("\n".join(b).encode()).hexdigest()) for a, b in zip(split, kept)
    ]


def spans_in_full(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    number = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m)]


def test_personal_data(spark, corpus):
    folder, texts, _ = corpus
    rows, seen = rows_by_id(queries.personal_data(spark, folder)), Counter()
    for row, text in zip(rows, texts):
        spans = spans_in_full(text or "")
        listed = [":".join(map(str, s)) for s in spans]
        number = Counter(kind for kind, _, _ in spans)
        seen += number
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(number[k] for k in ("email", "ip", "card", "phone")), text
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
    assert min(seen[k] for k in ("email", "ip", "card", "phone")) > 5


def test_page_verdicts(spark, scratch):
    urls = {
        "https://Example.org/en/1?x": ("example.org", "/en/1", "example.org/en/1", "block"),
        "https://a.example.org/es/#y": ("a.example.org", "/es/", "example.org/es/", "block"),
        "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "http://shop.com/de/a/b": ("shop.com", "/de/a/b", "com/de/", "block"),
        "http://shop.com/fr/?q=/de/": ("shop.com", "/fr/", "com/fr/", "allow"),
        "http://notorg/": ("notorg", "/", None, None),
        "http://example.org": ("example.org", "", None, None),
        "no scheme": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = [(i, url, "<html>") for i, url in enumerate(urls)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    rows = sorted(queries.page_verdicts(spark, scratch).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule) for r in rows] == [expected[:3] for expected in urls.values()]
    assert all(r.verdict == (expected[3] or r.verdict) and r.verdict in ("allow", "block") for r, expected in zip(rows, urls.values()))


def test_cut_passages(spark, corpus):
    folder, texts, _ = corpus
    seen, expected = set(), []
    for text in texts:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        expected.append((len(data), len(gone), sum(p - 1 not in gone for p in gone), sha256(kept).hexdigest()))
    rows = rows_by_id(queries.repeated_passages(spark, folder))
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == expected
