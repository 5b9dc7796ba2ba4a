"""Finding e-mail addresses, IP addresses, card and phone numbers in texts.

Patterns find what is written in full. A conditional random field then labels all tokens
with digits or an at sign: neighbours share a potential, and so do distant tokens that
repeat or resemble each other (skip edges). Loopy message passing over both makes labels
agree within a document, so shortened or reformatted mentions are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import packed, replaced

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
CHAIN, SKIP = 0, 1
#: Kinds written in several tokens, with the digits that one number has at most.
MOST_DIGITS = {"card": 19, "phone": 15}
SHAPES = 1 << 7
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _mail_spans(text: str) -> Iterator[Span]:
    """Mailboxes are read forwards once; one counts if an at sign and a domain follow it."""
    at, end = text.find("@"), 0
    while at >= 0 and (run := MAILBOX.search(text, end)):
        end = run.end()
        if domain := DOMAIN.match(text, end):
            end = domain.end()
            yield "email", run.start(), end
        if at < end:
            at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans written in full, by kind and start, as (kind, start, end) in code points."""
    if not TELLING.search(text):
        return []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [*_mail_spans(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


def _shape(token: str) -> int:
    """A token's observed features as one number: its digits by range, their check sum, and which telling characters it has."""
    digits = re.sub("[^0-9]", "", token)
    level = int(np.searchsorted((1, 4, 7, 9, 13, 20), len(digits), side="right"))
    letters = any(c.isalpha() for c in token)
    marks = ("@" in token, token[0] == "+", "(" in token, "-" in token, token.count(".") >= 3, letters, passes_luhn(digits))
    return level * SHAPES + sum(m << i for i, m in enumerate(marks))


def _likeness(token: str) -> str:
    """Equal for tokens that resemble each other: their digits, if there are enough, or else their letters."""
    digits = re.sub("[^0-9]", "", token)
    return digits if len(digits) >= 4 else token.strip(".,;:!?\"'()[]<>*#$%&").lower()


class Graph:
    """Tokens of many texts as nodes, with the edges of their chains and of their repeats.

    Every repeat is linked to the first token like it, so any two are at most two links apart.
    """

    def __init__(self, texts: list[str]):
        self.spans: list[list[Span]] = []
        self.owner: list[int] = []
        self.places: list[tuple[int, int]] = []
        self.shapes: list[int] = []
        self.labels: list[int] = []
        self.edges: tuple[list[tuple[int, int]], list[tuple[int, int]]] = ([], [])
        for number, text in enumerate(texts):
            self.spans.append(pattern_spans(text))
            if TELLING.search(text):
                self._add(number, text)

    def _add(self, number: int, text: str) -> None:
        by_start = sorted(self.spans[number], key=lambda s: s[1])
        first: dict[str, int] = {}
        following, end = 0, None
        for found in TOKEN.finditer(text):
            node, (start, stop) = len(self.places), found.span()
            while following < len(by_start) and by_start[following][2] <= start:
                following += 1
            inside = following < len(by_start) and by_start[following][1] < stop
            self.labels.append(1 + KINDS.index(by_start[following][0]) if inside else 0)
            self.owner.append(number)
            self.places.append((start, stop))
            self.shapes.append(_shape(found[0]))
            if end is not None and text[end:start].isspace() and start - end == 1:
                self.edges[CHAIN].append((node - 1, node))
            like = _likeness(found[0])
            if like in first:
                self.edges[SKIP].append((first[like], node))
            first.setdefault(like, node)
            end = stop


def count_factors(docs: DataFrame, text: str) -> dict[tuple[int, int, int], int]:
    """How often each shape has each label (factor 2), and labels meet along chain and skip edges (0 and 1), in all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            graph = Graph(batch[text].fillna("").to_list())
            labels = graph.labels
            rows = [(2, s, lab) for s, lab in zip(graph.shapes, labels)]
            rows += [(kind, labels[i], labels[j]) for kind in (CHAIN, SKIP) for i, j in graph.edges[kind]]
            yield pd.DataFrame(rows, columns=["factor", "a", "b"]).value_counts().rename("n").reset_index()

    counts = docs.select(text).mapInPandas(count, "factor int, a int, b int, n long").groupBy("factor", "a", "b").agg(F.sum("n"))
    return {(f, a, b): n for f, a, b, n in counts.collect()}


class SkipChainField:
    """Log potentials of single tokens by shape, and of pairs of labels along either kind of edge.

    Each is estimated by itself from label counts (piecewise training): a shape's by the labels it
    has, an edge's by how much more often two labels meet than by chance.
    """

    def __init__(self, counts: dict[tuple[int, int, int], int]):
        labels = len(KINDS) + 1
        self.single = np.zeros((7 * SHAPES, labels))
        self.pair = np.full((2, labels, labels), 0.5)
        for (factor, a, b), n in counts.items():
            if factor == 2:
                self.single[a, b] += n
            else:
                self.pair[factor, a, b] += n / 2
                self.pair[factor, b, a] += n / 2
        prior = self.single.sum(axis=0) + 1
        self.single = np.log((self.single + prior / prior.sum()) / (self.single.sum(axis=1, keepdims=True) + 1))
        share = self.pair.sum(axis=2, keepdims=True) / self.pair.sum(axis=(1, 2), keepdims=True)
        self.pair = np.log(self.pair / self.pair.sum(axis=(1, 2), keepdims=True) / (share * share.transpose(0, 2, 1)))

    def marginals(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """Loopy sum-product messages, all edges at once, damped by half; labels found by patterns are given."""
        single = self.single[np.array(graph.shapes, int)].copy()
        known = np.flatnonzero(graph.labels)
        single[known] = -50
        single[known, np.array(graph.labels, int)[known]] = 0
        pairs = [(i, j, kind) for kind in (CHAIN, SKIP) for i, j in graph.edges[kind]]
        if pairs:
            a, b, kind = np.array(pairs).T
            source, target, back = np.concatenate([a, b]), np.concatenate([b, a]), np.roll(np.arange(2 * len(a)), len(a))
            pair = self.pair[np.concatenate([kind, kind])]
            message = np.zeros((len(source), single.shape[1]))
            for _ in range(rounds):
                belief = single.copy()
                np.add.at(belief, target, message)
                new = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + pair, axis=1)
                message = (message + new - np.logaddexp.reduce(new, axis=1)[:, None]) / 2
            np.add.at(single, target, message)
        return np.exp(single - np.logaddexp.reduce(single, axis=1)[:, None])


def _joined(graph: Graph, texts: list[str], chance: np.ndarray, min_chance: float) -> None:
    """Add runs of neighbouring tokens with one likely label to the spans.

    Tokens that a pattern's span touches have its label, so the runs between them touch no span.
    A run ends at a comma or semicolon, and where it would hold more digits than one number can, so
    neighbouring numbers stay apart.
    """
    tokens = [texts[owner][start:end] for owner, (start, end) in zip(graph.owner, graph.places)]
    digits = [len(re.findall("[0-9]", token)) for token in tokens]
    label = np.where(chance.max(axis=1) >= min_chance, chance.argmax(axis=1), 0)
    linked = {j for _, j in graph.edges[CHAIN]}
    node = 0
    while node < len(label):
        last, room = node, MOST_DIGITS.get(KINDS[label[node] - 1], -1) - digits[node]
        while last + 1 in linked and label[last + 1] == label[node] and not graph.labels[last + 1]:
            room -= digits[last + 1]
            if room < 0 or tokens[last][-1] in ",;":
                break
            last += 1
        if label[node] and not graph.labels[node]:
            owner, start, end = graph.owner[node], graph.places[node][0], graph.places[last][1]
            body = texts[owner][start:end]
            start += len(body) - len(body.lstrip(".,;:!?\"'[]<>*#$%&"))
            end -= len(body) - len(body.rstrip(".,;:!?\"'[]<>*#$%&"))
            if start < end:
                graph.spans[owner].append((KINDS[label[node] - 1], start, end))
        node = last + 1


def find_personal_data(docs: DataFrame, text: str = "text", min_chance: float = 0.9) -> DataFrame:
    """Find personal data in every whole text of ``docs``.

    Returns the columns of ``docs`` with ``pattern_spans`` and ``spans`` behind them; input columns of
    these names are replaced. Both are arrays of (``kind``, ``start``, ``end``) in code points, end
    exclusive, in order of KINDS, then start. ``spans`` has all of the first and what the random field
    adds with a chance of ``min_chance`` or more. A null or empty text has none. The field's potentials
    are counted over all rows.
    """
    field = SkipChainField(count_factors(docs, text))
    spans = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"pattern_spans {spans}, spans {spans}")
    def find(values: pd.Series) -> pd.DataFrame:
        texts = values.fillna("").to_list()
        graph = Graph(texts)
        written = [list(s) for s in graph.spans]
        if graph.places:
            _joined(graph, texts, field.marginals(graph), min_chance)
        in_order = [sorted(s, key=lambda x: (KINDS.index(x[0]), x[1])) for s in graph.spans]
        return pd.DataFrame({"pattern_spans": written, "spans": in_order})

    found = packed(docs).select("doc", find(F.col("doc")[text]).alias("found")).select("doc", "found.*")
    return replaced(found, ["pattern_spans", "spans"])
