"""Labelled tokens next to each other become one span only if they can be one number."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.llm.personal_data import KINDS, Graph, _joined


# The numbers are made up for the test.
@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("4111111111111111 5500005555555559", "card", ["4111111111111111", "5500005555555559"]),
        ("4111 1111 1111 1111 5500 0055 5555 5559", "card", ["4111 1111 1111 1111", "5500 0055 5555 5559"]),
        ("020 7946 0000, 020 7946 0001", "phone", ["020 7946 0000", "020 7946 0001"]),
        ("me@home you@home", "email", ["me@home", "you@home"]),
    ],
)
def test_neighbouring_numbers_stay_apart(text, kind, found):
    graph = Graph([text])
    assert not any(graph.labels)
    chance = np.zeros((len(graph.places), len(KINDS) + 1))
    chance[:, 1 + KINDS.index(kind)] = 1
    _joined(graph, [text], chance, 0.9)
    assert graph.spans[0] == [(kind, text.index(f), text.index(f) + len(f)) for f in found]
