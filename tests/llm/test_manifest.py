"""Merkle manifests against plain hashing, one row at a time."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import merkle
from tests.llm.samples import ODD_TEXTS, documents


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str], width: int) -> list[list[str]]:
    done = [nodes]
    while len(done[-1]) > 1:
        done.append([sha(*done[-1][i : i + width]) for i in range(0, len(done[-1]), width)])
    return done


def test_hash_states_agree_with_sha256():
    digests = np.frombuffer(hashlib.sha256(b"a").digest() + hashlib.sha256(b"b").digest(), ">u4").reshape(2, 8).astype(np.uint32).T
    found = merkle.finish(merkle.absorb(merkle.starts(2), merkle.as_text(digests)), np.array([1, 1]))
    assert [d.hex() for d in merkle.to_bytes(found)] == [sha(sha("a")), sha(sha("b"))]


@pytest.mark.parametrize(("width", "block_levels"), [(2, 12), (2, 1), (3, 2)])
def test_manifest_agrees_with_plain_hashing(spark, monkeypatch, width, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    langs = ["en", None, "de", "en", "en", "", "en", "en", "en"] * 3
    docs = documents(spark, ODD_TEXTS * 3, lang=langs)
    leaf = merkle.record_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    changed = F.when(F.col("doc_id") % 3 == 0, F.sha2(F.lit("other"), 256)).otherwise(leaf)
    found = {r.doc_id: r for r in merkle.merkle_manifest(docs, leaf, changed, width=width).collect()}

    def value(v) -> str:
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = defaultdict(list)
    for i, (text, lang) in enumerate(zip(ODD_TEXTS * 3, langs)):
        trees[lang].append((i, sha(value(i), value(lang), value(text))))
    order = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    own = {lang: levels([digest for _, digest in rows], width) for lang, rows in trees.items()}
    top = levels([own[lang][-1][0] for lang in order], width)
    assert len(found) == 27
    for lang, rows in trees.items():
        for place, (i, digest) in enumerate(rows):
            node, siblings = sha("other") if i % 3 == 0 else digest, []
            for tree, at in ((own[lang], place), (top, order.index(lang))):
                for nodes in tree[:-1]:
                    first = at - at % width
                    run = nodes[first : first + width]
                    siblings += run[: at - first] + run[at - first + 1 :]
                    node, at = sha(*run[: at - first], node, *run[at - first + 1 :]), at // width
            r = found[i]
            assert (r.leaf, r.subroot, r.root) == (digest, own[lang][-1][0], top[-1][0])
            assert (r.proof_sha256, r.folded_root) == (sha(*siblings), node)


def test_one_row_and_none(spark):
    one = documents(spark, ["only"])
    leaf = merkle.record_digest(F.col("text"))
    [row] = merkle.merkle_manifest(one, leaf).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("4:only") and row.proof_sha256 == sha()
    assert merkle.merkle_manifest(one.where("false"), leaf).count() == 0
