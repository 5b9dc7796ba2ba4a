"""Merkle manifest of a table: one root digest for all rows, and a short proof for each.

A parent's digest is SHA-256 over its children's digests as text, and such a digest fills one
block of the hash function exactly. So the tree keeps, for every parent, the hash state before
each child's slot. To see what a changed row does to the root, each level resumes the state kept
before the row's slot with the new digest and the siblings right of it; those left of it
are in the state already. All nodes of a level are hashed together, as columns of numbers.

Trees are cut into blocks of consecutive rows. Each block is one group of a shuffle, and its top
is a leaf of the tree above, which is cut in the same way.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import stored

#: Levels of one block: with two children a node, a task holds 4,096 rows of a tree at once.
BLOCK_LEVELS = 12


def _root_digits(count: int, power: int) -> np.ndarray:
    """The first 32 binary places of the square or cube roots of the first primes, which SHA-256 is built on."""
    primes = [p for p in range(2, 312) if all(p % q for q in range(2, p))][:count]
    digits = []
    for prime in primes:
        root = 0
        for bit in range(36, -1, -1):
            if (root | 1 << bit) ** power <= prime << 32 * power:
                root |= 1 << bit
        digits.append(root & 0xFFFFFFFF)
    return np.array(digits, np.uint32)


START, ROUNDS = _root_digits(8, 2), _root_digits(64, 3)
_HEX = np.frombuffer("".join(f"{b:02x}" for b in range(256)).encode(), np.uint16)


def _turned(x: np.ndarray, *bits: int) -> np.ndarray:
    """XOR of ``x`` rotated right by each of ``bits``."""
    out = np.zeros_like(x)
    for b in bits:
        out ^= (x >> np.uint32(b)) | (x << np.uint32(32 - b))
    return out


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states, one a column, after one block of 16 numbers each."""
    words = list(blocks)
    for i in range(16, 64):
        a, b = words[i - 15], words[i - 2]
        words.append(words[i - 16] + (_turned(a, 7, 18) ^ a >> np.uint32(3)) + words[i - 7] + (_turned(b, 17, 19) ^ b >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states
    for word, constant in zip(words, ROUNDS):
        first = h + _turned(e, 6, 11, 25) + (e & f ^ ~e & g) + constant + word
        second = _turned(a, 2, 13, 22) + (a & b ^ a & c ^ b & c)
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def as_text(digests: np.ndarray) -> np.ndarray:
    """The 64 hexadecimal characters of each digest (a column), as one block."""
    in_bytes = np.ascontiguousarray(digests.T).astype(">u4").view(np.uint8)
    return _HEX[in_bytes].view(">u4").astype(np.uint32).T


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests of messages of whole ``blocks``, from the states behind them."""
    end = np.zeros((16, states.shape[1]), np.uint32)
    end[0] = 1 << 31
    end[15] = blocks * 512
    return absorb(states, end)


def starts(count: int) -> np.ndarray:
    return np.repeat(START[:, None], count, axis=1)


def from_bytes(digests: pd.Series) -> np.ndarray:
    """Digests of 32 bytes as columns of eight numbers."""
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8).astype(np.uint32).T


def to_bytes(digests: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(digests.T).astype(">u4")]


class Level:
    """The parents over a row of nodes: their digests, children, and the states kept before each child."""

    def __init__(self, nodes: np.ndarray, width: int):
        count = -(-nodes.shape[1] // width)
        self.texts = np.zeros((width, 16, count), np.uint32)
        self.here = np.arange(count * width).reshape(count, width).T < nodes.shape[1]
        self.before = np.empty((width, 8, count), np.uint32)
        state = starts(count)
        for slot in range(width):
            self.before[slot] = state
            children = as_text(nodes[:, slot::width])
            self.texts[slot, :, : children.shape[1]] = children
            state = np.where(self.here[slot], absorb(state, self.texts[slot]), state)
        self.digests = finish(state, self.here.sum(axis=0))

    def fold(self, parents: np.ndarray, slots: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The parents' digests with ``digests`` at ``slots``: resume the state kept there, add what stands right of it."""
        state = absorb(self.before[slots, :, parents].T, as_text(digests))
        for slot in range(1, len(self.texts)):
            right = self.here[slot, parents] & (slots < slot)
            if right.any():
                state[:, right] = absorb(state[:, right], self.texts[slot][:, parents[right]])
        return finish(state, self.here[:, parents].sum(axis=0))

    def siblings(self, parents: np.ndarray, slots: np.ndarray, state: np.ndarray, taken: np.ndarray) -> None:
        """Add the texts of each node's siblings, left to right, to the hash ``state`` of its proof."""
        for slot in range(len(self.texts)):
            other = self.here[slot, parents] & (slots != slot)
            if other.any():
                state[:, other] = absorb(state[:, other], self.texts[slot][:, parents[other]])
                taken[other] += 1


def levels_over(nodes: np.ndarray, width: int, tree_rows: int, most: int) -> list[Level]:
    """The levels over one block of a tree: up to its root, or ``most`` where other blocks stand beside it."""
    levels = []
    while len(levels) < most and tree_rows > width ** len(levels):
        levels.append(Level(nodes, width))
        nodes = levels[-1].digests
    return levels


# A path holds, from the bottom up, one record per level: the node's slot, how many children its parent has,
# the state kept before the slot, and the children's digests as text.


def _path_records(levels: list[Level], width: int, count: int) -> list[bytes]:
    at, records = np.arange(count), [b""] * count
    for level in levels:
        parents, slots = at // width, at % width
        numbers = np.concatenate(
            [slots[None], level.here[:, parents].sum(axis=0)[None], level.before[slots, :, parents].T, level.texts[:, :, parents].reshape(width * 16, -1)]
        )
        parts = np.ascontiguousarray(numbers.T.astype(">u4"))
        records = [done + part.tobytes() for done, part in zip(records, parts)]
        at = parents
    return records


class PathLevel(Level):
    """A level as one node's path keeps it: its own parent only."""

    def __init__(self, record: np.ndarray, width: int):
        self.slot = int(record[0])
        self.here = (np.arange(width) < record[1])[:, None]
        self.before = np.repeat(record[2:10][None, :, None], width, axis=0)
        self.texts = record[10:].reshape(width, 16, 1)


def _path_levels(path: bytes, width: int) -> list[PathLevel]:
    return [PathLevel(record, width) for record in np.frombuffer(path, ">u4").astype(np.uint32).reshape(-1, 10 + 16 * width)]


def numbered(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """Add ``at``, the place of each row in its ``tree`` from 0, and ``tree_rows``; no task orders a whole tree."""
    placed = stored(rows.repartitionByRange(F.col(tree), *order).withColumn("part", F.spark_partition_id()), "ordered-rows")
    parts = placed.groupBy(tree, "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts_at = parts.select(
        F.col(tree).alias("of"), F.col("part").alias("in"), (F.sum("n").over(earlier) - F.col("n")).alias("start"), F.sum("n").over(Window.partitionBy(tree)).alias("tree_rows")
    )
    place = F.row_number().over(Window.partitionBy(tree, "part").orderBy(*order)) - 1
    same = F.col(tree).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))
    return placed.withColumn("at", place).join(starts_at, same).withColumn("at", F.col("at") + F.col("start")).drop("of", "in", "start", "part")


def _block_tops(nodes: DataFrame, width: int) -> DataFrame:
    """One row per block of ``nodes``: its place in the tree above, how many rows that has, and its top digest."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.sort_values("at")
        levels = levels_over(from_bytes(first["digest"]), width, int(first["tree_rows"].iloc[0]), BLOCK_LEVELS)
        digest = to_bytes(levels[-1].digests)[0] if levels else first["digest"].iloc[0]
        blocks = -(-first["tree_rows"].iloc[0] // width**BLOCK_LEVELS)
        return pd.DataFrame({"tree": first["tree"].iloc[:1], "at": first["block"].iloc[:1], "tree_rows": [blocks], "digest": [digest]})

    kind = nodes.schema["tree"].dataType.simpleString()
    return _in_blocks(nodes, width).groupBy("tree", "block").applyInPandas(top, f"tree {kind}, at long, tree_rows long, digest binary")


def _in_blocks(nodes: DataFrame, width: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / width**BLOCK_LEVELS))


def tree_paths(nodes: DataFrame, width: int) -> DataFrame:
    """``tree``, ``at``, ``path`` to the root and ``root`` of every node (``tree``, ``at``, ``tree_rows``, ``digest``)."""
    kind = nodes.schema["tree"].dataType.simpleString()
    if not nodes.where("tree_rows > 1").take(1):
        return nodes.select("tree", "at", F.lit(b"").alias("path"), F.col("digest").alias("root"))

    def paths(block: pd.DataFrame) -> pd.DataFrame:
        rows = block.sort_values("at")
        levels = levels_over(from_bytes(rows["digest"]), width, int(rows["tree_rows"].iloc[0]), BLOCK_LEVELS)
        return rows[["tree", "at", "block"]].assign(own=_path_records(levels, width, len(rows)))

    own = _in_blocks(nodes, width).groupBy("tree", "block").applyInPandas(paths, f"tree {kind}, at long, block long, own binary")
    above = tree_paths(stored(_block_tops(nodes, width), "block-tops"), width).select(
        F.col("tree").alias("of"), F.col("at").alias("top"), F.col("path").alias("rest"), "root"
    )
    joined = own.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("top")))
    return joined.select("tree", "at", F.concat("own", "rest").alias("path"), "root")


def record_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each as its length in UTF-8 bytes, a colon and the value, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def merkle_manifest(
    rows: DataFrame, leaf: Column, changed: Column | None = None, tree: str = "lang", key: str = "doc_id", width: int = 2
) -> DataFrame:
    """Digests that tie every row of a table to one root, and the root that a change of the row gives.

    ``leaf`` is the row's own digest (see ``record_digest``), ``changed`` that of another version of it.
    Rows of equal ``tree`` form a tree in order of ``key``: ``width`` nodes in a row become the SHA-256 of
    their digests as text, until one is left, the ``subroot``. The subroots, null first, form one more tree.
    Returns ``key``, and as hexadecimal text ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of
    all siblings on the way up) and ``folded_root`` (with ``changed`` in the row's place). Rows with
    equal keys are ordered by leaf. An empty table has no root and gives no rows. ``rows`` may have any further columns.
    """
    digests = [F.unhex(leaf).alias("digest"), F.unhex(leaf if changed is None else changed).alias("changed")]
    unordered = stored(rows.select(F.col(tree).cast("string").alias("tree"), F.col(key).alias("key"), *digests), "unordered-leaves")
    leaves = stored(numbered(unordered, "tree", [F.col("key"), F.col("digest")]), "leaves")
    tops = stored(tree_paths(stored(_block_tops(leaves, width), "block-tops"), width), "block-paths")
    subroots = tops.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    ordered = stored(numbered(subroots, "tree", [F.col("name").asc_nulls_first()]), "subroots")
    whole = tree_paths(ordered, width).join(ordered.select("at", "name"), "at").select("name", F.col("path").alias("last"), F.col("root").alias("top"))
    above = tops.join(whole, F.col("tree").eqNullSafe(F.col("name"))).select(
        "tree", F.col("at").alias("block"), F.concat("path", "last").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def fold(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        nodes, folded = from_bytes(block["digest"]), from_bytes(block["changed"])
        count = len(block)
        at, proof, taken = np.arange(count), starts(count), np.zeros(count, np.uint32)
        for level in levels_over(nodes, width, int(block["tree_rows"].iloc[0]), BLOCK_LEVELS):
            parents, slots = at // width, at % width
            level.siblings(parents, slots, proof, taken)
            folded = level.fold(parents, slots, folded)
            at = parents
        parents = np.zeros(count, int)
        for level in _path_levels(above["path"].iloc[0], width):
            slots = np.full(count, level.slot)
            level.siblings(parents, slots, proof, taken)
            folded = level.fold(parents, slots, folded)
        return pd.DataFrame(
            {
                "key": block["key"],
                "leaf": block["digest"],
                "subroot": above["subroot"].iloc[0],
                "root": above["root"].iloc[0],
                "proof": to_bytes(finish(proof, taken)),
                "folded": to_bytes(folded),
            }
        )

    kind = leaves.schema["key"].dataType.simpleString()
    found = (
        _in_blocks(leaves, width)
        .groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "block"))
        .applyInPandas(fold, f"key {kind}, leaf binary, subroot binary, root binary, proof binary, folded binary")
    )
    names = {"leaf": "leaf", "subroot": "subroot", "root": "root", "proof": "proof_sha256", "folded": "folded_root"}
    return found.select(F.col("key").alias(key), *[F.lower(F.hex(c)).alias(n) for c, n in names.items()])
