"""Removing passages that repeat an earlier one, by suffix order and the Burrows-Wheeler transform.

Every window of ``length`` bytes has an anchor, the run of bytes in it with the lowest hash,
so equal windows have equal anchors. Anchors are counted, and those that occur twice somewhere (a Bloom
filter tells) are sent, with all windows around them, to one place. Around very common anchors, each
window goes to a place of its own hash instead. In each place the stretches of text
are sorted by suffix, and the common prefixes of neighbours are found on their
Burrows-Wheeler transform: starting from all rows, intervals of rows that share a prefix are
extended backwards by one byte at a time, breadth first, so the shortest common prefixes are
found first and the search ends at the wanted length (T. Beller et al., Computing the longest
common prefix array based on the Burrows-Wheeler transform, 2013).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.bloom import LARGEST_FILTER, repeat_tests
from spendlens.llm.common import packed, replaced, stored
from spendlens.llm.near_duplicates import row_id
from spendlens.llm.shingles import run_hashes

#: Bytes of an anchor.
ANCHOR = 32
#: Bytes of text in which anchors are sought at once, and that are sorted at once.
PART, CHUNK = 1 << 20, 1 << 20
#: Stretches of a batch that are remembered, to tell their copies without sending them.
REMEMBERED = 1 << 17
#: Common anchors that tasks may have to know (8 bytes each).
MOST_COMMON = 1_000_000


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows of ``length`` bytes: text number and hash of each, and start and end of its windows.

    Among equal hashes a window takes the first, so neighbouring windows share an anchor, and every
    window has one. Long texts are read in parts that overlap.
    """
    found = []
    run: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate([*texts, b""]):
        for start in range(0, max(1, len(text) - length + 1), PART):
            part = text[start : start + PART + length - 1]
            if run and (size + len(part) > PART or number == len(texts)):
                found.append(_anchors_of(run, length))
                run, size = [], 0
            if len(part) >= length:
                run.append((number, start, part))
                size += len(part)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (*[np.empty(0, int)] * 3, np.empty(0, np.uint64))


def _anchors_of(run: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(part for _, _, part in run), np.uint8)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = run_hashes(data, places, places + ANCHOR)
    ranked = (hashes & ~np.uint64((1 << 24) - 1)) | places.astype(np.uint64)
    width, covered = length - ANCHOR + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    sizes = np.array([len(part) for _, _, part in run])
    starts = np.cumsum(sizes) - sizes
    inside = np.concatenate([np.arange(s, s + n - length + 1) for s, n in zip(starts, sizes)])
    anchor = (ranked[inside] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    owner = np.searchsorted(starts, inside[first], side="right") - 1
    numbers, offsets = np.array([(n, o) for n, o, _ in run]).T
    shift = offsets[owner] - starts[owner]
    return numbers[owner], inside[first] + shift, inside[last] + shift + length, hashes[anchor[first]]


def stable_order(values: np.ndarray) -> np.ndarray:
    """Like a stable argsort of numbers from 0; where value and place fit one number, these are sorted, which is faster."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)) >> (63 - bits):
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Places of ``data`` sorted by the ``length`` or more bytes that follow, as if it began again at its end.

    Places are ranked by five bytes first; ranks of neighbouring stretches then double what is compared.
    """
    rank, covered = np.zeros(len(data), np.int64), 5
    for k in range(covered):
        rank = rank << 8 | np.roll(data, -k)
    while True:
        order = stable_order(rank)
        if covered >= length:
            return order
        ordered = rank[order]
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        rank = rank * len(data) + np.roll(rank, -covered)
        covered *= 2


def long_common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each row of the suffix order shares ``length`` bytes with the row before.

    ``open_rows`` are rows whose common prefix with the row before is not known yet. All intervals of
    rows that share ``shared`` bytes are held at once. Extending one backwards by each byte that
    precedes its rows gives intervals that share one byte more; where the row behind such an
    interval is still open, its common prefix is ``shared``, and only then is the interval kept.
    """
    before = data[order - 1]
    previous = np.empty(len(data), np.int64)
    previous[stable_order(before.astype(np.int64))] = np.arange(len(data))
    open_rows = np.ones(len(data) + 1, bool)
    open_rows[0] = False
    lows, sizes = np.zeros(1, np.int64), np.array([len(data)])
    for _ in range(length):
        alone, lows, sizes = lows[sizes == 1], lows[sizes > 1], sizes[sizes > 1]
        interval = np.repeat(np.arange(len(lows)), sizes)
        rows = np.arange(len(interval)) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        extended = interval * 256 + before[rows]
        by_byte = np.argsort(extended, kind="stable")
        heads = np.flatnonzero(np.diff(extended[by_byte], prepend=-1))
        starts = previous[np.concatenate([alone, rows[by_byte[heads]]])]
        counts = np.concatenate([np.ones(len(alone), np.int64), np.diff(heads, append=len(rows))])
        new = open_rows[starts + counts]
        lows, sizes = starts[new], counts[new]
        open_rows[lows + sizes] = False
        if not len(lows):
            break
    return open_rows[:-1]


def repeated_windows(stretches: list[bytes], places: np.ndarray, length: int) -> list[np.ndarray]:
    """Starts in each stretch of windows that also stand at an earlier place of the corpus.

    ``places`` numbers each stretch's first byte; stretches may overlap, as parts of one text.
    """
    data = np.frombuffer(b"".join(stretches) + bytes(length), np.uint8)
    order = suffix_order(data, length)
    group = np.cumsum(~long_common_prefixes(data, order, length))
    sizes = np.array([len(s) for s in stretches])
    starts = np.cumsum(sizes) - sizes
    whole, place = np.zeros(len(data), bool), np.zeros(len(data), np.int64)
    for start, size, at in zip(starts.tolist(), sizes.tolist(), places.tolist()):
        whole[start : start + max(0, size - length + 1)] = True
        place[start : start + size] = np.arange(at, at + size)
    group, order = group[whole[order]], order[whole[order]]
    first = np.full(group.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, place[order])
    later = np.sort(order[place[order] > first[group]])
    return [part - start for part, start in zip(np.split(later, np.searchsorted(later, starts[1:])), starts)]


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Windows of ``length`` bytes at sorted starts, as separate stretches (start, end)."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), (starts[np.r_[cut, -1]] + length).tolist()))


def _copies(numbers: np.ndarray, ids: np.ndarray, starts: np.ndarray, stretches: list[bytes], sent: dict[bytes, tuple]) -> np.ndarray:
    """Which stretches, given in order of place, equal one already in ``sent`` from an earlier place; the others are added."""
    places = list(zip(ids[numbers].tolist(), starts.tolist()))
    return np.array([sent.setdefault(s, place) != place for s, place in zip(stretches, places)], bool)


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """``anchor`` and ``n`` of the anchors that occur twice or more in the only column of ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = [t.encode("utf-8", "replace") for t in batch.iloc[first : first + 200, 0].fillna("")]
                codes, times = np.unique(anchors(part, length)[-1], return_counts=True)
                yield pd.DataFrame({"anchor": codes.view(np.int64), "n": times})

    counts = texts.mapInPandas(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return stored(counts.where("n > 1"), "repeated-anchors")


def common_anchors(repeated: DataFrame, length: int) -> np.ndarray:
    """Anchors around which more than ``CHUNK`` bytes would meet, or a ``MOST_COMMON``th of all that repeats, if that is more."""
    total = repeated.agg(F.sum("n")).first()[0] or 0
    common = repeated.where(F.col("n") > max(CHUNK // (2 * length - ANCHOR), total // MOST_COMMON)).collect()
    return np.array([r["anchor"] for r in common], np.int64).view(np.uint64)


def _windows(stretches: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some stretches: number of the stretch, start in it, and hash."""
    sizes = np.array([len(s) for s in stretches])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    places = start + (np.cumsum(sizes) - sizes)[owner]
    return owner, start, run_hashes(np.frombuffer(b"".join(stretches), np.uint8), places, places + length)


def _spans_of_groups(rows: DataFrame, length: int) -> DataFrame:
    """Repeated bytes around each anchor; the stretches of one anchor come together and in order.

    A stretch equal to an earlier one of its anchor is repeated as a whole and needs no sorting. The
    others of many anchors are sorted together, about ``CHUNK`` bytes at a time; an anchor with one
    stretch has no others to compare with. Rows without a stretch are known copies and only passed on.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[tuple, int, bytes]] = []
        anchor, seen, size = None, {}, 0

        def solved() -> pd.DataFrame:
            rank = {row: i << 40 for i, row in enumerate(sorted({row for row, _, _ in waiting}))}
            places = np.array([rank[row] + start for row, start, _ in waiting], np.int64)
            found = repeated_windows([stretch for _, _, stretch in waiting], places, length) if waiting else []
            spans = [(row[-1], start + a, start + b) for (row, start, _), w in zip(waiting, found) for a, b in _runs(w, length)]
            return pd.DataFrame(spans, columns=["id", "start", "end"])

        for batch in batches:
            known_copies = batch["stretch"].isna()
            yield batch.loc[known_copies, ["id", "start", "end"]]
            batch, copies = batch[~known_copies], []
            given = batch["key"].notna()
            for code, known, key, row, start, stretch in zip(batch["anchor"], given, batch["key"], batch["id"], batch["start"], batch["stretch"]):
                if code != anchor:
                    if len(seen) > 1:
                        waiting += [(*place, text) for text, place in seen.items()]
                        size += sum(map(len, seen))
                    anchor, seen = code, {}
                    if size > CHUNK:
                        yield solved()
                        waiting, size = [], 0
                place = ((known, key if known else 0, row), start)
                if seen.setdefault(stretch, place) != place:
                    copies.append((row, start, start + len(stretch)))
            yield pd.DataFrame(copies, columns=["id", "start", "end"])
        if len(seen) > 1:
            waiting += [(*place, text) for text, place in seen.items()]
        yield solved()

    return rows.mapInPandas(search, "id binary, start long, end long")


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 100,
    key: str = "doc_id",
    text: str = "text",
    largest_filter: int = LARGEST_FILTER,
) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier.

    Texts are taken as UTF-8. Earlier is in a row with a smaller key (null is smallest), or in the same
    row at an earlier place; strings are judged on the input, may overlap, and never span two rows.
    Returns the columns of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed
    stretches) and ``kept_bytes`` behind them; input columns of these names are replaced. A cut may
    split a character, so what is kept is binary. Null and empty texts keep nothing. Rows equal in key
    and text count as one row, and lose the same bytes.
    """
    repeated = repeated_anchors(docs.select(text), length)
    common = common_anchors(repeated, length)
    # Each repeated anchor counts as seen twice, so the filters hold these alone.
    tests = repeat_tests(repeated.select("anchor"), lambda codes: np.repeat(codes.to_numpy(np.int64).view(np.uint64), 2), repeated.count(), largest_filter)
    kind = docs.schema[key].dataType.simpleString()

    def stretches(maybe_repeated: Callable[[np.ndarray], np.ndarray], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stretches around suspected anchors. Of equal ones in a batch only the first is sent, so a very common passage
        reaches its place a few times per task; the others are repeated as a whole and go as bare spans, dealt by row.
        At the ends of such a passage stretches differ by the text next to it, so they are sent window by window."""
        for batch in batches:
            batch = batch.sort_values(["key", "id"], na_position="first")
            sent: dict[bytes, tuple] = {}
            sent_windows: dict[bytes, tuple] = {}
            for first in range(0, len(batch), 200):
                part = batch.iloc[first : first + 200]
                keys, ids = part["key"].to_numpy(), part["id"].to_numpy()
                texts = [t.encode("utf-8", "replace") for t in part["text"].fillna("")]
                found = anchors(texts, length)
                number, start, end, code = (x[maybe_repeated(found[-1])] for x in found)
                cut = [texts[n][s:e] for n, s, e in zip(number.tolist(), start.tolist(), end.tolist())]
                copy = _copies(number, ids, start, cut, sent)
                is_common = np.isin(code, common)
                new = np.flatnonzero(~copy & ~is_common)
                yield pd.DataFrame(
                    {"anchor": code[new].view(np.int64), "key": keys[number[new]], "id": ids[number[new]], "start": start[new], "end": end[new], "stretch": [cut[i] for i in new.tolist()]}
                )
                known = [(number[copy], start[copy], end[copy])]
                split = np.flatnonzero(~copy & is_common)
                for some in (split[i : i + 1000] for i in range(0, len(split), 1000)):
                    owner, shift, window_code = _windows([cut[i] for i in some.tolist()], length)
                    n, s = number[some][owner], start[some][owner] + shift
                    windows = [texts[i][at : at + length] for i, at in zip(n.tolist(), s.tolist())]
                    again = _copies(n, ids, s, windows, sent_windows)
                    known.append((n[again], s[again], s[again] + length))
                    new = np.flatnonzero(~again)
                    yield pd.DataFrame(
                        {"anchor": window_code[new].view(np.int64), "key": keys[n[new]], "id": ids[n[new]], "start": s[new], "end": s[new] + length, "stretch": [windows[i] for i in new.tolist()]}
                    )
                    if len(sent_windows) > REMEMBERED:
                        sent_windows.clear()
                number, start, end = (np.concatenate(x) for x in zip(*known))
                in_order = np.lexsort((start, number))
                number, start, end = number[in_order], start[in_order], end[in_order]
                heads = np.flatnonzero((np.diff(number, prepend=-1) != 0) | (start > np.r_[-1, end[:-1]][: len(start)]))
                owner = number[heads]
                spread = [int.from_bytes(i[:8], "little", signed=True) for i in ids[owner]]
                yield pd.DataFrame(
                    {"anchor": spread, "key": keys[owner], "id": ids[owner], "start": start[heads], "end": end[np.r_[heads[1:], len(end)][: len(heads)] - 1], "stretch": None}
                )
                if len(sent) > REMEMBERED:
                    sent.clear()

    rows = packed(docs).withColumn("id", row_id(key, text))
    named = rows.select(F.col("doc")[key].alias("key"), "id", F.col("doc")[text].alias("text"))
    columns = f"anchor long, key {kind}, id binary, start long, end long, stretch binary"
    around = reduce(DataFrame.unionByName, [named.mapInPandas(partial(stretches, test), columns) for test in tests])
    gathered = around.repartition("anchor").sortWithinPartitions("anchor", "key", "id", "start")
    spans = _spans_of_groups(gathered, length).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        answers = []
        for value, found in zip(texts.fillna(""), spans):
            data, kept, end, n = value.encode("utf-8", "replace"), [], 0, 0
            for s in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if s[0] > end or not n:
                    kept.append(data[end : s[0]])
                    n += 1
                end = max(end, s[1])
            kept.append(data[end:])
            rest = b"".join(kept)
            answers.append((len(data), len(data) - len(rest), n, rest))
        return pd.DataFrame(answers, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"])

    cut = rows.join(spans, "id", "left").select("doc", remove(F.col("doc")[text], "spans").alias("r")).select("doc", "r.*")
    return replaced(cut, ["n_bytes", "n_removed", "n_spans", "kept_bytes"])
