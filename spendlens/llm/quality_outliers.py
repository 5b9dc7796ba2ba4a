"""Quality rules for texts: fixed limits, and robust outliers among documents of the same kind.

Four statistics of each text (word length, symbols, repeated lines, repeated word runs) are
transformed so that they spread evenly, and a document is rejected when their vector lies too far from the
others of its language and source. Center and covariance come from the minimum covariance
determinant: the three quarters of a group whose covariance is smallest, found by taking the
nearest documents, estimating anew, and so on (P. Rousseeuw, K. Van Driessen, 1999).

Each round is one aggregation. Documents are summed up by rings of equal distance, so no task has
to sort a group, however large; the rings are then filled from the middle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import packed, replaced, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The transformed statistics, each with the spread that is taken for noise even where a group shows less.
NOISE = {"word_length": 0.05, "symbols": 0.05, "dup_lines": 0.15, "repeat_words": 0.15}
#: Rings of equal distance to each doubling of it, and the highest ring.
RINGS, LAST_RING = 8, 400


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def _next_to_equal(sorted_values: Column, same: Callable[[Column, Column], Column]) -> Column:
    """Elements of a sorted array that equal a neighbour."""

    def beside(values: Column) -> Column:
        return F.filter(values, lambda v, i: F.coalesce(same(v, F.get(values, i - 1)), F.lit(False)) | F.coalesce(same(v, F.get(values, i + 1)), F.lit(False)))

    return with_value(sorted_values, beside)


def repeated_words(words: Column) -> Column:
    """How many words stand in a run of three that occurs twice or more.

    Most texts repeat no hash of a run, and need no more. In others, runs are sorted by half of their
    hash with their place in the other half, and those beside an equal one are compared word by word.
    """
    runs = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(runs, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    none = F.lit(0).cast("long")
    return with_value(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(_repeated_words(words, h)))


def _repeated_words(words: Column, hashes: Column) -> Column:
    hashed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long")))
    suspected = F.transform(
        _next_to_equal(F.sort_array(hashed), lambda a, b: F.shiftright(a, 32) == F.shiftright(b, 32)), lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    )
    runs = F.transform(suspected, lambda i: F.struct(F.slice(words, i + 1, 3).alias("run"), i.alias("at")))
    places = F.transform(_next_to_equal(F.sort_array(runs), lambda a, b: a["run"] == b["run"]), lambda r: r["at"])

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda done, n: done + n)

    return with_value(F.sort_array(places), covered)


def with_measures(rows: DataFrame, text: Column) -> DataFrame:
    """Add the ``MEASURES`` of a text, and its number of ``lines`` that have a word."""
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = rows.withColumns({"_words": words, "_lines": lines, "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long")})
    return split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "lines": F.size("_lines"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": with_value(F.col("_words"), repeated_words),
        }
    ).drop("_words", "_lines")


def statistics() -> dict[str, Column]:
    """The transformed statistics: lengths as logarithms, shares by the arcsine of their root."""

    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.try_divide(part, whole))))

    return {
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": share("n_symbols", "word_chars"),
        "dup_lines": share("n_dup_lines", "lines"),
        "repeat_words": share("n_repeat_words", "n_words"),
    }


def chi_square(x: float, dimensions: int) -> float:
    """Chance that a chi-square variable of so many dimensions is at most ``x``."""
    half, term, total = dimensions / 2, 1.0, 1.0
    for n in range(1, 1000):
        term *= x / 2 / (half + n)
        total += term
    return total * math.exp(half * math.log(x / 2) - x / 2 - math.lgamma(half + 1))


def chi_square_limit(share: float, dimensions: int) -> float:
    """The value that a chi-square variable stays below with chance ``share`` (by halving an interval)."""
    low, high = 1e-9, 2 * dimensions + 20 * NormalDist().inv_cdf((1 + share) / 2) ** 2
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, dimensions) < share else (low, middle)
    return high


def _moments(names: Sequence[str]) -> dict[str, Column]:
    """Sums from which means and covariances follow."""
    squares = {f"_{a}_{b}": F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[: i + 1]}
    return {"_n": F.count("*"), **{f"_{a}": F.sum(a) for a in names}, **squares}


def _estimates(sums: DataFrame, noise: dict[str, float], widened: float) -> DataFrame:
    """Means ``m_a`` and the lower triangle ``l_a_b`` of the covariance's root, per row of summed moments.

    ``widened`` makes up for the documents left out. ``size`` is the logarithm of the determinant.
    """
    names = list(noise)
    out = sums.withColumns({f"m_{a}": F.col(f"_{a}") / F.col("_n") for a in names})
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = (F.col(f"_{a}_{b}") / F.col("_n") - F.col(f"m_{a}") * F.col(f"m_{b}")) * F.lit(widened)
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            # Rounding may take a variance below nothing; the noise then stands alone.
            root = F.sqrt(F.greatest(rest, F.lit(0.0)) + noise[a] ** 2) if a == b else rest / F.col(f"l_{b}_{b}")
            out = out.withColumn(f"l_{a}_{b}", root)
    size = sum((F.log(f"l_{a}_{a}") for a in names), F.lit(0.0))
    return out.select("group", "start", *[f"m_{a}" for a in names], *[f"l_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]], size.alias("size"))


def with_distance(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` from the estimates that stand in the same row."""
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("distance", sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in names), F.lit(0.0)))


def ring_of(distance: Column) -> Column:
    """The ring that a squared distance falls in, from 0 outwards."""
    ring = F.floor(RINGS * F.log2(distance + 1e-3)) + 10 * RINGS
    return F.least(F.lit(LAST_RING), F.greatest(F.lit(0), ring))


def _in_group(points: DataFrame, estimates: DataFrame) -> DataFrame:
    return points.join(estimates.withColumnRenamed("group", "of"), F.col("group") == F.col("of")).drop("of")


def minimum_covariance(points: DataFrame, noise: dict[str, float], share: float = 0.75, rounds: int = 10) -> DataFrame:
    """Robust estimates for each ``group`` of ``points``, whose columns are named by ``noise``.

    Two starts are tried, all points and the half around the medians; after three rounds the one with the
    smaller determinant goes on. A round takes the nearest ``share`` of the points, to a ring's width.
    """
    names = list(noise)
    inner = chi_square_limit(share, len(names))
    widened = share / chi_square(inner, len(names) + 2)
    medians = stored(points.groupBy("group").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"mid_{a}") for a in names]), "medians")
    off = sum((((F.col(a) - F.col(f"mid_{a}")) / F.lit(s)) ** 2 for a, s in noise.items()), F.lit(0.0))
    around = _in_group(points, medians).withColumns({"start": F.lit(1), "ring": ring_of(off)})
    sums = points.withColumns({"start": F.lit(0), "ring": F.lit(0)}).unionByName(around.select(*points.columns, "start", "ring"))
    fits = stored(_estimates(_nearest(sums, names, 0.5), noise, 1.0), "first-estimates")
    for done in range(1, rounds + 1):
        near = with_distance(_in_group(points, fits), names)
        fits = _estimates(_nearest(near.withColumn("ring", ring_of(F.col("distance"))), names, share), noise, widened)
        if done == min(3, rounds):
            least = Window.partitionBy("group").orderBy("size", "start")
            fits = fits.withColumn("place", F.row_number().over(least)).where("place = 1").drop("place")
        fits = stored(fits, "estimates")
    return fits.drop("start", "size")


def _nearest(near: DataFrame, names: Sequence[str], share: float) -> DataFrame:
    """Summed moments of the innermost rings that hold ``share`` of the points, per ``group`` and ``start``."""
    sums = _moments(names)
    rings = near.groupBy("group", "start", "ring").agg(*[c.alias(n) for n, c in sums.items()])
    own = Window.partitionBy("group", "start")
    inside = F.sum("_n").over(own.orderBy("ring")) - F.col("_n")
    taken = rings.withColumn("inside", inside).withColumn("all", F.sum("_n").over(own)).where(F.col("inside") < F.col("all") * share)
    return taken.groupBy("group", "start").agg(*[F.sum(n).alias(n) for n in sums])


def judge_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    min_group: int = 100,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Say of every row of ``docs`` whether its text passes the rules, and whether it is usual for its kind.

    Returns the columns of ``docs`` without ``text``, and behind them ``text_hash``, ``MEASURES``, ``base_failed`` (fewer
    than ``min_words`` words, or more than ``max_repeat_percent`` of them in repeated runs), ``distance`` and ``kept``;
    input columns of these names are replaced. Of documents that follow the estimated spread, a share of
    ``confidence`` is kept. Estimates come from all rows that pass the limits. Sources with fewer than
    ``min_group`` of them are pooled by language; a pool below that has no estimates (``distance`` null), and the
    limits decide alone. Null and empty texts have no words and fail. A null language or source is one of its
    own. Repeated rows count each and are judged alike. Each text is read once, and only numbers are stored.
    """
    names = list(NOISE)
    body = F.col("doc")[text]
    kind = {"lang_": F.col("doc")[lang].cast("string"), "source_": F.col("doc")[source].cast("string")}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = with_measures(packed(docs), body).withColumns({"base_failed": failed, "text_hash": F.xxhash64(body), **kind, **statistics()})
    others = [c for c in docs.columns if c != text]
    bare = F.struct(*[F.col("doc")[c].alias(c) for c in others]) if others else F.struct(F.lit(None).alias("text_hash"))
    measured = stored(measured.withColumn("doc", bare), "text-statistics")
    usual = measured.where("NOT base_failed AND n_words > 0").select(*kind, *names)

    sources = usual.groupBy(*kind).agg(F.count("*").alias("n"))
    small = sources.where(F.col("n") < min_group).groupBy(F.col("lang_").alias("of")).agg(F.sum("n").alias("pooled"))
    own, pool = (F.struct(F.lit(p).alias("pool"), "lang_", s.alias("source_")) for p, s in ((False, F.col("source_")), (True, F.lit(None).cast("string"))))
    group = F.when(F.col("n") >= min_group, own).when(F.col("pooled") >= min_group, pool)
    groups = stored(sources.join(small, F.col("lang_").eqNullSafe(F.col("of")), "left").select(*kind, group.alias("group")).where("group IS NOT NULL"), "kinds-of-text")

    def with_kind(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
        renamed = found.withColumnsRenamed({"lang_": "of_lang", "source_": "of_source"})
        same = F.col("lang_").eqNullSafe(F.col("of_lang")) & F.col("source_").eqNullSafe(F.col("of_source"))
        return rows.join(renamed, same, how).drop("of_lang", "of_source")

    points = stored(with_kind(usual, groups, "inner").select("group", *names), "grouped-statistics")
    estimates = stored(_in_group(groups, minimum_covariance(points, NOISE)), "kinds-with-estimates")
    judged = with_distance(with_kind(measured, estimates, "left"), names)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= chi_square_limit(confidence, len(names)), F.lit(True))
    return replaced(judged.withColumn("kept", kept), ["text_hash", *MEASURES, "base_failed", "distance", "kept"])


def drop_unusual_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, as they are; its verdicts are matched by key and text."""
    verdicts = judge_documents(docs.select(key, text, *{options.get(c, c) for c in ("lang", "source")}), text=text, **options)
    gone = verdicts.where("NOT kept").select(F.col(key).alias("gone"), "text_hash").distinct()
    return docs.join(gone, docs[key].eqNullSafe(gone["gone"]) & (F.xxhash64(docs[text]) == gone["text_hash"]), "left_anti")
