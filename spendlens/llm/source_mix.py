"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and target over size is
its repetition rate. Every document is emitted floor(rate) times, plus once more
when a draw seeded by the document's hash falls below the fraction of the rate. As a
few long documents can carry such draws far from the target, the bound of the draws is
then moved to where the words drawn come nearest to what the fraction asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.common import WORD_PATTERN, packed, stored

#: Bits of a draw. Documents of one draw are taken together, so a source misses its target by such a part at most, or one document.
DRAW_BITS = 14


def source_targets(sizes: DataFrame, weights: Sequence[float], ceiling: int) -> DataFrame:
    """Targets and repetition rates for one row per source with its total ``source_size``.

    Sources in order of their code points, null last, take ``weights`` in turn and share the
    sum of all sizes by them. No target exceeds ``ceiling`` times its source's size; the excess
    goes to the others by weight. That makes every target the smaller of its ceiling and
    weight * level, where the level is the largest share per weight left after the sources
    with the lowest ceilings per weight are filled.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ceiling = Window.orderBy("ceiling_per_weight", F.col("source").asc_nulls_last())
    earlier = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weighted = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("most", F.col("source_size") * float(ceiling))
        .withColumn("ceiling_per_weight", F.col("most") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        weighted.withColumn("share", left / open_weight)
        .withColumn("target", F.least("most", F.col("weight") * F.max("share").over(everything)))
        .withColumn(
            "rate",
            F.when(F.col("source_size") == 0, F.lit(0.0))
            .when(F.col("target") == F.col("most"), F.lit(float(ceiling)))
            .otherwise(F.col("target") / F.col("source_size")),
        )
        .select("source", "source_size", "target", "rate")
    )


def draw_bounds(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``bound`` to ``targets``: documents with lower draws get one more copy.

    ``drawn`` has the ``words`` of each source and draw. The bound is where their running sum comes
    nearest to the fraction of the rate times the source's size; 0 where nothing comes nearer than that.
    """
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    upwards = Window.partitionBy("of").orderBy("draw")
    missed = F.abs(F.sum("words").over(upwards) - F.col("wanted"))
    named = targets.withColumn("wanted", wanted).withColumnRenamed("source", "of")
    tried = (
        drawn.join(named, F.col("source").eqNullSafe(F.col("of")))
        .select("of", "source_size", "target", "rate", "wanted", F.struct(missed.alias("missed"), (F.col("draw") + 1).alias("bound")).alias("tried"))
        .groupBy("of", "source_size", "target", "rate", "wanted")
        .agg(F.min("tried").alias("best"))
    )
    bound = F.when(F.col("best.missed") < F.col("wanted"), F.col("best.bound")).otherwise(0)
    return tried.select("of", "source_size", "target", "rate", bound.alias("bound"))


def copies_per_document(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    ceiling: int = 3,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: the row itself as struct ``doc``, its ``size`` in words
    (null or empty text: 0), ``source_size``, ``target`` of its source, and ``copies``. A null source
    is a source of its own, the last in order. A source without words has target 0 and no copies.
    The draw depends on seed, key and text alone: reruns agree, and equal rows are drawn alike. The
    words taken of a source miss its target by half a document or so.
    """
    rows = packed(docs).select(
        "doc",
        F.col("doc")[source].cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("doc")[text], F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc")[key], F.col("doc")[text]), 64 - DRAW_BITS).alias("draw"),
    )
    drawn = stored(rows.groupBy("source", "draw").agg(F.sum("size").alias("words")), "drawn-words")
    sizes = drawn.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = stored(draw_bounds(drawn, source_targets(sizes, weights, ceiling)), "source-targets")
    copies = F.floor("rate") + (F.col("draw") < F.col("bound")).cast("long")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``copies_per_document`` says."""
    taken = copies_per_document(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
