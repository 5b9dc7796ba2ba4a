"""URL filter: rules first, then logistic regression on hashed character n-grams.

Rules name hosts and path prefixes. A small labelled table of URLs trains a linear
model on the character n-grams of host and path, which judges what no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import packed, replaced

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _fits(rule: UrlRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)


def longest_rule(rules: Sequence[UrlRule], host: Column, path: Column, value: str = "name") -> Column:
    """``value`` (an attribute) of the longest rule that fits; null where none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(_fits(r, host, path), F.lit(getattr(r, value))) for r in ordered])


def fit_url_model(
    labelled: DataFrame, max_rows: int = 20_000, features: int = 1 << 16, seed: int = 42
) -> PipelineModel | str:
    """Train on columns ``host``, ``path`` and ``blocked`` (0 or 1).

    At most ``max_rows`` rows are used, those with the lowest hashes. Rows with a null are left out.
    Where the rows hold one class only, there is nothing to learn and the result is that class's
    verdict; without any rows it is ``allow``.
    """
    sample = (
        labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked"))
        .dropna()
        .orderBy(F.xxhash64(F.lit(seed), "host", "path"), "host", "path")
        .limit(max_rows)
    )
    classes = [r[0] for r in sample.select("blocked").distinct().collect()]
    if len(classes) < 2:
        return "block" if classes == [1.0] else "allow"
    stages = [
        NGram(n=3, inputCol="characters", outputCol="grams"),
        HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(labelCol="blocked", regParam=1e-3, maxIter=50, predictionCol="is_blocked"),
    ]
    return Pipeline(stages=stages).fit(_characters(sample))


def _characters(df: DataFrame) -> DataFrame:
    """The characters of host and path, marked by where they stand, as the n-gram stage reads them."""
    address = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    return df.withColumn("characters", F.split(address, ""))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], labelled: DataFrame | None = None, url: str = "url", **options
) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL.

    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, else
    null) and ``verdict`` behind them; input columns of these names are replaced. Where no rule fits,
    the model decides. It learns from ``labelled`` (``url``, ``blocked``); without such a table it
    learns from the distinct addresses that the rules decide, and so carries them over to like ones.
    A null URL, or one without ``://``, has an empty host and path and is judged by the model.
    """
    link = F.col("doc")[url]
    rows = packed(pages).select("doc", host_of(link).alias("host"), path_of(link).alias("path"))
    rule, ruling = (longest_rule(rules, F.col("host"), F.col("path"), v) for v in ("name", "verdict"))
    rows = rows.withColumns({"rule": rule, "ruling": ruling})
    if labelled is None:
        known = rows.where("rule IS NOT NULL").select("host", "path", (F.col("ruling") == "block").alias("blocked")).distinct()
    else:
        known = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")
    model = fit_url_model(known, **options)
    if isinstance(model, str):
        judged = rows.withColumn("verdict", F.coalesce("ruling", F.lit(model)))
    else:
        guess = F.when(F.col("is_blocked") == 1, "block").otherwise("allow")
        judged = model.transform(_characters(rows)).withColumn("verdict", F.coalesce("ruling", guess))
    return replaced(judged, ["host", "path", "rule", "verdict"])
