"""Language identification by fusing several kinds of evidence with Bayes' rule.

The posterior of a language multiplies the likelihood of the text (letter trigrams),
of the declared markup language and of the country suffix of the address with a prior
of the host. Host priors are smoothed towards their domain's, and those towards the
whole corpus, so a host with few documents says little by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import packed, replaced, stored, text_blocks

#: Country suffixes of addresses, by the language mostly written under them.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "ch": "de", "es": "es", "mx": "es", "ar": "es", "cl": "es", "co": "es",
    "fr": "fr", "be": "fr", "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "it": "it",
    "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "ru": "ru", "se": "sv", "jp": "ja",
}
UNKNOWN = "und"
BUCKETS = 1 << 15


@dataclass(frozen=True)
class TextModel:
    """Log likelihood of every hashed letter trigram by language; the last column is text of no known language."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray


def _trigrams(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of a run of lower-case texts, and the number of the text that each belongs to.

    All that is no letter counts as one kind of gap; trigrams without two letters are left out.
    """
    data = np.frombuffer(b"\0\0".join(run), np.uint8)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    owner = np.repeat(np.arange(len(run)), [len(t) + 2 for t in run])[: len(data)]
    kept = np.where(letter, data, 32).astype(np.uint32)
    code = ((kept[:-2] << 16) | (kept[1:-1] << 8) | kept[2:]) * np.uint32(2654435761)
    enough = (letter[:-2].astype(np.int8) + letter[1:-1] + letter[2:] >= 2) & (owner[:-2] == owner[2:])
    return (code >> np.uint32(17))[enough], owner[:-2][enough]


def fit_text_model(docs: DataFrame, languages: Sequence[str]) -> TextModel:
    """Count trigrams by declared language in all declared texts; copies of a text count once.

    ``docs`` holds lower-case texts as ``text`` and places in ``languages`` as ``declared``.
    """
    known = docs.select("text", "declared").where(F.col("text").isNotNull() & (F.col("declared") < len(languages)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            spoken = batch["declared"].to_numpy(np.int64) * BUCKETS
            for first, run in text_blocks(batch["text"], 1 << 18):
                codes, owner = _trigrams(run)
                totals += np.bincount(spoken[first + owner] + codes, minlength=len(totals))
        met = totals.nonzero()[0]
        yield pd.DataFrame({"at": met // BUCKETS, "code": met % BUCKETS, "n": totals[met]})

    counts = known.distinct().mapInPandas(count, "at int, code int, n long").groupBy("at", "code").agg(F.sum("n").alias("n")).toPandas()
    totals = np.full((BUCKETS, len(languages) + 1), 0.1)
    np.add.at(totals, (counts["code"].to_numpy(int), counts["at"].to_numpy(int)), counts["n"].to_numpy(float))
    return TextModel(tuple(languages), np.log(totals / totals.sum(axis=0)).astype(np.float32))


def _text_scores(texts: pd.Series, model: TextModel) -> np.ndarray:
    """Log likelihood of each whole text by language and for no known one; zeros without letters.

    Every letter takes part in three trigrams, so their sum is divided by three.
    """
    scores = np.zeros((len(texts), len(model.languages) + 1))
    lowered = (t.lower() if isinstance(t, str) else None for t in texts)
    for first, run in text_blocks(lowered, 1 << 18):
        codes, owner = _trigrams(run)
        found = model.log_likelihood[codes]
        for k in range(scores.shape[1]):
            scores[first : first + len(run), k] = np.bincount(owner, found[:, k], len(run)) / 3
    return scores


def _hint(value: Column, languages: Sequence[str]) -> Column:
    """A language code's place in ``languages``; their number for any other code and for null."""
    places = F.create_map(*[x for i, code in enumerate(languages) for x in (F.lit(code), F.lit(i))])
    return F.coalesce(F.try_element_at(places, value), F.lit(len(languages)))


def identify_languages(
    docs: DataFrame,
    languages: Sequence[str] = ("de", "en", "es", "fr"),
    text: str = "text",
    declared: str | None = "lang",
    host: str | None = "source",
    min_confidence: float = 0.5,
    smoothing: float = 20.0,
) -> DataFrame:
    """Name the language of every row of ``docs``.

    Returns the columns of ``docs`` with ``language``, ``confidence`` (its posterior) and ``accepted``
    behind them; input columns of these names are replaced. A null or empty text, or one without
    letters, has language ``und``, confidence 0 and is not accepted, and so are texts that fit no known
    language. ``declared`` and ``host`` name columns, or are None; nulls in them count as no evidence.
    The trigram model is fitted on all declared texts; the reliability of declarations and suffixes
    and the host priors are counted over all rows. ``smoothing`` is the number of documents that a
    parent's prior weighs.
    """
    languages = tuple(languages)
    rows = packed(docs)
    code = F.lower(F.split(F.col("doc")[declared], "[-_]")[0]) if declared else F.lit(None).cast("string")
    name = F.lower(F.col("doc")[host]) if host else F.lit(None).cast("string")
    suffix = F.when(name.contains("."), F.substring_index(name, ".", -1))
    suffix_code = F.try_element_at(F.create_map(*[F.lit(x) for kv in SUFFIX_LANGUAGES.items() for x in kv]), suffix)
    rows = rows.select(
        "doc",
        F.col("doc")[text].alias("text"),
        _hint(code, languages).alias("declared"),
        _hint(suffix_code, languages).alias("suffix"),
        name.alias("host"),
        F.substring_index(name, ".", -2).alias("domain"),
    )
    model = fit_text_model(rows.select(F.lower("text").alias("text"), "declared"), languages)

    @F.pandas_udf("int")
    def by_text(texts: pd.Series) -> pd.Series:
        scores = _text_scores(texts, model)
        return pd.Series(np.where(scores.any(axis=1), scores.argmax(axis=1), -1))

    found = rows.select("declared", "suffix", "host", "domain", by_text("text").alias("found")).where(f"found BETWEEN 0 AND {len(languages) - 1}")
    counts = stored(found.groupBy("declared", "suffix", "host", "domain", "found").agg(F.count("*").alias("n")), "language-counts")
    evidence = {hint: _reliability(counts, hint, len(languages)) for hint in ("declared", "suffix")}
    overall, priors = _host_priors(counts, len(languages), smoothing)

    @F.pandas_udf("language string, confidence double")
    def fuse(texts: pd.Series, said: pd.Series, ending: pd.Series, prior: pd.Series) -> pd.DataFrame:
        scores = _text_scores(texts, model)
        silent = ~scores.any(axis=1)
        scores[:, :-1] += np.log(np.stack([overall if p is None else p for p in prior])) if len(prior) else 0
        scores[:, :-1] += evidence["declared"][said] + evidence["suffix"][ending]
        scores[:, -1] += np.log(0.01)
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = np.where(silent, len(languages), chance.argmax(axis=1))
        confidence = np.where(silent, 0.0, chance[np.arange(len(best)), best])
        return pd.DataFrame({"language": np.array([*languages, UNKNOWN])[best], "confidence": confidence})

    judged = rows.join(priors.withColumnRenamed("host", "of"), F.col("host") == F.col("of"), "left").select(
        "doc", fuse("text", "declared", "suffix", "prior").alias("fused")
    )
    accepted = (F.col("fused.language") != UNKNOWN) & (F.col("fused.confidence") >= min_confidence)
    return replaced(judged.select("doc", "fused.*", accepted.alias("accepted")), ["language", "confidence", "accepted"])


def _reliability(counts: DataFrame, hint: str, languages: int) -> np.ndarray:
    """Log likelihood of each value of a hint (rows) given the language (columns), over all documents.

    The last row, for no usable hint, is neutral.
    """
    table = np.full((languages + 1, languages), 1.0)
    for said, found, n in counts.groupBy(hint, "found").agg(F.sum("n")).collect():
        table[said, found] += n
    likelihood = np.log(table / table.sum(axis=0))
    likelihood[-1] = 0
    return likelihood


def _host_priors(counts: DataFrame, languages: int, smoothing: float) -> tuple[np.ndarray, DataFrame]:
    """The corpus's language shares, and those of every host smoothed by its domain's, smoothed by the corpus's."""
    by_language = [F.sum(F.when(F.col("found") == k, F.col("n")).otherwise(0)).cast("double").alias(f"n{k}") for k in range(languages)]
    totals = np.array(counts.agg(*by_language).first(), dtype=float)
    overall = (np.nan_to_num(totals) + 1) / (np.nan_to_num(totals).sum() + languages)
    names = [f"n{k}" for k in range(languages)]

    def smoothed(parent: list[Column]) -> Column:
        total = sum(F.col(n) for n in names)
        return F.array(*[(F.col(n) + smoothing * p) / (total + smoothing) for n, p in zip(names, parent)])

    domains = counts.groupBy("domain").agg(*by_language).select("domain", smoothed([F.lit(float(p)) for p in overall]).alias("parent"))
    hosts = counts.groupBy("host", "domain").agg(*by_language).join(domains, "domain")
    priors = hosts.select("host", smoothed([F.col("parent")[k] for k in range(languages)]).alias("prior"))
    return overall, stored(priors, "host-priors")
