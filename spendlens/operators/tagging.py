"""Suggestions for campaigns that the objective lookup lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions.metrics import money_sum, money_total
from spendlens.sources.schemas import TAG_COLUMNS


def folded(name: str) -> Column:
    """A name in lower case without spaces at its ends."""
    return F.lower(F.trim(name))


def suggest_campaign_objectives(rows: DataFrame, objectives: DataFrame) -> DataFrame:
    """Tags for each campaign name without a lookup entry, from entries under a near-equal or former name.

    ``rows`` is the untagged fact. Names and campaign ids form a graph: a missing name leads to its ids, these to
    all names they ever carried, and those to lookup entries that differ by case or outer spaces only.
    ``candidates`` counts the entries found; a tag on which they disagree stays NULL. The feeds are summed
    to one row per id and name first, so a campaign of any size is one row in the joins.
    """
    names = rows.groupBy("platform", "campaign_id", "campaign_name").agg(F.count("*").alias("rows"), money_sum("cost").alias("cost"))
    missing = names.where("campaign_name IS NOT NULL").join(objectives.select("campaign_name").distinct(), "campaign_name", "left_anti")
    carried = names.select(F.col("platform").alias("_platform"), F.col("campaign_id").alias("_id"), folded("campaign_name").alias("_other"))
    same = (F.col("platform") == F.col("_platform")) & (F.col("campaign_id") == F.col("_id"))
    own = missing.select("platform", "campaign_name", folded("campaign_name").alias("alike"))
    former = missing.join(carried, same).select("platform", "campaign_name", F.col("_other").alias("alike"))
    entries = objectives.groupBy(folded("campaign_name").alias("alike")).agg(
        F.count("*").alias("candidates"), *[f(c).alias(f"{end}_{c}") for c in TAG_COLUMNS for end, f in (("first", F.min), ("last", F.max))]
    )
    found = (
        own.union(former)
        .distinct()
        .join(entries, "alike")
        .groupBy("platform", "campaign_name")
        .agg(
            F.sum("candidates").alias("candidates"),
            *[F.when(F.min(f"first_{c}") == F.max(f"last_{c}"), F.min(f"first_{c}")).alias(c) for c in TAG_COLUMNS],
        )
    )
    spent = missing.groupBy("platform", "campaign_name").agg(F.sum("rows").alias("rows"), money_total(F.sum("cost")).alias("total_cost"))
    return spent.join(found, ["platform", "campaign_name"], "left").select(
        "platform", "campaign_name", "rows", "total_cost", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"), *TAG_COLUMNS
    )


# Reference statement over the fact as ``unified_ads``; a missing name has one fact row per feed row.
SUGGEST_CAMPAIGN_OBJECTIVES_SQL = f"""
WITH names AS (SELECT DISTINCT platform, campaign_id, campaign_name FROM unified_ads WHERE campaign_name IS NOT NULL),
missing AS (SELECT platform, campaign_name, COUNT(*) AS rows, {sql.money_r2(sql.money("cost"))} AS total_cost FROM unified_ads
            WHERE campaign_name IS NOT NULL AND campaign_name NOT IN (SELECT campaign_name FROM campaign_objectives WHERE campaign_name IS NOT NULL)
            GROUP BY platform, campaign_name),
entries AS (SELECT *, ROW_NUMBER() OVER () AS entry FROM campaign_objectives),
found AS (SELECT DISTINCT m.platform, m.campaign_name, e.entry, e.campaign_objective, e.funnel_stage
          FROM missing m JOIN names n USING (platform, campaign_name)
          JOIN names other ON other.platform = n.platform AND (other.campaign_id = n.campaign_id OR other.campaign_name = n.campaign_name)
          JOIN entries e ON lower(trim(e.campaign_name)) = lower(trim(other.campaign_name)))
SELECT m.platform, m.campaign_name, ANY_VALUE(m.rows) AS rows, ANY_VALUE(m.total_cost) AS total_cost, COUNT(f.entry) AS candidates,
       {", ".join(f"CASE WHEN COUNT(DISTINCT f.{c}) = 1 THEN MIN(f.{c}) END AS {c}" for c in TAG_COLUMNS)}
FROM missing m LEFT JOIN found f USING (platform, campaign_name)
GROUP BY m.platform, m.campaign_name
"""
