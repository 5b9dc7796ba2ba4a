"""Build the unified daily fact from the three platform feeds and the lookup.

Each platform is described as data: its label and, per fact column, the
expression that fills it. One normalizer turns any feed into the 35 untagged
fact columns, padding what the platform lacks with typed NULLs, so the three
branches line up by name before they are stacked. The union keeps every row,
repeated and restated deliveries included.

Tagging is a left equi-join on the exact campaign name. Unmatched and NULL
names keep one row with NULL tags; a name with several lookup entries yields
one row per entry. Spark broadcasts the lookup or shuffles both sides by its
size. Reports sum rows per campaign before tagging them (``tagged_sums``), so
a very large campaign never meets the lookup row by row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import sqltext as sql
from spendlens.functions import metrics as m
from spendlens.functions.metrics import day_of_week, day_of_week_num, round_half_up
from spendlens.sources.schemas import TAG_COLUMNS, UNTAGGED_FIELDS
from spendlens.sources.tables import AdTables


def _common(cost: str, ad_group_id: str, ad_group_name: str) -> dict[str, Column]:
    """Columns every platform fills the same way, given its own column names."""
    c = F.col
    return {
        "date": c("date"),
        "campaign_id": c("campaign_id"),
        "campaign_name": c("campaign_name"),
        "ad_group_id": c(ad_group_id),
        "ad_group_name": c(ad_group_name),
        "day_of_week": day_of_week("date"),
        "day_of_week_num": day_of_week_num("date"),
        "impressions": c("impressions"),
        "clicks": c("clicks"),
        "cost": c(cost),
        "conversions": c("conversions"),
        "ctr": m.ctr("clicks", "impressions"),
        "avg_cpc": m.avg_cpc(cost, "clicks"),
        "cvr": m.cvr("conversions", "clicks"),
        "cpa": m.cpa(cost, "conversions"),
        "cpm": m.cpm(cost, "impressions"),
    }


def facebook_columns() -> dict[str, Column]:
    """Facebook: ad sets and spend renamed; video, reach, frequency and engagement kept."""
    cols = _common("spend", "ad_set_id", "ad_set_name")
    cols.update(
        video_views=F.col("video_views"),
        video_view_rate=m.video_view_rate("video_views", "impressions"),
        reach=F.col("reach"),
        frequency=F.col("frequency"),
        engagement_rate=F.col("engagement_rate"),
    )
    return cols


def google_columns() -> dict[str, Column]:
    """Google: the reported CPC is kept (rounded), the reported CTR is dropped and recomputed."""
    cols = _common("cost", "ad_group_id", "ad_group_name")
    cols.update(
        avg_cpc=round_half_up("avg_cpc", 4),
        conversion_value=F.col("conversion_value"),
        roas=m.roas("conversion_value", "cost"),
        quality_score=F.col("quality_score"),
        search_impression_share=F.col("search_impression_share"),
    )
    return cols


def tiktok_columns() -> dict[str, Column]:
    """TikTok: watch quartiles, completion rate and social engagement."""
    cols = _common("cost", "adgroup_id", "adgroup_name")
    cols.update(
        video_views=F.col("video_views"),
        video_view_rate=m.video_view_rate("video_views", "impressions"),
        video_watch_25=F.col("video_watch_25"),
        video_watch_50=F.col("video_watch_50"),
        video_watch_75=F.col("video_watch_75"),
        video_watch_100=F.col("video_watch_100"),
        video_completion_rate=m.video_completion_rate("video_watch_100", "video_views"),
        likes=F.col("likes"),
        shares=F.col("shares"),
        comments=F.col("comments"),
        social_engagement_rate=m.social_engagement_rate("likes", "shares", "comments", "impressions"),
    )
    return cols


@dataclass(frozen=True)
class Platform:
    """A platform feed: the label it gets in the fact and how it fills the fact's columns."""

    label: str
    table: str
    columns: Callable[[], dict[str, Column]]
    ad_group_id: str


PLATFORMS = (
    Platform("Facebook", "facebook_ads", facebook_columns, "ad_set_id"),
    Platform("Google", "google_ads", google_columns, "ad_group_id"),
    Platform("TikTok", "tiktok_ads", tiktok_columns, "adgroup_id"),
)
PLATFORM_BY_LABEL = {p.label: p for p in PLATFORMS}


def normalize(feed: DataFrame, platform: Platform) -> DataFrame:
    """One feed as the 35 untagged fact columns; columns it lacks become typed NULLs."""
    exprs = platform.columns()
    exprs["platform"] = F.lit(platform.label)
    return feed.select(
        *[exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in UNTAGGED_FIELDS]
    )


def normalize_facebook(feed: DataFrame) -> DataFrame:
    return normalize(feed, PLATFORM_BY_LABEL["Facebook"])


def normalize_google(feed: DataFrame) -> DataFrame:
    return normalize(feed, PLATFORM_BY_LABEL["Google"])


def normalize_tiktok(feed: DataFrame) -> DataFrame:
    return normalize(feed, PLATFORM_BY_LABEL["TikTok"])


def union_platforms(*normalized: DataFrame) -> DataFrame:
    """Stack normalized feeds by column name, keeping duplicates."""
    out = normalized[0]
    for df in normalized[1:]:
        out = out.unionByName(df)
    return out


def enrich_objectives(rows: DataFrame, objectives: DataFrame) -> DataFrame:
    """Tag rows, or sums per campaign, with objective and funnel stage by exact campaign name (left join).

    Spark broadcasts the lookup where its size allows. Lookup rows with a NULL
    name can never match, so they are dropped before the join.
    """
    lookup = objectives.select("campaign_name", *TAG_COLUMNS).where(F.col("campaign_name").isNotNull())
    return rows.join(lookup, on="campaign_name", how="left").select(*rows.columns, *TAG_COLUMNS)


def unified_rows(tables: AdTables) -> DataFrame:
    """The untagged fact: the three feeds normalized and stacked."""
    return union_platforms(
        normalize_facebook(tables.facebook),
        normalize_google(tables.google),
        normalize_tiktok(tables.tiktok),
    )


def unified_ads(tables: AdTables) -> DataFrame:
    """The whole build: normalize, stack and tag. Lazy; store it with ``replace_table``."""
    return enrich_objectives(unified_rows(tables), tables.objectives)


# The fact as one SQL statement over the four input tables, stating the same
# rows as ``unified_ads``; used to check the build on another engine.
def _feed_sql(table: str, label: str, cost: str, ad_group: str, extra: dict[str, str]) -> str:
    common = {
        "date": "date",
        "platform": f"'{label}'",
        "campaign_id": "campaign_id",
        "campaign_name": "campaign_name",
        "ad_group_id": f"{ad_group}_id",
        "ad_group_name": f"{ad_group}_name",
        "day_of_week": "strftime(date, '%A')",
        "day_of_week_num": "CAST(dayofweek(date) + 1 AS BIGINT)",
        "impressions": "impressions",
        "clicks": "clicks",
        "cost": cost,
        "conversions": "conversions",
        "ctr": sql.ratio("clicks", "impressions", 100, 4),
        "avg_cpc": sql.ratio(cost, "clicks", 1, 4),
        "cvr": sql.ratio("conversions", "clicks", 100, 4),
        "cpa": sql.ratio(cost, "conversions", 1, 4),
        "cpm": sql.ratio(cost, "impressions", 1000, 4),
    }
    common.update(extra)
    cols = []
    for f in UNTAGGED_FIELDS:
        expr = common.get(f.name)
        ddl = {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE"}[f.dataType.simpleString()]
        cols.append(f"CAST({expr if expr else 'NULL'} AS {ddl}) AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


UNIFIED_ADS_SQL = f"""
SELECT r.*, o.campaign_objective, o.funnel_stage
FROM (
  {_feed_sql("facebook_ads", "Facebook", "spend", "ad_set", {
      "video_views": "video_views",
      "video_view_rate": sql.ratio("video_views", "impressions", 100, 4),
      "reach": "reach", "frequency": "frequency", "engagement_rate": "engagement_rate"})}
  UNION ALL
  {_feed_sql("google_ads", "Google", "cost", "ad_group", {
      "avg_cpc": sql.r("avg_cpc", 4),
      "conversion_value": "conversion_value",
      "roas": sql.ratio("conversion_value", "cost", 1, 4),
      "quality_score": "quality_score", "search_impression_share": "search_impression_share"})}
  UNION ALL
  {_feed_sql("tiktok_ads", "TikTok", "cost", "adgroup", {
      "video_views": "video_views",
      "video_view_rate": sql.ratio("video_views", "impressions", 100, 4),
      "video_watch_25": "video_watch_25", "video_watch_50": "video_watch_50",
      "video_watch_75": "video_watch_75", "video_watch_100": "video_watch_100",
      "video_completion_rate": sql.ratio("video_watch_100", "video_views", 100, 4),
      "likes": "likes", "shares": "shares", "comments": "comments",
      "social_engagement_rate": sql.ratio("likes + shares + comments", "impressions", 100, 4)})}
) r
LEFT JOIN campaign_objectives o ON r.campaign_name = o.campaign_name
"""
