"""Declared schemas of the three platform feeds, the objective lookup and the fact."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, L, D, DT = StringType(), LongType(), DoubleType(), DateType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACEBOOK_SCHEMA = _schema(
    ("date", DT),
    ("campaign_id", S),
    ("campaign_name", S),
    ("ad_set_id", S),
    ("ad_set_name", S),
    ("impressions", L),
    ("clicks", L),
    ("spend", D),
    ("conversions", L),
    ("video_views", L),
    ("engagement_rate", D),
    ("reach", L),
    ("frequency", D),
)

GOOGLE_SCHEMA = _schema(
    ("date", DT),
    ("campaign_id", S),
    ("campaign_name", S),
    ("ad_group_id", S),
    ("ad_group_name", S),
    ("impressions", L),
    ("clicks", L),
    ("cost", D),
    ("conversions", L),
    ("conversion_value", D),
    ("ctr", D),
    ("avg_cpc", D),
    ("quality_score", L),
    ("search_impression_share", D),
)

TIKTOK_SCHEMA = _schema(
    ("date", DT),
    ("campaign_id", S),
    ("campaign_name", S),
    ("adgroup_id", S),
    ("adgroup_name", S),
    ("impressions", L),
    ("clicks", L),
    ("cost", D),
    ("conversions", L),
    ("video_views", L),
    ("video_watch_25", L),
    ("video_watch_50", L),
    ("video_watch_75", L),
    ("video_watch_100", L),
    ("likes", L),
    ("shares", L),
    ("comments", L),
)

OBJECTIVES_SCHEMA = _schema(
    ("campaign_name", S),
    ("campaign_objective", S),
    ("funnel_stage", S),
)

# The unified fact, one row per feed row and matching lookup entry, in order.
FACT_SCHEMA = _schema(
    ("date", DT),
    ("platform", S),
    ("campaign_id", S),
    ("campaign_name", S),
    ("ad_group_id", S),
    ("ad_group_name", S),
    ("day_of_week", S),
    ("day_of_week_num", L),
    ("impressions", L),
    ("clicks", L),
    ("cost", D),
    ("conversions", L),
    ("ctr", D),
    ("avg_cpc", D),
    ("cvr", D),
    ("cpa", D),
    ("cpm", D),
    ("video_views", L),
    ("video_view_rate", D),
    ("reach", L),
    ("frequency", D),
    ("engagement_rate", D),
    ("conversion_value", D),
    ("roas", D),
    ("quality_score", L),
    ("search_impression_share", D),
    ("video_watch_25", L),
    ("video_watch_50", L),
    ("video_watch_75", L),
    ("video_watch_100", L),
    ("video_completion_rate", D),
    ("likes", L),
    ("shares", L),
    ("comments", L),
    ("social_engagement_rate", D),
    ("campaign_objective", S),
    ("funnel_stage", S),
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
# The fact before tagging: every column except the two lookup tags.
UNTAGGED_FIELDS = FACT_SCHEMA.fields[:-2]
TAG_COLUMNS = ["campaign_objective", "funnel_stage"]

# Daily sums behind the dashboard, with a fingerprint of what each day was made of.
DAILY_SUMS_SCHEMA = _schema(
    ("date", DT),
    ("platform", S),
    ("campaign_name", S),
    ("campaign_objective", S),
    ("funnel_stage", S),
    ("rows", L),
    ("total_cost", D),
    ("impressions", L),
    ("clicks", L),
    ("conversions", L),
    ("social_actions", L),
    ("social_impressions", L),
    ("fingerprint", S),
)
