"""Dimension builders of the reporting star schema.

Values are kept as stored: no trimming or case folding, so variants such as
'Europe' and 'Europe ' stay separate members and a null is a member of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.calendar import week_start
from spendscope.functions.labels import PLURAL_LABELS, user_type
from spendscope.operators.joins import Joiner


def dim_date(current: DataFrame) -> DataFrame:
    """Days that have metric rows; gaps are not filled."""
    return current.select("date").distinct()


def dim_user_type(audiences: DataFrame, labels=PLURAL_LABELS) -> DataFrame:
    """The user types that occur among audiences."""
    return audiences.select(user_type("audience_name", labels).alias("user_type")).distinct()


def dim_region(audiences: DataFrame) -> DataFrame:
    return audiences.select("region").distinct()


def dim_platform(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", "platform_name").distinct()


def dim_campaigns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "campaign_name").distinct()


def dim_objective(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("objective").distinct()


def dim_targeting_type(ad_groups: DataFrame) -> DataFrame:
    return ad_groups.select("targeting_type").distinct()


def dim_bridge_campaign(joiner: Joiner) -> DataFrame:
    """One row per ad group that reaches a channel, without ad_group_id.

    Not deduplicated: ad groups sharing a campaign and targeting type give
    identical rows. Filter facts through it with a semi join only.
    """
    t = joiner.tables
    joiner.prefetch("marketing_channels", "marketing_campaigns")
    campaigns = t.campaigns.join(
        F.broadcast(t.channels) if joiner.small("marketing_channels") else t.channels, "channel_id"
    )
    small = joiner.small("marketing_campaigns", "marketing_channels")
    rows = t.ad_groups.join(F.broadcast(campaigns) if small else campaigns, "campaign_id")
    return rows.select("channel_id", "platform_name", "campaign_id", "campaign_name", "objective", "targeting_type")


def dim_ad_flat(joiner: Joiner) -> DataFrame:
    """One row per ad with its group, campaign and channel attributes."""
    return joiner.ad_dimension().flat


def dim_date_complete(current: DataFrame) -> DataFrame:
    """A gap-free calendar from the first to the last metric day.

    The two bounds are read first; the calendar is then generated with
    ``spark.range`` across executors and flagged by a join with the days
    that have metrics.
    """
    spark = current.sparkSession
    days = current.select("date").where(F.col("date").isNotNull()).distinct()
    bounds = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    schema = "date date, year int, quarter int, month int, iso_week int, week_start date, has_metrics boolean"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    n_days = (bounds["hi"] - bounds["lo"]).days + 1
    calendar = spark.range(n_days).select(F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("date"))
    flagged = calendar.join(days.withColumn("has_metrics", F.lit(True)), "date", "left")
    return flagged.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("iso_week"),
        week_start("date").alias("week_start"),
        F.coalesce(F.col("has_metrics"), F.lit(False)).alias("has_metrics"),
    )
