"""Fact builders of the reporting star schema.

Each fact sums the five measures at its grain. Facts that carry audience
columns repeat an ad's measures once per distinct audience (the fan-out of
the published schema), expressed here as a per-ad segment weight so each
metric row is joined once and multiplied, not duplicated. ``even=True``
splits an ad's measures evenly over its audiences instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.labels import PLURAL_LABELS, SINGULAR_LABELS
from spendscope.operators.joins import Joiner
from spendscope.operators.summarize import measure_sums, resum
from spendscope.plans.storage import day_keys
from spendscope.sources.schemas import DIMENSION_TABLES

PLATFORM_CAMPAIGN_KEYS = [
    "date",
    "channel_id",
    "campaign_id",
    "campaign_name",
    "objective",
    "platform_name",
    "user_type",
    "region",
    "targeting_type",
]
PLATFORM_KEYS = ["date", "channel_id", "platform_name", "user_type", "region"]
OVERALL_KEYS = ["date", "user_type", "region"]
FUNNEL_KEYS = [
    "date",
    "channel_id",
    "campaign_id",
    "campaign_name",
    "objective",
    "platform_name",
    "region",
    "targeting_type",
]
CREATIVE_KEYS = [
    "date",
    "channel_id",
    "platform_name",
    "campaign_id",
    "campaign_name",
    "region",
    "objective",
    "creative_type",
    "call_to_action",
    "resolution",
]
FUNNEL_STAGES = ["funnel_impressions", "funnel_clicks", "funnel_conversions"]


def platform_campaign_fact(joiner: Joiner, metrics: DataFrame, even: bool = False) -> DataFrame:
    """Daily sums by campaign, platform, user type, region and targeting type.

    With ``even=True`` the sums are doubles: each ad's measures are divided
    by its number of audiences, so grand totals equal the hierarchy-joined
    totals of ads that have an audience.
    """
    sums = measure_sums("platform_", weight="weight", as_double=even)
    return joiner.daily_sums(metrics, *joiner.segment_level(even=even), PLATFORM_CAMPAIGN_KEYS[1:], sums)


def platform_fact(joiner: Joiner, metrics: DataFrame) -> DataFrame:
    """Daily sums by platform, user type and region, with singular labels."""
    rows = joiner.with_segments(metrics, labels=SINGULAR_LABELS)
    return rows.groupBy(*PLATFORM_KEYS).agg(*measure_sums("platform_", weight="weight"))


def platform_fact_from_campaign_fact(platform_campaign: DataFrame) -> DataFrame:
    """The platform fact rolled up from a stored platform-campaign fact.

    Both share the same joins, so rolling up the stored sums avoids joining
    the metric feed again. The user-type labels are relabelled singular.
    """
    relabel = F.when(F.col("user_type") == PLURAL_LABELS[0], F.lit(SINGULAR_LABELS[0])).otherwise(
        F.lit(SINGULAR_LABELS[1])
    )
    return (
        platform_campaign.withColumn("user_type", relabel)
        .groupBy(*PLATFORM_KEYS)
        .agg(*resum("platform_"))
    )


def overall_fact(joiner: Joiner, metrics: DataFrame) -> DataFrame:
    """Daily sums by user type and region, without the ad hierarchy."""
    rows = joiner.with_overall_segments(metrics)
    return rows.groupBy(*OVERALL_KEYS).agg(*measure_sums("overall_", weight="weight"))


def creative_fact(joiner: Joiner, metrics: DataFrame) -> DataFrame:
    """Daily sums by creative type, call to action and asset resolution."""
    small = joiner.small(*DIMENSION_TABLES)
    return joiner.daily_sums(metrics, joiner.creative_level(), small, CREATIVE_KEYS[1:], measure_sums("total_", weight="weight"))


def _unpivot_funnel(wide: DataFrame) -> DataFrame:
    # unpivot keeps a stage whose sum is null, as a row with null values.
    keys = [*day_keys(wide), *FUNNEL_KEYS[1:]]
    return wide.unpivot(keys, FUNNEL_STAGES, "conversion_funnel", "values")


def conversion_funnel(joiner: Joiner, metrics: DataFrame) -> DataFrame:
    """Long-format funnel: three labelled rows per funnel group."""
    rows = joiner.with_segments(metrics)
    wide = rows.groupBy(*FUNNEL_KEYS).agg(
        *[
            F.sum(F.col(m) * F.col("weight")).cast("bigint").alias(stage)
            for m, stage in zip(["impressions", "clicks", "conversions"], FUNNEL_STAGES)
        ]
    )
    return _unpivot_funnel(wide)


def conversion_funnel_from_campaign_fact(platform_campaign: DataFrame) -> DataFrame:
    """The funnel rolled up from a platform-campaign fact."""
    wide = platform_campaign.groupBy(*day_keys(platform_campaign), *FUNNEL_KEYS[1:]).agg(
        *[
            F.sum("platform_" + m).cast("bigint").alias(stage)
            for m, stage in zip(["impressions", "clicks", "conversions"], FUNNEL_STAGES)
        ]
    )
    return _unpivot_funnel(wide)
