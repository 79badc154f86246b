"""Declared schemas of the source tables.

Reading with a declared schema keeps types stable whatever the files say and
lets Spark skip schema inference over many files.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
        T.StructField("cost_usd", MONEY),
        T.StructField("revenue_usd", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


SCHEMAS = {
    "marketing_channels": _schema(
        ("channel_id", T.LongType()),
        ("platform_name", T.StringType()),
        ("channel_type", T.StringType()),
    ),
    "marketing_campaigns": _schema(
        ("campaign_id", T.LongType()),
        ("channel_id", T.LongType()),
        ("campaign_name", T.StringType()),
        ("objective", T.StringType()),
    ),
    "ad_groups": _schema(
        ("ad_group_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("targeting_type", T.StringType()),
    ),
    "ads": _schema(
        ("ad_id", T.LongType()),
        ("ad_group_id", T.LongType()),
        ("creative_type", T.StringType()),
        ("copy_variant", T.StringType()),
        ("call_to_action", T.StringType()),
    ),
    "audiences": _schema(
        ("audience_id", T.LongType()),
        ("audience_name", T.StringType()),
        ("region", T.StringType()),
    ),
    "ad_audience_mapping": _schema(
        ("ad_id", T.LongType()),
        ("audience_id", T.LongType()),
    ),
    "creative_assets": _schema(
        ("ad_id", T.LongType()),
        ("resolution", T.StringType()),
    ),
    "ad_metrics_daily": METRIC_SCHEMA,
}

# The seven tables describing ads, as opposed to the metric feed.
DIMENSION_TABLES = [
    "marketing_channels",
    "marketing_campaigns",
    "ad_groups",
    "ads",
    "audiences",
    "ad_audience_mapping",
    "creative_assets",
]

MEASURES = ["impressions", "clicks", "conversions", "cost_usd", "revenue_usd"]
