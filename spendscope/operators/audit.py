"""Source audits: null keys, repeated keys, orphans, fan-out and lost spend.

None of these change data; they count what the reports silently drop or
multiply, so a data team can see it before trusting a number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.cleaning import compact_ad_day
from spendscope.operators.joins import Joiner

# Tables whose first column is expected to be unique.
KEYED_TABLES = {
    "ad_metrics_daily": "record_id",
    "ads": "ad_id",
    "ad_groups": "ad_group_id",
    "marketing_campaigns": "campaign_id",
    "marketing_channels": "channel_id",
    "audiences": "audience_id",
}
FIRST_COLUMN = dict(KEYED_TABLES, ad_audience_mapping="ad_id", creative_assets="ad_id")

# Each reference: (table, column) -> (parent table, parent key).
REFERENCES = [
    ("ad_metrics_daily", "ad_id", "ads", "ad_id"),
    ("ads", "ad_group_id", "ad_groups", "ad_group_id"),
    ("ad_groups", "campaign_id", "marketing_campaigns", "campaign_id"),
    ("marketing_campaigns", "channel_id", "marketing_channels", "channel_id"),
    ("ad_audience_mapping", "ad_id", "ads", "ad_id"),
    ("ad_audience_mapping", "audience_id", "audiences", "audience_id"),
    ("creative_assets", "ad_id", "ads", "ad_id"),
]

# Bridge tables checked for fan-out: (table, partner column).
BRIDGES = [("ad_audience_mapping", "audience_id"), ("creative_assets", "resolution")]


def _check(table: str, check: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("n").cast("bigint").alias("n_rows"))


def _key_and_reference_checks(table: DataFrame, key: str, column: str, parents: DataFrame) -> DataFrame:
    """Rows ``check_name, n`` for a table's key and its reference, from one scan.

    Keys and references are counted side by side. The keys then fold into one row, so that
    the join with the parents sees a row per reference value, however often it occurs.
    """
    counts = table.groupingSets([[key], [column]], key, column).agg(
        F.count(F.lit(1)).alias("c"), F.grouping(key).alias("by_reference")
    )
    values = counts.groupBy("by_reference", column).agg(
        F.sum("c").alias("c"), F.count(key).alias("keys"), F.sum(F.when(F.col(key).isNull(), F.col("c"))).alias("null_keys")
    )
    keys, references = F.col("by_reference") == 0, F.col("by_reference") == 1
    missing = F.col(column).isNull()
    checks = {
        "null_key": F.when(keys, F.col("null_keys")),
        "repeated_key": F.when(keys, F.col("c") - F.col("keys")),
        f"null_{column}": F.when(references & missing, F.col("c")),
        f"orphan_{column}": F.when(references & ~missing & F.col("_known").isNull(), F.col("c")),
    }
    found = values.join(parents.withColumn("_known", F.lit(True)), column, "left").agg(
        F.array(*[F.struct(F.lit(name).alias("check_name"), F.coalesce(F.sum(n), F.lit(0)).alias("n")) for name, n in checks.items()]).alias("checks")
    )
    return found.select(F.inline("checks"))


def audit_sources(joiner: Joiner) -> DataFrame:
    """One row per (table_name, check_name) with its count, zeros included."""
    t = joiner.tables
    parts = []

    def parent_keys(parent: str, key: str, column: str) -> DataFrame:
        return t[parent].select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()

    keyed = [r for r in REFERENCES if r[0] in KEYED_TABLES]
    for table, column, parent, key in keyed:
        checks = _key_and_reference_checks(t[table], KEYED_TABLES[table], column, parent_keys(parent, key, column))
        parts.append(checks.select(F.lit(table).alias("table_name"), "check_name", F.col("n").cast("bigint").alias("n_rows")))
    for table, first in FIRST_COLUMN.items():
        if table in {r[0] for r in keyed}:
            continue
        df = t[table]
        aggs = [F.count_if(F.col(first).isNull()).alias("null_key")]
        if table in KEYED_TABLES:
            aggs.append((F.count(F.lit(1)) - F.count_distinct(first)).alias("repeated_key"))
        stats = df.agg(*aggs)
        for check in stats.columns:
            parts.append(_check(table, check, stats.select(F.coalesce(F.col(check), F.lit(0)).alias("n"))))
    for table, column, parent, key in REFERENCES:
        if table in KEYED_TABLES:
            continue
        # Pre-count rows per reference value, so a hot value is one row in the anti join.
        refs = t[table].groupBy(column).agg(F.count(F.lit(1)).alias("c"))
        nulls = refs.where(F.col(column).isNull()).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))
        orphans = (
            refs.where(F.col(column).isNotNull())
            .join(parent_keys(parent, key, column), column, "left_anti")
            .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"))
        )
        parts.append(_check(table, f"null_{column}", nulls))
        parts.append(_check(table, f"orphan_{column}", orphans))
    ads = t.ads.select("ad_id").where(F.col("ad_id").isNotNull()).distinct()
    for table, partner in BRIDGES:
        bridge = t[table]
        multi = (
            bridge.groupBy("ad_id")
            .agg(F.count_distinct(partner).alias("k"))
            .agg(F.count_if(F.col("k") > 1).alias("n"))
        )
        none = ads.join(bridge.select("ad_id").distinct(), "ad_id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
        parts.append(_check(table, "multi_match", multi))
        parts.append(_check(table, "no_match", none))
    return reduce(DataFrame.unionByName, parts)


def chain_break_level(joiner: Joiner) -> DataFrame:
    """Per ad in ads, the first hierarchy level that is missing, or null if whole."""
    t = joiner.tables
    channels = t.channels.select("channel_id", F.lit(True).alias("_has_channel"))
    campaigns = t.campaigns.select("campaign_id", "channel_id", F.lit(True).alias("_has_campaign")).join(
        channels, "channel_id", "left"
    )
    groups = t.ad_groups.select("ad_group_id", "campaign_id", F.lit(True).alias("_has_group")).join(
        campaigns, "campaign_id", "left"
    )
    ads = joiner.unique_ads().select("ad_id", "ad_group_id").join(groups, "ad_group_id", "left")
    level = (
        F.when(F.col("_has_group").isNull(), F.lit("ad_group"))
        .when(F.col("_has_campaign").isNull(), F.lit("campaign"))
        .when(F.col("_has_channel").isNull(), F.lit("channel"))
    )
    return ads.select("ad_id", level.alias("level"))


def unattributed_spend(joiner: Joiner, metrics: DataFrame) -> DataFrame:
    """Spend and revenue lost where a metric row's hierarchy chain breaks.

    The level is the first missing link: 'ad', 'ad_group', 'campaign', then
    'channel'. Metric rows are compacted per ad and day before the join, so
    the hot ad is one row a day.
    """
    daily = compact_ad_day(metrics)
    breaks = chain_break_level(joiner)
    small = joiner.small("ads", "ad_groups", "marketing_campaigns", "marketing_channels")
    breaks = breaks.withColumn("_known", F.lit(True))
    level = F.when(F.col("ad_id").isNull() | ~F.coalesce(F.col("_known"), F.lit(False)), F.lit("ad")).otherwise(
        F.col("level")
    )
    joined = daily.join(F.broadcast(breaks) if small else breaks, "ad_id", "left").withColumn("level", level)
    lost = joined.where(F.col("level").isNotNull())
    return lost.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "level"
    ).agg(
        F.sum("n_records").cast("bigint").alias("n_rows"),
        F.sum("cost_usd").cast("decimal(38,2)").alias("cost"),
        F.sum("revenue_usd").cast("decimal(38,2)").alias("revenue"),
    )


def ads_without_metrics(joiner: Joiner, current: DataFrame) -> DataFrame:
    """Ads in ads that never delivered a current metric row."""
    delivered = current.select("ad_id").where(F.col("ad_id").isNotNull()).distinct()
    return joiner.unique_ads().select("ad_id", "ad_group_id").join(delivered, "ad_id", "left_anti")
