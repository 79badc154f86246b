"""The ad hierarchy and audience / asset bridges, joined once to the fact.

Small sides are broadcast only after a bounded row check, so a dimension
that grows with the data falls back to a shuffle join instead of blowing up
executor memory. On the shuffle path the fact is compacted to one row per
ad and day first, which removes the hot always-on ad from the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.functions.labels import PLURAL_LABELS, user_type
from spendscope.operators.cleaning import compact_ad_day, is_ad_day
from spendscope.plans.storage import day_keys, fresh_dir
from spendscope.sources.schemas import DIMENSION_TABLES
from spendscope.sources.tables import AdTables

# Largest row count of a side that is broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def row_bounds(tables: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """For each named DataFrame, whether it has at most ``max_rows`` rows.

    One Spark job counts all tables. A count needs no column, so only the row
    numbers in the Parquet footers are read, in parallel over the files. No answer is
    kept, as a table may be replaced in place.
    """
    if not tables:
        return {}
    counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    return {r["t"]: r["n"] <= max_rows for r in reduce(DataFrame.unionByName, counts).collect()}


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


@dataclass
class AdDimension:
    """The flattened ad dimension and whether it may be broadcast."""

    flat: DataFrame
    small: bool


AD_FLAT_COLUMNS = [
    "ad_id",
    "ad_group_id",
    "campaign_id",
    "channel_id",
    "creative_type",
    "copy_variant",
    "call_to_action",
    "targeting_type",
    "campaign_name",
    "objective",
    "platform_name",
    "channel_type",
]


class Joiner:
    """Builds the joins of one dataset and decides their strategy once."""

    def __init__(self, tables: AdTables, broadcast_rows: int | None = None):
        self.tables = tables
        self.broadcast_rows = DEFAULT_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
        self._bounds: dict[str, bool] = {}

    def small(self, *names: str) -> bool:
        """Whether every named source table is within the broadcast bound.

        The first call checks all dimension tables in one job, so a report
        pays for a single bounded probe however many joins it plans.
        """
        missing = [n for n in names if n not in self._bounds]
        if missing:
            probe = sorted(set(missing) | (set(DIMENSION_TABLES) - set(self._bounds)))
            self._bounds.update(row_bounds({n: self.tables[n] for n in probe}, self.broadcast_rows))
        return all(self._bounds[n] for n in names)

    def prefetch(self, *names: str) -> None:
        self.small(*names)

    # -- the ad hierarchy -------------------------------------------------

    def unique_ads(self) -> DataFrame:
        """Ads with exact copies removed; rows equal in ad_id are copies."""
        return self.tables.ads.where(F.col("ad_id").isNotNull()).dropDuplicates(["ad_id"])

    def ad_dimension(self) -> AdDimension:
        """ads ⋈ ad_groups ⋈ campaigns ⋈ channels, inner, one row per ad."""
        t = self.tables
        self.prefetch("marketing_channels", "marketing_campaigns", "ad_groups", "ads")
        campaigns = t.campaigns.join(
            _maybe_broadcast(t.channels, self.small("marketing_channels")), "channel_id"
        )
        groups = t.ad_groups.join(
            _maybe_broadcast(campaigns, self.small("marketing_campaigns", "marketing_channels")),
            "campaign_id",
        )
        flat = self.unique_ads().join(
            _maybe_broadcast(groups, self.small("ad_groups", "marketing_campaigns", "marketing_channels")),
            "ad_group_id",
        )
        small = self.small("ads", "ad_groups", "marketing_campaigns", "marketing_channels")
        return AdDimension(flat.select(*AD_FLAT_COLUMNS), small)

    # -- audience and asset bridges ---------------------------------------

    def audience_rows(self, labels=PLURAL_LABELS) -> DataFrame:
        """One row per distinct (ad_id, audience) with the audience's segment."""
        t = self.tables
        pairs = t.ad_audiences.select("ad_id", "audience_id").dropDuplicates()
        aud = t.audiences.select(
            "audience_id", user_type("audience_name", labels).alias("user_type"), "region"
        )
        return pairs.join(_maybe_broadcast(aud, self.small("audiences")), "audience_id").drop("audience_id")

    def segment_weights(self, by=("user_type", "region"), labels=PLURAL_LABELS, even: bool = False) -> DataFrame:
        """Per ad and segment, how many times the ad's measures count there.

        With the default fan-out an ad counts once per distinct audience, so
        the weight is the number of its audiences in the segment. With
        ``even=True`` the weight is that number divided by all of the ad's
        audiences, so the ad's measures add up to their true totals.
        """
        rows = self.audience_rows(labels)
        seg = rows.groupBy("ad_id", *by).agg(F.count(F.lit(1)).alias("weight"))
        if even:
            total = F.sum("weight").over(Window.partitionBy("ad_id"))
            seg = seg.withColumn("weight", F.col("weight").cast("double") / total.cast("double"))
        return seg

    def asset_resolutions(self) -> DataFrame:
        """Distinct (ad_id, resolution) pairs; a null resolution is a value."""
        return self.tables.assets.select("ad_id", "resolution").dropDuplicates()

    # -- attaching dimensions to the fact --------------------------------

    def attach(self, metrics: DataFrame, ad_level: DataFrame, small: bool, pre_aggregate: bool = True) -> DataFrame:
        """Inner-join ad-level attributes to metric rows on ad_id.

        A small side is broadcast and metric rows stream past it. Otherwise
        the metrics are first compacted to ad-day rows (when the caller
        only needs sums and they are not ad-day rows already), then
        shuffle-joined.
        """
        if small:
            return metrics.join(F.broadcast(ad_level), "ad_id")
        if pre_aggregate and not is_ad_day(metrics):
            metrics = compact_ad_day(metrics)
        return metrics.join(ad_level, "ad_id")

    def with_hierarchy(self, metrics: DataFrame, pre_aggregate: bool = True) -> DataFrame:
        dim = self.ad_dimension()
        return self.attach(metrics, dim.flat, dim.small, pre_aggregate)

    def with_segments(self, metrics: DataFrame, labels=PLURAL_LABELS, even: bool = False) -> DataFrame:
        """Hierarchy plus audience segments (user_type, region, weight)."""
        return self.attach(metrics, *self.segment_level(labels, even))

    def segment_level(self, labels=PLURAL_LABELS, even: bool = False) -> tuple[DataFrame, bool]:
        """Each ad's hierarchy and audience segments, and whether they may be broadcast."""
        dim = self.ad_dimension()
        seg = self.segment_weights(labels=labels, even=even)
        return dim.flat.join(seg, "ad_id"), dim.small and self.small("ad_audience_mapping", "audiences")

    def with_overall_segments(self, metrics: DataFrame, labels=PLURAL_LABELS) -> DataFrame:
        """Audience segments without the hierarchy: ads missing from ads still count."""
        seg = self.segment_weights(labels=labels)
        small = self.small("ad_audience_mapping", "audiences")
        return self.attach(metrics, seg, small)

    def with_creatives(self, metrics: DataFrame) -> DataFrame:
        """Hierarchy plus region weights and asset resolutions.

        An ad has a row per region and resolution here, so the bounds of the
        source tables say little about the size, and Spark chooses the join
        from the real one.
        """
        return self.attach(metrics, self.creative_level(), small=False)

    def creative_level(self) -> DataFrame:
        """Each ad's hierarchy, region weights and asset resolutions."""
        regions = self.segment_weights(by=("region",))
        return self.ad_dimension().flat.join(regions, "ad_id").join(self.asset_resolutions(), "ad_id")

    def daily_sums(self, metrics: DataFrame, ad_level: DataFrame, small: bool, keys: list[str], sums: list[Column]) -> DataFrame:
        """``sums`` by date and the ad-level columns ``keys``.

        Each combination of these columns gets a number first. The rows of the feed
        then carry that number through the shuffles in place of all the names, which
        return once the sums are made.
        """
        path = fresh_dir(self.tables.spark, "combinations")
        distinct = ad_level.select(*keys).distinct().withColumn("combination", F.monotonically_increasing_id())
        distinct.write.parquet(path)
        numbered = self.tables.spark.read.schema(distinct.schema).parquet(path)
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in keys])
        own = ad_level.select("ad_id", "weight", *[F.col(k).alias(f"own_{k}") for k in keys])
        coded = own.join(numbered, same).select("ad_id", "weight", "combination")
        days = day_keys(metrics)
        daily = self.attach(metrics, coded, small).groupBy(*days, "combination").agg(*sums)
        measures = [c for c in daily.columns if c not in (*days, "combination")]
        return daily.join(_maybe_broadcast(numbered, small), "combination").select(*days, *keys, *measures)
