"""Approximate distinct counts and quantiles, mergeable across partitions.

Both use Spark's sketch aggregates (HyperLogLog++ and a quantile summary),
which combine partial results map-side, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.calendar import lag_days


def distinct_ads_by_month(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct delivering ads per channel and month."""
    return rows.groupBy(
        "channel_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.approx_count_distinct("ad_id", rsd).cast("bigint").alias("n_ads"))


def cpc_quartiles(ad_day_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of ad-day cost per click per channel; days without clicks skipped."""
    cpc = F.try_divide(F.col("cost_usd").cast("double"), F.col("clicks").cast("double"))
    rows = ad_day_rows.where(F.col("clicks") > 0).select("channel_id", cpc.alias("cpc"))
    q = F.percentile_approx("cpc", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("channel_id").agg(q.alias("q")).select(
        "channel_id", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def load_lag_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of whole days between date and loading, per channel."""
    lag = rows.where(F.col("date").isNotNull() & F.col("loaded_at").isNotNull()).select(
        "channel_id", lag_days().alias("lag_days")
    )
    q = F.percentile_approx("lag_days", [0.5, 0.95], accuracy)
    return lag.groupBy("channel_id").agg(q.alias("q")).select(
        "channel_id", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )
