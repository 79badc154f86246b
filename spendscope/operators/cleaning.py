"""Current-record resolution, validation and ad-day compaction of the metric feed.

The feed delivers records that may arrive twice (exact copies) or be
restated later with a later ``loaded_at``. The current version of a record
is the one with the latest ``loaded_at``; copies share it and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.plans.storage import day_keys
from spendscope.sources.schemas import MEASURES


def current_metrics(raw: DataFrame) -> DataFrame:
    """One row per record_id: its version with the latest loaded_at.

    Expressed as ``max_by`` per column, which plans as a hash aggregate with
    a map-side partial step, so copies and older versions are folded before
    the shuffle on record_id and nothing is sorted. The partial step matters
    even though record ids are nearly unique: should one record be delivered
    very many times, its copies reach the shuffle as one row per task, not as
    a hot key.
    """
    value_cols = [c for c in raw.columns if c not in ("record_id", "loaded_at")]
    aggs = [F.max_by(c, "loaded_at").alias(c) for c in value_cols]
    return (
        raw.groupBy("record_id")
        .agg(*aggs, F.max("loaded_at").alias("loaded_at"))
        .select(*raw.columns)
    )


def current_metrics_of_dates(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """The current rows whose date is in the column ``date`` of the small table ``dates``.

    A record may have left a date, so all versions are compared. Those of other dates
    only take part with their date and load time; their values stay behind.
    """
    wanted = F.broadcast(dates.select(F.col("date").alias("wanted"), F.lit(True).alias("is_wanted")).distinct())
    same = F.col("date").eqNullSafe(F.col("wanted"))
    keys = ("record_id", "date", "loaded_at")
    values = [F.col(c) if c in keys else F.when(F.col("is_wanted"), F.col(c)).alias(c) for c in raw.columns]
    return current_metrics(raw.join(wanted, same, "left").select(*values)).join(wanted, same, "left_semi")


def invalid_reason() -> Column:
    """The first validation rule a metric row breaks, or null when it is valid.

    Rules, in order: a required value is missing; a measure is negative;
    clicks exceed impressions; conversions exceed clicks. Revenue may be
    negative (refunds) or null, and conversions may be null.
    """
    required = ["ad_id", "date", "impressions", "clicks", "cost_usd"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    negative = (
        (F.col("impressions") < 0)
        | (F.col("clicks") < 0)
        | (F.col("cost_usd") < 0)
        | (F.col("conversions").isNotNull() & (F.col("conversions") < 0))
    )
    return (
        F.when(missing, F.lit("missing_value"))
        .when(negative, F.lit("negative_measure"))
        .when(F.col("clicks") > F.col("impressions"), F.lit("clicks_exceed_impressions"))
        .when(
            F.col("conversions").isNotNull() & (F.col("conversions") > F.col("clicks")),
            F.lit("conversions_exceed_clicks"),
        )
    )


def clean_metrics(current: DataFrame) -> DataFrame:
    """Current rows that pass validation, values unchanged."""
    return current.where(invalid_reason().isNull())


def quarantined_metrics(current: DataFrame) -> DataFrame:
    """Current rows that fail validation, with the first rule each breaks."""
    return current.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def is_ad_day(metrics: DataFrame) -> bool:
    """Whether rows are already folded to one per ad and day by ``compact_ad_day``."""
    return "n_records" in metrics.columns and "loaded_at" not in metrics.columns


def compact_ad_day(metrics: DataFrame) -> DataFrame:
    """Fold metric records into one row per (ad_id, date).

    Increments add up. The aggregate runs partially on the map side, so an
    always-on ad with many records a day reaches the shuffle as one row per
    day and task, not as a hot key. Rows already folded fold again to
    themselves: their record counts add up and the latest load time is kept.
    """
    sums = [F.sum(m).alias(m) for m in MEASURES]
    if is_ad_day(metrics):
        extra = [F.sum("n_records").alias("n_records"), F.max("last_loaded_at").alias("last_loaded_at")]
    else:
        extra = [F.count(F.lit(1)).alias("n_records"), F.max("loaded_at").alias("last_loaded_at")]
    return metrics.groupBy("ad_id", *day_keys(metrics)).agg(*sums, *extra)


def restated_records(raw: DataFrame) -> DataFrame:
    """Records delivered in more than one version, with what the last one changed."""
    versions = raw.groupBy("record_id").agg(
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.max_by("cost_usd", "loaded_at") - F.min_by("cost_usd", "loaded_at")).alias("cost_change"),
        (F.max_by("revenue_usd", "loaded_at") - F.min_by("revenue_usd", "loaded_at")).alias(
            "revenue_change"
        ),
    )
    return versions.where(F.col("n_versions") > 1).select(
        "record_id",
        F.col("n_versions").cast("bigint"),
        "first_loaded_at",
        "last_loaded_at",
        F.col("cost_change").cast("decimal(38,2)"),
        F.col("revenue_change").cast("decimal(38,2)"),
    )
