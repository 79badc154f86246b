"""Publish the reporting star schema: eight dimensions and five facts.

One build writes all thirteen datasets into a new version folder and then
commits it, so a reporting tool reading the latest committed version always
sees a whole mart. Facts are stored by month and sorted by date, so a
date-range read touches only its folders and row groups. The platform fact and the funnel are rolled up
from the platform-campaign fact, which shares their joins. Ad-day rows are stored
in buckets by date, so that most facts are summed without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import dims, facts
from spendscope.operators.cleaning import compact_ad_day, current_metrics, current_metrics_of_dates
from spendscope.operators.joins import Joiner
from spendscope.operators.ranking import best_in_group
from spendscope.operators.summarize import measure_sums
from spendscope.functions.kpis import roi, round_half_up
from spendscope.plans.storage import (
    SPAN_COLUMN,
    WHOLE,
    Publication,
    month_folders,
    part_paths,
    read_by_month,
    read_parts,
    store_by_span,
    with_span,
    work_root,
    write_by_month,
    write_parts,
)
from spendscope.sources.schemas import DIMENSION_TABLES
from spendscope.sources.tables import AdTables

DIMENSIONS = [
    "dim_date",
    "dim_user_type",
    "dim_region",
    "dim_platform",
    "dim_campaigns",
    "dim_objective",
    "dim_targeting_type",
    "dim_bridge_campaign",
]
FACTS = ["fct_platform", "fct_overall", "fct_platform_campaign", "fact_conversion_funnel", "fact_creative"]


def default_mart_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/mart"


def _read(spark: SparkSession, path: str, columns: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


def store_ad_days(pub: Publication, version: str, current: DataFrame) -> DataFrame:
    """Compact current records to ad-day rows and store them for the facts of a version."""
    return store_by_span(compact_ad_day(with_span(current)), pub.dataset_path(version, "_ad_day"))


def store_facts(
    pub: Publication,
    version: str,
    joiner: Joiner,
    ad_day: DataFrame,
    replaced: DataFrame | None = None,
    previous: dict[tuple[str, str], str] | None = None,
) -> dict[str, DataFrame]:
    """Write the five facts of ``ad_day`` rows by month and read them back.

    With ``replaced``, a table of dates, ``ad_day`` holds those dates only. Only their months are
    written then; the rows of the months' other dates come from ``previous``, the parts of the
    version before. ``ad_day`` rows stored by span are summed where they are, if the ad tables
    are small enough to be sent to them.
    """
    stored = {}
    gathered = SPAN_COLUMN in ad_day.columns and joiner.small(*DIMENSION_TABLES)
    if replaced is not None:
        dates = F.broadcast(replaced.select(F.col("date").alias("replaced")))  # a calendar bounds them
        months = {str(r[0]) for r in replaced.select(F.trunc("date", "month")).distinct().collect()}
        previous = {k: v for k, v in previous.items() if k[1] in months}

    def store(name: str, df: DataFrame, gathered: bool = gathered) -> DataFrame:
        path, df = pub.dataset_path(version, name), df.drop(SPAN_COLUMN)
        if replaced is not None:
            before = read_mart_parts(pub, previous, name, df.schema)
            df = before.join(dates, F.col("date").eqNullSafe(F.col("replaced")), "left_anti").unionByName(df)
        write_by_month(df, path, gathered)
        stored[name] = read_by_month(pub.spark, path, df.schema)
        return stored[name]

    # What follows from the platform-campaign fact needs the given dates alone.
    own = facts.platform_campaign_fact(joiner, ad_day)
    whole = store("fct_platform_campaign", own)
    rolled_up = whole if replaced is None else own
    store("fct_platform", facts.platform_fact_from_campaign_fact(rolled_up), gathered=False)
    store("fact_conversion_funnel", facts.conversion_funnel_from_campaign_fact(own if gathered else rolled_up))
    store("fct_overall", facts.overall_fact(joiner, ad_day), gathered=False)
    store("fact_creative", facts.creative_fact(joiner, ad_day))
    return stored


def fact_parts(version: str, stored: dict[str, DataFrame]) -> dict[tuple[str, str], str]:
    """The parts of stored facts, all held by ``version``."""
    return {(name, month): version for name, df in stored.items() for month in month_folders(df)}


def read_mart_parts(pub: Publication, parts: dict[tuple[str, str], str], name: str, schema, start=None, end=None) -> DataFrame:
    """A dataset from the folders that hold its parts, optionally a date range of a fact."""
    paths = part_paths(pub, parts, name, start, end)
    if not paths:
        return pub.spark.createDataFrame([], schema)
    if start is None and end is None:
        return pub.spark.read.schema(schema).parquet(*paths)
    roots = [pub.dataset_path(owner, name) for owner in sorted(set(parts.values()))]
    held = {root: [path for path in paths if path.startswith(f"{root}/")] for root in roots}
    months = [read_by_month(pub.spark, root, schema, start, end, own) for root, own in held.items() if own]
    return reduce(DataFrame.unionByName, months)


def refresh_facts(pub: Publication, tables: AdTables, dates: DataFrame, cutoff) -> str:
    """Rebuild the given dates of the five facts from all delivered rows; returns the new version.

    Only the months of these dates are written. All other months, and the dimensions if the
    version before has them, are referred to where they are, so the new version is as whole as
    the old one; ``dim_date`` follows the refreshed dates. Without a committed version, the facts are
    first built from the rows loaded by ``cutoff``. The refresh becomes visible as a whole; run
    again, it replaces the same dates with the same rows.
    """
    joiner = Joiner(tables)
    previous = pub.latest()
    if previous is None:
        previous = pub.begin()
        known = tables.metrics.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp"))
        built = store_facts(pub, previous, joiner, store_ad_days(pub, previous, current_metrics(known)))
        write_parts(pub, previous, fact_parts(previous, built))
        pub.commit(previous, f"loaded by {cutoff}")
    parts = read_parts(pub, previous)
    version = pub.begin()
    changed = F.broadcast(dates.select(F.col("date").alias("changed")))
    is_changed = F.col("date").eqNullSafe(F.col("changed"))
    ad_day = store_ad_days(pub, version, current_metrics_of_dates(tables.metrics, dates))
    stored = store_facts(pub, version, joiner, ad_day, dates, parts)
    months = {str(r[0]) for r in dates.select(F.trunc("date", "month")).distinct().collect()}
    kept = {k: v for k, v in parts.items() if k[1] not in months}
    if ("dim_date", WHOLE) in kept:
        days = read_mart_parts(pub, parts, "dim_date", ad_day.select("date").schema)
        days = days.join(changed, is_changed, "left_anti").union(ad_day.select("date").distinct())
        days.write.parquet(pub.dataset_path(version, "dim_date"))
        kept["dim_date", WHOLE] = version
    write_parts(pub, version, kept | fact_parts(version, stored))
    pub.commit(version, f"refresh after {cutoff}")
    return version


def build_mart(spark: SparkSession, tables_dir: str, mart_dir: str | None = None, verify: bool = True) -> DataFrame:
    """Write the thirteen datasets as one new version and return their row counts.

    The current metric records are resolved once and compacted to ad-day
    rows in the version folder; every fact is built from that stored table,
    so the dedup shuffle of the feed runs a single time. With ``verify`` the
    highest-ROI campaign per platform is read from the stored
    platform-campaign fact and compared with the same ranking joined afresh
    from the stored ad-day rows, which checks the fact's grain, storage and
    roll-up without a second pass over the feed; a mismatch raises before
    the version is committed.
    """
    pub = Publication(spark, mart_dir or default_mart_dir(spark))
    version = pub.begin()
    tables = AdTables(spark, tables_dir)
    joiner = Joiner(tables)

    ad_day = store_ad_days(pub, version, current_metrics(tables.metrics))

    built: dict[str, tuple[str, DataFrame]] = {}
    dim_frames = {
        "dim_date": ad_day.select("date").distinct(),
        "dim_user_type": dims.dim_user_type(tables.audiences),
        "dim_region": dims.dim_region(tables.audiences),
        "dim_platform": dims.dim_platform(tables.channels),
        "dim_campaigns": dims.dim_campaigns(tables.campaigns),
        "dim_objective": dims.dim_objective(tables.campaigns),
        "dim_targeting_type": dims.dim_targeting_type(tables.ad_groups),
        "dim_bridge_campaign": dims.dim_bridge_campaign(joiner),
    }
    for name, df in dim_frames.items():
        path = pub.dataset_path(version, name)
        df.write.parquet(path)
        built[name] = (path, _read(spark, path, df.columns, df.schema))

    stored = store_facts(pub, version, joiner, ad_day)
    write_parts(pub, version, fact_parts(version, stored) | {(name, WHOLE): version for name in DIMENSIONS})
    for name, df in stored.items():
        built[name] = (pub.dataset_path(version, name), df)
    platform_campaign = built["fct_platform_campaign"][1]

    if verify:
        stored_best = best_campaign_from_fact(platform_campaign)
        live_best = best_campaign_from_ad_day(joiner, ad_day)
        if stored_best.exceptAll(live_best).limit(1).count() or live_best.exceptAll(stored_best).limit(1).count():
            raise RuntimeError("the stored platform-campaign fact does not reproduce the campaign ranking")

    pub.commit(version, "mart build")
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        for name, (_, df) in built.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def best_campaign_from_fact(platform_campaign: DataFrame) -> DataFrame:
    """Highest-ROI campaign per platform, read from a stored platform-campaign fact."""
    sums = platform_campaign.groupBy("platform_name", "campaign_name").agg(
        F.sum("platform_cost").alias("cost"), F.sum("platform_revenue").alias("revenue")
    )
    best = best_in_group(sums.withColumn("roi", roi("revenue", "cost")), ["platform_name"], "roi")
    return best.select("platform_name", "campaign_name", round_half_up("roi").alias("roi"))


def best_campaign_from_ad_day(joiner: Joiner, ad_day: DataFrame) -> DataFrame:
    """Highest-ROI campaign per platform, joined from ad-day rows with the audience fan-out."""
    rows = joiner.with_segments(ad_day)
    sums = rows.groupBy("platform_name", "campaign_name").agg(*measure_sums("total_", weight="weight"))
    best = best_in_group(sums.withColumn("roi", roi("total_revenue", "total_cost")), ["platform_name"], "roi")
    return best.select("platform_name", "campaign_name", round_half_up("roi").alias("roi"))


def read_mart_dataset(
    spark: SparkSession,
    name: str,
    schema,
    mart_dir: str | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Read one dataset of the latest committed mart; for a fact, optionally a date range.

    The range selects the fact's month folders and is pushed to the Parquet
    reader on ``date``.
    """
    pub = Publication(spark, mart_dir or default_mart_dir(spark))
    version = pub.latest()
    if version is None:
        raise FileNotFoundError("no committed mart version")
    return read_mart_parts(pub, read_parts(pub, version), name, schema, start, end)
