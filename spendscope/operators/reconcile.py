"""Trace the totals of stored facts back to the metric feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.joins import Joiner

MONEY = "decimal(38,2)"
MEASURES = {"impressions": "impressions", "clicks": "clicks", "conversions": "conversions", "cost": "cost_usd", "revenue": "revenue_usd"}
CAUSES = ("no_hierarchy", "no_audience", "no_asset")
#: The column prefix of each fact; the funnel holds its measures as rows.
FACT_PREFIX = {
    "fct_platform": "platform_",
    "fct_overall": "overall_",
    "fct_platform_campaign": "platform_",
    "fact_conversion_funnel": None,
    "fact_creative": "total_",
}


def fact_totals(facts: dict[str, DataFrame]) -> DataFrame:
    """``dataset, measure, dataset_total`` of the five stored facts."""
    out = None
    for name, prefix in FACT_PREFIX.items():
        if prefix is None:
            long = facts[name].select(F.regexp_replace("conversion_funnel", "^funnel_", "").alias("measure"), F.col("values").alias("v"))
        else:
            pairs = [F.struct(F.lit(m).alias("measure"), F.col(prefix + m).cast(MONEY).alias("v")) for m in MEASURES]
            long = facts[name].select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
        total = long.groupBy("measure").agg(F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("dataset_total"))
        total = total.select(F.lit(name).alias("dataset"), "measure", "dataset_total")
        out = total if out is None else out.unionByName(total)
    return out


def traced_totals(joiner: Joiner, current: DataFrame) -> DataFrame:
    """What each fact should drop and repeat of the feed, by dataset and measure.

    A fact drops an ad's rows for the first of ``CAUSES`` that applies and counts the others once
    for each of the ad's audiences (and resolutions). That depends on the ad alone, so the feed is
    summed by ad first.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(m) for m, c in MEASURES.items()]
    ads = current.groupBy("ad_id").agg(*sums)
    known = joiner.ad_dimension().flat.select("ad_id", F.lit(True).alias("known"))
    audiences = joiner.audience_rows().groupBy("ad_id").agg(F.count("*").alias("audiences"))
    assets = joiner.asset_resolutions().groupBy("ad_id").agg(F.count("*").alias("assets"))
    for side in (known, audiences, assets):
        ads = ads.join(side, "ad_id", "left")

    facts = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("dataset"),
                    F.when(F.lit(name != "fct_overall") & F.col("known").isNull(), "no_hierarchy")
                    .when(F.col("audiences").isNull(), "no_audience")
                    .when(F.lit(name == "fact_creative") & F.col("assets").isNull(), "no_asset")
                    .alias("cause"),
                    (F.col("audiences") * (F.col("assets") if name == "fact_creative" else 1)).alias("times"),
                )
                for name in FACT_PREFIX
            ]
        )
    )
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES]))
    long = ads.select(*MEASURES, facts.alias("f")).select("f.*", measures.alias("m")).select("dataset", "cause", "times", "m.*")
    long = long.where("dataset <> 'fact_conversion_funnel' or measure not in ('cost', 'revenue')")

    def total(value, when):
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast(MONEY)

    return long.groupBy("dataset", "measure").agg(
        total(F.col("v"), F.lit(True)).alias("source_total"),
        *[total(F.col("v"), F.col("cause") == c).alias(c) for c in CAUSES],
        total(F.col("v") * (F.col("times") - 1), F.col("cause").isNull()).alias("repeated"),
    )


def unbalanced() -> Column:
    """Whether a fact's total is not what its traced rows add up to."""
    expected = F.col("source_total") + F.col("repeated")
    for cause in CAUSES:
        expected = expected - F.col(cause)
    return ~expected.eqNullSafe(F.col("dataset_total"))
