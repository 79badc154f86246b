"""Why overall ROI changed, where segments compete, and what one more dollar earns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.functions.calendar import week_start, year_range
from spendscope.functions.kpis import roi
from spendscope.operators.joins import Joiner

MONEY = "decimal(38,2)"


def roi_change_effects(rows: DataFrame, base_year: int, year: int) -> DataFrame:
    """Each campaign's part in the change of overall ROI, as a mix and a performance effect.

    The performance effect is the change of the campaign's own ROI at its mean share of
    spend. The mix effect is what moving spend to or from it did, measured against the mean overall
    ROI. Over all campaigns both add up to the change of overall ROI, in points.
    """
    years = {"base": year_range(base_year), "compare": year_range(year)}
    sums = rows.where(years["base"] | years["compare"]).groupBy("campaign_id").agg(
        *[
            F.coalesce(F.sum(F.when(inside, F.col(f"{c}_usd"))), F.lit(0)).cast(MONEY).alias(f"{c}_{y}")
            for y, inside in years.items()
            for c in ("cost", "revenue")
        ]
    )
    overall = sums.agg(*[F.sum(c).alias(f"all_{c}") for c in sums.columns if c != "campaign_id"])  # a single row
    one = sums.crossJoin(F.broadcast(overall))

    def double(c: str):
        return F.col(c).cast("double")

    for y in years:
        one = one.withColumns(
            {
                f"share_{y}": F.try_divide(double(f"cost_{y}"), double(f"all_cost_{y}")),
                f"roi_{y}": roi(f"revenue_{y}", f"cost_{y}"),
                f"part_{y}": 100 * F.try_divide((F.col(f"revenue_{y}") - F.col(f"cost_{y}")).cast("double"), double(f"all_cost_{y}")),
                f"overall_{y}": roi(f"all_revenue_{y}", f"all_cost_{y}"),
            }
        )
    known = F.col("overall_base").isNotNull() & F.col("overall_compare").isNotNull()
    own = (F.col("roi_compare") - F.col("roi_base")) * (F.col("share_base") + F.col("share_compare")) / 2
    performance = F.coalesce(own, F.lit(0.0))
    mean = (F.col("overall_base") + F.col("overall_compare")) / 2
    mix = F.col("part_compare") - F.col("part_base") - mean * (F.col("share_compare") - F.col("share_base")) - performance
    return one.select(
        "campaign_id",
        *[F.when(known, F.col(f"share_{y}")).alias(f"share_{y}") for y in years],
        *[f"roi_{y}" for y in years],
        F.when(known, mix).alias("mix_effect"),
        F.when(known, performance).alias("performance_effect"),
    )


def segment_overlap(joiner: Joiner, current: DataFrame) -> DataFrame:
    """Ads and spend that each pair of segments (user type and region) shares.

    An ad's audiences first become the set of its segments, and ads with the same set are
    summed, so pairs are made once for each set that occurs and not for each ad.
    """
    segments = joiner.audience_rows().select("ad_id", F.struct("user_type", "region").alias("segment")).distinct()
    sets = segments.groupBy("ad_id").agg(F.sort_array(F.collect_list("segment")).alias("segments")).where(F.size("segments") > 1)
    spend = current.groupBy("ad_id").agg(F.sum("cost_usd").alias("cost"))
    sets = sets.join(spend, "ad_id", "left").groupBy("segments").agg(
        F.count("*").alias("ads"), F.coalesce(F.sum("cost"), F.lit(0)).alias("cost")
    )
    first = sets.select("ads", "cost", "segments", F.posexplode("segments").alias("at", "a"))
    later = F.expr("slice(segments, at + 2, size(segments))")
    pairs = first.select("ads", "cost", "a", F.explode(later).alias("b"))
    return pairs.groupBy(
        F.col("a.user_type").alias("user_type_a"),
        F.col("a.region").alias("region_a"),
        F.col("b.user_type").alias("user_type_b"),
        F.col("b.region").alias("region_b"),
    ).agg(F.sum("ads").alias("shared_ads"), F.sum("cost").cast(MONEY).alias("shared_cost"))


def marginal_returns(rows: DataFrame) -> DataFrame:
    """How revenue follows spend on each channel, from the weeks of its campaigns.

    ``elasticity`` is the percentage by which revenue grows when a campaign spends one percent
    more than in its usual week: the slope of log revenue on log cost within campaigns.
    ``marginal_roas`` is what one more dollar earns.
    """
    weeks = rows.groupBy("channel_id", "campaign_id", week_start("date").alias("week")).agg(
        F.sum("cost_usd").cast(MONEY).alias("cost"), F.sum("revenue_usd").cast(MONEY).alias("revenue")
    ).where("cost > 0 and revenue > 0")
    own = Window.partitionBy("channel_id", "campaign_id")  # a row per week

    def centred(c: str):
        return F.log(F.col(c).cast("double")) - F.avg(F.log(F.col(c).cast("double"))).over(own)

    # Weeks of equal cost differ from their mean by rounding alone.
    varies = F.min("cost").over(own) < F.max("cost").over(own)
    points = weeks.select("*", F.when(varies, centred("cost")).otherwise(0.0).alias("x"), centred("revenue").alias("y"))
    sums = points.groupBy("channel_id").agg(
        F.count("*").alias("n_weeks"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.sum(F.col("x") * F.col("y")).alias("xy"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("y") * F.col("y")).alias("yy"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("cost").cast("double")).alias("roas"),
    )
    slope = F.try_divide("xy", "xx")
    free = F.col("n_weeks") - F.col("n_campaigns") - 1
    left = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select(
        "channel_id",
        "n_weeks",
        "n_campaigns",
        slope.alias("elasticity"),
        F.when(free >= 1, F.sqrt(F.try_divide(left / free, F.col("xx")))).alias("std_error"),
        "roas",
        (slope * F.col("roas")).alias("marginal_roas"),
    )
