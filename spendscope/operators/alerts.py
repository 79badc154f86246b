"""Days on which a channel's or campaign's figures leave the range of its recent weeks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.functions.kpis import ctr, roi

#: Calendar days that make the norm, how many of them need a value, and the score from which a day stands out.
DAYS, LEAST_VALUES, STANDS_OUT = 28, 14, 3.5
#: Turns the median distance from the norm into a standard deviation, for normally spread values.
NORMAL_SPREAD = 1.4826


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def median(values: Column) -> Column:
    """The median of an array without nulls; of an even count, the mean of the middle two."""

    def middle(ordered: Column) -> Column:
        size = F.size(ordered)
        return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2

    return _once(F.sort_array(values), middle)


def norm_and_spread(values: Column) -> Column:
    def spread(norm: Column) -> Column:
        return F.struct(norm.alias("norm"), median(F.transform(values, lambda x: F.abs(x - norm))).alias("spread"))

    return _once(median(values), spread)


def unusual_days(rows: DataFrame) -> DataFrame:
    """``level, member_id, date, measure, value, norm, score`` for each day that stands out.

    The norm of a measure is its median over the ``DAYS`` before, its spread the median distance
    from it, so single outliers move neither. Days without rows count as no spend, and as no value for
    the two rates. Later rows never change an earlier alert.
    """
    members = F.array(
        *[F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").alias("member_id")) for level in ("channel", "campaign")]
    )
    by_campaign = rows.groupBy("channel_id", "campaign_id", "date").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "cost_usd", "revenue_usd")]
    )
    days = by_campaign.select("*", F.explode(members).alias("m")).groupBy("m.level", "m.member_id", "date").agg(
        F.sum("cost_usd").cast("double").alias("cost"),
        ctr(F.sum("clicks"), F.sum("impressions")).alias("ctr"),
        roi(F.sum("revenue_usd"), F.sum("cost_usd")).alias("roi"),
    )
    last = days.agg(F.max("date").alias("last"))  # a single row
    spans = days.groupBy("level", "member_id").agg(F.min("date").alias("first")).crossJoin(F.broadcast(last))
    every = spans.select("level", "member_id", F.explode(F.sequence("first", "last")).alias("date"))
    values = every.join(days, ["level", "member_id", "date"], "left").withColumn("cost", F.coalesce("cost", F.lit(0.0)))

    before = Window.partitionBy("level", "member_id").orderBy(F.unix_date("date")).rangeBetween(-DAYS, -1)
    measures = [
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_before").alias("before"))
        for m in ("cost", "ctr", "roi")
    ]
    values = values.withColumns({f"{m}_before": F.collect_list(m).over(before) for m in ("cost", "ctr", "roi")})
    long = values.select("level", "member_id", "date", F.explode(F.array(*measures)).alias("m"))
    long = long.select("level", "member_id", "date", "m.*").where(F.col("value").isNotNull() & (F.size("before") >= LEAST_VALUES))
    normed = long.select("level", "member_id", "date", "measure", "value", norm_and_spread(F.col("before")).alias("n"))
    score = F.try_divide(F.col("value") - F.col("n.norm"), NORMAL_SPREAD * F.col("n.spread"))
    return normed.select("level", "member_id", "date", "measure", "value", "n.norm", score.alias("score")).where(
        F.abs("score") > STANDS_OUT
    )
