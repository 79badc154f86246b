"""Daily revenue forecasts from each channel's recent level and the overall trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
#: After so many days a day counts half as much: for a channel's present level, and for the longer one it is compared with.
LEVEL_HALF_LIFE, TREND_HALF_LIFE = 2.0, 20.0
#: How much of an overall decline goes on. Growth is not carried on: campaigns end more surely than they expand.
DAMPING = 0.6


def revenue_forecast(rows: DataFrame, days: int = 28) -> DataFrame:
    """Forecasts of the last ``days`` days and the ``days`` days to come, by channel and date.

    Each window is forecast from the days before it alone. A channel's level is its mean
    revenue, in which recent days count most. If the levels of all channels together have
    fallen below their longer means, the forecast falls by part of that ratio. Days without
    rows count as 0 from the channel's first day on, and a channel without history before a
    window is forecast at 0. ``baseline`` is the mean of the 7 days before the window.
    """
    daily = rows.groupBy("channel_id", "date").agg(F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY).alias("revenue"))
    last = daily.agg(F.max("date").alias("last"))  # a single row
    spans = daily.groupBy("channel_id").agg(F.min("date").alias("first")).crossJoin(F.broadcast(last))
    starts = [
        F.struct(F.date_add("last", at).alias("start"), F.lit(at < 1).alias("is_backtest")) for at in (1 - days, 1)
    ]
    windows = spans.select("channel_id", "first", F.explode(F.array(*starts)).alias("w")).select("channel_id", "first", "w.*")

    age = F.datediff("start", "date")

    def mean(half_life: float):
        """Weighted mean over all days since the first; the weights of all days are a geometric series."""
        fade = 0.5 ** (1 / half_life)
        weights = (1 - F.pow(F.lit(fade), F.datediff(F.min("start"), F.min("first")))) * (fade / (1 - fade))
        return F.sum(F.col("revenue").cast("double") * F.pow(F.lit(fade), age)) / weights

    history = windows.join(daily, "channel_id").where(F.col("date") < F.col("start"))
    levels = history.groupBy("channel_id", "start").agg(
        mean(LEVEL_HALF_LIFE).alias("level"),
        mean(TREND_HALF_LIFE).alias("longer"),
        (F.coalesce(F.sum(F.when(age <= 7, F.col("revenue"))), F.lit(0)).cast("double") / 7).alias("baseline"),
    )
    ratio = F.try_divide(F.sum("level"), F.sum("longer"))
    trend = levels.groupBy("start").agg(F.pow(F.greatest(F.least(ratio, F.lit(1.0)), F.lit(0.0)), F.lit(DAMPING)).alias("trend"))
    levels = levels.join(trend, "start")

    ahead = windows.select("channel_id", "start", "is_backtest", F.explode(F.sequence("start", F.date_add("start", days - 1))).alias("date"))
    out = ahead.join(levels, ["channel_id", "start"], "left").join(daily, ["channel_id", "date"], "left")
    return out.select(
        "channel_id",
        "date",
        "is_backtest",
        F.when(F.col("is_backtest"), F.coalesce("revenue", F.lit(0))).cast(MONEY).alias("actual_revenue"),
        F.coalesce("baseline", F.lit(0.0)).alias("baseline"),
        F.coalesce(F.col("level") * F.col("trend"), F.lit(0.0)).alias("forecast"),
    )
