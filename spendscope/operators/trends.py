"""Time-series views: periodic KPIs, rolling and cumulative spend, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.functions.calendar import lag_days, week_start
from spendscope.functions.kpis import cpc, ctr, relative_change, roi
from spendscope.operators.summarize import measure_sums, with_kpis

MONEY = "decimal(38,2)"


def period_columns(period: str) -> list:
    """Calendar columns of a reporting period: week, month or quarter."""
    if period == "week":
        return [week_start("date").alias("week_start")]
    if period == "month":
        return [F.year("date").alias("year"), F.month("date").alias("month")]
    if period == "quarter":
        return [F.year("date").alias("year"), F.quarter("date").alias("quarter")]
    raise ValueError(f"unknown period {period!r}")


def platform_period_kpis(rows: DataFrame, period: str) -> DataFrame:
    """Sums and KPIs per channel and calendar period; late rows count in their date's period."""
    grouped = rows.groupBy("channel_id", "platform_name", *period_columns(period))
    return with_kpis(grouped.agg(*measure_sums("total_")))


def monthly_revenue_change(rows: DataFrame) -> DataFrame:
    """Each channel's monthly revenue against the calendar month before it.

    A range frame of exactly one month back finds the previous calendar
    month, or nothing when that month has no rows.
    """
    monthly = rows.groupBy(
        "channel_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum("revenue_usd").cast(MONEY).alias("revenue"))
    index = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("channel_id").orderBy(index).rangeBetween(-1, -1)
    out = monthly.withColumn("prev_revenue", F.sum("revenue").over(w).cast(MONEY))
    return out.withColumn("change_pct", relative_change("revenue", "prev_revenue"))


def rolling_roi(rows: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day spend, revenue and ROI per channel, by calendar day."""
    daily = rows.groupBy("channel_id", "date").agg(
        F.sum("cost_usd").alias("cost"), F.sum("revenue_usd").alias("revenue")
    )
    w = Window.partitionBy("channel_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "channel_id",
        "date",
        F.sum("cost").over(w).cast(MONEY).alias(f"cost_{days}d"),
        F.sum("revenue").over(w).cast(MONEY).alias(f"revenue_{days}d"),
    )
    return out.withColumn(f"roi_{days}d", roi(f"revenue_{days}d", f"cost_{days}d"))


def spend_pacing(rows: DataFrame) -> DataFrame:
    """Daily and month-to-date cost per campaign."""
    daily = rows.groupBy("campaign_id", "date").agg(F.sum("cost_usd").cast(MONEY).alias("cost"))
    w = (
        Window.partitionBy("campaign_id", F.trunc("date", "month"))
        .orderBy(F.unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return daily.withColumn("mtd_cost", F.sum("cost").over(w).cast(MONEY))


def share_of_spend(rows: DataFrame) -> DataFrame:
    """Each channel's share of its month's total cost and revenue."""
    monthly = rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "channel_id").agg(
        F.sum("cost_usd").cast(MONEY).alias("cost"), F.sum("revenue_usd").cast(MONEY).alias("revenue")
    )
    w = Window.partitionBy("year", "month")

    def share(c: str):
        return F.try_divide(F.col(c).cast("double"), F.sum(c).over(w).cast("double"))

    return monthly.select("*", share("cost").alias("cost_share"), share("revenue").alias("revenue_share"))


def revenue_pareto(rows: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Members ordered by revenue with the cumulative share of total revenue.

    The running total is computed without gathering the members in one
    task: the per-member sums are sorted into ranges (a range-partitioned
    sort), each range numbers and sums its own rows, and the totals of the
    ranges before it, one row per range, are added back. The sorted ranges
    are checkpointed so both passes see the same partitioning.
    """
    per = rows.groupBy(key).agg(F.sum("revenue_usd").cast(MONEY).alias("revenue"))
    ordering = [F.col("revenue").desc_nulls_last(), F.col(key).asc()]
    ranged = per.orderBy(*ordering).withColumn("range_id", F.spark_partition_id()).checkpoint()

    local = Window.partitionBy("range_id").orderBy(*ordering)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select(
        key,
        "revenue",
        "range_id",
        F.row_number().over(local).alias("pos_in_range"),
        F.sum("revenue").over(upto).alias("revenue_in_range"),
        F.count("revenue").over(upto).alias("valued_in_range"),
    )
    # One row per range: how many members and how much revenue precede it.
    ranges = ranged.groupBy("range_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"), F.count("revenue").alias("valued")
    )
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        "range_id",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("r").over(before), F.lit(0)).alias("revenue_before"),
        F.coalesce(F.sum("valued").over(before), F.lit(0)).alias("valued_before"),
        F.sum("r").over(Window.partitionBy()).alias("total"),
    )
    joined = within.join(F.broadcast(offsets), "range_id")
    # A running sum over nothing but nulls stays null, as a plain window sum would.
    running = F.when(
        F.col("valued_before") + F.col("valued_in_range") > 0,
        F.col("revenue_before") + F.coalesce(F.col("revenue_in_range"), F.lit(0)),
    )
    return joined.select(
        key,
        "revenue",
        (F.col("n_before") + F.col("pos_in_range")).cast("bigint").alias("position"),
        F.try_divide(running.cast("double"), F.col("total").cast("double")).alias("cumulative_share"),
    )


def flight_summary(ad_days: DataFrame) -> DataFrame:
    """Each ad's first and last day, active days and totals, from ad-day rows."""
    return ad_days.groupBy("ad_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").cast("bigint").alias("active_days"),
        F.sum("cost_usd").cast(MONEY).alias("cost"),
        F.sum("revenue_usd").cast(MONEY).alias("revenue"),
    )


def flight_week_kpis(rows: DataFrame, by: str = "creative_type") -> DataFrame:
    """CTR and cost per click by ``by`` and week of each ad's flight, with the change from week 1.

    Week 1 is an ad's first seven days counted from its first delivery day.
    Rows are folded to one per ad and day first; that aggregate runs
    partially before its shuffle, so an always-on ad arrives as one row per
    day. Each ad's first day then comes from a window over its own ad-day
    rows, and ``ctr_change_pct`` compares a week's CTR with week 1 of the
    same ``by`` value.
    """
    ad_days = rows.groupBy("ad_id", by, "date").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("cost_usd").alias("cost_usd"),
    )
    first_day = F.min("date").over(Window.partitionBy("ad_id"))
    weeks = ad_days.withColumn("flight_week", (F.floor(F.datediff("date", first_day) / 7) + 1).cast("int"))
    sums = weeks.groupBy(by, "flight_week").agg(
        F.count_distinct("ad_id").cast("bigint").alias("n_ads"),
        F.sum("impressions").cast("bigint").alias("total_impressions"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("cost_usd").cast(MONEY).alias("total_cost"),
    )
    out = sums.select(
        "*",
        ctr("total_clicks", "total_impressions").alias("ctr"),
        cpc("total_cost", "total_clicks").alias("cpc"),
    )
    week_one = F.max(F.when(F.col("flight_week") == 1, F.col("ctr"))).over(Window.partitionBy(by))
    return out.withColumn("ctr_change_pct", relative_change("ctr", week_one))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Row counts and spend by whole days between a row's date and its loading."""
    rows = raw.where(F.col("date").isNotNull() & F.col("loaded_at").isNotNull())
    return rows.groupBy(lag_days().alias("lag_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.sum("cost_usd").cast(MONEY).alias("cost")
    )


def dates_loaded_after(raw: DataFrame, cutoff) -> DataFrame:
    """Metric dates that rows loaded after ``cutoff`` touch, with their number.

    Copies count. A restatement may move a record to another date, so the date
    that the record had at the cutoff is listed too, with 0 rows if it only lost some.
    """
    is_late = F.col("loaded_at") > F.lit(cutoff).cast("timestamp")
    moved = raw.groupBy("record_id").agg(
        F.max_by(F.when(~is_late, F.col("date")), F.when(~is_late, F.col("loaded_at"))).alias("date"),
        F.max(is_late).alias("late"),
        F.max(~is_late).alias("known"),
    )
    left = moved.where("late and known").select("date", F.lit(0).alias("n"))
    late = raw.where(is_late).select("date", F.lit(1).alias("n"))
    return late.union(left).groupBy("date").agg(F.sum("n").cast("bigint").alias("n_rows"))
