"""Year-over-year comparison of ROI per period, in one pass over the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.calendar import year_range
from spendscope.functions.kpis import relative_change, roi

PERIODS = {"month": F.month, "quarter": F.quarter}


def compare_years(
    rows: DataFrame,
    keys: list[str],
    period: str = "month",
    base_year: int = 2024,
    year: int = 2025,
    absolute_base: bool = False,
) -> DataFrame:
    """ROI of each (period, keys) group in two years and its relative change.

    Both years come from one scan with conditional sums, so no self-join is
    needed: a group appears only when both years have a non-null ROI, the
    same rows an inner join of the two yearly results would give. The
    change divides by the signed base ROI unless ``absolute_base`` is set.
    Output: keys, period, roi_base, roi_compare, change_pct.
    """
    in_base, in_year = year_range(base_year), year_range(year)
    scoped = rows.where(in_base | in_year).withColumn(period, PERIODS[period](F.col("date")))
    sums = scoped.groupBy(period, *keys).agg(
        F.sum(F.when(in_base, F.col("revenue_usd"))).alias("rev_b"),
        F.sum(F.when(in_base, F.col("cost_usd"))).alias("cost_b"),
        F.sum(F.when(in_year, F.col("revenue_usd"))).alias("rev_c"),
        F.sum(F.when(in_year, F.col("cost_usd"))).alias("cost_c"),
    )
    out = sums.select(
        *keys,
        F.col(period).cast("int").alias(period),
        roi("rev_b", "cost_b").alias("roi_base"),
        roi("rev_c", "cost_c").alias("roi_compare"),
    ).where(F.col("roi_base").isNotNull() & F.col("roi_compare").isNotNull())
    return out.withColumn("change_pct", relative_change("roi_compare", "roi_base", absolute_base))
