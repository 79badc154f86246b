"""Every report page under every slicer, and the slices that lose money."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.kpis import roi
from spendscope.operators.summarize import measure_sums, resum, with_kpis

SLICERS = ["platform_name", "campaign_name", "region", "creative_type", "objective"]
CAMPAIGN_LEVELS = ["platform_name", "campaign_name", "objective", "targeting_type"]
CREATIVE_LEVELS = ["creative_type", "call_to_action", "resolution"]
MONEY = "decimal(38,2)"


def _named(columns: list[str], name: str, value: str) -> Column:
    """One struct for each column, with its name and value."""
    return F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in columns]))


def page_slices(campaign_rows: DataFrame, creative_rows: DataFrame) -> DataFrame:
    """Sums and KPIs of each page member under each single slicer value.

    The rows of either page are summed once, at the grain that its slicers and levels need;
    every pair of slicer and level comes from that small result.
    """
    pages = []
    for rows, levels in ((campaign_rows, CAMPAIGN_LEVELS), (creative_rows, CREATIVE_LEVELS)):
        fine = rows.groupBy(*dict.fromkeys([*SLICERS, *levels])).agg(*measure_sums("total_", weight="weight"))
        sliced = fine.select("*", _named(SLICERS, "slicer", "slicer_value").alias("s"))
        sliced = sliced.select("*", _named(levels, "level", "member").alias("l"))
        pages.append(sliced.groupBy("s.slicer", "s.slicer_value", "l.level", "l.member").agg(*resum("total_")))
    return with_kpis(pages[0].unionByName(pages[1]))


def losing_slices(rows: DataFrame) -> DataFrame:
    """The widest combinations of slicer values whose revenue is below their cost.

    A slice fixes some slicers to values and holds all rows with them. A losing slice is left out
    if one that fixes fewer of the same values loses too.
    """
    fine = rows.groupBy(*SLICERS).agg(
        *[F.coalesce(F.sum(F.col(f"{c}_usd") * F.col("weight")), F.lit(0)).cast(MONEY).alias(c) for c in ("cost", "revenue")]
    )
    names = [",".join(some) for size in range(len(SLICERS) + 1) for some in combinations(SLICERS, size)]

    def holding(slicers: str) -> list[Column]:
        """The values of the slicers that a comma-joined list names, null for all others."""
        named = F.split(slicers, ",")
        return [F.when(F.array_contains(named, c), F.col(c)).alias(c) for c in SLICERS]

    slices = fine.select("*", F.explode(F.array(*map(F.lit, names))).alias("slicers"))
    slices = slices.select("slicers", "cost", "revenue", *holding("slicers")).groupBy("slicers", *SLICERS)
    losing = slices.agg(F.sum("cost").cast(MONEY).alias("total_cost"), F.sum("revenue").cast(MONEY).alias("total_revenue"))
    losing = losing.where("total_revenue < total_cost")

    def fewer(slicers: str) -> list[str]:
        fixed = slicers.split(",") if slicers else []
        return [",".join(some) for size in range(len(fixed)) for some in combinations(fixed, size)]

    wider = F.create_map(*[x for n in names for x in (F.lit(n), F.array(*map(F.lit, fewer(n))).cast("array<string>"))])
    around = losing.select(F.col("slicers").alias("own"), *SLICERS, F.explode(wider[F.col("slicers")]).alias("slicers"))
    own = [F.col(c).alias(f"own_{c}") for c in SLICERS]
    around = around.select("own", *own, "slicers", *holding("slicers"))

    wide = losing.select("slicers", *SLICERS).toDF("own", *[f"own_{c}" for c in SLICERS])
    covered = around.alias("a").join(wide.alias("w"), same_slice("a.slicers", "w.own", "a.", "w.own_"), "left_semi")
    out = losing.alias("l").join(covered.alias("c"), same_slice("l.slicers", "c.own", "l.", "c.own_"), "left_anti")
    return out.select("slicers", *SLICERS, "total_cost", "total_revenue", roi("total_revenue", "total_cost").alias("roi"))


def same_slice(one: str, other: str, left: str, right: str) -> Column:
    match = F.col(one) == F.col(other)
    for c in SLICERS:
        match = match & F.col(left + c).eqNullSafe(F.col(right + c))
    return match
