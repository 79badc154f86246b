"""Report-page data: slicing, scorecards, benchmark lifts and rankings.

All of them aggregate the fact rows once at the finest grain they need and
then re-aggregate that small result, so the wide fact is shuffled a single
time whatever the number of report levels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.functions.kpis import KPI_NAMES, LOWER_IS_BETTER, relative_change
from spendscope.operators.summarize import measure_sums, resum, with_kpis

LIFT_COLUMNS = ["dimension", "kpi", "member", "value", "benchmark", "lift_pct"]


def apply_slicers(rows: DataFrame, slicers: dict | None = None, date_range: tuple | None = None) -> DataFrame:
    """Keep rows whose columns hold allowed values.

    ``slicers`` maps a column to its allowed values; None among them lets a
    null pass. ``date_range`` is an inclusive (start, end) pair, either end
    may be None. A slicer on a column the rows lack raises ValueError: a
    filter is never silently ignored.
    """
    for column, allowed in (slicers or {}).items():
        if column not in rows.columns:
            raise ValueError(f"cannot slice on {column!r}: the rows have no such column")
        allowed = list(allowed)
        values = [v for v in allowed if v is not None]
        cond = F.col(column).isin(values) if values else F.lit(False)
        if len(values) < len(allowed):
            cond = cond | F.col(column).isNull()
        rows = rows.where(cond)
    if date_range is not None:
        if "date" not in rows.columns:
            raise ValueError("cannot slice on a date range: the rows have no date column")
        start, end = date_range
        if start is not None:
            rows = rows.where(F.col("date") >= F.lit(start))
        if end is not None:
            rows = rows.where(F.col("date") <= F.lit(end))
    return rows


def kpi_summary(rows: DataFrame, by: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Totals and the six KPIs, overall or per ``by`` columns."""
    out = rows.groupBy(*(by or [])).agg(*measure_sums("total_", weight=weight))
    return with_kpis(out)


def executive_scorecard(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Each platform plus one grand-total row, told apart by ``is_total``."""
    per_platform = rows.groupBy("platform_name").agg(*measure_sums("total_", weight=weight))
    rolled = per_platform.rollup("platform_name").agg(
        *resum("total_"), F.grouping("platform_name").alias("_g")
    )
    out = rolled.select(
        "platform_name", (F.col("_g") == 1).alias("is_total"), *[c for c in rolled.columns if c.startswith("total_")]
    )
    return with_kpis(out)


def _grouping_sets(pre: DataFrame, dims: list[str], with_total: bool) -> DataFrame:
    """One aggregate per single dimension (and optionally the grand total).

    Adds ``level`` (the dimension name, null for the total) and ``member``
    (its value as text, null kept as a member).
    """
    sets = [[d] for d in dims] + ([[]] if with_total else [])
    agg = pre.groupingSets(sets, *dims).agg(*resum("total_"), *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    level = reduce(
        lambda acc, d: acc.when(F.col(f"_g_{d}") == 0, F.lit(d)),
        dims[1:],
        F.when(F.col(f"_g_{dims[0]}") == 0, F.lit(dims[0])),
    )
    member = reduce(
        lambda acc, d: acc.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")),
        dims[1:],
        F.when(F.col(f"_g_{dims[0]}") == 0, F.col(dims[0]).cast("string")),
    )
    return agg.select(level.alias("level"), member.alias("member"), *[c for c in agg.columns if c.startswith("total_")])


def level_scorecard(rows: DataFrame, dims: list[str], weight: str | None = None) -> DataFrame:
    """Sums and KPIs by each dimension in turn, in one result keyed by (level, member)."""
    pre = rows.groupBy(*dims).agg(*measure_sums("total_", weight=weight))
    return with_kpis(_grouping_sets(pre, dims, with_total=False))


def benchmark_lift(rows: DataFrame, dims: list[str], weight: str | None = None, kpis: list[str] | None = None) -> DataFrame:
    """Each member of each dimension against the KPI over all rows.

    lift_pct = (value - benchmark) / benchmark * 100, null when the
    benchmark is 0 or null. The benchmark comes from the same rows as the
    members, so fan-out inflates both alike.
    """
    kpis = kpis or KPI_NAMES
    pre = rows.groupBy(*dims).agg(*measure_sums("total_", weight=weight))
    levels = with_kpis(_grouping_sets(pre, dims, with_total=True), names=kpis)
    long = levels.unpivot(["level", "member"], kpis, "kpi", "value")
    members = long.where(F.col("level").isNotNull())
    bench = long.where(F.col("level").isNull()).select("kpi", F.col("value").alias("benchmark"))
    out = members.join(F.broadcast(bench), "kpi", "left")
    return out.select(
        F.col("level").alias("dimension"),
        "kpi",
        "member",
        "value",
        "benchmark",
        relative_change("value", "benchmark").alias("lift_pct"),
    )


def _best_first_key() -> F.Column:
    # Cost KPIs improve downwards; the rest upwards. Negating is exact, so ties stay ties.
    return F.when(F.col("kpi").isin(*LOWER_IS_BETTER), F.col("value")).otherwise(-F.col("value"))


def top_performers(lift: DataFrame, n: int = 3) -> DataFrame:
    """The best ``n`` dense ranks of each (dimension, kpi), ties kept."""
    w = Window.partitionBy("dimension", "kpi").orderBy(_best_first_key().asc())
    ranked = lift.where(F.col("value").isNotNull()).withColumn("ranking", F.dense_rank().over(w))
    return ranked.where(F.col("ranking") <= n).select(*LIFT_COLUMNS, "ranking")


def underperformers(lift: DataFrame) -> DataFrame:
    """Members strictly worse than the benchmark, with their gap to the leader."""
    lower = F.col("kpi").isin(*LOWER_IS_BETTER)
    w = Window.partitionBy("dimension", "kpi")
    best = F.when(lower, F.min("value").over(w)).otherwise(F.max("value").over(w))
    worse = F.when(lower, F.col("value") > F.col("benchmark")).otherwise(F.col("value") < F.col("benchmark"))
    out = lift.withColumn("best", best).where(
        F.col("value").isNotNull() & F.col("benchmark").isNotNull() & worse
    )
    return out.select(*LIFT_COLUMNS, "best", relative_change("value", "best").alias("gap_to_best_pct"))
