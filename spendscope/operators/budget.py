"""Budget reallocation: move spend from weak to strong campaigns.

A what-if plan, not an optimizer: each campaign whose ROI is below the
overall ROI gives up a fixed share of its spend, and the freed budget goes
to campaigns above it in proportion to their current spend. Revenue is
projected at each campaign's current ROAS, so the plan shows how much the
overall ROI would rise if returns held at the new spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.kpis import roas, roi
from spendscope.operators.summarize import measure_sums


def reallocation_plan(
    rows: DataFrame,
    keys=("platform_name", "campaign_name"),
    shift: float = 0.2,
    weight: str | None = None,
) -> DataFrame:
    """Per campaign: current spend and ROI, action, spend change and projected ROI.

    The per-campaign table is checkpointed once. Two scalar aggregates (the overall ROI, then the freed and receiving
    budgets) are read back first and applied as literals; the plan itself
    stays one row per campaign. ``overall_roi`` and ``overall_projected_roi``
    repeat on every row, so any row tells the expected gain of the plan.
    """
    per = (
        rows.groupBy(*keys)
        .agg(*measure_sums("total_", weight=weight))
        .select(
            *keys,
            F.col("total_cost").cast("double").alias("cost"),
            F.col("total_revenue").cast("double").alias("revenue"),
        )
        .withColumn("roi", roi("revenue", "cost"))
        .withColumn("roas", roas("revenue", "cost"))
        # A reliable checkpoint in the shared checkpoint folder: the plan reads
        # this small per-campaign table three times without recomputing the joins.
        .checkpoint(eager=True)
    )
    totals = per.agg(F.sum("cost").alias("c"), F.sum("revenue").alias("r")).first()
    cost_all, revenue_all = totals["c"], totals["r"]
    overall = (revenue_all - cost_all) / cost_all * 100 if cost_all else None
    if overall is None:
        action = F.lit("hold")
    else:
        action = (
            F.when(F.col("roi").isNull(), F.lit("hold"))
            .when(F.col("roi") < F.lit(overall), F.lit("reduce"))
            .when(F.col("roi") > F.lit(overall), F.lit("increase"))
            .otherwise(F.lit("hold"))
        )
    per = per.withColumn("action", action)
    pools = per.agg(
        F.sum(F.when(F.col("action") == "reduce", F.col("cost") * shift)).alias("freed"),
        F.sum(F.when(F.col("action") == "increase", F.col("cost"))).alias("receiving"),
    ).first()
    freed, receiving = pools["freed"] or 0.0, pools["receiving"] or 0.0
    if receiving <= 0:
        freed = 0.0
    change = (
        F.when(F.col("action") == "reduce", F.lit(-1.0) * F.col("cost") * F.lit(shift) if freed else F.lit(0.0))
        .when(F.col("action") == "increase", F.col("cost") * F.lit(freed / receiving) if receiving > 0 else F.lit(0.0))
        .otherwise(F.lit(0.0))
    )
    plan = per.withColumn("cost_change", change).withColumn("new_cost", F.col("cost") + F.col("cost_change"))
    plan = plan.withColumn(
        "projected_revenue", F.coalesce(F.col("new_cost") * F.col("roas"), F.col("revenue"))
    ).withColumn("projected_roi", roi("projected_revenue", "new_cost"))
    projected = plan.agg(F.sum("new_cost").alias("c"), F.sum("projected_revenue").alias("r")).first()
    overall_projected = (
        (projected["r"] - projected["c"]) / projected["c"] * 100 if projected["c"] else None
    )
    return plan.select(
        *keys,
        "cost",
        "revenue",
        "roi",
        "action",
        "cost_change",
        "new_cost",
        "projected_revenue",
        "projected_roi",
        F.lit(overall).cast("double").alias("overall_roi"),
        F.lit(overall_projected).cast("double").alias("overall_projected_roi"),
    )
