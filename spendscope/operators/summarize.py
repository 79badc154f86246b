"""Five measure sums and the KPIs at any grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.kpis import kpi_columns

# Output suffix of each measure column after summing.
MEASURE_OUTPUT = [
    ("impressions", "impressions", "bigint"),
    ("clicks", "clicks", "bigint"),
    ("conversions", "conversions", "bigint"),
    ("cost_usd", "cost", "decimal(38,2)"),
    ("revenue_usd", "revenue", "decimal(38,2)"),
]


def measure_sums(prefix: str = "total_", weight: str | None = None, as_double: bool = False) -> list[Column]:
    """Sums of the five measures, each optionally multiplied by a weight column.

    Sums skip nulls and a sum over only nulls is null. Counts stay bigint and
    money stays decimal, so totals do not depend on partitioning or order.
    """
    out = []
    for src, name, dtype in MEASURE_OUTPUT:
        value = F.col(src)
        if as_double:
            value = value.cast("double")
        if weight is not None:
            value = value * F.col(weight)
        total = F.sum(value)
        out.append(total.cast("double" if as_double else dtype).alias(prefix + name))
    return out


def total_names(prefix: str = "total_") -> list[str]:
    return [prefix + name for _, name, _ in MEASURE_OUTPUT]


def resum(prefix: str = "total_", source_prefix: str | None = None) -> list[Column]:
    """Re-aggregate already summed columns at a coarser grain."""
    source_prefix = prefix if source_prefix is None else source_prefix
    return [
        F.sum(source_prefix + name).cast(dtype).alias(prefix + name)
        for _, name, dtype in MEASURE_OUTPUT
    ]


def with_kpis(df: DataFrame, prefix: str = "total_", names: list[str] | None = None) -> DataFrame:
    """Append KPI columns computed from the summed columns of each row."""
    i, c, v, cost, rev = total_names(prefix)
    return df.select("*", *kpi_columns(i, c, v, cost, rev, names))


def summarize(
    rows: DataFrame,
    keys: list[str],
    prefix: str = "total_",
    weight: str | None = None,
    kpis: bool = True,
) -> DataFrame:
    """Group rows by ``keys`` and return the five sums and, by default, the KPIs."""
    out = rows.groupBy(*keys).agg(*measure_sums(prefix, weight))
    return with_kpis(out, prefix) if kpis else out
