"""KPI expressions.

A KPI is always a ratio of sums, never a mean of per-row ratios: pass it
the summed columns of a group. Sums stay exact (integers and decimals) until
here; each side is cast to double and then divided. A zero or null divisor
gives null instead of an error, so one zero-cost group cannot abort a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ratio(num: ColumnLike, den: ColumnLike) -> Column:
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def roi(revenue: ColumnLike, cost: ColumnLike) -> Column:
    """Return on investment in percent: (revenue - cost) / cost * 100."""
    return _ratio(_col(revenue) - _col(cost), cost) * F.lit(100.0)


def roas(revenue: ColumnLike, cost: ColumnLike) -> Column:
    """Return on ad spend, a multiple: revenue / cost."""
    return _ratio(revenue, cost)


def ctr(clicks: ColumnLike, impressions: ColumnLike) -> Column:
    """Click-through rate in percent: clicks / impressions * 100."""
    return _ratio(clicks, impressions) * F.lit(100.0)


def cpc(cost: ColumnLike, clicks: ColumnLike) -> Column:
    """Cost per click: cost / clicks."""
    return _ratio(cost, clicks)


def cpm(cost: ColumnLike, impressions: ColumnLike) -> Column:
    """Cost per thousand impressions: cost / impressions * 1000."""
    return _ratio(cost, impressions) * F.lit(1000.0)


def arpc(revenue: ColumnLike, conversions: ColumnLike) -> Column:
    """Average revenue per conversion: revenue / conversions."""
    return _ratio(revenue, conversions)


def relative_change(value: ColumnLike, base: ColumnLike, absolute_base: bool = False) -> Column:
    """Percent change of value against base: (value - base) / base * 100.

    The default divides by the signed base, so going from -50 to +50 reads
    as -200. ``absolute_base=True`` divides by |base| so a sign flip from a
    loss to a profit reads as growth.
    """
    v, b = _col(value), _col(base)
    den = F.abs(b) if absolute_base else b
    return _ratio(v - b, den) * F.lit(100.0)


def round_half_up(c: ColumnLike, places: int = 2) -> Column:
    """Round half away from zero on the decimal value, then return a double.

    Going through decimal(38,10) makes 1.005 round to 1.01 as written,
    rather than depending on the binary value of the double.
    """
    return F.round(_col(c).cast("decimal(38,10)"), places).cast("double")


# The six KPIs of the reports, in display order.
KPI_NAMES = ["roi", "roas", "ctr", "cpc", "cpm", "arpc"]

# Cost KPIs, where a smaller value is the better one.
LOWER_IS_BETTER = {"cpc", "cpm"}


def kpi_columns(
    impressions: ColumnLike = "total_impressions",
    clicks: ColumnLike = "total_clicks",
    conversions: ColumnLike = "total_conversions",
    cost: ColumnLike = "total_cost",
    revenue: ColumnLike = "total_revenue",
    names: list[str] | None = None,
) -> list[Column]:
    """The KPI columns, aliased by name, computed from five summed columns."""
    exprs = {
        "roi": roi(revenue, cost),
        "roas": roas(revenue, cost),
        "ctr": ctr(clicks, impressions),
        "cpc": cpc(cost, clicks),
        "cpm": cpm(cost, impressions),
        "arpc": arpc(revenue, conversions),
    }
    return [exprs[n].alias(n) for n in (names or KPI_NAMES)]
