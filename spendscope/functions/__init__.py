"""Column expressions: KPIs, labels and calendar helpers."""

from spendscope.functions.kpis import (
    KPI_NAMES,
    LOWER_IS_BETTER,
    arpc,
    cpc,
    cpm,
    ctr,
    kpi_columns,
    relative_change,
    roas,
    roi,
    round_half_up,
)
from spendscope.functions.labels import user_type
from spendscope.functions.calendar import lag_days, week_start, year_range

__all__ = [
    "KPI_NAMES",
    "LOWER_IS_BETTER",
    "arpc",
    "cpc",
    "cpm",
    "ctr",
    "kpi_columns",
    "relative_change",
    "roas",
    "roi",
    "round_half_up",
    "user_type",
    "lag_days",
    "week_start",
    "year_range",
]
