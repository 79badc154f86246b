"""The named reports over the source tables.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
All start from the current metric records (latest version per record_id);
reports over "H" join the ad hierarchy (ad, group, campaign, channel) with
inner joins, and reports over the platform-campaign or creative fact also
repeat each ad per distinct audience (and asset), as the published star
schema does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.calendar import year_range
from spendscope.functions.kpis import ctr, kpi_columns, roi, round_half_up
from spendscope.operators import facts as fx
from spendscope.operators.cleaning import compact_ad_day, current_metrics
from spendscope.operators.compare import compare_years
from spendscope.operators.joins import Joiner
from spendscope.operators.ranking import best_in_group
from spendscope.operators.scorecards import (
    apply_slicers,
    benchmark_lift as lift_of,
    executive_scorecard as executive_of,
    kpi_summary as summary_of,
    level_scorecard,
    top_performers as top_of,
    underperformers as under_of,
)
from spendscope.operators.summarize import measure_sums, with_kpis
from spendscope.operators import approx, trends
from spendscope.sources.tables import AdTables
from spendscope.plans.mart import best_campaign_from_fact
from spendscope.plans.storage import store_dataset
from spendscope.plans.sql_parts import BASE, FANOUT, KPIS, PSUMS, SEGMENTS, SUMS, ratio_sql, roi_sql

BASE_YEAR, COMPARE_YEAR = 2024, 2025


class Dataset:
    """The tables of one folder, their joiner and the current metric records."""

    def __init__(self, spark: SparkSession, tables_dir: str, broadcast_rows: int | None = None):
        self.tables = AdTables(spark, tables_dir)
        self.joiner = Joiner(self.tables) if broadcast_rows is None else Joiner(self.tables, broadcast_rows)
        self.current = current_metrics(self.tables.metrics)

    def hierarchy_rows(self, pre_aggregate: bool = True) -> DataFrame:
        return self.joiner.with_hierarchy(self.current, pre_aggregate)

    def segment_rows(self, even: bool = False) -> DataFrame:
        return self.joiner.with_segments(self.current, even=even)

    def creative_rows(self) -> DataFrame:
        return self.joiner.with_creatives(self.current)


# -- best in group -----------------------------------------------------------


def _best_by_roi(rows: DataFrame, group: str, candidate: str, weight: str | None = None, rank_by: str = "roi") -> DataFrame:
    sums = rows.groupBy(group, candidate).agg(*measure_sums("total_", weight=weight))
    sums = sums.withColumn("roi", roi("total_revenue", "total_cost"))
    key = "roi" if rank_by == "roi" else "total_revenue"
    best = best_in_group(sums, [group], key)
    return best.select(group, candidate, round_half_up("roi").alias("roi")).orderBy(F.col("roi").desc_nulls_last())


def best_platform_by_channel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-ROI platform in each channel type; platforms sharing a name merge."""
    return _best_by_roi(Dataset(spark, tables_dir).hierarchy_rows(), "channel_type", "platform_name")


def best_campaign_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-ROI campaign (by name) on each platform, read from the stored platform-campaign fact."""
    best = best_campaign_from_fact(fct_platform_campaign(spark, tables_dir))
    return best.orderBy(F.col("roi").desc_nulls_last())


def best_campaign_by_platform_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As best_campaign_by_platform, with each ad split evenly over its audiences.

    The evenly weighted measures are summed straight at the (platform,
    campaign) grain rather than through the daily even-split fact.
    """
    rows = Dataset(spark, tables_dir).segment_rows(even=True)
    sums = rows.groupBy("platform_name", "campaign_name").agg(
        F.sum(F.col("cost_usd").cast("double") * F.col("weight")).alias("cost"),
        F.sum(F.col("revenue_usd").cast("double") * F.col("weight")).alias("revenue"),
    )
    best = best_in_group(sums.withColumn("roi", roi("revenue", "cost")), ["platform_name"], "roi")
    return best.select("platform_name", "campaign_name", round_half_up("roi").alias("roi")).orderBy(
        F.col("roi").desc_nulls_last()
    )


def _best_by_ctr(rows: DataFrame, group: str, candidate: str) -> DataFrame:
    sums = rows.groupBy(group, candidate).agg(*measure_sums("total_"))
    sums = sums.select("*", *kpi_columns(names=["roi", "roas", "ctr"]))
    return best_in_group(sums, [group], "ctr")


def best_copy_by_creative_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-CTR copy variant for each creative type, unrounded, ties kept."""
    return _best_by_ctr(Dataset(spark, tables_dir).hierarchy_rows(), "creative_type", "copy_variant")


def best_cta_by_creative_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-CTR call to action for each creative type, unrounded, ties kept."""
    return _best_by_ctr(Dataset(spark, tables_dir).hierarchy_rows(), "creative_type", "call_to_action")


def best_channel_type_by_objective(spark: SparkSession, tables_dir: str, rank_by: str = "revenue") -> DataFrame:
    """Leading channel type per objective.

    The published report ranks by revenue (its ROI expression is misplaced
    so it reduces to revenue) and shows that row's ROI; that is the
    default. ``rank_by="roi"`` ranks by ROI, as the report's title says.
    """
    return _best_by_roi(Dataset(spark, tables_dir).hierarchy_rows(), "objective", "channel_type", rank_by=rank_by)


def best_channel_type_by_objective_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading channel type per objective, ranked by ROI."""
    return best_channel_type_by_objective(spark, tables_dir, rank_by="roi")


# -- year over year ------------------------------------------------------------


def _yoy(spark, tables_dir, period, base_year, year, absolute_base=False) -> DataFrame:
    rows = Dataset(spark, tables_dir).hierarchy_rows()
    return compare_years(rows, ["channel_id", "platform_name"], period, base_year, year, absolute_base)


def roi_decline_by_month(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """Channel-months whose ROI fell; mildest decline first."""
    out = _yoy(spark, tables_dir, "month", base_year, year).where(F.col("change_pct") < 0)
    return out.select("platform_name", "month", F.col("change_pct").alias("roi_percentage_decrease")).orderBy(
        F.col("roi_percentage_decrease").desc()
    )


def roi_growth_by_month(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """Channel-months whose ROI rose; largest growth first."""
    out = _yoy(spark, tables_dir, "month", base_year, year).where(F.col("change_pct") > 0)
    return out.select("platform_name", "month", F.col("change_pct").alias("roi_percentage_increase")).orderBy(
        F.col("roi_percentage_increase").desc()
    )


def roi_growth_by_quarter(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """Channel-quarters whose ROI rose; largest growth first. Partial quarters compare as they are."""
    out = _yoy(spark, tables_dir, "quarter", base_year, year).where(F.col("change_pct") > 0)
    return out.select("platform_name", "quarter", F.col("change_pct").alias("roi_percentage_increase")).orderBy(
        F.col("roi_percentage_increase").desc()
    )


def roi_decline_by_quarter(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """Channel-quarters whose ROI fell; worst decline first."""
    out = _yoy(spark, tables_dir, "quarter", base_year, year).where(F.col("change_pct") < 0)
    return out.select("platform_name", "quarter", F.col("change_pct").alias("roi_percentage_decrease")).orderBy(
        F.col("roi_percentage_decrease").asc()
    )


def roi_change_by_month_abs_base(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """Year-over-year ROI change per channel and month against |base ROI|; all signs kept."""
    out = _yoy(spark, tables_dir, "month", base_year, year, absolute_base=True)
    return out.select("channel_id", "platform_name", "month", "roi_base", "roi_compare", "change_pct")


def _same_day(year: int, last: dt.date) -> dt.date:
    if last.month == 2 and last.day == 29:
        return dt.date(year, 2, 28)
    return dt.date(year, last.month, last.day)


def roi_change_year_to_date_aligned(spark: SparkSession, tables_dir: str, base_year: int = BASE_YEAR, year: int = COMPARE_YEAR) -> DataFrame:
    """Year-to-date ROI per channel over the same calendar span of both years.

    The last metric day L of the comparison year is read first; both years
    are then cut at L's month and day, so a partial year is not compared
    with a whole one.
    """
    ds = Dataset(spark, tables_dir)
    rows = ds.hierarchy_rows()
    schema = "channel_id bigint, platform_name string, roi_base double, roi_compare double, change_pct double"
    last = rows.where(year_range(year)).agg(F.max("date").alias("l")).first()["l"]
    if last is None:
        return spark.createDataFrame([], schema)
    base_end = _same_day(base_year, last)
    in_base = (F.col("date") >= F.lit(dt.date(base_year, 1, 1))) & (F.col("date") <= F.lit(base_end))
    in_year = (F.col("date") >= F.lit(dt.date(year, 1, 1))) & (F.col("date") <= F.lit(last))
    sums = rows.where(in_base | in_year).groupBy("channel_id", "platform_name").agg(
        F.sum(F.when(in_base, F.col("revenue_usd"))).alias("rb"),
        F.sum(F.when(in_base, F.col("cost_usd"))).alias("cb"),
        F.sum(F.when(in_year, F.col("revenue_usd"))).alias("rc"),
        F.sum(F.when(in_year, F.col("cost_usd"))).alias("cc"),
    )
    out = sums.select(
        "channel_id", "platform_name", roi("rb", "cb").alias("roi_base"), roi("rc", "cc").alias("roi_compare")
    ).where(F.col("roi_base").isNotNull() & F.col("roi_compare").isNotNull())
    from spendscope.functions.kpis import relative_change

    return out.withColumn("change_pct", relative_change("roi_compare", "roi_base"))


# -- facts --------------------------------------------------------------------


def fct_platform_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(spark, tables_dir)
    return store_dataset(fx.platform_campaign_fact(ds.joiner, ds.current), "fct_platform_campaign", by_month=True)


def fct_platform_campaign_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(spark, tables_dir)
    return fx.platform_campaign_fact(ds.joiner, ds.current, even=True)


def fct_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(spark, tables_dir)
    return store_dataset(fx.platform_fact(ds.joiner, ds.current), "fct_platform", by_month=True)


def fct_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(spark, tables_dir)
    return store_dataset(fx.overall_fact(ds.joiner, ds.current), "fct_overall", by_month=True)


def fact_creative(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(spark, tables_dir)
    return store_dataset(fx.creative_fact(ds.joiner, ds.current), "fact_creative", by_month=True)


def fact_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    ds = Dataset(spark, tables_dir)
    return store_dataset(fx.conversion_funnel(ds.joiner, ds.current), "fact_conversion_funnel", by_month=True)


def funnel_rates_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through and click-to-conversion rates per campaign from the long funnel."""
    funnel = fact_conversion_funnel(spark, tables_dir)

    def stage(name: str):
        return F.sum(F.when(F.col("conversion_funnel") == name, F.col("values"))).cast("bigint")

    per = funnel.groupBy("campaign_id").agg(
        stage("funnel_impressions").alias("impressions"),
        stage("funnel_clicks").alias("clicks"),
        stage("funnel_conversions").alias("conversions"),
    )
    return per.select(
        "*",
        ctr("clicks", "impressions").alias("click_rate"),
        ctr("conversions", "clicks").alias("conversion_rate"),
    )


# -- KPIs and summaries -------------------------------------------------------


def _campaign_kpi(spark, tables_dir, name: str) -> DataFrame:
    rows = Dataset(spark, tables_dir).hierarchy_rows()
    sums = rows.groupBy("campaign_id").agg(*measure_sums("total_"))
    return with_kpis(sums, names=[name]).select("campaign_id", name)


def kpi_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _campaign_kpi(spark, tables_dir, "roi")


def kpi_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _campaign_kpi(spark, tables_dir, "roas")


def kpi_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _campaign_kpi(spark, tables_dir, "ctr")


def kpi_cpc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _campaign_kpi(spark, tables_dir, "cpc")


def kpi_cpm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _campaign_kpi(spark, tables_dir, "cpm")


def kpi_arpc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _campaign_kpi(spark, tables_dir, "arpc")


def kpi_relative_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue change per channel, against the previous calendar month."""
    return trends.monthly_revenue_change(Dataset(spark, tables_dir).hierarchy_rows())


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals and KPIs over all attributed metrics, each row once."""
    return summary_of(Dataset(spark, tables_dir).hierarchy_rows())


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums and KPIs per user type and region over metrics with an audience."""
    ds = Dataset(spark, tables_dir)
    rows = ds.joiner.with_overall_segments(ds.current)
    return summary_of(rows, ["user_type", "region"], weight="weight")


def _page_rows(rows: DataFrame, columns: list[str], slicers: dict | None, date_range: tuple | None) -> DataFrame:
    """A page's fact rows under its filters; ValueError for a column that the fact lacks."""
    for column in slicers or {}:
        if column not in columns:
            raise ValueError(f"cannot slice on {column!r}: this page's fact has only {', '.join(columns)}")
    return apply_slicers(rows, slicers, date_range)


def _campaign_page(spark, tables_dir, slicers, date_range) -> DataFrame:
    return _page_rows(Dataset(spark, tables_dir).segment_rows(), fx.PLATFORM_CAMPAIGN_KEYS, slicers, date_range)


def _creative_page(spark, tables_dir, slicers, date_range) -> DataFrame:
    return _page_rows(Dataset(spark, tables_dir).creative_rows(), fx.CREATIVE_KEYS, slicers, date_range)


def sliced_kpis(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    """KPIs per platform under slicer filters on the platform-campaign fact rows.

    Only the fact's own columns can be sliced; any other raises ValueError. The
    other report pages below take the same two filters.
    """
    return summary_of(_campaign_page(spark, tables_dir, slicers, date_range), ["platform_name"], weight="weight")


def executive_scorecard(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    return executive_of(_campaign_page(spark, tables_dir, slicers, date_range), weight="weight")


def campaign_scorecard(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    rows = _campaign_page(spark, tables_dir, slicers, date_range)
    return level_scorecard(rows, ["campaign_name", "objective", "targeting_type"], weight="weight")


def creative_scorecard(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    rows = _creative_page(spark, tables_dir, slicers, date_range)
    return level_scorecard(rows, CREATIVE_DIMENSIONS, weight="weight")


CAMPAIGN_DIMENSIONS = ["platform_name", "campaign_name", "objective", "targeting_type"]
CREATIVE_DIMENSIONS = ["creative_type", "call_to_action", "resolution"]


def benchmark_lift(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    """Each member against the KPI over all rows that pass the filters."""
    return lift_of(_campaign_page(spark, tables_dir, slicers, date_range), CAMPAIGN_DIMENSIONS, weight="weight")


def creative_benchmark_lift(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    return lift_of(_creative_page(spark, tables_dir, slicers, date_range), CREATIVE_DIMENSIONS, weight="weight")


def top_performers(
    spark: SparkSession, tables_dir: str, n: int = 3, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    return top_of(benchmark_lift(spark, tables_dir, slicers, date_range), n)


def underperformers(
    spark: SparkSession, tables_dir: str, slicers: dict | None = None, date_range: tuple | None = None
) -> DataFrame:
    return under_of(benchmark_lift(spark, tables_dir, slicers, date_range))


# -- periodic and cumulative views ---------------------------------------------


def weekly_platform_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.platform_period_kpis(Dataset(spark, tables_dir).hierarchy_rows(), "week")


def monthly_platform_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.platform_period_kpis(Dataset(spark, tables_dir).hierarchy_rows(), "month")


def quarterly_platform_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.platform_period_kpis(Dataset(spark, tables_dir).hierarchy_rows(), "quarter")


def rolling_7day_roi_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_roi(Dataset(spark, tables_dir).hierarchy_rows(), 7)


def campaign_spend_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.spend_pacing(Dataset(spark, tables_dir).hierarchy_rows())


def platform_share_of_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.share_of_spend(Dataset(spark, tables_dir).hierarchy_rows())


def campaign_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_pareto(Dataset(spark, tables_dir).hierarchy_rows())


def ad_flight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad's delivery flight, ads unknown to the ad table included."""
    return trends.flight_summary(compact_ad_day(Dataset(spark, tables_dir).current))


def creative_fatigue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast creatives wear out: CTR and CPC by creative type and week of each ad's flight.

    Over attributed current metrics; ``ctr_change_pct`` is each week's CTR
    against week 1 of the same creative type, in percent.
    """
    return trends.flight_week_kpis(Dataset(spark, tables_dir).hierarchy_rows(), "creative_type")


# -- approximate statistics ----------------------------------------------------


def approx_distinct_ads_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_ads_by_month(Dataset(spark, tables_dir).hierarchy_rows())


def approx_cpc_quantiles_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Dataset(spark, tables_dir).hierarchy_rows()
    ad_days = rows.groupBy("channel_id", "ad_id", "date").agg(
        F.sum("cost_usd").alias("cost_usd"), F.sum("clicks").alias("clicks")
    )
    return approx.cpc_quartiles(ad_days)


def approx_load_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay quantiles over every delivered row, copies and restatements included."""
    ds = Dataset(spark, tables_dir)
    rows = ds.joiner.with_hierarchy(ds.tables.metrics, pre_aggregate=False)
    return approx.load_lag_quantiles(rows)


def budget_reallocation_plan(spark: SparkSession, tables_dir: str, shift: float = 0.2) -> DataFrame:
    """Move ``shift`` of the spend of below-benchmark campaigns to the ones above it.

    Every metric row counts once, whatever audiences its ad has, so the plan
    deals out the money that was spent.
    """
    from spendscope.operators.budget import reallocation_plan

    return reallocation_plan(Dataset(spark, tables_dir).hierarchy_rows(), shift=shift)


# -- SQL stating what each query returns ----------------------------------------
# DuckDB SQL over the source tables registered as views under their names,
# written independently of the Spark code above; the tests compare each query
# with the statement named after it.

def _round2_sql(x: str) -> str:
    return f"ROUND(({x})::DECIMAL(38,10), 2)::DOUBLE"


def _best_roi_sql(source: str, group: str, cand: str, rank_key: str = "roi") -> str:
    return f"""{source},
g AS (SELECT {group}, {cand}, {roi_sql('SUM(revenue_usd)', 'SUM(cost_usd)')} AS roi,
             SUM(revenue_usd) AS revenue FROM {"hs" if source is FANOUT else "h"} GROUP BY {group}, {cand}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY {group} ORDER BY {rank_key} DESC NULLS LAST) AS rk FROM g)
SELECT {group}, {cand}, {_round2_sql('roi')} AS roi FROM r WHERE rk = 1"""


BEST_PLATFORM_BY_CHANNEL_TYPE_SQL = _best_roi_sql(BASE, "channel_type", "platform_name")


BEST_CAMPAIGN_BY_PLATFORM_SQL = _best_roi_sql(FANOUT, "platform_name", "campaign_name")


BEST_CHANNEL_TYPE_BY_OBJECTIVE_SQL = _best_roi_sql(BASE, "objective", "channel_type", "revenue")


BEST_CHANNEL_TYPE_BY_OBJECTIVE_ROI_SQL = _best_roi_sql(BASE, "objective", "channel_type", "roi")


def _best_ctr_sql(cand: str) -> str:
    return f"""{BASE},
g AS (SELECT creative_type, {cand}, {SUMS} FROM h GROUP BY creative_type, {cand}),
k AS (SELECT *, {roi_sql('total_revenue', 'total_cost')} AS roi, {ratio_sql('total_revenue', 'total_cost')} AS roas,
             {ratio_sql('total_clicks', 'total_impressions', ' * 100')} AS ctr FROM g),
r AS (SELECT *, dense_rank() OVER (PARTITION BY creative_type ORDER BY ctr DESC NULLS LAST)::INTEGER AS ranking FROM k)
SELECT * FROM r WHERE ranking = 1"""


BEST_COPY_BY_CREATIVE_TYPE_SQL = _best_ctr_sql("copy_variant")


BEST_CTA_BY_CREATIVE_TYPE_SQL = _best_ctr_sql("call_to_action")


EVEN_FACT_BODY = """
n_aud AS (SELECT ad_id, COUNT(*) AS n FROM seg GROUP BY ad_id),
he AS (SELECT hs.*, n_aud.n FROM hs JOIN n_aud ON n_aud.ad_id = hs.ad_id)"""


FCT_PLATFORM_CAMPAIGN_EVEN_SQL = f"""{FANOUT},{EVEN_FACT_BODY}
SELECT date, channel_id, campaign_id, campaign_name, objective, platform_name, user_type, region, targeting_type,
       SUM(impressions::DOUBLE / n) AS platform_impressions, SUM(clicks::DOUBLE / n) AS platform_clicks,
       SUM(conversions::DOUBLE / n) AS platform_conversions, SUM(cost_usd::DOUBLE / n) AS platform_cost,
       SUM(revenue_usd::DOUBLE / n) AS platform_revenue
FROM he GROUP BY ALL"""


BEST_CAMPAIGN_BY_PLATFORM_EVEN_SQL = f"""{FANOUT},{EVEN_FACT_BODY},
g AS (SELECT platform_name, campaign_name,
             (SUM(revenue_usd::DOUBLE / n) - SUM(cost_usd::DOUBLE / n)) / NULLIF(SUM(cost_usd::DOUBLE / n), 0) * 100 AS roi
      FROM he GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY platform_name ORDER BY roi DESC NULLS LAST) AS rk FROM g)
SELECT platform_name, campaign_name, {_round2_sql('roi')} AS roi FROM r WHERE rk = 1"""


def _yoy_sql(period: str, sign: str, out: str) -> str:
    return f"""{BASE},
y AS (SELECT channel_id, platform_name, {period}(date) AS p, year(date) AS yr,
             SUM(revenue_usd) AS rev, SUM(cost_usd) AS cost
      FROM h WHERE year(date) IN (2024, 2025) GROUP BY ALL),
b AS (SELECT *, {roi_sql('rev', 'cost')} AS roi FROM y WHERE yr = 2024),
c AS (SELECT *, {roi_sql('rev', 'cost')} AS roi FROM y WHERE yr = 2025),
j AS (SELECT b.platform_name, b.p, (c.roi - b.roi) / NULLIF(b.roi, 0) * 100 AS chg
      FROM b JOIN c ON c.channel_id = b.channel_id AND c.p = b.p
      WHERE b.roi IS NOT NULL AND c.roi IS NOT NULL)
SELECT platform_name, p::INTEGER AS {period}, chg AS {out} FROM j WHERE chg {sign} 0"""


ROI_DECLINE_BY_MONTH_SQL = _yoy_sql("month", "<", "roi_percentage_decrease")


ROI_GROWTH_BY_MONTH_SQL = _yoy_sql("month", ">", "roi_percentage_increase")


ROI_GROWTH_BY_QUARTER_SQL = _yoy_sql("quarter", ">", "roi_percentage_increase")


ROI_DECLINE_BY_QUARTER_SQL = _yoy_sql("quarter", "<", "roi_percentage_decrease")


ROI_CHANGE_BY_MONTH_ABS_BASE_SQL = f"""{BASE},
y AS (SELECT channel_id, platform_name, month(date) AS p, year(date) AS yr,
             SUM(revenue_usd) AS rev, SUM(cost_usd) AS cost
      FROM h WHERE year(date) IN (2024, 2025) GROUP BY ALL),
b AS (SELECT *, {roi_sql('rev', 'cost')} AS roi FROM y WHERE yr = 2024),
c AS (SELECT *, {roi_sql('rev', 'cost')} AS roi FROM y WHERE yr = 2025)
SELECT b.channel_id, b.platform_name, b.p::INTEGER AS month, b.roi AS roi_base, c.roi AS roi_compare,
       (c.roi - b.roi) / NULLIF(abs(b.roi), 0) * 100 AS change_pct
FROM b JOIN c ON c.channel_id = b.channel_id AND c.p = b.p
WHERE b.roi IS NOT NULL AND c.roi IS NOT NULL"""


ROI_CHANGE_YEAR_TO_DATE_ALIGNED_SQL = f"""{BASE},
l AS (SELECT max(date) AS last FROM h WHERE year(date) = 2025),
lb AS (SELECT CASE WHEN month(last) = 2 AND day(last) = 29 THEN make_date(2024, 2, 28)
                   ELSE make_date(2024, month(last), day(last)) END AS base_end, last FROM l),
b AS (SELECT channel_id, platform_name, {roi_sql('SUM(revenue_usd)', 'SUM(cost_usd)')} AS roi
      FROM h, lb WHERE date BETWEEN DATE '2024-01-01' AND base_end GROUP BY ALL),
c AS (SELECT channel_id, platform_name, {roi_sql('SUM(revenue_usd)', 'SUM(cost_usd)')} AS roi
      FROM h, lb WHERE date BETWEEN DATE '2025-01-01' AND last GROUP BY ALL)
SELECT b.channel_id, b.platform_name, b.roi AS roi_base, c.roi AS roi_compare,
       (c.roi - b.roi) / NULLIF(b.roi, 0) * 100 AS change_pct
FROM b JOIN c ON c.channel_id = b.channel_id
WHERE b.roi IS NOT NULL AND c.roi IS NOT NULL"""


FCT_PLATFORM_CAMPAIGN_SQL = f"""{FANOUT}
SELECT date, channel_id, campaign_id, campaign_name, objective, platform_name, user_type, region, targeting_type,
       {PSUMS.format(p='platform')}
FROM hs GROUP BY ALL"""


FCT_PLATFORM_SQL = f"""{FANOUT}
SELECT date, channel_id, platform_name,
       CASE WHEN user_type = 'Free Users' THEN 'Free User' ELSE 'Paid User' END AS user_type, region,
       {PSUMS.format(p='platform')}
FROM hs GROUP BY ALL"""


FCT_OVERALL_SQL = f"""{BASE},{SEGMENTS}
SELECT cur.date, seg.user_type, seg.region, {PSUMS.format(p='overall')}
FROM cur JOIN seg ON seg.ad_id = cur.ad_id GROUP BY ALL"""


FACT_CREATIVE_SQL = f"""{FANOUT}
SELECT date, channel_id, platform_name, campaign_id, campaign_name, region, objective, creative_type,
       call_to_action, resolution, {SUMS}
FROM hsa GROUP BY ALL"""


_FUNNEL_KEYS_SQL = "date, channel_id, campaign_id, campaign_name, objective, platform_name, region, targeting_type"


FACT_CONVERSION_FUNNEL_SQL = f"""{FANOUT}
SELECT {_FUNNEL_KEYS_SQL}, 'funnel_impressions' AS conversion_funnel, SUM(impressions)::BIGINT AS "values" FROM hs GROUP BY ALL
UNION ALL
SELECT {_FUNNEL_KEYS_SQL}, 'funnel_clicks', SUM(clicks)::BIGINT FROM hs GROUP BY ALL
UNION ALL
SELECT {_FUNNEL_KEYS_SQL}, 'funnel_conversions', SUM(conversions)::BIGINT FROM hs GROUP BY ALL"""


FUNNEL_RATES_BY_CAMPAIGN_SQL = f"""{FANOUT},
f AS (SELECT campaign_id, SUM(impressions)::BIGINT AS impressions, SUM(clicks)::BIGINT AS clicks,
             SUM(conversions)::BIGINT AS conversions FROM hs GROUP BY campaign_id)
SELECT *, {ratio_sql('clicks', 'impressions', ' * 100')} AS click_rate,
       {ratio_sql('conversions', 'clicks', ' * 100')} AS conversion_rate FROM f"""


def _campaign_kpi_sql(name: str) -> str:
    return f"""{BASE},
g AS (SELECT campaign_id, {SUMS} FROM h GROUP BY campaign_id),
k AS (SELECT campaign_id, {KPIS} FROM g)
SELECT campaign_id, {name} FROM k"""


KPI_ROI_SQL = _campaign_kpi_sql("roi")


KPI_ROAS_SQL = _campaign_kpi_sql("roas")


KPI_CTR_SQL = _campaign_kpi_sql("ctr")


KPI_CPC_SQL = _campaign_kpi_sql("cpc")


KPI_CPM_SQL = _campaign_kpi_sql("cpm")


KPI_ARPC_SQL = _campaign_kpi_sql("arpc")


KPI_RELATIVE_CHANGE_SQL = f"""{BASE},
mth AS (SELECT channel_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
               SUM(revenue_usd)::DECIMAL(38,2) AS revenue FROM h GROUP BY ALL)
SELECT a.channel_id, a.year, a.month, a.revenue, p.revenue AS prev_revenue,
       (a.revenue - p.revenue)::DOUBLE / NULLIF(p.revenue::DOUBLE, 0) * 100 AS change_pct
FROM mth a LEFT JOIN mth p ON p.channel_id = a.channel_id
  AND p.year * 12 + p.month = a.year * 12 + a.month - 1"""


KPI_SUMMARY_SQL = f"""{BASE},
g AS (SELECT {SUMS} FROM h)
SELECT *, {KPIS} FROM g"""


SEGMENT_KPIS_SQL = f"""{BASE},{SEGMENTS},
g AS (SELECT seg.user_type, seg.region, {SUMS} FROM cur JOIN seg ON seg.ad_id = cur.ad_id GROUP BY ALL)
SELECT *, {KPIS} FROM g"""


SLICED_KPIS_SQL = f"""{FANOUT},
g AS (SELECT platform_name, {SUMS} FROM hs GROUP BY platform_name)
SELECT *, {KPIS} FROM g"""


EXECUTIVE_SCORECARD_SQL = f"""{FANOUT},
g AS (SELECT platform_name, false AS is_total, {SUMS} FROM hs GROUP BY platform_name
      UNION ALL
      SELECT NULL, true, {SUMS} FROM hs)
SELECT *, {KPIS} FROM g"""


def _levels_sql(rows: str, dims: list[str]) -> str:
    parts = [
        f"SELECT '{d}' AS level, {d}::VARCHAR AS member, {SUMS} FROM {rows} GROUP BY {d}" for d in dims
    ]
    return "\nUNION ALL\n".join(parts)


CAMPAIGN_SCORECARD_SQL = f"""{FANOUT},
g AS ({_levels_sql('hs', ['campaign_name', 'objective', 'targeting_type'])})
SELECT *, {KPIS} FROM g"""


CREATIVE_SCORECARD_SQL = f"""{FANOUT},
g AS ({_levels_sql('hsa', ['creative_type', 'call_to_action', 'resolution'])})
SELECT *, {KPIS} FROM g"""


KPI_LIST = ["roi", "roas", "ctr", "cpc", "cpm", "arpc"]


def _lift_sql(rows: str, dims: list[str]) -> str:
    long_parts = "\nUNION ALL\n".join(f"SELECT level, member, '{k}' AS kpi, {k} AS value FROM k" for k in KPI_LIST)
    bench_parts = "\nUNION ALL\n".join(f"SELECT '{k}' AS kpi, {k} AS benchmark FROM tk" for k in KPI_LIST)
    return f"""{FANOUT},
g AS ({_levels_sql(rows, dims)}),
k AS (SELECT *, {KPIS} FROM g),
t AS (SELECT {SUMS} FROM {rows}),
tk AS (SELECT {KPIS} FROM t),
lng AS ({long_parts}),
bench AS ({bench_parts}),
lift AS (SELECT lng.level AS dimension, lng.kpi, lng.member, lng.value, bench.benchmark,
                (lng.value - bench.benchmark) / NULLIF(bench.benchmark, 0) * 100 AS lift_pct
         FROM lng JOIN bench ON bench.kpi = lng.kpi)"""


BENCHMARK_LIFT_SQL = _lift_sql("hs", ["platform_name", "campaign_name", "objective", "targeting_type"]) + "\nSELECT * FROM lift"


CREATIVE_BENCHMARK_LIFT_SQL = _lift_sql("hsa", ["creative_type", "call_to_action", "resolution"]) + "\nSELECT * FROM lift"


TOP_PERFORMERS_SQL = (
    _lift_sql("hs", ["platform_name", "campaign_name", "objective", "targeting_type"])
    + """,
r AS (SELECT *, dense_rank() OVER (PARTITION BY dimension, kpi
              ORDER BY CASE WHEN kpi IN ('cpc', 'cpm') THEN value END ASC,
                       CASE WHEN kpi NOT IN ('cpc', 'cpm') THEN value END DESC)::INTEGER AS ranking
      FROM lift WHERE value IS NOT NULL)
SELECT * FROM r WHERE ranking <= 3"""
)


UNDERPERFORMERS_SQL = (
    _lift_sql("hs", ["platform_name", "campaign_name", "objective", "targeting_type"])
    + """,
b AS (SELECT dimension, kpi, CASE WHEN kpi IN ('cpc', 'cpm') THEN min(value) ELSE max(value) END AS best
      FROM lift GROUP BY dimension, kpi)
SELECT lift.*, b.best, (lift.value - b.best) / NULLIF(b.best, 0) * 100 AS gap_to_best_pct
FROM lift JOIN b ON b.dimension = lift.dimension AND b.kpi = lift.kpi
WHERE lift.value IS NOT NULL AND lift.benchmark IS NOT NULL
  AND ((lift.kpi IN ('cpc', 'cpm') AND lift.value > lift.benchmark)
    OR (lift.kpi NOT IN ('cpc', 'cpm') AND lift.value < lift.benchmark))"""
)


def _period_sql(cols: str) -> str:
    return f"""{BASE},
g AS (SELECT channel_id, platform_name, {cols}, {SUMS} FROM h GROUP BY ALL)
SELECT *, {KPIS} FROM g"""


WEEKLY_PLATFORM_KPIS_SQL = _period_sql("date_trunc('week', date)::DATE AS week_start")


MONTHLY_PLATFORM_KPIS_SQL = _period_sql("year(date)::INTEGER AS year, month(date)::INTEGER AS month")


QUARTERLY_PLATFORM_KPIS_SQL = _period_sql("year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter")


ROLLING_7DAY_ROI_BY_PLATFORM_SQL = f"""{BASE},
d AS (SELECT channel_id, date, SUM(cost_usd) AS cost, SUM(revenue_usd) AS revenue FROM h GROUP BY ALL),
w AS (SELECT a.channel_id, a.date, SUM(b.cost)::DECIMAL(38,2) AS cost_7d, SUM(b.revenue)::DECIMAL(38,2) AS revenue_7d
      FROM d a JOIN d b ON b.channel_id = a.channel_id AND b.date BETWEEN a.date - 6 AND a.date
      GROUP BY a.channel_id, a.date)
SELECT *, {roi_sql('revenue_7d', 'cost_7d')} AS roi_7d FROM w"""


CAMPAIGN_SPEND_PACING_SQL = f"""{BASE},
d AS (SELECT campaign_id, date, SUM(cost_usd)::DECIMAL(38,2) AS cost FROM h GROUP BY ALL)
SELECT a.campaign_id, a.date, a.cost, SUM(b.cost)::DECIMAL(38,2) AS mtd_cost
FROM d a JOIN d b ON b.campaign_id = a.campaign_id AND b.date BETWEEN date_trunc('month', a.date) AND a.date
GROUP BY a.campaign_id, a.date, a.cost"""


PLATFORM_SHARE_OF_SPEND_SQL = f"""{BASE},
m AS (SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, channel_id,
             SUM(cost_usd)::DECIMAL(38,2) AS cost, SUM(revenue_usd)::DECIMAL(38,2) AS revenue FROM h GROUP BY ALL),
t AS (SELECT year, month, SUM(cost) AS tc, SUM(revenue) AS tr FROM m GROUP BY ALL)
SELECT m.*, {ratio_sql('m.cost', 't.tc')} AS cost_share, {ratio_sql('m.revenue', 't.tr')} AS revenue_share
FROM m JOIN t ON t.year = m.year AND t.month = m.month"""


CAMPAIGN_REVENUE_PARETO_SQL = f"""{BASE},
c AS (SELECT campaign_id, SUM(revenue_usd)::DECIMAL(38,2) AS revenue FROM h GROUP BY campaign_id),
p AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, campaign_id ASC)::BIGINT AS position FROM c)
SELECT p.campaign_id, p.revenue, p.position,
       (SELECT SUM(q.revenue) FROM p q WHERE q.position <= p.position)::DOUBLE
       / NULLIF((SELECT SUM(revenue) FROM c)::DOUBLE, 0) AS cumulative_share
FROM p"""


AD_FLIGHT_SUMMARY_SQL = f"""{BASE}
SELECT ad_id, min(date) AS first_date, max(date) AS last_date, COUNT(DISTINCT date)::BIGINT AS active_days,
       SUM(cost_usd)::DECIMAL(38,2) AS cost, SUM(revenue_usd)::DECIMAL(38,2) AS revenue
FROM cur GROUP BY ad_id"""

CREATIVE_FATIGUE_SQL = f"""{BASE},
d AS (SELECT ad_id, creative_type, date, SUM(impressions) AS imp, SUM(clicks) AS clk, SUM(cost_usd) AS cost
      FROM h GROUP BY ALL),
f AS (SELECT *, (date - min(date) OVER (PARTITION BY ad_id)) // 7 + 1 AS flight_week FROM d),
g AS (SELECT creative_type, flight_week::INTEGER AS flight_week, COUNT(DISTINCT ad_id)::BIGINT AS n_ads,
             SUM(imp)::BIGINT AS total_impressions, SUM(clk)::BIGINT AS total_clicks,
             SUM(cost)::DECIMAL(38,2) AS total_cost
      FROM f GROUP BY ALL),
k AS (SELECT *, {ratio_sql('total_clicks', 'total_impressions', ' * 100')} AS ctr,
             {ratio_sql('total_cost', 'total_clicks')} AS cpc FROM g)
SELECT k.*, (k.ctr - w1.ctr) / NULLIF(w1.ctr, 0) * 100 AS ctr_change_pct
FROM k LEFT JOIN k w1 ON w1.creative_type IS NOT DISTINCT FROM k.creative_type AND w1.flight_week = 1"""
