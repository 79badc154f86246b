"""Shared pieces of the DuckDB SQL that states what each query returns.

Each query module keeps, beside its Spark code, one SQL statement per query
that says what the query returns, written independently of the Spark plan
and shaped differently where it can be: window dedup instead of ``max_by``,
literal row fan-out instead of segment weights, a join of two yearly results
instead of conditional sums, UNION ALL instead of unpivot. The tests run each
statement over the same Parquet files, registered as views under their table
names, and compare it with the query. These are the common CTEs and KPI
expressions those statements share.
"""

from __future__ import annotations

# Current metric record per record_id, then the inner hierarchy join.
CURRENT_AND_HIERARCHY = """
cur AS (
    SELECT record_id, ad_id, date, impressions, clicks, conversions, cost_usd, revenue_usd, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS rn
        FROM ad_metrics_daily
    ) WHERE rn = 1
),
ads_u AS (SELECT DISTINCT * FROM ads),
h AS (
    SELECT cur.*, a.ad_group_id, a.creative_type, a.copy_variant, a.call_to_action,
           g.campaign_id, g.targeting_type, m.campaign_name, m.objective, m.channel_id,
           ch.platform_name, ch.channel_type
    FROM cur
    JOIN ads_u a ON a.ad_id = cur.ad_id
    JOIN ad_groups g ON g.ad_group_id = a.ad_group_id
    JOIN marketing_campaigns m ON m.campaign_id = g.campaign_id
    JOIN marketing_channels ch ON ch.channel_id = m.channel_id
)"""


# One row per distinct (ad, audience) with its user type and region.
SEGMENTS = """
seg AS (
    SELECT DISTINCT mp.ad_id, mp.audience_id,
           CASE WHEN au.audience_name LIKE '%Free%' THEN 'Free Users' ELSE 'Paid Users' END AS user_type,
           au.region
    FROM ad_audience_mapping mp JOIN audiences au ON au.audience_id = mp.audience_id
)"""

# The hierarchy rows repeated per audience segment (hs), and those repeated per asset resolution (hsa).
AUDIENCE_SEGMENTS = SEGMENTS + """,
hs AS (SELECT h.*, seg.user_type, seg.region FROM h JOIN seg ON seg.ad_id = h.ad_id),
res AS (SELECT DISTINCT ad_id, resolution FROM creative_assets),
hsa AS (SELECT hs.*, res.resolution FROM hs JOIN res ON res.ad_id = hs.ad_id)"""


BASE = "WITH " + CURRENT_AND_HIERARCHY.strip()


FANOUT = BASE + "," + AUDIENCE_SEGMENTS


def roi_sql(rev: str, cost: str) -> str:
    return f"(({rev}) - ({cost}))::DOUBLE / NULLIF(({cost})::DOUBLE, 0) * 100"


def ratio_sql(num: str, den: str, scale: str = "") -> str:
    return f"({num})::DOUBLE / NULLIF(({den})::DOUBLE, 0){scale}"


SUMS = """SUM(impressions)::BIGINT AS total_impressions, SUM(clicks)::BIGINT AS total_clicks,
    SUM(conversions)::BIGINT AS total_conversions, SUM(cost_usd)::DECIMAL(38,2) AS total_cost,
    SUM(revenue_usd)::DECIMAL(38,2) AS total_revenue"""


KPIS = ", ".join(
    [
        roi_sql("total_revenue", "total_cost") + " AS roi",
        ratio_sql("total_revenue", "total_cost") + " AS roas",
        ratio_sql("total_clicks", "total_impressions", " * 100") + " AS ctr",
        ratio_sql("total_cost", "total_clicks") + " AS cpc",
        ratio_sql("total_cost", "total_impressions", " * 1000") + " AS cpm",
        ratio_sql("total_revenue", "total_conversions") + " AS arpc",
    ]
)


PSUMS = """SUM(impressions)::BIGINT AS {p}_impressions, SUM(clicks)::BIGINT AS {p}_clicks,
    SUM(conversions)::BIGINT AS {p}_conversions, SUM(cost_usd)::DECIMAL(38,2) AS {p}_cost,
    SUM(revenue_usd)::DECIMAL(38,2) AS {p}_revenue"""
