"""The named dimension datasets, stored when they are built, and source audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import audit, dims
from spendscope.operators.cleaning import current_metrics
from spendscope.operators.joins import Joiner
from spendscope.sources.tables import AdTables
from spendscope.plans.sql_parts import BASE
from spendscope.plans.storage import store_dataset


def _tables(spark: SparkSession, tables_dir: str) -> AdTables:
    return AdTables(spark, tables_dir)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_date(current_metrics(_tables(spark, tables_dir).metrics)), "dim_date")


def dim_date_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_date_complete(current_metrics(_tables(spark, tables_dir).metrics)), "dim_date_complete")


def dim_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_user_type(_tables(spark, tables_dir).audiences), "dim_user_type")


def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_region(_tables(spark, tables_dir).audiences), "dim_region")


def dim_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_platform(_tables(spark, tables_dir).channels), "dim_platform")


def dim_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_campaigns(_tables(spark, tables_dir).campaigns), "dim_campaigns")


def dim_objective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_objective(_tables(spark, tables_dir).campaigns), "dim_objective")


def dim_targeting_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_targeting_type(_tables(spark, tables_dir).ad_groups), "dim_targeting_type")


def dim_bridge_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dataset(dims.dim_bridge_campaign(Joiner(_tables(spark, tables_dir))), "dim_bridge_campaign")


def dim_ad_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_ad_flat(Joiner(_tables(spark, tables_dir)))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null keys, repeated keys, orphans and fan-out of the raw tables."""
    return audit.audit_sources(Joiner(_tables(spark, tables_dir)))


def unattributed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and revenue the hierarchy joins drop, by month and broken level."""
    t = _tables(spark, tables_dir)
    return audit.unattributed_spend(Joiner(t), current_metrics(t.metrics))


def ads_without_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return audit.ads_without_metrics(Joiner(t), current_metrics(t.metrics))


# -- SQL stating what each query returns ----------------------------------------
# DuckDB SQL over the source tables registered as views under their names,
# written independently of the Spark code above; the tests compare each query
# with the statement named after it.

DIM_DATE_SQL = f"{BASE}\nSELECT DISTINCT date FROM cur"


DIM_USER_TYPE_SQL = (
    "SELECT DISTINCT CASE WHEN audience_name LIKE '%Free%' THEN 'Free Users' ELSE 'Paid Users' END AS user_type "
    "FROM audiences"
)


DIM_REGION_SQL = "SELECT DISTINCT region FROM audiences"


DIM_PLATFORM_SQL = "SELECT DISTINCT channel_id, platform_name FROM marketing_channels"


DIM_CAMPAIGNS_SQL = "SELECT DISTINCT campaign_id, campaign_name FROM marketing_campaigns"


DIM_OBJECTIVE_SQL = "SELECT DISTINCT objective FROM marketing_campaigns"


DIM_TARGETING_TYPE_SQL = "SELECT DISTINCT targeting_type FROM ad_groups"


DIM_BRIDGE_CAMPAIGN_SQL = """
SELECT m.channel_id, ch.platform_name, g.campaign_id, m.campaign_name, m.objective, g.targeting_type
FROM ad_groups g
JOIN marketing_campaigns m ON m.campaign_id = g.campaign_id
JOIN marketing_channels ch ON ch.channel_id = m.channel_id"""


DIM_AD_FLAT_SQL = """
SELECT a.ad_id, a.ad_group_id, g.campaign_id, m.channel_id, a.creative_type, a.copy_variant, a.call_to_action,
       g.targeting_type, m.campaign_name, m.objective, ch.platform_name, ch.channel_type
FROM (SELECT DISTINCT * FROM ads) a
JOIN ad_groups g ON g.ad_group_id = a.ad_group_id
JOIN marketing_campaigns m ON m.campaign_id = g.campaign_id
JOIN marketing_channels ch ON ch.channel_id = m.channel_id"""


DIM_DATE_COMPLETE_SQL = f"""{BASE},
d AS (SELECT DISTINCT date FROM cur WHERE date IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM d)
SELECT cal.date, year(cal.date)::INTEGER AS year, quarter(cal.date)::INTEGER AS quarter,
       month(cal.date)::INTEGER AS month, weekofyear(cal.date)::INTEGER AS iso_week,
       date_trunc('week', cal.date)::DATE AS week_start, d.date IS NOT NULL AS has_metrics
FROM cal LEFT JOIN d ON d.date = cal.date"""


UNATTRIBUTED_SPEND_SQL = f"""{BASE},
lv AS (
    SELECT cur.*,
        CASE
            WHEN a.ad_id IS NULL THEN 'ad'
            WHEN g.ad_group_id IS NULL THEN 'ad_group'
            WHEN m.campaign_id IS NULL THEN 'campaign'
            WHEN ch.channel_id IS NULL THEN 'channel'
        END AS level
    FROM cur
    LEFT JOIN ads_u a ON a.ad_id = cur.ad_id
    LEFT JOIN ad_groups g ON g.ad_group_id = a.ad_group_id
    LEFT JOIN marketing_campaigns m ON m.campaign_id = g.campaign_id
    LEFT JOIN marketing_channels ch ON ch.channel_id = m.channel_id
)
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, level, COUNT(*)::BIGINT AS n_rows,
       SUM(cost_usd)::DECIMAL(38,2) AS cost, SUM(revenue_usd)::DECIMAL(38,2) AS revenue
FROM lv WHERE level IS NOT NULL GROUP BY ALL"""


ADS_WITHOUT_METRICS_SQL = f"""{BASE}
SELECT DISTINCT ad_id, ad_group_id FROM ads
WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM cur WHERE ad_id IS NOT NULL)"""


def _audit_sql() -> str:
    keyed = {
        "ad_metrics_daily": "record_id",
        "ads": "ad_id",
        "ad_groups": "ad_group_id",
        "marketing_campaigns": "campaign_id",
        "marketing_channels": "channel_id",
        "audiences": "audience_id",
    }
    firsts = dict(keyed, ad_audience_mapping="ad_id", creative_assets="ad_id")
    refs = [
        ("ad_metrics_daily", "ad_id", "ads", "ad_id"),
        ("ads", "ad_group_id", "ad_groups", "ad_group_id"),
        ("ad_groups", "campaign_id", "marketing_campaigns", "campaign_id"),
        ("marketing_campaigns", "channel_id", "marketing_channels", "channel_id"),
        ("ad_audience_mapping", "ad_id", "ads", "ad_id"),
        ("ad_audience_mapping", "audience_id", "audiences", "audience_id"),
        ("creative_assets", "ad_id", "ads", "ad_id"),
    ]
    parts = []
    for t, c in firsts.items():
        parts.append(f"SELECT '{t}', 'null_key', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {t}")
        if t in keyed:
            parts.append(f"SELECT '{t}', 'repeated_key', COUNT(*) - COUNT(DISTINCT {c}) FROM {t}")
    for t, c, p, k in refs:
        parts.append(f"SELECT '{t}', 'null_{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {t}")
        parts.append(
            f"SELECT '{t}', 'orphan_{c}', COUNT(*) FROM {t} x "
            f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{c})"
        )
    for t, c in [("ad_audience_mapping", "audience_id"), ("creative_assets", "resolution")]:
        parts.append(
            f"SELECT '{t}', 'multi_match', COUNT(*) FROM "
            f"(SELECT ad_id FROM {t} GROUP BY ad_id HAVING COUNT(DISTINCT {c}) > 1)"
        )
        parts.append(
            f"SELECT '{t}', 'no_match', COUNT(DISTINCT a.ad_id) FROM ads a "
            f"WHERE a.ad_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t} x WHERE x.ad_id = a.ad_id)"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS check_name, col2::BIGINT AS n_rows FROM ({body}) AS u(col0, col1, col2)"


AUDIT_SOURCES_SQL = _audit_sql()
