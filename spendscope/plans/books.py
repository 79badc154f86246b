"""Bookkeeping queries: monthly closes, accruals, and the proof that stored facts match the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.cleaning import current_metrics
from spendscope.operators.closing import accruals, known_changes, loaded_month, month_closes
from spendscope.operators.joins import Joiner
from spendscope.operators.reconcile import MEASURES, fact_totals, traced_totals, unbalanced
from spendscope.plans.mart import FACTS, fact_parts, store_ad_days, store_facts
from spendscope.plans.sql_parts import BASE, SEGMENTS
from spendscope.plans.storage import Publication, fresh_dir, part_paths, read_parts, write_parts
from spendscope.sources.tables import AdTables

CLOSE_SCHEMA = (
    "close_month date, channel_id bigint, month_cost decimal(38,2), month_revenue decimal(38,2), "
    "cost_adjustment decimal(38,2), revenue_adjustment decimal(38,2)"
)


def read_closes(pub: Publication) -> DataFrame | None:
    """All published closes, or None before the first."""
    if pub.latest() is None:
        return None
    paths = [pub.dataset_path(row["version"], "closes") for row in pub.commits().select("version").collect()]
    return pub.spark.read.schema(CLOSE_SCHEMA).parquet(*paths)


def monthly_close(spark: SparkSession, tables_dir: str, closes_dir: str | None = None) -> DataFrame:
    """Close every month that is not closed yet and return all closes.

    A close states each channel's spend and revenue of its month as known at the month's
    end, and books what later rows changed in earlier months as adjustments. Published closes
    are only added to: run again with the same ``closes_dir``, the job goes on with the
    first open month, and rows that reach closed months become adjustments of the next close.
    Over all closes, months and adjustments add up to the totals of the current rows. Without
    ``closes_dir`` a fresh folder is used.
    """
    pub = Publication(spark, closes_dir or fresh_dir(spark, "monthly_close"))
    tables = AdTables(spark, tables_dir)
    closed = read_closes(pub)
    span = tables.metrics.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
    span = span.select(loaded_month("first").alias("first"), loaded_month("last").alias("last"))
    if closed is not None:
        done = closed.agg(F.add_months(F.max("close_month"), 1).alias("next"))
        span = span.crossJoin(done).select(F.coalesce("next", "first").alias("first"), "last")
    first, last = span.first()
    if first is not None and first <= last:
        version = pub.begin()
        changes = known_changes(Joiner(tables), tables.metrics)
        path = pub.dataset_path(version, "_changes")
        changes.write.parquet(path)
        changes = spark.read.schema(changes.schema).parquet(path)
        month_closes(changes, first, last, closed).coalesce(1).write.parquet(pub.dataset_path(version, "closes"))
        pub.commit(version, f"closed {first:%Y-%m} to {last:%Y-%m}")
    closes = read_closes(pub)
    return spark.createDataFrame([], CLOSE_SCHEMA) if closes is None else closes


def close_accruals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each month's end, the final spend and revenue to expect per channel, next to what was known and what came."""
    tables = AdTables(spark, tables_dir)
    changes = known_changes(Joiner(tables), tables.metrics)
    path = f"{fresh_dir(spark, 'close_accruals')}/changes"
    changes.write.parquet(path)
    return accruals(spark.read.schema(changes.schema).parquet(path))


def mart_reconciliation(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Trace the totals of the stored facts back to the feed; ValueError if a line doesn't balance.

    Each line starts from the current rows' total, takes away what the fact drops, by its first
    cause, adds what it repeats for further audiences and assets, and ends at the total read from
    the stored fact. The facts are those of the latest version in ``mart_dir``; without it, they
    are built and stored in a fresh folder.
    """
    tables = AdTables(spark, tables_dir)
    joiner, current = Joiner(tables), current_metrics(tables.metrics)
    pub = Publication(spark, mart_dir or fresh_dir(spark, "mart_reconciliation"))
    if mart_dir is None:
        version = pub.begin()
        current = store_ad_days(pub, version, current)
        write_parts(pub, version, fact_parts(version, store_facts(pub, version, joiner, current)))
        pub.commit(version, "facts")
    version = pub.latest()
    if version is None:
        raise FileNotFoundError(f"no committed mart in {mart_dir}")
    parts = read_parts(pub, version)
    facts = {name: spark.read.parquet(*part_paths(pub, parts, name)) for name in FACTS}
    lines = traced_totals(joiner, current).join(fact_totals(facts), ["dataset", "measure"], "full")
    columns = [c for c in lines.columns if c not in ("dataset", "measure", "dataset_total")]
    lines = lines.select("dataset", "measure", *columns, "dataset_total").withColumn("_open", unbalanced())
    rows = lines.collect()  # 23 lines, whatever the size of the feed
    if wrong := [f"{r.dataset}.{r.measure}" for r in rows if r["_open"]]:
        raise ValueError(f"stored facts do not balance with the feed: {', '.join(sorted(wrong))}")
    return spark.createDataFrame([r[:-1] for r in rows], lines.drop("_open").schema)


# -- SQL stating what each query returns ----------------------------------------

MONTHLY_CLOSE_SQL = f"""{BASE},
raw AS (SELECT DISTINCT * FROM ad_metrics_daily),
months AS (
    SELECT unnest(generate_series(date_trunc('month', (SELECT min(loaded_at) FROM raw) AT TIME ZONE 'UTC'),
                                  date_trunc('month', (SELECT max(loaded_at) FROM raw) AT TIME ZONE 'UTC'),
                                  INTERVAL 1 MONTH))::DATE AS m),
known AS (
    SELECT m, raw.*, row_number() OVER (PARTITION BY m, record_id ORDER BY loaded_at DESC) AS rn
    FROM months JOIN raw ON raw.loaded_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH),
k AS (
    SELECT known.m, c.channel_id, date_trunc('month', known.date) = known.m AS own,
           coalesce(cost_usd, 0) AS cost, coalesce(revenue_usd, 0) AS revenue
    FROM known JOIN ads_u a USING (ad_id) JOIN ad_groups g USING (ad_group_id)
    JOIN marketing_campaigns c USING (campaign_id) JOIN marketing_channels USING (channel_id) WHERE rn = 1),
t AS (
    SELECT m, channel_id, coalesce(SUM(cost) FILTER (WHERE own), 0) AS mc, coalesce(SUM(revenue) FILTER (WHERE own), 0) AS mr,
           SUM(cost) AS c, SUM(revenue) AS r FROM k GROUP BY ALL),
g AS (SELECT months.m, ch.channel_id FROM months JOIN (SELECT channel_id, min(m) AS m0 FROM t GROUP BY 1) ch ON months.m >= m0),
f AS (
    SELECT g.m, g.channel_id, coalesce(mc, 0) AS mc, coalesce(mr, 0) AS mr, coalesce(c, 0) AS c, coalesce(r, 0) AS r
    FROM g LEFT JOIN t USING (m, channel_id))
SELECT m AS close_month, channel_id, mc::DECIMAL(38,2) AS month_cost, mr::DECIMAL(38,2) AS month_revenue,
       (c - lag(c, 1, 0) OVER w - mc)::DECIMAL(38,2) AS cost_adjustment,
       (r - lag(r, 1, 0) OVER w - mr)::DECIMAL(38,2) AS revenue_adjustment
FROM f WINDOW w AS (PARTITION BY channel_id ORDER BY m)"""



def _reconciled_sql(dataset: str, measure: str, column: str) -> str:
    hierarchy = "h.record_id IS NULL" if dataset != "fct_overall" else "false"
    asset = "res.n IS NULL" if dataset == "fact_creative" else "false"
    times = "aud.n * res.n" if dataset == "fact_creative" else "aud.n"
    value = f"coalesce(cur.{column}, 0)"
    return f"""
SELECT '{dataset}' AS dataset, '{measure}' AS measure, SUM({value}) AS s,
       coalesce(SUM({value}) FILTER (WHERE {hierarchy}), 0) AS no_h,
       coalesce(SUM({value}) FILTER (WHERE NOT {hierarchy} AND aud.n IS NULL), 0) AS no_aud,
       coalesce(SUM({value}) FILTER (WHERE NOT {hierarchy} AND aud.n IS NOT NULL AND {asset}), 0) AS no_res,
       coalesce(SUM({value} * ({times} - 1)) FILTER (WHERE NOT {hierarchy} AND aud.n IS NOT NULL AND NOT {asset}), 0) AS again
FROM cur LEFT JOIN h ON h.record_id = cur.record_id LEFT JOIN aud ON aud.ad_id = cur.ad_id LEFT JOIN res ON res.ad_id = cur.ad_id"""


MART_RECONCILIATION_SQL = f"""{BASE},{SEGMENTS},
aud AS (SELECT ad_id, COUNT(*) AS n FROM seg GROUP BY 1),
res AS (SELECT ad_id, COUNT(*) AS n FROM (SELECT DISTINCT ad_id, resolution FROM creative_assets) GROUP BY 1),
l AS (""" + "\nUNION ALL".join(
    _reconciled_sql(dataset, measure, column)
    for dataset in FACTS
    for measure, column in MEASURES.items()
    if dataset != "fact_conversion_funnel" or measure not in ("cost", "revenue")
) + """)
SELECT dataset, measure, s::DECIMAL(38,2) AS source_total, no_h::DECIMAL(38,2) AS no_hierarchy, no_aud::DECIMAL(38,2) AS no_audience,
       no_res::DECIMAL(38,2) AS no_asset, again::DECIMAL(38,2) AS repeated,
       (s - no_h - no_aud - no_res + again)::DECIMAL(38,2) AS dataset_total FROM l"""
