"""Load pipelines: clean the metric feed, merge increments, load dimensions.

The clean metric table holds one row per record_id: the current version of
the record (latest loaded_at), when that version passes validation. Invalid
current rows go to a quarantine with the first rule they break. Outputs are
published as versions (see ``storage.Publication``) so a rerun or a stop
halfway never leaves a half-written table behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators import trends
from spendscope.operators.cleaning import (
    clean_metrics,
    compact_ad_day,
    current_metrics,
    quarantined_metrics,
    restated_records as restated_of,
)
from spendscope.plans.mart import refresh_facts
from spendscope.plans.storage import Publication, fresh_dir, new_version, read_by_month, work_root, write_by_month
from spendscope.sources.schemas import DIMENSION_TABLES, METRIC_SCHEMA, SCHEMAS
from spendscope.sources.tables import AdTables, read_table, table_path
from spendscope.plans.sql_parts import BASE

METRIC_COLUMNS = [f.name for f in METRIC_SCHEMA.fields]
QUARANTINE_COLUMNS = ["record_id", "ad_id", "date", "loaded_at", "reason"]

# Default cut points of the increments merged by merge_ad_metrics_increments.
DEFAULT_BATCH_BOUNDARIES = ("2024-01-01", "2025-01-01", "2025-10-01")


def _read_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_metrics_daily")


# -- the clean metric table ---------------------------------------------------
#
# The record state of a version is stored by month of the record's date, one
# folder per month. A version also writes a small manifest naming, for each
# month, the version whose folder holds it. A batch rewrites only the months it
# touches (its own dates and those of the versions it replaces) and refers to
# the previous version's folders for all other months, so the cost of a batch
# follows the months it touches, not the whole history. A version is visible
# only once committed, so a stop halfway leaves the previous one whole.

PART = "part"
MANIFEST_SCHEMA = "dataset string, part string, version string"
NO_DATE = "none"
STATE_SCHEMA = T.StructType(list(METRIC_SCHEMA.fields) + [T.StructField(PART, T.StringType())])


def month_part(col: str = "date"):
    """The state folder of a row: its date's month as yyyy-MM, or ``none`` without a date."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit(NO_DATE))


def months_between(start, end) -> list[str] | None:
    """The yyyy-MM folders a date range can touch, or None for an open range."""
    if start is None or end is None:
        return None
    lo, hi = dt.date.fromisoformat(str(start)[:10]), dt.date.fromisoformat(str(end)[:10])
    months, y, m = [], lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def _written_parts(df: DataFrame) -> set[str]:
    """The month folders a stored dataset holds, read from its file listing."""
    return {f.split(f"/{PART}=")[1].split("/")[0] for f in df.inputFiles() if f"/{PART}=" in f}


def manifest(spark: SparkSession, pub: Publication, version: str) -> dict[tuple[str, str], str]:
    """For each dataset and month of a version's state, the version whose folder holds it.

    A month appears only for the datasets that have rows in it: a month
    without invalid rows has no quarantine folder.
    """
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(pub.dataset_path(version, "_parts")).collect()
    return {(r["dataset"], r["part"]): r["version"] for r in rows}


def _read_parts(spark: SparkSession, pub: Publication, version: str, dataset: str, schema, parts=None) -> DataFrame:
    paths = [
        f"{pub.dataset_path(owner, dataset)}/{PART}={part}"
        for (name, part), owner in sorted(manifest(spark, pub, version).items())
        if name == dataset and (parts is None or part in parts)
    ]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_metric_state(
    pub: Publication,
    version: str,
    records: DataFrame,
    previous: str | None = None,
    touched: set[str] | None = None,
) -> None:
    """Write one version of the record state and its clean and quarantine views.

    ``records`` holds the current row of every record_id of the months being
    written, valid or not, so a later restatement can still replace an
    invalid row. Without ``touched`` it is the whole state; otherwise it
    replaces the ``touched`` months of ``previous`` and every other month is
    carried over from ``previous`` by reference.
    """
    spark = records.sparkSession
    path = pub.dataset_path(version, "records")
    records.withColumn(PART, month_part()).hint("rebalance", PART).write.partitionBy(PART).parquet(path, compression="zstd")
    stored = spark.read.schema(STATE_SCHEMA).parquet(path)
    clean_path, quarantine_path = pub.dataset_path(version, "clean"), pub.dataset_path(version, "quarantine")
    # The stored files hold one month each, so the clean rows need no shuffle to be written by month.
    clean_metrics(stored).sortWithinPartitions(PART, "date").write.partitionBy(PART).parquet(clean_path, compression="zstd")
    quarantined_metrics(stored).select(*QUARANTINE_COLUMNS, PART).write.partitionBy(PART).parquet(quarantine_path)
    owners = {}
    if previous is not None and touched is not None:
        owners = {k: v for k, v in manifest(spark, pub, previous).items() if k[1] not in touched}
    owners.update({("records", p): version for p in _written_parts(stored)})
    for dataset, written in [("clean", clean_path), ("quarantine", quarantine_path)]:
        listed = spark.read.schema("record_id bigint").parquet(written)
        owners.update({(dataset, p): version for p in _written_parts(listed)})
    rows = [(d, p, v) for (d, p), v in sorted(owners.items())]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(pub.dataset_path(version, "_parts"))


def read_clean(spark: SparkSession, pub: Publication, version: str, start=None, end=None) -> DataFrame:
    """The clean metric table of a version, optionally only a date range.

    A range reads only the month folders it spans and pushes the date bounds
    to the Parquet reader.
    """
    df = _read_parts(spark, pub, version, "clean", METRIC_SCHEMA, months_between(start, end))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df


def read_quarantine(spark: SparkSession, pub: Publication, version: str) -> DataFrame:
    schema = "record_id bigint, ad_id bigint, date date, loaded_at timestamp, reason string"
    return _read_parts(spark, pub, version, "quarantine", schema)


def read_records(spark: SparkSession, pub: Publication, version: str, parts=None) -> DataFrame:
    """The record state of a version, optionally only some month folders."""
    return _read_parts(spark, pub, version, "records", METRIC_SCHEMA, parts)


def ingest_ad_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw feed, resolve copies and restatements, quarantine, write the clean table.

    Returns the stored clean table: one row per record_id whose current row is valid.
    """
    pub = Publication(spark, out_dir or fresh_dir(spark, "ingest_ad_metrics"))
    version = pub.begin()
    write_metric_state(pub, version, current_metrics(_read_metrics(spark, tables_dir)))
    pub.commit(version, "full load")
    return read_clean(spark, pub, version)


def quarantine_ad_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the current records that fail validation, with their reason."""
    pub = Publication(spark, out_dir or fresh_dir(spark, "quarantine_ad_metrics"))
    version = pub.begin()
    write_metric_state(pub, version, current_metrics(_read_metrics(spark, tables_dir)))
    pub.commit(version, "full load")
    return read_quarantine(spark, pub, version)


def compact_ad_day_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return one row per (ad_id, date) folded from the current records."""
    path = (out_dir or fresh_dir(spark, "compact_ad_day_metrics")).rstrip("/") + f"/ad_day-{new_version()}"
    ad_day = compact_ad_day(current_metrics(_read_metrics(spark, tables_dir)))
    out = ad_day.select(
        "ad_id",
        "date",
        *[F.col(m).cast(t).alias(m) for m, t in [
            ("impressions", "bigint"),
            ("clicks", "bigint"),
            ("conversions", "bigint"),
            ("cost_usd", "decimal(38,2)"),
            ("revenue_usd", "decimal(38,2)"),
        ]],
        F.col("n_records").cast("bigint"),
        F.col("last_loaded_at"),
    )
    write_by_month(out, path)
    return read_by_month(spark, path, out.schema)


# -- feed diagnostics ----------------------------------------------------------


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows and spend by whole days of arrival delay."""
    return trends.late_arrivals(_read_metrics(spark, tables_dir))


def restated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered in more than one version and what the latest changed."""
    return restated_of(_read_metrics(spark, tables_dir))


# Default "last refresh" time: the day after the reporting span ended.
DEFAULT_REFRESH_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def refresh_mart_late_data(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = DEFAULT_REFRESH_CUTOFF,
    mart_dir: str | None = None,
) -> DataFrame:
    """Rebuild the dates of the stored facts that rows loaded after ``cutoff`` touch.

    Returns those dates with their late rows. The facts then equal a full
    rebuild from all delivered rows. Without ``mart_dir`` they go to a fresh folder.
    """
    pub = Publication(spark, mart_dir or fresh_dir(spark, "refresh_mart_late_data"))
    listed = trends.dates_loaded_after(_read_metrics(spark, tables_dir), cutoff)
    path = f"{pub.root}/_dates/{new_version()}"
    listed.coalesce(1).write.parquet(path)
    dates = spark.read.schema(listed.schema).parquet(path)
    refresh_facts(pub, AdTables(spark, tables_dir), dates, cutoff)
    return dates


# -- increments ------------------------------------------------------------------


def _batch_filter(lo: str | None, hi: str | None):
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("loaded_at") >= F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & (F.col("loaded_at") < F.lit(hi).cast("timestamp"))
    return cond


def stage_batch(pub: Publication, batch: DataFrame) -> tuple[str, str | None, set[str] | None]:
    """Write the record state after upserting one batch, without committing it.

    A row replaces the stored one when its loaded_at is later, and equal
    loaded_at rows are copies, so applying a batch twice, or out of order,
    gives the same state. A batch into an existing state is first written to
    the new version's folder, which fixes its rows for the two passes over
    it and cuts the lineage to the source. Only the months the batch touches
    are read and rewritten: those of its own rows and those holding the
    stored versions of its record_ids.

    Returns the new version, the one it extends and the months it rewrote
    (None when it wrote the whole state).
    """
    spark = batch.sparkSession
    previous = pub.latest()
    version = pub.begin()
    if previous is None:
        # The first batch is read once, so it goes straight into the state.
        write_metric_state(pub, version, current_metrics(batch.select(*METRIC_COLUMNS)))
        return version, None, None
    incoming_path = pub.dataset_path(version, "_incoming")
    batch.select(*METRIC_COLUMNS).write.parquet(incoming_path, compression="zstd")
    incoming = spark.read.schema(METRIC_SCHEMA).parquet(incoming_path)
    replaced = read_records(spark, pub, previous).join(incoming.select("record_id").distinct(), "record_id", "left_semi")
    months = incoming.select(month_part().alias(PART)).unionByName(replaced.select(month_part().alias(PART)))
    touched = {r[PART] for r in months.distinct().collect()}
    base = read_records(spark, pub, previous, touched)
    merged = current_metrics(base.unionByName(incoming))
    write_metric_state(pub, version, merged, previous, touched)
    return version, previous, touched


def merge_batch(pub: Publication, batch: DataFrame, batch_id: str) -> str:
    """Upsert one batch into the latest record state and commit it; returns the version."""
    version, _, _ = stage_batch(pub, batch)
    pub.commit(version, batch_id)
    return version


def is_committed(pub: Publication, batch_id: str) -> bool:
    """Whether a batch was already committed; reads one matching commit row at most."""
    if pub.latest() is None:
        return False
    return pub.commits().where(F.col("note") == batch_id).limit(1).count() > 0


def merge_increments(
    spark: SparkSession,
    raw: DataFrame,
    state_dir: str,
    boundaries=DEFAULT_BATCH_BOUNDARIES,
) -> str:
    """Apply the feed in loaded_at batches, skipping closed ones already committed.

    A stopped run resumes after its last committed batch: rerunning with
    the same ``state_dir`` applies only what is missing. Returns the version
    holding the result.
    """
    pub = Publication(spark, state_dir)
    edges = [None, *boundaries, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        batch_id = f"loaded_at [{lo or '-inf'}, {hi or '+inf'})"
        # The last batch has no end: rows may have arrived since, and merging twice changes nothing.
        if hi is not None and is_committed(pub, batch_id):
            continue
        merge_batch(pub, raw.where(_batch_filter(lo, hi)), batch_id)
    return pub.latest()


def merge_ad_metrics_increments(
    spark: SparkSession,
    tables_dir: str,
    boundaries=DEFAULT_BATCH_BOUNDARIES,
    state_dir: str | None = None,
) -> DataFrame:
    """Merge the feed batch by batch into a stored clean table and return it."""
    state_dir = state_dir or fresh_dir(spark, "merge_ad_metrics_increments")
    version = merge_increments(spark, _read_metrics(spark, tables_dir), state_dir, boundaries)
    return read_clean(spark, Publication(spark, state_dir), version)


# -- dimension tables -------------------------------------------------------------


def load_dimension_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each dimension and bridge table without exact repeated rows.

    Values are unchanged; rows with null keys or unknown references are kept
    (audit_sources counts them). Returns rows read and written per table,
    counted from the source and from the stored copy.
    """
    pub = Publication(spark, out_dir or fresh_dir(spark, "load_dimension_tables"))
    version = pub.begin()
    tables = AdTables(spark, tables_dir)
    counts = []
    for name in DIMENSION_TABLES:
        path = pub.dataset_path(version, name)
        tables[name].distinct().write.parquet(path)
        read = tables[name].agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
        written = (
            spark.read.schema(SCHEMAS[name]).parquet(path)
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .withColumn("table_name", F.lit(name))
        )
        counts.append(read.join(written, "table_name"))
    pub.commit(version, "dimension load")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "rows_read", "rows_written")


__all__ = [
    "ingest_ad_metrics",
    "quarantine_ad_metrics",
    "compact_ad_day_metrics",
    "late_arrival_report",
    "restated_records",
    "refresh_mart_late_data",
    "merge_ad_metrics_increments",
    "load_dimension_tables",
    "merge_increments",
    "merge_batch",
    "stage_batch",
    "work_root",
    "table_path",
]


# -- SQL stating what each query returns ----------------------------------------
# DuckDB SQL over the source tables registered as views under their names,
# written independently of the Spark code above; the tests compare each query
# with the statement named after it.

_VALID_SQL = """ad_id IS NOT NULL AND date IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL
    AND cost_usd IS NOT NULL AND impressions >= 0 AND clicks >= 0 AND cost_usd >= 0
    AND (conversions IS NULL OR conversions >= 0) AND clicks <= impressions
    AND (conversions IS NULL OR conversions <= clicks)"""


INGEST_AD_METRICS_SQL = f"""{BASE}
SELECT record_id, ad_id, date, impressions, clicks, conversions, cost_usd, revenue_usd, loaded_at
FROM cur WHERE {_VALID_SQL}"""


QUARANTINE_AD_METRICS_SQL = f"""{BASE}
SELECT record_id, ad_id, date, loaded_at,
       CASE WHEN ad_id IS NULL OR date IS NULL OR impressions IS NULL OR clicks IS NULL OR cost_usd IS NULL
                THEN 'missing_value'
            WHEN impressions < 0 OR clicks < 0 OR cost_usd < 0 OR conversions < 0 THEN 'negative_measure'
            WHEN clicks > impressions THEN 'clicks_exceed_impressions'
            ELSE 'conversions_exceed_clicks' END AS reason
FROM cur WHERE NOT ({_VALID_SQL})"""


COMPACT_AD_DAY_METRICS_SQL = f"""{BASE}
SELECT ad_id, date, SUM(impressions)::BIGINT AS impressions, SUM(clicks)::BIGINT AS clicks,
       SUM(conversions)::BIGINT AS conversions, SUM(cost_usd)::DECIMAL(38,2) AS cost_usd,
       SUM(revenue_usd)::DECIMAL(38,2) AS revenue_usd, COUNT(*)::BIGINT AS n_records, max(loaded_at) AS last_loaded_at
FROM cur GROUP BY ad_id, date"""


LATE_ARRIVAL_REPORT_SQL = """
SELECT floor((epoch_us(loaded_at) - epoch_us(date::TIMESTAMP)) / 86400000000)::BIGINT AS lag_days,
       COUNT(*)::BIGINT AS n_rows, SUM(cost_usd)::DECIMAL(38,2) AS cost
FROM ad_metrics_daily WHERE date IS NOT NULL AND loaded_at IS NOT NULL GROUP BY 1"""


RESTATED_RECORDS_SQL = """
WITH v AS (SELECT DISTINCT record_id, loaded_at, cost_usd, revenue_usd FROM ad_metrics_daily),
f AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS a,
             row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) AS z,
             COUNT(*) OVER (PARTITION BY record_id) AS n FROM v)
SELECT l.record_id, l.n::BIGINT AS n_versions, e.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       (l.cost_usd - e.cost_usd)::DECIMAL(38,2) AS cost_change,
       (l.revenue_usd - e.revenue_usd)::DECIMAL(38,2) AS revenue_change
FROM f l JOIN f e ON e.record_id = l.record_id AND e.a = 1
WHERE l.z = 1 AND l.n > 1"""


REFRESH_MART_LATE_DATA_SQL = """
WITH rows AS (SELECT *, loaded_at > TIMESTAMPTZ '2025-10-01 00:00:00+00' AS late FROM ad_metrics_daily),
moved AS (
    SELECT ARG_MAX(date, loaded_at) FILTER (WHERE NOT late) AS date FROM rows
    GROUP BY record_id HAVING COUNT(*) FILTER (WHERE late) > 0 AND COUNT(*) FILTER (WHERE NOT late) > 0)
SELECT date, SUM(n)::BIGINT AS n_rows
FROM (SELECT date, 1 AS n FROM rows WHERE late UNION ALL SELECT date, 0 FROM moved) GROUP BY date"""


LOAD_DIMENSION_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t})::BIGINT AS rows_read, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS rows_written"
    for t in [
        "marketing_channels",
        "marketing_campaigns",
        "ad_groups",
        "ads",
        "audiences",
        "ad_audience_mapping",
        "creative_assets",
    ]
)


# Merging increments ends in exactly the rows of a full ingest.
MERGE_AD_METRICS_INCREMENTS_SQL = INGEST_AD_METRICS_SQL
