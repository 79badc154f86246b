"""Streaming ingest and streaming daily platform KPIs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.joins import Joiner
from spendscope.operators.summarize import measure_sums, with_kpis
from spendscope.plans.pipelines import (
    METRIC_COLUMNS,
    months_between,
    is_committed,
    read_clean,
    read_records,
    stage_batch,
)
from spendscope.plans.storage import Publication, fresh_dir
from spendscope.sources.schemas import METRIC_SCHEMA
from spendscope.sources.tables import AdTables, table_path
from spendscope.plans.sql_parts import BASE, KPIS, SUMS
from spendscope.plans.pipelines import INGEST_AD_METRICS_SQL

DAILY_KEYS = ["date", "channel_id", "platform_name"]
#: New files that one micro-batch takes. Each batch reads part of the stored state, so few large ones cost less.
FILES_PER_BATCH = 1000


def metric_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The metric feed as a file stream with the declared schema.

    The feed may be a folder of arriving files or a single file; a single
    file is streamed from its folder with a name filter.
    """
    path = table_path(tables_dir, "ad_metrics_daily")
    reader = spark.readStream.schema(METRIC_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(METRIC_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(tables_dir)
    return reader.parquet(path)


def _batch_id(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """A batch's name in the commit log: the query that the checkpoint belongs to, and the epoch.

    Epochs start again at 0 with a new checkpoint, so the epoch alone would take
    new files for batches that an earlier query has committed.
    """
    query = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return f"{query} epoch {epoch}"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ad_metrics_ingest(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert arriving metric files into the clean table by record_id; return the final table.

    Late rows are never dropped: whatever their date, a later loaded_at
    replaces the stored version. Rerunning with the same ``state_dir``
    resumes from the streaming checkpoint; with a new ``checkpoint`` all files are
    read again, which changes no row that is already there.
    """
    state_dir = (state_dir or fresh_dir(spark, "stream_ad_metrics_ingest")).rstrip("/")
    checkpoint = checkpoint or f"{state_dir}/checkpoint"
    pub = Publication(spark, f"{state_dir}/table")

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch_id = _batch_id(spark, checkpoint, epoch)
        if is_committed(pub, batch_id):
            return
        version, _, _ = stage_batch(pub, batch)
        pub.commit(version, batch_id)

    _run(metric_stream(spark, tables_dir, files_per_batch), upsert, checkpoint)
    return read_clean(spark, pub, pub.latest())


def _daily_sums(joiner: Joiner, records: DataFrame) -> DataFrame:
    rows = joiner.with_hierarchy(records)
    return rows.groupBy(*DAILY_KEYS).agg(*measure_sums("total_"))


def _touched_dates(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Dates whose sums a batch can change: its own dates and those of the versions it replaces."""
    dates = batch.select("date")
    if previous is not None:
        replaced = previous.join(batch.select("record_id").distinct(), "record_id", "left_semi")
        dates = dates.unionByName(replaced.select("date"))
    return dates.where(F.col("date").isNotNull()).distinct()


def stream_platform_daily_kpis(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep daily platform sums and KPIs current as metric rows stream in.

    Each micro-batch upserts its records, then recomputes only the dates it
    touches, including the dates of versions it replaces, so a restated
    record's contribution is replaced rather than added. Both reads of the
    record state cover only the months the batch rewrote.
    """
    state_dir = (state_dir or fresh_dir(spark, "stream_platform_daily_kpis")).rstrip("/")
    pub = Publication(spark, f"{state_dir}/table")
    joiner = Joiner(AdTables(spark, tables_dir))

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch_id = _batch_id(spark, f"{state_dir}/checkpoint", epoch)
        if is_committed(pub, batch_id):
            return
        version, previous, months = stage_batch(pub, batch)
        prev_records = read_records(spark, pub, previous, months) if previous else None
        touched = _touched_dates(prev_records, batch.select(*METRIC_COLUMNS))
        records = read_records(spark, pub, version, months)
        fresh = _daily_sums(joiner, records.join(F.broadcast(touched), "date", "left_semi"))
        if previous is not None:
            kept = spark.read.parquet(pub.dataset_path(previous, "daily")).join(
                F.broadcast(touched), "date", "left_anti"
            )
            fresh = kept.select(*fresh.columns).unionByName(fresh)
        fresh.write.parquet(pub.dataset_path(version, "daily"))
        pub.commit(version, batch_id)

    _run(metric_stream(spark, tables_dir, files_per_batch), upsert, f"{state_dir}/checkpoint")
    daily = spark.read.parquet(pub.dataset_path(pub.latest(), "daily"))
    return with_kpis(daily.select(*DAILY_KEYS, *[c for c in daily.columns if c.startswith("total_")]))


def closes_at(window_days: int) -> F.Column:
    """The instant a day stops accepting rows: midnight UTC after it, plus the window."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.col("date"), 1 + window_days)).cast("long") * 86400)


def on_time(window_days: int) -> F.Column:
    """A row is accepted while its loaded_at is before the end of its date plus the window."""
    return F.col("loaded_at") < closes_at(window_days)


def last_closed_day(clock, window_days: int, disorder_hours: int) -> dt.date:
    """The latest day whose close lies at or before the stream clock less the disorder margin.

    A day d closes at midnight UTC after it plus ``window_days``, so it is
    closed when d + 1 + window_days days is at or before that horizon.
    """
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    horizon = clock - dt.timedelta(hours=disorder_hours)
    return (horizon - dt.timedelta(days=1 + window_days)).date()


def _days_to_close(first: dt.date | None, last: dt.date | None) -> F.Column:
    """Dates from ``first`` to ``last`` (both included; a None start is open, a None end closes nothing)."""
    if last is None:
        return F.lit(False)
    return (F.col("date") <= F.lit(last)) & (F.lit(True) if first is None else F.col("date") >= F.lit(first))


def stream_platform_daily_kpis_watermark(
    spark: SparkSession,
    tables_dir: str,
    window_days: int = 3,
    disorder_hours: int = 24,
    state_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Daily platform sums that stop accepting rows ``window_days`` after the day ends.

    Later rows, restatements included, are counted in ``n_dropped`` and
    otherwise ignored. The stream's clock is the latest loaded_at seen, less
    ``disorder_hours`` for files arriving out of order; each day is emitted
    to the ``closed`` table when the clock passes its close. Should a file with
    accepted rows of a closed day come later still, that day's sums are replaced.
    """
    state_dir = (state_dir or fresh_dir(spark, "stream_platform_daily_kpis_watermark")).rstrip("/")
    pub = Publication(spark, f"{state_dir}/table")
    joiner = Joiner(AdTables(spark, tables_dir))
    accepted_now = on_time(window_days)

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch_id = _batch_id(spark, f"{state_dir}/checkpoint", epoch)
        if is_committed(pub, batch_id):
            return
        batch = batch.select(*METRIC_COLUMNS)
        accepted = batch.where(accepted_now)
        dropped = joiner.with_hierarchy(batch.where(~accepted_now), pre_aggregate=False)
        version, previous, months = stage_batch(pub, accepted)
        drops = dropped.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("n_dropped"))
        clock = batch.agg(F.max("loaded_at").alias("t"))
        if previous is not None:
            drops = spark.read.parquet(pub.dataset_path(previous, "dropped")).unionByName(drops)
            clock = spark.read.parquet(pub.dataset_path(previous, "clock")).unionByName(clock)
        drops.groupBy(*DAILY_KEYS).agg(F.sum("n_dropped").alias("n_dropped")).write.parquet(
            pub.dataset_path(version, "dropped")
        )
        clock.agg(F.max("t").alias("t")).write.parquet(pub.dataset_path(version, "clock"))
        now = spark.read.parquet(pub.dataset_path(version, "clock")).first()["t"]
        last = last_closed_day(now, window_days, disorder_hours) if now is not None else None
        first = None
        if previous is not None:
            before = spark.read.parquet(pub.dataset_path(previous, "clock")).first()["t"]
            if before is not None:
                first = last_closed_day(before, window_days, disorder_hours) + dt.timedelta(days=1)
        # Summed are the days that closed since the previous batch, and closed ones that this batch changes.
        due = _days_to_close(first, last)
        if previous is None:
            newly = _daily_sums(joiner, read_records(spark, pub, version).where(due))
        else:
            if first is None or last is None:
                reach = None
            else:
                reach = months | set(months_between(first, last))
            touched = _touched_dates(read_records(spark, pub, previous, months), accepted)
            touched = touched.where(_days_to_close(None, last))
            records = read_records(spark, pub, version, reach)
            days = records.where(due).select("date").union(touched).distinct()
            newly = _daily_sums(joiner, records.join(days, "date", "left_semi"))
            emitted = spark.read.parquet(pub.dataset_path(previous, "closed")).join(touched, "date", "left_anti")
            newly = emitted.unionByName(newly.select(*emitted.columns))
        newly.write.parquet(pub.dataset_path(version, "closed"))
        pub.commit(version, batch_id)

    _run(metric_stream(spark, tables_dir, files_per_batch), upsert, f"{state_dir}/checkpoint")
    version = pub.latest()
    daily = _daily_sums(joiner, read_records(spark, pub, version))
    drops = spark.read.parquet(pub.dataset_path(version, "dropped"))
    out = daily.join(drops, DAILY_KEYS, "left")
    return out.select(
        *DAILY_KEYS,
        *[c for c in daily.columns if c.startswith("total_")],
        F.coalesce(F.col("n_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


# -- SQL stating what each query returns ----------------------------------------
# DuckDB SQL over the source tables registered as views under their names,
# written independently of the Spark code above; the tests compare each query
# with the statement named after it.

STREAM_PLATFORM_DAILY_KPIS_SQL = f"""{BASE},
g AS (SELECT date, channel_id, platform_name, {SUMS} FROM h GROUP BY ALL)
SELECT *, {KPIS} FROM g"""


# Streaming ingest ends in exactly the rows of a full ingest.
STREAM_AD_METRICS_INGEST_SQL = INGEST_AD_METRICS_SQL
