"""Rows that arrive after a job's first run reach its stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendscope.operators.summarize import measure_sums
from spendscope.plans import mart, pipelines, reports
from spendscope.plans.storage import Publication
from spendscope.sources.schemas import DIMENSION_TABLES
from spendscope.streaming import jobs
from tests.compare import data_dir
from tests.fixture import write_fixture


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_merge_takes_rows_that_arrive_later(spark, scratch):
    tables = data_dir("sf0.001")
    raw = spark.read.parquet(f"{tables}/ad_metrics_daily.parquet")
    early = raw.where("record_id % 50 <> 0 or loaded_at < '2025-01-01'")
    pipelines.merge_increments(spark, early, f"{scratch}/state", ("2025-01-01",))
    version = pipelines.merge_increments(spark, raw, f"{scratch}/state", ("2025-01-01",))
    got = pipelines.read_clean(spark, Publication(spark, f"{scratch}/state"), version)
    assert same_rows(got, pipelines.ingest_ad_metrics(spark, tables, f"{scratch}/full"))


def test_new_checkpoint_takes_new_files(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/ad_metrics_daily.parquet")
    feed = f"{scratch}/in/ad_metrics_daily.parquet"
    raw.where("record_id % 2 = 0").coalesce(1).write.parquet(feed)
    state = f"{scratch}/state"
    jobs.stream_ad_metrics_ingest(spark, f"{scratch}/in", state)
    raw.where("record_id % 2 = 1").coalesce(1).write.mode("append").parquet(feed)
    got = jobs.stream_ad_metrics_ingest(spark, f"{scratch}/in", state, f"{scratch}/other-checkpoint")
    assert same_rows(got, pipelines.ingest_ad_metrics(spark, f"{scratch}/in", f"{scratch}/full"))


def test_refreshed_facts_equal_a_full_rebuild(spark, scratch):
    tables = data_dir("sf0.001")
    cutoff = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    assert pipelines.refresh_mart_late_data(spark, tables, cutoff, scratch).count() > 0
    for name in mart.FACTS:
        want = getattr(reports, name)(spark, tables)
        assert same_rows(mart.read_mart_dataset(spark, name, want.schema, scratch), want), name


def test_slicers_outside_the_fact_are_rejected(spark):
    tables = data_dir("sf0.001")
    for column in ("creative_type", "record_id"):
        with pytest.raises(ValueError):
            reports.sliced_kpis(spark, tables, {column: ["x"]})


def test_every_page_takes_the_slicers_of_its_fact(spark, scratch):
    tables = write_fixture(spark, f"{scratch}/tables")
    rows = reports.creative_scorecard(spark, tables, {"creative_type": ["Video"]}).where("level = 'creative_type'")
    assert [r["member"] for r in rows.collect()] == ["Video"]
    lift = reports.benchmark_lift(spark, tables, {"platform_name": ["Alpha"]}).where("dimension = 'platform_name'")
    assert {(r["member"], r["lift_pct"]) for r in lift.collect()} == {("Alpha", 0.0)}
    for page in (reports.executive_scorecard, reports.campaign_scorecard, reports.underperformers):
        with pytest.raises(ValueError):
            page(spark, tables, slicers={"creative_type": ["Video"]})


def test_closed_days_follow_files_in_any_order(spark, scratch):
    source, feed = data_dir("sf0.001"), f"{scratch}/in/ad_metrics_daily.parquet"
    for name in DIMENSION_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/in/{name}.parquet")
    raw = spark.read.parquet(f"{source}/ad_metrics_daily.parquet")
    # The newest rows come first; the last file holds only some of the older ones.
    for part in ("loaded_at >= '2025-01-01'", "loaded_at < '2025-01-01' and record_id % 3 > 0", "loaded_at < '2025-01-01' and record_id % 3 = 0"):
        raw.where(part).coalesce(1).write.mode("append").parquet(feed)
    state = f"{scratch}/state"
    final = jobs.stream_platform_daily_kpis_watermark(spark, f"{scratch}/in", state_dir=state, files_per_batch=1)
    pub = Publication(spark, f"{state}/table")
    closed = spark.read.parquet(pub.dataset_path(pub.latest(), "closed"))
    last = closed.agg(F.max("date")).first()[0]
    assert same_rows(closed, final.where(F.col("date") <= F.lit(last)).select(*closed.columns))
    late = reports.Dataset(spark, source).joiner.with_hierarchy(raw.where(~jobs.on_time(3)), pre_aggregate=False)
    late = late.join(final, ["date", "channel_id"], "left_semi")
    assert final.agg(F.sum("n_dropped")).first()[0] == late.count() > 0


def test_budget_plan_deals_out_the_spend_once(spark):
    tables = data_dir("sf0.001")
    plan = reports.budget_reallocation_plan(spark, tables).agg(F.sum("cost"), F.sum("cost_change")).first()
    spent = reports.Dataset(spark, tables).hierarchy_rows().agg(*measure_sums("total_")).first()
    assert plan[0] == pytest.approx(float(spent["total_cost"])) and plan[1] == pytest.approx(0, abs=1e-6)
