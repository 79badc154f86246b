"""Round trips, restarts and replays of the writing jobs."""

from pyspark.sql import functions as F

from spendscope.operators import facts
from spendscope.operators.cleaning import compact_ad_day, current_metrics
from spendscope.operators.joins import Joiner
from spendscope.plans import mart, pipelines, reports
from spendscope.plans.storage import SPAN_COLUMN, Publication
from spendscope.sources.tables import AdTables
from spendscope.streaming import jobs
from tests.compare import data_dir
from tests.fixture import METRICS, _m, write_fixture


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mart_round_trip_and_rebuild(spark, scratch):
    tables = data_dir("sf0.001")
    counts = {r["dataset"]: r["n_rows"] for r in mart.build_mart(spark, tables, scratch).collect()}
    assert set(counts) == set(mart.DIMENSIONS + mart.FACTS)
    assert counts["fct_platform_campaign"] == reports.fct_platform_campaign(spark, tables).count()
    f3 = reports.fct_platform_campaign(spark, tables)
    stored = mart.read_mart_dataset(spark, "fct_platform_campaign", f3.schema, scratch)
    assert same_rows(stored, f3)
    assert same_rows(mart.best_campaign_from_fact(stored), reports.best_campaign_by_platform(spark, tables))
    # Rolled up from the stored fact, the platform fact and funnel equal their direct builds.
    assert same_rows(
        mart.read_mart_dataset(spark, "fct_platform", reports.fct_platform(spark, tables).schema, scratch),
        reports.fct_platform(spark, tables),
    )
    funnel = reports.fact_conversion_funnel(spark, tables)
    assert same_rows(mart.read_mart_dataset(spark, "fact_conversion_funnel", funnel.schema, scratch), funnel)
    first = Publication(spark, scratch).latest()
    mart.build_mart(spark, tables, scratch, verify=False)
    second = Publication(spark, scratch).latest()
    assert second > first
    again = mart.read_mart_dataset(spark, "fct_platform_campaign", f3.schema, scratch)
    assert same_rows(again, f3)


def test_date_range_read_prunes_months(spark, scratch):
    tables = data_dir("sf0.001")
    mart.build_mart(spark, tables, scratch, verify=False)
    f3 = reports.fct_platform_campaign(spark, tables)
    part = mart.read_mart_dataset(spark, "fct_platform_campaign", f3.schema, scratch, "2024-03-01", "2024-03-31")
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_month" in plan
    expected = f3.where((F.col("date") >= "2024-03-01") & (F.col("date") <= "2024-03-31"))
    assert same_rows(part, expected)


def test_merge_is_independent_of_batches_and_restarts(spark, scratch):
    tables = data_dir("sf0.001")
    want = pipelines.ingest_ad_metrics(spark, tables, f"{scratch}/full")
    coarse = pipelines.merge_ad_metrics_increments(spark, tables, ("2025-01-01",), f"{scratch}/coarse")
    assert same_rows(coarse, want)
    state = f"{scratch}/fine"
    raw = spark.read.parquet(f"{tables}/ad_metrics_daily.parquet")
    cuts = ("2023-07-01", "2024-01-01", "2024-07-01", "2025-01-01", "2025-07-01")
    # A run that stopped after two batches, then a restart over all of them.
    pipelines.merge_increments(spark, raw, state, cuts[:2])
    version = pipelines.merge_increments(spark, raw, state, cuts)
    pub = Publication(spark, state)
    assert same_rows(pipelines.read_clean(spark, pub, version), want)
    # Re-applying an already merged batch changes nothing.
    again = pipelines.merge_batch(pub, raw.where(F.col("loaded_at") < F.lit("2024-01-01").cast("timestamp")), "replay")
    assert same_rows(pipelines.read_clean(spark, pub, again), want)


def test_quarantine_and_clean_partition_the_records(spark, scratch):
    tables = data_dir("odd")
    clean = pipelines.ingest_ad_metrics(spark, tables, f"{scratch}/a")
    bad = pipelines.quarantine_ad_metrics(spark, tables, f"{scratch}/b")
    ids = spark.read.parquet(f"{tables}/ad_metrics_daily.parquet").select("record_id").distinct()
    assert clean.join(bad, "record_id").count() == 0
    assert clean.select("record_id").unionByName(bad.select("record_id")).distinct().count() == ids.count()


def test_stream_ingest_resumes_from_checkpoint(spark, scratch):
    tables = data_dir("sf0.001")
    want = pipelines.ingest_ad_metrics(spark, tables, f"{scratch}/full")
    first = jobs.stream_ad_metrics_ingest(spark, tables, f"{scratch}/stream")
    assert same_rows(first, want)
    # A restart over the same checkpoint finds nothing new and keeps the table.
    again = jobs.stream_ad_metrics_ingest(spark, tables, f"{scratch}/stream")
    assert same_rows(again, want)
    assert again.groupBy("record_id").count().where("count > 1").count() == 0


def test_streaming_daily_kpis_match_batch(spark, scratch):
    tables = data_dir("sf0.001")
    streamed = jobs.stream_platform_daily_kpis(spark, tables, f"{scratch}/daily")
    rows = reports.Dataset(spark, tables).hierarchy_rows()
    batch = rows.groupBy("date", "channel_id", "platform_name").agg(F.sum("cost_usd").cast("decimal(38,2)").alias("c"))
    assert same_rows(streamed.select("date", "channel_id", "platform_name", F.col("total_cost").alias("c")), batch)


def test_watermark_stream_drops_only_late_rows(spark, scratch):
    tables = data_dir("sf0.001")
    out = jobs.stream_platform_daily_kpis_watermark(spark, tables, state_dir=f"{scratch}/wm")
    raw = spark.read.parquet(f"{tables}/ad_metrics_daily.parquet")
    late = raw.where(~jobs.on_time(3))
    ds = reports.Dataset(spark, tables)
    attributed_late = ds.joiner.with_hierarchy(late, pre_aggregate=False).count()
    assert out.agg(F.sum("n_dropped")).first()[0] <= attributed_late
    on_time = pipelines.current_metrics(raw.where(jobs.on_time(3)))
    batch = ds.joiner.with_hierarchy(on_time).groupBy("date", "channel_id").agg(
        F.sum("cost_usd").cast("decimal(38,2)").alias("c")
    )
    assert same_rows(out.select("date", "channel_id", F.col("total_cost").alias("c")), batch)


def test_a_batch_rewrites_only_the_months_it_touches(spark, scratch):
    tables = data_dir("sf0.001")
    raw = spark.read.parquet(f"{tables}/ad_metrics_daily.parquet")
    state = f"{scratch}/months"
    first = pipelines.merge_increments(spark, raw, state, ("2025-07-01",))
    pub = Publication(spark, state)
    owners = pipelines.manifest(spark, pub, first)
    # The last batch (loaded from July 2025 on) leaves the 2023 months of the first batch in place.
    early = [v for (dataset, part), v in owners.items() if dataset == "records" and part.startswith("2023-")]
    assert early and all(v < first for v in early)
    assert any(v == first for v in owners.values())
    want = pipelines.ingest_ad_metrics(spark, tables, f"{scratch}/full")
    assert same_rows(pipelines.read_clean(spark, pub, first), want)
    # A date-range read of the clean table reads only the months of the range.
    march = pipelines.read_clean(spark, pub, first, "2024-03-01", "2024-03-31")
    assert all("/part=2024-03/" in f for f in march.inputFiles())
    assert same_rows(march, want.where((F.col("date") >= "2024-03-01") & (F.col("date") <= "2024-03-31")))


def test_mart_build_refuses_to_commit_a_wrong_fact(spark, scratch, monkeypatch):
    import pytest

    tables = data_dir("sf0.001")
    real = mart.best_campaign_from_fact
    # Simulate a fact that lost the top campaign of one platform.
    monkeypatch.setattr(mart, "best_campaign_from_fact", lambda fact: real(fact).limit(1))
    with pytest.raises(RuntimeError):
        mart.build_mart(spark, tables, scratch)
    assert Publication(spark, scratch).latest() is None


def test_a_batch_is_dealt_out_by_month_once(spark, scratch, monkeypatch):
    """The clean rows come from files that hold one month each and are not shuffled again."""
    dealt, hint = [], type(spark.range(0)).hint
    monkeypatch.setattr(type(spark.range(0)), "hint", lambda df, *args: dealt.append(args) or hint(df, *args))
    clean = pipelines.ingest_ad_metrics(spark, data_dir("sf0.001"), scratch)
    assert len(dealt) == 1 and clean.count() > 0


def test_facts_are_summed_from_stored_ad_days_without_a_shuffle(spark, scratch):
    tables = AdTables(spark, write_fixture(spark, f"{scratch}/tables"))
    joiner, pub = Joiner(tables), Publication(spark, f"{scratch}/mart")
    ad_day = mart.store_ad_days(pub, pub.begin(), current_metrics(tables.metrics))
    plain = compact_ad_day(current_metrics(tables.metrics))
    for build in (facts.platform_campaign_fact, facts.creative_fact):
        fact = build(joiner, ad_day)
        assert "hashpartitioning(date" not in fact._jdf.queryExecution().executedPlan().toString()
        assert same_rows(fact.drop(SPAN_COLUMN), build(joiner, plain))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("by_span")]


def test_a_refresh_resolves_records_once_and_follows_moved_ones(spark, scratch):
    rows = [
        *METRICS,
        _m(20, 1, "2025-05-01", 100, 10, 1, "7.00", "9.00"),
        _m(20, 1, "2025-05-04", 100, 10, 1, "7.00", "9.00"),  # the record moved to another date long before
        _m(21, 2, "2025-05-01", 50, 5, 1, "3.00", "4.00", loaded_hours=24 * 200),  # late, so its date is built again
    ]
    tables = write_fixture(spark, f"{scratch}/tables", rows)
    dates = pipelines.refresh_mart_late_data(spark, tables, mart_dir=f"{scratch}/mart")
    assert [str(r["date"]) for r in dates.collect()] == ["2025-05-01"]
    want = reports.fct_overall(spark, tables)
    assert same_rows(mart.read_mart_dataset(spark, "fct_overall", want.schema, f"{scratch}/mart"), want)
    first = Publication(spark, f"{scratch}/mart").commits().agg(F.min("version")).first()[0]
    assert spark.read.parquet(f"{scratch}/mart/v={first}/_ad_day").count() > 0
