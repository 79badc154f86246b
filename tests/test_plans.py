"""Physical-plan properties and the shuffle-join path used for large dimensions."""

import pytest

import spendscope.operators.joins as joins
from spendscope.operators import facts
from spendscope.plans import reports
from tests.compare import assert_same, data_dir, query_and_sql


def plan_of(df) -> str:
    """The final physical plan after adaptive execution ran the query."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    """Force every join to shuffle, as when the dimensions outgrow the broadcast bound."""
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


SHUFFLE_PATH_QUERIES = [
    "best_platform_by_channel_type",
    "best_campaign_by_platform",
    "best_campaign_by_platform_even",
    "fct_platform_campaign",
    "fct_overall",
    "fact_creative",
    "roi_decline_by_month",
    "kpi_summary",
    "unattributed_spend",
]


STORED_FACTS = {
    "best_campaign_by_platform": facts.platform_campaign_fact,
    "fct_platform_campaign": facts.platform_campaign_fact,
    "fct_overall": facts.overall_fact,
    "fact_creative": facts.creative_fact,
}


@pytest.mark.parametrize("name", SHUFFLE_PATH_QUERIES)
def test_shuffle_path_gives_the_same_result(spark, no_broadcast, name):
    tables = data_dir("odd")
    query, sql = query_and_sql(name)
    result = query(spark, tables)
    # A stored result is a plain scan; the joins are in the fact that was stored.
    built = STORED_FACTS.get(name)
    ds = reports.Dataset(spark, tables)
    plan = plan_of(built(ds.joiner, ds.current) if built else result)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert_same(result, tables, sql)


def test_small_dimensions_are_broadcast(spark):
    plan = plan_of(reports.best_platform_by_channel_type(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_no_python_in_report_plans(spark):
    tables = data_dir("sf0.001")
    ds = reports.Dataset(spark, tables)
    built = [facts.platform_campaign_fact(ds.joiner, ds.current), facts.creative_fact(ds.joiner, ds.current)]
    for df in [*built, reports.benchmark_lift(spark, tables), reports.roi_growth_by_quarter(spark, tables)]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_year_comparison_scans_the_feed_once(spark):
    df = reports.roi_decline_by_month(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert plan.count("ad_metrics_daily.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_funnel_groups_the_fact_once(spark):
    ds = reports.Dataset(spark, data_dir("sf0.001"))
    plan = plan_of(facts.conversion_funnel(ds.joiner, ds.current))
    assert plan.count("ad_metrics_daily.parquet") == 1
    assert "Expand" in plan


def test_bound_checks_follow_the_rows_and_the_bound(spark, scratch):
    path = f"{scratch}/t"
    spark.range(5).write.parquet(path)
    assert joins.row_bounds({"t": spark.read.parquet(path)}, 10) == {"t": True}
    assert joins.row_bounds({"t": spark.read.parquet(path)}, 3) == {"t": False}
    # A rewritten table is counted again.
    spark.range(50).write.mode("overwrite").parquet(path)
    assert joins.row_bounds({"t": spark.read.parquet(path)}, 10) == {"t": False}
    assert joins.row_bounds({"m": spark.range(20)}, 10) == {"m": False}
    assert joins.row_bounds({"m": spark.range(5)}, 10) == {"m": True}


def test_copies_of_one_record_fold_before_the_shuffle(spark):
    import datetime as dt
    from decimal import Decimal

    from spendscope.operators.cleaning import current_metrics
    from spendscope.sources.schemas import METRIC_SCHEMA

    # Made-up feed: record 1 is delivered 300 times (a third of all rows), then restated once.
    day, t0 = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2, 6)
    copy = (1, 10, day, 100, 5, 1, Decimal("2.00"), Decimal("9.00"), t0)
    rows = [copy] * 300 + [(1, 10, day, 100, 6, 1, Decimal("2.50"), Decimal("9.50"), t0 + dt.timedelta(days=3))]
    rows += [(i, 20, day, 50, 2, None, Decimal("1.00"), None, t0) for i in range(2, 601)]
    raw = spark.createDataFrame(rows, METRIC_SCHEMA).repartition(4)
    current = current_metrics(raw)
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max_by") > plan.index("Exchange hashpartitioning(record_id")
    got = {r["record_id"]: r for r in current.collect()}
    assert len(got) == 600
    assert got[1]["clicks"] == 6 and got[1]["cost_usd"] == Decimal("2.50")


def test_mart_builds_on_the_shuffle_path(spark, no_broadcast, scratch):
    from spendscope.plans import mart
    from tests.test_pipelines import same_rows

    tables = data_dir("odd")
    counts = {r["dataset"]: r["n_rows"] for r in mart.build_mart(spark, tables, scratch).collect()}
    f3 = reports.fct_platform_campaign(spark, tables)
    assert counts["fct_platform_campaign"] == f3.count()
    stored = mart.read_mart_dataset(spark, "fct_platform_campaign", f3.schema, scratch)
    assert same_rows(stored, f3)
    creative = reports.fact_creative(spark, tables)
    stored_creative = mart.read_mart_dataset(spark, "fact_creative", creative.schema, scratch)
    assert sorted_rows(stored_creative) == sorted_rows(creative)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_names_stay_out_of_the_fact_shuffles(spark, no_broadcast):
    """Rows of the feed carry one number for all names while they are summed."""
    data = reports.Dataset(spark, data_dir("sf0.001"))
    for build in (facts.creative_fact, facts.platform_campaign_fact):
        plan = plan_of(build(data.joiner, data.current))
        sums = [line for line in plan.splitlines() if "HashAggregate(keys=[date" in line]
        assert sums and all("combination" in line and "campaign_name" not in line for line in sums)
