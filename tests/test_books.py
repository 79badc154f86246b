"""Monthly closes, accruals and the reconciliation of stored facts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendscope.plans import books, dimensions, mart, pipelines, reports
from spendscope.plans.storage import SPAN_COLUMN, Publication, read_parts, work_root, write_parts
from spendscope.sources.schemas import DIMENSION_TABLES
from tests.compare import data_dir
from tests.fixture import METRICS, replace_metric, write_fixture


def table_folder(spark, source, folder, metrics):
    for name in DIMENSION_TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    metrics.write.parquet(f"{folder}/ad_metrics_daily.parquet")
    return folder


def closes(df):
    return {(r.close_month, r.channel_id): tuple(r[2:]) for r in df.collect()}


def test_closes_stay_and_the_next_run_goes_on(spark, scratch):
    source = data_dir("sf0.001")
    feed = spark.read.parquet(f"{source}/ad_metrics_daily.parquet")
    early = table_folder(spark, source, f"{scratch}/early", feed.where("loaded_at < '2024-06-11'"))
    first = closes(books.monthly_close(spark, early, f"{scratch}/closes"))
    both = closes(books.monthly_close(spark, source, f"{scratch}/closes"))
    assert max(month for month, _ in first) == dt.date(2024, 6, 1)
    assert {k: both[k] for k in first} == first and len(both) > len(first)
    # Rows of June that came after its close are booked in July, so nothing is lost.
    whole = closes(books.monthly_close(spark, source, f"{scratch}/other"))
    assert {k: v for k, v in both.items() if k[0] > dt.date(2024, 7, 1)} == {k: v for k, v in whole.items() if k[0] > dt.date(2024, 7, 1)}
    assert closes(books.monthly_close(spark, source, f"{scratch}/closes")) == both
    totals = reports.Dataset(spark, source).hierarchy_rows().groupBy("channel_id").agg(F.sum("cost_usd"), F.sum("revenue_usd"))
    for channel, cost, revenue in totals.collect():
        mine = [v for (_, c), v in both.items() if c == channel]
        assert (sum(v[0] + v[2] for v in mine), sum(v[1] + v[3] for v in mine)) == (cost, revenue)


def test_no_rows_have_no_closes(spark, scratch):
    tables = write_fixture(spark, f"{scratch}/t", metrics=[])
    assert books.monthly_close(spark, tables).count() == 0
    assert books.close_accruals(spark, tables).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_accruals_come_closer_than_what_was_known(spark, folder):
    tables = data_dir(folder)
    rows = books.close_accruals(spark, tables).collect()
    later = sorted({r.month for r in rows})[6:]
    for c in ("cost", "revenue"):
        used = [r for r in rows if r.month in later]
        missed = sum(abs(r[f"expected_{c}"] - float(r[f"final_{c}"])) for r in used)
        assert missed <= 0.8 * sum(abs(float(r[f"known_{c}"] - r[f"final_{c}"])) for r in used)
    # A close knows of its own month what an accrual starts from.
    known = {(r.month, r.channel_id): (r.known_cost, r.known_revenue) for r in rows}
    for (month, channel), values in closes(books.monthly_close(spark, tables)).items():
        assert known.get((month, channel), (0, 0)) == values[:2]


def test_accruals_ignore_rows_that_came_later(spark, scratch):
    source, end = data_dir("sf0.001"), dt.date(2024, 5, 1)
    feed = spark.read.parquet(f"{source}/ad_metrics_daily.parquet")
    changed = feed.withColumn("cost_usd", F.when(F.col("loaded_at") >= "2024-06-01", F.col("cost_usd") * 7).otherwise(F.col("cost_usd")).cast("decimal(18,2)"))
    other = table_folder(spark, source, f"{scratch}/t", changed)
    expected = [
        {(r.month, r.channel_id): r.expected_cost for r in books.close_accruals(spark, t).where(F.col("month") <= F.lit(end)).collect()}
        for t in (source, other)
    ]
    assert expected[0] == pytest.approx(expected[1])


def test_reconciliation_reads_the_stored_facts(spark, scratch):
    tables = write_fixture(spark, f"{scratch}/tables")
    mart.build_mart(spark, tables, f"{scratch}/mart")
    lines = {(r.dataset, r.measure): r for r in books.mart_reconciliation(spark, tables, f"{scratch}/mart").collect()}
    assert len(lines) == 23
    assert lines["fct_platform", "cost"].no_hierarchy == 5 and lines["fct_overall", "cost"].no_hierarchy == 0
    # One metric row changes after the build: the stored facts no longer match the feed.
    changed = write_fixture(spark, f"{scratch}/changed", replace_metric(METRICS, 2, clicks=101))
    with pytest.raises(ValueError, match="fct_overall.clicks"):
        books.mart_reconciliation(spark, changed, f"{scratch}/mart")


def test_a_damaged_fact_is_an_error(spark, scratch):
    tables = write_fixture(spark, f"{scratch}/tables")
    pub = Publication(spark, f"{scratch}/mart")
    mart.build_mart(spark, tables, pub.root)
    parts = read_parts(pub, pub.latest())
    lost = min(part for part in parts if part[0] == "fact_creative")
    damaged = pub.begin()
    write_parts(pub, damaged, {k: v for k, v in parts.items() if k != lost})
    pub.commit(damaged, "damaged")
    with pytest.raises(ValueError, match="fact_creative"):
        books.mart_reconciliation(spark, tables, pub.root)


def test_a_refreshed_mart_is_whole_and_writes_only_touched_months(spark, scratch):
    source, cutoff = data_dir("sf0.001"), dt.datetime(2025, 9, 20, tzinfo=dt.timezone.utc)
    feed = spark.read.parquet(f"{source}/ad_metrics_daily.parquet")
    early = table_folder(spark, source, f"{scratch}/early", feed.where(F.col("loaded_at") <= F.lit(cutoff)))
    pub = Publication(spark, f"{scratch}/mart")
    mart.build_mart(spark, early, pub.root)
    built = read_parts(pub, pub.latest())
    dates = pipelines.refresh_mart_late_data(spark, source, cutoff, pub.root)
    touched = {f"{r.date:%Y-%m}-01" for r in dates.collect()}
    refreshed = read_parts(pub, pub.latest())
    new = {k for k, owner in refreshed.items() if owner == pub.latest()}
    assert {part for name, part in new if name != "dim_date"} == touched < {part for name, part in built if name in mart.FACTS}
    books.mart_reconciliation(spark, source, pub.root)
    for name in [*mart.DIMENSIONS, *mart.FACTS]:
        want = getattr(reports if name in mart.FACTS else dimensions, name)(spark, source)
        got = mart.read_mart_dataset(spark, name, want.schema, pub.root)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_reconciled_facts_come_from_rows_gathered_by_date(spark, scratch):
    assert books.mart_reconciliation(spark, write_fixture(spark, scratch)).count() == 23
    stored = spark.read.parquet(f"{work_root(spark)}/mart_reconciliation/*/*/_ad_day")
    assert SPAN_COLUMN in stored.columns
