"""Laws of the analyses: forecasts, effects, overlaps, conformed text, slices and alerts."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spendscope.operators import slices
from spendscope.operators.attribution import marginal_returns
from spendscope.operators.click_effects import ATTRIBUTES, click_effects
from spendscope.operators.conform import TEXT_COLUMNS
from spendscope.operators.forecast import revenue_forecast
from spendscope.operators.significance import creative_tests
from spendscope.plans import analysis, reports
from spendscope.plans.storage import Publication, read_dataset
from tests.compare import data_dir
from tests.fixture import write_fixture


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_no_worse_than_last_week(spark, folder):
    rows = analysis.revenue_forecast(spark, data_dir(folder)).collect()
    channels = {r.channel_id for r in rows}
    assert len(rows) == 56 * len(channels) and all(math.isfinite(r.forecast) for r in rows)
    back = [r for r in rows if r.is_backtest]
    missed = sum(abs(r.forecast - float(r.actual_revenue)) for r in back)
    assert missed <= 1.1 * sum(abs(r.baseline - float(r.actual_revenue)) for r in back)


def test_forecast_uses_only_days_before_its_window(spark):
    rows = reports.Dataset(spark, data_dir("sf0.001")).hierarchy_rows().select("channel_id", "date", "revenue_usd")
    last = rows.agg(F.max("date")).first()[0]
    changed = rows.withColumn("revenue_usd", F.when(F.datediff(F.lit(last), "date") < 28, 5000).otherwise(F.col("revenue_usd")).cast("decimal(18,2)"))
    a, b = (
        {(r.channel_id, r.date): (r.forecast, r.baseline) for r in revenue_forecast(x).where("is_backtest").collect()}
        for x in (rows, changed)
    )
    assert a == b


def test_effects_add_up_to_the_change_in_roi(spark):
    tables = data_dir("sf0.001")
    effects = analysis.roi_change_attribution(spark, tables).agg(F.sum(F.col("mix_effect") + F.col("performance_effect"))).first()[0]
    sums = reports.Dataset(spark, tables).hierarchy_rows().groupBy(F.year("date")).agg(F.sum("cost_usd"), F.sum("revenue_usd")).collect()
    roi = {year: float(revenue / cost - 1) * 100 for year, cost, revenue in sums}
    assert effects == pytest.approx(roi[2025] - roi[2024])


def test_ties_and_single_ads_in_creative_tests(spark):
    rows = [  # ad, creative type, copy, clicks, impressions
        (1, "Image", "B", 10, 100), (2, "Image", "B", 30, 300), (3, "Image", "A", 10, 100), (4, "Image", None, 4, 100),
        (5, "Image", None, 0, 100), (6, "Image", "C", 1, 0), (7, "Video", "A", None, None),
    ]
    df = spark.createDataFrame(rows, "ad_id long, creative_type string, copy_variant string, clicks long, impressions long")
    got = {(r.creative_type, r.member): tuple(r[3:]) for r in creative_tests(df, ("copy_variant",)).collect()}
    error = 100 * math.sqrt(2 * (2**2 + 2**2)) / 200
    assert got["Image", "A"] == (1, 10.0, None, None, None)
    assert got["Image", "B"] == (2, 10.0, 0.0, None, None)
    assert got["Image", None] == (2, 2.0, pytest.approx(error), None, None)
    assert got["Image", "C"] == (0, None, None, None, None) == got["Video", "A"]


def test_two_audiences_of_one_segment_count_once(spark, scratch):
    rows = analysis.audience_overlap(spark, write_fixture(spark, f"{scratch}/t")).collect()
    assert rows == []  # ad 1 has two audiences, both free and in one region


def test_scaling_a_campaign_leaves_the_elasticity(spark):
    rows = reports.Dataset(spark, data_dir("sf0.001")).hierarchy_rows().select("channel_id", "campaign_id", "date", "cost_usd", "revenue_usd")
    busiest = rows.groupBy("campaign_id").count().orderBy(F.desc("count")).first()[0]
    scaled = rows.withColumn("cost_usd", (F.col("cost_usd") * F.when(F.col("campaign_id") == busiest, 3).otherwise(1)).cast("decimal(18,2)"))
    a, b = ({r.channel_id: r.elasticity for r in marginal_returns(x).collect()} for x in (rows, scaled))
    assert a == pytest.approx(b)


def test_conformed_tables_change_no_more(spark, scratch):
    source = data_dir("odd")
    found = analysis.conform_dimensions(spark, source, f"{scratch}/once")
    assert found.where("value <> conformed").count() > 0
    pub = Publication(spark, f"{scratch}/once")
    clean = f"{pub.root}/v={pub.latest()}"
    again = analysis.conform_dimensions(spark, clean, f"{scratch}/twice")
    assert again.where("value <> conformed").count() == 0
    for name, columns in TEXT_COLUMNS.items():
        before, after = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (source, clean))
        assert after.columns == before.columns
        rest = [c for c in before.columns if c not in columns]
        assert sorted(map(repr, before.select(rest).collect())) == sorted(map(repr, after.select(rest).collect()))


def test_slices_add_up_to_the_scorecard(spark):
    tables = data_dir("sf0.001")
    analysis.page_slices(spark, tables)
    stored = read_dataset(spark, "page_slices")
    whole = reports.campaign_scorecard(spark, tables).unionByName(reports.creative_scorecard(spark, tables))
    want = {(r.level, r.member): (r.total_clicks, r.total_cost) for r in whole.collect()}
    for slicer in slices.SLICERS:
        sums = stored.where(F.col("slicer") == slicer).groupBy("level", "member").agg(F.sum("total_clicks"), F.sum("total_cost"))
        got = {(level, member): (clicks, cost) for level, member, clicks, cost in sums.collect()}
        assert {k: got[k] for k in want} == want
    one = stored.where("slicer = 'creative_type' and slicer_value = 'Video' and level = 'objective'").drop("slicer", "slicer_value")
    page = analysis.sliced_page(spark, tables, ["objective"], {"creative_type": ["Video"]})
    assert sorted(map(repr, one.collect())) == sorted(map(repr, page.select(*one.columns).collect()))
    with pytest.raises(ValueError, match="levels"):
        analysis.sliced_page(spark, tables, ["objective", "resolution"])


def test_each_losing_slice_is_listed_or_lies_in_a_listed_one(spark):
    rows = [(p, c, "EU", "Image", o, cost, revenue) for p, c, o, cost, revenue in [
        ("a", "x", None, 10, 5), ("a", "y", "s", 10, 30), ("b", "x", "s", 10, 9), ("b", "z", None, 10, 12), ("b", "z", "s", 0, None)]]
    schema = ", ".join(f"{c} string" for c in slices.SLICERS) + ", cost_usd long, revenue_usd long"
    got = slices.losing_slices(spark.createDataFrame(rows, schema).withColumn("weight", F.lit(1))).collect()
    sums = defaultdict(lambda: [0, 0])
    for row in rows:
        for mask in range(32):
            key = tuple((i, row[i]) for i in range(5) if mask >> i & 1)
            sums[key][0] += row[5]
            sums[key][1] += row[6] or 0
    losing = {frozenset(k) for k, (cost, revenue) in sums.items() if revenue < cost}
    widest = {k for k in losing if not any(w < k for w in losing)}
    held = {frozenset((i, r[c]) for i, c in enumerate(slices.SLICERS) if c in r.slicers.split(",")) for r in got}
    assert held == widest and len(got) == len(widest) > 1


def check_click_effects(rows):
    """Recompute expected clicks from the effects and compare each member's sums."""
    found = {(r.attribute, r.member): r for r in click_effects(rows).collect()}
    combos = rows.groupBy(*ATTRIBUTES).agg(F.sum("impressions").alias("i"), F.sum("clicks").alias("c")).where("i > 0 and c >= 0").collect()
    sums = defaultdict(lambda: [0, 0, 0.0])
    plain = [r.i * math.prod(found[a, r[a]].effect for a in ATTRIBUTES) for r in combos]
    constant = sum(r.c for r in combos) / sum(plain)
    for r, n in zip(combos, plain):
        for a in ATTRIBUTES:
            for at, value in enumerate((r.i, r.c, n * constant)):
                sums[a, r[a]][at] += value
    assert sums.keys() == found.keys()
    for key, (shown, clicks, expected) in sums.items():
        assert (found[key].total_impressions, found[key].total_clicks) == (shown, clicks)
        assert expected == pytest.approx(clicks, rel=1e-3)
        assert (found[key].effect == 0) == (clicks == 0)
    for a in ATTRIBUTES:
        own = [r for r in found.values() if r.attribute == a]
        assert sum(r.effect * r.total_impressions for r in own) == pytest.approx(sum(r.total_impressions for r in own), rel=1e-3)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_expected_clicks_add_up_for_each_member(spark, folder):
    check_click_effects(reports.Dataset(spark, data_dir(folder)).hierarchy_rows())


def test_click_effects_of_known_factors_and_odd_rows(spark):
    platforms, copies = {"p": 1.0, "q": 3.0, None: 2.0}, {"A": 1.0, "a": 0.5, None: 4.0}
    rows = [(p, "o", "t", "c", v, "x", 1000 * (1 + len(p or "") + 3 * (v == "A")), x * y) for p, x in platforms.items() for v, y in copies.items()]
    rows = [(*r[:6], r[6], int(r[6] * r[7] / 10)) for r in rows]
    schema = ", ".join(f"{a} string" for a in ATTRIBUTES) + ", impressions long, clicks long"
    found = check_click_effects(spark.createDataFrame(rows, schema))
    for attribute, factors in (("platform_name", platforms), ("copy_variant", copies)):
        base = next(iter(factors))
        for member, factor in factors.items():
            assert found[attribute, member].effect / found[attribute, base].effect == pytest.approx(factor, rel=1e-2)

    # A member without clicks, a pair without clicks, and combinations that do not count.
    odd = [("r", "o", "t", "c", "A", "x", 500, 0), ("p", "o2", "t", "c", "A", "x", 500, 0), ("q", "o2", "t", "c", "A", "x", 500, 9),
           ("s", "o", "t", "c", "A", "x", 0, 5), ("s", "o", "t", "c", "A", "y", 9, None), ("s", "o", "t", "c", "B", "x", 9, -1)]
    found = check_click_effects(spark.createDataFrame(rows + odd, schema))
    assert found["platform_name", "r"].effect == 0 and ("platform_name", "s") not in found
    assert [r.effect for r in click_effects(spark.createDataFrame(odd[:1], schema)).collect()] == [None] * 6
    assert click_effects(spark.createDataFrame([], schema)).collect() == []
