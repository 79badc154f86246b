"""Golden results on the hand-made fixture, including row order."""

from decimal import Decimal

import pytest

from spendscope.plans import dimensions as dims
from spendscope.plans import reports as rp
from tests.fixture import METRICS, replace_metric, write_fixture


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("tiny")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def rounded(df, places=2):
    return [tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_best_platform_by_channel_type(spark, tiny):
    assert rows(rp.best_platform_by_channel_type(spark, tiny)) == [("Search", "Gamma", 400.0), ("Social", "Alpha", 180.0)]


def test_best_campaign_by_platform_counts_audience_fanout(spark, tiny):
    # Beta's only ad has no audience, so Beta vanishes; Spring wins only because ad 1 counts twice.
    assert rows(rp.best_campaign_by_platform(spark, tiny)) == [("Gamma", "Brand", 400.0), ("Alpha", "Spring", 216.67)]


def test_best_campaign_by_platform_even_split(spark, tiny):
    assert rows(rp.best_campaign_by_platform_even(spark, tiny)) == [("Gamma", "Brand", 400.0), ("Alpha", "Summer", 190.0)]


def test_best_copy_keeps_ties(spark, tiny):
    got = sorted((r["creative_type"], r["copy_variant"], r["ctr"], r["ranking"]) for r in rp.best_copy_by_creative_type(spark, tiny).collect())
    assert got == [("Image", "A", 5.0, 1), ("Image", "B", 5.0, 1), ("Video", "B", 3.0, 1)]


def test_best_cta_keeps_ties(spark, tiny):
    got = sorted((r["creative_type"], r["call_to_action"], round(r["ctr"], 9)) for r in rp.best_cta_by_creative_type(spark, tiny).collect())
    assert got == [("Image", "Buy Now", 5.0), ("Image", "Sign Up", 5.0), ("Video", "Sign Up", 3.5)]


def test_best_channel_type_ranks_by_revenue_by_default(spark, tiny):
    assert rounded(rp.best_channel_type_by_objective(spark, tiny)) == [("Sales", "Social", 175.0), ("Leads", "Social", 63.33)]
    assert rounded(rp.best_channel_type_by_objective_roi(spark, tiny)) == [("Sales", "Search", 400.0), ("Leads", "Social", 63.33)]


def test_year_over_year(spark, tiny):
    assert rounded(rp.roi_decline_by_month(spark, tiny)) == [("Alpha", 1, -83.33), ("Beta", 2, -200.0)]
    assert rounded(rp.roi_growth_by_month(spark, tiny)) == [("Gamma", 3, 66.67)]
    assert rounded(rp.roi_growth_by_quarter(spark, tiny)) == [("Gamma", 1, 66.67)]
    assert rounded(rp.roi_decline_by_quarter(spark, tiny)) == [("Beta", 1, -200.0), ("Alpha", 1, -83.33)]


def test_abs_base_reads_a_sign_flip_as_growth(spark, tiny):
    got = {(r["platform_name"], r["month"]): round(r["change_pct"], 2) for r in rp.roi_change_by_month_abs_base(spark, tiny).collect()}
    assert got[("Beta", 2)] == 200.0


def test_dimension_sizes(spark, tiny):
    sizes = [
        dims.dim_date(spark, tiny).count(),
        dims.dim_user_type(spark, tiny).count(),
        dims.dim_region(spark, tiny).count(),
        dims.dim_platform(spark, tiny).count(),
        dims.dim_campaigns(spark, tiny).count(),
        dims.dim_objective(spark, tiny).count(),
        dims.dim_targeting_type(spark, tiny).count(),
        dims.dim_bridge_campaign(spark, tiny).count(),
    ]
    assert sizes == [7, 2, 2, 3, 4, 2, 3, 5]
    assert dims.dim_bridge_campaign(spark, tiny).distinct().count() == 4


def _cost(df, column):
    return sum(r[column] for r in df.collect())


def test_fact_totals(spark, tiny):
    f3 = rp.fct_platform_campaign(spark, tiny)
    assert f3.count() == 5 and _cost(f3, "platform_cost") == Decimal("420.00")
    free = f3.where("user_type = 'Free Users'")
    assert _cost(free, "platform_cost") == Decimal("200.00")
    f1 = rp.fct_platform(spark, tiny)
    assert f1.count() == 5 and _cost(f1, "platform_cost") == Decimal("420.00")
    assert {r["user_type"] for r in f1.collect()} == {"Free User", "Paid User"}
    f2 = rp.fct_overall(spark, tiny)
    assert f2.count() == 6 and _cost(f2, "overall_cost") == Decimal("425.00")
    f5 = rp.fact_creative(spark, tiny)
    assert f5.count() == 5 and _cost(f5, "total_cost") == Decimal("520.00")


def test_funnel_keeps_null_sums(spark, tiny):
    f4 = rp.fact_conversion_funnel(spark, tiny)
    assert f4.count() == 15
    assert f4.where("values IS NULL").count() == 1


def test_zero_cost_gives_null_not_error(spark, tmp_path):
    metrics = replace_metric(replace_metric(METRICS, 4, cost_usd="0.00"), 5, cost_usd="0.00")
    folder = write_fixture(spark, str(tmp_path), metrics)
    assert rows(rp.best_platform_by_channel_type(spark, folder)) == [("Search", "Gamma", 400.0), ("Social", "Alpha", 180.0)]
    kpis = {r["campaign_id"]: r["roi"] for r in rp.kpi_roi(spark, folder).collect()}
    assert kpis[20] is None


def test_zero_base_roi_drops_the_change(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path), replace_metric(METRICS, 6, revenue_usd="10.00"))
    assert rp.roi_growth_by_month(spark, folder).count() == 0
    assert rp.roi_growth_by_quarter(spark, folder).count() == 0


def test_kpi_summary_counts_each_row_once(spark, tiny):
    (r,) = rp.kpi_summary(spark, tiny).collect()
    assert r["total_cost"] == Decimal("520.00")
    assert r["total_revenue"] == Decimal("1140.00")
    assert round(r["roi"], 6) == round((1140 - 520) / 520 * 100, 6)
    assert round(r["cpm"], 6) == round(520 / 7000 * 1000, 6)


def test_unattributed_spend_finds_the_unknown_ad(spark, tiny):
    got = rows(rp_unattributed(spark, tiny))
    assert got == [(2024, 1, "ad", 1, Decimal("5.00"), Decimal("0.00"))]


def rp_unattributed(spark, folder):
    return dims.unattributed_spend(spark, folder)


def test_executive_scorecard_total_row(spark, tiny):
    out = {(r["platform_name"], r["is_total"]): r for r in rp.executive_scorecard(spark, tiny).collect()}
    assert out[(None, True)]["total_cost"] == Decimal("420.00")
    assert sum(r["total_cost"] for k, r in out.items() if not k[1]) == Decimal("420.00")


def test_slicer_on_missing_column_raises(spark, tiny):
    with pytest.raises(ValueError):
        rp.sliced_kpis(spark, tiny, slicers={"resolution": ["1080x1080"]})
    sliced = rp.sliced_kpis(spark, tiny, slicers={"region": ["EU"], "user_type": ["Free Users"]})
    assert [(r["platform_name"], r["total_cost"]) for r in sliced.collect()] == [("Alpha", Decimal("200.00"))]
