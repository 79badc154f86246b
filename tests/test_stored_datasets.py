"""Named datasets: stored when built, read back by name and by date range."""

import datetime as dt

import pytest

from spendscope.plans import dimensions, reports
from spendscope.plans.storage import read_dataset
from tests.compare import data_dir

DIMENSIONS = [
    "dim_date",
    "dim_date_complete",
    "dim_user_type",
    "dim_region",
    "dim_platform",
    "dim_campaigns",
    "dim_objective",
    "dim_targeting_type",
    "dim_bridge_campaign",
]
FACTS = ["fct_platform", "fct_overall", "fct_platform_campaign", "fact_conversion_funnel", "fact_creative"]


def same(a, b) -> bool:
    return a.columns == b.columns and sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimension_is_read_back_by_name(spark, name):
    built = getattr(dimensions, name)(spark, data_dir("odd"))
    assert built.count() > 0
    assert same(read_dataset(spark, name), built)


@pytest.mark.parametrize("name", FACTS)
def test_fact_is_read_back_by_name_and_date_range(spark, name):
    built = getattr(reports, name)(spark, data_dir("odd"))
    assert same(read_dataset(spark, name), built)
    start, end = dt.date(2024, 3, 10), dt.date(2024, 6, 5)
    some = read_dataset(spark, name, start, end)
    assert same(some, built.where(built.date.between(start, end)))
    assert 0 < some.count() < built.count()


def test_missing_dataset_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, "never_stored")
