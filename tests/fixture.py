"""A tiny hand-made dataset with known answers.

All rows are made up for the tests. Besides the plain cases it holds the
awkward ones: an ad with two audiences and two assets, an ad without an
audience, an ad without assets, a metric row for an ad missing from ads, an
exact copy of a metric record and a record restated with a later loaded_at.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendscope.sources.schemas import SCHEMAS

CHANNELS = [(1, "Alpha", "Social"), (2, "Beta", "Social"), (3, "Gamma", "Search")]
CAMPAIGNS = [(10, 1, "Spring", "Sales"), (11, 1, "Summer", "Leads"), (20, 2, "Launch", "Leads"), (30, 3, "Brand", "Sales")]
AD_GROUPS = [(100, 10, "Interest"), (101, 10, "Interest"), (110, 11, "Lookalike"), (200, 20, "Interest"), (300, 30, "Keyword")]
ADS = [
    (1, 100, "Image", "A", "Sign Up"),
    (2, 101, "Image", "B", "Buy Now"),
    (3, 110, "Video", "A", "Sign Up"),
    (4, 200, "Video", "B", "Buy Now"),
    (5, 300, "Video", "B", "Sign Up"),
    (5, 300, "Video", "B", "Sign Up"),
]
AUDIENCES = [(1, "Free Trial", "EU"), (2, "Ad-Free Plan", "EU"), (3, "freemium", "US"), (4, None, "US")]
AD_AUDIENCES = [(1, 1), (1, 2), (2, 3), (3, 4), (5, 3), (9, 3), (1, 1)]
ASSETS = [(1, "1080x1080"), (1, "1920x1080"), (2, "1080x1080"), (4, "1080x1080"), (5, "1920x1080")]


def _money(x):
    return None if x is None else Decimal(x)


def _m(record_id, ad_id, day, impressions, clicks, conversions, cost, revenue, loaded_hours=30):
    date = dt.date.fromisoformat(day)
    loaded = dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=loaded_hours)
    return (record_id, ad_id, date, impressions, clicks, conversions, _money(cost), _money(revenue), loaded)


METRICS = [
    _m(1, 1, "2024-01-15", 1000, 50, 5, "100.00", "400.00"),
    _m(2, 2, "2025-01-15", 2000, 100, 8, "100.00", "150.00"),
    _m(3, 3, "2024-04-10", 1000, 20, 2, "100.00", "290.00"),
    _m(4, 4, "2024-02-10", 1000, 10, 1, "100.00", "50.00"),
    _m(5, 4, "2025-02-10", 1000, 30, 3, "100.00", "150.00"),
    _m(6, 5, "2024-03-05", 500, 20, 2, "10.00", "40.00"),
    _m(7, 5, "2025-03-05", 500, 30, None, "10.00", "60.00"),
    _m(8, 9, "2024-01-15", 100, 1, 0, "5.00", "0.00"),
    # An exact copy of record 1, delivered twice.
    _m(1, 1, "2024-01-15", 1000, 50, 5, "100.00", "400.00"),
    # The first version of record 3, replaced by the row above that loads later.
    _m(3, 3, "2024-04-10", 900, 10, 1, "999.00", "1.00", loaded_hours=20),
]


def write_fixture(spark, folder: str, metrics=None) -> str:
    """Write the fixture tables as Parquet under ``folder`` and return it."""
    rows = {
        "marketing_channels": CHANNELS,
        "marketing_campaigns": CAMPAIGNS,
        "ad_groups": AD_GROUPS,
        "ads": ADS,
        "audiences": AUDIENCES,
        "ad_audience_mapping": AD_AUDIENCES,
        "creative_assets": ASSETS,
        "ad_metrics_daily": METRICS if metrics is None else metrics,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def replace_metric(metrics, record_id, **changes):
    """A copy of the metric rows with one record's current values changed."""
    fields = ["record_id", "ad_id", "date", "impressions", "clicks", "conversions", "cost_usd", "revenue_usd", "loaded_at"]
    out = []
    for row in metrics:
        if row[0] == record_id:
            d = dict(zip(fields, row))
            d.update({k: (Decimal(v) if k in ("cost_usd", "revenue_usd") else v) for k, v in changes.items()})
            row = tuple(d[f] for f in fields)
        out.append(row)
    return out
