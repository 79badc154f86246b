"""spendscope: advertising-performance analytics on Spark DataFrames.

The library turns a daily ad-metric feed and its ad hierarchy (ad, ad group,
campaign, channel) plus audiences and creative assets into return and
efficiency KPIs, best-performer rankings, year-over-year comparisons,
benchmark lifts and a published star schema. Every operator is a function
from DataFrames to DataFrames built from Spark's own functions, so Catalyst
plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
