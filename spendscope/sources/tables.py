"""Lazy, typed access to the source tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class AdTables:
    """The eight source tables of one dataset, read on first use.

    Each attribute is a lazy DataFrame, so building a report only plans the
    scans it needs and Catalyst prunes their columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def metrics(self) -> DataFrame:
        return self["ad_metrics_daily"]

    @property
    def ads(self) -> DataFrame:
        return self["ads"]

    @property
    def ad_groups(self) -> DataFrame:
        return self["ad_groups"]

    @property
    def campaigns(self) -> DataFrame:
        return self["marketing_campaigns"]

    @property
    def channels(self) -> DataFrame:
        return self["marketing_channels"]

    @property
    def audiences(self) -> DataFrame:
        return self["audiences"]

    @property
    def ad_audiences(self) -> DataFrame:
        return self["ad_audience_mapping"]

    @property
    def assets(self) -> DataFrame:
        return self["creative_assets"]
