"""Typed readers for the eight source tables."""

from spendscope.sources.schemas import SCHEMAS, METRIC_SCHEMA
from spendscope.sources.tables import AdTables, read_table

__all__ = ["SCHEMAS", "METRIC_SCHEMA", "AdTables", "read_table"]
