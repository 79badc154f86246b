"""Best member of each group, keeping ties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within(df: DataFrame, group: list[str], key: str, lower_is_better: bool = False, name: str = "ranking") -> DataFrame:
    """Dense rank of ``key`` within each group, best first, nulls last."""
    order = F.col(key).asc_nulls_last() if lower_is_better else F.col(key).desc_nulls_last()
    w = Window.partitionBy(*group).orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w))


def best_in_group(df: DataFrame, group: list[str], key: str, lower_is_better: bool = False) -> DataFrame:
    """Rows ranked first within their group; ties for first are all kept.

    The rank uses the unrounded value. Run it on aggregated rows only: the
    window then shuffles one row per candidate, and Spark pushes the
    ``ranking = 1`` filter into a group limit before the shuffle.
    """
    return rank_within(df, group, key, lower_is_better).where(F.col("ranking") == 1)
