"""One spelling for each member of the text columns that reports group by."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The text columns of each table.
TEXT_COLUMNS = {
    "marketing_channels": ["platform_name", "channel_type"],
    "marketing_campaigns": ["campaign_name", "objective"],
    "audiences": ["region"],
    "ad_groups": ["targeting_type"],
    "ads": ["creative_type", "call_to_action"],
    "creative_assets": ["resolution"],
}

#: All characters that Unicode counts as white space.
WHITE_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def tidied(value: Column) -> Column:
    """Text without white space at its ends and with one blank for each run inside."""
    return F.trim(F.regexp_replace(value, WHITE_SPACE, " "))


def spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_name, value, conformed, n_rows`` for each distinct text of ``TEXT_COLUMNS``.

    Values are variants when their tidied texts are equal in lower case. All of them get the
    tidied spelling that most rows carry, the first in byte order of equal ones. Rows that repeat
    another exactly count once. Nulls stay null and have no row.
    """
    counts = []
    for table, columns in TEXT_COLUMNS.items():
        texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        long = tables[table].distinct().select(F.explode(texts).alias("t")).select("t.*").where("value is not null")
        counts.append(long.groupBy("column_name", "value").agg(F.count("*").alias("n_rows")))
    values = reduce(DataFrame.unionByName, counts).withColumn("tidy", tidied(F.col("value")))
    carried = values.groupBy("column_name", F.lower("tidy").alias("variant"), "tidy").agg(F.sum("n_rows").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "tidy"))["tidy"]
    chosen = carried.groupBy("column_name", "variant").agg(best.alias("conformed"))
    values = values.withColumn("variant", F.lower("tidy"))
    return values.join(chosen, ["column_name", "variant"]).select("column_name", "value", "conformed", "n_rows")


def conform(table: DataFrame, columns: list[str], found: DataFrame) -> DataFrame:
    """The table with the conformed spelling in these columns and all else unchanged.

    Only spellings that change are joined, which are few next to the rows.
    """
    for column in columns:
        changed = found.where((F.col("column_name") == column) & (F.col("value") != F.col("conformed")))
        changed = changed.select(F.col("value").alias(column), F.col("conformed").alias("_conformed"))
        joined = table.join(changed, column, "left").withColumn(column, F.coalesce("_conformed", column))
        table = joined.select(*table.columns)
    return table
