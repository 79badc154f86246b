"""Whether a creative's lead in click-through is real or chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Beyond so many standard errors a difference is taken as real (5 % two-sided).
CRITICAL_Z = 1.96


def creative_tests(rows: DataFrame, attributes: tuple[str, ...] = ("copy_variant", "call_to_action")) -> DataFrame:
    """Click-through of each attribute value within its creative type, tested against the leader.

    Ads are the sample, as clicks within one ad are alike: the standard error is that of a ratio
    of sums over ads. It comes from sums of squares and products, which are exact decimals, so
    all ads of a member are never gathered in one task. Ties for the lead go to the first member
    in byte order, null last.
    """
    ads = rows.groupBy("ad_id", "creative_type", *attributes).agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("decimal(19,0)").alias("c"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("decimal(19,0)").alias("i"),
    )
    named = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("member")) for a in attributes]))
    share = F.when(F.col("i") > 0, F.col("c").cast("double") / F.col("i").cast("double"))
    members = ads.select("creative_type", "c", "i", named.alias("m")).groupBy("m.attribute", "creative_type", "m.member").agg(
        F.count_if(F.col("i") > 0).alias("n_ads"),
        F.sum("c").cast("double").alias("clicks"),
        F.sum("i").cast("double").alias("shown"),
        *[F.sum(F.col(x) * F.col(y)).cast("double").alias(x + y) for x, y in ("cc", "ci", "ii")],
        # Ads that all have the same rate leave no error, whatever rounding makes of the sums.
        (F.min(share).eqNullSafe(F.max(share)) & (F.sum(F.when(F.col("i") == 0, F.col("c")).otherwise(0)) == 0)).alias("even"),
    )
    rate = F.try_divide(F.col("clicks"), F.col("shown"))
    squares = F.when(F.col("even"), 0.0).otherwise(
        F.greatest(F.col("cc") - 2 * rate * F.col("ci") + rate * rate * F.col("ii"), F.lit(0.0))
    )
    error = 100 * F.sqrt(F.col("n_ads") / (F.col("n_ads") - 1) * squares) / F.col("shown")
    members = members.select(
        "attribute",
        "creative_type",
        "member",
        "n_ads",
        (100 * rate).alias("ctr"),
        F.when(F.col("n_ads") >= 2, error).alias("std_error"),
    )
    place = Window.partitionBy("attribute", "creative_type").orderBy(F.col("ctr").desc_nulls_last(), F.col("member").asc_nulls_last())
    lead = {c: F.first(c).over(place) for c in ("ctr", "std_error")}
    apart = F.try_divide(
        lead["ctr"] - F.col("ctr"), F.sqrt(F.pow("std_error", F.lit(2)) + F.pow(lead["std_error"], F.lit(2)))
    )
    tested = members.withColumn("place", F.row_number().over(place)).withColumn("apart", apart)
    z = F.when(F.col("place") > 1, F.col("apart"))
    return tested.select(*members.columns, z.alias("z"), (z > CRITICAL_Z).alias("beaten"))
