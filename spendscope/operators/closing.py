"""Monthly closes of the books, and accruals for what late rows will still bring.

A metric row has two times: the month it is dated in and the month it was loaded
in. Each version of a record counts from the close of the month it was loaded in
until a later version replaces it. Written as additions and removals, the whole
history becomes one small table of changes by channel, dated month and close, from
which closes and accruals follow without touching the feed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.operators.joins import Joiner

MONEY = "decimal(38,2)"
AMOUNTS = ("cost", "revenue")


def loaded_month(loaded_at: Column | str = "loaded_at") -> Column:
    """The first day of the UTC month a row was loaded in."""
    at = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    day = F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def known_changes(joiner: Joiner, feed: DataFrame) -> DataFrame:
    """How each close changes what is known: ``channel_id, month, close_month, n_rows, cost, revenue``.

    ``month`` is the month that rows are dated in. The last version of a record in each
    month adds its amounts at that month's close and takes away those of the version
    before. Sums over the closes up to some month are the sums of the rows current then.
    """
    versions = feed.groupBy("record_id", loaded_month().alias("close_month")).agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in ("ad_id", "date", "cost_usd", "revenue_usd")]
    )
    following = F.lead("close_month").over(Window.partitionBy("record_id").orderBy("close_month"))
    turns = F.array(
        F.struct(F.col("close_month").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")),
    )
    changes = versions.withColumn("replaced", following).withColumn("turn", F.explode(turns)).where("turn.at is not null")
    # Ads are summed before the join, so that an ad with very many records is a few rows there.
    per_ad = changes.groupBy("ad_id", F.trunc("date", "month").alias("month"), F.col("turn.at").alias("close_month")).agg(
        F.sum("turn.sign").alias("n_rows"),
        F.sum(F.coalesce("cost_usd", F.lit(0)) * F.col("turn.sign")).alias("cost"),
        F.sum(F.coalesce("revenue_usd", F.lit(0)) * F.col("turn.sign")).alias("revenue"),
    )
    dim = joiner.ad_dimension()
    rows = joiner.attach(per_ad, dim.flat.select("ad_id", "channel_id"), dim.small, pre_aggregate=False)
    sums = [F.sum(c).cast(MONEY).alias(c) for c in AMOUNTS]
    return rows.groupBy("channel_id", "month", "close_month").agg(F.sum("n_rows").alias("n_rows"), *sums)


def month_closes(changes: DataFrame, first, last, closed: DataFrame | None = None) -> DataFrame:
    """The closes from ``first`` to ``last``, one row per close and channel known by then.

    ``month_`` columns sum the rows dated in the closed month, ``_adjustment`` columns hold
    what changed in all other months since the close before. ``closed`` are the closes already
    published: what they lack of the months before ``first`` is booked in the first new close.
    """
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    book = changes.where(F.col("close_month") <= last)
    channels = book.groupBy("channel_id").agg(F.greatest(F.min("close_month"), first).alias("since"))
    every = F.explode(F.sequence("since", last, F.expr("interval 1 month")))
    grid = channels.select("channel_id", every.alias("close_month"))

    own = book.where(F.col("month").between(first, last)).select(
        "channel_id", F.greatest("close_month", "month").alias("close_month"), "month", *AMOUNTS
    )
    own = own.where("month = close_month").groupBy("channel_id", "close_month").agg(
        *[F.sum(c).alias(f"month_{c}") for c in AMOUNTS]
    )
    change = book.select("channel_id", F.greatest("close_month", first).alias("close_month"), *AMOUNTS)
    if closed is not None:
        published = [(-F.col(f"month_{c}") - F.col(f"{c}_adjustment")).alias(c) for c in AMOUNTS]
        change = change.unionByName(closed.select("channel_id", first.alias("close_month"), *published))
    change = change.groupBy("channel_id", "close_month").agg(*[F.sum(c).alias(c) for c in AMOUNTS])

    keys = ["channel_id", "close_month"]
    out = grid.join(own, keys, "left").join(change, keys, "left").na.fill(0, [*AMOUNTS, *[f"month_{c}" for c in AMOUNTS]])
    return out.select(
        "close_month",
        "channel_id",
        *[F.col(f"month_{c}").cast(MONEY).alias(f"month_{c}") for c in AMOUNTS],
        *[(F.col(c) - F.col(f"month_{c}")).cast(MONEY).alias(f"{c}_adjustment") for c in AMOUNTS],
    )


def accruals(changes: DataFrame) -> DataFrame:
    """Known, expected and final amounts of each month and channel.

    Earlier months tell how amounts grow from one close to the next. Up to a month's
    end, the growth from the first to the second close, from the second to the third
    and so on is measured over all channels and all months that had both; their product
    takes the month's known amount to what is expected (a chain ladder). Without
    earlier months the known amount stands.
    """
    lag = F.greatest(F.round(F.months_between("close_month", "month")).cast("int"), F.lit(0))
    steps = changes.where("month is not null").withColumn("lag", lag)
    at_end = F.col("lag") == 0
    amounts = steps.groupBy("month", "channel_id").agg(
        F.sum(F.when(at_end, F.col("n_rows"))).alias("n_known"),
        F.sum("n_rows").alias("n_final"),
        *[F.coalesce(F.sum(F.when(at_end, F.col(c))), F.lit(0)).cast(MONEY).alias(f"known_{c}") for c in AMOUNTS],
        *[F.sum(c).cast(MONEY).alias(f"final_{c}") for c in AMOUNTS],
    )
    amounts = amounts.where("n_known > 0 or n_final > 0")

    # From here on there is a row per month and close, however large the feed.
    added = steps.groupBy("month", "lag").agg(*[F.sum(c).cast("double").alias(c) for c in AMOUNTS])
    span = steps.agg(F.max("close_month").alias("last"))
    months = steps.select("month").distinct().crossJoin(F.broadcast(span))  # a single row
    last_lag = F.greatest(F.round(F.months_between("last", "month")).cast("int"), F.lit(0))
    grid = months.select("month", F.explode(F.sequence(F.lit(0), last_lag)).alias("lag"))
    upto = Window.partitionBy("month").orderBy("lag")
    known = grid.join(added, ["month", "lag"], "left").select(
        "month", "lag", *[F.coalesce(F.sum(c).over(upto), F.lit(0.0)).alias(c) for c in AMOUNTS]
    )
    grown = known.select(
        F.add_months("month", F.col("lag")).alias("seen"),
        "lag",
        *[F.col(c).alias(f"{c}_after") for c in AMOUNTS],
        *[F.lag(c).over(upto).alias(f"{c}_before") for c in AMOUNTS],
    ).where("lag > 0")
    ends = amounts.select(F.col("month").alias("end")).distinct()
    factors = ends.join(grown, F.col("seen") <= F.col("end")).groupBy("end", "lag").agg(
        *[F.try_divide(F.sum(f"{c}_after"), F.sum(f"{c}_before")).alias(c) for c in AMOUNTS]
    )
    growth = factors.groupBy(F.col("end").alias("month")).agg(
        *[F.exp(F.sum(F.when(F.col(c) > 0, F.log(c)))).alias(f"{c}_growth") for c in AMOUNTS]
    )
    return amounts.join(growth, "month", "left").select(
        "month",
        "channel_id",
        *[f"known_{c}" for c in AMOUNTS],
        *[
            (F.col(f"known_{c}").cast("double") * F.coalesce(f"{c}_growth", F.lit(1.0))).alias(f"expected_{c}")
            for c in AMOUNTS
        ],
        *[f"final_{c}" for c in AMOUNTS],
    )
