"""The distributed running total of revenue_pareto against a brute force in Python."""

from decimal import Decimal

from pyspark.sql import functions as F

from spendscope.operators.trends import revenue_pareto


def brute_force(rows):
    per = {}
    for key, rev in rows:
        if rev is None:
            per.setdefault(key, None)
        else:
            per[key] = (per.get(key) or Decimal(0)) + rev
    order = sorted(per.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))
    total = sum(v for v in per.values() if v is not None)
    out, running, seen = [], Decimal(0), False
    for pos, (key, rev) in enumerate(order, start=1):
        if rev is not None:
            running += rev
            seen = True
        out.append((key, rev, pos, float(running) / float(total) if seen and total else None))
    return out


def test_pareto_matches_brute_force_over_many_ranges(spark):
    # Made-up members: a third share one revenue value (a hot tie), some have only null revenue.
    rows = []
    for i in range(600):
        if i % 3 == 0:
            rev = Decimal("50.00")
        elif i % 17 == 0:
            rev = None
        else:
            rev = Decimal(i * 7 % 113) - Decimal("3.25")
        rows.append((i, rev))
        rows.append((i, Decimal("1.10") if rev is not None else None))
    df = spark.createDataFrame(rows, "campaign_id bigint, revenue_usd decimal(18,2)").repartition(8)
    # Keep the sort's sixteen ranges apart, so the offsets between ranges are exercised.
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        result = revenue_pareto(df)
        got = sorted(tuple(r) for r in result.collect())
        sums = df.groupBy("campaign_id").agg(F.sum("revenue_usd").alias("revenue"))
        ranges = sums.orderBy(F.col("revenue").desc_nulls_last(), "campaign_id").select(F.spark_partition_id())
        n_ranges = ranges.distinct().count()
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert n_ranges > 1
    want = sorted(brute_force(rows))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-9
