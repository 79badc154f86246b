"""What each property of an ad adds to click-through while all others stay the same."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.kpis import ctr

ATTRIBUTES = ("platform_name", "objective", "targeting_type", "creative_type", "copy_variant", "call_to_action")
#: A member's expected clicks may differ from its clicks by this share.
TOLERANCE = 1e-4


def click_effects(rows: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Per attribute and member: ``total_impressions, total_clicks, ctr`` and ``effect``.

    A combination of members is expected to get its impressions times the effects of its
    members times one constant. The effects are those whose expected clicks add up to each
    member's clicks (a Poisson regression), scaled to a mean of 1 over an attribute's
    impressions. A member without clicks has effect 0; without any clicks all effects are
    null. Null is a member like others. Combinations without impressions, or whose clicks
    are null or negative, are left out.

    Spark sums the rows once per combination and then, in each step of the fit, the expected
    clicks per pair of members. The model itself, a number per member and one per pair, is
    solved on the driver: 5,000 members need some 200 MB there.
    """
    sums = [F.sum("impressions").cast("long").alias("impressions"), F.sum("clicks").cast("long").alias("clicks")]
    combos = rows.groupBy(*attributes).agg(*sums).where("impressions > 0 and clicks >= 0")
    combos = combos.withColumn("combo", F.monotonically_increasing_id()).checkpoint()
    named = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("member")) for a in attributes])
    cells = combos.select("combo", "impressions", "clicks", F.explode(named).alias("m")).select("*", "m.*")
    members = cells.groupBy("attribute", "member").agg(*sums).collect()

    wanted = np.array([m["clicks"] for m in members], float)
    shown = np.array([m["impressions"] for m in members], float)
    ids = rows.sparkSession.createDataFrame(
        [(i, m["attribute"], m["member"], m["impressions"], m["clicks"]) for i, m in enumerate(members)],
        "id int, attribute string, member string, total_impressions long, total_clicks long",
    )
    effects = [None] * len(members)
    if wanted.any():
        same = (cells["attribute"] == ids["attribute"]) & cells["member"].eqNullSafe(ids["member"])
        coded = cells.join(ids, same).groupBy("combo", "impressions").agg(
            F.collect_list("id").alias("ids"), F.min("total_clicks").alias("least")
        )
        # Nothing is expected where a member has no clicks at all.
        logs = _fit(coded.where("least > 0").select("impressions", "ids").checkpoint(), wanted, shown, len(attributes))
        factors = np.where(wanted > 0, np.exp(logs), 0.0)
        for attribute in attributes:
            own = np.array([m["attribute"] == attribute for m in members])
            factors[own] /= np.average(factors[own], weights=shown[own])
        effects = factors.tolist()
    found = rows.sparkSession.createDataFrame(list(enumerate(effects)), "id int, effect double")
    return ids.join(found, "id").select(
        "attribute", "member", "total_impressions", "total_clicks", ctr("total_clicks", "total_impressions").alias("ctr"), "effect"
    )


def _fit(combos: DataFrame, wanted: np.ndarray, shown: np.ndarray, per_combo: int) -> np.ndarray:
    """Logarithms of the effects by Newton's method; a step that lowers the likelihood is halved."""
    size = len(wanted)

    def expected(logs: np.ndarray) -> np.ndarray:
        """Expected clicks per pair of members; a member's own stand on the diagonal."""
        table = F.lit(logs.tolist())
        clicks = F.col("impressions") * F.exp(F.aggregate("ids", F.lit(0.0), lambda total, i: total + F.get(table, i)))
        each = combos.select("ids", clicks.alias("n")).select("ids", "n", F.explode("ids").alias("a"))
        pairs = each.select("a", "n", F.explode("ids").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
        matrix = np.zeros((size, size))
        for pair in pairs:
            matrix[pair["a"], pair["b"]] = pair["n"]
        return matrix

    def likelihood(logs: np.ndarray, matrix: np.ndarray) -> float:
        return wanted @ logs - matrix.trace() / per_combo

    logs = np.full(size, np.log(wanted.sum() / shown.sum()) / per_combo)
    matrix = expected(logs)
    while np.any(np.abs(missing := wanted - matrix.diagonal()) > TOLERANCE * wanted):
        step = np.linalg.lstsq(matrix, missing, rcond=1e-12)[0]
        while likelihood(logs + step, tried := expected(logs + step)) < likelihood(logs, matrix):
            step = step / 2
        logs, matrix = logs + step, tried
    return logs
