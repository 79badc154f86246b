"""Judge web addresses by rules and by the record of their path template.

Per host, paths form a tree of segments. Segments that vary freely become
wildcards, branches whose labels do not differ more than chance allows are
merged, and a template is blocked when its labelled addresses are almost all
blocked, smoothed towards the overall rate.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import stored


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a parent domain whose path opens this one; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        own = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(own & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(paths: DataFrame, depth: int = 8, most_children: int = 20) -> DataFrame:
    """``paths(host, path, ...)``, one row per path, with its ``template``.

    From the root down, a segment becomes ``*`` when it holds a digit, or when its
    parent has over ``most_children`` different segments or as many different ones as
    half its paths (three at least). Segments below ``depth`` share one wildcard.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    tree = paths.withColumn("segments", segments).withColumn("template", F.lit(""))
    deepest = tree.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(depth, deepest)):
        segment = F.get("segments", F.lit(level))
        children = F.approx_count_distinct(segment)
        varies = (children > most_children) | (children >= 3) & (2 * children > F.count("*"))
        parents = (
            tree.where(segment.isNotNull()).groupBy("host", "template").agg(varies.alias("varies")).where("varies")
        )
        free = segment.rlike("[0-9]") | F.coalesce("varies", F.lit(False))
        step = F.when(segment.isNull(), "").when(free, "/*").otherwise(F.concat(F.lit("/"), segment))
        tree = tree.join(parents, ["host", "template"], "left").withColumn("template", F.concat("template", step))
        # Both uses in the next level start from the stored rows.
        tree = stored(tree.drop("varies"), "path_level")
    deeper = F.when(F.size("segments") > depth, "/**").otherwise("")
    return tree.withColumn("template", F.concat("template", deeper)).drop("segments")


def judge_urls(
    pages: DataFrame, rules: dict[str, str], purity: float = 0.8, strength: float = 5.0, label: str | None = None
) -> DataFrame:
    """``pages`` with a struct column ``address``: host, path, rule, template, purity and verdict.

    ``rules`` map ``domain/path`` openings to ``block`` or ``allow``. The longest fitting
    rule decides, and addresses under a rule are labelled by it. Others may have a label in
    the column ``label``: ``block``, ``allow`` or null. Addresses without a rule take
    the verdict of their template: ``block`` if the blocked share of its labelled
    addresses, smoothed by ``strength`` addresses at the overall rate, reaches
    ``purity``; without labels, ``allow``. Addresses that are null or hold no ``://``
    have an empty host and path and are judged like any other. Other columns
    and repeated rows pass through.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule = longest_rule(F.col("h"), F.col("p"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    known = F.coalesce(F.get(F.array(F.element_at(verdicts, F.col("r"))), F.lit(0)), F.lit(None))
    given = F.lit(None).cast("string") if label is None else F.col(label)
    parsed = pages.select(F.coalesce(host, F.lit("")).alias("h"), F.coalesce(path, F.lit("")).alias("p"), given.alias("given"))
    paths = parsed.groupBy(F.col("h").alias("host"), F.col("p").alias("path")).agg(
        F.count("*").alias("n"), F.count("given").alias("given"), F.count_if(F.col("given") == "block").alias("bad")
    )
    labelled = paths.withColumnsRenamed({"host": "h", "path": "p"}).withColumn("r", rule).withColumn("known", known)
    labelled = labelled.select(
        F.col("h").alias("host"),
        F.col("p").alias("path"),
        F.when(F.col("known").isNotNull(), F.col("n")).otherwise(F.col("given")).alias("labelled"),
        F.when(F.col("known") == "block", F.col("n")).when(F.col("known").isNull(), F.col("bad")).otherwise(0).alias("blocked"),
    )
    found = path_templates(labelled)

    # Branches of one shape below a host are merged unless their rates differ clearly.
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    branches = found.groupBy("host", "template").agg(*sums).where("labelled > 0")
    shape = F.regexp_replace("template", r"[^/*]+", "+").alias("shape")
    merged = branches.groupBy("host", shape).agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("all_blocked"))
    overall = found.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0)).alias("rate"))
    rate = overall.first()["rate"]
    share, pooled = F.col("blocked") / F.col("labelled"), F.col("all_blocked") / F.col("all")
    similar = F.abs(share - pooled) <= 2 * F.sqrt(pooled * (1 - pooled) / F.col("labelled"))
    blocked = F.when(similar, F.col("all_blocked")).otherwise(F.col("blocked"))
    total = F.when(similar, F.col("all")).otherwise(F.col("labelled"))
    judged = (
        branches.select("*", shape)
        .join(merged, ["host", "shape"])
        .select("host", "template", ((blocked + strength * rate) / (total + strength)).alias("purity"))
    )
    records = found.join(judged, ["host", "template"], "left").select(
        F.col("host").alias("h"), F.col("path").alias("p"), "template", "purity"
    )
    own = F.when(F.col("purity") >= purity, "block").otherwise("allow")
    names = {"h": "host", "p": "path", "r": "rule", "template": "template", "purity": "purity"}
    address = F.struct(*[F.col(c).alias(n) for c, n in names.items()], F.coalesce("known", own).alias("verdict"))
    # The page's own columns travel in one struct, so that none can clash.
    keyed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), host.alias("h"), path.alias("p"))
    joined = keyed.fillna("", ["h", "p"]).join(records, ["h", "p"]).withColumn("r", rule).withColumn("known", known)
    own_columns = [F.col("page").getField(c).alias(c) for c in pages.columns if c != "address"]
    return joined.select(*own_columns, address.alias("address"))
