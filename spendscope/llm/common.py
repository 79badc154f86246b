"""What several corpus operators share: stored intermediates, similarity links, components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans.storage import fresh_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Whether Spark deletes a query's shuffle files when it ends, not when its plan is forgotten.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared work folder and read back.

    Later steps then start from files that outlive any executor, and values
    such as generated ids never change between two uses. What was shuffled to
    make the rows is deleted at once, so that disk use doesn't add up over the steps.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


#: A-Z become lower case; other ASCII characters but letters, digits and line ends become spaces.
FOLD_LINES = bytes(x if x >= 128 or x == 10 or chr(x).isalnum() else 32 for x in range(256)).lower()


def folded_words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters, digits and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD_LINES).split()


def text_key() -> Column:
    """A 128-bit key of the column ``text`` (null counts as empty)."""
    return F.md5(F.coalesce("text", F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links(a, b)``: rows ``node, component``.

    The component is its smallest node. Nodes without a link do not appear.
    Alternating star contraction: every node hands its larger neighbours to
    its smallest one, then its smaller ones likewise, until all edges point at
    the component's smallest node. Each step is a minimum per node (combined
    before the shuffle) and one join, so a node with very many neighbours is
    never gathered in one place, and the steps grow with the logarithm of the
    longest chain. Each result is stored, which cuts the lineage. Edges that
    already form stars around the smallest nodes take a single step.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )

    def state() -> tuple:
        return edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()

    before = state()
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "edges")
        after = state()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


#: Further members of a bucket that those apart from its smallest one are compared with.
MORE_HUBS = 8


def similarity_links(
    buckets: DataFrame,
    details: Callable[[DataFrame], DataFrame],
    likely: Callable[[str, str], Column],
    confirm: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Links that connect every component of similar nodes.

    ``buckets(node, bucket)`` says which nodes share a bucket, ``details`` adds
    to a table of nodes what a comparison needs, ``likely(left, right)`` is the
    condition on two such rows, and ``confirm`` keeps the pairs ``(a, b)`` that
    truly are similar. Without ``confirm``, the condition is exact. The details
    are asked for once, for the nodes that share a bucket, and stored, so what
    they are made from moves once however many comparisons follow.

    First, each member of a bucket is compared with the bucket's smallest
    member alone, which settles groups of near copies in proportion to their
    size. Members still apart from that component are compared with a few more
    members, which settles groups whose smallest member is an outlier. Then only
    those still apart are compared with all others of their bucket; unlikely
    pairs end inside the join. Pairs
    already in one component are never compared, and no pair that could join
    two components is left out. A component found by one step is handed on as
    links to its smallest node, so the next step only has to add what is new.
    """
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    shared = stored(buckets.join(hubs.where("hub <> last").select("bucket", "hub"), "bucket"), "shared")
    known = stored(details(shared.select("node").distinct()), "details")
    known = known.select("node", F.struct(*[c for c in known.columns if c != "node"]).alias("d"))

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(known.toDF("a", "l"), "a").join(known.toDF("b", "r"), "b")
        return confirmed(both.where(likely("l", "r")).select("a", "b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(confirm(pairs) if confirm else pairs, "links")

    def standing(found: DataFrame) -> DataFrame:
        """Each bucket's members with their component, and whether it is another than the hub's."""
        hub = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
        member = shared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = F.col("component") != F.coalesce("hub_component", "hub")
        member = member.join(hub, "hub", "left").withColumn("apart", apart).select("bucket", "node", "hub", "component", "apart")
        unsettled = member.where("apart").select("bucket").distinct()
        return stored(member.join(unsettled, "bucket", "left_semi"), "standing")

    found = components(similar(shared.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()))

    member = standing(found)
    drawn = [F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(i))) for i in range(MORE_HUBS)]
    hubs = member.groupBy("bucket").agg(F.array_distinct(F.array(*drawn)).alias("hubs"))
    tries = member.where("apart").join(hubs, "bucket").select("node", "component", F.explode("hubs").alias("h"))
    tries = tries.where("h.component <> component").select(F.col("h.node").alias("a"), F.col("node").alias("b")).distinct()
    links = similar(tries)
    if not links.isEmpty():
        found = components(found.toDF("a", "b").union(links))
        member = standing(found)
    rest = stored(member.where("node <> hub").join(known, "node"), "apart")
    one = rest.where("apart").select(F.col("bucket").alias("bucket_a"), F.col("node").alias("a"), F.col("component").alias("ca"), F.col("d").alias("l"))
    two = rest.select(F.col("bucket").alias("bucket_b"), F.col("node").alias("b"), F.col("component").alias("cb"), F.col("apart").alias("open"), F.col("d").alias("r"))
    condition = (F.col("bucket_a") == F.col("bucket_b")) & (F.col("ca") != F.col("cb")) & (~F.col("open") | (F.col("a") < F.col("b")))
    more = one.join(two, condition & likely("l", "r")).select("a", "b").distinct()
    return found.toDF("a", "b").union(confirmed(more))
