"""Keep one of each group of equal or nearly equal lines across all documents.

A line is the set of its character shingles: the characters from each word's
start on, however words are parted, and from every place inside a long word, so
that the whole line counts. Lines are signed with a one-permutation
MinHash, compared where two signature values in a row agree, and linked when
the full sets are similar enough. Only built-in DataFrame functions run on the
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import components, let, similarity_links, stored

#: Scripts without word breaks.
UNBROKEN = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
#: A shingle starts after white space, at any character of a script without word breaks and after it, or
#: wherever ten characters of one word follow. Each match reads on to where the next shingle may start.
#: The first range holds no such script, which spares most words both slower look-ups.
SHINGLE = rf"(?=(\S.{{0,9}}))(?:[!-\u0DFF]{{1,10}}+(?: |\z)|\S(?=\S{{10}})|[^\s{UNBROKEN}]*+[{UNBROKEN}]?)"
#: The hash range is parted into this many equal bins; the least hash of each is a signature value.
BINS = 8
#: A line that holds none of these has no word.
WORD = r"[\p{L}\p{N}]"


def line_shingles(line: Column) -> Column:
    """Sorted distinct hashes of a line's shingles, in lower case."""
    found = F.regexp_extract_all(F.lower(line), F.lit(SHINGLE), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(found, lambda x: F.xxhash64(x))))


def bin_minima(hashes: Column) -> Column:
    """The first of the sorted hashes in each bin that has any."""

    def firsts(h: Column) -> Column:
        bins = F.transform(h, lambda x: F.shiftright(x, 64 - BINS.bit_length() + 1))
        return let(bins, lambda b: F.array_compact(F.array(*[first(h, b, i) for i in range(-BINS // 2, BINS // 2)])))

    def first(h: Column, bins: Column, i: int) -> Column:
        return F.get(h, F.array_position(bins, F.lit(i).cast("long")).cast("int") - 1)

    return let(hashes, firsts)


def parity_bits(hashes: Column) -> Column:
    """64 bits that tell where an odd number of the hashes falls.

    Two sets differ in at least as many members as their bits do.
    """

    def flipped(bits: Column, x: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), x.bitwiseAND(63).cast("int")))

    return F.aggregate(hashes, F.lit(0).cast("long"), flipped)


def _placed_lines(docs: DataFrame) -> DataFrame:
    """Every line with its place in the corpus."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version", "at")
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.select("line", place.alias("place"))


def dedupe_lines(docs: DataFrame, percent: int = 75, min_chars: int = 40) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines``, a struct of counts.

    Lines of ``min_chars`` characters or more whose shingle sets share ``percent``
    of their union or more form groups over any number of links; the line of the
    smallest ``doc_id`` (null last), then the first in its text, stays. Of shorter
    lines, equal ones form a group; those without a letter or digit stay as they
    are. ``lines`` holds ``n_lines``, ``n_removed`` and ``n_own``,
    the number of lines with a word that stayed. Null texts have no lines and stay
    null. Rows that repeat both id and text are one document to this operator
    and get the same result. Other columns pass through.
    """
    placed = _placed_lines(docs)
    is_long = F.length("line") >= min_chars
    occurrences = placed.where(is_long | F.col("line").rlike(WORD)).withColumn("line_key", F.md5("line"))
    # Short lines have no signature: they are copies only when equal.
    minima = F.when(is_long, bin_minima(line_shingles(F.col("line")))).otherwise(F.array().cast("array<long>"))
    # The signature is made before the shuffle, so that no line's text has to move.
    lines = stored(
        occurrences.select("line_key", "place", minima.alias("minima"))
        .groupBy("line_key")
        .agg(F.min("place").alias("place"), F.count("*").alias("times"), F.first("minima").alias("minima"))
        .withColumn("node", F.monotonically_increasing_id()),
        "lines",
    )

    pairs = F.sequence(F.lit(1), F.greatest(F.size("minima") - 1, F.lit(1)))
    buckets = F.transform(pairs, lambda i: F.xxhash64(F.get("minima", i - 1), F.get("minima", i)))

    def sets(nodes: DataFrame) -> DataFrame:
        """The shingle sets of lines, each read where the line first stands."""
        wanted = lines.join(nodes, "node").select("node", "place")
        texts = placed.where(is_long).join(wanted, "place").dropDuplicates(["node"])
        found = texts.select("node", line_shingles(F.col("line")).alias("set"))
        return found.withColumn("bits", parity_bits(F.col("set")))

    def similar(left: str, right: str) -> Column:
        x, y = F.size(f"{left}.set"), F.size(f"{right}.set")
        shared = F.size(F.array_intersect(f"{left}.set", f"{right}.set"))
        differing = F.bit_count(F.col(f"{left}.bits").bitwiseXOR(F.col(f"{right}.bits")))
        # Cheap conditions that every link meets come first; the last one is exact and names the costly part once.
        sizes = 100 * F.least(x, y) >= percent * F.greatest(x, y)
        return sizes & ((100 + percent) * differing <= (100 - percent) * (x + y)) & ((100 + percent) * shared >= percent * (x + y))

    some = lines.where(F.size("minima") > 0)
    links = similarity_links(some.select("node", F.explode(buckets).alias("bucket")), sets, similar)
    grouped = lines.select("node", "line_key", "place", "times").join(components(links), "node", "left")
    least = grouped.where("component is not null").groupBy("component").agg(F.min("place").alias("least"))
    repeated = (
        grouped.where("times > 1 or component is not null")
        .join(least, "component", "left")
        .select("line_key", F.coalesce("least", "place").alias("keep"))
    )
    removed = (
        occurrences.select("line_key", "place")
        .join(repeated, "line_key")
        .where("place <> keep")
        .groupBy(F.col("place.doc_id").alias("id"), F.col("place.version").alias("version"))
        .agg(F.collect_set("place.at").alias("removed"))
    )
    # Stored, so that what was shuffled to find them is gone before the texts move.
    removed = stored(removed, "removed")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version"))
    marked = docs.join(removed, same, "left").drop("id", "version")
    return _without_removed(marked, docs.columns)


def _without_removed(marked: DataFrame, columns: list[str]) -> DataFrame:
    """Apply the removed line numbers to each text."""

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.transform(left, lambda i: F.get(lines, i))

    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(let(F.split("text", "\n"), rest), "\n"))
    n_removed = F.coalesce(F.size("removed"), F.lit(0))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    own = F.coalesce(F.size(F.filter(F.split("new_text", "\n"), lambda x: x.rlike(WORD))), F.lit(0))
    return (
        marked.withColumn("new_text", text)
        .withColumn(
            "lines",
            F.struct(*[x.cast("long").alias(n) for n, x in (("n_lines", n_lines), ("n_removed", n_removed), ("n_own", own))]),
        )
        .select(*[F.col("new_text").alias("text") if c == "text" else F.col(f"`{c}`") for c in columns], "lines")
    )
