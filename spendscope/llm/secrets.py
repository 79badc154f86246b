"""Find credentials in texts, linking the parts of multipart ones.

Strong patterns count on their own. A string that only looks random is weak
evidence: it is reported when an account or key identifier and an endpoint
stand near it, as a usable credential needs all three. Everything is an
expression over one text, so the scan is a single pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import let

#: Patterns that need no further evidence; the number is the group whose length counts, and the least length.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
ACCESS = (r"AKIA[A-Z0-9]+", 0, 20)
HEX = (r"[0-9a-f]{24,}", 0, 24)

#: Parts of a multipart credential. None is shorter than ``PART_LENGTH``.
IDENTIFIER = (r"""(?i)(?:client|account|access|user|key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", 0, 8)
ENDPOINT = (r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]{4,}""", 0, 8)
WEAK = (r"(?<![A-Za-z0-9+/_=.:-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}", 0, 16)
PART_LENGTH = 8
#: Longer parts are cut into pieces of this length or up to twice as long.
PIECE_LENGTH = 64

_BLOCK = 256


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _running(numbers: Column) -> Column:
    """Running sums of an integer array, by blocks, so that time grows with its length."""

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: before + _total(F.slice(block, 1, i + 1)))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, _total)
        return let(
            sums,
            lambda s: F.flatten(
                F.transform(blocks, lambda block, b: let(_total(F.slice(s, 1, b)), lambda before: within(block, before)))
            ),
        )

    count = F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count), lambda b: F.slice(numbers, b * _BLOCK + 1, _BLOCK))
    return F.when(F.size(numbers) > 0, let(blocks, joined)).otherwise(numbers)


def spans(text: Column, pattern: tuple[str, int, int], order: int) -> Column:
    """Leftmost non-overlapping matches as structs ``start, kind, stop`` in code points."""
    regex, group, least = pattern

    def placed(found: Column) -> Column:
        between = F.split(text, regex, -1)
        steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
        return let(steps, lambda s: F.zip_with(_running(s), found, lambda stop, match: _span(stop, match)))

    def _span(stop: Column, match: Column) -> Column:
        return F.struct((stop - F.length(match)).alias("start"), F.lit(order).alias("kind"), stop.alias("stop"))

    def long_enough(found: Column) -> Column:
        if not group:
            return F.filter(placed(found), lambda x: x["stop"] - x["start"] >= least)
        values = F.regexp_extract_all(text, F.lit(regex), F.lit(group))
        kept = F.zip_with(placed(found), values, lambda x, value: F.struct(x.alias("x"), (F.length(value) >= least).alias("ok")))
        return F.transform(F.filter(kept, lambda y: y["ok"]), lambda y: y["x"])

    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int>>")
    return F.coalesce(F.when(text.rlike(regex), let(found, long_enough)), none)


def linked_parts(strong: Column, identifiers: Column, endpoints: Column, weak: Column, scope: int, order: int) -> Column:
    """Weak spans with an identifier and an endpoint within ``scope`` code points.

    An interval join inside the text: all parts are sorted by start, and each
    weak one looks only at as many neighbours as can stand within the scope. Long parts
    are cut into pieces first, so that one that starts far away is still near where it ends.
    Those that overlap a strong span or another part are left to it.
    """
    # Matches of one of the seven patterns never overlap each other.
    reach = 7 * ((scope + 2 * PIECE_LENGTH) // PART_LENGTH + 2)

    def named(found: Column, part: str) -> Column:
        return F.transform(found, lambda x: F.struct(x["start"], x["stop"], F.lit(part).alias("part")))

    def cut(found: Column, part: str) -> Column:
        def pieces(x: Column) -> Column:
            last = F.greatest(F.floor((x["stop"] - x["start"]) / PIECE_LENGTH).cast("int") - 1, F.lit(0))

            def piece(i: Column) -> Column:
                start = x["start"] + i * PIECE_LENGTH
                return F.struct(start.alias("start"), F.when(i == last, x["stop"]).otherwise(start + PIECE_LENGTH).alias("stop"))

            return F.transform(F.sequence(F.lit(0), last), piece)

        return named(F.flatten(F.transform(found, pieces)), part)

    parts = F.array_sort(F.concat(cut(identifiers, "i"), cut(endpoints, "e"), cut(strong, "s"), named(weak, "w")))

    def near(all_parts: Column, x: Column, i: Column) -> Column:
        first = F.greatest(i - reach + 1, F.lit(1))

        def some(neighbours: Column) -> Column:
            def has(part: str, distance: int) -> Column:
                return F.exists(
                    neighbours,
                    lambda y: (y["part"] == part) & (y["start"] < x["stop"] + distance) & (y["stop"] > x["start"] - distance),
                )

            return has("i", scope) & has("e", scope) & ~has("s", 0) & ~has("i", 0) & ~has("e", 0)

        return (x["part"] == "w") & let(F.slice(all_parts, first, 2 * reach), some)

    chosen = let(parts, lambda p: F.filter(p, lambda x, i: near(p, x, i)))
    return F.transform(chosen, lambda x: F.struct(x["start"], F.lit(order).alias("kind"), x["stop"]))


KINDS = ("assign", "access", "hex", "linked")


def _listed(found: Column) -> Column:
    """``kind:start:stop`` by start, then kind, joined by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(found), lambda x: F.concat_ws(":", kind[x["kind"]], x["start"], x["stop"])), ","
    )


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``docs`` with a struct column ``secrets``: counts, ``base_spans`` and ``spans``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the strong matches (see
    ``ASSIGN``, ``ACCESS``, ``HEX``), listed in ``base_spans``; ``spans`` adds
    those of kind ``linked``. A span reads ``kind:start:stop`` in code points, stop
    excluded. Null texts count as empty: no spans, empty strings. Other columns
    and repeated rows pass through.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.withColumn(
        "secrets",
        F.struct(*[spans(text, p, k).alias(KINDS[k]) for k, p in enumerate((ASSIGN, ACCESS, HEX))]),
    )
    s = F.col("secrets")
    strong = F.concat(s["assign"], s["access"], s["hex"])
    identifiers = F.concat(spans(text, IDENTIFIER, 0), s["access"])
    linked = linked_parts(strong, identifiers, spans(text, ENDPOINT, 0), spans(text, WEAK, 0), scope, 3)
    # A linked secret needs an endpoint, so most texts end here.
    linked = F.when(text.contains("://"), linked).otherwise(F.slice(strong, 1, 0))
    return base.withColumn(
        "secrets",
        F.struct(
            *[F.size(s[k]).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
            _listed(strong).alias("base_spans"),
            let(linked, lambda more: _listed(F.concat(strong, more))).alias("spans"),
        ),
    )
