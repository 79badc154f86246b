"""Fingerprints of texts by winnowing.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` neighbouring hashes
the smallest one is kept, the rightmost of equal ones, with its place. Two texts
that share a run of ``GRAM + WINDOW - 1`` words therefore share a kept hash, while
nothing shorter than ``GRAM`` words ever matches. All of it is array functions of
Spark over one text, in time proportional to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import let

GRAM, WINDOW = 4, 8

#: Thai to Lao, Myanmar, Khmer, kana and Han: scripts without spaces between words. Each character counts as a word.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"

#: A hash competes with its first 35 bits; the other 28 hold its place, larger for places further left.
_PLACE_BITS = 28
_PLACES = (1 << _PLACE_BITS) - 1


def words_of(text: Column) -> Column:
    """Runs of anything but blanks and line ends."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.filter(F.split(spaced, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def over_runs(values: Column, length: int, join: Callable[..., Column]) -> Column:
    """``join`` of every ``length`` neighbours in an array; if there are fewer, of all."""

    def runs(v: Column) -> Column:
        starts = F.slice(v, 1, F.greatest(F.size(v) - (length - 1), F.lit(1)))
        return F.transform(starts, lambda x, i: join(x, *[F.get(v, i + k) for k in range(1, length)]))

    return let(values, runs)


def winnowed(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text in order, as structs ``hash, word``; ``word`` is the run's place from 0.

    Fewer words than ``gram`` make one hash of all, fewer hashes than ``window`` keep
    their smallest, and a text without words has none.
    """

    def kept(hashes: Column) -> Column:
        ranked = F.transform(
            hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, _PLACE_BITS + 1), _PLACE_BITS) + (_PLACES - i)
        )
        smallest = F.array_distinct(over_runs(ranked, window, F.least))
        return F.transform(
            smallest,
            lambda x: let(
                (_PLACES - x.bitwiseAND(F.lit(_PLACES))).cast("int"),
                lambda i: F.struct(F.get(hashes, i).alias("hash"), i.alias("word")),
            ),
        )

    return let(over_runs(words_of(text), gram, F.xxhash64), kept)


def fingerprint_texts(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a column ``name`` that holds the fingerprint of the column ``text``.

    A fingerprint is an array of structs ``hash, word`` (see :func:`winnowed`). Null
    texts count as empty and have an empty one. Rows, their order and all other columns
    stay as they are; a column that is already called ``name`` is replaced.
    """
    return docs.withColumn(name, winnowed(F.coalesce(F.col(text), F.lit(""))))


def likeness(one: Column, other: Column) -> Column:
    """How much of two fingerprints' hashes is common, from 0 to 1: twice the shared ones by all; 1 if both are empty.

    Takes the arrays of hashes, such as ``fingerprint.hash``.
    """

    def share(a: Column, b: Column) -> Column:
        both = F.size(a) + F.size(b)
        return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)

    return let(F.array_distinct(one), lambda a: let(F.array_distinct(other), lambda b: share(a, b)))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: ``hash:word`` with the hash in hexadecimal, joined by commas."""
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(":", F.hex(x["hash"]), x["word"])), ",")
