"""Near-duplicate documents by MinHash and odd sketches.

A document is the set of its five-word shingles. The smallest hash of the set
under each of many functions is a MinHash sample; folding the samples into a
bitmap by parity gives its odd sketch. The bits in which two sketches differ
estimate how many samples differ, precisely for similar documents. A second odd
sketch, of the shingles themselves, tells sets just below the threshold from those
above it, so that only likely candidates are compared on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import components, similarity_links, stored, text_key

SHINGLE_WORDS = 5
#: Two sets of similarity 0.75 miss all 40 bands of 5 samples once in 50,000.
BANDS, ROWS = 40, 5
SKETCH_LONGS = 8
#: The sketch of the shingles. Sets of more than ``SET_SHINGLES`` are halved by hash until they fit.
SET_LONGS, SET_SHINGLES = 16, 768

_SAMPLES = BANDS * ROWS
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, (_SAMPLES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, (_SAMPLES, 1), np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the five-word shingles, sorted.

    A-Z count as lower case and words are runs of anything but blanks, tabs and
    line ends. Fewer than five words make one shingle; no word makes none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, words)], np.uint64)
    n = len(hashes) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for i, place in enumerate(_PLACES):
        total += hashes[i : i + n] * place
    return np.unique(_mix(total))


def samples(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set that is not empty."""
    low = np.full(_SAMPLES, np.iinfo(np.uint64).max)
    for part in np.split(hashes, range(512, len(hashes), 512)):
        np.minimum(low, (part * _FACTORS + _SHIFTS).min(axis=1), out=low)
    return low


def sketch(low: np.ndarray) -> np.ndarray:
    """The samples folded into bits: a bit is set where an odd number of them falls."""
    at = _mix(low + np.arange(_SAMPLES, dtype=np.uint64) * _FACTORS[0]) % np.uint64(64 * SKETCH_LONGS)
    return _parity(at, SKETCH_LONGS)


def _parity(at: np.ndarray, longs: int) -> np.ndarray:
    """A bitmap whose bits tell where an odd number of values falls."""
    odd = np.bincount(at.astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_sketch(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """How often the sorted hashes were halved, and the parity bitmap of those left."""
    halved = max(0, math.ceil(math.log2(len(hashes) / SET_SHINGLES)))
    if halved:
        hashes = hashes[: np.searchsorted(hashes, np.uint64(2 ** (64 - halved)))]
    return halved, _parity(hashes % np.uint64(64 * SET_LONGS), SET_LONGS)


SIGNATURE = "n_shingles long, set_key string, buckets array<long>, sketch array<long>, halved int, set_sketch array<long>"


def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    columns = ["n_shingles", "set_key", "buckets", "sketch", "halved", "set_sketch"]
    for texts in batches:
        rows = []
        for text in texts:
            hashes = shingles(text)
            if not len(hashes):
                rows.append((0, None, None, None, 0, None))
                continue
            low = samples(hashes)
            bands = (_mix(low).reshape(BANDS, ROWS) * _PLACES).sum(axis=1, dtype=np.uint64)
            buckets = _mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            rows.append((len(hashes), hashlib.md5(hashes.tobytes()).hexdigest(), buckets, sketch(low), *set_sketch(hashes)))
        yield pd.DataFrame(rows, columns=columns)


def shingle_sets(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(x).view(np.int64) for x in texts], dtype=object)


def differing_bits(similarity: float) -> int:
    """How many sketch bits differ on average at this similarity."""
    bits = 64 * SKETCH_LONGS
    return math.ceil(bits / 2 * (1 - (1 - 2 / bits) ** (2 * _SAMPLES * (1 - similarity))))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, n_shingles, component, component_id, kept``.

    Documents are linked when their shingle sets share ``percent`` of their
    union or more; ``component_id`` is the smallest ``doc_id`` reached over
    links and ``kept`` marks the document of that id. Null and empty texts
    have no shingles and are linked with nothing. A null ``doc_id`` ranks after
    all others. Rows that repeat a ``doc_id`` stay, each with its result.

    Documents with equal sets count as one class from the start, so exact
    copies are never compared. Further columns of ``docs`` are not read.
    """
    signature = F.pandas_udf(signatures, SIGNATURE)("text").alias("s")
    signed = stored(
        docs.select("doc_id", text_key().alias("text_key"), signature).select("doc_id", "text_key", "s.*"), "signatures"
    )
    some = signed.where("n_shingles > 0")
    classes = stored(
        some.drop("doc_id").dropDuplicates(["set_key"]).withColumn("node", F.monotonically_increasing_id()), "classes"
    )
    words = [F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_LONGS)]
    words += [F.col("set_sketch")[i].alias(f"t{i}") for i in range(SET_LONGS)]
    # Five standard deviations of the estimate lie between the threshold and this bound.
    most = differing_bits(percent / 100 - 0.2)

    def likely(left, right):
        def apart(sketch, longs):
            return sum((F.bit_count(F.col(f"{left}.{sketch}{i}").bitwiseXOR(F.col(f"{right}.{sketch}{i}"))) for i in range(longs)), F.lit(0))

        x, y, halved = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles"), F.col(f"{left}.halved")
        sizes = F.least(x, y) * 100 >= F.greatest(x, y) * percent
        # No more bits than shingles can differ, so whole sets lose no link here. Of halved ones,
        # the bound lies four standard deviations above what the threshold lets expect.
        whole = apart("t", SET_LONGS) * (100 + percent) <= (x + y) * (100 - percent)
        bits = 64 * SET_LONGS
        same = F.exp((x + y) / F.pow(F.lit(2.0), halved) * (-2 * (100 - percent) / (100 + percent) / bits))
        part = apart("t", SET_LONGS) <= bits / 2 * (1 - same) + 4 * F.sqrt(bits / 4 * (1 - same * same))
        near = F.when(halved != F.col(f"{right}.halved"), True).when(halved == 0, whole).otherwise(part)
        return sizes & (apart("s", SKETCH_LONGS) <= most) & near

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidates")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = classes.join(nodes, "node").select("node", "text_key")
        texts = docs.select("text", text_key().alias("text_key")).join(wanted, "text_key").dropDuplicates(["node"])
        sets = stored(texts.select("node", F.pandas_udf(shingle_sets, "array<long>")("text").alias("set")), "sets")
        both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        shared = F.size(F.array_intersect("x", "y"))
        return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")

    links = similarity_links(
        classes.select("node", F.explode("buckets").alias("bucket")),
        lambda nodes: classes.join(nodes, "node").select("node", "n_shingles", "halved", *words),
        likely,
        confirm,
    )
    found = components(links)
    groups = classes.select("set_key", "node").join(found, "node", "left")
    groups = groups.select("set_key", F.coalesce("component", "node").alias("component"))
    ids = some.groupBy("set_key").agg(F.min("doc_id").alias("least")).join(groups, "set_key")
    least = ids.groupBy("component").agg(F.min("least").alias("least"))
    member = ids.select("set_key", "component").join(least, "component").select("set_key", "component", "least")
    component_id = F.coalesce("least", "doc_id")
    return (
        signed.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(member, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", "component", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
