"""Phrases whose words stand together more often than chance has it.

Each task indexes its texts as a sequence of word ids, sorted by what follows and by
what precedes every place (a bidirectional FM-index, sorted only as deep as phrases are
long). A phrase is an interval of the index. The words beside an interval extend its
phrase to the left or right and give the intervals of the longer phrases with their
counts. Spark adds the counts of all tasks.

A phrase can only be frequent if its parts are. Phrases of three words and more are
therefore extended from frequent ones alone, known to all tasks by a bitmap of fixed
size. Where it errs, a phrase is counted in vain; none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.llm.common import stored

#: Bytes of text in one index, which bounds a task's memory.
SHARD_BYTES = 4_000_000
#: The bitmap of frequent phrases has 2 to this power bits, 16 MB.
BITMAP_POWER = 27

#: Ends a piece; no UTF-8 text holds this byte. Its word id is 0.
_END = b"\xff"
#: ASCII letters in lower case, and every mark that ends a piece as ``_END``.
_FOLD = bytes(255 if chr(x) in ".,;:!?\n\x0b\x0c\r" else x for x in range(256)).lower()

COUNTED = "lang string, phrase string, n long"


class WordIndex:
    """Word ids of texts, with 0 between pieces, searchable for phrases in both directions.

    ``left`` has for every place, in the order of what follows it, the word before it;
    ``right`` has the word behind every place in the order of what precedes it.
    """

    def __init__(self, ids: np.ndarray, n_words: int, depth: int):
        self.n_words = n_words
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=n_words))])
        self.left = self._beside(ids, depth)
        self.right = self._beside(ids[::-1], depth)
        self._ranks: dict[str, np.ndarray] = {}

    @staticmethod
    def _beside(ids: np.ndarray, depth: int) -> np.ndarray:
        """The word before each place, in the order of the next ``depth`` words."""
        keys = [np.roll(ids, -k) for k in range(depth)]
        return np.roll(ids, 1)[np.lexsort(keys[::-1])]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All single words as intervals ``first place to the left, to the right, count``."""
        first = self.starts[1:-1]
        return first, first, np.diff(self.starts)[1:]

    def extend(self, side: str, near: np.ndarray, far: np.ndarray, count: np.ndarray):
        """Every phrase that one more word on this side makes.

        ``near`` and ``far`` are where the phrases' intervals start in the order that is
        searched and in the other one. Returns which phrase is extended, by which word,
        how often, and where the longer phrases start in both orders.
        """
        beside = getattr(self, side)
        before = np.cumsum(count) - count
        place = np.arange(count.sum()) + np.repeat(near - before, count)
        keys = np.repeat(np.arange(len(count)) * self.n_words, count) + beside[place]
        keys.sort()
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        phrase, word = np.divmod(keys[at], self.n_words)
        total = np.diff(np.append(at, len(keys)))
        # In the other order, the longer phrases follow each other by the added word.
        other = far[phrase] + at - before[phrase]
        real = word > 0
        phrase, word, total, other = phrase[real], word[real], total[real], other[real]
        return phrase, word, total, self._rank(side, word, near[phrase]), other

    def _rank(self, side: str, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the phrases start that this word and a phrase starting at ``place`` make."""
        if side not in self._ranks:
            beside = getattr(self, side)
            self._ranks[side] = np.sort(beside * len(beside) + np.arange(len(beside)))
        ranks = self._ranks[side]
        return np.searchsorted(ranks, word * len(ranks) + place)


def slots(words: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The bits of phrases in the bitmap, from the hashes of their words; :func:`slot` says the same in Spark."""
    total = np.zeros(len(words[0]), np.uint64)
    for word in words:
        total = (total << np.uint64(1)) ^ hashes[word]
    return (total & np.uint64((1 << BITMAP_POWER) - 1)).astype(np.int64)


def slot(phrase: Column) -> Column:
    def fold(total: Column, word: Column) -> Column:
        return F.shiftleft(total, 1).bitwiseXOR(F.xxhash64(word))

    return F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), fold).bitwiseAND(F.lit((1 << BITMAP_POWER) - 1))


def bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for each phrase, folded to 64-bit words in Spark before it comes to the driver: 2**21 at most."""
    at = phrases.select(slot(F.col("phrase")).alias("slot"))
    folded = at.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    table = folded.toArrow()
    bits = np.zeros(1 << (BITMAP_POWER - 6), np.int64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bits


def phrase_counts(folded: list[bytes], size: int, frequent: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of ``size`` words in the texts and their counts; without ``frequent``, shorter ones too.

    The shorter ones include the empty phrase, which stands at every word.
    """
    found = pa.array((_END + b" ").join(folded).replace(_END, b" \xff ").split() + [_END], pa.binary()).dictionary_encode()
    vocabulary, ids = found.dictionary, found.indices.to_numpy().astype(np.int64)
    end = vocabulary.index(_END).as_py()
    # The end mark changes places with word 0.
    ids = np.where(ids == end, 0, np.where(ids == 0, end, ids))
    order = np.arange(len(vocabulary))
    order[[0, end]] = end, 0
    vocabulary = vocabulary.take(pa.array(order))

    index = WordIndex(ids, len(vocabulary), size - 1)
    near, far, count = index.words()
    words = [np.arange(1, len(vocabulary))]
    if frequent is None:
        yield pa.array([""]), np.array([count.sum()])
        yield vocabulary.slice(1).cast(pa.string()), count
    else:
        hashes = np.array([xxhash.xxh64_intdigest(w, seed=42) for w in vocabulary.to_pylist()], np.uint64)

    def known(words: list[np.ndarray]) -> np.ndarray:
        at = slots(words, hashes)
        return (frequent[at >> 6] >> (at & 63)) & 1 == 1

    for length in range(2, size + 1):
        # Phrases grow to the left and to the right in turn.
        side = "left" if length % 2 == 0 else "right"
        phrase, word, count, near, far = index.extend(side, near, far, count)
        old = [w[phrase] for w in words]
        words = [word, *old] if side == "left" else [*old, word]
        if frequent is not None:
            part = words if length < size else words[:-1] if side == "left" else words[1:]
            keep = known(part) if len(part) > 1 else slice(None)
            words, count, near, far = [w[keep] for w in words], count[keep], near[keep], far[keep]
        near, far = far, near
        if length == size or frequent is None:
            texts = [vocabulary.take(pa.array(w)) for w in words]
            yield pc.binary_join_element_wise(*texts, b" ").cast(pa.string()), count


def cut_texts(text: bytes) -> Iterator[bytes]:
    """A folded text in parts of about ``SHARD_BYTES``, cut where pieces end."""
    while len(text) > SHARD_BYTES:
        cut = text.rfind(_END, 0, SHARD_BYTES) + 1 or text.find(_END) + 1 or len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def count_phrases(docs: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, n`` over all texts of ``docs(lang, text)``, see :func:`phrase_counts`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, texts in waiting.items():
                for phrase, n in phrase_counts(texts, size, frequent):
                    for at in range(0, len(n), 50_000):
                        some = phrase[at : at + 50_000]
                        columns = [pa.array([lang] * len(some), pa.string()), some, pa.array(n[at : at + 50_000], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                for part in cut_texts(text.as_py().translate(_FOLD)):
                    waiting.setdefault(lang, []).append(part)
                    held += len(part)
                    if held > SHARD_BYTES:
                        yield from flush()
                        held = 0
        yield from flush()

    return docs.mapInArrow(counted, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


#: A phrase that makes up more than one in so many places is common. There are at most so many of each length.
COMMON = 10_000


def with_counts(parts: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """``parts(lang, part, ...)`` with the count ``n`` of each part.

    Common parts stand in very many phrases, so theirs are broadcast: their number is
    bounded, whatever the size of the corpus. All others are joined by a shuffle.
    """
    counts = counts.withColumnRenamed("phrase", "part")
    common = F.broadcast(counts.where(F.col("n") * COMMON > total))
    rest = counts.where(F.col("n") * COMMON <= total)
    keys = ["lang", "part"]
    return parts.join(common, keys).unionByName(parts.join(common, keys, "left_anti").join(rest, keys))


def mine_phrases(docs: DataFrame, least: int = 10, most_words: int = 3, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has the columns ``lang`` (null counts as ``und``) and ``text`` (null: empty).
    A-Z become lower case; ``.,;:!?`` and line ends end a piece, blanks and tabs a word.
    Phrases lie within a piece, have 2 to ``most_words`` words and occur ``a`` times,
    ``least`` or more. ``score`` is ``1000000 * a * a / (l * r)``, rounded down, at the cut into
    two parts (occurring ``l`` and ``r`` times) where it is lowest, the first of equal ones.
    A phrase goes when a longer one around it has ``absorbed`` percent of its count
    or more. ``n`` counts the words of the language. The first ``top`` by score, then
    count, then phrase in byte order stay. Repeated rows count each time, languages
    without such phrases have no rows, and further columns are not read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(count_phrases(docs, 2).where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")
    for size in range(3, most_words + 1):
        frequent = bitmap(counts.where(F.col("phrase").contains(" ")))
        counts = counts.union(stored(count_phrases(docs, size, frequent).where(F.col("n") >= least), "phrases"))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    total = totals.agg(F.sum("total")).first()[0] or 0

    words = F.split("phrase", " ")
    found = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("w"))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    sides = F.array(
        F.struct(F.lit(True).alias("first"), part(F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("first"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("part")),
    )
    parts = cuts.select("lang", "phrase", "a", "k", F.explode(sides).alias("s")).select("lang", "phrase", "a", "k", "s.*")
    sized = with_counts(parts, counts, total).groupBy("lang", "phrase", "a", "k")
    cuts = sized.agg(F.max(F.when(F.col("first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("first"), F.col("n"))).alias("r"))
    wide = {c: F.col(c).cast("decimal(20,0)") for c in "alr"}
    cuts = cuts.withColumn("over", wide["a"] * wide["a"] * 1_000_000).withColumn("under", wide["l"] * wide["r"])
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # The largest count among the longer phrases around each phrase.
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("w") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.size("w") - size + 1), lambda at: part(at, size)),
        )
    )
    around = found.where(F.size("w") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First within shares of a language, so that no task orders all of its phrases.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    some = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
