"""Find benchmark items in documents, reworded ones too, by latent semantic retrieval.

Passages of all documents and the items become TF-IDF vectors over all words of
the items. A randomised singular value decomposition, summed over the
cluster, gives a latent space in which each passage is compared with every item by
cosine. A candidate counts when enough of the item's words follow in order, or
somewhat fewer and its answer as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import folded_words

#: A passage is two steps of words, and starts at each step.
STEP = 32
#: Items searched in one pass; a larger benchmark is taken in blocks of about this many.
BLOCK_ITEMS = 256
#: Texts are compared in blocks of about this many words.
BLOCK_WORDS = 32_000
#: Least cosine of a candidate.
COSINE = 0.25

_HITS = "item_ids array<long>, share double"


class Items:
    """One block of benchmark items with their words, answers and, later, latent vectors."""

    def __init__(self, rows: list, has_answer: bool):
        kept = [(r["item_id"], folded_words(r["text"]), folded_words(r["answer"]) if has_answer else []) for r in rows]
        self.ids, self.words, self.answers = zip(*[x for x in kept if x[1]]) if any(x[1] for x in kept) else ((), (), ())
        # Without an answer of its own, an item's last quarter stands for it.
        self.answers = [a or w[-max(1, len(w) // 4) :] for a, w in zip(self.answers, self.words)]

    def weigh(self, passages: dict[bytes, int], total: int) -> None:
        """Weigh the items' words, given in how many passages each word stands."""
        words = sorted({w for words in self.words for w in words})
        self.place = {w: i for i, w in enumerate(words)}
        self.weight = np.array([math.log((total + 1) / (passages.get(w, 0) + 1)) + 1 for w in words])

    def vectors(self) -> np.ndarray:
        """The items as unit TF-IDF rows."""
        rows = np.zeros((len(self.words), len(self.place)))
        for row, words in zip(rows, self.words):
            for w in words:
                row[self.place[w]] += self.weight[self.place[w]]
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Block:
    """Some texts as words, their steps numbered through, and where the items' words stand."""

    def __init__(self, texts: list[list[bytes]], items: Items):
        self.texts = texts
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        steps = -(-lengths // STEP)
        self.count = int(steps.sum())
        #: The text of each step and the first step of each text.
        self.text, self.first = np.repeat(np.arange(len(texts)), steps), np.cumsum(steps) - steps
        #: Whether a step goes on in the next one.
        self.goes_on = self.text[1:] == self.text[:-1]
        word = np.fromiter(map(items.place.get, chain.from_iterable(texts), repeat(-1)), np.int64, lengths.sum())
        place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        known = word >= 0
        #: Step and word number of every place that holds a word of the items.
        self.step, self.word = (np.repeat(self.first, lengths) + place // STEP)[known], word[known]

    def with_next(self, rows: np.ndarray) -> np.ndarray:
        """Rows of passages from rows of steps: each step's and the next one's in its text."""
        both = rows.copy()
        both[:-1] += rows[1:] * self.goes_on[:, None]
        return both

    def with_last(self, rows: np.ndarray) -> np.ndarray:
        """Rows of steps from rows of passages: those of the two passages that hold the step."""
        both = rows.copy()
        both[1:] += rows[:-1] * self.goes_on[:, None]
        return both

    def squares(self, weight: np.ndarray) -> np.ndarray:
        """The squared length of each passage's TF-IDF row (1 if it has none)."""
        before = np.append(False, self.goes_on)[self.step]
        key = np.concatenate([self.step, self.step[before] - 1]) * len(weight) + np.concatenate([self.word, self.word[before]])
        pair, times = np.unique(key, return_counts=True)
        total = np.bincount(pair // len(weight), (times * weight[pair % len(weight)]) ** 2, self.count)
        return np.where(total > 0, total, 1.0)


def _blocks(texts: Iterable[str | None], items: Items) -> Iterator[Block]:
    block, count = [], 0
    for text in texts:
        block.append(folded_words(text))
        count += len(block[-1])
        if count > BLOCK_WORDS:
            yield Block(block, items)
            block, count = [], 0
    if count:
        yield Block(block, items)


def combine(op: np.ufunc, rows: np.ndarray, index: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """``op`` over ``rows[index]`` within each of ``count`` groups, given in ascending order; 0 for those without a row.

    The first rows of all groups are taken at once, then the second ones, and so on.
    """
    size = np.bincount(group, minlength=count)
    order = np.argsort(-size, kind="stable")
    start, size = (np.cumsum(size) - size)[order], size[order]
    total = np.zeros((count, rows.shape[1]), rows.dtype)
    for i in range(size[0] if count else 0):
        longer = np.searchsorted(-size, -i)
        op(total[:longer], rows[index[start[:longer] + i]], out=total[:longer])
    result = np.empty_like(total)
    result[order] = total
    return result


def _passage_counts(items: Items):
    """In how many passages each item word stands, and the number of passages."""
    wanted = {w for words in items.words for w in words}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, passages = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                words = folded_words(text)
                for start in range(0, len(words), STEP):
                    total.update(wanted.intersection(words[start : start + STEP]))
                    passages += 1
        yield pd.DataFrame({"word": [b"", *total], "n": [passages, *total.values()]})

    return count


def _range_sums(items: Items, probe: np.ndarray):
    """This partition's share of (passages' transpose times passages) times the probe."""

    weighted = (items.weight[:, None] * probe).astype(np.float32)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(probe.shape)
        for block in _blocks((text for batch in batches for text in batch["text"]), items):
            rows = block.with_next(combine(np.add, weighted, block.word, block.step, block.count))
            rows = block.with_last(rows / block.squares(items.weight).astype(np.float32)[:, None])
            order = np.argsort(block.word, kind="stable")
            word, step = block.word[order], block.step[order]
            # A frequent word is summed in several runs first.
            start = np.searchsorted(word, word)
            new = (np.arange(len(word)) - start) % STEP == 0
            runs = combine(np.add, rows, step, np.cumsum(new) - 1, int(new.sum()))
            words, slot = np.unique(word[new], return_inverse=True)
            total[words] += combine(np.add, runs, np.arange(len(runs)), slot, len(words))
        total *= items.weight[:, None]
        used = np.flatnonzero(total.any(axis=1))
        if len(used):
            yield pd.DataFrame({"word": used, "row": [x.astype("<f4").tobytes() for x in total[used]]})

    return add


def _sum_rows(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    values = np.frombuffer(b"".join(rows["row"]), "<f4").reshape(len(rows), -1).astype(float)
    words, slot = np.unique(rows["word"].to_numpy(), return_inverse=True)
    total = np.zeros((len(words), values.shape[1]))
    np.add.at(total, slot, values)
    return pd.DataFrame({"word": words, "row": [x.astype("<f4").tobytes() for x in total]})


def latent_space(texts: DataFrame, items: Items) -> np.ndarray:
    """Leading right singular vectors of all passages, stacked with the items.

    The items weigh as much as all passages together, so that the space
    covers each of them and what the corpus says around them. One pass sums
    the products with a random probe; their eigenvectors follow on the driver from
    a table of item words by dimensions, which the items bound.
    """
    rank = min(len(items.place), len(items.ids) + 32)
    probe = np.linalg.qr(np.random.default_rng(7).standard_normal((len(items.place), rank)))[0]
    sums = texts.mapInPandas(_range_sums(items, probe), "word long, row binary")
    sums = sums.groupBy(F.pmod("word", F.lit(64)).alias("part")).applyInPandas(_sum_rows, "word long, row binary")
    product = np.zeros(probe.shape)
    for r in sums.collect():
        product[r["word"]] = np.frombuffer(r["row"], "<f4")
    own = items.vectors()
    scale = max(1.0, float(np.trace(probe.T @ product)) / len(own))
    product += scale * own.T @ (own @ probe)
    inner, vectors = np.linalg.eigh(probe.T @ product)
    good = inner > 1e-6 * inner.max()
    left, _, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(inner[good])), full_matrices=False)
    return left


def common_subsequence(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    where: dict[bytes, int] = {}
    for i, w in enumerate(item):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text:
        hit = row & where.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def matched_share(item: list[bytes], answer: list[bytes], text: list[bytes], enough: float, with_answer: float) -> float:
    """The share of the item's words found in order, or 0 if it is no match.

    The text is read in stretches little longer than the item, so that words
    far apart do not add up.
    """
    width, best, least = len(item) + len(item) // 4 + 2, 0.0, min(enough, with_answer)
    wanted = set(item)
    # How many of the item's words stand before each place; no subsequence is longer than their number.
    before = [0, *accumulate(map(wanted.__contains__, text))]
    for start in range(0, max(1, len(text) - width + len(item) // 4 + 1), max(1, len(item) // 8)):
        if (before[min(start + width, len(text))] - before[start]) / len(item) < least:
            continue
        part = text[start : start + width]
        share = common_subsequence(item, part) / len(item)
        if share > best and (share >= enough or share >= with_answer and common_subsequence(answer, part) == len(answer)):
            best = share
    return best


def _search(items: Items, space: np.ndarray, enough: float, with_answer: float):
    latent = items.vectors() @ space
    latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    weighted = (items.weight[:, None] * space).astype(np.float32)
    times, least, longest = [Counter(x) for x in items.words], min(enough, with_answer), max(map(len, items.words))
    # Each item's places as 64 bits, one for a few places if it is longer, set for the words that stand there.
    lengths = np.array([len(x) for x in items.words])
    per_bit = -(-lengths // 64)
    places = np.zeros((len(items.place), len(lengths)), np.uint64)
    for item, words in enumerate(items.words):
        for i, w in enumerate(words):
            places[items.place[w], item] |= np.uint64(1 << i // int(per_bit[item]))
    fewest = np.ceil(least * lengths / per_bit - 1e-6)
    reach_steps = -(-longest // STEP)

    def candidates(block: Block) -> Iterator[tuple[int, int]]:
        """Passages and items alike in the latent space, but for those with too few common words nearby."""
        rows = block.with_next(combine(np.add, weighted, block.word, block.step, block.count))
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
        found = combine(np.bitwise_or, places, block.word, block.step, block.count)
        around = found.copy()
        for i in range(1, min(reach_steps + 2, len(found))):
            around[:-i] |= found[i:]
            if i <= reach_steps:
                around[i:] |= found[:-i]
        alike = (rows @ latent.T >= COSINE) & (np.bitwise_count(around) >= fewest)
        return zip(*(x.tolist() for x in np.nonzero(alike)))

    def search(texts: pd.Series) -> pd.DataFrame:
        hits: list[dict[int, float]] = [{} for _ in texts]
        done = 0
        for block in _blocks(texts, items):
            seen, near_words = -1, set()
            for passage, item in candidates(block):
                text = int(block.text[passage])
                words, step = block.texts[text], passage - int(block.first[text])
                if passage != seen:
                    seen, near_words = passage, set(words[max(0, step * STEP - longest) : (step + 2) * STEP + longest])
                # Without enough of the words in any order there is no match.
                reach = len(items.words[item])
                if sum(map(times[item].__getitem__, near_words.intersection(times[item]))) / reach < least:
                    continue
                near = words[max(0, step * STEP - reach) : (step + 2) * STEP + reach]
                share = matched_share(items.words[item], items.answers[item], near, enough, with_answer)
                if share:
                    hit = hits[done + text]
                    hit[items.ids[item]] = max(share, hit.get(items.ids[item], 0.0))
            done += len(block.texts)
        return pd.DataFrame({"item_ids": [sorted(x, key=lambda i: (i is None, i)) for x in hits], "share": [max(x.values(), default=0.0) for x in hits]})

    return search


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, enough: float = 0.75, with_answer: float = 0.6
) -> DataFrame:
    """``docs`` with a struct column ``contamination``: ``item_ids`` found and the largest ``share``.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. An item is found
    when ``enough`` of its words, or ``with_answer`` of them and the whole answer, follow
    in order. Words are lower-case runs of letters and digits. Null and empty texts
    hold nothing; an item without an id counts as null; items without a word are never found; an empty benchmark
    finds nothing. Other columns and repeated rows pass through.
    """
    texts = docs.select("text")
    blocks = math.ceil(benchmark.count() / BLOCK_ITEMS)
    found: list[Column] = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = Items(rows, "answer" in benchmark.columns)
        if not items.ids:
            continue
        counts = texts.mapInPandas(_passage_counts(items), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
        passages = {bytes(r["word"]): r["n"] for r in counts.collect()}
        items.weigh(passages, passages.get(b"", 0))
        search = _search(items, latent_space(texts, items), enough, with_answer)
        found.append(F.pandas_udf(search, _HITS)("text"))
    if not found:
        found = [F.struct(F.array().cast("array<long>").alias("item_ids"), F.lit(0.0).alias("share"))]
    hits = docs.withColumn("contamination", F.array(*found))
    every = F.col("contamination")
    ids = reduce(F.array_union, [every[i]["item_ids"] for i in range(len(found))])
    return hits.withColumn(
        "contamination", F.struct(ids.alias("item_ids"), F.array_max(F.transform(every, lambda x: x["share"])).alias("share"))
    )
