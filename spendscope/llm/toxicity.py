"""Score texts for toxicity after undoing disguised spellings.

A disguised word is read as noise over a hidden one: symbols and digits stand for
letters, letters are repeated or set apart. The likeliest hidden word is
found by the Viterbi algorithm over the possible readings of each character,
under letter pairs counted in the whole corpus. Where all letters are set apart, the
path also chooses the word breaks, helped by the words of the labelled texts. A linear model over the restored
words gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import stored

#: Letters that digits and symbols stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "aeiou",
}

FEATURES = 1 << 18
#: Distinct words whose weight a Python worker remembers.
REMEMBERED = 400_000
#: A word of the lexicon makes up at least one in so many words.
LEXICON_WORDS = 1_000_000
#: Letters of the model: up to the end of the Latin blocks.
_LETTERS = 0x250
_EDGE = 0

_TRIM = ".,;:!?\"'()[]{}<>#%&*$|~`_-=+/\\"
_MIXED = re.compile(r"[^\W\d_].*[0-9@$!|+€£(*]|[0-9@$!|+€£(*].*[^\W\d_]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+*])(?:[ .\-_*](?:[^\W_]|[@$!|+*])){2,}(?!\S)")
_LONG_RUN = re.compile(r"(.)\1{2,}", re.DOTALL)
#: Cost of starting a word that the labelled texts do not have.
_NEW_WORD = 8.0


def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of neighbouring letters in this partition's texts, word edges included."""
    total = np.zeros(_LETTERS * _LETTERS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
            letters = ((codes >= 97) & (codes <= 122)) | ((codes >= 192) & (codes < _LETTERS))
            codes = np.concatenate([[_EDGE], np.where(letters, codes, _EDGE), [_EDGE]])
            pairs = codes[:-1] * _LETTERS + codes[1:]
            for part in np.array_split(pairs, len(pairs) // 1_000_000 + 1):
                found, n = np.unique(part, return_counts=True)
                total[found] += n
    total[_EDGE] = 0
    used = np.flatnonzero(total)
    if len(used):
        yield pd.DataFrame({"pair": used, "n": total[used]})


def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the plain words in this partition's texts."""
    total = Counter()
    for batch in batches:
        for text in batch["text"]:
            total.update(re.findall(r"[^\W\d_]+", _SPACED.sub(" ", (text or "").lower())))
    yield pd.DataFrame({"word": list(total), "n": list(total.values())}).astype({"word": object, "n": "int64"})


class Restorer:
    """Finds the likeliest plain spelling of disguised words."""

    def __init__(self, pairs: dict[int, int], lexicon: dict[str, int] | None = None):
        rows = Counter()
        for pair, n in pairs.items():
            rows[pair // _LETTERS] += n
        self.cost = {pair: -math.log((n + 0.1) / (rows[pair // _LETTERS] + 60)) for pair, n in pairs.items()}
        self.unseen = {row: -math.log(0.1 / (n + 60)) for row, n in rows.items()}
        total = sum((lexicon or {}).values())
        self.lexicon = {word: -math.log(n / total) for word, n in (lexicon or {}).items()}
        self.openings = {word[:n] for word in self.lexicon for n in range(1, len(word) + 1)}

    def _step(self, a: str, b: str) -> float:
        a_, b_ = (ord(x) if x and ord(x) < _LETTERS else _EDGE for x in (a, b))
        return self.cost.get(a_ * _LETTERS + b_) or self.unseen.get(a_, 6.0)

    def word(self, word: str) -> str:
        """The best path through the lattice of readings; runs of a letter may be one or two."""
        lattice: list[list[str]] = []
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            letter, times = run[1], len(run[0])
            choices = list(READINGS.get(letter, letter))
            lattice.append([c * n for c in choices for n in ((1, 2) if times > 1 else (1,))])
        best = {"": (0.0, "")}
        for choices in lattice:
            reached: dict[str, tuple[float, str]] = {}
            for choice in choices:
                inner = self._step(choice[0], choice[0]) if len(choice) > 1 else 0.0
                cost, text = min((c + self._step(last, choice[0]), t) for last, (c, t) in best.items())
                if choice[-1] not in reached or cost + inner < reached[choice[-1]][0]:
                    reached[choice[-1]] = (cost + inner, text + choice)
            best = reached
        return min((c + self._step(last, ""), t) for last, (c, t) in best.items())[1]

    def _known(self, letters: str, start: int) -> Iterator[tuple[int, str]]:
        """Words of the lexicon that the letters from ``start`` on may spell, with their ends."""
        reached = {""}
        for at in range(start, len(letters)):
            longer = {x + c for x in reached for c in READINGS.get(letters[at], letters[at])} & self.openings
            # A repeated letter may stand for one.
            reached = longer | (reached if at > start and letters[at] == letters[at - 1] else set())
            if not reached:
                return
            yield from ((at + 1, x) for x in reached if x in self.lexicon)

    def spaced(self, letters: str) -> list[str]:
        """The likeliest words that letters set apart spell: known ones, or others by their letter pairs."""
        # Per place, the cheapest path for each last letter; "" is a word's end.
        # A path is its cost, the word begun, and the words before as a chain.
        best: list[dict[str, tuple]] = [{} for _ in range(len(letters) + 1)]
        best[0][""] = (0.0, "", None)

        def reach(at: int, last: str, cost: float, begun: str, before: tuple | None) -> None:
            if last not in best[at] or cost < best[at][last][0]:
                best[at][last] = (cost, begun, before)

        for at in range(len(letters) + 1):
            for last, (cost, begun, before) in list(best[at].items()):
                if last:
                    reach(at, "", cost + self._step(last, ""), "", (begun, before))
            if at == len(letters):
                break
            cost, _, before = best[at][""]
            for end, word in self._known(letters, at):
                reach(end, "", cost + self.lexicon[word], "", (word, before))
            for last, (cost, begun, before) in best[at].items():
                for letter in READINGS.get(letters[at], letters[at]):
                    new = 0.0 if last else _NEW_WORD
                    reach(at + 1, letter, cost + new + self._step(last, letter), begun + letter, before)
                if last and letters[at] == letters[at - 1]:
                    reach(at + 1, last, cost + 1.0, begun, before)
        words, chain = [], best[-1][""][2]
        while chain:
            word, chain = chain
            words.append(word)
        return words[::-1]

    def words(self, text: str) -> set[str]:
        """Distinct words of a text in lower case, those spelt with letters set apart restored."""
        text = text.lower()
        # Every second character is a gap.
        runs = {_LONG_RUN.sub(r"\1\1", x[::2]) for x in _SPACED.findall(text)}
        return set(text.split()).union(*map(self.spaced, runs))

    def restore(self, word: str) -> set[str]:
        """What a word may be: itself without punctuation, and its plain spelling if it looks disguised."""
        bare = word.strip(_TRIM)
        if len(word) > 40:
            # More than three of a letter read like three, and for the length two count.
            word = _LONG_RUN.sub(r"\1\1\1", word)
            if len(_LONG_RUN.sub(r"\1\1", word)) > 40:
                return {bare}
        if not _MIXED.search(word):
            return {bare}
        return {bare, self.word(word.strip(_TRIM)), self.word(word.rstrip(".,;:?\"')"))}


def word_features(word: str) -> Iterable[int]:
    """Hashed features of a word: the word itself and its openings of five letters and more."""
    parts = {f"{word[:n]}~" for n in range(5, min(len(word), 10))} | {word}
    return (xxhash.xxh32_intdigest(x.encode("utf-8", "surrogatepass")) % FEATURES for x in parts)


def is_telling(counts: np.ndarray, totals: np.ndarray, least: float = 20.0) -> np.ndarray:
    """Which features stand with one label far more often than chance explains.

    ``counts`` has a row per feature, with the number of texts that hold it under either
    label; ``totals`` are all texts of the labels. ``least`` bounds the log-likelihood ratio of
    a feature's presence, so that rare words of single documents never enter the model.
    """
    rate = counts.sum(axis=1, keepdims=True) / totals.sum()
    ratio = np.zeros(len(counts))
    for part, expected in ((counts, totals * rate), (totals - counts, totals * (1 - rate))):
        ratio += 2 * (part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, expected, 1))).sum(axis=1)
    return ratio >= least


def fit_weights(examples: DataFrame, totals: np.ndarray, penalty: float = 3e-5) -> np.ndarray:
    """Logistic regression on the feature counts of all ``examples``; the last weight is the constant.

    ``examples`` has ``toxic`` and ``features``, an array. The driver holds one count and one
    weight per feature, however many examples there are.
    """
    weights = np.zeros(FEATURES + 1)
    weights[FEATURES] = math.log(totals[1] / totals[0])
    seen = examples.select("toxic", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature")
    seen = seen.agg(*[F.count_if(F.col("toxic") == kind).alias(f"n{kind}") for kind in (0, 1)]).orderBy("feature").collect()
    table = np.array(seen, np.int64).reshape(-1, 3)
    kept = table[is_telling(table[:, 1:].astype(float), totals), 0]
    if len(kept):
        counter = CountVectorizerModel.from_vocabulary([str(f) for f in kept], "words", "counts")
        counted = counter.transform(examples.select("toxic", F.col("features").cast("array<string>").alias("words")))
        model = LogisticRegression(featuresCol="counts", labelCol="toxic", regParam=penalty, standardization=False, maxIter=40)
        model = model.fit(counted.select("toxic", "counts"))
        weights[kept], weights[FEATURES] = model.coefficients.toArray(), model.intercept
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a double column ``toxicity`` between 0 and 1.

    ``labels`` has ``doc_id`` and ``toxic``, 0 or 1. The model learns from every labelled
    document; the letter pairs come from all texts. Null and empty texts get
    the score of a text without words. If there is no label of one kind, every
    score is the share of the other. Other columns and repeated rows pass through.
    """
    pairs = docs.select("text").mapInPandas(pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = stored(docs.join(known, "doc_id").dropDuplicates(["doc_id"]).select("toxic", "text"), "labelled")
    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return docs.withColumn("toxicity", F.lit(float(max(totals, default=0))))
    # Words that stand once only are mostly misspelt, and one in a million words is too rare to
    # break letters into words by. So the lexicon has a million words at most.
    found = labelled.select("text").mapInPandas(word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = stored(found, "lexicon")
    n_words = found.agg(F.sum("n")).first()[0] or 0
    lexicon = {r["word"]: r["n"] for r in found.where((F.col("n") > 1) & (F.col("n") * LEXICON_WORDS >= n_words)).collect()}
    # One row per pair of Latin letters at most.
    restorer = Restorer({r["pair"]: r["n"] for r in pairs.collect()}, lexicon)

    def readings(word: str) -> set[int]:
        return {f for r in restorer.restore(word) if r for f in word_features(r)}

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, set[int]] = {}
        for texts in batches:
            rows = []
            for text in texts:
                words = restorer.words(text or "")
                if len(known) > REMEMBERED:
                    known.clear()
                for word in words.difference(known):
                    known[word] = readings(word)
                rows.append([f for word in words for f in known[word]])
            yield pd.Series(rows, dtype=object)

    examples = labelled.select("toxic", F.pandas_udf(encode, "array<int>")("text").alias("features"))
    weights = fit_weights(stored(examples, "examples"), np.array([totals[0], totals[1]], float)).tolist()

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worth: dict[str, float] = {}

        for texts in batches:
            scores = []
            for text in texts:
                words = restorer.words(text or "")
                if len(worth) > REMEMBERED:
                    worth.clear()
                for word in words.difference(worth):
                    worth[word] = sum(weights[f] for f in readings(word))
                total = weights[FEATURES] + sum(map(worth.__getitem__, words))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
            yield pd.Series(scores, dtype=float)

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")("text"))
