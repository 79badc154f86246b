"""Quality rules on how much of a text repeats inside the text itself.

The words of a text form a suffix array; neighbours in it share their longest
common prefix, so the common prefixes bound every maximal repeated run of
words. The rule limits the share of words that lie in long repeats and the
length of the longest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"

#: A batch of texts shares one suffix array of about this many words; a longer text has its own.
BATCH_WORDS = 300_000

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_fraction double, longest_repeat long"
)


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that occurs elsewhere too.

    ``codes`` are small integers, one per word. Ranks of runs of 1, 2, 4, ...
    words come from sorting pairs of earlier ranks; only positions whose run
    still has an equal are sorted again. The last ranks are the suffix array,
    and the earlier ones give the common prefix of its neighbours by halving.
    """
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    counts = np.bincount(codes)
    rank = np.append((np.cumsum(counts) - counts)[codes], -1)
    levels = [rank.astype(np.int32)]
    live, width = np.flatnonzero(counts[codes] > 1), 1
    while live.size:
        key = rank[live] * (n + 1) + rank[np.minimum(live + width, n)] + 1
        order = np.argsort(key)
        live, key = live[order], key[order]
        group, at = rank[live], np.arange(len(live))
        new_key = np.append(True, key[1:] != key[:-1])
        new_group = np.append(True, group[1:] != group[:-1])
        first = np.maximum.accumulate(np.where(new_key, at, 0))
        base = np.maximum.accumulate(np.where(new_group, at, 0))
        rank[live] = group + first - base
        levels.append(rank.astype(np.int32))
        live = live[~(new_key & np.append(new_key[1:], True))]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    slot = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b = suffixes[slot], suffixes[slot + 1]
    common = np.zeros(len(slot), np.int64)
    for k in reversed(range(len(levels))):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a, b, common = a + step, b + step, common + step
    longest[suffixes[slot]] = common
    np.maximum.at(longest, suffixes[slot + 1], common)
    return longest


def _covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Running count of positions inside the union of the spans, 0 first."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.append(0, np.cumsum(np.cumsum(edges[:n]) > 0))


def _measure(texts: list[str], min_repeat: int) -> Iterator[tuple]:
    codes, ends, lines, used = [], [0], [], 0
    for text in texts:
        seen: dict[bytes, int] = {}
        codes.extend([seen.setdefault(w, used + len(seen)) for w in text.encode("utf-8", "surrogatepass").split()])
        used += len(seen)
        ends.append(len(codes))
        with_words = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        lines.append(len(with_words) - len(set(with_words)))
    longest = repeat_lengths(np.array(codes, np.int64))
    n = len(codes)
    five = np.flatnonzero(longest >= 5)
    window = _covered(five, np.full(len(five), 5), n)
    long_runs = np.flatnonzero(longest >= min_repeat)
    span = _covered(long_runs, longest[long_runs], n)
    for text, start, end, dup in zip(texts, ends[:-1], ends[1:], lines):
        words = end - start
        yield (
            words,
            len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, SYMBOLS)),
            dup,
            int(window[end] - window[start]),
            float(span[end] - span[start]) / words if words else 0.0,
            int(longest[start:end].max(initial=0)),
        )


def repetition(text: str | Column = "text", min_repeat: int = 8) -> Column:
    """Measures of each text as a struct (see ``RESULT``); null counts as empty.

    Words are runs of anything but blanks, tabs and line ends.
    ``n_repeat_words`` counts words in five-word windows found twice or more,
    ``repeated_fraction`` the share of words in repeats of ``min_repeat`` words
    or more, ``longest_repeat`` the words of the longest repeat.
    """

    @F.pandas_udf(RESULT)
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RESULT.split(", ")]
        for batch in batches:
            rows, group, size = [], [], 0
            for value in batch:
                value = value or ""
                if group and size + len(value) > 5 * BATCH_WORDS:
                    rows.extend(_measure(group, min_repeat))
                    group, size = [], 0
                group.append(value)
                size += len(value)
            rows.extend(_measure(group, min_repeat) if group else [])
            yield pd.DataFrame(rows, columns=names)

    return measure(text)


def judge_repetition(
    docs: DataFrame, min_repeat: int = 8, max_fraction: float = 0.25, max_longest: int = 60
) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than 10 words or with over a fifth
    of the words in repeated five-word windows. ``kept`` also needs at most
    ``max_fraction`` of the words in repeats of ``min_repeat`` words or more and
    no repeat beyond ``max_longest`` words. Null and empty texts fail. All other
    columns and repeated rows pass through as they are.
    """
    q = F.col("quality")
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    kept = ~failed & (q["repeated_fraction"] <= max_fraction) & (q["longest_repeat"] <= max_longest)
    return docs.withColumn("quality", repetition("text", min_repeat)).withColumn(
        "quality", q.withField("base_failed", failed).withField("kept", kept)
    )
