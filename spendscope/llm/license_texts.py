"""Find license notices in texts.

Known phrases are matched word by word. Whole notices are found by an exact
set-similarity join of text blocks with templates: a block matches when it
holds enough of a template's distinct words. Blocks are the lines and, as notices are
mostly wrapped, all stretches of words little longer than the template. Words are ordered from rare to
common over the whole corpus; a matching block must hold one of a template's
few rarest words, must be long enough, and must find enough of the remaining
words after each step, so almost every block is dismissed at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import FOLD_LINES, folded_words

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of common license notices and statements, by label.
TEMPLATES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc-notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "all-rights-reserved": "Copyright. All rights reserved",
}

#: Words that tell a notice from those of other licenses. Without them it is not that notice.
TELLING = {
    "apache-notice": "apache",
    "gpl-notice": "gnu",
    "mpl-notice": "mozilla",
    "cc-by-nc-notice": "cc nc",
    "cc-by-sa-notice": "creative sharealike",
}

#: A stretch may hold so many words more than the template: names, years and comment marks.
EXTRA_WORDS = 16

_RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)

def _word_counts(words: list[bytes]):
    """Count, in how many texts each of the given words stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, total = set(words), Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(wanted.intersection(folded_words(text or "")))
        if total:
            yield pd.DataFrame({"word": [x.decode() for x in total], "n": list(total.values())})

    return count


class TemplateIndex:
    """The templates' word sets in global order, with the words that open each search."""

    def __init__(self, templates: dict[str, str], frequency: dict[str, int], containment: float, telling: dict[str, str]):
        self.entries: dict[bytes, list] = {}
        self.wanted: dict[str, tuple[int, frozenset[bytes]]] = {}
        self.widths = {label: len(folded_words(text)) + EXTRA_WORDS for label, text in templates.items()}
        for label, text in templates.items():
            ordered = sorted(set(folded_words(text)), key=lambda w: (frequency.get(w.decode(), 0), w))
            need = math.ceil(containment * len(ordered) - 1e-9)
            self.wanted[label] = need, frozenset(ordered)
            for place, word in enumerate(ordered[: len(ordered) - need + 1]):
                self.entries.setdefault(word, []).append((label, place, need, ordered))
        self.openers = frozenset(self.entries)
        self.telling = {label: frozenset(folded_words(telling.get(label))) for label in templates}

    def matches(self, block: set[bytes]) -> Iterator[tuple[str, float]]:
        """Labels of the templates that the block holds well enough, with the share held."""
        for word in self.openers & block:
            for label, place, need, ordered in self.entries[word]:
                # Length, then position: what follows the opener must suffice.
                if len(block) < need or len(ordered) - place < need or not self.telling[label] <= block:
                    continue
                held = len(block.intersection(ordered))
                if held >= need:
                    yield label, held / len(ordered)


    def stretches(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """The same for the best stretch of a text's words, over line ends."""
        # Only a text that holds enough of the words anywhere can hold them close together.
        for label in dict(self.matches(set(words))):
            need, wanted = self.wanted[label]
            places = [(i, w) for i, w in enumerate(words) if w in wanted]
            inside, distinct, held, first = Counter(), 0, 0, 0
            for at, word in places:
                inside[word] += 1
                distinct += inside[word] == 1
                while at - places[first][0] >= self.widths[label]:
                    inside[places[first][1]] -= 1
                    distinct -= inside[places[first][1]] == 0
                    first += 1
                if distinct > held and all(inside[w] for w in self.telling[label]):
                    held = distinct
            if held >= need:
                yield label, held / len(wanted)


def _places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word positions at which the phrase's words stand in a row."""
    at, word, before = joined.find(phrase), 0, 0
    while at >= 0:
        word, before = word + joined.count(b" ", before, at), at
        yield word
        at = joined.find(phrase, at + 1)


def license_texts(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = 0.8, telling: dict[str, str] = TELLING
) -> DataFrame:
    """``docs`` with a struct column ``license`` (see ``_RESULT``).

    Words are lower-case runs of letters, digits and all non-ASCII characters.
    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word``
    give the smallest and largest start. ``labels`` adds those templates of
    whose distinct words one line of the text, or one stretch of words little
    longer than the template, holds ``containment`` or more, with all words that
    ``telling`` names for it.
    ``score`` is the largest share held, 1 for a phrase, 0 without either. Null and
    empty texts have no words, no labels and score 0. Other columns and
    repeated rows pass through.
    """
    words = sorted({w for text in templates.values() for w in folded_words(text)})
    counts = docs.select("text").mapInPandas(_word_counts(words), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # One row per template word at most.
    index = TemplateIndex(templates, {r["word"]: r["n"] for r in counts.collect()}, containment, telling)
    phrases = {b" %s " % text.encode(): label for text, label in PHRASES.items()}

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            folded = (text or "").encode("utf-8", "surrogatepass").translate(FOLD_LINES)
            words = folded.split()
            joined = b" " + b" ".join(words) + b" "
            places, base = [], set()
            for phrase, label in phrases.items():
                found = list(_places(joined, phrase))
                if found:
                    places, base = places + found, base | {label}
            held: dict[str, float] = {}
            if not index.openers.isdisjoint(words):
                in_lines = (x for line in folded.split(b"\n") for x in index.matches(set(line.split())))
                for label, share in chain(in_lines, index.stretches(words)):
                    held[label] = max(share, held.get(label, 0.0))
            rows.append(
                (
                    len(words),
                    len(places),
                    min(places, default=None),
                    max(places, default=None),
                    ",".join(sorted(base)),
                    ",".join(sorted(base | held.keys())),
                    1.0 if base else max(held.values(), default=0.0),
                )
            )
        table = pd.DataFrame(rows, columns=[x.split()[0] for x in _RESULT.split(", ")])
        return table.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn("license", F.pandas_udf(scan, _RESULT)("text"))
