"""How the filters of a corpus interact: what each removes, in every order they can run in.

Documents are counted once by the set of filters they fail. These counts form
a decision diagram per part of the corpus: each level asks one filter, each node
holds the counts of the documents that reach it. Filters applied in the
diagram's order remove the documents that leave its all-pass path, so one walk
down that path tells what every step removes. Swapping neighbouring levels
gives the diagram of the next order without counting anything again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.common import let, text_key

#: What is counted of every set of documents.
COUNTS = ("documents", "good", "toxic")


class Node(NamedTuple):
    """Documents at one level: those that pass its filter, those that fail it, and the counts of both."""

    passed: Node | None
    failed: Node | None
    counts: tuple[int, ...]


class Diagram:
    """Counts by failed filters, one level for each filter in the present order.

    Equal nodes are stored once, so empty and repeated branches cost nothing.
    """

    def __init__(self, filters: list[str], counts: dict[frozenset[str], tuple[int, ...]]):
        self.order = list(filters)
        self.nodes: dict[tuple, Node] = {}
        none = (0,) * len(COUNTS)

        def build(level: int, failed: frozenset[str]) -> Node:
            if level == len(filters):
                return self._node(None, None, counts.get(failed, none))
            return self._join(build(level + 1, failed), build(level + 1, failed | {filters[level]}))

        self.root = build(0, frozenset())

    def _node(self, passed: Node | None, failed: Node | None, counts: tuple[int, ...]) -> Node:
        return self.nodes.setdefault((id(passed), id(failed), counts), Node(passed, failed, counts))

    def _join(self, passed: Node, failed: Node) -> Node:
        return self._node(passed, failed, tuple(map(sum, zip(passed.counts, failed.counts))))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one."""

        def swapped(node: Node, depth: int) -> Node:
            if depth:
                return self._join(swapped(node.passed, depth - 1), swapped(node.failed, depth - 1))
            passed, failed = node.passed, node.failed
            return self._join(self._join(passed.passed, failed.passed), self._join(passed.failed, failed.failed))

        self.root = swapped(self.root, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def arrange(self, order: tuple[str, ...]) -> None:
        """Bring the filters into this order by swaps of neighbours."""
        for place, name in enumerate(order):
            for level in range(self.order.index(name), place, -1):
                self.swap(level - 1)

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Along the all-pass path: each filter, the counts that it keeps and those that it removes."""
        node = self.root
        for name in self.order:
            yield name, node.passed.counts, node.failed.counts
            node = node.passed


def audit_steps(filters: list[str], counts: dict[frozenset[str], tuple[int, ...]]) -> list[tuple]:
    """Every step of every order: ``order, step, filter, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``."""
    diagram = Diagram(filters, counts)
    rows, failing, alone, removed = [], {}, {}, dict.fromkeys(filters, 0)
    for order in permutations(filters):
        diagram.arrange(order)
        for step, (name, kept, gone) in enumerate(diagram.steps(), 1):
            rows.append((order, step, name, kept[0], *gone))
            removed[name] += gone[0]
            if step == 1:
                failing[name] = gone[0]
            if step == len(filters):
                alone[name] = gone[0]
    return [
        (*row[:5], failing[row[2]] - row[4], alone[row[2]], *row[5:], removed[row[2]])
        for row in rows
    ]


STEPS = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_filters(marks: DataFrame, filters: list[str]) -> DataFrame:
    """What each filter removes at each step of every order, by part.

    ``marks`` has one row per document: ``part``, a boolean column for every
    filter (true: the document fails it; null counts as false) and the booleans
    ``good`` and ``toxic`` (null: false). Of each part, every order of the filters
    gives one row per step, zeros included: the documents ``kept`` after it and
    ``removed`` by it, those of its filter's failures that were gone already
    (``redundant``), those that fail this filter alone (``unique_fails``), the good and
    the toxic ones among the removed, and ``shapley``, what the filter removes summed
    over all orders. ``filter_order`` joins the filters' names. A null ``part`` is one
    of its own, and no rows give no result. The orders grow as the factorial of
    the number of filters, so more than eight are refused.
    """
    if len(filters) > 8:
        raise ValueError(f"{len(filters)} filters have {factorial(len(filters))} orders")
    failed = F.filter(F.array(*[F.when(F.col(f), F.lit(f)) for f in filters]), lambda f: f.isNotNull())
    sets = marks.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def steps(sets: pd.DataFrame) -> pd.DataFrame:
        counts = {frozenset(row.failed): tuple(getattr(row, c) for c in COUNTS) for row in sets.itertuples()}
        rows = [(sets["part"].iloc[0], "".join(order), *row) for order, *row in audit_steps(filters, counts)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])

    return sets.groupBy("part").applyInPandas(steps, STEPS)


# -- the filters of a text corpus ------------------------------------------------


def text_measures(text: Column) -> Column:
    """Words, distinct words, characters and capitals A-Z of a text, and whether it holds one of ``#$%&*|``."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return let(
        words,
        lambda w: F.struct(
            F.size(w).alias("words"),
            F.size(F.array_distinct(w)).alias("distinct"),
            F.length(text).cast("long").alias("characters"),
            (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long").alias("capitals"),
            text.rlike(r"[#$%&*|]").alias("signs"),
        ),
    )


#: Failures by the measures of a text: too short, repeating its words, shouting, holding signs of markup or code.
TEXT_FAILURES = {
    "A": "m.words < 50",
    "B": "100 * m.distinct < 65 * m.words",
    "C": "100 * m.capitals > 5 * m.characters",
    "D": "m.signs",
}


def mark_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs(doc_id, text, source)`` as rows for :func:`audit_filters`, one per document.

    Next to the filters of ``TEXT_FAILURES``, a document fails E when one with a
    smaller ``doc_id`` has the same text. Null ids follow all others, and rows that
    share id and text pass or fail together. A null text counts as empty, a null
    source as an empty ``part``. ``labels(doc_id, quality, toxic)`` tell which
    documents are good or toxic; where an id has several, one that says so is enough.
    """
    labels = labels.groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    measured = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        F.coalesce("source", F.lit("")).alias("part"),
        text_measures(F.coalesce("text", F.lit(""))).alias("m"),
    )
    marked = measured.select("doc_id", "text_key", "part", *[F.expr(x).alias(f) for f, x in TEXT_FAILURES.items()])
    # Joined by text and id, so that the copies of a text spread over all tasks.
    first = docs.groupBy(text_key().alias("first_key")).agg(F.min("doc_id").alias("first_id"))
    is_first = (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    marked = marked.join(first, is_first, "left").withColumn("E", F.col("first_key").isNull())
    return marked.join(labels, "doc_id", "left").select("part", *"ABCDE", "good", "toxic")
