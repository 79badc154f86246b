"""Phrases, filter interactions and fingerprints against brute-force versions, on small rows with odd cases.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from spendscope.llm import phrases
from spendscope.llm.filter_audit import STEPS, TEXT_FAILURES, audit_filters, mark_documents
from spendscope.llm.fingerprints import GRAM, WINDOW, fingerprint_texts, likeness
from spendscope.llm.phrases import mine_phrases

ODD = ["", None, " \t\n ", "é" * 3000, "One", "one. two; three", "a\x00b a\x00b", "  x y", "😀 😀 😀"]
SPACE = r"[\x20\x09-\x0D]+"


def random_texts(seed, count, words="ka lo mi ne pu ra Si to vu we", size=60):
    rng, words = random.Random(seed), words.split()
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!\r\n"]
    return ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(size))) for _ in range(count)]


# -- phrases -----------------------------------------------------------------


def plain_phrases(rows, least, most, absorbed, top):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for size in range(1, most + 1):
                found[lang].update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, count in found.items():
        kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        gone = {
            p[i : i + size]
            for p, a in kept.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= absorbed * kept[p[i : i + size]]
        }
        scored = []
        for p, a in kept.items():
            if p not in gone:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("most, shard", [(2, 10**6), (3, 10**6), (3, 40), (4, 500)])
def test_phrases_match_a_plain_count(spark, monkeypatch, most, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    rng = random.Random(most)
    rows = [(rng.choice(["en", "en", "fr", "", None]), t) for t in random_texts(1, 150) + ODD * 3]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    got = mine_phrases(docs, least=3, most_words=most, absorbed=60, top=25).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 3, most, 60, 25)


def test_a_phrase_scores_exactly_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "", 9 * 10**12), ("en", "a", 4 * 10**12 + 1), ("en", "b", 3 * 10**12 + 7), ("en", "a b", 10**12 + 3)]
    counted = spark.createDataFrame(counts, phrases.COUNTED)
    monkeypatch.setattr(phrases, "count_phrases", lambda docs, size, frequent=None: counted.where("false" if frequent is not None else "true"))
    (row,) = mine_phrases(spark.createDataFrame([("en", "a b")], "lang string, text string")).collect()
    assert row.score == 1_000_000 * (10**12 + 3) ** 2 // ((4 * 10**12 + 1) * (3 * 10**12 + 7))


def test_no_texts_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


# -- filter interactions -----------------------------------------------------


def plain_audit(parts, filters):
    """``parts`` maps each part to documents ``(failed filters, good, toxic)``."""
    out = []
    for part, docs in parts.items():
        rows, removed_ever = [], Counter()
        for order in permutations(filters):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                alone = sum(d[0] == {name} for d in docs)
                removed_ever[name] += len(gone)
                good, toxic = sum(d[1] for d in gone), sum(d[2] for d in gone)
                rows.append((part, "".join(order), step, name, len(left), len(gone), failing - len(gone), alone, good, toxic))
        out += [(*r, removed_ever[r[3]]) for r in rows]
    return sorted(out, key=repr)


def test_filter_steps_match_filters_applied_in_every_order(spark):
    rng = random.Random(5)
    parts = {
        part: [({f for f in "ABCD" if rng.random() < 0.4}, rng.random() < 0.5, rng.random() < 0.2) for _ in range(size)]
        for part, size in [("x", 300), ("", 1), (None, 20)]
    }
    rows = [(p, *[f in d[0] or None for f in "ABCD"], d[1] or None, d[2]) for p, docs in parts.items() for d in docs]
    schema = "part string, A boolean, B boolean, C boolean, D boolean, good boolean, toxic boolean"
    got = audit_filters(spark.createDataFrame(rows, schema), list("ABCD"))
    assert got.columns == [c.split()[0] for c in STEPS.split(", ")]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_audit(parts, "ABCD")


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError, match="orders"):
        audit_filters(spark.createDataFrame([], "part string"), list("ABCDEFGHI"))


def test_document_marks_match_plain_measures(spark):
    texts = [*ODD, *random_texts(3, 30, size=120), "$5 " * 60, "ABC abc " * 30, " ".join(map(str, range(70)))]
    rows = [(i, t, "src" if i % 3 else None) for i, t in enumerate(texts * 2)] + [(None, "One", "src"), (None, "only here", "")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 60, 2)] + [(3, None, 1), (3, 1, None)]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, source string, A boolean")
    marks = mark_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    def plain(doc_id, text, source):
        text = text or ""
        words = [w for w in re.split(SPACE, text) if w]
        same = [i for i, t, _ in rows if (t or "") == text and i is not None]
        return (
            source or "",
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)),
            bool(same) and (doc_id is None or min(same) < doc_id),
            any(i == doc_id and q == 1 for i, q, _ in labels),
            any(i == doc_id and t == 1 for i, _, t in labels),
        )

    got = [(*r[:6], bool(r.good), bool(r.toxic)) for r in marks.collect()]
    assert sorted(got) == sorted(plain(*r) for r in rows)
    steps = audit_filters(marks, [*TEXT_FAILURES, "E"])
    assert steps.count() == 2 * 120 * 5
    assert mark_documents(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


# -- fingerprints ------------------------------------------------------------


def kept_places(hashes, window):
    """The places that winnowing keeps: of each window the smallest hash, the rightmost of equal ones."""
    ranks = [(h % 2**64) >> 29 for h in hashes]
    starts = range(max(len(ranks) - window + 1, min(len(ranks), 1)))
    return sorted({min(range(s, min(s + window, len(ranks))), key=lambda i: (ranks[i], -i)) for s in starts})


def test_fingerprints_keep_the_smallest_hash_of_each_window(spark):
    texts = [*ODD, *random_texts(7, 40), "ka " * 50, "日本語のテキスト です", "one two three"]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, fingerprint int")
    grams = {}
    for text in texts:
        words = [w for w in re.split(SPACE, re.sub("([぀-ヿ㐀-鿿])", r" \1 ", text or "")) if w]
        grams[text] = [tuple(words[i : i + GRAM]) for i in range(max(len(words) - GRAM + 1, min(len(words), 1)))]
    every = sorted({g for gs in grams.values() for g in gs})
    hashed = spark.createDataFrame([(i, list(g)) for i, g in enumerate(every)], "i int, w array<string>")
    parts = ", ".join(f"get(w, {k})" for k in range(GRAM))
    known = {every[r.i]: r.h for r in hashed.selectExpr("i", f"xxhash64({parts}) h").collect()}
    for row in fingerprint_texts(docs).collect():
        hashes = [known[g] for g in grams[row.text]]
        assert [(x.hash, x.word) for x in row.fingerprint] == [(hashes[i], i) for i in kept_places(hashes, WINDOW)]


def test_a_shared_run_of_words_is_always_found(spark):
    rng = random.Random(11)
    rows = []
    for i in range(60):
        run = [f"s{i}w{k}" for k in range(GRAM + WINDOW - 1)]
        one, two = ([f"{side}{i}w{k}" for k in range(rng.randrange(40))] for side in "xy")
        rows.append((" ".join(one + run + two), " ".join(two + run + one)))
    pairs = fingerprint_texts(fingerprint_texts(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert all(r[0] > 0 for r in pairs.select(likeness(pairs.fa.hash, pairs.fb.hash)).collect())


def test_likeness(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(long, long, 1, 1), ("", None, 1, 1), ("", long, 0, 0), (long, "other words " * 9, 0, 0), (long, long[: len(long) // 2], 0.6, 0.75)]
    pairs = spark.createDataFrame([(a, b, float(x), float(y)) for a, b, x, y in rows], "a string, b string, low double, high double")
    pairs = fingerprint_texts(fingerprint_texts(pairs, "a", "fa"), "b", "fb")
    for row in pairs.select("low", "high", likeness(pairs.fa.hash, pairs.fb.hash).alias("x")).collect():
        assert row.low <= row.x <= row.high
