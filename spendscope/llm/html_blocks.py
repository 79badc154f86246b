"""Extract the main text of web pages by labelling their blocks in context.

A page is a sequence of text blocks. A bidirectional LSTM reads for each the
hashed tags, classes and ids on its path and its hashed words, and labels
every block as article or not with the whole page in view. It is trained on
each run from made pages: texts of a bounded sample of the given pages, set in
the common frames of web sites.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is never page text.
SILENT_TAGS = frozenset("script style title noscript template textarea select button svg iframe object head".split())

#: All that may stand in a head, whose end and the body's start may be left out.
HEAD_TAGS = frozenset("head base link meta noscript script style template title".split())

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 24, 16

#: Frames around parts of a page that are not the article: opening and closing markup.
FRAMES = [
    ('<header class="site-header">', "</header>"),
    ('<div id="header" class="masthead">', "</div>"),
    ("<nav>", "</nav>"),
    ('<div class="menu navbar">', "</div>"),
    ('<div class="breadcrumb">', "</div>"),
    ("<footer>", "</footer>"),
    ('<div id="footer" class="copyright">', "</div>"),
    ("<aside>", "</aside>"),
    ('<div class="sidebar widget">', "</div>"),
    ('<div class="related recommended">', "</div>"),
    ('<div class="ad">', "</div>"),
    ('<div class="ads advert banner sponsored promo">', "</div>"),
    ('<div class="cookie notice consent">', "</div>"),
    ('<div class="popup modal newsletter subscribe">', "</div>"),
    ("<form>", "</form>"),
    ('<div class="share social">', "</div>"),
    ('<section id="comments" class="comments">', "</section>"),
    ('<div class="comment reply">', "</div>"),
]
#: Frames around the article.
ARTICLES = [
    ("<article>", "</article>"),
    ("<main>", "</main>"),
    ('<div class="content">', "</div>"),
    ('<div id="content" class="post entry">', "</div>"),
    ('<div class="article-body text">', "</div>"),
    ("<main><article>", "</article></main>"),
    ("<div>", "</div>"),
]


class BlockParser(HTMLParser):
    """Collects the text blocks of a page with the tags, classes and ids around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.names: Counter[str] = Counter()
        self.silent: list[str] = []
        self.text: list[str] = []
        self.blocks: list[tuple[str, tuple[str, ...]]] = []

    def flush(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((text, tuple(x for _, names in self.open for x in names)))
            self.text = []

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.silent[:1] == ["head"] and tag not in HEAD_TAGS):
            self.silent = []
        if tag in BLOCK_TAGS:
            self.flush()
            if self.open and self.open[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dd", "dt"):
                self.close_from(len(self.open) - 1)
        elif tag == "br":
            self.text.append(" ")
        if tag in SILENT_TAGS:
            self.silent.append(tag)
        elif tag not in VOID_TAGS and (tag in BLOCK_TAGS or tag == "a"):
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.names[tag] += 1
            self.open.append((tag, (tag, *("." + x for x in re.split(r"[^a-z0-9]+", named.lower()) if x))))

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        if tag in self.silent:
            del self.silent[self.silent.index(tag) :]
        if self.names[tag]:
            at = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
            self.close_from(at, at + 1 if tag == "a" else None)

    def close_from(self, first: int, last: int | None = None) -> None:
        """End the open elements from one place on, up to another if given."""
        self.names.subtract(tag for tag, _ in self.open[first:last])
        del self.open[first:last]

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.text.append(data)


def blocks_of(html: str | None) -> list[tuple[str, tuple[str, ...]]]:
    """Text blocks in page order: white space made single, with the names on their path."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(10_000)
def _path_row(path: tuple[str, ...]) -> np.ndarray:
    row = np.zeros(PATH_SIZE, np.float32)
    row[[zlib.crc32(x.encode("utf-8", "surrogatepass")) % PATH_SIZE for x in path]] = 1
    return row


def features(blocks: list[tuple[str, tuple[str, ...]]]) -> np.ndarray:
    """One row per block: tag path, hashed words, length and closing punctuation."""
    rows = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 2), np.float32)
    for row, (text, path) in zip(rows, blocks):
        row[:PATH_SIZE] = _path_row(path[-40:])
        words = text.encode("utf-8", "surrogatepass").split(b" ")
        slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SIZE
        row[PATH_SIZE:-2] = np.bincount(slots, minlength=WORD_SIZE) / len(words)
        row[-2:] = min(len(words), 100) / 50, text[-1] in ".!?"
    return rows


def made_pages(texts: list[str], count: int, rng: random.Random) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training pages: block features and 1 for blocks of the article."""
    short = [x for x in texts if len(x.split()) <= 12] or ["Home"]
    for _ in range(count):
        parts: list[tuple[str, int]] = []

        def frame(start: str, end: str) -> None:
            lines = [rng.choice(short if rng.random() < 0.7 else texts) for _ in range(rng.randint(1, 5))]
            if rng.random() < 0.5:
                inner = "<ul>" + "".join(f'<li><a href="#">{x}</a></li>' for x in lines) + "</ul>"
            else:
                inner = "".join(f"<p>{x}</p>" for x in lines) if rng.random() < 0.6 else lines[0]
            parts.append((start + inner + end, 0))

        outer = rng.choice(["", "", '<div class="page wrapper">', '<div id="container">'])
        for _ in range(rng.randint(1, 4)):
            frame(*rng.choice(FRAMES))
        start, end = rng.choice(ARTICLES)
        body = [f"<h1>{rng.choice(short)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            tag = rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            body.append(f"<{tag}>{rng.choice(texts)}</{tag}>")
        inside = rng.randint(0, len(body)) if rng.random() < 0.3 else None
        for i, x in enumerate(body):
            if i == inside:
                frame(*rng.choice(FRAMES))
                parts[-1] = (start + parts[-1][0] + end, 0)
            parts.append((start + x + end, 1))
        for _ in range(rng.randint(1, 4)):
            frame(*rng.choice(FRAMES))
        rows, labels = [], []
        for html, label in parts:
            found = blocks_of(f"<html><body>{outer}{html}")
            rows += found
            labels += [label] * len(found)
        yield features(rows), np.array(labels, np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, size: int, seed: int = 0):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.p = {"out": rng.normal(0, 0.2, 2 * h), "bias": np.zeros(1)}
        for side in "fb":
            self.p |= {
                f"{side}x": rng.normal(0, 0.15, (size, 4 * h)),
                f"{side}h": rng.normal(0, 0.15, (h, 4 * h)),
                f"{side}b": np.repeat([0.0, 1.0, 0.0, 0.0], h),
            }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _run(self, x: np.ndarray, mask: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States over time-major input; steps where the mask is 0 leave the state as it is."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        given, states, steps = x @ self.p[side + "x"] + self.p[side + "b"], np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            i, f, o, g = np.split(given[t] + h @ self.p[side + "h"], 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            new_c = f * c + i * g
            new_h, m = o * np.tanh(new_c), mask[t][:, None]
            steps.append((t, i, f, o, g, h, c, new_c))
            h, c = m * new_h + (1 - m) * h, m * new_c + (1 - m) * c
            states[t] = h
        return states, steps

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(x, mask, side)[0] for side in "fb"], axis=2)
        return _sigmoid(states @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        runs = {side: self._run(x, mask, side) for side in "fb"}
        states = np.concatenate([runs[side][0] for side in "fb"], axis=2)
        error = (_sigmoid(states @ self.p["out"] + self.p["bias"]) - y) * mask / mask.sum()
        grads = {"out": np.einsum("tn,tnh->h", error, states), "bias": error.sum(keepdims=True)[0]}
        for k, side in enumerate("fb"):
            back = error[:, :, None] * self.p["out"][k * HIDDEN : (k + 1) * HIDDEN]
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            gates, hidden = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(self.p[side + "h"])
            for t, i, f, o, g, h, c, new_c in reversed(runs[side][1]):
                m, tanh = mask[t][:, None], np.tanh(new_c)
                dh = dh + back[t]
                own_h = m * dh
                own_c = m * dc + own_h * o * (1 - tanh**2)
                parts = (own_c * g * i * (1 - i), own_c * c * f * (1 - f), own_h * tanh * o * (1 - o), own_c * i * (1 - g**2))
                gates[t] = np.concatenate(parts, axis=1)
                hidden += h.T @ gates[t]
                dh, dc = (1 - m) * dh + gates[t] @ self.p[side + "h"].T, (1 - m) * dc + own_c * f
            grads |= {side + "h": hidden, side + "b": gates.sum((0, 1)), side + "x": np.einsum("tnd,tng->dg", x, gates, optimize=True)}
        return grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.01) -> BlockLabeller:
        """Adam over batches of pages of similar length."""
        pages = sorted(pages, key=lambda p: len(p[0]))
        batches = [pages[i : i + 32] for i in range(0, len(pages), 32)]
        mean, square, step = {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}, 0
        order = np.random.default_rng(1)
        for _ in range(epochs):
            for b in order.permutation(len(batches)):
                x, mask = padded([x for x, _ in batches[b]])
                y, _ = padded([y[:, None] for _, y in batches[b]])
                step += 1
                for k, g in self.gradients(x, mask, y[:, :, 0]).items():
                    mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.p[k] = (self.p[k] - rate * change).astype(np.float32)
        return self


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Time-major array of sequences, and 1 where there is a block."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], mask[: len(page), i] = page, 1
    return x, mask


def train(pages: DataFrame, sample_pages: int = 200, made: int = 1500) -> BlockLabeller | None:
    """A labeller for these pages; None without any text.

    Its texts come from the ``sample_pages`` pages whose address hashes lowest.
    """
    sample = pages.where("html is not null").orderBy(F.xxhash64("url", "page_id")).limit(sample_pages).select("html")
    texts = [text[:400] for row in sample.collect() for text, _ in blocks_of(row["html"])]
    if not texts:
        return None
    texts = [re.sub("[<>&]", " ", x) for x in texts]
    made_up = [p for p in made_pages(texts, made, random.Random(3)) if len(p[0])]
    return BlockLabeller(PATH_SIZE + WORD_SIZE + 2).fit(made_up)


def main_texts(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``pages`` with a string column ``main_text``.

    The blocks labelled as article, in page order and joined by one space, with
    character references decoded and white space made single. Empty for null
    and empty pages and for pages without an article. Pages are read whole.
    Other columns and repeated rows pass through.
    """
    labeller = labeller or train(pages)

    def extract(htmls: pd.Series) -> pd.Series:
        found, texts = [blocks_of(x) for x in htmls], [""] * len(htmls)
        order = sorted((i for i, x in enumerate(found) if x), key=lambda i: len(found[i]))
        while order:
            # Pages of similar length go together, within a bound on padded blocks.
            size = max(1, min(256, 50_000 // len(found[order[-1]])))
            group, order = order[-size:], order[:-size]
            chosen = labeller.probabilities(*padded([features(found[i]) for i in group])) > 0.5
            for k, i in enumerate(group):
                texts[i] = " ".join(text for (text, _), main in zip(found[i], chosen[:, k]) if main)
        return pd.Series(texts, dtype=object)

    return pages.withColumn("main_text", F.pandas_udf(extract, "string")("html") if labeller else F.lit(""))
