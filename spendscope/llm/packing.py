"""Packing of tokenised documents into training sequences of one length.

A document's token ids are cut into full sequences and a rest. Within a
randomised group of documents the rests are placed first-fit decreasing: in
order of falling length, each goes to the first sequence with room, which a
tournament tree over the sequences' free space finds in a few steps.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words whose ids a Python worker remembers; beyond it, it starts afresh.
REMEMBERED = 600_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, serial long"
_PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

#: Where a byte-pair tokenizer that splits before " word" always cuts.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_UNEVEN = re.compile(r"\s | \s|^ | $")


#: How byte-level BPE parts a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(others)}


class WordEncoder:
    """Token ids of texts, remembered word by word.

    Reads the vocabulary of a byte-level BPE tokenizer file of the tokenizers
    library and gives the ids that library gives when it adds no special tokens
    of its own. The file's added tokens are cut out of a text first and keep their ids, as
    there. Such a tokenizer never merges across the start of " word", so the ids of a text are
    those of its words in a row, and each word is encoded once. tiktoken does
    that several times faster: a token's id is also its rank among the merges.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        self.added = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in tokenizer.get("added_tokens", [])}
        if any(x[k] for x in tokenizer.get("added_tokens", []) for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        # Of tokens that start at one place the longest counts.
        longest = sorted(self.added, key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(map(re.escape, longest))})").split if longest else lambda text: [text]
        byte = byte_alphabet()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if byte.keys() >= set(token)}
        # An added token is no merge of shorter ones.
        ranks = {token: i for token, i in ranks.items() if token.decode("utf-8", "replace") not in self.added}
        coder = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.word_ids = coder.encode_ordinary
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        for text in texts:
            first, *others = self.parts(text)
            ids = [self._plain(first)]
            for token, part in zip(others[::2], others[1::2]):
                ids += [self.added[token], self._plain(part)]
            yield b"".join(ids)

    def _plain(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if _UNEVEN.search(text):
            words = _CUT.split(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + x for x in rest]]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = np.array(self.word_ids(word), "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, words))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset inside it for each length (1 to ``capacity``)."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, at = int(lengths[i]), 1
        while at < leaves:
            at *= 2
            if room[at] < need:
                at += 1
        bins[i], offsets[i] = at - leaves, capacity - room[at]
        room[at] -= need
        while at > 1:
            at //= 2
            best = max(room[2 * at], room[2 * at + 1])
            if room[at] == best:
                break
            room[at] = best
    return bins, offsets


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0, group_docs: int = 5000
) -> DataFrame:
    """One row per piece of a document: its ids' place in the document and in a sequence.

    Each row of ``docs`` (null text: empty) becomes its token ids and
    ``end_id``. Columns: ``doc_id``, ``start`` and ``length`` of the piece,
    ``ids_crc32`` of its ids as unsigned 32-bit little-endian integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` there. A sequence holds at most
    ``length`` ids without gaps. Groups of about ``group_docs`` documents are
    drawn by hash and packed on their own, so no task sees more than a group
    and repeated ids or null ids spread like any others.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, serial = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(x or "" for x in batch["text"])):
                ids, serial = ids + end, serial + 1
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, serial))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in _PIECES.split(", ")]).astype({"doc_id": "Int64"})

    def place(group: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        lengths = pieces["length"].to_numpy()
        bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        full = lengths == length
        bins[full] = np.arange(full.sum())
        bins[~full], offsets[~full] = first_fit_decreasing(lengths[~full], length)
        bins[~full] += full.sum()
        pieces["sequence_id"], pieces["offset"] = (int(group[0]) << 32) + bins, offsets
        return pieces[[x.split()[0] for x in _PACKED.split(", ")]]

    groups = max(1, round(docs.count() / group_docs))
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, _PIECES)
    group = F.pmod(F.xxhash64("doc_id", "serial", "doc_tokens"), F.lit(groups)).alias("group")
    return pieces.withColumn("group", group).groupBy("group").applyInPandas(place, _PACKED)
