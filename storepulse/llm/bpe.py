"""Exact byte-pair encoding and decoding of text columns.

Each distinct chunk of text is encoded by dynamic programming over its
prefixes. The encoding of a prefix ends in exactly one token: the one that
matches there and can stand behind the last token of what precedes it. Two
tokens can stand side by side if no merge joins pieces across their border
before both are complete. Following the stored last tokens back from the end
gives the ids, without applying the merges one after another.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.pieces import PieceTable
from storepulse.llm.text import add_columns, quoted

NEVER = np.int64(1) << 40

ABOVE_TABLE = re.compile("[\U00010000-\U0010ffff]")

# Encoded chunks that a task remembers before it starts afresh.
KNOWN_CHUNKS = 300_000

# Unicode's white space, as the inside of a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _ranges(category: str, size: int) -> str:
    """The first ``size`` characters' share in a Unicode category group, as the inside of a character class."""
    points = [i for i in range(size) if unicodedata.category(chr(i))[0] == category]
    cuts = [0, *(i for i in range(1, len(points)) if points[i] != points[i - 1] + 1), len(points)]
    return "".join(f"\\U{points[a]:08x}-\\U{points[b - 1]:08x}" for a, b in zip(cuts, cuts[1:]))


@lru_cache(maxsize=2)
def chunk_pattern(size: int = sys.maxunicode + 1) -> re.Pattern:
    """Splits text into contractions, letters, numbers, other signs and white space.

    Holds for texts of the first ``size`` characters: Python tests classes below
    U+10000 by table, but those above one range after another.
    """
    letters, numbers = _ranges("L", size), _ranges("N", size)
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE_SPACE}{letters}{numbers}]+"
                      f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairModel:
    """A byte-level BPE vocabulary with its merges, from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        signs = byte_signs()
        ids = parts["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.pieces = [b""] * size
        for token, number in ids.items():
            if token not in self.special:
                self.pieces[number] = bytes(signs[c] for c in token)
        self.table = PieceTable(self.pieces)
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self.lengths = np.array([len(p) for p in self.pieces], np.int32)
        # Single bytes exist from the start; a merged token from its merge on.
        self.made_at = np.full(size, -1, np.int64)
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        merges = {}
        for rank, (a, b) in enumerate(pairs):
            token = ids[a + b]
            merges[ids[a] << 32 | ids[b]] = rank
            if self.left[token] < 0:
                self.made_at[token], self.left[token], self.right[token] = rank, ids[a], ids[b]
        keys = np.fromiter(merges, np.int64, len(merges))
        order = np.argsort(keys)
        self.merge_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merge_ranks = np.append(np.fromiter(merges.values(), np.int64, len(merges))[order], NEVER)
        self.known = {(s,): i.to_bytes(4, "little") for s, i in self.special.items()}
        self.split = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        at = np.searchsorted(self.merge_keys, keys)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)

    def fits(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether the tokens of each pair stay apart when their joint text is encoded.

        Walks back in time: the pieces next to the border are undone in the order in
        which they were made last. A merge across the border wins if it comes before
        the one that takes in the left piece, and no later than the right piece's (of
        equal merges the left one goes first).
        """
        good = np.ones(len(before), bool)
        a, b = before.astype(np.int64), after.astype(np.int64)
        a_until, b_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        left = np.arange(len(a))
        while len(left):
            rank = self._merge_rank(a, b)
            joined = (rank < a_until) & (rank <= b_until) & (rank < NEVER)
            good[left[joined]] = False
            made_a, made_b = self.made_at[a], self.made_at[b]
            on = ~joined & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            a_until, b_until = np.where(undo_a, made_a, a_until), np.where(undo_a, b_until, made_b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            left, a, b, a_until, b_until = left[on], a[on], b[on], a_until[on], b_until[on]
        return good

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Ids of each chunk, as little-endian unsigned 32-bit integers."""
        text = np.frombuffer(b"".join(chunks), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        begins = np.zeros(len(text) + 1, bool)
        begins[starts] = True
        last = np.full(len(text), -1, np.int32)
        for begin, end, piece in self.table.matches(text, starts, ends):
            first = begins[begin]
            good = first.copy()
            inner = np.flatnonzero(~first)
            before = last[begin[inner] - 1]
            inner, before = inner[before >= 0], before[before >= 0]
            pairs, at = np.unique(before.astype(np.int64) << 32 | piece[inner], return_inverse=True)
            good[inner] = self.fits(pairs >> 32, pairs & 0xFFFFFFFF)[at]
            last[end[good] - 1] = piece[good]
        token_ends = np.zeros(len(text), bool)
        at, stop = ends, starts
        while len(at):
            token_ends[at - 1] = True
            at = at - self.lengths[last[at - 1]]
            at, stop = at[at > stop], stop[at > stop]
        ids = last[token_ends].astype("<u4").tobytes()
        counts = np.concatenate([[0], np.cumsum(token_ends)])[ends] * 4
        return [ids[a:b] for a, b in zip([0, *counts[:-1].tolist()], counts.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the special tokens' own strings become their ids."""
        rows: list[list] = []
        for text in texts:
            find = chunk_pattern(0x110000 if ABOVE_TABLE.search(text) else 0x10000).findall
            if self.split is None or not self.split.search(text):
                rows.append(find(text))
                continue
            plain, specials = self.split.split(text), self.split.findall(text)
            row: list = find(plain[0])
            for special, after in zip(specials, plain[1:]):
                row += [(special,), *find(after)]
            rows.append(row)
        if len(self.known) > KNOWN_CHUNKS:
            self.known = {(s,): i.to_bytes(4, "little") for s, i in self.special.items()}
        known = self.known
        words = list(set(chain.from_iterable(rows)) - known.keys())
        if words:
            known.update(zip(words, self.encode_chunks([w.encode() for w in words])))
        return [b"".join(map(known.__getitem__, row)) for row in rows]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _model(definition: str) -> BytePairModel:
    return BytePairModel(definition)


def encode_texts(df: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column, as little-endian unsigned 32-bit integers.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. A null text
    counts as empty and gets no ids. Every row is kept, repeated ones too.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    return add_columns(df, text, f"{quoted(ids)} binary", lambda column: [
        pa.array(_model(shared.value).encode([t or "" for t in column.to_pylist()]), pa.binary())])


def decode_ids(df: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids stands for; null ids count as none."""
    shared = df.sparkSession.sparkContext.broadcast(definition)
    return add_columns(df, ids, f"{quoted(text)} string", lambda column: [
        pa.array([_model(shared.value).decode(i or b"") for i in column.to_pylist()], pa.string())])


def token_count(ids: str = "token_ids"):
    """Number of tokens in a column that ``encode_texts`` made."""
    return (F.octet_length(ids) / 4).cast("long")
