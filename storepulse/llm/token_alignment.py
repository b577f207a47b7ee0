"""Alignment of the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes. Wherever a token of either list ends at the
same byte, the lists can be cut: what lies between two cuts is the smallest group of
tokens that stands for the same bytes on both sides. The last tokens of a group end
together and are linked. How often an id pair is linked in the whole corpus tells
which ids of the two vocabularies correspond.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.llm.bpe import byte_signs
from storepulse.llm.text import add_columns, quoted, row_slices

# Text bytes and links that a task handles at once; tokens take far more memory than their text.
SLICE_BYTES, SLICE_LINKS = 256 << 10, 1 << 20

# How byte-level vocabularies split text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ALIGNED = "n_a long, n_b long, groups string, links array<long>"


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before every place where tokens of both end.

    Each list's ends are keys to the number of its tokens so far. Ends are small numbers, so
    arrays serve as the dictionaries; their common keys come in order.
    """
    a_at, b_at = (np.zeros(int(max(a_ends[-1], b_ends[-1])) + 1, np.int32) for _ in range(2))
    a_at[a_ends] = np.arange(1, len(a_ends) + 1)
    b_at[b_ends] = np.arange(1, len(b_ends) + 1)
    common = np.flatnonzero((a_at > 0) & (b_at > 0))
    return a_at[common], b_at[common]


class Aligner:
    """A byte-level BPE tokenizer (A) beside a piece model with byte fallback (B)."""

    def __init__(self, definition: str, model: bytes):
        parts, signs = json.loads(definition), byte_signs()
        ids = parts["model"]["vocab"]
        merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
        if merges != sorted(merges):
            raise ValueError("The ids of merged tokens must be in the order of their merges")
        special = {t["content"] for t in parts.get("added_tokens", [])}
        ranks = {bytes(signs[c] for c in token): number for token, number in ids.items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_pieces = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)]
        self.b_lengths = np.array([len(p) for p in self.b_pieces])
        # Every id as text, before another id of its group, before the other side and before the next group.
        self.ids = max(len(self.a_lengths), len(names))
        self.names = [f"{i}{sign}" for sign in ",|;" for i in range(self.ids)]

    def align(self, text: str, a: np.ndarray, b: np.ndarray) -> tuple[str, np.ndarray]:
        """Groups of one text's ids, and its links; both empty if B doesn't give the text back."""
        if not text or b"".join(map(self.b_pieces.__getitem__, b.tolist())) != b" " + text.encode():
            return "", np.zeros(0, np.int64)
        a_cuts, b_cuts = common_ends(np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]))
        # A group's tokens of B follow those of A, and those of the next group follow them.
        listed = np.zeros(len(a) + len(b), np.int64)
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))
        b_place = np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
        listed[a_place], listed[b_place] = a, b
        listed[a_place[a_cuts - 1]] += self.ids
        listed[b_place[b_cuts - 1]] += 2 * self.ids
        return "".join(map(self.names.__getitem__, listed.tolist()))[:-1], a[a_cuts - 1].astype(np.int64) << 32 | b[b_cuts - 1]

    def columns(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for a slice of texts."""
        texts = [t or "" for t in texts.to_pylist()]
        a_side = [np.array(self.a.encode_ordinary(f" {t}"), np.int32) for t in texts]
        b_side = [np.array(ids, np.int32) for ids in self.b.encode(texts, num_threads=1)]
        groups, links = zip(*map(self.align, texts, a_side, b_side))
        a_count, b_count = (pa.array([len(ids) if g else 0 for ids, g in zip(side, groups)], pa.int64()) for side in (a_side, b_side))
        ends = np.cumsum([0, *map(len, links)]).astype(np.int32)
        return [a_count, b_count, pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links)))]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def align_tokens(df: DataFrame, definition: str, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add both tokenizers' token counts, aligned groups and links to every row.

    ``definition`` is the JSON text of a byte-level BPE tokenizer (A), ``model`` the
    content of a piece model's file (B). A reads the text behind a space, which B adds by
    itself; strings of special tokens are plain text to both. New columns:

    - ``n_a``, ``n_b``: number of tokens
    - ``groups``: ids that stand for the same bytes, as ``a1,a2|b1;a3|b2,b3``
    - ``links``: each two tokens that end together, one pair a group, as A's id times 2**32 plus B's

    Null and empty texts have no tokens, nor do texts that B alters. Every row is kept,
    repeated ones too; columns of the same names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, model))
    return add_columns(df, text, ALIGNED, lambda column: _aligner(*shared.value).columns(column), keep, SLICE_BYTES)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all rows: link, n.

    Of two tokens that end together, one is the end of the other. So the number of
    different pairs is at most that of all bytes in both vocabularies, whatever the
    number of rows.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's links by how well the corpus supports them: n_best, count_sum.

    ``n_best`` is the number of links whose pair is the commonest one of its B id, ties
    included; ``count_sum`` adds up the counts of all links' pairs. ``counts`` comes from
    ``count_links``; its size is bounded by the vocabularies, so every task gets it whole.
    """
    table = counts.toArrow().sort_by("link")
    keys, n = (table[c].to_numpy() for c in ("link", "n"))
    b = keys & 0xFFFFFFFF
    top = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(top, b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((keys, n, n == top[b]))
    rest = [c for c in aligned.columns if c != "links"]
    source = aligned.select(*map(quoted, rest), "links")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, number, best = shared.value
        for batch in batches:
            offsets = batch.column(batch.num_columns - 1).offsets.to_numpy()
            for first, last in row_slices(offsets, SLICE_LINKS):
                part = batch.slice(first, last - first)
                at = np.searchsorted(keys, part.column(part.num_columns - 1).flatten().to_numpy())
                ends = offsets[first:last + 1] - offsets[first]
                sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends]) for x in (best, number)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, sums)], names=[*rest, "n_best", "count_sum"])

    return source.mapInArrow(weigh, StructType([*source.schema.fields[:-1], *StructType.fromDDL("n_best long, count_sum long")]))
