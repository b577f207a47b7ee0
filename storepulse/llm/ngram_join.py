"""Exact similarity join of documents on their sets of word n-grams.

Documents with equal sets count as one. The others are indexed as points: their
n-grams are hashed into groups, and a point's coordinates are the numbers of
n-grams in each group. The summed minima of two points' coordinates bound how
many n-grams they share, which also holds for the largest coordinates in a node
of an R-tree. Pairs that the bound lets through are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import add_columns, column_bytes, hashed_words, mix, quoted
from storepulse.operators.graph import connected_components
from storepulse.session import materialize

GROUPS = 64
LEAF = 32
# N-grams that are compared in one task.
GROUP_GRAMS = 8_000_000
# Signatures: a link is missed with a chance of one in a billion at the threshold.
ROWS_PER_BAND, MISS_CHANCE = 3, 1e-9


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every distinct n-gram, by row; a shorter text is one n-gram, one without words has none."""
    data, bounds = column_bytes(column)
    words, rows, _, _ = hashed_words(data, bounds)
    if not len(words):
        return words, rows
    counts = np.bincount(rows, minlength=len(column))
    place = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    starts = np.flatnonzero((place + size <= counts[rows]) | (place == 0))
    whole = np.minimum(counts[rows[starts]], size)
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(size):
        word = words[np.minimum(starts + k, len(words) - 1)]
        hashes = np.where(k < whole, mix(hashes + word + np.uint64(k + 1)), hashes)
    order = np.lexsort((hashes, rows[starts]))
    hashes, rows = hashes[order], rows[starts][order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))
    return hashes[new], rows[new]


def _bands(percent: int) -> int:
    agree = (percent / 100) ** ROWS_PER_BAND
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - agree))


def _signatures(column: pa.Array, size: int, bands: int) -> list[pa.Array]:
    """Number of n-grams, a key of the whole set, and keys of which similar sets share at least one."""
    hashes, rows = shingles(column, size)
    found, starts, counts = np.unique(rows, return_index=True, return_counts=True)
    n = np.zeros(len(column), np.int64)
    n[found] = counts
    keys = np.zeros((len(column), 2), np.uint64)
    bands_of = np.zeros((len(column), bands), np.uint64)
    if len(found):
        seeds = np.random.default_rng(7).integers(1, 2**63, (bands, ROWS_PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        keys[found, 0] = np.add.reduceat(hashes, starts)
        keys[found, 1] = np.add.reduceat(mix(hashes), starts)
        for band, factors in enumerate(seeds):
            key = np.full(len(found), band, np.uint64)
            for factor in factors:
                key = mix(key + np.minimum.reduceat(hashes * factor, starts))
            bands_of[found, band] = key
    flat = pa.array(bands_of.view(np.int64).ravel())
    return [pa.array(n), pa.array([k.tobytes() for k in keys], pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * bands), flat)]


class CountTree:
    """R-tree over count vectors: leaves of neighbouring points, each under its largest coordinates."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.sizes = counts, counts.sum(axis=1)
        # Points of similar size and shape share a leaf.
        order = np.lexsort((counts[:, 0], counts[:, 1], self.sizes // 16))
        self.leaves = np.array_split(order, -(-len(order) // LEAF))
        self.high = np.stack([counts[leaf].max(axis=0) for leaf in self.leaves])
        self.least = np.array([self.sizes[leaf].min() for leaf in self.leaves])

    def near(self, point: int, percent: int) -> np.ndarray:
        """Earlier points that may share enough n-grams with this one."""
        own, size = self.counts[point], self.sizes[point]
        nodes = np.flatnonzero((100 + percent) * np.minimum(self.high, own).sum(axis=1) >= percent * (size + self.least))
        if not len(nodes):
            return nodes
        rows = np.concatenate([self.leaves[n] for n in nodes])
        rows = rows[rows < point]
        shared = np.minimum(self.counts[rows], own).sum(axis=1)
        return rows[(100 + percent) * shared >= percent * (size + self.sizes[rows])]


def link_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs above the threshold do."""
    counts = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets]).astype(np.int32)
    tree, root, links = CountTree(counts), np.arange(len(sets)), []
    for i, own in enumerate(sets):
        near = tree.near(i, percent)
        while len(near):
            j = near[0]
            shared = len(np.intersect1d(own, sets[j], assume_unique=True))
            near = near[1:]
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                links.append((i, int(j)))
                root[root == root[i]] = root[j]
                near = near[root[near] != root[i]]
    return links


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                      group_rows: int = 4000) -> DataFrame:
    """Each document's number of distinct n-grams and its component: doc_id, n_shingles, component_id.

    Two documents link if they share ``percent`` of their joint ``size``-grams; a component's
    id is the smallest document id that links reach. Texts with fewer words are one n-gram;
    documents without words, null ones included, link with nothing. Rows with one id
    should be one document.

    Only documents that share a signature key are compared. Those of one key are a bucket.
    Buckets above ``group_rows`` documents, or of very long ones, are compared in blocks that all
    hold the bucket's first document. Mostly that connects the whole bucket; what it leaves
    apart then meets the other blocks. So a task's memory stays bounded and no pair is left out.
    """
    bands = _bands(percent)
    source = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text"))
    signed = materialize(add_columns(source, "text", "n_shingles long, set_key binary, bands array<long>",
                                     lambda column: _signatures(column, size, bands), ["doc_id"]), "similar")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    sets = materialize(sets, "similar")
    keyed = sets.select(F.col("first").alias("doc_id"), "n", F.explode("bands").alias("key"))
    # Near copies share many keys: of buckets with the same members, one is enough.
    members = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members")
    buckets = (keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("rows"), F.sum("n").alias("n_grams"), members)
               .where("rows > 1").groupBy("hub", "rows", "n_grams", "members").agg(F.min("key").alias("key")))
    blocks = F.ceil(F.greatest(F.col("rows") / group_rows, F.col("n_grams") / GROUP_GRAMS)).cast("int").alias("blocks")
    dealt = keyed.select("key", "doc_id").join(buckets.select("key", "hub", blocks), "key")
    dealt = materialize(dealt.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")), "similar")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        hashes, owner = shingles(pa.array(rows["text"], pa.string()), size)
        ids = rows["doc_id"].to_numpy()
        pairs = link_group(np.split(hashes, np.flatnonzero(np.diff(owner)) + 1), percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")

    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = dealt.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("hub"), everywhere).otherwise(F.array("block"))))
    links = materialize(first.select("key", "block", "doc_id").join(source, "doc_id").groupBy("key", "block").applyInPandas(link, "a long, b long"), "similar")
    joined = materialize(connected_components(links), "similar")
    large = dealt.where("blocks > 1")
    if not large.isEmpty():
        root = lambda name: joined.select(F.col("node").alias(name), F.col("component").alias(f"{name}_root"))
        found = large.join(root("doc_id"), "doc_id", "left").join(root("hub"), "hub", "left")
        apart = found.where(F.coalesce("doc_id_root", "doc_id") != F.coalesce("hub_root", "hub")).select("key", "doc_id", "blocks")
        parts = apart.groupBy("key").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("parts"))
        apart = apart.join(parts, "key").select("key", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), F.explode(everywhere).alias("block"), "doc_id")
        others = large.join(parts, "key").select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "block", "doc_id")
        more = apart.union(others).join(source, "doc_id").groupBy("key", "part", "block").applyInPandas(link, "a long, b long")
        joined = connected_components(links.union(more))
    # Documents with equal sets share the fate of the first one.
    firsts = sets.select("set_key", "first").join(joined.withColumnRenamed("node", "first"), "first", "left")
    firsts = firsts.select("set_key", F.coalesce("component", "first").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(firsts, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
