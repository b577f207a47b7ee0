"""Shards of near equal size by a k-d tree over document metadata.

The tree splits a set of documents at a weighted median of its widest metadata
dimension, again and again, until each leaf holds one shard's bytes. Documents
of one source, language and length so end up near each other. Equal texts are
one point of the tree and stay together, unless they alone would fill a large
part of a shard.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.text import quoted
from storepulse.session import materialize

# A coordinate has 20 bits; 32 more bits of a hash order the points that share it.
COORDINATE, TIE = 1 << 20, 1 << 32
BINS = 4096
DIMENSIONS = ("by_language", "by_source", "by_length", "by_id")


@dataclass
class Node:
    """A set of points that takes ``shards`` shards from ``first`` on, split once it has a threshold."""

    first: int
    shards: int
    dimension: str = ""
    below: int = 0
    children: list["Node"] = field(default_factory=list)


def _position(node: Node) -> str:
    """First shard of the leaf that a point falls into, as an expression."""
    if not node.children:
        return str(node.first)
    low, high = map(_position, node.children)
    return f"IF({node.dimension} < {node.below}, {low}, {high})"


def _by_node(values: dict[int, object]) -> Column:
    """The value that belongs to a row's node, null for other nodes."""
    return F.expr(f"CASE node {' '.join(f'WHEN {node} THEN {value}' for node, value in values.items())} END")


def _points(rows: DataFrame, largest: float) -> tuple[DataFrame, Column]:
    """One weighted point for each text, and the key that joins rows to points.

    Texts whose copies weigh more than ``largest`` together are cut into several
    points. Their number is bounded by the number of shards, so they are listed here.
    """
    heavy = rows.groupBy("text_key").agg(F.sum("size").alias("weight")).where(F.col("weight") > largest).collect()
    piece = F.lit(0)
    for text in heavy:
        parts = -int(-text["weight"] // largest)
        piece = F.when(F.col("text_key") == text["text_key"], F.pmod(F.xxhash64("id"), F.lit(parts))).otherwise(piece)
    key = F.xxhash64("text_key", piece)
    spot = lambda value: F.pmod(F.xxhash64(value), F.lit(COORDINATE))
    points = rows.groupBy(key.alias("point")).agg(
        F.sum("size").alias("weight"), F.min("lang").alias("lang"), F.min("source").alias("source"),
        F.max("size").alias("length"), F.min("id").alias("id"))
    span = points.agg(F.min("id"), F.max("id")).first()
    width = max(1, (span[1] or 0) - (span[0] or 0))
    tie = F.pmod(F.xxhash64("point", F.lit(1)), F.lit(TIE))
    spots = (spot("lang"), spot("source"), F.least(F.log2(F.col("length") + 1) * (COORDINATE // 64), F.lit(COORDINATE - 1)),
             (F.col("id") - F.lit(span[0] or 0)) / width * (COORDINATE - 1))
    return points.select("point", "weight", *((s.cast("long") * TIE + tie).alias(d) for s, d in zip(spots, DIMENSIONS))), key


def _split(points: DataFrame, root: Node, nodes: list[Node], exact: float) -> None:
    """Give each node its widest dimension and the value at which its weight divides as its shards do."""
    at = F.expr(_position(root)).alias("node")
    stats = [f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
    found = {r["node"]: r for r in points.groupBy(at).agg(F.sum("weight").alias("weight"), *stats).collect()}
    search = {}
    for node in nodes:
        stat = found.get(node.first)
        node.dimension = max(DIMENSIONS, key=lambda d: stat[f"high_{d}"] // TIE - stat[f"low_{d}"] // TIE) if stat else DIMENSIONS[0]
        low, high = (stat[f"low_{node.dimension}"], stat[f"high_{node.dimension}"] + 1) if stat else (0, 1)
        search[node.first] = [node, low, high, (stat["weight"] if stat else 0) * (node.shards // 2) / node.shards]
    left = {k: v for k, v in search.items() if v[2] - v[1] > 1}
    while left:
        # Weights of equal ranges of the value; the one in which the goal lies is searched again.
        place = _by_node({k: f"FLOOR(({n.dimension} - {a}L) / {-(-(b - a) // BINS)}L)" for k, (n, a, b, _) in left.items()})
        inside = _by_node({k: f"{n.dimension} BETWEEN {a}L AND {b - 1}L" for k, (n, a, b, _) in left.items()})
        bins = (points.withColumn("node", at).where(inside).groupBy("node", place.alias("bin"))
                .agg(F.sum("weight").alias("weight")))
        before = F.sum("weight").over(Window.partitionBy("node").orderBy("bin")) - F.col("weight")
        goal = _by_node({k: f"{float(g)!r}D" for k, (_, _, _, g) in left.items()})
        hits = (bins.withColumn("before", before).where((F.col("before") <= goal) & (goal <= F.col("before") + F.col("weight")))
                .groupBy("node").agg(F.min(F.struct("bin", "before", "weight")).alias("hit")).collect())
        for first, hit in ((h["node"], h["hit"]) for h in hits):
            node, a, b, g = left[first]
            step = -(-(b - a) // BINS)
            a, b, g = a + hit["bin"] * step, min(b, a + (hit["bin"] + 1) * step), g - hit["before"]
            search[first] = [node, a, b, g]
            if b - a > 1 and hit["weight"] > exact:
                left[first] = search[first]
                continue
            node.below = a if g < hit["weight"] / 2 else b
            del left[first]
        for first in set(left) - {h["node"] for h in hits}:
            left.pop(first)[0].below = search[first][1]
    for node in nodes:
        half = node.shards // 2
        node.children = [Node(node.first, half), Node(node.first + half, node.shards - half)]


def shard_documents(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    source: str = "source", overhead: int = 16, group_share: float = 0.25, slot_rows: int = 200_000) -> DataFrame:
    """Each document's size, shard and gapless place in it: doc_id, size, text_crc32, shard, slot.

    A document's size is its text's UTF-8 bytes plus ``overhead``; a null text has none.
    Shards get near equal bytes, as far as single documents and groups of equal texts
    allow: such a group is cut if it exceeds ``group_share`` of a shard. Null metadata counts
    as a value of its own. Repeated rows are placed one by one; an empty table gives none.
    """
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    rows = materialize(docs.select(
        F.col(quoted(doc_id)).alias("id"), (F.octet_length(body).cast("long") + overhead).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_key"),
        F.coalesce(F.col(quoted(lang)), F.lit("")).alias("lang"), F.coalesce(F.col(quoted(source)), F.lit("")).alias("source")), "shards")
    total = rows.agg(F.sum("size"), F.count("*")).first()
    target = (total[0] or 0) / shards
    points, key = _points(rows, max(1.0, target * group_share))
    points = materialize(points, "shards")
    root = Node(0, shards)
    open_nodes = [root] if shards > 1 else []
    while open_nodes:
        _split(points, root, open_nodes, target / 200)
        open_nodes = [c for n in open_nodes for c in n.children if c.shards > 1]
    placed = rows.withColumn("point", key).join(points.select("point", F.expr(_position(root)).alias("shard")), "point")
    # Places within a shard are numbered in parts, each of which starts where those before it end.
    parts = max(1, -(-total[1] // (shards * slot_rows)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(parts)))
    sizes = placed.groupBy("shard", "part").count()
    ahead = sizes.select("shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("ahead"))
    order = Window.partitionBy("shard", "part").orderBy("id", "text_key")
    return (placed.withColumn("row", F.row_number().over(order) - 1).join(ahead, ["shard", "part"])
            .select(F.col("id").alias("doc_id"), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("ahead") + F.col("row")).cast("long").alias("slot")))
