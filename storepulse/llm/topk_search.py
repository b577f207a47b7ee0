"""Exact top-k search by inner product, with MaxScore's split of the query terms.

A vector's components are its terms. Within a shard of vectors, each term has a
highest contribution to the query's score. Terms are taken from the highest
bound down until the bounds of the rest can't lift a vector into the results:
those are essential and are summed for every vector. The other terms are added
a few at a time, only for vectors that can still compete. The shards' results
are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.text import quoted


def scaled_integers(vector: str | Column, scale: int = 1024) -> Column:
    """Components as the integers below ``scale`` times their value; null if any is null or not finite."""
    vector = F.col(quoted(vector)) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros; doubles hold the integers exactly where the sums stay below 2**53."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def max_score(query: np.ndarray, shard: np.ndarray, high: np.ndarray, low: np.ndarray, k: int, own: int) -> np.ndarray:
    """Rows of ``shard`` that hold the ``k`` best scores, ties included, without row ``own`` (or -1)."""
    bounds = np.maximum(query * high, query * low)
    order = np.argsort(-bounds, kind="stable")
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
    # Any k scores give a first floor for the results: those of the rows strongest in the leading term.
    lead = order[0]
    some = np.argpartition(-shard[:, lead] * query[lead], min(4 * k, len(shard)) - 1)[:4 * k]
    some = some[some != own]
    floor = -np.inf if len(some) < k else np.partition(shard[some] @ query, len(some) - k)[len(some) - k]
    essential = max(1, int(np.argmax(rest <= floor)) if (rest <= floor).any() else len(order))
    essential = min(essential, len(order) // 2 or 1)
    rows = np.arange(len(shard))
    scores = shard[:, order[:essential]] @ query[order[:essential]]
    done = essential
    while True:
        alive = scores + rest[done] >= floor
        rows, scores = rows[alive], scores[alive]
        if done == len(order):
            break
        terms = order[done:done + 8]
        scores = scores + shard[np.ix_(rows, terms)] @ query[terms]
        done += len(terms)
    rows, scores = rows[rows != own], scores[rows != own]
    if len(rows) > k:
        rows = rows[scores >= np.partition(scores, len(scores) - k)[len(scores) - k]]
    return rows


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "vector",
           shard_rows: int = 4096, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Both sides hold integer vectors; a shorter one counts as padded with zeros. A query
    isn't its own result, and equal scores go to the smaller id. Null vectors take no part.
    Vectors are dealt into shards and queries into blocks of bounded size, and each pair
    of the two is one small task, so neither side is ever held whole. Repeated ids are
    separate rows; with fewer than ``k`` vectors all are returned.
    """
    shape = "id long, vector array<long>"
    rows = vectors.select(F.col(quoted(vec_id)).alias("id"), F.col(quoted(vector)).alias("vector")).dropna()
    asked = queries.select(F.col(quoted(vec_id)).alias("id"), F.col(quoted(vector)).alias("vector")).dropna()
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((rows, shard_rows), (asked, block_rows)))
    dealt = lambda df, n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int")
    spread = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = asked.select("*", dealt(asked, blocks).alias("block"), spread("shard", shards))
    right = rows.select("*", dealt(rows, shards).alias("shard"), spread("block", blocks))

    def one(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        found = found.sort_values("id", ignore_index=True)
        width = max(1, asked["vector"].map(len).max(), found["vector"].map(len).max())
        shard, high = _matrix(found["vector"], width), None
        high, low, ids = shard.max(axis=0), shard.min(axis=0), found["id"].to_numpy()
        out = []
        for query_id, query in zip(asked["id"], _matrix(asked["vector"], width)):
            at = int(np.searchsorted(ids, query_id))
            best = max_score(query, shard, high, low, k, at if at < len(ids) and ids[at] == query_id else -1)
            scores = (shard[best] @ query).astype("int64")
            top = np.lexsort((ids[best], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best][top], "score": scores[top]}))
        return pd.concat(out)

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        one, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
