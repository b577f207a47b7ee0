"""Drops lines whose template recurs across documents, found with a log-template tree.

A line's path through the tree is its number of words and its leading words, with variable
fields left open, and its leaf is the template. Words that hold a digit always are such fields.
Names are only if many different lines have the same words around them, since two sentences that
differ in a name say different things. Any other word has to be the same. The first line of
each template stays. Short lines are often alike by chance, so they have to recur more often
than long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import column_bytes, hashed_words, mix, quoted, row_slices
from storepulse.session import materialize

OPEN_FIELD, OPEN_NAME = np.uint64(1), np.uint64(2)
# Names are open if this many different lines share the other words, which make up three quarters.
VARIED_LINES = 20
# Lines with fewer words are short, and lines with as many or more are long.
SHORT_LINE, LONG_LINE = 4, 10
LINE_SHAPE = "doc_id long, line_no int, line long, frame long, words int"


def parse_lines(ids: pa.Array, column: pa.Array) -> pa.RecordBatch:
    """Every line that has words, as hashes of its path with open numbers (line) and with open names as well (frame)."""
    data, bounds = column_bytes(column)
    base = bounds[0]
    inside = data[base:bounds[-1]]
    breaks = np.flatnonzero(inside == 10) + base + 1
    starts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks[breaks < bounds[-1]]]))
    words, line, begin, end = hashed_words(data, np.append(starts, bounds[-1]))
    owner = np.searchsorted(bounds, starts, side="right") - 1
    number = np.arange(len(starts)) - np.searchsorted(starts, bounds[owner])
    digits = np.append(0, np.cumsum((inside > 47) & (inside < 58)))
    numbered = digits[end - base] > digits[begin - base]
    counts = np.bincount(line, minlength=len(starts))
    # A short line of nothing but numbers has no wording that others could share.
    bare = (counts < SHORT_LINE) & (np.bincount(line[numbered], minlength=len(starts)) == counts)
    words = np.where(numbered & ~bare[line], OPEN_FIELD, words)
    keep = np.flatnonzero(counts)
    before = np.cumsum(counts) - counts
    place = np.arange(len(line)) - before[line]
    # A line's first word is in capitals anyway.
    named = (data[begin] > 64) & (data[begin] < 91) & ~numbered & (place > 0)
    named &= (np.bincount(line[named], minlength=len(starts)) * 4 <= counts)[line]

    def path(fields: np.ndarray) -> np.ndarray:
        coded = mix(fields + mix(place.astype(np.uint64)))
        return mix((np.add.reduceat(coded, before[keep]) if len(keep) else coded) + counts[keep].astype(np.uint64)).view(np.int64)

    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(owner[keep])).cast(pa.int64()), pa.array(number[keep].astype(np.int32)), pa.array(path(words)),
        pa.array(path(np.where(named, OPEN_NAME, words))), pa.array(counts[keep].astype(np.int32))],
        names=["doc_id", "line_no", "line", "frame", "words"])


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_lines: int = 5, short_lines: int = 20,
                    long_lines: int = 2) -> DataFrame:
    """Places of lines to drop: doc_id and line_no (from 0).

    A template recurs if ``least_lines`` lines of more than one document have it. Under four
    words it takes ``short_lines`` of them, from ten words on ``long_lines``. Its first line, by
    document id and place, isn't listed, nor are lines without words.
    """
    source = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).alias("text")).where("text is not null")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(column_bytes(batch.column(1))[1]):
                yield parse_lines(batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a))

    lines = materialize(source.mapInArrow(parse, LINE_SHAPE), "lines")
    known = materialize(lines.groupBy("line", "frame", "words").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")), "lines")
    varied = known.where("line != frame").groupBy("frame").agg(F.count("*").alias("kinds")).where(F.col("kinds") >= VARIED_LINES)
    leaves = known.join(varied, "frame", "left").withColumn("template", F.when(F.col("kinds").isNull(), F.col("line")).otherwise(F.col("frame")))
    needed = F.when(F.col("words") < SHORT_LINE, short_lines).when(F.col("words") >= LONG_LINE, long_lines).otherwise(least_lines)
    recurring = leaves.groupBy("template").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.max(needed).alias("needed")).where(
        (F.col("n") >= F.col("needed")) & (F.col("low") < F.col("high"))).select("template")
    # Both sides of the joins with lines are stored, so that Spark can split very frequent ones.
    wanted = materialize(leaves.join(recurring, "template").select("line", "template"), "lines")
    dropped = materialize(lines.select("doc_id", "line_no", "line").join(wanted, "line").select("doc_id", "line_no", "template"), "lines")
    first = materialize(dropped.groupBy("template").agg(F.min(F.struct("doc_id", "line_no")).alias("first")), "lines")
    return dropped.join(first, "template").where(F.struct("doc_id", "line_no") != F.col("first")).select("doc_id", "line_no")


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """``docs`` without recurring lines, and how many went: column n_dropped_lines.

    Other columns and all rows stay; a text can end up empty. Null texts stay null. Line
    breaks go with their lines. ``rules`` are those of ``recurring_lines``.
    """
    key, body = F.col(quoted(doc_id)), F.col(quoted(text))
    gone = recurring_lines(docs, doc_id, text, **rules).groupBy("doc_id").agg(F.collect_set("line_no").alias("__gone")).withColumnRenamed("doc_id", "__id")
    kept = F.array_join(F.filter(F.split(body, "\n"), lambda line, i: ~F.array_contains("__gone", i)), "\n")
    joined = docs.drop("n_dropped_lines").join(gone, key == F.col("__id"), "left")
    return joined.withColumns({text: F.when(F.col("__gone").isNull(), body).otherwise(kept),
                               "n_dropped_lines": F.coalesce(F.size("__gone"), F.lit(0))}).drop("__id", "__gone")
