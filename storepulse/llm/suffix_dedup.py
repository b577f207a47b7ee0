"""Removes every long byte string of a corpus that occurs earlier in it, with suffix arrays.

Equal strings contain an equal anchor: the place in them whose surroundings
have the smallest hash. So only the neighbourhoods of equal anchors can repeat.
Neighbourhoods that are equal as a whole are settled by grouping. The others
are gathered by anchor, sorted as one suffix array a part, and compared with
their neighbours in it. Where an anchor has too many for that, the first place of
each string is an aggregate, which every task prepares for its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.text import BYTE_VALUES, MULTIPLIER, column_bytes, mix, quoted, row_slices
from storepulse.session import materialize

LENGTH = 100
GRAM = 48
REACH = LENGTH - GRAM + 1
# Starts handled at once; their positions fit below the hash bits of an anchor's rank.
PIECE, PLACE_BITS = 2 << 20, np.uint64(23)
# Text sorted as one suffix array, and regions of one anchor above which each string is compared by itself.
SORTED_BYTES, CROWD = 1 << 20, 10_000


def _grams(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    sizes, factor, size = {1: BYTE_VALUES[text]}, MULTIPLIER, 1
    while size < 32:
        last = sizes[size]
        sizes[2 * size] = last[:len(last) - size] * factor + last[size:]
        factor, size = np.uint64(int(factor) ** 2 % 2**64), 2 * size
        if size == 16:
            sixteen = factor
    return mix(sizes[32][:len(text) - GRAM + 1] * sixteen + sizes[16][32:len(text) - GRAM + 33])


def find_regions(text: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts whose strings have one anchor: (anchor's hash, whole region's hash, first start, last start)."""
    none = np.zeros(0, np.int64)
    if not len(valid):
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    grams = _grams(text)
    ranks = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= REACH:
        ranks, size = np.minimum(ranks[:len(ranks) - size], ranks[size:]), 2 * size
    ranks = np.minimum(ranks[:len(ranks) - (REACH - size)], ranks[REACH - size:])
    anchors = (ranks[valid] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    anchor, low, high = anchors[new], valid[new], valid[np.append(new[1:], len(valid)) - 1]
    whole = (high - low).astype(np.uint64) << np.uint64(8) | (anchor - low).astype(np.uint64)
    for place in (low, low + GRAM, high + LENGTH - 2 * GRAM, high + LENGTH - GRAM):
        whole = mix(whole + grams[place])
    return grams[anchor], whole, low, high


def _starts(bounds: np.ndarray) -> np.ndarray:
    """Starts, from 0, of all strings of full length inside the rows."""
    ends = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1]) - bounds[0]
    begins = bounds[:-1] - bounds[0]
    counts = ends - begins
    return np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, whole, doc_id, low, high, again) of all regions; again: an equal one comes earlier in the same slice."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, all_bounds = column_bytes(batch.column(1))
        for a, b in row_slices(all_bounds):
            bounds = all_bounds[a:b + 1]
            starts = _starts(bounds)
            for first in range(0, int(bounds[-1] - bounds[0]), PIECE):
                inside = starts[np.searchsorted(starts, first):np.searchsorted(starts, first + PIECE)] - first
                base = bounds[0] + first
                anchor, whole, low, high = find_regions(data[base:min(base + PIECE + LENGTH, bounds[-1])], inside)
                row = np.searchsorted(bounds, low + base, side="right") - 1
                doc, shift = ids[a + row], base - bounds[row]
                low, high = low + shift, high + shift
                order = np.lexsort((low, doc, whole, anchor))
                anchor, whole, doc, low, high = anchor[order], whole[order], doc[order], low[order], high[order]
                again = np.append(False, (anchor[1:] == anchor[:-1]) & (whole[1:] == whole[:-1]))[:len(anchor)]
                # Those are settled; a key of their own spreads them evenly.
                anchor = np.where(again, mix(doc.astype(np.uint64) + low.astype(np.uint64) * MULTIPLIER), anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc), pa.array(low), pa.array(high), pa.array(again)],
                    names=["anchor", "whole", "doc_id", "low", "high", "again"])


def suffix_array(text: np.ndarray, depth: int = LENGTH + 4) -> np.ndarray:
    """Positions in the order of the text from them on, compared over ``depth`` bytes at least.

    Only suffixes that are smaller than their successor are sorted directly. Each other
    one is its first byte before a smaller suffix, so a scan of the buckets of first
    bytes, in ascending order, meets them in order.
    """
    size = len(text)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(ends, prepend=-1))
    padded = np.append(text, np.zeros(depth, np.uint8))
    direct = np.flatnonzero(smaller)
    shown = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(shown).view(f"S{depth}").ravel(), kind="stable")]
    buckets = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([size - 1]))
    out = []
    for byte in range(256):
        front = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        found = []
        while len(front):
            found.append(front)
            front = front[front > 0] - 1
            front = front[(text[front] == byte) & ~smaller[front]]
        bucket = np.concatenate([*found, direct[buckets[byte]:buckets[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of the ``starts`` hold a string that one of lower ``order`` holds too."""
    place = np.full(len(text), -1)
    place[starts] = np.arange(len(starts))
    ranked = place[suffix_array(text)]
    ranked = ranked[ranked >= 0]
    at = starts[ranked]
    # Common prefixes of neighbours, eight bytes at a time, as far as they can reach the full length.
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=(1,))
    same = np.arange(1, len(at))
    for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        same = same[words[at[same] + offset] == words[at[same - 1] + offset]]
    group = np.ones(len(at), bool)
    group[same] = False
    first = np.minimum.reduceat(order[ranked], np.flatnonzero(group))[np.cumsum(group) - 1]
    out = np.zeros(len(starts), bool)
    out[ranked] = order[ranked] > first
    return out


def _open_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc_id, low, text) of each open region; of a crowded anchor, one row for each string."""
    for batch in batches:
        rows: list[tuple[int, int, int, bytes]] = []
        for doc, text, regions in zip(*(c.to_pylist() for c in batch.columns)):
            for region in regions:
                low, high = region["low"], region["high"]
                if not region["crowded"]:
                    rows.append((region["anchor"], doc, low, text[low:high + LENGTH]))
                    continue
                part = np.frombuffer(text[low:high + LENGTH], np.uint8)
                grams = _grams(part)
                keys = mix(mix(grams[:high - low + 1]) + grams[LENGTH - GRAM:] + mix(grams[REACH // 2:REACH // 2 + high - low + 1]))
                rows += [(key, doc, low + i, text[low + i:low + i + LENGTH]) for i, key in enumerate(keys.view(np.int64).tolist())]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "doc_id", "low", "text"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, low, high) of repeated strings among regions that arrive anchor by anchor."""
    waiting: pa.Table | None = None

    def settle(table: pa.Table) -> pa.RecordBatch:
        text, bounds = column_bytes(table["text"].combine_chunks())
        starts, base = _starts(bounds), bounds[0]
        row = np.searchsorted(bounds, starts + base, side="right") - 1
        doc = table["doc_id"].to_numpy()[row]
        place = table["low"].to_numpy()[row] + starts - (bounds[row] - base)
        order = np.empty(len(starts), np.int64)
        order[np.lexsort((place, doc))] = np.arange(len(starts))
        again = repeated_starts(text[base:bounds[-1]], starts, order)
        doc, place = doc[again], place[again]
        new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1))[:len(doc)]
        first = np.flatnonzero(new)
        return pa.RecordBatch.from_arrays([pa.array(doc[first]), pa.array(place[first]), pa.array(place[np.append(first[1:], len(doc))[:len(first)] - 1])],
                                          names=["doc_id", "low", "high"])

    for batch in batches:
        waiting = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        while waiting.num_rows and waiting["text"].nbytes > SORTED_BYTES:
            anchors = waiting["anchor"].to_numpy()
            cuts = np.flatnonzero(np.diff(anchors)) + 1
            sizes = np.cumsum(pa.compute.binary_length(waiting["text"]).to_numpy())
            cuts = cuts[:max(1, int(np.searchsorted(sizes[cuts - 1], SORTED_BYTES)))]
            if not len(cuts):
                break
            yield settle(waiting.slice(0, cuts[-1]))
            waiting = waiting.slice(cuts[-1])
    if waiting is not None and waiting.num_rows:
        yield settle(waiting)


def _later_places(strings: DataFrame) -> DataFrame:
    """(doc_id, low, high) of single strings that an earlier row holds too."""
    # Two independent hashes stand for the string. Both tables are stored, so that Spark can split a common string's rows in the join.
    strings = materialize(strings.select("anchor", F.xxhash64("text").alias("check"), "doc_id", "low"), "suffixes")
    firsts = materialize(strings.groupBy("anchor", "check").agg(F.min(F.struct("doc_id", "low")).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("anchor", "check", "first"), "suffixes")
    return strings.join(firsts, ["anchor", "check"]).where(F.struct("doc_id", "low") > F.col("first")).select("doc_id", "low", F.col("low").alias("high"))


def repeated_ranges(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Starts of strings of 100 bytes that occur earlier: doc_id, low, high (both included).

    Earlier means in a document of smaller id, or at an earlier start in the same one. Ranges
    may overlap.
    """
    source = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).cast("binary").alias("text")).where(F.octet_length("text") >= LENGTH)
    regions = source.mapInArrow(_regions, "anchor long, whole long, doc_id long, low long, high long, again boolean")
    anchor = Window.partitionBy("anchor")
    equal = F.lag("whole").over(anchor.orderBy("whole", "doc_id", "low")) == F.col("whole")
    judged = (regions.withColumn("again", F.col("again") | F.coalesce(equal, F.lit(False)))
              .withColumns({"mixed": F.min("whole").over(anchor) != F.max("whole").over(anchor),
                            "kinds": F.sum((~F.col("again")).cast("int")).over(anchor)}))
    judged = materialize(judged.where("again or mixed").select(
        "doc_id", "low", "high", "again", F.when(~F.col("again"), F.col("anchor")).alias("anchor"), (F.col("kinds") > CROWD).alias("crowded")), "suffixes")
    found = judged.where("again").select("doc_id", "low", "high")

    def texts(regions: DataFrame) -> DataFrame:
        listed = regions.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "low", "high", "crowded")).alias("regions"))
        return source.join(listed, "doc_id").select("doc_id", "text", "regions").mapInArrow(
            _open_texts, "anchor long, doc_id long, low long, text binary")

    crowded = judged.where("not again and crowded")
    if not crowded.isEmpty():
        found = found.union(_later_places(texts(crowded)))
    compared = texts(judged.where("not again and not crowded")).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "doc_id long, low long, high long")
    return found.union(compared)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, lows, highs in zip(*(c.to_pylist() for c in batch.columns[1:])):
            text = text or b""
            change = np.zeros(len(text) + 1, np.int64)
            if lows:
                np.add.at(change, lows, 1)
                np.add.at(change, np.array(highs) + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["doc_id", "kept", "removed"])


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes that earlier text repeats: doc_id, kept (bytes), removed (start, end).

    A byte goes if any string of 100 bytes over it occurs earlier in the input; what else
    is removed doesn't matter. Matches stay within documents, and ids should be unique. Null
    and short texts lose nothing.
    """
    gone = repeated_ranges(docs, doc_id, text).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    source = docs.select(F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(text)).cast("binary").alias("text"))
    return source.join(gone, "doc_id", "left").select("doc_id", "text", "ranges.low", "ranges.high").mapInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start:long,end:long>>")
