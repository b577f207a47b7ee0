"""Frequent phrases of a corpus and how closely their words belong together.

Most sequences of words occur once, so counting all of them would mainly move rare ones
around. A first pass only finds out which can be frequent. Sequences are dealt to
partitions by their hash, and each partition keeps a summary of limited size: when it is
full, the same amount is taken off every counter, and counters at zero go. No sequence loses
more than what was taken off in all. As long as that stays below the wanted frequency, every
frequent sequence survives, in whatever order parts of the corpus are merged. A second pass
counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.llm.text import column_bytes, hashed_words, lower, mix, quoted, row_slices
from storepulse.session import materialize

# Text is cut at these signs and at line ends; words lie between blanks and tabs.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
WORD_BYTES = ~BREAKS
WORD_BYTES[[9, 32]] = False

# Text bytes for each partition's summary, and text bytes that a task counts before it sends counts on.
PARTITION_BYTES, BUFFER_BYTES = 16 << 20, 2 << 20
# Text bytes whose sequences are hashed at once, keys in one row of counts, and rows that are sent on
# together. Small rows spare Spark's JVM very large arrays, which it is slow to give back.
HASHED_BYTES, ROW_KEYS, ROWS_SENT = 1 << 19, 1 << 15, 32

# The filter that tells the second pass what to count: bits for each survivor, up to a largest
# size. A fuller filter lets more rare sequences through, which the exact count then drops.
FILTER_BITS, LARGEST_FILTER = 16, 1 << 28
PROBES = 3


def sequences(data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """All sequences of 1 to ``longest`` words: length, hashes, and starts and ends in ``data``.

    Rows with different seeds have different hashes for the same words.
    """
    words, rows, starts, ends = hashed_words(data, bounds, WORD_BYTES)
    cuts = np.cumsum(BREAKS[data[bounds[0]:bounds[-1]]])
    piece = cuts[starts - bounds[0]] if len(starts) else starts
    hashes = seeds[rows]
    for n in range(1, min(longest, len(words)) + 1):
        last = len(words) - n + 1
        hashes = mix(hashes[:last] * np.uint64(5) + words[n - 1:])
        whole = np.flatnonzero((rows[:last] == rows[n - 1:]) & (piece[:last] == piece[n - 1:]))
        yield n, hashes[whole], starts[whole], ends[n - 1:][whole]


class FrequentKeys:
    """Misra-Gries summary that keeps every key which occurs ``least`` times in all that is added."""

    def __init__(self, least: int, capacity: int):
        self.least, self.capacity, self.taken = least, capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Merge what was added, and make room while there are too many counters."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        self.waiting = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        while len(self.keys) > self.capacity:
            amount = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.taken + amount >= self.least:
                # More was added than expected: the promise needs more counters.
                self.capacity *= 2
                continue
            self.taken += amount
            left = self.counts > amount
            self.keys, self.counts = self.keys[left], self.counts[left] - amount

    def survivors(self) -> np.ndarray:
        self.settle()
        return self.keys[self.counts + self.taken >= self.least]


def _split(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition of each hash, and its key inside the partition."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), hashes.astype(np.uint32)


def _summarise(batches: Iterator[pa.RecordBatch], longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences in each buffer of texts, by partition: part, keys, counts."""
    waiting: list[np.ndarray] = []
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        both = np.concatenate(waiting)
        waiting.clear()
        both.sort()
        first = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
        counts = np.diff(first, append=len(both)).astype(np.uint32)
        both = both[first]
        ends = np.searchsorted(both, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)).tolist()
        keys = both.astype(np.uint32)
        rows = [(part, a, min(a + ROW_KEYS, end)) for part, (begin, end) in enumerate(pairwise(ends)) for a in range(begin, end, ROW_KEYS)]
        for at in range(0, len(rows), ROWS_SENT):
            sent = rows[at:at + ROWS_SENT]
            packed = [pa.array([x[a:b].tobytes() for _, a, b in sent], pa.binary()) for x in (keys, counts)]
            yield pa.RecordBatch.from_arrays([pa.array([part for part, _, _ in sent], pa.int64()), *packed], names=["part", "keys", "counts"])

    for batch in batches:
        data, bounds = column_bytes(batch.column(0))
        seeds = batch.column(1).to_numpy().view(np.uint64)
        for first, last in row_slices(bounds, HASHED_BYTES):
            for _, hashes, _, _ in sequences(data, bounds[first:last + 1], seeds[first:last], longest):
                part, keys = _split(hashes, parts)
                waiting.append(part.astype(np.uint64) << np.uint64(32) | keys)
            size += int(bounds[last] - bounds[first])
            if waiting and size >= BUFFER_BYTES:
                yield from flush()
                size = 0
    if waiting:
        yield from flush()


def _merge(batches: Iterator[pa.RecordBatch], least: int, capacity: int) -> Iterator[pa.RecordBatch]:
    """Merge the counts of each partition, all of whose rows are here, and keep what can be frequent."""
    summaries: dict[int, FrequentKeys] = {}
    for batch in batches:
        for part, keys, counts in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
            if part not in summaries:
                summaries[part] = FrequentKeys(least, capacity)
            summaries[part].add(np.frombuffer(keys.as_buffer(), np.uint32).copy(), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
    for part, summary in summaries.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([summary.survivors().tobytes()], pa.binary())], names=["part", "keys"])


class Filter:
    """Bloom filter with a section of its own for each partition; may let others through, but loses none."""

    def __init__(self, parts: int, section: int):
        self.parts, self.section = parts, section
        self.bits = np.zeros(parts * section, np.uint8)

    def places(self, keys: np.ndarray, probe: int) -> np.ndarray:
        """Bits of a partition's keys within its section."""
        return (mix(keys.astype(np.uint64) * np.uint64(PROBES) + np.uint64(probe)) % np.uint64(8 * self.section)).astype(np.int64)

    def fill(self, keys: np.ndarray) -> bytes:
        """Section that holds the given keys."""
        bits = np.zeros(8 * self.section, bool)
        for probe in range(PROBES):
            bits[self.places(keys, probe)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Indices of the hashes that may be known."""
        part, keys = _split(hashes, self.parts)
        left = np.arange(len(hashes))
        for probe in range(PROBES):
            place = self.places(keys[left], probe)
            left = left[self.bits[part[left] * self.section + (place >> 3)] >> (place & 7).astype(np.uint8) & 1 == 1]
        return left


def _filter(survivors: DataFrame, parts: int) -> Filter:
    """The filter of all survivors, put together from sections that tasks fill; its size is bounded."""
    size = survivors.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    known = Filter(parts, 8 + min(LARGEST_FILTER, size // 4 * FILTER_BITS) // (8 * parts))
    empty = Filter(0, known.section)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sections = [empty.fill(np.frombuffer(keys.as_buffer(), np.uint32)) for keys in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sections, pa.binary())], names=["part", "section"])

    for part, section in survivors.mapInArrow(fill, "part long, section binary").toLocalIterator():
        known.bits[part * known.section:(part + 1) * known.section] = np.frombuffer(section, np.uint8)
    return known


def _count(batches: Iterator[pa.RecordBatch], longest: int, known: Filter) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences that pass the filter: lang, size, phrase, n. The empty phrase stands for all words."""
    for batch in batches:
        data, bounds = column_bytes(batch.column(0))
        seeds = batch.column(1).to_numpy().view(np.uint64)
        for first, last in row_slices(bounds, HASHED_BYTES):
            rows, sizes, phrases, counts = [], [], [], []
            for n, hashes, starts, ends in sequences(data, bounds[first:last + 1], seeds[first:last], longest):
                if n == 1:
                    words = np.diff(np.searchsorted(starts, bounds[first:last + 1]))
                    rows, sizes, phrases, counts = [np.arange(first, last)], [0] * len(words), [b""] * len(words), [words]
                left = known.find(hashes)
                _, at, count = np.unique(hashes[left], return_index=True, return_counts=True)
                at = left[at]
                rows.append(np.searchsorted(bounds, starts[at], side="right") - 1)
                sizes += [n] * len(at)
                phrases += [b" ".join(lower(data[a:b]).tobytes().split()) for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                counts.append(count)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).take(pa.array(np.concatenate(rows))), pa.array(sizes, pa.int32()),
                     pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(counts), pa.int64())], names=["lang", "size", "phrase", "n"])


def count_phrases(docs: DataFrame, longest: int = 5, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact count of every sequence of up to ``longest`` words that occurs ``least`` times in a language.

    Returns lang, size (number of words), phrase (words joined by blanks) and n; size 0 and an
    empty phrase give a language's number of words. A-Z are read in lower case. Sequences end at
    punctuation (``.,;:!?``) and line ends, and overlapping ones all count. Null texts are empty;
    a null language is ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.col(quoted(text)).alias("text"), F.coalesce(F.col(quoted(lang)), F.lit("und")).alias("lang"))
    texts = texts.select("text", F.xxhash64("lang").alias("seed"), "lang")
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PARTITION_BYTES
    # A word takes two bytes or more, so this is twice what a partition's expected share of sequences needs.
    capacity = PARTITION_BYTES * longest // least + 1
    counted = texts.mapInArrow(lambda b: _summarise(b, longest, parts), "part long, keys binary, counts binary")
    dealt = counted.repartitionById(parts, F.col("part").cast("int"))
    survivors = materialize(dealt.mapInArrow(lambda b: _merge(b, least, capacity), "part long, keys binary"), "phrases")
    known = texts.sparkSession.sparkContext.broadcast(_filter(survivors, parts))
    exact = texts.mapInArrow(lambda b: _count(b, longest, known.value), "lang string, size int, phrase string, n long")
    return exact.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("size") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, first: int = 2000, inside_percent: int = 100,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of each language whose words occur together more often than apart would explain.

    A phrase is cut in two at its weakest place. ``a``, ``l`` and ``r`` count the phrase and its two parts
    and ``n`` all words; ``score`` is 1000 * a * n / (l * r), rounded down, the lowest of all cuts (of equal
    ones the first). Phrases inside a longer frequent one go if that occurs at least ``inside_percent`` as
    often. Returns the ``first`` phrases of each language by score, count and text: lang, rank, phrase,
    a, l, r, n, score.
    """
    counts = materialize(count_phrases(docs, longest, least, text, lang), "phrases")
    total = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    joined = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")
    part = lambda name: counts.where("size > 0").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cut = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
           .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("l_part"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("r_part"))
           .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(total, "lang"))
    # Products pass 64 bits; counts below 10**16 keep them exact.
    wide = lambda name: F.col(name).cast("decimal(16,0)")
    cut = cut.withColumn("top", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n")).withColumn("low", wide("l") * wide("r"))
    weakest = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("top div low").alias("score"), "k", "l", "r")).alias("cut"))
    inner = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", joined(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
