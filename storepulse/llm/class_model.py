"""Scores texts with a class-based bigram model.

Exchange clustering assigns words to classes so that a word's class says as
much as possible about the next one. A text's probability is the product, over
its words, of the class's probability after the class before it and the word's
probability in its class. The most frequent words are exchanged between classes one by
one, together with groups of words that end alike. Every other common word then joins the
class that fits its own neighbours best. Rare and unseen words keep the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import HashIndex, column_bytes, hashed_words, lower, mix, quoted, row_slices
from storepulse.session import materialize

ENDINGS = 256
# The end of a text is a word of its own.
END = mix(np.array([3], np.uint64))[0]
# Distinct words that a task gathers before it hands them on.
GATHERED_WORDS = 1_500_000


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and row of every word and text end, in reading order."""
    data, bounds = column_bytes(column)
    words, rows, starts, ends = hashed_words(data, bounds)
    letters = [np.where(ends - k >= starts, lower(data[np.maximum(ends - k, 0)]), 0).astype(np.uint64) for k in (1, 2, 3)] if len(words) else [words] * 3
    endings = (mix(letters[0] | letters[1] << np.uint64(8) | letters[2] << np.uint64(16)) % np.uint64(ENDINGS)).astype(np.int32)
    stops = np.searchsorted(rows, np.arange(len(column)), side="right")
    return np.insert(words, stops, END), np.insert(endings, stops, ENDINGS), np.insert(rows, stops, np.arange(len(column)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_slices(column_bytes(batch.column(batch.num_columns - 1))[1]):
            yield batch.slice(a, b - a)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct words of a task's texts."""
    parts, size = [], 0

    def merged() -> tuple[np.ndarray, ...]:
        words, endings, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(words)
        words, endings, counts = words[order], endings[order], counts[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        return words[first], endings[first], np.add.reduceat(counts, first)

    def batch(words: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings), pa.array(counts)], names=["word", "ending", "n"])

    for part in _slices(batches):
        words, endings, _ = tokens(part.column(0))
        known, first, counts = np.unique(words, return_index=True, return_counts=True)
        parts.append((known, endings[first], counts))
        size += len(known)
        if size > GATHERED_WORDS:
            parts = [merged()]
            size = len(parts[0][0])
            if size > GATHERED_WORDS / 2:
                yield batch(*parts[0])
                parts, size = [], 0
    if parts:
        yield batch(*merged())


@dataclass
class ClassModel:
    """Words with their counts, the class of each unit (a frequent word or an ending), and the tables of the score."""

    words: np.ndarray  # sorted hashes of the commonest words
    counts: np.ndarray
    units: np.ndarray  # of these words; -1: by ending
    classes: np.ndarray  # by unit
    tokens: int = 0
    distinct: int = 0
    transitions: np.ndarray | None = None  # log10, by class and next class
    spread: np.ndarray | None = None  # log10 of each class's denominator

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among the common ones, and its unit."""
        if not hasattr(self, "_index"):
            self._index = HashIndex(self.words)
            self._units = np.append(self.units, -1)
        at = self._index.find(words)
        units = self._units[at]
        return at, np.where(units < 0, endings, units)


def exchange(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """Class of each unit, from counts of unit pairs: units move to the class that fits best until none gains."""
    size = len(pairs)
    x_log_x = lambda x: x * np.log(np.maximum(x, 1))
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    of = np.empty(size, np.int64)
    of[np.argsort(-weight, kind="stable")] = np.arange(size) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for unit in np.argsort(-weight, kind="stable"):
            own, old = pairs[unit, unit], of[unit]
            after = np.bincount(of, pairs[unit], classes)
            before = np.bincount(of, pairs[:, unit], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            gain = (x_log_x(table + after) - x_log_x(table)).sum(axis=1) + (x_log_x(table.T + before) - x_log_x(table.T)).sum(axis=1)
            same = np.diag(table)
            gain += (x_log_x(same + after + before + own) + x_log_x(same) - x_log_x(same + after) - x_log_x(same + before))
            for sums, new in ((table.sum(axis=1), after.sum() + own), (table.sum(axis=0), before.sum() + own)):
                gain -= x_log_x(sums + new) - x_log_x(sums)
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[old] + 1e-6 else old
            table[best] += after
            table[:, best] += before
            table[best, best] += own
            of[unit] = best
            moved += best != old
        if not moved:
            break
    return of


def _pair_counts(texts: DataFrame, model: ClassModel, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, from the end of a text on; each task sends one sum a pair."""
    size = int(classes.max()) + 1
    shared = texts.sparkSession.sparkContext.broadcast((model, classes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, of = shared.value
        sums = np.zeros(size * size, np.int64)
        for part in _slices(batches):
            words, endings, _ = tokens(part.column(0))
            found = of[known.look_up(words, endings)[1]]
            sums += np.bincount(np.append(of[ENDINGS], found[:-1]) * size + found, minlength=size * size)
        pairs = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums[pairs])], names=["pair", "n"])

    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[rows["pair"]] = rows["n"]
    return out.reshape(size, size)


def _join_classes(texts: DataFrame, model: ClassModel, log_next: np.ndarray, least: int) -> np.ndarray:
    """Class that fits the neighbours of each common word best; -1 for words with fewer than ``least`` neighbours.

    Neighbours are counted by class, so a word has a bounded number of counts, and Spark
    gathers them by word.
    """
    size = len(log_next)
    shared = texts.sparkSession.sparkContext.broadcast((model, log_next))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _ = shared.value
        for part in _slices(batches):
            words, endings, _ = tokens(part.column(0))
            at, units = known.look_up(words, endings)
            of = known.classes[units]
            before = np.append(known.classes[ENDINGS], of[:-1])
            # Words with a unit of their own have their class already, text ends included.
            common = np.flatnonzero(np.append(known.units, 0)[at] < 0)
            keys = np.concatenate([at[common].astype(np.int64) * 2 * size + before[common], (at[common].astype(np.int64) * 2 + 1) * size + of[common + 1]])
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys // (2 * size)), pa.array((keys % (2 * size)).astype(np.int32)), pa.array(n)], names=["word", "near", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Gain of each class from a neighbour before the word, and from one behind it.
        gains = np.concatenate([shared.value[1], shared.value[1].T])
        for batch in batches:
            near, ends = batch.column(1).flatten(), batch.column(1).offsets.to_numpy()
            weighed = gains[near.field("near").to_numpy()] * near.field("n").to_numpy()[:, None]
            best = np.add.reduceat(weighed, ends[:-1] - ends[0]).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best)], names=["word", "class"])

    counted = texts.mapInArrow(count, "word long, near int, n long").groupBy("word", "near").agg(F.sum("n").alias("n"))
    gathered = counted.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near"), F.sum("n").alias("n")).where(F.col("n") >= least)
    found = gathered.select("word", "near").mapInArrow(choose, "word long, class long").toPandas()
    classes = np.full(len(model.words), -1)
    classes[found["word"]] = found["class"]
    return classes


def fit_classes(texts: DataFrame, text: str = "text", classes: int = 48, own_units: int = 768, common_words: int = 1 << 18,
                least_neighbours: int = 20) -> tuple[ClassModel, DataFrame]:
    """The model of a table's texts, and the counts of all their words (word, n).

    All counts cover every text. The ``own_units`` most frequent words are exchanged between
    classes; up to ``common_words`` others join a class if they have ``least_neighbours``. The model
    holds no further words; their counts stay in the returned table.
    """
    texts = texts.select(F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    counts = materialize(texts.mapInArrow(_count_words, "word long, ending int, n long")
                         .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word_counts")
    total = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("ending") == ENDINGS, F.col("n")))).first()
    # The commonest words are those above a count that few enough reach, so only they leave the executors.
    plain, level = counts.where(F.col("ending") < ENDINGS), F.floor(F.log2("n") * 8)
    levels = plain.groupBy(level.alias("level")).agg(F.count("*").alias("words")).toPandas().sort_values("level", ascending=False)
    reached = levels["level"][levels["words"].cumsum() <= common_words]
    least = int(reached.min()) if len(reached) else 1 << 20
    top = plain.where(level >= least).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = np.append(top["word"].to_numpy(np.int64).view(np.uint64), END)
    n = np.append(top["n"].to_numpy(np.int64), total[2] or 0)
    units = np.where(np.arange(len(words)) < own_units, np.arange(len(words)) + ENDINGS + 1, -1)
    units[-1] = ENDINGS
    endings = np.append(top["ending"].to_numpy(np.int64), ENDINGS)
    order = np.argsort(words)
    words, n, units, endings = words[order], n[order], units[order], endings[order]
    size = ENDINGS + 1 + own_units
    model = ClassModel(words, n, units, np.arange(size), int(total[0] or 0), int(total[1]))
    pairs = _pair_counts(texts, model, np.arange(size))
    groups = exchange(pairs, classes)
    # The end of a text is a class of its own, and each class is a unit that words can join.
    groups[ENDINGS] = classes
    member = np.eye(classes + 1)[groups]
    pairs = member.T @ pairs @ member
    groups = np.append(groups, np.arange(classes))
    model = ClassModel(words, n, units, groups, model.tokens, model.distinct)
    transitions = lambda pairs: np.log10((pairs + 10 * (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))) / (pairs.sum(axis=1, keepdims=True) + 10))
    # What a class says about its neighbours, apart from how frequent it is itself.
    fit = transitions(pairs) - np.log10((pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs)))
    joined = _join_classes(texts, model, fit, least_neighbours)
    joining = (units < 0) & (joined >= 0) & (joined < classes)
    units = np.where(joining, size + joined, units)
    model = ClassModel(words, n, units, groups, model.tokens, model.distinct)
    pairs = _pair_counts(texts, model, groups)
    model.transitions = transitions(pairs)
    # Distinct words of each unit: those known one by one, and the rest by ending.
    distinct = np.zeros(len(groups))
    for row in counts.groupBy("ending").count().collect():
        distinct[row["ending"]] = row["count"]
    alone = (units >= 0) & (units != ENDINGS)
    np.add.at(distinct, units[alone], 1)
    np.subtract.at(distinct, endings[alone], 1)
    totals = pairs.sum(axis=0)
    model.spread = np.log10(totals + np.bincount(groups, distinct, len(totals)) + 1)
    return model, counts.select("word", "n")


def score_texts(df: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score and score (log10 probabilities) to every row; the text itself is left out.

    Tokens are words and one text end; a null text is just its end. ``base_score`` is the
    probability under single word counts with one added to each. Counts of common words are
    at hand; those of rare ones are looked up by a join, each in proportion to its use.
    """
    rest = [c for c in df.columns if c.lower() not in {text.lower(), "n_tokens", "n_known", "base_score", "score"}]
    source = df.select(F.struct(*map(quoted, rest)).alias("row"), F.col(quoted(text)).alias("text"))
    ordered = source.select(F.monotonically_increasing_id().alias("place"), "text", "row")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        logs = np.append(np.log10(known.counts + 1.0), 0.0)
        for batch in batches:
            for a, b in row_slices(column_bytes(batch.column(1))[1]):
                part = batch.slice(a, b - a)
                words, endings, rows = tokens(part.column(1))
                at, units = known.look_up(words, endings)
                found = known.classes[units]
                before = np.append(known.classes[ENDINGS], found[:-1])
                rare = at == len(known.words)
                total = lambda values: pa.array(np.bincount(rows, values, part.num_rows))
                cuts = np.append(0, np.cumsum(np.bincount(rows[rare], minlength=part.num_rows))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), total(None), total((~rare & (logs[at] > 0)).astype(float)).cast(pa.int64()), total(logs[at]),
                    total(known.transitions[before, found] - known.spread[found]),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(words[rare].view(np.int64)))],
                    names=["place", "row", "n_tokens", "n_known", "logs", "classes", "rare"])

    row = source.schema["row"].dataType.simpleString()
    scored = materialize(ordered.mapInArrow(
        score, f"place long, row {row}, n_tokens long, n_known long, logs double, classes double, rare array<long>"), "scores")
    rare = (scored.select("place", F.explode("rare").alias("word")).join(counts, "word").groupBy("place")
            .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    known = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    each = float(np.log10(model.tokens + model.distinct + 1))
    return scored.join(rare, "place", "left").select(
        "row.*", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (known - F.col("n_tokens") * each).alias("base_score"), (known + F.col("classes")).alias("score"))
