"""Language identification by unigram models whose segmentations are summed out.

Every language has a probability for each piece of one fixed vocabulary. A
word's probability in a language is the sum over all ways to cut it into
pieces, which a forward pass over the word's bytes gives. A text belongs to
the language that makes its words most probable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.pieces import PieceTable
from storepulse.llm.text import add_columns, column_bytes, hashed_words, quoted

# Words are scored in blocks of so many bytes, so that no product of piece
# probabilities leaves the range of a double.
BLOCK_BYTES = 24
# Text bytes scored at once; all occurrences of pieces in them take a few hundred times as much.
SLICE_BYTES = 512 << 10
UNDETERMINED = "und"


class Lattice:
    """All pieces that occur in a set of words, in the order a forward pass needs them."""

    def __init__(self, table: PieceTable, words: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        data, starts_of_words, ends_of_words = words
        sizes = ends_of_words - starts_of_words + 1
        blocks = -(-sizes // BLOCK_BYTES)
        self.word = np.repeat(np.arange(len(sizes)), blocks)
        order = np.arange(len(self.word)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        lengths = np.minimum(BLOCK_BYTES, sizes[self.word] - BLOCK_BYTES * order)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        block = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(len(block)) + (BLOCK_BYTES * order - starts + starts_of_words[self.word] - 1)[block]
        text = data[np.maximum(at, 0)]
        text = text + np.uint8(32) * ((text > 64) & (text < 91))
        text[starts[order == 0]] = 32  # a word begins with the space before it
        # Each block has one place before every byte and one behind its last.
        self.first, self.last = starts + np.arange(len(starts)), ends + np.arange(len(ends))
        self.steps = []
        for begin, end, piece in table.matches(text, starts, ends):
            cuts = np.flatnonzero(np.diff(end - begin)) + 1
            shift = block[begin].astype(np.int32)
            self.steps += zip(*(np.split(x, cuts) for x in (begin + shift, end + shift, piece)))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Sum over the segmentations of each prefix, by place and language."""
        sums = np.zeros((int(self.last[-1]) + 1, chances.shape[1]))
        sums[self.first] = 1.0
        for begin, end, piece in self.steps:
            sums[end] += sums[begin] * chances[piece]
        return sums

    def word_scores(self, chances: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in every language."""
        logs = np.log(self.forward(chances)[self.last])
        return np.add.reduceat(logs, np.flatnonzero(np.diff(self.word, prepend=-1)))

    def expected(self, chances: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``weights`` times."""
        before = self.forward(chances)
        after = np.zeros_like(before)
        after[self.last] = weights[self.word] / before[self.last]
        counts = np.zeros_like(chances)
        for begin, end, piece in reversed(self.steps):
            rest = after[end] * chances[piece]
            after[begin] += rest
            np.add.at(counts, piece, rest * before[begin])
        return counts


@dataclass
class LanguageModel:
    """Languages, the vocabulary and each language's probability for every piece."""

    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray


def fit_languages(labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang",
                  max_documents: int = 250, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from labelled texts by expectation maximisation.

    About ``max_documents`` different texts of each language, picked by their hash, are enough
    and bound the model's input; a rarer language gives all it has. Rows without a text or
    label are left out. Without any labelled text the model knows no language.
    """
    rows = labelled.select(F.col(quoted(text)).alias("text"), F.col(quoted(lang)).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    share = F.lit(max_documents << 20) / F.greatest("texts", F.lit(max_documents))
    picked = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share).select("lang", "text").distinct()
    words = (picked.select("lang", F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word"))
             .where("word != ''").groupBy("lang", "word").count().toPandas())
    languages = sorted(words["lang"].unique())
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))
    known, at = np.unique(words["word"].to_numpy(object), return_inverse=True)
    weights = np.zeros((len(known), len(languages)))
    np.add.at(weights, (at, np.searchsorted(languages, words["lang"])), words["count"])
    coded = [w.encode() for w in known]
    ends = np.cumsum([len(w) for w in coded])
    lattice = Lattice(PieceTable(pieces), (np.frombuffer(b"".join(coded), np.uint8), np.append(0, ends[:-1]), ends))
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        counts = lattice.expected(chances, weights) + 0.01
        chances = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, chances)


class WordScorer:
    """Scores words and remembers the latest one of each hash range, which common words keep hitting."""

    latest: tuple[LanguageModel, WordScorer] | None = None

    def __init__(self, model: LanguageModel, bits: int = 19):
        self.table, self.chances, self.shift = PieceTable(model.pieces), model.chances, np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.scores = np.zeros((1 << bits, len(model.languages)))

    @classmethod
    def of(cls, model: LanguageModel) -> WordScorer:
        if cls.latest is None or cls.latest[0] is not model:
            cls.latest = model, cls(model)
        return cls.latest[1]

    def score(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slots = (hashes >> self.shift).astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        scores = self.scores[slots]
        if len(new):
            scores[new] = Lattice(self.table, (data, starts[new], ends[new])).word_scores(self.chances)
            self.scores[slots[new]] = scores[new]
            # Words that share a slot: the entry that was written last counts.
            self.keys[slots[new]] = hashes[new]
        return scores


def predict_language(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's share of the text's probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    when the model knows no language. Every row is kept, whole texts are read.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    columns = df.columns if keep is None else keep

    def make(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        data, bounds = column_bytes(column)
        hashes, rows, starts, ends = hashed_words(data, bounds)
        _, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        logs = np.zeros((max(1, len(known.languages)), len(column)))
        if known.languages and len(first):
            scores = WordScorer.of(known).score(hashes[first], data, starts[first], ends[first])
            logs = np.stack([np.bincount(rows, scores[at, k], minlength=len(column)) for k in range(scores.shape[1])])
        best = logs.argmax(axis=0)
        share = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
        return [pa.array(np.array(known.languages or [UNDETERMINED], object)[best]), pa.array(share)]

    lettered = df.withColumn("__lettered", F.coalesce(F.col(quoted(text)).rlike(r"\p{L}"), F.lit(False)))
    # Pieces were learnt from lower-cased texts, letters beyond A-Z included.
    lowered = lettered.withColumn("__lowered", F.lower(F.col(quoted(text))))
    scored = add_columns(lowered, "__lowered", "lang_pred string, score double", make, [*columns, "__lettered"], SLICE_BYTES)
    sure = F.col("__lettered") & F.lit(bool(model.languages))
    return scored.withColumns({"lang_pred": F.when(sure, F.col("lang_pred")).otherwise(UNDETERMINED),
                               "score": F.when(sure, F.col("score")).otherwise(0.0)}).drop("__lettered")
