"""Finds benchmark passages in documents, also where single words were replaced.

Texts are hashed through two masks of four words, one of them with a gap. However
a fifth of a passage's words is replaced, some mask still sees only equal words.
Where such hits lie on one alignment of a document and a benchmark item, the two are
compared word for word, and every stretch that agrees well enough is a passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import quoted

# Word offsets that each mask looks at. With a fifth of the words replaced anywhere, a passage
# of nine words or more has a hit, and one of 13 or more has three.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4))
LONG_PASSAGE, LONG_HITS = 13, 3
# Items with fewer words are looked up whole, or but for one word if that leaves enough of them equal.
SHORT_ITEM = 9
# Most benchmark hashes that are sent to every executor, about 50 MB; more are joined by shuffle.
BROADCAST_HASHES = 1_000_000


def words_of(text: str) -> Column:
    """Hashes of the lower-cased words between ASCII white space; none for a null text."""
    words = F.split(F.lower(F.coalesce(F.col(quoted(text)), F.lit(""))), r"[ \t-\r]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _hashes(rows: DataFrame, key: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """(key, place, hash) for each mask at every place of a row's ``words`` where it fits."""
    offsets = sorted(set().union(*masks))
    windows = rows.select(key, F.posexplode(F.arrays_zip(
        *(F.slice("words", o + 1, F.size("words")).alias(f"w{o}") for o in offsets))).alias("place", "at"))
    # The mask itself is hashed as well, as the number with its bits.
    masked = F.array(*(F.when(F.col(f"at.w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(sum(1 << o for o in mask)), *(F.col(f"at.w{o}") for o in mask)))
                       for mask in masks))
    return windows.select(key, "place", F.explode(masked).alias("hash")).where("hash is not null")


def short_masks(size: int, share: float) -> list[tuple[int, ...]]:
    """Masks that find a whole item of a few words of which a ``share`` is equal."""
    whole = tuple(range(size))
    one_off = size > 2 and size - 1 >= round(size * share, 9)
    return [whole[:i] + whole[i + 1:] for i in whole] if one_off else [whole]


def agreeing_stretches(same: Column, least: Column, share: float) -> Column:
    """(first, end) of the stretches of ``least`` or more places of which a ``share`` is true, from the left on.

    Each reaches as far as the share allows, and begins and ends with a true place unless
    it would get too short. They don't overlap, and no stretch beside them is left.
    """
    # A stretch has the share if the running score is no lower behind it than before it.
    unit = 10**9
    lost = round(share * unit)
    grow = lambda score: F.aggregate(score, F.array(F.lit(0).cast("long")), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))
    scores = grow(F.transform(same, lambda s: F.when(s, F.lit(unit - lost)).otherwise(F.lit(-lost)).cast("long")))
    # The highest score from each place on.
    ahead = F.reverse(F.aggregate(F.reverse(scores), F.array().cast("array<long>"), lambda highest, x: F.array_append(
        highest, F.greatest(x, F.try_element_at(highest, F.greatest(F.size(highest), F.lit(1)))))))

    def search(row: Column) -> Column:
        same, scores, ahead, least = row["same"], row["scores"], row["ahead"], row["least"]
        fits = lambda i: F.coalesce(F.get(ahead, i + least) >= F.get(scores, i), F.lit(False))

        def add(found: Column, i: Column) -> Column:
            free = F.coalesce(F.try_element_at(found, F.greatest(F.size(found), F.lit(1)))["end"] <= i, F.lit(True))
            reach = F.size(F.filter(ahead, lambda score: score >= F.get(scores, i))) - 1
            end = reach + 1 - F.array_position(F.reverse(F.slice(same, i + 1, reach - i)), True).cast("int")
            stretch = F.struct(i.alias("first"), F.greatest(i + least, end).alias("end"))
            return F.when(free & fits(i) & (F.get(same, i) | ~fits(i + 1)), F.array_append(found, stretch)).otherwise(found)

        return F.aggregate(F.sequence(F.lit(0), F.size(same) - least), F.array().cast("array<struct<first:int,end:int>>"), add)

    row = F.struct(same.alias("same"), scores.alias("scores"), ahead.alias("ahead"), least.alias("least"))
    return F.flatten(F.transform(F.array(row), search))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                       text: str = "text", least_words: int = 13, least_equal: float = 0.8) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns doc_id, item_id, first_word (from 0, in the document), n_words and n_equal. A
    passage has ``least_words`` words or the whole item, and at least ``least_equal`` of them
    are equal at their places; of items under nine words, at most one is replaced. Where a
    document and an item stop agreeing, a passage ends and another one can follow. Empty and
    null texts have no passages. A passage that a document repeats is listed each time.
    """
    documents = docs.select(F.col(quoted(doc_id)).alias("doc_id"), words_of(text).alias("words"))
    items = benchmark.select(F.col(quoted(item_id)).alias("item_id"), words_of(text).alias("words")).dropDuplicates(["item_id", "words"])
    items = items.withColumn("item", F.xxhash64("item_id", "words"))
    size = F.size("words")
    sizes = sorted(r[0] for r in items.where((size > 0) & (size < SHORT_ITEM)).select(size).distinct().collect())
    seeds = _hashes(items.where(size >= SHORT_ITEM), "item", [*MASKS])
    for n in sizes:
        seeds = seeds.union(_hashes(items.where(size == n), "item", short_masks(n, least_equal)))
    seeds = seeds.join(items.select("item", F.least(F.lit(least_words), size).alias("least")), "item").select(
        "item", "least", F.col("place").alias("item_place"), "hash")
    if seeds.count() <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    masks = sorted({*MASKS, *(mask for n in sizes for mask in short_masks(n, least_equal))})
    hits = (_hashes(documents, "doc_id", masks).join(seeds, "hash").groupBy("doc_id", "item", "least", (F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.count("*").alias("hits")).where((F.col("hits") >= LONG_HITS) | (F.col("least") < LONG_PASSAGE)))
    pairs = hits.join(documents, "doc_id").join(items.select("item", "item_id", F.col("words").alias("item_words")), "item")
    # The part of the item that lies within the document.
    pairs = pairs.withColumns({"begin": F.greatest(F.lit(0), -F.col("shift")), "stop": F.least(F.size("item_words"), F.size("words") - F.col("shift"))})
    compared = pairs.where("stop - begin >= least").select("doc_id", "item_id", "least", (F.col("begin") + F.col("shift")).alias("start"), F.expr(
        "transform(sequence(begin, stop - 1), i -> words[i + shift] = item_words[i])").alias("same"))
    return (compared.select("doc_id", "item_id", "start", "same", F.inline(agreeing_stretches(F.col("same"), F.col("least"), least_equal)))
            .select("doc_id", "item_id", (F.col("start") + F.col("first")).alias("first_word"), (F.col("end") - F.col("first")).alias("n_words"),
                    F.expr("size(filter(slice(same, first + 1, end - first), s -> s))").alias("n_equal")))
