"""Numpy views of Arrow text columns: raw bytes, bounded slices and hashed words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text bytes handled at once inside a task; keeps the temporary arrays small
# whatever the size of a batch.
SLICE_BYTES = 2 << 20

# Arithmetic modulo 2**64 with an odd multiplier; letters go through a fixed
# random table first, so that similar texts do not give related hashes.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z in lower case."""
    return _LOWER[data]


class HashIndex:
    """Finds 64-bit keys in a fixed set through a table of their leading bits."""

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct and sorted."""
        self.keys = np.append(keys, np.uint64(0))
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        buckets = np.arange(1 << bits, dtype=np.uint64) << self.shift
        self.first = np.append(np.searchsorted(keys, buckets), len(keys)).astype(np.int32)
        self.deepest = int(np.diff(self.first).max())

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or the number of known keys for one that isn't there."""
        bucket = (keys >> self.shift).astype(np.int64)
        at, end = self.first[bucket], self.first[bucket + 1]
        found = np.full(len(keys), len(self.keys) - 1, np.int32)
        left = np.flatnonzero(at < end)
        for step in range(self.deepest):
            here = at[left] + step
            hit = self.keys[here] == keys[left]
            found[left[hit]] = here[hit]
            left = left[~hit & (here + 1 < end[left])]
        return found


@lru_cache(maxsize=2)
def _powers(size: int) -> np.ndarray:
    out = np.full(size, MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int) -> np.ndarray:
    """The multiplier's powers from 0 to ``size`` - 1 or more."""
    return _powers(1 << max(8, int(size - 1).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), bounds


def row_slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes each, or of one longer row."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def hashed_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a run of rows, lower-cased in A-Z and split at ASCII white space.

    ``bounds`` are the rows' offsets into ``data``. ``letters`` tells for each byte
    whether it belongs to words, where they split elsewhere. Returns each word's 64-bit
    hash, its row (from 0), and its start and end offsets.
    """
    base = bounds[0]
    raw = _LOWER[data[base:bounds[-1]]]
    inside = letters[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = (bounds[1:-1] - base)[(bounds[1:-1] < bounds[-1])]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    spans = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, spans)
    values = BYTE_VALUES[raw[starts[0]:]] * powers(int(spans.max()))[place]
    values[~inside[starts[0]:]] = 0
    lengths = np.add.reduceat(inside[starts[0]:], starts - starts[0], dtype=np.int64)
    hashes = mix(np.add.reduceat(values, starts - starts[0]) + lengths.astype(np.uint64))
    rows = np.searchsorted(bounds - base, starts, side="right") - 1
    return hashes, rows, starts + base, starts + base + lengths


def quoted(name: str) -> str:
    """A column name that may hold dots or back-ticks, ready for an expression."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(df: DataFrame, column: str, added: str, make: Callable[[pa.Array], list[pa.Array]],
                keep: list[str] | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with columns that ``make`` derives from one column, a bounded slice of rows at a time.

    ``added`` lists the new columns as DDL; they replace columns of the same name.
    ``keep`` names the columns to return besides (all by default). Rows stay in place,
    so nothing is shuffled.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    rest = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*map(quoted, rest), F.col(quoted(column)).alias("__input"))
    names, kinds = [*rest, *new.names], to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = column_bytes(batch.column(batch.num_columns - 1))
            for first, last in row_slices(bounds, slice_bytes):
                part = batch.slice(first, last - first)
                made = [x.cast(k) for x, k in zip(make(part.column(part.num_columns - 1)), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[:-1], *new.fields]))
