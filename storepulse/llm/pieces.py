"""Every occurrence of a vocabulary's pieces in a set of words, found with numpy."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np

from storepulse.llm.text import BYTE_VALUES, MULTIPLIER, HashIndex, mix


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file (one base64 piece and its id a line), by id."""
    with open(path, "rb") as lines:
        ranked = {int(number): base64.b64decode(piece) for piece, number in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class PieceTable:
    """Finds pieces by the hash of their bytes.

    All prefixes of the pieces are kept, so a search from a position stops at
    the first length with which no piece begins.
    """

    def __init__(self, pieces: list[bytes]):
        prefixes = {piece[:n]: -1 for piece in pieces for n in range(1, len(piece) + 1)}
        prefixes.update((piece, i) for i, piece in enumerate(pieces) if piece)
        width = max(map(len, prefixes))
        text = np.zeros((len(prefixes), width), np.uint8)
        lengths = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
        text[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(prefixes), np.uint8)
        keys = np.zeros(len(prefixes), np.uint64)
        for n in range(width):
            longer = lengths > n
            keys[longer] = keys[longer] * MULTIPLIER + BYTE_VALUES[text[longer, n]]
        keys = mix(keys)
        order = np.argsort(keys)
        self.index = HashIndex(keys[order])
        self.values = np.append(np.fromiter(prefixes.values(), np.int32, len(prefixes))[order], np.int32(-1))

    def matches(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Occurrences of pieces inside the words ``text[starts:ends]``, which lie side by side.

        Yields (start, end, piece) arrays once for each distance of the end from its
        word's start, in ascending order; within one, shorter pieces come first.
        """
        word_start = np.repeat(starts, ends - starts).astype(np.int32)
        word_end = np.repeat(ends, ends - starts).astype(np.int32)
        at = np.arange(len(text), dtype=np.int32)
        state = np.zeros(len(text), np.uint64)
        found, length = [], 0
        while len(at):
            state = state * MULTIPLIER + BYTE_VALUES[text[at + length]]
            length += 1
            index = self.index.find(mix(state))
            pieces = self.values[index]
            whole = pieces >= 0
            found.append((at[whole], at[whole] + np.int32(length), pieces[whole]))
            on = (index < len(self.values) - 1) & (at + length < word_end[at])
            at, state = at[on], state[on]
        if not found:
            return
        begin, end, piece = (np.concatenate(x) for x in zip(*found))
        reach = end - word_start[begin]
        order = np.argsort(reach.astype(np.uint16) if reach.max(initial=0) < 65536 else reach, kind="stable")
        begin, end, piece, reach = begin[order], end[order], piece[order], reach[order]
        cuts = np.flatnonzero(np.diff(reach)) + 1
        yield from zip(np.split(begin, cuts), np.split(end, cuts), np.split(piece, cuts))
