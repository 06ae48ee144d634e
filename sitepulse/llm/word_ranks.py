"""Words as numbers, and the suffix order of word sequences by prefix doubling."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from sitepulse.llm.text_blocks import NOT_SPACE, Block, Words, words


def numbered_words(block: Block) -> tuple[Words, np.ndarray, pa.Array]:
    """The words between white space, a number for each, and the distinct words by number.

    Words have the same number only if they are the same, byte by byte.
    """
    found = words(block, NOT_SPACE)
    ends = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    inside = block.data[NOT_SPACE[block.data]]
    packed = pa.Array.from_buffers(pa.large_binary(), len(found.starts), [None, pa.py_buffer(ends), pa.py_buffer(inside)])
    coded = packed.dictionary_encode()
    return found, coded.indices.to_numpy(), coded.dictionary


def hashed_words(block: Block) -> tuple[Words, np.ndarray]:
    """The words between white space and a 64-bit hash of each."""
    found, numbers, distinct = numbered_words(block)
    if not len(numbers):
        return found, np.zeros(0, np.uint64)
    return found, pd.util.hash_array(distinct.to_numpy(zero_copy_only=False))[numbers]


class WordRanks:
    """Ranks of all prefixes of a sequence's suffixes whose length is a power of two.

    ``levels[k][i]`` is the rank of the 2**k symbols from place i on, equal only
    for equal ones.  The sequence must end with a symbol that occurs once.  With
    ``longest``, doubling stops once prefixes of that length are told apart.
    """

    def __init__(self, symbols: np.ndarray, longest: int | None = None) -> None:
        count = len(symbols)
        order = np.argsort(symbols, kind="stable")
        rank = self._ranked(symbols, order)
        self.levels = [rank]
        step = 1
        while count and rank[order[-1]] < count - 1 and (longest is None or step < longest):
            after = np.zeros(count, dtype=np.int64)
            after[:-step] = rank[step:] + 1
            pairs = rank.astype(np.int64) * (count + 1) + after
            order = np.argsort(pairs, kind="stable")
            rank = self._ranked(pairs, order)
            self.levels.append(rank)
            step *= 2
        self.order = order

    @staticmethod
    def _ranked(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
        ranked = keys[order]
        rank = np.empty(len(keys), dtype=np.int32)
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]])) if len(keys) else 0
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols on which the suffixes at places a and b agree (a differs from b)."""
        size = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            size += (level[a + size] == level[b + size]).astype(np.int64) << k
        return size

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of symbols on which the sequence agrees just before places a < b."""
        size = np.zeros(len(a), dtype=np.int64)
        for k in reversed(range(len(self.levels))):
            level, first = self.levels[k], a - size - (1 << k)
            equal = (first >= 0) & (level[np.maximum(first, 0)] == level[np.maximum(b - size - (1 << k), 0)])
            size += equal.astype(np.int64) << k
        return size
