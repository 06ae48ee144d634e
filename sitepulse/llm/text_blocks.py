"""Vectorised access to the texts of an Arrow batch, shared by the text operators.

Texts are handled as one UTF-8 byte buffer per block of documents, so that
words, hashes and n-grams come from a few numpy passes instead of a Python loop
per document.  A block holds whole documents and about ``BLOCK_BYTES`` bytes,
which bounds a task's memory by the longest document, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

#: Byte classes of words: anything but white space, and letters or digits only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

#: Maps the bytes of A-Z to a-z and keeps all others.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Rows ``first`` to ``last`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte bounds of each word; words of text i are ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Cut a string column into blocks; null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def words(block: Block, letters: np.ndarray) -> Words:
    """Maximal runs of bytes of the class ``letters``; a word never crosses two texts."""
    inside = letters[block.data]
    before = np.zeros(len(inside), dtype=bool)
    before[1:] = inside[:-1]
    before[block.offsets[:-1][block.offsets[:-1] < len(inside)]] = False
    after = np.zeros(len(inside), dtype=bool)
    after[:-1] = inside[1:]
    filled = block.offsets[1:][np.diff(block.offsets) > 0]
    after[filled - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class PrefixHash:
    """Prefix polynomial hashes of a byte buffer: any substring's hash in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(block: Block, found: Words, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words (A-Z folded if ``lower``)."""
    return mix(PrefixHash(LOWER[block.data] if lower else block.data).of(found.starts, found.ends))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes, by the run's first word."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    return mix(out)
