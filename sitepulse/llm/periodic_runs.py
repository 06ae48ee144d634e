"""Find stretches of words that repeat with a period, by a branching-tandem test.

A run is a stretch in which words one period apart are the same, at least two
periods long.  The last square in it, two equal halves side by side, branches:
the word after it differs from the one a period before.  Both halves then start
suffixes of one interval of the suffix array, in different children of it.  So it
is enough to look, for the suffixes of all children but the largest, whether
the suffix one interval depth away lies in the interval too.  Rotating such a
square to the left as far as words agree gives its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.text_blocks import Block, blocks, gram_hashes, mix
from sitepulse.llm.word_ranks import WordRanks, numbered_words

#: Fewest words of a run.
MIN_WORDS = 12

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


class Runs(NamedTuple):
    """Runs by text, start and period; starts count from the text's first word."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _repeating_places(numbers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words that lie in a piece of half the shortest run's length found twice in their text.

    All words of a run do, as every piece of it occurs again a period away.
    """
    size = MIN_WORDS // 2
    if len(numbers) < size:
        return np.zeros(0, np.int64)
    grams = gram_hashes(mix(numbers.astype(np.uint64) + np.uint64(1)), size)
    first = np.flatnonzero(owner[: len(grams)] == owner[size - 1 :])
    keys = mix(grams[first] ^ mix(owner[first].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(first), dtype=bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    turns = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(turns, first[twice], 1)
    np.add.at(turns, first[twice] + size, -1)
    return np.flatnonzero(np.cumsum(turns[:-1]))


def _intervals(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffix of the interval that each boundary ``at`` splits.

    ``common[r]`` is the common prefix of the suffixes r - 1 and r; an interval
    reaches as far as these are no shorter than at its boundary.
    """
    least = [common]
    while 2 << len(least) <= 2 * len(common):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    depth = common[at]
    low, high = at - 1, at.copy()
    for k in reversed(range(len(least))):
        table, last = least[k], len(least[k]) - 1
        left = low - (1 << k) + 1
        low = np.where((left >= 1) & (table[np.maximum(left, 0)] >= depth), low - (1 << k), low)
        right = high + 1
        high = np.where((right <= last) & (table[np.minimum(right, last)] >= depth), high + (1 << k), high)
    return low, high


def _branching_squares(symbols: np.ndarray, ranks: WordRanks) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of squares that are followed by another word than their own first."""
    order, place = ranks.order, ranks.levels[-1]
    common = np.zeros(len(order), dtype=np.int64)
    common[1:] = ranks.common(order[:-1], order[1:])
    at = np.flatnonzero(common)
    low, high = _intervals(common, at)
    by = np.lexsort((at, common[at], low))
    at, low, high = at[by], low[by], high[by]
    depth = common[at]
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (low[1:] != low[:-1]) | (depth[1:] != depth[:-1])
    closes = np.append(opens[1:], True) if len(at) else opens
    interval = np.cumsum(opens) - 1
    until = np.where(closes, high + 1, np.append(at[1:], 0)) if len(at) else at
    child = np.concatenate([low[opens], at])
    size = np.concatenate([at[opens] - low[opens], until - at])
    of = np.concatenate([interval[opens], interval])
    by = np.lexsort((size, of))
    smaller = by[:-1][of[by[1:]] == of[by[:-1]]]
    first = np.flatnonzero(opens)[of[smaller]]
    each = np.repeat(np.arange(len(smaller)), size[smaller])
    nth = np.arange(len(each)) - np.repeat(np.cumsum(size[smaller]) - size[smaller], size[smaller])
    suffix = order[child[smaller][each] + nth]
    depth, low, high = depth[first][each], low[first][each], high[first][each]
    found = []
    for square, other in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        inside = (other >= 0) & (other < len(order))
        rank = place[np.where(inside, other, 0)]
        inside &= (rank >= low) & (rank <= high)
        start, period = square[inside], depth[inside]
        branches = symbols[start + period] != symbols[start + 2 * period]
        found.append((start[branches], period[branches]))
    return np.concatenate([found[0][0], found[1][0]]), np.concatenate([found[0][1], found[1][1]])


def find_runs(block: Block) -> Runs:
    """All runs of the block's texts, each with its smallest period."""
    found, numbers, _ = numbered_words(block)
    owner = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    kept = _repeating_places(numbers, owner)
    if not len(kept):
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)))
    gap = np.ones(len(kept), dtype=bool)
    gap[:-1] = (kept[1:] != kept[:-1] + 1) | (owner[kept[1:]] != owner[kept[:-1]])
    to = np.arange(len(kept)) + np.cumsum(gap) - gap
    total = len(kept) + int(gap.sum())
    distinct = int(numbers.max()) + 1
    symbols = np.arange(total, dtype=np.int64) + distinct * len(found.bounds)
    symbols[to] = owner[kept] * distinct + numbers[kept]
    word = np.zeros(total, dtype=np.int64)
    word[to] = kept
    ranks = WordRanks(symbols)
    square, period = _branching_squares(symbols, ranks)
    start = square - ranks.common_before(square, square + period)
    length = square + 2 * period - start
    long = length >= MIN_WORDS
    start, length, period = start[long], length[long], period[long]
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.ones(len(by), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    by = np.lexsort((period, start))
    start, length, period = word[start[by]], length[by], period[by]
    return Runs(owner[start], start - found.bounds[owner[start]], length, period)


def _collapsed(text: str | None, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    """The words of a text without the repeats in its runs, joined by single spaces."""
    found = (text or "").encode().split()
    if len(start):
        turns = np.zeros(len(found) + 1, dtype=np.int64)
        np.add.at(turns, start + period, 1)
        np.add.at(turns, start + length, -1)
        found = [found[i] for i in np.flatnonzero(np.cumsum(turns[:-1]) == 0)]
    return b" ".join(found).decode()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed text of every row.

    ``runs`` lists (start, length, period) in words, by start and period: every
    stretch of ``MIN_WORDS`` words or more, and two periods or more, that no
    neighbouring word continues.  ``collapsed`` keeps the first period of each
    run and the words outside of runs, joined by single spaces; a word goes if
    any run repeats it.  Rows are judged one by one, so repeated rows and ids
    each give a row.  Null, empty and blank texts have no runs and collapse to
    an empty text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                runs = find_runs(block)
                count = block.last - block.first
                bounds = np.searchsorted(runs.text, np.arange(count + 1))
                fields = [pa.array(c) for c in runs[1:]]
                texts = batch.column(1).slice(block.first, count).to_pylist()
                left = [
                    _collapsed(text, *(c[a:b] for c in runs[1:]))
                    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, count),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(fields, RUN.names)),
                        pa.array(left, type=pa.string()),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    rows = documents.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return rows.mapInArrow(find, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, number of runs, the longest one and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts as longest, then the one of the
    smallest period; without runs its columns are null.
    """
    listed = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n"))
    )
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    found = periodic_runs(documents).select("*", longest.alias("longest"))
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
