"""Find benchmark passages in documents by winnowing.

Of every few consecutive word k-grams the one with the smallest hash is kept as
a fingerprint.  A span of at least ``window`` words that two texts share has a
fingerprint in common, so looking up fingerprints and extending each hit to the
full common span misses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.text_blocks import ALPHANUMERIC, LOWER, Block, blocks, gram_hashes, word_hashes, words

#: Words of a fingerprint.
GRAM = 5


class Items(NamedTuple):
    """Benchmark items as one run of word hashes, with their fingerprints sorted by hash."""

    ids: list[str | None]
    hashes: np.ndarray
    bounds: np.ndarray
    owner: np.ndarray
    prints: np.ndarray
    places: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


class Hits(NamedTuple):
    """Per document: its words and the items found; word spans that items share, by document."""

    words: np.ndarray
    spans: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: list[list[str]]


def _winnowed(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the grams that are the smallest of some ``window`` consecutive ones."""
    count = len(grams) - window + 1
    if count < 1:
        return np.zeros(0, dtype=np.int64)
    least = grams[:count].copy()
    for i in range(1, window):
        np.minimum(least, grams[i : i + count], out=least)
    kept = np.zeros(len(grams), dtype=bool)
    for i in range(window):
        kept[i : i + count] |= grams[i : i + count] == least
    return np.flatnonzero(kept)


def _hashed(block: Block) -> tuple[np.ndarray, np.ndarray]:
    block = block._replace(data=LOWER[block.data])
    found = words(block, ALPHANUMERIC)
    return word_hashes(block, found, lower=False), found.bounds


def index_items(ids: list[str | None], texts: list[str | None], window: int = 10) -> Items:
    """Fingerprints of benchmark items; an item shorter than ``window`` is kept as a whole."""
    parts = [_hashed(block) for block in blocks(pa.array(texts, type=pa.string()))]
    hashes = np.concatenate([h for h, _ in parts] or [np.zeros(0, np.uint64)])
    sizes = np.concatenate([np.diff(b) for _, b in parts] or [np.zeros(0, np.int64)])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    grams = gram_hashes(hashes, GRAM)
    places = _winnowed(grams, window - GRAM + 1)
    places = places[sizes[owner[places]] >= window] if len(places) else places
    order = np.argsort(grams[places], kind="stable")
    short = {}
    for n in range(1, window):
        own = np.flatnonzero(sizes == n)
        if len(own):
            whole = gram_hashes(hashes, n)[bounds[own]]
            by = np.argsort(whole, kind="stable")
            short[n] = whole[by], own[by]
    return Items(ids, hashes, bounds, owner, grams[places][order], places[order], short)


def _matches(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) with ``wanted[i] == known[j]``; ``known`` is sorted."""
    low = np.searchsorted(known, wanted, side="left")
    low_in = np.minimum(low, max(len(known) - 1, 0))
    some = np.flatnonzero(known[low_in] == wanted) if len(known) else np.zeros(0, np.int64)
    count = np.searchsorted(known, wanted[some], side="right") - low[some]
    i = np.repeat(some, count)
    return i, low[i] + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)


def _extent(a: np.ndarray, at: np.ndarray, a_room: np.ndarray, b: np.ndarray, bt: np.ndarray, b_room: np.ndarray, step: int, most: int) -> np.ndarray:
    """Equal words from ``at`` and ``bt`` on in direction ``step``, within the room of both texts."""
    size = np.zeros(len(at), dtype=np.int64)
    going = np.ones(len(at), dtype=bool)
    for i in range(most):
        going = going & (i < a_room) & (i < b_room)
        x = np.where(going, at + step * i, 0)
        y = np.where(going, bt + step * i, 0)
        going &= a[x] == b[y]
        size += going
    return size


def find_items(block: Block, items: Items, window: int = 10) -> Hits:
    """Every occurrence of ``window`` consecutive item words in the texts of a block."""
    hashes, bounds = _hashed(block)
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    grams = gram_hashes(hashes, GRAM)
    places = _winnowed(grams, window - GRAM + 1)
    i, j = _matches(grams[places], items.prints)
    at, to = places[i], items.places[j]
    mine, theirs = owner[at], items.owner[to]
    left = _extent(hashes, at - 1, at - bounds[mine], items.hashes, to - 1, to - items.bounds[theirs], -1, window - GRAM)
    right = _extent(hashes, at, bounds[mine + 1] - at, items.hashes, to, items.bounds[theirs + 1] - to, 1, window)
    long = left + right >= window
    starts, ends, found = [(at - left)[long]], [(at + right)[long]], [theirs[long]]
    for n, (whole, item) in items.short.items():
        i, j = _matches(gram_hashes(hashes, n), whole)
        inside = i + n <= bounds[owner[i] + 1]
        starts.append(i[inside])
        ends.append(i[inside] + n)
        found.append(item[j[inside]])
    start, end, item = np.concatenate(starts), np.concatenate(ends), np.concatenate(found)
    depth = np.cumsum(np.bincount(start, minlength=len(hashes) + 1) - np.bincount(end, minlength=len(hashes) + 1))
    inside = depth[:-1] > 0
    goes_on = np.zeros(len(hashes) + 1, dtype=bool)
    goes_on[1:-1] = inside[1:] & inside[:-1] & (owner[1:] == owner[:-1])
    first, last = np.flatnonzero(inside & ~goes_on[:-1]), np.flatnonzero(inside & ~goes_on[1:]) + 1
    listed: list[list[str]] = [[] for _ in range(texts)]
    for pair in np.unique(owner[start] * len(items.ids) + item) if len(start) else ():
        name = items.ids[int(pair) % len(items.ids)]
        if name is not None and name not in listed[int(pair) // len(items.ids)]:
            listed[int(pair) // len(items.ids)].append(name)
    spans = np.bincount(owner[first], minlength=texts)
    return Hits(np.diff(bounds), spans, first - bounds[owner[first]], last - bounds[owner[first]], listed)


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(_SPAN)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _scan(documents: DataFrame, items: Items, window: int) -> DataFrame:
    """Add n_words, hits and items to rows of doc_id and text."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = find_items(block, shared.value, window)
                bounds = np.concatenate([[0], np.cumsum(found.spans)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(found.starts), pa.array(found.ends)], names=["start", "end"])
                rows = batch.slice(block.first, block.last - block.first)
                added = [
                    pa.array(found.words),
                    pa.ListArray.from_arrays(pa.array(bounds), pairs),
                    pa.array(found.items, type=pa.list_(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, *_FOUND.names])

    return documents.mapInArrow(scan, T.StructType([*documents.schema.fields, *_FOUND.fields]))


def _item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Benchmark rows in blocks of bounded size."""
    ids: list[str | None] = []
    texts: list[str | None] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16_000_000
) -> DataFrame:
    """Per document: n_words, n_hit (words inside a shared span) and the items found.

    The benchmark is the query set: it is broadcast in blocks of about
    ``block_bytes`` characters and each block is looked up in all documents, so
    documents are never shuffled for it.  A null or empty text has no words; an
    item shorter than ``window`` words must occur as a whole; items without an
    id count as hits but are not listed.  Repeated rows are reported each.
    """
    rows = documents.select("doc_id", "text")
    parts = [
        _scan(rows, index_items(ids, texts, window), window).withColumn("text", F.xxhash64("text"))
        for ids, texts in _item_blocks(benchmark, block_bytes)
    ]
    found = parts[0]
    if len(parts) > 1:
        found = (
            reduce(DataFrame.unionAll, parts)
            .groupBy("doc_id", "text", "n_words")
            .agg(
                F.flatten(F.collect_set("hits")).alias("hits"),
                F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
                F.explode(F.sequence(F.lit(1), (F.count("*") / len(parts)).cast("int"))).alias("copy"),
            )
        )
    return found.select("doc_id", "n_words", _covered(F.array_sort("hits")).alias("n_hit"), "items", "hits")


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(seen["end"], span["start"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["total"] + new).alias("total"))

    return F.aggregate(spans, start, add, lambda seen: seen["total"])


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination report: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    listed = F.array_join(F.array_sort("items"), ",")
    return benchmark_overlap(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share no span with the benchmark, columns unchanged."""
    found = benchmark_overlap(documents, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
