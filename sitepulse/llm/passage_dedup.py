"""Remove passages that also stand elsewhere, by relative Lempel-Ziv parsing.

A passage can only repeat where its anchor does: of the pieces of ``GRAM`` words
in it, the one with the smallest hash.  So the surroundings of anchors that occur
more than once are dealt into reference blocks by anchor, and each is factored
against the block that holds everything it could repeat.  A factor is the
longest stretch that the block has elsewhere; factors of ``LENGTH`` words are
duplicate spans.  As greedy factors may cut a repeated passage in two, those
across a boundary are looked up on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructField as Field

from sitepulse.llm.staging import staged
from sitepulse.llm.text_blocks import Block, blocks, gram_hashes, mix
from sitepulse.llm.word_ranks import WordRanks, hashed_words

#: Words of a passage that counts as repeated, and of its anchor.
LENGTH = 35
GRAM = 12

#: Surroundings of one anchor that a task indexes at once, in some 200 MB of memory.
#: Passages of anchors with more are dealt anew, each by all of its words.
CROWD = 20_000

_LONG, _INT = T.LongType(), T.IntegerType()
_AT = ("doc_id", "text_key")


def _anchors(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of passages that share an anchor: text, first start, count, anchor's hash, hash of all words covered."""
    found, hashes = hashed_words(block)
    count = len(hashes) - LENGTH + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2
    grams = gram_hashes(hashes, GRAM)
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    window, span = LENGTH - GRAM + 1, 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: span - window], least[window - span :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))[:count]
    start = np.flatnonzero(np.arange(count) + LENGTH <= found.bounds[text + 1])
    text, anchor = text[start], anchor[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(start)))
    text, start, anchor = text[first], start[first], anchor[first]
    around = np.zeros(len(first), dtype=np.uint64)
    for i in range(int(size.max(initial=0)) + LENGTH - 1):
        live = i < size + LENGTH - 1
        around[live] = mix(around[live] ^ hashes[start[live] + i]) + np.uint64(i)
    return text, start - found.bounds[text], size, grams[anchor], around


def _anchor_rows(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, count, gram, around): the runs of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                text, start, count, gram, around = _anchors(block)
                own = pa.array(text + block.first)
                numbers = [pa.array(c.astype(np.int32)) for c in (start, count)]
                hashes = [pa.array(c.view(np.int64)) for c in (gram, around)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), *numbers, *hashes],
                    names=[*_AT, "start", "count", "gram", "around"],
                )

    fields = [Field("start", _INT), Field("count", _INT), Field("gram", _LONG), Field("around", _LONG)]
    return texts.mapInArrow(find, T.StructType([texts.schema[c] for c in _AT] + fields))


def _with_words(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, count, gram, kinds, words): listed runs with the hashes of their words."""
    fields = texts.schema["runs"].dataType.elementType.fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                found, hashes = hashed_words(block)
                runs = batch.column(3).slice(block.first, block.last - block.first)
                flat = runs.flatten()
                size = np.diff(runs.offsets.to_numpy())
                text = np.repeat(np.arange(len(size)), size)
                start, count = (flat.field(c).to_numpy().astype(np.int64) for c in ("start", "count"))
                own = pa.array(text + block.first)
                first = found.bounds[text] + start
                covered = [hashes[a : a + n + LENGTH - 1].tobytes() for a, n in zip(first, count, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), *flat.flatten(), pa.array(covered, type=pa.binary())],
                    names=[*_AT, *[f.name for f in fields], "words"],
                )

    schema = T.StructType([*[texts.schema[c] for c in _AT], *fields, Field("words", T.BinaryType())])
    return texts.select(*_AT, "text", "runs").mapInArrow(cut, schema)


def _factored(gram: np.ndarray, count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which passages of a reference block stand in it elsewhere too, by first word.

    ``words`` holds all surroundings one after another, those of run i being
    ``count[i] + LENGTH - 1``; only surroundings of the same anchor are compared.
    """
    size = count + LENGTH - 1
    first = np.cumsum(size + 1) - size - 1
    total = int(size.sum()) + len(size)
    ends = np.concatenate([first[1:], [total]]) - 1
    inside = np.ones(total, dtype=bool)
    inside[ends] = False
    symbols = np.zeros(total, dtype=np.uint64)
    symbols[inside] = mix(words ^ np.repeat(mix(gram.view(np.uint64)), size))
    _, symbols = np.unique(symbols, return_inverse=True)
    symbols[ends] = len(symbols) + np.arange(len(ends))
    index = WordRanks(symbols, longest=64)
    place = np.empty(total, dtype=np.int64)
    place[index.order] = np.arange(total)

    def longest(at: np.ndarray) -> np.ndarray:
        """Longest stretch from each place that the block has elsewhere."""
        best = np.zeros(len(at), dtype=np.int64)
        for step in (-1, 1):
            near = place[at] + step
            some = (near >= 0) & (near < total)
            best[some] = np.maximum(best[some], index.common(at[some], index.order[near[some]]))
        return best

    repeated = np.zeros(total + 1, dtype=np.int64)
    at, end = first, first + size
    while len(at):
        factor = np.maximum(longest(at), 1)
        spans = np.maximum(factor - LENGTH + 1, 0)
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + spans, -1)
        after = at + factor
        across = np.minimum(after, end - LENGTH + 1) - np.maximum(at + spans, at + 1)
        across = np.maximum(across, 0)
        nth = np.arange(across.sum()) - np.repeat(np.cumsum(across) - across, across)
        cut = np.repeat(np.maximum(at + spans, at + 1), across) + nth
        cut = cut[longest(cut) >= LENGTH]
        np.add.at(repeated, cut, 1)
        np.add.at(repeated, cut + 1, -1)
        live = after + LENGTH <= end
        at, end = after[live], end[live]
    return np.cumsum(repeated[:-1]) > 0


def _block_repeats(runs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end): starts of passages that the reference block has elsewhere."""

    def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            gram = batch.column("gram").to_numpy()
            last = int(np.searchsorted(gram, gram[-1]))
            if last or (held and held[-1].column("gram")[-1].as_py() != gram[-1]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield pa.Table.from_batches(held)

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_anchors(batches):
            if not table.num_rows:
                continue
            start, count = (table[c].to_numpy().astype(np.int64) for c in ("start", "count"))
            words = np.frombuffer(b"".join(table["words"].to_pylist()), dtype=np.uint64)
            repeated = _factored(table["gram"].to_numpy(), count, words)
            turns = np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8))
            low, high = np.flatnonzero(turns > 0), np.flatnonzero(turns < 0)
            first = np.cumsum(count + LENGTH) - count - LENGTH
            run = np.searchsorted(first, low, side="right") - 1
            shift = start[run] - first[run]
            ids = [table[c].take(pa.array(run)).combine_chunks() for c in _AT]
            ids = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in ids]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(low + shift), pa.array(high + shift)], names=[*_AT, "start", "end"])

    schema = T.StructType([*[runs.schema[c] for c in _AT], Field("start", _LONG), Field("end", _LONG)])
    return runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(factor, schema)


def _crowded_repeats(runs: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings, one passage at a time."""
    passage = F.substring("words", 8 * F.col("i") + 1, F.lit(8 * LENGTH))
    each = runs.select(*_AT, "start", "words", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i"))
    passages = staged(
        each.select(*_AT, (F.col("start") + F.col("i")).cast("long").alias("start"), F.unhex(F.sha2(passage, 256)).alias("passage")),
        "crowded-passages",
    )
    often = passages.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
    return passages.join(often, "passage").select(*_AT, "start", (F.col("start") + 1).alias("end"))


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end): passages of ``LENGTH`` words from these starts also start elsewhere.

    Surroundings with several exact copies need no parsing: all their passages
    repeat.  One of the copies stays in the block, for others to refer to.
    """
    anchors = staged(_anchor_rows(texts), "anchors")
    met = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    runs = staged(anchors.join(met, "gram"), "met-anchors")
    at = F.struct(*_AT, "start", "count")
    kinds = staged(runs.groupBy("gram", "around").agg(F.min(at).alias("first"), F.count("*").alias("n")), "surroundings")
    copied = runs.join(kinds.where("n > 1").select("gram", "around"), ["gram", "around"])
    copied = copied.select(*_AT, F.col("start").cast("long").alias("start"), (F.col("start") + F.col("count")).cast("long").alias("end"))
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    open_runs = kinds.join(several, "gram").select("first.*", "gram", "kinds")
    listed = open_runs.groupBy(*_AT).agg(F.collect_list(F.struct("start", "count", "gram", "kinds")).alias("runs"))
    words = staged(_with_words(texts.dropDuplicates(_AT).join(listed, list(_AT))), "surrounding-words")
    found = copied.unionByName(_block_repeats(words.where(F.col("kinds") <= CROWD)))
    crowded = words.where(F.col("kinds") > CROWD)
    if not crowded.isEmpty():
        found = found.unionByName(_crowded_repeats(crowded))
    return found


_KEPT = [Field("n_words", _LONG), Field("n_removed", _LONG), Field("kept", T.StringType())]


def _without(texts: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_words, n_removed, kept): texts without the passages that start in ``ranges``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                found = (text or "").encode().split()
                left, done = [], 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                    left += found[done:start]
                    done = max(done, end + LENGTH - 1)
                left += found[done:]
                out.append((len(found), len(found) - len(left), b" ".join(left).decode()))
            columns = [pa.array([o[i] for o in out], type=t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=[*_AT, *[f.name for f in _KEPT]])

    return texts.select(*_AT, "text", "ranges").mapInArrow(cut, T.StructType([*[texts.schema[c] for c in _AT], *_KEPT]))


def without_repeated_passages(documents: DataFrame, digest: bool = False) -> DataFrame:
    """What is left of every row: doc_id, n_words, n_removed and kept (words joined by single spaces).

    A word goes if ``LENGTH`` consecutive words around it also start anywhere
    else, in this text or another; no copy stays.  Repeated rows repeat each
    other's text, so all their passages go.  Shorter texts stay whole; null, empty
    and blank ones have no words.  With ``digest``, ``kept_sha256`` takes the
    place of the words.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = staged(repeated_passages(texts), "repeated-passages")
    ranges = found.groupBy(*_AT).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    same = [texts[c].eqNullSafe(ranges[c]) for c in _AT]
    left = _without(texts.join(ranges, same[0] & same[1], "left").select(texts["*"], "ranges"))
    kept = F.sha2("kept", 256).alias("kept_sha256") if digest else F.col("kept")
    return left.select("doc_id", "n_words", "n_removed", kept)
