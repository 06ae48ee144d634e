"""Remove long strings that occur earlier in the corpus, by a sparse suffix sort.

Every string of ``LENGTH`` bytes has an anchor: the ``GRAM``-byte piece in it with
the smallest hash.  Equal strings have equal anchors at the same place, so only
the surroundings of anchors that occur more than once need comparing.  Those
that are alike as a whole are settled by their hash.  The others are suffix
sorted, and the common extensions of neighbours show which strings repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructField as Field

from sitepulse.llm.staging import staged
from sitepulse.llm.suffix_sort import Suffixes
from sitepulse.llm.text_blocks import Block, PrefixHash, blocks, mix

LENGTH = 100
GRAM = 32

#: Surroundings of one anchor that a task sorts at once, in some 100 MB of memory.
#: Of anchors with more, the strings are compared one by one.
CROWD = 50_000

_LONG, _INT = T.LongType(), T.IntegerType()


def _anchors(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: text, first start, count, anchor, hashes.

    Starts and anchors are offsets in the block.  The two hashes are of the
    anchor's piece and of all that the run's strings cover.
    """
    size = len(block.data)
    window = LENGTH - GRAM + 1
    if size < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    hashes = PrefixHash(block.data)
    at = np.arange(size - GRAM + 1)
    grams = mix(hashes.of(at, at + GRAM))
    least = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    span = 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: span - window], least[window - span :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))[: len(anchor)]
    start = np.flatnonzero(at[: len(anchor)] + LENGTH <= block.offsets[text + 1])
    text, anchor = text[start], anchor[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    text, start, anchor = text[first], start[first], anchor[first]
    covered = mix(hashes.of(start, start + count + LENGTH - 1) + count.astype(np.uint64))
    return text, start, count, anchor, grams[anchor], covered


def _anchor_rows(documents: DataFrame) -> DataFrame:
    """(doc_id, start, count, shift, gram, around): the runs of every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                text, start, count, anchor, gram, around = _anchors(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(text + block.first)),
                        pa.array((start - block.offsets[text]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array((anchor - start).astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array(around.view(np.int64)),
                    ],
                    names=["doc_id", "start", "count", "shift", "gram", "around"],
                )

    rows = documents.select("doc_id", "text")
    ints = [Field(c, _INT) for c in ("start", "count", "shift")]
    schema = T.StructType([rows.schema["doc_id"], *ints, Field("gram", _LONG), Field("around", _LONG)])
    return rows.mapInArrow(find, schema)


def _with_bytes(texts: DataFrame) -> DataFrame:
    """Add to each listed run the bytes that its strings cover."""
    run = texts.select("doc_id", "text", "runs").schema
    fields = run["runs"].dataType.elementType.fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            flat = runs.flatten()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            start, count = (flat.field(c).to_numpy() for c in ("start", "count"))
            raw = [t.encode() for t in batch.column(1).to_pylist()]
            covered = [raw[i][s : s + n + LENGTH - 1] for i, s, n in zip(owner, start, count, strict=True)]
            columns = [flat.field(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), *columns, pa.array(covered, type=pa.binary())],
                names=["doc_id", *[f.name for f in fields], "bytes"],
            )

    schema = T.StructType([run["doc_id"], *fields, Field("bytes", T.BinaryType())])
    return texts.select("doc_id", "text", "runs").mapInArrow(cut, schema)


def _repeats(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first start, end of starts) of strings that an earlier row of the same anchor has.

    Strings that start ``left`` bytes before their anchor are equal if these
    bytes are, and if the anchors' suffixes agree on the rest.  Sorted suffixes
    that agree on so much stand together.
    """
    gram, doc = rows["gram"].to_numpy(), rows["doc_id"].to_numpy()
    start, count, shift = (rows[c].to_numpy().astype(np.int64) for c in ("start", "count", "shift"))
    packed = rows["bytes"].combine_chunks()
    packed = packed.chunk(0) if isinstance(packed, pa.ChunkedArray) else packed
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
    data = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    anchor = offsets[:-1] + shift
    suffixes = Suffixes(data, anchor, offsets[1:])
    order = suffixes.sort(gram)
    agree = np.zeros(len(order) + 1, dtype=np.int64)
    near = np.flatnonzero(gram[order[1:]] == gram[order[:-1]]) + 1
    x, y = order[near - 1], order[near]
    agree[near] = suffixes.verified(x, y, suffixes.common(x, y))
    rank = np.empty(len(order), dtype=np.int64)
    rank[np.lexsort((start + shift, doc))] = np.arange(len(order))
    gone = np.zeros((len(order), LENGTH - GRAM + 3), dtype=bool)
    for left in range(LENGTH - GRAM + 1):
        block = np.cumsum(agree[:-1] < LENGTH - left)
        some = (agree[:-1] >= LENGTH - left) | (agree[1:] >= LENGTH - left)
        at = np.flatnonzero(some & (shift[order] >= left) & (shift[order] - left < count[order]))
        row = order[at]
        key = mix(suffixes.hash.of(anchor[row] - left, anchor[row]) + mix(block[at].astype(np.uint64)))
        by = np.lexsort((rank[row], key))
        later = row[by[1:][key[by[1:]] == key[by[:-1]]]]
        gone[later, shift[later] - left + 1] = True
    turns = np.diff(gone.astype(np.int8), axis=1)
    row, first = np.nonzero(turns > 0)
    return row, start[row] + first, start[row] + np.nonzero(turns < 0)[1]


def _sorted_repeats(rows: DataFrame) -> DataFrame:
    """(doc_id, start, end) of repeated strings, from runs with their bytes."""

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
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

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            row, start, end = _repeats(table)
            ids = table["doc_id"].combine_chunks().take(pa.array(row))
            ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
            yield pa.RecordBatch.from_arrays([ids, pa.array(start), pa.array(end)], names=["doc_id", "start", "end"])

    schema = T.StructType([rows.schema["doc_id"], Field("start", _LONG), Field("end", _LONG)])
    return rows.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, schema)


def _crowded_repeats(rows: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings, one string at a time."""
    string = F.substring("bytes", F.col("i") + 1, LENGTH)
    strings = staged(
        rows.select("doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i")).select(
            F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"),
            F.struct("doc_id", (F.col("start") + F.col("i")).cast("long").alias("start")).alias("at"),
        ),
        "crowded-strings",
    )
    firsts = strings.groupBy("a", "b").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(firsts, ["a", "b"]).where("at > first")
    return later.select("at.doc_id", "at.start", (F.col("at.start") + 1).alias("end"))


def _candidates(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose anchor occurs elsewhere, and those of them to compare byte by byte.

    Of runs with equal surroundings only the first is compared further; the
    column ``first`` tells it.
    """
    rows = _anchor_rows(documents)
    often = rows.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    runs = staged(rows.join(often, "gram"), "runs")
    at = F.struct("doc_id", "start", "count", "shift")
    kinds = staged(runs.groupBy("gram", "around").agg(F.min(at).alias("first"), F.count("*").alias("n")), "surroundings")
    several = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    later = runs.join(kinds.where("n > 1").drop("n"), ["gram", "around"]).where(
        F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")
    )
    unsettled = kinds.join(several, "gram").select("first.*", "gram", "kinds")
    return later.select("doc_id", "start", (F.col("start") + F.col("count")).alias("end")), unsettled


def repeated_strings(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Starts of strings that occur earlier, and the texts of the documents concerned.

    The first table has (doc_id, start, end): strings of ``LENGTH`` bytes that
    start in this range of byte offsets also start earlier.  The second has
    (doc_id, text) of at least the documents named in the first.
    """
    settled, unsettled = _candidates(documents)
    settled = staged(settled.selectExpr("doc_id", "cast(start as long) start", "cast(end as long) end"), "repeats")
    listed = unsettled.select("doc_id", F.struct("start", "count", "shift", "gram", "kinds").alias("run"))
    own = listed.unionByName(settled.select("doc_id").distinct(), allowMissingColumns=True)
    texts = staged(
        documents.select("doc_id", "text").join(own.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "doc_id"), "texts"
    )
    runs = _with_bytes(texts)
    crowded = staged(runs.where(F.col("kinds") > CROWD), "crowded")
    compared = _sorted_repeats(runs.where(F.col("kinds") <= CROWD))
    found = settled.unionByName(compared)
    if not crowded.isEmpty():
        found = found.unionByName(_crowded_repeats(crowded))
    return found, texts.select("doc_id", "text")


_CUT = [Field("n_bytes", _LONG), Field("n_removed", _LONG), Field("n_spans", _LONG), Field("kept", T.BinaryType())]


def _without(texts: DataFrame) -> DataFrame:
    """Cut the strings that start in ``ranges`` out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                raw = (text or "").encode()
                kept, done, spans = [], 0, 0
                for r in sorted(ranges or [], key=lambda r: r["start"]):
                    if r["start"] > done or not spans:
                        kept.append(raw[done : r["start"]])
                        spans += 1
                    done = max(done, r["end"] + LENGTH - 1)
                kept.append(raw[done:])
                left = b"".join(kept)
                out.append((len(raw), len(raw) - len(left), spans, left))
            columns = [pa.array([o[i] for o in out], type=t) for i, t in enumerate([pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *[f.name for f in _CUT]])

    rows = texts.select("doc_id", "text", "ranges")
    return rows.mapInArrow(cut, T.StructType([rows.schema["doc_id"], *_CUT]))


def without_repeated_text(documents: DataFrame, digest: bool = False) -> DataFrame:
    """What is left of every document: doc_id, n_bytes, n_removed, n_spans and kept (bytes).

    A byte goes if a string of ``LENGTH`` bytes covers it that also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Null texts count as empty; shorter texts stay whole.  With ``digest``,
    ``kept_sha256`` takes the place of the bytes, so unchanged texts don't move.
    """
    kept = F.sha2("kept", 256).alias("kept_sha256") if digest else F.col("kept")
    found, texts = repeated_strings(documents)
    ranges = staged(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "ranges")
    changed = _without(texts.join(ranges, "doc_id")).select("doc_id", "n_bytes", "n_removed", "n_spans", kept)
    whole = documents.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"))
    none = F.lit(0).cast("long")
    rest = whole.select(
        "doc_id", F.octet_length("kept").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), kept
    )
    return rest.join(ranges, "doc_id", "left_anti").unionByName(changed)
