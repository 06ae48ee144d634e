"""Near-duplicate documents by a parity-sketch join.

A document is the set of its word shingles.  Shingles are dealt into pieces by
their hash and each piece is the XOR of its shingles, so a piece differs only if
a shingle in it does.  Two sets as alike as asked differ in fewer shingles than
there are pieces, hence agree in some piece (pigeonhole).  Documents are joined
on equal pieces within a band of sizes; a bit sketch, whose Hamming distance is
never above the symmetric difference, rules out most other pairs, and the exact
similarity of the shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sitepulse.llm.components import connected_components
from sitepulse.llm.staging import staged
from sitepulse.llm.text_blocks import LOWER, NOT_SPACE, Block, blocks, gram_hashes, mix, word_hashes, words

#: Words of a shingle, and the similarity in percent from which documents link.
SHINGLE = 5
PERCENT = 75

#: Pieces used of each document.  Sets up to this size have a piece for every
#: shingle.  Of larger ones, two that just link agree in each piece with a
#: chance of over a third, so once in 10**6 times in fewer than ``AGREED``.
PIECES = 64
AGREED = 6

#: 64-bit words of the bit sketch, and words of the fine one for each 128 shingles.
SKETCH = 8
FINE = 8


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and their bounds per text.

    A text of fewer words than a shingle has one shingle, all its words; a text
    without words has none.
    """
    block = block._replace(data=LOWER[block.data])
    found = words(block, NOT_SPACE)
    hashes = word_hashes(block, found, lower=False)
    size = np.diff(found.bounds)
    owner = np.repeat(np.arange(len(size)), np.maximum(size - SHINGLE + 1, 0))
    nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
    grams, of = gram_hashes(hashes, SHINGLE)[found.bounds[owner] + nth] if len(owner) else hashes[:0], owner
    for n in range(1, SHINGLE):
        short = np.flatnonzero(size == n)
        if len(short):
            grams = np.concatenate([grams, gram_hashes(hashes, n)[found.bounds[short]]])
            of = np.concatenate([of, short])
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    grams, of = grams[new], of[new]
    return grams, np.searchsorted(of, np.arange(len(size) + 1))


def _band(size: np.ndarray) -> np.ndarray:
    """Bands double in size, so sizes that can link lie in the same or in neighbouring ones."""
    return np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)


def _pieces(grams: np.ndarray, owner: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, text) of the pieces of every text, when cut as the sets of its ``band`` are."""
    largest = 2.0 ** (band + 1)
    apart = np.floor(2 * largest * (100 - PERCENT) / (100 + PERCENT)).astype(np.uint64)
    whole = largest <= PIECES
    pieces = np.maximum(apart + np.uint64(1), np.uint64(PIECES))
    piece = np.where(whole[owner], grams, grams % pieces[owner])
    used = whole[owner] | (piece < PIECES)
    piece, own, gram = piece[used], owner[used], grams[used]
    order = np.lexsort((piece, own))
    piece, own, gram = piece[order], own[order], gram[order]
    if not len(gram):
        return gram, own
    first = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (own[1:] != own[:-1])]))
    value = np.bitwise_xor.reduceat(gram, first)
    return mix(value ^ mix(piece[first] * np.uint64(131) + band[own[first]].astype(np.uint64) + np.uint64(1))), own[first]


def _sketch(grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Parity bits: each shingle flips one of the bits of its text."""
    bit = (mix(grams) >> np.uint64(40)).astype(np.int64) % (64 * SKETCH)
    odd = np.bincount(owner * 64 * SKETCH + bit, minlength=texts * 64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, 64), axis=1).view(np.int64).reshape(texts, SKETCH)


def _fine_sketches(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity bits that grow with the size band, two to four a shingle, and their bounds in words."""
    size = np.diff(bounds)
    length = FINE << np.maximum(_band(size) - 7, 0)
    ends = np.concatenate([[0], np.cumsum(length)])
    bit = ((mix(grams) >> np.uint64(20)) % np.repeat(64 * length, size).astype(np.uint64)).astype(np.int64)
    sketches = np.zeros(ends[-1], dtype=np.uint64)
    np.bitwise_xor.at(sketches, np.repeat(ends[:-1], size) + (bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    return sketches, ends


_SET = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("same", T.LongType()),
        T.StructField("sketch", T.ArrayType(T.LongType())),
        T.StructField("pieces", T.ArrayType(T.LongType())),
        T.StructField("larger", T.ArrayType(T.LongType())),
    ]
)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _by_text(keys: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    return _lists(keys, np.searchsorted(owner, np.arange(texts + 1)))


def _sketched(documents: DataFrame) -> DataFrame:
    """Per document: set size, a hash of the whole set, bit sketch, pieces, and those in the next band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                grams, bounds = shingle_sets(block)
                texts = len(bounds) - 1
                size = np.diff(bounds)
                owner = np.repeat(np.arange(texts), size)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(77)))])
                same = mix(sums[bounds[1:]] - sums[bounds[:-1]] + size.astype(np.uint64))
                band = _band(size)
                reaches = (_band(100 * size // PERCENT) > band)[owner]
                pieces = _by_text(*_pieces(grams, owner, band), texts)
                larger = _by_text(*_pieces(grams[reaches], owner[reaches], band + 1), texts)
                bits = _sketch(grams, owner, texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, texts),
                        pa.array(size),
                        pa.array(same.view(np.int64)),
                        _lists(bits.ravel(), np.arange(texts + 1) * SKETCH),
                        pieces,
                        larger,
                    ],
                    names=["doc_id", *_SET.names],
                )

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(sketch, T.StructType([rows.schema["doc_id"], *_SET.fields]))


def _with_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, n, fine, grams): set size, fine bit sketch and the shingle hashes themselves."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                grams, bounds = shingle_sets(block)
                ids = batch.column(0).slice(block.first, len(bounds) - 1)
                columns = [ids, pa.array(np.diff(bounds)), _lists(*_fine_sketches(grams, bounds)), _lists(grams, bounds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "fine", "grams"])

    rows = documents.select("doc_id", "text")
    lists = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("fine", "grams")]
    return rows.mapInArrow(shingle, T.StructType([rows.schema["doc_id"], T.StructField("n", T.LongType()), *lists]))


def _near_enough(flips: Column, a: str, b: str) -> Column:
    """Whether two sets may link whose sketches differ in so many bits."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= PERCENT * large) & ((100 + PERCENT) * flips <= (100 - PERCENT) * (small + large))


def _fine_flips(a: str, b: str) -> Column:
    """Bits in which two fine sketches differ; the longer one, of the next size band, is folded in half."""
    words = F.least(F.size(f"{a}.fine"), F.size(f"{b}.fine"))

    def folded(sketch: str) -> Column:
        halves = F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(sketch) > words, halves).otherwise(F.col(sketch))

    apart = F.zip_with(folded(f"{a}.fine"), folded(f"{b}.fine"), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(apart, F.lit(0), lambda total, n: total + n)


def _may_link(a: str, b: str) -> Column:
    """Whether sizes and bit sketches of two rows allow them to link."""
    flips = sum(F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH))
    return _near_enough(flips, a, b)


def _links(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are alike enough.

    The sets travel only for pairs that their fine sketches leave in doubt."""
    pairs = staged(pairs.distinct(), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(_with_sets(documents.join(wanted, "doc_id", "left_semi")).dropDuplicates(["doc_id"]), "shingles")

    def paired(rows: DataFrame, column: str) -> DataFrame:
        own = sets.select("doc_id", "n", column)
        return rows.join(own.alias("x"), F.col("a") == F.col("x.doc_id")).join(own.alias("y"), F.col("b") == F.col("y.doc_id"))

    near = staged(paired(pairs, "fine").where(_near_enough(_fine_flips("x", "y"), "x", "y")).select("a", "b"), "near-pairs")
    common = F.size(F.array_intersect("x.grams", "y.grams"))
    return paired(near, "grams").where(100 * common >= PERCENT * (F.col("x.n") + F.col("y.n") - common)).select("a", "b")


def _shared_pieces(sets: DataFrame) -> DataFrame:
    """(piece, doc_id, leader, needed) of all pieces that several documents have.

    Documents that link agree in several pieces.  So a document that shares
    fewer needs no comparison, and the others can do without their most common
    pieces, as many as leave every linked pair one in common.
    """

    def rows(pieces: str, whole_below: int) -> DataFrame:
        agreed = F.when(F.col("n") < whole_below, F.ceil(F.col("n") * PERCENT / 100)).otherwise(AGREED)
        return sets.select("doc_id", agreed.alias("agreed"), F.explode(pieces).alias("piece"), F.lit(pieces).alias("band"))

    dealt = rows("pieces", PIECES).unionByName(rows("larger", PIECES // 2))
    met = dealt.groupBy("piece").agg(F.min("doc_id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    common_first = Window.partitionBy("doc_id", "band").orderBy(F.desc("size"), "piece")
    shared = staged(dealt.join(met, "piece"), "met-pieces")
    needed = F.row_number().over(common_first) >= F.col("agreed")
    return shared.select("piece", "doc_id", "leader", needed.alias("needed"))


def _led_pairs(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Each document with the first document of every piece it shares."""
    met = shared.where("needed and doc_id <> leader").select(F.col("doc_id").alias("b"), F.col("leader").alias("a")).distinct()
    return (
        met.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(sets.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_may_link("x", "y"))
        .select("a", "b")
    )


def _rest_pairs(shared: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs that share a needed piece, may link, and are not yet in one component.

    Only pieces in which several components meet are left, so a large group of
    copies costs nothing here, and the bit sketches part most other documents.
    Documents that meet in many pieces are paired in the smallest of them.
    """
    named = shared.where("needed").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    named = staged(named.select("piece", "doc_id", F.coalesce("component", "doc_id").alias("component")), "named-pieces")
    met = named.groupBy("piece").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    mixed = staged(named.join(met.select("piece"), "piece"), "mixed-pieces")
    own = mixed.groupBy("doc_id").agg(F.collect_set("piece").alias("own"))
    known = staged(mixed.join(own, "doc_id").join(sets.select("doc_id", "n", "sketch"), "doc_id"), "known-pieces")
    x, y = known.alias("x"), known.alias("y")
    meets = (F.col("x.piece") == F.col("y.piece")) & (F.col("x.doc_id") < F.col("y.doc_id"))
    first = F.array_min(F.array_intersect("x.own", "y.own")) == F.col("x.piece")
    return x.join(y, meets & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y") & first).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    A component is all documents reachable by links; its id is the smallest
    doc_id in it.  Documents with equal sets are one before any pair is made.
    Null, empty and blank texts have no shingles and link with nothing.
    """
    sets = staged(_sketched(documents), "sketches")
    first = sets.where("n > 0").groupBy("same", "n").agg(F.min("doc_id").alias("first"))
    same = staged(sets.select("doc_id", "n", "same").join(first, ["same", "n"], "left"), "same-sets")
    single = staged(sets.join(first, [sets.same == first.same, sets.doc_id == first["first"]], "left_semi").drop("same").dropDuplicates(["doc_id"]), "single-sets")
    shared = staged(_shared_pieces(single), "shared-pieces")
    links = staged(_links(_led_pairs(shared, single), documents), "links")
    parts = staged(connected_components(links), "components")
    more = staged(_links(_rest_pairs(shared, single, parts), documents), "links")
    if not more.isEmpty():
        parts = staged(connected_components(links.unionByName(more)), "components")
    component = F.coalesce("component", "first", "doc_id")
    return same.join(parts, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def keep_first_of_groups(documents: DataFrame) -> DataFrame:
    """Keep the first document of every group of near duplicates, columns unchanged.

    Rows repeated with the same id and text are one document; rows that share an id
    but differ in text stay or go together.  Rows without an id are told
    apart by their text and come after all others of their group.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = documents.select(F.coalesce("doc_id", unnamed).alias("id"), "text", F.struct("*").alias("row"))
    groups = near_duplicate_groups(rows.select(F.col("id").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("id"))
    judged = groups.agg(F.max(F.col("component_id") != F.col("doc_id")).alias("later"), F.count("*").alias("size"))
    special = staged(judged.where("later or size > 1"), "later-or-repeated")
    once = rows.join(special, "id", "left_anti")
    repeated = rows.join(special.where("not later"), "id", "left_semi").dropDuplicates(["id", "text"])
    return once.unionByName(repeated).select("row.*")
