"""Remove lines that repeat an earlier line exactly or within one word.

Two lines are within one word edit of each other exactly if they become equal
when at most one word is deleted from each at the same place, or from one of
them only.  So every line emits all its variants with one word deleted, as
hashed keys, and equal keys name the earliest line to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructField as Field

from sitepulse.llm.staging import staged
from sitepulse.llm.text_blocks import LOWER, NOT_SPACE, Block, Words, blocks, mix, word_hashes, words

#: Lines of fewer words go only if an equal line stands earlier: one word more or
#: less makes another statement of a short line.
MIN_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Lines:
    """The lines of a block of texts and hashes of their word sequences."""

    def __init__(self, block: Block) -> None:
        block = block._replace(data=LOWER[block.data])
        found: Words = words(block, NOT_SPACE)
        hashes = word_hashes(block, found, lower=False)
        breaks = np.concatenate([[0], np.cumsum(block.data == 0x0A)])
        text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(found.bounds))
        number = breaks[found.starts] - breaks[block.offsets[text]]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1])
        self.first = np.flatnonzero(new)
        self.size = np.diff(np.append(self.first, len(text)))
        self.text, self.number = text[self.first], number[self.first]
        self.starts, self.ends = found.starts[self.first], found.ends[self.first + self.size - 1]
        self._hashes = hashes
        self._powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes) + 1, _STEP)))
        self._inverse = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(hashes) + 1, _BACK)))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._powers[: len(hashes)])])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``end``."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def keys(self) -> np.ndarray:
        """One key per line.  Each word is mixed with its place before they are
        added up, so no pattern of words gives two lines the same key."""
        if not len(self.first):
            return self._hashes[:0]
        place = np.arange(len(self._hashes)) - np.repeat(self.first, self.size)
        return mix(np.add.reduceat(mix(self._hashes ^ mix(place.astype(np.uint64) + np.uint64(1))), self.first))

    def whole(self) -> np.ndarray:
        return mix(self.run(self.first, self.first + self.size))

    def halves(self) -> np.ndarray:
        """Four keys per line; lines within one edit have one in common.

        An edit leaves the first or the last half of the shorter line's words
        as they are, and a line's partner has as many words or one more or less.
        """
        out = []
        for half in ((self.size - 1) // 2, self.size // 2):
            end = self.first + self.size
            size = half.astype(np.uint64)
            out += [mix(self.run(self.first, self.first + half) + size), mix(~self.run(end - half, end) + size)]
        return np.stack(out, axis=1)

    def variants(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, deleted word, key) of every line with one word left out."""
        line = np.repeat(np.arange(len(self.size)), self.size)
        place = np.arange(len(line)) - np.repeat(np.cumsum(self.size) - self.size, self.size)
        first, cut, end = self.first[line], self.first[line] + place, (self.first + self.size)[line]
        return line, place, mix(self.run(first, cut) + self.run(cut + 1, end) * self._powers[place])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lines(documents: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, line, key, halves) of every line with words; halves are null below ``min_words``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = _Lines(block)
                long = found.size >= min_words
                halves = found.halves()[long]
                bounds = np.append(0, np.cumsum(long * 4)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(found.text + block.first)),
                        pa.array(found.number),
                        _signed(found.keys()),
                        pa.ListArray.from_arrays(pa.array(bounds, mask=np.append(~long, False)), _signed(halves.ravel())),
                    ],
                    names=["doc_id", "line", "key", "halves"],
                )

    rows = documents.select("doc_id", "text")
    long = T.LongType()
    fields = [rows.schema["doc_id"], Field("line", long), Field("key", long), Field("halves", T.ArrayType(long))]
    return rows.mapInArrow(split, T.StructType(fields))


def _texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, line, key, words) of the wanted lines (doc_id, line, key), read from their documents."""
    own = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("line", "key")).alias("wanted"))
    split = F.split(F.col("text"), "\n")
    return (
        documents.select("doc_id", "text")
        .join(own, "doc_id")
        .select("doc_id", split.alias("lines"), F.explode("wanted").alias("w"))
        .select("doc_id", "w.line", "w.key", F.element_at("lines", (F.col("w.line") + 1).cast("int")).alias("words"))
        .dropDuplicates(["key"])
    )


def _variants(lines: DataFrame) -> DataFrame:
    """(key, place, variant) of every line; the whole line has place -1."""

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = _Lines(block)
                line, place, key = found.variants()
                line, place = np.concatenate([found.text[line], found.text]), np.append(place, np.full(len(found.size), -1))
                keys = batch.column(0).take(pa.array(line + block.first))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(place), _signed(np.concatenate([key, found.whole()]))], names=["key", "place", "variant"]
                )

    long = T.LongType()
    schema = T.StructType([Field("key", long), Field("place", long), Field("variant", long)])
    return lines.select("key", "words").mapInArrow(delete, schema)


def _one_edit_apart(pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose columns x and y are at most one word edit apart."""

    def apart(x: str, y: str) -> bool:
        a, b = x.encode().lower().split(), y.encode().lower().split()
        if abs(len(a) - len(b)) > 1:
            return False
        same = next((i for i, (p, q) in enumerate(zip(a, b, strict=False)) if p != q), min(len(a), len(b)))
        rest_a, rest_b = a[same:], b[same:]
        return rest_a[len(a) >= len(b) :] == rest_b[len(b) >= len(a) :]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)
            yield batch.filter(pa.array([apart(x, y) for x, y in both], type=pa.bool_()))

    return pairs.mapInArrow(verify, pairs.schema)


def _near_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Keys of lines that are one word edit away from an earlier, different line."""
    at = F.struct("doc_id", "line")
    firsts = lines.groupBy("key").agg(F.min(at).alias("at"), F.any_value("halves").alias("halves"))
    firsts = staged(firsts, "first-lines")
    halves = firsts.select("key", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    likely = halves.join(shared, "half", "left_semi").select("key").distinct()
    wanted = firsts.join(likely, "key", "left_semi").select("at.doc_id", "at.line", "key")
    texts = staged(_texts_of(documents, wanted), "likely-lines")
    variants = staged(_variants(texts).join(texts.select("key", at.alias("at")), "key"), "variants")
    line = F.struct("at", "key")
    met = variants.groupBy("variant", "place").agg(F.min(line).alias("least"), F.count("*").alias("n"))
    met = staged(met, "variant-firsts")
    same_place = variants.join(met.where("place >= 0 and n > 1"), ["variant", "place"]).select("key", "at", "least")
    longer = met.where("place >= 0").groupBy("variant").agg(F.min("least").alias("least"))
    shorter = met.where("place < 0").select("variant", "least")
    pairs = (
        same_place.unionByName(variants.where("place < 0").join(longer, "variant").select("key", "at", "least"))
        .unionByName(variants.where("place >= 0").join(shorter, "variant").select("key", "at", "least"))
        .where("least.at < at")
        .groupBy("key")
        .agg(F.min("least.key").alias("other"))
    )
    x, y = texts.select("key", F.col("words").alias("x")), texts.select(F.col("key").alias("other"), F.col("words").alias("y"))
    return _one_edit_apart(pairs.join(x, "key").join(y, "other").select("key", "x", "y")).select("key")


def _row_id() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _with_row_ids(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with ids that also tell apart different texts under one id."""
    return documents.select(_row_id().alias("doc_id"), "text")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, lines): numbers, from 0, of the lines to remove from each document.

    A line goes if an equal line stands earlier: in a document with a smaller id
    or higher up in the same one.  Among lines of at least ``min_words`` words,
    one that differs by one inserted, deleted or replaced word counts as equal.
    Upper and lower case of A-Z and kinds of white space are not told apart.
    Lines are judged on the input, not on what is left; blank ones stay.

    ``doc_id`` comes back with a hash of the text, as in :func:`_with_row_ids`, so
    rows may share an id.  Rows with the same id and text count as one.
    """
    documents = _with_row_ids(documents)
    lines = staged(_lines(documents, min_words), "lines")
    near = staged(_near_lines(lines.where("halves is not null"), documents), "near-lines")
    firsts = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    exact = lines.join(firsts.where("n > 1"), "key").where(F.struct("doc_id", "line") > F.col("first"))
    gone = exact.select("doc_id", "line").unionByName(lines.join(near, "key", "left_semi").select("doc_id", "line"))
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the lines that :func:`repeated_lines` names.

    All columns are kept and only ``text`` changes; ``n_chars``, where there is
    one, follows it.  Documents of which no word is left go; those without a
    repeated line stay as they are, null and empty texts too.
    """
    gone = repeated_lines(documents, min_words).select(F.col("doc_id").alias("gone_from"), F.col("lines").alias("gone_lines"))
    split = F.filter(
        F.split("text", "\n"), lambda line, i: ~F.array_contains("gone_lines", i.cast("long"))
    )
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(split, "\n"))
    left = documents.join(gone, _row_id() == F.col("gone_from"), "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = F.when(F.col("gone_lines").isNotNull(), F.length("text").cast(kind))
        left = left.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return left.where(F.col("gone_lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(documents.columns)


def line_report(documents: DataFrame) -> DataFrame:
    """doc_id, the number of lines removed and their numbers, for every document."""
    gone = repeated_lines(documents)
    lines = F.coalesce("lines", F.array().cast("array<bigint>"))
    return documents.select(_row_id().alias("doc_id")).join(gone, "doc_id", "left").select(
        "doc_id.doc_id", F.size(lines).cast("long").alias("n_removed"), lines.alias("removed_lines")
    )
