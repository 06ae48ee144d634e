"""Show how filters that run one after another interact, for every order of them.

A state is the set of filters already applied, an edge adds one more.  What an
edge removes depends on its state alone, not on the order that led there, so
documents are counted once per set of filters they fail and every figure of
every order is read from the edges.  The number of orders that reach a state,
times the number that lead on from the next, weighs an edge in Shapley sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sitepulse.llm.text_blocks import Block, blocks
from sitepulse.llm.word_ranks import numbered_words


class Edge(NamedTuple):
    """Filter number ``filter`` joins the filters in the bits of ``state``; ``orders`` take this edge."""

    state: int
    filter: int
    orders: int


def lattice_edges(filters: int) -> list[Edge]:
    """All edges of the lattice of sets of filters, with the number of orders through each."""
    full = (1 << filters) - 1
    reaching, leaving = [0] * (full + 1), [0] * (full + 1)
    reaching[0] = leaving[full] = 1
    edges = [(state, f) for state in range(full + 1) for f in range(filters) if not state >> f & 1]
    for state, f in edges:
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return [Edge(state, f, reaching[state] * leaving[state | 1 << f]) for state, f in edges]


def _order_steps(names: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """(order, step, state before it, filter) of every step of every order."""
    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, f in enumerate(order, start=1):
            steps.append(("".join(names[i] for i in order), step, state, f))
            state |= 1 << f
    return steps


def audit_orders(failures: DataFrame, names: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Per part, order of filters and step, what the step's filter does there.

    ``failures`` has ``part``, ``failed`` (bit i set if filter i fails the
    document), ``n`` documents and, for each of ``marks``, how many of these are
    marked.  ``names`` are short, as orders are written by joining them, and
    few, as n filters have n! orders.  Returned are documents kept after the step,
    removed by it, redundant (failing its filter, but removed before), failing
    only its filter, those removed of each mark as ``<mark>_lost``, and the
    filter's removals over all orders as ``shapley``.  Parts without documents
    have no rows; steps that remove nothing have theirs, with zeros.
    """
    edges = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in e._asdict().items()]) for e in lattice_edges(len(names))])
    counts = failures.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", *marks)])
    bit = F.expr("shiftleft(1, filter)")
    before, own = F.col("failed").bitwiseAND(F.col("state")) != 0, F.col("failed").bitwiseAND(bit) != 0

    def total(where: Column, column: str = "n") -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0)).cast("long")

    flows = (
        counts.select("*", F.inline(edges))
        .groupBy("part", "state", "filter", "orders")
        .agg(
            total(~before & ~own).alias("kept"),
            total(~before & own).alias("removed"),
            total(before & own).alias("redundant"),
            total(F.col("failed") == bit).alias("unique_fails"),
            *[total(~before & own, m).alias(f"{m}_lost") for m in marks],
        )
    )
    shares = flows.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = failures.sparkSession.createDataFrame(_order_steps(names), "filter_order string, step int, state int, filter int")
    figures = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    return flows.join(F.broadcast(steps), ["state", "filter"]).join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", *figures
    )


#: What a text fails: A under 50 words, B few different words, C many capitals, D symbols.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
}

_CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_CHARS = np.arange(256) & 0xC0 != 0x80
_COUNTS = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")


def text_counts(block: Block) -> list[np.ndarray]:
    """Words, different words, capitals, symbols and characters of each text of a block."""
    found, numbers, distinct = numbered_words(block)
    texts = np.arange(len(block.offsets) - 1)
    n_words = np.diff(found.bounds)
    kinds = np.sort(np.repeat(texts, n_words) * max(len(distinct), 1) + numbers)
    new = kinds[np.flatnonzero(np.diff(kinds, prepend=-1))] // max(len(distinct), 1)
    sums = [np.concatenate([[0], np.cumsum(kind[block.data])]) for kind in (_CAPITALS, _SYMBOLS, _CHARS)]
    return [n_words, np.bincount(new, minlength=len(texts)), *[np.diff(s[block.offsets]) for s in sums]]


def _counted(texts: DataFrame) -> DataFrame:
    """The counts of every text in place of the column ``text``, which comes last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.select(batch.schema.names[:-1])
            for block in blocks(batch.column("text")):
                rows = kept.slice(block.first, block.last - block.first)
                counts = [pa.array(c.astype(np.int64)) for c in text_counts(block)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *counts], names=[*rows.schema.names, *_COUNTS])

    return texts.mapInArrow(count, T.StructType([*texts.schema.fields[:-1], *[T.StructField(c, T.LongType()) for c in _COUNTS]]))


def _counted_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents by the filters they fail.

    The last filter fails copies.  Equal texts fail the others alike, so they are
    counted by digest before any copy is told from its original, and a text
    with very many copies moves as few rows.
    """
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce("source", F.lit("")).alias("part")
    texts = documents.select("doc_id", part, F.unhex(F.sha2(text, 256)).alias("digest"), "text")
    failed = sum(F.when(F.expr(test), 1 << i).otherwise(0) for i, test in enumerate(TEXT_FILTERS.values()))
    judged = _counted(texts).select("doc_id", "part", "digest", failed.alias("failed"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    marked = judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    rows = marked.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
    unnamed = F.col("doc_id").isNull()
    texts = rows.groupBy("digest", *kind).agg(
        F.sum("n").alias("n"),
        F.min(F.when(~unnamed, F.struct("doc_id", "n"))).alias("first"),
        F.sum(F.when(unnamed, F.col("n")).otherwise(0)).alias("unnamed"),
    )
    original = F.min("first.doc_id").over(Window.partitionBy("digest"))
    own = F.when(F.col("first.doc_id") == original, F.col("first.n")).otherwise(0)
    found = texts.withColumn("originals", F.col("unnamed") + own)
    both = F.inline(
        F.array(
            F.struct(F.col("failed").alias("fails"), F.col("originals").alias("count")),
            F.struct(F.col("failed").bitwiseOR(F.lit(1 << len(TEXT_FILTERS))).alias("fails"), (F.col("n") - F.col("originals")).alias("count")),
        )
    )
    return (
        found.select("part", "good", "toxic", both)
        .groupBy("part", F.col("fails").alias("failed"))
        .agg(F.sum("count").alias("n"), *[F.sum(F.col("count") * F.col(m)).alias(m) for m in ("good", "toxic")])
        .where("n > 0")
    )


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit, per source, the four text filters and E: the text of a smaller doc_id again.

    Null texts and sources count as empty.  Rows of one doc_id are no copies of
    each other, and rows without one neither are copies nor have any.  A document
    is good or toxic if any of its labels says so.
    """
    return audit_orders(_counted_failures(documents, labels), [*TEXT_FILTERS, "E"], ("good", "toxic"))
