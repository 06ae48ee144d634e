"""Mix sources to target weights by hash thresholds.

Each source's share of the mix is turned into whole repeats of all its
documents plus one more repeat of those whose hash lies under a threshold.  The
threshold comes from histograms of words by hash bucket: the bucket in which
the budget runs out is split again until it holds a single document, so no
source is ever sorted and a hot source costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS, _STEP_BITS = 60, 12


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeat: int) -> DataFrame:
    """Add ``target`` to one row per (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  Together
    the targets are the size of the corpus; none exceeds ``max_repeat`` times
    its source, and what that cuts off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    most = F.lit(max_repeat) * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.sum(most).over(by_level) + most
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    return (
        sizes.withColumn("weight", turn)
        .withColumn("full_at", most / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(most, F.col("weight") * F.col("level")), F.lit(0.0)).cast("double"))
        .select("source", "source_size", "target")
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all documents repeat, and below which hash once more."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edge = staged(
        targets.withColumn("repeats", repeats.cast("long"))
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumns({"bucket": F.lit(0).cast("long"), "below": F.lit(0).cast("long"), "held": F.lit(0).cast("long")}),
        "mix-budgets",
    )
    for bits in range(_HASH_BITS - _STEP_BITS, -1, -_STEP_BITS):
        old = edge.select(F.col("source").alias("of"), "budget", "below", F.col("bucket").alias("outer"))
        inside = rows.join(old, F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("hash", bits + _STEP_BITS) == F.col("outer")
        )
        running = Window.partitionBy("source").orderBy("bucket")
        first_over = (
            inside.groupBy("source", "budget", "below", F.shiftright("hash", bits).alias("bucket"))
            .agg(F.sum("size").alias("held"))
            .withColumn("below", F.col("below") + F.sum("held").over(running) - F.col("held"))
            .where(F.col("below") + F.col("held") > F.col("budget"))
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "below", "held")).alias("edge"))
            .select(F.col("source").alias("of"), "edge.*")
        )
        edge = staged(
            edge.drop("bucket", "below", "held").join(first_over, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"),
            "mix-edges",
        )
    nearer = (F.col("budget") - F.col("below")) * 2 > F.col("held")
    limit = F.coalesce(F.col("bucket") + nearer.cast("long"), F.lit(0))
    return edge.select(F.col("source").alias("of"), "source_size", "target", "repeats", limit.alias("limit"))


def _hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS)


def mix_limits(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeat: int = 3, seed: int = 11) -> DataFrame:
    """One row per source: of, source_size, target, repeats and the hash limit of one more repeat."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = staged(documents.select("source", size.alias("size"), _hash(seed).alias("hash")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return staged(_thresholds(rows, source_targets(sizes, weights, max_repeat)), "mix-limits")


def mix_sources(documents: DataFrame, limits: DataFrame, seed: int = 11) -> DataFrame:
    """Add source_size, target and ``repeats``, how often the mix takes each document.

    ``limits`` comes from :func:`mix_limits` with the same seed.  A null or empty
    text has size 0; a null source is a source of its own; rows with the same
    doc_id are taken or left together.  Each source's taken words come as near
    to its target as whole documents allow, and reruns agree.
    """
    names = [c for c in documents.columns if c not in ("source_size", "target", "repeats")]
    own = limits.select(*[F.col(c).alias(f"mix_{c}") for c in limits.columns])
    once_more = (_hash(seed) < F.col("mix_limit")).cast("long")
    return documents.join(own, F.col("source").eqNullSafe(F.col("mix_of"))).select(
        *[F.col(f"`{c}`") for c in names],
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_repeats") + once_more).alias("repeats"),
    )


def document_mix(documents: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and the words taken of every document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.select("doc_id", "source", size.alias("size"))
    return mix_sources(sized, mix_limits(documents)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the mix takes it.

    Adds ``copy``, counting the repeats of a document from 1.
    """
    names = [c for c in documents.columns if c != "copy"]
    taken = mix_sources(documents.select(names), mix_limits(documents)).where(F.col("repeats") > 0)
    return taken.select(*[F.col(f"`{c}`") for c in names], F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("copy"))
