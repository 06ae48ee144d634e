"""Toxicity scoring with subword embeddings.

A text is a bag of the character n-grams of its words.  Their embeddings are
averaged and a linear softmax turns the average into a toxicity probability;
embeddings and softmax are trained together.  Misspelt words share most n-grams
with their correct form and so land near it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.language import hash_fold
from sitepulse.llm.text_blocks import Block, blocks

#: N-gram lengths and the number of embedding rows they are hashed to (a power of two).
LENGTHS = (3, 4, 5)
BUCKET_BITS = 18


class ToxicityModel(NamedTuple):
    """Per n-gram bucket its embedding times the softmax weights, and the offset."""

    weights: np.ndarray
    offset: float


def _ngrams(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: buckets of the n-grams, and their bounds per text.

    Every word is wrapped in single spaces, so that its ends show in its
    n-grams; no n-gram crosses a space.
    """
    letter = (block.data >= 0x80) | ((block.data >= 0x61) & (block.data <= 0x7A))
    texts = len(block.offsets) - 1
    shift = np.repeat(np.arange(1, texts + 1), np.diff(block.offsets))
    data = np.zeros(len(block.data) + texts + 1, dtype=np.uint64)
    data[np.arange(len(block.data)) + shift] = np.where(letter, block.data, 0)
    bounds = block.offsets + np.arange(texts + 1)
    spaces = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(data == 0, out=spaces[1:])
    for n in LENGTHS:
        count = max(len(data) - n + 1, 0)
        inner = spaces[n - 1 : n - 1 + count] - spaces[1 : 1 + count]
        at = np.flatnonzero(inner == 0)
        code = np.zeros(len(at), dtype=np.uint64)
        for i in range(n):
            code = (code << np.uint64(8)) | data[at + i]
        code = (code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        yield (code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(at, bounds)


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, share) of every distinct n-gram bucket of every text."""
    keys, size, done = [], [], 0
    for block in blocks(pa.array(texts, type=pa.string()), lower=True):
        rows = np.arange(done, done + block.last - block.first)
        own = [np.repeat(rows, np.diff(b)) << BUCKET_BITS | g for g, b in _ngrams(block)]
        key, count = np.unique(np.concatenate(own), return_counts=True)
        keys.append(key)
        size.append(count.astype(np.float32))
        done += len(rows)
    key, count = np.concatenate(keys), np.concatenate(size)
    row = (key >> BUCKET_BITS).astype(np.int32)
    whole = np.bincount(row, weights=count).astype(np.float32)
    return row, (key & ((1 << BUCKET_BITS) - 1)).astype(np.int32), count / whole[row]


def train_toxicity(
    texts: list[str], labels: list[int], dims: int = 4, epochs: int = 60, rate: float = 0.1,
    min_texts: int = 8, decay: float = 1e-4, seed: int = 7,
) -> ToxicityModel:
    """Fit embeddings and softmax together by Adam on the cross-entropy of all rows.

    Without examples of both classes every text gets the (smoothed) base rate.
    """
    y = np.array(labels, dtype=float)
    base = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(base / (1 - base)))
    size = 1 << BUCKET_BITS
    if len(set(labels)) < 2 or not any(any(c.isalpha() for c in t) for t in texts):
        return ToxicityModel(np.zeros(size, np.float32), start)
    row, bucket, share = _bags(texts)
    common = (np.bincount(bucket, minlength=size) >= min_texts)[bucket]
    row, share = row[common], share[common]
    used, column = np.unique(bucket[common], return_inverse=True)
    column = column.astype(np.int32)
    in_texts = np.bincount(column, minlength=len(used))
    rarity = np.sqrt(np.log(1 + len(y) / np.maximum(in_texts, 1)))
    share = share * (rarity * 100).astype(np.float32)[column]
    random = np.random.default_rng(seed)
    params = [random.normal(0, 0.01, (len(used), dims)), random.normal(0, 1, dims), np.array([start])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, epochs + 1):
        embedding, soft, offset = params
        pooled = np.stack(
            [np.bincount(row, weights=share * embedding[column, d], minlength=len(y)) for d in range(dims)], axis=1
        )
        error = (1 / (1 + np.exp(-(pooled @ soft + offset[0]))) - y) / len(y)
        back = np.bincount(column, weights=share * error[row], minlength=len(used))
        slopes = [back[:, None] * soft + decay * embedding, pooled.T @ error, np.array([error.sum()])]
        for p, g, m, v in zip(params, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    embedding, soft, offset = params
    weights = np.zeros(size, dtype=np.float32)
    weights[used] = embedding @ soft * rarity * 100
    return ToxicityModel(weights, float(offset[0]))


def _scores(block: Block, model: ToxicityModel) -> np.ndarray:
    total = np.zeros(len(block.offsets) - 1)
    count = np.zeros(len(total))
    for grams, bounds in _ngrams(block):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[grams], dtype=np.float64)])
        total += sums[bounds[1:]] - sums[bounds[:-1]]
        count += np.diff(bounds)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.offset, -50, 50)))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every document; whole texts are read.

    A null or empty text has no n-grams and gets the model's base rate.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scores(block, shared.value) for block in blocks(batch.column(1), lower=True)]
            values = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(score, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_docs: int = 4000, max_chars: int = 4000) -> ToxicityModel:
    """Train on at most ``max_docs`` labelled documents of at most ``max_chars`` characters.

    The sample is chosen by a hash of the document id.  Labels other than 0 and
    1, and labelled documents without a text, are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = (
        documents.select("doc_id", "text")
        .where(F.length("text").between(1, max_chars))
        .select("doc_id", F.xxhash64("doc_id").alias("place"))
        .join(known, "doc_id")
        .orderBy("place", "doc_id", "toxic")
        .limit(max_docs)
        .collect()
    )
    truth = {r.doc_id: r.toxic for r in rows}
    chosen = documents.where(F.col("doc_id").isin(list(truth)) & F.length("text").between(1, max_chars))
    texts = {r.doc_id: r.text for r in chosen.select("doc_id", "text").collect()}
    ids = sorted(texts)
    return train_toxicity([texts[i] for i in ids], [truth[i] for i in ids])


def document_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from three of four folds of the labelled ones.

    Returns doc_id, held_out (not learned from), score, predicted.
    """
    held_out = F.coalesce(hash_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_toxicity(documents.where(~held_out), labels)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
