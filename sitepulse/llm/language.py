"""Language identification by cross-parsing.

For every language a suffix automaton of labelled text is built.  A document is
parsed greedily into the longest phrases each automaton knows; the language
that needs the fewest phrases per character explains the text best and wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sitepulse.llm.text_blocks import Block, blocks

#: Texts are parsed in pieces of this many characters, all pieces side by side.
PIECE = 256


def fit_language_samples(
    labelled: DataFrame, docs_per_language: int = 60, sample_bytes: int = 30_000
) -> dict[str, str]:
    """Training text per language from rows (doc_id, text, lang).

    The sample is bounded: ``docs_per_language`` documents per language, chosen
    by a hash of their id, of whose joined texts ``sample_bytes`` are kept.
    Rows without a language or text are no examples; without any example the
    result is empty.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        rows.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= docs_per_language)
        .select("doc_id")
        .collect()
    )
    ids = sorted({r.doc_id for r in chosen if r.doc_id is not None})
    texts: dict[str, list[str]] = {}
    share = F.substring("text", 1, sample_bytes).alias("text")
    for r in sorted(rows.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", share).collect()):
        texts.setdefault(r.lang, []).append(r.text)
    return {
        lang: " ".join(own).encode()[:sample_bytes].decode(errors="ignore")
        for lang, own in sorted(texts.items())
    }


def _symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Letters as their bytes, each run of anything else as one space (0); bounds per text."""
    letter = (block.data >= 0x80) | ((block.data >= 0x61) & (block.data <= 0x7A))
    data = np.where(letter, block.data, 0).astype(np.uint8)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(keep, out=kept[1:])
    return data[keep], kept[block.offsets]


def _suffix_automaton(data: list[int], letters: int) -> np.ndarray:
    """Transitions of the automaton of all substrings, as rows of ``letters``.

    State 0 means "no such substring", state 1 is the empty string.
    """
    step: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in data:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(step), letters), dtype=np.int32)
    for state, to in enumerate(step):
        for c, target in to.items():
            table[state, c] = target * letters
    return table.ravel()


@lru_cache(maxsize=2)
def _model(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[tuple[np.ndarray, float]]]:
    """Byte codes, and per language its automaton and the weight of a phrase."""
    streams = [_symbols(next(blocks(pa.array([text]), lower=True)))[0] for _, text in samples]
    seen = np.unique(np.concatenate([np.zeros(1, np.uint8), *streams]))
    codes = np.full(256, len(seen), dtype=np.int32)
    codes[seen] = np.arange(len(seen))
    size = len(seen) + 1
    return codes, [(_suffix_automaton(codes[s].tolist(), size), float(np.log2(len(s) + 2))) for s in streams]


def _phrases(table: np.ndarray, letters: int, steps: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Greedy phrase count of each piece; ``steps[t]`` holds character t of all pieces."""
    first = table[letters : 2 * letters].copy()
    first[first == 0] = letters
    state = np.full(steps.shape[1], letters, dtype=np.int32)
    count = np.ones(steps.shape[1], dtype=np.int32)
    for t, k in enumerate(active):
        c = steps[t, :k]
        after = table[state[:k] + c]
        ended = after == 0
        count[:k] += ended
        state[:k] = np.where(ended, first[c], after)
    return count


def _costs(block: Block, samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrase cost per character for each (text, language), and which texts have symbols."""
    codes, tables = _model(samples)
    stream, bounds = _symbols(block)
    size = np.diff(bounds)
    pieces = -(-size // PIECE)
    owner = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = bounds[owner] + nth * PIECE
    length = np.minimum(bounds[owner + 1] - start, PIECE)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    active = np.searchsorted(-length, -np.arange(PIECE), side="left")
    at = np.minimum(start[None, :] + np.arange(PIECE)[:, None], max(len(stream) - 1, 0))
    steps = codes[stream[at]] if len(stream) else np.zeros((PIECE, 0), np.int32)
    out = np.zeros((len(size), len(tables)))
    for i, (table, weight) in enumerate(tables):
        count = _phrases(table, int(codes.max()) + 1, steps, active)
        out[:, i] = np.bincount(owner, weights=count, minlength=len(size)) * weight
    return out / np.maximum(size, 1)[:, None], size > 0


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def identify_language(documents: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    Whole texts are parsed.  A null text, a text without any letter, and any
    text when ``samples`` is empty, get ``und`` with score 0; equal costs go to
    the language first in code-point order.  All given columns are kept; own
    columns named lang_pred or score are replaced.
    """
    names = [c for c in documents.columns if c not in ("lang_pred", "score")]
    kept = documents.select(*[F.col(f"`{c}`") for c in names])
    model = tuple(sorted(samples.items()))
    langs = np.array([k for k, _ in model] + ["und"], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, len(model))
            score = np.zeros(batch.num_rows)
            column = batch.column(names.index(text))
            for block in blocks(column, lower=True) if model else ():
                cost, filled = _costs(block, model)
                ascii_letters = np.concatenate([[0], np.cumsum((block.data >= 0x61) & (block.data <= 0x7A))])
                plain = np.diff(ascii_letters[block.offsets]) > 0
                for i in np.flatnonzero(filled & ~plain):
                    filled[i] = _has_letter(column[block.first + int(i)].as_py())
                likely = np.exp(4 * (cost.min(axis=1, keepdims=True) - cost))
                here = slice(block.first, block.last)
                best[here] = np.where(filled, cost.argmin(axis=1), len(model))
                score[here] = np.where(filled, 1 / likely.sum(axis=1), 0)
            added = [pa.array(langs[best], type=pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType(
        [*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    return kept.mapInArrow(predict, schema)


def hash_fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(documents: DataFrame, folds: int = 5) -> DataFrame:
    """Predict every document's language, learning from all folds but the first.

    Returns doc_id, held_out, lang_pred, score.
    """
    held_out = F.coalesce(hash_fold(F.col("doc_id"), folds) == 0, F.lit(False))
    samples = fit_language_samples(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def keep_identified(documents: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Keep documents whose language can be told, with their columns unchanged.

    Dropped are documents without any letter or text, and those whose best
    language scores below ``min_score``.
    """
    samples = fit_language_samples(documents)
    if not samples:
        return documents
    names = {c: f"column_{i}" for i, c in enumerate(documents.columns)}
    plain = documents.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    judged = identify_language(plain, samples, names["text"])
    return judged.where((F.col("lang_pred") != "und") & (F.col("score") >= min_score)).select(
        *[F.col(n).alias(c) for c, n in names.items()]
    )
