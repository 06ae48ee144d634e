"""Repeated passages against a count of all word sequences."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from sitepulse.llm import passage_dedup, text_blocks

SIZE = passage_dedup.LENGTH


def _made_up_texts() -> list[str | None]:
    """Made-up prose with copies, near copies, passages cut in two and odd rows."""
    rand = random.Random(11)
    vocabulary = ["".join(rand.choices("abdeéklmnor", k=rand.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rand.choices(vocabulary, k=n)

    passage, long = prose(60), prose(4000)
    texts = [prose(n) for n in (1, 34, 35, 36, 200)]
    texts += [prose(rand.randint(0, 30)) + passage[: rand.randint(30, 60)] + prose(rand.randint(0, 30)) for _ in range(25)]
    texts += [passage[10:50] + passage[5:45], passage[:40] + prose(1) + passage[41:], long[:3000], long[1000:], ["same"] * 90]
    for _ in range(20):
        changed = passage * 2
        changed[rand.randrange(len(changed))] = "changed"
        texts.append(changed)
    whole = [" ".join(t) for t in texts]
    return [None, None, "", " \n ", *whole, whole[4], whole[4].replace(" ", "\n\t"), whole[4].upper()]


TEXTS = _made_up_texts()


def _expected(texts: list[str | None]) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + SIZE]) for w in words for i in range(len(w) - SIZE + 1))
    rows = []
    for w in words:
        gone = {i + k for i in range(len(w) - SIZE + 1) if seen[tuple(w[i : i + SIZE])] > 1 for k in range(SIZE)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        rows.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("setting", ["whole blocks", "small blocks", "crowded anchors"])
def test_every_passage_found_elsewhere_goes(spark, monkeypatch, setting):
    if setting == "small blocks":
        monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 1000)
    if setting == "crowded anchors":
        monkeypatch.setattr(passage_dedup, "CROWD", 2)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in passage_dedup.without_repeated_passages(docs, digest=True).collect()}
    assert got == dict(enumerate(_expected(TEXTS)))


def test_rows_may_share_ids_and_have_more_columns(spark):
    texts = [TEXTS[8], TEXTS[8], TEXTS[9], None, TEXTS[8]]
    rows = [(i, t, 0, "x") for i, t in zip([1, 1, 1, None, None], texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    got = [tuple(r) for r in passage_dedup.without_repeated_passages(docs, digest=True).collect()]
    want = [(r[0], *e) for r, e in zip(rows, _expected(texts), strict=True)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passage_dedup.without_repeated_passages(docs).count() == 0
