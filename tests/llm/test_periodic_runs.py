"""Periodic runs against a search over every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from sitepulse.llm import periodic_runs, text_blocks


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - i
            if end > i and length >= max(12, 2 * period):
                found.setdefault((i, length), period)
            i = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _made_up_texts() -> list[str | None]:
    """Made-up word sequences over few words, many with a periodic tail."""
    rand = random.Random(7)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a b c " * 4, "a b c " * 4, "ä ß\v" * 30]
    for _ in range(150):
        words = rand.choices("abcdefgh"[: rand.randint(1, 8)], k=rand.randint(1, 90))
        start, period = rand.randrange(len(words)), rand.randint(1, 25)
        tail = words[start : start + period]
        texts.append(rand.choice([" ", "\n", " \r"]).join(words[:start] + tail * rand.randint(1, 5)))
    pattern = [f"w{i}" for i in range(700)]
    return [*texts, " ".join(pattern * 9), "same " * 20_000 + "other", " ".join(f"n{i}" for i in range(30_000))]


TEXTS = _made_up_texts()


def _expected(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()
    runs = _runs(words) if len(words) < 7000 else [(0, 20_000, 1)] if words[0] == b"same" else []
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


@pytest.mark.parametrize("block_bytes", [text_blocks.BLOCK_BYTES, 300])
def test_runs_equal_a_search_over_all_periods(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(TEXTS)}


def test_report_names_the_longest_run(spark):
    text = "a b " * 6 + "c " * 12 + "x y z " * 3
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, None, 6)], "doc_id long, text string, runs int")
    rows = sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str)
    digest = hashlib.sha256(b"0,12,2\n12,12,1\n").hexdigest()
    kept = hashlib.sha256(b"a b c x y z x y z x y z").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert rows == [(1, 2, 0, 12, 2, 6000, digest, kept)] * 2 + [(None, 0, None, None, None, None, nothing, nothing)]


def test_no_documents_give_no_rows(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
