"""Filter interactions against filtering in every order, document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations
from math import factorial

from sitepulse.llm import filter_audit

DOCUMENTS = "doc_id long, text string, source string, n int, failed string"
LABELS = "doc_id long, quality int, toxic int"


def _made_up_rows() -> tuple[list[tuple], list[tuple]]:
    """Made-up documents that fail each filter alone and together, with repeats and nulls."""
    rand = random.Random(3)
    texts: list[str | None] = [None, None, "", "A b", "A b", "tab\tand\vmore " * 30]
    for _ in range(120):
        words = rand.choices([f"w{i}" for i in range(rand.choice([20, 400]))], k=rand.choice([30, 60, 90]))
        text = " ".join(words) + rand.choice(["", " #", " €"])
        texts += [text.upper() if rand.random() < 0.2 else text] * rand.choice([1, 1, 3])
    rows = [(rand.choice([i, i, 7, None]), t, rand.choice(["a", "b", None, ""]), 1, "x") for i, t in enumerate(texts)]
    labels = [(i, rand.choice([0, 1, None]), rand.choice([0, 1])) for i in range(0, len(rows), 2)]
    return rows, [*labels, (0, 1, 0), (0, 0, 1), (None, 1, 1)]


def _by_filtering(rows: list[tuple], labels: list[tuple]) -> dict[tuple, list[int]]:
    first: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, mark in labels if mark == 1 and i is not None}
    judged = []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(w) < 50,
            "B": 100 * len(set(w)) < 65 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id,
        }
        judged.append((source or "", {f for f, failed in fails.items() if failed}, doc_id in good, doc_id in toxic))
    table, removed = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {j[0] for j in judged}:
            left = [j for j in judged if j[0] == part]
            failing = {f: [j for j in left if f in j[1]] for f in order}
            for step, f in enumerate(order, start=1):
                out = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                removed[part, f] += len(out)
                alone = sum(j[1] == {f} for j in failing[f])
                figures = [len(left), len(out), len(failing[f]) - len(out), alone, sum(j[2] for j in out), sum(j[3] for j in out)]
                table[part, "".join(order), step] = figures
    return {key: [*figures, removed[key[0], key[1][key[2] - 1]]] for key, figures in table.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rows, labels = _made_up_rows()
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    got = filter_audit.audit_text_filters(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == _by_filtering(rows, labels)
    assert len(got) == 3 * 600


def test_every_order_takes_one_edge_a_step():
    for n in range(1, 7):
        edges = filter_audit.lattice_edges(n)
        assert len(edges) == n * 2 ** (n - 1)
        assert sum(e.orders for e in edges) == n * factorial(n)


def test_no_documents_give_no_rows(spark):
    docs, labels = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit_text_filters(docs, labels).count() == 0
