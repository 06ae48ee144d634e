"""Corpus operators against brute force on small rows, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sitepulse.llm import (
    decontamination,
    language,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    repeated_text,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _made_up_texts() -> list[str | None]:
    """Made-up prose with copies, near copies, shared passages and odd rows."""
    rand = random.Random(5)
    vocabulary = ["".join(rand.choices("abdeéklmnorstuw", k=rand.randint(2, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rand.choices(vocabulary, k=n))

    passage = prose(40)
    texts: list[str | None] = [None, "", " \t\n ", "one", "one", "Two  words", "\n\n", "123 456 !!", "a b c d e f"]
    for n in (8, 30, 60, 200, 900):
        first = prose(n)
        changed = first.split(" ")
        changed[n // 2] = "changed"
        texts += [first, first, " ".join(changed), " ".join(changed[:-1]), first + "\n" + passage]
    texts += [passage + "\n" + prose(30) + "\n" + prose(12) for _ in range(12)]
    texts += ["repeat " * 60, "É" * 400, "x" * 5000, passage.upper(), f"{passage}\n{passage}"]
    return texts


TEXTS = _made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def _components(nodes: int, links: list[tuple[int, int]]) -> list[int]:
    group = list(range(nodes))
    for _ in range(nodes):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_repeated_text_goes_byte_by_byte(docs):
    seen: set[bytes] = set()
    want = {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                gone[s : s + 100] = [True] * 100
            seen.add(raw[s : s + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(g and not (s and gone[s - 1]) for s, g in enumerate(gone))
        want[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_text.without_repeated_text(docs, digest=True).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_crowded_anchors_are_compared_string_by_string(docs, monkeypatch):
    want = sorted(map(tuple, repeated_text.without_repeated_text(docs, digest=True).collect()))
    monkeypatch.setattr(repeated_text, "CROWD", 1)
    assert sorted(map(tuple, repeated_text.without_repeated_text(docs, digest=True).collect())) == want


def test_near_duplicates_are_all_linked(docs):
    sets = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    group = _components(len(sets), links)
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_lines_within_one_word_of_an_earlier_line_go(docs):
    earlier: list[list[str]] = []
    want = {}
    for i, text in enumerate(TEXTS):
        want[i] = []
        for number, line in enumerate((text or "").split("\n")):
            w = _lower(line).split()
            if not w:
                continue
            if w in earlier or any(_edits(w, other) <= 1 for other in earlier if min(len(w), len(other)) >= line_dedup.MIN_WORDS):
                want[i].append(number)
            earlier.append(w)
    assert {r.doc_id: r.removed_lines for r in line_dedup.line_report(docs).collect()} == want
    left = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, text in enumerate(TEXTS):
        rest = "\n".join(s for n, s in enumerate((text or "").split("\n")) if n not in want[i])
        assert (i in left) == (not want[i] or bool(rest.strip()))
        assert i not in left or (left[i].text or "") == rest


def test_copies_of_short_lines_and_of_lines_without_spaces_go(spark):
    """The lines are made up."""
    chinese = "今天天气很好，我们一起去公园散步，然后回家吃饭。"
    texts = [f"Read more\n{chinese}\n\nfirst", f"{chinese}\n\nread  more\nRead more now", "Read more\n" + chinese]
    rows = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    assert {r.doc_id: r.removed_lines for r in line_dedup.line_report(rows).collect()} == {0: [], 1: [0, 2], 2: [0, 1]}
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(rows).collect()} == {0: texts[0], 1: "\nRead more now"}


def _edits(a: list[str], b: list[str]) -> int:
    if abs(len(a) - len(b)) > 1:
        return 2
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True))
    short, long = sorted((a, b), key=len)
    return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else 2


@pytest.mark.parametrize("block_bytes", [16_000_000, 50])
def test_every_benchmark_window_is_found(spark, docs, block_bytes):
    long = TEXTS[20].split(" ")
    items = [(1, " ".join(long[3:30])), (10, " ".join(long[5:15])), (2, "TWO words"), (3, None), (4, "?!"), (None, "one"), (5, "a b c d e f g")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text in enumerate(TEXTS):
        w = pattern.findall(_lower(text))
        hit, found = [False] * len(w), set()
        for name, item in items:
            q = pattern.findall(_lower(item))
            k = min(10, len(q))
            for s, t in ((s, t) for s in range(len(q) - k + 1) for t in range(len(w) - k + 1) if k):
                if q[s : s + k] == w[t : t + k]:
                    hit[t : t + k] = [True] * k
                    found |= {str(name)} if name is not None else set()
        want[i] = (len(w), sum(hit), sorted(found))
    got = decontamination.benchmark_overlap(docs, benchmark, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in got} == want


def test_mix_meets_its_targets(docs):
    rows = mixing.document_mix(docs).collect()
    assert len(rows) == len(TEXTS)
    total = sum(r["size"] for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
        assert all(r.taken <= 3 * r["size"] for r in own)
    again = mixing.document_mix(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality.text_counts(docs).collect()}
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(w[s : s + 5]) for s in range(len(w) - 4)]
        often = Counter(grams)
        inside = {s + k for s, g in enumerate(grams) if often[g] > 1 for k in range(5)}
        lines = [s for s in (text or "").split("\n") if s.strip(" \t\n\v\f\r")]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))


def test_decision_list_finds_poor_rows(spark):
    rows = [(i, ("word%d #### $$$$ " % i if i % 4 == 0 else "plain words%d here " % i) * 1 + " ".join(f"w{i}x{k}" for k in range(12))) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    got = quality.document_quality(texts, labels).collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in got) == 400


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "https://a.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "HTTP://Example.ORG/en/12?q=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "no-scheme.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == dict(enumerate(urls.values()))


def test_url_templates_learn_from_rules(spark):
    rows = [(i, f"http://h{i % 5}.com/de/{i}") for i in range(200)] + [(i, f"http://z.net/{'de' if i % 2 else 'en'}/{i}") for i in range(200, 240)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).where("rule is null").collect()
    assert all((r.verdict == "block") == r.path.startswith("/de/") for r in got)


def test_url_trees_reach_worded_and_deep_paths(spark):
    """Urls and rules are made up."""
    rules = [url_filter.Rule("block", "com", "/de/"), url_filter.Rule("block", "com", "/a/b/bad/"), url_filter.Rule("allow", "com", "/a/b/good/")]
    urls = [f"http://h{i % 5}.com/{p}/{i}" for i in range(150) for p in ("de", "a/b/bad", "a/b/good")]
    words = ["".join(random.Random(i).choices("abcdefgh", k=9)) for i in range(40)]
    urls += [f"http://blog.net/post/{w}/print" for w in words]
    want = {"http://z.net/de/ueber-uns": "block", "http://z.net/a/b/bad/page": "block", "http://z.net/a/b/good/page": "allow", "http://z.net/": "allow"}
    rows = spark.createDataFrame(list(enumerate([*want, *urls])), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(rows, rules).collect()}
    assert len(got) == len(want) + len(urls)
    assert [got[i].verdict for i in range(len(want))] == list(want.values())
    assert {r.template for r in got.values() if r.host == "blog.net"} == {"post/*/print"}


def test_licence_sentences_follow_their_rules(spark):
    wrapped = licences.SENTENCES["mit-grant"].replace(" and ", "\nand ") + ":\n\n" + licences.SENTENCES["mit-notice"] + "."
    texts = {
        "Some words\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "released under the  MIT license": "MIT",
        wrapped: "MIT",
        licences.SENTENCES["mit-notice"] + ". " + licences.SENTENCES["mit-grant"]: None,
        "A licence to print money.": None,
        None: None,
        "": None,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licence for r in licences.scan_licences(rows).collect()} == dict(enumerate(texts.values()))
    assert all(re.search(licences.SIGNAL, s) for s in licences.SENTENCES.values())


MIT_FILE = """MIT License

Copyright (c) 2020 Jo Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""

BSD_FILE = """Copyright (c) 2020, Jo Example
All rights reserved

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
"""


def _licences_of(spark, texts: list[str]) -> list[list[str]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in licences.scan_licences(rows).orderBy("doc_id").collect()]


def test_licence_files_as_they_are_shipped(spark):
    """The copyright holder is made up."""
    commented = "".join(f" * {line}\n" for line in MIT_FILE.splitlines())
    both = "Licensed under CC BY-NC 4.0\nPictures only\n\n" + MIT_FILE
    mit, bsd, marked, two, denied = _licences_of(spark, [MIT_FILE, BSD_FILE, commented, both, "It is not released under the MIT License."])
    assert (mit, marked, two, denied) == (["MIT"], ["MIT"], ["MIT", "CC-BY-NC-4.0"], [])
    assert len(bsd) == 1 and bsd[0].startswith("BSD")


GPL_HEADER = """# {} is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""


def test_every_licence_rule_fires_on_its_own_text(spark):
    own = [". ".join(licences.SENTENCES[k] for k in ids) + "." for _, ids in licences.RULES]
    headers = [GPL_HEADER.format("This program"), GPL_HEADER.format("Frobnicate")]
    got = _licences_of(spark, own + headers)
    assert [name in found for (name, _), found in zip(licences.RULES, got, strict=False)] == [True] * len(own)
    assert got[len(own) :] == [["GPL-3.0-or-later"]] * 2


def test_notices_name_common_licences(spark):
    """The notices are made up."""
    notices = {
        "This project is released under the MIT License.": "MIT",
        "The tool is distributed under the terms of the GNU GPL v2 or later.": "GPL-2.0-or-later",
        "Available under the GNU Lesser General Public License version 2.1": "LGPL-2.1",
        "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0",
        "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
        "All pictures are shared under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Released under CC0.": "CC0-1.0",
        "Published under the ISC licence": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert _licences_of(spark, list(notices)) == [[name] for name in notices.values()]
    whole = "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nHow to Apply These Terms to Your New Programs\n\n" + GPL_HEADER
    assert _licences_of(spark, [whole]) == [["GPL-3.0"]]


def test_languages_of_unseen_texts(spark):
    """Invented words from two syllable sets stand for two languages."""
    rand = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "ra"], "bb": ["sch", "ein", "ung", "pf", "er"]}
    rows = []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(rand.choices(syllables[lang], k=3)) for _ in range(30)), lang))
    rows += [(200, None, "aa"), (201, "", "bb"), (202, "12 34 !", "aa"), (203, "x", None)]
    got = language.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in got if r.doc_id < 120)
    assert {r.doc_id: r.lang_pred for r in got if r.doc_id in (200, 201, 202)} == dict.fromkeys((200, 201, 202), "und")
    assert all(0 <= r.score <= 1 for r in got)


def test_misspelt_toxic_words_score_high():
    """Made-up insults; the last letters of the test's words were never trained on."""
    rand = random.Random(4)
    words = ["".join(rand.choices("aeioklmnrst", k=5)) for _ in range(200)]
    texts = [" ".join(rand.choices(words, k=30)) + (" grumblewort" * 2 if i % 3 == 0 else "") for i in range(300)]
    model = toxicity.train_toxicity(texts, [int(i % 3 == 0) for i in range(300)])
    tests = [" ".join(rand.choices(words, k=30)) + (" grumblewurt grumblewort" if i % 2 else "") for i in range(40)]
    scores = [toxicity._scores(b, model)[0] for t in tests for b in toxicity.blocks(toxicity.pa.array([t]), lower=True)]
    assert sum((s >= 0.3) == bool(i % 2) for i, s in enumerate(scores)) >= 38


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        repeated_text.without_repeated_text(empty),
        near_duplicates.near_duplicate_groups(empty),
        near_duplicates.keep_first_of_groups(empty),
        line_dedup.line_report(empty),
        line_dedup.without_repeated_lines(empty),
        decontamination.contaminated_documents(empty, items),
        mixing.mixed_documents(empty),
        quality.document_quality(empty, labels),
        licences.scan_licences(empty),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
        language.document_languages(empty),
        language.keep_identified(empty),
        toxicity.document_toxicity(empty, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_documents_without_labels_still_get_results(docs, spark):
    labels = spark.createDataFrame([(1, None, None), (2, 7, 7)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert toxicity.document_toxicity(docs, labels).where("score between 0 and 1").count() == len(TEXTS)
    assert quality.document_quality(docs, labels).where("kept <> base_failed").count() == len(TEXTS)
    assert decontamination.contaminated_documents(docs, items).where("not contaminated").count() == len(TEXTS)


def test_repeated_rows_and_clashing_columns(docs):
    names = ["gram", "piece", "line", "size", "repeats", "copy", "score", "hits", "ranges", "in_text"]
    twice = docs.unionAll(docs).withColumns({c: F.lit("clash") for c in names})
    assert near_duplicates.near_duplicate_groups(twice).count() == 2 * len(TEXTS)
    assert mixing.document_mix(twice).count() == 2 * len(TEXTS)
    assert quality.text_counts(twice).count() == 2 * len(TEXTS)
    assert near_duplicates.keep_first_of_groups(twice).columns == twice.columns
    assert language.keep_identified(twice).columns == twice.columns
    assert set(twice.columns) <= set(mixing.mixed_documents(twice).columns)
    left = line_dedup.without_repeated_lines(twice)
    assert left.columns == twice.columns and left.count() > 0
    assert repeated_text.without_repeated_text(twice, digest=True).count() == 2 * len(TEXTS)


def test_lines_of_rows_that_share_an_id_and_lines_of_two_words(spark):
    # Made-up lines: words in a self-similar order and the same with all words swapped.
    order = [bin(i).count("1") % 2 for i in range(2048)]
    yes, no = (" ".join(("yes", "no")[o ^ flip] for o in order) for flip in (0, 1))
    rows = [(1, "first line of the first text\nsecond\nthird line, which stays as well"), (1, "second"), (2, yes), (3, no), (4, yes), (1, "second")]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    got = sorted((r.doc_id, r.n_removed) for r in line_dedup.line_report(docs).collect())
    assert got[3:] == [(2, 0), (3, 0), (4, 1)]
    # Of two texts under one id either may count as the earlier; its line stays.
    assert [n for _, n in got[:3]] in ([0, 0, 1], [0, 1, 1])
    assert {r.text for r in line_dedup.without_repeated_lines(docs).collect()} >= {yes, no}


def test_short_notices_and_notices_that_name_several_licences(spark):
    notices = {
        "License: MIT": {"MIT"},
        "Code is MIT licensed.": {"MIT"},
        "License :: OSI Approved :: MIT License": {"MIT"},
        "This is licensed under the BSD 3-Clause License": {"BSD-3-Clause"},
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option": {"Apache-2.0", "MIT"},
        "Text is available under CC BY-SA 3.0": {"CC-BY-SA-3.0"},
        "Released under the Eclipse Public License 2.0": {"EPL-2.0"},
        "License: MIT or Apache-2.0": {"MIT", "Apache-2.0"},
        "Distributed under the MIT License and the ISC License.": {"MIT", "ISC"},
        "SPDX-License-Identifier: GPL-2.0-or-later OR MIT": {"GPL-2.0-or-later", "MIT"},
        "It is not MIT licensed.": set(),
        "A licence to print money, or a license mit Bild": set(),
    }
    assert [set(found) for found in _licences_of(spark, list(notices))] == list(notices.values())


def test_near_duplicate_stage_with_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    other, alone = text[::-1], "a text of its own"
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (3, other), (3, other), (None, alone), (None, alone), (4, None)]
    got = near_duplicates.keep_first_of_groups(spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, id int"))
    assert got.columns == ["doc_id", "text", "id"]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, text), (3, other), (None, alone), (4, None)])
