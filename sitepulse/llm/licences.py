"""Recognise licences from the sentences they are known by.

Each known sentence has an identifier.  Documents are reduced to their words, the
known sentences in them are mapped to identifiers, and ordered rules name the
licence that a sequence of identifiers stands for.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier.
SENTENCES = {
    "apache-2-named": "Licensed under the Apache License, Version 2.0",
    "apache-2-subject": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-2-comply": "you may not use this file except in compliance with the License",
    "mit-named": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software"
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"
    ),
    "gpl-3-named": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-or-later": (
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation, either version 3 of the License, or (at your option) any later version"
    ),
    "cc-by-nc-4-named": "Licensed under CC BY-NC 4.0",
    "cc-by-4-named": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-2-title": "Mozilla Public License Version 2.0 1. Definitions",
    "mpl-2-header": "subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "cc0-title": "CC0 1.0 Universal",
    "cc-by-4-text": "terms and conditions of this Creative Commons Attribution 4.0 International Public License",
    "cc-by-sa-4-text": "terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
}

#: GNU licences by the name in their usual header, with the versions that it gives.
_GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}
_HEADER = "GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
SENTENCES |= {f"{k.lower()}-{v}-header": _HEADER.format(name, v) for k, (name, versions) in _GNU.items() for v in versions}

#: Names by which texts say what they are licensed under.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache License v2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0", "Creative Commons Zero"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-3.0": ("CC BY 3.0", "Creative Commons Attribution 3.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License - v 2.0", "EPL 2.0"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD 3-Clause", "3-Clause BSD License", "New BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"),
    "Unlicense": ("Unlicense",),
}
for _k, (_name, _versions) in _GNU.items():
    for _v in _versions:
        _long = f"GNU {_name} Public License"
        _names = [f"{n}{by}{_v}" for n in (_long, f"{_long} ({_k})", f"GNU {_k}", _k) for by in (" version ", " v", "v", " ")]
        _full = _v if "." in _v else f"{_v}.0"
        _names += [f"{_k}-{_full}", f"{_k}-{_full}-only", f"version {_v} of the {_long}"]
        NAMES[f"{_k}-{_full}-or-later"] = tuple(f"{n} or {end}" for n in _names for end in ("later", "any later version", "(at your option) any later version"))
        NAMES[f"{_k}-{_full}"] = tuple(_names)
SENTENCES |= {f"{licence.lower()}-name": f"Licensed under the {names[0]}" for licence, names in NAMES.items()}

#: What stands before a name in a notice.
LEAD = (
    r"(?:(?:licensed|released|distributed|available|published|provided|offered|shared) under "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:either (?:of )?)?(?:the |an? )?(?:osi approved )?|spdx license identifier )"
)

#: What stands between the names of a notice that gives several.
JOINT = r" (?:and or|and|or) (?:the |an? )?"

#: A field such as "License: MIT", which says what a text is licensed under.
FIELD = r"(?i)\blicen[cs]e\s*:+"

#: Licences in order of precedence, each with the identifiers that must follow one another.
RULES = (
    ("Apache-2.0", ("apache-2-subject", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-named",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("BSD", ("bsd-grant", "bsd-source")),
    ("GPL-3.0-or-later", ("gpl-3-or-later",)),
    ("GPL-3.0", ("gpl-3-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-named",)),
    ("CC-BY-4.0", ("cc-by-4-named",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("LGPL-2.1", ("lgpl-2.1-title",)),
    ("LGPL-3.0", ("lgpl-3-title",)),
    ("AGPL-3.0", ("agpl-3-title",)),
    ("GPL-2.0-or-later", ("gpl-2-header",)),
    ("GPL-3.0-or-later", ("gpl-3-header",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-header",)),
    ("LGPL-3.0-or-later", ("lgpl-3-header",)),
    ("AGPL-3.0-or-later", ("agpl-3-header",)),
    ("MPL-2.0", ("mpl-2-title",)),
    ("MPL-2.0", ("mpl-2-header",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC-BY-4.0", ("cc-by-4-text",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-text",)),
    ("Unlicense", ("unlicense-grant",)),
    *((licence, (f"{licence.lower()}-name",)) for licence in NAMES),
)

#: Every known sentence has one of these words, so other texts need no splitting.
SIGNAL = r"(?i)licen[cs]e|redistribut|permission notice|permission is hereby|(?:released|distributed|available|published|provided|offered|shared)\s+under|CC0 1\.0|public\s+domain"


#: Words after which a statement is denied or, in the GNU licences, about other works.
DENIED = r"(?<! not| never| no longer| covered work with a work)"

#: The sample header at the end of the GNU licences, which licenses nothing.
SAMPLE = r"how to apply these terms to your new (?:programs|libraries) .{0,3000}?any later version"


def _normal(text: Column) -> Column:
    """Lower-case words and numbers with single spaces between them and around."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))


def _words(sentence: str) -> str:
    """A known sentence in the form that :func:`_normal` gives texts."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def sentence_ids(text: Column) -> Column:
    """Identifiers of a text's known sentences, in order of occurrence.

    Only words count: a sentence may be wrapped over lines, stand behind comment
    marks or a heading, and be part of a longer one.  A notice may name several
    licences, each of which has its identifier.
    """
    known = {_words(s): k for k, s in SENTENCES.items()}
    names = {_words(n): f"{licence.lower()}-name" for licence, spelt in NAMES.items() for n in spelt}
    sentences, named = ("|".join(sorted(table, key=len, reverse=True)) for table in (known, names))
    words = F.regexp_replace(_normal(F.regexp_replace(text, FIELD, " licensed under ")), r"\blicence\b", "license")
    notice = f"{LEAD}(?:{named})(?:{JOINT}(?:{named}))*|(?:{named}) licensed"
    found = F.regexp_extract_all(words, F.lit(f"{DENIED} (?:{SAMPLE}|{notice}|{sentences})(?= )"), F.lit(0))
    found = F.transform(found, lambda s: F.regexp_replace(s, f"^ {LEAD}| licensed$", ""))
    found = F.flatten(F.transform(found, lambda s: F.split(s, f"{JOINT}(?=(?:{named})(?: |$))")))
    known = {re.sub(f"^{LEAD}", "", s): k for s, k in known.items()} | names
    ids = F.create_map(*chain.from_iterable((F.lit(s), F.lit(k)) for s, k in known.items()))
    return F.array_compact(F.transform(found, lambda s: F.try_element_at(ids, F.trim(s))))


def scan_licences(documents: DataFrame) -> DataFrame:
    """doc_id, licence (of the first rule that fits), all licences and sentence identifiers.

    A null or empty text, and one without a known sentence, has a null licence
    and empty lists.  Extra columns are ignored and repeated rows reported each.
    """
    nothing = F.array().cast("array<string>")
    found = documents.select(
        "doc_id", F.when(F.col("text").rlike(SIGNAL), sentence_ids(F.col("text"))).otherwise(nothing).alias("sentences")
    )
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    named = [F.when(line.rlike(" " + " (.* )?".join(ids) + " "), F.lit(name)) for name, ids in RULES]
    return found.select("doc_id", F.array_distinct(F.array_compact(F.array(*named))).alias("licences"), "sentences").select(
        "doc_id", F.try_element_at("licences", F.lit(1)).alias("licence"), "licences", "sentences"
    )
