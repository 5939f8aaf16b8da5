"""Finds license notices in documents by patience alignment with templates.

Words that occur once in a stretch of text and once in a template are anchors.
The longest run of anchors in the same order on both sides is kept, and the
gaps between them are aligned the same way.  A notice is reported when the
aligned words cover ``min_coverage`` of the template, so changed names, years
and line breaks do not matter.  The words that tell licenses apart (names,
versions, conditions such as NC) must be the template's, with none added.

Stretches start and end one template length around the words that every notice
has one of, so the whole text is searched and only a little of it aligned.
Null and empty texts have no notices; rows that share a doc_id are reported
each.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clicktide.worker import ship_by_value

ship_by_value(__name__)

_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
_CC = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Wording of common notices, by SPDX identifier or, where a notice names no license, by its claim.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", "Released under the 2-Clause BSD License."),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Released under the 3-Clause BSD License."),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC0-1.0": ("Licensed under CC0 1.0.", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    "all-rights-reserved": ("All rights reserved.",),
}
TEMPLATES |= {
    name: (
        f"This work is licensed under the GNU {kind}General Public License, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
        f"Public License as published by the Free Software Foundation, either version {version} of the License",
    )
    for name, (kind, version) in _GNU.items()
}
TEMPLATES |= {
    f"CC-{short}-{version}": (
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {long} {version} {scope} License.",
    )
    for short, long in _CC.items()
    for version, scope in (("4.0", "International"), ("3.0", "Unported"))
}
#: Words that tell licenses apart, besides version numbers.
NAMES = frozenset(
    "apache mit isc bsd mozilla eclipse gnu general lesser library affero cc cc0 creative commons zero "
    "attribution nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivatives".split()
)
#: Every template has one of these words.
SIGNS = frozenset("licensed license permission redistribution redistribute released reserved".split())
_WORD = re.compile(r"\w+(?:\.\d+)*")
_VERSION = re.compile(r"\d{1,2}(?:\.\d+)*")
_SIGN = re.compile(r"\b(?:licensed?|permission|redistribut(?:e|ion)|released|reserved)\b", re.IGNORECASE)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` (by rising first place) with rising second places."""
    tops: list[int] = []  # second place on top of each pile
    cards: list[int] = []  # that pair's index
    back = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back[i] = cards[pile - 1] if pile else -1
        tops[pile:pile + 1], cards[pile:pile + 1] = [b], [i]
    i, chain = cards[-1] if cards else -1, []
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Places of aligned words as (in text, in template)."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
        places = {w: i for i, w in enumerate(template[b:b_end], b) if in_template[w] == 1}
        anchors = [(i, places[w]) for i, w in enumerate(text[a:a_end], a) if in_text[w] == 1 and w in places]
        chain = _longest_rising(anchors)
        found += chain
        if chain:
            edges = [(a - 1, b - 1), *chain, (a_end, b_end)]
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:])]
    return sorted(found)


def _words(spans: list[str]) -> list[str]:
    """In lower case, and version 3.0 as 3."""
    return [w[:-2] if w.endswith(".0") else w.lower() for w in spans]


def _names(tokens: list[str]) -> list[str]:
    """The words that tell licenses apart, in order."""
    return [w for w in tokens if w in NAMES or _VERSION.fullmatch(w)]


def notices(text: str, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, min_coverage: float = 0.8) -> list[dict]:
    """License, coverage, and start and end (in characters) of each notice; of overlapping ones the longest."""
    if not _SIGN.search(text):
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    tokens = _words([text[a:b] for a, b in spans])
    present = set(tokens)
    signs = [i for i, w in enumerate(tokens) if w in SIGNS]
    found = []
    for name, wordings in templates.items():
        for wording in wordings:
            template = _words(_WORD.findall(wording))
            names = _names(template)
            if not present.issuperset(names):
                continue
            done = 0
            for sign in signs:
                if sign < done:
                    continue
                # around the sign, then from where the template would start: the first may reach into another notice
                starts = [sign - len(template)] + [sign - i for i, w in enumerate(template) if w == tokens[sign]]
                for start in (max(done, x) for x in starts):
                    pairs = align(tokens[start : sign + len(template)], template)
                    if len(pairs) < min_coverage * len(template):
                        continue
                    first, last = start + pairs[0][0], start + pairs[-1][0]
                    if _names(tokens[first : last + 1]) == names:
                        found.append((len(pairs), len(pairs) / len(template), name, first, last))
                        done = last + 1
                        break
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda x: (-x[0], -x[1], x[3])):
        if all(notice[3] > other[4] or notice[4] < other[3] for other in kept):
            kept.append(notice)
    return [
        {"license": name, "coverage": coverage, "start": spans[first][0], "end": spans[last][1]}
        for _, coverage, name, first, last in sorted(kept, key=lambda x: x[3])
    ]


def scan(
    docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, min_coverage: float = 0.8
) -> DataFrame:
    """One row per notice: doc_id, license, coverage, start and end in characters, and the notice's text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    templates = dict(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for n in notices(text or "", templates, min_coverage):
                    ids.append(doc)
                    rows.append((n["license"], n["coverage"], n["start"], n["end"], text[n["start"] : n["end"]]))
            types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            names = ["doc_id", "license", "coverage", "start", "end", "notice"]
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["doc_id"].type), *columns], names)

    schema = f"doc_id {kind}, license string, coverage double, start long, end long, notice string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
