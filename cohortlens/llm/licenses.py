"""License notices in documents.

Overlapping windows of a text meet license templates in MinHash bands; what meets is verified by the share of the
template's five-word shingles that the window holds. Windows start at every span, a power of two of at most twice a template's
length, and have two spans, so a notice lies whole in one window. A window that holds 0.8 of a template then has a Jaccard
similarity of at least 0.8 / 4.2 to it, and one of 44 bands of one row collides with a probability of 1 - (1 - 0.19)^44, over
0.9999. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE, BANDS = 5, 44
WORD = r"[\p{L}\p{N}]+"

_FSF = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_GNU = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

#: Notices by license, as authors are told to place them or usually word them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    *[("MIT", f"{verb} under the MIT License.") for verb in ("Licensed", "Distributed", "Available", "is")],
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *[(name, _FSF.format(title, version)) for name, title, version in _GNU],
    *[(name, f"licensed under the GNU {title}, version {version}.") for name, title, version in _GNU],
    *[(name, f"licensed under the GNU {title} v{name.split('-')[1]}.") for name, title, _ in _GNU],
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    *[(f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code, _ in _CREATIVE_COMMONS],
    *[(f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.") for code, title in _CREATIVE_COMMONS],
    *[(f"CC-{code}-3.0", f"This work is licensed under a Creative Commons {title} 3.0 Unported License.") for code, title in _CREATIVE_COMMONS],
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    *[("BSD", f"under the BSD {clauses}-Clause License") for clauses in (2, 3)],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "under the Mozilla Public License, Version 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    *[("ISC", f"{verb} under the ISC License.") for verb in ("Licensed", "Released")],
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in ("Apache-2.0", "MPL-2.0", "EPL-1.0", "EPL-2.0", "CC0-1.0", *(name for name, *_ in _GNU))],
    *[("BSD", f"SPDX-License-Identifier: BSD-{clauses}-Clause") for clauses in (2, 3)],
]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _told_apart(templates: list[tuple[str, str]]) -> list[list[list[str]]]:
    """For each template, the shingles that it has and a similar notice of another license lacks, by such notice."""
    held = []
    for _, text in templates:
        words = _words(text)
        held.append({" ".join(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))})
    return [
        [sorted(own - other) for (name, _), other in zip(templates, held, strict=True) if name != license_ and own & other and own - other]
        for (license_, _), own in zip(templates, held, strict=True)
    ]


def telling_words(templates: list[tuple[str, str]], least: float) -> list[str]:
    """Words of which a text must hold one to hold `least` of any template's shingles: long ones, few per template."""
    chosen: set[str] = set()
    for _, text in templates:
        words = _words(text)
        shingles = [set(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not s & chosen for s in shingles) < least * len(shingles):
                break
            chosen.add(word)
    return sorted(chosen)


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " ")))


def _bands(shingles: Column) -> Column:
    least = [F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band)))) for band in range(BANDS)]
    return F.array(*[F.xxhash64(value, F.lit(band)) for band, value in enumerate(least)])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licenses that documents carry: (doc_id, license, containment), one row per document and license.

    containment is the largest share of a template's shingles that a window of the text holds, `least` or more. Words are runs of letters
    and digits in lower case. Where notices of several licenses are alike, a window must also hold half of what tells one from each other. Rows that repeat a doc_id give one row per license; null texts carry none.
    """
    lengths = {name_text: max(1, len(_words(name_text[1])) - SHINGLE + 1) for name_text in templates}
    known = docs.sparkSession.createDataFrame([(n, license_, text, 2 ** lengths[license_, text].bit_length(), apart) for n, ((license_, text), apart) in enumerate(zip(templates, _told_apart(templates), strict=True))], "template int, license string, notice string, span int, apart array<array<string>>")
    known = known.withColumn("wanted", F.array_distinct(_shingles(F.regexp_extract_all(F.lower("notice"), F.lit(WORD), F.lit(0)))))
    known = known.withColumn("apart", F.transform("apart", lambda some: F.transform(some, lambda s: F.xxhash64(s))))
    known = known.select("template", "license", "span", "wanted", "apart", F.explode(F.array_distinct(_bands(F.col("wanted")))).alias("band"))
    spans = sorted({2 ** length.bit_length() for length in lengths.values()})
    chosen = telling_words(templates, least)
    telling = F.lit(False)
    for word in chosen:
        telling |= F.contains(F.lower("text"), F.lit(word))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (SHINGLE - 1), F.lit(1)), F.col("span"))
    windows = (
        docs.where(telling).select("doc_id", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", "words", F.explode(F.array(*map(F.lit, spans))).alias("span"))
        .select("doc_id", "span", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("span") * 2 + (SHINGLE - 1)))).alias("words"))
        .where(F.arrays_overlap("words", F.array(*map(F.lit, chosen))))
        .select("doc_id", "span", _shingles(F.col("words")).alias("held"))
        .select("doc_id", "span", "held", F.explode(_bands(F.col("held"))).alias("band"))
    )
    # the templates are a short list that the caller states
    met = windows.join(F.broadcast(known), ["span", "band"])
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    named = F.forall("apart", lambda some: F.size(F.array_intersect(some, F.col("held"))) * 2 >= F.size(some))
    return met.where((share >= least) & named).select("doc_id", "license", share.alias("containment")).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))
