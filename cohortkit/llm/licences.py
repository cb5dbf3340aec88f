"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in both text and template are anchors. The longest sequence of them
in the same order on both sides is kept, and the gaps between are aligned the same way.
The share of the template's words that align is its coverage.

Alignment runs over passages up to about twice as long as the template, so the words have
to stand together, and a notice that a text repeats is found as well as a single one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices of common licences; what follows a blank in a name tells notices of one licence apart.
#: A passage needs all words between asterisks, which tell a licence from its relatives.
TEMPLATES = {
    "MIT line": "Released under the *MIT* License",
    "BSD line": "Released under the *BSD* License",
    "ISC line": "Released under the *ISC* License",
    "Apache-2.0 line": "Licensed under the *Apache* License, Version 2.0",
    "GPL line": "licensed under the GNU *General* Public License",
    "LGPL line": "licensed under the GNU *Lesser* General Public License",
    "AGPL line": "licensed under the GNU *Affero* General Public License",
    "MPL line": "Licensed under the *Mozilla* Public License, Version 2.0",
    "EPL line": "Licensed under the *Eclipse* Public License, Version 2.0",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "Apache-2.0": "Licensed under the *Apache* License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU *General* Public License",
    "LGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU *Lesser* General Public License",
    "LGPL library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU *Lesser* General Public License",
    "LGPL 2": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU *Library* General Public License",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU *Affero* General Public License",
    "MPL": "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "CC0 line": "Licensed under *CC0* 1.0",
    "CC0": "Licensed under *Creative* *Commons* *Zero*",
}
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-NC": "Attribution NonCommercial",
                      "BY-ND": "Attribution NoDerivatives", "BY-NC-SA": "Attribution NonCommercial ShareAlike",
                      "BY-NC-ND": "Attribution NonCommercial NoDerivatives"}.items():
    TEMPLATES[f"CC-{_short} line"] = f"Licensed under *CC* *{_short.replace('-', '* *')}* 4.0"
    TEMPLATES[f"CC-{_short} tag"] = f"SPDX-License-Identifier: *CC* *{_short.replace('-', '* *')}*"
    TEMPLATES[f"CC-{_short}"] = f"Licensed under a *Creative* *Commons* *{_long.replace(' ', '* *')}* 4.0 International License"

for _tag in ("MIT", "BSD", "ISC", "Apache", "GPL", "LGPL", "AGPL", "MPL", "EPL", "Unlicense", "CC0"):
    TEMPLATES[f"{'Apache-2.0' if _tag == 'Apache' else _tag} tag"] = f"SPDX-License-Identifier: *{_tag}*"

#: Words that deny a notice if they stand shortly before it; "t" ends words such as "isn't".
DENIALS = frozenset(("not", "never", "no", "nor", "t", "cannot"))
#: Licences with versions, and how a version follows their names.
VERSIONED = ("Apache", "GPL", "LGPL", "AGPL", "MPL", "EPL", "CC")
VERSION = re.compile(r"(?:^|\bversion |\bv ?)([1-9])\b(?: ([0-9])\b)?")


def aligned(a: list[str], b: list[str]) -> int:
    """Number of words of `b` that align with `a`, in order."""
    total, open_ = 0, [(0, len(a), 0, len(b))]
    while open_:
        i, j, k, m = open_.pop()
        while i < j and k < m and a[i] == b[k]:
            i, k, total = i + 1, k + 1, total + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m, total = j - 1, m - 1, total + 1
        if i == j or k == m:
            continue
        ours, theirs = Counter(a[i:j]), Counter(b[k:m])
        at = {w: n for n, w in enumerate(a[i:j], i) if ours[w] == 1}
        pairs = [(at[w], n) for n, w in enumerate(b[k:m], k) if theirs[w] == 1 and w in at]
        ends, last, before = [], [], [-1] * len(pairs)
        for n, (x, _) in enumerate(pairs):  # longest increasing subsequence
            p = bisect_left(ends, x)
            before[n] = last[p - 1] if p else -1
            ends[p:p + 1], last[p:p + 1] = [x], [n]
        n = last[-1] if last else -1
        while n >= 0:
            x, y = pairs[n]
            total += 1
            open_.append((x + 1, j, y + 1, m))
            j, m, n = x, y, before[n]
        if last:
            open_.append((i, j, k, m))
    return total


def covered(hits: list[tuple[int, str]], text: list[str], template: list[str], least: float,
            needed: frozenset[str] = frozenset()) -> tuple[float, int]:
    """Coverage of `template` by the passage of `text` that has most of it, and the place in
    `text` after the first of the `needed` words there.

    `hits` are the places and words of `text` that any template has. Overlapping passages
    of four half templates are aligned wherever they hold the `needed` words and enough words
    of the template, and don't deny it; 0 if none does.
    """
    half, known = -(-len(template) // 2), set(template)
    key = next((n for n, w in enumerate(template) if w in needed), None)
    held = Counter(i // half for i, w in hits if w in known)
    best = 0, 0
    for first in sorted({max(0, b - n) for b in held for n in range(4)}):
        if sum(held[first + n] for n in range(4)) >= least * len(template):
            start = first * half
            passage = text[start:start + 4 * half]
            if not needed.issubset(passage):
                continue
            places = [start] if key is None else [
                i for i, w in enumerate(passage, start) if w == template[key] and DENIALS.isdisjoint(text[max(0, i - key - 2):i])]
            if places and (n := aligned(passage, template)) > best[0]:
                best = n, places[0] + 1
    return best[0] / len(template), best[1]


def version_after(text: list[str], place: int, needed: frozenset[str]) -> str | None:
    """Version such as 3.0 that the 20 words of `text` from `place` on give, `needed` ones aside."""
    while place < len(text) and text[place] in needed:
        place += 1
    found = VERSION.search(" ".join(text[place:place + 20]))
    return f"{found[1]}.{found[2] or 0}" if found else None


def licence_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Best covered template of each row of `docs` (doc_id, text): doc_id, licence, version, coverage.

    `licence` is null below a coverage of `least`. Coverage is 0 for null and empty texts, and
    where no passage has enough words of a template. Of templates covered alike the longest
    counts, so a relative with more words in its name is not taken for the plain licence. `version`
    is null if the notice names none. A notice that the words before it deny ("not released under")
    does not count. Other columns are ignored, repeated rows are judged each, and an empty table
    gives no rows.
    """
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    wanted = {name: words(text) for name, text in templates.items()}
    needed = {name: frozenset(words(" ".join(re.findall(r"\*(.+?)\*", text)))) for name, text in templates.items()}
    known = {w for template in wanted.values() for w in template}

    def best(text: str | None) -> tuple[str | None, str | None, float]:
        found = words(text)
        hits = [(i, w) for i, w in enumerate(found) if w in known]
        held = {w for _, w in hits}
        share, size, name, place = 0.0, 0, "", 0
        for label, template in wanted.items():
            if needed[label] <= held and sum(w in held for w in template) >= least * len(template):
                part, at = covered(hits, found, template, least, needed[label])
                share, size, name, place = max((share, size, name, place), (part, len(template), label, at))
        if share < least:
            return None, None, share
        licence = name.split()[0]
        return licence, version_after(found, place, needed[name]) if licence.split("-")[0] in VERSIONED else None, share

    @F.pandas_udf("licence string, version string, coverage double")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([best(text) for text in batch], columns=["licence", "version", "coverage"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
