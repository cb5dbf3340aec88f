"""Patience alignment of texts with licence templates."""

from cohortkit.llm.licences import TEMPLATES, aligned, licence_notices


def test_alignment():
    assert aligned("x a b c y".split(), "a b c".split()) == 3
    assert aligned([], ["a"]) == aligned(["b"], ["a"]) == 0


def test_notices(spark):
    """Made-up texts around the notices."""
    mit, line = TEMPLATES["MIT"], TEMPLATES["MIT line"]
    rows = [
        (1, "start " + mit + " end", "MIT"),
        (2, None, None),
        (3, "", None),
        (4, f"{line}. " + "the software under test " * 500 + line, "MIT"),  # twice in one text
        (5, " filler words here ".join(line.split()), None),  # its words, far apart
        (6, mit.replace("free of charge", "without any charge").upper(), "MIT"),
        (7, (mit + " ") * 3, "MIT"),
        (7, TEMPLATES["GPL"].replace(" ", "\n * "), "GPL"),  # an id twice, a comment block
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string")
    found = licence_notices(docs)
    assert sorted(map(str, found.select("doc_id", "licence").collect())) == sorted(
        map(str, docs.select("doc_id", "licence").collect()))
    assert licence_notices(docs.where("false")).count() == 0


def test_relatives_are_told_apart(spark):
    """Made-up texts around common notices."""
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    rows = [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC"), ("Licensed under CC BY 4.0.", "CC-BY"), ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL"),
        ("It is licensed under the GNU Lesser General Public License, version 3.", "LGPL"),
        ("This program is free software: " + gnu.format("General Public License"), "GPL"),
        ("This program is free software: " + gnu.format("Lesser General Public License"), "LGPL"),
        ("This library is free software; " + gnu.format("Lesser General Public License"), "LGPL"),
        ("This program is free software: " + gnu.format("Affero General Public License"), "AGPL"),
        ("Released under the BSD License", "BSD"), ("Released under the Mystery License", None),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL"),
    ]
    docs = spark.createDataFrame([(i, "some words before it. " + text + " And more.") for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert [r["licence"] for r in licence_notices(docs).orderBy("doc_id").collect()] == [name for _, name in rows]


def test_versions_tags_and_denials(spark):
    """Made-up texts around common notices."""
    rows = [
        ("It is licensed under the GNU General Public License v3.", "GPL", "3.0"),
        ("You can redistribute it under the terms, licensed under the GNU Lesser General Public License, version 2.1", "LGPL", "2.1"),
        ("SPDX-License-Identifier: GPL-3.0-only", "GPL", "3.0"), ("SPDX-License-Identifier: MIT", "MIT", None),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", "CC-BY-SA", "4.0"), ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0", "2.0"),
        (TEMPLATES["GPL"].replace("*", "") + " as published by the Free Software Foundation, either version 2 of the License", "GPL", "2.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC", "4.0"), ("available under the MIT license, 3 files", "MIT", None),
        ("This is not released under the MIT License", None, None), ("It isn't available under the MIT License", None, None),
        ("The old part is not released under the MIT License. " + "More words follow here. " * 5 + "The rest is released under the MIT License.", "MIT", None),
    ]
    docs = spark.createDataFrame([(i, "Some words. " + text) for i, (text, _, _) in enumerate(rows)], "doc_id long, text string")
    found = licence_notices(docs).orderBy("doc_id").collect()
    assert [(r["licence"], r["version"]) for r in found] == [(name, version) for _, name, version in rows]
