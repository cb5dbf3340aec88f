"""Exact copies, near copies and near vectors against plain versions on small tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from cohortkit.llm.exact_copies import exact_copies
from cohortkit.llm.frames import components
from cohortkit.llm.near_copies import near_copies, shingles
from cohortkit.llm.near_vectors import near_vectors

DOCS = "doc_id long, text string, kept string, name int"  # two columns that clash with results


def _reachable(ids, linked):
    """Smallest id that each id reaches by pairs for which `linked` holds."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def _texts():
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    base = list(random.choice(words, 400))
    texts = {0: None, 1: "", 2: " \t\n", 3: "One two", 4: "one  TWO\n", 5: "one two three", 6: "x" * 9000, 7: "x" * 8999 + "y",
             8: "x" * 4096, 9: "x" * 4000 + " " + "x" * 96, 10: "é" * 5000, 11: "é" * 5000}
    for i in range(20, 50):  # copies of one text with more and more words changed
        copy = list(base)
        for at in random.choice(400, (i - 20) // 2, replace=False):
            copy[at] = f"new{i}-{at}"
        texts[i] = " ".join(copy)
    return texts


def test_exact_copies_match_plain_grouping(spark):
    texts = _texts()
    rows = exact_copies(spark.createDataFrame([(i, t, "a", 1) for i, t in texts.items()], DOCS), block_bytes=64).collect()
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        group = [i for i, t in plain.items() if t == plain[r["doc_id"]]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), keep == r["doc_id"])
        assert r["text_sha256"] == hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()


def test_exact_copies_of_repeated_rows_and_of_nothing(spark):
    rows = exact_copies(spark.createDataFrame([(1, "a", "", 0), (1, "a", "", 0), (None, "a", "", 0)], DOCS)).collect()
    assert [r["group_size"] for r in rows] == [3] * 3 and sum(r["kept"] for r in rows) == 1
    assert exact_copies(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("block", [1024, 6])
def test_near_copies_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("cohortkit.llm.near_copies.BLOCK", block)
    texts = _texts()
    rows = near_copies(spark.createDataFrame([(i, t, "a", 1) for i, t in texts.items()], DOCS)).collect()

    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: runs(t) for i, t in texts.items()}
    root = _reachable(list(texts), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in texts}
    assert near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_text_is_compared_once(spark, monkeypatch):
    from pyspark.sql import GroupedData

    compared, apply = [], GroupedData.applyInPandas
    monkeypatch.setattr(GroupedData, "applyInPandas", lambda self, *how: compared.append(self._df.count()) or apply(self, *how))
    text = " ".join(f"w{i}" for i in range(200))
    docs = [(i, text, "", 0) for i in range(500)] + [(500, text + " more", "", 0)]
    rows = near_copies(spark.createDataFrame(docs, DOCS)).collect()
    assert len(rows) == 501 and {r["component_id"] for r in rows} == {0}
    assert compared == [2]


def test_shingles_split_words_at_ascii_space_only():
    assert len(shingles("a b c d e f")) == 2
    assert (shingles("A b\x0bc") == shingles("a  B C")).all()
    assert (shingles("a b") != shingles("a b")).all()
    assert len(shingles("a b " * 50_000)) == 2


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 60)] + [(5, 5)]
    found = {r["id"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(10, 60)]}


@pytest.mark.parametrize("block", [2048, 50])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("cohortkit.llm.near_vectors.BLOCK", block)
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    x = centres[random.integers(0, 40, 300)] + random.normal(size=(300, 16)) * random.choice([0.05, 0.4], (300, 1))
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    vectors |= {300: None, 301: [], 302: [0.0] * 16, 303: [float("nan")] * 16, 304: [None] * 16, 305: [float("inf")] * 16,
                306: vectors[0], 307: [1.0, 2.0]}
    rows = near_vectors(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items() if i < 300 or i == 306}

    def linked(a, b):
        return a != b and a in unit and b in unit and unit[a] @ unit[b] >= 0.9

    wanted = {i: sum(linked(i, j) for j in vectors) for i in vectors}
    found = {r["vec_id"]: r["n_links"] for r in rows}
    assert found.keys() == wanted.keys() and all(found[i] <= wanted[i] for i in wanted)
    assert sum(found.values()) >= 0.9 * sum(wanted.values())
    assert all(r["component_id"] == r["vec_id"] and r["kept"] for r in rows if r["vec_id"] not in unit)
    root = _reachable(list(vectors), linked)
    assert sum(root[r["vec_id"]] == r["component_id"] for r in rows) >= 0.95 * len(rows)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_near_vectors_with_more_lists_and_many_copies(spark):
    """1,500 different vectors need more lists than the 4 of the first sample; one vector makes up a third of all rows."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(150, 16))
    x = centres[random.integers(0, 150, 1500)] + random.normal(size=(1500, 16)) * 0.25
    x = np.concatenate([x, np.repeat(x[:1], 750, axis=0)])
    vectors = spark.createDataFrame([(i, v.tolist(), 0, "a") for i, v in enumerate(x)], "vec_id long, embedding array<double>, n int, row string")
    rows = near_vectors(vectors, n_lists=4, probes=1, sample=400).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    wanted = (unit @ unit.T >= 0.9).sum(1) - 1
    assert (rows["n_links"] <= wanted).all()
    assert rows["n_links"].sum() >= 0.9 * wanted.sum()
    assert rows["n_links"][1:1500].sum() >= 0.9 * wanted[1:1500].sum()
    assert (rows["component_id"][1500:] == rows["component_id"][0]).all()
