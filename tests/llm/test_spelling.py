"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import spelling
from cohortkit.llm.spelling import bloom_filter, passes, spelling_variants

DOCS = "doc_id long, text string, word string, n int"  # two columns that clash with results


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize(("filter_words", "broadcast_bytes"), [(4 << 20, 64 << 20), (7, 1)])
def test_same_as_comparing_all_words(spark, monkeypatch, filter_words, broadcast_bytes):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(spelling, "BROADCAST_BYTES", broadcast_bytes)
    random = np.random.default_rng(3)
    stems = ["letter", "lettter", "étude", "ÉTUDE", "paper", "pâper", "ababab", "babab", "aaaaa", "aaaaaa"]
    words = [w[:i] + c + w[i + j:] for w in stems for i in range(len(w)) for c in ("", "a", "ß", "T") for j in (0, 1)]
    texts = ["-".join(random.choice(words, 300) if i % 2 else random.choice(stems, 90)) + "漢letter" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate([*texts, None, "", "1 2"])], DOCS)
    found = spelling_variants(docs)

    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [x for x in known if _near(w, x)] for w in known}
    form = {w: min(near[w], key=lambda x: (-known[x], x)) for w in known if near[w]}
    form = {w: x for w, x in form.items() if known[x] >= 2 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert len(known) > 50 and len({root(w) for w in form}) > 1
    assert sorted(map(tuple, found.collect())) == sorted((w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def test_filter_passes_its_own_and_few_others():
    random = np.random.default_rng(1)
    own, others = random.integers(0, 1 << 63, (2, 50_000), np.uint64)
    blocks = bloom_filter(own)
    assert passes(blocks, own).all() and passes(blocks, others).mean() < 0.03
