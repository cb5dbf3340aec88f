"""Removal of repeated passages against a plain version over all runs of bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from cohortkit.llm import repeated_passages
from cohortkit.llm.repeated_passages import Levels, without_repeated_passages

DOCS = "doc_id long, text string, id string, kept string"  # two columns that clash with results
LAST = 1 << 63


def _texts():
    """Made-up texts that share passages of each other, some of just 49 or 50 bytes."""
    random = np.random.default_rng(4)
    words = ["ab", "cde", "fghi", "é", "klm", "nopq", "ß", "xyz"]
    long = [" ".join(random.choice(words, 60)) for _ in range(8)]
    texts = [long[i % 8][i % 50:] + " ".join(random.choice(words, 20)) + long[(3 * i + 1) % 8][:40 + 7 * (i % 12)] for i in range(60)]
    return [*texts, None, "", "a" * 500, "a" * 49, "a" * 50, "ab" * 300, long[0][:25] + long[0][:25], texts[0], texts[0], "x" * 30 + long[1] * 40]


def _plain(rows, least):
    """Bytes that stay, and the number of removed spans, of each (id, bytes)."""
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        for at in range(len(text) - least + 1):
            first.setdefault(text[at:at + least], i)
    out = []
    for i, text in rows:
        gone = np.zeros(len(text) + 2, int)
        for at in range(len(text) - least + 1):
            if first[text[at:at + least]] < i:
                gone[at + 1:at + 1 + least] = 1
        out.append((len(text), bytes(np.frombuffer(text, np.uint8)[gone[1:-1] == 0]), int((np.diff(gone) == 1).sum())))
    return out


@pytest.mark.parametrize(("least", "shard_bytes"), [(50, 1 << 20), (50, 2000), (9, 3000)])
def test_same_as_comparing_all_runs(spark, monkeypatch, least, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 1000)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 2 * shard_bytes)
    texts = _texts()
    ids = [*range(len(texts) - 4), 7, 7, None, None]  # repeated and missing ids
    docs = spark.createDataFrame([(i, t, "", "") for i, t in zip(ids, texts, strict=True)], DOCS)
    found = without_repeated_passages(docs, least).collect()
    wanted = _plain([(LAST if i is None else i, (t or "").encode()) for i, t in zip(ids, texts, strict=True)], least)
    assert sorted((r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in found) == sorted(wanted)
    assert all(r["n_bytes"] == len(r["kept"]) + sum(s["end"] - s["start"] for s in r["removed"]) for r in found)


def test_no_texts(spark):
    assert without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0
    assert without_repeated_passages(spark.createDataFrame([(1, None, "", ""), (2, "short", "", "")], DOCS)).count() == 2


def test_levels_merge_and_keep_all():
    levels, random, seen = Levels(), np.random.default_rng(0), set()
    for _ in range(64):
        batch = np.unique(random.integers(0, 5000, 100, np.uint64))
        assert levels.hold(batch).tolist() == [x in seen for x in batch.tolist()]
        levels.add(batch)
        seen |= set(batch.tolist())
    assert len(levels.arrays) <= 7


def test_rows_do_not_grow_with_documents_times_shards():
    """Forty equal texts over many shards: a shard returns a row for each block, a block one for each document."""
    text = np.random.default_rng(7).integers(97, 123, 3000, np.uint8).tobytes()
    docs = pa.RecordBatch.from_pydict({"id": list(range(40)), "sum": [0] * 40, "text": [text] * 40})
    sent = pa.Table.from_batches(repeated_passages._sent(iter([docs]), 50, 8, [20]))
    shards = [sent.filter(pa.compute.equal(sent["shard"], i)) for i in range(8)]
    found = [repeated_passages._compare(shard, 50, 2) for shard in shards]
    assert all(0 < shard.num_rows <= 2 for shard in found)
    every = pa.concat_tables(found)
    joined = pa.concat_tables([repeated_passages._joined(every.filter(pa.compute.equal(every["block"], i))) for i in range(2)])
    assert sorted(zip(joined["id"].to_pylist(), joined["spans"].to_pylist(), strict=True)) == [(i, [0, 3000]) for i in range(1, 40)]
