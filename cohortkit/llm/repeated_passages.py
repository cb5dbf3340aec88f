"""Removal of passages that earlier documents hold already, by a family of suffix arrays.

A byte goes if it lies in a run of `least` bytes that also starts in a document with a
smaller id. Any two equal runs have to meet in one task, so each run is dealt to a shard by
its own content: by the least hash of the short strings within it. Neighbouring runs mostly
share that string and travel together as one piece of text.

A shard takes its documents in batches, in the order of their ids. The suffixes of a new
batch are sorted by a 64-bit fingerprint of their first `least` bytes, which puts equal runs
side by side. The sorted array is then scanned against the levels, the sorted arrays of all
batches before; what they hold is repeated. Afterwards the batch becomes a level of its own,
and levels of about equal size merge. So a shard with n batches keeps about log n levels.

The runs of one document lie in many shards, more the more text there is. So a shard does not
return a row for each document, but one for each block of documents; a block then joins what
all shards found, and returns one row for each document that loses anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 50
SEED = 12  # bytes of the strings that choose a shard
BATCHES = 4
SHARD_BYTES = 8 << 20  # of text whose runs one shard compares
BLOCK_BYTES = 32 << 20  # of text whose removed spans are joined at once
BUFFER_BYTES = 12 << 20  # of text that a task reads before it sends pieces
SLICE_BYTES = 1 << 18
NO_ID = (1 << 63) - 1


def fingerprints(text: np.ndarray, n: int, kind: type = np.uint64) -> np.ndarray:
    """Hash of the `n` bytes that start at each place of `text`, built from hashes of half the length."""
    base, modulus = 0x9E3779B97F4A7C15, 1 << (8 * np.dtype(kind).itemsize)
    if len(text) < n:
        return np.zeros(0, kind)
    part, size, found, done = text.astype(kind) + kind(1), 1, None, 0
    while True:
        shift = kind(pow(base, size, modulus))
        if n & size:
            if found is None:
                found = part
            else:
                more = part[done:]
                found = found[:len(more)] * shift + more[:len(found)]
            done += size
        if 2 * size > n:
            return found[:len(text) - n + 1]
        part = part[:-size] * shift + part[size:]
        size *= 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    x = (x ^ (x >> np.uint32(12))) * np.uint32(0x297A2D39)
    return x ^ (x >> np.uint32(15))


def _least_of(x: np.ndarray, n: int) -> np.ndarray:
    """Least of the `n` values from each place on."""
    size = 1
    while 2 * size <= n:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (n - size)], x[n - size:]) if n > size else x


def pieces(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """Pieces of neighbouring runs that belong together: document, start in it, number of runs (`least`
    at most), chooser of the shard, and a fingerprint of the whole piece."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    doc, seed = np.repeat(np.arange(len(texts), dtype=np.int32), sizes), min(SEED, least)
    whole = doc[:len(text) - least + 1] == doc[least - 1:]  # runs that end in the document where they start
    chosen = _least_of(_mixed(fingerprints(text, seed, np.uint32)), least - seed + 1)
    new = np.append(True, (chosen[1:] != chosen[:-1]) | ~whole[:-1])
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)
    cuts = (last - first) // least + 1  # text that repeats itself has long pieces
    at = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    first, last = np.repeat(first, cuts) + at * least, np.repeat(last, cuts)
    runs = np.minimum(last - first + 1, least)
    prints = fingerprints(text, least)
    name = prints[first] * np.uint64(0xBF58476D1CE4E5B9) + prints[first + runs - 1] + runs.astype(np.uint64)
    return doc[first], first - (np.cumsum(sizes) - sizes)[doc[first]], runs, _mixed(chosen[first] + np.uint32(1)), name


class Levels:
    """Sorted arrays of the fingerprints of earlier batches, each about twice as large as the next."""

    def __init__(self) -> None:
        self.arrays: list[np.ndarray] = []

    def hold(self, ordered: np.ndarray) -> np.ndarray:
        """Which of the sorted fingerprints a level holds."""
        found = np.zeros(len(ordered), bool)
        for level in self.arrays:
            at = np.searchsorted(level, ordered)
            found |= level[np.minimum(at, len(level) - 1)] == ordered
        return found

    def add(self, ordered: np.ndarray) -> None:
        """Take sorted fingerprints as a new level, and merge levels until each is clearly smaller than the last."""
        while self.arrays and 2 * len(ordered) > len(self.arrays[-1]):
            ordered = np.concatenate([self.arrays.pop(), ordered])
            ordered.sort(kind="stable")  # merges two sorted runs
        if len(ordered):
            self.arrays.append(ordered)


def _suffix_array(prints: np.ndarray) -> np.ndarray:
    """Order of the fingerprints. A fast sort by their upper bits comes first, with places in the lower ones."""
    bits = np.uint64(max(1, len(prints) - 1).bit_length())
    places = np.uint64((1 << int(bits)) - 1)
    packed = (prints & ~places) | np.arange(len(prints), dtype=np.uint64)
    packed.sort()
    order = (packed & places).astype(np.int64)
    now = prints[order]
    return order if (now[1:] >= now[:-1]).all() else order[np.argsort(now, kind="stable")]


def _within(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first, first + 1... for `n` places each."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _packed(ids: np.ndarray, sums: np.ndarray, doc: np.ndarray, start: np.ndarray, runs: np.ndarray, text: bytes) -> bytes:
    own, doc = np.unique(doc, return_inverse=True)
    head = np.array([len(own), len(doc)], np.int64)
    parts = (head, np.diff(ids[own], prepend=0), sums[own].astype(np.uint32), np.diff(doc, prepend=0).astype(np.int32),
             start.astype(np.int64).view(np.uint8).reshape(-1, 8).T[:5].copy(), runs.astype(np.uint16))
    return zstandard.compress(b"".join([p.tobytes() for p in parts]) + text, 6)


def _unpacked(body: bytes) -> tuple[np.ndarray, ...]:
    body = zstandard.decompress(body)
    docs, n = np.frombuffer(body, np.int64, 2)
    at, parts = 16, []
    for kind, size in ((np.int64, docs), (np.uint32, docs), (np.int32, n), (np.uint8, 5 * n), (np.uint16, n)):
        parts.append(np.frombuffer(body, kind, size, at))
        at += parts[-1].nbytes
    start = np.zeros((n, 8), np.uint8)
    start[:, :5] = parts[3].reshape(5, n).T
    doc = np.cumsum(parts[2])
    return (np.cumsum(parts[0])[doc], parts[1][doc].astype(np.int64), start.view(np.int64)[:, 0], parts[4].astype(np.int64),
            np.frombuffer(body, np.uint8, offset=at))


FOUND = "block int, ids array<long>, sums array<long>, sizes array<int>, spans array<int>"
SPANS = "id long, sum long, spans array<int>"  # a text has less than 2^31 bytes


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places where a row differs from the one before, the first included."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _lists(first: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The values in lists that begin at the places `first`."""
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int32()), pa.array(values, kind))


def _by_block(ids: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray, blocks: int) -> pa.Table:
    """One row for each block: its documents, their numbers of spans, and the spans as start, end, start, end..."""
    block = _mixed((ids ^ (ids >> 32) ^ sums).astype(np.uint32)) % np.uint32(blocks)
    order = np.lexsort((sums, ids, block))
    ids, sums, block, both = ids[order], sums[order], block[order], np.stack([start[order], end[order]], 1).ravel()
    docs = _changes(ids, sums)
    rows = _changes(block[docs])
    return pa.table({"block": pa.array(block[docs][rows], pa.int32()), "ids": _lists(rows, ids[docs], pa.int64()),
                     "sums": _lists(rows, sums[docs], pa.int64()), "sizes": _lists(rows, np.diff(np.append(docs, len(ids))), pa.int32()),
                     "spans": _lists(2 * docs[rows], both, pa.int32())})


def _joined(block: pa.Table) -> pa.Table:
    """One row for each document of a block: its spans in order, those that overlap or touch joined."""
    ids, sums, sizes, both = (pa.concat_arrays([c.flatten() for c in block[name].chunks]).to_numpy() for name in ("ids", "sums", "sizes", "spans"))
    order = np.lexsort((sums, ids))
    docs = order[_changes(ids[order], sums[order])]
    number = np.zeros(len(ids), np.int64)
    number[order] = np.repeat(np.arange(len(docs)), np.diff(np.append(_changes(ids[order], sums[order]), len(ids))))
    start, end = np.repeat(number, sizes) * (1 << 32) + both.reshape(-1, 2).T  # documents lie apart
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    start, end = start[new], reach[np.append(new[1:], len(reach)) - 1]
    both = np.stack([start, end], 1).ravel() & ((1 << 32) - 1)
    return pa.table({"id": pa.array(ids[docs], pa.int64()), "sum": pa.array(sums[docs], pa.int64()),
                     "spans": _lists(2 * _changes(start >> 32), both, pa.int32())})


def _compare(shard: pa.Table, least: int, blocks: int) -> pa.Table:
    """Spans of the shard's runs that documents with smaller ids hold, by block of documents."""
    levels, out = Levels(), [(np.zeros(0, np.int64),) * 4]
    rows = sorted(zip(shard["batch"].to_pylist(), range(shard.num_rows), strict=True))
    for batch, group in groupby(rows, key=lambda r: r[0]):
        parts, prints = [], []
        for _, row in group:
            *described, text = _unpacked(shard["body"][row].as_py())
            if batch < 0:  # known to be repeated when they were sent
                ids, sums, start, runs = described
                out.append((ids, sums, start, start + runs + least - 1))
                continue
            runs = described[3]
            size = runs + least - 1
            parts.append(described)
            prints.append(fingerprints(text, least)[_within(np.cumsum(size) - size, runs)])
        if not parts:
            continue
        ids, sums, start, runs = (np.concatenate(p) for p in zip(*parts, strict=True))
        found = np.concatenate(prints)
        owner = np.repeat(ids, runs)
        order = _suffix_array(found)
        found, owned = found[order], owner[order]
        new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        times = np.diff(np.append(new, len(found)))
        distinct = found[new]
        again = np.zeros(len(found), bool)
        again[order] = np.repeat(levels.hold(distinct), times) | (owned > np.repeat(np.minimum.reduceat(owned, new), times))
        levels.add(distinct)
        # repeated runs that follow each other in a piece make one span
        piece = np.repeat(np.arange(len(runs)), runs)
        apart = np.append(True, piece[1:] != piece[:-1])
        first = np.flatnonzero(again & (apart | ~np.append(False, again[:-1])))
        last = np.flatnonzero(again & (np.append(apart[1:], True) | ~np.append(again[1:], False)))
        begin = start[piece[first]] + first - (np.cumsum(runs) - runs)[piece[first]]
        out.append((ids[piece[first]], sums[piece[first]], begin, begin + (last - first) + least))
    return _by_block(*(np.concatenate(c) for c in zip(*out, strict=True)), blocks)


def _sent(batches: Iterator[pa.RecordBatch], least: int, shards: int, bounds: list[int]) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts, packed by shard and batch. Of equal pieces only the one with the smallest id
    is compared; the others are known to be repeated and only noted (as batch -1)."""
    ids, sums, texts, size = [], [], [], 0

    def flush() -> pa.RecordBatch:
        id_of, sum_of, found, at = np.array(ids, np.int64), np.array(sums, np.int64), [], 0
        while at < len(texts):  # slices that fit the processor's cache
            end, taken = at, 0
            while end < len(texts) and (end == at or taken + len(texts[end]) <= SLICE_BYTES):
                taken, end = taken + len(texts[end]), end + 1
            doc, *rest = pieces(texts[at:end], least)
            found.append((doc + at, *rest))
            at = end
        doc, start, runs, chooser, name = (np.concatenate(p) for p in zip(*found, strict=True))
        batch = np.searchsorted(np.array(bounds, np.int64), id_of)[doc]
        order = np.argsort(name)
        new = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1]))
        owned = id_of[doc[order]]
        known = owned > np.repeat(np.minimum.reduceat(owned, new), np.diff(np.append(new, len(owned))))
        batch[order[known]] = -1
        shard = (chooser.astype(np.uint64) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        text = np.frombuffer(b"".join(texts), np.uint8)
        first = np.cumsum([0, *map(len, texts)])[doc] + start
        place = shard * (len(bounds) + 2) + batch + 1
        order = np.argsort(place, kind="stable")
        rows: tuple[list, list, list] = ([], [], [])
        for some in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            own = int(batch[some[0]])
            body = text[_within(first[some], runs[some] + least - 1)].tobytes() if own >= 0 else b""
            for column, value in zip(rows, (int(shard[some[0]]), own, _packed(id_of, sum_of, doc[some], start[some], runs[some], body)), strict=True):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.binary())],
                                          names=["shard", "batch", "body"])

    for batch in batches:
        for doc_id, check, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            ids.append(doc_id.as_py())
            sums.append(check.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= BUFFER_BYTES:
                yield flush()
                ids, sums, texts, size = [], [], [], 0
    if texts:
        yield flush()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out what the spans of each document cover."""
    for whole in batches:
        for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
            kept, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text = text.as_py()
                if not spans.is_valid:
                    kept.append(text)
                    removed.append([])
                    continue
                start, end = np.reshape(spans.as_py(), (-1, 2)).T.tolist()
                kept.append(b"".join([text[a:b] for a, b in zip([0, *end], [*start, len(text)], strict=True)]))
                removed.append([{"start": a, "end": b} for a, b in zip(start, end, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.as_py()) for t in batch.column("text")], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_bytes", "kept", "removed"])


def without_repeated_passages(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Texts without the bytes in runs of `least` bytes that start in a document with a smaller id, too.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per row of
    `docs`: doc_id, n_bytes (of the text in UTF-8), kept (the bytes that stay, joined; a
    character may be cut) and removed (start and end of each removed span, in bytes). Texts
    are judged as they came in. A null text counts as empty. Rows that repeat an id take
    nothing from each other; a null id counts as the largest. Repeats within one document stay.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    unique = texts.groupBy("id").count().where("count > 1").isEmpty()
    texts = texts.withColumn("sum", F.lit(0).cast("long") if unique else F.crc32("text"))  # tells rows of one id apart
    key = ["id"] if unique else ["id", "sum"]
    shares = F.array(*(F.lit(i / BATCHES) for i in range(1, BATCHES)))
    size, bounds = texts.agg(F.sum(F.octet_length("text")), F.percentile_approx("id", shares)).first()
    shards, bounds = -(-(size or 1) // SHARD_BYTES), sorted(set(bounds or []))
    sent = (texts.where(F.octet_length("text") >= least).select("id", "sum", "text")
            .mapInArrow(lambda rows: _sent(rows, least, shards, bounds), "shard int, batch int, body binary"))
    blocks = -(-(size or 1) // BLOCK_BYTES)
    spans = (sent.groupBy("shard").applyInArrow(lambda shard: _compare(shard, least, blocks), FOUND)
             .groupBy("block").applyInArrow(_joined, SPANS))
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    return texts.join(spans, key, "left").select("doc_id", "text", "spans").mapInArrow(_cut, result)
