"""Packing token sequences into windows of one length, with hardly any padding.

A document longer than the window fills windows of its own; its rest, like every shorter
document, is packed with others. Combinations of two or three rests that fill a window
exactly are enumerated, and non-negative least squares finds how often to repeat each so
that together they use up the histogram of rest lengths. The repeats are rounded, and what
is left over is laid end to end and cut at the windows' ends.

Only the histogram, with at most one count for each length, reaches the driver. A rest
finds its window from its length and its rank among rests of that length.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.frames import keep

WINDOW = 4096
END_ID = 2
CACHED_WORDS = 250_000
BATCH_ROWS = 1000
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level vocabularies spell bytes that don't print as the characters from 256 on.
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


class WordEncoder(dict):
    """Token ids of white-space separated words, as little-endian uint32 bytes.

    The tokenizer has to drop white space and to treat letters apart from other signs, so
    that the ids of a text are those of its words in a row. Words are remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.parts: dict[str, bytes] = {}

    def _letters(self, text: str) -> bytes:
        """Ids of letters alone, without the costly splitting, for which there is nothing to split."""
        spelt = unicodedata.normalize("NFC", text).lower().encode().decode("latin-1").translate(BYTE_SIGNS)
        return np.array([t.id for t in self.model.tokenize(spelt)], "<u4").tobytes()

    def _signs(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, text: str, encode: Callable[[str], bytes]) -> bytes:
        if (ids := self.parts.get(text)) is None:
            self.parts[text] = ids = encode(text)
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:  # a single text may hold as many words
            self.clear()
            self.parts.clear()
        text = word.decode()
        core = text.rstrip(".,;:!?*#$%&|")
        if core.isalpha() and core.lower().isalpha() and "Σ" not in core:  # its lower case depends on its place
            ids = self._part(core, self._letters) + (self._part(text[len(core):], self._signs) if core != text else b"")
        else:
            ids = self._signs(text)
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Python gets at most so many rows at once from jobs that run meanwhile. A batch of whole
    texts is held by the JVM and by Python, for each core of an executor."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of each row of `docs` (doc_id, text): doc_id, row, n_tokens, ids.

    `ids` are little-endian, two bytes each (four if the vocabulary needs them), `end_id`
    last. `tokenizer` is the path of a word tokenizer's file, the same on all machines.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer)
        kind = "<u2" if encoder.whole.get_vocab_size() <= 1 << 16 else "<u4"
        end = np.array([end_id], kind).tobytes()
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                ids = [np.frombuffer(encoder.ids(text or ""), "<u4").astype(kind).tobytes() + end for text in batch.column("text").to_pylist()]
                size = pa.array([len(x) // int(kind[-1]) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), size, pa.array(ids, pa.binary())],
                                                 names=["doc_id", "row", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    return rows.mapInArrow(encode, "doc_id long, row long, n_tokens long, ids binary")


def combinations(counts: np.ndarray, most: int = 20_000) -> np.ndarray:
    """Rows of three lengths (0: none) that fill the window, for lengths that occur.

    `counts[n]` is the number of rests of length n; the window is `len(counts)`. All pairs
    are listed, and of the triples those whose rarest length is the most frequent.
    """
    window, there = len(counts), np.flatnonzero(counts)
    pairs = [(a, window - a, 0) for a in there if a <= window - a and counts[window - a]]
    often = there[np.argsort(-counts[there], kind="stable")][:400]
    a, b = (x.ravel() for x in np.meshgrid(often, often))
    c = window - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    rarest = np.minimum(np.minimum(counts[a], counts[b]), counts[c])
    best = np.argsort(-rarest, kind="stable")[:most]
    triples = np.stack([a, b, c], 1)[best[rarest[best] > 0]]
    return np.concatenate([np.array(pairs, int).reshape(-1, 3), triples])


def repeats(combos: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """How often to use each combination: min |uses - counts|² over repeats >= 0, rounded
    to whole numbers that never use more rests than there are."""
    left = counts.astype(float)
    left[0] = 0
    used, x = combos > 0, np.zeros(len(combos))

    def uses(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (used * x[:, None]).ravel(), len(counts))

    scale = (uses(np.ones(len(combos)))[combos] * used).sum(1) * 3.0
    for _ in range(steps):  # scaled projected gradient
        gap = left - uses(x)
        gap[0] = 0
        x = np.maximum(0, x + 3 * gap[combos].sum(1) / np.maximum(scale, 1))
    whole, rest = np.zeros(len(combos), np.int64), counts.astype(np.int64)
    for wanted in (np.rint(x), np.full(len(x), np.inf)):  # the solution first, then whatever still fits
        for i in np.argsort(-x, kind="stable"):
            lengths, times = np.unique(combos[i][used[i]], return_counts=True)
            if n := int(min(wanted[i], (rest[lengths] // times).min())):
                whole[i] += n
                rest[lengths] -= n * times
    return whole


@dataclass
class Plan:
    """Where the rests go: `slots` by length are (first rank, sequence, offset) in order of rank."""
    window: int
    slots: dict[int, np.ndarray]
    used: np.ndarray
    start: np.ndarray  # of the left-over rests of each length, laid end to end
    ends: np.ndarray  # of the last sequences, which are shorter than the window
    filled: int
    full: int

    @staticmethod
    def of(counts: np.ndarray) -> Plan:
        window, combos = len(counts), combinations(counts)
        times = repeats(combos, counts) if len(combos) else np.zeros(0, int)
        slots, used, sequence = {}, np.zeros(window, np.int64), 0
        for combo, n in zip(combos[times > 0], times[times > 0], strict=True):
            offset = 0
            for length in combo[combo > 0]:
                slots.setdefault(int(length), []).append((used[length], sequence, offset))
                used[length] += n
                offset += length
            sequence += int(n)
        over = (counts - used) * np.arange(window)
        start = np.concatenate([[0], np.cumsum(over)[:-1]])
        total = int(over.sum())
        full, end, ends = total // window, total // window * window, []
        for bit in reversed(range(window.bit_length())):  # powers of two need no padding
            if (total - full * window) >> bit & 1:
                end += 1 << bit
                ends.append(end)
        return Plan(window, {k: np.array(v, np.int64) for k, v in slots.items()}, used, start, np.array(ends, np.int64), sequence, full)

    @property
    def sequences(self) -> int:
        return self.filled + self.full + len(self.ends)

    def pieces(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece of the rest with this length and rank."""
        if rank < self.used[length]:
            slots = self.slots[length]
            first, sequence, offset = slots[np.searchsorted(slots[:, 0], rank, "right") - 1]
            return [(0, length, int(sequence + rank - first), int(offset))]
        at = int(self.start[length] + (rank - self.used[length]) * length)
        done, out, line = 0, [], self.full * self.window
        while done < length:
            if at < line:
                sequence, offset = divmod(at, self.window)
                room = self.window - offset
            else:
                k = int(np.searchsorted(self.ends, at, "right"))
                sequence, offset = self.full + k, at - int(self.ends[k - 1] if k else line)
                room = int(self.ends[k]) - at
            size = min(room, length - done)
            out.append((done, size, self.filled + sequence, offset))
            done, at = done + size, at + size
        return out


def packed(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack `docs` (doc_id, text; other columns are ignored) into sequences of `window` ids.

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids
    (little-endian uint32), doc_tokens, sequence_id, offset. `window` is a power of two.
    Sequences are full, but for the last few, whose lengths are smaller powers of two. A
    null or empty text is a document of `end_id` alone. Rows that repeat an id are packed
    each for itself. An empty table gives no rows.
    """
    with small_batches(docs.sparkSession):
        tokens = keep(token_ids(docs, tokenizer, end_id))
    sizes = keep(tokens.select("row", "n_tokens", (F.col("n_tokens") % window).cast("int").alias("rest"),
                               F.expr(f"n_tokens div {window}").alias("windows"), F.shiftright("row", 33).alias("part")))
    counts = np.zeros(window, np.int64)
    for rest, n in sizes.where("rest > 0").groupBy("rest").count().collect():
        counts[rest] = n
    plan = Plan.of(counts)

    # rank among rests of one length, and number of full windows before, by part and within it
    by_length = sizes.groupBy("part", "rest").agg(F.count("*").alias("n"))
    before = by_length.withColumn("ranked", F.sum("n").over(Window.partitionBy("rest").orderBy("part")) - F.col("n")).drop("n")
    first, starts = plan.sequences, []
    for part, n in sizes.groupBy("part").agg(F.sum("windows")).orderBy("part").collect():
        starts.append((part, first))
        first += n
    starts = docs.sparkSession.createDataFrame(starts, "part long, first long")
    within = (sizes.withColumn("nth", F.row_number().over(Window.partitionBy("part", "rest").orderBy("row")) - 1)
              .withColumn("earlier", F.sum("windows").over(Window.partitionBy("part").orderBy("row")) - F.col("windows")))
    ranked = (within.join(before, ["part", "rest"]).join(F.broadcast(starts), "part")  # one row per part
              .select("row", "n_tokens", "rest", "windows", (F.col("nth") + F.col("ranked")).alias("rank"),
                      (F.col("first") + F.col("earlier")).alias("first")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for n, rest, windows, rank, first in zip(rows["n_tokens"], rows["rest"], rows["windows"], rows["rank"], rows["first"], strict=True):
                own = [(k * window, window, first + k, 0) for k in range(windows)]
                out.append(own + ([(n - rest + a, *b) for a, *b in plan.pieces(rest, rank)] if rest else []))
            yield pd.DataFrame({"row": rows["row"], "pieces": [np.array(x, np.int64).ravel() for x in out]})

    placed = ranked.mapInPandas(place, "row long, pieces array<long>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                rows = []
                for doc, n, ids, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                    rows += [(doc, start, size, ids[start:start + size].tobytes(), n, sequence, offset)
                             for start, size, sequence, offset in zip(*[iter(pieces)] * 4, strict=True)]
                kinds = (pa.int64(),) * 3 + (pa.binary(),) + (pa.int64(),) * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return (tokens.join(placed, "row").select("doc_id", "n_tokens", "ids", "pieces")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
