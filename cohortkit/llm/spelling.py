"""Spelling variants of words, found by edits that Bloom filters let pass.

For each word of the vocabulary all spellings are made that lack one of its letters or have
another in its place; a missing letter of one word is an extra letter of the other, so these
edits reach all words that differ by one. Nearly all of these spellings are no words. Filters
of the vocabulary, one or more for each word length, are broadcast to sort them out: hashes of
edits are derived from the word's own hash and looked up without spelling them. Only what
passes is spelled, shuffled and joined with the vocabulary, which removes false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import keep

LETTERS = rb"[a-z\xC0-\xFF]+"  # of a text in Latin-1 whose A-Z are lower-cased
COUNTED_WORDS = 500_000  # different words that a task counts before it passes them on
FILTER_WORDS = 4 << 20  # in one filter
FILTER_BITS = 16  # for each word
PART_BITS = (1 << 31) - 1  # of a hash, which deal words of one length to several filters
BROADCAST_BYTES = 64 << 20  # of filters at a time
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(BASE, n, 1 << 64))


def hashes(letters: np.ndarray) -> np.ndarray:
    """Hash of each row of letters: a polynomial, so that hashes of edits follow from it."""
    total = np.zeros(len(letters), np.uint64)
    for i in range(letters.shape[1]):
        total += letters[:, i] * _power(i)
    return total


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _bits(x: np.ndarray) -> np.ndarray:
    """Four of the 64 bits of a block."""
    one, six = np.uint64(1), np.uint64(63)
    return (one << (x & six)) | (one << (x >> np.uint64(6) & six)) | (one << (x >> np.uint64(12) & six)) | (one << (x >> np.uint64(18) & six))


def _block(x: np.ndarray, blocks: int) -> np.ndarray:
    return ((x >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def bloom_filter(found: np.ndarray) -> np.ndarray:
    """Blocked Bloom filter of hashes: all bits of one lie in a 64-bit block."""
    blocks = np.zeros(len(found) * FILTER_BITS // 64 + 1, np.uint64)
    found = _scattered(found)
    np.bitwise_or.at(blocks, _block(found, len(blocks)), _bits(found))
    return blocks


def passes(blocks: np.ndarray, found: np.ndarray) -> np.ndarray:
    found = _scattered(found)
    bits = _bits(found)
    return blocks[_block(found, len(blocks))] & bits == bits


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of letters (A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased) occurs: word, n."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # characters beyond Latin-1 turn into question marks, which separate words like themselves
                counts.update(re.findall(LETTERS, (text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their letters."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer("".join([words[i] for i in at]).encode("latin-1"), np.uint8).reshape(-1, size).astype(np.uint64)


def _candidates(words: list[str], alphabet: np.ndarray, filters: dict[int, list[tuple[int, int, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and the letters of their edits that pass a filter: one letter less, or a later one of the alphabet."""
    def let_pass(size: int, found: np.ndarray) -> np.ndarray:
        passed = np.zeros(found.shape, bool)
        for part, parts, blocks in filters.get(size, ()):
            passed |= passes(blocks, found) & ((found & np.uint64(PART_BITS)) % np.uint64(parts) == part)
        return passed

    for at, letters in _by_length(words):
        size, whole, before = letters.shape[1], hashes(letters), np.zeros(len(letters), np.uint64)
        for i in range(size):
            own = letters[:, i] * _power(i)
            if size - 1 in filters:
                passed = let_pass(size - 1, before + (whole - before - own) * np.uint64(INVERSE))
                if i:  # of equal neighbours one is left out
                    passed &= letters[:, i] != letters[:, i - 1]
                yield at[passed], np.delete(letters[passed], i, 1)
            if size in filters:
                word, letter = np.nonzero(let_pass(size, (whole - own)[:, None] + alphabet * _power(i)) & (alphabet > letters[:, i, None]))
                edited = letters[word]
                edited[:, i] = alphabet[letter]
                yield at[word], edited
            before += own


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """Words of all texts, each with the more common spelling that it is a variant of.

    `docs` needs text; other columns are ignored. Words are runs of letters as `word_counts`
    takes them, of at least `least_letters` letters that occur `least_n` times or more. Words
    are near if one letter is missing, extra or replaced. Returns one row per word: word,
    form (its most common near word, if that is `ratio` times as common; of equally common ones
    the first in code-point order), root (where following forms ends; the word itself without
    a form), n, n_near (number of near words) and form_n (n of the form). Null and empty texts hold no words.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = batch.column("word").to_pylist(), np.zeros(batch.num_rows, np.uint64)
            for at, letters in _by_length(words):
                found[at] = hashes(letters)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], names=["word", "n", "hash"])

    common = word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_n))
    vocabulary = keep(common.mapInArrow(described, "word string, n long, hash long"))
    size = F.length("word").alias("size")
    sizes = {r["size"]: r["count"] for r in vocabulary.groupBy(size).count().collect()}  # one row for each length
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).distinct().collect()  # 90 letters at most
    alphabet = np.array(sorted(ord(r["c"]) for r in used if r["c"]), np.uint64)
    parts = {s: -(-n // FILTER_WORDS) for s, n in sizes.items()}
    words_of = {(s, p): sizes[s] // parts[s] for s in sizes for p in range(parts[s])}

    def built(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"size": [key[0]], "part": [key[1]], "blocks": [bloom_filter(rows["hash"].to_numpy().view(np.uint64)).tobytes()]})

    parts_of = F.get(F.array(*(F.lit(parts.get(s, 1)) for s in range(max(sizes, default=0) + 1))), size)
    part = F.col("hash").bitwiseAND(F.lit(PART_BITS)) % parts_of
    filters = keep(vocabulary.select(size, part.cast("int").alias("part"), "hash").groupBy("size", "part")
                   .applyInPandas(built, "size int, part int, blocks binary"))

    pairs, left = vocabulary.select("word", "n", F.lit("").alias("near")).limit(0), sorted(words_of)
    while left:  # one turn, unless the filters are larger than what may be broadcast at a time
        turn, total = [], 0
        while left and (not turn or total + words_of[left[0]] * FILTER_BITS // 8 <= BROADCAST_BYTES):
            total += words_of[left[0]] * FILTER_BITS // 8
            turn.append(left.pop(0))
        chosen = F.concat_ws(" ", "size", "part").isin([f"{s} {p}" for s, p in turn])
        held: dict[int, list] = {}
        for row in filters.where(chosen).collect():
            held.setdefault(row["size"], []).append((row["part"], parts[row["size"]], np.frombuffer(row["blocks"], np.uint64)))
        shared = docs.sparkSession.sparkContext.broadcast(held)

        def probed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                    for at, letters in _candidates(batch.column("word").to_pylist(), alphabet, shared.value):
                        if len(at):
                            text, width = letters.astype(np.uint8).tobytes().decode("latin-1"), letters.shape[1]
                            yield pa.RecordBatch.from_arrays(
                                [batch.column("word").take(pa.array(at)), batch.column("n").take(pa.array(at)),
                                 pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string())], names=["word", "n", "near"])

        pairs = pairs.union(vocabulary.select("word", "n").mapInArrow(probed, "word string, n long, near string"))

    real = keep(pairs.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n"))
    both = real.select("word", "near", "near_n").union(real.select("near", "word", "n"))
    most = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), F.col("near").alias("w"))).alias("top"))
    is_form = -F.col("top.m") >= ratio * F.col("n")
    forms = keep(vocabulary.select("word", "n").join(most, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("top.w")).alias("form"),
        F.when(is_form, -F.col("top.m")).alias("form_n")))
    return forms.join(_roots(forms.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Where following `steps` (word, root) ends. Each turn doubles their length; forms get more common
    with each step, so few turns are enough."""
    steps = keep(steps)
    while True:
        further = keep(steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps
