"""Near copies of documents by MinHash with tensored banding.

A document is the set of its runs of five words. Two small collections of band keys are
computed for it, each key from a few minhashes, and every pair of a key from the first and
a key from the second makes the key of one hash table. So 2 x 8 keys serve 64 tables, and
64 minhashes do the work of 512. Documents that meet in a table are candidates. The less
alike documents may be, the more keys are used.

Candidates gather in clusters, and within these the full sets are compared. A large cluster
is dealt out in blocks that each meet its first block. That links nearly all of a large group
of copies; only members that it leaves outside the largest part meet all blocks. So the work
grows with the size of a group, not with its square. Links are reported as spanning forests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import components, keep
from cohortkit.llm.near_vectors import _forest
from cohortkit.operators.concepts import bounded_broadcast

RUN = 5
HASHES = 4  # minhashes in a key
MISSED = 0.003  # most of the pairs just alike enough that may share no key of a collection
BLOCK = 1024
CACHED_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = hashed = xxh3_64_intdigest(word)
        return hashed


_HASHES = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, run: int = RUN) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `run` words, A-Z lower-cased.

    A text with fewer words has the whole of them as its one run, a text without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(run, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total + hashed[i:i + len(total)])
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def keys_for(percent: int) -> int:
    """Keys that each collection needs to find pairs that are `percent` % alike: 8 for 85, 12 for 80."""
    return next(n for n in count(1) if (1 - (percent / 100) ** HASHES) ** n <= MISSED)


@cache
def _odd(keys: int) -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 63, (2 * keys * HASHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(found: np.ndarray, keys: int) -> np.ndarray:
    """The `keys` keys of each of both collections for a set of hashes that isn't empty."""
    odd = _odd(keys)
    least = np.full(len(odd), np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(found, len(found) // 2048 + 1):  # hashes already: a product permutes them
        np.minimum(least, (odd * part).min(1), out=least)
    key = np.zeros(2 * keys, np.uint64)
    for column in least.reshape(2 * keys, HASHES).T:
        key = _mixed(key + column)
    return key.view(np.int64)


def _alike(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have an intersection of at least `percent` % of their union."""
    sizes = np.array([len(s) for s in sets])
    doc, (_, item, times) = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[item] > 1
    doc, item = doc[shared], np.unique(item[shared], return_inverse=True)[1]
    order = np.argsort(item, kind="stable")
    doc, item = doc[order], item[order]
    both, width = np.zeros((len(sets), len(sets)), np.float32), max(256, (1 << 22) // len(sets))
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        a, b = np.searchsorted(item, (first, first + width))
        has = np.zeros((len(sets), min(width, int(item[b - 1]) - first + 1)), np.float32)
        has[doc[a:b], item[a:b] - first] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def near_copies(docs: DataFrame, percent: int = 85, run: int = RUN, key: str | None = None) -> DataFrame:
    """Groups of documents linked by sets of word runs that are `percent` % alike or more.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per row of
    `docs`: doc_id, n_shingles (size of its set), component_id (the smallest doc_id it
    reaches by links, itself included) and kept (whether that is itself). Links are
    confirmed on the full sets. A null, empty or wordless text has an empty set and links
    with nothing. Rows that repeat an id are linked by their own texts. Two documents that
    are just `percent` % alike meet in a table with a probability over 0.99; more alike ones,
    more surely.
    A column `key` of distinct longs, if named, is returned too, and `kept` then holds for
    exactly one row of each group, also where ids are null or repeated.
    """
    n_keys = keys_for(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                sets = [shingles(x, run) for x in batch.column("text").to_pylist()]
                names = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                keys = [band_keys(s, n_keys).tolist() if len(s) else [] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in ("row", "doc_id", "h1", "h2")]
                    + [pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["row", "doc_id", "h1", "h2", "n_shingles", "set_name", "keys"])

    # two hashes find a text again in the second reading
    texts = docs.select("doc_id", F.xxhash64(F.lit(1), "text").alias("h1"), F.xxhash64(F.lit(2), "text").alias("h2"), "text",
                        (F.col(key) if key else F.monotonically_increasing_id()).alias("row"))
    known = keep(texts.select("row", F.col("doc_id").cast("long"), "h1", "h2", "text")
                 .mapInArrow(describe, "row long, doc_id long, h1 long, h2 long, n_shingles long, set_name binary, keys array<long>"))

    # equal sets need one comparison only
    first = keep(known.where("set_name is not null").groupBy("set_name")
                 .agg(F.min(F.struct("row", "h1", "h2", "keys")).alias("d"))).select("set_name", "d.*")
    # a table joins documents that share both of its keys, so only keys that occur again make tables
    single = first.select("row", F.posexplode("keys").alias("at", "key"))
    again = single.groupBy("at", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = single.join(again, ["at", "key"]).groupBy("row").agg(F.collect_list("at").alias("shared"))
    pair = F.explode(F.flatten(F.transform(F.filter("shared", lambda i: i < n_keys), lambda i: F.transform(
        F.filter("shared", lambda j: j >= n_keys), lambda j: F.xxhash64(i, j - n_keys, F.get("keys", i), F.get("keys", j))))))
    met = keep(first.join(shared, "row").select("row", "keys", "shared")).select("row", pair.alias("key"))
    tables = met.groupBy("key").agg(F.min("row").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    clusters = keep(components(met.join(keep(tables), "key").select(F.col("row").alias("a"), "b").where("a <> b").distinct()))

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        links = _forest(_alike([shingles(x, run) for x in rows["text"]], percent), ids, ids)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def confirmed(dealt: DataFrame) -> DataFrame:
        """Links among the members that share a place `at` (i, j) of a cluster."""
        return keep(dealt.join(different, ["h1", "h2"])
                    .select("id", "root", "text", F.explode("at").alias("at")).select("id", "root", "text", "at.*")
                    .groupBy("root", "i", "j").applyInPandas(confirm, "a long, b long"))

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return keep(df.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)))

    def places(i: Column, j: Column, last: Column) -> Column:
        """Places (i, j), (i, j + 1)... (i, last)."""
        return F.transform(F.sequence(j, last), lambda k: F.struct(i.alias("i"), k.alias("j")))

    # each block of a cluster meets the first one, which links nearly all of a large group
    zero, block, last = F.lit(0), F.col("block"), F.col("blocks") - 1
    members = keep(clusters.join(blocks(clusters, "blocks"), "root")
                   .join(first.select(F.col("row").alias("id"), "h1", "h2"), "id")
                   .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # only texts of members are shuffled, and each once: tasks drop its copies first, so a very common one fills no group
    wanted = bounded_broadcast(members.select("h1", "h2"), 64 * members.count())
    different = texts.where("text is not null").select("h1", "h2", "text").join(wanted, ["h1", "h2"], "left_semi").dropDuplicates(["h1", "h2"])
    parts = components(confirmed(members.withColumn("at", F.when(block > 0, places(zero, block, block))
                                                    .otherwise(places(zero, F.least(F.lit(1), last), last)))))

    # members outside the largest part of a cluster then meet all others
    large = keep(members.where("blocks > 2").join(parts.select("id", F.col("root").alias("part")), "id", "left")
                 .withColumn("part", F.coalesce("part", "id")))
    main = large.groupBy("root", "part").count().groupBy("root").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    apart = large.join(main, "root").withColumn("apart", F.col("part") != F.col("main"))
    others = blocks(apart.where("apart"), "others")
    if not others.isEmpty():
        own = F.pmod(F.xxhash64(F.lit(1), "id"), F.col("others")).cast("int")
        met = F.transform(F.sequence(zero, F.col("others") - 1), lambda i: F.struct(i.alias("i"), block.alias("j")))
        more = confirmed(apart.join(others, "root").withColumn(
            "at", F.when(F.col("apart"), F.array_union(met, places(own, zero, last))).otherwise(met)))
        parts = components(parts.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))
    roots = first.select("set_name", "row").join(parts.withColumnRenamed("id", "row"), "row", "left").select("set_name", F.coalesce("root", "row").alias("root"))
    joined = keep(known.select("row", "doc_id", "n_shingles", "set_name").join(keep(roots), "set_name", "left")
                  .select("row", "doc_id", "n_shingles", F.coalesce("root", "row").alias("root")))
    stays = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    names = keep(joined.groupBy("root").agg(F.min("doc_id").alias("component_id"), stays.alias("stays")))
    kept = F.col("row") == F.col("stays") if key else F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (joined.join(names, "root")
            .select("doc_id", "n_shingles", "component_id", kept.alias("kept"), *([F.col("row").alias(key)] if key else [])))
