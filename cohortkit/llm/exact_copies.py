"""Exact copies of documents, found by naming text blocks.

A text without white space is cut into blocks of a fixed number of bytes. The distinct
blocks are sorted and get integer names. Adjacent names then form pairs, whose distinct
values are sorted and named in turn, until each document has a single name. Two documents
have the same name at the same depth exactly when their texts are equal: names are given
to contents, not to hashes of them.

Only DataFrame functions run here. Whole blocks are shuffled once; afterwards a block is
looked up by a 128-bit key which is first checked to be free of collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import SPACE, keep

BLOCK_BYTES = 4096


def _names(contents: DataFrame, *by: str) -> DataFrame:
    """Distinct rows of `contents` with an integer `name` each, in sorted order per task."""
    return (contents.distinct().sortWithinPartitions(*by)
            .withColumn("name", F.monotonically_increasing_id()))


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key: str | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, row, n_chars, text_sha256, depth, name.

    Rows have equal (depth, name) exactly when their texts are equal without white space;
    a null text counts as empty. `row` tells repeated or null ids apart (it is the column `key`
    if one is named), `n_chars` is the length of the original text, `text_sha256` the digest of
    the text without white space.
    """
    squeezed = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE + "+", "").cast("binary")
    number = F.col(key) if key else F.monotonically_increasing_id()
    texts = docs.select("doc_id", number.alias("row"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        squeezed.alias("bytes"))
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length("bytes") - 1) / block_bytes)).cast("int")),
        lambda i: F.substring(F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))

    seed = 0
    while True:  # another seed is needed only if two blocks ever share a 128-bit key
        def key(block: Column, seed: int = seed) -> Column:
            return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("k1"),
                            F.xxhash64(F.lit(2 * seed + 1), block).alias("k2"))

        cut = texts.select(F.explode(blocks).alias("block"))
        named = keep(_names(cut.select(key(F.col("block")).alias("k"), "block"), "block").select("k.*", "name"))
        if named.groupBy("k1", "k2").count().where("count > 1").isEmpty():
            break
        seed += 1

    facts = keep(texts.select("doc_id", "row", "n_chars",
                              F.sha2("bytes", 256).alias("text_sha256"),
                              F.transform(blocks, lambda block: key(block)).alias("keys")))
    left = facts.agg(F.max(F.size("keys"))).first()[0] or 0
    now = keep(facts.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "k"))
               .select("row", "n", "pos", "k.*").join(named, ["k1", "k2"]).select("row", "n", "pos", "name"))
    done = [now.where("n = 1").select("row", F.lit(0).alias("depth"), "name")]
    while left > 1:
        half = F.expr("pos div 2").cast("int")
        pairs = keep(now.where("n > 1").groupBy("row", ((F.col("n") + 1) / 2).cast("int").alias("n"), half.alias("pos"))
                     .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                          F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")))
        now = keep(pairs.join(keep(_names(pairs.select("a", "b"), "a", "b")), ["a", "b"])
                   .select("row", "n", "pos", "name"))
        done.append(now.where("n = 1").select("row", F.lit(len(done)).alias("depth"), "name"))
        left = (left + 1) // 2
    names = done[0]
    for more in done[1:]:
        names = names.union(more)
    return facts.drop("keys").join(names, "row")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key: str | None = None) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    `docs` needs doc_id and text; other columns are ignored. Returns one row per row of
    `docs`: doc_id, keep_id (the longest original text of the group, then the smallest
    id), group_size, kept, text_sha256. A null text counts as empty, and empty texts are
    copies of each other. Of repeated rows one is kept. An empty table gives no rows.
    A column `key` of distinct longs, if named, is returned too.
    """
    named = keep(text_names(docs, block_bytes, key))
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id"), F.col("row")))
    groups = keep(named.groupBy("depth", "name").agg(F.count("*").alias("group_size"), best.alias("best")))
    return (named.join(groups, ["depth", "name"])
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256",
                    *([F.col("row").alias(key)] if key else [])))
