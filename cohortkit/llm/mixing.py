"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; a document's expected number of copies is its
source's target over its source's size. Whole copies are taken as they are. The fractional
rests are settled in pairs: words move at random from one document to the other until one
of the two has a whole number of copies, so the sum of expected words never changes.
Pairs are settled within small groups in parallel, and the one document that each group
leaves open goes on to the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import WORD, keep, keyed, numbered

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Word target of each source of `sizes` (source, size).

    Sources in code point order, null last, take the weights in turn and share the words
    of all of them. A target stops at `max_copies` times its source's size; what exceeds
    it is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = numbered(totals, "rank", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = keep(ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_copies))
    words, open_weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    share = words / open_weight if words else 0.0
    while True:
        full = F.col("weight") * F.lit(share) >= F.col("most")
        taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        again = (words - (taken or 0)) / open_weight if open_weight else share
        if again <= share:
            break
        share = again
    return ranked.select("source", "rank", "source_size", "n_docs",
                         F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(share))).alias("target"))


def _settle(words: np.ndarray, part: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Expected copies `part` of documents of `words` words, rounded but for one at most."""
    part, one = part.copy(), 0
    for other in range(1, len(part)):
        p, q, w, v = part[one], part[other], words[one], words[other]
        up, down = min((1 - p) * w, q * v), min(p * w, (1 - q) * v)  # words that can move either way
        if random.random() * (up + down) < down:  # by these odds, no expectation changes
            p, q = (p + up / w, 0.0) if up == q * v else (1.0, q - up / v)
        else:
            p, q = (0.0, q + down / v) if down == p * w else (p - down / w, 1.0)
        part[one], part[other] = p, q
        if p in (0.0, 1.0):
            one = other
    return part


def mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
            seed: int = 0, key: str | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    `docs` needs doc_id, text and source; other columns are ignored. Returns one row per
    row of `docs`: doc_id, size (words; 0 for a null or empty text), source_size, target
    (words, of its source) and taken (words, repeats counted). `taken` is a whole number
    of copies, save for one document of each source that the rounding leaves open and
    the mix takes in part. The choice depends on ids, sizes and `seed` alone. Documents
    without words, and an empty table, take nothing. A column `key` of distinct longs, if
    named, is returned too.
    """
    extra = [F.col("row").alias(key)] if key else []
    sized = keep(docs.select("doc_id", "source", (F.col(key) if key else F.monotonically_increasing_id()).alias("row"),
                             F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")))
    if sized.isEmpty():
        return sized.select("doc_id", "size", F.col("size").alias("source_size"),
                            F.col("size").cast("double").alias("target"), F.col("size").alias("taken"), *extra)
    targets = keep(source_targets(sized, weights, max_copies))
    per_doc = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_docs") / GROUP)
    planned = keep(sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
                   .select("row", "doc_id", "size", "source_size", "target", "rank",
                           F.floor(per_doc).alias("whole"), (per_doc - F.floor(per_doc)).alias("part"),
                           F.xxhash64(F.lit(seed), "doc_id").alias("key"), groups.alias("groups"))
                   .withColumn("group", F.pmod("key", F.col("groups"))))

    def settle_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "size", "row"], ignore_index=True)
        random = np.random.default_rng([seed, int(rows["rank"][0]), int(rows["group"][0]), len(rows)])
        return rows.assign(part=_settle(rows["size"].to_numpy(float), rows["part"].to_numpy(), random))

    rest = planned.where("size > 0 and part > 0").select("row", "rank", "group", "key", "size", "part")
    left, settled = targets.agg(F.max(groups)).first()[0], []
    while True:
        level = keep(rest.groupBy("rank", "group").applyInPandas(settle_group, rest.schema))
        between = "part > 0 and part < 1"
        if left <= 1:
            settled.append(level)
            break
        settled.append(level.where(f"not ({between})"))
        rest = level.where(between).withColumn("group", F.expr(f"group div {GROUP}"))
        left = -(-left // GROUP)
    more = settled[0]
    for level in settled[1:]:
        more = more.union(level)
    more = more.select("row", F.round(F.col("part") * F.col("size")).cast("long").alias("more"))
    return (planned.join(more, "row", "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + F.coalesce("more", F.lit(0))).cast("long").alias("taken"), *extra))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The rows of `docs`, each as often as the mix takes it, with the columns of `docs`.

    Texts stay whole. Where the mix takes a document in part, a draw by its contents and the
    seed decides on one copy more or less, so that the expected number of words stays the same.
    Rows that repeat an id, or have none, count each.
    """
    rows = keyed(docs)
    taken = mixture(rows, key="_row", **how).where("taken > 0").select("_row", (F.col("taken") / F.col("size")).alias("_copies"))
    draw = F.pmod(F.xxhash64(F.lit(how.get("seed", 0)), F.lit("last"), "doc_id", "source", "text"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("_copies") + draw).cast("int")
    return (rows.join(taken, "_row").withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(docs.columns))
