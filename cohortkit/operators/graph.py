"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import durable


#: Links in a partition. Few links in many partitions would cost a file each, in every step.
PART_LINKS = 20_000


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected `links` (a long, b long): one row (id, root) per
    linked id, root being the smallest id it can reach.

    Alternates two steps until no link changes: each id passes its smallest neighbour to
    the larger ones, then to the smaller ones. Rows per id stay bounded by the number of
    links, and an id with very many links is pre-aggregated before each shuffle.
    """
    def both(df: DataFrame) -> DataFrame:
        return df.select("a", "b").union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def tally(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a > b from here on
    now = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b")).distinct())
    seen = tally(now)
    parts = seen[0] // PART_LINKS + 1
    now = now.coalesce(parts)
    while seen[0]:
        # larger neighbours of each id move to the id's smallest neighbour or itself
        around = both(now)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = durable(large.coalesce(parts))
        # smaller neighbours and the id itself move to the smallest of them
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        now = durable(small.coalesce(parts))
        if (after := tally(now)) == seen:
            break
        seen = after
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).union(roots)
