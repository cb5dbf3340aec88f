"""Helpers shared by the corpus operators: durable intermediates, numbering, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.graph import components
from cohortkit.session import durable as keep
from cohortkit.session import new_run_dir

__all__ = ["SPACE", "WORD", "components", "keep", "keyed", "numbered", "table"]

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed(df: DataFrame, name: str = "_row") -> DataFrame:
    """`df` with a distinct long for each row, written with the rows so that all readers see the same.

    It tells rows apart whose ids are null or repeated.
    """
    folder = new_run_dir(df.sparkSession, "keyed-rows")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def numbered(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """`df` with its rows numbered 0, 1, 2... in `order`, without gathering them in one task.

    Rows are range-partitioned and sorted; only the row count of each partition reaches
    the driver. `order` has to be total for the numbers to be the same in every run.
    """
    placed = keep(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    first, starts = 0, []
    for row in placed.groupBy(part.alias("p")).count().orderBy("p").collect():
        starts.append((row["p"], first))
        first += row["count"]
    if not starts:
        return placed.withColumnRenamed("_at", name)
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _first long")
    return (placed.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")  # one row per partition
            .withColumn(name, F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_first"))
