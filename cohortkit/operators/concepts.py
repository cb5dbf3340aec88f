"""Concept sets: codes or items chosen by keywords or listed inline, and joins through them.

A concept set drawn from a dictionary can never be larger than the dictionary, so its size
in bytes is bounded before it is computed. `bounded_broadcast` uses that bound to decide
between a broadcast hash join and the ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.functions.text import contains_all, contains_any

# Largest size in memory that a concept set may have and still be broadcast to every executor.
BROADCAST_MAX_BYTES = 128 << 20


def bounded_broadcast(df: DataFrame, upper_bound_bytes: int,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast of df only when its proven size bound is within max_bytes.

    Beyond the bound the frame is returned unhinted and Spark plans a shuffle join
    (or its adaptive planner broadcasts it once the measured size allows).
    """
    return F.broadcast(df) if upper_bound_bytes <= max_bytes else df


def keyword_filter(df: DataFrame, text_col: str, all_of: Sequence[str] | None = None,
                   any_of: Sequence[str] | None = None) -> DataFrame:
    """Rows whose folded text contains every word of all_of and at least one of any_of."""
    tests: list[Column] = []
    if all_of:
        tests.append(contains_all(text_col, all_of))
    if any_of:
        tests.append(contains_any(text_col, any_of))
    if not tests:
        raise ValueError("give all_of or any_of")
    return df.filter(reduce(lambda a, b: a & b, tests))


def keyword_concepts(dictionary: DataFrame, id_col: str, text_col: str,
                     all_of: Sequence[str] | None = None,
                     any_of: Sequence[str] | None = None) -> DataFrame:
    """Distinct ids of dictionary entries whose text matches the keyword rule."""
    return keyword_filter(dictionary, text_col, all_of, any_of).select(id_col).distinct()


def restrict_to(facts: DataFrame, concepts: DataFrame, on: str | list[str],
                concept_bound: int) -> DataFrame:
    """Facts whose code is in the concept set; never multiplies fact rows."""
    return (facts.join(bounded_broadcast(concepts, concept_bound), on, "left_semi")
            .select(*facts.columns))


def code_list_predicate(code_col: str, version_col: str,
                        codes: Iterable[tuple[str, int]]) -> Column:
    """Exact match on (code, version) pairs, written as a filter Parquet can push down."""
    by_version: dict[int, list[str]] = {}
    for code, version in codes:
        by_version.setdefault(int(version), []).append(code)
    if not by_version:
        raise ValueError("empty code list")
    return reduce(or_, [
        (F.col(version_col) == F.lit(v)) & F.col(code_col).isin(cs)
        for v, cs in sorted(by_version.items())
    ])


def inline_code_table(spark: SparkSession, codes: Iterable[tuple[str, int]]) -> DataFrame:
    """The code list as a two-column relation (icd_code, icd_version)."""
    schema = T.StructType([
        T.StructField("icd_code", T.StringType(), False),
        T.StructField("icd_version", T.LongType(), False),
    ])
    return spark.createDataFrame([(c, int(v)) for c, v in codes], schema)
