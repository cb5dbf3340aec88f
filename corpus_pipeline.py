"""Prepare `documents` for training a language model: clean, deduplicate, mix and pack.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")

The input folder holds documents.parquet (doc_id, text, source and other columns) and
labels.parquet (doc_id, toxic). Each stage works on all that the one before it kept, and
all but the last return the columns of documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import exact_copies, mixing, near_copies, packing, toxicity
from cohortkit.llm.frames import keyed, table
from cohortkit.llm.jobs import TOKENIZER_FILE
from cohortkit.session import new_run_dir


def _kept(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The rows of `docs` that `judge` marks as kept, told apart by a key and not by their ids."""
    rows = keyed(docs)
    return rows.join(judge(rows, key="_row").where("kept").select("_row"), "_row", "left_semi").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones calls toxic."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(model.scores("text") < 0.5)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in white space at most."""
    return _kept(docs, exact_copies.exact_copies)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its runs of five words."""
    return _kept(docs, partial(near_copies.near_copies, percent=80))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target shares of words."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, with the sequence and the offset where each belongs."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents, each one's result written and read again by the next."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
