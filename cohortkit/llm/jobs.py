"""One function per corpus job, each (spark, input_dir) -> DataFrame over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import centroids, licences, mixing, near_vectors, packing, page_text, repeated_passages, toxicity, url_templates, warc
from cohortkit.llm import exact_copies as copies
from cohortkit.llm import near_copies as near
from cohortkit.llm.frames import table
from cohortkit.session import new_run_dir

#: The word tokenizer's file in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = table(spark, input_dir, "pages")
    return (pages.select("page_id", "url", page_text.main_text_of("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block for every page URL, by rule or else by path template."""
    return url_templates.judged_urls(table(spark, input_dir, "pages")).drop("url")


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return copies.exact_copies(table(spark, input_dir, "documents"))


def page_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to a new web archive and describe each record read back from it."""
    folder = new_run_dir(spark, "page-archive")
    warc.write_archive(table(spark, input_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mixing.mixture(table(spark, input_dir, "documents"))


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return (packing.packed(table(spark, input_dir, "documents"), tokenizer)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out fifth."""
    docs, labels = table(spark, input_dir, "documents"), table(spark, input_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.scores("text").alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def vector_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of near-duplicates of every vector, and the group it belongs to."""
    return near_vectors.near_vectors(table(spark, input_dir, "embeddings"))


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near.near_copies(table(spark, input_dir, "documents"))


def licence_notices(spark: SparkSession, input_dir: str) -> DataFrame:
    """The licence notice that each document holds, if any."""
    return licences.licence_notices(table(spark, input_dir, "documents"))


def passages_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a checksum of what stays."""
    found = repeated_passages.without_repeated_passages(table(spark, input_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cluster of every vector, its distance to the centroid, and a checksum of that."""
    numbers = F.concat_ws(",", F.col("centroid").cast("array<string>"))
    return centroids.clustered(table(spark, input_dir, "embeddings")).withColumn("centroid_sha256", F.sha2(numbers, 256)).drop("centroid")
