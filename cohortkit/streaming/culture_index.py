"""First early and first late positive culture per admission, kept current as culture
rows stream in.

Positive cultures from the stream join the (static) admissions table; a streaming
aggregation keeps the minimum culture time per (patient, admission, onset) in Spark's
state store, and each micro-batch's changed keys replace their rows in a stored table, of
which only the folders that hold them are rewritten.
A row arriving late with an earlier time lowers the minimum and so replaces the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.text import contains_all
from cohortkit.functions.timeops import minute_boundaries
from cohortkit.plans.params import DEFAULT_PARAMS, PhenotypeParams
from cohortkit.sources.schemas import KNOWN
from cohortkit.streaming.store import FolderTable

KEYS = ["subject_id", "hadm_id", "onset"]
#: Folders of the stored index, by a hash of the admission. Fixed for the life of an index.
INDEX_FOLDERS = 256

INDEX_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("onset", T.StringType()),
    T.StructField("sab_time", T.TimestampNTZType()),
    T.StructField("admittime", T.TimestampNTZType()),
])

_CULTURE_COLUMNS = ["subject_id", "hadm_id", "charttime", "spec_type_desc", "org_name"]


def culture_stream_schema() -> T.StructType:
    known = KNOWN["microbiologyevents"]
    return T.StructType([T.StructField(c, known[c]) for c in _CULTURE_COLUMNS])


def index_updates(cultures: DataFrame, admissions: DataFrame,
                  params: PhenotypeParams = DEFAULT_PARAMS) -> DataFrame:
    """Streaming (or batch) aggregation: earliest positive culture per key and onset."""
    positive = cultures.filter(
        contains_all("spec_type_desc", params.specimen_words)
        & contains_all("org_name", params.organism_words)
        & F.col("hadm_id").isNotNull() & F.col("charttime").isNotNull())
    timed = positive.join(admissions.select("hadm_id", "admittime"), "hadm_id", "inner")
    onset = minute_boundaries("admittime", "charttime")
    labelled = (timed.filter(onset.isNotNull())
                .withColumn("onset", F.when(onset > F.lit(params.onset_cutoff_min), F.lit("late"))
                            .otherwise(F.lit("early"))))
    return (labelled.groupBy("subject_id", "hadm_id", "onset", "admittime")
            .agg(F.min("charttime").alias("sab_time"))
            .select(*[f.name for f in INDEX_SCHEMA.fields]))


def index_table(spark: SparkSession, output_root: str) -> FolderTable:
    folder = F.pmod(F.xxhash64("subject_id", "hadm_id"), F.lit(INDEX_FOLDERS)).cast("int")
    return FolderTable(spark, output_root, INDEX_SCHEMA, folder)


def merge_into(table: FolderTable, changed: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of the changed keys in the table (applied once per batch)."""
    if table.log.applied(batch_id):
        return
    changed = changed.persist()
    try:
        folders = table.folders(changed)
        kept = table.read(folders).join(changed.select(*keys), keys, "left_anti")
        table.commit(kept.unionByName(changed.select(*kept.columns)), batch_id, folders)
    finally:
        changed.unpersist()


def start_culture_index_stream(spark: SparkSession, source_path: str, admissions: DataFrame,
                               output_root: str, checkpoint_dir: str,
                               params: PhenotypeParams = DEFAULT_PARAMS,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the stream over culture files under source_path (a folder or glob)."""
    reader = spark.readStream.schema(culture_stream_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cultures = reader.parquet(source_path)
    table = index_table(spark, output_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into(table, batch, KEYS, batch_id)

    writer = (index_updates(cultures, admissions, params).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_culture_index(spark: SparkSession, output_root: str) -> DataFrame:
    return index_table(spark, output_root).read()
