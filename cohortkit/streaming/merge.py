"""A stored cohort table kept equal to the flagship cohort as input rows arrive.

Rows arrive in batches, to any of the ten tables and in any order. Each batch is
appended to an accumulated copy of its tables (once per batch id), the cohort is
recomputed over everything received so far, and the result is merged into the stored
table by key (subject_id, hadm_id, sab_time, hypotension_starts; NULL equal to NULL):
new keys are inserted, keys whose values changed are updated, keys that no longer
qualify are deleted. Only the folders of touched patients are rewritten, and the change
counts are appended to a change log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.plans.infection import COHORT_SCHEMA, SabCohort
from cohortkit.plans.params import DEFAULT_PARAMS, PhenotypeParams
from cohortkit.sources.schemas import CLINICAL_TABLES, declared_struct
from cohortkit.sources.tables import ClinicalTables, check_columns
from cohortkit.streaming.store import AppendTable, CommitLog, FolderTable

MERGE_KEY = ["subject_id", "hadm_id", "sab_time", "hypotension_starts"]

CHANGE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("deleted", T.LongType()),
])


def classify_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Full outer join of the stored and recomputed tables on a NULL-safe key, with a
    `change` column: insert, update, delete or same; values are taken from `new` where
    it has the key and from `old` otherwise."""
    values = [c for c in new.columns if c not in key]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in old.columns]).withColumn("_o", F.lit(True))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in new.columns]).withColumn("_n", F.lit(True))
    on = reduce(lambda a, b: a & b, [o[f"o_{k}"].eqNullSafe(n[f"n_{k}"]) for k in key])
    joined = o.join(n, on, "full_outer")
    same = reduce(lambda a, b: a & b,
                  [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in values], F.lit(True))
    change = (F.when(F.col("_o").isNull(), F.lit("insert"))
              .when(F.col("_n").isNull(), F.lit("delete"))
              .when(same, F.lit("same")).otherwise(F.lit("update")))
    pick = [F.when(F.col("_n"), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c)
            for c in new.columns]
    return joined.select(*pick, change.alias("change"))


# Dictionaries can change any patient's rows; every other table carries the patient.
GLOBAL_TABLES = ("d_items", "d_labitems", "d_icd_procedures")
# Other patients' cultures can name an admission, so admissions are read whole.
UNSPLIT_TABLES = (*GLOBAL_TABLES, "admissions")
# What makes an item a device: the categories it was ever ordered under.
ORDER_KINDS = ("itemid", "ordercategoryname")


class CohortStore:
    """The stored cohort and the accumulated inputs behind it, under one root folder.

    Every cohort row belongs to one culture patient (its subject_id). A batch without
    dictionary rows can only change the rows of the patients it touches: its own rows'
    patients, patients whose cultures point at an admission in the batch, and, when a
    procedure row makes an item a device for the first time, patients with procedures of
    that item. Those patients are recomputed from their own rows and merged; the rest of
    the stored table is carried over. A batch with dictionary rows recomputes everyone.

    Received rows and the cohort are stored in `patient_folders` folders by a hash of the
    patient, and a batch rereads and rewrites only the folders of the patients it touches.
    The number has to stay the same for the life of a store. Devices are judged from the
    distinct pairs of item and order category of each batch, which are stored on their own.
    """

    def __init__(self, spark: SparkSession, root: str, params: PhenotypeParams = DEFAULT_PARAMS,
                 patient_folders: int = 256):
        self.spark = spark
        self.patient_folders = patient_folders
        self.folder = F.pmod(F.xxhash64("subject_id"), F.lit(patient_folders)).cast("int")
        self.root = root.rstrip("/")
        self.params = params
        self.cohort = FolderTable(spark, f"{self.root}/cohort", COHORT_SCHEMA, self.folder)
        self.changes = CommitLog(spark, f"{self.root}/changes")
        self.inputs = {}
        for name in CLINICAL_TABLES:
            schema, split = declared_struct(name), name not in UNSPLIT_TABLES
            if split:
                schema = T.StructType([*schema.fields, T.StructField("patient_folder", T.IntegerType())])
            self.inputs[name] = AppendTable(spark, f"{self.root}/inputs/{name}", schema,
                                            partition_by="patient_folder" if split else None)

        kinds = T.StructType([declared_struct("procedureevents")[name] for name in ORDER_KINDS])
        self.order_kinds = AppendTable(spark, f"{self.root}/order_kinds", kinds)

    def received(self) -> ClinicalTables:
        return ClinicalTables(self.spark, frames={n: t.read() for n, t in self.inputs.items()})

    def _device_items(self, received: ClinicalTables, before_batch: int | None = None) -> DataFrame:
        """Device items by the procedure rows of all batches, or of those before one."""
        frames = {"procedureevents": self.order_kinds.read(before_batch), **{n: received.raw(n) for n in GLOBAL_TABLES}}
        return SabCohort(ClinicalTables(self.spark, frames=frames), self.params, reuse_intermediates=False).device_concepts

    def affected_patients(self, batch_id: int, frames: dict[str, DataFrame],
                          received: ClinicalTables) -> DataFrame | None:
        """Distinct subject_id whose rows the batch can change; None for all patients."""
        if any(name in frames and not frames[name].isEmpty() for name in GLOBAL_TABLES):
            return None
        facts = [name for name in frames if name not in GLOBAL_TABLES]
        if any(not frames[n].filter(F.col("subject_id").isNull()).isEmpty() for n in facts):
            return None
        parts = [frames[n].select("subject_id") for n in facts]
        if "admissions" in frames:
            linked = received.table("microbiologyevents").join(
                frames["admissions"].select("hadm_id").distinct(), "hadm_id", "left_semi")
            parts.append(linked.select("subject_id"))
        if "procedureevents" in frames:
            # Items that were no device before this batch (judged from earlier batches
            # only, so a replayed batch finds the same ones) but are one now.
            new_items = self._device_items(received).join(
                self._device_items(received, batch_id), "itemid", "left_anti")
            if not new_items.isEmpty():
                holders = received.table("procedureevents").join(new_items, "itemid", "left_semi")
                parts.append(holders.select("subject_id"))
        if not parts:
            return self.spark.createDataFrame([], "subject_id long")
        return reduce(DataFrame.unionByName, parts).filter(F.col("subject_id").isNotNull()).distinct()

    def restricted(self, received: ClinicalTables, patients: DataFrame, folders: list[int]) -> SabCohort:
        """The cohort over the rows of the given patients, who are stored in `folders`; device status still comes from
        everyone's procedures, and admissions also by the admission ids their cultures name."""
        frames = {n: received.raw(n) for n in GLOBAL_TABLES}
        for name in CLINICAL_TABLES:
            if name not in UNSPLIT_TABLES:
                frames[name] = (received.raw(name).filter(F.col("patient_folder").isin(folders))
                                .join(patients, "subject_id", "left_semi"))
        named = frames["microbiologyevents"].select("hadm_id").distinct().withColumn("_named", F.lit(True))
        mine = patients.withColumn("_mine", F.lit(True))
        frames["admissions"] = (received.raw("admissions").join(mine, "subject_id", "left")
                                .join(named, "hadm_id", "left")
                                .filter(F.col("_mine") | F.col("_named"))
                                .select(*declared_struct("admissions").names))
        return SabCohort(ClinicalTables(self.spark, frames=frames), self.params,
                         device_items=self._device_items(received))

    def apply(self, batch_id: int, frames: dict[str, DataFrame]) -> DataFrame | None:
        """Merge one batch of input rows; returns its change counts, or None when the
        batch was applied before (a restart replaying it)."""
        if self.cohort.log.applied(batch_id):
            return None
        for name, df in frames.items():
            rows = check_columns(df, name, declared_struct(name).names)
            if name not in UNSPLIT_TABLES:
                rows = rows.withColumn("patient_folder", self.folder)
            self.inputs[name].append(rows, batch_id)
            if name == "procedureevents":
                self.order_kinds.append(rows.select(*ORDER_KINDS).distinct(), batch_id)
        received = self.received()
        patients = self.affected_patients(batch_id, frames, received)
        if patients is None:
            cohort = SabCohort(received, self.params)
            folders = list(range(self.patient_folders))
            stored = self.cohort.read()
            carried = stored.limit(0)
            touched = stored
        else:
            patients = patients.persist()
            folders = self.cohort.folders(patients)
            stored = self.cohort.read(folders)
            cohort = self.restricted(received, patients, folders)
            carried = stored.join(patients, "subject_id", "left_anti")
            touched = stored.join(patients, "subject_id", "left_semi")
        cohort.fill()
        classified = classify_changes(touched, cohort.infection_cohort, MERGE_KEY).persist()
        try:
            counts = classified.agg(
                F.lit(int(batch_id)).cast("long").alias("batch_id"),
                F.count(F.when(F.col("change") == "insert", 1)).alias("inserted"),
                F.count(F.when(F.col("change") == "update", 1)).alias("updated"),
                F.count(F.when(F.col("change") == "delete", 1)).alias("deleted"))
            folder = self.changes.new_folder(batch_id, "counts")
            counts.write.mode("errorifexists").parquet(folder)
            # Before the commit, which makes them visible: a stop in between loses nothing.
            self.changes.append(batch_id, folder)
            kept = classified.filter(F.col("change") != "delete").drop("change")
            self.cohort.commit(carried.unionByName(kept), batch_id, folders)
        finally:
            classified.unpersist()
            cohort.release()
            if patients is not None:
                patients.unpersist()
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(folder)

    def read(self) -> DataFrame:
        return self.cohort.read()

    def change_log(self) -> DataFrame:
        """Change counts of every committed batch; of a batch that ran twice, one set."""
        committed = {batch for batch, _ in self.cohort.log.records()}
        paths = [p for batch, p in dict(self.changes.records()).items() if batch in committed]
        if not paths:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths)
