"""Records whose links or times contradict other tables, counted and set aside for correction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.infection import ADMISSION
from cohortkit.session import durable
from cohortkit.sources.schemas import KNOWN
from cohortkit.sources.tables import ClinicalTables

# Tables whose rows belong to a stay.
OF_STAYS = ("microbiologyevents", "chartevents", "labevents", "procedureevents", "procedures_icd", "diagnoses_icd")

# Table, its dictionary and the code that both hold.
CODED = (("chartevents", "d_items", "itemid"), ("procedureevents", "d_items", "itemid"),
         ("labevents", "d_labitems", "itemid"), ("procedures_icd", "d_icd_procedures", "icd_code"))

# Table, start and end of what a row describes.
TIMED = (("admissions", "admittime", "dischtime"), ("procedureevents", "starttime", "endtime"))


def broken_records_audit(tables: ClinicalTables, quarantine: str) -> DataFrame:
    """Number of rows checked and broken, for each table and fault.

    Faults are 'stay' (no admission has the row's hadm_id and subject_id), 'code' (the
    dictionary lacks the row's item or code) and 'times' (the end lies before the start). Broken rows
    are written to the new folder `quarantine` as table_name, fault and record (the row as JSON).

    Keys are counted before they are looked up, so the large tables aren't shuffled row by row.
    Their rows are then only matched with the few keys that are broken.
    """
    counts, broken = [], []

    def note(name: str, fault: str, total: DataFrame, rows: DataFrame) -> None:
        labels = [F.lit(name).alias("table_name"), F.lit(fault).alias("fault")]
        counts.append(total.select(*labels, "checked", "broken"))
        broken.append(rows.select(*labels, F.to_json(F.struct(*rows.columns)).alias("record")))

    def linked(name: str, fault: str, keys: list[str], known: DataFrame) -> None:
        rows = tables.table(name, list(KNOWN[name]))
        used = rows.groupBy(*keys).agg(F.count("*").alias("n"))
        found = durable(used.join(known.select(*keys).distinct().withColumn("known", F.lit(True)), keys, "left")
                        .withColumn("bad", F.col("known").isNull() & F.col(keys[-1]).isNotNull() if fault == "stay" else F.col("known").isNull()))
        total = found.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"), F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).alias("broken"))
        bad = found.filter("bad").select(*[F.col(key).alias(f"_{key}") for key in keys])
        same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
        note(name, fault, total, rows.join(bad, same, "left_semi"))

    for name in OF_STAYS:
        linked(name, "stay", ADMISSION, tables.table("admissions", ADMISSION))
    for name, dictionary, code in CODED:
        linked(name, "code", [code], tables.table(dictionary, [code]))
    for name, start, end in TIMED:
        rows, wrong = tables.table(name, list(KNOWN[name])), F.col(end) < F.col(start)
        note(name, "times", rows.agg(F.count("*").alias("checked"), F.count_if(wrong).alias("broken")), rows.filter(wrong))
    reduce(DataFrame.unionByName, broken).write.partitionBy("table_name", "fault").parquet(quarantine)
    return reduce(DataFrame.unionByName, counts)
