"""Checked loading of the clinical tables and curated copies of them.

Each table lives at <base_dir>/<name>.parquet (a file or a folder of part files). A load
selects the requested columns by name, checks their types, and ignores every other
column, so Parquet reads only what a job uses and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.sources.schemas import CLINICAL_TABLES, DECLARED, KNOWN, SchemaMismatch


def check_columns(df: DataFrame, name: str, columns: Iterable[str]) -> DataFrame:
    """Select columns from df, failing when one is missing or has another type."""
    columns = list(columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    expected = KNOWN.get(name, {})
    for column in columns:
        if column not in fields:
            raise SchemaMismatch(f"{name}: declared column {column!r} is missing")
        want = expected.get(column)
        if want is not None and fields[column] != want:
            raise SchemaMismatch(
                f"{name}: column {column!r} is {fields[column].simpleString()}, "
                f"declared {want.simpleString()}"
            )
    return df.select(*columns)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table with its declared columns, or with the named columns."""
    if columns is None:
        columns = DECLARED[name]
    return check_columns(spark.read.parquet(table_path(base_dir, name)), name, columns)


def size_in_memory(df: DataFrame) -> DataFrame:
    """One row (n): bytes that the rows of df take in a hash table, rather more than less."""
    per_row = F.lit(32 + 16 * len(df.columns))
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            per_row += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.coalesce(F.sum(per_row.cast("long")), F.lit(0)).alias("n"))


class ClinicalTables:
    """The ten input tables of one dataset, read lazily by declared or named columns.

    Frames may also be supplied directly (for example micro-batches or test rows); any
    table given in `frames` is used instead of reading from `base_dir`.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.frames = dict(frames or {})

    def raw(self, name: str) -> DataFrame:
        """The table as stored, read once: later selections share one file listing."""
        if name not in self.frames:
            if self.base_dir is None:
                raise KeyError(f"no frame and no folder for table {name!r}")
            self.frames[name] = self.spark.read.parquet(table_path(self.base_dir, name))
        return self.frames[name]

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        columns = list(DECLARED[name] if columns is None else columns)
        return check_columns(self.raw(name), name, columns)

    def check(self) -> None:
        """Fail unless every table has all its declared columns with their types."""
        for name in CLINICAL_TABLES:
            self.table(name)

    def table_bytes(self, names: Iterable[str]) -> dict[str, int]:
        """Sizes in memory of several tables' declared columns, measured in one job."""
        parts = [size_in_memory(self.table(n)).select(F.lit(n).alias("t"), "n") for n in names]
        return {r.t: r.n for r in reduce(DataFrame.unionByName, parts).collect()}

    def __getattr__(self, name: str) -> DataFrame:
        if name in CLINICAL_TABLES:
            return self.table(name)
        raise AttributeError(name)


def write_curated(tables: ClinicalTables, out_dir: str) -> dict[str, str]:
    """Write every table with its declared columns to out_dir/<name>; return the paths.

    The write refuses to replace existing output, so each run needs a fresh out_dir.
    """
    paths = {}
    for name in CLINICAL_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        tables.table(name).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths
