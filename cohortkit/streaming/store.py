"""Durable inputs and outputs of incremental jobs, kept as immutable Parquet folders.

Every applied micro-batch writes its rows to new folders and then commits their names to a
log. Readers take committed folders only, so a job stopped mid-write leaves the previous
version in force, and a batch that is replayed after a restart is recognised by its id and
not applied twice. Nothing is ever deleted or overwritten; old versions can be expired by
the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
])


#: Every so many commits, one holds all records until then, and readers open nothing before it.
SUMMARY_EVERY = 50


class CommitLog:
    """List of (batch_id, path) records, one folder under root/_commits for each commit.

    Names are listed in full, but at most SUMMARY_EVERY small files and a summary are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"

    def _live_folders(self) -> list[str]:
        """Names of the newest summary and of the commits after it, or of all commits."""
        try:
            files = (self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                     .parquet(self.path).inputFiles())
        except AnalysisException as exc:  # the log does not exist before the first commit
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        names = sorted({f.rsplit("/", 2)[1] for f in files})
        newest = max((n for n in names if n.endswith("-all")), default="")
        # a batch that ran again may have records beside a summary of the same number
        return [n for n in names if n == newest or n[:12] >= newest[:12]]

    def records(self) -> list[tuple[int, str]]:
        """All commit records, oldest first."""
        return self._read(self._live_folders())

    def _read(self, folders: list[str]) -> list[tuple[int, str]]:
        if not folders:
            return []
        rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(*(f"{self.path}/{n}" for n in folders)).collect()
        return sorted({(r.batch_id, r.path) for r in rows})

    def applied(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.records())

    def append(self, batch_id: int, *paths: str) -> None:
        """Commit a batch; its records become visible together."""
        rows, kind = [(int(batch_id), path) for path in paths], ""
        before = self._live_folders()
        if len(before) >= SUMMARY_EVERY:
            rows, kind = self._read(before) + rows, "-all"
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
         .write.parquet(f"{self.path}/{int(batch_id):012d}-{uuid.uuid4().hex}{kind}"))

    def new_folder(self, batch_id: int, kind: str) -> str:
        return f"{self.root}/{kind}/{int(batch_id):012d}-{uuid.uuid4().hex}"


class AppendTable:
    """Rows accumulated batch by batch under one folder; only committed batches count.

    Each batch is appended under root/rows in folders `[<partition_by>=v/]attempt=<id>/`
    and becomes visible when its attempt id is committed to the log, so a batch that
    failed midway, or ran twice, never shows. With `partition_by`, a reader filtering
    on that column lists and reads only the matching folders.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: str | None = None):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.log = CommitLog(spark, root)
        self.rows = f"{self.log.root}/rows"

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Rows of all committed batches, or only of those numbered below before_batch."""
        attempts = [p for b, p in self.log.records() if before_batch is None or b < before_batch]
        if not attempts:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType(self.schema.fields + [T.StructField("attempt", T.StringType())])
        return (self.spark.read.schema(stored).parquet(self.rows)
                .filter(F.col("attempt").isin(attempts)).drop("attempt"))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.log.applied(batch_id):
            return
        attempt = f"{int(batch_id):012d}-{uuid.uuid4().hex}"
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        folders = [self.partition_by, "attempt"] if self.partition_by else ["attempt"]
        rows = df.select(*columns, F.lit(attempt).alias("attempt"))
        if self.partition_by:  # few files a folder; a folder with very many rows is split
            rows = rows.hint("rebalance", self.partition_by)
        (rows.write
         .partitionBy(*folders).mode("append").parquet(self.rows))
        self.log.append(batch_id, attempt)


class FolderTable:
    """A table dealt to numbered folders, of which a batch rewrites only those it touches.

    `folder_of` gives a row's folder from its key. A commit names the new version of each touched
    folder; readers take the newest version of every folder. So the work of a batch
    follows the folders it touches and not the size of the table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, folder_of: Column):
        self.spark = spark
        self.schema = schema
        self.folder_of = folder_of
        self.log = CommitLog(spark, root)

    def read(self, folders: list[int] | None = None) -> DataFrame:
        """All rows, or those of some folders."""
        newest = dict(path.split("=") for _, path in self.log.records())
        paths = [f"{self.log.root}/versions/{version}/folder={folder}" for folder, version in newest.items()
                 if version and (folders is None or int(folder) in folders)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def folders(self, keys: DataFrame) -> list[int]:
        """The folders that hold the rows of some keys."""
        return [r.folder for r in keys.select(self.folder_of.alias("folder")).distinct().collect()]

    def commit(self, df: DataFrame, batch_id: int, folders: list[int]) -> None:
        """Replace `folders` by the rows of `df`, which all belong there."""
        version = f"{int(batch_id):012d}-{uuid.uuid4().hex}"
        path = f"{self.log.root}/versions/{version}"
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        (df.select(*columns, self.folder_of.alias("folder")).hint("rebalance", "folder")
         .write.partitionBy("folder").mode("errorifexists").parquet(path))
        filled = {f.rsplit("/", 2)[1] for f in self.spark.read.schema(self.schema).parquet(path).inputFiles()}
        # a folder without rows has no files; a batch that touches none is committed, too
        self.log.append(batch_id, *[f"{f}={version if f'folder={f}' in filled else ''}" for f in folders] or ["-1="])
