"""Where jobs keep their tables, and how tables are read and written.

Stored tables are Parquet.  Two write patterns cover the project:

* ``VersionedTable``: each load writes new folders and then appends one row
  to a small commit log, which names the folders that now make up the table.
  Readers take the newest committed row, so they see the old table or the new
  one, never a mix, and a failed run leaves the old version current.  A table
  with a key is split by a hash of it, and an upsert writes only the parts
  that its batch touches.  One writer per table.
* ``replace_partitions``: snapshot tables partitioned by ``computed_date``;
  a run overwrites only the dates it writes (dynamic partition overwrite),
  so a rerun of the same day replaces that day and nothing else.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table as it lies."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    Jobs keep their tables, checkpoints and stream state below it.  Only a
    local session without that setting gets a fresh temporary folder (as in
    tests); on a cluster the setting is required, because a machine-local
    folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="matchday-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh run folder and read it back, so several outputs share its work."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col: str = "computed_date") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only its values.

    Rows of one value are brought together, so a small value gets one file;
    adaptive execution splits a large one over several tasks.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


class VersionedTable:
    """A Parquet table published as numbered, immutable versions.

    With a ``key`` (a whole number) the table lies in ``parts`` folders by a hash of the key.
    """

    COMMIT_DDL = "version bigint, path string, stream string, batch_id bigint, folders array<string>"

    def __init__(self, spark: SparkSession, root: str, ddl: str, key: str | None = None, parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ddl = ddl
        self.key = key
        self.parts = parts
        self.commits = f"{self.root}/_commits"

    def _commit_log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commits):
            return None
        return self.spark.read.schema(self.COMMIT_DDL).parquet(self.commits)

    def _append_commit(self, version: int, path: str, stream=None, batch_id=None, folders=None) -> None:
        entry = self.spark.createDataFrame([(version, path, stream, batch_id, folders)], self.COMMIT_DDL)
        entry.coalesce(1).write.mode("append").parquet(self.commits)

    def _current(self) -> Row | None:
        log = self._commit_log()
        return None if log is None else log.orderBy(F.col("version").desc()).first()

    def _next(self, current: Row | None) -> tuple[int, str]:
        version = 1 if current is None else current.version + 1
        return version, f"{self.root}/version={version:08d}-{uuid.uuid4().hex[:8]}"

    def _read_folders(self, folders: list[str | None], ddl: str) -> DataFrame:
        """The rows of some folders; a part without rows has none."""
        written = [folder for folder in folders if folder]
        return self.spark.read.schema(ddl).parquet(*written) if written else self.spark.createDataFrame([], ddl)

    def adopt(self, path: str) -> "VersionedTable":
        """Start the history from an existing table folder (no copy) if empty."""
        if self.current_version() is None:
            self._append_commit(0, path)
        return self

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """True when a version was already committed for this batch of this stream."""
        log = self._commit_log()
        return log is not None and not log.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty()

    def current_version(self) -> tuple[int, str] | None:
        current = self._current()
        return None if current is None else (current.version, current.path)

    def folders(self) -> list[str | None]:
        """Where the current version lies: one folder, or one for each part that has rows."""
        current = self._current()
        return [] if current is None else current.folders or [current.path]

    def read(self, ddl: str | None = None) -> DataFrame:
        """The current version, with the table's columns or those of ``ddl``; absent ones are null."""
        return self._read_folders(self.folders(), ddl or self.ddl)

    def commit(self, df: DataFrame, stream: str | None = None, batch_id: int | None = None) -> int:
        """Write ``df`` as the whole next version, then publish it in the commit log.

        A run that fails before the commit row is written leaves a folder no
        reader looks at; the next run writes a fresh folder name.
        """
        version, path = self._next(self._current())
        df.write.mode("errorifexists").parquet(path)
        self._append_commit(version, path, stream, batch_id)
        return version

    def upsert(
        self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], ddl: str | None = None,
        stream: str | None = None, batch_id: int | None = None,
    ) -> int:
        """Publish ``merge(stored, batch)`` for the parts that ``batch`` touches; the others keep their files.

        ``merge`` gets the stored rows of those parts, with the columns of ``ddl``, and returns what
        takes their place.  A table that is not split yet is written whole once.
        """
        part = F.pmod(F.xxhash64(F.col(self.key).cast("long")), F.lit(self.parts)).cast("int")
        current = self._current()
        folders = current.folders if current else [None] * self.parts
        if folders and len(folders) == self.parts:
            # At most one row for each part.
            touched = [row.part for row in batch.select(part.alias("part")).distinct().collect()]
            stored = [folders[i] for i in touched]
        else:
            touched, stored = list(range(self.parts)), folders or [current.path]
            folders = [None] * self.parts
        version, path = self._next(current)
        if touched:
            merged = merge(self._read_folders(stored, ddl or self.ddl), batch).withColumn("part", part)
            merged.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        for i in touched:
            folder = f"{path}/part={i}"
            folders[i] = folder if path_exists(self.spark, folder) else None
        self._append_commit(version, path, stream, batch_id, folders)
        return version
