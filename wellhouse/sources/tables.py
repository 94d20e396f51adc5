"""Target tables stored as Parquet folders under one warehouse root.

Writes of frames that read their own target are staged: the frame is first
written completely to a private staging folder and only then copied into
the table, so a job never overwrites what it is reading and a failed job
never leaves half a batch behind.  Keyed writes (``append_new_keys``,
``upsert``) whose staging is complete but whose commit did not finish are
committed again, idempotently, by the next keyed write to that table
(``recover``).  Frames that do not read their target may skip the staging
copy (``staged=False``); Spark's own commit protocol then guards the write.

Tables may be partitioned by a derived column (production history uses the
calendar month) so that upserts rewrite only the partitions they touch.
Only staging folders made by the same run are removed; nothing else is.
"""
from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITTED = "_COMMITTED"


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints: the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="wellhouse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame's rows as they are now, kept in the shared checkpoint folder."""
    warehouse_root(df.sparkSession)
    return df.checkpoint()


class _FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def touch(self, path: str) -> None:
        p, fs = self._path(path)
        fs.create(p, True).close()

    def children(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())

    def delete(self, path: str) -> None:
        p, fs = self._path(path)
        fs.delete(p, True)

    def set_times(self, path: str, millis: int) -> None:
        p, fs = self._path(path)
        fs.setTimes(p, millis, -1)

    def names(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [str(s.getPath().getName()) for s in fs.listStatus(p)]

    def files(self, path: str, suffix: str) -> list[str]:
        p, fs = self._path(path)
        return sorted(str(s.getPath().toString()) for s in fs.listStatus(p)
                      if s.isFile() and s.getPath().getName().endswith(suffix))


def clustered(df: DataFrame, partition_by: str | None, cluster_by: list[str] | None = None) -> DataFrame:
    """Range-partition rows on the table's partition column (then the given
    keys) before a partitioned write: each task writes a few contiguous
    partitions instead of a file for every partition it happens to hold,
    and a large partition is still split across tasks.  Files are sorted by
    the keys, so that a lookup skips most row groups.  No number of tasks is
    given, so adaptive execution joins small ranges into fewer files."""
    if not partition_by:
        return df
    cols = [F.col(c) for c in [partition_by, *(cluster_by or [])]]
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


class TableStore:
    """Parquet tables under ``root``; each table is the folder ``root/name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FileSystem(spark)
        self._made: set[str] = set()

    @classmethod
    def for_run(cls, spark: SparkSession, label: str = "run") -> "TableStore":
        """A fresh warehouse for one run under the session's shared root."""
        return cls(spark, f"{warehouse_root(spark)}/wellhouse/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """A table exists once a write committed into its folder: a job
        marker, a data file or a partition folder.  (Writes with dynamic
        partition overwrite leave no marker at the table's root.)"""
        path = self.path(name)
        if self.fs.exists(f"{path}/_SUCCESS"):
            return True
        return self.holds_files(name)

    def holds_files(self, name: str) -> bool:
        """Whether the table has data files.  A partitioned table without rows
        has none, and so no schema to infer."""
        return any(not n.startswith(("_", ".")) or "=" in n for n in self.fs.names(self.path(name)))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The table's rows.  Batches may lack columns that others have; those are null."""
        reader = self.spark.read.option("mergeSchema", "true") if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def columns(self, name: str) -> StructType:
        """The target's columns in their stored order and types, for putting
        a frame in the target's layout (see ``operators.wells.conform``)."""
        return self.read(name).schema

    # -- staging ---------------------------------------------------------
    def _stage(self, name: str, df: DataFrame) -> str:
        stage = f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(stage)
        self._made.add(stage)
        return stage

    def _finish(self, stage: str) -> None:
        self.fs.touch(f"{stage}/{_COMMITTED}")
        if stage in self._made:
            self.fs.delete(stage)
            self._made.discard(stage)

    def pending(self, name: str) -> list[str]:
        """Staged batches that were written completely but not committed."""
        folder = f"{self.root}/_staging/{name}"
        stages = [f"{folder}/{s.rsplit('/', 1)[1]}" for s in self.fs.children(folder)]
        return [s for s in stages if self.fs.exists(f"{s}/_SUCCESS") and not self.fs.exists(f"{s}/{_COMMITTED}")]

    # -- writes ----------------------------------------------------------
    def create(self, name: str, schema: StructType, partition_by: str | None = None) -> None:
        """Create (or empty) a table with a declared schema."""
        self.truncate(name, schema, partition_by)

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None,
                cluster_by: list[str] | None = None, staged: bool = True) -> DataFrame:
        """Drop the table and recreate it from the frame.

        The frame is staged first so that a frame reading this very table
        never overwrites its own input; ``staged=False`` skips that copy for
        frames that do not read the table.
        """
        stage = self._stage(name, df) if staged else None
        source = self.spark.read.parquet(stage) if staged else df
        writer = clustered(source, partition_by, cluster_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        if stage:
            self._finish(stage)
        return self.read(name) if self.holds_files(name) else self.spark.createDataFrame([], df.schema)

    def truncate(self, name: str, schema: StructType, partition_by: str | None = None) -> None:
        """Empty the table but keep its schema."""
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: str | None = None,
               cluster_by: list[str] | None = None, staged: bool = True) -> DataFrame:
        """Append a batch; returns the appended rows.

        The batch is checkpointed first so that a frame reading this table is
        computed completely before the table changes; ``staged=False`` skips
        that copy for frames that do not read the table.  Plain appends are
        not repeatable; increments use ``append_new_keys``.
        """
        batch = checkpointed(df) if staged else df
        writer = clustered(batch, partition_by, cluster_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        return batch if staged or partition_by else self.read(name)

    def append_new_keys(self, name: str, df: DataFrame, keys: list[str], partition_by: str,
                        schema: StructType | None = None) -> DataFrame:
        """Append rows whose keys the table does not hold yet (an increment).

        The batch is staged, appended in one write, then marked committed.
        If a run stops between staging and the mark, the next write redoes
        the commit as an upsert of the staged rows, which also removes any
        rows a half-finished append left behind, so the table ends as one
        clean run would leave it.  Returns the table's rows in the partitions
        that got new ones.
        """
        self.recover(name, keys, partition_by, schema)
        stage = self._stage(name, df)
        touched = self._commit_append(name, stage, keys, partition_by)
        self._finish(stage)
        return self._partitions(name, partition_by, touched, schema or df.schema)

    def _touched(self, stage: str, partition_by: str) -> list:
        """The staged rows' partitions, one value each; as constants they prune reads."""
        return [row[0] for row in self.spark.read.parquet(stage).select(partition_by).distinct().collect()]

    def _partitions(self, name: str, partition_by: str, values: list, schema: StructType) -> DataFrame:
        return self.read(name, schema).where(F.col(partition_by).isin(values))

    def _commit_append(self, name: str, stage: str, keys: list[str], partition_by: str) -> list:
        (clustered(self.spark.read.parquet(stage), partition_by, keys).write.mode("append").partitionBy(partition_by)
         .parquet(self.path(name)))
        return self._touched(stage, partition_by)

    def upsert(self, name: str, df: DataFrame, keys: list[str], partition_by: str,
               schema: StructType | None = None) -> DataFrame:
        """Insert or replace rows by key; only touched partitions are rewritten.

        The frame must hold at most one row per key.  A rerun with the same
        rows leaves the table unchanged.  Returns the table's rows in the
        partitions that were touched.
        """
        self.recover(name, keys, partition_by, schema)
        stage = self._stage(name, df)
        touched = self._commit_upsert(name, stage, keys, partition_by, schema)
        self._finish(stage)
        return self._partitions(name, partition_by, touched, schema or df.schema)

    def _commit_upsert(self, name: str, stage: str, keys: list[str], partition_by: str,
                       schema: StructType | None) -> list:
        merged = changes = self.spark.read.parquet(stage)
        touched = self._touched(stage, partition_by)
        redo = None
        if self.holds_files(name):
            kept = (self.read(name, schema).where(F.col(partition_by).isin(touched))
                    .join(changes.select(*keys), keys, "left_anti"))
            # materialise before overwriting partitions of the table being read;
            # the changes are staged already
            redo = self._stage(name + "__merge", kept)
            merged = self.spark.read.schema(kept.schema).parquet(redo).unionByName(changes, allowMissingColumns=True)
        (clustered(merged, partition_by, keys).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
         .parquet(self.path(name)))
        if redo:
            self._finish(redo)
        return touched

    def recover(self, name: str, keys: list[str], partition_by: str, schema: StructType | None = None) -> None:
        """Commit keyed batches left staged by a stopped run; redoing an
        upsert commit is harmless, so no batch is lost or counted twice."""
        for stage in self.pending(name):
            self._commit_upsert(name, stage, keys, partition_by, schema)
            self._finish(stage)

    def write_csv_snapshot(self, name: str, df: DataFrame, stamp: str) -> str:
        """Headed CSV in a folder named after the run time, colons as dashes."""
        path = f"{self.root}/{name}_{stamp.replace(':', '-')}"
        df.write.mode("errorifexists").csv(path, header=True, nullValue="NA")
        return path
