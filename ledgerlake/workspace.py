"""Where jobs keep their tables, and how a table version becomes visible.

The work area lives under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when the session has none (local runs and
tests) is a private temporary folder created and set as the checkpoint dir.

Tables are stored as immutable versions ``<root>/<layer>/<table>/version=NNNNNN``.
A version is visible only once Spark's output committer has written its
``_SUCCESS`` marker, so readers see either the previous version or the new
one, never a mix, and a job stopped part-way leaves no visible partial table.
Re-running a job writes a fresh version; the folder being read is never
overwritten.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="
_MARKER = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a local temp folder
    only when the session has none."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job (never shared with another run)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/ledgerlake/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def side_by_side(step: Callable, items: Iterable) -> list:
    """``step`` of every item, in their order, all started at once.

    For writes of separate tables: a small table, or the end of a large one, leaves
    cores free that the others use. An error is raised once all have ended.
    """
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        return list(pool.map(step, items))


class _FS:
    """Thin access to the Hadoop FileSystem of a path (works for any scheme)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path.getFileSystem(conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isDirectory()]


def by_folder(df: DataFrame, partition_by: str) -> DataFrame:
    """The rows dealt for a write into one folder for each value of ``partition_by``.

    Each task writes whole folders, and a hot value is spread over several tasks. Unlike
    a range partitioning, this takes no sample, for which ``df`` would be computed twice.
    """
    return df.hint("rebalance", partition_by)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)
        # Committed versions never change, so an opened version (with its
        # listed file index) is reused instead of listing the folders again.
        self._opened: dict[tuple, DataFrame] = {}

    def _open(self, path: str, schema=None) -> DataFrame:
        key = (path, None if schema is None else str(schema))
        if key not in self._opened:
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._opened[key] = reader.parquet(path)
        return self._opened[key]

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _versions(self, layer: str, table: str) -> list[int]:
        names = self._fs.list_dirs(self.table_dir(layer, table))
        return sorted(int(n[len(_VERSION_PREFIX):]) for n in names
                      if n.startswith(_VERSION_PREFIX) and n[len(_VERSION_PREFIX):].isdigit())

    def _version_path(self, layer: str, table: str, version: int) -> str:
        return f"{self.table_dir(layer, table)}/{_VERSION_PREFIX}{version:06d}"

    def committed_path(self, layer: str, table: str) -> str | None:
        """Path of the newest complete version, or None when the table is absent."""
        for v in reversed(self._versions(layer, table)):
            p = self._version_path(layer, table, v)
            if self._fs.exists(f"{p}/{_MARKER}"):
                return p
        return None

    def exists(self, layer: str, table: str) -> bool:
        return self.committed_path(layer, table) is not None

    def write(self, df: DataFrame, layer: str, table: str,
              partition_by: str | None = None) -> str:
        """Write ``df`` as the next version; visible only once fully committed.

        With a partition column the rows are dealt by it first, see ``by_folder``.
        """
        versions = self._versions(layer, table)
        path = self._version_path(layer, table, (versions[-1] + 1) if versions else 1)
        out = df if partition_by is None else by_folder(df, partition_by)
        writer = (out.write.mode("errorifexists")
                  .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"))
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def committed_path_upto(self, layer: str, table: str, version: int) -> str | None:
        """Newest complete version numbered ``version`` or lower."""
        for v in reversed(self._versions(layer, table)):
            p = self._version_path(layer, table, v)
            if v <= version and self._fs.exists(f"{p}/{_MARKER}"):
                return p
        return None

    def write_version(self, df: DataFrame, layer: str, table: str, version: int) -> str:
        """Write (or rewrite, when a micro-batch is replayed) one numbered version."""
        path = self._version_path(layer, table, version)
        (df.write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path))
        return path

    def read_upto(self, layer: str, table: str, version: int) -> DataFrame | None:
        path = self.committed_path_upto(layer, table, version)
        return None if path is None else self._open(path)

    def read(self, layer: str, table: str, schema=None, columns=None) -> DataFrame | None:
        path = self.committed_path(layer, table)
        if path is None:
            return None
        df = self._open(path, schema)
        return df.select(*columns) if columns else df

    def write_batch(self, df: DataFrame, layer: str, table: str, batch_id: int) -> DataFrame:
        """Write what one micro-batch adds to a table, and read it back.

        Each batch has a folder of its own, which a replay of the batch replaces, so
        the cost does not grow with what earlier batches wrote.
        """
        path = f"{self.table_dir(layer, table)}/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read_batches(self, layer: str, table: str, schema: str) -> DataFrame:
        """All that micro-batches have added to a table; no rows before the first one."""
        if not self._fs.list_dirs(self.table_dir(layer, table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.table_dir(layer, table)}/batch=*")
