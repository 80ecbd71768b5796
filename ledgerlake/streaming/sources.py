"""Streaming readers over tables stored as ``<dir>/<name>.parquet``.

A table is a single file or a folder of part files; files that appear later are
picked up as they come. A bounded run (``availableNow``) consumes everything present
and stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream, in micro-batches of at most so many files, or so many bytes of files.

    A file is never divided: one above the limit is a micro-batch of its own.
    """
    root = data_dir.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(f"{root}/{name}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A stream reads folders only; as a pattern, the path may also name one file.
    return reader.parquet(f"{root}/{name}.parque[t]")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB on disk instead of in memory.

    RocksDB cannot save its state through the raw local file system that some local
    sessions use; there the session's own setting stays.
    """
    before = spark.conf.get(STATE_STORE)
    local = spark.sparkContext._jsc.hadoopConfiguration().get("fs.file.impl") or ""
    if not local.endswith("RawLocalFileSystem"):
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_bounded(writer, trigger_interval: str | None = None):
    """Start a query; without an interval it consumes what is available and stops."""
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
