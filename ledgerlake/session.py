"""A SparkSession with the settings the jobs assume.

On a cluster, pass the cluster's own builder settings; the helper only fills
in what is unset. Times are handled in UTC and ANSI mode stays on (the jobs
use ``try_*`` conversions for dirty input).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlake",
                  extra: dict | None = None) -> SparkSession:
    """A local session for development and tests.

    Partition discovery lists folders on the driver, and local files are
    written without checksum side files: on one machine both are much faster
    for tables with many date partitions.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
               .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
               .config("spark.driver.memory", "8g"))
    for k, v in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
