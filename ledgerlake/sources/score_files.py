"""Stored anomaly-score files.

A score file is one stored object: ``(file_key, bucket, created_ts, body)``.
Bodies are gunzipped when the key ends ``.gz`` and decoded as UTF-8 with
undecodable bytes dropped; that byte-level step runs as a Python UDF on the
executors (one file per row), everything after it is Spark SQL. The UDF is not an
Arrow one: Arrow would hand a worker thousands of whole files at once.
Files can also be listed straight from storage with the ``binaryFile`` source.
"""

from __future__ import annotations

import gzip
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _decode_one(key: str, body: bytes | None) -> str | None:
    if body is None:
        return None
    data = bytes(body)
    if key is not None and key.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    return data.decode("utf-8", errors="ignore").strip()


#: Gunzip (for ``.gz`` keys), decode UTF-8 dropping bad bytes, strip white space.
#: A deterministic UDF would be run once more for every filter on the text, each time
#: in a Python worker of its own that holds the files too.
decoded_text = F.udf(_decode_one, StringType(), useArrow=False).asNondeterministic()


def with_text(files: DataFrame) -> DataFrame:
    """Adds ``text``: the decoded, stripped body of each file."""
    return files.withColumn("text", decoded_text(F.col("file_key"), F.col("body")))


def read_score_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Score files stored under ``root`` as (file_key, bucket, created_ts, body);
    ``file_key`` is the path relative to ``root``."""
    prefix = root.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load(root))
    rel = F.expr(f"substring(path, instr(path, '{prefix.split(':', 1)[-1]}') "
                 f"+ {len(prefix.split(':', 1)[-1])})")
    return files.select(rel.alias("file_key"), F.lit(bucket).alias("bucket"),
                        F.col("modificationTime").alias("created_ts"),
                        F.col("content").alias("body"))
