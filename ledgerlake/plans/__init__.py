"""Runnable jobs and reports.

Every public function here takes ``(spark, data_dir)`` — ``data_dir`` holds the
input tables as ``<name>.parquet`` — runs its job on Spark and returns the
result as a DataFrame. Jobs that write tables do so under a fresh folder of
the session's work area and return what they read back.
"""

DEFAULT_AS_OF = "2025-01-31"
