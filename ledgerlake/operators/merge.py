"""Merging newly arrived rows into a stored silver table.

Stored rows carry the date of the drop they came from, so the row that wins a key is
chosen between the stored row and the new ones by the same order as in cleansing, in
whatever order drops are read. Only keys of new rows are looked up in the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleanse import EntitySpec, latest_per_key


def _differs(columns) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"_old.{c}").eqNullSafe(F.col(c)) for c in columns])


def merge_changes(known: DataFrame, fresh: DataFrame, spec: EntitySpec, as_of: str) -> DataFrame:
    """Rows to write for the keys of ``fresh``, which is cleansed and has one row per key.

    ``known`` are the stored rows of these keys. Both have the entity's columns and
    ingest_date, ``known`` also data_refresh_date. Returns these columns, with ``as_of``
    as data_refresh_date where another column changed, and ``change`` ('inserted',
    'updated', or 'confirmed' where only the drop is newer) and ``old_date``, the
    partition of the stored row. Rows that stay as they are stored are left out.
    """
    columns = [*spec.columns, "ingest_date"]
    winners = latest_per_key(known.select(columns).unionByName(fresh.select(columns)), spec)
    old = known.select(F.col(spec.key), F.struct(*known.columns).alias("_old"))
    change = (F.when(F.col("_old").isNull(), "inserted").when(_differs(spec.columns), "updated")
              .when(_differs(["ingest_date"]), "confirmed"))
    stamp = F.when(F.col("change") == "confirmed", F.col("_old.data_refresh_date")).otherwise(F.lit(as_of).cast("date"))
    return (winners.join(old, spec.key, "left").withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*columns, stamp.alias("data_refresh_date"), "change", F.col(f"_old.{spec.partition_by}").alias("old_date")))


def touched_partitions(changes: DataFrame, spec: EntitySpec) -> list:
    """Business dates, perhaps NULL, that changed rows enter or leave; at most one per day."""
    left = changes.filter("change <> 'inserted'").select(F.col("old_date").alias("date"))
    return [r.date for r in changes.select(F.col(spec.partition_by).alias("date")).union(left).distinct().collect()]


def in_partitions(spec: EntitySpec, dates: list) -> Column:
    """Condition that prunes a table to these partitions when it is planned."""
    listed = F.col(spec.partition_by).isin([d for d in dates if d is not None])
    return listed | F.col(spec.partition_by).isNull() if None in dates else listed


def merged_partitions(stored: DataFrame, changes: DataFrame, spec: EntitySpec) -> DataFrame:
    """All rows of the touched partitions after the merge.

    A partition that rows have left also gets a row without a key, so that it is written
    over even if none are left in it. Readers skip such rows.
    """
    kept = (stored.filter(in_partitions(spec, touched_partitions(changes, spec)))
            .join(changes.select(spec.key), spec.key, "left_anti").select(*stored.columns))
    emptied = changes.filter("change = 'updated'").select(F.col("old_date").alias(spec.partition_by)).distinct()
    return (kept.unionByName(changes.select(*stored.columns)).unionByName(emptied, allowMissingColumns=True))
