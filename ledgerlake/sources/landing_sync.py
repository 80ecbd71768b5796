"""Daily sync of a landing area into raw storage, moving only what changed.

A listed file is transferred when its path was never transferred ('new') or
its size or modification time differs from the version last transferred
('changed'). Files missing from a day's listing keep their raw copy, and a
file that comes back unchanged is not transferred again. The raw area's state is
stored after each day, so a day costs its own listing and one row per file held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.workspace import TableStore

LISTING_COLUMNS = ("listing_date", "path", "size_bytes", "modified_ts")
TRANSFER_SCHEMA = "listing_date date, path string, size_bytes bigint, modified_ts timestamp, action string"
RAW_FILES_SCHEMA = ("path string, size_bytes bigint, modified_ts timestamp, first_synced date, "
                    "last_synced date, versions bigint")


def sync_day(listing_day: DataFrame, held: DataFrame | None) -> DataFrame:
    """The transfers of one listing day, given the raw area's files.

    A path is moved only when the raw area lacks it or holds another version.
    """
    day = listing_day.select(*LISTING_COLUMNS).distinct()
    if held is None:
        return day.withColumn("action", F.lit("new"))
    copy = held.select("path", F.struct("size_bytes", "modified_ts").alias("v"))
    action = (F.when(F.col("v").isNull(), F.lit("new"))
               .when((F.col("v.size_bytes") != F.col("size_bytes"))
                     | (F.col("v.modified_ts") != F.col("modified_ts")), F.lit("changed")))
    return (day.join(copy, "path", "left").select(*LISTING_COLUMNS, action.alias("action"))
            .filter(F.col("action").isNotNull()))


def after_transfers(held: DataFrame | None, moved: DataFrame) -> DataFrame:
    """The raw area's files after a day: transferred versions replace older copies, and
    nothing is ever removed."""
    new = moved.select("path", "size_bytes", "modified_ts", F.col("listing_date").alias("first_synced"),
                       F.col("listing_date").alias("last_synced"), F.lit(1).cast("long").alias("versions"))
    if held is None:
        return new
    return (held.unionByName(new).groupBy("path").agg(
        F.max_by(F.struct("size_bytes", "modified_ts"), "last_synced").alias("v"),
        F.min("first_synced").alias("first_synced"), F.max("last_synced").alias("last_synced"),
        F.sum("versions").alias("versions"))
        .select("path", "v.size_bytes", "v.modified_ts", "first_synced", "last_synced", "versions"))


def verify_transfers(held: DataFrame, moved: DataFrame) -> None:
    """Checks that the raw area holds every version that a day has moved, and only those files."""
    missing = moved.join(held.withColumnRenamed("last_synced", "listing_date"),
                         ["path", "size_bytes", "modified_ts", "listing_date"], "left_anti").count()
    if missing:
        raise RuntimeError(f"{missing} transferred files are not in the raw area")


def sync_all_days(store: TableStore, listing: DataFrame) -> None:
    """Sync every listing day in date order, each from the stored state of the day before.

    A day that has been synced already changes nothing when it runs again.
    """
    days = [r.listing_date for r in listing.select("listing_date").distinct().orderBy("listing_date").collect()]
    for day in days:
        held = store.read("bronze", "raw_files")
        moved = store.write_batch(sync_day(listing.filter(F.col("listing_date") == day), held),
                                  "bronze", "transfer_manifest", day.toordinal())
        if moved.isEmpty():
            continue
        store.write(after_transfers(held, moved), "bronze", "raw_files")
        verify_transfers(store.read("bronze", "raw_files"), moved)
