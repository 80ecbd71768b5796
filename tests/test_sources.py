"""Raw CSV drops read back exactly as delivered, bound by position."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.text import lowercase_columns
from ledgerlake.sources.landing_sync import sync_all_days
from ledgerlake.sources.raw import CSV_FORMAT, RAW_COLUMNS, read_raw, read_raw_csv
from ledgerlake.workspace import TableStore, new_work_dir


def test_csv_drops_round_trip_with_position_binding(spark, odd):
    raw = read_raw(spark, odd, "accounts")
    # made-up rows with everything that CSV has to quote
    raw = raw.unionByName(raw.limit(9).withColumn("status", F.lit('a "b", \n c\t ')).withColumn("currency", F.lit("")))
    root = new_work_dir(spark, "test-csv-drops")
    # header names differ from the schema on purpose: columns bind by position
    renamed = raw.toDF(*[f"col{i}" for i in range(len(RAW_COLUMNS["accounts"]))], "ingest_date")
    (renamed.repartition("ingest_date").write.partitionBy("ingest_date")
     .option("header", True).options(**CSV_FORMAT).csv(root))
    # daily drops are named <entity>.csv inside each ingest_date folder
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(path(root)):
        if folder.isDirectory():
            for f in fs.listStatus(folder.getPath()):
                if f.getPath().getName().endswith(".csv"):
                    fs.rename(f.getPath(), path(folder.getPath(), "accounts.csv"))
    back = read_raw_csv(spark, root, "accounts")
    key = RAW_COLUMNS["accounts"] + ("ingest_date",)
    got = sorted(map(tuple, back.select(*key).collect()), key=str)
    want = sorted(map(tuple, raw.select(*key).collect()), key=str)
    assert len(got) == len(want)
    assert got == want
    pruned = read_raw_csv(spark, root, "accounts", ingest_to="2023-01-01")
    assert pruned.filter(F.col("ingest_date") > "2023-01-01").count() == 0


def test_lowercase_columns():
    class Frame:
        columns = ["Customer_ID", "BALANCE"]

        def toDF(self, *names):
            return list(names)

    assert lowercase_columns(Frame()) == ["customer_id", "balance"]


def test_changed_vanished_and_returning_files(spark):
    """Made-up listings: a changes, b vanishes and returns unchanged, c vanishes for good."""
    rows = [(1, "a", 1), (1, "b", 1), (1, "c", 1), (2, "a", 2), (3, "a", 2), (3, "b", 1)]
    listing = spark.createDataFrame(
        [(dt.date(2024, 1, d), p, s, dt.datetime(2024, 1, s)) for d, p, s in rows],
        "listing_date date, path string, size_bytes bigint, modified_ts timestamp")
    store = TableStore(spark, new_work_dir(spark, "test-sync"))
    for _ in range(2):  # a repeated sync moves nothing
        sync_all_days(store, listing.filter("listing_date >= '2024-01-01'"))
        held = store.read("bronze", "raw_files").orderBy("path").collect()
        assert [(r.path, r.size_bytes, r.first_synced.day, r.last_synced.day, r.versions) for r in held] == [
            ("a", 2, 1, 2, 2), ("b", 1, 1, 1, 1), ("c", 1, 1, 1, 1)]
        listing = listing.filter("listing_date = '2024-01-03'")
