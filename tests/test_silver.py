import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.cleanse import SPECS, cleanse, cleanse_versions, silver_as_of


def test_versions_hold_the_silver_rows_of_every_date(spark):
    rows = [("A1", "10", "2024-01-01"), ("A1", "30", "2024-01-03"), ("A1", "20", "2024-01-03"), ("A1", "20", "2024-01-03"),
            ("A1", "40", "2024-01-05"), ("A2", "5", "2024-01-04"), ("A3", "6", "2024-01-01"), (" ", "7", "2024-01-01")]
    raw = spark.createDataFrame(rows, "account_id string, balance string, day string").select(
        "account_id", F.lit("C1").alias("customer_id"), *[F.lit(None).cast("string").alias(c) for c in ("account_type", "branch_code")],
        "balance", *[F.lit(None).cast("string").alias(c) for c in ("currency", "open_date", "status")],
        F.col("day").cast("date").alias("ingest_date"))
    versions = cleanse_versions(raw, SPECS["accounts"]).cache()
    assert versions.count() == 5
    for day in ("2023-12-31", "2024-01-01", "2024-01-03", "2024-01-04", "2024-01-05", None):
        arrived = raw if day is None else raw.filter(F.col("ingest_date") <= day)
        expected = cleanse(arrived, SPECS["accounts"]).collect()
        assert sorted(silver_as_of(versions, SPECS["accounts"], day).collect(), key=str) == sorted(expected, key=str)


def test_rows_are_not_sorted_before_they_are_dealt_by_key(spark):
    spec = SPECS["accounts"]
    raw = spark.range(9).select(*[F.col("id").cast("string").alias(c) for c in spec.columns], F.lit("2024-01-01").cast("date").alias("ingest_date"))
    plan = cleanse(raw, spec)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan
