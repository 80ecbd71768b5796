"""Daily CSV drops whose columns are learned from the files.

Drops of an entity may have different layouts over time. Each file's header line says
which columns it has; values are bound by these names, and a column that a file lacks
is NULL in its rows.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.raw import CSV_FORMAT, EMPTY_TEXT


def _files(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/ingest_date=*/{entity}.csv"


def drop_headers(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """file, ingest_date and header line of every drop of an entity."""
    lines = spark.read.option("basePath", root).text(_files(root, entity)).select(
        F.col("_metadata.file_path").alias("file"), F.col("ingest_date").cast("date").alias("ingest_date"), "value",
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    return (lines.filter("start = 0").groupBy("file", "ingest_date").agg(F.min_by("value", "line").alias("header")))


def layouts(headers: DataFrame) -> dict[str, list[str]]:
    """Column names of each different header line; there are a few, however many drops."""
    found = sorted(r.header for r in headers.select("header").distinct().collect())
    return {header: next(csv.reader([header])) for header in found}


def read_drops(spark: SparkSession, root: str, entity: str, headers: DataFrame) -> DataFrame:
    """All rows of an entity's drops as text, with every column found and ingest_date."""
    found = layouts(headers)
    places = [f"_c{i}" for i in range(max(map(len, found.values())))]
    rows = (spark.read.schema(", ".join(f"{p} string" for p in places) + ", ingest_date date").option("header", True)
            .options(**CSV_FORMAT, multiLine=True, emptyValue=EMPTY_TEXT).option("basePath", root).csv(_files(root, entity))
            .select("*", F.col("_metadata.file_path").alias("file")).replace(EMPTY_TEXT, "", subset=places))
    names = dict.fromkeys(name for columns in found.values() for name in columns)

    def value(name: str):
        return F.coalesce(*[F.when(F.col("header") == header, F.col(places[columns.index(name)]))
                            for header, columns in found.items() if name in columns])

    return (rows.join(headers.select("file", "header"), "file")
            .select(*[value(name).alias(name) for name in names], "ingest_date"))


def column_drift(headers: DataFrame) -> DataFrame:
    """Per column: the drops that have it, the first and last of them, and its drift.

    A column is 'removed' if the latest drop lacks it, else 'added' if the earliest does.
    """
    named = [F.struct(F.lit(header).alias("header"), F.array(*map(F.lit, columns)).alias("columns"))
             for header, columns in layouts(headers).items()]
    known = headers.sparkSession.range(1).select(F.inline(F.array(*named)))
    ends = headers.agg(F.min("ingest_date").alias("earliest"), F.max("ingest_date").alias("latest")).first()
    return (headers.join(known, "header").select("ingest_date", F.explode("columns").alias("column_name"))
            .groupBy("column_name").agg(F.count("*").alias("drops"), F.min("ingest_date").alias("first_drop"),
                                        F.max("ingest_date").alias("last_drop"))
            .withColumn("drift", F.when(F.col("last_drop") < F.lit(ends.latest), "removed")
                        .when(F.col("first_drop") > F.lit(ends.earliest), "added").otherwise("none")))
