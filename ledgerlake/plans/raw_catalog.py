"""The raw drops in the catalog, with the columns that their files really have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.catalog import ensure_database, file_columns, register_table
from ledgerlake.sources.drops import column_drift, drop_headers, read_drops
from ledgerlake.sources.raw import ENTITIES
from ledgerlake.workspace import TableStore


def register_raw_drops(store: TableStore, csv_root: str, database: str = "raw") -> DataFrame:
    """Registers a table per raw entity and reports how its columns changed over the drops.

    The tables hold the drops below ``csv_root`` as text, bound by header names. One row
    per entity and column: drops, first_drop, last_drop, filled (values that are not
    NULL) and drift. An entity without drops is left out.
    """
    spark, report = store.spark, None
    ensure_database(spark, database, f"{store.root}/catalog/{database}.db")
    for entity in ENTITIES:
        store.write(drop_headers(spark, csv_root, entity), "bronze", f"{entity}_headers")
        headers = store.read("bronze", f"{entity}_headers")
        if headers.isEmpty():
            continue
        path = store.write(read_drops(spark, csv_root, entity, headers), "bronze", entity)
        register_table(spark, database, entity, path, None, file_columns(spark, path, None, ""))
        table = spark.table(f"{database}.{entity}").drop("ingest_date")
        filled = table.agg(*[F.count(f"`{c}`").alias(c) for c in table.columns]).first().asDict()
        counts = spark.createDataFrame(list(filled.items()), "column_name string, filled bigint")
        found = column_drift(headers).join(counts, "column_name").select(
            F.lit(entity).alias("entity"), "column_name", "drops", "first_drop", "last_drop", "filled", "drift")
        report = found if report is None else report.unionByName(found)
    if report is None:
        return spark.createDataFrame([], "entity string, column_name string, drops bigint, first_drop date, "
                                         "last_drop date, filled bigint, drift string")
    return report
