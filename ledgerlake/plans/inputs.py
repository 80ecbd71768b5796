"""Input frames shared by the jobs: raw rows per entity and cleansed silver rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import utc_date
from ledgerlake.operators.cleanse import SPECS, cleanse, cleanse_versions, silver_as_of
from ledgerlake.sources.raw import ENTITIES, has_table, load_table, read_raw, read_raw_csv
from ledgerlake.sources.stream_records import stream_records_as_raw_transactions
from ledgerlake.workspace import TableStore


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "txn_stream_records")


def raw_rows(spark: SparkSession, data_dir: str, entity: str, with_stream: bool = True,
             ingest_to: str | None = None, streamed: DataFrame | None = None,
             csv_root: str | None = None) -> DataFrame:
    """Raw rows of an entity; transactions also take the parsed stream records.

    ``streamed`` are the stream records to take, such as those of a landing area; by
    default, those of the table. With ``csv_root``, the entity is read from the daily
    CSV drops below that folder.
    ``ingest_to`` keeps only drops up to that date (inclusive).
    """
    df = read_raw(spark, data_dir, entity) if csv_root is None else read_raw_csv(spark, csv_root, entity)
    if entity == "transactions" and with_stream:
        records = stream_records(spark, data_dir) if streamed is None else streamed
        df = df.unionByName(stream_records_as_raw_transactions(records))
    if ingest_to is not None:
        df = df.filter(F.col("ingest_date") <= F.lit(ingest_to).cast("date"))
    return df


def silver_frames(spark: SparkSession, data_dir: str, ingest_to: str | None = None,
                  entities=ENTITIES, with_stream: bool = True,
                  streamed: DataFrame | None = None,
                  csv_root: str | None = None) -> dict[str, DataFrame]:
    """Cleansed (not yet persisted) silver rows of the requested entities."""
    return {e: cleanse(raw_rows(spark, data_dir, e, with_stream=with_stream,
                                ingest_to=ingest_to, streamed=streamed,
                                csv_root=csv_root), SPECS[e])
            for e in entities}


def stored_silver(store: TableStore, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same rows, written once, so that marts that share an entity don't each cleanse it."""
    for entity, rows in silver.items():
        store.write(rows, "staging", f"silver_{entity}")
    return {entity: store.read("staging", f"silver_{entity}") for entity in silver}


def stored_versions(spark: SparkSession, data_dir: str, store: TableStore, entities=ENTITIES,
                    with_stream: bool = True) -> dict[str, DataFrame]:
    """All versions of the entities' silver rows, written once, for jobs that look at several dates."""
    for e in entities:
        store.write(cleanse_versions(raw_rows(spark, data_dir, e, with_stream=with_stream), SPECS[e]), "staging", f"{e}_versions")
    return {e: store.read("staging", f"{e}_versions") for e in entities}


def silver_frames_as_of(versions: dict[str, DataFrame], ingest_to: str | None = None) -> dict[str, DataFrame]:
    """The rows of :func:`silver_frames` for the drops up to a date, from stored versions."""
    return {e: silver_as_of(rows, SPECS[e], ingest_to) for e, rows in versions.items()}


def arrivals(spark: SparkSession, data_dir: str, entity: str, read_to: dict, arrived_to: str | None = None,
             csv_root: str | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """What has arrived of an entity since it was last read, by source.

    ``read_to`` has the last arrival date read of each source; ``arrived_to`` is the last
    one to read now. A source gives all its new records, with ingest_date, and the raw
    rows in them.
    """
    name = f"{entity}_raw"
    rows = read_raw(spark, data_dir, entity) if csv_root is None else read_raw_csv(spark, csv_root, entity)
    rows = _arrived(rows, F.col("ingest_date"), read_to.get(name), arrived_to)
    found = {name: (rows, rows)}
    if entity == "transactions" and (csv_root is None or has_table(spark, data_dir, "txn_stream_records")):
        name = "txn_stream_records"
        records = _arrived(stream_records(spark, data_dir), utc_date("arrival_ts"), read_to.get(name), arrived_to)
        if read_to.get(name) is not None:  # lets the scan skip whole files
            records = records.filter(F.col("arrival_ts") > F.lit(dt.datetime.combine(read_to[name], dt.time(), dt.timezone.utc)))
        records = records.withColumn("ingest_date", utc_date("arrival_ts"))
        found[name] = (records, stream_records_as_raw_transactions(records))
    return found


def _arrived(df: DataFrame, date: Column, after, upto) -> DataFrame:
    if after is not None:
        df = df.filter(date > F.lit(after))
    return df if upto is None else df.filter(date <= F.lit(upto).cast("date"))
