"""Per-transaction winner state for the streaming transaction summary.

A streaming aggregate keeps the versions of each transaction id in Spark's state
store, each with the time of the micro-batch that brought it; equal versions of one
batch are kept once. When a micro-batch brings rows for an id, the winner by the
cleansing order (latest ingest date, then the output columns ascending, NULLs last)
is compared with the winner among the versions of earlier batches. If they differ,
the old one is retracted and the new one added. The summary then only adds up signed
deltas, so each micro-batch costs work in proportion to its own rows, not to the whole
history. All of it runs as native expressions: a stream has about as many ids as
records, too many for a Python call each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleanse import SPECS, condition_holds, convert, keys_present
from ledgerlake.sources.raw import RAW_COLUMNS
from ledgerlake.sources.stream_records import stream_records_as_raw_transactions

COLUMNS = RAW_COLUMNS["transactions"]


def valid_stream_rows(records: DataFrame) -> DataFrame:
    """Typed, valid transaction rows of stream records."""
    spec = SPECS["transactions"]
    typed = convert(stream_records_as_raw_transactions(records), spec)
    return typed.filter(keys_present(spec) & condition_holds(spec))


def _version() -> Column:
    """A row as a struct that sorts in the cleansing order: the winner is the smallest."""
    nulls_last = [x for c in COLUMNS[1:] for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct(F.col("ingest_date").isNull().alias("undated"), (-F.unix_date("ingest_date")).alias("age"), *nulls_last)


def winner_deltas(records: DataFrame) -> DataFrame:
    """Signed (type, category, amount) deltas as winners change per transaction id.

    For a query in update mode, which passes on the ids of each micro-batch alone.
    """
    batch_time = F.current_timestamp()  # the same for all rows of a micro-batch, also when it is replayed
    versions = valid_stream_rows(records).select("transaction_id", F.struct(batch_time.alias("batch"), _version().alias("version")).alias("v"))
    seen = versions.groupBy("transaction_id").agg(F.collect_set("v").alias("seen")).withColumn("now", batch_time)
    earlier = F.filter("seen", lambda s: s["batch"] != F.col("now"))
    winners = seen.select(F.array_min("seen.version").alias("new"), F.array_min(earlier["version"]).alias("old"))
    changed = winners.filter(~F.col("new").eqNullSafe(F.col("old")))

    def delta(sign: int, row: str) -> Column:
        return F.struct(F.lit(sign).alias("sign"), *[F.col(f"{row}.{c}").alias(c) for c in ("transaction_type", "category", "amount")])

    return (changed.select(F.explode(F.when(F.col("old").isNull(), F.array(delta(1, "new")))
                                     .otherwise(F.array(delta(-1, "old"), delta(1, "new")))).alias("d")).select("d.*"))
