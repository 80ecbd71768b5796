"""Transactions delivered by the real-time stream.

A stream record is ``(seq_no, arrival_ts, payload)`` where the payload should
be a JSON object with the nine transaction fields. Records whose payload is a
JSON object become raw transaction rows (fields by exact name, missing fields
NULL, numbers kept as their text); their drop date is the UTC date of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ledgerlake.functions.parsing import utc_date
from ledgerlake.sources.raw import RAW_COLUMNS, raw_schema

STREAM_SCHEMA = StructType([
    StructField("seq_no", LongType(), True),
    StructField("arrival_ts", TimestampType(), True),
    StructField("payload", StringType(), True),
])


def is_json_object(payload) -> Column:
    """True when the text is one complete JSON object (surrounding blanks allowed).

    Wrapped in brackets it has to be a strict JSON array of one element, which
    rejects trailing text and further objects. The strict parser also rejects
    repeated field names, which JSON allows; such objects are recognised by them.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    wrapped = F.concat(F.lit("["), p, F.lit("]"))
    keys = F.json_object_keys(p)
    strict = F.try_parse_json(wrapped).isNotNull() | (F.size(F.array_distinct(keys)) < F.size(keys))
    return F.coalesce(p.rlike(r"^\s*\{") & (F.json_array_length(wrapped) == 1) & strict, F.lit(False))


def payload_error_type(payload) -> Column:
    """'empty', 'malformed' or NULL (a readable JSON object)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return (F.when(p.isNull() | (F.regexp_replace(p, r"^\s+|\s+$", "") == ""), F.lit("empty"))
             .when(~is_json_object(p), F.lit("malformed")))


def stream_records_as_raw_transactions(records: DataFrame, keep=()) -> DataFrame:
    """Raw transaction rows from the records whose payload is a JSON object.

    Columns of the records in ``keep`` stay, in front.

    ``records`` has payload and either arrival_ts or, as landed records do, the
    ingest_date taken from it.
    """
    arrived = F.col("ingest_date") if "ingest_date" in records.columns else utc_date("arrival_ts")
    # An array of one object that is exploded: Spark keeps the parsed record in a
    # step of its own instead of parsing the text anew for every field.
    parsed = F.array(F.from_json("payload", raw_schema("transactions")))
    return (records.filter(is_json_object("payload"))
            .select(*keep, F.explode(parsed).alias("r"), arrived.alias("ingest_date"))
            .select(*keep, *[F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS["transactions"]], "ingest_date"))
