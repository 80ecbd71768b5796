"""Readers for the raw (bronze) inputs and the landed stream and event data."""

from ledgerlake.sources.raw import (
    RAW_COLUMNS,
    ENTITIES,
    load_table,
    raw_schema,
    read_raw,
    read_raw_csv,
    bind_by_position,
)
from ledgerlake.sources.stream_records import (
    STREAM_SCHEMA,
    is_json_object,
    payload_error_type,
    stream_records_as_raw_transactions,
)

__all__ = [
    "RAW_COLUMNS", "ENTITIES", "load_table", "raw_schema", "read_raw", "read_raw_csv",
    "bind_by_position", "STREAM_SCHEMA", "is_json_object", "payload_error_type",
    "stream_records_as_raw_transactions",
]
