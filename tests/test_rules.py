"""Hand-built rows with odd values for the shared rules."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions import (
    date_format_class, health_score, parse_date, parse_number, risk_flag, run_id_from_key,
    short_date_to_iso, title_case,
)
from ledgerlake.operators.monitoring import alarm_transitions
from ledgerlake.workspace import TableStore, new_work_dir
from ledgerlake.sources.landing_sync import TRANSFER_SCHEMA, sync_all_days
from ledgerlake.sources.stream_records import payload_error_type


def _one_col(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    values = ["2023-02-28", "2023-02-30", "15-03-85", "30-02-23", "00-05-22", " 2023-01-01",
              "2023-01-01 10:00", "2023/01/01", "15-03-2023", "", None, "2023-01-01\n"]
    got = _one_col(spark, values, parse_date)
    assert got == [dt.date(2023, 2, 28), None, dt.date(2085, 3, 15), None, None, None, None,
                   None, None, None, None, None]
    assert _one_col(spark, values, date_format_class) == [
        "iso", "invalid", "short", "invalid", "invalid", "invalid", "invalid", "invalid",
        "invalid", "invalid", "null", "invalid"]
    assert _one_col(spark, ["12-13-22", "01-02-03"], short_date_to_iso) == [None, "2003-02-01"]


def test_numbers(spark):
    values = ["12.50", " 7 ", "-3", "+.5", "1e3", "1.", "NaN", "Infinity", "1,250.00", "1.5d",
              "1_000", "n/a", "", None, "\t2.5\t"]
    assert _one_col(spark, values, parse_number) == [
        12.5, 7.0, -3.0, 0.5, 1000.0, 1.0, None, None, None, None, None, None, None, None, 2.5]


def test_title_case(spark):
    # made-up names for the test
    values = ["  o'NEIL  ", "mARIA de la CRUZ", "élodie", "ann\tLEE", None]
    assert _one_col(spark, values, title_case) == [
        "O'neil", "Maria De La Cruz", "Élodie", "Ann\tlee", None]


def test_payload_errors(spark):
    # made-up stream payloads for the test
    values = ['{"transaction_id":"T1"}', '  {"a":1}  ', '{"a":1', "[1,2]", "5", "",
              "   ", "T1|A1|2023-01-01", '{"a":1} tail']
    assert _one_col(spark, values, payload_error_type) == [
        None, None, "malformed", "malformed", "malformed", "empty", "empty", "malformed",
        "malformed"]


def test_run_ids(spark):
    keys = ["ml/predictions/r1/2024-01-01/a.json", "ml/predictions/x.jsonl", "ml/predictions",
            "other/predictions/r1/a", "ml/predictions//a"]
    assert _one_col(spark, keys, run_id_from_key) == ["r1", "x.jsonl", "unknown", "unknown", ""]


def test_score_and_flag_boundaries(spark):
    assert _one_col(spark, [10000.0, 10000.01, 5000.0, 5000.01, 1000.0, 1000.01, -5.0],
                    health_score, "v double") == [4, 5, 3, 4, 2, 3, 2]
    assert _one_col(spark, [0.0, 0.2499, 0.25, 0.7499, 0.75, 1.7], risk_flag, "v double") == [
        "High Risk", "High Risk", "Medium Risk", "Medium Risk", "Low Risk", "Low Risk"]


def test_alarm_returns_to_ok_after_gap(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    rows = [("r", t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m + 5), 1)
            for m in (0, 5, 20)]
    counts = spark.createDataFrame(rows, "rule string, window_start timestamp, "
                                         "window_end timestamp, matches long")
    got = sorted((r.transition_ts, r.state) for r in alarm_transitions(counts).collect())
    assert got == [(t0, "ALARM"), (t0 + dt.timedelta(minutes=10), "OK"),
                   (t0 + dt.timedelta(minutes=20), "ALARM"),
                   (t0 + dt.timedelta(minutes=25), "OK")]


def test_file_sync_moves_only_changes(spark):
    d = [dt.date(2024, 11, day) for day in range(1, 6)]
    ts = [dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 2)]
    rows = [(d[0], "/a.csv", 10, ts[0]), (d[1], "/a.csv", 10, ts[0]),
            (d[1], "/a.csv", 10, ts[0]),  # a repeated listing row
            (d[2], "/a.csv", 12, ts[1]), (d[4], "/a.csv", 10, ts[0]),
            (d[1], "/b.csv", 5, ts[0]), (d[3], "/B.csv", 5, ts[0])]
    listing = spark.createDataFrame(rows, "listing_date date, path string, size_bytes long, "
                                          "modified_ts timestamp")
    store = TableStore(spark, new_work_dir(spark, "test-file-sync"))
    sync_all_days(store, listing)
    moved = store.read_batches("bronze", "transfer_manifest", TRANSFER_SCHEMA).collect()
    got = sorted((r.listing_date.day, r.path, r.action) for r in moved)
    assert got == [(1, "/a.csv", "new"), (2, "/b.csv", "new"), (3, "/a.csv", "changed"),
                   (4, "/B.csv", "new"), (5, "/a.csv", "changed")]
