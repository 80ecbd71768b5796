import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import monitoring, scores
from ledgerlake.streaming import jobs
from ledgerlake.workspace import TableStore, new_work_dir
from tests.compare import rows_of_spark


def _parts(spark, source, name, work, order):
    """The table as a folder of several part files, in the given order of arrival."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    rows.repartitionByRange(4, order).write.parquet(f"{work}/{name}.parquet")
    return work


def test_score_files_count_in_any_order(spark, odd):
    work = _parts(spark, odd, "prediction_files", new_work_dir(spark, "test-order"), F.desc("created_ts"))
    store = TableStore(spark, f"{work}/store")
    jobs.score_files_stream(spark, work, store, max_files_per_trigger=1)
    found = store.read_batches("stream", "score_summary", jobs.SCORE_SCHEMA).drop("created_ts")
    assert rows_of_spark(found) == rows_of_spark(scores.score_summary(spark, odd))


def test_streamed_alerts_equal_the_batch_alerts(spark, odd):
    store = TableStore(spark, new_work_dir(spark, "test-alerts"))
    jobs.failure_windows_stream(spark, odd, store)
    got = spark.read.parquet(store.table_dir("stream", "failure_alerts"))
    assert rows_of_spark(got.select("rule", "event_id", "message")) == rows_of_spark(
        monitoring.failure_alerts(spark, odd).select("rule", "event_id", "message"))


def test_ok_waits_for_the_watermark_and_never_parts_two_breaches(spark):
    """Two adjacent windows with a made-up failure each arrive in separate micro-batches."""
    def event(i, time, state):
        return (str(i), dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), json.dumps({
            "source": "aws.glue", "detail-type": "Glue Job State Change", "time": time,
            "detail": {"jobName": "j", "jobRunId": "r", "state": state}}))

    work = new_work_dir(spark, "test-transitions")
    store = TableStore(spark, f"{work}/store")
    seen = []
    for i, (time, state) in enumerate([("2024-05-01T10:01:00Z", "FAILED"), ("2024-05-01T10:06:00Z", "FAILED"),
                                       ("2024-05-01T10:12:00Z", "SUCCEEDED"), ("2024-05-01T14:00:00Z", "SUCCEEDED")]):
        spark.createDataFrame([event(i, time, state)], "event_id string, received_ts timestamp, body string") \
            .coalesce(1).write.mode("append").parquet(f"{work}/ops_events.parquet")
        jobs.failure_windows_stream(spark, work, store)
        seen.append([(f"{r.transition_ts:%H:%M}", r.state) for r in
                     jobs.alarm_transitions_table(store).orderBy("transition_ts").collect()])
    assert seen == [[("10:00", "ALARM")]] * 3 + [[("10:00", "ALARM"), ("10:10", "OK")]]
