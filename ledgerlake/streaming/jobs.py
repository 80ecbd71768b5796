"""Stateful streaming jobs.

* ``txn_summary_stream`` keeps the winning row per transaction id in Spark's state
  store and turns winner changes into signed deltas; the small per-group summary is
  merged per micro-batch (one version per batch id, so a replayed batch rewrites the
  same version).
* The failure alarm runs Spark's own event-time machinery: a watermark on the
  envelope time, de-duplication of redeliveries and a 5-minute windowed count
  in update mode; each micro-batch merges the updated windows into a windows
  table, from which alarm states and transitions are read. Every readable event
  advances the watermark, so quiet periods still close windows.
* Score files are summarised per micro-batch, in any order of creation. Summaries,
  metric points, alerts and alarm counts of a batch go to folders of that batch, so
  a replay publishes nothing twice. Only the high-score alarm has a watermark (the
  latest creation time of earlier batches minus the delay): it leaves out older files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import MONEY, add_large, exact_money, large_money, round_money
from ledgerlake.operators import monitoring as m
from ledgerlake.operators.scores import (
    DEFAULT_THRESHOLD, alert_messages, high_score_windows, metric_points, parse_scores, summarize,
)
from ledgerlake.streaming.sources import run_bounded, state_on_disk, stream_table
from ledgerlake.streaming.txn_state import winner_deltas
from ledgerlake.workspace import TableStore

SUMMARY_SCHEMA = "transaction_type string, category string, txn_count bigint, total_amount double"
WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, glue bigint, datasync bigint, "
                 "last_event timestamp")
SCORE_SCHEMA = ("file_key string, bucket string, run_id string, score_count bigint, high_count bigint, "
                "max_score double, created_ts timestamp")
HIGH_SCORE_SCHEMA = ("run_id string, window_start timestamp, window_end timestamp, high_count bigint, "
                     "state string")


# ------------------------------------------------------------ transaction summary

def txn_summary_stream(records: DataFrame, store: TableStore,
                       trigger_interval: str | None = None):
    """Running (type, category) summary from per-transaction winner deltas.

    The summary state is tiny (one row per group with an exact decimal sum);
    each micro-batch merges its deltas into it as a new version keyed by the
    batch id, so a replayed batch rewrites the same version.
    """
    deltas = winner_deltas(records)

    def handle(batch: DataFrame, batch_id: int) -> None:
        change = (batch.groupBy("transaction_type", "category")
                  .agg(F.sum("sign").cast("long").alias("txn_count"),
                       F.sum(F.col("sign") * exact_money("amount")).alias("exact_total"),
                       F.sum(F.col("sign") * large_money("amount")).alias("large_total")))
        previous = store.read_upto("state", "txn_summary", batch_id)
        merged = change if previous is None else previous.unionByName(change)
        summary = (merged.groupBy("transaction_type", "category")
                   .agg(F.sum("txn_count").cast("long").alias("txn_count"),
                        F.sum("exact_total").cast(MONEY).alias("exact_total"),
                        F.sum("large_total").alias("large_total"))
                   .filter(F.col("txn_count") != 0))
        store.write_version(summary, "state", "txn_summary", batch_id + 1)
        current = store.read_upto("state", "txn_summary", batch_id + 1)
        store.write_version(current.select("transaction_type", "category", "txn_count",
                                           add_large(round_money("exact_total"), "large_total")
                                           .alias("total_amount")),
                            "stream", "txn_summary", batch_id + 1)

    writer = (deltas.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{store.root}/checkpoints/txn_summary"))
    with state_on_disk(records.sparkSession):
        return run_bounded(writer, trigger_interval)


# ------------------------------------------------------------ failure alarms

def failure_windows_stream(spark: SparkSession, data_dir: str, store: TableStore,
                           watermark: str = "3 hours", job_names=(), task_arns=(),
                           trigger_interval: str | None = None,
                           max_files_per_trigger: int | None = None):
    """Keep the five-minute failure counts current and write an alert per failure.

    ``watermark`` is how late an event may be. An alert needs no readable time: it is
    sent once per event id, redeliveries within a day of each other being the same.
    """
    events = m.valid(stream_table(spark, data_dir, "ops_events", max_files_per_trigger))
    readable = (events.select("event_id", "body", m.event_time().alias("event_time"))
                .filter(F.col("event_time").isNotNull())
                .withWatermark("event_time", watermark)
                .dropDuplicates(["event_id", "event_time"]))
    windows = (readable.groupBy(F.window("event_time", m.PERIOD).alias("w"))
               .agg(F.count_if(m.job_match(job_names)).alias("glue"),
                    F.count_if(m.transfer_match(task_arns)).alias("datasync"),
                    F.max("event_time").alias("last_event"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "glue", "datasync", F.col("last_event").cast("timestamp").alias("last_event")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = store.read_upto("state", "failure_windows", batch_id)
        merged = batch if previous is None else previous.join(
            batch.select("window_start"), "window_start", "left_anti").unionByName(batch)
        store.write_version(merged, "state", "failure_windows", batch_id + 1)
        store.write_version(alarm_transitions_table(store, watermark), "stream", "alarm_transitions",
                            batch_id + 1)

    q1 = run_bounded(windows.writeStream.outputMode("update").foreachBatch(handle)
                     .option("checkpointLocation", f"{store.root}/checkpoints/failure_windows"),
                     trigger_interval)
    delivered = (events.withWatermark("received_ts", "1 day").dropDuplicatesWithinWatermark(["event_id"]))
    alerts = m.alert_rows(delivered, job_names, task_arns).drop("event_time")
    q2 = run_bounded(alerts.writeStream.format("parquet")
                     .option("checkpointLocation", f"{store.root}/checkpoints/failure_alerts")
                     .option("path", store.table_dir("stream", "failure_alerts")),
                     trigger_interval)
    return q1, q2


def failure_alarm_table(store: TableStore) -> DataFrame:
    """(rule, window_start, matches, state) for both rules over every observed window."""
    per_rule = F.array(
        F.struct(F.lit(m.JOB_RULE).alias("rule"), F.col("glue").alias("matches")),
        F.struct(F.lit(m.TRANSFER_RULE).alias("rule"), F.col("datasync").alias("matches")))
    windows = store.read("state", "failure_windows")
    if windows is None:
        windows = store.spark.createDataFrame([], WINDOW_SCHEMA)
    return (windows.select("window_start", F.explode(per_rule).alias("r"))
            .select(F.col("r.rule").alias("rule"), "window_start",
                    F.col("r.matches").cast("long").alias("matches"))
            .withColumn("state", F.when(F.col("matches") >= 1, "ALARM").otherwise("OK")))


def alarm_transitions_table(store: TableStore, watermark: str = "3 hours",
                            complete: bool = False) -> DataFrame:
    """Transitions known so far: rule, transition_ts, state.

    A return to OK counts once the watermark has passed the end of the quiet window
    after the breaching one. ``complete`` says that no further events will come.
    """
    alarm = failure_alarm_table(store)
    breaches = alarm.filter("matches >= 1").withColumn(
        "window_end", F.col("window_start") + F.expr("INTERVAL 5 MINUTES"))
    found = m.alarm_transitions(breaches)
    if complete:
        return found
    latest = store.read("state", "failure_windows").agg(F.max("last_event")).first()[0]
    passed = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {watermark}")
    return found.filter((F.col("state") == "ALARM")
                        | (F.col("transition_ts") + F.expr("INTERVAL 5 MINUTES") <= passed))


# ------------------------------------------------------------ score files

def score_files_stream(spark: SparkSession, data_dir: str, store: TableStore,
                       threshold: float = DEFAULT_THRESHOLD, delay_seconds: int = 600,
                       trigger_interval: str | None = None,
                       max_files_per_trigger: int | None = None):
    def on_time(batch_id: int) -> Column:
        clock = store.read_upto("state", "score_clock", batch_id)
        latest = None if clock is None else clock.first()[0]
        return F.lit(True) if latest is None else (
            F.col("metric_ts") >= F.lit(latest) - F.expr(f"INTERVAL {delay_seconds} SECONDS"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_key", "bucket", "created_ts", "body")
        summary = store.write_batch(summarize(files, parse_scores(files), threshold),
                                    "stream", "score_summary", batch_id)
        points = store.write_batch(metric_points(summary), "monitoring", "score_metrics", batch_id)
        store.write_batch(alert_messages(summary, threshold), "alerts", "scores", batch_id)
        store.write_batch(high_score_windows(points.filter(on_time(batch_id))),
                          "monitoring", "high_score_counts", batch_id)
        seen = batch.agg(F.max("created_ts").alias("latest"))
        before = store.read_upto("state", "score_clock", batch_id)
        if before is not None:
            seen = before.unionByName(seen).agg(F.max("latest").alias("latest"))
        store.write_version(seen, "state", "score_clock", batch_id + 1)

    files = stream_table(spark, data_dir, "prediction_files", max_files_per_trigger)
    writer = (files.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{store.root}/checkpoints/score_files"))
    return run_bounded(writer, trigger_interval)


def high_score_alarm_table(store: TableStore) -> DataFrame:
    """Per run and five-minute period: high scores over all batches, and the alarm state."""
    counts = store.read_batches("monitoring", "high_score_counts", HIGH_SCORE_SCHEMA)
    return (counts.groupBy("run_id", "window_start", "window_end")
            .agg(F.sum("high_count").alias("high_count"))
            .withColumn("state", F.when(F.col("high_count") > 0, "ALARM").otherwise("OK")))
