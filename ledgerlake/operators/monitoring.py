"""Operational-event rules, alerts, five-minute counts and alarm states.

Events are JSON envelopes ``{version, id, detail-type, source, account, time,
region, resources, detail}``. Field names are matched exactly and
case-sensitively (job events carry ``detail.state``, transfer events
``detail.State``), so fields are read with JSON paths rather than a
case-insensitive schema. At-least-once delivery is collapsed by event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.rules import run_id_from_key
from ledgerlake.sources.stream_records import is_json_object

PERIOD = "5 minutes"
JOB_RULE = "glue-failed"
TRANSFER_RULE = "datasync-failed"
RULES = (JOB_RULE, TRANSFER_RULE)

# Event patterns: source, detail type and the failure states of each rule.
JOB_SOURCE, JOB_DETAIL_TYPE, JOB_STATES = "aws.glue", "Glue Job State Change", ("FAILED", "TIMEOUT")
TRANSFER_SOURCE, TRANSFER_DETAIL_TYPE, TRANSFER_STATES = (
    "aws.datasync", "DataSync Task Execution State Change", ("ERROR", "CANCELED"))
OBJECT_SOURCE, OBJECT_DETAIL_TYPE = "aws.s3", "Object Created"
DEFAULT_SCORE_BUCKET = "ml-artifacts-demo-x7q2"


def j(path: str) -> Column:
    return F.get_json_object(F.col("body"), path)


def event_time() -> Column:
    return F.try_to_timestamp(j("$.time"), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def valid(events: DataFrame) -> DataFrame:
    return events.filter(is_json_object("body"))


def job_match(job_names=()) -> Column:
    cond = ((j("$.source") == JOB_SOURCE) & (j("$['detail-type']") == JOB_DETAIL_TYPE)
            & j("$.detail.state").isin(*JOB_STATES))
    if job_names:
        cond = cond & j("$.detail.jobName").isin(*job_names)
    return F.coalesce(cond, F.lit(False))


def transfer_match(task_arns=()) -> Column:
    cond = ((j("$.source") == TRANSFER_SOURCE)
            & (j("$['detail-type']") == TRANSFER_DETAIL_TYPE)
            & j("$.detail.State").isin(*TRANSFER_STATES))
    if task_arns:
        cond = cond & j("$.detail.TaskArn").isin(*task_arns)
    return F.coalesce(cond, F.lit(False))


def job_failures(events: DataFrame, job_names=()) -> DataFrame:
    cond = job_match(job_names)
    return (valid(events).filter(cond)
            .select("event_id", event_time().alias("event_time"),
                    j("$.detail.jobName").alias("job_name"),
                    j("$.detail.jobRunId").alias("job_run_id"),
                    j("$.detail.state").alias("state"), j("$.account").alias("account"),
                    j("$.region").alias("region"), j("$.time").alias("time_text"))
            .dropDuplicates(["event_id"]))


def transfer_failures(events: DataFrame, task_arns=()) -> DataFrame:
    cond = transfer_match(task_arns)
    return (valid(events).filter(cond)
            .select("event_id", event_time().alias("event_time"),
                    j("$.detail.TaskArn").alias("task_arn"),
                    j("$.detail.TaskExecutionArn").alias("execution_arn"),
                    j("$.detail.State").alias("state"), j("$.account").alias("account"),
                    j("$.region").alias("region"), j("$.time").alias("time_text"))
            .dropDuplicates(["event_id"]))


def alert_rows(events: DataFrame, job_names=(), task_arns=()) -> DataFrame:
    """rule, event_id, event_time, message for every matching readable event
    (redeliveries not yet collapsed)."""
    common = [F.col("event_id"), event_time().alias("event_time")]
    jobs = events.filter(job_match(job_names)).select(
        F.lit(JOB_RULE).alias("rule"), *common,
        F.to_json(F.struct(F.lit("GlueJobFailed").alias("alert"),
                           j("$.detail.jobName").alias("job"), j("$.detail.state").alias("state"),
                           j("$.detail.jobRunId").alias("run"), j("$.time").alias("time"),
                           j("$.account").alias("account"), j("$.region").alias("region")),
                  {"ignoreNullFields": "false"}).alias("message"))
    transfers = events.filter(transfer_match(task_arns)).select(
        F.lit(TRANSFER_RULE).alias("rule"), *common,
        F.to_json(F.struct(F.lit("DataSyncFailed").alias("alert"),
                           j("$.detail.TaskArn").alias("task"),
                           j("$.detail.TaskExecutionArn").alias("execution"),
                           j("$.detail.State").alias("state"), j("$.time").alias("time"),
                           j("$.account").alias("account"), j("$.region").alias("region")),
                  {"ignoreNullFields": "false"}).alias("message"))
    return jobs.unionByName(transfers)


def failure_alerts(events: DataFrame, job_names=(), task_arns=()) -> DataFrame:
    """rule, event_id, event_time, message for every matched failure event, once per id."""
    return alert_rows(valid(events), job_names, task_arns).dropDuplicates(["event_id"])


def failure_counts(matches: DataFrame) -> DataFrame:
    """Matches per rule and epoch-aligned 300-second window (windows with a match)."""
    return (matches.filter(F.col("event_time").isNotNull())
            .groupBy("rule", F.window("event_time", PERIOD).alias("w"))
            .agg(F.count(F.lit(1)).alias("matches"))
            .select("rule", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "matches"))


def observed_windows(events: DataFrame) -> DataFrame:
    """Start of every window holding the time of at least one readable event."""
    return (valid(events).select(F.window(event_time(), PERIOD).start.alias("window_start"))
            .filter(F.col("window_start").isNotNull()).distinct())


def failure_alarm(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Alarm state per rule and observed window; missing data is OK."""
    grid = observed_windows(events).select(
        F.explode(F.array(*[F.lit(r) for r in RULES])).alias("rule"), "window_start")
    return (grid.join(counts.select("rule", "window_start", "matches"),
                      ["rule", "window_start"], "left")
            .select("rule", "window_start",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
            .withColumn("state", F.when(F.col("matches") >= 1, "ALARM").otherwise("OK")))


def alarm_transitions(counts: DataFrame) -> DataFrame:
    """ALARM at the start of a breaching run of windows, OK at its end.

    Expressed as two anti-joins of the breaching windows with themselves
    shifted by one period, so no ordered window over a whole rule is needed.
    """
    b = counts.filter(F.col("matches") >= 1).select("rule", "window_start", "window_end")
    prev = b.select("rule", (F.col("window_start") + F.expr("INTERVAL 5 MINUTES"))
                    .alias("window_start"))
    nxt = b.select("rule", (F.col("window_start") - F.expr("INTERVAL 5 MINUTES"))
                   .alias("window_start"))
    alarms = b.join(prev, ["rule", "window_start"], "left_anti").select(
        "rule", F.col("window_start").alias("transition_ts"), F.lit("ALARM").alias("state"))
    oks = b.join(nxt, ["rule", "window_start"], "left_anti").select(
        "rule", F.col("window_end").alias("transition_ts"), F.lit("OK").alias("state"))
    return alarms.unionByName(oks)


def prediction_file_events(events: DataFrame, bucket: str = DEFAULT_SCORE_BUCKET) -> DataFrame:
    """Object-created events announcing new score files, routed to bucket, key, run."""
    key = j("$.detail.object.key")
    cond = ((j("$.source") == OBJECT_SOURCE) & (j("$['detail-type']") == OBJECT_DETAIL_TYPE)
            & (j("$.detail.bucket.name") == bucket) & key.startswith("ml/predictions/"))
    return (valid(events).filter(cond)
            .select("event_id", j("$.detail.bucket.name").alias("bucket"),
                    key.alias("file_key"), run_id_from_key(key).alias("run_id"),
                    event_time().alias("event_time"))
            .dropDuplicates(["event_id"]))
