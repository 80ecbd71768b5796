"""Failure monitoring over operational events: matches, alerts, counts, alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import monitoring as m
from ledgerlake.sources.raw import load_table
from ledgerlake.workspace import TableStore, new_work_dir


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ops_events")


def job_failure_events(spark: SparkSession, data_dir: str, job_names=()) -> DataFrame:
    """Batch-job state changes reporting FAILED or TIMEOUT, one row per event id."""
    return m.job_failures(_events(spark, data_dir), job_names).drop("time_text")


def transfer_failure_events(spark: SparkSession, data_dir: str, task_arns=()) -> DataFrame:
    """Transfer task executions reporting ERROR or CANCELED, one row per event id."""
    return m.transfer_failures(_events(spark, data_dir), task_arns).drop("time_text")


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert message of every matched failure event, written to an alerts table."""
    store = TableStore(spark, new_work_dir(spark, "failure-alerts"))
    store.write(m.failure_alerts(_events(spark, data_dir)), "alerts", "failures")
    return store.read("alerts", "failures").select("rule", "event_id", "message")


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched failure events per rule and five-minute window."""
    return m.failure_counts(m.failure_alerts(_events(spark, data_dir)))


def failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALARM/OK per rule and observed five-minute window."""
    events = _events(spark, data_dir)
    return m.failure_alarm(events, m.failure_counts(m.failure_alerts(events)))


def alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments each failure alarm enters ALARM and returns to OK."""
    return m.alarm_transitions(m.failure_counts(m.failure_alerts(_events(spark, data_dir))))


def failure_monitoring(spark: SparkSession, data_dir: str, job_names=(), task_arns=()) -> DataFrame:
    """Alerts per failure, plus counts, alarm states and transitions written as tables."""
    events = _events(spark, data_dir)
    store = TableStore(spark, new_work_dir(spark, "failure-monitoring"))
    store.write(m.failure_alerts(events, job_names, task_arns), "alerts", "failures")
    alerts = store.read("alerts", "failures")
    counts = m.failure_counts(alerts)
    store.write(counts, "monitoring", "failure_counts")
    counts = store.read("monitoring", "failure_counts")
    store.write(m.failure_alarm(events, counts), "monitoring", "failure_alarm")
    store.write(m.alarm_transitions(counts), "monitoring", "alarm_transitions")
    return alerts.select("rule", "event_id", "message")


def prediction_file_events(spark: SparkSession, data_dir: str,
                           bucket: str = m.DEFAULT_SCORE_BUCKET) -> DataFrame:
    """Object-created events that announce new score files."""
    return m.prediction_file_events(_events(spark, data_dir), bucket)


# Reference SQL (DuckDB) for the event jobs.
_VALID = ("(CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' "
          "ELSE false END)")


def _g(path: str) -> str:
    """A JSON field of a readable body (NULL for unreadable ones)."""
    return f"(CASE WHEN {_VALID} THEN body ->> '{path}' END)"


def _t(path: str) -> str:
    return f"(CASE WHEN {_VALID} THEN json_type(body, '{path}') END)"

_TIME = f"timezone('UTC', TRY_CAST({_g('$.time')} AS TIMESTAMPTZ))"

JOB_FAILURE_EVENTS_SQL = f"""
SELECT DISTINCT event_id, {_TIME} AS event_time, {_g('$.detail.jobName')} AS job_name,
       {_g('$.detail.jobRunId')} AS job_run_id, {_g('$.detail.state')} AS state,
       {_g('$.account')} AS account, {_g('$.region')} AS region
FROM ops_events
WHERE {_VALID} AND {_g('$.source')} = 'aws.glue'
  AND {_g('$."detail-type"')} = 'Glue Job State Change'
  AND {_g('$.detail.state')} IN ('FAILED', 'TIMEOUT')
"""

TRANSFER_FAILURE_EVENTS_SQL = f"""
SELECT DISTINCT event_id, {_TIME} AS event_time, {_g('$.detail.TaskArn')} AS task_arn,
       {_g('$.detail.TaskExecutionArn')} AS execution_arn,
       {_g('$.detail.State')} AS state,
       {_g('$.account')} AS account, {_g('$.region')} AS region
FROM ops_events
WHERE {_VALID} AND {_g('$.source')} = 'aws.datasync'
  AND {_g('$."detail-type"')} = 'DataSync Task Execution State Change'
  AND {_g('$.detail.State')} IN ('ERROR', 'CANCELED')
"""

_MATCHES = f"""
SELECT 'glue-failed' AS rule, event_id, event_time FROM ({JOB_FAILURE_EVENTS_SQL})
UNION ALL
SELECT 'datasync-failed' AS rule, event_id, event_time FROM ({TRANSFER_FAILURE_EVENTS_SQL})
"""

_BUCKET = "to_timestamp(floor(epoch({t}) / 300) * 300)"

FAILURE_COUNTS_SQL = f"""
SELECT rule, timezone('UTC', {_BUCKET.format(t="event_time")}) AS window_start,
       timezone('UTC', {_BUCKET.format(t="event_time")}) + INTERVAL 5 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS matches
FROM ({_MATCHES}) WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

FAILURE_ALARM_SQL = f"""
WITH w AS (
  SELECT DISTINCT timezone('UTC', {_BUCKET.format(t=_TIME)}) AS window_start
  FROM ops_events WHERE {_VALID} AND {_TIME} IS NOT NULL),
g AS (SELECT r.rule, w.window_start FROM w, (VALUES ('glue-failed'), ('datasync-failed')) r(rule)),
c AS ({FAILURE_COUNTS_SQL})
SELECT g.rule, g.window_start, CAST(coalesce(c.matches, 0) AS BIGINT) AS matches,
       CASE WHEN coalesce(c.matches, 0) >= 1 THEN 'ALARM' ELSE 'OK' END AS state
FROM g LEFT JOIN c ON g.rule = c.rule AND g.window_start = c.window_start
"""

ALARM_TRANSITIONS_SQL = f"""
WITH c AS ({FAILURE_COUNTS_SQL})
SELECT rule, window_start AS transition_ts, 'ALARM' AS state FROM c b
WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.rule = b.rule
                  AND p.window_start = b.window_start - INTERVAL 5 MINUTE)
UNION ALL
SELECT rule, window_end AS transition_ts, 'OK' AS state FROM c b
WHERE NOT EXISTS (SELECT 1 FROM c n WHERE n.rule = b.rule
                  AND n.window_start = b.window_start + INTERVAL 5 MINUTE)
"""

_ALERTS = f"""
SELECT 'glue-failed' AS rule, event_id,
       CAST(json_object('alert', 'GlueJobFailed', 'job', job_name, 'state', state,
                        'run', job_run_id, 'time', time_text, 'account', account,
                        'region', region) AS VARCHAR) AS message
FROM (SELECT DISTINCT event_id, {_g('$.detail.jobName')} AS job_name,
             {_g('$.detail.jobRunId')} AS job_run_id, {_g('$.detail.state')} AS state,
             {_g('$.time')} AS time_text, {_g('$.account')} AS account,
             {_g('$.region')} AS region
      FROM ops_events
      WHERE {_VALID} AND {_g('$.source')} = 'aws.glue'
        AND {_g('$."detail-type"')} = 'Glue Job State Change'
        AND {_g('$.detail.state')} IN ('FAILED', 'TIMEOUT'))
UNION ALL
SELECT 'datasync-failed' AS rule, event_id,
       CAST(json_object('alert', 'DataSyncFailed', 'task', task_arn,
                        'execution', execution_arn, 'state', state, 'time', time_text,
                        'account', account, 'region', region) AS VARCHAR) AS message
FROM (SELECT DISTINCT event_id, {_g('$.detail.TaskArn')} AS task_arn,
             {_g('$.detail.TaskExecutionArn')} AS execution_arn,
             {_g('$.detail.State')} AS state, {_g('$.time')} AS time_text,
             {_g('$.account')} AS account, {_g('$.region')} AS region
      FROM ops_events
      WHERE {_VALID} AND {_g('$.source')} = 'aws.datasync'
        AND {_g('$."detail-type"')} = 'DataSync Task Execution State Change'
        AND {_g('$.detail.State')} IN ('ERROR', 'CANCELED'))
"""

FAILURE_ALERTS_SQL = _ALERTS
FAILURE_MONITORING_SQL = _ALERTS

PREDICTION_FILE_EVENTS_SQL = f"""
SELECT DISTINCT event_id, {_g('$.detail.bucket.name')} AS bucket,
       {_g('$.detail.object.key')} AS file_key,
       CASE WHEN len(string_split({_g('$.detail.object.key')}, '/')) >= 3
            THEN string_split({_g('$.detail.object.key')}, '/')[3] ELSE 'unknown' END
         AS run_id,
       {_TIME} AS event_time
FROM ops_events
WHERE {_VALID} AND {_g('$.source')} = 'aws.s3'
  AND {_g('$."detail-type"')} = 'Object Created'
  AND {_g('$.detail.bucket.name')} = 'ml-artifacts-demo-x7q2'
  AND {_t('$.detail.object.key')} = 'VARCHAR'
  AND starts_with({_g('$.detail.object.key')}, 'ml/predictions/')
"""
