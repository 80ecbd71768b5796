"""Score-file jobs: parse every stored score file, summarise, publish, alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import scores as s
from ledgerlake.operators.scores import DEFAULT_THRESHOLD
from ledgerlake.sources.raw import load_table
from ledgerlake.workspace import TableStore, new_work_dir


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prediction_files")


def prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted score of every stored score file."""
    return s.parse_scores(_files(spark, data_dir))


def _summary(spark, data_dir, threshold=DEFAULT_THRESHOLD):
    files = _files(spark, data_dir)
    return s.summarize(files, s.parse_scores(files), threshold)


def score_summary(spark: SparkSession, data_dir: str,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per score file: accepted scores, scores at or above the threshold, maximum."""
    return _summary(spark, data_dir, threshold).drop("created_ts")


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """HighScoreCount and MaxScore points per summarised file, keyed by run."""
    return s.metric_points(_summary(spark, data_dir))


def score_alerts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                 only_high: bool = False) -> DataFrame:
    """One JSON alert message per summarised file, written to an alerts table."""
    store = TableStore(spark, new_work_dir(spark, "score-alerts"))
    store.write(s.alert_messages(_summary(spark, data_dir, threshold), threshold, only_high),
                "alerts", "scores")
    return store.read("alerts", "scores")


def high_score_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and five-minute period: summed high-score count and alarm state."""
    return s.high_score_windows(s.metric_points(_summary(spark, data_dir)))


def publish(store: TableStore, summary: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Append metric points and alert messages for files not published before.

    Points and messages are keyed by file: a file already in the metrics table
    adds nothing, so handling a file twice publishes once.
    """
    points = s.metric_points(summary)
    known = store.read("monitoring", "score_metrics")
    if known is not None:
        points = points.join(known.select("file_key").distinct(), "file_key", "left_anti")
        points = known.unionByName(points)
    store.write(points, "monitoring", "score_metrics")
    alerts = s.alert_messages(summary, threshold)
    known_alerts = store.read("alerts", "scores")
    if known_alerts is not None:
        alerts = known_alerts.unionByName(
            alerts.join(known_alerts.select("file_key"), "file_key", "left_anti"))
    store.write(alerts, "alerts", "scores")
    metrics = store.read("monitoring", "score_metrics")
    store.write(s.high_score_windows(metrics), "monitoring", "high_score_alarm")


def score_file_alerting(spark: SparkSession, data_dir: str,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Handle every stored score file once: summary, metrics, alert and alarm."""
    store = TableStore(spark, new_work_dir(spark, "score-file-alerting"))
    summary = _summary(spark, data_dir, threshold)
    store.write(summary, "monitoring", "score_summary")
    summary = store.read("monitoring", "score_summary")
    publish(store, summary, threshold)
    return summary.drop("created_ts")


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact score count and approximate p50/p90/p99 per run (rank error << 1%)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 10000)
    return (prediction_scores(spark, data_dir).groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("score_count"), q.alias("q"))
            .select("run_id", "score_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
