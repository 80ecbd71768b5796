"""Parsing of anomaly-score files and the per-file summary, metrics and alerts.

The format is chosen per file: JSON lines when any line starts with ``{``;
else CSV when the key ends ``.csv`` or the text holds a comma; else one plain
number per line. Only finite numbers are accepted: JSON numbers, or text that
is a plain decimal or scientific literal once trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import NUMBER_PATTERN
from ledgerlake.functions.rules import run_id_from_key
from ledgerlake.sources.score_files import with_text
from ledgerlake.sources.stream_records import is_json_object

DEFAULT_THRESHOLD = 0.9


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _accepted(text: Column) -> Column:
    """The number a text stands for, or NULL when it is not a finite literal."""
    v = F.when(text.rlike(NUMBER_PATTERN), _strip(text).try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _json_score(line: Column) -> Column:
    has_score = F.array_contains(F.json_object_keys(line), "score")
    first = F.get_json_object(line, "$.scores[0]")
    is_list = F.get_json_object(line, "$.scores").startswith("[")
    value = F.when(has_score, F.get_json_object(line, "$.score")) \
             .when(is_list, first)
    return F.when(is_json_object(line), _accepted(value))


def _csv_score(line: Column) -> Column:
    field = F.from_csv(line, "c0 string", {"mode": "PERMISSIVE"}).getField("c0")
    return _accepted(field)


def parse_scores(files: DataFrame) -> DataFrame:
    """One row per accepted score: file_key, run_id, line_no, score."""
    text = with_text(files.select("file_key", "body"))
    lines = text.withColumn("lines", F.split(F.col("text"), r"\r\n|\r|\n"))
    # some line starts with '{': the text does, or a line break is followed by one
    is_json = F.col("text").rlike(r"(^|[\r\n])\{")
    is_csv = F.col("file_key").endswith(".csv") | F.col("text").contains(",")
    fmt = F.when(is_json, "json").when(is_csv, "csv").otherwise("plain")
    # The format is fixed per file before exploding: an expression written next
    # to a generator would be evaluated once per produced line.
    per_file = lines.filter(F.col("text") != "").select("file_key", fmt.alias("fmt"), "lines")
    exploded = per_file.select("file_key", "fmt", F.posexplode("lines").alias("pos", "line"))
    trimmed = _strip(F.col("line"))
    score = (F.when(F.col("fmt") == "json", _json_score(trimmed))
              .when(F.col("fmt") == "csv", _csv_score(F.col("line")))
              .otherwise(_accepted(trimmed)))
    return (exploded.select("file_key", run_id_from_key("file_key").alias("run_id"),
                            (F.col("pos") + 1).cast("int").alias("line_no"),
                            score.alias("score"))
            .filter(F.col("score").isNotNull()))


def summarize(files: DataFrame, scores: DataFrame,
              threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per file with at least one accepted score: counts and maximum."""
    per_file = (scores.groupBy("file_key", "run_id")
                .agg(F.count(F.lit(1)).alias("score_count"),
                     F.count_if(F.col("score") >= threshold).alias("high_count"),
                     F.max("score").alias("max_score")))
    return (per_file.join(files.select("file_key", "bucket", "created_ts"), "file_key")
            .select("file_key", "bucket", "run_id", "score_count", "high_count", "max_score",
                    "created_ts"))


def metric_points(summary: DataFrame) -> DataFrame:
    """Two metric points per summarised file, keyed by RunId."""
    points = F.array(
        F.struct(F.lit("HighScoreCount").alias("metric_name"),
                 F.col("high_count").cast("double").alias("value"), F.lit("Count").alias("unit")),
        F.struct(F.lit("MaxScore").alias("metric_name"),
                 F.col("max_score").cast("double").alias("value"), F.lit("None").alias("unit")))
    return (summary.select("file_key", "run_id", "created_ts", F.explode(points).alias("p"))
            .select("file_key", "run_id", "p.metric_name", "p.value", "p.unit",
                    F.col("created_ts").alias("metric_ts")))


def alert_messages(summary: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   only_high: bool = False) -> DataFrame:
    """One JSON alert message per summarised file."""
    rows = summary.filter(F.col("high_count") > 0) if only_high else summary
    msg = F.to_json(F.struct(F.col("bucket"), F.col("file_key").alias("key"),
                             F.col("high_count").cast("long").alias("high_count"),
                             F.col("max_score").alias("max_score"),
                             F.lit(float(threshold)).alias("threshold")))
    return rows.select("file_key", msg.alias("message"))


def high_score_windows(points: DataFrame) -> DataFrame:
    """HighScoreCount summed per run and epoch-aligned 300-second period."""
    hs = points.filter(F.col("metric_name") == "HighScoreCount")
    w = F.window("metric_ts", "5 minutes")
    return (hs.groupBy("run_id", w.alias("w"))
            .agg(F.sum("value").cast("long").alias("high_count"))
            .select("run_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "high_count",
                    F.when(F.col("high_count") > 0, "ALARM").otherwise("OK").alias("state")))
