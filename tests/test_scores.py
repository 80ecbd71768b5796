"""Score-file parsing checked against a plain-Python statement of the rules."""

import gzip
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.scores import parse_scores
from ledgerlake.plans import scores
from ledgerlake.sources.score_files import _decode_one

NUMBER = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")


def _accept(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(v) else None
    if isinstance(v, str) and NUMBER.fullmatch(v):
        f = float(v.strip())
        return f if math.isfinite(f) else None
    return None


def expected_scores(path):
    out = []
    for row in pq.read_table(path).to_pylist():
        key = row["file_key"]
        text = _decode_one(key, row["body"])
        if not text:
            continue
        lines = re.split(r"\r\n|\r|\n", text)
        is_json = any(line.startswith("{") for line in lines)
        is_csv = key.endswith(".csv") or "," in text
        parts = key.split("/")
        run = parts[2] if len(parts) >= 3 and parts[:2] == ["ml", "predictions"] else "unknown"
        for i, line in enumerate(lines, start=1):
            value = None
            if is_json:
                s = line.strip()
                if not (s.startswith("{") and s.endswith("}")):
                    continue
                try:
                    rec = json.loads(s)
                except ValueError:
                    continue
                if not isinstance(rec, dict):
                    continue
                if "score" in rec:
                    v = rec["score"]
                elif isinstance(rec.get("scores"), list) and rec["scores"]:
                    v = rec["scores"][0]
                else:
                    continue
                value = _accept(v if not isinstance(v, str) else v)
            elif is_csv:
                field = line.split(",", 1)[0]
                if field.startswith('"'):
                    field = field.strip('"')
                value = _accept(field)
            else:
                value = _accept(line.strip())
            if value is not None:
                out.append((key, run, i, value))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_prediction_scores_match_plain_python(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(r) for r in scores.prediction_scores(spark, data).collect())
    want = expected_scores(os.path.join(data, "prediction_files.parquet"))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) < 1e-12


def test_summary_metrics_and_alerts_agree(spark, sf001):
    summary = {r.file_key: r for r in scores.score_summary(spark, sf001).collect()}
    per_file = {}
    for r in scores.prediction_scores(spark, sf001).collect():
        per_file.setdefault(r.file_key, []).append(r.score)
    assert set(summary) == set(per_file)
    for key, vals in per_file.items():
        assert summary[key].score_count == len(vals)
        assert summary[key].high_count == sum(v >= 0.9 for v in vals)
        assert summary[key].max_score == max(vals)
    metrics = scores.score_metrics(spark, sf001).collect()
    assert len(metrics) == 2 * len(summary)
    for a in scores.score_alerts(spark, sf001).collect():
        msg = json.loads(a.message)
        assert set(msg) == {"bucket", "key", "high_count", "max_score", "threshold"}
        assert msg["high_count"] == summary[a.file_key].high_count


def test_gzip_bodies_are_decoded():
    # made-up score file for the test
    body = gzip.compress(b'{"score": 0.5}\n{"scores": [0.95]}\n')
    assert _decode_one("x/y.jsonl.gz", body) == '{"score": 0.5}\n{"scores": [0.95]}'
    assert _decode_one("x/y.csv", b"\xff0.5,a\n") == "0.5,a"


def test_quantiles_lie_within_rank_tolerance(spark, sf001):
    vals = {}
    for r in scores.prediction_scores(spark, sf001).collect():
        vals.setdefault(r.run_id, []).append(r.score)
    for q in scores.score_quantiles(spark, sf001).collect():
        xs = sorted(vals[q.run_id])
        n = len(xs)
        assert q.score_count == n
        for pct, got in ((50, q.p50), (90, q.p90), (99, q.p99)):
            target = math.ceil(pct / 100 * n)
            lo = xs.index(got) + 1
            hi = n - xs[::-1].index(got)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_python_workers_get_few_score_files_at_once(spark, sf001):
    plan = scores.prediction_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_each_file_is_decoded_once(spark):
    files = spark.range(3).select(F.concat(F.lit("ml/predictions/r"), "id").alias("file_key"), F.encode(F.lit("0.5\n0.95"), "UTF-8").alias("body"))
    found = parse_scores(files)
    assert found._jdf.queryExecution().executedPlan().toString().count("BatchEvalPython") == 1
    assert found.count() == 6
