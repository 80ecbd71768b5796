import itertools

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import line_quality as lq
from ledgerlake.llm.common import read_table


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    odds, pairs, counts = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([1, 5, 3])
    p, expected = lq.marginals(odds, counts, pairs)
    want, want_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        total, good, both = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(odds[at + i] for i, y in enumerate(labels) if y)
                            + sum(pairs[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            good += weight * np.array(labels)
            for a, b in itertools.pairwise(labels):
                both[a, b] += weight
        want.extend(good / total)
        want_pairs += both / total
        at += n
    assert np.allclose(p, want) and np.allclose(expected, want_pairs)


def test_features_do_not_depend_on_block_size(monkeypatch):
    texts = ["One line.\n\nTWO!! $$$ 12", "", "x" * 50 + "\ny", "é ü\n"]
    whole = lq.line_features(texts)
    monkeypatch.setattr(lq, "BLOCK", 7)
    for a, b in zip(whole, lq.line_features(texts), strict=True):
        assert np.allclose(a, b)
    assert whole[2].tolist() == [3, 1, 2, 2]


def test_held_out_labels_are_predicted(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    rows = (lq.with_quality(docs, labels).filter(lq.held_out())
            .join(labels, "doc_id").select("quality", "score").collect())
    assert len(rows) > 50
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in rows) >= 0.97 * len(rows)


def test_long_lines_are_learned_from_in_part(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{'good' if i % 2 else 'BAD!'} " * 2000) for i in range(40)], "doc_id long, text string")
    learned = []
    monkeypatch.setattr(lq, "fit_lines", lambda texts, good: learned.extend(texts))
    lq.fit_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 as quality"), chars=700)
    assert len(learned) > 10 and {len(t) for t in learned} == {700}


def test_odd_rows_get_a_score(spark, odd):
    docs = read_table(spark, odd, "documents").withColumn("score", F.lit("clash"))
    docs = docs.unionByName(docs.limit(3).withColumn("text", F.repeat(F.lit("word\n"), 50000)))
    labels = read_table(spark, odd, "labels")
    scored = lq.with_quality(docs, labels)
    assert scored.filter("score between 0 and 1").count() == docs.count()
    assert lq.with_quality(docs.limit(0), labels.limit(0)).count() == 0
