import random

import numpy as np
import pytest

from ledgerlake.llm import batches, suffix_array_dedup
from ledgerlake.llm.common import read_table
from ledgerlake.llm.suffix_array_dedup import remove_repeated_bytes, sliding_minima


def plain(docs, window):
    """Results per row, by counting all windows."""
    texts = [(t or "").encode() for _, t in docs]
    times = {}
    for t in texts:
        for at in range(len(t) - window + 1):
            key = t[at:at + window]
            times[key] = times.get(key, 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for at in range(len(t) - window + 1):
            if times[t[at:at + window]] > 1:
                gone[at:at + window] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), len(t), int(gone.sum()), spans))
    return sorted(zip((i for i, _ in docs), out, strict=True), key=str)


def compare(spark, docs, window=200):
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string")
    got = sorted(((r.doc_id, (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)) for r in
                  remove_repeated_bytes(df.repartition(3), window).collect()), key=str)
    assert got == plain(docs, window)
    return got


@pytest.fixture
def small_parts(monkeypatch):
    """Many batches, groups and shards also for small inputs."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 3000)
    monkeypatch.setattr(suffix_array_dedup, "GROUP_RUNS", 100)
    monkeypatch.setattr(suffix_array_dedup, "SHARD_BYTES", 2000)
    monkeypatch.setattr(suffix_array_dedup, "BLOCK", 1000)


def test_equals_counting_all_windows(spark, small_parts):
    rng = random.Random(7)
    docs = []
    for i in range(160):
        text = "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 200)))
        for _ in range(rng.randint(0, 2) if docs else 0):
            old = rng.choice(docs)[1]
            a, b = rng.randint(0, len(old)), rng.randint(0, len(text))
            text = text[:b] + old[a:a + rng.randint(20, 120)] + text[b:]
        docs.append((i, text))
    docs += [(None, None), (3, ""), (4, docs[9][1]), (4, docs[9][1]), (5, "a" * 3000), (6, "ab" * 500)]
    got = compare(spark, docs, window=50)
    assert sum(r[1][2] for r in got) > 3000


def test_shards_stay_small_when_many_texts_share_a_passage(spark, small_parts, monkeypatch):
    monkeypatch.setattr(suffix_array_dedup, "SAMPLED", 1)
    search = suffix_array_dedup.repeated_windows

    def bounded(data, window):
        assert len(data) < 8000
        return search(data, window)

    monkeypatch.setattr(suffix_array_dedup, "repeated_windows", bounded)
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh") for _ in range(70))
    docs = []
    for i in range(300):
        before, after = ("".join(rng.choice("xyz") for _ in range(60)) for _ in range(2))
        docs.append((i, before + passage + after))
    got = compare(spark, docs, window=50)
    assert len({r[1][2] for r in got}) > 2  # the first letters around the passage agree in some


def test_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    compare(spark, docs + [(-1, "".join(map(str, range(40000))))])


def test_no_rows(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sliding_minima():
    values = np.random.default_rng(1).integers(0, 99, 50).astype(np.uint64)
    for width in (1, 3, 7, 50):
        assert sliding_minima(values, width).tolist() == [
            values[i:i + width].min() for i in range(50 - width + 1)]
