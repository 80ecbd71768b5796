import random
import re

import pytest

from ledgerlake.llm import batches, substring_dedup
from ledgerlake.llm.common import read_table
from ledgerlake.llm.substring_dedup import remove_repeats


def plain(docs, window):
    """Kept words per row, by comparing all windows."""
    words = [(i if i is not None else -2 ** 63, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    smallest = {}
    for i, w in words:
        for at in range(len(w) - window + 1):
            key = tuple(w[at:at + window])
            smallest[key] = min(i, smallest.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for at in range(len(w) - window + 1):
            if smallest[tuple(w[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return sorted(zip((i for i, _ in docs), out, strict=True), key=str)


def compare(spark, docs, window=13):
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_words string")
    got = sorted(((r.doc_id, (r.text, r.n_words, r.n_removed)) for r in
                  remove_repeats(df.repartition(3), window).collect()), key=str)
    assert got == plain(docs, window)
    return got


@pytest.fixture
def small_parts(monkeypatch):
    """Many batches and groups also for small inputs."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", 1000)


def test_equals_comparison_of_all_windows(spark, small_parts):
    rng = random.Random(6)
    docs = []
    for i in range(150):
        w = [rng.choice("abé") for _ in range(rng.randint(0, 60))]
        if i % 3 and docs:
            old = (rng.choice(docs)[1] or "").split()
            at = rng.randint(0, len(old))
            w[5:5] = old[at:at + rng.randint(1, 40)]
        docs.append((rng.randint(-3, 400), rng.choice([" ", "\n", "  \t"]).join(w)))
    docs += [(None, docs[3][1]), (None, None), (7, ""), (7, docs[9][1]), (7, docs[9][1]), (9, " lead"), (9, "word")]
    assert sum(removed for _, (_, _, removed) in compare(spark, docs, window=6)) > 500


def test_documents(spark, odd):
    docs = [(r.doc_id, r.text) for r in read_table(spark, odd, "documents").collect()]
    docs.append((10 ** 9, "long text " * 40000 + docs[0][1]))
    compare(spark, docs)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
