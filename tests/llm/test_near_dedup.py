import random
import re

import numpy as np
import pytest

from ledgerlake.llm import batches, near_dedup
from ledgerlake.llm.common import read_table
from ledgerlake.llm.near_dedup import keep_one_of_each, likely_similarity, near_duplicates, registers


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain(docs, threshold=85):
    """Components from all pairs that share a shingle."""
    sets = [shingle_set(t) for _, t in docs]
    parent = list(range(len(docs)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        times = {}
        for x in s:
            for j in holders[x]:
                if j < i:
                    times[j] = times.get(j, 0) + 1
        for j, n in times.items():
            if 100 * n >= threshold * (len(s) + len(sets[j]) - n):
                parent[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((d, len(sets[i]), smallest[find(i)], d == smallest[find(i)]) for i, (d, _) in enumerate(docs))


def compare(spark, docs, threshold=85):
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    got = sorted(tuple(r)[:4] for r in near_duplicates(df.repartition(3), threshold).collect())
    assert got == plain(docs, threshold)
    return got


def chains(rng, families, members):
    """Texts that change a little from one to the next, so that ends differ much."""
    docs = []
    for _ in range(families):
        words = [str(rng.randint(0, 10 ** 6)) for _ in range(rng.randint(60, 300))]
        for _ in range(members):
            words = list(words)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = str(rng.randint(0, 10 ** 6))
            docs.append(" ".join(words))
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("block", [2048, 16])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(batches, "BATCH_BYTES", 30000)
    docs = chains(random.Random(1), 12, 25)
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one\ttwo"), (1005, "one two x"),
             (1006, docs[5][1].replace(" ", "\n")), (1007, docs[5][1]), (1007, docs[5][1])]
    got = compare(spark, docs)
    assert sum(not r[3] for r in got) > 50


def test_documents(spark, sf001):
    compare(spark, [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").collect()])


def test_sets_of_a_large_family_are_sent_about_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 50)
    monkeypatch.setattr(near_dedup, "REPRESENTATIVES", 4)
    sent, send = spark.sparkContext.accumulator(0), near_dedup._send_sets

    def counted(batch):
        for frame in send(batch):
            sent.add(len(frame))
            yield frame

    monkeypatch.setattr(near_dedup, "_send_sets", counted)
    words = [f"w{i}" for i in range(400)]
    docs = [(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(400)]
    compare(spark, docs)
    assert 400 <= sent.value < 1000


def test_other_threshold(spark):
    docs = chains(random.Random(3), 12, 25)
    assert plain(docs, 80) != plain(docs)
    compare(spark, docs, 80)


def test_near_copies_from_80_percent_go(spark):
    words = [f"w{i}" for i in range(304)]  # 300 shingles; six changed words leave 270 of 330
    changed = ["x" if i % 50 == 25 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_each(docs).collect()] == [1]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimates_are_close_and_registers_merge():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    a, b = pool[:2000], pool[500:2300]
    x, y, both = (registers(s, np.array([0]))[0] for s in (a, b, pool[:2300]))
    assert (np.maximum(x, y) == both).all()
    estimate = likely_similarity((x > y).sum(), (x < y).sum(), len(a), np.array([len(b)]))[0]
    assert abs(estimate - 1500 / 2300) < 0.12
