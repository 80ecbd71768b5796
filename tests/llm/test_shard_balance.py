import numpy as np

from ledgerlake.llm.shard_balance import balance_shards, place

SCHEMA = "doc_id long, text string, shard string"


def test_every_row_lands_once_and_slots_are_gapless(spark):
    rows = [(i, "w" * (i % 50) + f" {i // 3}", "x") for i in range(600)]
    rows += [(7, None, None), (None, "", None), (8, "long " * 20000, None)] * 2
    got = balance_shards(spark.createDataFrame(rows, SCHEMA), shards=4, bundles=64).collect()
    assert len(got) == len(rows)
    for s in range(4):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert {r.size for r in got if r.doc_id is None} == {1}


def test_equal_texts_stay_together_and_bytes_are_level(spark):
    rows = [(i, f"text {i % 900} " + "x" * (i % 900), "") for i in range(4000)]
    got = balance_shards(spark.createDataFrame(rows, SCHEMA), shards=8, bundles=1024).collect()
    by_text, size = {}, np.zeros(8)
    for r in got:
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
        size[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert size.max() - size.min() < 0.02 * size.mean()


def test_a_group_larger_than_a_shard_is_split(spark):
    rows = [(i, "same" if i % 2 else f"other {i}", "") for i in range(4000)]
    got = balance_shards(spark.createDataFrame(rows, SCHEMA), shards=8, bundles=1024).collect()
    size = np.bincount([r.shard for r in got], weights=[r.size for r in got])
    assert size.max() < 1.1 * size.mean()
    same = max({r.text_crc32 for r in got}, key=[r.text_crc32 for r in got].count)
    assert {r.parts > 1 for r in got if r.text_crc32 == same} == {True}
    assert {r.parts for r in got if r.text_crc32 != same} == {1}


def test_no_rows(spark):
    assert balance_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_place_prefers_the_residual_that_matches():
    shards = place(np.array([[4.0, 0, 1], [4, 0, 1], [0, 4, 1], [0, 4, 1]]), 2)
    assert shards[0] != shards[1] and shards[2] != shards[3]
