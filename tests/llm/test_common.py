import os

from ledgerlake.llm.common import number_rows, stored, working_tables


def test_working_tables_go_and_lasting_ones_stay(spark):
    with working_tables(spark):
        working = stored(spark.range(9), "test-working")
        lasting = stored(working.filter("id > 3"), "test-lasting", lasting=True)
    assert lasting.count() == 5
    folder = working.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    assert not os.path.exists(folder)


def test_rows_are_numbered_gapless_in_each_group(spark):
    rows = [(i % 7 if i % 5 else None, i // 3) for i in range(500)]
    got = {}
    for r in number_rows(spark.createDataFrame(rows, "g int, k int"), "g", ["k"], "n", cells=8).collect():
        got.setdefault(r.g, []).append(r.n)
    assert sum(map(len, got.values())) == 500
    assert all(sorted(n) == list(range(len(n))) for n in got.values())
