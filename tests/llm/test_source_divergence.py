import duckdb
import pandas as pd

from ledgerlake.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, lang string, source string, first boolean"


def _check(spark, rows):
    got = sorted(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()))
    con = duckdb.connect()
    con.register("given", pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "first"]))
    con.execute("CREATE TABLE documents AS SELECT text::VARCHAR AS text, lang::VARCHAR AS lang, source::VARCHAR AS source FROM given")
    assert got == sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    return got


def test_copies_count_for_each_source_that_has_them(spark):
    rows = [(i, "The cat saw Ärger and ÄRGER, x2y", "en", f"s{i % 3}", True) for i in range(40)]
    rows += [(100 + i, f"the dog {'barks ' * i}", "en", "s1", False) for i in range(6)]
    rows += [(200 + i, "one two", "de", "only", None) for i in range(3)]
    got = _check(spark, rows)
    assert {r[3] for r in got if r[1] == "s1" and r[2] == "term"} >= {"barks", "dog"}
    assert not [r for r in got if r[0] == "de" and r[2] == "pair"]


def test_nulls_empty_texts_and_languages_without_kept_terms(spark):
    rows = [(1, None, None, None, None), (1, "", "", "a", None), (2, "rare", "", "b", None), (2, "rare", "", "b", None),
            (3, "word " * 50000, "en", "a", None), (4, "word", "en", None, None), (5, "word 1 _", "en", "b", None),
            (6, "12 34", "en", "c", None)]
    got = _check(spark, rows)
    assert {r[4] for r in got if r[0] == ""} == {0}


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_equals_the_reference_on_whole_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(source_divergence(spark.read.parquet(f"{folder}/documents.parquet")), folder, SOURCE_DIVERGENCE_SQL)
