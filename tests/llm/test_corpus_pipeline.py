from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from ledgerlake.llm.common import read_table


def test_stages_keep_the_columns_and_make_their_cuts(spark, odd):
    docs = read_table(spark, odd, "documents")
    docs = docs.unionByName(docs.limit(20)).unionByName(docs.limit(5).withColumn("doc_id", docs.doc_id * 0 - 1))
    for name, stage in STAGES[:-1]:
        made = stage(spark, docs, odd)
        assert made.schema.names == docs.schema.names, name
        rows = made.collect()
        assert 0 < len(rows) <= docs.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name


def test_columns_with_names_of_our_own_stay(spark, sf0001):
    names = ["kept", "KEY", "key_", "score", "hit_key", "own_key", "kept_id", "kept_key", "cleaned_id", "_id", "_key",
             "_quality", "family", "node", "batch", "row_key", "text_key", "rank"]
    docs = read_table(spark, sf0001, "documents").select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for _, stage in STAGES[:-1]:
        made = stage(spark, docs, sf0001)
        assert made.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in made.collect() for n in names)


def test_whole_pipeline(spark, sf0001):
    rows = run(spark, sf0001).drop("ids").collect()
    known = {r.doc_id for r in read_table(spark, sf0001, "documents").select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} < known
