from pyspark.sql import functions as F

from ledgerlake.workspace import TableStore, new_work_dir


def test_rows_dealt_into_folders_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(1000).select("id", F.when(F.col("id") > 500, F.col("id") % 7).alias("day")).mapInPandas(count, "id long, day long")
    store = TableStore(spark, new_work_dir(spark, "test-folders"))
    store.write(rows, "silver", "numbers", partition_by="day")
    found = store.read("silver", "numbers")
    assert computed.value == found.count() == 1000
    assert found.filter("day is null").count() == 501
