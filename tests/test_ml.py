import math

from ledgerlake.ml.recommend import evaluate, fit


def test_evaluation_without_users_on_both_sides(spark):
    one = spark.createDataFrame([("u", "i", 5), ("v", "i", 15)], "user_id string, item_id string, ts long")
    assert tuple(evaluate(one, split=10).values()) == (0, 0, 0, None, None)
