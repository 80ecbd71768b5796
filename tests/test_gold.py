import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import marts
from ledgerlake.sources.raw import RAW_COLUMNS


def test_amounts_of_any_size_are_summed(spark):
    """Made-up transactions: one group holds 1e33, another a total of 5e12 with cents."""
    rows = [("a", "huge", 1e33), ("a", "huge", 2.5), ("b", "large", 4999999999999.75), ("b", "large", 0.26)]
    txn = spark.createDataFrame([(k, "m", c, v) for k, c, v in rows],
                                "account_id string, merchant string, category string, amount double")
    totals = {r.category: r.total_amount for r in
              marts.txn_summary(txn.withColumn("transaction_type", F.lit("debit"))).collect()}
    assert totals == {"huge": 1e33, "large": 5000000000000.01}
    accounts = spark.createDataFrame([("a", "A", "t", "x", 1e33), ("b", "B", "t", "x", 1.0)],
                                     "account_id string, customer_id string, account_type string, "
                                     "branch_code string, balance double")
    customers = spark.createDataFrame([("A",), ("B",)], "customer_id string")
    for c in RAW_COLUMNS["customers"][1:]:
        customers = customers.withColumn(c, F.lit(None).cast("string"))
    got = {r.customer_id: r for r in marts.customer_360(customers, accounts, txn).collect()}
    assert got["A"].total_balance == 1e33 and got["A"].avg_transaction_value == 5e32
    assert got["B"].avg_transaction_value == 2500000000000.01
