"""Training features for fraud models, and loans that fall behind their schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import add_large, exact_money, large_money, money_mean, money_total
from ledgerlake.plans.history import CUSTOMER_VERSIONS_SQL, customer_versions
from ledgerlake.plans.inputs import silver_frames
from ledgerlake.plans.sqltext import silver_sql
from ledgerlake.workspace import TableStore, new_work_dir


def history_features(transactions: DataFrame, accounts: DataFrame, versions: DataFrame, days: int = 30) -> DataFrame:
    """Every dated transaction with what was known of its account and customer before that day.

    The account's earlier activity is summed over one row per account and day, so an
    account with very many transactions weighs no more than one with a few each day.
    """
    dated = (transactions.filter("transaction_date is not null")
             .select("transaction_id", "account_id", "transaction_date", "amount"))
    daily = dated.groupBy("account_id", "transaction_date").agg(
        F.count("*").alias("n"), F.sum(exact_money("amount")).alias("exact"), F.sum(large_money("amount")).alias("large"))
    day = F.unix_date("transaction_date")
    by_day = Window.partitionBy("account_id").orderBy(day)
    recent = by_day.rangeBetween(-days, -1)
    prior = add_large(F.round(F.sum("exact").over(recent), 2), F.sum("large").over(recent))
    known = daily.select(
        "account_id", "transaction_date",
        F.coalesce(F.sum("n").over(recent), F.lit(0)).cast("long").alias("prior_count"),
        F.coalesce(prior, F.lit(0.0)).alias("prior_amount"),
        F.date_diff("transaction_date", F.lag("transaction_date").over(by_day)).alias("days_since_previous"))
    owners = accounts.select("account_id", "customer_id").join(
        versions.select("customer_id", "valid_from", "valid_to", "income", "country"), "customer_id").drop("customer_id")
    at_the_time = (F.col("valid_from") <= F.col("transaction_date")) & F.coalesce(
        F.col("transaction_date") < F.col("valid_to"), F.lit(True))
    known = (known.alias("k").join(owners.alias("o"), (F.col("k.account_id") == F.col("o.account_id")) & at_the_time, "left")
             .select("k.*", "income", "country"))
    return dated.join(known, ["account_id", "transaction_date"]).select(
        "transaction_id", "account_id", "transaction_date", "amount", "prior_count", "prior_amount",
        "days_since_previous", "income", "country")


def transaction_history_features(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Write the features of all transactions as a training table, and read it back."""
    silver = silver_frames(spark, data_dir, entities=("transactions", "accounts"))
    features = history_features(silver["transactions"], silver["accounts"], customer_versions(spark, data_dir), days)
    store = TableStore(spark, new_work_dir(spark, "transaction-history-features"))
    store.write(features, "features", "transaction_history")
    return store.read("features", "transaction_history")


TRANSACTION_HISTORY_FEATURES_SQL = f"""
WITH t AS (SELECT * FROM ({silver_sql('transactions')}) WHERE transaction_date IS NOT NULL),
f AS (SELECT *, count(*) OVER recent AS n, sum(CAST(amount AS DECIMAL(38,6))) OVER recent AS total,
             max(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous
      FROM t WINDOW recent AS (PARTITION BY account_id ORDER BY transaction_date
                               RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT transaction_id, f.account_id, transaction_date, amount, n AS prior_count,
       CAST(coalesce(round(total, 2), 0) AS DOUBLE) AS prior_amount,
       CAST(transaction_date - previous AS INTEGER) AS days_since_previous, v.income, v.country
FROM f LEFT JOIN ({silver_sql('accounts')}) a ON a.account_id = f.account_id
LEFT JOIN ({CUSTOMER_VERSIONS_SQL}) v ON v.customer_id = a.customer_id AND v.valid_from <= transaction_date
     AND (v.valid_to IS NULL OR transaction_date < v.valid_to)
"""


def whole_months(start: Column, end: Column) -> Column:
    """Months from ``start`` to ``end``; one is whole once the day of the month reaches that of ``start``."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
            - (F.day(end) < F.day(start)).cast("int"))


def behind_schedule(loans: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Loans that have repaid less principal than equal monthly shares up to ``as_of`` ask for."""
    day = F.lit(as_of).cast("date")
    completed = payments.filter((F.lower(F.trim("payment_status")) == "completed")
                                & (F.coalesce(F.col("payment_date"), day) <= day))
    paid = completed.groupBy("loan_id").agg(
        F.sum(exact_money("principal_component")).alias("paid_exact"),
        F.sum(large_money("principal_component")).alias("paid_large"),
        money_total("principal_component").alias("paid_principal"))
    term = whole_months(F.col("start_date"), F.col("end_date"))
    running = (loans.withColumn("term_months", term)
               .withColumn("due_months", F.least(whole_months(F.col("start_date"), day), "term_months"))
               .filter("start_date is not null and end_date is not null and principal_amount > 0 and due_months >= 1"))
    # Compared as paid x term < principal x due, which needs no division. Amounts too large for that are doubles.
    due_exact = exact_money("principal_amount") * F.col("due_months")
    due_double = F.col("principal_amount") * F.col("due_months") / F.col("term_months")
    paid_exact = F.coalesce("paid_exact", F.lit(0).cast("decimal(38,6)"))
    behind = F.when(F.col("paid_large").isNull() & due_exact.isNotNull(), paid_exact * F.col("term_months") < due_exact)
    return (running.join(paid, "loan_id", "left")
            .filter(behind.otherwise(F.coalesce("paid_principal", F.lit(0.0)) < due_double))
            .select("loan_id", "customer_id", "status", "due_months",
                    F.coalesce(money_mean(due_exact, F.col("term_months")), due_double).alias("due_principal"),
                    F.coalesce("paid_principal", F.lit(0.0)).alias("paid_principal")))


def loans_behind_schedule(spark: SparkSession, data_dir: str, as_of: str = "2025-01-31") -> DataFrame:
    """Loans behind their schedule, whatever their status."""
    silver = silver_frames(spark, data_dir, entities=("loans", "loan_payments"))
    return behind_schedule(silver["loans"], silver["loan_payments"], as_of)


def _months_sql(end: str) -> str:
    return (f"CAST((year({end}) - year(start_date)) * 12 + month({end}) - month(start_date)"
            f" - CASE WHEN day({end}) < day(start_date) THEN 1 ELSE 0 END AS INTEGER)")


# Reference SQL (DuckDB): amounts in whole micro-units.
LOANS_BEHIND_SCHEDULE_SQL = f"""
WITH p AS (SELECT loan_id, sum(CAST(principal_component AS DECIMAL(38,6))) AS paid FROM ({silver_sql('loan_payments')})
           WHERE lower(trim(payment_status, ' ')) = 'completed'
             AND (payment_date IS NULL OR payment_date <= DATE '2025-01-31') GROUP BY loan_id),
l AS (SELECT loan_id, customer_id, status, {_months_sql('end_date')} AS term,
             {_months_sql("DATE '2025-01-31'")} AS age, CAST(CAST(principal_amount AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS principal
      FROM ({silver_sql('loans')}) WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND principal_amount > 0),
d AS (SELECT l.*, least(term, age) AS due, coalesce(paid, 0) AS paid FROM l LEFT JOIN p USING (loan_id)
      WHERE term >= 1 AND age >= 1)
SELECT loan_id, customer_id, status, due AS due_months,
       CAST((2 * principal * due + term * 10000) // (2 * term * 10000) AS DOUBLE) / 100.0 AS due_principal,
       CAST(round(paid, 2) AS DOUBLE) AS paid_principal
FROM d WHERE CAST(paid * 1000000 AS HUGEINT) * term < principal * due
"""
