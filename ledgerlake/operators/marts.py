"""Gold marts built from silver tables.

Aggregation always happens before joining so that balances are never
multiplied by transaction counts, and so that the hot account of the
transaction table is reduced by map-side partial aggregation before any
shuffle. All joins are left outer equi-joins on exact ids; Spark (and AQE at
runtime) picks the strategy from measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import add_large, exact_money, large_money, money_mean, money_sum, money_total, round_money
from ledgerlake.functions.rules import (
    health_score,
    outstanding_principal,
    repayment_ratio,
    risk_flag,
)
from ledgerlake.sources.raw import RAW_COLUMNS

CUSTOMER_360_COLUMNS = RAW_COLUMNS["customers"] + (
    "num_accounts", "total_balance", "account_types", "branch_codes", "total_transactions",
    "total_spent", "avg_transaction_value", "unique_merchants", "unique_categories",
    "financial_health_score", "data_refresh_date")

LOAN_RISK_COLUMNS = RAW_COLUMNS["loans"] + (
    "total_amount_paid", "total_principal_paid", "total_interest_paid", "num_payments",
    "income", "occupation", "city", "state", "country", "outstanding_principal",
    "repayment_ratio", "risk_flag", "data_refresh_date")

TXN_SUMMARY_COLUMNS = ("transaction_type", "category", "txn_count", "total_amount",
                       "data_refresh_date")

# Merge keys and storage partition column of each mart.
MART_KEYS = {
    "customer_360": ("customer_id",),
    "loan_risk_analytics": ("loan_id",),
    "txn_summary": ("transaction_type", "category"),
}
MART_PARTITIONS = {
    "customer_360": "country",
    "loan_risk_analytics": "country",
    "txn_summary": "category",
}


def _as_of(as_of) -> F.Column:
    if isinstance(as_of, (dt.date, str)):
        return F.lit(str(as_of)).cast("date")
    return F.current_date()


def account_stats(accounts: DataFrame) -> DataFrame:
    """Per customer: account count, exact balance total and sorted type/branch sets."""
    return (accounts.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("num_accounts"),
                 money_total("balance").alias("_balance"),
                 F.sort_array(F.collect_set("account_type")).alias("account_types"),
                 F.sort_array(F.collect_set("branch_code")).alias("branch_codes")))


def transaction_stats(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer: transaction count, exact spend, distinct merchants and categories.

    Transactions are reduced once, per (account, merchant, category), with
    map-side partial aggregation; the count, spend and both distinct counts
    are all taken in one aggregate over that small result joined to account
    owners (the distinct counts expand only the reduced rows). A
    single account holding a large share of all transactions therefore never
    lands in one join task, and the transaction table is scanned once. The reduced rows
    are dealt by customer first, so that no task holds the groups of both aggregates.
    """
    owners = accounts.select("account_id", "customer_id")
    per_group = (transactions.groupBy("account_id", "merchant", "category")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.sum(exact_money("amount")).alias("_spent"),
                      F.sum(large_money("amount")).alias("_large")))
    owned = per_group.join(owners, "account_id").repartition("customer_id")
    return (owned.groupBy("customer_id")
            .agg(F.sum("_n").alias("total_transactions"), F.sum("_spent").alias("_spent"),
                 F.sum("_large").alias("_large"),
                 F.count_distinct("merchant").alias("unique_merchants"),
                 F.count_distinct("category").alias("unique_categories")))


def customer_360(customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
                 as_of=None) -> DataFrame:
    """One profile row per silver customer."""
    acc = account_stats(accounts)
    txn = transaction_stats(transactions, accounts)
    joined = customers.join(acc, "customer_id", "left").join(txn, "customer_id", "left")
    total_balance = F.coalesce("_balance", F.lit(0.0))
    n = F.coalesce("total_transactions", F.lit(0)).cast("long")
    exact_mean = money_mean(F.coalesce("_spent", F.lit(0)), n)
    avg = (F.when(n == 0, 0.0).when(F.col("_large").isNull(), exact_mean)
           .otherwise(add_large("_spent", "_large") / n))
    return joined.select(
        *RAW_COLUMNS["customers"],
        F.coalesce(F.col("num_accounts"), F.lit(0)).cast("long").alias("num_accounts"),
        total_balance.alias("total_balance"),
        F.col("account_types"), F.col("branch_codes"),
        n.alias("total_transactions"),
        F.coalesce(add_large(round_money("_spent"), "_large"), F.lit(0.0)).alias("total_spent"),
        avg.alias("avg_transaction_value"),
        F.coalesce(F.col("unique_merchants"), F.lit(0)).cast("long").alias("unique_merchants"),
        F.coalesce(F.col("unique_categories"), F.lit(0)).cast("long").alias("unique_categories"),
        health_score(total_balance).alias("financial_health_score"),
        _as_of(as_of).alias("data_refresh_date"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per loan: unrounded exact sums of paid, principal and interest, and count."""
    return (payments.groupBy("loan_id")
            .agg(money_sum("amount_paid").alias("_paid"),
                 money_sum("principal_component").alias("_principal"),
                 money_sum("interest_component").alias("_interest"),
                 F.count(F.lit(1)).alias("num_payments")))


def loan_risk_analytics(loans: DataFrame, payments: DataFrame, customers: DataFrame,
                        as_of=None) -> DataFrame:
    """One row per silver loan with repayments, borrower and risk flag."""
    borrowers = customers.select("customer_id", "income", "occupation", "city", "state",
                                 "country")
    joined = (loans.join(payment_totals(payments), "loan_id", "left")
              .join(borrowers, "customer_id", "left"))

    def total(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    ratio = repayment_ratio("principal_amount", "total_principal_paid")
    return (joined.select(
        *RAW_COLUMNS["loans"],
        total("_paid").alias("total_amount_paid"),
        total("_principal").alias("total_principal_paid"),
        total("_interest").alias("total_interest_paid"),
        F.coalesce(F.col("num_payments"), F.lit(0)).cast("long").alias("num_payments"),
        "income", "occupation", "city", "state", "country")
        .withColumn("outstanding_principal",
                    outstanding_principal("principal_amount", "total_principal_paid"))
        .withColumn("repayment_ratio", ratio)
        .withColumn("risk_flag", risk_flag("repayment_ratio"))
        .withColumn("data_refresh_date", _as_of(as_of))
        .select(*LOAN_RISK_COLUMNS))


def txn_summary(transactions: DataFrame, as_of=None) -> DataFrame:
    """Count and exact total per (transaction_type, category); NULL type is a group."""
    return (transactions.groupBy("transaction_type", "category")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 money_total("amount").alias("total_amount"))
            .withColumn("data_refresh_date", _as_of(as_of))
            .select(*TXN_SUMMARY_COLUMNS))


def build_marts(silver: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    return {
        "customer_360": customer_360(silver["customers"], silver["accounts"],
                                     silver["transactions"], as_of),
        "loan_risk_analytics": loan_risk_analytics(silver["loans"], silver["loan_payments"],
                                                   silver["customers"], as_of),
        "txn_summary": txn_summary(silver["transactions"], as_of),
    }


# Schemas of the marts as stored in gold.
MART_SCHEMAS = {
    "customer_360": (
        "customer_id string, first_name string, last_name string, date_of_birth date, "
        "gender string, marital_status string, occupation string, income double, "
        "city string, state string, country string, join_date date, num_accounts bigint, "
        "total_balance double, account_types array<string>, branch_codes array<string>, "
        "total_transactions bigint, total_spent double, avg_transaction_value double, "
        "unique_merchants bigint, unique_categories bigint, financial_health_score int, "
        "data_refresh_date date"),
    "loan_risk_analytics": (
        "loan_id string, customer_id string, loan_type string, principal_amount double, "
        "interest_rate double, start_date date, end_date date, status string, "
        "total_amount_paid double, total_principal_paid double, total_interest_paid double, "
        "num_payments bigint, income double, occupation string, city string, state string, "
        "country string, outstanding_principal double, repayment_ratio double, "
        "risk_flag string, data_refresh_date date"),
    "txn_summary": (
        "transaction_type string, category string, txn_count bigint, total_amount double, "
        "data_refresh_date date"),
}
