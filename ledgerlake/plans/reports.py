"""Data-quality and business reports over the raw, silver and gold data.

Every report is a declarative DataFrame plan over all rows of its inputs.
Aggregations over transactions reduce per account (or per account and
merchant) before anything is joined, so the hot account never becomes one
oversized join or aggregation task; per-group top-k uses ``row_number`` with
a limit filter, which Spark evaluates as a partial top-k before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import add_large, exact_money, large_money, money_total
from ledgerlake.functions.parsing import date_format_class, parse_date, short_date_to_iso as iso
from ledgerlake.functions.parsing import utc_date
from ledgerlake.operators.cleanse import SPECS, classify
from ledgerlake.operators.marts import customer_360 as build_customer_360
from ledgerlake.operators.marts import loan_risk_analytics as build_loan_risk
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.plans.gold import CUSTOMER_360_SQL, LOAN_RISK_ANALYTICS_SQL
from ledgerlake.plans.inputs import raw_rows, silver_frames, stream_records
from ledgerlake.plans.sqltext import (
    date_class_sql, date_sql, is_object_sql, money_sql, ranked_sql, reason_sql,
    silver_sql, utc_date_sql,
)
from ledgerlake.sources.raw import ENTITIES, RAW_COLUMNS, load_table, read_raw
from ledgerlake.sources.stream_records import is_json_object
from ledgerlake.workspace import TableStore, new_work_dir

# Raw date columns per raw table.
RAW_DATE_COLUMNS = (
    ("customers_raw", "date_of_birth"), ("customers_raw", "join_date"),
    ("accounts_raw", "open_date"), ("loans_raw", "start_date"), ("loans_raw", "end_date"),
    ("loan_payments_raw", "payment_date"), ("transactions_raw", "transaction_date"),
)


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _silver(spark, data_dir, *entities):
    return silver_frames(spark, data_dir, entities=entities)


# ---------------------------------------------------------------- rejected rows

def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row cleansing drops, by entity and first failing reason.

    The rejected raw rows are written unchanged, with their reason, to a
    quarantine area (one table per entity; unreadable stream records apart).
    """
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    for e in ENTITIES:
        rejected = classify(raw_rows(spark, data_dir, e), SPECS[e]).filter(
            F.col("reason").isNotNull())
        store.write(rejected, "quarantine", e)
    malformed = stream_records(spark, data_dir).filter(~is_json_object("payload")) \
        .withColumn("reason", F.lit("malformed"))
    store.write(malformed, "quarantine", "transactions_stream")
    counts = [store.read("quarantine", e).groupBy("reason").count()
              .select(F.lit(e).alias("entity"), "reason", F.col("count").alias("rows"))
              for e in ENTITIES]
    counts.append(store.read("quarantine", "transactions_stream").groupBy("reason").count()
                  .select(F.lit("transactions").alias("entity"), "reason",
                          F.col("count").alias("rows")))
    return _union(counts)


REJECTED_ROWS_QUARANTINE_SQL = " UNION ALL ".join(
    [f"SELECT '{e}' AS entity, reason, CAST(count(*) AS BIGINT) AS rows "
     f"FROM ({reason_sql(e)}) WHERE reason IS NOT NULL GROUP BY reason" for e in ENTITIES]
    + [f"SELECT '{e}' AS entity, 'superseded' AS reason, CAST(count(*) AS BIGINT) AS rows "
       f"FROM ({ranked_sql(e)}) WHERE rk > 1 HAVING count(*) > 0" for e in ENTITIES]
    + [f"SELECT 'transactions' AS entity, 'malformed' AS reason, CAST(count(*) AS BIGINT) "
       f"AS rows FROM txn_stream_records WHERE NOT {is_object_sql('payload')} "
       f"HAVING count(*) > 0"])


# ---------------------------------------------------------------- raw date text

def _raw_date_values(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for table, column in RAW_DATE_COLUMNS:
        entity = table[: -len("_raw")]
        frames.append(read_raw(spark, data_dir, entity).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).alias("value")))
    return _union(frames)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw date value is written: iso, short, invalid or null."""
    return (_raw_date_values(spark, data_dir)
            .groupBy("table_name", "column_name", date_format_class("value").alias("format"))
            .agg(F.count(F.lit(1)).alias("rows")))


DATE_FORMAT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {date_class_sql(c)} AS format, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {t} GROUP BY 3" for t, c in RAW_DATE_COLUMNS)


def short_date_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct short day-first raw date text with its ISO spelling."""
    values = (_raw_date_values(spark, data_dir)
              .filter(F.col("value").rlike(r"^\d{2}-\d{2}-\d{2}\z"))
              .select(F.col("value").alias("raw_text")).distinct())
    return values.select("raw_text", iso("raw_text").alias("iso_text"))


SHORT_DATE_TO_ISO_SQL = (
    "SELECT raw_text, strftime(" + date_sql("raw_text") + ", '%Y-%m-%d') AS iso_text FROM ("
    + " UNION ".join(f"SELECT {c} AS raw_text FROM {t}" for t, c in RAW_DATE_COLUMNS)
    + ") WHERE regexp_full_match(raw_text, '\\d{2}-\\d{2}-\\d{2}')")


# ---------------------------------------------------------------- referential checks

# Parts that the transactions of one account are dealt to when they are shuffled.
ORPHAN_SALTS = 16


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions whose account_id matches no silver account exactly.

    The accounts that transactions name are reduced to distinct ids before they are
    compared with the accounts that exist, so a busy account is one row there. The
    transactions then meet the short list of unknown ids, in a join that Spark
    broadcasts when the list measures small; the key is salted for when it does not.
    """
    s = _silver(spark, data_dir, "transactions", "accounts")
    unknown = (s["transactions"].select("account_id").distinct()
               .join(s["accounts"].select("account_id"), "account_id", "left_anti")
               .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(ORPHAN_SALTS - 1)))))
    salted = s["transactions"].withColumn("salt", F.pmod(F.hash("transaction_id"), F.lit(ORPHAN_SALTS)))
    return (salted.join(unknown, ["account_id", "salt"], "left_semi")
            .select("transaction_id", "account_id", "transaction_date", "amount"))


ORPHAN_TRANSACTIONS_SQL = (
    f"SELECT transaction_id, account_id, transaction_date, amount FROM "
    f"({silver_sql('transactions')}) t WHERE NOT EXISTS (SELECT 1 FROM "
    f"({silver_sql('accounts')}) a WHERE a.account_id = t.account_id)")


def customers_without_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers that hold no silver account."""
    s = _silver(spark, data_dir, "customers", "accounts")
    return (s["customers"].join(s["accounts"].select("customer_id"), "customer_id", "left_anti")
            .select("customer_id", "country", "join_date"))


CUSTOMERS_WITHOUT_ACCOUNTS_SQL = (
    f"SELECT customer_id, country, join_date FROM ({silver_sql('customers')}) c "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({silver_sql('accounts')}) a "
    f"WHERE a.customer_id = c.customer_id)")

# (relation, child entity, reference column, parent entity, parent key)
RELATIONS = (
    ("accounts.customer_id", "accounts", "customer_id", "customers", "customer_id"),
    ("loans.customer_id", "loans", "customer_id", "customers", "customer_id"),
    ("loan_payments.loan_id", "loan_payments", "loan_id", "loans", "loan_id"),
    ("transactions.account_id", "transactions", "account_id", "accounts", "account_id"),
)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per documented foreign key: child rows, orphan rows and distinct orphan keys.

    Children are first counted per reference value (map-side combined), so
    only one row per distinct reference reaches the anti-join.
    """
    s = silver_frames(spark, data_dir)
    out = []
    for relation, child, ref, parent, key in RELATIONS:
        per_ref = s[child].groupBy(ref).agg(F.count(F.lit(1)).alias("n"))
        parents = s[parent].select(F.col(key).alias(ref)).distinct() \
            .withColumn("_found", F.lit(True))
        missing = F.col("_found").isNull()
        out.append(per_ref.join(parents, ref, "left").agg(
            F.lit(relation).alias("relation"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long")
            .alias("orphan_rows"),
            F.count_if(missing).cast("long").alias("orphan_keys")))
    return _union(out)


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE p.{key} IS NULL) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT c.{ref}) FILTER (WHERE p.{key} IS NULL) AS BIGINT) AS orphan_keys "
    f"FROM ({silver_sql(child)}) c LEFT JOIN (SELECT DISTINCT {key} FROM "
    f"({silver_sql(parent)})) p ON c.{ref} = p.{key}"
    for rel, child, ref, parent, key in RELATIONS)


# ---------------------------------------------------------------- raw duplicates / lateness

def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats and re-delivered changed versions of keys, per raw table."""
    out = []
    for e in ENTITIES:
        raw = read_raw(spark, data_dir, e)
        key = RAW_COLUMNS[e][0]
        others = list(RAW_COLUMNS[e][1:])
        # distinct rows with their multiplicity (NULLs group together)
        rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c"))
        # versions of a key: distinct values of the columns other than ingest_date
        versions = rows.groupBy(key, *others).agg(F.sum("c").alias("c"),
                                                  F.count(F.lit(1)).alias("d"))
        per_key = versions.groupBy(key).agg(F.sum("c").alias("c"), F.sum("d").alias("d"),
                                            F.count(F.lit(1)).alias("v"))
        keyed = F.col(key).isNotNull()
        out.append(per_key.agg(
            F.lit(f"{e}_raw").alias("table_name"),
            F.sum("c").cast("long").alias("raw_rows"),
            F.sum("d").cast("long").alias("distinct_rows"),
            (F.sum("c") - F.sum("d")).cast("long").alias("repeated_rows"),
            F.count_if(keyed & (F.col("c") > 1)).cast("long").alias("keys_repeated"),
            F.count_if(keyed & (F.col("v") > 1)).cast("long").alias("keys_changed")))
    return _union(out)


def _duplicate_sql(e: str) -> str:
    key = RAW_COLUMNS[e][0]
    others = ", ".join(RAW_COLUMNS[e][1:])
    t = f"{e}_raw"
    return (f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
            f"AS repeated_rows, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {t} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)) AS keys_repeated, "
            f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT {key}, {others} FROM {t} "
            f"WHERE {key} IS NOT NULL) GROUP BY {key} HAVING count(*) > 1)) AS keys_changed")


DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(_duplicate_sql(e) for e in ENTITIES)

_BUSINESS_DATE = {"customers": "join_date", "accounts": "open_date", "loans": "start_date",
                  "loan_payments": "payment_date", "transactions": "transaction_date"}


def late_arrivals_report(spark: SparkSession, data_dir: str, max_lag_days: int = 2) -> DataFrame:
    """Per entity: dated rows, rows arriving more than ``max_lag_days`` late, largest lag."""
    frames = []
    for e in ENTITIES:
        raw = read_raw(spark, data_dir, e)
        frames.append(raw.select(F.lit(e).alias("entity"),
                                 parse_date(_BUSINESS_DATE[e]).alias("business_date"),
                                 F.col("ingest_date").alias("arrival_date")))
    stream = stream_records(spark, data_dir).filter(is_json_object("payload"))
    frames.append(stream.select(
        F.lit("transactions_stream").alias("entity"),
        parse_date(F.get_json_object("payload", "$.transaction_date")).alias("business_date"),
        utc_date("arrival_ts").alias("arrival_date")))
    lag = F.datediff("arrival_date", "business_date")
    return (_union(frames).filter(F.col("business_date").isNotNull())
            .groupBy("entity")
            .agg(F.count(F.lit(1)).alias("dated_rows"),
                 F.count_if(lag > max_lag_days).alias("late_rows"),
                 F.max(lag).cast("int").alias("max_lag_days_seen")))


LATE_ARRIVALS_REPORT_SQL = "SELECT entity, CAST(count(*) AS BIGINT) AS dated_rows, " \
    "CAST(count(*) FILTER (WHERE arrival_date - business_date > 2) AS BIGINT) AS late_rows, " \
    "CAST(max(arrival_date - business_date) AS INTEGER) AS max_lag_days_seen FROM (" + \
    " UNION ALL ".join(
        [f"SELECT '{e}' AS entity, {date_sql(_BUSINESS_DATE[e])} AS business_date, "
         f"ingest_date AS arrival_date FROM {e}_raw" for e in ENTITIES]
        + ["SELECT 'transactions_stream' AS entity, "
           + date_sql("(CASE WHEN " + is_object_sql("payload")
                      + " THEN payload ->> '$.transaction_date' END)") + " AS business_date, "
           + utc_date_sql("arrival_ts") + " AS arrival_date FROM txn_stream_records WHERE "
           + is_object_sql("payload")]) + ") WHERE business_date IS NOT NULL GROUP BY entity"


# ---------------------------------------------------------------- mart roll-ups

def _customer_360(spark, data_dir):
    s = _silver(spark, data_dir, "customers", "accounts", "transactions")
    return build_customer_360(s["customers"], s["accounts"], s["transactions"], DEFAULT_AS_OF)


def _loan_risk(spark, data_dir):
    s = _silver(spark, data_dir, "loans", "loan_payments", "customers")
    return build_loan_risk(s["loans"], s["loan_payments"], s["customers"], DEFAULT_AS_OF)


def health_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and total balance per (country, financial_health_score)."""
    return (_customer_360(spark, data_dir)
            .groupBy("country", "financial_health_score")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money_total("total_balance").alias("total_balance")))


def risk_flag_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and outstanding principal per (borrower country, risk_flag)."""
    return (_loan_risk(spark, data_dir).groupBy("country", "risk_flag")
            .agg(F.count(F.lit(1)).alias("loans"),
                 money_total("outstanding_principal")
                 .alias("outstanding_principal")))


def loan_portfolio_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, principal lent, principal outstanding and mean repayment ratio per type/status."""
    return (_loan_risk(spark, data_dir).groupBy("loan_type", "status")
            .agg(F.count(F.lit(1)).alias("loans"),
                 money_total("principal_amount").alias("principal"),
                 money_total("outstanding_principal").alias("outstanding"),
                 F.avg(F.col("repayment_ratio").cast("decimal(38,18)")).cast("double")
                 .alias("mean_repayment_ratio")))


def loan_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans needing review: zero principal, overpaid or never paid."""
    lr = _loan_risk(spark, data_dir)
    checks = F.array(
        F.when(F.col("principal_amount") == 0, F.lit("zero_principal")),
        F.when(F.col("repayment_ratio") > 1, F.lit("overpaid")),
        F.when(F.col("num_payments") == 0, F.lit("unpaid")))
    return (lr.select("loan_id", F.explode(checks).alias("exception"), "principal_amount",
                      "total_principal_paid", "repayment_ratio")
            .filter(F.col("exception").isNotNull()))


def top_customers_by_balance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per country, the k customers with the highest total balance."""
    w = Window.partitionBy("country").orderBy(F.col("total_balance").desc(),
                                              F.col("customer_id").asc())
    return (_customer_360(spark, data_dir)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("country", F.col("rank").cast("int"), "customer_id", "total_balance",
                    "financial_health_score"))


# ---------------------------------------------------------------- silver roll-ups

def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and exact amount per (calendar month, category)."""
    t = _silver(spark, data_dir, "transactions")["transactions"]
    return (t.filter(F.col("transaction_date").isNotNull())
            .groupBy(F.trunc("transaction_date", "month").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 money_total("amount").alias("total_amount")))


def top_merchants_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k merchants with the highest total amount (ties by merchant)."""
    t = _silver(spark, data_dir, "transactions")["transactions"]
    per_merchant = (t.groupBy("merchant")
                    .agg(money_total("amount").alias("total_amount"),
                         F.count(F.lit(1)).alias("txn_count")))
    top = per_merchant.orderBy(F.col("total_amount").desc(), F.col("merchant").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("merchant").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "merchant",
                      "total_amount", "txn_count")


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: transactions, exact amount and distinct merchants.

    Transactions are reduced to one row per (account, month, merchant) before
    the join with accounts, so a hot account shrinks to its few merchants per
    month before any shuffle by customer.
    """
    s = _silver(spark, data_dir, "transactions", "accounts", "customers")
    per_acct = (s["transactions"].filter(F.col("transaction_date").isNotNull())
                .groupBy("account_id", F.trunc("transaction_date", "month").alias("month"),
                         "merchant")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(exact_money("amount")).alias("amt"),
                     F.sum(large_money("amount")).alias("large")))
    owners = s["accounts"].select("account_id", "customer_id") \
        .join(s["customers"].select("customer_id"), "customer_id", "left_semi")
    per_merchant = (per_acct.join(owners, "account_id")
                    .groupBy("customer_id", "month", "merchant")
                    .agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"), F.sum("large").alias("large")))
    return (per_merchant.groupBy("customer_id", "month")
            .agg(F.sum("n").cast("long").alias("txn_count"),
                 add_large(F.round(F.sum("amt"), 2), F.sum("large")).alias("total_amount"),
                 F.count(F.lit(1)).alias("unique_merchants")))


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and exact amount per (loan type, payment status)."""
    s = _silver(spark, data_dir, "loan_payments", "loans")
    return (s["loan_payments"].join(s["loans"].select("loan_id", "loan_type"), "loan_id", "left")
            .groupBy("loan_type", "payment_status")
            .agg(F.count(F.lit(1)).alias("payments"),
                 money_total("amount_paid").alias("amount_paid")))


def account_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and balances per (currency, status), never adding currencies together."""
    a = _silver(spark, data_dir, "accounts")["accounts"]
    return (a.groupBy("currency", "status")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("balance").isNull()).alias("null_balances"),
                 F.coalesce(money_total("balance"), F.lit(0.0)).alias("total_balance")))


def branch_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: accounts, distinct customers and total balance."""
    a = _silver(spark, data_dir, "accounts")["accounts"]
    return (a.groupBy("branch_code")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.coalesce(money_total("balance"), F.lit(0.0)).alias("total_balance")))


def interactions_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-offer interactions with all three fields present, values unchanged."""
    from ledgerlake.ml.recommend import import_interactions
    return import_interactions(load_table(spark, data_dir, "interactions"))


# Reference SQL of the mart and silver roll-ups.
HEALTH_SCORE_BY_COUNTRY_SQL = f"""
SELECT country, financial_health_score, CAST(count(*) AS BIGINT) AS customers,
       {money_sql('total_balance')} AS total_balance
FROM ({CUSTOMER_360_SQL}) GROUP BY country, financial_health_score
"""

RISK_FLAG_BY_COUNTRY_SQL = f"""
SELECT country, risk_flag, CAST(count(*) AS BIGINT) AS loans,
       {money_sql('outstanding_principal')} AS outstanding_principal
FROM ({LOAN_RISK_ANALYTICS_SQL}) GROUP BY country, risk_flag
"""

LOAN_PORTFOLIO_BY_TYPE_SQL = f"""
SELECT loan_type, status, CAST(count(*) AS BIGINT) AS loans,
       {money_sql('principal_amount')} AS principal,
       {money_sql('outstanding_principal')} AS outstanding,
       avg(repayment_ratio) AS mean_repayment_ratio
FROM ({LOAN_RISK_ANALYTICS_SQL}) GROUP BY loan_type, status
"""

LOAN_EXCEPTIONS_SQL = f"""
WITH lr AS ({LOAN_RISK_ANALYTICS_SQL})
SELECT loan_id, 'zero_principal' AS exception, principal_amount, total_principal_paid,
       repayment_ratio FROM lr WHERE principal_amount = 0
UNION ALL
SELECT loan_id, 'overpaid', principal_amount, total_principal_paid, repayment_ratio
FROM lr WHERE repayment_ratio > 1
UNION ALL
SELECT loan_id, 'unpaid', principal_amount, total_principal_paid, repayment_ratio
FROM lr WHERE num_payments = 0
"""

TOP_CUSTOMERS_BY_BALANCE_SQL = f"""
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, total_balance,
       financial_health_score
FROM (SELECT *, row_number() OVER (PARTITION BY country
                                   ORDER BY total_balance DESC, customer_id ASC) AS rank
      FROM ({CUSTOMER_360_SQL}))
WHERE rank <= 5
"""

MONTHLY_CATEGORY_SPEND_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, category,
       CAST(count(*) AS BIGINT) AS txn_count, {money_sql('amount')} AS total_amount
FROM ({silver_sql('transactions')}) WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, merchant ASC) AS INTEGER) AS rank,
       merchant, total_amount, txn_count
FROM (SELECT merchant, {money_sql('amount')} AS total_amount,
             CAST(count(*) AS BIGINT) AS txn_count
      FROM ({silver_sql('transactions')}) GROUP BY merchant)
ORDER BY rank LIMIT 10
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""
WITH t AS ({silver_sql('transactions')}), a AS ({silver_sql('accounts')}),
     c AS ({silver_sql('customers')})
SELECT a.customer_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS txn_count, {money_sql('t.amount')} AS total_amount,
       CAST(count(DISTINCT t.merchant) AS BIGINT) AS unique_merchants
FROM t JOIN a ON t.account_id = a.account_id
WHERE t.transaction_date IS NOT NULL
  AND a.customer_id IN (SELECT customer_id FROM c)
GROUP BY 1, 2
"""

PAYMENT_STATUS_BREAKDOWN_SQL = f"""
SELECT l.loan_type, p.payment_status, CAST(count(*) AS BIGINT) AS payments,
       {money_sql('p.amount_paid')} AS amount_paid
FROM ({silver_sql('loan_payments')}) p LEFT JOIN ({silver_sql('loans')}) l
  ON p.loan_id = l.loan_id
GROUP BY 1, 2
"""

ACCOUNT_STATUS_SUMMARY_SQL = f"""
SELECT currency, status, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) AS null_balances,
       coalesce({money_sql('balance')}, 0.0) AS total_balance
FROM ({silver_sql('accounts')}) GROUP BY currency, status
"""

BRANCH_BALANCE_SUMMARY_SQL = f"""
SELECT branch_code, CAST(count(*) AS BIGINT) AS accounts,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       coalesce({money_sql('balance')}, 0.0) AS total_balance
FROM ({silver_sql('accounts')}) GROUP BY branch_code
"""

INTERACTIONS_IMPORT_SQL = """
SELECT user_id, item_id, CAST(ts AS BIGINT) AS ts FROM interactions
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
"""


def dormant_accounts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     days: int = 180) -> DataFrame:
    """Silver accounts with no transaction in the ``days`` before ``as_of``; later ones don't count.

    Each account's latest transaction date is reduced per account (map-side
    partial aggregation absorbs a hot account) and left-joined to accounts;
    accounts that never transacted are dormant too (NULL last date).
    """
    s = _silver(spark, data_dir, "accounts", "transactions")
    last = (s["transactions"].filter(F.col("transaction_date") <= F.lit(as_of).cast("date"))
            .groupBy("account_id").agg(F.max("transaction_date").alias("last_transaction_date")))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return (s["accounts"].join(last, "account_id", "left")
            .filter(F.col("last_transaction_date").isNull()
                    | (F.col("last_transaction_date") < cutoff))
            .select("account_id", "customer_id", "status", "last_transaction_date",
                    F.datediff(F.lit(as_of).cast("date"), F.col("last_transaction_date"))
                    .alias("days_since_last")))


DORMANT_ACCOUNTS_SQL = f"""
WITH a AS ({silver_sql('accounts')}),
t AS (SELECT account_id, max(transaction_date) AS last_transaction_date
      FROM ({silver_sql('transactions')}) WHERE transaction_date <= DATE '2025-01-31'
      GROUP BY account_id)
SELECT a.account_id, a.customer_id, a.status, t.last_transaction_date,
       CAST(DATE '2025-01-31' - t.last_transaction_date AS INTEGER) AS days_since_last
FROM a LEFT JOIN t ON a.account_id = t.account_id
WHERE t.last_transaction_date IS NULL
   OR t.last_transaction_date < DATE '2025-01-31' - INTERVAL 180 DAY
"""
