import datetime as dt

import pytest

from ledgerlake.plans import features
from tests.compare import assert_same

CASES = [(features.transaction_history_features, features.TRANSACTION_HISTORY_FEATURES_SQL),
         (features.loans_behind_schedule, features.LOANS_BEHIND_SCHEDULE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, odd, job, sql):
    rows = job(spark, odd)
    assert rows.count() > 0
    assert_same(rows, odd, sql)


def test_later_transactions_change_no_earlier_row(spark):
    day = dt.date(2024, 3, 1)
    rows = [("t1", "a", day, 0.105), ("t2", "a", day, 2.0), ("t3", "a", day + dt.timedelta(30), 3.0),
            ("t4", "a", day + dt.timedelta(31), 1e21), ("t5", "a", day + dt.timedelta(32), 5.0), ("t6", "b", None, 1.0)]
    schema = "transaction_id string, account_id string, transaction_date date, amount double"
    accounts = spark.createDataFrame([("a", "c")], "account_id string, customer_id string")
    versions = spark.createDataFrame(
        [("c", day, day + dt.timedelta(30), 10.0, "DE"), ("c", day + dt.timedelta(30), None, 20.0, None)],
        "customer_id string, valid_from date, valid_to date, income double, country string")

    def built(rows):
        found = features.history_features(spark.createDataFrame(rows, schema), accounts, versions)
        return {r.transaction_id: tuple(r[4:]) for r in found.collect()}

    whole = built(rows)
    assert whole == {"t1": (0, 0.0, None, 10.0, "DE"), "t2": (0, 0.0, None, 10.0, "DE"),
                     "t3": (2, 2.11, 30, 20.0, None), "t4": (1, 3.0, 1, 20.0, None), "t5": (2, 1e21, 1, 20.0, None)}
    assert built(rows[:3]) == {k: whole[k] for k in ("t1", "t2", "t3")}


def test_months_and_shares_of_a_loan(spark):
    d = dt.date
    loans = spark.createDataFrame(
        [("even", d(2024, 1, 31), d(2025, 1, 31), 1200.0), ("late", d(2024, 1, 31), d(2025, 1, 31), 1200.0),
         ("young", d(2024, 1, 31), d(2025, 1, 31), 0.0), ("open", None, d(2025, 1, 31), 5.0),
         ("huge", d(2024, 1, 1), d(2024, 4, 1), 3e21), ("short", d(2024, 1, 31), d(2024, 2, 29), 9.0)],
        "loan_id string, start_date date, end_date date, principal_amount double").selectExpr(
            "*", "'c' as customer_id", "'x' as status")
    payments = spark.createDataFrame(
        [("even", " Completed", 100.0, None), ("late", "completed", 99.99, d(2024, 3, 30)),
         ("late", "completed", 50.0, d(2024, 4, 1)), ("late", "failed", 50.0, None), ("late", "completed", None, None)],
        "loan_id string, payment_status string, principal_component double, payment_date date")
    found = {r.loan_id: tuple(r[3:]) for r in features.behind_schedule(loans, payments, "2024-03-30").collect()}
    assert found == {"late": (1, 100.0, 99.99), "huge": (2, 2e21, 0.0)}
