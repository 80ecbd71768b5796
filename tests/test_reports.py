import pytest

from ledgerlake.plans import monitoring, reports
from tests.compare import assert_same

REPORTS = ["rejected_rows_quarantine", "dormant_accounts", "date_format_profile", "short_date_to_iso",
           "orphan_transactions", "customers_without_accounts", "referential_integrity_report",
           "duplicate_rows_report", "late_arrivals_report", "health_score_by_country",
           "risk_flag_by_country", "loan_portfolio_by_type", "loan_exceptions",
           "top_customers_by_balance", "monthly_category_spend", "top_merchants_by_spend",
           "customer_monthly_activity", "payment_status_breakdown", "account_status_summary",
           "branch_balance_summary"]
MONITORING = ["job_failure_events", "transfer_failure_events", "failure_alerts",
              "failure_counts", "failure_alarm", "alarm_transitions", "failure_monitoring",
              "prediction_file_events"]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, getattr(reports, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", MONITORING)
def test_monitoring_matches_reference_sql(spark, odd, name):
    assert_same(getattr(monitoring, name)(spark, odd), odd,
                getattr(monitoring, name.upper() + "_SQL"))


def test_alarm_transitions_alternate(spark, sf001):
    rows = monitoring.alarm_transitions(spark, sf001).orderBy("rule", "transition_ts").collect()
    by_rule = {}
    for r in rows:
        by_rule.setdefault(r.rule, []).append(r.state)
    for states in by_rule.values():
        assert states[0] == "ALARM" and states[-1] == "OK"
        assert all(a != b for a, b in zip(states, states[1:]))
