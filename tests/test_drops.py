import os

from ledgerlake.plans.raw_catalog import register_raw_drops
from ledgerlake.workspace import TableStore, new_work_dir


def test_values_follow_the_names_in_each_header(spark, tmp_path):
    """Made-up drops: columns change places, come and go, and values hold quotes and line breaks."""
    drops = {"2024-01-01": 'loan_id,status,"old, name"\nL1,open,x\nL2,,"a ""b""\nc"\n',
             "2024-01-02": 'status,loan_id\n"",L3\n', "2024-01-03": "loan_id,rate,status\nL4,5,closed\n"}
    for day, text in drops.items():
        os.makedirs(tmp_path / f"ingest_date={day}")
        (tmp_path / f"ingest_date={day}" / "loans.csv").write_text(text)
        for other in ("customers", "accounts", "loan_payments", "transactions"):
            (tmp_path / f"ingest_date={day}" / f"{other}.csv").write_text("id\n")
    report = register_raw_drops(TableStore(spark, new_work_dir(spark, "test-drops")), str(tmp_path), "raw_test")
    rows = {r.loan_id: (r.status, r["old, name"], r.rate, str(r.ingest_date)) for r in spark.table("raw_test.loans").collect()}
    assert rows == {"L1": ("open", "x", None, "2024-01-01"), "L2": (None, 'a "b"\nc', None, "2024-01-01"),
                    "L3": ("", None, None, "2024-01-02"), "L4": ("closed", None, "5", "2024-01-03")}
    found = {r.column_name: (r.drops, r.first_drop.day, r.last_drop.day, r.filled, r.drift)
             for r in report.filter("entity = 'loans'").collect()}
    assert found == {"loan_id": (3, 1, 3, 4, "none"), "status": (3, 1, 3, 3, "none"), "old, name": (1, 1, 1, 2, "removed"),
                     "rate": (1, 3, 3, 1, "added")}
