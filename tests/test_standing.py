import datetime as dt

import pytest

from ledgerlake.operators.cleanse import SPECS
from ledgerlake.plans import standing
from ledgerlake.workspace import TableStore, new_work_dir
from tests.compare import assert_same


def _store(spark):
    return TableStore(spark, new_work_dir(spark, "test-standing"))


def _rows(store, entity):
    return standing.StandingSilver(store, entity).read().select(*SPECS[entity].columns)


@pytest.mark.parametrize("job,sql", [(standing.silver_incremental_merge, standing.SILVER_INCREMENTAL_MERGE_SQL),
                                     (standing.silver_standing_refresh, standing.SILVER_STANDING_REFRESH_SQL)],
                         ids=["merge", "refresh"])
def test_jobs_match_reference_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql)


def _loans(*rows):
    """Raw loans: id, principal, start date and day of arrival."""
    return [(i, "C1", "Car", str(p), "5", s, None, "open", dt.date(2024, 1, day)) for i, p, s, day in rows]


def test_a_row_that_leaves_its_partition_empty_is_gone_from_it(spark):
    work = new_work_dir(spark, "test-moves")
    schema = "loan_id string, customer_id string, loan_type string, principal_amount string, interest_rate string, " \
             "start_date string, end_date string, status string, ingest_date date"
    store, table = TableStore(spark, f"{work}/area"), None
    for drop in (_loans(("L1", 10, "2020-01-01", 1), ("L2", 20, "2020-01-02", 1)),
                 _loans(("L1", 10, "2020-01-02", 2), ("L2", -1, "2020-01-05", 2)), _loans(("L2", 20, "2020-01-02", 3))):
        spark.createDataFrame(drop, schema).write.mode("append").parquet(f"{work}/loans_raw.parquet")
        table = standing.StandingSilver(store, "loans")
        counts = table.merge(work, f"2024-02-0{drop[0][-1].day}")
    assert counts == ("loans", 1, 0, 0, 2)
    got = {(r.loan_id, str(r.start_date), str(r.ingest_date), str(r.data_refresh_date)) for r in table.read().collect()}
    assert got == {("L1", "2020-01-02", "2024-01-02", "2024-02-02"), ("L2", "2020-01-02", "2024-01-03", "2024-02-01")}
