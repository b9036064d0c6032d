import datetime as dt
from decimal import Decimal

from builders import access, access_df, employee, ledger_df, roster_df
from vigil.plans import insider, reports
from vigil.sources.schemas import SYSTEM_ENTITLEMENTS

T = dt.datetime(2025, 3, 1, 9)


def test_duplicate_ledger_entries_counts_exact_copies(spark):
    rows = [("t1", "A", T, "Top-Up", Decimal("10.00"))] * 3
    rows += [("t2", None, T, None, None)] * 2
    rows += [("t3", "A", T, "Top-Up", Decimal("10.00")), ("t3", "A", T, "Top-Up", Decimal("10.01"))]
    got = {(r["transaction_id"], r["copies"]) for r in reports.duplicate_ledger_entries(ledger_df(spark, rows)).collect()}
    assert got == {("t1", 3), ("t2", 2)}


def test_department_scope_summary(spark):
    grants = spark.createDataFrame([("Finance", "Financial_Ledger")], SYSTEM_ENTITLEMENTS)
    rows = [access(1, T, employee="EMP-1", system="HR_Portal", nbytes=5),
            access(2, T, employee="EMP-2", system="HR_Portal", nbytes=None),
            access(3, T, employee="EMP-1", system="Financial_Ledger", nbytes=7)]
    roster = roster_df(spark, [employee("EMP-1"), employee("EMP-2")])
    violations = insider.department_scope_violations(access_df(spark, rows), roster, grants)
    got = [r.asDict() for r in reports.department_scope_summary(violations).collect()]
    assert got == [{"department": "Finance", "system_accessed": "HR_Portal", "accesses": 2, "bytes_total": 5,
                    "employees": 2}]
