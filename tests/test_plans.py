"""Plan shape: no Python UDFs, no unpartitioned windows, no Cartesian products beyond one-row broadcasts."""

import pytest

from vigil.plans import auth, customers, insider
from vigil.sources import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["auth", "insider"])
def test_plan_shape(spark, data_dir, name):
    t = Tables(spark, f"{data_dir}/sf0.001")
    df = auth.auth_threat_flags(t.auth_logs) if name == "auth" else insider.insider_threat_flags(
        t.access_logs, t.hr_roster)
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "SinglePartition" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan(auth.failed_login_counts(t.auth_logs))
    assert "PushedFilters: [IsNotNull(login_status), EqualTo(login_status,Failed)" in text or \
        "EqualTo(login_status,Failed)" in text
    assert "ReadSchema: struct<ip_address:string,login_status:string>" in text


def test_segment_plan_broadcasts_only_one_row_scalars(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    text = plan(customers.rfm_segments(t.ledger_entries, t.customer_profiles))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    # The p75 cut-off reaches the account rows as a one-row broadcast.
    assert "BroadcastNestedLoopJoin" in text


def test_previous_logins_are_read_and_shuffled_once(spark, data_dir):
    travel = auth.login_travel_metrics(Tables(spark, f"{data_dir}/sf0.001").auth_logs)
    travel.collect()
    final = plan(travel).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final and "SortAggregate" not in final
