import datetime as dt

import pytest

from builders import access, access_df, employee, roster_df
from vigil.operators.quantiles import exact_group_median_mad
from vigil.plans import insider

MB = 1_000_000


def ts(h, m=0, day=1):
    return dt.datetime(2024, 3, day, h, m)


def flags(spark, rows, roster_rows):
    out = insider.insider_threat_flags(access_df(spark, rows), roster_df(spark, roster_rows)).collect()
    return {r["access_id"]: r["flagged_threat"] for r in out}


def test_shift_is_half_open(spark):
    rows = [access(i, ts(h, m), action="Export", nbytes=2000 * MB)
            for i, (h, m) in enumerate([(8, 59), (9, 0), (16, 59), (17, 0)])]
    got = flags(spark, rows, [employee()])
    assert got == {0: "Midnight Exfiltration", 1: "None", 2: "None", 3: "Midnight Exfiltration"}


def test_exfiltration_thresholds_are_strict(spark):
    rows = [access(1, ts(2), action="Export", nbytes=1000 * MB), access(2, ts(2), action="View", nbytes=2000 * MB)]
    got = flags(spark, rows, [employee()])
    assert got[1] != "Midnight Exfiltration" and got[2] == "None"


def test_night_shift_read_literally(spark):
    got = flags(spark, [access(1, ts(23), action="Export", nbytes=2000 * MB)], [employee(start=22, end=6)])
    assert got[1] == "Midnight Exfiltration"


def test_unknown_employee_escapes_off_hours_rule(spark):
    got = flags(spark, [access(1, ts(2), employee="CTR-9", action="Export", nbytes=2000 * MB)], [employee()])
    assert got[1] != "Midnight Exfiltration"


def test_median_and_mad(spark):
    df = access_df(spark, [access(i, ts(10), nbytes=v * MB) for i, v in enumerate([10, 20, 30, 40])])
    row = exact_group_median_mad(df, ["employee_id"], "bytes_transferred").first()
    assert (row["median"], row["mad"]) == (25 * MB, 10 * MB)


def test_slow_leak_scores_and_floor(spark):
    rows = [access(i, ts(10, i), nbytes=v * MB) for i, v in enumerate([10, 12, 14, 16, 850])]
    scores = {r["access_id"]: r["robust_z_score"] for r in
              insider.transfer_robust_scores(access_df(spark, rows)).collect()}
    assert scores[4] == pytest.approx(281.941, abs=1e-3)
    assert flags(spark, rows, [employee()])[4] == "Volume Anomaly (Slow Leak)"
    small = [access(i, ts(10, i), nbytes=v * MB) for i, v in enumerate([10, 12, 14, 16, 100])]
    scores = {r["access_id"]: r["robust_z_score"] for r in
              insider.transfer_robust_scores(access_df(spark, small)).collect()}
    assert scores[4] == pytest.approx(29.0035, abs=1e-4)
    assert flags(spark, small, [employee()])[4] == "None"


@pytest.mark.parametrize("last, score, expected", [(850, 0.563, "None"), (6000, 4.037, "Volume Anomaly (Slow Leak)")])
def test_zero_mad_falls_back(spark, last, score, expected):
    rows = [access(i, ts(10, i), nbytes=v * MB) for i, v in enumerate([15, 15, 15, last])]
    scores = {r["access_id"]: r["robust_z_score"] for r in
              insider.transfer_robust_scores(access_df(spark, rows)).collect()}
    assert scores[3] == pytest.approx(score, abs=1e-3)
    assert flags(spark, rows, [employee()])[3] == expected


def test_label_sits_on_the_transfer_itself(spark):
    rows = [access(1, ts(10), action="View", nbytes=50_000), access(2, ts(10, 1), action="View", nbytes=50_000)]
    rows += [access(3 + i, ts(11, i), nbytes=v * MB) for i, v in enumerate([10, 12, 14, 16, 850])]
    got = flags(spark, rows, [employee()])
    assert got[7] == "Volume Anomaly (Slow Leak)"
    assert [k for k, v in got.items() if v != "None"] == [7]


def test_history_includes_outliers(spark):
    rows = [access(i, ts(10, i % 60, day=1 + i // 60), nbytes=15 * MB) for i in range(16)]
    rows += [access(100 + i, ts(11, i), nbytes=850 * MB) for i in range(20)]
    assert set(flags(spark, rows, [employee()]).values()) == {"None"}


def test_duplicate_roster_rows_repeat_accesses(spark):
    rows = [access(1, ts(10), action="View", nbytes=1), access(2, ts(10), action="Query", nbytes=1)]
    out = insider.enrich_access_logs(access_df(spark, rows),
                                     roster_df(spark, [employee(), employee(role="Acting Analyst")]))
    assert out.count() == 4


def test_scope_violations_ignore_case_and_spaces(spark):
    from vigil.sources.schemas import SYSTEM_ENTITLEMENTS

    grants = spark.createDataFrame([("Finance", "Financial_Ledger"), ("Finance", "Financial_Ledger")],
                                   SYSTEM_ENTITLEMENTS)
    rows = [access(1, ts(10), system=" financial_ledger"), access(2, ts(10), system="HR_Portal")]
    out = insider.department_scope_violations(access_df(spark, rows), roster_df(spark, [employee(dept="finance ")]),
                                              grants)
    assert [r["access_id"] for r in out.collect()] == [2]
