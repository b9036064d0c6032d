import datetime as dt

from builders import access, access_df, at, auth_df, employee, login, roster_df
from vigil.operators import scenarios
from vigil.plans import auth, insider


def test_planted_bursts_are_detected(spark):
    logs = auth_df(spark, [login(i, at(minutes=i), user="USR-00000011") for i in range(5)])
    planted = scenarios.inject_brute_force_bursts(logs)
    assert planted.where("injected_label IS NULL").count() == 5
    assert planted.where("login_id < 0").count() == 35
    flags = auth.auth_threat_flags(planted.drop("injected_label")).where("login_id < 0")
    assert {r["flagged_threat"] for r in flags.collect()} == {"Brute Force"}


def test_planted_travel_pair_flags_only_the_second(spark):
    logs = auth_df(spark, [login(1, at(days=-10), user="USR-00000051")])
    planted = scenarios.inject_travel_pairs(logs)
    got = {r["login_id"]: r["flagged_threat"] for r in auth.auth_threat_flags(planted.drop("injected_label"))
           .where("login_id < 0").collect()}
    assert got == {-1: "None", -2: "Impossible Travel"}


def test_planted_exports_target_first_role_holder(spark):
    roster = roster_df(spark, [employee("EMP-9", role="Hub Manager", start=6, end=18),
                               employee("EMP-2", role="Hub Manager", start=6, end=18),
                               employee("EMP-1", role="Financial Analyst")])
    logs = access_df(spark, [access(1, dt.datetime(2024, 1, 2, 10), employee="EMP-2")])
    planted = scenarios.inject_off_hours_exports(logs, roster)
    rows = planted.where("access_id < 0").collect()
    assert len(rows) == 5 and {r["employee_id"] for r in rows} == {"EMP-2"}
    flags = insider.insider_threat_flags(planted.drop("injected_label"), roster).where("access_id < 0")
    assert {r["flagged_threat"] for r in flags.collect()} == {"Midnight Exfiltration"}


def test_no_role_holder_adds_nothing(spark):
    roster = roster_df(spark, [employee("EMP-1", role="Financial Analyst")])
    logs = access_df(spark, [access(1, dt.datetime(2024, 1, 2, 10))])
    assert scenarios.inject_off_hours_exports(logs, roster).count() == 1
