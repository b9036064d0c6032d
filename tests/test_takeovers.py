"""Attacks per address and what came of them, on made-up logins."""

from builders import at, auth_df, login

from vigil.plans.takeovers import account_takeover_cases


def cases(spark, rows):
    return {(r["user_id"], r["started_at"]): r for r in account_takeover_cases(auth_df(spark, rows)).collect()}


def test_an_attack_over_three_days_stays_one(spark):
    last = 3 * 24 * 60
    rows = [login(m, at(minutes=m), user=("A", "B", None)[m // 5 % 3], status="Failed") for m in range(0, last + 1, 5)]
    rows += [login(9001, at(minutes=-1), user="A"), login(9002, at(minutes=last + 60), user="A"),
             login(9003, at(minutes=last + 60, seconds=1), user="B"), login(9004, at(minutes=7), user="B", ip="other")]
    found = cases(spark, rows)
    assert set(found) == {("A", at()), ("B", at())}
    a, b = found["A", at()], found["B", at()]
    assert a["attack_failures"] == b["attack_failures"] == last // 5 + 1 and a["ended_at"] == at(minutes=last)
    assert a["user_failures"] == sum(m // 5 % 3 == 0 for m in range(0, last + 1, 5))
    assert (a["entered_at"], b["entered_at"]) == (at(minutes=last + 60), None)


def test_a_longer_pause_ends_an_attack(spark):
    first = [login(i, at(seconds=i), status="Failed") for i in range(16)]
    second = [login(100 + i, at(minutes=5, seconds=16 + i), status="Failed") for i in range(15)]
    entry = login(200, at(seconds=3))
    found = cases(spark, [*first, *second, entry])
    assert set(found) == {("USR-1", at())} and found["USR-1", at()]["entered_at"] == at(seconds=3)
    joined = cases(spark, [*first, *second, login(300, at(minutes=3), status="Failed")])
    assert found["USR-1", at()]["attack_failures"] == 16 and joined["USR-1", at()]["attack_failures"] == 32
