import math
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import at, auth_df, login
from vigil.operators.sequence import previous_in_order
from vigil.plans import auth

KL = (3.1390, 101.6869)
AMS = (52.3676, 4.9041)


def labels(df):
    return {r["login_id"]: r["flagged_threat"] for r in auth.auth_threat_flags(df).collect()}


def test_brute_force_threshold_is_strict(spark):
    rows = [login(i, at(seconds=i), ip="1.1.1.1", status="Failed") for i in range(15)]
    rows += [login(100 + i, at(seconds=i), ip="2.2.2.2", status="Failed") for i in range(16)]
    rows += [login(200, at(minutes=5), ip="2.2.2.2", status="Success")]
    got = labels(auth_df(spark, rows))
    assert all(got[i] == "None" for i in range(15))
    assert all(got[100 + i] == "Brute Force" for i in range(16))
    assert got[200] == "None"


def test_null_address_never_brute_force(spark):
    rows = [login(i, at(seconds=i), ip=None, status="Failed") for i in range(16)]
    assert set(labels(auth_df(spark, rows)).values()) == {"None"}


def test_status_compares_exactly(spark):
    rows = [login(i, at(seconds=i), ip="3.3.3.3", status="FAILED") for i in range(20)]
    assert set(labels(auth_df(spark, rows)).values()) == {"None"}


def test_travel_speed_adds_eps_on_every_row(spark):
    # 111.195 km: flagged after 399 s, not after 400 s (without eps 400 s would be flagged).
    for seconds, expected in [(399, "Impossible Travel"), (400, "None")]:
        rows = [login(1, at(), lat=0.0, lon=0.0), login(2, at(seconds=seconds), lat=0.0, lon=1.0)]
        assert labels(auth_df(spark, rows))[2] == expected


def test_kuala_lumpur_to_amsterdam_in_ten_minutes(spark):
    rows = [login(1, at(), lat=KL[0], lon=KL[1]), login(2, at(minutes=10), lat=AMS[0], lon=AMS[1])]
    metrics = {r["login_id"]: r for r in auth.login_travel_metrics(auth_df(spark, rows)).collect()}
    assert math.isclose(metrics[2]["distance_km"], 10190.039, abs_tol=1e-3)
    assert math.isclose(metrics[2]["speed_kmh"], 61103.57, abs_tol=0.05)
    assert metrics[1]["prev_timestamp"] is None
    assert labels(auth_df(spark, rows)) == {1: "None", 2: "Impossible Travel"}


def test_failures_do_not_take_part_in_travel(spark):
    rows = [login(1, at(), lat=KL[0], lon=KL[1]),
            login(2, at(minutes=1), lat=AMS[0], lon=AMS[1], status="Failed"),
            login(3, at(minutes=2), lat=KL[0], lon=KL[1])]
    assert set(labels(auth_df(spark, rows)).values()) == {"None"}


def test_return_home_after_hijack_is_flagged_too(spark):
    rows = [login(1, at(), lat=KL[0], lon=KL[1]),
            login(2, at(minutes=1), lat=AMS[0], lon=AMS[1]),
            login(3, at(minutes=2), lat=KL[0], lon=KL[1])]
    assert labels(auth_df(spark, rows)) == {1: "None", 2: "Impossible Travel", 3: "Impossible Travel"}


def test_same_instant_ties_follow_tiebreak_order(spark):
    rows = [login(1, at(), lat=10.0, lon=10.0), login(2, at(), lat=10.009, lon=10.0)]
    assert labels(auth_df(spark, rows)) == {1: "None", 2: "Impossible Travel"}


def test_missing_or_nan_coordinates_are_never_flagged(spark):
    for bad in (None, float("nan")):
        rows = [login(1, at(), lat=KL[0], lon=KL[1]), login(2, at(minutes=1), lat=bad, lon=bad),
                login(3, at(minutes=2), lat=AMS[0], lon=AMS[1])]
        assert set(labels(auth_df(spark, rows)).values()) == {"None"}


def test_second_of_identical_rows_is_not_flagged(spark):
    rows = [login(1, at(), lat=KL[0], lon=KL[1]), login(2, at(minutes=10), lat=AMS[0], lon=AMS[1]),
            login(2, at(minutes=10), lat=AMS[0], lon=AMS[1])]
    got = sorted(r["flagged_threat"] for r in auth.auth_threat_flags(auth_df(spark, rows)).where("login_id = 2")
                 .collect())
    assert got == ["Impossible Travel", "None"]


def test_flags_keep_every_row(spark):
    rows = [login(i, at(minutes=i), user=f"U{i % 3}", status=["Success", "Failed", None][i % 3]) for i in range(30)]
    rows += [login(99, None, user=None, status="Success")]
    assert auth.auth_threat_flags(auth_df(spark, rows)).count() == len(rows)


def test_bucketed_previous_row_equals_plain_lag(spark):
    # Random successes over a few days with ties, repeats and missing times, cut
    # into ten-minute buckets so most previous rows come from another bucket.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        ts = None if rng.random() < 0.03 else at(minutes=rng.randrange(0, 3 * 24 * 60))
        rows.append(login(i % 500, ts, user=f"U{rng.randrange(8)}", lat=rng.choice([None, 1.0, 2.0]),
                          lon=float(rng.randrange(3)), ip=rng.choice(["a", "b", None])))
    df = auth_df(spark, rows)
    order = [F.col(c).asc_nulls_last() for c in ["timestamp", "latitude", "longitude", "ip_address", "login_id"]]
    w = Window.partitionBy("user_id").orderBy(*order)
    expected = df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ["timestamp", "latitude"]])
    got = previous_in_order(df, ["user_id"], "timestamp", ["latitude", "longitude", "ip_address", "login_id"],
                            ["timestamp", "latitude"], bucket_seconds=600)
    cols = expected.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr)


def test_rolling_window_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [login(i, at(seconds=rng.randrange(0, 3600)), ip=rng.choice(["x", "y"]), status="Failed")
            for i in range(400)]
    got = {(r["login_id"], r["failures_5m"]) for r in auth.rolling_brute_force(auth_df(spark, rows), threshold=-1)
           .collect()}
    pdf = pd.DataFrame([(r[0], r[1], r[4]) for r in rows], columns=["id", "ts", "ip"])
    expected = set()
    for _, r in pdf.iterrows():
        same = pdf[(pdf.ip == r.ip) & (pdf.ts <= r.ts) & (pdf.ts >= r.ts - pd.Timedelta(minutes=5))]
        expected.add((r.id, len(same)))
    assert got == expected


def test_approximate_counts_never_undercount(spark):
    rows = [login(i, at(seconds=i), ip=f"ip{i % 37}", status="Failed") for i in range(2000)]
    df = auth_df(spark, rows)
    exact = {r["ip_address"]: r["failure_count"] for r in auth.failed_login_counts(df).collect()}
    approx = {r["ip_address"]: r["estimated_failures"] for r in auth.approx_brute_force_ips(df).collect()}
    assert set(approx) == {ip for ip, c in exact.items() if c > 15}
    assert all(exact[ip] <= est <= exact[ip] + 0.001 * 2000 for ip, est in approx.items())


def test_clusters_match_union_find(spark):
    rng = random.Random(11)
    rows = [login(i, at(seconds=i), user=f"U{rng.randrange(40):02d}", ip=f"ip{rng.randrange(30)}")
            for i in range(80)]
    rows.append(login(999, at(), user="U99", ip=None))
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"])
           for r in auth.shared_ip_account_clusters(auth_df(spark, rows)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ip = {}
    for r in rows:
        find(r[3])
        if r[4] is not None:
            by_ip.setdefault(r[4], []).append(r[3])
    for users in by_ip.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    expected = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == expected


def test_a_chain_of_users_is_one_cluster(spark):
    rows = [login(i, at(), user=f"U{(i + 1) // 2:03d}", ip=f"ip{i // 2}") for i in range(600)]
    found = auth.shared_ip_account_clusters(auth_df(spark, rows)).collect()
    assert len(found) == 301 and {(r["cluster_id"], r["cluster_size"]) for r in found} == {("U000", 301)}
