import random
import tempfile

from builders import at, auth_df, login
from vigil.plans import auth
from vigil.streaming.login_state import login_bucket_key
from vigil.streaming.state import BucketedRecompute


def test_bucketed_recompute_equals_full_run_and_survives_replay(spark):
    rng = random.Random(2)
    rows = [login(i, at(minutes=rng.randrange(0, 600)), user=f"U{rng.randrange(6)}", ip=f"ip{rng.randrange(4)}",
                  lat=rng.choice([3.1, 52.3]), lon=rng.choice([101.6, 4.9]),
                  status=rng.choice(["Success", "Failed", "Failed"])) for i in range(300)]
    state = BucketedRecompute(tempfile.mkdtemp(prefix="state-", dir="/tmp"), login_bucket_key,
                              auth.auth_threat_flags, buckets=8)
    batches = [rows[i:i + 70] for i in range(0, len(rows), 70)]
    for i, batch in enumerate(batches):
        state.process(auth_df(spark, batch), i)
    state.process(auth_df(spark, batches[-1]), len(batches) - 1)  # a replayed batch changes nothing
    got = state.read_output(spark).select(*auth.AUTH_COLUMNS, "flagged_threat")
    full = auth.auth_threat_flags(auth_df(spark, rows))
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_bounded_login_flags_follow_late_rows(spark):
    from vigil.streaming.login_state import IncrementalLoginFlags

    # Random logins over two weeks arriving out of order, including lines days late,
    # repeated lines, missing times and addresses that pass the threshold mid-stream.
    rng = random.Random(4)
    rows = []
    for i in range(500):
        ts = None if rng.random() < 0.02 else at(minutes=rng.randrange(0, 14 * 24 * 60))
        rows.append(login(i, ts, user=f"U{rng.randrange(7)}", ip=f"ip{rng.randrange(5)}",
                          lat=rng.choice([3.1, 52.3, float("nan")]), lon=rng.choice([101.6, 4.9]),
                          status=rng.choice(["Success", "Success", "Failed", None])))
    rows += rows[:20]
    rng.shuffle(rows)
    state = IncrementalLoginFlags(tempfile.mkdtemp(prefix="logins-", dir="/tmp"), buckets=4)
    batches = [rows[i:i + 60] for i in range(0, len(rows), 60)]
    for i, batch in enumerate(batches):
        state.process(auth_df(spark, batch), i)
        if i == 3:
            state.process(auth_df(spark, batch), i)  # a replayed batch changes nothing
        seen = [r for b in batches[:i + 1] for r in b]
        full = auth.auth_threat_flags(auth_df(spark, seen))
        got = state.read_output(spark)
        assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0, i
    daily = {(r["event_date"], r["flagged_threat"]): r["logins"] for r in state.read_daily(spark).collect()}
    expected = auth.auth_threat_flags(auth_df(spark, rows)).groupBy(
        auth.F.to_date("timestamp").alias("d"), "flagged_threat").count().collect()
    assert daily == {(r["d"], r["flagged_threat"]): r["count"] for r in expected}
