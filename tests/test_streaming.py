import random
import tempfile

from pyspark.sql import functions as F

from builders import at, auth_df, login
from vigil.plans import auth
from vigil.streaming import jobs as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_resume_after_restart_and_take_late_lines(spark):
    # Made-up logins: bursts from two addresses and travelling users, arriving in three
    # files, then a fourth file of lines that arrive a month late.
    rng = random.Random(9)
    rows = [login(i, at(seconds=rng.randrange(0, 600), days=rng.randrange(0, 3)), user=f"U{rng.randrange(5)}",
                  ip=rng.choice(["1.1.1.1", "2.2.2.2", "3.3.3.3"]), lat=rng.choice([3.1, 52.3]),
                  lon=rng.choice([101.6, 4.9]), status=rng.choice(["Failed", "Failed", "Success"]))
            for i in range(240)]
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for part in range(3):
        auth_df(spark, rows[part * 60:(part + 1) * 60]).coalesce(1).write.parquet(f"{folder}/part={part}")

    def check(seen):
        logs = auth_df(spark, seen)
        flags = streams.maintained_auth_flags(spark, folder, f"{root}/flags")
        assert _same(flags, auth.auth_threat_flags(logs))
        windows = streams.brute_force_window_alerts(spark, folder, f"{root}/windows")
        failed = logs.where((F.col("login_status") == "Failed") & F.col("ip_address").isNotNull())
        expected = (
            failed.groupBy("ip_address", F.window(F.col("timestamp").cast("timestamp"), "5 minutes").alias("w"))
            .count().where("count > 15")
            .select("ip_address", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("count").alias("failures"))
        )
        assert _same(windows.select("ip_address", "window_start", "failures"), expected)

    check(rows[:180])
    check(rows[:180])  # a restart with nothing new changes nothing
    late = [login(1000 + i, at(seconds=rng.randrange(0, 300), days=-30), ip="1.1.1.1", status="Failed") for i in range(20)]
    auth_df(spark, rows[180:] + late).coalesce(1).write.parquet(f"{folder}/part=3")
    check(rows + late)


def test_frozen_baselines_survive_restart(spark):
    import datetime as dt

    from builders import access, access_df

    history = [access(i, dt.datetime(2024, 3, 1, 10, i), nbytes=v * 1_000_000)
               for i, v in enumerate([10, 12, 14, 16, 15])]
    stream_rows = [access(100, dt.datetime(2024, 8, 1, 10), nbytes=850_000_000)]
    folder = tempfile.mkdtemp(prefix="access-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="leak-", dir="/tmp")
    access_df(spark, stream_rows).coalesce(1).write.parquet(f"{folder}/part=0")
    first = streams.slow_leak_alerts(spark, folder, access_df(spark, history + stream_rows), root)
    assert [r["access_id"] for r in first.collect()] == [100]
    # History changes after the start; the restarted stream still uses the frozen baselines.
    later = history + [access(200 + i, dt.datetime(2024, 5, 1, 10, i), nbytes=900_000_000) for i in range(10)]
    again = streams.slow_leak_alerts(spark, folder, access_df(spark, later), root)
    assert [r["access_id"] for r in again.collect()] == [100]


def test_insider_flags_follow_the_roster(spark):
    from builders import access, access_df, employee, roster_df
    from vigil.plans import insider

    # Made-up bulk downloads at noon; shifts change between batches, and once without any new line.
    rows = [access(i, at(minutes=i), employee=f"EMP-{i % 3}", nbytes=2_000_000_000) for i in range(9)]
    folder = tempfile.mkdtemp(prefix="access-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="insider-", dir="/tmp")

    def check(seen, shifts):
        roster = roster_df(spark, [employee(f"EMP-{i}", start, 24) for i, start in enumerate(shifts)])
        got = streams.maintained_insider_flags(spark, folder, lambda: roster, root, buckets=4)
        assert _same(got, insider.insider_threat_flags(access_df(spark, seen), roster))
        return {r["employee_id"] for r in got.where(F.col("flagged_threat") == insider.MIDNIGHT_EXFILTRATION).collect()}

    access_df(spark, rows[:6]).coalesce(1).write.parquet(f"{folder}/part=0")
    assert check(rows[:6], [9, 9, 9]) == set()
    access_df(spark, rows[6:7]).coalesce(1).write.parquet(f"{folder}/part=1")
    assert check(rows[:7], [9, 18, 9]) == {"EMP-1"}
    assert check(rows[:7], [9, 9, 18]) == {"EMP-2"}


def test_rolling_alerts_are_only_added(spark):
    # Made-up failures in shuffled order, with repeated lines and a restart after every file.
    rng = random.Random(3)
    rows = [login(i, at(seconds=rng.randrange(1500), days=i % 2), ip=f"{i % 3}", status="Failed") for i in range(300)]
    rows += rows[:20]
    rng.shuffle(rows)
    folder, root = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    before = auth_df(spark, []).select("login_id", "ip_address", "user_id", "timestamp")
    for part in range(4):
        auth_df(spark, rows[part * 80:(part + 1) * 80]).coalesce(1).write.parquet(f"{folder}/part={part}")
        alerts = streams.rolling_brute_force_alerts(spark, folder, root)
        seen = auth.rolling_brute_force(auth_df(spark, rows[:(part + 1) * 80])).drop("failures_5m")
        assert _same(alerts, seen) and before.exceptAll(alerts).count() == 0
        before = spark.createDataFrame(alerts.collect(), alerts.schema)
    assert before.count() > 20


def test_only_employees_with_new_transfers_get_new_baselines(spark):
    from builders import access, access_df, employee, roster_df
    from vigil.plans import insider

    # Made-up downloads; the second file holds transfers of one employee and a mere look by another.
    sizes = [150, 160, 170, 155, 900]
    rows = [access(i, at(minutes=i), employee=f"EMP-{i % 3}", nbytes=sizes[i % 5] * 1_000_000) for i in range(30)]
    later = [access(100 + i, at(days=1), employee="EMP-1", nbytes=900_000_000) for i in range(12)] + [
        access(200, at(days=1), employee="EMP-2", action="View", nbytes=1)]
    folder, root = tempfile.mkdtemp(prefix="access-", dir="/tmp"), tempfile.mkdtemp(prefix="insider-", dir="/tmp")
    roster = roster_df(spark, [employee(f"EMP-{i}", 0, 24) for i in range(3)])
    for part, (new, seen) in enumerate([(rows, rows), (later, rows + later)]):
        access_df(spark, new).coalesce(1).write.parquet(f"{folder}/part={part}")
        flags = streams.maintained_insider_flags(spark, folder, lambda: roster, root, buckets=1)
        assert _same(flags, insider.insider_threat_flags(access_df(spark, seen), roster))
    assert [r["employee_id"] for r in spark.read.parquet(f"{root}/baselines/batch=1").collect()] == ["EMP-1"]


def test_a_batch_writes_one_file_per_folder_however_many_tasks_read_it(spark):
    import glob

    from vigil.streaming.login_state import IncrementalLoginFlags

    rows = [login(i, at(minutes=i), user=f"U{i % 7}", ip=f"{i % 5}", status=["Failed", "Success"][i % 2]) for i in range(200)]
    state = IncrementalLoginFlags(tempfile.mkdtemp(prefix="logins-", dir="/tmp"), buckets=2)
    state.process(auth_df(spark, rows).repartition(6), 0)
    for table in (f"{state.landing}/batch=0", state.output):
        assert len(glob.glob(f"{table}/*/*/*.parquet")) == len(glob.glob(f"{table}/*/*/"))
    assert _same(state.read_output(spark), auth.auth_threat_flags(auth_df(spark, rows)))


def test_a_batch_leaves_the_labels_of_earlier_small_lines_in_place(spark):
    import glob

    from builders import access, access_df, employee, roster_df
    from vigil.plans import insider

    # Made-up downloads, small and large ones.
    rows = [access(i, at(minutes=i), employee="EMP-1", nbytes=(150 + i) * 1_000_000 if i % 2 else i) for i in range(40)]
    folder, root = tempfile.mkdtemp(prefix="access-", dir="/tmp"), tempfile.mkdtemp(prefix="insider-", dir="/tmp")
    roster = roster_df(spark, [employee("EMP-1", 0, 24)])
    written = []
    for part in range(2):
        access_df(spark, rows[part * 20:part * 20 + 20]).coalesce(1).write.parquet(f"{folder}/part={part}")
        flags = streams.maintained_insider_flags(spark, folder, lambda: roster, root, buckets=1)
        assert _same(flags, insider.insider_threat_flags(access_df(spark, rows[:part * 20 + 20]), roster))
        written.append(set(glob.glob(f"{root}/flags/**/*.parquet", recursive=True)))
    assert len(written[0] & written[1]) == 1


def test_last_success_before_a_batch_is_found_without_sorting_history(spark, capsys):
    from vigil.streaming.login_state import CARRY, IncrementalLoginFlags

    # Made-up last successes of two users; the latest one of U1 has no position.
    rows = [("U1", 0, "d20240930", (at(days=1), 3.1, 101.6, 3.1, 101.6)), ("U1", 0, "d20241007", (at(days=8), None, None, None, None)),
            ("U1", 0, "d20241014", (at(days=15), 52.3, 4.9, 52.3, 4.9)), ("U2", 1, "d20241007", (at(days=9), 52.3, 4.9, 52.3, 4.9)),
            ("U2", 1, "dnone", (None, 3.1, 101.6, 3.1, 101.6))]
    last = ", ".join(f"{c}: {'timestamp_ntz' if c == 'timestamp' else 'double'}" for c in CARRY)
    summary = spark.createDataFrame(rows, f"user_id string, bucket int, day string, _last struct<{last}>")
    found = IncrementalLoginFlags._last_before(summary, {0: "d20241014", 1: "dnone"})
    assert {(r["user_id"], tuple(r["_last"])) for r in found.collect()} == {("U1", rows[1][3]), ("U2", rows[3][3])}
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan
