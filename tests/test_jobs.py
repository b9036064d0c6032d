"""Jobs that write files: what is in them, and in which order."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from builders import at, auth_df, employee, login, roster_df
from vigil.plans import auth, insider, jobs, reports


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="jobs-", dir="/tmp")


def test_sorted_files_form_one_sequence_in_name_order(spark, folder):
    # Made-up logins in reverse, with ties, repeated rows and missing times.
    rows = [login(i, None if i % 50 == 0 else at(minutes=i // 3)) for i in range(2000, 0, -1)] + [login(7, at(minutes=2))]
    auth_df(spark, rows).repartition(5).write.parquet(f"{folder}/auth_logs.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    returned = [(r["timestamp"], r["login_id"]) for r in jobs.run_order_auth_logs_by_time(spark, folder, f"{folder}/sorted").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(str(p) for p in Path(folder, "sorted").glob("*.parquet"))
    written = [(r["timestamp"], r["login_id"]) for f in files for r in spark.read.parquet(f).collect()]
    expected = sorted(((r[1], r[0]) for r in rows), key=lambda r: (r[0] is None, r[0] or dt.datetime.max, r[1]))
    assert len(files) > 1 and written == expected and returned == expected


def test_labelled_and_unlabelled_copies(spark, folder):
    auth_df(spark, [login(i, at(i)) for i in (1, 2, 2)]).write.parquet(f"{folder}/auth_logs.parquet")
    labels = StructType([StructField("login_id", LongType()), StructField("threat_type", StringType())])
    spark.createDataFrame([(1, "Brute Force"), (9, "None")], labels).write.parquet(f"{folder}/login_labels.parquet")
    labelled = jobs.run_split_login_labels(spark, folder, f"{folder}/split")
    assert sorted((r["login_id"], r["threat_type"] or "") for r in labelled.collect()) == [(1, "Brute Force"), (2, ""), (2, "")]
    plain = spark.read.parquet(f"{folder}/split/unlabelled")
    assert plain.columns == auth.AUTH_COLUMNS and sorted(r["login_id"] for r in plain.collect()) == [1, 2, 2]


def test_label_summary_lists_the_largest_label_first(spark):
    def flags(column, *values):
        return spark.createDataFrame([(v,) for v in values], f"{column} string")

    summary = reports.label_summary(flags("flagged_threat", "None", "B", "None", "A"), flags("flagged_threat", "None"),
                                    flags("customer_segment", "Standard", "Churned", "Churned"))
    assert [tuple(r) for r in summary.collect()] == [
        ("auth", "None", 2), ("auth", "A", 1), ("auth", "B", 1), ("customer", "Churned", 2), ("customer", "Standard", 1),
        ("insider", "None", 1),
    ]


def test_first_employee_of_each_role(spark):
    staff = [employee("EMP-3", role="Clerk"), employee("EMP-10", role="Clerk"), employee("EMP-10", role="Clerk"),
             employee(None, role="Guard"), employee("EMP-1", role=None), employee("EMP-2", role="clerk")]
    found = {tuple(r) for r in insider.first_employee_per_role(roster_df(spark, staff)).select("role", "employee_id", "holders").collect()}
    assert found == {("Clerk", "EMP-10", 2), ("clerk", "EMP-2", 1), ("Guard", None, 0)}
