import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.sources.files import ingest_csv, ingest_csv_layouts, read_csv_typed, read_text, write_csv, write_text_atomically
from vigil.sources.schemas import AUTH_LOGS, LEDGER_ENTRIES


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with separators, quotes, line breaks, accents and null-like text.
    ts = dt.datetime(2024, 10, 1, 1, 2, 3, 456789)
    rows = [
        (1, ts, ts, "USR-1", "10.0.0.1", 1.5, float("nan"), "Curaçao", "São Paulo", 'a,b "quoted"\nnext line', "None"),
        (2, ts, None, "NA", None, None, None, "", "null", "  spaced  ", "Failed"),
    ]
    df = spark.createDataFrame(rows, AUTH_LOGS)
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    write_csv(df, out)
    back = read_csv_typed(spark, out, AUTH_LOGS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_ingest_quarantines_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    # Made-up ledger lines: two good, then a bad amount, too many places, a bad time and a short line.
    text = "\n".join([
        "transaction_id,account_id,timestamp,transaction_type,amount_myr",
        "t1,A,2025-01-01 08:00:00,Top-Up,10.50",
        't2,"A, B",2025-01-01 09:00:00,,7',
        "t3,A,2025-01-01 09:00:00,Top-Up,ten",
        "t4,A,2025-01-01 09:00:00,Top-Up,1.234",
        "t5,A,2025-13-01 09:00:00,Top-Up,1.00",
        "t6,A",
    ])
    with open(f"{folder}/part.csv", "w") as f:
        f.write(text + "\n")
    good, bad = ingest_csv(spark, folder, LEDGER_ENTRIES)
    assert sorted(r["transaction_id"] for r in good.collect()) == ["t1", "t2"]
    assert good.where(F.col("transaction_id") == "t2").first()["transaction_type"] is None
    assert sorted(r["raw_line"] for r in bad.collect()) == sorted(text.split("\n")[3:])


def test_layouts_may_differ_and_quarantine_keeps_the_original_text(spark):
    # Made-up exports: another order, no type, a column more with bad lines, and one without amounts.
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    bad_lines = ['"t4","A ""x""\nsecond, line",b,2025-01-01 08:00:00,"Top-Up",ten', "t5,A,b,2025-01-01 08:00:00,,1.00,more", "t6,A,b,,,1.00,more,", '"t7",A']
    files = {
        "a": "amount_myr,transaction_type,timestamp,account_id,transaction_id\n1.00,Top-Up,2025-01-01 08:00:00,A,t1\n",
        "b": "transaction_id,account_id,timestamp,amount_myr\nt2,A,2025-01-01 08:00:00,2.00\n",
        "c": "\n".join(["transaction_id,account_id,branch,timestamp,transaction_type,amount_myr", 't3,"",x,2025-01-01 08:00:00,,', *bad_lines, ""]),
        "d": "transaction_id,account_id,timestamp\nt8,A,2025-01-01 08:00:00\n", "e": "",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    good, bad, rejected = ingest_csv_layouts(spark, folder, LEDGER_ENTRIES, optional=["transaction_type"])
    rows = {r["transaction_id"]: (r["account_id"], r["transaction_type"], r["amount_myr"] and float(r["amount_myr"])) for r in good.collect()}
    assert rows == {"t1": ("A", "Top-Up", 1.0), "t2": ("A", None, 2.0), "t3": ("", None, None)}
    assert sorted(r["raw_line"] for r in bad.collect()) == sorted(bad_lines)
    assert [(file.rsplit("/", 1)[1], names) for file, names in rejected.items()] == [("d.csv", ["amount_myr"])]


def _ingest_text(spark, text, schema):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    with open(f"{folder}/part.csv", "w") as f:
        f.write(text)
    return ingest_csv(spark, folder, schema)


def test_columns_are_found_by_header_name(spark):
    # A made-up export with another column order and one column more.
    good, bad = _ingest_text(spark, "account_id,transaction_id,note,amount_myr,timestamp,transaction_type\n"
                             "A,t1,x,2.50,2025-01-01 08:00:00,Top-Up\n", LEDGER_ENTRIES)
    row = good.first()
    assert (row["transaction_id"], row["account_id"], str(row["amount_myr"])) == ("t1", "A", "2.50")
    assert bad.isEmpty()


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="amount_myr"):
        _ingest_text(spark, "account_id,transaction_id,timestamp,transaction_type\n", LEDGER_ENTRIES)


def test_times_keep_their_wall_clock_and_numbers_are_strict(spark):
    header = ",".join(AUTH_LOGS.fieldNames())
    # Made-up logins: the first at an hour that New York skips in spring, the others with odd numbers.
    lines = [f"{i},2025-03-09 02:30:00,2025-03-09 02:30:00,U,10.0.0.1,{x},1.0,,,,Failed" for i, x in enumerate(["1.5", "1.5d", " 2.5 "])]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        good, bad = _ingest_text(spark, "\n".join([header, *lines]), AUTH_LOGS)
        assert [(r["login_id"], r["timestamp"]) for r in good.collect()] == [(0, dt.datetime(2025, 3, 9, 2, 30))]
        assert [r["reason"] for r in bad.collect()] == ["bad value: latitude"] * 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_small_files_are_replaced_in_place(spark):
    path = f"{tempfile.mkdtemp(prefix='text-', dir='/tmp')}/CURRENT"
    for text in ("one", "two"):
        write_text_atomically(spark, path, text)
        assert read_text(spark, path) == text


def test_a_large_csv_file_is_shared_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    schema = T.StructType.fromDDL("id bigint, note string")
    lines = [f'{i},"a, ""b"" {i}"' for i in range(20_000)]
    with open(f"{folder}/plain.csv", "w") as file:
        file.write("\n".join(["id,note", *lines]))
    with open(f"{folder}/breaks.csv", "w") as file:
        file.write('id,note\n-1,"two\nlines"\n')
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        good, bad = ingest_csv(spark, folder, schema)
        assert good.where("id >= 0").select(F.spark_partition_id()).distinct().count() > 3
        rows = {r["id"]: r["note"] for r in good.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert rows == {-1: "two\nlines"} | {i: f'a, "b" {i}' for i in range(20_000)}
    assert bad.count() == 0
