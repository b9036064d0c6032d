"""Streaming and incremental variants of the analyses.

Streams read Parquet files of arriving log lines (``readStream`` with a declared
schema); progress and operator state live in the Structured Streaming checkpoint
under the job's folder, so a stopped job resumes from its last completed batch.
Each function runs its stream until the available input is consumed
(``availableNow``) and returns the final result table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans import auth, customers, insider
from vigil.operators.quantiles import exact_group_median_mad
from vigil.sources.files import read_text, write_table, write_text_atomically
from vigil.sources.schemas import ACCESS_LOGS, AUTH_LOGS, LEDGER_ENTRIES
from vigil.streaming.login_state import IncrementalLoginFlags
from vigil.streaming.rolling_alerts import ALERTS, RollingAlerts
from vigil.streaming.state import BUCKET, BucketedRecompute, DateBatches, hash_bucket


def arrival_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files under ``folder`` (any depth), a few files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _versioned_sink(path: str):
    """foreachBatch sink: each batch's rows land in ``path/batch=<id>`` (overwrite keeps retries exactly-once)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of each key in a versioned sink (highest batch id wins)."""
    versions = spark.read.option("basePath", path).parquet(path)
    cols = [c for c in versions.columns if c not in keys and c != "batch"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


# --- login stream ------------------------------------------------------------------

def brute_force_window_alerts(spark: SparkSession, folder: str, root: str, threshold: int = 15,
                              window: str = "5 minutes", files_per_trigger: int = 1) -> DataFrame:
    """Addresses with more than ``threshold`` failures in clock-aligned windows, from the login stream.

    Every batch stores its own counts per address and window, then brings the alerts of the
    days it touches up to date from the counts of all batches.  No state has to be given up,
    so a line counts however late it arrives, and an alert is there as soon as its batch is.
    """
    kept, alerts = f"{root}/counts", f"{root}/alerts"
    columns = "ip_address string, window_start timestamp_ntz, window_end timestamp_ntz, failures bigint, day date"
    failed = arrival_stream(spark, folder, AUTH_LOGS, files_per_trigger).where(
        (F.col("login_status") == auth.FAILED) & F.col("ip_address").isNotNull() & F.col("timestamp").isNotNull()
    ).select("ip_address", "timestamp")

    def count_batch(lines: DataFrame, batch_id: int) -> None:
        counts = lines.groupBy("ip_address", F.window("timestamp", window).alias("w")).agg(F.count(F.lit(1)).alias("failures"))
        counts.select("ip_address", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures",
                      F.to_date("w.start").alias("day")).write.mode("overwrite").partitionBy("day").parquet(f"{kept}/batch={batch_id}")
        known = spark.read.schema(f"{columns}, batch bigint").option("basePath", kept).parquet(f"{kept}/batch=*")
        days = [r["day"] for r in known.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        totals = known.where(F.col("day").isin(days)).groupBy("ip_address", "window_start", "window_end", "day").agg(
            F.sum("failures").alias("failures"))
        totals.where(F.col("failures") > threshold).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(alerts)

    _run(failed.writeStream.foreachBatch(count_batch), f"{root}/checkpoint")
    return _read_or_empty(spark, alerts, lambda: spark.read.schema(columns).parquet(alerts), columns).drop("day")


def rolling_brute_force_alerts(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Failed logins with more than 15 failures of their address in the five minutes up to them; alerts are only added."""
    alerts = RollingAlerts(f"{root}/state")
    _run(arrival_stream(spark, folder, AUTH_LOGS, files_per_trigger).writeStream.foreachBatch(alerts), f"{root}/checkpoint")
    return _read_or_empty(spark, alerts.root, lambda: alerts.read_alerts(spark), ALERTS)


def incremental_auth_flags(spark: SparkSession, folder: str, root: str, buckets: int = 8,
                           files_per_trigger: int = 1) -> IncrementalLoginFlags:
    """Keep the flagged login table equal to the full analysis over all lines received so far.

    Per-batch work is bounded by how late lines arrive, not by history (see
    ``IncrementalLoginFlags``); progress is the stream's checkpoint.
    """
    state = IncrementalLoginFlags(f"{root}/state", buckets)
    stream = arrival_stream(spark, folder, AUTH_LOGS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(state), f"{root}/checkpoint")
    return state


def maintained_auth_flags(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    return incremental_auth_flags(spark, folder, root, files_per_trigger=files_per_trigger).read_output(spark)


def daily_threat_counts(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Flagged logins per event date and label; days touched by late lines are recounted each batch."""
    return incremental_auth_flags(spark, folder, root, files_per_trigger=files_per_trigger).read_daily(spark)


def impossible_travel_alerts(spark: SparkSession, folder: str, root: str, buckets: int = 8,
                             files_per_trigger: int = 1) -> DataFrame:
    """Impossible-travel alerts from the login stream; late lines revise or withdraw earlier alerts.

    Each user's successes are kept per (bucket, period); a batch recomputes only the
    periods from its earliest new line onwards, seeded with each user's last earlier
    success, so a late line takes its place in time order and the alerts it
    invalidates disappear.
    """
    state = IncrementalLoginFlags(f"{root}/state", buckets)
    stream = arrival_stream(spark, folder, AUTH_LOGS, files_per_trigger).where(
        (F.col("login_status") == auth.SUCCESS) & F.col("user_id").isNotNull()
    )
    _run(stream.writeStream.foreachBatch(state), f"{root}/checkpoint")
    return state.read_travel_alerts(spark)


# --- access stream -----------------------------------------------------------------

def off_hours_exfiltration_alerts(spark: SparkSession, folder: str, roster: DataFrame, root: str,
                                  min_bytes: float = 1e9, files_per_trigger: int = 1) -> DataFrame:
    """Off-shift bulk transfers as access lines stream in, joined to the static roster (one alert per row)."""
    stream = arrival_stream(spark, folder, ACCESS_LOGS, files_per_trigger)
    ctx = roster.select("employee_id", "department", "shift_start_hour", "shift_end_hour").where(
        F.col("employee_id").isNotNull()
    )
    alerts = (
        stream.where(insider.is_transfer() & (F.col("bytes_transferred") > min_bytes))
        .join(ctx, "employee_id")
        .withColumn("hour_of_day", F.hour("timestamp").cast("int"))
        .where((F.col("hour_of_day") < F.col("shift_start_hour")) | (F.col("hour_of_day") >= F.col("shift_end_hour")))
        .select("access_id", "timestamp", "employee_id", "system_accessed", "action", "bytes_transferred",
                "department", "shift_start_hour", "shift_end_hour", "hour_of_day")
    )
    sink = f"{root}/alerts"
    _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{root}/checkpoint")
    return spark.read.parquet(sink)


def frozen_baselines(access: DataFrame, cutoff: str, mad_fallback: float = 1e9) -> DataFrame:
    """Per employee: exact median and MAD of transfer bytes before ``cutoff`` (MAD 0 becomes the fallback)."""
    before = access.where(
        insider.is_transfer() & F.col("employee_id").isNotNull() & F.col("bytes_transferred").isNotNull()
        & (F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    )
    stats = exact_group_median_mad(before, ["employee_id"], "bytes_transferred")
    return stats.select(
        "employee_id", F.col("median").alias("median_bytes"),
        F.when(F.col("mad") == 0, F.lit(mad_fallback)).otherwise(F.col("mad")).alias("mad_bytes"),
    )


def slow_leak_alerts(spark: SparkSession, folder: str, access_history: DataFrame, root: str,
                     cutoff: str = "2024-07-01 00:00:00", z_threshold: float = 3.5,
                     min_bytes: float = 1e8, files_per_trigger: int = 1) -> DataFrame:
    """Score streamed transfers (at or after ``cutoff``) against baselines frozen before the stream starts."""
    baseline_path = f"{root}/baselines"
    # Frozen once: a restarted stream keeps scoring against the baselines it started with.
    baselines = _read_or_empty(spark, baseline_path, lambda: spark.read.parquet(baseline_path), "employee_id string")
    if "median_bytes" not in baselines.columns:
        write_table(frozen_baselines(access_history, cutoff), baseline_path)
        baselines = spark.read.parquet(baseline_path)
    stream = arrival_stream(spark, folder, ACCESS_LOGS, files_per_trigger)
    alerts = (
        stream.where(insider.is_transfer() & F.col("employee_id").isNotNull()
                     & (F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz")))
        .join(baselines, "employee_id")
        .withColumn("robust_z_score", (F.lit(0.6745) * (F.col("bytes_transferred") - F.col("median_bytes")))
                    / F.col("mad_bytes"))
        .where((F.col("robust_z_score") > z_threshold) & (F.col("bytes_transferred") > min_bytes))
        .select("access_id", "employee_id", "timestamp", "bytes_transferred", "median_bytes", "mad_bytes",
                "robust_z_score")
    )
    sink = f"{root}/alerts"
    _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{root}/checkpoint")
    return spark.read.parquet(sink)


BASELINE_VERSIONS = "employee_id string, median_bytes double, mad_bytes double, batch bigint"


def _insider_bucket_key(df: DataFrame) -> Column:
    return F.coalesce(F.concat(F.lit("e:"), F.col("employee_id")),
                      F.concat(F.lit("a:"), F.col("access_id").cast("string")))


def maintained_insider_flags(spark: SparkSession, folder: str, roster_reader, root: str,
                             buckets: int = 32, files_per_trigger: int = 1) -> DataFrame:
    """Keep the flagged access table equal to the full analysis over lines received so far and the current roster.

    A batch gives new baselines to the employees whose transfers it holds, and to no others;
    the latest one of each employee counts.  Only large transfers depend on baselines, so the
    output keeps them apart: a batch labels its own lines and, in the buckets that it touches,
    the earlier large transfers.  All lines are labelled anew only in the buckets of employees
    whose roster rows changed, also when no new line arrives.  The
    roster that the labels rest on is kept as a copy, which a pointer file names only after
    the labels are written, so a run that is stopped in between finds the change again.
    """
    pointer = f"{root}/roster"
    columns = ["employee_id", *insider.ROSTER_CONTEXT]

    landing, output = f"{root}/lines", f"{root}/flags"

    def dealt(rows: DataFrame, folder: str) -> DataFrame:
        """Rows dealt out by bucket and folder; one service account can fill a folder, so several tasks share each."""
        shared = rows.withColumn("_share", hash_bucket(F.col("access_id"), 8))
        return shared.hint("rebalance", BUCKET, folder, "_share").drop("_share")

    def land(lines: DataFrame, batch_id: int) -> list[int]:
        """Keep one batch's lines and return the buckets that they fall into."""
        keyed = lines.withColumn(BUCKET, hash_bucket(_insider_bucket_key(lines), buckets)).withColumn(
            "scored", insider.is_scored().cast("int"))
        dealt(keyed, "scored").write.mode("overwrite").partitionBy(BUCKET, "scored").parquet(
            f"{landing}/batch={batch_id}")
        own = landed(lines.sparkSession).where(F.col("batch") == batch_id)
        return [row[BUCKET] for row in own.select(BUCKET).distinct().collect()]

    def landed(spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", landing).parquet(landing)

    def renew_labels(spark: SparkSession, which: Column, roster_copy: str) -> None:
        """Label the lines for which ``which`` holds; they replace the output folders that they fall into."""
        versions = spark.read.schema(BASELINE_VERSIONS).parquet(f"{root}/baselines")
        latest = versions.groupBy("employee_id").agg(F.max_by(F.struct("median_bytes", "mad_bytes"), "batch").alias("b"))
        part = F.when(F.col("scored") == 1, "scored").otherwise(F.concat(F.lit("batch"), F.col("batch")))
        flags = insider.insider_threat_flags(landed(spark).where(which).withColumn("part", part), spark.read.parquet(roster_copy),
                                             baselines=latest.select("employee_id", "b.*"), keep=[BUCKET, "part"])
        dealt(flags, "part").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(BUCKET, "part").parquet(output)

    def renew_baselines(history: DataFrame, lines: DataFrame, batch_id: int) -> None:
        moved = lines.where(insider.transfer_filter() & F.col("employee_id").isNotNull()).select("employee_id").distinct()
        renewed = insider.transfer_baselines(history.join(moved, "employee_id", "left_semi"))
        write_table(renewed.drop("transfers"), f"{root}/baselines/batch={batch_id}")

    def copy_roster() -> tuple[str, list[int]]:
        """Folder of a copy of the roster as it stands, and the buckets whose employees changed."""
        copy = f"{root}/rosters/{uuid.uuid4().hex}"
        write_table(roster_reader().select(*columns), copy)
        last = read_text(spark, pointer)
        if last is None:
            return copy, []
        now, before = spark.read.parquet(copy), spark.read.parquet(last)
        changed = now.exceptAll(before).unionByName(before.exceptAll(now)).where(F.col("employee_id").isNotNull())
        keys = changed.withColumn("access_id", F.lit(None).cast("bigint"))
        touched = keys.select(hash_bucket(_insider_bucket_key(keys), buckets).alias("bucket")).distinct()
        return copy, [row["bucket"] for row in touched.collect()]

    def take_lines(lines: DataFrame, batch_id: int) -> None:
        if not lines.isEmpty():
            copy, changed = copy_roster()
            touched = land(lines, batch_id)
            renew_baselines(landed(spark).where(F.col(BUCKET).isin(touched)), lines, batch_id)
            own, scored = F.col("batch") == batch_id, F.col("scored") == 1
            renew_labels(spark, (own & ~scored) | (scored & F.col(BUCKET).isin(touched)) | F.col(BUCKET).isin(changed), copy)
            write_text_atomically(spark, pointer, copy)

    _run(arrival_stream(spark, folder, ACCESS_LOGS, files_per_trigger).writeStream.foreachBatch(take_lines), f"{root}/checkpoint")
    copy, changed = copy_roster()
    if changed:
        renew_labels(spark, F.col(BUCKET).isin(changed), copy)
        write_text_atomically(spark, pointer, copy)
    return spark.read.parquet(output).select(*insider.ENRICHED_COLUMNS, "flagged_threat")


def upsert_employee_baselines(spark: SparkSession, access: DataFrame, root: str, dates_per_batch: int = 1,
                              buckets: int = 32, through: str | None = None) -> DataFrame:
    """Maintain per-employee transfer baselines by merging access lines in batches of received dates."""
    state = BucketedRecompute(f"{root}/state", lambda df: F.col("employee_id"), insider.transfer_baselines, buckets)
    transfers = access.where(insider.is_transfer() & F.col("employee_id").isNotNull())

    def step(rows: DataFrame, last_date: str, progress: dict) -> dict:
        state.process(rows, last_date)
        return progress

    DateBatches(spark, root).run(transfers, F.to_date("received_at"), step, dates_per_batch, through)
    return state.read_output(spark)


# --- ledger stream -----------------------------------------------------------------

def running_account_totals(spark: SparkSession, folder: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Running last activity, count and exact total per account from the ledger stream."""
    totals = (
        arrival_stream(spark, folder, LEDGER_ENTRIES, files_per_trigger)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max("timestamp").alias("last_timestamp"),
            F.count("transaction_id").alias("frequency_count"),
            F.sum("amount_myr").alias("_value"),
        )
        .select("account_id", "last_timestamp", "frequency_count",
                F.coalesce(F.col("_value"), F.lit(0)).cast("double").alias("lifetime_value_myr"))
    )
    sink = f"{root}/totals"
    _run(totals.writeStream.outputMode("update").foreachBatch(_versioned_sink(sink)), f"{root}/checkpoint")
    return latest_per_key(spark, sink, ["account_id"])


def upsert_rfm_master(spark: SparkSession, ledger: DataFrame, profiles_reader, root: str,
                      dates_per_batch: int = 1, through: str | None = None) -> DataFrame:
    """Maintain the account master by merging ledger entries in batches of calendar dates.

    Per-account totals (latest time, count with an id, exact decimal sum) are
    mergeable, so each batch folds its own aggregate into the previous totals; the
    analysis date, p75 and every segment are then recomputed from the totals with
    the current profiles.  Totals and master are written as a new version and the
    progress file, which names that version, is switched by rename, so a restart
    never counts an entry twice.
    """
    def step(rows: DataFrame, last_date: str, progress: dict) -> dict:
        version = f"{root}/versions/{last_date}"
        batch_totals = customers.account_totals(rows)
        if progress.get("totals"):
            previous = spark.read.parquet(progress["totals"])
            merged = customers.merge_account_totals(previous, batch_totals)
        else:
            merged = batch_totals
        write_table(merged, f"{version}/totals")
        latest = rows.agg(F.max("timestamp")).first()[0]
        if progress.get("latest_timestamp"):
            latest = max(latest, _parse_ts(progress["latest_timestamp"])) if latest else _parse_ts(
                progress["latest_timestamp"])
        totals = spark.read.parquet(f"{version}/totals")
        master = customers.segments_from_totals(totals, latest, profiles_reader())
        write_table(master, f"{version}/master")
        return {"totals": f"{version}/totals", "master": f"{version}/master", "latest_timestamp": str(latest)}

    progress = DateBatches(spark, root).run(ledger, F.to_date("timestamp"), step, dates_per_batch, through)
    return spark.read.parquet(progress["master"])


def _parse_ts(text: str):
    import datetime as dt
    return dt.datetime.fromisoformat(text)


def _read_or_empty(spark: SparkSession, path: str, reader, schema: str) -> DataFrame:
    try:
        return reader()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_upsert_employee_baselines(spark: SparkSession, root: str, dates_per_batch: int = 30) -> DataFrame:
    """Baselines maintained over the access log of ``root`` in batches of received dates."""
    from vigil.session import job_folder
    from vigil.sources import read_table

    return upsert_employee_baselines(spark, read_table(spark, root, "access_logs"),
                                     job_folder(spark, "employee_baselines"), dates_per_batch)


def run_upsert_rfm_master(spark: SparkSession, root: str, dates_per_batch: int = 30) -> DataFrame:
    """Account master maintained over the ledger of ``root`` in batches of calendar dates."""
    from vigil.session import job_folder
    from vigil.sources import read_table

    return upsert_rfm_master(spark, read_table(spark, root, "ledger_entries"),
                             lambda: read_table(spark, root, "customer_profiles"),
                             job_folder(spark, "rfm_master_upserts"), dates_per_batch)
