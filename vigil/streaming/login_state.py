"""Bounded incremental maintenance of the flagged login table.

Recomputing every touched key's whole history each batch costs more and more as
history grows.  Here the work per batch is bounded by lateness, not history:

* **Brute force** depends only on each address's failure count, which only grows.
  Counts are merged per batch (a versioned table); an address's older failed rows
  change label only in the batch where its count first passes the threshold, so
  only those addresses' buckets are relabelled in full, once each.
* **Impossible travel** depends only on each success's predecessor.  Landed rows,
  the flagged output and a per-(user, period) "last success" summary are
  partitioned by (bucket, event period: a day, week or month).  A batch
  recomputes, per bucket, only the periods from its earliest new row onwards; each
  user's last success before those periods comes from the small summary, not from
  the raw history.  Shorter periods bound the work more tightly but make more
  partitions.

Every batch writes its landing folder with overwrite semantics and records its
merged counts under its batch id; the progress file names the counts a replayed
batch must start from, so a batch re-run after a failure changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import elapsed_hours, first_label, haversine_km, nan_to_null, travel_speed_kmh
from vigil.operators.sequence import last_in_bucket, previous_in_order
from vigil.plans import auth
from vigil.sources.files import read_text, write_text_atomically
from vigil.streaming.state import BUCKET, hash_bucket

DAY = "day"
# Day labels are text ("d20241001"), so folder names are not read back as dates; the
# label of rows without an event time ("dnone") sorts after every date.
NO_DAY = "none"
TIEBREAK = ["_lat", "_lon", "ip_address", "login_id"]
CARRY = ["timestamp", "latitude", "longitude", "_lat", "_lon"]


def event_day(ts: str = "timestamp", period: str = "week") -> Column:
    """Text label of the event-time period (``day``, ``week`` or ``month``) that starts at or before ``ts``."""
    start = F.date_trunc(period, F.col(ts))
    return F.concat(F.lit("d"), F.coalesce(F.date_format(start, "yyyyMMdd"), F.lit(NO_DAY)))


def login_bucket_key(df: DataFrame) -> Column:
    """Successes depend on their user's history, failures on their address's; others on nothing."""
    success = F.coalesce(F.col("login_status") == auth.SUCCESS, F.lit(False)) & F.col("user_id").isNotNull()
    failed = F.coalesce(F.col("login_status") == auth.FAILED, F.lit(False)) & F.col("ip_address").isNotNull()
    return (
        F.when(success, F.concat(F.lit("u:"), F.col("user_id")))
        .when(failed, F.concat(F.lit("a:"), F.col("ip_address")))
        .otherwise(F.concat(F.lit("l:"), F.col("login_id").cast("string")))
    )


def _dealt(df: DataFrame) -> DataFrame:
    """Rows dealt out by folder, large ones over several tasks, since a writing task sorts all its rows by folder."""
    return df.hint("rebalance", BUCKET, DAY)


class IncrementalLoginFlags:
    """Keeps ``auth_threat_flags`` over all lines received so far, batch by batch."""

    def __init__(self, root: str, buckets: int = 32, threshold: int = 15, max_kmh: float = 1000.0,
                 period: str = "week"):
        self.root = root.rstrip("/")
        self.period = period
        self.buckets = buckets
        self.threshold = threshold
        self.max_kmh = max_kmh
        self.landing = f"{self.root}/landing"
        self.output = f"{self.root}/output"
        self.summary = f"{self.root}/last_success"
        self.daily = f"{self.root}/daily"
        self.progress_path = f"{self.root}/progress.json"

    # -- helpers ---------------------------------------------------------------------

    def _read(self, spark: SparkSession, path: str) -> DataFrame | None:
        try:
            return spark.read.parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _progress(self, spark: SparkSession) -> dict:
        text = read_text(spark, self.progress_path)
        return json.loads(text) if text else {}

    def _overwrite(self, df: DataFrame, path: str) -> None:
        (
            _dealt(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, DAY).parquet(path)
        )

    # -- one batch -------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        landed = f"{self.landing}/batch={batch_id}"
        dated = batch.withColumn(BUCKET, hash_bucket(login_bucket_key(batch), self.buckets)).withColumn(
            DAY, event_day(period=self.period))
        (
            _dealt(dated).write.mode("overwrite").partitionBy(BUCKET, DAY).parquet(landed)
        )
        new = spark.read.parquet(landed)

        counts, crossed = self._merge_counts(spark, new, batch_id)

        # Earliest new day per bucket (at most ``buckets`` rows); buckets of addresses
        # that just passed the threshold are relabelled over all days.
        start = {r[BUCKET]: r["d"] for r in new.groupBy(BUCKET).agg(F.min(DAY).alias("d")).collect()}
        for b in crossed:
            start[b] = ""
        affected = None
        for b, d in start.items():
            cond = (F.col(BUCKET) == b) & (F.col(DAY) >= d)
            affected = cond if affected is None else affected | cond
        window = (
            spark.read.option("basePath", self.landing).parquet(self.landing).where(affected).drop("batch")
        )

        flagged = self._label(spark, window, counts, start)
        self._overwrite(flagged, self.output)
        written = spark.read.parquet(self.output).where(affected)
        self._overwrite(
            written.groupBy(BUCKET, DAY, F.to_date("timestamp").alias("event_date"), "flagged_threat")
            .agg(F.count(F.lit(1)).alias("logins")),
            self.daily,
        )
        successes = self._successes(window)
        self._overwrite(
            last_in_bucket(successes, ["user_id", BUCKET], DAY, "timestamp", TIEBREAK, CARRY), self.summary
        )
        progress = self._progress(spark)
        base = progress.get("prev_counts") if progress.get("batch") == batch_id else progress.get("counts")
        write_text_atomically(spark, self.progress_path, json.dumps(
            {"batch": batch_id, "counts": f"{self.root}/counts/batch={batch_id}", "prev_counts": base}
        ))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def _merge_counts(self, spark: SparkSession, new: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        progress = self._progress(spark)
        base_path = progress.get("prev_counts") if progress.get("batch") == batch_id else progress.get("counts")
        fresh = auth.failed_login_counts(new).withColumnRenamed("failure_count", "n")
        base = spark.read.parquet(base_path) if base_path else None
        merged = fresh if base is None else base.unionByName(fresh).groupBy("ip_address").agg(
            F.sum("n").alias("n"))
        path = f"{self.root}/counts/batch={batch_id}"
        merged.write.mode("overwrite").parquet(path)
        counts = spark.read.parquet(path)
        before = base if base is not None else counts.limit(0)
        crossed = (
            counts.join(before.withColumnRenamed("n", "_old"), "ip_address", "left")
            .where((F.col("n") > self.threshold) & (F.coalesce(F.col("_old"), F.lit(0)) <= self.threshold))
            .select(hash_bucket(F.concat(F.lit("a:"), F.col("ip_address")), self.buckets).alias(BUCKET))
            .distinct()
        )
        return counts, [r[BUCKET] for r in crossed.collect()]

    @staticmethod
    def _successes(rows: DataFrame) -> DataFrame:
        return (
            rows.where((F.col("login_status") == auth.SUCCESS) & F.col("user_id").isNotNull())
            .withColumn("_lat", nan_to_null("latitude"))
            .withColumn("_lon", nan_to_null("longitude"))
        )

    @staticmethod
    def _last_before(summary: DataFrame, start: dict) -> DataFrame:
        """Each user's last success before the periods in ``start``, from the last ones per period.

        Every value is picked by the period's number.  Numbers can be renewed in place while
        rows are aggregated, so a task holds one row per user; with a text or a struct Spark
        would sort the rows of all earlier periods instead.
        """
        before = None
        for b, d in start.items():
            cond = (F.col(BUCKET) == b) & (F.col(DAY) < d)
            before = cond if before is None else before | cond
        number = F.substring(DAY, 2, 8).try_cast("int")  # undated rows come last, so never before a period
        picked = [F.max_by(F.col(f"_last.{c}"), number).alias(c) for c in CARRY]
        return summary.where(before).groupBy("user_id").agg(*picked).select("user_id", F.struct(*CARRY).alias("_last"))

    def _label(self, spark: SparkSession, window: DataFrame, counts: DataFrame, start: dict) -> DataFrame:
        keep = [*auth.AUTH_COLUMNS, BUCKET, DAY]
        summary = self._read(spark, self.summary)
        prior = None if summary is None else self._last_before(summary, start)
        seq = previous_in_order(self._successes(window), ["user_id"], "timestamp", TIEBREAK, CARRY,
                                bucket_col=DAY, prior=prior)
        hours = elapsed_hours("prev_timestamp", "timestamp")
        km = haversine_km("prev__lat", "prev__lon", "_lat", "_lon")
        travel = seq.withColumn("distance_km", km).withColumn(
            "speed_kmh", travel_speed_kmh("distance_km", hours)
        ).select(
            *keep,
            first_label([(F.col("prev__lat").isNotNull() & (F.col("speed_kmh") > self.max_kmh),
                          auth.IMPOSSIBLE_TRAVEL)], auth.NO_THREAT).alias("flagged_threat"),
            F.col("prev_timestamp").alias("previous_timestamp"),
            "distance_km",
            "speed_kmh",
        )
        no_travel = [F.lit(None).cast("timestamp_ntz").alias("previous_timestamp"),
                     F.lit(None).cast("double").alias("distance_km"), F.lit(None).cast("double").alias("speed_kmh")]
        failed = (
            window.where((F.col("login_status") == auth.FAILED) & F.col("ip_address").isNotNull())
            .join(counts, "ip_address", "left")
            .select(*keep, first_label([(F.col("n") > self.threshold, auth.BRUTE_FORCE)], auth.NO_THREAT)
                    .alias("flagged_threat"), *no_travel)
        )
        success_rule = F.coalesce(F.col("login_status") == auth.SUCCESS, F.lit(False)) & F.col("user_id").isNotNull()
        failed_rule = F.coalesce(F.col("login_status") == auth.FAILED, F.lit(False)) & F.col("ip_address").isNotNull()
        rest = window.where(~success_rule & ~failed_rule).select(
            *keep, F.lit(auth.NO_THREAT).alias("flagged_threat"), *no_travel
        )
        return travel.unionByName(failed).unionByName(rest)

    # -- reading ---------------------------------------------------------------------

    def read_output(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output).select(*auth.AUTH_COLUMNS, "flagged_threat")

    def read_travel_alerts(self, spark: SparkSession) -> DataFrame:
        """Rows currently labelled Impossible Travel, with the previous success and the speed."""
        return spark.read.parquet(self.output).where(F.col("flagged_threat") == auth.IMPOSSIBLE_TRAVEL).select(
            "login_id", "user_id", "timestamp", "previous_timestamp", "distance_km", "speed_kmh"
        )

    def read_daily(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.daily).groupBy("event_date", "flagged_threat").agg(
            F.sum("logins").cast("bigint").alias("logins")
        )
