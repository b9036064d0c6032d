"""Keeping derived tables current as rows arrive.

``BucketedRecompute`` maintains an exact derived table (flags, baselines, travel
metrics) whose rows depend on all history of a key (a user, an address, an
employee).  Arriving rows are landed in a history table partitioned by a hash
bucket of that key; after each batch only the buckets the batch touched are
recomputed from their full history and their partitions of the output are
replaced (dynamic partition overwrite).  Because a bucket holds every row of its
keys, the recomputed rows are exactly what a full recomputation would give, and
labels of earlier rows are revised (or withdrawn) when later rows change them.

Each batch writes to folders named by its batch id with overwrite semantics, so a
batch re-run after a failure replaces its own output instead of adding to it.
The caller records progress (a Structured Streaming checkpoint, or the pointer
file of ``DateBatches``) only after the batch completes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.files import read_text, write_text_atomically

BUCKET = "bucket"
BATCH = "batch"


def hash_bucket(key: Column, buckets: int) -> Column:
    """A stable bucket in ``[0, buckets)`` for a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketedRecompute:
    """Exact incremental maintenance of ``recompute(history)`` by key buckets.

    ``bucket_key(df)`` returns the column whose full history determines a row's
    output (rows and their outputs must map to the same bucket); ``recompute`` maps
    the history of some buckets to their output rows.  ``summary`` optionally maps
    output rows to a small per-bucket summary kept beside the output.
    """

    def __init__(
        self,
        root: str,
        bucket_key: Callable[[DataFrame], Column],
        recompute: Callable[[DataFrame], DataFrame],
        buckets: int = 32,
        summary: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.output = f"{self.root}/output"
        self.summary_path = f"{self.root}/summary"
        self.bucket_key = bucket_key
        self.recompute = recompute
        self.buckets = buckets
        self.summary = summary

    def _bucket(self, df: DataFrame) -> Column:
        return hash_bucket(self.bucket_key(df), self.buckets)

    def land(self, batch: DataFrame, batch_id: int | str) -> set[int]:
        """Keep one batch's rows and return the buckets that they fall into."""
        folder = f"{self.landing}/{BATCH}={batch_id}"
        batch.withColumn(BUCKET, self._bucket(batch)).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
        # The touched buckets are at most ``buckets`` small integers.
        return {r[0] for r in batch.sparkSession.read.parquet(folder).select(BUCKET).distinct().collect()}

    def process(self, batch: DataFrame, batch_id: int | str) -> None:
        """Land one batch and refresh the buckets it touches."""
        if not batch.isEmpty():
            self.refresh(batch.sparkSession, self.land(batch, batch_id))

    def history(self, spark: SparkSession, buckets: Iterable[int]) -> DataFrame:
        """All rows landed so far in some buckets."""
        landed = spark.read.option("basePath", self.landing).parquet(self.landing)
        return landed.where(F.col(BUCKET).isin(sorted(buckets))).drop(BATCH, BUCKET)

    def refresh(self, spark: SparkSession, touched: Iterable[int]) -> None:
        """Replace the output partitions of some buckets by what their full history gives now."""
        touched = sorted(touched)
        result = self.recompute(self.history(spark, touched))
        result = result.withColumn(BUCKET, self._bucket(result))
        _overwrite_partitions(result, self.output)
        if self.summary is not None:
            refreshed = spark.read.parquet(self.output).where(F.col(BUCKET).isin(touched))
            _overwrite_partitions(self.summary(refreshed), self.summary_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def read_output(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.output).drop(BUCKET)

    def read_summary(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.summary_path)


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


class DateBatches:
    """Drive a per-batch function over calendar dates of a column, resumable.

    Progress (the last merged date and any caller state) is one small JSON file
    replaced by rename after each completed batch; a restart resumes after that
    date.  ``dates_per_batch`` groups consecutive dates present in the data into
    one batch (1 = daily batches).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.progress_path = f"{root.rstrip('/')}/progress.json"

    def progress(self) -> dict:
        text = read_text(self.spark, self.progress_path)
        return json.loads(text) if text else {}

    def save(self, state: dict) -> None:
        write_text_atomically(self.spark, self.progress_path, json.dumps(state))

    def run(
        self,
        source: DataFrame,
        date_col: Column,
        step: Callable[[DataFrame, str, dict], dict],
        dates_per_batch: int = 1,
        through: str | None = None,
    ) -> dict:
        """Call ``step(rows, last_date, state) -> state`` for each pending batch of dates.

        The distinct dates (one small row per calendar day) are the only values
        brought to the Spark driver.
        """
        state = self.progress()
        last = state.get("last_date")
        dated = source.withColumn("_date", date_col)
        pending = dated.select("_date").where(F.col("_date").isNotNull()).distinct()
        if last:
            pending = pending.where(F.col("_date") > F.lit(last).cast("date"))
        if through:
            pending = pending.where(F.col("_date") <= F.lit(through).cast("date"))
        dates = sorted(str(r[0]) for r in pending.collect())
        for i in range(0, len(dates), dates_per_batch):
            chunk = dates[i:i + dates_per_batch]
            rows = dated.where(F.col("_date").isin(chunk)).drop("_date")
            state = step(rows, chunk[-1], state)
            state["last_date"] = chunk[-1]
            self.save(state)
        return state
