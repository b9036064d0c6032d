"""Alerts on failed logins whose address failed too often in the minutes before, from a stream.

The alert log is only ever added to.  A batch keeps its failures by event day and then counts
again around them, once with and once without its own lines.  A login is alerted in the batch
that lifts it above the threshold, so a late line also brings up logins received earlier, and
no login comes twice.  Batches write under their own number with overwrite semantics and read
only what came before them, so one that is repeated after a stop writes the same rows again.

All failures are kept, since a line counts however late it comes; a batch reads only the days
that its own lines reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.sequence import time_bucket
from vigil.plans.auth import considered_failures, failures_up_to

FAILURES = "login_id bigint, ip_address string, user_id string, timestamp timestamp_ntz, day date, batch bigint"
ALERTS = "login_id bigint, ip_address string, user_id string, timestamp timestamp_ntz"


@dataclass(frozen=True)
class RollingAlerts:
    """A ``foreachBatch`` function with its kept failures and alerts under ``root``."""

    root: str
    threshold: int = 15
    window_seconds: int = 300

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        kept = f"{self.root}/failures"
        new = considered_failures(lines).withColumn("day", F.col("timestamp").cast("date"))
        new.write.mode("overwrite").partitionBy("day").parquet(f"{kept}/batch={batch_id}")
        known = spark.read.schema(FAILURES).option("basePath", kept).parquet(f"{kept}/batch=*").where(F.col("batch") <= batch_id)
        known = known.withColumn("bucket", time_bucket("timestamp", self.window_seconds))
        own = known.where(F.col("batch") == batch_id)
        days = [r["day"] for r in own.select(F.explode(F.array(*(F.date_add("day", k) for k in (-1, 0, 1)))).alias("day")).distinct().collect()]
        around = own.select("ip_address", F.explode(F.array(*(F.col("bucket") + k for k in (-1, 0, 1)))).alias("bucket")).distinct()
        near = known.where(F.col("day").isin(days)).join(around, ["ip_address", "bucket"], "left_semi")
        counts = failures_up_to(near, self.window_seconds, now=F.lit(True), before=F.col("batch") < batch_id)
        above = counts.where((F.col("now") > self.threshold))
        risen = near.join(above, ["ip_address", "timestamp"]).where((F.col("batch") == batch_id) | (F.col("before") <= self.threshold))
        risen.select("login_id", "ip_address", "user_id", "timestamp").write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ALERTS).parquet(f"{self.root}/alerts/batch=*")
