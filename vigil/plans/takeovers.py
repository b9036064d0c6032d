"""Attacks on login addresses, and the accounts that the attackers got into.

An attack is a run of one address's failed logins without a pause of more than five minutes,
however many hours or days it lasts.  Failures are first counted per address and clock-aligned
bucket as long as the pause: failures of one bucket always belong together, so only buckets,
of which an address has 288 a day at most, have to be put in order to find where runs begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import elapsed_hours
from vigil.operators.sequence import time_bucket
from vigil.plans.auth import FAILED, SUCCESS


def _attacked_buckets(failures: DataFrame, threshold: int, pause_seconds: int) -> DataFrame:
    """``ip_address, bucket, started_at, ended_at, attack_failures`` for every bucket of an attack."""
    buckets = failures.groupBy("ip_address", "bucket").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n")
    )
    in_order = Window.partitionBy("ip_address").orderBy("bucket")
    pause = elapsed_hours(F.lag("last").over(in_order), "first") * 3600
    begins = buckets.withColumn("begin", F.when(F.coalesce(pause > pause_seconds, F.lit(True)), F.col("first")))
    runs = begins.withColumn("started_at", F.max("begin").over(in_order))
    attacks = runs.groupBy("ip_address", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("attack_failures")
    ).where(F.col("attack_failures") > threshold)
    return runs.select("ip_address", "bucket", "started_at").join(attacks, ["ip_address", "started_at"])


def account_takeover_cases(logs: DataFrame, threshold: int = 15, pause_seconds: int = 300, entry_hours: int = 1) -> DataFrame:
    """One row per attack and targeted user, with the first login that then succeeded.

    An attack has more than ``threshold`` failures.  ``entered_at`` is the user's earliest
    success from the attacking address, from their first failure in the attack to
    ``entry_hours`` after its end; NULL if there is none.
    """
    known = logs.where(F.col("ip_address").isNotNull() & F.col("timestamp").isNotNull())
    failures = known.where(F.col("login_status") == FAILED).select(
        "ip_address", "user_id", "timestamp", time_bucket("timestamp", pause_seconds).alias("bucket")
    )
    users = failures.where(F.col("user_id").isNotNull()).groupBy("ip_address", "bucket", "user_id").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first")
    )
    attack = ["ip_address", "started_at", "ended_at", "attack_failures"]
    cases = users.join(_attacked_buckets(failures, threshold, pause_seconds), ["ip_address", "bucket"]).groupBy(
        *attack, "user_id"
    ).agg(F.sum("n").alias("user_failures"), F.min("first").alias("at"))

    entries = known.where((F.col("login_status") == SUCCESS) & F.col("user_id").isNotNull()).select("ip_address", "user_id", "timestamp")
    entries = entries.join(cases.select("ip_address", "user_id").distinct(), ["ip_address", "user_id"], "left_semi").distinct()
    # The next success from a case on is the least one among the later rows, so no pairs are formed.
    rows = cases.unionByName(entries.select("ip_address", "user_id", F.col("timestamp").alias("at"), F.col("timestamp").alias("entry")), True)
    later = Window.partitionBy("ip_address", "user_id").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("next_entry", F.min("entry").over(later)).where(F.col("entry").isNull())
    in_time = F.col("next_entry") <= F.timestamp_add("HOUR", F.lit(entry_hours), F.col("ended_at"))
    return rows.select(*attack, "user_id", "user_failures", F.when(in_time, F.col("next_entry")).alias("entered_at"))
