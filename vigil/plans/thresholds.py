"""What each limit of the login rules would catch, and how many false alarms it would cost.

Logins are first counted by the value that a rule compares with its limit.  What lies above a
limit follows from running sums over these counts: over blocks of neighbouring values first,
then inside each block, so no measure has to be put in order by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.plans.auth import (
    BRUTE_FORCE, FAILED, IMPOSSIBLE_TRAVEL, considered_failures, failures_up_to, logins_with_previous,
)

BLOCK_BITS = 12


def _above(counts: DataFrame) -> DataFrame:
    """``measure, value, label`` with the ``flagged`` and ``caught`` logins of all higher values."""
    higher = Window.unboundedPreceding, -1
    blocks = counts.withColumn("block", F.shiftright("value", BLOCK_BITS))
    over_blocks = Window.partitionBy("measure").orderBy(F.desc("block")).rowsBetween(*higher)
    sums = blocks.groupBy("measure", "block").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
        "measure", "block", F.sum("n").over(over_blocks).alias("n_above"), F.sum("hits").over(over_blocks).alias("hits_above")
    )
    inside = Window.partitionBy("measure", "block").orderBy(F.desc("value")).rowsBetween(*higher)

    def total(name: str) -> F.Column:
        return F.coalesce(F.sum(name).over(inside), F.lit(0)) + F.coalesce(f"{name}_above", F.lit(0))

    return blocks.join(sums, ["measure", "block"]).select(
        "measure", "value", "label", total("n").alias("flagged"), total("hits").alias("caught")
    )


def login_threshold_tradeoffs(logins: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Precision and recall of every possible limit, from logins with their investigated ``threat_type``.

    ``failures_total`` (failures of an address) and ``failures_5m`` (those in the minutes up to
    the login) look for brute force, ``speed_kmh`` (whole km/h since the previous success) for
    impossible travel.  One row per measure and value that occurs; a login is flagged when its
    value is greater.
    """
    def counted(rows: DataFrame, measure: str, value: F.Column, label: str) -> DataFrame:
        return rows.groupBy(value.cast("long").alias("value")).agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).select(
            F.lit(measure).alias("measure"), "value", F.lit(label).alias("label"), "n", "hits"
        )

    def tally(label: str) -> list[F.Column]:
        return [F.count(F.lit(1)).alias("n"), F.count_if(F.col("threat_type") == label).alias("hits")]

    failures = logins.where((F.col("login_status") == FAILED) & F.col("ip_address").isNotNull())
    addresses = failures.groupBy("ip_address").agg(*tally(BRUTE_FORCE))
    instants = failures.where(F.col("timestamp").isNotNull()).groupBy("ip_address", "timestamp").agg(*tally(BRUTE_FORCE))
    recent = failures_up_to(considered_failures(logins), window_seconds, recent=F.lit(True))
    speeds = logins_with_previous(logins).where(F.col("speed_kmh").isNotNull()).groupBy(
        F.floor("speed_kmh").alias("speed")).agg(*tally(IMPOSSIBLE_TRAVEL))
    counts = (
        counted(addresses, "failures_total", F.col("n"), BRUTE_FORCE)
        .unionByName(counted(instants.join(recent, ["ip_address", "timestamp"]), "failures_5m", F.col("recent"), BRUTE_FORCE))
        .unionByName(counted(speeds, "speed_kmh", F.col("speed"), IMPOSSIBLE_TRAVEL))
    )
    attacks = logins.agg(*(F.count_if(F.col("threat_type") == label).alias(label) for label in (BRUTE_FORCE, IMPOSSIBLE_TRAVEL)))
    looked_for = F.when(F.col("label") == BRUTE_FORCE, F.col(BRUTE_FORCE)).otherwise(F.col(IMPOSSIBLE_TRAVEL))
    return _above(counts).crossJoin(F.broadcast(attacks)).select(
        "measure", F.col("value").alias("threshold"), "flagged", "caught", looked_for.alias("attacks"),
        F.try_divide("caught", "flagged").alias("precision"), F.try_divide("caught", looked_for).alias("recall"),
    )
