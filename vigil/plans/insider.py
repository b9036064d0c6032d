"""Insider threats: off-shift bulk transfers and per-employee volume outliers.

Access lines are left-joined to the HR roster on ``employee_id`` (exact text; a key on
``k`` roster rows repeats the line ``k`` times; NULL and unknown identities keep NULL
roster columns).  A *transfer* is an action of exactly ``Download`` or ``Export``.

* **Midnight Exfiltration** - a transfer of more than 1e9 bytes at an hour outside
  the shift ``[shift_start_hour, shift_end_hour)``.
* **Volume Anomaly (Slow Leak)** - any other transfer by a known identity with more
  than 1e8 bytes and robust z-score ``0.6745 * (bytes - median) / MAD`` above 3.5,
  where median and MAD cover all of the employee's transfers over all history and
  a zero or missing MAD becomes 1e9.  The label sits on the transfer itself.
* Otherwise ``None``.

Every roster copy of an employee multiplies all of that employee's rows alike, which
leaves the median and MAD unchanged, so baselines are computed from the access log
alone with the skew-safe exact quantile operator (a backup service account may
hold a large share of all rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import (
    first_label,
    hour_of_day,
    in_values,
    is_true,
    mad_with_fallback,
    outside_shift,
    robust_z_score,
)
from vigil.operators.joins import left_join_on_key
from vigil.operators.quantiles import approx_group_quantile, exact_group_median_mad
from vigil.session import shared_root

TRANSFER_ACTIONS = ("Download", "Export")
MIDNIGHT_EXFILTRATION = "Midnight Exfiltration"
SLOW_LEAK = "Volume Anomaly (Slow Leak)"
NO_THREAT = "None"
LEAK_BYTES = 100_000_000

ACCESS_COLUMNS = [
    "access_id", "timestamp", "received_at", "employee_id", "system_accessed", "action", "bytes_transferred",
]
ROSTER_CONTEXT = ["name", "department", "role", "shift_start_hour", "shift_end_hour", "risk_tier"]
ENRICHED_COLUMNS = ACCESS_COLUMNS + ROSTER_CONTEXT + ["hour_of_day"]


def is_transfer(actions: Sequence[str] = TRANSFER_ACTIONS) -> F.Column:
    """Null-safe transfer test for labels and complements."""
    return in_values("action", actions)


def transfer_filter(actions: Sequence[str] = TRANSFER_ACTIONS) -> F.Column:
    """Transfer test for WHERE clauses, in a form the scan can push down."""
    return F.col("action").isin(*actions)


def is_scored(leak_bytes: int = LEAK_BYTES) -> F.Column:
    """Whether a line's label can depend on its employee's baseline; other labels follow from line and roster."""
    return is_transfer() & is_true(F.col("bytes_transferred") > leak_bytes)


def enrich_access_logs(access: DataFrame, roster: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Access lines with the roster's context columns and ``hour_of_day``, then the ``keep`` columns of the lines."""
    joined = left_join_on_key(access.select(*ACCESS_COLUMNS, *keep), roster.select("employee_id", *ROSTER_CONTEXT),
                              "employee_id")
    return joined.withColumn("hour_of_day", hour_of_day("timestamp")).select(*ENRICHED_COLUMNS, *keep)


def _midnight_rule(min_bytes: int) -> F.Column:
    return (
        is_transfer()
        & is_true(F.col("bytes_transferred") > min_bytes)
        & outside_shift("hour_of_day", "shift_start_hour", "shift_end_hour")
    )


def off_hours_exfiltration(access: DataFrame, roster: DataFrame, min_bytes: int = 1_000_000_000) -> DataFrame:
    """Transfers over ``min_bytes`` made outside the employee's shift."""
    return (
        enrich_access_logs(access.where(transfer_filter() & (F.col("bytes_transferred") > min_bytes)), roster)
        .where(_midnight_rule(min_bytes))
        .select(
            "access_id", "timestamp", "employee_id", "department", "role", "system_accessed", "action",
            "bytes_transferred", "shift_start_hour", "shift_end_hour", "hour_of_day",
        )
    )


def _transfers(access: DataFrame) -> DataFrame:
    return access.where(transfer_filter() & F.col("employee_id").isNotNull())


def transfer_baselines(access: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per employee with a transfer: count, median and unscaled MAD of bytes over all history.

    ``approximate=True`` swaps the exact selection for Spark's bounded-size
    quantile sketch (rank error about ``1 / accuracy``) for both statistics.
    """
    transfers = _transfers(access)
    if approximate:
        counts = transfers.groupBy("employee_id").agg(F.count(F.lit(1)).alias("transfers"))
        stats = _approx_median_mad(transfers, accuracy)
    else:
        # One row per employee and size, from which all three statistics follow.
        shared_root(access.sparkSession)
        sizes = transfers.groupBy("employee_id", "bytes_transferred").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
        counts = sizes.groupBy("employee_id").agg(F.sum("uses").alias("transfers"))
        stats = exact_group_median_mad(sizes, ["employee_id"], "bytes_transferred", weight="uses")
    return counts.join(stats, "employee_id", "left").select(
        "employee_id", "transfers", F.col("median").alias("median_bytes"), F.col("mad").alias("mad_bytes")
    )


def _approx_median_mad(transfers: DataFrame, accuracy: int) -> DataFrame:
    rows = transfers.where(F.col("bytes_transferred").isNotNull()).select("employee_id", "bytes_transferred")
    med = approx_group_quantile(rows, ["employee_id"], "bytes_transferred", 0.5, accuracy).withColumnRenamed(
        "quantile", "median"
    )
    dev = rows.join(med, "employee_id").select(
        "employee_id", F.abs(F.col("bytes_transferred") - F.col("median")).alias("_dev")
    )
    mad = approx_group_quantile(dev, ["employee_id"], "_dev", 0.5, accuracy).withColumnRenamed("quantile", "mad")
    return med.join(mad, "employee_id", "left").select(
        "employee_id", F.col("median").cast("double").alias("median"), F.col("mad").cast("double").alias("mad")
    )


def _score(rows: DataFrame, baselines: DataFrame, mad_fallback: float) -> DataFrame:
    scored = rows.join(baselines.select("employee_id", "median_bytes", "mad_bytes"), "employee_id", "left")
    return scored.withColumn("mad_used", mad_with_fallback("mad_bytes", mad_fallback)).withColumn(
        "robust_z_score", robust_z_score("bytes_transferred", "median_bytes", "mad_used")
    )


def transfer_robust_scores(access: DataFrame, mad_fallback: float = 1e9) -> DataFrame:
    """Every transfer by a known identity with its employee's baseline and robust z-score."""
    baselines = transfer_baselines(access)
    return _score(_transfers(access), baselines, mad_fallback).select(
        "access_id", "employee_id", "timestamp", "action", "bytes_transferred", "median_bytes",
        F.col("mad_used").alias("mad_bytes"), "robust_z_score",
    )


def _labelled(
    access: DataFrame,
    roster: DataFrame,
    exfil_bytes: int,
    leak_bytes: int,
    z_threshold: float,
    mad_fallback: float,
    baselines: DataFrame | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Enriched rows with ``flagged_threat`` and, for scored transfers, ``robust_z_score``."""
    if baselines is None:
        baselines = transfer_baselines(access)
    scored = _score(enrich_access_logs(access, roster, keep), baselines, mad_fallback).withColumn(
        "robust_z_score", F.when(is_transfer(), F.col("robust_z_score"))
    )
    midnight = _midnight_rule(exfil_bytes)
    leak = (F.col("bytes_transferred") > leak_bytes) & (F.col("robust_z_score") > z_threshold)
    return scored.select(
        *ENRICHED_COLUMNS,
        first_label([(midnight, MIDNIGHT_EXFILTRATION), (leak, SLOW_LEAK)], NO_THREAT).alias("flagged_threat"),
        "robust_z_score",
        *keep,
    )


def insider_threat_flags(
    access: DataFrame,
    roster: DataFrame,
    exfil_bytes: int = 1_000_000_000,
    leak_bytes: int = LEAK_BYTES,
    z_threshold: float = 3.5,
    mad_fallback: float = 1e9,
    baselines: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Enriched access lines with ``flagged_threat``; see the module docstring for the rules.

    ``baselines`` (employee_id, median_bytes, mad_bytes) may be supplied, e.g. a
    maintained baseline table; by default they are computed over ``access``.
    ``keep`` names further columns of ``access`` that the result keeps.
    """
    return _labelled(access, roster, exfil_bytes, leak_bytes, z_threshold, mad_fallback, baselines, keep).select(
        *ENRICHED_COLUMNS, "flagged_threat", *keep
    )


def slow_leak_transfers(
    access: DataFrame,
    roster: DataFrame,
    exfil_bytes: int = 1_000_000_000,
    leak_bytes: int = LEAK_BYTES,
    z_threshold: float = 3.5,
    mad_fallback: float = 1e9,
    baselines: DataFrame | None = None,
) -> DataFrame:
    """Transfers labelled Volume Anomaly (Slow Leak), with their robust z-score."""
    access_leaks = _transfers(access)
    if baselines is None:
        baselines = transfer_baselines(access)
    return (
        _labelled(access_leaks, roster, exfil_bytes, leak_bytes, z_threshold, mad_fallback, baselines)
        .where(F.col("flagged_threat") == SLOW_LEAK)
        .select("access_id", "timestamp", "employee_id", "department", "action", "bytes_transferred",
                "robust_z_score")
    )


def gradual_leak_weeks(access: DataFrame, roster: DataFrame, z_threshold: float = 3.5, min_bytes: int = 100_000_000,
                       mad_fallback: float = 1e9) -> DataFrame:
    """Employees who moved far more data in a week than their department's peers.

    A leak that goes on for months becomes its own baseline, so an employee's weekly bytes
    are compared with the median of all who transferred in the same department and week,
    the employee included.  Weeks start on Monday; departments compare after trimming
    outer spaces and ignoring case, and an employee with several counts in each of them.
    """
    shared_root(access.sparkSession)
    weekly = _transfers(access).where(F.col("timestamp").isNotNull() & F.col("bytes_transferred").isNotNull()).groupBy(
        "employee_id", F.date_trunc("week", "timestamp").cast("date").alias("week_start")
    ).agg(F.count(F.lit(1)).alias("transfers"), F.sum("bytes_transferred").alias("bytes_total"))
    departments = roster.select("employee_id", F.lower(F.trim("department")).alias("department")).dropna().distinct()
    totals = weekly.join(departments, "employee_id").withColumn("staff", F.lit(1)).checkpoint()
    peers = exact_group_median_mad(totals, ["week_start", "department"], "bytes_total", weight="staff")
    return (
        totals.where(F.col("bytes_total") > min_bytes)
        .join(peers, ["week_start", "department"])
        .withColumn("score", robust_z_score("bytes_total", "median", mad_with_fallback("mad", mad_fallback)))
        .where(F.col("score") > z_threshold)
        .select("week_start", "department", "employee_id", "transfers", "bytes_total", F.col("median").alias("peer_median"), "score")
    )


def unknown_employee_accesses(access: DataFrame, roster: DataFrame) -> DataFrame:
    """Access lines whose non-null identity is not on the roster."""
    known = roster.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return access.where(F.col("employee_id").isNotNull()).join(known, "employee_id", "left_anti").select(
        *ACCESS_COLUMNS
    )


def department_scope_violations(access: DataFrame, roster: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Accesses to a system the employee's department is not granted.

    Department and system compare after trimming outer spaces and ignoring case;
    duplicate grants change nothing.
    """
    def norm(c: str) -> F.Column:
        return F.lower(F.trim(F.col(c)))

    grants = entitlements.select(norm("department").alias("_d"), norm("system_accessed").alias("_s")).distinct()
    enriched = enrich_access_logs(access.where(F.col("system_accessed").isNotNull()), roster).where(
        F.col("department").isNotNull()
    )
    return (
        enriched.withColumn("_d", norm("department"))
        .withColumn("_s", norm("system_accessed"))
        .join(grants, ["_d", "_s"], "left_anti")
        .select("access_id", "timestamp", "employee_id", "department", "system_accessed", "action",
                "bytes_transferred")
    )


def first_employee_per_role(roster: DataFrame) -> DataFrame:
    """Per role, the smallest employee id holding it and the number of distinct holders."""
    return (
        roster.where(F.col("role").isNotNull())
        .groupBy("role")
        .agg(F.min("employee_id").alias("employee_id"), F.count_distinct("employee_id").alias("holders"))
    )
