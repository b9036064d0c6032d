"""Reports over the labelled outputs and data-quality checks over the raw logs.

All are single aggregations with map-side partial aggregation; hot keys (a shared
proxy address, a backup service account) are combined per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import elapsed_micros, in_values, is_true
from vigil.plans.auth import BRUTE_FORCE, FAILED, IMPOSSIBLE_TRAVEL
from vigil.plans.insider import MIDNIGHT_EXFILTRATION, SLOW_LEAK, TRANSFER_ACTIONS

ACCESS_ID, LOGIN_ID = "access_id", "login_id"


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(is_true(cond), F.lit(1)))


def label_summary(auth_flags: DataFrame, insider_flags: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows per label for each analysis, largest first, labels without rows absent."""
    parts = [
        auth_flags.select(F.lit("auth").alias("analysis"), F.col("flagged_threat").alias("label")),
        insider_flags.select(F.lit("insider").alias("analysis"), F.col("flagged_threat").alias("label")),
        segments.select(F.lit("customer").alias("analysis"), F.col("customer_segment").alias("label")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        rows.groupBy("analysis", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("analysis", F.desc("rows"), "label")
    )


def rows_per_label(df: DataFrame, label: str) -> DataFrame:
    """Rows per value of ``label``, largest first (the report each run prints)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), label)


def daily_threat_trend(auth_flags: DataFrame, insider_flags: DataFrame) -> DataFrame:
    """Flagged rows per source, event date and label (labels other than ``None``)."""
    def daily(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("flagged_threat") != "None").select(
            F.lit(source).alias("source"),
            F.to_date("timestamp").alias("event_date"),
            F.col("flagged_threat").alias("label"),
        )

    return (
        daily(auth_flags, "auth")
        .unionByName(daily(insider_flags, "insider"))
        .groupBy("source", "event_date", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def user_threat_summary(auth_flags: DataFrame) -> DataFrame:
    """Per user: logins, failures, rows of each threat label, distinct countries, first and last seen."""
    return (
        auth_flags.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("logins"),
            _count_if(F.col("login_status") == FAILED).alias("failures"),
            _count_if(F.col("flagged_threat") == BRUTE_FORCE).alias("brute_force"),
            _count_if(F.col("flagged_threat") == IMPOSSIBLE_TRAVEL).alias("impossible_travel"),
            F.count_distinct("country").alias("countries"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def login_geo_summary(logs: DataFrame) -> DataFrame:
    """Attempts, failures, distinct users and distinct addresses per (country, city)."""
    return logs.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("login_status") == FAILED).alias("failures"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ip_address").alias("addresses"),
    )


def detector_scorecard(auth_flags: DataFrame, login_labels: DataFrame) -> DataFrame:
    """Confusion matrix of investigated ``threat_type`` against rule ``flagged_threat``."""
    labels = login_labels.select("login_id", "threat_type")
    known = auth_flags.where(F.col("login_id").isNotNull()).join(labels, "login_id", "left")
    no_id = auth_flags.where(F.col("login_id").isNull()).withColumn("threat_type", F.lit(None).cast("string"))
    rows = known.select("threat_type", "flagged_threat").unionByName(no_id.select("threat_type", "flagged_threat"))
    return rows.groupBy("threat_type", "flagged_threat").agg(F.count(F.lit(1)).alias("logins"))


def employee_risk_summary(insider_flags: DataFrame, roster: DataFrame) -> DataFrame:
    """Per identity: accesses, transfers, bytes moved, label counts and whether it is on the roster."""
    transfer = in_values("action", TRANSFER_ACTIONS)
    on_roster = roster.select("employee_id").where(F.col("employee_id").isNotNull()).distinct().withColumn(
        "on_roster", F.lit(True)
    )
    summary = (
        insider_flags.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("accesses"),
            _count_if(transfer).alias("transfers"),
            F.coalesce(F.sum(F.when(transfer, F.col("bytes_transferred"))), F.lit(0)).cast("bigint").alias(
                "bytes_total"
            ),
            _count_if(F.col("flagged_threat") == MIDNIGHT_EXFILTRATION).alias("midnight_exfiltration"),
            _count_if(F.col("flagged_threat") == SLOW_LEAK).alias("slow_leak"),
        )
    )
    return summary.join(on_roster, "employee_id", "left").select(
        "employee_id", "accesses", "transfers", "bytes_total", "midnight_exfiltration", "slow_leak",
        F.coalesce(F.col("on_roster"), F.lit(False)).alias("on_roster"),
    )


def access_hour_heatmap(enriched: DataFrame) -> DataFrame:
    """Accesses and bytes per (department, hour of day, action)."""
    return enriched.groupBy("department", "hour_of_day", "action").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("bigint").alias("bytes_total"),
    )


def late_arrival_profile(auth_logs: DataFrame, access_logs: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per log: rows, rows with an event time, rows arriving more than an hour late, and the largest delay."""
    def profile(df: DataFrame, source: str) -> DataFrame:
        delay = elapsed_micros("timestamp", "received_at")
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("timestamp").alias("timed_rows"),
            _count_if(delay > late_seconds * 1_000_000).alias("late_rows"),
            F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
        ).select(F.lit(source).alias("source"), "*")

    return profile(auth_logs, "auth_logs").unionByName(profile(access_logs, "access_logs"))


def row_fingerprint(df: DataFrame) -> F.Column:
    """A 128-bit fingerprint of a whole row: two seeded xxhash64 values over its fields and NULL mask.

    Equal rows (NULL equal to NULL, NaN equal to NaN) get equal fingerprints; the
    chance that two different rows share one is about 2^-128 per pair.  Grouping by
    it shuffles a few bytes per row instead of the row itself.
    """
    cols = [F.col(c) for c in df.columns]
    nulls = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(F.xxhash64(nulls, *cols).alias("a"), F.xxhash64(F.lit("salt"), nulls, *cols).alias("b"))


def _repeated_keys(df: DataFrame, key: str, source: str, count_name: str, variant_name: str) -> DataFrame:
    """Keys on more than one row, with the row count and the number of distinct full rows.

    Two aggregation levels (row fingerprint, then key) keep a heavily repeated key
    combined per task.
    """
    per_row = df.groupBy(key, row_fingerprint(df).alias("_fp")).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").alias(count_name), F.count(F.lit(1)).alias(variant_name))
        .where(F.col(count_name) > 1)
        .select(F.lit(source).alias("source"), F.col(key), count_name, variant_name)
    )


def duplicate_log_lines(auth_logs: DataFrame, access_logs: DataFrame) -> DataFrame:
    """Line ids delivered more than once per log, with copies and whether all copies are identical."""
    def lines(df: DataFrame, key: str, source: str) -> DataFrame:
        return _repeated_keys(df.where(F.col(key).isNotNull()), key, source, "copies", "_variants").select(
            "source", F.col(key).cast("bigint").alias("line_id"), "copies", (F.col("_variants") == 1).alias("identical")
        )

    return lines(auth_logs, LOGIN_ID, "auth_logs").unionByName(lines(access_logs, ACCESS_ID, "access_logs"))


def duplicate_dimension_keys(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Employee and account keys on more than one dimension row, with records and distinct variants."""
    def keys(df: DataFrame, key: str, source: str) -> DataFrame:
        return _repeated_keys(df.where(F.col(key).isNotNull()), key, source, "records", "variants").select(
            "source", F.col(key).alias("key"), "records", "variants"
        )

    return keys(roster, "employee_id", "hr_roster").unionByName(keys(profiles, "account_id", "customer_profiles"))


def department_scope_summary(violations: DataFrame) -> DataFrame:
    """Per (department, system): out-of-scope accesses, bytes moved and distinct employees."""
    return violations.groupBy("department", "system_accessed").agg(
        F.count(F.lit(1)).alias("accesses"),
        F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.count_distinct("employee_id").alias("employees"),
    )


def duplicate_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Ledger rows that occur more than once (every column equal, NULL equal to NULL), with their copies.

    Rows are counted by fingerprint first, so only a few bytes per row are shuffled;
    the repeated rows themselves are then recovered with one representative each.
    """
    cols = ledger.columns
    counted = ledger.withColumn("_fp", row_fingerprint(ledger)).groupBy("_fp").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c, ignorenulls=False).alias(c) for c in cols]
    )
    return counted.where(F.col("copies") > 1).select(*cols, "copies")
