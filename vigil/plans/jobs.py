"""Runnable jobs: each reads the tables under a root folder, runs one analysis and
returns its result as a DataFrame.

Every job reads with declared schemas.  Jobs that publish (flag tables, exports,
the nightly run) write under the shared folder named by ``spark.checkpoint.dir``
(see ``vigil.session``), then return the written table read back, so the caller's
action does not recompute the analysis and lineage stays short.  Label counts are
logged for each published flag table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import scenarios
from vigil.plans import auth, customers, insider, lifecycle, places, reports, takeovers, thresholds
from vigil.session import job_folder, shared_root
from vigil.sources import read_table
from vigil.sources.files import (
    current_tables,
    publish_tables,
    ingest_csv,
    ingest_csv_layouts,
    read_csv_typed,
    write_csv,
    write_table,
)
from vigil.sources.schemas import AUTH_LOGS, TABLES, with_column

log = logging.getLogger("vigil")


def _report(df: DataFrame, label: str, what: str) -> None:
    """Log rows per label (a handful of rows, read from the written table)."""
    counts = reports.rows_per_label(df, label).collect()
    log.info("%s: %s", what, ", ".join(f"{r[label]}={r['rows']}" for r in counts))


def published_root(spark: SparkSession, name: str) -> str:
    """Stable location of a published table under the shared folder."""
    return f"{shared_root(spark)}/vigil/published/{name}"


def _publish(spark: SparkSession, df: DataFrame, name: str, label: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of table ``name``; readers switch only once it is complete."""
    root = published_root(spark, name)
    publish_tables(spark, root, {name: df})
    out = spark.read.parquet(current_tables(spark, root)[name])
    if label:
        _report(out, label, name)
    return out


# --- login threats -----------------------------------------------------------------

def run_auth_threat_flags(spark: SparkSession, root: str) -> DataFrame:
    """Label every login and publish the flagged log (replacing the previous run's output)."""
    flags = auth.auth_threat_flags(read_table(spark, root, "auth_logs"))
    return _publish(spark, flags, "flagged_logins", "flagged_threat")


def run_failed_login_counts(spark: SparkSession, root: str) -> DataFrame:
    return auth.failed_login_counts(read_table(spark, root, "auth_logs"))


def run_brute_force_ips(spark: SparkSession, root: str) -> DataFrame:
    return auth.brute_force_ips(read_table(spark, root, "auth_logs"))


def run_brute_force_logins(spark: SparkSession, root: str) -> DataFrame:
    return auth.brute_force_logins(read_table(spark, root, "auth_logs"))


def run_login_travel_metrics(spark: SparkSession, root: str) -> DataFrame:
    return auth.login_travel_metrics(read_table(spark, root, "auth_logs"))


def run_impossible_travel_logins(spark: SparkSession, root: str) -> DataFrame:
    return auth.impossible_travel_logins(read_table(spark, root, "auth_logs"))


def run_rolling_brute_force(spark: SparkSession, root: str) -> DataFrame:
    return auth.rolling_brute_force(read_table(spark, root, "auth_logs"))


def run_account_takeover_cases(spark: SparkSession, root: str) -> DataFrame:
    """Attacks per source address and the accounts they got into, over current and past logins."""
    columns = ["timestamp", "user_id", "ip_address", "login_status"]
    logs = read_table(spark, root, "auth_logs").select(columns).union(read_table(spark, root, "past_logins").select(columns))
    return takeovers.account_takeover_cases(logs)


def run_login_threshold_tradeoffs(spark: SparkSession, root: str) -> DataFrame:
    return thresholds.login_threshold_tradeoffs(read_table(spark, root, "past_logins"))


def run_geolocate_logins(spark: SparkSession, root: str) -> DataFrame:
    """Current logins placed by address ranges that the past logins with a known position give."""
    return places.geolocate_logins(read_table(spark, root, "auth_logs"), places.ranges_from_logins(read_table(spark, root, "past_logins")))


def run_approx_brute_force_ips(spark: SparkSession, root: str) -> DataFrame:
    return auth.approx_brute_force_ips(read_table(spark, root, "auth_logs"))


def run_approx_distinct_users_per_ip(spark: SparkSession, root: str) -> DataFrame:
    return auth.approx_distinct_users_per_ip(read_table(spark, root, "auth_logs"))


def run_shared_ip_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    return auth.shared_ip_account_clusters(read_table(spark, root, "auth_logs"))


def run_detector_scorecard(spark: SparkSession, root: str) -> DataFrame:
    flags = auth.auth_threat_flags(read_table(spark, root, "auth_logs"))
    return reports.detector_scorecard(flags, read_table(spark, root, "login_labels"))


def run_user_threat_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_threat_summary(auth.auth_threat_flags(read_table(spark, root, "auth_logs")))


def run_login_geo_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.login_geo_summary(read_table(spark, root, "auth_logs"))


def run_split_login_labels(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write a labelled copy (with investigated ``threat_type``) and an unlabelled copy; return the first."""
    logs = read_table(spark, root, "auth_logs")
    labels = read_table(spark, root, "login_labels").select("login_id", "threat_type")
    labelled = logs.join(labels, "login_id", "left").select(*auth.AUTH_COLUMNS, "threat_type")
    folder = target or job_folder(spark, "split_login_labels")
    write_table(labelled, f"{folder}/labelled")
    write_table(logs.select(*auth.AUTH_COLUMNS), f"{folder}/unlabelled")
    return spark.read.parquet(f"{folder}/labelled")


def run_export_flagged_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the flagged log as CSV (header in every file) and return it read back with its schema."""
    target = target or job_folder(spark, "flagged_logins_csv")
    write_csv(auth.auth_threat_flags(read_table(spark, root, "auth_logs")), target)
    return read_csv_typed(spark, target, with_column(AUTH_LOGS, "flagged_threat", T.StringType()))


def run_order_auth_logs_by_time(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    order = [F.col("timestamp").asc_nulls_last(), F.col("login_id").asc_nulls_last()]
    return _sorted_export(spark, read_table(spark, root, "auth_logs"), "auth_logs_by_time", order, target)


def run_inject_brute_force_bursts(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.inject_brute_force_bursts(read_table(spark, root, "auth_logs"))


def run_inject_travel_pairs(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.inject_travel_pairs(read_table(spark, root, "auth_logs"))


# --- insider threats ---------------------------------------------------------------

def run_insider_threat_flags(spark: SparkSession, root: str) -> DataFrame:
    """Label every access line and publish the enriched flagged log."""
    flags = insider.insider_threat_flags(read_table(spark, root, "access_logs"), read_table(spark, root, "hr_roster"))
    return _publish(spark, flags, "flagged_accesses", "flagged_threat")


def run_enriched_access_logs(spark: SparkSession, root: str) -> DataFrame:
    return insider.enrich_access_logs(read_table(spark, root, "access_logs"), read_table(spark, root, "hr_roster"))


def run_off_hours_exfiltration(spark: SparkSession, root: str) -> DataFrame:
    return insider.off_hours_exfiltration(read_table(spark, root, "access_logs"), read_table(spark, root, "hr_roster"))


def run_transfer_baselines(spark: SparkSession, root: str) -> DataFrame:
    return insider.transfer_baselines(read_table(spark, root, "access_logs"))


def run_approx_transfer_baselines(spark: SparkSession, root: str) -> DataFrame:
    return insider.transfer_baselines(read_table(spark, root, "access_logs"), approximate=True)


def run_transfer_robust_scores(spark: SparkSession, root: str) -> DataFrame:
    return insider.transfer_robust_scores(read_table(spark, root, "access_logs"))


def run_slow_leak_transfers(spark: SparkSession, root: str) -> DataFrame:
    return insider.slow_leak_transfers(read_table(spark, root, "access_logs"), read_table(spark, root, "hr_roster"))


def run_gradual_leak_weeks(spark: SparkSession, root: str) -> DataFrame:
    return insider.gradual_leak_weeks(read_table(spark, root, "access_logs"), read_table(spark, root, "hr_roster"))


def run_unknown_employee_accesses(spark: SparkSession, root: str) -> DataFrame:
    return insider.unknown_employee_accesses(read_table(spark, root, "access_logs"),
                                             read_table(spark, root, "hr_roster"))


def run_department_scope_violations(spark: SparkSession, root: str) -> DataFrame:
    return insider.department_scope_violations(
        read_table(spark, root, "access_logs"), read_table(spark, root, "hr_roster"),
        read_table(spark, root, "system_entitlements"),
    )


def run_department_scope_summary(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-scope accesses per department and system, for entitlement reviews."""
    return reports.department_scope_summary(run_department_scope_violations(spark, root))


def run_employee_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    roster = read_table(spark, root, "hr_roster")
    flags = insider.insider_threat_flags(read_table(spark, root, "access_logs"), roster)
    return reports.employee_risk_summary(flags, roster)


def run_access_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return reports.access_hour_heatmap(run_enriched_access_logs(spark, root))


def run_first_employee_per_role(spark: SparkSession, root: str) -> DataFrame:
    return insider.first_employee_per_role(read_table(spark, root, "hr_roster"))


def run_duplicate_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_dimension_keys(read_table(spark, root, "hr_roster"),
                                            read_table(spark, root, "customer_profiles"))


def run_order_access_logs_by_time(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    order = [F.col("timestamp").asc_nulls_last(), F.col("access_id").asc_nulls_last()]
    return _sorted_export(spark, read_table(spark, root, "access_logs"), "access_logs_by_time", order, target)


def run_inject_off_hours_exports(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.inject_off_hours_exports(read_table(spark, root, "access_logs"),
                                              read_table(spark, root, "hr_roster"))


def run_inject_slow_leak_downloads(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.inject_slow_leak_downloads(read_table(spark, root, "access_logs"),
                                                read_table(spark, root, "hr_roster"))


# --- customer value ----------------------------------------------------------------

def _ledger_profiles(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "ledger_entries"), read_table(spark, root, "customer_profiles")


def run_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segment every account row and publish the account master table."""
    segments = customers.rfm_segments(*_ledger_profiles(spark, root))
    return _publish(spark, segments, "rfm_master", "customer_segment")


def run_analysis_date(spark: SparkSession, root: str) -> DataFrame:
    return customers.analysis_date(read_table(spark, root, "ledger_entries"))


def run_rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_metrics(read_table(spark, root, "ledger_entries"))


def run_rfm_enriched(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_enriched(*_ledger_profiles(spark, root))


def run_spend_p75(spark: SparkSession, root: str) -> DataFrame:
    return customers.spend_p75(*_ledger_profiles(spark, root))


def run_approx_spend_p75(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_spend_p75(*_ledger_profiles(spark, root))


def run_approx_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_rfm_segments(*_ledger_profiles(spark, root))


def run_segment_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_rule_flags(*_ledger_profiles(spark, root))


def run_profiles_without_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    ledger, profiles = _ledger_profiles(spark, root)
    return customers.profiles_without_ledger_entries(profiles, ledger)


def run_ledger_accounts_without_profile(spark: SparkSession, root: str) -> DataFrame:
    return customers.ledger_accounts_without_profile(*_ledger_profiles(spark, root))


def run_segment_channel_city_summary(spark: SparkSession, root: str) -> DataFrame:
    return customers.segment_channel_city_summary(customers.rfm_segments(*_ledger_profiles(spark, root)))


def run_duplicate_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows delivered more than once, which recency-frequency counts include as repeats."""
    return reports.duplicate_ledger_entries(read_table(spark, root, "ledger_entries"))


def run_order_ledger_entries_by_time(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    order = [F.col("timestamp").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    return _sorted_export(spark, read_table(spark, root, "ledger_entries"), "ledger_entries_by_time", order, target)


def run_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Publish every account's segment at every month's end, and count the moves between segments."""
    segments = _publish(spark, lifecycle.monthly_segments(*_ledger_profiles(spark, root)), "monthly_segments")
    return lifecycle.segment_migration(segments)


def run_cohort_value_curves(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.cohort_value_curves(*_ledger_profiles(spark, root))


def run_churn_return_chances(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.churn_return_chances(read_table(spark, root, "ledger_entries"))


# --- across analyses ---------------------------------------------------------------

def run_label_summary(spark: SparkSession, root: str) -> DataFrame:
    auth_flags = auth.auth_threat_flags(read_table(spark, root, "auth_logs"))
    insider_flags = insider.insider_threat_flags(read_table(spark, root, "access_logs"),
                                                 read_table(spark, root, "hr_roster"))
    segments = customers.rfm_segments(*_ledger_profiles(spark, root))
    return reports.label_summary(auth_flags, insider_flags, segments)


def run_daily_threat_trend(spark: SparkSession, root: str) -> DataFrame:
    auth_flags = auth.auth_threat_flags(read_table(spark, root, "auth_logs"))
    insider_flags = insider.insider_threat_flags(read_table(spark, root, "access_logs"),
                                                 read_table(spark, root, "hr_roster"))
    return reports.daily_threat_trend(auth_flags, insider_flags)


def run_late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_profile(read_table(spark, root, "auth_logs"), read_table(spark, root, "access_logs"))


def run_duplicate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_log_lines(read_table(spark, root, "auth_logs"), read_table(spark, root, "access_logs"))


def run_nightly_detection(spark: SparkSession, root: str, publish_root: str | None = None) -> DataFrame:
    """Run the three analyses and publish flagged_logins, flagged_accesses and rfm_master together.

    The tables become visible (through the ``CURRENT`` pointer under
    ``publish_root``) only after all three are written; a failed run leaves the
    previous version in place.  Returns one row per table with its row count.
    """
    publish_root = publish_root or published_root(spark, "nightly")
    tables = {
        "flagged_logins": auth.auth_threat_flags(read_table(spark, root, "auth_logs")),
        "flagged_accesses": insider.insider_threat_flags(read_table(spark, root, "access_logs"),
                                                         read_table(spark, root, "hr_roster")),
        "rfm_master": customers.rfm_segments(*_ledger_profiles(spark, root)),
    }
    publish_tables(spark, publish_root, tables)
    paths = current_tables(spark, publish_root)
    labels = {"flagged_logins": "flagged_threat", "flagged_accesses": "flagged_threat",
              "rfm_master": "customer_segment"}
    counts = None
    for name in ("flagged_logins", "flagged_accesses", "rfm_master"):
        written = spark.read.parquet(paths[name])
        _report(written, labels[name], name)
        part = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _sorted_export(spark: SparkSession, df: DataFrame, name: str, order, target: str | None = None) -> DataFrame:
    """Write ``df`` sorted (part files in name order form one sequence) and return its rows in that order.

    The sorted rows are checkpointed, so files and result share one sort: a plain read of
    many files would deal them to tasks by size, not by name.
    """
    path = target or job_folder(spark, name)
    shared_root(spark)
    in_order = df.orderBy(*order).checkpoint()
    write_table(in_order, path)
    return in_order


def run_ingest_csv(spark: SparkSession, csv_path: str, name: str, out_folder: str | None = None) -> DataFrame:
    """Load raw CSV files of table ``name`` into a typed Parquet table, quarantining bad lines.

    Writes ``typed`` and ``quarantine`` under ``out_folder`` and returns the typed
    table read back.  Login coordinates that read NaN become NULL.
    """
    nan = ["latitude", "longitude"] if name == "auth_logs" else []
    good, bad = ingest_csv(spark, csv_path, TABLES[name], nan_to_null=nan)
    out = out_folder or job_folder(spark, f"ingest_{name}")
    write_table(good, f"{out}/typed")
    write_table(bad, f"{out}/quarantine")
    log.info("ingest %s: %d lines quarantined", name, spark.read.parquet(f"{out}/quarantine").count())
    return spark.read.parquet(f"{out}/typed")


def run_ingest_ledger_exports(spark: SparkSession, csv_path: str, out_folder: str | None = None) -> DataFrame:
    """Load ledger exports of different column layouts into one typed table.

    Writes ``typed``, ``quarantine`` and ``rejected`` (file and missing column) under
    ``out_folder``; exports without a transaction type get NULL there.
    """
    good, bad, rejected = ingest_csv_layouts(spark, csv_path, TABLES["ledger_entries"], optional=["transaction_type"])
    out = out_folder or job_folder(spark, "ingest_ledger_exports")
    write_table(good, f"{out}/typed")
    write_table(bad, f"{out}/quarantine")
    missing = [(file, name) for file, names in rejected.items() for name in names]
    write_table(spark.createDataFrame(missing, "file string, missing_column string"), f"{out}/rejected")
    return spark.read.parquet(f"{out}/typed")


# --- learned models ----------------------------------------------------------------

def run_churn_behavior_classifier(spark: SparkSession, root: str) -> DataFrame:
    from vigil.plans import models

    ledger, profiles = _ledger_profiles(spark, root)
    labels = read_table(spark, root, "account_labels")
    return _publish(spark, models.churn_behavior_classifier(ledger, profiles, labels), "churn_behavior_predictions", "predicted_behavior")


def run_login_threat_classifier(spark: SparkSession, root: str) -> DataFrame:
    from vigil.plans import models

    predictions = models.login_threat_classifier(read_table(spark, root, "auth_logs"),
                                                 read_table(spark, root, "login_labels"))
    return _publish(spark, predictions, "login_threat_predictions", "predicted_threat")


def run_lifetime_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    from vigil.plans import models

    return _publish(spark, models.lifetime_value_forecast(*_ledger_profiles(spark, root)), "lifetime_value_forecast")
