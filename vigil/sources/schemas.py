"""Declared schemas of the input tables.

Types are declared, never inferred: ids and byte counts are 64-bit, shift hours are
32-bit, money is ``DECIMAL(18,2)`` and event times are naive (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTH_LOGS = T.StructType(
    [
        T.StructField("login_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("login_status", T.StringType()),
    ]
)

LOGIN_LABELS = T.StructType(
    [
        T.StructField("login_id", T.LongType()),
        T.StructField("threat_type", T.StringType()),
    ]
)

HR_ROSTER = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("shift_start_hour", T.IntegerType()),
        T.StructField("shift_end_hour", T.IntegerType()),
        T.StructField("risk_tier", T.StringType()),
    ]
)

ACCESS_LOGS = T.StructType(
    [
        T.StructField("access_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("system_accessed", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("bytes_transferred", T.LongType()),
    ]
)

SYSTEM_ENTITLEMENTS = T.StructType(
    [
        T.StructField("department", T.StringType()),
        T.StructField("system_accessed", T.StringType()),
    ]
)

CUSTOMER_PROFILES = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("onboarding_date", T.DateType()),
    ]
)

LEDGER_ENTRIES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount_myr", T.DecimalType(18, 2)),
    ]
)

ACCOUNT_LABELS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
    ]
)


def with_column(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable column at the end."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


PAST_LOGINS = with_column(AUTH_LOGS, "threat_type", T.StringType())

TABLES: dict[str, T.StructType] = {
    "auth_logs": AUTH_LOGS,
    "login_labels": LOGIN_LABELS,
    "past_logins": PAST_LOGINS,
    "hr_roster": HR_ROSTER,
    "access_logs": ACCESS_LOGS,
    "system_entitlements": SYSTEM_ENTITLEMENTS,
    "customer_profiles": CUSTOMER_PROFILES,
    "ledger_entries": LEDGER_ENTRIES,
    "account_labels": ACCOUNT_LABELS,
}
