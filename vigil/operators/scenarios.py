"""Planted test events for back-testing detectors.

Each function returns the whole input log, unchanged, with ``injected_label`` NULL,
plus labelled synthetic rows built from a few parameters.  Synthetic rows have
negative line ids so they cannot collide with collected ones.  The event rows are
generated by Spark (``sequence`` + ``explode``) from a parameter row, so no rows
pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.plans.insider import ACCESS_COLUMNS, SLOW_LEAK, MIDNIGHT_EXFILTRATION
from vigil.plans.auth import AUTH_COLUMNS, BRUTE_FORCE, IMPOSSIBLE_TRAVEL, NO_THREAT

# Fixed attacker and travel parameters of the planted scenarios.
ATTACKER_IP = "203.0.113.250"
ATTACKER_PLACE = {"latitude": 55.7558, "longitude": 37.6173, "country": "Russia", "city": "Moscow"}
ATTACKER_AGENT = "python-requests/2.26.0"
HOME_LOGIN = {"ip_address": "192.0.2.10", "latitude": 3.1390, "longitude": 101.6869,
              "city": "Kuala Lumpur", "country": "Malaysia"}
AWAY_LOGIN = {"ip_address": "192.0.2.20", "latitude": 52.3676, "longitude": 4.9041,
              "city": "Amsterdam", "country": "Netherlands"}
SCRIPTED_AGENT = "scripted-client/1.0"


def _ts(text: str) -> F.Column:
    return F.lit(text).cast("timestamp_ntz")


def _targets(logs: DataFrame, targets: Sequence[str]) -> DataFrame:
    """A small (target, j) table built from the parameter list."""
    values = F.array(*[F.lit(t) for t in targets])
    return logs.sparkSession.range(1).select(F.posexplode(values).alias("j", "target"))


def _with_label(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return logs.select(*columns, F.lit(None).cast("string").alias("injected_label"))


def inject_brute_force_bursts(
    logs: DataFrame,
    targets: Sequence[str] = ("USR-00000011",),
    ip_address: str = ATTACKER_IP,
    start: str = "2024-10-03 14:00:00",
    n: int = 35,
    gap_seconds: int = 3,
) -> DataFrame:
    """The log plus ``n`` failed logins per target from one address, ``gap_seconds`` apart."""
    burst = (
        _targets(logs, targets)
        .select("j", "target", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"))
        .select(
            (-(F.col("j") * n + F.col("i") + 1)).cast("bigint").alias("login_id"),
            F.timestamp_add("SECOND", F.col("i") * gap_seconds, _ts(start)).alias("timestamp"),
            F.col("target").alias("user_id"),
            F.lit(ip_address).alias("ip_address"),
            *[F.lit(v).alias(k) for k, v in ATTACKER_PLACE.items()],
            F.lit(ATTACKER_AGENT).alias("user_agent"),
            F.lit("Failed").alias("login_status"),
            F.lit(BRUTE_FORCE).alias("injected_label"),
        )
        .withColumn("received_at", F.col("timestamp"))
    )
    return _with_label(logs, AUTH_COLUMNS).unionByName(burst.select(*AUTH_COLUMNS, "injected_label"))


def inject_travel_pairs(
    logs: DataFrame,
    targets: Sequence[str] = ("USR-00000051",),
    at: str = "2024-10-05 09:00:00",
    gap_minutes: int = 10,
) -> DataFrame:
    """The log plus, per target, a home login and a distant one ``gap_minutes`` later (only it labelled)."""
    def leg(place: dict, offset: int, id_offset: int, label: str) -> DataFrame:
        return _targets(logs, targets).select(
            (-(F.col("j") * 2 + id_offset)).cast("bigint").alias("login_id"),
            F.timestamp_add("MINUTE", F.lit(offset), _ts(at)).alias("timestamp"),
            F.col("target").alias("user_id"),
            *[F.lit(v).alias(k) for k, v in place.items()],
            F.lit(SCRIPTED_AGENT).alias("user_agent"),
            F.lit("Success").alias("login_status"),
            F.lit(label).alias("injected_label"),
        ).withColumn("received_at", F.col("timestamp"))

    pairs = leg(HOME_LOGIN, 0, 1, NO_THREAT).unionByName(leg(AWAY_LOGIN, gap_minutes, 2, IMPOSSIBLE_TRAVEL))
    return _with_label(logs, AUTH_COLUMNS).unionByName(pairs.select(*AUTH_COLUMNS, "injected_label"))


def _inject_role_transfers(
    access: DataFrame,
    roster: DataFrame,
    role: str,
    start: str,
    n: int,
    gap_minutes: int,
    bytes_transferred: int,
    system: str,
    action: str,
    id_base: int,
    label: str,
) -> DataFrame:
    target = roster.where(F.col("role") == role).agg(F.min("employee_id").alias("target")).where(
        F.col("target").isNotNull()
    )
    events = target.select("target", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i")).select(
        (-(F.lit(id_base) + F.col("i") + 1)).cast("bigint").alias("access_id"),
        F.timestamp_add("MINUTE", F.col("i") * gap_minutes, _ts(start)).alias("timestamp"),
        F.col("target").alias("employee_id"),
        F.lit(system).alias("system_accessed"),
        F.lit(action).alias("action"),
        F.lit(bytes_transferred).cast("bigint").alias("bytes_transferred"),
        F.lit(label).alias("injected_label"),
    ).withColumn("received_at", F.col("timestamp"))
    return _with_label(access, ACCESS_COLUMNS).unionByName(events.select(*ACCESS_COLUMNS, "injected_label"))


def inject_off_hours_exports(
    access: DataFrame,
    roster: DataFrame,
    role: str = "Hub Manager",
    start: str = "2024-01-15 02:00:00",
    n: int = 5,
    gap_minutes: int = 3,
    bytes_transferred: int = 2_500_000_000,
    system: str = "Customer_CRM",
) -> DataFrame:
    """The access log plus ``n`` night-time bulk exports by the first holder of ``role``."""
    return _inject_role_transfers(access, roster, role, start, n, gap_minutes, bytes_transferred, system,
                                  "Export", 0, MIDNIGHT_EXFILTRATION)


def inject_slow_leak_downloads(
    access: DataFrame,
    roster: DataFrame,
    role: str = "Financial Analyst",
    start: str = "2024-06-29 10:00:00",
    n: int = 20,
    gap_minutes: int = 120,
    bytes_transferred: int = 850_000_000,
    system: str = "Financial_Ledger",
) -> DataFrame:
    """The access log plus a run of ``n`` large downloads by the first holder of ``role``."""
    return _inject_role_transfers(access, roster, role, start, n, gap_minutes, bytes_transferred, system,
                                  "Download", 1000, SLOW_LEAK)
