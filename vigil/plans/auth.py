"""Login threats: brute-force addresses and impossible travel.

Rules (thresholds are strict, strings compare exactly, NaN coordinates count as NULL):

* **Brute Force** - a ``Failed`` attempt from an address with more than 15
  ``Failed`` attempts over the whole log, across all users.
* **Impossible Travel** - a ``Success`` whose user's previous ``Success`` (ordered by
  timestamp with NULLs last, then latitude, longitude, address and login id) has a
  position, and reaching this login from it needs more than 1000 km/h, using
  ``km / (hours + 0.0001)`` on a sphere of radius 6371 km.
* Otherwise the label is the string ``None``.

Plan shape: failures per address are counted with map-side partial aggregation (an
attacking address is a hot key, so no window by address).  Successes go through
``previous_in_order``, which spreads a busy user over time buckets.  Failed rows
are marked against the small set of hot addresses; other rows pass through
untouched.  Three filtered scans of the log feed one union, so no row is shuffled
more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import (
    elapsed_hours,
    first_label,
    haversine_km,
    is_true,
    nan_to_null,
    travel_speed_kmh,
)
from vigil.operators.components import bipartite_components
from vigil.operators.joins import mark_membership
from vigil.operators.sequence import previous_in_order

FAILED = "Failed"
SUCCESS = "Success"
BRUTE_FORCE = "Brute Force"
IMPOSSIBLE_TRAVEL = "Impossible Travel"
NO_THREAT = "None"

AUTH_COLUMNS = [
    "login_id", "timestamp", "received_at", "user_id", "ip_address", "latitude",
    "longitude", "country", "city", "user_agent", "login_status",
]


def _failed(logs: DataFrame, status: str = FAILED) -> DataFrame:
    # Plain predicates (a WHERE drops NULL anyway) so the scan can push them down.
    return logs.where((F.col("login_status") == status) & F.col("ip_address").isNotNull())


def failed_login_counts(logs: DataFrame, status: str = FAILED) -> DataFrame:
    """Failed attempts per non-null source address over the whole log, repeats included."""
    return _failed(logs, status).groupBy("ip_address").agg(F.count(F.lit(1)).alias("failure_count"))


def brute_force_ips(logs: DataFrame, threshold: int = 15, status: str = FAILED) -> DataFrame:
    """Addresses with more than ``threshold`` failures, with the distinct users behind them."""
    return (
        _failed(logs, status)
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("failure_count"), F.count_distinct("user_id").alias("distinct_users"))
        .where(F.col("failure_count") > threshold)
    )


def brute_force_logins(logs: DataFrame, threshold: int = 15, status: str = FAILED) -> DataFrame:
    """Every failed attempt from an address with more than ``threshold`` failures."""
    hot = failed_login_counts(logs, status).where(F.col("failure_count") > threshold)
    return _failed(logs, status).join(hot, "ip_address").select(
        "login_id", "timestamp", "user_id", "ip_address", "country", "city", "user_agent", "failure_count"
    )


def _successes(logs: DataFrame) -> DataFrame:
    return logs.where((F.col("login_status") == SUCCESS) & F.col("user_id").isNotNull())


def _with_previous_success(successes: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Successes with the previous success of the same user and the travel it implies."""
    clean = successes.withColumn("_lat", nan_to_null("latitude")).withColumn("_lon", nan_to_null("longitude"))
    seq = previous_in_order(
        clean,
        keys=["user_id"],
        ts="timestamp",
        tiebreak=["_lat", "_lon", "ip_address", "login_id"],
        carry=["timestamp", "latitude", "longitude", "_lat", "_lon"],
        bucket_seconds=bucket_seconds,
    )
    hours = elapsed_hours("prev_timestamp", "timestamp")
    km = haversine_km("prev__lat", "prev__lon", "_lat", "_lon")
    return (
        seq.withColumn("hours", hours)
        .withColumn("distance_km", km)
        .withColumn("speed_kmh", travel_speed_kmh("distance_km", "hours"))
    )


def logins_with_previous(logs: DataFrame) -> DataFrame:
    """Successful logins with all their columns, the user's previous success and the travel it implies."""
    return _with_previous_success(_successes(logs))


def login_travel_metrics(logs: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Each success with its user's previous success, elapsed hours, distance and speed."""
    return _with_previous_success(_successes(logs), bucket_seconds).select(
        "login_id", "user_id", "timestamp", "latitude", "longitude", "prev_timestamp",
        "prev_latitude", "prev_longitude", "hours", "distance_km", "speed_kmh",
    )


def _travel_rule(max_kmh: float) -> F.Column:
    return F.col("prev__lat").isNotNull() & (F.col("speed_kmh") > max_kmh)


def impossible_travel_logins(logs: DataFrame, max_kmh: float = 1000.0, bucket_seconds: int = 86_400) -> DataFrame:
    """Successes reached from the user's previous success faster than ``max_kmh``."""
    return (
        _with_previous_success(_successes(logs), bucket_seconds)
        .where(is_true(_travel_rule(max_kmh)))
        .select("login_id", "user_id", "timestamp", "prev_timestamp", "city", "country", "distance_km", "speed_kmh")
    )


def auth_threat_flags(
    logs: DataFrame,
    threshold: int = 15,
    max_kmh: float = 1000.0,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Every login row, repeats kept, with ``flagged_threat``: Brute Force, Impossible Travel or None."""
    success_rule = is_true(F.col("login_status") == SUCCESS) & F.col("user_id").isNotNull()
    failed_rule = is_true(F.col("login_status") == FAILED) & F.col("ip_address").isNotNull()

    travel = _with_previous_success(_successes(logs), bucket_seconds).select(
        *AUTH_COLUMNS, first_label([(_travel_rule(max_kmh), IMPOSSIBLE_TRAVEL)], NO_THREAT).alias("flagged_threat")
    )
    hot = failed_login_counts(logs).where(F.col("failure_count") > threshold)
    failed = mark_membership(_failed(logs), hot, "ip_address", "_hot", facts_keys_not_null=True).select(
        *AUTH_COLUMNS, first_label([(F.col("_hot"), BRUTE_FORCE)], NO_THREAT).alias("flagged_threat")
    )
    rest = logs.where(~success_rule & ~failed_rule).select(*AUTH_COLUMNS, F.lit(NO_THREAT).alias("flagged_threat"))
    return travel.unionByName(failed).unionByName(rest)


def considered_failures(logs: DataFrame, status: str = FAILED) -> DataFrame:
    """``login_id, ip_address, user_id, timestamp`` of the dated failures with an address."""
    return _failed(logs, status).where(F.col("timestamp").isNotNull()).select("login_id", "ip_address", "user_id", "timestamp")


def failures_up_to(failures: DataFrame, window_seconds: int, **counted: Column) -> DataFrame:
    """Per address and instant, how many failures fall into ``[instant - window, instant]``, both ends included.

    Every name in ``counted`` becomes a column that counts the rows for which its condition
    holds.  Rows are first counted per instant, so a burst of any size costs no more than its
    duration.  Instants are then dealt by address and window-sized time bucket; each bucket
    also receives shadow copies of the previous bucket's counts, and no pairs are formed.
    """
    micros = window_seconds * 1_000_000
    t = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp"))
    instants = failures.groupBy("ip_address", "timestamp").agg(*(F.count_if(c).alias(name) for name, c in counted.items()))
    rows = instants.withColumn("_t", t).withColumn("_b", F.floor(F.col("_t") / micros).cast("long")).withColumn("_real", F.lit(True))
    shadows = rows.withColumn("_b", F.col("_b") + 1).withColumn("_real", F.lit(False))
    frame = Window.partitionBy("ip_address", "_b").orderBy("_t").rangeBetween(-micros, 0)
    summed = rows.unionByName(shadows).select("ip_address", "timestamp", "_real", *(F.sum(name).over(frame).alias(name) for name in counted))
    return summed.where("_real").drop("_real")


def rolling_brute_force(logs: DataFrame, threshold: int = 15, window_seconds: int = 300,
                        status: str = FAILED) -> DataFrame:
    """Failed attempts from an address with more than ``threshold`` failures in the window ending at them.

    The window is ``[ts - window, ts]``, both ends inclusive, repeats counted.
    """
    failures = considered_failures(logs, status)
    above = failures_up_to(failures, window_seconds, failures_5m=F.lit(True)).where(F.col("failures_5m") > threshold)
    return failures.join(above, ["ip_address", "timestamp"]).select("login_id", "ip_address", "user_id", "timestamp", "failures_5m")


def approx_brute_force_ips(logs: DataFrame, threshold: int = 15, status: str = FAILED) -> DataFrame:
    """Addresses with more than ``threshold`` failures; the estimate may never be too low or over 0.1 % of all too high.

    A sketch keeps such a bound for most addresses only, and still needs every address in a
    shuffle to look it up.  Counting with partial sums costs no more, so the estimate is the count.
    """
    counts = failed_login_counts(logs, status).where(F.col("failure_count") > threshold)
    return counts.withColumnRenamed("failure_count", "estimated_failures")


def approx_distinct_users_per_ip(logs: DataFrame, rsd: float = 0.01, status: str = FAILED) -> DataFrame:
    """Per address: exact attempts and failures, and a HyperLogLog++ estimate of distinct users.

    ``rsd`` is the relative standard deviation of the estimate; each address keeps a
    fixed-size register array, so a proxy seen by millions of users costs the same
    memory as any other address.
    """
    return (
        logs.where(F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(is_true(F.col("login_status") == status), F.lit(1))).alias("failures"),
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_estimate"),
        )
    )


def shared_ip_account_clusters(logs: DataFrame) -> DataFrame:
    """Users linked through shared source addresses: smallest user id of the cluster and its size.

    Users whose addresses are all unshared or unknown form clusters of one.
    """
    linked = bipartite_components(logs.select("user_id", "ip_address"), "user_id", "ip_address")
    users = logs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    components = users.join(linked, "user_id", "left").withColumn("component", F.coalesce("component", "user_id"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size"
    )
