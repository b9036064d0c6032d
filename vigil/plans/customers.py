"""Customer value and churn: recency, frequency and monetary value (RFM) segments.

* ``as_of`` is the latest ledger timestamp plus one day, time of day kept.
* Per non-null account: recency = whole 24-hour periods since its latest entry (at
  least 1), frequency = entries with a transaction id, value = exact decimal sum
  of amounts (0 when all are missing) given as a double, so the result does not
  depend on how rows are partitioned.
* Profiles are left-joined on the account (duplicated profiles repeat the account);
  account age = whole days from the onboarding date's midnight to ``as_of``.
* ``p75`` is the exact, linearly interpolated 75th percentile of value over all
  output rows, found with the skew-safe radix selection on cents.
* Segment, first that holds: Churned (recency > 90), At-Risk VIP (value > p75 and
  30 < recency <= 90), New Active (age < 60 and recency <= 14), Champion
  (value > p75 and recency <= 14), else Standard.  Frequency plays no part.

The per-account table is checkpointed once to the shared folder, since both the
percentile passes and the segment labels read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import first_label, is_true, midnight, naive_timestamp, whole_days
from vigil.operators.joins import left_join_on_key
from vigil.operators.quantiles import exact_group_quantile
from vigil.session import shared_root

CHURNED = "Churned"
AT_RISK_VIP = "At-Risk VIP"
NEW_ACTIVE = "New Active"
CHAMPION = "Champion"
STANDARD = "Standard"

METRIC_COLUMNS = ["account_id", "recency_days", "frequency_count", "lifetime_value_myr"]
PROFILE_COLUMNS = ["city", "acquisition_channel", "onboarding_date"]
ENRICHED_COLUMNS = METRIC_COLUMNS + PROFILE_COLUMNS + ["account_age_days", "avg_transaction_value"]
SEGMENT_COLUMNS = ENRICHED_COLUMNS + ["customer_segment"]


def analysis_date(ledger: DataFrame, offset_days: int = 1) -> DataFrame:
    """One row: the latest ledger timestamp and ``as_of``, that instant plus ``offset_days``."""
    return ledger.agg(F.max("timestamp").alias("latest_timestamp")).select(
        "latest_timestamp",
        F.timestamp_add("DAY", F.lit(offset_days), F.col("latest_timestamp")).alias("as_of"),
    )


def account_totals(ledger: DataFrame) -> DataFrame:
    """Per non-null account: latest timestamp, entry count with an id, exact decimal total.

    These totals merge across batches (``merge_account_totals``), which is what
    lets the account master be maintained incrementally.
    """
    return (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max("timestamp").alias("last_timestamp"),
            F.count("transaction_id").alias("frequency_count"),
            F.coalesce(F.sum("amount_myr"), F.lit(0)).cast("decimal(38,2)").alias("value_total"),
        )
    )


def merge_account_totals(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch's account totals into earlier ones."""
    return previous.unionByName(batch).groupBy("account_id").agg(
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("frequency_count").cast("bigint").alias("frequency_count"),
        F.sum("value_total").cast("decimal(38,2)").alias("value_total"),
    )


def _metrics(totals: DataFrame, as_of: DataFrame, keep_cents: bool) -> DataFrame:
    return totals.crossJoin(F.broadcast(as_of.select("as_of"))).select(
        "account_id",
        whole_days("last_timestamp", "as_of").alias("recency_days"),
        F.col("frequency_count").cast("bigint").alias("frequency_count"),
        F.col("value_total").cast("double").alias("lifetime_value_myr"),
        *([(F.col("value_total") * 100).cast("long").alias("_cents"), "as_of"] if keep_cents else []),
    )


def rfm_metrics(ledger: DataFrame, keep_cents: bool = False) -> DataFrame:
    """Recency, frequency and monetary value per account (no profile join)."""
    return _metrics(account_totals(ledger), analysis_date(ledger), keep_cents)


def _enrich(metrics: DataFrame, profiles: DataFrame, keep_cents: bool) -> DataFrame:
    joined = left_join_on_key(metrics, profiles.select("account_id", *PROFILE_COLUMNS), "account_id")
    out = joined.select(
        *METRIC_COLUMNS,
        *PROFILE_COLUMNS,
        whole_days(midnight("onboarding_date"), "as_of").alias("account_age_days"),
        F.when(F.col("frequency_count") > 0, F.col("lifetime_value_myr") / F.col("frequency_count")).alias(
            "avg_transaction_value"
        ),
        "_cents",
    )
    return out if keep_cents else out.drop("_cents")


def rfm_enriched(ledger: DataFrame, profiles: DataFrame, keep_cents: bool = False) -> DataFrame:
    """RFM metrics left-joined to profiles, with account age and average transaction value."""
    return _enrich(rfm_metrics(ledger, keep_cents=True), profiles, keep_cents)


def spend_quantile(enriched_with_cents: DataFrame, q: float = 0.75) -> DataFrame:
    """One row (accounts, p75): exact interpolated quantile of lifetime value over all rows.

    The order statistics are found on integral cents; the interpolation is done on
    their double values, as a quantile over the double column would.
    """
    stats = exact_group_quantile(enriched_with_cents, [], "_cents", q)
    lo = F.col("q_lo") / F.lit(100.0)
    hi = F.col("q_hi") / F.lit(100.0)
    frac = F.lit(q) * (F.col("n") - 1).cast("double") - F.floor(F.lit(q) * (F.col("n") - 1).cast("double"))
    return stats.select(F.col("n").alias("accounts"), (lo + frac * (hi - lo)).alias("p75"))


def spend_p75(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: number of account rows and the exact 75th percentile of their lifetime value."""
    return spend_quantile(_materialized_enriched(ledger, profiles))


def approx_spend_p75(ledger: DataFrame, profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: account rows and the 75th percentile of value from a bounded-size sketch."""
    enriched = rfm_enriched(ledger, profiles)
    return enriched.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.percentile_approx("lifetime_value_myr", F.lit(0.75), F.lit(accuracy)).alias("p75"),
    )


def _segment_rules(p75: F.Column) -> dict[str, F.Column]:
    value, recency, age = F.col("lifetime_value_myr"), F.col("recency_days"), F.col("account_age_days")
    return {
        "champion": is_true((value > p75) & (recency <= 14)),
        "new_active": is_true((age < 60) & (recency <= 14)),
        "at_risk_vip": is_true((value > p75) & (recency > 30) & (recency <= 90)),
        "churned": is_true(recency > 90),
    }


def _segment(rules: dict[str, F.Column]) -> F.Column:
    return first_label(
        [
            (rules["churned"], CHURNED),
            (rules["at_risk_vip"], AT_RISK_VIP),
            (rules["new_active"], NEW_ACTIVE),
            (rules["champion"], CHAMPION),
        ],
        STANDARD,
    )


def segment_of(p75: F.Column) -> F.Column:
    """The segment by ``lifetime_value_myr``, ``recency_days`` and ``account_age_days``, above or below the cut-off ``p75``."""
    return _segment(_segment_rules(p75))


def _materialized_enriched(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    shared_root(ledger.sparkSession)
    return rfm_enriched(ledger, profiles, keep_cents=True).checkpoint(eager=True)


def rfm_segments(ledger: DataFrame, profiles: DataFrame, with_p75: bool = False) -> DataFrame:
    """One segment per account row: Churned, At-Risk VIP, New Active, Champion or Standard."""
    return _segments(_materialized_enriched(ledger, profiles), with_p75)


def segments_from_totals(totals: DataFrame, latest_timestamp, profiles: DataFrame) -> DataFrame:
    """Segments from maintained account totals and the latest ledger instant seen (a Python datetime)."""
    spark = totals.sparkSession
    shared_root(spark)
    as_of = spark.range(1).select(
        F.timestamp_add("DAY", F.lit(1), naive_timestamp(latest_timestamp)).alias("as_of")
    )
    enriched = _enrich(_metrics(totals, as_of, keep_cents=True), profiles, keep_cents=True).checkpoint(eager=True)
    return _segments(enriched, False)


def _segments(enriched: DataFrame, with_p75: bool) -> DataFrame:
    p75 = F.broadcast(spend_quantile(enriched).select("p75"))
    rules = _segment_rules(F.col("p75"))
    out = enriched.crossJoin(p75).select(*ENRICHED_COLUMNS, _segment(rules).alias("customer_segment"), "p75")
    return out if with_p75 else out.drop("p75")


def approx_rfm_segments(ledger: DataFrame, profiles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Segments with the top-spender cut-off from a bounded-size quantile sketch (``p75_used``)."""
    enriched = _materialized_enriched(ledger, profiles)
    p75 = F.broadcast(
        enriched.agg(F.percentile_approx("lifetime_value_myr", F.lit(0.75), F.lit(accuracy)).alias("p75_used"))
    )
    rules = _segment_rules(F.col("p75_used"))
    return enriched.crossJoin(p75).select(
        *ENRICHED_COLUMNS, _segment(rules).alias("customer_segment"), "p75_used"
    )


def segment_rule_flags(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per account row, which of the four segment rules hold before precedence picks one."""
    enriched = _materialized_enriched(ledger, profiles)
    p75 = F.broadcast(spend_quantile(enriched).select("p75"))
    rules = _segment_rules(F.col("p75"))
    return enriched.crossJoin(p75).select(
        "account_id", "recency_days", "account_age_days", "lifetime_value_myr",
        *[rules[name].alias(name) for name in ("champion", "new_active", "at_risk_vip", "churned")],
        _segment(rules).alias("customer_segment"),
    )


def profiles_without_ledger_entries(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Profile rows (repeats kept) whose account has no ledger entry at all."""
    seen = ledger.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    with_key = profiles.where(F.col("account_id").isNotNull()).join(seen, "account_id", "left_anti")
    return with_key.select("account_id", *PROFILE_COLUMNS)


def ledger_accounts_without_profile(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per ledger account with no profile: entries, exact total, first and last timestamp."""
    known = profiles.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return (
        ledger.where(F.col("account_id").isNotNull())
        .join(known, "account_id", "left_anti")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.coalesce(F.sum("amount_myr"), F.lit(0)).cast("decimal(38,2)").alias("amount_total"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def segment_channel_city_summary(segments: DataFrame) -> DataFrame:
    """Accounts and spend per (channel, city, segment) from segmented account rows.

    Values are summed as exact two-place decimals (each double is the rounding of one),
    so totals and means do not depend on partitioning.
    """
    exact = F.col("lifetime_value_myr").cast("decimal(38,2)")
    return (
        segments.groupBy("acquisition_channel", "city", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum(exact).alias("_total"),
            F.avg("recency_days").cast("double").alias("recency_avg"),
        )
        .select(
            "acquisition_channel", "city", "customer_segment", "accounts",
            F.col("_total").cast("double").alias("value_total"),
            (F.col("_total").cast("double") / F.col("accounts")).alias("value_avg"),
            "recency_avg",
        )
    )
