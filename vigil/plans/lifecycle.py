"""How customers develop from month to month: moves between segments, and value by intake.

Both reports read the ledger once, as totals per account and month.  Everything after that
works on these totals, so a very busy account is a few rows like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import midnight, whole_days
from vigil.operators.quantiles import exact_group_quantile
from vigil.operators.sequence import previous_in_order
from vigil.plans.customers import segment_of
from vigil.session import shared_root

FIRST_SEEN = "First Seen"


def _month(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """``account_id, month, last_timestamp, entries, value`` for each month in which an account has an entry."""
    return ledger.where(F.col("account_id").isNotNull()).groupBy("account_id", _month("timestamp").alias("month")).agg(
        F.max("timestamp").alias("last_timestamp"), F.count("*").alias("entries"),
        F.coalesce(F.sum("amount_myr"), F.lit(0)).cast("decimal(28,2)").alias("value"),
    )


def monthly_segments(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """The segment of every account at the end of every month with ledger entries, from its first entry on.

    One row per account and month: ``month, account_id, recency_days, account_age_days,
    lifetime_value_myr, customer_segment``.  Each month has its own cut-off for top spenders.
    """
    shared_root(ledger.sparkSession)
    months = ledger.select(_month("timestamp").alias("month")).where("month IS NOT NULL").distinct()
    months = months.agg(F.sort_array(F.collect_set("month")).alias("months"))  # a few per year
    totals = monthly_totals(ledger).where("month IS NOT NULL")
    first = totals.groupBy("account_id").agg(F.min("month").alias("first")).crossJoin(F.broadcast(months))
    grid = first.select("account_id", F.explode("months").alias("month"), "first").where("month >= first").drop("first")
    so_far = Window.partitionBy("account_id").orderBy("month")
    joined = profiles.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("onboarding_date").alias("joined"))
    as_of = midnight(F.add_months("month", 1))
    accounts = grid.join(totals, ["account_id", "month"], "left").select(
        "account_id", "month", F.max("last_timestamp").over(so_far).alias("last_timestamp"),
        (F.sum("value").over(so_far) * 100).cast("long").alias("cents"),
    ).join(joined, "account_id", "left").select(
        "month", "account_id", whole_days("last_timestamp", as_of).alias("recency_days"),
        whole_days(midnight("joined"), as_of).alias("account_age_days"), "cents", (F.col("cents") / 100.0).alias("lifetime_value_myr"),
    ).checkpoint()
    position = F.lit(0.75) * (F.col("n") - 1)
    low, high = F.col("q_lo") / 100.0, F.col("q_hi") / 100.0
    limits = exact_group_quantile(accounts, ["month"], "cents", 0.75).select(
        "month", (low + (position - F.floor(position)) * (high - low)).alias("p75")
    )
    return accounts.join(F.broadcast(limits), "month").select(
        "month", "account_id", "recency_days", "account_age_days", "lifetime_value_myr", segment_of(F.col("p75")).alias("customer_segment")
    )


def segment_migration(segments: DataFrame) -> DataFrame:
    """Accounts and their value by month, segment a month before and segment now, from ``monthly_segments``."""
    before = F.lag("customer_segment").over(Window.partitionBy("account_id").orderBy("month"))
    moves = segments.withColumn("from_segment", F.coalesce(before, F.lit(FIRST_SEEN)))
    return moves.groupBy(F.col("month").alias("month_start"), "from_segment", F.col("customer_segment").alias("to_segment")).agg(
        F.count("*").alias("accounts"), F.sum(F.col("lifetime_value_myr").cast("decimal(28,2)")).cast("double").alias("value_total")
    )


def cohort_value_curves(ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Activity and spend by month for the accounts that joined in one month through one channel.

    An account counts once, with its earliest onboarding date and its first channel in plain
    character order.  Months in which nobody of a cohort is active have no row, and what was
    spent before them stays in ``value_to_date``.
    """
    cohort = ["cohort_month", "acquisition_channel"]
    accounts = profiles.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.min("onboarding_date").alias("joined"), F.min("acquisition_channel").alias("acquisition_channel")
    ).where("joined IS NOT NULL").select("account_id", _month("joined").alias("cohort_month"), "acquisition_channel")
    sizes = accounts.groupBy(*cohort).agg(F.count("*").alias("accounts")).select(F.struct(*cohort).alias("cohort"), "accounts")
    active = monthly_totals(ledger).where("month IS NOT NULL").join(accounts, "account_id").groupBy(*cohort, "month").agg(
        F.count("*").alias("active_accounts"), F.sum("value").alias("value")
    )
    so_far = F.sum("value").over(Window.partitionBy(*cohort).orderBy("month"))
    return active.withColumn("so_far", so_far).join(F.broadcast(sizes), F.struct(*cohort).eqNullSafe(F.col("cohort"))).select(
        *cohort, F.col("month").alias("activity_month"), "accounts", "active_accounts",
        (F.col("active_accounts") / F.col("accounts")).alias("retention"),
        F.col("value").cast("double").alias("value_month"), F.col("so_far").cast("double").alias("value_to_date"),
    )


def churn_return_chances(ledger: DataFrame, horizon_days: int = 90) -> DataFrame:
    """How likely a customer is to come back within ``horizon_days`` after each number of silent days.

    A silence lasts from one entry of an account to its next, or is still open a day after the
    latest entry of all.  Each day's share of returns counts only the silences that were seen
    that long, so accounts that may yet return don't pass for lost.  The result has a row per
    day up to the longest silence, and only these few rows are put in order by one task.
    """
    moments = ledger.where(F.col("account_id").isNotNull() & F.col("timestamp").isNotNull()).select("account_id", "timestamp").distinct()
    ended = previous_in_order(moments, ["account_id"], "timestamp", [], ["timestamp"], bucket_seconds=30 * 86_400).where(
        F.col("prev_timestamp").isNotNull()
    ).select(whole_days("prev_timestamp", "timestamp").alias("days"), F.lit(1).alias("returned"), F.lit(0).alias("still_open"))
    as_of = ledger.agg(F.timestamp_add("DAY", F.lit(1), F.max("timestamp")).alias("as_of"))
    last = moments.groupBy("account_id").agg(F.max("timestamp").alias("timestamp")).crossJoin(F.broadcast(as_of))
    still_open = last.select(whole_days("timestamp", "as_of").alias("days"), F.lit(0).alias("returned"), F.lit(1).alias("still_open"))
    lengths = ended.unionByName(still_open).where("days >= 1").groupBy("days").agg(
        F.sum("returned").alias("returned"), F.sum("still_open").alias("still_open")
    )
    every_day = lengths.agg(F.max("days").alias("longest")).where("longest IS NOT NULL").select(
        F.explode(F.sequence(F.lit(1).cast("long"), "longest")).alias("days"))
    days = every_day.join(lengths, "days", "left").fillna(0)
    longer = Window.orderBy(F.desc("days"))
    ahead = Window.orderBy("days").rowsBetween(0, horizon_days - 1)
    return days.withColumn("reached", F.sum(F.col("returned") + F.col("still_open")).over(longer)).select(
        F.col("days").alias("silent_days"), "reached", "returned", "still_open",
        (1 - F.product(1 - F.col("returned") / F.col("reached")).over(ahead)).alias("return_chance"),
    )
