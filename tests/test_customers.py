import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import ledger_df, profiles_df
from vigil.plans import customers

LAST = dt.datetime(2025, 12, 30, 8, 0)
AS_OF = LAST + dt.timedelta(days=1)


def entry(account, ts, amount="10.00", tid="t"):
    return (tid, account, ts, "Card Swipe", None if amount is None else Decimal(amount))


def test_recency_floors_elapsed_days(spark):
    rows = [entry("A", LAST), entry("B", dt.datetime(2025, 12, 29, 20, 0))]
    got = {r["account_id"]: r["recency_days"] for r in customers.rfm_metrics(ledger_df(spark, rows)).collect()}
    assert got == {"A": 1, "B": 1}


def test_analysis_date_keeps_time_of_day(spark):
    row = customers.analysis_date(ledger_df(spark, [entry(None, LAST), entry("A", LAST - dt.timedelta(days=3))])).first()
    assert row["latest_timestamp"] == LAST and row["as_of"] == AS_OF


def test_all_missing_ids_and_amounts(spark):
    rows = [entry("A", LAST, amount=None, tid=None), entry("A", LAST, amount=None, tid=None)]
    r = customers.rfm_enriched(ledger_df(spark, rows), profiles_df(spark, [])).first()
    assert (r["frequency_count"], r["lifetime_value_myr"], r["avg_transaction_value"]) == (0, 0.0, None)


def test_exact_decimal_sum_under_any_partitioning(spark):
    rows = [entry("A", LAST, "0.10"), entry("A", LAST, "0.20")]
    for parts in (1, 2):
        df = ledger_df(spark, rows).repartition(parts)
        assert customers.rfm_metrics(df).first()["lifetime_value_myr"] == 0.3


def test_p75_interpolates(spark):
    rows = [entry(f"A{i}", LAST, v) for i, v in enumerate(["100.00", "200.00", "300.00", "400.00"])]
    row = customers.spend_p75(ledger_df(spark, rows), profiles_df(spark, [])).first()
    assert (row["accounts"], row["p75"]) == (4, 325.0)


def test_age_can_be_negative(spark):
    # as_of is 2025-12-31 12:00; onboarding at midnight twelve hours later.
    profiles = profiles_df(spark, [("A", "KL", "Referral", dt.date(2026, 1, 1))])
    r = customers.rfm_enriched(ledger_df(spark, [entry("A", dt.datetime(2025, 12, 30, 12, 0))]), profiles).first()
    assert r["account_age_days"] == -1


def test_segment_precedence(spark):
    # Three low spenders keep p75 below the top spenders' value.
    old = dt.date(2025, 1, 1)
    rows, profiles = [], []
    for i, recency in enumerate([14, 15, 30, 31, 90, 91]):
        rows += [entry(f"T{i}", AS_OF - dt.timedelta(days=recency, hours=1), "9000.00")]
        profiles.append((f"T{i}", "KL", "Referral", old))
    rows += [entry("Z", LAST, "1.00"), entry("Y", LAST - dt.timedelta(days=200), "1.00")]
    rows += [entry(f"L{i}", LAST - dt.timedelta(days=100), "2.00") for i in range(40)]
    profiles += [("NEW", "KL", "Referral", dt.date(2025, 11, 2)), ("OLD", "KL", "Referral", dt.date(2025, 11, 1))]
    rows += [entry("NEW", LAST, "9000.00"), entry("OLD", LAST, "9000.00")]
    seg = {r["account_id"]: r["customer_segment"] for r in
           customers.rfm_segments(ledger_df(spark, rows), profiles_df(spark, profiles)).collect()}
    assert [seg[f"T{i}"] for i in range(6)] == [
        "Champion", "Standard", "Standard", "At-Risk VIP", "At-Risk VIP", "Churned"]
    assert seg["NEW"] == "New Active" and seg["OLD"] == "Champion"


def test_duplicate_profiles_repeat_accounts(spark):
    profiles = profiles_df(spark, [("A", "KL", "Referral", dt.date(2025, 1, 1)),
                                   ("A", "Ipoh", "Referral", dt.date(2025, 1, 1))])
    out = customers.rfm_segments(ledger_df(spark, [entry("A", LAST), entry("B", LAST)]), profiles)
    assert sorted(r["account_id"] for r in out.collect()) == ["A", "A", "B"]
    assert out.where(F.col("account_id") == "B").first()["account_age_days"] is None
