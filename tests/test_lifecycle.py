"""Monthly customer reports on hand-worked, made-up ledgers."""

import datetime as dt
from decimal import Decimal

from builders import ledger_df, profiles_df

from vigil.plans import lifecycle


def entry(number, account, month, day=1, amount="10.00"):
    return (f"t{number}", account, dt.datetime(2025, month, day), "Top-Up", Decimal(amount))


def test_cohort_with_an_empty_month(spark):
    ledger = ledger_df(spark, [
        entry(1, "A", 1), entry(2, "A", 1), entry(3, "B", 1, amount="5.50"), entry(4, "A", 3, amount="1.00"), entry(5, "X", 2),
        ("t6", "C", dt.datetime(2025, 2, 1), None, None),
    ])
    profiles = profiles_df(spark, [
        ("A", None, "Referral", dt.date(2025, 1, 9)), ("A", None, "Ads", dt.date(2025, 2, 9)), ("B", None, "Ads", dt.date(2025, 1, 31)),
        ("D", None, "Ads", dt.date(2025, 1, 2)), ("C", None, None, dt.date(2025, 1, 2)), ("X", None, "Ads", None),
    ])
    found = {(r["acquisition_channel"], r["activity_month"].month): tuple(r)[3:] for r in lifecycle.cohort_value_curves(ledger, profiles).collect()}
    assert found == {
        ("Ads", 1): (3, 2, 2 / 3, 25.5, 25.5), ("Ads", 3): (3, 1, 1 / 3, 1.0, 26.5), (None, 2): (1, 1, 1.0, 0.0, 0.0),
    }


def test_every_month_counts_all_accounts_seen_so_far(spark):
    ledger = ledger_df(spark, [entry(1, "A", 1), entry(2, "B", 2, amount="99.00"), entry(3, "A", 6), (None, None, dt.datetime(2025, 8, 1), None, None)])
    segments = lifecycle.monthly_segments(ledger, profiles_df(spark, [("B", None, None, dt.date(2025, 2, 1))]))
    moves = {(r["month_start"].month, r["from_segment"], r["to_segment"]): (r["accounts"], r["value_total"])
             for r in lifecycle.segment_migration(segments).collect()}
    assert moves == {
        (1, "First Seen", "Standard"): (1, 10.0), (2, "Standard", "Standard"): (1, 10.0), (2, "First Seen", "Standard"): (1, 99.0),
        (6, "Standard", "Standard"): (1, 20.0), (6, "Standard", "Churned"): (1, 99.0),
        (8, "Standard", "Churned"): (1, 20.0), (8, "Churned", "Churned"): (1, 99.0),
    }
