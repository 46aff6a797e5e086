"""Customers over time and leads of known accounts, on made-up rows."""

import datetime as dt
import random

import pytest

from dealbook.operators.analyses import bookings_forecast
from dealbook.operators.customers import customer_retention, leads_of_known_accounts


def within_one_edit(a, b):
    """0 or 1 edits, None if more, by trying where both differ first."""
    if a == b:
        return 0
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return 1 if a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:] else None


def edited(rng, name):
    i, new = rng.randrange(len(name) + 1), rng.choice("abü ")
    return rng.choice([name[:i] + new + name[i:], name[:i] + name[i + 1:], name[:i] + new + name[i + 1:]])


@pytest.mark.parametrize("long_name", [5, 256])
def test_leads_find_all_accounts_within_one_edit(spark, long_name):
    rng = random.Random(1)
    known = ["Acme", "a", "b", "", " ", None, "Caf\u00e9 Zorg", "x" * 255, "y" * 256, "z" * 257, "\u00a0Two\u2003 words ", "\U0001f600 Ltd"]
    known += ["".join(rng.choices("abü ", k=rng.randint(1, 8))) for _ in range(60)]
    companies = known + [edited(rng, n) for n in known if n for _ in range(4)] + [n.upper() for n in known if n] + ["Acme"] * 30
    leads = [(f"l{i}", c, i % 7 == 0) for i, c in enumerate(companies)]
    accounts = [(f"a{i}", n, None) for i, n in enumerate([*known, "ACME"])]
    found = leads_of_known_accounts(spark.createDataFrame(leads, "id string, company string, is_converted boolean"),
                                    spark.createDataFrame(accounts, "id string, account_name string, owner_name string"),
                                    long_name).collect()

    def plain(name):
        return " ".join((name or "").lower().split())

    want = {(i, a): within_one_edit(plain(c), plain(n)) for i, c, converted in leads if not converted and plain(c)
            for a, n, _ in accounts if plain(n)}
    assert len(found) == len({(r.lead_id, r.account_id) for r in found})
    assert {(r.lead_id, r.account_id): r.edits for r in found} == {k: v for k, v in want.items() if v is not None}


def test_customers_leave_and_return(spark):
    day = dt.date
    rows = [("a", day(2024, 4, 1), day(2025, 3, 31), 10.0), ("a", day(2026, 4, 1), day(2026, 4, 1), 5.0),
            ("b", day(2024, 1, 1), day(2025, 4, 1), None), ("b", day(2024, 4, 2), day(2025, 3, 30), 7.0),
            (None, day(2020, 1, 1), day(2020, 2, 1), 1.0), ("c", day(2021, 2, 1), day(2021, 1, 1), 1.0)]
    deals = spark.createDataFrame([(True, *r) for r in rows], "is_won boolean, account_id string, subscription_start_date date, "
                                  "subscription_end_date date, amount_inr double")
    assert [tuple(r) for r in customer_retention(deals).collect()] == [
        ("FY2023-24", 0, 0, 0, 2, 0, None, None), ("FY2024-25", 2, 1, 1, 0, 0, 10.0, None),
        ("FY2025-26", 1, 0, 1, 1, 1, None, None), ("FY2026-27", 1, 0, 1, 0, 0, 5.0, None)]
    assert customer_retention(deals.limit(0)).collect() == []


def test_forecast_counts_a_deal_once_per_stage(spark):
    deals = spark.createDataFrame(
        [("w", "FY1", None, "Won", True, False, False, 1.0, None), ("l", "FY1", None, "Lost", False, True, False, 1.0, None),
         ("o", "FY2", None, "Trial", False, False, True, 100.0, 10.0), ("p", "FY2", None, "Demo", False, False, True, 50.0, None)],
        "id string, fiscal_year string, pipeline string, stage string, is_won boolean, is_lost boolean, is_open boolean, "
        "amount_inr double, probability double")
    shown = [("w", None, "Trial")] * 3 + [("l", None, "Trial"), ("o", None, "Trial"), ("o", None, "Demo")]
    snapshots = spark.createDataFrame(shown, "deal_id string, pipeline string, stage string")
    assert [tuple(r) for r in bookings_forecast(deals, snapshots).collect()] == [("FY2", None, 2, 10.0, 50.0, 1)]
