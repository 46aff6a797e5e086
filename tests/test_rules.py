"""Parsing and business rules on hand-written edge rows.

Every deal, name and amount below is made up for the test.
"""

import datetime as dt
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dealbook.functions import (
    CRORE, as_money, exact_sum, fiscal_year, money_avg, money_sum, rounded, utc_date, utc_timestamp,
)
from dealbook.operators import entities, reports
from tests.helpers import deal, records_frame


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fiscal_year_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 3, 31),), (dt.date(2026, 4, 1),), (dt.date(2000, 1, 15),),
         (dt.date(1999, 4, 1),), (None,)], "d date")
    got = [r.fy for r in df.select(fiscal_year("d").alias("fy")).collect()]
    assert got == ["FY2025-26", "FY2026-27", "FY1999-00", "FY1999-00", None]


def test_dates_and_times_are_strict_and_utc(spark):
    df = spark.createDataFrame(
        [("2026-04-01T02:00:00+05:30",), ("2026-03-31",), ("junk",), ("",), ("2026",),
         ("2026-4-1",), ("31/03/2026",), ("2026-02-30",), ("2026-06-01T10:00:00Z",),
         ("2026-06-01T10:00:00",), (None,)], "s string")
    rows = df.select(utc_date("s").alias("d"), utc_timestamp("s").alias("t")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 3, 31), dt.date(2026, 3, 31), None, None, None,
                                   None, None, None, dt.date(2026, 6, 1), None, None]
    assert rows[0].t == dt.datetime(2026, 3, 31, 20, 30)
    assert rows[8].t == dt.datetime(2026, 6, 1, 10, 0)
    assert rows[1].t is None


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-04-01T02:00:00+05:30",)], "s string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.add(df.select(utc_timestamp("s").alias("t")).first().t)
        assert seen == {dt.datetime(2026, 3, 31, 20, 30)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_currency_conversion_divides_and_guards_zero(spark):
    recs = records_frame(spark, [
        deal("1", Amount=1100, Exchange_Rate=0.011),
        deal("2", Amount=500, Exchange_Rate=0),
        deal("3", Amount=500),
        deal("4", Amount=7, Exchange_Rate=2),
        deal("5", Amount="12.5", Exchange_Rate=1, Probability="50.0"),
        deal("6", Amount="1d", Exchange_Rate=1),
    ])
    got = {r.id: r for r in entities.deals(recs).collect()}
    assert round(got["1"].amount_inr, 2) == 100000.00
    assert got["2"].amount_inr is None and got["3"].amount_inr is None
    assert got["4"].amount_inr == 3.5
    assert got["5"].amount_original == 12.5 and got["5"].probability == 50.0
    assert got["6"].amount_original is None


def test_null_stage_has_null_flags_and_no_open_pipeline_row(spark):
    recs = records_frame(spark, [deal("1", Stage=None, Amount=10, Exchange_Rate=1),
                                 deal("2", Stage="OnHold", Amount=10, Exchange_Rate=1)])
    d = entities.deals(recs)
    row = one(d.where(F.col("id") == "1"))
    assert (row.is_won, row.is_lost, row.is_open, row.stage_order) == (None, None, None, 999)
    assert [r.stage for r in reports.open_pipeline(d).collect()] == ["OnHold"]


def test_two_demo_rows_in_the_funnel(spark):
    recs = records_frame(spark, [
        deal("1", Stage="Demo (Pipleline)", Pipeline="P", Amount=1, Exchange_Rate=1),
        deal("2", Stage="Demo", Pipeline="P", Amount=1, Exchange_Rate=1)])
    rows = reports.open_pipeline(entities.deals(recs)).collect()
    assert sorted((r.stage, r.stage_order) for r in rows) == [("Demo", 30), ("Demo", 999)]


def test_undated_won_deal_counts_in_totals_but_not_bookings(spark):
    recs = records_frame(spark, [
        deal("1", Stage="Closed Won", Pipeline="P", Amount=100, Exchange_Rate=1,
             Closing_Date="2026-05-01", Owner={"name": "A", "id": "u1"}),
        deal("2", Stage="Closed Won", Pipeline="P", Amount=50, Exchange_Rate=1,
             Owner={"name": "A", "id": "u1"})])
    d = entities.deals(recs)
    assert one(reports.bookings_fiscal(d)).deals_won == 1
    assert one(reports.pipeline_totals(d)).won == 2
    assert one(reports.rep_performance(d)).deals_won == 2
    assert one(reports.rep_performance_by_year(d)).deals_won == 1


def test_rep_without_wins_has_null_revenue_and_sorts_last(spark):
    recs = records_frame(spark, [
        deal("1", Stage="Closed Won", Amount=100, Exchange_Rate=1, Owner={"name": "A", "id": "a"}),
        deal("2", Stage="Trial", Amount=100, Exchange_Rate=1, Owner={"name": "B", "id": "b"})])
    rows = reports.rep_performance(entities.deals(recs)).collect()
    assert [r.owner_name for r in rows] == ["A", "B"]
    assert rows[1].deals_won == 0 and rows[1].revenue_inr is None


def test_monthly_total_sums_rounded_track_values(spark):
    recs = records_frame(spark, [
        deal("1", Stage="Closed Won", Pipeline="A", Amount=0.004, Exchange_Rate=1,
             Closing_Date="2026-05-01"),
        deal("2", Stage="Closed Won", Pipeline="B", Amount=0.004, Exchange_Rate=1,
             Closing_Date="2026-05-02")])
    assert one(reports.bookings_monthly_total(entities.deals(recs))).revenue_inr == 0.0


def test_money_sum_uses_exact_binary_values(spark):
    # 0.015 is stored as 0.01499999999999999944..., so it rounds down exactly.
    recs = records_frame(spark, [deal("1", Stage="Closed Won", Amount=0.015, Exchange_Rate=1,
                                      Closing_Date="2026-05-01")])
    assert one(reports.bookings_fiscal(entities.deals(recs))).revenue_inr == 0.01


@pytest.mark.parametrize("amounts", [
    [1e17, 0.1, -0.3], [1e17, -1e17, 0.015], [1e300, 5.0], [65536.0, -0.125], [-65536.0, 0.125], [32768.0, 32767.995],
    [-0.005, -0.125], [9.9e15, 0.25, 1 / 3], [5e-324, 1e-9, 0.00499], [123456789.12] * 7, [0.0], []])
def test_sums_of_any_size_equal_exact_fractions(spark, amounts):
    def cents(x: Fraction) -> float:
        return float(Fraction((1 if x >= 0 else -1) * ((abs(x) * 200 + 1) // 2), 100))

    rows = spark.createDataFrame([(x,) for x in [None, *amounts]], "x double")
    total = sum(map(Fraction, amounts))
    got = rows.agg(money_sum("x"), money_sum("x", CRORE), money_avg("x"), as_money(rounded(exact_sum("x")))).first()
    want = [cents(total), cents(total / CRORE), cents(total / len(amounts)), cents(total)] if amounts else [None] * 4
    assert list(got) == (pytest.approx(want, rel=1e-15) if max(amounts, default=0) > 1e20 else want)


def test_huge_deal_appears_in_reports(spark):
    for amount in (1e17, 1e300):
        deals = entities.deals(records_frame(spark, [
            deal(str(i), Stage=stage, Pipeline="A", Amount=amount, Exchange_Rate=1, Probability=50, Closing_Date="2026-05-01")
            for i, stage in enumerate(("Closed Won", "Trial"))]))
        assert one(reports.bookings_monthly_total(deals)).revenue_inr == pytest.approx(amount)
        assert one(reports.bookings_fiscal_crores(deals)).revenue_cr == pytest.approx(amount / CRORE)
        assert one(reports.open_pipeline(deals)).weighted_inr == pytest.approx(amount / 2)
        assert one(reports.pipeline_totals(deals)).won_inr == pytest.approx(amount)


def test_open_deal_without_probability_weighs_zero(spark):
    recs = records_frame(spark, [deal("1", Stage="Trial", Amount=100, Exchange_Rate=1)])
    row = one(reports.open_pipeline(entities.deals(recs)))
    assert (row.value_inr, row.weighted_inr) == (100.0, 0.0)


def test_activity_subject_and_date_fall_back(spark):
    recs = records_frame(spark, [
        ("Events", "e1", {"id": "e1", "Event_Title": "Demo day",
                          "Start_DateTime": "2026-09-01T02:20:20+05:30"}, None, False),
        ("Tasks", "t1", {"id": "t1", "Subject": "", "Event_Title": "x", "Due_Date": "junk",
                         "Call_Start_Time": "2026-01-02T00:00:00+00:00"}, None, False)])
    got = {r.id: r for r in entities.activities(recs).collect()}
    assert got["e1"].subject == "Demo day" and got["e1"].activity_date == dt.date(2026, 8, 31)
    assert got["t1"].subject == "" and got["t1"].activity_date == dt.date(2026, 1, 2)


def test_text_is_kept_exactly(spark):
    name = "  Zürich – \"Q\", ltd\nline2 "
    recs = records_frame(spark, [deal("1", Deal_Name=name)])
    assert one(entities.deals(recs)).deal_name == name


def test_lead_conversion_flag_defaults_to_false(spark):
    recs = records_frame(spark, [("Leads", "1", {"id": "1"}, None, False),
                                 ("Leads", "2", {"id": "2", "Converted__s": True}, None, False),
                                 ("Leads", "3", {"id": "3", "Converted__s": None}, None, False)])
    got = {r.id: r.is_converted for r in entities.leads(recs).collect()}
    assert got == {"1": False, "2": True, "3": False}


def test_deleted_rows_are_not_typed(spark):
    recs = records_frame(spark, [("Deals", "1", {"id": "1"}, None, True),
                                 ("Deals", "2", {"id": "2"}, None, False)])
    assert [r.id for r in entities.deals(recs).collect()] == ["2"]


def test_trailing_newline_is_no_date(spark):
    from dealbook.functions.parsing import utc_date
    df = spark.createDataFrame([("2026-05-01\n",), ("2026-05-01",)], "d string")
    assert [r[0] is None for r in df.select(utc_date("d")).collect()] == [True, False]


def test_adhoc_sql_refuses_statements_that_write(spark, scratch):
    from dealbook.plans.catalog import adhoc_sql
    assert adhoc_sql(spark, {}, {}, "WITH a AS (SELECT 1 AS x) SELECT x FROM a ORDER BY x -- done").first().x == 1
    assert adhoc_sql(spark, {}, {}, "SELECT ';' AS x;\n").first().x == ";"
    for start in ("WITH a AS (SELECT 1 AS x)", "FROM (SELECT 1 AS x) a"):
        with pytest.raises(ValueError):
            adhoc_sql(spark, {}, {}, f"{start} INSERT OVERWRITE DIRECTORY '{scratch}/none' USING parquet SELECT 1 AS x")
    assert not os.path.exists(f"{scratch}/none")
