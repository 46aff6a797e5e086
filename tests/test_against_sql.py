"""Each job equals its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from dealbook.operators import analyses_sql, entities_sql, reports_sql
from dealbook.plans import jobs
from dealbook.sources import sources_sql
from tests.oracle import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

SQL_MODULES = (entities_sql, reports_sql, analyses_sql, sources_sql)

CHECKED = [
    "typed_deals", "typed_deal_history", "typed_leads", "typed_accounts", "typed_contacts",
    "typed_activities", "typed_campaigns", "typed_marketing_expense", "typed_users",
    "snapshot_rows", "bookings_monthly", "bookings_fiscal", "bookings_monthly_total",
    "bookings_monthly_one_track", "bookings_fiscal_crores", "seasonality",
    "open_deals_by_stage", "funnel_crores_one_track", "track_totals", "rep_performance",
    "rep_performance_by_year", "rep_leaderboard", "undated_deals_by_stage",
    "open_value_history", "snapshot_depth", "snapshot_summary", "sync_status",
    "won_reconciliation", "currency_reconciliation", "fiscal_tag_mismatch",
    "seasonality_share", "fiscal_pacing", "deal_size_distribution", "account_industry_mix",
    "account_bookings", "stage_velocity", "stage_transition_counts", "lead_quality",
    "lead_conversion_by_month", "activity_coverage", "resolve_owners",
    "snapshot_day_changes", "data_quality_report", "live_records", "module_census",
    "field_catalog", "field_profile", "ingest_record_pages", "ingest_delete_pages",
    "ingest_user_pages", "land_records_envelope", "campaign_performance",
    "expense_by_channel", "stage_mix_history", "stale_open_deals",
    "lead_source_revenue", "snapshot_outcomes", "active_subscriptions", "bookings_forecast",
    "customer_retention",
]

ORDERED = {"bookings_fiscal", "bookings_monthly_total", "bookings_monthly_one_track",
           "bookings_fiscal_crores", "seasonality", "open_value_history", "sync_status",
           "seasonality_share", "fiscal_pacing", "snapshot_day_changes", "customer_retention"}
JSON_TEXT = {"ingest_record_pages", "ingest_user_pages", "land_records_envelope"}


def expected_sql(name):
    for module in SQL_MODULES:
        sql = getattr(module, f"{name.upper()}_SQL", None)
        if sql is not None:
            return sql
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_expected_sql(spark, folder, name):
    got = rows_of_spark(getattr(jobs, name)(spark, folder), json_cols=name in JSON_TEXT)
    want = rows_of_duck(duck(folder), expected_sql(name), json_cols=name in JSON_TEXT)
    assert_same_rows(got, want, ordered=name in ORDERED)
