"""Runnable jobs: one function per report or job, taking a session and a table folder.

Each function reads the stored tables it needs from ``folder`` (see
:mod:`dealbook.sources.tables`), applies the library's DataFrame functions and
returns the result DataFrame without collecting it.  Jobs that write (merges,
snapshots, exports) write under a fresh folder below ``output`` or the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
Keyword arguments carry the report parameters with their usual defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealbook.config import DEFAULT_CONFIG
from dealbook.operators import analyses, customers, entities, history, links, people, reports, sync
from dealbook.operators.reports import BOOKED
from dealbook.operators.snapshots import parse_as_of
from dealbook.plans import catalog, exports, refresh
from dealbook.plans.store import TableStore, new_run_folder
from dealbook.sources import pages, records as record_scans
from dealbook.sources.tables import SYNC_STATE_SCHEMA, CrmTables
from dealbook.streaming import sync_stream


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: UTC for any time rendered as text."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _tables(spark: SparkSession, folder: str) -> CrmTables:
    return CrmTables(prepare(spark), folder)


# Deal columns each report reads; the payload parse is limited to their keys.
OPEN_FUNNEL = ["is_open", "pipeline", "stage", "stage_order", "amount_inr", "probability"]
TRACKS = ["pipeline", "is_won", "is_open", "amount_inr"]
REPS = ["owner_name", "fiscal_year", "is_won", "is_open", "amount_inr"]
ACCOUNTS = ["account_id", "is_won", "is_open", "amount_inr"]


def _deals(spark, folder, columns=None) -> DataFrame:
    return entities.deals(_tables(spark, folder).records, columns=columns)


# Typed entity tables

def typed_deals(spark: SparkSession, folder: str) -> DataFrame:
    return _deals(spark, folder)


def typed_deal_history(spark: SparkSession, folder: str) -> DataFrame:
    return entities.deal_history(_tables(spark, folder).records)


def typed_leads(spark: SparkSession, folder: str) -> DataFrame:
    return entities.leads(_tables(spark, folder).records)


def typed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return entities.accounts(_tables(spark, folder).records)


def typed_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return entities.contacts(_tables(spark, folder).records)


def typed_activities(spark: SparkSession, folder: str) -> DataFrame:
    return entities.activities(_tables(spark, folder).records)


def typed_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return entities.campaigns(_tables(spark, folder).records)


def typed_marketing_expense(spark: SparkSession, folder: str) -> DataFrame:
    return entities.marketing_expense(_tables(spark, folder).records)


def typed_users(spark: SparkSession, folder: str) -> DataFrame:
    return entities.users(_tables(spark, folder).users)


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return entities.pipeline_snapshot(_tables(spark, folder).snapshots)


# Record scans

def live_records(spark: SparkSession, folder: str,
                 modules=("Tasks", "Calls", "Events")) -> DataFrame:
    return record_scans.live_records(_tables(spark, folder).records, list(modules))


def field_catalog(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return record_scans.field_catalog(_tables(spark, folder).records, limit)


def module_census(spark: SparkSession, folder: str, expected=None) -> DataFrame:
    expected = list(expected or (*DEFAULT_CONFIG.modules, "Quotes"))
    return record_scans.module_census(_tables(spark, folder).records, expected)


def field_profile(spark: SparkSession, folder: str, module: str = "Deals",
                  fields=("Created_Time", "Lost_Reason", "Financial_Year")) -> DataFrame:
    return record_scans.field_profile(_tables(spark, folder).records, module, list(fields))


# Reports

def bookings_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bookings_monthly(_deals(spark, folder, BOOKED))


def bookings_fiscal(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bookings_fiscal(_deals(spark, folder, BOOKED))


def bookings_monthly_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bookings_monthly_total(_deals(spark, folder, BOOKED))


def bookings_monthly_one_track(spark: SparkSession, folder: str,
                               track: str = "Advisory") -> DataFrame:
    return reports.bookings_monthly_for_pipeline(_deals(spark, folder, BOOKED), track)


def bookings_fiscal_crores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bookings_fiscal_crores(_deals(spark, folder, BOOKED))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonality(_deals(spark, folder, BOOKED))


def open_deals_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_pipeline(_deals(spark, folder, OPEN_FUNNEL))


def funnel_crores_one_track(spark: SparkSession, folder: str,
                            track: str = "Platform") -> DataFrame:
    return reports.pipeline_funnel(_deals(spark, folder, OPEN_FUNNEL), track)


def track_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pipeline_totals(_deals(spark, folder, TRACKS))


def rep_performance(spark: SparkSession, folder: str, fiscal_year: str | None = None) -> DataFrame:
    return reports.rep_performance(_deals(spark, folder, REPS), fiscal_year)


def rep_performance_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_performance_by_year(_deals(spark, folder, REPS))


def rep_leaderboard(spark: SparkSession, folder: str, fiscal_year: str = "FY2025-26") -> DataFrame:
    return reports.rep_leaderboard(_deals(spark, folder, REPS), fiscal_year)


def undated_deals_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.undated_deals_by_stage(_deals(spark, folder, ["closing_date", "stage"]))


def open_value_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pipeline_history(_tables(spark, folder).snapshots)


def snapshot_depth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.snapshot_depth(_tables(spark, folder).snapshots)


def snapshot_summary(spark: SparkSession, folder: str, as_of: str = "2027-01-04") -> DataFrame:
    return reports.snapshot_summary(_tables(spark, folder).snapshots, parse_as_of(as_of))


def sync_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sync_status(_tables(spark, folder).sync_state)


# Analyses

def won_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.won_reconciliation(_deals(spark, folder, BOOKED))


def currency_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.currency_reconciliation(
        _deals(spark, folder, ["currency", "amount_original", "amount_inr"]))


def fiscal_tag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.fiscal_tag_mismatch(_deals(spark, folder, ["fiscal_year_field", "fiscal_year"]))


def seasonality_share(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.seasonality_share(_deals(spark, folder, BOOKED))


def fiscal_pacing(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.fiscal_pacing(_deals(spark, folder, BOOKED))


def deal_size_distribution(spark: SparkSession, folder: str,
                           edges=analyses.DEFAULT_SIZE_EDGES) -> DataFrame:
    return analyses.deal_size_distribution(_deals(spark, folder, BOOKED), edges)


def deal_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.deal_size_quantiles(_deals(spark, folder, BOOKED))


def account_industry_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analyses.account_industry_mix(entities.deals(t.records, columns=ACCOUNTS),
                                         entities.accounts(t.records, columns=["id", "industry"]))


def account_bookings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analyses.account_bookings(entities.deals(t.records, columns=ACCOUNTS),
                                     entities.accounts(t.records, columns=["id", "account_name"]))


def stage_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.stage_velocity(entities.deal_history(
        _tables(spark, folder).records, columns=["deal_id", "stage_raw", "stage_duration_days"]))


def stage_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.stage_transition_counts(entities.deal_history(
        _tables(spark, folder).records, columns=["deal_id", "stage_raw", "moved_to"]))


def lead_quality(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.lead_quality(entities.leads(
        _tables(spark, folder).records, columns=["lead_source", "lead_status", "is_converted"]))


def lead_conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.lead_conversion_by_month(entities.leads(
        _tables(spark, folder).records, columns=["created_month", "is_converted"]))


def activity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analyses.activity_coverage(entities.activities(t.records, columns=["owner_name", "activity_type"]),
                                      entities.users(t.users))


def resolve_owners(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analyses.resolve_owners(entities.deals(t.records, columns=["id", "owner_id", "owner_name"]),
                                   entities.users(t.users))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.campaign_performance(entities.campaigns(_tables(spark, folder).records))


def expense_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.expense_by_channel(
        entities.marketing_expense(_tables(spark, folder).records))


def stage_mix_history(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.stage_mix_history(_tables(spark, folder).snapshots)


def stale_open_deals(spark: SparkSession, folder: str, as_of: str = "2027-01-05",
                     days: int = 30) -> DataFrame:
    deals = _deals(spark, folder, ["is_open", "owner_name", "stage", "last_activity_time",
                                   "amount_inr"])
    return analyses.stale_open_deals(deals, as_of, days)


def snapshot_day_changes(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.snapshot_day_changes(_tables(spark, folder).snapshots)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return analyses.data_quality_report(
        t.records,
        entities.deals(t.records, columns=["stage", "stage_order", "closing_date",
                                           "closing_date_text", "amount_original", "amount_inr",
                                           "fiscal_year_field", "fiscal_year"]),
        entities.leads(t.records, columns=["lead_status"]))


# Landed pages

def lead_source_revenue(spark: SparkSession, folder: str) -> DataFrame:
    leads = entities.leads(_tables(spark, folder).records,
                           columns=["lead_source", "is_converted", "converted_deal_id"])
    return analyses.lead_source_revenue(leads, _deals(spark, folder, ["id", "is_won", "amount_inr"]))


def snapshot_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    deals = _deals(spark, folder, ["id", "is_won", "is_lost", "is_open", "amount_inr"])
    return analyses.snapshot_outcomes(_tables(spark, folder).snapshots, deals)


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.active_subscriptions(_deals(spark, folder, [
        "is_won", "subscription_start_date", "subscription_end_date", "amount_inr"]))


def bookings_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What the open deals should bring in, by the win rates of past snapshots."""
    deals = _deals(spark, folder, ["id", "fiscal_year", "pipeline", "stage", "is_won", "is_lost", "is_open",
                                   "amount_inr", "probability"])
    return analyses.bookings_forecast(deals, _tables(spark, folder).snapshots)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How well subscription customers are kept, per fiscal year."""
    return customers.customer_retention(_deals(spark, folder, [
        "is_won", "account_id", "subscription_start_date", "subscription_end_date", "amount_inr"]))


def leads_of_known_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Unconverted leads whose company is an account already, typing errors allowed."""
    records = _tables(spark, folder).records
    return customers.leads_of_known_accounts(entities.leads(records, columns=["id", "company", "is_converted"]),
                                             entities.accounts(records, columns=["id", "account_name", "owner_name"]))


def ingest_record_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.ingest_record_pages(_tables(spark, folder).landed_pages)


def ingest_delete_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.ingest_delete_pages(_tables(spark, folder).landed_pages)


def ingest_user_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.ingest_user_pages(_tables(spark, folder).user_pages)


def land_records_envelope(spark: SparkSession, folder: str) -> DataFrame:
    rows = pages.ingest_record_pages(_tables(spark, folder).landed_pages, with_fetched_at=True)
    return pages.land_records(rows)


# Merge steps

def select_delta(spark: SparkSession, folder: str, full: bool = False) -> DataFrame:
    t = _tables(spark, folder)
    landed = pages.land_records(pages.ingest_record_pages(t.landed_pages, with_fetched_at=True))
    return sync.select_delta(landed, t.sync_state, full)


def upsert_records(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    landed = pages.land_records(pages.ingest_record_pages(t.landed_pages, with_fetched_at=True))
    return sync.upsert_records(t.records, landed)


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sync.apply_deletes(t.records, pages.ingest_delete_pages(t.landed_pages))


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sync.upsert_users(t.users, pages.ingest_user_pages(t.user_pages, with_fetched_at=True)).drop("arrival")


# Jobs that write

def _store(spark: SparkSession, folder: str, job: str, output: str | None):
    store = TableStore(prepare(spark), new_run_folder(spark, job, output))
    return refresh.seed_store(store, folder)


def merged_store(spark: SparkSession, folder: str, job: str, output: str | None = None) -> TableStore:
    """A new store with every landed run merged into the stored records."""
    store = _store(spark, folder, job, output)
    refresh.merge_runs(store, refresh.Landing.from_folder(spark, folder))
    return store


def delta_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge every landed run into the stored records; returns the new records version."""
    return refresh.records(merged_store(spark, folder, "delta_merge", output))


def sync_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge every landed run; returns the per-run, per-module report."""
    return refresh.run_report(merged_store(spark, folder, "sync_report", output))


def full_resync(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Re-merge every landed run ignoring watermarks; every module reports as a full pull."""
    return refresh.run_report(merged_store(spark, folder, "full_resync", output), full=True)


def advance_sync_state(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge every landed run (data first), then return the advanced sync state."""
    store = merged_store(spark, folder, "advance_sync_state", output)
    return store.read("sync_state", SYNC_STATE_SCHEMA).orderBy("module")


def daily_refresh(spark: SparkSession, folder: str, run_id: int = 1, as_of: str = "2027-01-05",
                  output: str | None = None) -> DataFrame:
    """The daily job for one landed run; returns that run's sync report."""
    store = _store(spark, folder, "daily_refresh", output)
    return refresh.daily_refresh(store, refresh.Landing.from_folder(spark, folder), run_id, as_of)


def refresh_modules(spark: SparkSession, folder: str, run_id: int = 1, as_of: str = "2027-01-05",
                    modules=("Accounts", "Deals", "Notes"), full: bool = True, output: str | None = None) -> DataFrame:
    """The daily job for some modules only; returns the state of every module afterwards."""
    store = _store(spark, folder, "refresh_modules", output)
    report = refresh.daily_refresh(store, refresh.Landing.from_folder(spark, folder), run_id, as_of,
                                   modules=modules, full=full)
    return refresh.module_status(store, report)


def _versions(spark, folder, job, output) -> TableStore:
    store = _store(spark, folder, job, output)
    refresh.keep_versions(store, refresh.Landing.from_folder(spark, folder))
    return store


def record_versions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every version that records had across the landed runs, written as a table."""
    return _versions(spark, folder, "record_versions", output).read("record_versions").select(history.VERSION_COLUMNS)


def field_changes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Which field of which record each landed run changed, written as a table."""
    store = _versions(spark, folder, "field_changes", output)
    store.write("field_changes", history.field_changes(store.read("record_versions")))
    return store.read("field_changes")


def bookings_bridge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How the landed runs changed each fiscal year's bookings: deals added, removed and revalued."""
    return history.bookings_bridge(_versions(spark, folder, "bookings_bridge", output).read("record_versions"))


def backfill_snapshots(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Add the open deals of each landed run's day to the snapshot history, where the day is missing."""
    store = _versions(spark, folder, "backfill_snapshots", output)
    return refresh.backfill_snapshots(store, _tables(spark, folder).sync_runs)


def duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    """Leads and contacts, each with the person it is."""
    records = _tables(spark, folder).records
    return people.duplicate_people(entities.leads(records, columns=["id", "email", "converted_contact_id"]),
                                   entities.contacts(records, columns=["id", "email"]))


def account_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """What happened with each account, date by date."""
    return links.account_timeline(_tables(spark, folder).records)


def lookup_integrity(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """After all landed runs: references to records and users that are deleted, missing or renamed."""
    store = merged_store(spark, folder, "lookup_integrity", output)
    return links.lookup_integrity(refresh.records(store), upsert_users(spark, folder))


def snapshot_open_deals(spark: SparkSession, folder: str, as_of: str = "2027-01-05",
                        output: str | None = None) -> DataFrame:
    """Freeze the open deals under ``as_of``; returns the whole snapshot history."""
    store = _store(spark, folder, "snapshot_open_deals", output)
    return refresh.snapshot_open_deals(store, as_of)


def build_typed_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the nine typed tables once; returns the rows written per table."""
    return refresh.build_typed_tables(_store(spark, folder, "build_typed_tables", output))


def stream_sync(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the landed record and user pages, read as a stream; returns the merged records."""
    store = _store(spark, folder, "stream_sync", output)
    sync_stream.merge_stream(store, folder, f"{store.root}/_checkpoint", _tables(spark, folder).sync_runs)
    return refresh.records(store)


def stream_deal_owners(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every live deal with its owner's current details, while records and users both stream in."""
    store = _store(spark, folder, "stream_deal_owners", output)
    sync_stream.merge_stream(store, folder, f"{store.root}/_checkpoint", _tables(spark, folder).sync_runs)
    return sync_stream.deal_owners(store)


def stream_bookings_fiscal(spark: SparkSession, folder: str,
                           output: str | None = None) -> DataFrame:
    """Fiscal-year bookings kept current while landed pages stream in."""
    store = _store(spark, folder, "stream_bookings_fiscal", output)
    sync_stream.merge_stream(store, folder, f"{store.root}/_checkpoint", _tables(spark, folder).sync_runs,
                             after_merge=sync_stream.update_bookings)
    return sync_stream.bookings_fiscal(store)


# View catalog and query surface

def _views(spark, folder, deals=None):
    t = _tables(spark, folder)
    return catalog.build_views(t.records, t.users, t.snapshots, deals=deals)


def _written_deals(spark, folder, output):
    """The folder's typed deals, parsed once and written for several outputs to read."""
    deals, path = _deals(spark, folder), new_run_folder(spark, "typed_deals", output)
    deals.write.parquet(path)
    return spark.read.schema(deals.schema).parquet(path)


def _stored(spark, folder):
    t = _tables(spark, folder)
    return {"crm_records": t.records, "crm_users": t.users, "sync_state": t.sync_state,
            "pipeline_snapshots": t.snapshots}


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.register_views(spark, _views(spark, folder), _stored(spark, folder))


def _row_counts(spark, folder, deals=None):
    t = _tables(spark, folder)
    return catalog.table_row_counts(t.records, t.users, t.snapshots, deals=deals)


def view_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _row_counts(spark, folder)


def view_rows_capped(spark: SparkSession, folder: str, view: str = "v_deals",
                     limit: int = 50_000) -> DataFrame:
    return catalog.view_rows(_views(spark, folder), view, limit)


DEFAULT_ADHOC_SQL = (
    "SELECT fiscal_year, count(*) AS deals_won, round(sum(amount_inr), 2) AS revenue_inr "
    "FROM v_deals WHERE is_won AND closing_date IS NOT NULL GROUP BY fiscal_year "
    "ORDER BY fiscal_year")


def adhoc_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_ADHOC_SQL,
              args=None) -> DataFrame:
    return catalog.adhoc_sql(spark, _views(spark, folder), _stored(spark, folder), sql, args)


def metadata_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return catalog.metadata_report(_row_counts(spark, folder), t.sync_state, t.snapshots)


# Exports

def export_views_csv(spark: SparkSession, folder: str, names=None,
                     output: str | None = None) -> DataFrame:
    if names is not None:
        catalog.check_view_names(catalog.VIEW_NAMES, names)
    return exports.export_csv(_views(spark, folder, _written_deals(spark, folder, output)),
                              new_run_folder(spark, "export_csv", output), names)


def export_reports_json(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    deals = _written_deals(spark, folder, output)
    return exports.export_json(_views(spark, folder, deals), _tables(spark, folder).snapshots,
                               new_run_folder(spark, "export_json", output),
                               _row_counts(spark, folder, deals))


def export_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return exports.export_manifest(_row_counts(spark, folder),
                                   new_run_folder(spark, "export_manifest", output))
