"""Physical-plan properties: pushdown, one parse per table, no Python UDF, no store shuffle."""

import os
import re

import pytest

from dealbook.operators import sync
from dealbook.plans import jobs, refresh
from dealbook.plans.store import TableStore
from dealbook.sources.tables import RECORDS_SCHEMA
from tests.oracle import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize("name", ["typed_deals", "bookings_fiscal", "open_deals_by_stage",
                                  "account_industry_mix", "stage_velocity", "field_catalog",
                                  "ingest_record_pages", "upsert_records", "metadata_report"])
def test_no_python_udf(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)


def test_filters_reach_the_scan_and_payload_is_parsed_once(spark, folder):
    plan = plan_of(jobs.bookings_fiscal(spark, folder))
    assert "EqualTo(module,Deals)" in plan
    assert "Not(EqualTo(is_deleted,true))" in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("name, keys", [
    ("bookings_fiscal", {"Stage", "Pipeline", "Closing_Date", "Amount", "Exchange_Rate"}),
    ("stage_velocity", {"Stage", "Stage_Duration_Calendar_Days", "Potential_Name"}),
    ("lead_quality", {"Lead_Source", "Lead_Status", "Converted__s"}),
])
def test_report_parses_only_the_keys_it_reads(spark, folder, name, keys):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    parsed = re.findall(r"StructField\((\w+),", plan[plan.index("from_json("):].split("payload")[0])
    assert set(parsed) - {"id", "name"} == keys


def test_merge_leaves_untouched_records_in_place(spark, folder, scratch):
    store = refresh.seed_store(TableStore(spark, os.path.join(scratch, "plan-store")), folder)
    refresh.merge_runs(store, refresh.Landing.from_folder(spark, folder).only([1]))
    plan = plan_of(sync.apply_changes(store.read_start("records", RECORDS_SCHEMA), store.read("record_changes"),
                                      store.read("repeated_keys")))
    untouched = plan[plan.index("Union"):plan.index("LeftAnti") + 600].split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in untouched and "Sort" not in untouched and "Exchange hash" not in untouched


def test_run_report_shuffles_no_stored_keys(spark, folder):
    """Stored records are counted per module; only keys that a page changed are joined and exchanged."""
    store = jobs.merged_store(spark, folder, "report-plan")
    stored = store.read_start("records", RECORDS_SCHEMA)
    plan = plan_of(sync.live_counts(stored, store.read("repeated_keys")))
    assert not re.search(r"hashpartitioning\([^)]*\bid#", plan)


def test_snapshot_dates_are_joined_without_a_shuffle_on_the_date(spark, folder):
    plan = plan_of(jobs.snapshot_day_changes(spark, folder))
    assert re.search(r"BroadcastHashJoin \[snapshot_date", plan)
