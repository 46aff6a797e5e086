"""The streaming merge survives stop, restart, replayed pages and any order of files."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from dealbook.operators import entities, reports
from dealbook.plans import jobs, refresh
from dealbook.plans.store import TableStore
from dealbook.sources.tables import (
    LANDED_PAGES_SCHEMA, SYNC_RUNS_SCHEMA, SYNC_STATE_SCHEMA, USER_PAGES_SCHEMA, CrmTables,
)
from dealbook.streaming.sync_stream import bookings_fiscal, deal_owners, merge_stream, update_bookings
from tests import merge_model
from tests.helpers import deal, records_frame, users_frame
from tests.oracle import data_dir


def _records(df):
    return {(r.module, r.id): (json.loads(r.payload), r.modified_time, r.is_deleted)
            for r in df.collect()}


def _model(folder, run_ids=None):
    records, _, state = merge_model.replay(folder, run_ids=run_ids)
    return {k: (v["payload"], v["modified_time"], v["is_deleted"]) for k, v in records.items()}, state


class Landing:
    """A folder in which the pages of one run at a time arrive as files."""

    def __init__(self, folder, path):
        self.folder, self.path = folder, path
        os.makedirs(path)

    def land(self, table, run_id, name=""):
        pages = pq.read_table(os.path.join(self.folder, f"{table}.parquet"))
        part = pages.filter(pages.column("run_id").to_numpy() == run_id)
        pq.write_table(part, os.path.join(self.path, f"{table}-{run_id}{name}.parquet"))


@pytest.fixture
def stream(spark, scratch, request):
    """A store, and a function that merges what has landed since the last call."""
    folder = data_dir("sf0.01")
    root = os.path.join(scratch, request.node.name)
    landing = Landing(folder, os.path.join(root, "landing"))
    for table in ("landed_pages", "user_pages"):        # both kinds of files exist from the start
        landing.land(table, -1)
    store = refresh.seed_store(TableStore(spark, os.path.join(root, "store")), folder)

    def merge(**options):
        merge_stream(store, landing.path, os.path.join(root, "checkpoint"), CrmTables(spark, folder).sync_runs, **options)
    return folder, landing, store, merge


def _state(store):
    return {r.module: merge_model.instant(r.watermark) for r in store.read("sync_state").collect()}


def test_restart_reads_only_new_runs_and_state_follows_the_data(spark, stream):
    folder, landing, store, merge = stream
    landing.land("landed_pages", 1)
    merge()
    records, state = _model(folder, {1})
    assert _records(refresh.records(store)) == records
    assert _state(store) == {m: merge_model.instant(s["watermark"]) for m, s in state.items()}
    landing.land("landed_pages", 1, "-copy")        # merged pages land again with later runs
    for run_id in (2, 3, 4, 5):
        landing.land("landed_pages", run_id)
    merge()
    records, state = _model(folder)
    assert _records(refresh.records(store)) == records
    assert _state(store) == {m: merge_model.instant(s["watermark"]) for m, s in state.items()}
    assert len(store._folders(f"{store.root}/records")) == 2      # a version per batch


def test_owners_and_bookings_in_any_order_of_files(spark, stream):
    """Files arrive out of order, one per batch and again; each batch changes only the bookings of its deals."""
    folder, landing, store, merge = stream
    for step in (("user_pages", 3), ("landed_pages", 5)), (("landed_pages", 2), ("user_pages", 1)):
        for table, run_id in step:
            landing.land(table, run_id)
        merge(after_merge=update_bookings)
        want = reports.bookings_fiscal(entities.deals(refresh.records(store)))
        assert [tuple(r) for r in bookings_fiscal(store).collect()] == [tuple(r) for r in want.collect()]
    landing.land("landed_pages", 5, "-again")
    for run_id in (5, 2, 4):
        landing.land("user_pages", run_id)
    for run_id in (4, 1, 3):
        landing.land("landed_pages", run_id)
    merge(after_merge=update_bookings, files_per_batch=2)
    merged = jobs.delta_merge(spark, folder)
    want = reports.bookings_fiscal(entities.deals(merged))
    assert [tuple(r) for r in bookings_fiscal(store).collect()] == [tuple(r) for r in want.collect()]
    users = {r.id: json.loads(r.payload) for r in jobs.upsert_users(spark, folder).collect()}
    got = deal_owners(store).collect()
    assert len(got) == entities.deals(merged).count()
    for r in got:
        user = users.get(r.owner_id, {})
        assert (r.user_full_name, r.user_email, r.user_status) == tuple(user.get(k) for k in ("full_name", "email", "status"))


def test_stream_jobs_equal_batch_jobs(spark):
    folder = data_dir("odd")
    merged = jobs.delta_merge(spark, folder)
    got = jobs.stream_bookings_fiscal(spark, folder).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in reports.bookings_fiscal(entities.deals(merged)).collect()]


@pytest.mark.parametrize("landed", [True, False])
def test_tables_may_be_directories_of_files(spark, scratch, landed):
    """Made-up deals, in tables as Spark writes them; without landed pages the stored deals count."""
    folder = os.path.join(scratch, f"directories-{landed}")
    won = {"Stage": "Closed Won", "Closing_Date": "2025-05-01", "Exchange_Rate": 1}
    time = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)
    page = json.dumps({"data": [{"id": "2", "Amount": 50, **won}]})
    tables = {"crm_records": records_frame(spark, [deal("1", Amount=100, **won)]),
              "landed_pages": spark.createDataFrame([(1, "Deals", "upsert", 1, time, page)][:landed], LANDED_PAGES_SCHEMA),
              "user_pages": spark.createDataFrame([(1, 1, time, '{"users": [{"id": "7"}]}')][:landed], USER_PAGES_SCHEMA),
              "sync_runs": spark.createDataFrame([(1, time, time, ["Deals"])], SYNC_RUNS_SCHEMA),
              "sync_state": spark.createDataFrame([], SYNC_STATE_SCHEMA),
              "crm_users": users_frame(spark, [("8", {"id": "8"})])}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    want = (2, 150.0, 75.0) if landed else (1, 100.0, 100.0)
    assert [tuple(r) for r in jobs.stream_bookings_fiscal(spark, folder).collect()] == [("FY2025-26", *want)]
    assert {r.id for r in jobs.stream_sync(spark, folder).collect()} == ({"1", "2"} if landed else {"1"})


def test_users_of_an_older_run_do_not_come_back(spark, scratch):
    folder = data_dir("sf0.01")
    store = refresh.seed_store(TableStore(spark, os.path.join(scratch, "old-users")), folder)
    pages = CrmTables(spark, folder).user_pages
    for runs in ([1], [2], [1]):
        refresh.merge_users(store, pages.where(pages.run_id.isin(runs)))
    both = refresh.seed_store(TableStore(spark, os.path.join(scratch, "both-users")), folder)
    want = refresh.merge_users(both, pages.where("run_id in (1, 2)"))
    assert sorted(map(str, store.read("users").collect())) == sorted(map(str, both.read("users").collect()))
    assert want.count() == store.read("users").count()
