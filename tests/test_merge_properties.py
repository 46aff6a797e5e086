"""Property: on random small histories the merge equals the run-by-run replay.

Histories are generated: stored records (some soft-deleted), upserts spread
over pages and runs (with repeats, late edits and revivals), tombstones for
known and unknown ids and for the delete-exempt module, and pages landed
twice.  Every id, name and time is made up for the test.
"""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dealbook.plans import jobs, refresh
from dealbook.plans.store import TableStore, new_run_folder
from tests import merge_model

MODULES = ["Deals", "DealHistory"]
KEYS = [f"{m}-{i}" for m in MODULES for i in range(5)]

stored_rows = st.lists(st.tuples(st.sampled_from(KEYS), st.booleans()), max_size=6,
                       unique_by=lambda r: r[0])
events = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["upsert", "delete"]),
                            st.integers(1, 3), st.sampled_from(KEYS + ["Deals-unknown"])),
                  max_size=14)
copies = st.lists(st.integers(0, 13), max_size=3)


def _write(folder, stored, evs, dup):
    def module(key):
        return key.split("-")[0]

    def ts(run, minute=0):
        return dt.datetime(2027, 1, 4 + run, 0, 30, minute, tzinfo=dt.timezone.utc)

    pq.write_table(pa.Table.from_pylist([
        {"module": module(k), "id": k, "modified_time": "2026-01-01T00:00:00+05:30",
         "payload": json.dumps({"id": k, "v": "stored", "Modified_Time": "2026-01-01T00:00:00+05:30"}),
         "extracted_at": "2026-01-02T00:00:00+05:30", "is_deleted": deleted}
        for k, deleted in stored],
        schema=pa.schema([("module", pa.string()), ("id", pa.string()), ("payload", pa.string()),
                          ("modified_time", pa.string()), ("extracted_at", pa.string()),
                          ("is_deleted", pa.bool_())])), os.path.join(folder, "crm_records.parquet"))
    pages = {}
    for i, (run, kind, page, key) in enumerate(evs):
        pages.setdefault((run, module(key), kind, page), []).append((i, key))
    rows = []
    for (run, mod, kind, page), items in sorted(pages.items()):
        if kind == "upsert":
            data = [{"id": k, "v": f"e{i}", "Modified_Time": "2025-06-01T00:00:00+05:30"}
                    for i, k in items]
        else:
            data = [{"id": k, "deleted_time": "2027-01-05T00:00:00+05:30"} for _, k in items]
        body = json.dumps({"data": data, "info": {"more_records": False}})
        rows.append({"run_id": run, "module": mod, "kind": kind, "page_no": page,
                     "fetched_at": ts(run, page), "body": body})
    for d in dup:
        if rows:
            rows.append(dict(rows[d % len(rows)]))
    schema = pa.schema([("run_id", pa.int64()), ("module", pa.string()), ("kind", pa.string()),
                        ("page_no", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                        ("body", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema),
                   os.path.join(folder, "landed_pages.parquet"))
    pq.write_table(pa.Table.from_pylist([
        {"run_id": r, "started_at": ts(r), "finished_at": ts(r, 9), "modules": MODULES}
        for r in (1, 2, 3)], schema=pa.schema([
            ("run_id", pa.int64()), ("started_at", pa.timestamp("us", tz="UTC")),
            ("finished_at", pa.timestamp("us", tz="UTC")), ("modules", pa.list_(pa.string()))])),
        os.path.join(folder, "sync_runs.parquet"))
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema([
        ("run_id", pa.int64()), ("page_no", pa.int64()),
        ("fetched_at", pa.timestamp("us", tz="UTC")), ("body", pa.string())])),
        os.path.join(folder, "user_pages.parquet"))
    pq.write_table(pa.Table.from_pylist([
        {"module": "Deals", "last_run_at": "2027-01-04T06:00:00+05:30",
         "watermark": "2027-01-04T06:00:00+05:30", "records_seen": 1},
        {"module": "DealHistory", "last_run_at": None, "watermark": None, "records_seen": None}],
        schema=pa.schema([("module", pa.string()), ("last_run_at", pa.string()),
                          ("watermark", pa.string()), ("records_seen", pa.int64())])),
        os.path.join(folder, "sync_state.parquet"))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=stored_rows, evs=events, dup=copies)
def test_merge_equals_replay(spark, stored, evs, dup):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, stored, evs, dup)
    records, report, _ = merge_model.replay(folder)
    got = {(r.module, r.id): (json.loads(r.payload), r.is_deleted)
           for r in jobs.delta_merge(spark, folder).collect()}
    assert got == {k: (v["payload"], v["is_deleted"]) for k, v in records.items()}
    assert sorted(tuple(r) for r in jobs.sync_report(spark, folder).collect()) == sorted(report)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(stored=stored_rows, evs=events, dup=copies, order=st.randoms(use_true_random=False))
def test_pages_may_arrive_in_any_order_and_batches(spark, stored, evs, dup, order):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, stored, evs, dup)
    expected, _, _ = merge_model.replay(folder)
    whole = refresh.Landing.from_folder(spark, folder)
    pages = whole.landed_pages.collect()
    order.shuffle(pages)
    store = refresh.seed_store(TableStore(spark, new_run_folder(spark, "any-order")), folder)
    for batch in (pages[::2], pages[1::2], pages[:1]):      # the last batch repeats a page
        landed = spark.createDataFrame(batch, whole.landed_pages.schema)
        refresh.merge_runs(store, refresh.Landing(landed, whole.user_pages, whole.sync_runs))
    got = {(r.module, r.id): (json.loads(r.payload), r.is_deleted) for r in refresh.records(store).collect()}
    assert got == {k: (v["payload"], v["is_deleted"]) for k, v in expected.items()}
    merged = jobs.merged_store(spark, folder, "one-merge")
    for read in (refresh.run_report, lambda s: s.read("sync_state")):
        assert sorted(map(str, read(store).collect())) == sorted(map(str, read(merged).collect()))
