"""The set-based merge equals a run-by-run replay of the sync semantics."""

import json

import pytest

from dealbook.plans import jobs
from tests import merge_model
from tests.oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _records(df):
    return {(r.module, r.id): (json.loads(r.payload), r.modified_time, r.is_deleted)
            for r in df.collect()}


def _model_records(records):
    return {k: (v["payload"], v["modified_time"], v["is_deleted"]) for k, v in records.items()}


def test_delta_merge_equals_replay(spark, folder):
    records, _, _ = merge_model.replay(folder)
    got = jobs.delta_merge(spark, folder)
    assert got.count() == len(records)
    assert _records(got) == _model_records(records)


def test_sync_report_equals_replay(spark, folder):
    _, report, _ = merge_model.replay(folder)
    got = [tuple(r) for r in jobs.sync_report(spark, folder).collect()]
    assert sorted(got) == sorted(report)


def test_full_resync_reports_full_and_same_counts(spark, folder):
    _, report, _ = merge_model.replay(folder)
    got = sorted(tuple(r) for r in jobs.full_resync(spark, folder).collect())
    assert got == sorted((r[0], r[1], "full") + r[3:] for r in report)


def test_advance_sync_state_equals_replay(spark, folder):
    _, _, state = merge_model.replay(folder)
    got = {r.module: r for r in jobs.advance_sync_state(spark, folder).collect()}
    assert set(got) == set(state)
    for module, want in state.items():
        row = got[module]
        assert merge_model.instant(row.watermark) == merge_model.instant(want["watermark"])
        assert merge_model.instant(row.last_run_at) == merge_model.instant(want["last_run_at"])
        assert row.records_seen == want["records_seen"]


def test_daily_refresh_merges_only_its_run(spark, folder, scratch):
    records, report, _ = merge_model.replay(folder, run_ids={1})
    got = [tuple(r) for r in jobs.daily_refresh(spark, folder, run_id=1, as_of="2027-01-05",
                                                output=scratch).collect()]
    assert sorted(got) == sorted(report)


def test_stream_sync_equals_replay(spark, folder):
    records, _, _ = merge_model.replay(folder)
    assert _records(jobs.stream_sync(spark, folder)) == _model_records(records)


def test_upsert_records_last_arrival_wins(spark, folder):
    stored = {(r["module"], r["id"]): r for r in merge_model.load(folder, "crm_records")}
    want = {k: (json.loads(v["payload"]), v["modified_time"], v["is_deleted"])
            for k, v in stored.items()}
    for run_id, module, page_no, pos, rec, _ in sorted(
            merge_model.record_rows(folder), key=lambda r: (r[0], r[2], r[3])):
        want[(module, rec["id"])] = (rec, merge_model.change_time(rec), False)
    assert _records(jobs.upsert_records(spark, folder)) == want


def test_apply_deletes_flags_known_ids_only(spark, folder):
    stored = merge_model.load(folder, "crm_records")
    tombs = {(m, i) for _, m, i in merge_model.tombstones(folder) if m != "DealHistory"}
    want = {(r["module"], r["id"]): (json.loads(r["payload"]), r["modified_time"],
                                     r["is_deleted"] or (r["module"], r["id"]) in tombs)
            for r in stored}
    got = jobs.apply_deletes(spark, folder)
    assert got.count() == len(stored)
    assert _records(got) == want


def test_upsert_users_keeps_unsent_users(spark, folder):
    want = {u["id"]: json.loads(u["payload"]) for u in merge_model.load(folder, "crm_users")}
    pages = merge_model.distinct_pages(merge_model.load(folder, "user_pages"),
                                       ["run_id", "page_no"])
    for p in sorted(pages, key=lambda p: (p["run_id"], p["page_no"])):
        for u in (json.loads(p["body"]).get("users") or []) if p["body"] else []:
            want[u["id"]] = u
    got = {r.id: json.loads(r.payload) for r in jobs.upsert_users(spark, folder).collect()}
    assert got == want


def test_select_delta_keeps_changes_since_watermark(spark, folder):
    marks = {s["module"]: merge_model.instant(s["watermark"])
             for s in merge_model.load(folder, "sync_state") if s["watermark"]}
    want = set()
    for run_id, module, page_no, pos, rec, _ in merge_model.record_rows(folder):
        t = merge_model.change_time(rec)
        try:
            when = merge_model.instant(t) if t else None
        except ValueError:
            when = None
        if module not in marks or when is None or when >= marks[module]:
            want.add((run_id, module, page_no, pos))
    got = {(r.run_id, r.module, r.page_no, r.pos) for r in jobs.select_delta(spark, folder).collect()}
    assert got == want
    everything = jobs.select_delta(spark, folder, full=True).count()
    assert everything == len(merge_model.record_rows(folder))
