"""Record versions and what builds on them, against a replay of the runs one by one."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dealbook.operators import entities, history
from dealbook.plans import jobs, refresh
from dealbook.plans.store import TableStore
from tests import merge_model
from tests.helpers import deal, records_frame
from tests.oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def states(folder):
    """The records after no run, after run 1, after runs 1 and 2, and so on."""
    runs = sorted(r["run_id"] for r in merge_model.load(folder, "sync_runs"))
    return {r: merge_model.replay(folder, run_ids=set(range(1, r + 1)))[0] for r in (0, *runs)}


def _value(record):
    return record["payload"], record["modified_time"], record["is_deleted"]


def test_versions_give_the_state_after_any_run(spark, scratch, folder, states):
    store = refresh.seed_store(TableStore(spark, os.path.join(scratch, "versions" + os.path.basename(folder))), folder)
    landing = refresh.Landing.from_folder(spark, folder)
    for runs in ([1, 2], [3], [4, 5], [2, 3]):          # the last ones are added again
        versions = refresh.keep_versions(store, landing.only(runs))
    rows = versions.collect()
    assert len({(r.module, r.id, r.from_run) for r in rows}) == len(rows)
    for run_id, records in states.items():
        then = [r for r in rows if r.from_run <= run_id and (r.to_run is None or run_id < r.to_run)]
        assert len(then) == len(records)
        assert {(r.module, r.id): (json.loads(r.payload), r.modified_time, r.is_deleted) for r in then} == {
            k: _value(v) for k, v in records.items()}
    at_once = jobs.record_versions(spark, folder)
    assert at_once.columns == history.VERSION_COLUMNS
    assert sorted(map(str, at_once.collect())) == sorted(map(str, versions.select(history.VERSION_COLUMNS).collect()))
    # a version starts with each run that sends a key or deletes a live one, and never otherwise
    sent = {(m, rec["id"], run) for run, m, _, _, rec, _ in merge_model.record_rows(folder)}
    assert sent <= {(r.module, r.id, r.from_run) for r in rows}
    assert all(states[r.from_run][r.module, r.id]["is_deleted"] and not states[r.from_run - 1][r.module, r.id]["is_deleted"]
               for r in rows if r.from_run and (r.module, r.id, r.from_run) not in sent)


def test_field_changes_lead_from_stored_to_merged_payloads(spark, folder, states):
    plain = {k: {f: v for f, v in r["payload"].items() if v is not None} for k, r in states[0].items()}
    rows = sorted(jobs.field_changes(spark, folder).collect(), key=lambda r: r.run_id)
    assert rows
    for r in rows:
        payload = plain.setdefault((r.module, r.id), {k: v for k, v in states[r.run_id - 1][r.module, r.id]["payload"].items() if v is not None})
        assert payload.get(r.field) == (None if r.old_value is None else json.loads(r.old_value))
        payload.pop(r.field, None)
        if r.new_value is not None:
            payload[r.field] = json.loads(r.new_value)
    last = states[max(states)]
    assert all(p == {f: v for f, v in last[k]["payload"].items() if v is not None} for k, p in plain.items())


def _booked(spark, records):
    rows = [(m, i, r["payload"], r["modified_time"], r["is_deleted"]) for (m, i), r in records.items() if m == "Deals"]
    deals = entities.deals(records_frame(spark, rows)).where("is_won and closing_date is not null").collect()
    return {r.id: (r.fiscal_year, Decimal(r.amount_inr or 0)) for r in deals}


def test_bridge_explains_bookings(spark, folder, states):
    before, after = _booked(spark, states[0]), _booked(spark, states[max(states)])
    want = defaultdict(lambda: [Decimal(0), 0, Decimal(0), 0, Decimal(0), Decimal(0), Decimal(0)])
    for i in before.keys() | after.keys():
        (old, was), (new, now) = before.get(i, (None, 0)), after.get(i, (None, 0))
        if old:
            want[old][0] += was
        if new:
            want[new][6] += now
        if old == new:
            want[new][5] += now - was
        else:
            if new:
                want[new][1] += 1
                want[new][2] += now
            if old:
                want[old][3] += 1
                want[old][4] += was
    got = {r[0]: list(r[1:]) for r in jobs.bookings_bridge(spark, folder).collect()}
    cent = Decimal("0.01")
    assert got == {y: [v if isinstance(v, int) else float(v.quantize(cent, ROUND_HALF_UP)) for v in row] for y, row in want.items()}


def test_backfill_adds_only_missing_days(spark, folder, states):
    known = {(r["snapshot_date"], r["deal_id"]) for r in merge_model.load(folder, "pipeline_snapshots")}
    days = {r["started_at"].astimezone(dt.timezone.utc).date(): r["run_id"] for r in merge_model.load(folder, "sync_runs")}
    want = set(known)
    for day, run_id in days.items():
        if day not in {d for d, _ in known}:
            rows = [(m, i, r["payload"], r["modified_time"], r["is_deleted"]) for (m, i), r in states[run_id].items() if m == "Deals"]
            want |= {(day, r.id) for r in entities.deals(records_frame(spark, rows)).where("is_open").collect()}
    assert len(want) > len(known)
    assert {(r.snapshot_date, r.deal_id) for r in jobs.backfill_snapshots(spark, folder).collect()} == want


def test_number_format_and_order_of_keys_are_no_change(spark):
    first = history.first_versions(records_frame(spark, [deal("1", A=1, B={"x": 1, "y": "a"}, C="1", D=None)]))
    again = first.selectExpr("module", "id", "1L as from_run", """named_struct('payload', '{"B": {"y":"a","x":1.0}, "C": 1, "A":1.0, "id":"1"}',
        'modified_time', modified_time) as value""", "named_struct('page_no', 1L, 'pos', 0) as place", "false as deleted")
    changes = history.field_changes(history.add_versions(first, again)).collect()
    assert [(r.field, r.old_value, r.new_value) for r in changes] == [("C", '"1"', "1")]


def test_only_changed_fields_become_rows(spark, scratch):
    """Made-up records of many equal fields: comparing them needs the memory of their payloads, not of all their fields."""
    same = {f"F{i}": i for i in range(50)}
    rows = [deal(str(i), A=i, B="null", C=None, **same) for i in range(20)]
    first = history.first_versions(records_frame(spark, rows + [deal("x", A=1), ("Deals", "broken", "{", None, False)]))
    again = first.selectExpr(
        "module", "id", "1L as from_run", """named_struct('payload', case id when 'x' then '{"id":"x","A":null,"D":0}'
        when 'broken' then '{"A":[1,2.0]}' else replace(payload, '"null"', 'null') end, 'modified_time', modified_time) as value""",
        "named_struct('page_no', 1L, 'pos', 0) as place", "false as deleted")
    path = f"{scratch}/versions-of-many-fields"
    history.add_versions(first, again).write.parquet(path)
    changes = history.field_changes(spark.read.parquet(path))
    assert {tuple(r) for r in changes.collect()} == {
        *((1, "Deals", str(i), "B", '"null"', None) for i in range(20)),
        (1, "Deals", "x", "A", "1", None), (1, "Deals", "x", "D", None, "0"), (1, "Deals", "broken", "A", None, "[1,2]")}
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Aggregate" not in plan       # no field is held back to be matched with its other value
