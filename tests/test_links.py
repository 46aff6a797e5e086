"""People, timelines and references against plain Python versions. All rows here are made up."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from dealbook.operators.components import connected
from dealbook.operators.links import REFERENCES, account_timeline
from dealbook.operators.people import duplicate_people
from dealbook.plans import jobs
from tests import merge_model
from tests.helpers import records_frame
from tests.oracle import data_dir


def grouped(rows):
    """rows: (module, id, email, contact id); the rows of each person, by union of sets."""
    groups = {(m, i): {(m, i)} for m, i, *_ in rows}

    def join(a, b):
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]

    by_email = {}
    for m, i, email, contact in rows:
        key = (email or "").strip().lower()
        if "@" in key:
            join((m, i), by_email.setdefault(key, (m, i)))
        if contact and ("Contacts", contact) in groups:
            join((m, i), ("Contacts", contact))
    return {k: (min(f"{m}:{i}" for m, i in g), len(g)) for k, g in groups.items()}


def people(spark, rows):
    leads = spark.createDataFrame([(i, e, c) for m, i, e, c in rows if m == "Leads"], "id string, email string, converted_contact_id string")
    contacts = spark.createDataFrame([(i, e) for m, i, e, _ in rows if m == "Contacts"], "id string, email string")
    return {(r.module, r.id): (r.person, r.members) for r in duplicate_people(leads.repartition(3), contacts).collect()}


def test_people_match_by_email_and_conversion(spark):
    rows = [("Leads", "1", " Ann@X.org ", None), ("Contacts", "9", "ann@x.ORG", None), ("Leads", "2", "n/a", "9"),
            ("Leads", "3", "N/A", None), ("Leads", "4", None, "gone"), ("Contacts", "1", "", None), ("Leads", "5", "änn@x.org", "1")]
    # a chain of 50 matches: lead n was converted to contact n, whose email lead n + 1 has
    rows += [("Leads", f"c{n:02}", f"p{n}@y.org", f"c{n:02}") for n in range(25)]
    rows += [("Contacts", f"c{n:02}", f"P{n + 1}@y.org", None) for n in range(25)]
    # an address that most rows share
    rows += [("Leads", f"h{n}", "info@z.org", f"h{n}" if n % 9 == 0 else None) for n in range(200)]
    rows += [("Contacts", f"h{n}", f"own{n}@z.org", None) for n in range(0, 200, 9)]
    found = people(spark, rows)
    assert found == grouped(rows)
    assert found["Leads", "c13"] == ("Contacts:c00", 50) and found["Leads", "4"] == ("Leads:4", 1)
    assert people(spark, [(m, i, e and e.swapcase(), c) for m, i, e, c in rows]) == found
    assert people(spark, []) == {}


def test_people_of_the_stored_records(spark):
    folder = data_dir("sf0.01")
    rows = []
    for r in merge_model.replay(folder, run_ids=set())[0].items():
        (module, rid), record = r
        if module in ("Leads", "Contacts") and not record["is_deleted"]:
            p = record["payload"]
            rows.append((module, rid, p.get("Email"), module == "Leads" and (p.get("Converted_Contact") or {}).get("id")))
    got = {(r.module, r.id): (r.person, r.members) for r in jobs.duplicate_people(spark, folder).collect()}
    assert got == grouped(rows)


def test_components_of_a_long_chain(spark):
    order = [n * 37 % 101 for n in range(101)]          # a chain whose neighbours have far-off names
    edges = [(f"{a:03}", f"{b:03}") for a, b in zip(order, order[1:])] + [("x", "y"), ("y", "x"), ("z", "z")]
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert found == {**{f"{n:03}": "000" for n in order}, "x": "x", "y": "x"}


def test_timeline_shares_gaps_within_a_date(spark):
    def row(module, rid, deleted=False, **payload):
        return (module, rid, {"id": rid, **payload}, None, deleted)

    a, b = {"id": "a", "name": "A"}, {"id": "b", "name": "B"}
    records = records_frame(spark, [
        row("Accounts", "a"), row("Accounts", "b"), row("Accounts", "old", deleted=True),
        row("Notes", "n1", Parent_Id=a, Created_Time="2026-01-02T01:00:00+05:30", Note_Title=" kept "),
        row("Tasks", "t1", What_Id=a, Due_Date="2026-01-05", Subject="s"), row("Calls", "c1", What_Id=a, Call_Start_Time="2026-01-05T09:00:00+00:00"),
        row("Events", "e1", What_Id=a, Start_DateTime="2099-01-01T09:00:00+00:00", Event_Title="far"), row("Tasks", "t2", What_Id=b, Due_Date="2026-01-05"),
        row("Tasks", "t3", What_Id=a), row("Tasks", "t4", Due_Date="2026-01-05"), row("Tasks", "t5", What_Id={"id": "old"}, Due_Date="2026-01-05"),
        row("Deals", "d1", Account_Name=a), row("Deals", "d2", deleted=True, Account_Name=a),
        row("DealHistory", "h1", Potential_Name={"id": "d1"}, Modified_Time="2026-01-08T00:00:00+05:30", Stage="Demo"),
        row("DealHistory", "h2", Potential_Name={"id": "d2"}, Modified_Time="2026-01-08T00:00:00+05:30")])
    day = dt.date
    assert {(r.account_id, r.module, r.id): (r.happened_on, r.title, r.days_since_previous) for r in account_timeline(records).collect()} == {
        ("a", "Notes", "n1"): (day(2026, 1, 1), " kept ", None), ("a", "Tasks", "t1"): (day(2026, 1, 5), "s", 4),
        ("a", "Calls", "c1"): (day(2026, 1, 5), None, 4), ("a", "DealHistory", "h1"): (day(2026, 1, 7), "Demo", 2),
        ("a", "Events", "e1"): (day(2099, 1, 1), "far", (day(2099, 1, 1) - day(2026, 1, 7)).days),
        ("b", "Tasks", "t2"): (day(2026, 1, 5), None, None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_references_are_checked_after_the_runs(spark, scale):
    folder = data_dir(scale)
    records = merge_model.replay(folder)[0]
    users = {r.id: r.payload for r in jobs.upsert_users(spark, folder).collect()}
    keys = {"Accounts": "Account_Name", "Contacts": "Full_Name", "Deals": "Deal_Name"}
    want = defaultdict(Counter)
    for (module, _), record in records.items():
        for m, field, target in REFERENCES:
            ref = record["payload"].get(field)
            if m != module or record["is_deleted"] or not isinstance(ref, dict) or ref.get("id") is None:
                continue
            if target == "Users":
                found = users.get(ref["id"])
                gone, name = False, found and json.loads(found).get("full_name")
            else:
                found = records.get((target, ref["id"]))
                gone, name = found and found["is_deleted"], found and found["payload"].get(keys[target])
            want[m, field, target][
                "missing" if found is None else "deleted" if gone else "intact" if name == ref.get("name") else "renamed"] += 1
    rows = jobs.lookup_integrity(spark, folder).collect()
    assert [r.refs for r in rows] == [r.intact + r.renamed + r.deleted + r.missing for r in rows]
    assert {tuple(r[:3]): tuple(r[4:]) for r in rows} == {
        ref: tuple(want[ref][s] for s in ("intact", "renamed", "deleted", "missing")) for ref in REFERENCES}


def test_refresh_of_chosen_modules(spark):
    folder = data_dir("odd")
    chosen = ("Accounts", "Deals", "Notes")
    with pytest.raises(ValueError, match="deals"):
        jobs.refresh_modules(spark, folder, modules=["deals"])
    rows = {r.module: r for r in jobs.refresh_modules(spark, folder, modules=chosen).collect()}
    stored, _, state = merge_model.replay(folder, run_ids=set())
    after, report, _ = merge_model.replay(folder, run_ids={1})
    assert set(rows) == set(state) | set(chosen)
    counts = {r[1]: r[3:] for r in report}
    for module, row in rows.items():
        held = after if module in chosen else stored
        assert row.held == sum(m == module and not r["is_deleted"] for (m, _), r in held.items())
        assert (row.mode, row.fetched, row.flagged) == (
            ("full", *(counts[module][i] if module in counts else 0 for i in (0, 2))) if module in chosen else (None, 0, 0))
