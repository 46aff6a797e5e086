"""A plain-Python model of the sync runs, replayed one run at a time.

It follows the run semantics literally: start from the stored records; in
each run, upserts in arrival order, then that run's tombstones for keys that
exist (DealHistory exempt).  The Spark merge must give the same results.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_pages(rows, key):
    pages = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if k in pages:
            old = pages[k]
            pages[k] = dict(old, body=max(old["body"], r["body"]),
                            fetched_at=min(old["fetched_at"], r["fetched_at"]))
        else:
            pages[k] = dict(r)
    return list(pages.values())


def record_rows(folder):
    """(run_id, module, page_no, pos, record dict, fetched_at) for every landed record."""
    out = []
    pages = [p for p in load(folder, "landed_pages") if p["kind"] == "upsert"]
    for p in distinct_pages(pages, ["run_id", "module", "kind", "page_no"]):
        if not p["body"]:
            continue
        data = json.loads(p["body"]).get("data") or []
        for pos, rec in enumerate(data):
            out.append((p["run_id"], p["module"], p["page_no"], pos, rec, p["fetched_at"]))
    return out


def tombstones(folder):
    out = set()
    pages = [p for p in load(folder, "landed_pages") if p["kind"] == "delete"]
    for p in distinct_pages(pages, ["run_id", "module", "kind", "page_no"]):
        if not p["body"]:
            continue
        for item in json.loads(p["body"]).get("data") or []:
            if item.get("id") is not None:
                out.add((p["run_id"], p["module"], item["id"]))
    return out


def change_time(rec):
    mt = rec.get("Modified_Time")
    if mt is not None and mt != "":
        return mt
    return rec.get("Change_Log_Time__s")


def replay(folder, run_ids=None, exempt=("DealHistory",)):
    """Returns (records dict, report rows, state dict) after the runs."""
    records = {(r["module"], r["id"]): {"payload": json.loads(r["payload"]),
                                        "modified_time": r["modified_time"],
                                        "is_deleted": r["is_deleted"]}
               for r in load(folder, "crm_records")}
    state = {s["module"]: dict(s) for s in load(folder, "sync_state")}
    runs = sorted(load(folder, "sync_runs"), key=lambda r: r["run_id"])
    if run_ids is not None:
        runs = [r for r in runs if r["run_id"] in run_ids]
    rows = record_rows(folder)
    tombs = tombstones(folder)
    synced = {m for m, s in state.items() if s["watermark"] is not None}
    report = []
    for run in runs:
        rid = run["run_id"]
        ups = sorted((r for r in rows if r[0] == rid), key=lambda r: (r[2], r[3]))
        fetched = {}
        for _, module, _, _, rec, _ in ups:
            fetched[module] = fetched.get(module, 0) + 1
            records[(module, rec["id"])] = {"payload": rec, "modified_time": change_time(rec),
                                            "is_deleted": False}
        flagged, newly = {}, {}
        for (trun, module, tid) in tombs:
            if trun != rid or module in exempt or (module, tid) not in records:
                continue
            flagged[module] = flagged.get(module, 0) + 1
            if not records[(module, tid)]["is_deleted"]:
                newly[module] = newly.get(module, 0) + 1
            records[(module, tid)]["is_deleted"] = True
        for module in run["modules"]:
            held = sum(1 for (m, _), v in records.items() if m == module and not v["is_deleted"])
            report.append((rid, module, "delta" if module in synced else "full",
                           fetched.get(module, 0), held, flagged.get(module, 0),
                           newly.get(module, 0)))
        for module in run["modules"]:
            state[module] = {"module": module, "watermark": run["started_at"],
                             "last_run_at": run["finished_at"],
                             "records_seen": fetched.get(module, 0)}
            synced.add(module)
    return records, report, state


def instant(text_or_ts):
    if text_or_ts is None:
        return None
    if isinstance(text_or_ts, dt.datetime):
        ts = text_or_ts
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(text_or_ts)
