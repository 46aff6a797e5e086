"""Small hand-built inputs for unit tests.

All records, names, ids and times built here are made up for the tests.
"""

import json

from dealbook.sources.tables import RECORDS_SCHEMA, SNAPSHOT_SCHEMA, USERS_SCHEMA


def records_frame(spark, rows):
    """rows: (module, id, payload dict or text, modified_time, is_deleted)."""
    data = []
    for module, rid, payload, modified, deleted in rows:
        text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
        data.append((module, rid, text, modified, "2027-01-01T00:00:00+05:30", deleted))
    return spark.createDataFrame(data, RECORDS_SCHEMA)


def deal(rid, **fields):
    payload = {"id": rid}
    payload.update(fields)
    return ("Deals", rid, payload, fields.get("Modified_Time"), False)


def users_frame(spark, rows):
    return spark.createDataFrame(
        [(uid, json.dumps(p), "2027-01-01T00:00:00+05:30") for uid, p in rows], USERS_SCHEMA)


def snapshots_frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
