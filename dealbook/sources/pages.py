"""Landed response pages: from raw bodies to one row per record.

A sync run lands each response page as it came from the API, with its run,
module, kind (``upsert`` or ``delete``), page number and fetch time.  These
functions parse the bodies with explicit page schemas and explode them, keeping
the arrival position ``(run_id, page_no, pos)`` that the merge orders on.

A page landed twice is one page: rows equal in ``(run_id, module, kind,
page_no)`` are copies.  They are collapsed with an aggregate, which combines
copies map-side, so a page replayed many times never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


RECORD_PAGE_SCHEMA = StructType([
    StructField("data", ArrayType(StringType())),
    StructField("info", StructType([
        StructField("more_records", StringType()),
        StructField("next_page_token", StringType()),
    ])),
])

DELETE_PAGE_SCHEMA = StructType([
    StructField("data", ArrayType(StructType([
        StructField("id", StringType()),
        StructField("deleted_time", StringType()),
    ]))),
])

USER_PAGE_SCHEMA = StructType([
    StructField("users", ArrayType(StringType())),
])


def distinct_pages(pages: DataFrame, keys: list[str]) -> DataFrame:
    """One row per landed page; copies keep the earliest fetch time."""
    return (pages.groupBy(*keys)
            .agg(F.min("fetched_at").alias("fetched_at"), F.max("body").alias("body")))


CHANGE_FIELDS = ["_modified_time", "_change_log_time"]


def ingest_record_pages(landed_pages: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """One row per record of the upsert pages, with its arrival position.

    Columns: run_id, module, page_no, pos (0-based index in the page), id,
    record (the element as JSON text, nested objects intact).  With
    ``with_fetched_at`` the page's fetch time and the record's raw
    ``Modified_Time`` and ``Change_Log_Time__s`` are kept too, for
    :func:`land_records`; the id and both times come from one parse.
    """
    pages = distinct_pages(landed_pages.where(F.col("kind") == "upsert"),
                           ["run_id", "module", "kind", "page_no"])
    exploded = pages.select(
        "run_id", "module", "page_no", "fetched_at",
        F.posexplode(F.from_json("body", RECORD_PAGE_SCHEMA)["data"]).alias("pos", "record"))
    rows = exploded.select(
        "run_id", "module", "page_no", F.col("pos").cast("int").alias("pos"), "record",
        "fetched_at", F.json_tuple("record", "id", "Modified_Time", "Change_Log_Time__s")
        .alias("id", *CHANGE_FIELDS))
    keep = ["run_id", "module", "page_no", "pos", "id", "record"]
    if with_fetched_at:
        keep += ["fetched_at", *CHANGE_FIELDS]
    return rows.select(*keep)


def ingest_delete_pages(landed_pages: DataFrame) -> DataFrame:
    """Tombstones: one row per distinct (run_id, module, id) of the delete pages."""
    pages = distinct_pages(landed_pages.where(F.col("kind") == "delete"),
                           ["run_id", "module", "kind", "page_no"])
    return (pages
            .select("run_id", "module",
                    F.explode(F.from_json("body", DELETE_PAGE_SCHEMA)["data"]).alias("item"))
            .select("run_id", "module", F.col("item.id").alias("id"))
            .where(F.col("id").isNotNull())
            .distinct())


def ingest_user_pages(user_pages: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """One row per user object of the user pages (key ``users``), with its position."""
    pages = distinct_pages(user_pages, ["run_id", "page_no"])
    rows = (pages
            .select("run_id", "page_no", "fetched_at",
                    F.posexplode(F.from_json("body", USER_PAGE_SCHEMA)["users"])
                    .alias("pos", "payload"))
            .select("run_id", "page_no", F.col("pos").cast("int").alias("pos"),
                    F.get_json_object("payload", "$.id").alias("id"), "payload", "fetched_at"))
    if not with_fetched_at:
        rows = rows.drop("fetched_at")
    return rows


def land_records(record_rows: DataFrame) -> DataFrame:
    """Wrap ingested records in the store's envelope.

    ``record_rows`` are rows of :func:`ingest_record_pages` with
    ``with_fetched_at``.  Output: run_id, module, page_no, pos, id, payload,
    modified_time (``Modified_Time``, or ``Change_Log_Time__s`` when that is
    missing or empty), extracted_at (the page's fetch time), is_deleted (false).
    """
    modified, change_log = CHANGE_FIELDS
    return record_rows.select(
        "run_id", "module", "page_no", "pos", "id",
        F.col("record").alias("payload"),
        F.coalesce(F.nullif(F.col(modified), F.lit("")), F.col(change_log)).alias("modified_time"),
        F.col("fetched_at").alias("extracted_at"),
        F.lit(False).alias("is_deleted"),
    )
