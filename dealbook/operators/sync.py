"""Incremental sync: delta selection, upserts, soft deletes, sync state, run reports.

The merge is set-based.  Instead of replaying runs one by one, the landed
records and tombstones are summarised per key ``(module, id)``: the winning
landed version with its arrival position ``(run_id, page_no, pos)``, and the
sorted runs that upserted and deleted the key.  Summaries of several merges
combine into one by the same rules, so it doesn't matter in which order, in
which batches or how often pages are merged.

Stored records whose key no page touched pass through unread but for their
key; only touched ones are joined with the summary.

From these the run semantics follow exactly: within a run upserts apply
first and then deletes; a delete applies only to a key that exists by then;
the last arrival wins and revives a deleted key; ``Modified_Time`` is never
compared.  The same per-key runs give the per-run report (fetched, held,
flagged) without materialising any intermediate state.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions.joins import broadcast_if_small
from dealbook.functions.parsing import iso_utc_text, utc_instant

RECORD_COLUMNS = ["module", "id", "payload", "modified_time", "extracted_at", "is_deleted"]
RECORD_KEY = ["module", "id"]
USER_COLUMNS = ["id", "payload", "extracted_at"]


def select_delta(landed: DataFrame, sync_state: DataFrame, full: bool = False) -> DataFrame:
    """Landed records changed since their module's watermark, as a delta pull keeps.

    A record is kept when its module has no watermark, when its change time is
    missing or not a valid ISO time, or when that time is at or after the
    watermark (both compared as instants).  ``full`` keeps everything.  The
    state has one row per module, a bound fixed by the module list, so it is
    broadcast.
    """
    if full:
        return landed
    marks = F.broadcast(sync_state.select(
        "module", utc_instant("watermark").alias("_watermark")))
    changed = utc_instant("modified_time")
    kept = landed.join(marks, "module", "left").where(
        F.col("_watermark").isNull() | changed.isNull() | (changed >= F.col("_watermark")))
    return kept.select(*landed.columns)


def repeated_keys(records: DataFrame) -> DataFrame:
    """Keys that stand in more than one stored row, with the number ``n``; such rows are copies."""
    return (records.groupBy(*RECORD_KEY)
            .agg(F.count("*").alias("n"), F.max("is_deleted").alias("is_deleted")).where("n > 1"))


def live_counts(records: DataFrame, copies: DataFrame) -> DataFrame:
    """Live keys per module (``held0``): all live rows less the :func:`repeated_keys`' further copies."""
    rows = records.where(~F.col("is_deleted")).groupBy("module").agg(F.count("*").alias("n"))
    extra = copies.where(~F.col("is_deleted")).groupBy("module").agg((F.count("*") - F.sum("n")).alias("n"))
    return rows.unionByName(extra).groupBy("module").agg(F.sum("n").alias("held0"))


def upsert_records(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Insert or replace landed records by ``(module, id)``; the last arrival wins.

    ``landed`` has envelope rows (see :func:`dealbook.sources.pages.land_records`)
    with ``extracted_at`` as a timestamp.  A winning landed row revives a
    deleted key.  No deletes are applied here.
    """
    value = F.struct("payload", "modified_time", iso_utc_text("extracted_at").alias("extracted_at"),
                     F.lit(False).alias("is_deleted"))
    arriving = (landed.groupBy(*RECORD_KEY)
                .agg(F.max_by(value, F.struct("run_id", "page_no", "pos")).alias("v"))
                .select(*RECORD_KEY, "v.*"))
    copies = repeated_keys(current).select(*RECORD_KEY)
    keys = broadcast_if_small(arriving.select(*RECORD_KEY).union(copies).distinct())
    single = (current.join(F.broadcast(copies) if copies.isEmpty() else copies, RECORD_KEY, "left_semi")
              .dropDuplicates(RECORD_KEY).join(arriving, RECORD_KEY, "left_anti"))
    return (current.join(keys, RECORD_KEY, "left_anti").select(*RECORD_COLUMNS)
            .unionByName(single.select(*RECORD_COLUMNS)).unionByName(arriving))


def apply_deletes(records: DataFrame, tombstones: DataFrame,
                  config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag records reported deleted; payloads stay, unknown ids add nothing.

    Modules that the source never deletes (DealHistory) are left unchanged.
    Tombstones are reduced to distinct keys before the left join.
    """
    marks = (tombstones.where(~F.col("module").isin(list(config.delete_exempt)))
             .select("module", "id").distinct().withColumn("_hit", F.lit(True)))
    return (records.join(marks, ["module", "id"], "left")
            .select("module", "id", "payload", "modified_time", "extracted_at",
                    (F.col("is_deleted") | F.coalesce("_hit", F.lit(False))).alias("is_deleted")))


def upsert_users(current: DataFrame, landed_users: DataFrame) -> DataFrame:
    """Insert or replace users by id; the last arrival wins and nothing is deleted.

    ``landed_users`` are rows of :func:`dealbook.sources.pages.ingest_user_pages`
    with ``fetched_at``. The result keeps each user's position of arrival
    (``arrival``, NULL for stored ones). With it as ``current``, pages may be
    merged in any order and again.
    """
    position = F.struct("run_id", "page_no", "pos")
    arriving = landed_users.select("id", "payload", iso_utc_text("fetched_at").alias("extracted_at"),
                                   position.alias("arrival"))
    if "arrival" not in current.columns:
        current = current.withColumn("arrival", F.lit(None).cast(arriving.schema["arrival"].dataType))
    first = F.struct(F.col("arrival").isNotNull(), "arrival")       # a landed user replaces a stored one
    return (current.select(*USER_COLUMNS, "arrival").unionByName(arriving).groupBy("id")
            .agg(F.max_by(F.struct("payload", "extracted_at", "arrival"), first).alias("v")).select("id", "v.*"))


def change_summary(landed: DataFrame, tombstones: DataFrame,
                   config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per changed key: its latest landed version and the runs that touched it.

    Columns: module, id, payload, modified_time, extracted_at (of the latest
    upsert, NULL for delete-only keys), arrival (its position), up_runs,
    del_runs (sorted run ids).  Only landed data is shuffled here; a key's rows are combined map-side.
    """
    exempt = list(config.delete_exempt)
    value = F.struct("payload", "modified_time",
                     iso_utc_text("extracted_at").alias("extracted_at"))
    arrival = F.struct("run_id", "page_no", "pos")
    upserts = landed.select("module", "id", value.alias("value"), arrival.alias("arrival"),
                            F.col("run_id").alias("up_run"),
                            F.lit(None).cast("long").alias("del_run"))
    deletes = (tombstones.where(~F.col("module").isin(exempt))
               .select("module", "id",
                       F.lit(None).cast(upserts.schema["value"].dataType).alias("value"),
                       F.lit(None).cast(upserts.schema["arrival"].dataType).alias("arrival"),
                       F.lit(None).cast("long").alias("up_run"), F.col("run_id").alias("del_run")))
    return (upserts.unionByName(deletes).groupBy("module", "id")
            .agg(F.max_by("value", "arrival").alias("v"), F.max("arrival").alias("arrival"),
                 F.array_sort(F.collect_set("up_run")).alias("up_runs"),
                 F.array_sort(F.collect_set("del_run")).alias("del_runs"))
            .select("module", "id", F.col("v.payload").alias("payload"),
                    F.col("v.modified_time").alias("modified_time"),
                    F.col("v.extracted_at").alias("extracted_at"), "arrival", "up_runs", "del_runs"))


def combine_changes(changes: DataFrame) -> DataFrame:
    """One row per key from the summaries of several merges, in any order and with repeats."""
    def runs(name):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
    return (changes.groupBy(*RECORD_KEY)
            .agg(F.max_by(F.struct("payload", "modified_time", "extracted_at"), "arrival").alias("v"),
                 F.max("arrival").alias("arrival"), runs("up_runs"), runs("del_runs"))
            .select(*RECORD_KEY, "v.*", "arrival", "up_runs", "del_runs"))


def apply_changes(stored: DataFrame, changes: DataFrame, copies: DataFrame) -> DataFrame:
    """The current records: ``stored`` ones with a :func:`change_summary` applied.

    ``copies`` are the :func:`repeated_keys` of ``stored``; one row of each stays.
    """
    keys = broadcast_if_small(changes.select(*RECORD_KEY).union(copies.select(*RECORD_KEY)).distinct())
    touched = stored.join(keys, RECORD_KEY, "left_semi").dropDuplicates(RECORD_KEY)
    return (stored.join(keys, RECORD_KEY, "left_anti").select(*RECORD_COLUMNS)
            .unionByName(merged_records(join_changes(touched, changes))))


def join_changes(current: DataFrame, changes: DataFrame, how: str = "full_outer") -> DataFrame:
    """Stored records joined with a :func:`change_summary` on ``(module, id)``.

    Columns: module, id, payload, modified_time, extracted_at (the latest
    upsert's, else the stored row's), stored (the key was in ``current``),
    stored_deleted, up_runs, del_runs.  ``how="right"`` keeps changed keys
    only.
    """
    stored = current.select("module", "id", "payload", "modified_time", "extracted_at",
                            F.col("is_deleted").alias("stored_deleted"),
                            F.lit(True).alias("stored")).alias("s")
    joined = stored.join(changes.alias("c"), ["module", "id"], how)
    upserted = F.size(F.coalesce(F.col("c.up_runs"), F.array())) > 0
    empty = F.array().cast("array<bigint>")
    return joined.select(
        "module", "id",
        *[F.when(upserted, F.col(f"c.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in ("payload", "modified_time", "extracted_at")],
        F.coalesce(F.col("s.stored"), F.lit(False)).alias("stored"),
        F.coalesce(F.col("s.stored_deleted"), F.lit(False)).alias("stored_deleted"),
        F.coalesce(F.col("c.up_runs"), empty).alias("up_runs"),
        F.coalesce(F.col("c.del_runs"), empty).alias("del_runs"))


def key_flags(current: DataFrame) -> DataFrame:
    """The stored records without their payload: enough to replay run changes."""
    return current.select("module", "id", F.lit(None).cast("string").alias("payload"),
                          F.lit(None).cast("string").alias("modified_time"),
                          F.lit(None).cast("string").alias("extracted_at"), "is_deleted")


def touched(history: DataFrame) -> DataFrame:
    """Keys some merged run upserted or deleted."""
    return history.where((F.size("up_runs") > 0) | (F.size("del_runs") > 0))


def _exists_by(run: Column) -> Column:
    """The key exists once a run ``<= run`` has upserted it, or it was stored."""
    return F.col("stored") | F.exists("up_runs", lambda r: r <= run)


def _live_after(run: Column | None) -> Column:
    """Whether the key is live after all events of runs ``<= run`` (all when None)."""
    def upto(r):
        return F.lit(True) if run is None else r <= run
    first_up = F.array_min("up_runs")
    last_up = F.array_max(F.filter("up_runs", upto))
    last_del = F.array_max(F.filter(
        "del_runs", lambda r: upto(r) & (F.col("stored") | (r >= first_up))))
    deleted = (F.when(last_del.isNotNull() & (last_up.isNull() | (last_del >= last_up)), True)
               .when(last_up.isNotNull(), False)
               .otherwise(F.col("stored_deleted")))
    exists = F.col("stored") | last_up.isNotNull()
    return exists & ~deleted


def merged_records(history: DataFrame) -> DataFrame:
    """The current-state records after every merged run."""
    exists = F.col("stored") | (F.size("up_runs") > 0)
    return history.where(exists).select(
        "module", "id", "payload", "modified_time", "extracted_at",
        (~_live_after(None)).alias("is_deleted"))


def run_changes(history: DataFrame) -> DataFrame:
    """Per module and run: change in live keys, keys flagged and newly flagged.

    Only keys a run touched produce rows.  ``flagged`` counts tombstones that
    matched an existing key (already deleted ones included); ``newly_flagged``
    those live just before the deletes.
    """
    runs = F.array_union("up_runs", "del_runs")
    events = touched(history).select("module", "stored", "stored_deleted", "up_runs",
                                     "del_runs", F.explode(runs).alias("run_id"))
    r = F.col("run_id")
    before = _live_after(r - 1)
    upserted = F.array_contains("up_runs", r)
    deleted_in_run = F.array_contains("del_runs", r)
    mid_live = upserted | before
    flagged = deleted_in_run & _exists_by(r)
    newly = deleted_in_run & mid_live
    after = ~flagged & mid_live
    return (events
            .select("module", "run_id",
                    (after.cast("int") - before.cast("int")).alias("held_change"),
                    flagged.cast("int").alias("flagged"), newly.cast("int").alias("newly_flagged"))
            .groupBy("module", "run_id")
            .agg(F.sum("held_change").alias("held_change"),
                 F.sum("flagged").alias("flagged"),
                 F.sum("newly_flagged").alias("newly_flagged")))


def progress(sync_runs: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """What was merged: a row per run and module synced, and one per record page.

    Columns: run_id, module, page_no (NULL for the run itself), records (on
    the page), started_at, finished_at (of the run).
    """
    runs = sync_runs.select("run_id", F.explode("modules").alias("module"), F.lit(None).cast("bigint").alias("page_no"),
                            F.lit(0).alias("records"), "started_at", "finished_at")
    size = F.coalesce(F.json_array_length(F.get_json_object("body", "$.data")), F.lit(0))
    no_time = F.lit(None).cast("timestamp")
    pages = landed_pages.where(F.col("kind") == "upsert").select(
        "run_id", "module", "page_no", size.alias("records"), no_time.alias("started_at"), no_time.alias("finished_at"))
    return combine_progress(runs.unionByName(pages))


def combine_progress(rows: DataFrame) -> DataFrame:
    """One row per run, module and page from the :func:`progress` of several merges."""
    return rows.groupBy("run_id", "module", "page_no").agg(
        *(F.max(c).alias(c) for c in ("records", "started_at", "finished_at")))


def merged_runs(progress: DataFrame) -> DataFrame:
    """The runs merged so far, like a log of runs."""
    return progress.where(F.col("page_no").isNull()).groupBy("run_id").agg(
        F.max("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"),
        F.collect_set("module").alias("modules"))


def fetched_counts(progress: DataFrame) -> DataFrame:
    """Landed record rows per run and module (repeats within a run counted)."""
    return progress.groupBy("run_id", "module").agg(F.sum("records").alias("fetched"))


def sync_report(held0: DataFrame, history: DataFrame, fetched: DataFrame,
                sync_state: DataFrame, sync_runs: DataFrame, full: bool = False) -> DataFrame:
    """Per run and synced module: mode, fetched, held live afterwards, flagged.

    ``held0`` has the :func:`live_counts` before the first run, ``history``
    :func:`join_changes` rows; only changed keys are read, so these alone (a
    right join) suffice.  ``fetched`` holds :func:`fetched_counts` of the
    merged pages.  ``mode`` is ``full`` when the module had no watermark before
    the run (none stored and no earlier run synced it), else ``delta``;
    ``full=True`` reports every row as a full pull.  All inputs here are per-module or
    per-run aggregates, so the windows span tiny frames.
    """
    grid = sync_runs.select("run_id", F.explode("modules").alias("module")).distinct()
    changes = run_changes(history)
    marks = sync_state.select("module", F.col("watermark").isNotNull().alias("had_mark"))
    per_run = (grid.withColumn("in_run", F.lit(True))
               .join(changes, ["run_id", "module"], "full_outer")
               .join(held0, "module", "left")
               .join(marks, "module", "left"))
    by_module = Window.partitionBy("module").orderBy("run_id")
    running = (by_module.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_sync = F.min(F.when(F.col("in_run"), F.col("run_id"))).over(
        Window.partitionBy("module"))
    report = per_run.select(
        "run_id", "module", "in_run",
        (F.coalesce("held0", F.lit(0))
         + F.sum(F.coalesce("held_change", F.lit(0))).over(running)).cast("long").alias("held"),
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        F.coalesce("newly_flagged", F.lit(0)).cast("long").alias("newly_flagged"),
        F.when(F.lit(full), F.lit("full"))
        .when(F.coalesce("had_mark", F.lit(False)) | (F.col("run_id") > first_sync), F.lit("delta"))
        .otherwise(F.lit("full")).alias("mode"))
    return (report.where(F.col("in_run"))
            .join(fetched, ["run_id", "module"], "left")
            .select("run_id", "module", "mode",
                    F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
                    "held", "flagged", "newly_flagged")
            .orderBy("run_id", "module"))


def advance_sync_state(sync_state: DataFrame, sync_runs: DataFrame,
                       fetched: DataFrame) -> DataFrame:
    """Sync state after the given runs: each synced module moves to its last run.

    The watermark is the last run's start (so edits made during the run are
    fetched again next time), ``last_run_at`` its end and ``records_seen`` the
    records it landed for the module (0 when none).  Modules no run synced
    keep their stored row, as do modules whose stored watermark is newer.
    ``fetched`` holds :func:`fetched_counts`.
    """
    synced = sync_runs.select("run_id", "started_at", "finished_at",
                              F.explode("modules").alias("module"))
    last = (synced.groupBy("module")
            .agg(F.max_by(F.struct("run_id", "started_at", "finished_at"), "run_id").alias("r"))
            .select("module", F.col("r.run_id").alias("run_id"),
                    F.col("r.started_at").alias("started_at"),
                    F.col("r.finished_at").alias("finished_at")))
    moved = (last.join(fetched, ["run_id", "module"], "left")
             .select("module", iso_utc_text("finished_at").alias("last_run_at"),
                     iso_utc_text("started_at").alias("watermark"),
                     F.coalesce("fetched", F.lit(0)).cast("long").alias("records_seen")))
    marks = sync_state.select("module", utc_instant("watermark").alias("_stored"))
    moved = (moved.join(marks, "module", "left")
             .where(F.col("_stored").isNull() | (utc_instant("watermark") >= F.col("_stored"))).drop("_stored"))
    kept = sync_state.join(moved.select("module"), "module", "left_anti")
    return kept.select("module", "last_run_at", "watermark", "records_seen").unionByName(moved)


def restrict_runs(df: DataFrame, run_ids: Sequence[int] | None) -> DataFrame:
    """Rows of the given runs only (all runs when ``run_ids`` is None)."""
    return df if run_ids is None else df.where(F.col("run_id").isin(list(run_ids)))
