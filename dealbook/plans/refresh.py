"""The refresh jobs: merge landed runs, advance sync state, rebuild typed tables,
freeze the open pipeline.

State lives in a :class:`~dealbook.plans.store.TableStore`: ``records``,
``users``, ``sync_state`` and the typed tables are versioned, plain Parquet
tables; a snapshot run writes only its own date.  Every job writes data first
and sync state last, and a failing step raises before anything after it runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions.joins import broadcast_if_small
from dealbook.functions.parsing import utc_instant
from dealbook.operators import entities, history, snapshots as snaps, sync
from dealbook.plans.store import TableStore
from dealbook.sources import pages
from dealbook.sources.tables import (
    RECORDS_SCHEMA, SNAPSHOT_SCHEMA, SYNC_STATE_SCHEMA, USERS_SCHEMA, conform, read_table,
    table_path,
)

SEED_VERSION = "0000000000"
SYNC_REPORT_COLUMNS = ["run_id", "module", "mode", "fetched", "held", "flagged", "newly_flagged"]


@dataclass
class Landing:
    """Landed input of one or more sync runs."""
    landed_pages: DataFrame
    user_pages: DataFrame
    sync_runs: DataFrame

    def of_modules(self, modules: Sequence[str]) -> "Landing":
        """The pages of these modules, with runs that sync these and no others."""
        wanted = F.array(*map(F.lit, modules))
        return Landing(self.landed_pages.where(F.col("module").isin(list(modules))), self.user_pages,
                       self.sync_runs.withColumn("modules", wanted))

    def only(self, run_ids: Sequence[int] | None) -> "Landing":
        return Landing(sync.restrict_runs(self.landed_pages, run_ids),
                       sync.restrict_runs(self.user_pages, run_ids),
                       sync.restrict_runs(self.sync_runs, run_ids))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        return cls(read_table(spark, folder, "landed_pages"),
                   read_table(spark, folder, "user_pages"),
                   read_table(spark, folder, "sync_runs"))


HISTORY = "pipeline_snapshots"
FROZEN = "frozen_days"


def seed_store(store: TableStore, folder: str) -> TableStore:
    """Start a store from the tables of a folder, which stay where they are."""
    store.start = {"records": table_path(folder, "crm_records"), "users": table_path(folder, "crm_users"),
                   "sync_state": table_path(folder, "sync_state"), HISTORY: table_path(folder, "pipeline_snapshots")}
    return store


def snapshot_history(store: TableStore) -> DataFrame:
    """The snapshot history: the stored table, with each date frozen since replaced.

    A snapshot run writes its date as table ``frozen_days/<date>``.  The list
    of dates is one entry per calendar day.
    """
    base = store.read(HISTORY, SNAPSHOT_SCHEMA)
    days = store.members(FROZEN)
    if not days:
        return base
    frozen = store.spark.read.schema(SNAPSHOT_SCHEMA).parquet(*[store.path(f"{FROZEN}/{d}") for d in days])
    return (base.where(~F.col("snapshot_date").isin([snaps.parse_as_of(d) for d in days]))
            .unionByName(conform(frozen, SNAPSHOT_SCHEMA)))


def records(store: TableStore) -> DataFrame:
    """The current records."""
    return store.read("records", RECORDS_SCHEMA)


def merge_runs(store: TableStore, landing: Landing, config: CrmConfig = DEFAULT_CONFIG,
               version: str | None = None) -> None:
    """Merge the pages of ``landing`` into the store's records and advance the sync state.

    Writes a new version of four tables, in this order: ``record_changes``
    (one row per key that any merge so far has changed), ``records``,
    ``sync_progress`` (runs and pages merged) and ``sync_state``.  Records and
    state follow from the changes and the starting tables alone.  So pages may
    arrive in any order, in any batches and again: the result is that of one
    merge of all of them.
    """
    version = version or store.next_version("sync_state")
    stored = store.read_start("records", RECORDS_SCHEMA)
    if not store.has("repeated_keys"):
        store.write("repeated_keys", sync.repeated_keys(stored))
    landed = pages.land_records(pages.ingest_record_pages(landing.landed_pages, with_fetched_at=True))
    changes = sync.change_summary(landed, pages.ingest_delete_pages(landing.landed_pages), config)
    if store.has("record_changes"):
        changes = sync.combine_changes(store.read("record_changes").unionByName(changes))
    store.write("record_changes", changes, version)
    store.write("records", conform(sync.apply_changes(
        stored, store.read("record_changes"), store.read("repeated_keys")), RECORDS_SCHEMA), version)
    progress = sync.progress(landing.sync_runs, landing.landed_pages)
    if store.has("sync_progress"):
        progress = sync.combine_progress(store.read("sync_progress").unionByName(progress))
    store.write("sync_progress", progress, version)
    progress = store.read("sync_progress")
    store.write("sync_state", sync.advance_sync_state(
        store.read_start("sync_state", SYNC_STATE_SCHEMA), sync.merged_runs(progress), sync.fetched_counts(progress)),
        version)


def run_report(store: TableStore, sync_runs: DataFrame | None = None, full: bool = False) -> DataFrame:
    """The sync report of the merged runs, or of those in ``sync_runs``, per run and module.

    Only the changed keys are looked up in the stored records.
    """
    stored, changes = store.read_start("records", RECORDS_SCHEMA), store.read("record_changes")
    copies, progress = store.read("repeated_keys"), store.read("sync_progress")
    keys = broadcast_if_small(changes.select(*sync.RECORD_KEY))
    touched = sync.key_flags(stored.join(keys, sync.RECORD_KEY, "left_semi")).dropDuplicates(sync.RECORD_KEY)
    report = sync.sync_report(sync.live_counts(stored, copies), sync.join_changes(touched, changes, how="right"),
                              sync.fetched_counts(progress), store.read_start("sync_state", SYNC_STATE_SCHEMA),
                              sync.merged_runs(progress), full)
    if sync_runs is not None:
        own = sync_runs.select("run_id", F.explode("modules").alias("module")).distinct()
        report = report.join(own, ["run_id", "module"], "left_semi")
    return report.select(SYNC_REPORT_COLUMNS).orderBy("run_id", "module")


def merge_users(store: TableStore, user_pages: DataFrame, version: str | None = None) -> DataFrame:
    """Merge landed user pages, in any order, into the store's users; returns them as written."""
    store.write("users", sync.upsert_users(
        store.read("users"), pages.ingest_user_pages(user_pages, with_fetched_at=True)), version)
    return store.read("users", USERS_SCHEMA)


def keep_versions(store: TableStore, landing: Landing, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add what the runs of ``landing`` did to the store's ``record_versions``; returns all versions.

    The first call starts from the stored records.  Adding runs again changes nothing.
    """
    stored = store.read_start("records", RECORDS_SCHEMA)
    if not store.has("repeated_keys"):
        store.write("repeated_keys", sync.repeated_keys(stored))
    landed = pages.land_records(pages.ingest_record_pages(landing.landed_pages, with_fetched_at=True))
    store.write("run_events", history.run_events(landed, pages.ingest_delete_pages(landing.landed_pages), config))
    known = store.read("record_versions") if store.has("record_versions") else history.first_versions(stored)
    store.write("record_versions", history.add_versions(known, store.read("run_events"), store.read("repeated_keys")))
    return store.read("record_versions")


def backfill_snapshots(store: TableStore, sync_runs: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Freeze the open deals after each run whose day has no snapshot; returns the history.

    Deals are taken from the store's ``record_versions``, as they were after
    the day's last run.  Days that are in the history stay as they are.  The
    loop is over days, of which each has one write.
    """
    utc_day = F.to_utc_timestamp("started_at", F.current_timezone()).cast("date")
    last = sync_runs.groupBy(utc_day.alias("day")).agg(F.max("run_id").alias("run_id"))
    known = snapshot_history(store).select(F.col("snapshot_date").alias("day")).distinct()
    for day, run_id in last.join(known, "day", "left_anti").orderBy("day").collect():
        then = history.records_after(store.read("record_versions"), run_id).withColumn("extracted_at", F.lit(""))
        rows = snaps.open_deal_rows(entities.deals(then, config, columns=snaps.DEAL_COLUMNS), day)
        store.write(f"{FROZEN}/{day.isoformat()}", conform(rows, SNAPSHOT_SCHEMA))
    return snapshot_history(store)


def module_status(store: TableStore, report: DataFrame) -> DataFrame:
    """Each module after a refresh: its line of the ``report``, or the records it holds if it was left out."""
    stored = sync.live_counts(store.read_start("records", RECORDS_SCHEMA), store.read("repeated_keys"))
    state = store.read("sync_state", SYNC_STATE_SCHEMA).select("module", utc_instant("watermark").alias("watermark"))
    zero = F.lit(0).cast("bigint")
    return (state.join(report, "module", "full_outer").join(stored, "module", "left")
            .select("module", "mode", F.coalesce("fetched", zero).alias("fetched"), F.coalesce("held", "held0", zero).alias("held"),
                    F.coalesce("flagged", zero).alias("flagged"), F.coalesce("newly_flagged", zero).alias("newly_flagged"),
                    "watermark").orderBy("module"))


def build_typed_tables(store: TableStore, config: CrmConfig = DEFAULT_CONFIG,
                       parallelism: int = 4) -> DataFrame:
    """Write the nine typed tables from the current records and users.

    Each table reads only its module's rows; the tables are written by
    concurrent Spark jobs.  Returns ``(table_name, rows)`` per table, counted
    by the write itself.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    current = records(store)
    version = store.next_version("typed_deals")
    frames = {name: build(current, config) for name, build in entities.TYPED_TABLES.items()}
    frames["typed_users"] = entities.users(store.read("users", USERS_SCHEMA))

    def write(item):
        name, frame = item
        seen = Observation(name)
        store.write(name, frame.observe(seen, F.count(F.lit(1)).alias("rows")), version)
        return name, int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        written = list(pool.map(write, frames.items()))
    return store.spark.createDataFrame(written, "table_name string, rows bigint")


def snapshot_open_deals(store: TableStore, as_of, config: CrmConfig = DEFAULT_CONFIG,
                        deals: DataFrame | None = None) -> DataFrame:
    """Freeze the open deals of the current records under ``as_of``; returns the history.

    Only the ``as_of`` date changes: its rows are replaced by this freeze,
    which may be empty.  Running it twice gives the same history.  ``deals``
    are the typed deals, if they are at hand.
    """
    day = snaps.parse_as_of(as_of)
    if deals is None:
        deals = entities.deals(records(store), config, columns=snaps.DEAL_COLUMNS)
    rows = snaps.open_deal_rows(deals, day)
    store.write(f"{FROZEN}/{day.isoformat()}", conform(rows, SNAPSHOT_SCHEMA))
    return snapshot_history(store)


def daily_refresh(store: TableStore, landing: Landing, run_id: int, as_of,
                  config: CrmConfig = DEFAULT_CONFIG, modules: Sequence[str] | None = None,
                  full: bool = False) -> DataFrame:
    """The daily job for one run: users, records and deletes, state, typed tables, snapshot.

    ``modules`` limits records, deletes and state to the named modules, which
    then count as synced even if the run landed nothing for them; ``full``
    reports them as full pulls.  Unknown names are refused before any write.
    Steps run in order and stop at the first failure.  Returns the run's
    sync report.
    """
    day = snaps.parse_as_of(as_of)
    run = landing.only([run_id])
    if modules is not None:
        if unknown := sorted(set(modules) - set(config.modules)):
            raise ValueError(f"unknown modules: {', '.join(unknown)}")
        run = run.of_modules(modules)
    merge_users(store, run.user_pages)
    merge_runs(store, run, config)
    build_typed_tables(store, config)
    snapshot_open_deals(store, day, config, store.read("typed_deals"))
    return run_report(store, run.sync_runs, full)
