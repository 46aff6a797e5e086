"""Continuous merge of landed pages with Structured Streaming.

Record and user pages are read as one stream of files with
``trigger(availableNow)``; the checkpoint records which files were merged, so
a restart reads only new ones.  Each micro-batch merges its users before its
records and writes versions named after the batch, so a replayed batch writes
its own versions again.  Positions of arrival are kept with the data: pages
may come late, again, or split over batches, and the tables are those of one
merge of all pages.

No event-time watermark is used: a late record is never dropped.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions.joins import broadcast_if_small
from dealbook.functions.money import as_money, exact_sum, sum_of
from dealbook.operators import analyses, entities, reports, sync
from dealbook.plans import refresh
from dealbook.plans.store import TableStore
from dealbook.sources.tables import LANDED_PAGES_SCHEMA, RECORDS_SCHEMA, USER_PAGES_SCHEMA, USERS_SCHEMA, conform

AfterMerge = Callable[[TableStore, str, CrmConfig], None]


def page_stream(store: TableStore, folder: str, files: str = "landed_pages*", user_files: str = "user_pages*",
                files_per_batch: int | None = None) -> DataFrame:
    """The page tables of a folder, told apart by name, as one stream; user pages have no module.

    A table is a file, several files or a directory of files.
    """
    def read(schema, pattern):
        reader = store.spark.readStream.schema(schema)
        reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
        return reader.parquet(f"{folder.rstrip('/')}/{pattern}")

    users = read(USER_PAGES_SCHEMA, user_files)
    return read(LANDED_PAGES_SCHEMA, files).unionByName(
        users.withColumn("kind", F.lit("users")), allowMissingColumns=True)


def merge_stream(store: TableStore, folder: str, checkpoint: str, sync_runs: DataFrame,
                 config: CrmConfig = DEFAULT_CONFIG, after_merge: AfterMerge | None = None, **files) -> None:
    """Merge every landed page file not merged yet into the store.

    The store (see :func:`dealbook.plans.refresh.seed_store`) must be advanced
    only by this stream and its checkpoint, since batch ids name the versions.
    ``sync_runs`` is the log of runs; the sync state follows those whose pages
    were merged.  ``after_merge`` runs after each batch with its version.  Runs
    until the files present at start are merged, then stops; call again to
    pick up new files.  ``files`` are options of :func:`page_stream`.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id + 1:010d}"
        record_pages = batch.where("kind <> 'users'")
        if not (user_pages := batch.where("kind = 'users'")).isEmpty():
            refresh.merge_users(store, user_pages, version)
        if not record_pages.isEmpty():
            runs = sync_runs.join(record_pages.select("run_id").distinct(), "run_id", "left_semi")
            refresh.merge_runs(store, refresh.Landing(record_pages, None, runs), config, version)
            if after_merge is not None:
                after_merge(store, version, config)

    (page_stream(store, folder, **files).writeStream.foreachBatch(merge)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def deal_owners(store: TableStore, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every live deal of the store with its owner's current details.

    Owners are looked up when this is read, so a changed user shows on all
    their deals, also on those that no page has sent again.
    """
    deals = entities.deals(refresh.records(store), config, columns=["id", "owner_id", "owner_name"])
    return analyses.resolve_owners(deals, entities.users(store.read("users", USERS_SCHEMA)))


def bookings_shares(deals: DataFrame, sign: int = 1) -> DataFrame:
    """What deals add to each fiscal year's bookings (or take away): deals, those with an amount, their exact total."""
    return (reports.booked(deals).groupBy("fiscal_year")
            .agg((F.count("*") * sign).alias("deals"), (F.count("amount_inr") * sign).alias("valued"),
                 exact_sum(F.col("amount_inr") * sign).alias("total")))


def update_bookings(store: TableStore, version: str, config: CrmConfig = DEFAULT_CONFIG) -> None:
    """Bring the stored fiscal-year bookings up to the newest records, as ``version``.

    Only deals changed since the bookings were last written are parsed: what
    each added before is taken away and what it adds now is added.  Bookings
    bear the version of the records they stand for, so a repeated batch
    changes nothing.
    """
    key_state = [*sync.RECORD_KEY, "arrival", "up_runs", "del_runs"]
    changes = store.read("record_changes").where("module = 'Deals'").select(key_state)
    if last := store.version("bookings"):
        last = last.split("-")[0]
        before = store.read("records", RECORDS_SCHEMA, store.version("records", last))
        seen = store.read("record_changes", version=store.version("record_changes", last)).select(key_state)
        changes, shares = changes.subtract(seen), store.read("bookings")
    else:
        before = store.read_start("records", RECORDS_SCHEMA)
        shares = bookings_shares(entities.deals(before, config, columns=reports.BOOKED))
    keys = broadcast_if_small(changes.select(*sync.RECORD_KEY))

    def changed(records: DataFrame, sign: int) -> DataFrame:
        deals = records.where("module = 'Deals'").join(keys, sync.RECORD_KEY, "left_semi").dropDuplicates(sync.RECORD_KEY)
        return bookings_shares(entities.deals(deals, config, columns=reports.BOOKED), sign)

    total = (shares.unionByName(changed(before, -1)).unionByName(changed(refresh.records(store), 1))
             .groupBy("fiscal_year").agg(F.sum("deals").alias("deals"), F.sum("valued").alias("valued"), sum_of("total").alias("total")))
    store.write("bookings", total, version)


def bookings_fiscal(store: TableStore) -> DataFrame:
    """The stored bookings as :func:`dealbook.operators.reports.bookings_fiscal` shows them.

    Before any record page was merged, they are those of the starting records.
    """
    if not store.has("bookings"):
        current = refresh.records(store).dropDuplicates(sync.RECORD_KEY)
        return reports.bookings_fiscal(entities.deals(current, columns=reports.BOOKED))
    valued = F.col("valued") > 0
    return (store.read("bookings").where("deals > 0")
            .select("fiscal_year", F.col("deals").alias("deals_won"),
                    F.when(valued, as_money("total")).alias("revenue_inr"),
                    F.when(valued, as_money("total", count="valued")).alias("avg_deal_inr"))
            .orderBy("fiscal_year"))
