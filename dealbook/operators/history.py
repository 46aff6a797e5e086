"""Every version that records had, and what changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions.joins import broadcast_if_small
from dealbook.functions.money import as_money, difference, exact_sum
from dealbook.operators import entities, reports
from dealbook.operators.sync import RECORD_KEY

VERSION_COLUMNS = ["module", "id", "from_run", "to_run", "payload", "modified_time", "is_deleted"]
PLACE = "struct<page_no: bigint, pos: int>"


def run_events(landed: DataFrame, tombstones: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each run did to each key: the version it sent last, if any, and whether it deleted the key.

    Columns: module, id, from_run, value (payload and modified_time), place
    (where the run sent it), deleted.
    """
    value = F.struct("payload", "modified_time")
    ups = landed.select(*RECORD_KEY, F.col("run_id").alias("from_run"), value.alias("value"),
                        F.struct("page_no", "pos").cast(PLACE).alias("place"), F.lit(False).alias("deleted"))
    gone = tombstones.where(~F.col("module").isin(list(config.delete_exempt))).select(
        *RECORD_KEY, F.col("run_id").alias("from_run"), F.lit(True).alias("deleted"))
    return _per_run(ups.unionByName(gone, allowMissingColumns=True))


def _per_run(events: DataFrame) -> DataFrame:
    sent = F.max_by(F.struct("value", "place"), F.struct(F.col("value").isNotNull(), "place"))
    return (events.groupBy(*RECORD_KEY, "from_run").agg(sent.alias("v"), F.max("deleted").alias("deleted"))
            .select(*RECORD_KEY, "from_run", "v.*", "deleted"))


def first_versions(records: DataFrame) -> DataFrame:
    """Stored records as versions that run 0 started."""
    return records.select(*RECORD_KEY, F.lit(0).cast("bigint").alias("from_run"), F.lit(None).cast("bigint").alias("to_run"),
                          "payload", "modified_time", "is_deleted", F.lit(None).cast(PLACE).alias("place"))


def add_versions(versions: DataFrame, events: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """``versions`` with the versions that :func:`run_events` start.

    A run starts one for each key that it sends and for each live key that it
    deletes.  Only keys with events are sorted; all others pass through.
    Adding a run again changes nothing, and a run may be added late, unless it
    sends a record whose deletion was added before.  ``copies`` are
    :func:`~dealbook.operators.sync.repeated_keys` of stored records, of which
    one version stays.
    """
    keys = events.select(*RECORD_KEY)
    keys = broadcast_if_small((keys if copies is None else keys.union(copies.select(*RECORD_KEY))).distinct())
    sent = (F.col("from_run") == 0) | F.col("place").isNotNull()
    known = versions.join(keys, RECORD_KEY, "left_semi").select(
        *RECORD_KEY, "from_run", F.when(sent, F.struct("payload", "modified_time")).alias("value"), "place",
        F.col("is_deleted").alias("deleted"))
    by_run = Window.partitionBy(*RECORD_KEY).orderBy("from_run")
    states = (_per_run(known.unionByName(events))
              .withColumn("state", F.last("value", ignorenulls=True).over(by_run)).where("state is not null")
              .withColumn("was_deleted", F.lag("deleted").over(by_run))
              .where("value is not null or not was_deleted")
              .select(*RECORD_KEY, "from_run", F.lead("from_run").over(by_run).alias("to_run"), "state.*",
                      F.col("deleted").alias("is_deleted"), "place"))
    return versions.join(keys, RECORD_KEY, "left_anti").select(*VERSION_COLUMNS, "place").unionByName(states)


def records_after(versions: DataFrame, run_id: int) -> DataFrame:
    """The records as they were after a run."""
    return versions.where((F.col("from_run") <= run_id) & (F.col("to_run").isNull() | (F.col("to_run") > run_id)))


def bookings_bridge(versions: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each fiscal year's bookings came from the first versions of the deals to the latest.

    Deals with one version are the same before and after and are parsed once.
    """
    deals = versions.where("module = 'Deals' and (from_run = 0 or to_run is null)")
    flags = {"before": F.col("from_run") == 0, "after": F.col("to_run").isNull()}
    parsed = reports.booked(entities.deals(
        # the flags go through the typed table in a column that it passes on
        deals.withColumn("extracted_at", F.concat_ws(",", *(F.when(f, F.lit(n)) for n, f in flags.items()))),
        config, columns=["id", *reports.BOOKED, "extracted_at"]))
    amount = F.coalesce("amount_inr", F.lit(0.0))
    per_deal = parsed.groupBy("fiscal_year", "id").agg(
        *(F.max(F.when(F.col("extracted_at").contains(n), amount)).alias(n) for n in flags))
    added, removed, both = "before is null", "after is null", "before is not null and after is not null"

    def total(column: str, where: str = "true", less: str = "0d"):
        return as_money(difference(*(exact_sum(F.when(F.expr(where), F.expr(c))) for c in (column, less))))

    return per_deal.groupBy("fiscal_year").agg(
        total("before").alias("before_inr"),
        F.count_if(F.expr(added)).alias("added_deals"), total("after", added).alias("added_inr"),
        F.count_if(F.expr(removed)).alias("removed_deals"), total("before", removed).alias("removed_inr"),
        total("after", both, less="before").alias("revalued_inr"), total("after").alias("after_inr")).orderBy("fiscal_year")


def field_changes(versions: DataFrame) -> DataFrame:
    """Which top-level payload fields of which record each run changed, as JSON text before and after.

    Payloads are compared as parsed JSON: the order of keys, spacing and the
    format of numbers don't matter, and null equals a missing field.  Only
    versions that a later one follows, and those followers, are parsed.  Both
    payloads of a change are compared within their row, so that only fields
    that differ become rows of their own.
    """
    sent = versions.where("from_run > 0 or to_run is not null").where("place is not null or from_run = 0")
    by_run = Window.partitionBy(*RECORD_KEY).orderBy("from_run")
    pairs = (sent.select(*RECORD_KEY, F.col("from_run").alias("run_id"), F.lag("payload").over(by_run).alias("old"),
                         F.col("payload").alias("new")).where("old is not null and old <> new"))

    def fields(payload: str):
        return F.expr(f"coalesce(cast(try_parse_json({payload}) as map<string, variant>), map())")

    def text(value):
        return F.when(~F.is_variant_null(value), F.regexp_replace(F.to_json(value), r"^(-?[0-9]+)\.0$", "$1"))

    both = F.map_zip_with(fields("old"), fields("new"), lambda _, old, new: F.struct(
        text(old).alias("old_value"), text(new).alias("new_value")))
    changed = F.map_filter(both, lambda _, v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select("run_id", *RECORD_KEY, F.explode(changed).alias("field", "v")).select("run_id", *RECORD_KEY, "field", "v.*")
