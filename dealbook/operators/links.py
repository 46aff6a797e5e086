"""Records that name each other: references checked against their targets, and one timeline per account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions import utc_date
from dealbook.operators import entities
from dealbook.operators.entities import parse_once, payload_schema
from dealbook.sources.records import live_records

#: (module, payload field, module of the record that it names)
REFERENCES = [
    ("Deals", "Owner", "Users"), ("Deals", "Account_Name", "Accounts"), ("Deals", "Contact_Name", "Contacts"),
    ("DealHistory", "Potential_Name", "Deals"), ("Leads", "Owner", "Users"),
    ("Leads", "Converted_Account", "Accounts"), ("Contacts", "Account_Name", "Accounts"),
]
#: The payload key with the current name of a target.
NAME_KEYS = {"Accounts": "Account_Name", "Contacts": "Full_Name", "Deals": "Deal_Name", "Users": "full_name"}


def references(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """What live records refer to: rows (module, field, target, ref_id, ref_name, refs), equal references counted.

    All payloads are parsed once, for all fields.  Counting first keeps a
    record that many others name from being a hot key later.
    """
    modules, names = sorted({m for m, *_ in REFERENCES}), sorted({f for _, f, _ in REFERENCES})
    found = [F.when((F.col("module") == m) & F.col(f"p.{f}.id").isNotNull(),
                    F.struct(F.lit(f).alias("field"), F.lit(t).alias("target"), F.col(f"p.{f}.id").alias("ref_id"),
                             F.col(f"p.{f}.name").alias("ref_name"))) for m, f, t in REFERENCES]
    return (parse_once(live_records(records, modules, config), payload_schema([], names))
            .select("module", F.explode(F.array_compact(F.array(*found))).alias("r")).select("module", "r.*")
            .groupBy("module", "field", "target", "ref_id", "ref_name").agg(F.count("*").alias("refs")))


def lookup_integrity(records: DataFrame, users: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per kind of reference: how many name a live record as it is called now, a renamed, deleted or missing one.

    ``records`` hold one row per key.
    """
    def named(rows: DataFrame, target: str, gone: Column) -> DataFrame:
        return rows.select(F.lit(target).alias("target"), F.col("id").alias("ref_id"), gone.alias("gone"),
                           F.get_json_object("payload", f"$.{NAME_KEYS[target]}").alias("name"))

    targets = named(users, "Users", F.lit(False))
    for module in ("Accounts", "Contacts", "Deals"):
        targets = targets.unionByName(named(records.where(F.col("module") == module), module, F.col("is_deleted")))
    state = (F.when(F.col("gone").isNull(), "missing").when(F.col("gone"), "deleted")
             .when(F.col("name").eqNullSafe(F.col("ref_name")), "intact").otherwise("renamed"))
    checked = references(records, config).join(targets, ["target", "ref_id"], "left").withColumn("state", state)
    kinds = records.sparkSession.createDataFrame(REFERENCES, "module string, field string, target string")
    counts = [F.coalesce(F.sum(F.when(F.col("state") == s, F.col("refs"))), F.lit(0)).alias(s)
              for s in ("intact", "renamed", "deleted", "missing")]
    return (kinds.join(checked, ["module", "field", "target"], "left").groupBy("module", "field", "target")
            .agg(F.coalesce(F.sum("refs"), F.lit(0)).alias("refs"), *counts))


def account_timeline(records: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """The dated notes, activities and deal stage changes of each live account, with the gaps between them.

    ``days_since_previous`` counts from the account's latest earlier date with
    any touch point; those of one date share it.  Gaps are found between the
    distinct dates, so no task sorts all touch points of a busy account.
    """
    def parsed(modules: list[str], schema: StructType) -> DataFrame:
        return parse_once(live_records(records, modules, config), schema)

    notes = parsed(["Notes"], payload_schema(["Created_Time", "Note_Title"], ["Parent_Id"])).select(
        F.col("p.Parent_Id.id").alias("account_id"), "module", "id", utc_date("p.Created_Time").alias("happened_on"),
        F.col("p.Note_Title").alias("title"))
    acts = entities.activities(records, config, columns=[
        "activity_type", "id", "activity_date", "subject", "related_id"]).select(
        F.col("related_id").alias("account_id"), F.col("activity_type").alias("module"), "id",
        F.col("activity_date").alias("happened_on"), F.col("subject").alias("title"))
    deals = entities.deals(records, config, columns=["id", "account_id"]).withColumnRenamed("id", "deal_id")
    moves = (entities.deal_history(records, config, columns=["id", "deal_id", "changed_at", "stage_raw"])
             .join(deals, "deal_id").select("account_id", F.lit("DealHistory").alias("module"), "id",
                                            F.col("changed_at").cast("date").alias("happened_on"), F.col("stage_raw").alias("title")))
    accounts = entities.accounts(records, config, columns=["id"]).select(F.col("id").alias("account_id"))
    touches = (notes.unionByName(acts).unionByName(moves).where("happened_on is not null")
               .join(accounts, "account_id", "left_semi"))
    dates = touches.select("account_id", "happened_on").distinct()
    before = F.lag("happened_on").over(Window.partitionBy("account_id").orderBy("happened_on"))
    return touches.join(dates.withColumn("days_since_previous", F.date_diff("happened_on", before)),
                        ["account_id", "happened_on"]).select(
        "account_id", "module", "id", "happened_on", "title", "days_since_previous")
