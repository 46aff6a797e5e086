"""Stored tables of the CRM data layer and how to read them.

A *table folder* holds one Parquet table per name (``<folder>/<name>.parquet``
or a directory of that name).  Reads select the documented columns in their
documented order, so later steps see one schema whatever the files carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)

RECORDS_SCHEMA = StructType([
    StructField("module", StringType(), False),
    StructField("id", StringType(), False),
    StructField("payload", StringType(), False),
    StructField("modified_time", StringType(), True),
    StructField("extracted_at", StringType(), False),
    StructField("is_deleted", BooleanType(), False),
])

USERS_SCHEMA = StructType([
    StructField("id", StringType(), False),
    StructField("payload", StringType(), False),
    StructField("extracted_at", StringType(), False),
])

SYNC_STATE_SCHEMA = StructType([
    StructField("module", StringType(), False),
    StructField("last_run_at", StringType(), True),
    StructField("watermark", StringType(), True),
    StructField("records_seen", LongType(), True),
])

SYNC_RUNS_SCHEMA = StructType([
    StructField("run_id", LongType(), False),
    StructField("started_at", TimestampType(), False),
    StructField("finished_at", TimestampType(), True),
    StructField("modules", ArrayType(StringType()), False),
])

LANDED_PAGES_SCHEMA = StructType([
    StructField("run_id", LongType(), False),
    StructField("module", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("page_no", LongType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("body", StringType(), False),
])

USER_PAGES_SCHEMA = StructType([
    StructField("run_id", LongType(), False),
    StructField("page_no", LongType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("body", StringType(), False),
])

SNAPSHOT_SCHEMA = StructType([
    StructField("snapshot_date", DateType(), False),
    StructField("deal_id", StringType(), False),
    StructField("deal_name", StringType(), True),
    StructField("stage", StringType(), True),
    StructField("pipeline", StringType(), True),
    StructField("amount_inr", DoubleType(), True),
    StructField("probability", DoubleType(), True),
    StructField("closing_date", DateType(), True),
    StructField("owner_name", StringType(), True),
])

TABLE_SCHEMAS = {
    "crm_records": RECORDS_SCHEMA,
    "crm_users": USERS_SCHEMA,
    "sync_state": SYNC_STATE_SCHEMA,
    "sync_runs": SYNC_RUNS_SCHEMA,
    "landed_pages": LANDED_PAGES_SCHEMA,
    "user_pages": USER_PAGES_SCHEMA,
    "pipeline_snapshots": SNAPSHOT_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, in the schema's order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a table folder with its documented schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class CrmTables:
    """Lazy access to the stored tables of one table folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        aliases = {"records": "crm_records", "users": "crm_users",
                   "snapshots": "pipeline_snapshots"}
        table = aliases.get(name, name)
        if table not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, table)
