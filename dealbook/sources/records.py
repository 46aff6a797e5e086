"""Scans over the stored ``records`` table and field discovery."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealbook.config import DEFAULT_CONFIG, CrmConfig


def check_modules(modules: Iterable[str], config: CrmConfig = DEFAULT_CONFIG) -> list[str]:
    """Validate module names (exact, case-sensitive); unknown names raise."""
    modules = list(modules)
    unknown = [m for m in modules if m not in config.modules]
    if unknown:
        raise ValueError(f"unknown module(s) {unknown}; synced modules are {list(config.modules)}")
    return modules


def live_records(records: DataFrame, modules: Sequence[str] | str,
                 config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored records of the given modules, soft-deleted rows dropped.

    Both predicates reach the Parquet scan, and a store partitioned by
    ``module`` reads only the named partitions.
    """
    if isinstance(modules, str):
        modules = [modules]
    modules = check_modules(modules, config)
    return records.where(F.col("module").isin(modules) & ~F.col("is_deleted"))


def field_catalog(records: DataFrame, limit: int = 50) -> DataFrame:
    """Top-level payload keys per module with the number of records carrying each.

    All rows count, deleted ones included.  ``rank`` orders a module's keys by
    records descending, then by key in code-point order; ranks above ``limit``
    are dropped (the source's field-list cap).
    """
    counts = (records
              .select("module", F.explode(F.json_object_keys("payload")).alias("field"))
              .groupBy("module", "field").agg(F.count(F.lit(1)).alias("records")))
    by_module = Window.partitionBy("module").orderBy(F.desc("records"), F.asc("field"))
    return (counts.withColumn("rank", F.row_number().over(by_module).cast("int"))
            .where(F.col("rank") <= limit)
            .select("module", "field", "records", "rank"))


def module_census(records: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Live record count of each expected module; absent modules show 0.

    Counting is a partial aggregate over the scan; the expected list is joined
    to the at most one-row-per-module result.
    """
    spark = records.sparkSession
    wanted = spark.createDataFrame([(m,) for m in expected], "module string")
    counts = (records.where(~F.col("is_deleted") & F.col("module").isin(list(expected)))
              .groupBy("module").agg(F.count(F.lit(1)).alias("records")))
    return (wanted.join(counts, "module", "left")
            .select("module",
                    (F.coalesce("records", F.lit(0)) > 0).alias("present"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def field_profile(records: DataFrame, module: str, fields: Sequence[str],
                  config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value frequencies of raw payload fields of one module's live records.

    ``value`` is the field's JSON value as text: a string without quotes, other
    values as JSON text.  A JSON null and a missing key are one NULL group.
    """
    schema = StructType([StructField(f, StringType()) for f in fields])
    parsed = live_records(records, [module], config).select(
        F.from_json("payload", schema).alias("p"))
    pairs = parsed.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("p")[f].alias("value")) for f in fields
    ])).alias("kv")).select("kv.field", "kv.value")
    return (pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(module).alias("module"), "field", "value", "records"))
