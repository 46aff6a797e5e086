"""Exports of the views and dashboard aggregates as CSV and JSON.

Each output is a new directory of part files written by the executors; an
existing directory is an error, never overwritten.  Row
counts come from the write itself through an ``Observation``, so nothing is
computed twice.  CSV keeps text exactly: RFC 4180 quoting with doubled
quotes, no whitespace trimming, UTF-8; read it back with ``multiLine``.
JSON keeps NULL fields as ``null``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.operators import reports
from dealbook.plans.catalog import check_view_names

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""', "nullValue": "",
}

CSV_READ_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _write_counted(df: DataFrame, name: str, write) -> int:
    seen = Observation(f"rows_{name}")
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def _write_all(frames: Mapping[str, DataFrame], write, parallelism: int) -> list[tuple]:
    """Write independent outputs as concurrent Spark jobs; returns (name, rows)."""
    def one(item):
        name, df = item
        return name, _write_counted(df, name, lambda d: write(name, d))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, frames.items()))


def export_csv(views: Mapping[str, DataFrame], out: str,
               names: Sequence[str] | None = None, parallelism: int = 4) -> DataFrame:
    """Write all views, or the named ones, as CSV with a header; one folder per view.

    Names are validated before anything is written.  Returns ``(view, rows)``.
    """
    names = check_view_names(views, names if names is not None else list(views))
    spark = next(iter(views.values())).sparkSession
    written = _write_all({n: views[n] for n in names},
                         lambda name, d: d.write.mode("errorifexists").options(**CSV_OPTIONS)
                         .csv(f"{out.rstrip('/')}/{name}"), parallelism)
    return spark.createDataFrame(written, "view string, rows bigint")


def read_csv_export(spark, out: str, name: str, schema) -> DataFrame:
    """Read one exported view back with its schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(f"{out.rstrip('/')}/{name}")


def dashboard_documents(views: Mapping[str, DataFrame], snapshots: DataFrame) -> dict[str, DataFrame]:
    """The eleven JSON documents: seven aggregates and four full views."""
    deals = views["v_deals"]
    return {
        "bookings_fiscal": views["v_bookings_fiscal"],
        "bookings_monthly": reports.bookings_monthly_total(deals),
        "open_pipeline": views["v_open_pipeline"],
        "pipelines": reports.pipeline_totals(deals),
        "seasonality": reports.seasonality(deals),
        "reps": reports.rep_performance_by_year(deals),
        "pipeline_history": reports.pipeline_history(snapshots, weighted=False),
        "v_deals": deals,
        "v_deal_history": views["v_deal_history"],
        "v_open_pipeline": views["v_open_pipeline"],
        "v_users": views["v_users"],
    }


def export_json(views: Mapping[str, DataFrame], snapshots: DataFrame, out: str,
                row_counts: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
                parallelism: int = 4) -> DataFrame:
    """Write the dashboard documents as JSON Lines with NULL fields kept, then the manifest.

    ``row_counts`` has ``(view, rows)`` for the manifest.  Returns
    ``(document, rows)``.
    """
    spark = snapshots.sparkSession
    written = _write_all(dashboard_documents(views, snapshots),
                         lambda name, d: d.write.mode("errorifexists")
                         .option("ignoreNullFields", "false").json(f"{out.rstrip('/')}/{name}"),
                         parallelism)
    export_manifest(row_counts, out, config)
    return spark.createDataFrame(written, "document string, rows bigint")


def manifest(row_counts: DataFrame, config: CrmConfig = DEFAULT_CONFIG,
             generated_from: str = "dealbook views over the current records") -> DataFrame:
    """One row describing the exports: currency, amount field, calendar, row counts."""
    return row_counts.agg(F.map_from_entries(F.collect_list(F.struct("view", "rows")))
                      .alias("row_counts")).select(
        F.lit(config.home_currency).alias("currency"),
        F.lit(config.amount_field).alias("amount_field"),
        F.lit(config.fiscal_calendar).alias("fiscal_year"),
        "row_counts", F.lit(generated_from).alias("generated_from"))


MANIFEST_SCHEMA = ("currency string, amount_field string, fiscal_year string, "
                   "row_counts map<string,bigint>, generated_from string")


def export_manifest(row_counts: DataFrame, out: str,
                    config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the manifest as one JSON document and return it read back."""
    target = f"{out.rstrip('/')}/manifest"
    manifest(row_counts, config).coalesce(1).write.mode("errorifexists").json(target)
    return row_counts.sparkSession.read.schema(MANIFEST_SCHEMA).json(target)
