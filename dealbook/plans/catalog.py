"""The named views, their registration and the query surface over them.

Thirteen views are published: the nine typed tables, three aggregates and the
snapshot view.  They are lazy DataFrames over the current tables, so
registering them again replaces the definitions and changes no result.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.operators import entities, reports

VIEW_NAMES = (
    "v_deals", "v_deal_history", "v_leads", "v_accounts", "v_contacts", "v_activities",
    "v_campaigns", "v_marketing_expense", "v_users", "v_bookings_monthly",
    "v_bookings_fiscal", "v_open_pipeline", "v_pipeline_snapshot",
)
DEFAULT_ROW_LIMIT = 50_000
MAX_ROW_LIMIT = 100_000


def build_views(records: DataFrame, users: DataFrame, snapshots: DataFrame,
                config: CrmConfig = DEFAULT_CONFIG,
                deals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The thirteen views over the given stored tables, by name.

    ``deals`` may pass typed deals already parsed (for example cached when
    several outputs share them); by default they are parsed from ``records``.
    """
    deals = deals if deals is not None else entities.deals(records, config)
    return {
        "v_deals": deals,
        "v_deal_history": entities.deal_history(records, config),
        "v_leads": entities.leads(records, config),
        "v_accounts": entities.accounts(records, config),
        "v_contacts": entities.contacts(records, config),
        "v_activities": entities.activities(records, config),
        "v_campaigns": entities.campaigns(records, config),
        "v_marketing_expense": entities.marketing_expense(records, config),
        "v_users": entities.users(users),
        "v_bookings_monthly": reports.bookings_monthly(deals),
        "v_bookings_fiscal": reports.bookings_fiscal(deals),
        "v_open_pipeline": reports.open_pipeline(deals),
        "v_pipeline_snapshot": entities.pipeline_snapshot(snapshots),
    }


def _reports(deals: DataFrame, snapshots: DataFrame, sync_state: DataFrame | None):
    return {
        "bookings_fiscal": lambda: reports.bookings_fiscal(deals),
        "bookings_fiscal_crores": lambda: reports.bookings_fiscal_crores(deals),
        "bookings_monthly": lambda pipeline=None: reports.bookings_monthly_for_pipeline(
            deals, pipeline),
        "open_pipeline": lambda: reports.open_pipeline(deals),
        "pipeline_funnel": lambda pipeline: reports.pipeline_funnel(deals, pipeline),
        "pipelines": lambda: reports.pipeline_totals(deals),
        "reps": lambda fiscal_year=None: reports.rep_performance(deals, fiscal_year),
        "reps_by_year": lambda: reports.rep_performance_by_year(deals),
        "rep_leaderboard": lambda fiscal_year: reports.rep_leaderboard(deals, fiscal_year),
        "seasonality": lambda: reports.seasonality(deals),
        "undated_deals_by_stage": lambda: reports.undated_deals_by_stage(deals),
        "pipeline_history": lambda weighted=True: reports.pipeline_history(snapshots, weighted),
        "snapshot_depth": lambda: reports.snapshot_depth(snapshots),
        "snapshot_summary": lambda as_of: reports.snapshot_summary(snapshots, as_of),
        "sync_status": lambda: reports.sync_status(sync_state),
    }


REPORT_NAMES = tuple(_reports(None, None, None))


def ordered_report(name: str, deals: DataFrame, snapshots: DataFrame,
                   sync_state: DataFrame | None = None, **params) -> DataFrame:
    """A named report with its parameters, in its documented order.

    Orders: fiscal year ascending; months ascending; funnels by track then
    stage order; track totals and reps by revenue descending (NULL last),
    with the group keys breaking ties.  An empty ``pipeline`` for the monthly
    report gives the monthly totals.  Unknown names raise with the valid ones.
    """
    known = _reports(deals, snapshots, sync_state)
    if name not in known:
        raise ValueError(f"unknown report {name!r}; reports are {sorted(known)}")
    return known[name](**params)


def check_view_names(views: Mapping[str, DataFrame], names) -> list[str]:
    """Validate view names; an unknown name raises with the list of valid ones."""
    names = list(names)
    unknown = [n for n in names if n not in views]
    if unknown:
        raise ValueError(f"unknown view(s) {unknown}; views are {sorted(views)}")
    return names


def register_views(spark: SparkSession, views: Mapping[str, DataFrame],
                   tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Create or replace a temporary view per name; returns the registered view names."""
    for name, df in {**(tables or {}), **views}.items():
        df.createOrReplaceTempView(name)
    listed = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    names = [(n,) for n in views if n in listed]
    return spark.createDataFrame(names, "view_name string")


# Views that hold exactly one row per live record of these modules.
RECORD_VIEW_MODULES = {
    "v_deals": ("Deals",), "v_deal_history": ("DealHistory",), "v_leads": ("Leads",),
    "v_accounts": ("Accounts",), "v_contacts": ("Contacts",),
    "v_activities": ("Tasks", "Calls", "Events"), "v_campaigns": ("Campaigns",),
    "v_marketing_expense": ("Marketing_Expense",),
}


def table_row_counts(records: DataFrame, users: DataFrame, snapshots: DataFrame,
                     config: CrmConfig = DEFAULT_CONFIG,
                     deals: DataFrame | None = None) -> DataFrame:
    """Row count of each of the thirteen views, computed from the stored tables.

    The eight record views hold one row per live record of their modules, so
    they are counted from one grouped scan of ``(module, is_deleted)`` with no
    payload parsing.  The three aggregate views are counted as distinct group
    keys from one parse of the deals (a struct key keeps NULL parts as
    groups).  Users and snapshots are plain counts.
    """
    by_module = (records.where(~F.col("is_deleted")).groupBy("module")
                 .agg(F.count(F.lit(1)).alias("n")))
    record_views = F.create_map(*[x for view, modules in RECORD_VIEW_MODULES.items()
                                  for m in modules for x in (F.lit(m), F.lit(view))])
    record_counts = (by_module.select(record_views[F.col("module")].alias("view"), "n")
                     .where(F.col("view").isNotNull())
                     .groupBy("view").agg(F.sum("n").alias("rows")))
    if deals is None:
        deals = entities.deals(records, config, columns=[
            "is_won", "is_open", "closing_date", "closing_month", "fiscal_year", "pipeline",
            "stage", "stage_order"])
    booked = F.col("is_won") & F.col("closing_date").isNotNull()
    groups = deals.agg(
        F.count_distinct(F.when(booked, F.struct("closing_month", "fiscal_year", "pipeline")))
        .alias("v_bookings_monthly"),
        F.count_distinct(F.when(booked, F.struct("fiscal_year"))).alias("v_bookings_fiscal"),
        F.count_distinct(F.when(F.col("is_open"), F.struct("pipeline", "stage", "stage_order")))
        .alias("v_open_pipeline"),
    ).select(F.expr("stack(3, 'v_bookings_monthly', v_bookings_monthly, 'v_bookings_fiscal', "
                    "v_bookings_fiscal, 'v_open_pipeline', v_open_pipeline) as (view, rows)"))
    plain = (users.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("v_users").alias("view"), "rows")
             .unionByName(snapshots.agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit("v_pipeline_snapshot").alias("view"), "rows")))
    counted = record_counts.unionByName(groups).unionByName(plain)
    names = counted.sparkSession.createDataFrame([(v,) for v in VIEW_NAMES], "view string")
    return (names.join(counted, "view", "left")
            .select("view", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def view_row_counts(views: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each given view, as one job over a union of one-row counts."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
              for name, df in views.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("view", F.col("rows").cast("long"))


def view_rows(views: Mapping[str, DataFrame], name: str,
              limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Rows of one view, at most ``min(limit, 100000)``, in no defined order."""
    check_view_names(views, [name])
    if limit is None or limit < 0:
        raise ValueError(f"limit must be a non-negative number, got {limit!r}")
    return views[name].limit(min(int(limit), MAX_ROW_LIMIT))


def adhoc_sql(spark: SparkSession, views: Mapping[str, DataFrame],
              tables: Mapping[str, DataFrame], sql: str, args=None) -> DataFrame:
    """Run a user's SELECT over the views and stored tables (Spark SQL dialect).

    The text runs as a subquery, which Spark only accepts of a query, so
    statements that write raise a ValueError before anything runs.  A closing
    semicolon is accepted.
    """
    register_views(spark, views, tables)
    query = (sql or "").rstrip().removesuffix(";")
    try:
        return spark.sql(f"SELECT * FROM (\n{query}\n)", args=args)
    except ParseException as error:
        raise ValueError(f"not a query: {error}") from error


def metadata_report(row_counts: DataFrame, sync_state: DataFrame,
                    snapshots: DataFrame, config: CrmConfig = DEFAULT_CONFIG) -> DataFrame:
    """One metadata row for dashboards: conventions, row counts, last syncs, history depth.

    ``row_counts`` has ``(view, rows)`` (see :func:`table_row_counts`).  The
    three inputs are unioned as tagged rows and folded by one global
    aggregate, so the document is built without joins.
    """
    counts = row_counts.select(
        F.lit("count").alias("kind"), F.struct("view", "rows").alias("count"),
        F.lit(None).cast("struct<module:string,last_run_at:string,records_seen:bigint>")
        .alias("sync"), F.lit(None).cast("date").alias("day"))
    syncs = sync_state.select(
        F.lit("sync").alias("kind"), F.lit(None).cast("struct<view:string,rows:bigint>").alias("count"),
        F.struct("module", "last_run_at", "records_seen").alias("sync"),
        F.lit(None).cast("date").alias("day"))
    days = snapshots.select("snapshot_date").distinct().select(
        F.lit("day").alias("kind"), F.lit(None).cast("struct<view:string,rows:bigint>").alias("count"),
        F.lit(None).cast("struct<module:string,last_run_at:string,records_seen:bigint>")
        .alias("sync"), F.col("snapshot_date").alias("day"))
    rows = counts.unionByName(syncs).unionByName(days)
    return rows.agg(
        F.map_from_entries(F.collect_list("count")).alias("row_counts"),
        F.array_sort(F.collect_list("sync")).alias("last_sync"),
        F.count("day").alias("days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).select(F.lit(config.home_currency).alias("currency"),
             F.lit(config.amount_field).alias("amount_field"),
             F.lit(config.fiscal_calendar).alias("fiscal_year"),
             "row_counts", "last_sync", F.col("days").cast("long"), "first_day", "last_day")

