"""Sales reports over the typed deals and the snapshot history.

All reports are hash aggregates with partial (map-side) aggregation, so hot
groups such as a large sales track or a dominant owner are combined inside
each task before the shuffle.  Money is summed exactly (see
:mod:`dealbook.functions.money`); "booked" means won and dated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealbook.functions import (
    CRORE, as_money, exact_sum, flag_sum, in_unit, money_avg, money_sum, rounded, sum_of, weighted_value,
)

#: The typed deal columns that the reports on bookings read.
BOOKED = ["is_won", "closing_date", "closing_month", "fiscal_year", "pipeline", "amount_inr"]


def booked(deals: DataFrame) -> DataFrame:
    """Won deals with a usable closing date."""
    return deals.where(F.col("is_won") & F.col("closing_date").isNotNull())


def bookings_monthly_exact(deals: DataFrame) -> DataFrame:
    """Monthly bookings per track with revenue as an exact total, rounded."""
    return (booked(deals)
            .groupBy("closing_month", "fiscal_year", "pipeline")
            .agg(F.count(F.lit(1)).alias("deals_won"),
                 rounded(exact_sum("amount_inr")).alias("revenue_inr")))


def bookings_monthly(deals: DataFrame) -> DataFrame:
    """Booked deals and revenue per closing month, fiscal year and sales track."""
    return bookings_monthly_exact(deals).withColumn(
        "revenue_inr", as_money("revenue_inr"))


def bookings_monthly_total_exact(deals: DataFrame) -> DataFrame:
    """Monthly totals summed from the already rounded per-track revenue."""
    return (bookings_monthly_exact(deals)
            .groupBy("closing_month", "fiscal_year")
            .agg(F.sum("deals_won").alias("deals_won"),
                 sum_of("revenue_inr").alias("revenue_inr")))


def bookings_monthly_total(deals: DataFrame) -> DataFrame:
    """Booked deals and revenue per month over all tracks, ordered by month."""
    return (bookings_monthly_total_exact(deals)
            .withColumn("revenue_inr", as_money("revenue_inr"))
            .orderBy("closing_month", "fiscal_year"))


def bookings_monthly_for_pipeline(deals: DataFrame, pipeline: str | None) -> DataFrame:
    """Monthly bookings of one track (exact text); an empty name gives the totals."""
    if not pipeline:
        return bookings_monthly_total(deals)
    return (bookings_monthly(deals).where(F.col("pipeline") == F.lit(pipeline))
            .orderBy("closing_month"))


def bookings_fiscal(deals: DataFrame) -> DataFrame:
    """Booked deals, revenue and average deal value per fiscal year."""
    return (booked(deals)
            .groupBy("fiscal_year")
            .agg(F.count(F.lit(1)).alias("deals_won"),
                 money_sum("amount_inr").alias("revenue_inr"),
                 money_avg("amount_inr").alias("avg_deal_inr"))
            .orderBy("fiscal_year"))


def bookings_fiscal_crores(deals: DataFrame) -> DataFrame:
    """Fiscal-year bookings with revenue in crores of rupees."""
    return (bookings_fiscal(deals)
            .select("fiscal_year", "deals_won",
                    in_unit("revenue_inr", CRORE).alias("revenue_cr"))
            .orderBy("fiscal_year"))


def open_pipeline(deals: DataFrame) -> DataFrame:
    """Open deals per track and stage: count, value and weighted value, funnel order."""
    return (deals.where(F.col("is_open"))
            .groupBy("pipeline", "stage", "stage_order")
            .agg(F.count(F.lit(1)).alias("deal_count"),
                 money_sum("amount_inr").alias("value_inr"),
                 money_sum(weighted_value("amount_inr", "probability")).alias("weighted_inr"))
            .orderBy("pipeline", "stage_order", "stage"))


def pipeline_funnel(deals: DataFrame, pipeline: str) -> DataFrame:
    """The open funnel of one track, value in crores, in funnel order."""
    return (open_pipeline(deals).where(F.col("pipeline") == F.lit(pipeline))
            .select("stage", "deal_count",
                    in_unit("value_inr", CRORE).alias("value_cr"),
                    "weighted_inr", "stage_order")
            .orderBy("stage_order", "stage")
            .drop("stage_order"))


def pipeline_totals(deals: DataFrame) -> DataFrame:
    """Per track: deals, won, open, won and open value; largest won value first."""
    return (deals.where(F.col("pipeline").isNotNull())
            .groupBy("pipeline")
            .agg(F.count(F.lit(1)).alias("deals"),
                 flag_sum("is_won").alias("won"),
                 flag_sum("is_open").alias("open_deals"),
                 money_sum(F.when(F.col("is_won"), F.col("amount_inr"))).alias("won_inr"),
                 money_sum(F.when(F.col("is_open"), F.col("amount_inr"))).alias("open_inr"))
            .orderBy(F.desc_nulls_last("won_inr"), "pipeline"))


def rep_performance(deals: DataFrame, fiscal_year: str | None = None) -> DataFrame:
    """Per rep name: deals won, revenue, open deals and open value; best first."""
    kept = deals.where(F.col("owner_name").isNotNull())
    if fiscal_year:
        kept = kept.where(F.col("fiscal_year") == F.lit(fiscal_year))
    return (kept.groupBy("owner_name")
            .agg(flag_sum("is_won").alias("deals_won"),
                 money_sum(F.when(F.col("is_won"), F.col("amount_inr"))).alias("revenue_inr"),
                 flag_sum("is_open").alias("deals_open"),
                 money_sum(F.when(F.col("is_open"), F.col("amount_inr"))).alias("pipeline_inr"))
            .orderBy(F.desc_nulls_last("revenue_inr"), "owner_name"))


def rep_performance_by_year(deals: DataFrame) -> DataFrame:
    """Per rep and fiscal year: deals won and won revenue."""
    return (deals.where(F.col("owner_name").isNotNull() & F.col("fiscal_year").isNotNull())
            .groupBy("owner_name", "fiscal_year")
            .agg(flag_sum("is_won").alias("deals_won"),
                 money_sum(F.when(F.col("is_won"), F.col("amount_inr"))).alias("revenue_inr"))
            .orderBy("fiscal_year", F.desc_nulls_last("revenue_inr"), "owner_name"))


def rep_leaderboard(deals: DataFrame, fiscal_year: str) -> DataFrame:
    """Won deals and value in crores per rep for one fiscal year (NULL owner kept)."""
    return (deals.where(F.col("is_won") & (F.col("fiscal_year") == F.lit(fiscal_year)))
            .groupBy("owner_name")
            .agg(F.count(F.lit(1)).alias("won"),
                 money_sum("amount_inr", CRORE).alias("cr"))
            .orderBy(F.desc_nulls_last("cr"), "owner_name"))


def seasonality(deals: DataFrame) -> DataFrame:
    """Booked deals and revenue per calendar month (1 to 12) across all years."""
    return (booked(deals)
            .groupBy(F.month("closing_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("deals_won"),
                 money_sum("amount_inr").alias("revenue_inr"))
            .orderBy("month"))


def undated_deals_by_stage(deals: DataFrame) -> DataFrame:
    """Deals with no usable closing date, per cleaned stage."""
    return (deals.where(F.col("closing_date").isNull())
            .groupBy("stage").agg(F.count(F.lit(1)).alias("deals"))
            .orderBy("stage"))


def pipeline_history(snapshots: DataFrame, weighted: bool = True) -> DataFrame:
    """Per snapshot date: open deals, value and (optionally) weighted value."""
    measures = [F.count(F.lit(1)).alias("open_deals"),
                money_sum("amount_inr").alias("value_inr")]
    if weighted:
        measures.append(
            money_sum(weighted_value("amount_inr", "probability")).alias("weighted_inr"))
    return snapshots.groupBy("snapshot_date").agg(*measures).orderBy("snapshot_date")


def snapshot_depth(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot days, first and last day; an empty table gives 0, NULL, NULL."""
    return snapshots.agg(F.count_distinct("snapshot_date").cast("long").alias("days"),
                         F.min("snapshot_date").alias("first_day"),
                         F.max("snapshot_date").alias("last_day"))


def snapshot_summary(snapshots: DataFrame, as_of) -> DataFrame:
    """Open deals and value frozen on one date, in rupees and crores; 0 when empty."""
    total = exact_sum("amount_inr")
    return (snapshots.where(F.col("snapshot_date") == F.lit(as_of))
            .agg(F.count(F.lit(1)).alias("open_deals"),
                 F.coalesce(as_money(total), F.lit(0.0)).alias("value_inr"),
                 F.coalesce(as_money(total, CRORE), F.lit(0.0)).alias("value_cr"))
            .select(F.lit(as_of).cast("date").alias("snapshot_date"), "open_deals",
                    "value_inr", "value_cr"))


def sync_status(sync_state: DataFrame) -> DataFrame:
    """When each module was last synced and how many records that run saw."""
    return sync_state.select("module", "last_run_at", "records_seen").orderBy("module")
