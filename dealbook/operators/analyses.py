"""Analyses over the typed tables: reconciliations, distributions, mixes,
stage history, lead quality, coverage and data-quality checks.

Joins to a dimension (accounts, users) first aggregate the fact side to one
row per join key, so a dominant account or owner becomes one row before the
shuffle instead of a skewed partition.  Spark's adaptive execution then picks
a broadcast join when the aggregated side is measured small, and a
sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealbook.functions import (
    as_money, difference, exact_sum, json_number, money_sum, month_label, sum_of, utc_date, weighted_value,
)
from dealbook.operators.entities import parse_once
from dealbook.operators.reports import booked, bookings_monthly_total_exact, seasonality
from dealbook.operators.snapshots import parse_as_of


def won_reconciliation(deals: DataFrame) -> DataFrame:
    """All won deals, won without a closing date and booked: counts and values.

    One pass computes the three measures; ``stack`` turns them into rows, so
    the law ``all_won = won_undated + booked`` can be read off directly.
    """
    undated = F.col("closing_date").isNull()
    won = deals.where(F.col("is_won")).agg(
        F.count(F.lit(1)).alias("n_all"),
        money_sum("amount_inr").alias("v_all"),
        F.count_if(undated).alias("n_undated"),
        money_sum(F.when(undated, F.col("amount_inr"))).alias("v_undated"),
        F.count_if(~undated).alias("n_booked"),
        money_sum(F.when(~undated, F.col("amount_inr"))).alias("v_booked"),
    )
    return won.select(F.expr(
        "stack(3, 'all_won', n_all, v_all, 'won_undated', n_undated, v_undated, "
        "'booked', n_booked, v_booked) as (measure, deals, value_inr)"
    )).select("measure", F.col("deals").cast("long"), "value_inr")


def currency_reconciliation(deals: DataFrame) -> DataFrame:
    """Per currency: deals, raw and converted sums, their gap, unconverted deals."""
    original = exact_sum("amount_original")
    inr = exact_sum("amount_inr")
    return (deals.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("deals"),
                 original.alias("_orig"), inr.alias("_inr"),
                 F.count_if(F.col("amount_original").isNotNull()
                            & F.col("amount_inr").isNull()).alias("unconverted"))
            .select("currency", "deals",
                    as_money("_orig").alias("original_sum"),
                    as_money("_inr").alias("inr_sum"),
                    F.when(F.col("_inr.rest").isNotNull() & F.col("_orig.rest").isNotNull(),
                           as_money(difference("_inr", "_orig"))).alias("gap_inr"),
                    "unconverted")
            .orderBy("currency"))


def fiscal_tag_mismatch(deals: DataFrame) -> DataFrame:
    """Hand-entered fiscal-year tags against the year derived from the closing date."""
    tagged = F.regexp_replace("fiscal_year_field", " ", "")
    return (deals.groupBy(tagged.alias("tagged_year"), F.col("fiscal_year").alias("derived_year"))
            .agg(F.count(F.lit(1)).alias("deals"))
            .select("tagged_year", "derived_year", "deals",
                    F.col("tagged_year").eqNullSafe(F.col("derived_year")).alias("agrees"))
            .orderBy("tagged_year", "derived_year"))


def seasonality_share(deals: DataFrame) -> DataFrame:
    """Each calendar month's share of booked revenue and of booked deals.

    The window spans the at most twelve month rows of :func:`seasonality`.
    """
    months = seasonality(deals)
    every = Window.partitionBy()
    total_revenue = F.sum("revenue_inr").over(every)
    total_deals = F.sum("deals_won").over(every)
    return (months
            .withColumn("revenue_share",
                        F.when(total_revenue != 0, F.col("revenue_inr") / total_revenue))
            .withColumn("deals_share", F.col("deals_won") / total_deals)
            .orderBy("month"))


def fiscal_pacing(deals: DataFrame) -> DataFrame:
    """Running bookings by month within each fiscal year."""
    upto = (Window.partitionBy("fiscal_year").orderBy("closing_month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    monthly = bookings_monthly_total_exact(deals)
    return (monthly
            .select("fiscal_year", "closing_month", "deals_won",
                    as_money("revenue_inr").alias("revenue_inr"),
                    F.sum("deals_won").over(upto).alias("cum_deals_won"),
                    as_money(sum_of("revenue_inr", upto)).alias("cum_revenue_inr"))
            .orderBy("fiscal_year", "closing_month"))


DEFAULT_SIZE_EDGES = (0, 100_000, 500_000, 1_000_000, 5_000_000, 10_000_000)


def size_band(amount, edges: Sequence[int] = DEFAULT_SIZE_EDGES):
    """``(band, band_order)`` of an amount for ascending ``edges`` starting at 0."""
    edges = list(edges)
    if not edges or edges != sorted(edges) or edges[0] != 0:
        raise ValueError("edges must be ascending and start at 0")
    amount = F.col(amount) if isinstance(amount, str) else amount
    label = F.when(amount.isNull(), F.lit("unknown")).when(amount < 0, F.lit("negative"))
    order = F.when(amount.isNull(), F.lit(0)).when(amount < 0, F.lit(1))
    for i in range(len(edges) - 1, -1, -1):
        label = label.when(amount >= edges[i], F.lit(f"from {int(edges[i])}"))
        order = order.when(amount >= edges[i], F.lit(i + 2))
    return label, order.cast("int")


def deal_size_distribution(deals: DataFrame,
                           edges: Sequence[int] = DEFAULT_SIZE_EDGES) -> DataFrame:
    """Won deals and their value by size band of the rupee amount."""
    band, order = size_band("amount_inr", edges)
    return (deals.where(F.col("is_won"))
            .groupBy(band.alias("band"), order.alias("band_order"))
            .agg(F.count(F.lit(1)).alias("deals"), money_sum("amount_inr").alias("value_inr"))
            .orderBy("band_order"))


def deal_size_quantiles(deals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of booked deal size per fiscal year.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("amount_inr", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (booked(deals).where(F.col("amount_inr").isNotNull())
            .groupBy("fiscal_year")
            .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
            .select("fiscal_year", "amounts",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), F.col("q")[3].alias("p90"))
            .orderBy("fiscal_year"))


def _one_per_id(table: DataFrame, *cols: str) -> DataFrame:
    """One row per ``id`` of a dimension table (stored keys are unique)."""
    return table.groupBy("id").agg(*[F.max(c).alias(c) for c in cols])


def account_industry_mix(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Won deals, distinct accounts and won value by the industry of the deal's account.

    Won deals are reduced to one row per account id before the join, so the
    join input is bounded by the number of accounts, however skewed the deals.
    """
    per_account = (deals.where(F.col("is_won"))
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("won_deals"),
                        exact_sum("amount_inr").alias("value")))
    industry = _one_per_id(accounts, "industry").withColumnRenamed("id", "account_id")
    return (per_account.join(industry, "account_id", "left")
            .groupBy("industry")
            .agg(F.sum("won_deals").alias("won_deals"),
                 F.count("account_id").alias("accounts"),
                 as_money(sum_of("value")).alias("value_inr"))
            .orderBy("industry"))


def account_bookings(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account: deals, won deals, won and open value, with the account's stored name."""
    per_account = (deals.where(F.col("account_id").isNotNull())
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("deals"),
                        F.count_if(F.col("is_won")).alias("won_deals"),
                        money_sum(F.when(F.col("is_won"), F.col("amount_inr"))).alias("won_inr"),
                        money_sum(F.when(F.col("is_open"), F.col("amount_inr"))).alias("open_inr")))
    names = _one_per_id(accounts, "account_name").withColumnRenamed("id", "account_id")
    return (per_account.join(names, "account_id", "left")
            .select("account_id", "account_name", "deals", "won_deals", "won_inr", "open_inr")
            .orderBy("account_id"))


def stage_velocity(history: DataFrame) -> DataFrame:
    """Mean days per stage over deals whose history has more than one row.

    The multi-row deals are found with a partial aggregate and applied as a
    left semi join, so no deal's rows are gathered into one group.
    """
    keyed = history.where(F.col("deal_id").isNotNull())
    moving = (keyed.groupBy("deal_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("deal_id"))
    return (keyed.join(moving, "deal_id", "left_semi")
            .groupBy("stage_raw")
            .agg(F.count(F.lit(1)).alias("history_rows"),
                 F.count_distinct("deal_id").alias("deals"),
                 F.avg("stage_duration_days").alias("avg_days"))
            .orderBy("stage_raw"))


def stage_transition_counts(history: DataFrame) -> DataFrame:
    """How often deals moved from each raw stage to each next stage."""
    return (history.where(F.col("moved_to").isNotNull())
            .groupBy("stage_raw", "moved_to")
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("deal_id").alias("deals"))
            .orderBy("stage_raw", "moved_to"))


def lead_quality(leads: DataFrame) -> DataFrame:
    """Per lead source: leads, missing status, junk and converted leads."""
    return (leads.groupBy("lead_source")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count_if(F.col("lead_status").isNull()).alias("missing_status"),
                 F.count_if(F.col("lead_status") == "Junk Lead").alias("junk"),
                 F.count_if(F.col("is_converted")).alias("converted"))
            .orderBy("lead_source"))


def lead_conversion_by_month(leads: DataFrame) -> DataFrame:
    """Leads created per month and the share converted so far."""
    return (leads.groupBy("created_month")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count_if(F.col("is_converted")).alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("leads"))
            .orderBy("created_month"))


def activity_coverage(activities: DataFrame, users: DataFrame,
                      types: Sequence[str] = ("Tasks", "Calls", "Events")) -> DataFrame:
    """Activities per user and activity type, including users with none.

    Activities carry only the owner's name, so they are counted per (name,
    type) first and matched to users by exact name; each user row is expanded
    to the fixed list of types with ``explode``, not a join.
    """
    counts = (activities.where(F.col("owner_name").isNotNull())
              .groupBy("owner_name", "activity_type")
              .agg(F.count(F.lit(1)).alias("activities")))
    grid = users.select(F.col("id").alias("user_id"), "full_name",
                        F.explode(F.array(*[F.lit(t) for t in types])).alias("activity_type"))
    joined = grid.join(counts, (grid.full_name == counts.owner_name)
                       & (grid.activity_type == counts.activity_type), "left")
    return (joined.select("user_id", "full_name", grid.activity_type,
                          F.coalesce(counts.activities, F.lit(0)).cast("long").alias("activities"))
            .orderBy("user_id", "activity_type"))


def resolve_owners(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Each deal with the stored attributes of the user whose id is its owner id.

    A plain left join: adaptive execution broadcasts the users when measured
    small and splits a dominant owner's partition otherwise.
    """
    people = users.select(F.col("id").alias("owner_id"),
                          F.col("full_name").alias("user_full_name"),
                          F.col("email").alias("user_email"),
                          F.col("role").alias("user_role"),
                          F.col("status").alias("user_status"))
    return (deals.select("id", "owner_id", "owner_name")
            .join(people, "owner_id", "left")
            .select("id", "owner_id", "owner_name", "user_full_name", "user_email",
                    "user_role", "user_status"))


def snapshot_day_changes(snapshots: DataFrame) -> DataFrame:
    """Day-over-day movement of the open book between consecutive snapshot dates.

    Each date is paired with the latest earlier date present; the earlier
    date's rows are relabelled with the later date and full-outer-joined on
    ``(date, deal_id)``, so entering, leaving and stage changes are counted by
    one aggregate.  The date list is one row per calendar day of history.
    """
    dates = snapshots.select("snapshot_date").distinct()
    ordered = Window.orderBy("snapshot_date")
    pairs = dates.select("snapshot_date",
                         F.lag("snapshot_date").over(ordered).alias("previous_date"))
    nexts = pairs.where(F.col("previous_date").isNotNull()).select(
        F.col("previous_date").alias("from_date"), F.col("snapshot_date").alias("to_date"))
    cur = snapshots.select("snapshot_date", "deal_id", "stage", "amount_inr")
    prev = (snapshots.join(F.broadcast(nexts), snapshots.snapshot_date == nexts.from_date)
            .select(F.col("to_date").alias("snapshot_date"), "deal_id",
                    F.col("stage").alias("prev_stage"),
                    F.col("amount_inr").alias("prev_amount"),
                    F.lit(True).alias("in_prev")))
    both = (cur.withColumn("in_cur", F.lit(True))
            .join(prev, ["snapshot_date", "deal_id"], "full_outer"))
    in_cur = F.coalesce("in_cur", F.lit(False))
    in_prev = F.coalesce("in_prev", F.lit(False))
    moves = (both.groupBy("snapshot_date")
             .agg(F.count_if(in_cur).alias("open_deals"),
                  F.count_if(in_cur & ~in_prev).alias("entered"),
                  F.count_if(in_prev & ~in_cur).alias("left_count"),
                  F.count_if(in_cur & in_prev
                             & ~F.col("stage").eqNullSafe(F.col("prev_stage"))).alias("stage_changed"),
                  exact_sum("amount_inr").alias("_cur"),
                  exact_sum("prev_amount").alias("_prev")))
    return (moves.join(pairs, "snapshot_date")
            .select("snapshot_date", "previous_date", "open_deals", "entered", "left_count",
                    "stage_changed",
                    as_money(difference("_cur", "_prev")).alias("value_change_inr"))
            .orderBy("snapshot_date"))


def data_quality_report(records: DataFrame, deals_raw: DataFrame, leads: DataFrame) -> DataFrame:
    """Counts of known data problems per check, with the population checked.

    ``deals_raw`` is the typed deals with ``closing_date_text`` (the raw
    ``Closing_Date`` value).  Each population is scanned once; ``stack`` turns
    the measures into one row per check.
    """
    d = deals_raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("stage").isNull()).alias("null_stage"),
        F.count_if((F.col("stage_order") == 999) & F.col("stage").isNotNull()).alias("unknown_stage"),
        F.count_if(F.col("closing_date").isNull()).alias("no_closing_date"),
        F.count_if(F.col("closing_date_text").isNotNull()
                   & F.col("closing_date").isNull()).alias("bad_closing_date"),
        F.count_if(F.col("amount_original").isNotNull()
                   & F.col("amount_inr").isNull()).alias("unconverted_amount"),
        F.count_if(F.regexp_replace("fiscal_year_field", " ", "").isNotNull()
                   & F.col("fiscal_year").isNotNull()
                   & (F.regexp_replace("fiscal_year_field", " ", "")
                      != F.col("fiscal_year"))).alias("fiscal_tag_mismatch"),
    ).select(F.expr(
        "stack(6, 'null_stage', null_stage, 'unknown_stage', unknown_stage, "
        "'no_closing_date', no_closing_date, 'bad_closing_date', bad_closing_date, "
        "'unconverted_amount', unconverted_amount, 'fiscal_tag_mismatch', fiscal_tag_mismatch)"
        " as (check, failing)"), "total").select(
        "check", F.lit("Deals").alias("module"), "failing", "total")
    ld = leads.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("lead_status").isNull()).alias("no_lead_status"),
        F.count_if(F.col("lead_status") == "Junk Lead").alias("junk_lead"),
    ).select(F.expr("stack(2, 'no_lead_status', no_lead_status, 'junk_lead', junk_lead)"
                    " as (check, failing)"), "total").select(
        "check", F.lit("Leads").alias("module"), "failing", "total")
    rc = (records.where(~F.col("is_deleted"))
          .agg(F.count(F.lit(1)).alias("total"),
               F.count_if(F.col("modified_time").isNull()).alias("failing"))
          .select(F.lit("no_change_time").alias("check"), F.lit("all").alias("module"),
                  "failing", "total"))
    return (d.unionByName(ld).unionByName(rc)
            .select("check", "module", F.col("failing").cast("long"), F.col("total").cast("long")))


def campaign_performance(campaigns: DataFrame) -> DataFrame:
    """Per campaign type and status: campaigns, planned and actual cost, overrun.

    The sums assume that all campaigns use one currency: the typed table has
    the amounts as entered and no currency.  ``over_budget`` counts
    campaigns whose actual cost exceeds the budget; ``overrun`` is the exact
    actual minus budgeted total over campaigns that have both.
    """
    both = F.col("actual_cost").isNotNull() & F.col("budgeted_cost").isNotNull()
    return (campaigns.groupBy("campaign_type", "status")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 money_sum("expected_revenue").alias("expected_revenue"),
                 money_sum("budgeted_cost").alias("budgeted_cost"),
                 money_sum("actual_cost").alias("actual_cost"),
                 F.when(F.count_if(both) > 0, as_money(difference(
                     exact_sum(F.when(both, F.col("actual_cost"))),
                     exact_sum(F.when(both, F.col("budgeted_cost")))))).alias("overrun"),
                 F.count_if(both & (F.col("actual_cost") > F.col("budgeted_cost")))
                 .alias("over_budget"))
            .orderBy("campaign_type", "status"))


EXPENSE_FIELDS = StructType([StructField("Channel", StringType()),
                             StructField("Expense_Amount", StringType()),
                             StructField("Expense_Date", StringType())])


def expense_by_channel(expenses: DataFrame) -> DataFrame:
    """Marketing expense per channel and month, from the payload fields with no column.

    ``Channel`` is text, ``Expense_Amount`` a number and ``Expense_Date`` a
    date under the typed tables' parsing rules; the month is ``yyyy-MM`` of
    the date (NULL a group).
    """
    parsed = parse_once(expenses, EXPENSE_FIELDS, column="raw_payload")
    rows = parsed.select(F.col("p.Channel").alias("channel"),
                         month_label(utc_date(F.col("p.Expense_Date"))).alias("month"),
                         json_number(F.col("p.Expense_Amount")).alias("amount"))
    return (rows.groupBy("channel", "month")
            .agg(F.count(F.lit(1)).alias("expenses"), money_sum("amount").alias("amount"))
            .orderBy("channel", "month"))


def stage_mix_history(snapshots: DataFrame) -> DataFrame:
    """The funnel's shape over time: per snapshot date and stage, deals and values."""
    return (snapshots.groupBy("snapshot_date", "stage")
            .agg(F.count(F.lit(1)).alias("open_deals"),
                 money_sum("amount_inr").alias("value_inr"),
                 money_sum(weighted_value("amount_inr", "probability")).alias("weighted_inr"))
            .orderBy("snapshot_date", "stage"))


def stale_open_deals(deals: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Open deals per owner and stage with no activity in the ``days`` before ``as_of``.

    A deal is stale when its last activity is before ``as_of - days`` or it
    has none; ``no_activity`` counts the latter.  NULL owners are a group.
    """
    cutoff = dt.datetime.combine(parse_as_of(as_of) - dt.timedelta(days=days), dt.time())
    last = F.col("last_activity_time")
    stale = deals.where(F.col("is_open") & (last.isNull() | (last < F.lit(cutoff).cast("timestamp_ntz"))))
    return (stale.groupBy("owner_name", "stage")
            .agg(F.count(F.lit(1)).alias("stale_deals"),
                 F.count_if(last.isNull()).alias("no_activity"),
                 money_sum("amount_inr").alias("value_inr"))
            .orderBy("owner_name", "stage"))


def lead_source_revenue(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Per lead source: leads, converted leads, and the deals and won value they led to.

    A deal counts once per source, however many of its leads became that deal.
    """
    sources = leads.groupBy("lead_source").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if("is_converted").alias("converted"))
    links = leads.where("converted_deal_id is not null") \
        .select("lead_source", F.col("converted_deal_id").alias("id")).distinct()
    value = (links.join(deals.dropDuplicates(["id"]), "id")
             .groupBy(F.col("lead_source").alias("source"))
             .agg(F.count(F.lit(1)).alias("deals"), F.count_if("is_won").alias("won_deals"),
                  money_sum(F.when(F.col("is_won"), F.col("amount_inr"))).alias("won_inr")))
    return (sources.join(value, F.col("lead_source").eqNullSafe(F.col("source")), "left")
            .select("lead_source", "leads", "converted",
                    F.coalesce("deals", F.lit(0).cast("long")).alias("deals"),
                    F.coalesce("won_deals", F.lit(0).cast("long")).alias("won_deals"), "won_inr"))


def snapshot_outcomes(snapshots: DataFrame, deals: DataFrame) -> DataFrame:
    """Per snapshot date and track: what the deals open then have become, and the value expected then.

    A deal that is no longer live, or has no stage, counts as gone.
    """
    now = deals.dropDuplicates(["id"]).select(
        F.col("id").alias("deal_id"), "is_won", "is_lost", "is_open", F.col("amount_inr").alias("amount_now"))
    known = F.coalesce(F.col("is_won") | F.col("is_lost") | F.col("is_open"), F.lit(False))
    return snapshots.join(now, "deal_id", "left").groupBy("snapshot_date", "pipeline").agg(
        F.count(F.lit(1)).alias("open_deals"),
        F.count_if("is_won").alias("now_won"),
        F.count_if("is_lost").alias("now_lost"),
        F.count_if("is_open").alias("now_open"),
        F.count_if(~known).alias("now_gone"),
        money_sum(weighted_value("amount_inr", "probability")).alias("weighted_inr"),
        money_sum(F.when(F.col("is_won"), F.col("amount_now"))).alias("won_inr"))


def bookings_forecast(deals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per fiscal year and track: what the open deals should bring in, by the win rates of past snapshots.

    The win rate of a track and stage is the share now won of the deals that
    any snapshot shows there and that are won or lost by now.  Deals are
    added up per stage before rates are looked up.  ``weighted_inr`` is the
    value by the probabilities entered, for comparison.
    """
    decided = deals.where("is_won or is_lost").select(F.col("id").alias("deal_id"), "is_won").distinct()
    rates = (snapshots.select("pipeline", "stage", "deal_id").distinct().join(decided, "deal_id")
             .groupBy(F.col("pipeline").alias("track"), F.col("stage").alias("past_stage"))
             .agg(F.avg(F.col("is_won").cast("int")).alias("rate")))
    stages = deals.where("is_open").groupBy("fiscal_year", "pipeline", "stage").agg(
        F.count("*").alias("deals"), F.sum("amount_inr").alias("value"),
        F.sum(weighted_value("amount_inr", "probability")).alias("weighted"))
    rated = stages.join(rates, F.col("pipeline").eqNullSafe(F.col("track")) & (F.col("stage") == F.col("past_stage")), "left")
    return rated.groupBy("fiscal_year", "pipeline").agg(
        F.sum("deals").alias("open_deals"), F.sum("weighted").alias("weighted_inr"),
        F.sum(F.col("value") * F.col("rate")).alias("forecast_inr"),
        F.sum(F.when(F.col("rate").isNull(), F.col("deals")).otherwise(0)).alias("unrated_deals"))


def active_subscriptions(deals: DataFrame) -> DataFrame:
    """Per month: won deals whose subscription is active, starts or ends, and the active ones' value.

    Each subscription adds to the month it starts in and leaves after the
    month it ends in, so running totals over the months give the active ones.
    """
    first, last = F.col("subscription_start_date"), F.col("subscription_end_date")
    amount = F.col("amount_inr")
    ends = [F.struct(F.trunc(day, "month").alias("day"), F.lit(i).alias("ends"), amount.alias("amount"))
            for i, day in enumerate((first, last))]
    changes = deals.where(F.col("is_won") & (first <= last)).select(F.inline(F.array(*ends)))
    measures = {"n": F.count_if, "priced": lambda own: F.count_if(own & F.col("amount").isNotNull()),
                **{part: lambda own, part=part: exact_sum(F.when(own, F.col("amount")))[part]
                   for part in ("steps", "rest")}}
    monthly = changes.groupBy("day").agg(*[measure(F.col("ends") == i).alias(f"{name}_{i}")
                                           for name, measure in measures.items() for i in (0, 1)])
    span = monthly.agg(F.min("day").alias("a"), F.max("day").alias("z"))
    months = span.select(F.explode(F.expr("sequence(a, z, interval 1 month)")).alias("day"))
    monthly = months.join(monthly, "day", "left").na.fill(0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def active(name: str):
        started, ended = F.coalesce(f"{name}_0", F.lit(0)), F.coalesce(f"{name}_1", F.lit(0))
        return F.sum(started).over(so_far) - F.sum(ended).over(so_far) + ended

    return monthly.select(
        F.date_format("day", "yyyy-MM").alias("month"), active("n").alias("active"),
        F.col("n_0").alias("started"), F.col("n_1").alias("ending"),
        F.when(active("priced") > 0, as_money(F.struct(active("steps").alias("steps"), active("rest").alias("rest")))).alias("value_inr"))
