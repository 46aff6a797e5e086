"""Customers over time, and leads whose company is one already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealbook.functions import as_money, exact_sum, fiscal_year, sum_of

#: From this length on, names are looked up by their halves.
LONG_NAME = 256


def customer_retention(deals: DataFrame) -> DataFrame:
    """Per fiscal year: customers kept, lost, joined and returned, and the value that stayed.

    A won deal's subscription makes its account a customer from its start to
    its end, both included; a year compares its opening day with the next
    year's.  Subscriptions are first added up per account and opening day, so
    an account with many is no hot key.
    """
    def year(day: Column) -> Column:
        return F.year(F.add_months(day, -3))

    subscriptions = deals.where("is_won and account_id is not null and subscription_start_date <= subscription_end_date").select(
        "account_id", F.col("subscription_start_date").alias("first"), F.col("subscription_end_date").alias("last"), "amount_inr")
    opened, closed = year(F.date_sub("first", 1)) + 1, year(F.col("last"))      # years on whose opening day it runs
    values = (subscriptions.where(opened <= closed)
              .select("account_id", "amount_inr", F.explode(F.sequence(opened, closed)).alias("year"))
              .groupBy("account_id", "year").agg(exact_sum("amount_inr").alias("value")))
    # an opening day also closes the year before
    sides = values.select("account_id", F.inline(F.array(*(
        F.struct((F.col("year") - back).alias("year"), F.lit(back == 0).alias("opens"), "value") for back in (0, 1)))))
    states = (sides.groupBy("account_id", "year")
              .agg(F.bool_or("opens").alias("before"), F.bool_or(~F.col("opens")).alias("after"),
                   *(sum_of(F.when(F.col("opens") == side, F.col("value"))).alias(name)
                     for name, side in (("opening_value", True), ("closing_value", False))))
              .join(subscriptions.groupBy("account_id").agg(F.min("last").alias("first_end")), "account_id"))
    kept, joined = F.col("before") & F.col("after"), ~F.col("before")
    counts = {"opening": F.col("before"), "kept": kept, "lost": ~F.col("after"), "joined": joined,
              "returned": joined & (F.col("first_end") < F.make_date("year", F.lit(4), F.lit(1)))}
    yearly = states.groupBy("year").agg(
        *(F.count_if(c).alias(name) for name, c in counts.items()),
        as_money(sum_of("opening_value")).alias("opening_inr"),
        as_money(sum_of(F.when(kept, F.col("closing_value")))).alias("kept_inr"))
    span = subscriptions.agg(F.min(year(F.col("first"))).alias("a"), F.max(closed).alias("z"))
    return (span.select(F.explode(F.sequence("a", "z")).alias("year")).join(yearly, "year", "left")
            .select(fiscal_year(F.make_date("year", F.lit(4), F.lit(1))).alias("fiscal_year"),
                    *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts), "opening_inr", "kept_inr")
            .orderBy("fiscal_year"))


def name_key(name: Column) -> Column:
    """What equal names share: lower case, single spaces, none outside; NULL for a name without characters."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " "))), F.lit(""))


def _lookups(name: str, long_name: int) -> Column:
    """Hashes of which names that differ by one character at most have one in common.

    Such names are equal once one character is left out of each (or of the
    longer one).  A long name would have too many of these; one of its halves
    is then the same in both names.
    """
    n = F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n))))
    whole = F.array(F.xxhash64(name))

    def halves(length: Column) -> list[Column]:     # as if the shorter of both names had this length
        half = F.floor(length / 2).cast("int")
        return [F.xxhash64(length, F.lit("start"), F.left(F.col(name), half)),
                F.xxhash64(length, F.lit("end"), F.right(F.col(name), length - half))]

    none = F.array().cast("array<bigint>")
    # names of just this length meet both shorter and longer ones
    return F.array_distinct(F.concat(F.when(n <= long_name, F.concat(whole, shorter)).otherwise(none),
                                     F.when(n >= long_name, F.array(*halves(n), *halves(n - 1))).otherwise(none)))


def leads_of_known_accounts(leads: DataFrame, accounts: DataFrame, long_name: int = LONG_NAME) -> DataFrame:
    """Unconverted leads with each account whose name is their company's, but for one typing error at most.

    ``edits`` is the number of inserted, deleted or replaced characters, 0 or
    1.  Distinct names are matched first, so a common name is compared once.
    """
    leads = leads.where(~F.col("is_converted")).select(
        F.col("id").alias("lead_id"), "company", name_key(F.col("company")).alias("lead_name")).where("lead_name is not null")
    accounts = accounts.select(F.col("id").alias("account_id"), "account_name", F.col("owner_name").alias("account_owner"),
                               name_key(F.col("account_name")).alias("known_name")).where("known_name is not null")
    names = [rows.select(name).distinct().select(name, F.explode(_lookups(name, long_name)).alias("lookup"))
             for rows, name in ((leads, "lead_name"), (accounts, "known_name"))]
    edits = F.levenshtein("lead_name", "known_name", 1)
    pairs = (names[0].join(names[1], "lookup").select("lead_name", "known_name", edits.alias("edits"))
             .where("edits between 0 and 1").distinct())
    return (leads.join(pairs, "lead_name").join(accounts, "known_name")
            .select("lead_id", "account_id", "company", "account_name", "account_owner", "edits"))
