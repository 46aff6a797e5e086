"""Leads and contacts that are the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealbook.operators.components import connected


def email_key(email: Column) -> Column:
    """What equal emails share: no outer white space, no case; NULL for text that is no address."""
    plain = F.lower(F.upper(F.regexp_replace(email, r"(?U)^\s+|\s+$", "")))
    return F.when(plain.contains("@"), plain)


def duplicate_people(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each lead and contact with the ``person`` it is and the number of rows that are this person.

    Two rows are one person if their emails are equal or if the lead was
    converted to the contact; such matches chain.  Rows with the same email
    count as one node of the graph, so a common email adds no links, and only
    conversions between such nodes are followed.
    """
    none = F.lit(None).cast("string")
    rows = (leads.select(F.lit("Leads").alias("module"), "id", "email", F.col("converted_contact_id").alias("contact"))
            .unionByName(contacts.select(F.lit("Contacts").alias("module"), "id", "email", none.alias("contact"))))
    label = F.concat_ws(":", "module", "id")
    rows = rows.select("module", "id", "contact", F.coalesce(F.concat(F.lit("@"), email_key(F.col("email"))), label).alias("node"))
    targets = rows.where("module = 'Contacts'").select(F.col("id").alias("contact"), F.col("node").alias("b"))
    links = rows.select("contact", F.col("node").alias("a")).join(targets, "contact").select("a", "b")
    groups = (rows.groupBy("node").agg(F.min(label).alias("first"), F.count("*").alias("n"))
              .join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    people = groups.groupBy("component").agg(F.min("first").alias("person"), F.sum("n").alias("members"))
    people = groups.select("node", "component").join(people, "component").select("node", "person", "members")
    return rows.join(people, "node").select("module", "id", "person", "members")
