"""Daily freeze of the open pipeline.

The snapshot history cannot be rebuilt from the source, so a run only ever
replaces its own date; :mod:`dealbook.plans.refresh` stores each date's
freeze as a new version of that date, leaving every other date untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The typed deal columns that a snapshot is made from.
DEAL_COLUMNS = ["id", "is_open", "deal_name", "stage", "pipeline", "amount_inr", "probability",
                "closing_date", "owner_name"]


def parse_as_of(as_of) -> dt.date:
    """The snapshot date as a ``date``; text must be ``YYYY-MM-DD``."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    if isinstance(as_of, str):
        try:
            return dt.date.fromisoformat(as_of.strip())
        except ValueError:
            pass
    raise ValueError(f"as_of must be a date (YYYY-MM-DD), got {as_of!r}")


def open_deal_rows(deals: DataFrame, as_of) -> DataFrame:
    """The rows a snapshot of ``as_of`` stores: one per open deal."""
    day = parse_as_of(as_of)
    return (deals.where(F.col("is_open"))
            .select(F.lit(day).alias("snapshot_date"), F.col("id").alias("deal_id"),
                    "deal_name", "stage", "pipeline", "amount_inr", "probability",
                    "closing_date", "owner_name"))
