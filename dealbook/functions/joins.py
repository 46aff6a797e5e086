"""Choosing how to join by measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, rows: int = 1 << 20) -> DataFrame:
    """``df``, a table of narrow rows, marked for broadcast if it has at most ``rows`` of them."""
    return F.broadcast(df) if df.count() <= rows else df
