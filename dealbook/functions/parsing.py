"""Parsing of payload values into typed columns.

Payload fields are read from JSON as text (``from_json`` with string fields
keeps numbers and nested objects as their JSON text), then converted here with
strict rules so that dirty values become NULL instead of guesses:

* a number is a JSON number or numeric text;
* a date is exactly ``YYYY-MM-DD`` and valid, or an ISO 8601 time with an
  offset, in which case it is that instant's UTC date;
* a time is ISO 8601 text with an offset, returned as UTC wall time
  (``timestamp_ntz``).

The time conversion splits the wall clock and the offset and subtracts the
offset, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIME_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_number(c) -> Column:
    """Double from a JSON number or numeric text; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMERIC_TEXT), c.try_cast("double"))


def json_whole_number(c) -> Column:
    """Bigint from a number, truncated toward zero (``541.9`` gives 541)."""
    return json_number(c).try_cast("bigint")


def json_boolean(c, default: bool | None = None) -> Column:
    """Boolean from a JSON boolean; a missing or null value gives ``default``."""
    c = _col(c)
    value = F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))
    return value if default is None else F.coalesce(value, F.lit(default))


def utc_timestamp(c) -> Column:
    """UTC wall time (``timestamp_ntz``) of ISO 8601 text with an offset."""
    c = _col(c)
    wall = F.regexp_extract(c, ISO_TIME_TEXT, 1).try_cast("timestamp_ntz")
    offset = F.regexp_extract(c, ISO_TIME_TEXT, 4)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, "[^0-9]", "")
    seconds = sign * (F.substring(digits, 1, 2).cast("int") * 3600
                      + F.substring(digits, 3, 2).cast("int") * 60)
    utc = F.timestamp_add("SECOND", -seconds, wall)
    return (F.when(offset == "Z", wall)
            .when(c.rlike(ISO_TIME_TEXT), utc))


def utc_date(c) -> Column:
    """Date of ``YYYY-MM-DD`` text, or the UTC date of an ISO time with offset."""
    c = _col(c)
    return (F.when(c.rlike(DATE_TEXT), c.try_cast("date"))
            .when(c.rlike(ISO_TIME_TEXT), utc_timestamp(c).cast("date")))


def utc_instant(c) -> Column:
    """Instant (``timestamp``) of ISO 8601 text with an offset, for comparisons."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIME_TEXT), c.try_cast("timestamp"))


def iso_utc_text(ts) -> Column:
    """ISO 8601 text with a ``+00:00`` offset for a ``timestamp`` column.

    The wall clock is shifted from the session zone to UTC first, so the text
    names the same instant whatever the session time zone is.
    """
    ts = _col(ts)
    utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
