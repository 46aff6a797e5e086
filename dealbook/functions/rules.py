"""Business rules of the sales reports, as native Spark ``Column`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealbook.config import DEFAULT_CONFIG, CrmConfig
from dealbook.functions.parsing import _col


def fiscal_year(d, start_month: int = 4) -> Column:
    """Fiscal-year label of a date, e.g. 2026-04-15 gives ``FY2026-27``.

    The year starts on the first day of ``start_month``; the suffix is the last
    two digits of the following year, so 1999 gives ``FY1999-00``.  A NULL date
    gives NULL.
    """
    d = _col(d)
    y = F.year(F.add_months(d, -(start_month - 1)))
    suffix = F.lpad(((y + 1) % 100).cast("string"), 2, "0")
    return F.concat(F.lit("FY"), y.cast("string"), F.lit("-"), suffix)


def clean_stage(raw, config: CrmConfig = DEFAULT_CONFIG) -> Column:
    """Reporting name of a raw stage: renamed spellings, others unchanged."""
    raw = _col(raw)
    out = None
    for spelling, name in config.stage_renames.items():
        out = (F.when(raw == spelling, F.lit(name)) if out is None
               else out.when(raw == spelling, F.lit(name)))
    return raw if out is None else out.otherwise(raw)


def stage_order(raw, config: CrmConfig = DEFAULT_CONFIG) -> Column:
    """Funnel position keyed on the raw spelling; unknown or NULL gives 999."""
    raw = _col(raw)
    out = None
    for spelling, pos in config.stage_order.items():
        out = (F.when(raw == spelling, F.lit(pos)) if out is None
               else out.when(raw == spelling, F.lit(pos)))
    return out.otherwise(F.lit(config.unknown_stage_order)).cast("int")


def stage_flags(raw, config: CrmConfig = DEFAULT_CONFIG) -> tuple[Column, Column, Column]:
    """``is_won``, ``is_lost`` and ``is_open``; all three NULL for a NULL stage."""
    raw = _col(raw)
    won = raw == config.won_stage
    lost = raw == config.lost_stage
    return won, lost, ~raw.isin(config.won_stage, config.lost_stage)


def to_home_currency(amount, rate) -> Column:
    """Amount divided by its exchange rate; NULL when the rate is NULL or 0."""
    amount, rate = _col(amount), _col(rate)
    return F.when(rate != 0, amount / rate)


def month_label(d) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")


def field_fallback(*cols, default=None) -> Column:
    """First non-NULL of several fields, else ``default``; an empty string counts as a value."""
    values = [_col(c) for c in cols]
    if default is not None:
        values.append(F.lit(default))
    return F.coalesce(*values)


def weighted_value(amount, probability) -> Column:
    """Probability-weighted value: ``amount * coalesce(probability, 0) / 100``."""
    amount, probability = _col(amount), _col(probability)
    return amount * F.coalesce(probability, F.lit(0.0)) / 100.0
