"""Exact money arithmetic.

Row values are doubles.  Sums add the *exact* value of every row double (its
binary value, not its shortest printed form) and round half up to two places at
the end, so a report total is what exact arithmetic gives and does not depend
on how partitions are combined.

A total is kept in two parts: a double that counts whole steps of 65536, and a
decimal with what is left of each value, half a step at most.  Whole numbers
below 2**53 add up exactly in doubles, and the rests cannot overflow below
10**11 rows.  So totals are exact below about 5e20; larger ones, which no
sensible amount reaches, have a double's precision.  No amount raises an error.
All of this is native Spark arithmetic inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dealbook.functions.parsing import _col

MONEY = DecimalType(38, 21)
STEP = 65536
_MANTISSA = DecimalType(17, 0)
_POWER = DecimalType(20, 0)
CRORE = 10_000_000
LAKH = 100_000


def _parts(steps: Column, rest: Column) -> Column:
    return F.struct(steps.alias("steps"), rest.alias("rest"))


def _sums(c) -> tuple[Column, Column]:
    """Aggregates: the steps and the rests of a double column.

    The rest ``r`` of a value equals ``m / 2**k`` for a whole ``m`` below
    ``2**54``, as scaling by a power of two is exact in floating point.  The
    decimal quotient at 21 places is exact up to 5e-22, far below a paisa.
    """
    x = _col(c)
    steps = F.rint(x / float(STEP))
    r = x - steps * float(STEP)
    k = F.least(F.lit(66), F.lit(53) - F.floor(F.log2(F.abs(r))))
    power = F.pow(F.lit(2.0), k.cast("int"))
    rest = ((r * power).cast("bigint").cast(_MANTISSA) / power.cast(_POWER)).cast(MONEY)
    # nothing is left of whole steps, nor of infinity
    rest = F.when((r != 0) & (F.abs(r) <= STEP / 2), rest).when(x.isNotNull(), F.lit(0).cast(MONEY))
    return F.sum(steps), F.sum(rest)


def exact_sum(c) -> Column:
    """Aggregate: exact sum of a double column in two parts; NULLs skipped, both NULL when no value is present."""
    return _parts(*_sums(c))


def sum_of(total, over=None) -> Column:
    """The sum of exact totals: an aggregate, or the running one in the window ``over``."""
    total = _col(total)
    sums = [F.sum(total[part]) for part in ("steps", "rest")]
    return _parts(*(s.over(over) if over is not None else s for s in sums))


def difference(total, other) -> Column:
    """``total`` less ``other``, both exact; an ``other`` or ``total`` without values counts as 0."""
    total, other, zero = _col(total), _col(other), F.lit(0)
    return _parts(*(F.coalesce(total[part], zero) - F.coalesce(other[part], zero) for part in ("steps", "rest")))


def _near(steps: Column, rest: Column) -> Column:
    return steps * float(STEP) + rest.cast("double")


def rounded(total) -> Column:
    """An exact total rounded half up to 2 places, for adding up further."""
    total, half = _col(total), F.lit("0.005").cast(DecimalType(37, 21))
    rest = total["rest"].cast(DecimalType(37, 21))
    # halves go away from zero, on the side where the whole total lies
    cents = F.when(_near(total["steps"], total["rest"]) >= 0, F.floor(rest + half, F.lit(2))).otherwise(F.ceil(rest - half, F.lit(2)))
    return _parts(total["steps"], cents.cast(MONEY))


def as_money(total, unit: int = 1, count=None) -> Column:
    """An exact total as a double rounded half up to 2 places, optionally in ``unit`` (e.g. crores) or per ``count``."""
    total = _col(total)
    return _money(total["steps"], total["rest"], unit, count)


def _money(steps: Column, rest: Column, unit: int = 1, count=None) -> Column:
    by = F.lit(unit).cast(DecimalType(10, 0))
    if count is not None:
        by = F.nullif(_col(count), F.lit(0)).cast(_POWER)

    def at(places: int) -> Column:
        kind = DecimalType(37, places)
        whole = steps.try_cast(_MANTISSA) * F.lit(STEP).cast(DecimalType(5, 0))
        value = whole.try_cast(kind) + rest.try_cast(kind)
        return F.round(value if unit == 1 and count is None else value / by, 2).cast("double")

    # larger totals leave room for fewer places
    return F.coalesce(at(21), at(10), _near(steps, rest) / by.cast("double"))


def money_sum(c, unit: int = 1) -> Column:
    """Aggregate: exact sum of a double column, rounded half up, as a double."""
    return _money(*_sums(c), unit)


def money_avg(c) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half up, as a double (NULL when none)."""
    return _money(*_sums(c), count=F.count(_col(c)))


def in_unit(c, unit: int) -> Column:
    """A double in ``unit`` (e.g. crores), rounded half up to 2 places."""
    x = _col(c)
    exact = F.round(x.try_cast(DecimalType(38, 10)) / F.lit(unit).cast(DecimalType(10, 0)), 2).cast("double")
    return F.coalesce(exact, x / float(unit))


def flag_sum(flag) -> Column:
    """Aggregate: 1 per true, 0 per false, NULL flags skipped (all NULL gives NULL)."""
    return F.sum(_col(flag).cast("long"))
