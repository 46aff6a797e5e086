"""Expected-result SQL (DuckDB dialect) for the reports of :mod:`dealbook.operators.reports`."""

from __future__ import annotations

from dealbook.operators.entities_sql import with_deals


def scaled(x: str) -> str:
    """The exact value of double ``x`` times 10**18 as a HUGEINT (toward zero).

    ``x * 2**k`` is an exact integer mantissa for ``k = 53 - floor(log2|x|)``;
    multiplying by 10**18 and dividing by ``2**k`` in integers keeps it exact.
    """
    k = f"CAST(least(66, greatest(0, 53 - floor(log2(abs({x}))))) AS INTEGER)"
    m = f"CAST({x} * pow(2.0, {k}) AS BIGINT)"
    return (f"(CASE WHEN {x} = 0 THEN CAST(0 AS HUGEINT) ELSE CAST(sign({x}) AS HUGEINT) * "
            f"((CAST(abs({m}) AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT)) // "
            f"CAST(pow(2.0, {k}) AS HUGEINT)) END)")


def cents(total: str, unit: int = 1) -> str:
    """Half-up cents of a 10**18-scaled HUGEINT total, optionally in ``unit``."""
    div = 10 ** 16 * unit
    return (f"(CAST(sign({total}) AS HUGEINT) * ((abs({total}) + CAST({div // 2} AS HUGEINT)) "
            f"// CAST({div} AS HUGEINT)))")


def as_double(cents_expr: str) -> str:
    return f"(CAST({cents_expr} AS DOUBLE) / 100.0)"


def money(x: str, unit: int = 1) -> str:
    """Exact sum of a double expression, rounded half up to 2 places, as a double."""
    return as_double(cents(f"sum({scaled(x)})", unit))


def mean_money(x: str) -> str:
    """Exact mean of the non-NULL values, rounded half up to 2 places."""
    n = f"CAST(count({x}) AS HUGEINT)"
    total = f"sum({scaled(x)})"
    return as_double(f"(CAST(sign({total}) AS HUGEINT) * ((2 * abs({total}) + {n} * "
                     f"CAST(10000000000000000 AS HUGEINT)) // (2 * {n} * "
                     f"CAST(10000000000000000 AS HUGEINT))))")


BOOKED = "is_won AND closing_date IS NOT NULL"
WEIGHTED = "amount_inr * COALESCE(probability, 0) / 100.0"

BOOKINGS_MONTHLY_SQL = with_deals(f"""
SELECT closing_month, fiscal_year, pipeline, count(*) AS deals_won,
  {money('amount_inr')} AS revenue_inr
FROM deals WHERE {BOOKED} GROUP BY ALL
""")

_MONTHLY_CENTS = f"""
SELECT closing_month, fiscal_year, pipeline, count(*) AS deals_won,
  {cents(f"sum({scaled('amount_inr')})")} AS revenue_cents
FROM deals WHERE {BOOKED} GROUP BY ALL
"""

BOOKINGS_MONTHLY_TOTAL_SQL = with_deals(f"""
SELECT closing_month, fiscal_year, CAST(sum(deals_won) AS BIGINT) AS deals_won,
  {as_double('sum(revenue_cents)')} AS revenue_inr
FROM ({_MONTHLY_CENTS}) GROUP BY ALL ORDER BY closing_month
""")

BOOKINGS_MONTHLY_ONE_TRACK_SQL = with_deals(f"""
SELECT closing_month, fiscal_year, pipeline, count(*) AS deals_won,
  {money('amount_inr')} AS revenue_inr
FROM deals WHERE {BOOKED} AND pipeline = 'Advisory' GROUP BY ALL ORDER BY closing_month
""")

BOOKINGS_FISCAL_SQL = with_deals(f"""
SELECT fiscal_year, count(*) AS deals_won, {money('amount_inr')} AS revenue_inr,
  {mean_money('amount_inr')} AS avg_deal_inr
FROM deals WHERE {BOOKED} GROUP BY fiscal_year ORDER BY fiscal_year
""")

BOOKINGS_FISCAL_CRORES_SQL = with_deals(f"""
SELECT fiscal_year, deals_won,
  {as_double(cents(f"{scaled('revenue_inr')}", 10_000_000))} AS revenue_cr
FROM (SELECT fiscal_year, count(*) AS deals_won, {money('amount_inr')} AS revenue_inr
      FROM deals WHERE {BOOKED} GROUP BY fiscal_year)
ORDER BY fiscal_year
""")

SEASONALITY_SQL = with_deals(f"""
SELECT CAST(month(closing_date) AS INTEGER) AS month, count(*) AS deals_won,
  {money('amount_inr')} AS revenue_inr
FROM deals WHERE {BOOKED} GROUP BY 1 ORDER BY 1
""")

OPEN_DEALS_BY_STAGE_SQL = with_deals(f"""
SELECT pipeline, stage, stage_order, count(*) AS deal_count,
  {money('amount_inr')} AS value_inr, {money(WEIGHTED)} AS weighted_inr
FROM deals WHERE is_open GROUP BY ALL ORDER BY pipeline NULLS FIRST, stage_order
""")

FUNNEL_CRORES_ONE_TRACK_SQL = with_deals(f"""
SELECT stage, deal_count,
  {as_double(cents(scaled('value_inr'), 10_000_000))} AS value_cr,
  weighted_inr
FROM (SELECT pipeline, stage, stage_order, count(*) AS deal_count,
        {money('amount_inr')} AS value_inr, {money(WEIGHTED)} AS weighted_inr
      FROM deals WHERE is_open AND pipeline = 'Platform' GROUP BY ALL)
ORDER BY stage_order
""")

TRACK_TOTALS_SQL = with_deals(f"""
SELECT pipeline, count(*) AS deals, CAST(sum(CAST(is_won AS INTEGER)) AS BIGINT) AS won,
  CAST(sum(CAST(is_open AS INTEGER)) AS BIGINT) AS open_deals,
  {money('CASE WHEN is_won THEN amount_inr END')} AS won_inr,
  {money('CASE WHEN is_open THEN amount_inr END')} AS open_inr
FROM deals WHERE pipeline IS NOT NULL GROUP BY pipeline ORDER BY won_inr DESC NULLS LAST
""")

REP_PERFORMANCE_SQL = with_deals(f"""
SELECT owner_name, CAST(sum(CAST(is_won AS INTEGER)) AS BIGINT) AS deals_won,
  {money('CASE WHEN is_won THEN amount_inr END')} AS revenue_inr,
  CAST(sum(CAST(is_open AS INTEGER)) AS BIGINT) AS deals_open,
  {money('CASE WHEN is_open THEN amount_inr END')} AS pipeline_inr
FROM deals WHERE owner_name IS NOT NULL GROUP BY owner_name
ORDER BY revenue_inr DESC NULLS LAST
""")

REP_PERFORMANCE_BY_YEAR_SQL = with_deals(f"""
SELECT owner_name, fiscal_year, CAST(sum(CAST(is_won AS INTEGER)) AS BIGINT) AS deals_won,
  {money('CASE WHEN is_won THEN amount_inr END')} AS revenue_inr
FROM deals WHERE owner_name IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL
ORDER BY fiscal_year, revenue_inr DESC NULLS LAST
""")

REP_LEADERBOARD_SQL = with_deals(f"""
SELECT owner_name, count(*) AS won, {money('amount_inr', 10_000_000)} AS cr
FROM deals WHERE is_won AND fiscal_year = 'FY2025-26' GROUP BY owner_name
ORDER BY cr DESC NULLS LAST
""")

UNDATED_DEALS_BY_STAGE_SQL = with_deals("""
SELECT stage, count(*) AS deals FROM deals WHERE closing_date IS NULL GROUP BY stage
""")

OPEN_VALUE_HISTORY_SQL = f"""
SELECT snapshot_date, count(*) AS open_deals, {money('amount_inr')} AS value_inr,
  {money(WEIGHTED)} AS weighted_inr
FROM pipeline_snapshots GROUP BY snapshot_date ORDER BY snapshot_date
"""

SNAPSHOT_DEPTH_SQL = """
SELECT count(DISTINCT snapshot_date) AS days, min(snapshot_date) AS first_day,
  max(snapshot_date) AS last_day
FROM pipeline_snapshots
"""

SNAPSHOT_SUMMARY_SQL = f"""
SELECT DATE '2027-01-04' AS snapshot_date, count(*) AS open_deals,
  COALESCE({money('amount_inr')}, 0.0) AS value_inr,
  COALESCE({money('amount_inr', 10_000_000)}, 0.0) AS value_cr
FROM pipeline_snapshots WHERE snapshot_date = DATE '2027-01-04'
"""

SYNC_STATUS_SQL = """
SELECT module, last_run_at, records_seen FROM sync_state ORDER BY module
"""
