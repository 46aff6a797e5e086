"""Expected-result SQL (DuckDB dialect) for the analyses of :mod:`dealbook.operators.analyses`."""

from __future__ import annotations

from dealbook.operators.entities_sql import (
    TYPED_ACCOUNTS_SQL, TYPED_ACTIVITIES_SQL, TYPED_CAMPAIGNS_SQL, TYPED_DEAL_HISTORY_SQL,
    TYPED_LEADS_SQL, TYPED_MARKETING_EXPENSE_SQL, TYPED_USERS_SQL, number, text, utc_day,
    with_deals,
)
from dealbook.operators.reports_sql import BOOKED, WEIGHTED, as_double, cents, money, scaled

WON_RECONCILIATION_SQL = with_deals(f"""
SELECT 'all_won' AS measure, count(*) AS deals, {money('amount_inr')} AS value_inr
FROM deals WHERE is_won
UNION ALL
SELECT 'won_undated', count(*), {money('amount_inr')} FROM deals
WHERE is_won AND closing_date IS NULL
UNION ALL
SELECT 'booked', count(*), {money('amount_inr')} FROM deals WHERE {BOOKED}
""")

CURRENCY_RECONCILIATION_SQL = with_deals(f"""
SELECT currency, count(*) AS deals,
  {money('amount_original')} AS original_sum,
  {money('amount_inr')} AS inr_sum,
  {as_double(cents(f"(sum({scaled('amount_inr')}) - sum({scaled('amount_original')}))"))}
    AS gap_inr,
  count(*) FILTER (WHERE amount_original IS NOT NULL AND amount_inr IS NULL) AS unconverted
FROM deals GROUP BY currency
""")

FISCAL_TAG_MISMATCH_SQL = with_deals("""
SELECT replace(fiscal_year_field, ' ', '') AS tagged_year, fiscal_year AS derived_year,
  count(*) AS deals,
  replace(fiscal_year_field, ' ', '') IS NOT DISTINCT FROM fiscal_year AS agrees
FROM deals GROUP BY 1, 2
""")

SEASONALITY_SHARE_SQL = with_deals(f"""
SELECT month, deals_won, revenue_inr,
  CASE WHEN sum(revenue_inr) OVER () <> 0 THEN revenue_inr / sum(revenue_inr) OVER () END
    AS revenue_share,
  deals_won / sum(deals_won) OVER () AS deals_share
FROM (SELECT CAST(month(closing_date) AS INTEGER) AS month, count(*) AS deals_won,
        {money('amount_inr')} AS revenue_inr
      FROM deals WHERE {BOOKED} GROUP BY 1)
ORDER BY month
""")

FISCAL_PACING_SQL = with_deals(f"""
, monthly AS (
  SELECT closing_month, fiscal_year, sum(deals_won) AS deals_won, sum(revenue) AS revenue
  FROM (SELECT closing_month, fiscal_year, pipeline, count(*) AS deals_won,
          {cents(f"sum({scaled('amount_inr')})")} AS revenue
        FROM deals WHERE {BOOKED} GROUP BY ALL)
  GROUP BY ALL)
SELECT fiscal_year, closing_month, CAST(deals_won AS BIGINT) AS deals_won,
  {as_double('revenue')} AS revenue_inr,
  CAST(sum(deals_won) OVER w AS BIGINT) AS cum_deals_won,
  {as_double('sum(revenue) OVER w')} AS cum_revenue_inr
FROM monthly
WINDOW w AS (PARTITION BY fiscal_year ORDER BY closing_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY fiscal_year, closing_month
""")

DEAL_SIZE_DISTRIBUTION_SQL = with_deals(f"""
SELECT band, band_order, count(*) AS deals, {money('amount_inr')} AS value_inr
FROM (SELECT amount_inr,
        CASE WHEN amount_inr IS NULL THEN 'unknown' WHEN amount_inr < 0 THEN 'negative'
             WHEN amount_inr >= 10000000 THEN 'from 10000000'
             WHEN amount_inr >= 5000000 THEN 'from 5000000'
             WHEN amount_inr >= 1000000 THEN 'from 1000000'
             WHEN amount_inr >= 500000 THEN 'from 500000'
             WHEN amount_inr >= 100000 THEN 'from 100000' ELSE 'from 0' END AS band,
        CAST(CASE WHEN amount_inr IS NULL THEN 0 WHEN amount_inr < 0 THEN 1
             WHEN amount_inr >= 10000000 THEN 7 WHEN amount_inr >= 5000000 THEN 6
             WHEN amount_inr >= 1000000 THEN 5 WHEN amount_inr >= 500000 THEN 4
             WHEN amount_inr >= 100000 THEN 3 ELSE 2 END AS INTEGER) AS band_order
      FROM deals WHERE is_won)
GROUP BY band, band_order ORDER BY band_order
""")

ACCOUNT_INDUSTRY_MIX_SQL = with_deals(f"""
SELECT a.industry, count(*) AS won_deals, count(DISTINCT d.account_id) AS accounts,
  {money('d.amount_inr')} AS value_inr
FROM deals d LEFT JOIN ({TYPED_ACCOUNTS_SQL}) a ON a.id = d.account_id
WHERE d.is_won GROUP BY a.industry
""")

ACCOUNT_BOOKINGS_SQL = with_deals(f"""
SELECT d.account_id, max(a.account_name) AS account_name, count(*) AS deals,
  count(*) FILTER (WHERE d.is_won) AS won_deals,
  {money('CASE WHEN d.is_won THEN d.amount_inr END')} AS won_inr,
  {money('CASE WHEN d.is_open THEN d.amount_inr END')} AS open_inr
FROM deals d LEFT JOIN ({TYPED_ACCOUNTS_SQL}) a ON a.id = d.account_id
WHERE d.account_id IS NOT NULL GROUP BY d.account_id
""")

STAGE_VELOCITY_SQL = f"""
WITH h AS ({TYPED_DEAL_HISTORY_SQL}),
multi AS (SELECT deal_id FROM h WHERE deal_id IS NOT NULL GROUP BY deal_id HAVING count(*) > 1)
SELECT stage_raw, count(*) AS history_rows, count(DISTINCT deal_id) AS deals,
  avg(stage_duration_days) AS avg_days
FROM h WHERE deal_id IN (SELECT deal_id FROM multi) GROUP BY stage_raw
"""

STAGE_TRANSITION_COUNTS_SQL = f"""
SELECT stage_raw, moved_to, count(*) AS moves, count(DISTINCT deal_id) AS deals
FROM ({TYPED_DEAL_HISTORY_SQL}) WHERE moved_to IS NOT NULL GROUP BY stage_raw, moved_to
"""

LEAD_QUALITY_SQL = f"""
SELECT lead_source, count(*) AS leads,
  count(*) FILTER (WHERE lead_status IS NULL) AS missing_status,
  count(*) FILTER (WHERE lead_status = 'Junk Lead') AS junk,
  count(*) FILTER (WHERE is_converted) AS converted
FROM ({TYPED_LEADS_SQL}) GROUP BY lead_source
"""

LEAD_CONVERSION_BY_MONTH_SQL = f"""
SELECT created_month, count(*) AS leads, count(*) FILTER (WHERE is_converted) AS converted,
  count(*) FILTER (WHERE is_converted) / count(*) AS conversion_rate
FROM ({TYPED_LEADS_SQL}) GROUP BY created_month
"""

ACTIVITY_COVERAGE_SQL = f"""
WITH u AS ({TYPED_USERS_SQL}), a AS ({TYPED_ACTIVITIES_SQL}),
t AS (SELECT unnest(['Tasks', 'Calls', 'Events']) AS activity_type)
SELECT u.id AS user_id, u.full_name, t.activity_type,
  (SELECT count(*) FROM a WHERE a.owner_name = u.full_name
     AND a.activity_type = t.activity_type) AS activities
FROM u, t
"""

RESOLVE_OWNERS_SQL = with_deals(f"""
SELECT d.id, d.owner_id, d.owner_name, u.full_name AS user_full_name, u.email AS user_email,
  u.role AS user_role, u.status AS user_status
FROM deals d LEFT JOIN ({TYPED_USERS_SQL}) u ON u.id = d.owner_id
""")

SNAPSHOT_DAY_CHANGES_SQL = f"""
WITH dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM pipeline_snapshots)),
cur AS (SELECT d.snapshot_date, d.previous_date, s.deal_id, s.stage, s.amount_inr
        FROM dates d JOIN pipeline_snapshots s USING (snapshot_date)),
prev AS (SELECT d.snapshot_date, s.deal_id, s.stage, s.amount_inr
         FROM dates d JOIN pipeline_snapshots s ON s.snapshot_date = d.previous_date)
SELECT d.snapshot_date, d.previous_date,
  (SELECT count(*) FROM cur c WHERE c.snapshot_date = d.snapshot_date) AS open_deals,
  (SELECT count(*) FROM cur c WHERE c.snapshot_date = d.snapshot_date AND NOT EXISTS (
     SELECT 1 FROM prev p WHERE p.snapshot_date = c.snapshot_date AND p.deal_id = c.deal_id))
    AS entered,
  (SELECT count(*) FROM prev p WHERE p.snapshot_date = d.snapshot_date AND NOT EXISTS (
     SELECT 1 FROM cur c WHERE c.snapshot_date = p.snapshot_date AND c.deal_id = p.deal_id))
    AS left_count,
  (SELECT count(*) FROM cur c JOIN prev p USING (snapshot_date, deal_id)
     WHERE c.snapshot_date = d.snapshot_date AND c.stage IS DISTINCT FROM p.stage)
    AS stage_changed,
  {as_double(cents(
    f"(COALESCE((SELECT sum({scaled('amount_inr')}) FROM cur c "
    f"WHERE c.snapshot_date = d.snapshot_date), 0) - "
    f"COALESCE((SELECT sum({scaled('amount_inr')}) FROM prev p "
    f"WHERE p.snapshot_date = d.snapshot_date), 0))"))} AS value_change_inr
FROM dates d ORDER BY d.snapshot_date
"""

DATA_QUALITY_REPORT_SQL = with_deals(f"""
, raw AS (SELECT id, {text('Closing_Date')} AS closing_text FROM crm_records
          WHERE module = 'Deals' AND NOT is_deleted),
leads AS ({TYPED_LEADS_SQL})
SELECT 'null_stage' AS "check", 'Deals' AS module,
  count(*) FILTER (WHERE stage IS NULL) AS failing, count(*) AS total FROM deals
UNION ALL SELECT 'unknown_stage', 'Deals',
  count(*) FILTER (WHERE stage_order = 999 AND stage IS NOT NULL), count(*) FROM deals
UNION ALL SELECT 'no_closing_date', 'Deals',
  count(*) FILTER (WHERE closing_date IS NULL), count(*) FROM deals
UNION ALL SELECT 'bad_closing_date', 'Deals',
  count(*) FILTER (WHERE r.closing_text IS NOT NULL AND d.closing_date IS NULL), count(*)
  FROM deals d JOIN raw r USING (id)
UNION ALL SELECT 'unconverted_amount', 'Deals',
  count(*) FILTER (WHERE amount_original IS NOT NULL AND amount_inr IS NULL), count(*) FROM deals
UNION ALL SELECT 'fiscal_tag_mismatch', 'Deals',
  count(*) FILTER (WHERE replace(fiscal_year_field, ' ', '') IS NOT NULL
                   AND fiscal_year IS NOT NULL
                   AND replace(fiscal_year_field, ' ', '') <> fiscal_year), count(*) FROM deals
UNION ALL SELECT 'no_lead_status', 'Leads',
  count(*) FILTER (WHERE lead_status IS NULL), count(*) FROM leads
UNION ALL SELECT 'junk_lead', 'Leads',
  count(*) FILTER (WHERE lead_status = 'Junk Lead'), count(*) FROM leads
UNION ALL SELECT 'no_change_time', 'all',
  count(*) FILTER (WHERE modified_time IS NULL), count(*) FROM crm_records WHERE NOT is_deleted
""")


CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT campaign_type, status, count(*) AS campaigns,
  {money('expected_revenue')} AS expected_revenue,
  {money('budgeted_cost')} AS budgeted_cost,
  {money('actual_cost')} AS actual_cost,
  {as_double(cents(
    f"(sum({scaled('CASE WHEN actual_cost IS NOT NULL AND budgeted_cost IS NOT NULL THEN actual_cost END')}) - "
    f"sum({scaled('CASE WHEN actual_cost IS NOT NULL AND budgeted_cost IS NOT NULL THEN budgeted_cost END')}))"))}
    AS overrun,
  count(*) FILTER (WHERE actual_cost > budgeted_cost) AS over_budget
FROM ({TYPED_CAMPAIGNS_SQL}) GROUP BY campaign_type, status
"""

EXPENSE_BY_CHANNEL_SQL = f"""
SELECT channel, month, count(*) AS expenses, {money('amount')} AS amount
FROM (SELECT {text('Channel', 'raw_payload')} AS channel,
        strftime({utc_day(text('Expense_Date', 'raw_payload'))}, '%Y-%m') AS month,
        {number(text('Expense_Amount', 'raw_payload'))} AS amount
      FROM ({TYPED_MARKETING_EXPENSE_SQL}))
GROUP BY channel, month
"""

STAGE_MIX_HISTORY_SQL = f"""
SELECT snapshot_date, stage, count(*) AS open_deals, {money('amount_inr')} AS value_inr,
  {money(WEIGHTED)} AS weighted_inr
FROM pipeline_snapshots GROUP BY snapshot_date, stage
"""

STALE_OPEN_DEALS_SQL = with_deals(f"""
SELECT owner_name, stage, count(*) AS stale_deals,
  count(*) FILTER (WHERE last_activity_time IS NULL) AS no_activity,
  {money('amount_inr')} AS value_inr
FROM deals
WHERE is_open AND (last_activity_time IS NULL
                   OR last_activity_time < TIMESTAMP '2027-01-05 00:00:00' - INTERVAL 30 DAY)
GROUP BY owner_name, stage
""")

LEAD_SOURCE_REVENUE_SQL = with_deals(f"""
, leads AS ({TYPED_LEADS_SQL}),
won AS (
  SELECT lead_source, count(*) AS deals, count(*) FILTER (WHERE is_won) AS won_deals,
    {money('CASE WHEN is_won THEN amount_inr END')} AS won_inr
  FROM (SELECT DISTINCT l.lead_source, d.id, d.is_won, d.amount_inr
        FROM leads l JOIN deals d ON d.id = l.converted_deal_id)
  GROUP BY 1)
SELECT s.lead_source, s.leads, s.converted, coalesce(w.deals, 0), coalesce(w.won_deals, 0), w.won_inr
FROM (SELECT lead_source, count(*) AS leads, count(*) FILTER (WHERE is_converted) AS converted
      FROM leads GROUP BY 1) s
LEFT JOIN won w ON w.lead_source IS NOT DISTINCT FROM s.lead_source
""")

SNAPSHOT_OUTCOMES_SQL = with_deals(f"""
SELECT snapshot_date, pipeline, count(*) AS open_deals,
  count(*) FILTER (WHERE is_won) AS now_won, count(*) FILTER (WHERE is_lost) AS now_lost,
  count(*) FILTER (WHERE is_open) AS now_open,
  count(*) FILTER (WHERE (is_won OR is_lost OR is_open) IS NOT TRUE) AS now_gone,
  {money(WEIGHTED)} AS weighted_inr, {money('CASE WHEN is_won THEN amount_now END')} AS won_inr
FROM (SELECT s.snapshot_date, s.pipeline, s.amount_inr, s.probability,
        d.is_won, d.is_lost, d.is_open, d.amount_inr AS amount_now
      FROM pipeline_snapshots s
      LEFT JOIN (SELECT DISTINCT id, is_won, is_lost, is_open, amount_inr FROM deals) d ON d.id = s.deal_id)
GROUP BY 1, 2
""")

ACTIVE_SUBSCRIPTIONS_SQL = with_deals(f"""
, subs AS (
  SELECT date_trunc('month', subscription_start_date) AS a, date_trunc('month', subscription_end_date) AS z, amount_inr
  FROM deals WHERE is_won AND subscription_start_date <= subscription_end_date),
months AS (SELECT unnest(generate_series(min(a)::TIMESTAMP, max(z)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM subs)
SELECT strftime(m, '%Y-%m') AS month, count(a) AS active, count(*) FILTER (WHERE a = m) AS started,
  count(*) FILTER (WHERE z = m) AS ending, {money('amount_inr')} AS value_inr
FROM months LEFT JOIN subs ON m BETWEEN a AND z GROUP BY m
""")

BOOKINGS_FORECAST_SQL = with_deals(f"""
, rates AS (
  SELECT pipeline, stage, avg(CASE WHEN is_won THEN 1.0 ELSE 0.0 END) AS rate
  FROM (SELECT DISTINCT s.pipeline, s.stage, d.id, d.is_won
        FROM pipeline_snapshots s JOIN deals d ON d.id = s.deal_id WHERE d.is_won OR d.is_lost)
  GROUP BY 1, 2)
SELECT d.fiscal_year, d.pipeline, count(*) AS open_deals,
  sum(d.amount_inr * coalesce(d.probability, 0) / 100) AS weighted_inr, sum(d.amount_inr * r.rate) AS forecast_inr,
  count(*) FILTER (WHERE r.rate IS NULL) AS unrated_deals
FROM deals d LEFT JOIN rates r ON r.pipeline IS NOT DISTINCT FROM d.pipeline AND r.stage = d.stage
WHERE d.is_open GROUP BY 1, 2
""")

CUSTOMER_RETENTION_SQL = with_deals(f"""
, subs AS (
  SELECT account_id, subscription_start_date AS a, subscription_end_date AS z, amount_inr
  FROM deals WHERE is_won AND account_id IS NOT NULL AND subscription_start_date <= subscription_end_date),
years AS (
  SELECT y, make_date(y, 4, 1) AS opens, make_date(y + 1, 4, 1) AS closes
  FROM (SELECT unnest(generate_series(year(min(a) - INTERVAL 3 MONTH), year(max(z) - INTERVAL 3 MONTH))) AS y FROM subs)),
customers AS (
  SELECT y, account_id, bool_or(opens BETWEEN a AND z) AS o, bool_or(closes BETWEEN a AND z) AS c, bool_or(z < opens) AS ended
  FROM years CROSS JOIN subs GROUP BY 1, 2),
amounts AS (
  SELECT y, CASE WHEN opens BETWEEN a AND z THEN amount_inr END AS opening,
    CASE WHEN o AND closes BETWEEN a AND z THEN amount_inr END AS kept
  FROM years JOIN customers USING (y) JOIN subs USING (account_id)),
sums AS (SELECT y, {money('opening')} AS opening_inr, {money('kept')} AS kept_inr FROM amounts GROUP BY 1)
SELECT 'FY' || y || '-' || lpad(CAST((y + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year,
  count(*) FILTER (WHERE o) AS opening, count(*) FILTER (WHERE o AND c) AS kept, count(*) FILTER (WHERE o AND NOT c) AS lost,
  count(*) FILTER (WHERE c AND NOT o) AS joined, count(*) FILTER (WHERE c AND NOT o AND ended) AS returned,
  any_value(opening_inr), any_value(kept_inr)
FROM customers JOIN sums USING (y) GROUP BY y ORDER BY y
""")
