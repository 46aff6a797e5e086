"""Expected-result SQL (DuckDB dialect) for the typed entity tables.

Each constant states what the matching function in :mod:`dealbook.operators.entities`
returns, computed independently from the stored tables (registered as views
under their table names).  The tests run both and compare.
"""

from __future__ import annotations

from dealbook.config import STAGE_ORDER, STAGE_RENAMES

_NUMERIC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
        r"(Z|[+-][0-9]{2}:?[0-9]{2})")


def text(key: str, column: str = "payload") -> str:
    return f"json_extract_string({column}, '$.{key}')"


def number(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, '{_NUMERIC}') THEN TRY_CAST({v} AS DOUBLE) END)"


def whole(v: str) -> str:
    return f"TRY_CAST(trunc({number(v)}) AS BIGINT)"


def utc_ts(v: str) -> str:
    return (f"(CASE WHEN regexp_full_match({v}, '{_ISO}') "
            f"THEN timezone('UTC', TRY_CAST({v} AS TIMESTAMPTZ)) END)")


def utc_day(v: str) -> str:
    return (f"(CASE WHEN regexp_full_match({v}, '{_DATE}') THEN TRY_CAST({v} AS DATE) "
            f"WHEN regexp_full_match({v}, '{_ISO}') "
            f"THEN CAST(timezone('UTC', TRY_CAST({v} AS TIMESTAMPTZ)) AS DATE) END)")


def fiscal(d: str) -> str:
    y = f"year({d} - INTERVAL 3 MONTH)"
    return (f"(CASE WHEN {d} IS NOT NULL THEN 'FY' || CAST({y} AS VARCHAR) || '-' || "
            f"lpad(CAST(({y} + 1) % 100 AS VARCHAR), 2, '0') END)")


def _live(module: str) -> str:
    return f"SELECT * FROM crm_records WHERE module = '{module}' AND NOT is_deleted"


_CLEAN = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STAGE_RENAMES.items())
_ORDER = " ".join(f"WHEN '{k}' THEN {v}" for k, v in STAGE_ORDER.items())

TYPED_DEALS_SQL = f"""
SELECT id, deal_name,
  CASE stage_raw {_CLEAN} ELSE stage_raw END AS stage,
  stage_raw,
  CAST(CASE stage_raw {_ORDER} ELSE 999 END AS INTEGER) AS stage_order,
  stage_raw = 'Closed Won' AS is_won,
  stage_raw = 'Closed Lost' AS is_lost,
  NOT (stage_raw IN ('Closed Won', 'Closed Lost')) AS is_open,
  pipeline, owner_name, owner_id, account_name, account_id, contact_name, currency,
  amount_original, exchange_rate,
  CASE WHEN exchange_rate <> 0 THEN amount_original / exchange_rate END AS amount_inr,
  probability, closing_date, strftime(closing_date, '%Y-%m') AS closing_month,
  {fiscal('closing_date')} AS fiscal_year,
  fiscal_year_field, lead_source, opportunity_type, trial_status, trial_end_date,
  subscription_start_date, subscription_end_date, proposal_sent_date, expected_closure_date,
  sales_cycle_days, overall_sales_days, hold_reason, lost_reason_misused, next_step,
  last_activity_time, modified_time, extracted_at
FROM (
  SELECT id,
    {text('Deal_Name')} AS deal_name,
    {text('Stage')} AS stage_raw,
    {text('Pipeline')} AS pipeline,
    {text('Owner.name')} AS owner_name,
    {text('Owner.id')} AS owner_id,
    {text('Account_Name.name')} AS account_name,
    {text('Account_Name.id')} AS account_id,
    {text('Contact_Name.name')} AS contact_name,
    {text('Currency')} AS currency,
    {number(text('Amount'))} AS amount_original,
    {number(text('Exchange_Rate'))} AS exchange_rate,
    {number(text('Probability'))} AS probability,
    {utc_day(text('Closing_Date'))} AS closing_date,
    {text('Financial_Year')} AS fiscal_year_field,
    {text('Lead_Source')} AS lead_source,
    {text('Opportunity_Type')} AS opportunity_type,
    {text('Trial_Status')} AS trial_status,
    {utc_day(text('Trial_End_Date'))} AS trial_end_date,
    {utc_day(text('Subscription_Start_Date'))} AS subscription_start_date,
    {utc_day(text('Subscription_End_Date'))} AS subscription_end_date,
    {utc_day(text('Proposal_Sent_Date'))} AS proposal_sent_date,
    {utc_day(text('Expected_Closure_Date'))} AS expected_closure_date,
    {whole(text('Sales_Cycle_Duration'))} AS sales_cycle_days,
    {whole(text('Overall_Sales_Duration'))} AS overall_sales_days,
    {text('Hold_Reason')} AS hold_reason,
    {text('Lost_Reason')} AS lost_reason_misused,
    {text('Next_Step')} AS next_step,
    {utc_ts(text('Last_Activity_Time'))} AS last_activity_time,
    modified_time, extracted_at,
    {text('Closing_Date')} AS closing_date_text
  FROM ({_live('Deals')})
)
"""

TYPED_DEAL_HISTORY_SQL = f"""
SELECT id, deal_id, deal_name, stage_raw, stage_duration_days, amount_original, exchange_rate,
  CASE WHEN exchange_rate <> 0 THEN amount_original / exchange_rate END AS amount_inr,
  probability, closing_date, moved_to, changed_by, changed_at,
  {fiscal('CAST(changed_at AS DATE)')} AS fiscal_year
FROM (
  SELECT id,
    {text('Potential_Name.id')} AS deal_id,
    {text('Potential_Name.name')} AS deal_name,
    {text('Stage')} AS stage_raw,
    {whole(text('Stage_Duration_Calendar_Days'))} AS stage_duration_days,
    {number(text('Amount'))} AS amount_original,
    {number(text('Exchange_Rate'))} AS exchange_rate,
    {number(text('Probability'))} AS probability,
    {utc_day(text('Closing_Date'))} AS closing_date,
    {text('Moved_To__s')} AS moved_to,
    {text('Modified_By.name')} AS changed_by,
    {utc_ts(text('Modified_Time'))} AS changed_at
  FROM ({_live('DealHistory')})
)
"""

TYPED_LEADS_SQL = f"""
SELECT id,
  {text('Full_Name')} AS full_name, {text('Company')} AS company, {text('Email')} AS email,
  {text('Lead_Status')} AS lead_status, {text('Lead_Source')} AS lead_source,
  {text('Industry')} AS industry, {text('City')} AS city, {text('Country')} AS country,
  {text('Owner.name')} AS owner_name, {text('Owner.id')} AS owner_id,
  COALESCE(CASE {text('Converted__s')} WHEN 'true' THEN true WHEN 'false' THEN false END, false)
    AS is_converted,
  {utc_day(text('Converted_Date_Time'))} AS converted_date,
  {text('Converted_Deal.id')} AS converted_deal_id,
  {text('Converted_Account.id')} AS converted_account_id,
  {text('Converted_Contact.id')} AS converted_contact_id,
  {utc_ts(text('Created_Time'))} AS created_time,
  strftime({utc_ts(text('Created_Time'))}, '%Y-%m') AS created_month,
  modified_time, extracted_at
FROM ({_live('Leads')})
"""

TYPED_ACCOUNTS_SQL = f"""
SELECT id,
  {text('Account_Name')} AS account_name, {text('Industry')} AS industry,
  {text('Account_Type')} AS account_type, {text('Billing_City')} AS billing_city,
  {text('Billing_Country')} AS billing_country, {text('Website')} AS website,
  {text('Owner.name')} AS owner_name, {text('Owner.id')} AS owner_id,
  {utc_ts(text('Created_Time'))} AS created_time, modified_time, extracted_at
FROM ({_live('Accounts')})
"""

TYPED_CONTACTS_SQL = f"""
SELECT id,
  {text('Full_Name')} AS full_name, {text('Email')} AS email, {text('Title')} AS title,
  {text('Department')} AS department, {text('Account_Name.name')} AS account_name,
  {text('Account_Name.id')} AS account_id, {text('Lead_Source')} AS lead_source,
  {text('Owner.name')} AS owner_name, {utc_ts(text('Created_Time'))} AS created_time,
  modified_time, extracted_at
FROM ({_live('Contacts')})
"""

TYPED_ACTIVITIES_SQL = f"""
SELECT module AS activity_type, id,
  COALESCE({text('Subject')}, {text('Event_Title')}) AS subject,
  {text('Status')} AS status, {text('Owner.name')} AS owner_name,
  {text('Who_Id.name')} AS related_contact, {text('What_Id.name')} AS related_record,
  COALESCE({utc_day(text('Due_Date'))}, {utc_day(text('Call_Start_Time'))},
           {utc_day(text('Start_DateTime'))}) AS activity_date,
  {text('Call_Duration')} AS call_duration,
  {utc_ts(text('Created_Time'))} AS created_time, modified_time
FROM crm_records WHERE module IN ('Tasks', 'Calls', 'Events') AND NOT is_deleted
"""

TYPED_CAMPAIGNS_SQL = f"""
SELECT id,
  {text('Campaign_Name')} AS campaign_name, {text('Type')} AS campaign_type,
  {text('Status')} AS status,
  {number(text('Expected_Revenue'))} AS expected_revenue,
  {number(text('Budgeted_Cost'))} AS budgeted_cost,
  {number(text('Actual_Cost'))} AS actual_cost,
  {utc_day(text('Start_Date'))} AS start_date, {utc_day(text('End_Date'))} AS end_date,
  {text('Owner.name')} AS owner_name, modified_time
FROM ({_live('Campaigns')})
"""

TYPED_MARKETING_EXPENSE_SQL = f"""
SELECT id, {text('Name')} AS name, {text('Owner.name')} AS owner_name,
  payload AS raw_payload, modified_time
FROM ({_live('Marketing_Expense')})
"""

TYPED_USERS_SQL = f"""
SELECT id, {text('full_name')} AS full_name, {text('email')} AS email,
  {text('role.name')} AS role, {text('profile.name')} AS profile, {text('status')} AS status
FROM crm_users
"""

SNAPSHOT_ROWS_SQL = """
SELECT snapshot_date, deal_id, stage, pipeline, amount_inr, probability, closing_date, owner_name
FROM pipeline_snapshots
"""


def with_deals(select: str) -> str:
    """A statement over ``deals`` (the typed deals) written as a CTE."""
    return f"WITH deals AS ({TYPED_DEALS_SQL}) {select}"
